"""Test near-duplicate detection against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest import mock

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    apply_random_edits,
    frame,
    make_edge_case_rows,
    generate_text,
    nulls_last_key,
    split,
    words,
)
from wattloom.llm import near_dedup
from wattloom.llm.bottom_k import Similarity
from wattloom.llm.components import connected_components
from wattloom.llm.near_dedup import TILE_BYTES, drop_near_copies, find_near_copies
from wattloom.operators.frames import create_local_df


def _make_corpus():
    original = generate_text(1, 300)
    template = generate_text(2, 200)
    chain_words = words(3, 600)
    short_words = words(4, 8)
    texts = [apply_random_edits(original, n, n % 11) for n in range(70)] + [
        original.upper().replace("É", "é")
    ] * 3
    texts += [f"{template} {generate_text(100 + n, 3 * n)}" for n in range(50)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 20)]
    # Sharing three of four shingles exactly meets the threshold; sharing two of three is below it.
    texts += [" ".join(short_words[:length]) for length in (8, 7, 6, 4, 3)]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


def _brute_force(rows):
    """Return each row's shingle count and the index of the row with the lowest ID in its connected component."""
    tokenized = [split(text, lower=True) for _, text in rows]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    roots = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        n_shared = len(shingles[left] & shingles[right])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            new_root, old_root = sorted(
                (roots[left], roots[right]), key=lambda i: nulls_last_key(rows[i][0])
            )
            roots = [new_root if root == old_root else root for root in roots]
    return list(zip(map(len, shingles), roots))


@pytest.mark.parametrize("tile_bytes", [TILE_BYTES, 30_000], ids=["roomy", "crowded"])
def test_components_match_brute_force(spark, tile_bytes):
    rows = _make_corpus()
    expected = Counter(
        (row[0], n_shingles, rows[root][0])
        for row, (n_shingles, root) in zip(rows, _brute_force(rows))
    )
    components_df = find_near_copies(frame(spark, rows), tile_bytes=tile_bytes)
    assert (
        collect_row_counts(components_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_keeps_one_unmodified_row_per_component(spark):
    rows = [
        (1, generate_text(5, 99)),
        (0, apply_random_edits(generate_text(5, 99), 1, 1)),
        *make_edge_case_rows(),
    ]
    docs_df = frame(spark, rows)
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        rows[i] for i in {root for _, root in _brute_force(rows)}
    )


def test_shared_template_avoids_exhaustive_cross_tile_comparison(spark):
    pages = [f"{generate_text(1, 210)} {generate_text(100 + n, 90)}" for n in range(60)]
    rows = list(enumerate([*pages, *(page + " twin" for page in pages)]))
    original_across_tiles = near_dedup._across_tiles
    cross_tile_counts = []

    def spy_across_tiles(*args):
        cross_tile_df, shares = original_across_tiles(*args)
        cross_tile_counts.append(cross_tile_df.count())
        return cross_tile_df, shares

    with mock.patch.object(near_dedup, "_across_tiles", spy_across_tiles):
        components_df = find_near_copies(frame(spark, rows), tile_bytes=30_000)
    assert collect_row_counts(components_df, "doc_id", "component_id") == Counter(
        (n, n % 60) for n in range(120)
    )
    assert 0 < sum(cross_tile_counts) <= len(rows)


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (100, 999),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 40), 0
    ) | dict.fromkeys([*range(101, 400), 999], 100)


def test_rejects_sketch_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        Similarity(k=8)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_copies(frame(spark, [])).collect() == []
