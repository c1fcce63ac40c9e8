"""Test phrase-level and byte-level deduplication against a brute-force index of all sliding windows."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    apply_random_edits,
    frame,
    make_edge_case_rows,
    generate_text,
    nulls_last_key,
    split,
)
from wattloom.llm.phrase_dedup import remove_repeated_phrases
from wattloom.llm.repeats import SHARD_BYTES
from wattloom.llm.suffix_dedup import remove_repeated_bytes


def _make_corpus():
    passage = generate_text(1, 60)
    original = generate_text(2, 300)
    texts = [
        f"{generate_text(10 + n, 20)} {passage}\n{generate_text(100 + n, n)}"
        for n in range(60)
    ]
    texts += [apply_random_edits(original, n, n % 4) for n in range(30)]
    texts += [
        original.replace(" ", " \t"),
        generate_text(3, 55) + " | " + generate_text(3, 55),
        " ".join(passage.split()[:49]),
    ]
    return [
        *enumerate(reversed(texts)),
        *make_edge_case_rows(),
        (9500, generate_text(900, 30_000)[50_001:90_000]),
        (9501, "la " * 70),
    ]


def _brute_force(rows, tokenize, width, within_documents):
    """Yield each document's ID, token count, removed token count, removed range count and remaining tokens."""
    docs = [(doc_id, tokenize(text)) for doc_id, text in rows]

    def iter_windows(doc_id, tokens):
        for start in range(len(tokens) - width + 1):
            yield start, tokens[start : start + width], (
                nulls_last_key(doc_id),
                start * within_documents,
            )

    first_occurrence = {}
    for doc in docs:
        for _, window, position in iter_windows(*doc):
            first_occurrence[window] = min(
                first_occurrence.get(window, position), position
            )
    for doc_id, tokens in docs:
        removed_mask = bytearray(len(tokens))
        for start, window, position in iter_windows(doc_id, tokens):
            if first_occurrence[window] < position:
                removed_mask[start : start + width] = b"\1" * width
        remaining = [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ]
        yield doc_id, len(tokens), sum(removed_mask), (b"\0" + removed_mask).count(
            b"\0\1"
        ), remaining


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 1000], ids=["roomy", "crowded"])
def test_phrase_dedup_matches_brute_force(spark, shard_bytes):
    deduped_df = remove_repeated_phrases(
        frame(spark, _make_corpus()), shard_bytes=shard_bytes
    )
    expected = _brute_force(_make_corpus(), lambda text: tuple(split(text)), 50, False)
    assert collect_row_counts(
        deduped_df, "doc_id", "n_words", "n_removed", "size(removed)", "text"
    ) == Counter(
        (*fields, b" ".join(remaining).decode()) for *fields, remaining in expected
    )


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 4000], ids=["roomy", "crowded"])
def test_byte_dedup_matches_brute_force(spark, shard_bytes):
    deduped_df = remove_repeated_bytes(
        frame(spark, _make_corpus()), shard_bytes=shard_bytes
    )
    expected = _brute_force(
        _make_corpus(), lambda text: (text or "").encode(), 100, True
    )
    assert collect_row_counts(
        deduped_df, "doc_id", "n_bytes", "n_removed", "size(removed)", "kept"
    ) == Counter((*fields, bytes(remaining)) for *fields, remaining in expected)


def test_removed_ranges_match_hand_computed_example(spark):
    docs_df = frame(spark, [(2, "xabcdyabc"), (1, "abcd"), (3, "cdxa")])
    rows_by_id = {
        row.doc_id: row for row in remove_repeated_bytes(docs_df, min_bytes=3).collect()
    }
    assert rows_by_id[2].removed == [(1, 5), (6, 9)] and rows_by_id[2].kept == b"xy"
    assert rows_by_id[1].removed == rows_by_id[3].removed == []


@pytest.mark.parametrize("remove", [remove_repeated_phrases, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(frame(spark, [])).collect() == []
