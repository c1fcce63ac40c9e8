"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    frame,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    nulls_last_key,
    split,
)
from wattloom.llm.exact_dedup import drop_exact_copies, find_exact_copies


def _make_corpus():
    long_text = generate_text(900, 30_000)
    texts = [generate_text(n % 350, 5) for n in range(400)] + ["hot  copy"] * 200
    texts += [
        "hot\x0b\x0c\rcopy",
        "hotcopy",
        "Hot copy",
        "hot\xa0copy",
        "é é",
        "éé ",
        long_text + " ",
        long_text[:-1] + "!",
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


def _brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), nulls_last_key(row[0]))
    ):
        groups[b"".join(split(text))].append(doc_id)
    for text, ids in groups.items():
        yield from (
            (member_id, ids[0], len(ids), i == 0, hashlib.sha256(text).hexdigest())
            for i, member_id in enumerate(ids)
        )


@pytest.mark.parametrize(
    "options",
    [{}, {"precision": 0}, {"broadcast_slots": 6}],
    ids=["default", "colliding", "several broadcasts"],
)
def test_groups_match_brute_force(spark, options):
    result_df = find_exact_copies(frame(spark, _make_corpus()), **options)
    assert collect_row_counts(
        result_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == Counter(_brute_force(_make_corpus()))


def test_drops_duplicates_and_preserves_canonical_rows(spark):
    canonical_rows = {}
    for row in sorted(
        _make_corpus(), key=lambda row: (-len(row[1] or ""), nulls_last_key(row[0]))
    ):
        canonical_rows.setdefault(b"".join(split(row[1])), row)
    docs = frame(spark, _make_corpus())
    deduped_df = drop_exact_copies(docs)
    assert deduped_df.dtypes == docs.dtypes and collect_row_counts(
        deduped_df, "doc_id", "text"
    ) == Counter(canonical_rows.values())


def test_avoids_shuffling_unique_texts_when_duplicates_are_few(spark):
    deduped_df = drop_exact_copies(
        frame(spark, [(n, generate_text(n % 90, 5)) for n in range(100)]).checkpoint()
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(deduped_df)
    assert collect_row_counts(deduped_df, "doc_id") == Counter((n,) for n in range(90))


def test_empty_input_returns_no_rows(spark):
    assert find_exact_copies(frame(spark, [])).collect() == []
