"""Test source mixing by fair queueing: hand-computed targets and source proportions in every stream prefix."""

from __future__ import annotations

from collections import Counter
from itertools import cycle

import pytest
from pytest import approx

from tests.llm.corpora import (
    collect_row_counts,
    frame,
    make_edge_case_rows,
    generate_text,
    split,
)
from wattloom.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string"

# Named sources of 300, 3,000 and 1,200 words, plus 1,500 words with a null source. Each document has ten words.
SOURCES = ["B"] * 30 + ["a"] * 300 + ["é"] * 120 + [None] * 150
ROWS = [(n, generate_text(n, 10), source) for n, source in enumerate(SOURCES)]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(frame(spark, ROWS, SCHEMA), (3, 1, 2), budget=1.5, max_epochs=2)


def test_redistributes_excess_budget_from_capped_sources(mix):
    # Of the 9,000-word budget, B is capped at 600, null at 3,000 and é at 2,400, which leaves 3,000 for a.
    source_totals = (
        mix.taken().groupBy("source", "source_size", "target").sum("taken").collect()
    )
    assert {row.source: row[1:] for row in source_totals} == {
        "B": approx((300, 600, 600)),
        "a": approx((3000, 3000, 3000)),
        "é": approx((1200, 2400, 2400)),
        None: approx((1500, 3000, 3000)),
    }


def test_every_stream_prefix_matches_target_proportions(mix):
    stream = mix.documents("epoch", "position").orderBy("position").collect()
    source_counts = Counter()
    assert [row.position for row in stream] == list(range(0, 9000, 10))
    for count, row in enumerate(stream, 1):
        source_counts[row.source] += 1
        assert all(
            abs(source_counts[name] - count * share / 90) <= 2
            for name, share in [("B", 6), ("a", 30), ("é", 24)]
        )
    first_ids, second_ids = (
        [row.doc_id for row in stream if row.source == "B" and row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert (
        sorted(first_ids) == sorted(second_ids) == list(range(30))
        and first_ids != second_ids
    )


def test_sampling_with_named_weights_is_independent_of_partitioning(spark):
    runs = [
        mix_sources(
            frame(spark, ROWS, SCHEMA, n_partitions), {"a": 1, None: 2}, 0.25
        ).taken()
        for n_partitions in (2, 5)
    ]
    assert collect_row_counts(runs[0], "doc_id", "taken") == collect_row_counts(
        runs[1], "doc_id", "taken"
    )
    assert collect_row_counts(runs[0].where("taken > 0"), "source", "taken") == {
        ("a", 10): 50,
        (None, 10): 100,
    }


def test_full_budget_preserves_all_edge_case_rows(spark):
    rows = [(*row, [None, "x"][bool(row[1])]) for row in make_edge_case_rows()]
    docs_df = frame(spark, rows, SCHEMA)
    mixture = mix_sources(docs_df, (1,))
    assert mixture.documents().columns == docs_df.columns
    assert collect_row_counts(
        mixture.documents(), "doc_id", "text", "source"
    ) == Counter(rows)
    assert collect_row_counts(mixture.taken(), "doc_id", "size", "taken") == Counter(
        (n, *[len(split(text))] * 2) for n, text, _ in rows
    )


def test_weights_cycle_over_sorted_sources_and_targets_follow_water_filling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, "w " * (1 + n * n % 97), f"host{n}") for n in range(500)]
    results = (
        mix_sources(frame(session, rows, SCHEMA), (3, 1, 2), budget=1.9, max_epochs=2)
        .taken()
        .collect()
    )
    weighted_rows = list(
        zip(sorted(results, key=lambda row: row.source), cycle((3, 1, 2)))
    )
    target_per_weight = max(row.target / weight for row, weight in weighted_rows)
    assert all(
        row.target == approx(min(2 * row.size, weight * target_per_weight))
        for row, weight in weighted_rows
    )
    assert sum(row.target for row in results) == approx(
        1.9 * sum(row.size for row in results)
    )


def test_empty_documents_use_their_source_sampling_rate(spark):
    rows = [
        (n, "two words" if n < 2 else None, "a" if n < 1000 else "b")
        for n in range(1100)
    ]
    mixed_df = mix_sources(
        frame(spark, rows, SCHEMA), {"a": 1, "b": 1}, budget=1.5, max_epochs=2
    ).documents()
    expected = {
        ("a", "two words"): 3,
        ("a", None): approx(1500, abs=60),
        ("b", None): 100,
    }
    assert dict(collect_row_counts(mixed_df, "source", "text")) == expected


def test_empty_input_returns_no_rows(spark):
    mixture = mix_sources(frame(spark, [], SCHEMA), (3, 1, 2))
    assert mixture.documents().collect() == mixture.taken().collect() == []
