"""Test operators under data skew, as at scale: broadcast joins are off and one group holds a third of the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import collect_row_counts, frame, generate_text
from wattloom import llm
from wattloom.operators import joins

DUPLICATE_TEXT = generate_text(1, 60)

# Ids 0-99 are duplicates from a single source, 100-199 have null text, and the rest are unique.
ROWS = [
    (
        n,
        [DUPLICATE_TEXT, None, generate_text(n, 60)][n // 100],
        "hot" if n < 100 else f"s{n}",
    )
    for n in range(300)
]


@pytest.fixture
def docs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return frame(session, ROWS, "doc_id long, text string, source string", partitions=8)


@pytest.fixture(autouse=True)
def no_task_joins_most_of_a_group(monkeypatch):
    """Salt join keys at ten rows per split and check the maximum rows per key in any salted join task."""
    salted_join = joins.salted_join
    max_row_counts = []

    def salted_join_spy(facts, lookup, keys, how, **kwargs):
        joined_df = salted_join(facts, lookup, keys, how, rows_per_split=10, **kwargs)
        task_counts_df = (
            joined_df.withColumn("_task", F.spark_partition_id())
            .groupBy(*keys, "_task")
            .count()
        )
        max_row_counts.append(task_counts_df.agg(F.max("count")).first()[0] or 0)
        return joined_df

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    yield
    assert 0 < max(max_row_counts) < 70


def test_exact_duplicates(docs):
    actual = collect_row_counts(llm.find_exact_copies(docs), "keep_id", "group_size")
    assert actual == {(0, 100): 100, (100, 100): 100} | {
        (n, 1): 1 for n in range(200, 300)
    }


def test_near_duplicates(docs):
    actual = collect_row_counts(llm.find_near_copies(docs), "doc_id", "component_id")
    assert actual == Counter((n, n if n >= 100 else 0) for n in range(300))


def test_repeated_phrases(docs):
    actual = collect_row_counts(
        llm.remove_repeated_phrases(docs, shard_bytes=20_000), "doc_id", "n_removed"
    )
    assert actual == Counter((n, 60 if 0 < n < 100 else 0) for n in range(300))


def test_contamination(docs):
    benchmark_df = frame(
        docs.sparkSession, [(1, DUPLICATE_TEXT)], "item_id long, text string"
    )
    actual = collect_row_counts(
        llm.find_contamination(docs, benchmark_df), "doc_id < 100", "n_hit"
    )
    assert actual == {(True, 60): 100, (False, 0): 200}


def test_mixing(docs):
    actual = collect_row_counts(
        llm.mix_sources(docs, {"hot": 1}, budget=0.25).taken(),
        "source = 'hot'",
        "taken",
    )
    assert actual == {(True, 60): 50, (True, 0): 50, (False, 0): 200}


def test_sharding(docs):
    sharded_df = llm.assign_shards(docs.select("text"), 1, key="text", spread_over=10)
    assert collect_row_counts(sharded_df, "slot") == Counter(
        (slot,) for slot in range(300)
    )
