"""Test rendezvous sharding: weighted distribution, minimal data movement and contiguous slots."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.llm.corpora import (
    collect_row_counts,
    frame,
    make_edge_case_rows,
    get_executed_plan,
)
from wattloom.llm.sharding import assign_shards, assign_shard, write_shards

ROWS = [
    *((n, f"text {n % 7}") for n in range(300)),
    *[(5, "again")] * 150,
    *make_edge_case_rows(),
]


def _measure_shard_movement(spark, old_shards, new_shards) -> Counter:
    df = spark.range(40_000).select(
        assign_shard("id", old_shards).alias("old"),
        assign_shard("id", new_shards).alias("new"),
    )
    return Counter(
        {
            (old, new): count / 40_000
            for old, new, count in df.groupBy("old", "new").count().collect()
        }
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    assert _measure_shard_movement(spark, [1, 2, 0, 5], [1, 2, 0, 5]) == approx(
        {(0, 0): 1 / 8, (1, 1): 2 / 8, (3, 3): 5 / 8}, abs=0.01
    )


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    moved = {
        move: share
        for move, share in _measure_shard_movement(spark, 16, 17).items()
        if move[0] != move[1]
    }
    assert {new for _, new in moved} == {16} and sum(moved.values()) == approx(
        1 / 17, abs=0.005
    )


def test_removing_shard_reassigns_only_its_records(spark):
    assert {
        old
        for old, new in _measure_shard_movement(spark, 4, [1, 0, 1, 1])
        if old != new
    } == {1}


@pytest.mark.parametrize("spread_over", [10_000, 20])
def test_assigns_unique_contiguous_slots_to_all_rows(spark, spread_over):
    sharded_df = assign_shards(frame(spark, ROWS), 4, spread_over=spread_over)
    slots_by_shard = defaultdict(list)
    assignments = set()
    for row in sharded_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        assignments.add((row.doc_id, row.shard))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    ) and len(assignments) == len(dict(assignments))
    assert collect_row_counts(sharded_df, "doc_id", "text", "`a.b`") == Counter(
        (*row, "extra") for row in ROWS
    )
    assert not any(
        node in get_executed_plan(sharded_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )


def test_sharding_is_deterministic_and_files_are_sorted_by_slot(spark, tmp_path):
    first_df, second_df = (
        assign_shards(frame(spark, ROWS, partitions=n_partitions), 3)
        for n_partitions in (2, 5)
    )
    assert collect_row_counts(
        first_df, "doc_id", "text", "shard", "slot"
    ) == collect_row_counts(second_df, "doc_id", "text", "shard", "slot")
    write_shards(first_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(first_df.where("shard = 1").count()))


@pytest.mark.parametrize("weights", [0, [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shard("doc_id", weights)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(frame(spark, [])).collect() == []
