"""Test text block batching and per-key aggregation across blocks."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from wattloom.llm import arrays
from wattloom.llm.blocks import (
    PAYLOAD_SCHEMA,
    deliver,
    rebatch_into_blocks,
    pack,
    unpack,
)
from wattloom.llm.exchange import KeyPartitioner, add, least, lookup_totals_by_key
from wattloom.operators.frames import create_local_df


@given(st.lists(st.lists(st.integers(0, 900), max_size=8), max_size=6))
def test_rebatching_preserves_rows_in_order_and_bounds_block_size(batches):
    batches = [
        pa.record_batch({"text": pa.array(["x" * size for size in sizes], pa.string())})
        for sizes in batches
    ]
    blocks = [block["text"].to_pylist() for block in rebatch_into_blocks(batches, 1000)]
    assert sum(blocks, []) == [
        text for batch in batches for text in batch["text"].to_pylist()
    ]
    assert all(block and sum(map(len, block[:-1])) < 1000 for block in blocks)


@pytest.mark.parametrize("fan_out", [3, 100], ids=["three levels", "one level"])
def test_each_block_receives_global_aggregates_for_its_keys(spark, fan_out):
    rng = np.random.default_rng(1)
    partitioner = KeyPartitioner(20, fan_out=fan_out)
    reducers = (add, least)
    keys = {
        block << 33: arrays.top_bits(arrays.mix64(rng.zipf(1.3, 10 * block)))
        for block in range(40)
    }
    rows = [
        (block, pack([hashes, np.ones_like(hashes), np.full_like(hashes, block)]))
        for block, hashes in keys.items()
    ]
    blocks_df = create_local_df(spark, rows, PAYLOAD_SCHEMA)

    def read_aggregates(_, payload, responses):
        entries = unpack(payload)
        return dict(
            zip(
                ["own", "total", "first"],
                [entries[0], *partitioner.read(responses, entries, 2, reducers)],
            )
        )

    responses = lookup_totals_by_key(
        partitioner, blocks_df, lambda _, payload: unpack(payload), reducers
    )
    actual = deliver(
        blocks_df, responses, read_aggregates, "own long, total long, first long"
    ).collect()
    totals = Counter(np.concatenate(list(keys.values())).tolist())
    first_block_by_key = {
        key: block for block in reversed(keys) for key in keys[block].tolist()
    }
    assert Counter(map(tuple, actual)) == {
        (key, total, first_block_by_key[key]): total for key, total in totals.items()
    }
