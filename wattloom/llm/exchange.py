"""Distributed aggregation and lookup of integer keys, for text blocks with hundreds of thousands of keys each.

Per-row shuffle overhead far exceeds the cost of a single value, so each block combines its entries map-side and packs
them into one row per target partition. When there are many partitions, messages pass through relay levels that combine
them again, as in a tree aggregation. This keeps rows densely packed at any corpus size and limits skew: no task
receives the same key more than about ``fan_out`` times, however frequent it is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm import arrays
from wattloom.llm.blocks import (
    MESSAGE_SCHEMA,
    PAYLOAD_SCHEMA,
    BlockStore,
    deliver,
    map_groups,
    map_payloads,
    pack,
    unpack,
    unpack_table,
)
from wattloom.llm.staging import compute_partition_count, store

FAN_OUT = 512
KEYS_PER_PARTITION = 1 << 20

# Entries are integer columns of equal length: the key columns, followed by one value column per reducer.
Columns = Sequence[np.ndarray]
EntryExtractor = Callable[[int, bytes], Columns]
# Reduces each run of values, given the start offsets of the runs.
Reducer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def add(amounts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(amounts, firsts)


def add_reals(amounts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(amounts.view(np.float64), firsts).view(np.int64)


def least(amounts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(amounts, firsts)


def by_hash(keys: Columns, count: int) -> np.ndarray:
    """Return the partition id of each key, assuming the keys are uniform hashes."""
    return (keys[0] & 0xFFFFFFFF) * count >> 32


def values_of(listed: Columns, wanted: Columns) -> Columns:
    """Look up the values of the ``wanted`` keys in the sorted entries ``listed``, returning zeros for missing keys."""
    row_indices = arrays.find_rows(listed[: len(wanted)], wanted)
    return [np.append(column, 0).take(row_indices) for column in listed[len(wanted) :]]


@dataclass(frozen=True)
class KeyPartitioner:
    """Assigns keys of ``width`` columns to ``count`` partitions using the partition function ``locate``."""

    count: int
    width: int = 1
    locate: Callable[[Columns, int], np.ndarray] = by_hash
    fan_out: int = FAN_OUT

    def read(
        self,
        answers: pa.Table,
        entries: Columns,
        values: int,
        reducers: Sequence[Reducer] = (),
    ) -> Columns:
        """Decode a block's responses and align them with the entries it requested."""
        groups = self.roughly(entries)[0]
        results = decode_messages(answers, values)[1]
        for column, local_values in zip(
            results, groups.folded(reducers)[self.width :] if reducers else ()
        ):
            column ^= local_values
        return groups.spread(results)

    def reply(
        self, sender: int, receivers: np.ndarray, entries: Columns, results: Columns
    ) -> dict:
        """Encode responses. Totals are XORed with the receiver's own values, giving mostly zeros that compress well."""
        local_values = entries[self.width :]
        return encode_messages(
            sender,
            receivers,
            [
                *map(np.bitwise_xor, results, local_values),
                *results[len(local_values) :],
            ],
        )

    def merge(self, messages: pa.Table, reducers: Sequence[Reducer]) -> Columns:
        """Reduce the messages received by a partition to one entry per key, sorted by key."""
        return self.exactly(
            decode_messages(messages, self.width + len(reducers))[1]
        ).folded(reducers)

    def exactly(self, entries: Columns) -> _KeyGroups:
        """Group entries into exactly one group per key, sorted by key."""
        return _KeyGroups(
            entries,
            self.width,
            np.argsort(arrays.encode_row_keys(entries[: self.width])),
        )

    def roughly(self, entries: Columns) -> tuple[_KeyGroups, np.ndarray]:
        """Return key groups sorted by partition, along with their partition ids.

        Uses a single fast sort, which in rare cases splits a key across groups.
        """
        keys = entries[: self.width]
        partition_ids = self.locate(keys, self.count)
        available_bits = 63 - len(partition_ids).bit_length() - self.count.bit_length()
        first_key_bits = int(keys[0].max(initial=0)).bit_length()
        prefix_bits = min(
            first_key_bits,
            available_bits if self.width == 1 else 2 * available_bits // 3,
        )
        sort_keys = (
            partition_ids << prefix_bits | keys[0] >> first_key_bits - prefix_bits
        ) << available_bits - prefix_bits
        if self.width > 1:
            sort_keys |= arrays.top_bits(
                arrays.hash_rows(keys), available_bits - prefix_bits
            )
        order, sort_keys = arrays.stable_sort(sort_keys)
        groups = _KeyGroups(entries, self.width, order)
        return groups, sort_keys.take(groups.firsts) >> available_bits


class _KeyGroups:
    """Entries ordered so that equal keys form contiguous groups."""

    def __init__(self, entries: Columns, width: int, order: np.ndarray):
        self._order = order
        self._amounts = entries[width:]
        self._keys = [column.take(order) for column in entries[:width]]
        self._is_first = arrays.run_start_mask(*self._keys)
        self.firsts = np.flatnonzero(self._is_first)

    def folded(self, reducers: Sequence[Reducer]) -> Columns:
        """Reduce each group to a single entry."""
        aggregates = [
            reducer(value_column.take(self._order), self.firsts)
            for reducer, value_column in zip(reducers, self._amounts)
        ]
        return [column.take(self.firsts) for column in self._keys] + aggregates

    def spread(self, values: Columns) -> Columns:
        """Expand per-group values to one value per entry, in the original entry order."""
        group_ids = np.empty_like(self._order)
        group_ids[self._order] = np.cumsum(self._is_first) - 1
        return [column.take(group_ids) for column in values]


def reduce_by_key(
    owners: KeyPartitioner,
    blocks: DataFrame,
    extract_entries: EntryExtractor,
    reducers: Sequence[Reducer],
    process_partition: Callable,
    schema: str,
) -> DataFrame:
    """Reduce all blocks' entries by key, then call ``process_partition`` with each partition's id and sorted entries."""
    messages = shuffle_entries(owners, blocks, extract_entries, reducers)
    return map_groups(
        messages,
        lambda partition_id, received: process_partition(
            partition_id, owners.merge(received, reducers)
        ),
        schema,
    )


def shuffle_entries(
    owners: KeyPartitioner,
    blocks: DataFrame,
    extract_entries: EntryExtractor,
    reducers: Sequence[Reducer],
) -> DataFrame:
    """Return messages that route all blocks' entries to their partitions, for :meth:`KeyPartitioner.merge`."""
    return _route_messages(owners, blocks, extract_entries, reducers)[0]


def lookup_totals_by_key(
    owners: KeyPartitioner,
    blocks: DataFrame,
    extract_entries: EntryExtractor,
    reducers: Sequence[Reducer],
) -> DataFrame:
    """Return responses that give each block the values of its keys aggregated across all blocks."""

    def respond(partition_id: int, requests: pa.Table) -> dict:
        senders, entries = decode_messages(requests, owners.width + len(reducers))
        groups = owners.exactly(entries)
        return owners.reply(
            partition_id,
            senders,
            entries,
            groups.spread(groups.folded(reducers)[owners.width :]),
        )

    requests, levels = _route_messages(owners, blocks, extract_entries, reducers)
    return _route_responses(
        owners,
        map_groups(requests, respond, MESSAGE_SCHEMA),
        levels,
        len(reducers),
        reducers,
    )


def look_up(
    owners: KeyPartitioner,
    table: DataFrame,
    values: int,
    blocks: DataFrame,
    keys_of: EntryExtractor,
    find: Callable = values_of,
) -> DataFrame:
    """Look up each block's keys in ``table`` and return responses with the first ``values`` value columns.

    The table has one row per partition, whose payload packs the sorted keys and their values. Missing keys return
    zeros. Pass ``find`` to override the default lookup function, :func:`values_of`.
    """

    def respond(partition_id: int, payload: bytes | None, requests: pa.Table) -> dict:
        senders, lookup_keys = decode_messages(requests, owners.width)
        results = np.zeros((values, len(senders)), np.int64)
        if payload is not None and len(senders):
            results = find(unpack(payload), lookup_keys)[:values]
        return encode_messages(partition_id, senders, results)

    requests, levels = _route_messages(owners, blocks, keys_of, ())
    return _route_responses(
        owners, deliver(table, requests, respond, MESSAGE_SCHEMA), levels, values, ()
    )


def count_hashes(
    corpus: BlockStore,
    expected_hashes: float,
    scan: Callable[[int, pa.Table], tuple],
    schema: str,
) -> DataFrame:
    """Compute the corpus-wide count and minimum location of every hash, and pass them back to each block.

    ``scan(key, rows)`` returns a block's uniform 63-bit hashes, their locations, and a callback that converts their
    counts and minimum locations into output rows. ``expected_hashes`` estimates the number of hashes across all blocks.
    """
    partitioner = KeyPartitioner(
        compute_partition_count(
            corpus.frame.sparkSession, expected_hashes, KEYS_PER_PARTITION
        )
    )
    reducers = (add, least)

    def extract_entries(block_id: int, payload: bytes) -> Columns:
        hashes, locations, _ = scan(block_id, unpack_table(payload))
        return [hashes, np.ones_like(hashes), locations]

    def finalize_block(
        block_id: int, payload: bytes, answers: pa.Table
    ) -> pa.Table | dict:
        hashes, locations, build_output = scan(block_id, unpack_table(payload))
        return build_output(
            *partitioner.read(
                answers, [hashes, np.ones_like(hashes), locations], 2, reducers
            )
        )

    return deliver(
        corpus.frame,
        lookup_totals_by_key(partitioner, corpus.frame, extract_entries, reducers),
        finalize_block,
        schema,
    )


def encode_messages(sender: int, receivers: np.ndarray, columns: Columns) -> dict:
    """Pack the entries into one message per receiver. The entries must be sorted by receiver."""
    run_starts, run_lengths = arrays.find_runs(receivers)
    payloads = [
        pack([column[start:stop] for column in columns])
        for start, stop in zip(run_starts, run_starts + run_lengths)
    ]
    return {
        "key": receivers[run_starts],
        "sender": np.full(len(run_starts), sender),
        "payload": payloads,
    }


def decode_messages(messages: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's sender and the ``width`` columns, sorted by sender so that responses align with requests."""
    messages = messages.sort_by("sender")
    parts = [unpack(payload) for payload in messages["payload"].to_pylist()]
    senders = np.repeat(
        messages["sender"].to_numpy(), [part.shape[1] for part in parts]
    )
    return senders, np.concatenate([np.empty((width, 0), np.int64), *parts], axis=1)


def _route_messages(
    owners: KeyPartitioner,
    blocks: DataFrame,
    extract_entries: EntryExtractor,
    reducers: Sequence[Reducer],
) -> tuple[DataFrame, list]:
    """Route entries to their partitions, returning the final messages and the stored relay levels they passed through."""

    def forward(
        extract_entries: EntryExtractor, range_size: int, sender: int, payload: bytes
    ) -> dict:
        groups, partition_ids = owners.roughly(extract_entries(sender, payload))
        # The next level has one task for each range of `range_size` partitions and each of `range_size` sender buckets.
        sender_bucket = int(arrays.mix64(np.array([sender]))[0]) % range_size
        return encode_messages(
            sender,
            partition_ids // range_size * range_size + sender_bucket,
            groups.folded(reducers),
        )

    def pack_relay(relay_id: int, messages: pa.Table) -> dict:
        senders, entries = decode_messages(messages, owners.width + len(reducers))
        return {"key": [relay_id], "payload": [pack([senders, *entries])]}

    depth = max(1, math.ceil(math.log(owners.count, owners.fan_out)))
    branching_factor = math.ceil(owners.count ** (1 / depth))
    levels = []
    for remaining_levels in range(depth - 1, 0, -1):
        messages = map_payloads(
            blocks,
            partial(forward, extract_entries, branching_factor**remaining_levels),
            MESSAGE_SCHEMA,
        )
        blocks, extract_entries = (
            store(map_groups(messages, pack_relay, PAYLOAD_SCHEMA), "relays"),
            _unpack_relayed_entries,
        )
        levels.append(blocks)
    return (
        map_payloads(blocks, partial(forward, extract_entries, 1), MESSAGE_SCHEMA),
        levels,
    )


def _route_responses(
    owners: KeyPartitioner,
    answers: DataFrame,
    levels: list,
    values: int,
    reducers: Sequence[Reducer],
) -> DataFrame:
    def forward_responses(relay_id: int, payload: bytes, received: pa.Table) -> dict:
        senders, *entries = unpack(payload)
        return owners.reply(
            relay_id, senders, entries, owners.read(received, entries, values, reducers)
        )

    for relays in reversed(levels):
        answers = deliver(relays, answers, forward_responses, MESSAGE_SCHEMA)
    return answers


def _unpack_relayed_entries(_: int, payload: bytes) -> Columns:
    return unpack(payload)[1:]
