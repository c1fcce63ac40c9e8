"""NumPy helpers used within Spark tasks: hashing, run detection, ranges and grouping."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_ODD = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

# Windows per winnowing batch, sized so that the working arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to uniform unsigned 64-bit hashes using SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(_ODD)
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def top_bits(hashes: np.ndarray, num_bits: int = 63) -> np.ndarray:
    """Return the high bits of unsigned hashes as signed integers, which Spark can store."""
    return (hashes >> np.uint64(64 - num_bits)).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, in key order, and the inverse indices."""
    order = np.argsort(keys)
    is_new = run_start_mask(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_new) - 1
    return order[is_new], inverse


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum integer value per group. Group IDs start at 0."""
    minima = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minima, group_ids, values)
    return minima


def encode_row_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row of non-negative integers as a single integer key that preserves order and equality."""

    def radix(values: np.ndarray) -> int:
        return int(values.max(initial=0)) + 1

    def dense_rank(values: np.ndarray) -> np.ndarray:
        if radix(values) > 8 * len(values):
            return distinct(values)[1]
        is_present = np.zeros(radix(values), bool)
        is_present[values] = True
        rank_lookup = np.empty(len(is_present), np.int64)
        distinct_values = np.flatnonzero(is_present)
        rank_lookup[distinct_values] = np.arange(len(distinct_values))
        return rank_lookup.take(values)

    keys = (
        dense_rank(columns[0])
        if math.prod(map(radix, columns)) >= 1 << 63
        else columns[0]
    )
    for column in columns[1:]:
        while radix(keys) * radix(column) >= 1 << 63:
            keys, column = (
                (dense_rank(keys), column)
                if radix(keys) > radix(column)
                else (keys, dense_rank(column))
            )
        keys = keys * radix(column) + column
    return keys


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a fast hash of each row of 64-bit integers. Only the high bits are well distributed."""
    hashes = columns[0].view(np.uint64) * np.uint64(_ODD)
    for column in columns[1:]:
        hashes ^= column.view(np.uint64)
        hashes *= np.uint64(_FIRST_MULTIPLIER)
    return hashes


def find_rows(
    sorted_rows: Sequence[np.ndarray], query_rows: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the index of each query row in ``sorted_rows``, or -1 if it is not found."""
    keys = encode_row_keys(
        [np.concatenate(column_pair) for column_pair in zip(sorted_rows, query_rows)]
    )
    sorted_rows, query_rows = np.split(keys, [len(sorted_rows[0])])
    indices = np.searchsorted(sorted_rows, query_rows)
    return np.where(np.append(sorted_rows, -1).take(indices) == query_rows, indices, -1)


def stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and sorted keys. Sorting keys with indices in their low bits is faster than ``argsort``."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, packed >> index_bits


def range_coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by the half-open ranges, which may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, stops, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of every sliding window of ``width`` elements that fits within one segment."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def hash_ngrams(codes: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial hash of every n-gram of codes by repeatedly doubling the hashed length."""
    if len(codes) < n:
        return np.empty(0, np.uint64)
    unigram_hashes = mix64(codes)
    hashes, length = unigram_hashes, 1
    for bit in f"{n:b}"[1:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(_ODD, length, 1 << 64)) + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_ODD) + unigram_hashes[length:]
            length += 1
    return hashes


def winnow(
    codes: np.ndarray, offsets: np.ndarray, n: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint each window of ``width`` codes within a segment by its minimum n-gram hash.

    Equal windows get equal fingerprints regardless of position. Consecutive windows that select the same n-gram form
    a run. Return each run's fingerprint, first window and window count.
    """
    run_starts = [np.empty(0, np.int64)]
    fingerprints = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(codes) - width + 1, _WINDOW_BATCH_SIZE):
        hashes = hash_ngrams(
            codes[batch_start : batch_start + _WINDOW_BATCH_SIZE + width - 1], n
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, width - n + 1 - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        batch_run_starts = np.flatnonzero(run_start_mask(minima))
        run_starts.append(batch_start + batch_run_starts)
        fingerprints.append(hashes[minima[batch_run_starts] & _POSITION_MASK])
    run_starts = np.concatenate(run_starts)
    fingerprints = np.concatenate(fingerprints)

    has_window = np.diff(offsets) >= width
    lower_bounds = offsets[:-1][has_window]
    upper_bounds = offsets[1:][has_window] - width + 1
    first_runs = np.searchsorted(run_starts, lower_bounds, "right") - 1
    run_counts = np.searchsorted(run_starts, upper_bounds) - first_runs
    run_ids = concat_ranges(first_runs, run_counts)
    starts = np.maximum(run_starts[run_ids], np.repeat(lower_bounds, run_counts))
    stops = np.minimum(
        np.append(run_starts[1:], len(codes))[run_ids],
        np.repeat(upper_bounds, run_counts),
    )
    return top_bits(mix64(fingerprints[run_ids])), starts, stops - starts
