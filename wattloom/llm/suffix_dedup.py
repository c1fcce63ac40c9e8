"""Substring deduplication by merging Burrows-Wheeler transforms (BWTs).

The merge uses the interleave refinement algorithm of Holt and McMillan (2014). Following Egidi and Manzini (2017), the
longest common prefix (LCP) of two adjacent rows is derived from the pass in which they first differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wattloom.llm import arrays
from wattloom.llm.repeats import SHARD_BYTES, RepeatSearch, remove_repeats
from wattloom.llm.tokens import ByteTokens

# Approximate number of symbols per BWT. Suffixes are sorted in chunks of this size so that they fit in the CPU cache.
_TRANSFORM_SYMBOLS = 1 << 15
_TERMINATOR = 0


class BurrowsWheelerTransform(NamedTuple):
    """The BWT of terminated texts: the suffix array and the symbol preceding each suffix."""

    suffixes: np.ndarray
    preceding: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every ``min_bytes``-byte window that also occurs under a smaller id or starts earlier in the same text.

    Candidate duplicate passages are co-located (see :mod:`~wattloom.llm.repeats`) and their BWTs are merged.
    Duplicates are the suffix array intervals with a common prefix of at least ``min_bytes``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` half-open byte ranges and the ``kept`` bytes for
    every row. ``kept`` is binary because a removal may split a multi-byte character. Null texts are treated as empty
    and null ids sort last. Rows sharing an id count as one document in which equal offsets tie, so duplicate rows get
    the same result. Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    search = RepeatSearch(
        ByteTokens,
        min_bytes,
        max(1, min_bytes * 2 // 5),
        repeated_intervals,
        True,
        shard_bytes,
    )
    return remove_repeats(docs, search).withColumnRenamed("n_units", "n_bytes")


def transform(symbols: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of terminated texts by prefix doubling. Terminators sort first, in text order."""
    is_terminator = symbols == _TERMINATOR
    ranks = (
        np.where(is_terminator, np.cumsum(is_terminator), symbols + is_terminator.sum())
        - 1
    )
    depth = 1
    while True:
        suffixes, keys = arrays.stable_sort(
            ranks * (ranks.max() + 1) + np.roll(ranks, -depth)
        )
        is_run_start = arrays.run_start_mask(keys)
        if is_run_start.all():
            return BurrowsWheelerTransform(suffixes, symbols[suffixes - 1])
        ranks[suffixes] = np.cumsum(is_run_start) - 1
        depth *= 2


def merge(
    bwts: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Interleave the rows of several BWTs so that they are sorted by their first ``depth`` symbols.

    Each pass stable-sorts the rows by their preceding symbols, which extends the sorted prefix by that many symbols.
    The stride is the number of symbols that fit in a machine word. Returns the global row indices in merged order,
    each row's LCP with the previous row (rounded down to a multiple of the stride), and the stride.
    """
    offsets = arrays.lengths_to_offsets([len(bwt.preceding) for bwt in bwts])
    preceding = np.concatenate([bwt.preceding for bwt in bwts])
    rows = np.arange(len(preceding), dtype=np.int32)
    last_to_first = np.empty_like(rows)
    rows_by_symbol = [
        arrays.stable_sort(bwt.preceding)[0] + offset
        for bwt, offset in zip(bwts, offsets)
    ]
    last_to_first[np.concatenate(rows_by_symbol)] = rows

    symbol_bits = int(preceding.max()).bit_length() or 1
    stride = min(depth, (63 - len(rows).bit_length()) // symbol_bits)
    context = np.zeros(len(rows), np.int64)
    strided_lf = rows
    for step in range(stride):
        context |= preceding.take(strided_lf) << step * symbol_bits
        strided_lf = last_to_first.take(strided_lf)

    interval_ids, matched_passes = np.zeros((2, len(rows)), np.int32)
    for _ in range(0, depth, stride):
        order, prefixes = arrays.stable_sort(context.take(rows))
        rows = strided_lf.take(rows).take(order)
        is_interval_start = arrays.run_start_mask(prefixes, interval_ids.take(order))
        interval_ids = np.cumsum(is_interval_start, dtype=np.int32)
        matched_passes += ~is_interval_start
    return rows, matched_passes * stride, stride


def build_suffix_and_lcp_arrays(
    symbols: np.ndarray, depth: int, transform_symbols: int = _TRANSFORM_SYMBOLS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of terminated texts, both accurate up to ``depth`` symbols."""
    ends = np.flatnonzero(symbols == _TERMINATOR)
    starts = np.concatenate(([0], ends[:-1] + 1))
    chunk_offsets = starts[arrays.run_start_mask(starts // transform_symbols)]
    bwts = [transform(chunk) for chunk in np.split(symbols, chunk_offsets[1:])]
    rows, lcp, stride = merge(bwts, depth)
    suffixes = np.concatenate(
        [bwt.suffixes + offset for bwt, offset in zip(bwts, chunk_offsets)]
    ).take(rows)

    prev_suffixes = np.roll(suffixes, 1)
    symbols_u16 = symbols.astype(np.uint16)
    for _ in range(stride - 1):
        lcp += symbols_u16.take(suffixes + lcp, mode="clip") == symbols_u16.take(
            prev_suffixes + lcp, mode="clip"
        )
    suffix_lengths = np.repeat(ends, ends - starts + 1).take(suffixes) - suffixes
    return suffixes, np.minimum(np.minimum(lcp, suffix_lengths), depth)


def repeated_intervals(passages: ByteTokens, width: int) -> np.ndarray:
    """Return an interval id per position, shared by suffixes whose first ``width`` bytes match.

    Identical passages are deduplicated before the BWT is computed.
    """
    encoded = passages.joined(slice(None), passages.bounds).dictionary_encode()
    texts = ByteTokens(encoded.dictionary)
    text_ids = encoded.indices.to_numpy()
    alphabet = np.cumsum(np.bincount(texts.data) > 0)
    suffixes, lcp = build_suffix_and_lcp_arrays(
        np.insert(alphabet[texts.data], texts.bounds[1:], _TERMINATOR), width
    )
    interval_ids = np.empty_like(suffixes)
    interval_ids[suffixes] = np.cumsum(lcp < width)
    return interval_ids[
        arrays.concat_ranges(
            texts.bounds[text_ids] + text_ids, np.diff(passages.bounds)
        )
    ]
