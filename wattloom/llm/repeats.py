"""Partition candidate duplicate passages into shards of bounded size and remove the confirmed duplicates.

1. Every window is fingerprinted by winnowing. Equal windows have equal fingerprints, so a window whose fingerprint
   occurs only once in the corpus is unique.
2. Every other fingerprint is assigned one bucket (``home``): the minimum id of the segments it occurs in. Consecutive
   windows with the same bucket are shuffled as one passage, so all occurrences of a window are co-located and a long
   duplicate is shuffled about once.
3. An index over a shard's passages identifies exactly equal windows; all but the earliest are duplicates.
4. A bucket too large for one shard is salted across several. Windows that are not duplicates within their shard are
   repartitioned in another pass, with far fewer passages and shards, until no bucket is split.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm import arrays
from wattloom.llm.blocks import BlockStore, deliver, map_groups_balanced, unpack_table
from wattloom.llm.corpus import MAX_DOC_ID, select_keyed_docs
from wattloom.llm.exchange import count_hashes
from wattloom.llm.staging import phase, compute_partition_count, store
from wattloom.llm.tokens import ByteTokens, WordTokens, build_list_array
from wattloom.operators.frames import aggregate, stack
from wattloom.operators.joins import lookup_join

SHARD_BYTES = 1 << 19

# Approximate size of a document segment. Segmenting spreads a long document over many buckets.
_SITE_BYTES = 1 << 14
# Per-passage overhead added to the text size, which also caps the number of rows in a shard.
_PASSAGE_BYTES = 256
# Each pass splits a bucket across at most this fraction of the previous pass's shard count.
_SHRINKAGE = 1 / 16

# A passage is a run of windows starting at token offset `first` of the document at `row` in block `origin`.
_PASSAGE_SCHEMA = (
    "origin long, row long, rank long, first long, windows long, text binary"
)


@dataclass(frozen=True)
class RepeatSearch:
    """Matching criteria and index function for a duplicate passage search.

    ``index(tokens, width)`` assigns an id to the window at every position so that windows share an id if and only if
    they are equal; it may assign -1 to unique windows. ``gram`` is the fingerprint n-gram size and only affects cost.
    """

    units: type[ByteTokens] | type[WordTokens]
    width: int
    gram: int
    index: Callable[..., np.ndarray]
    within_documents: bool
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if not 1 <= self.gram <= self.width:
            raise ValueError(
                "a window must hold at least one unit, and its fingerprinted gram"
            )

    def scan(self, ngram_size: int, block_id: int, rows: pa.Table) -> tuple:
        """Return a block's fingerprints, their segment ids, and a callback to extract passages given their buckets."""
        if "origin" not in rows.column_names:
            locations = {
                "origin": np.full(len(rows), block_id),
                "row": np.arange(len(rows)),
                "first": np.full(len(rows), 0),
            }
            rows = pa.table(
                locations
                | {"rank": rows["doc_id"].fill_null(MAX_DOC_ID), "text": rows["text"]}
            )
        tokens = self.units(rows["text"])
        fingerprints, starts, num_windows = arrays.winnow(
            tokens.codes(), tokens.bounds, ngram_size, self.width
        )
        row_ids = np.searchsorted(tokens.bounds, starts, "right") - 1
        segment_starts = starts - (starts - tokens.bounds[row_ids]) % (
            _SITE_BYTES // tokens.typical_size
        )
        segment_ids = arrays.top_bits(
            arrays.mix64(arrays.mix64(segment_starts) + np.uint64(block_id)), 32
        )

        def extract_passages(counts: np.ndarray, buckets: np.ndarray) -> dict:
            buckets = np.where(counts > 1, buckets, -1)
            first_idx, lengths = arrays.find_runs(buckets, segment_starts)
            first_idx, last_idx = (
                first_idx[buckets[first_idx] >= 0],
                (first_idx + lengths - 1)[buckets[first_idx] >= 0],
            )
            window_counts = starts[last_idx] + num_windows[last_idx] - starts[first_idx]
            text = tokens.excerpts(
                starts[first_idx], starts[first_idx] + window_counts + self.width - 1
            )
            return _locate_window_runs(
                rows, tokens.bounds, starts[first_idx], window_counts
            ) | {"home": buckets[first_idx], "text": text}

        return fingerprints, segment_ids, extract_passages

    def judge(self, _: int, rows: pa.Table) -> pa.Table:
        """Return a shard's runs of duplicate windows, plus the unresolved runs of split buckets with their text."""
        tokens = self.units(rows["text"])
        starts = arrays.window_starts(tokens.bounds, self.width)
        row_ids = np.repeat(np.arange(len(rows)), rows["windows"].to_numpy())
        window_ids = self.index(tokens, self.width)[starts] + 1
        ranks = rows["rank"].to_numpy()[row_ids]
        is_duplicate = ranks > arrays.min_by_group(window_ids, ranks)[window_ids]
        if self.within_documents:
            offsets = np.where(
                is_duplicate,
                MAX_DOC_ID,
                starts + (rows["first"].to_numpy() - tokens.bounds[:-1])[row_ids],
            )
            is_duplicate = (
                offsets > arrays.min_by_group(window_ids, offsets)[window_ids]
            )
        is_duplicate &= window_ids > 0

        first_idx, num_windows = arrays.find_runs(row_ids, is_duplicate)
        is_duplicate_run = is_duplicate[first_idx]
        is_unresolved = ~is_duplicate_run & rows["split"].to_numpy()[row_ids[first_idx]]
        starts = starts[first_idx]
        text = tokens.excerpts(
            starts[is_unresolved],
            (starts + num_windows + self.width - 1)[is_unresolved],
        )
        duplicates = pa.table(
            _locate_window_runs(
                rows,
                tokens.bounds,
                starts[is_duplicate_run],
                num_windows[is_duplicate_run],
            )
        )
        unresolved = pa.table(
            _locate_window_runs(
                rows, tokens.bounds, starts[is_unresolved], num_windows[is_unresolved]
            )
            | {"text": text}
        )
        return pa.concat_tables([duplicates, unresolved], promote_options="default")

    def cut_out(self, _: int, payload: bytes, duplicates: pa.Table) -> dict:
        """Remove the tokens covered by duplicate windows from a block's documents."""
        rows = unpack_table(payload)
        tokens = self.units(rows["text"])
        duplicates = duplicates.sort_by([("row", "ascending"), ("first", "ascending")])
        row_ids = duplicates["row"].to_numpy()
        starts = duplicates["first"].to_numpy()
        stops = starts + duplicates["windows"].to_numpy() + self.width - 1
        first_idx, lengths = arrays.find_runs(
            row_ids, np.cumsum(starts > np.roll(stops, 1))
        )
        row_ids = row_ids[first_idx]
        starts = starts[first_idx]
        stops = stops[first_idx + lengths - 1]
        span_bounds = np.searchsorted(row_ids, np.arange(len(rows) + 1))
        cumulative_removed = arrays.lengths_to_offsets(stops - starts)[span_bounds]
        is_removed = arrays.range_coverage_mask(
            tokens.bounds[-1],
            tokens.bounds[row_ids] + starts,
            tokens.bounds[row_ids] + stops,
        )
        return {
            "doc_id": rows["doc_id"],
            "n_units": np.diff(tokens.bounds),
            "n_removed": np.diff(cumulative_removed),
            "removed": build_list_array(span_bounds, start=starts, stop=stops),
            "kept": tokens.joined(~is_removed, tokens.bounds - cumulative_removed),
        }


def remove_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Remove duplicate passages from the documents.

    Returns ``doc_id``, ``n_units``, ``n_removed``, the maximal ``removed`` ranges and the ``kept`` bytes for each row.
    """
    corpus = BlockStore.of(
        select_keyed_docs(docs).select("doc_id", F.col("text").cast("binary"))
    )
    duplicates = []
    pending = corpus
    ngram_size = search.gram
    split_limit = 1 << 62
    while True:
        results, max_splits = _run_search_pass(search, pending, ngram_size, split_limit)
        duplicates.append(
            results.where("text IS NULL").selectExpr(
                "origin AS key", "row", "first", "windows"
            )
        )
        if max_splits == 1:
            break
        pending = BlockStore.of(results.where("text IS NOT NULL"))
        ngram_size = search.width
        split_limit = math.ceil(max_splits * _SHRINKAGE)
    schema = "doc_id long, n_units long, n_removed long, removed array<struct<start: long, stop: long>>, kept binary"
    return deliver(corpus.frame, stack(duplicates), search.cut_out, schema)


def _run_search_pass(
    search: RepeatSearch, pending: BlockStore, ngram_size: int, split_limit: int
) -> tuple[DataFrame, int]:
    """Return the duplicates (with null text) and unresolved passages, and the maximum shard count of any bucket."""
    spark = pending.frame.sparkSession
    estimated_hashes = (
        2 * pending.size / search.units.typical_size / (search.width - ngram_size + 2)
    )
    with phase(spark, "repeats") as write_result:
        passages = count_hashes(
            pending,
            estimated_hashes,
            partial(search.scan, ngram_size),
            f"home long, {_PASSAGE_SCHEMA}",
        )
        passages = store(
            passages.withColumn("size", F.length("text") + _PASSAGE_BYTES), "passages"
        )
        total_bytes = passages.agg(F.sum("size")).first()[0] or 0
        num_shards = compute_partition_count(spark, total_bytes, search.shard_bytes)
        buckets = aggregate(
            passages,
            ["home"],
            parts=f"ceil(sum(size) / {total_bytes // num_shards + 1})",
            crowd="count(*)",
        )
        skewed = store(
            buckets.withColumn("parts", F.least("parts", F.lit(split_limit))).where(
                "parts > 1"
            ),
            "homes",
        )
        (max_splits,) = skewed.agg(F.max("parts")).first()
        salt = F.pmod(
            F.xxhash64("origin", "row", "first"), F.coalesce("parts", F.lit(1))
        )
        sharded = (
            lookup_join(passages, skewed, ["home"], "left", counted_in="crowd")
            .drop("crowd")
            .withColumns(
                {
                    "key": F.pmod(F.hash("home") + salt, num_shards),
                    "split": F.col("parts").isNotNull(),
                }
            )
        )
        return (
            write_result(
                map_groups_balanced(
                    sharded.drop("home", "parts", "size"), search.judge, _PASSAGE_SCHEMA
                )
            ),
            max_splits or 1,
        )


def _locate_window_runs(
    rows: pa.Table, bounds: np.ndarray, starts: np.ndarray, num_windows: np.ndarray
) -> dict:
    """Map runs of windows from their start offsets in the passages to their locations in the corpus."""
    row_ids = np.searchsorted(bounds, starts, "right") - 1
    locations = {
        name: rows[name].to_numpy()[row_ids]
        for name in ("origin", "row", "rank", "first")
    }
    return locations | {
        "first": locations["first"] + starts - bounds[row_ids],
        "windows": num_windows,
    }
