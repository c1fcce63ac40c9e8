"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013)."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm import arrays
from wattloom.llm.blocks import (
    MESSAGE_SCHEMA,
    deliver,
    map_groups,
    map_payloads,
    pack,
    unpack,
)
from wattloom.llm.corpus import MAX_DOC_ID, filter_and_deduplicate, select_keyed_docs
from wattloom.llm.exchange import KEYS_PER_PARTITION
from wattloom.llm.staging import phase, compute_partition_count, store
from wattloom.operators.frames import stack
from wattloom.operators.joins import lookup_join

WHITESPACE = " \t\n\x0b\x0c\r"

# Duplicate candidates are flagged in bitmap slots of 64 rows. At most this many slots (32 MB) are broadcast at a time.
SLOTS_PER_BROADCAST = 1 << 21

_ROWS_PER_SENDER = 1 << 20
# Golomb header fields: number of gaps, bits per remainder, first value.
_HEADER_FORMAT = "<IBQ"


def find_exact_copies(
    docs: DataFrame, precision: int = 10, broadcast_slots: int = SLOTS_PER_BROADCAST
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, and select the row to keep from each group.

    Each partition sends its distinct fingerprints, sorted and Golomb-coded, to the partitions that own their ranges.
    It receives one bit per fingerprint indicating whether another sender also has it. Only the texts of duplicate
    candidates are shuffled for byte comparison. The false positive rate for unique texts is about one in
    ``2 ** precision``. Groups are partially aggregated before the shuffle, and very large groups are salted when the
    result is joined back to their rows.

    Returns the key ``doc``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    whitespace) for every row. The longest original text is kept, with ties broken by smallest id, nulls last.
    Duplicate rows all count towards the group size, and exactly one row per group is kept. Null, empty and blank texts
    are equal. Long texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    with phase(docs.sparkSession, "copies") as store_result:
        texts = select_keyed_docs(docs).withColumns(
            {"length": F.char_length("text"), "text": _remove_whitespace("text")}
        )
        texts = texts.withColumns(
            {"text_sha256": F.sha2("text", 256), "row": F.monotonically_increasing_id()}
        )
        texts = store(texts, "texts")
        candidates = _select_candidates(
            texts,
            store(_build_candidate_bitmaps(texts, precision), "bitmaps"),
            broadcast_slots,
        )
        sort_key = F.struct(
            -F.col("length"), F.coalesce("doc_id", F.lit(MAX_DOC_ID)), "row", "doc_id"
        )
        groups = candidates.groupBy("text_sha256", "text").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("size")
        )
        groups = store(
            groups.where("size > 1").withColumnRenamed("text", "group_text"), "groups"
        )
        duplicates = lookup_join(
            candidates, groups, ["text_sha256"], "inner", counted_in="size"
        )
        duplicates = duplicates.where("text = group_text").select("row", "best", "size")
        return store_result(
            texts.join(duplicates, "row", "left").selectExpr(
                "doc",
                "doc_id",
                "IF(best IS NULL, doc_id, best.doc_id) AS keep_id",
                "coalesce(size, 1) AS group_size",
                "best IS NULL OR best.row = row AS kept",
                "text_sha256",
            )
        )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, returning the one row per group that :func:`find_exact_copies` keeps, unchanged."""
    return filter_and_deduplicate(docs, find_exact_copies)


def golomb_encode(values: np.ndarray) -> bytes:
    """Encode the gaps between sorted integers using a power-of-two divisor: remainders first, then unary quotients."""
    gaps = np.diff(values)
    remainder_bits = (
        max(0, round(math.log2(math.log(2) * max(gaps.mean(), 1)))) if len(gaps) else 0
    )
    remainders = (gaps[:, None] >> np.arange(remainder_bits) & 1).astype(np.uint8)
    offsets = arrays.lengths_to_offsets((gaps >> remainder_bits) + 1)
    quotients = np.zeros(offsets[-1], np.uint8)
    quotients[offsets[1:] - 1] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(gaps), remainder_bits, values[0])
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def golomb_decode(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`golomb_encode` back into sorted integers."""
    num_gaps, remainder_bits, first_value = struct.unpack_from(_HEADER_FORMAT, encoded)
    stream = np.unpackbits(
        np.frombuffer(encoded, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
    )
    remainders = stream[: num_gaps * remainder_bits].reshape(
        num_gaps, remainder_bits
    ) @ (1 << np.arange(remainder_bits))
    quotients = (
        np.diff(np.flatnonzero(stream[num_gaps * remainder_bits :]), prepend=-1) - 1
    )
    return first_value + arrays.lengths_to_offsets(
        quotients << remainder_bits | remainders
    )


def _remove_whitespace(text_col: str) -> Column:
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, F.col(text_col)
    ).cast("binary")


def _build_candidate_bitmaps(texts: DataFrame, precision: int) -> DataFrame:
    """Exchange fingerprints and flag each candidate by setting bit ``row % 64`` of ``bits`` in ``slot`` ``row DIV 64``."""
    num_rows = texts.count()
    fingerprint_bits = min(60, num_rows.bit_length() + precision)
    per_owner = -(
        -(1 << fingerprint_bits)
        // compute_partition_count(texts.sparkSession, num_rows, KEYS_PER_PARTITION)
    )
    fingerprint_expr = f"shiftright(bigint(conv(substr(text_sha256, 1, 15), 16, 10)), {60 - fingerprint_bits}) AS fingerprint"
    senders = store(
        texts.selectExpr(fingerprint_expr, "row").mapInArrow(
            _sort_fingerprints, "key long, payload binary"
        ),
        "senders",
    )
    bitmaps = map_groups(
        map_payloads(senders, partial(_send_fingerprints, per_owner), MESSAGE_SCHEMA),
        _reply_with_duplicate_flags,
        MESSAGE_SCHEMA,
    )
    candidates = deliver(
        senders, bitmaps, partial(_decode_candidate_rows, per_owner), "row long"
    )
    return candidates.groupBy(F.expr("row DIV 64 AS slot")).agg(
        F.expr("bit_or(shiftleft(1L, int(row % 64))) AS bits")
    )


def _sort_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's fingerprints and row ids in packed chunks of bounded size, each sorted by fingerprint."""

    def sort_and_pack(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        fingerprints, row_ids = (
            column.to_numpy()
            for column in pa.Table.from_batches(buffer).sort_by("fingerprint")
        )
        return pa.record_batch(
            {"key": [row_ids.min()], "payload": [pack([fingerprints, row_ids])]}
        )

    buffer, num_rows = [], 0
    for batch in batches:
        buffer, num_rows = [*buffer, batch], num_rows + len(batch)
        if num_rows >= _ROWS_PER_SENDER:
            yield sort_and_pack(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield sort_and_pack(buffer)


def _send_fingerprints(per_owner: int, sender: int, payload: bytes) -> dict:
    fingerprints = unpack(payload)[0]
    fingerprints = fingerprints[arrays.run_start_mask(fingerprints)]
    run_starts = arrays.find_runs(fingerprints // per_owner)[0]
    encoded_parts = [
        golomb_encode(part) for part in np.split(fingerprints, run_starts[1:])
    ]
    return {
        "key": fingerprints[run_starts] // per_owner,
        "sender": np.full(len(encoded_parts), sender),
        "payload": encoded_parts,
    }


def _reply_with_duplicate_flags(owner: int, messages: pa.Table) -> dict:
    parts = [golomb_decode(encoded.as_py()) for encoded in messages["payload"]]
    group_ids = arrays.distinct(np.concatenate(parts))[1]
    duplicate_flags = np.split(
        np.bincount(group_ids)[group_ids] > 1,
        np.cumsum([len(part) for part in parts])[:-1],
    )
    bitmaps = [np.packbits(flags).tobytes() for flags in duplicate_flags]
    return {
        "key": messages["sender"],
        "sender": np.full(len(parts), owner),
        "payload": bitmaps,
    }


def _decode_candidate_rows(
    per_owner: int, _: int, payload: bytes, bitmaps: pa.Table
) -> dict:
    fingerprints, row_ids = unpack(payload)
    run_starts, run_lengths = arrays.find_runs(fingerprints)
    responses = zip(
        arrays.find_runs(fingerprints[run_starts] // per_owner)[1],
        bitmaps.sort_by("sender")["payload"].to_pylist(),
    )
    flags = [
        np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count)
        for count, bitmap in responses
    ]
    return {
        "row": row_ids[
            np.repeat(np.concatenate(flags).view(bool) | (run_lengths > 1), run_lengths)
        ]
    }


def _select_candidates(
    texts: DataFrame, slots: DataFrame, broadcast_slots: int
) -> DataFrame:
    """Select candidate rows without shuffling them, by broadcasting the bitmaps for one row range at a time."""
    num_ranges = max(1, math.ceil(2 * slots.count() / broadcast_slots))
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    # This relative error keeps each range below twice its target number of slots.
    boundaries = (
        sorted(
            {
                int(quantile)
                for quantile in slots.approxQuantile(
                    "slot", probabilities, 0.25 / num_ranges
                )
            }
        )
        if probabilities
        else []
    )
    candidate_dfs = []
    for low, high in zip([0, *boundaries], [*boundaries, MAX_DOC_ID // 64]):
        rows = texts.where(f"row >= {64 * low} AND row < {64 * high}").withColumn(
            "slot", F.expr("row DIV 64")
        )
        joined = rows.join(
            F.broadcast(slots.where(f"slot >= {low} AND slot < {high}")), "slot"
        )
        candidate_dfs.append(
            store(
                joined.where("getbit(bits, int(row % 64)) = 1").select(texts.columns),
                "suspects",
            )
        )
    return stack(candidate_dfs)
