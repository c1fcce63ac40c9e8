"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm import arrays
from wattloom.llm.blocks import map_text_blocks
from wattloom.llm.corpus import KEY_TYPE, select_keyed_docs, text_or_empty, exclude_docs
from wattloom.llm.staging import phase, store
from wattloom.llm.tokens import LETTERS_AND_DIGITS, WordTokens, build_list_array
from wattloom.operators.joins import lookup_join

# A fingerprint span covers the consecutive `width`-word windows, starting at word `first`, that selected the same n-gram.
_SPANS_SCHEMA = "n_words long, stretches array<struct<fingerprint: long, width: int, first: int, passage: binary>>"

_FILTER_BITS_PER_KEY = 256
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 31)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words of a benchmark item, or of the whole item if it is shorter.

    Both sides keep the minimum hash of ``gram`` words in each window, so matching windows always share a fingerprint.
    After a join on fingerprint, each candidate is expanded to the windows that selected it, and these are compared
    word for word. A Bloom filter of at most 32 MB prunes non-matching fingerprints before the join. The join supports
    a benchmark of any size, and is salted if the benchmark is too large to broadcast. Words are runs of digits,
    letters and non-ASCII characters, with A-Z lowercased.

    Returns the key ``doc``, ``doc_id``, ``n_words``, ``n_hit``, the half-open word ranges ``spans`` and the sorted
    ``item_ids`` as strings for every row; duplicate rows get the same result. Null or empty text on either side has
    no words. Items with a null id still match but are omitted from ``item_ids``, and duplicate items count once. Long
    texts are not truncated and other columns are ignored. An empty benchmark produces no matches.
    """
    if not 1 <= gram <= window:
        raise ValueError("a gram must have between 1 and `window` words")
    items = benchmark.select(
        benchmark["item_id"].cast("string"), text_or_empty(benchmark).alias("text")
    )
    items = map_text_blocks(
        items,
        partial(_add_fingerprint_spans, gram, window, None, None),
        f"item_id string, {_SPANS_SCHEMA}",
    )
    item_spans = store(items.select("item_id", F.inline("stretches")), "benchmark")
    widths, num_spans = item_spans.agg(F.collect_set("width"), F.count("*")).first()

    add_spans = partial(
        _add_fingerprint_spans,
        gram,
        window,
        widths,
        _build_bloom_filter(item_spans, num_spans),
    )
    fingerprinted_docs = store(
        map_text_blocks(
            select_keyed_docs(docs),
            add_spans,
            f"doc {KEY_TYPE}, doc_id long, {_SPANS_SCHEMA}",
        ),
        "fingerprints",
    )
    doc_spans = fingerprinted_docs.select("doc", F.inline("stretches"))
    candidates = lookup_join(
        doc_spans, item_spans.select("fingerprint"), ["fingerprint"], "left_semi"
    )
    item_windows = store(
        _expand_to_windows(item_spans, "item_id").select("item_id", "words").distinct(),
        "windows",
    )
    matches = lookup_join(
        _expand_to_windows(candidates, "doc"),
        item_windows,
        ["words"],
        "inner",
        spread_by="doc",
    )
    matches_by_doc = matches.groupBy("doc").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("positions")))).alias(
            "hit"
        ),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    starts_expr = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    ends_expr = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    spans_expr = f"zip_with({starts_expr}, {ends_expr}, (start, last) -> named_struct('start', start, 'stop', last + 1))"
    return fingerprinted_docs.join(matches_by_doc, "doc", "left").selectExpr(
        "doc",
        "doc_id",
        "n_words",
        "bigint(coalesce(array_size(hit), 0)) AS n_hit",
        f"coalesce({spans_expr}, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    with phase(docs.sparkSession, "contaminated") as store_result:
        contaminated_keys = store_result(
            find_contamination(docs, benchmark, window, gram)
            .where("n_hit > 0")
            .select("doc")
        )
    return exclude_docs(docs, contaminated_keys)


def _add_fingerprint_spans(
    gram: int,
    window: int,
    widths: Iterable[int] | None,
    bloom: Broadcast | None,
    rows: pa.Table,
):
    """Append each text's word count and fingerprint spans.

    Given ``widths`` and ``bloom``, keep the spans of those widths that pass the Bloom filter. Otherwise, use a width
    of ``window``, capped at the text's word count.
    """
    words = WordTokens(rows["text"], LETTERS_AND_DIGITS, lower=True)
    codes = words.codes()
    word_counts = np.diff(words.bounds)
    row_widths = np.minimum(word_counts, window)
    span_data = [np.empty((5, 0), np.int64)]
    for width in set(row_widths.tolist()) - {0} if widths is None else widths:
        fingerprints, starts, window_counts = arrays.winnow(
            codes, words.bounds, min(gram, width), width
        )
        row_indices = np.searchsorted(words.bounds, starts, "right") - 1
        keep_mask = (
            row_widths[row_indices] == width
            if bloom is None
            else _might_contain(bloom.value, fingerprints)
        )
        columns = (
            row_indices,
            fingerprints,
            np.full(len(starts), width),
            starts,
            window_counts + width - 1,
        )
        span_data.append(np.stack([column[keep_mask] for column in columns]))
    span_data = np.concatenate(span_data, axis=1)
    row_indices, fingerprints, width, starts, lengths = span_data[
        :, np.argsort(span_data[0], kind="stable")
    ]
    spans = build_list_array(
        np.searchsorted(row_indices, np.arange(len(rows) + 1)),
        fingerprint=fingerprints,
        width=width,
        first=starts - words.bounds[row_indices],
        passage=words.joined(
            arrays.concat_ranges(starts, lengths), arrays.lengths_to_offsets(lengths)
        ),
    )
    return rows.append_column("n_words", pa.array(word_counts)).append_column(
        "stretches", spans
    )


def _expand_to_windows(spans: DataFrame, id_col: str) -> DataFrame:
    """Explode each span into one row per window, with its ``words`` and their ``positions`` in the text."""
    tokenized = spans.withColumn(
        "passage", F.split(F.col("passage").cast("string"), " ")
    )
    return tokenized.selectExpr(
        "*", "explode(sequence(0, size(passage) - width)) AS skipped"
    ).selectExpr(
        id_col,
        "array_join(slice(passage, skipped + 1, width), ' ') AS words",
        "sequence(first + skipped, first + skipped + width - 1) AS positions",
    )


def _build_bloom_filter(item_spans: DataFrame, num_spans: int) -> Broadcast:
    num_bits = min(_MAX_FILTER_BITS, _FILTER_BITS_PER_KEY << num_spans.bit_length())
    probes = ", ".join(
        f"shiftright(fingerprint, {shift}) & {num_bits - 1}" for shift in _PROBE_SHIFTS
    )
    bits_by_slot = item_spans.selectExpr(f"explode(array({probes})) AS bit").groupBy(
        F.expr("bit DIV 64 AS slot")
    )
    nonzero_slots = bits_by_slot.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    return item_spans.sparkSession.sparkContext.broadcast(bitset)


def _might_contain(bitset: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    probes = [fingerprints >> shift & 64 * len(bitset) - 1 for shift in _PROBE_SHIFTS]
    return np.all([bitset[bit >> 6] >> (bit & 63) & 1 for bit in probes], axis=0)
