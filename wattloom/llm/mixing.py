"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions import sql
from wattloom.llm.blocks import map_text_blocks
from wattloom.llm.corpus import (
    KEY_TYPE,
    build_doc_key,
    text_or_empty,
    flatten_row_struct,
)
from wattloom.llm.running import (
    hash_to_range_id,
    get_range_count,
    with_row_number,
    with_exclusive_running_total,
)
from wattloom.llm.staging import store
from wattloom.llm.tokens import WordTokens
from wattloom.operators.frames import aggregate, create_local_df
from wattloom.operators.joins import lookup_join

Weights = Mapping[str | None, float] | Sequence[float]

# Empty texts do not advance virtual time, so any number could tie. Use their hashes to spread them over the epoch.
_FRACTIONAL_EPOCH_SQL = "(epoch + 0.5D + draw / pow(2, 64))"
_FINISH_TIME_SQL = f"""CASE
    WHEN size > 0 THEN try_divide(epoch * source_size + before + size, target)
    WHEN source_size > 0 THEN try_divide({_FRACTIONAL_EPOCH_SQL} * source_size, target)
    ELSE {_FRACTIONAL_EPOCH_SQL}
END"""


@dataclass(frozen=True)
class TrainingMix:
    """A training data mix. ``sizes`` has one row per input row, and ``stream`` one row per sampled occurrence."""

    docs: DataFrame
    sizes: DataFrame
    stream: DataFrame

    def taken(self) -> DataFrame:
        """Return per-row ``doc_id``, ``size`` and words ``taken``, plus the source's ``source_size`` and ``target``."""
        sampled_words = self.stream.groupBy("place").agg(F.sum("size").alias("taken"))
        return self.sizes.join(sampled_words, "place", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "queue.source",
        )

    def documents(self, *extra_columns: str) -> DataFrame:
        """Return the sampled rows with their original columns, once per occurrence.

        ``extra_columns`` may include ``epoch`` and ``position`` (the word offset in the stream).
        """
        join_keys = ["doc", "queue", "content"]
        occurrences = self.stream.join(
            self.sizes.select("place", *join_keys), "place"
        ).select(*join_keys, "epoch", "position")
        unique_docs = self.docs.select(
            F.struct("*").alias("row"), *_row_identity_columns(self.docs)
        ).dropDuplicates(join_keys)
        return flatten_row_struct(
            unique_docs.join(occurrences, join_keys), *extra_columns
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> TrainingMix:
    """Interleave sources in proportion to their weights, up to ``budget`` times the corpus word count.

    ``weights`` is either a mapping from source to weight (0 if missing) or a list cycled over the sorted sources, nulls
    last. A source's target is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.

    Each source is reshuffled every epoch. A document's virtual finish time is its source's cumulative word count
    divided by the target. The stream holds the documents that start within the budget, ordered by finish time.
    Documents are never split, so a source deviates from its share by about one document, both overall and in every
    prefix of the stream. Both sorts are range-partitioned, so the work is distributed across the cluster for any size
    and number of sources.

    Null is treated as a regular source. Null or empty text has size 0 and the same sampling probability as the rest of
    its source; a source with only such texts is included once. Duplicate rows are queued separately, ties are broken by
    a seeded hash, and the result is deterministic. Long texts are not truncated. Other columns are preserved regardless
    of their names. Empty input gives an empty mix.
    """
    if not 0 <= budget < math.inf or max_epochs < 1:
        raise ValueError(
            "the budget must be finite and not negative, and there must be at least one epoch"
        )
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not all(0 <= weight < math.inf for weight in weight_values) or not any(
        weight_values
    ):
        raise ValueError("weights must be finite, not negative, and not all zero")
    spark = docs.sparkSession
    texts = docs.select(
        *_row_identity_columns(docs),
        docs["doc_id"].cast("long"),
        text_or_empty(docs).alias("text"),
    )
    schema = f"doc {KEY_TYPE}, queue struct<source: string>, content long, doc_id long, size long"
    sizes = store(
        map_text_blocks(texts, _with_word_count, schema).withColumn(
            "place", F.monotonically_increasing_id()
        ),
        "sizes",
    )
    sources = store(_compute_source_weights(sizes, weights), "sources")
    word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sizes = lookup_join(
        sizes,
        _with_target_sizes(sources, word_budget, max_epochs),
        ["queue"],
        "inner",
        counted_in="documents",
    )

    queued = sizes.where("weight > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    queued = queued.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc"))
    queued = with_exclusive_running_total(
        queued,
        ["queue", "epoch"],
        hash_to_range_id(spark, "draw"),
        ["draw", "doc", "content"],
        F.col("size"),
        "before",
    )
    scheduled = queued.selectExpr(
        "place", "epoch", "size", "draw", "content", f"{_FINISH_TIME_SQL} AS finish"
    )
    scheduled = store(scheduled.where("finish IS NOT NULL"), "queue")

    # Each source's words are uniformly distributed over finish time, so equal time ranges hold about equal work.
    time_range = F.floor(F.log1p("finish") * get_range_count(spark))
    stream = with_exclusive_running_total(
        scheduled,
        [],
        time_range,
        ["finish", "draw", "content"],
        F.col("size"),
        "position",
    )
    in_budget = stream.where(
        f"IF(size > 0, position < {sql.number(word_budget)}, finish <= 1)"
    )
    return TrainingMix(
        docs, sizes, in_budget.select("place", "epoch", "size", "position")
    )


def _row_identity_columns(docs: DataFrame) -> list[Column]:
    """Return the document key, the source wrapped in a non-null struct, and a hash of all columns except ``text``."""
    other_columns = map(sql.quote, docs.drop("text").columns)
    return [
        build_doc_key(docs).alias("doc"),
        F.struct(docs["source"].cast("string").alias("source")).alias("queue"),
        F.xxhash64(F.struct(*other_columns).cast("string")).alias("content"),
    ]


def _with_word_count(rows: pa.Table) -> pa.Table:
    return rows.append_column(
        "size", pa.array(np.diff(WordTokens(rows["text"]).bounds))
    )


def _compute_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's word count, document count and weight."""
    sources = aggregate(sizes, ["queue"], source_size="sum(size)", documents="count(*)")
    if isinstance(weights, Mapping):
        weights_df = create_local_df(
            sizes.sparkSession, weights.items(), "source string, weight double"
        )
        weights_df = weights_df.select(F.struct("source").alias("queue"), "weight")
        return sources.join(weights_df, "queue", "left").fillna(0, "weight")
    cycled_weight = F.lit([float(weight) for weight in weights])[
        (F.col("turn") % len(weights)).cast("int")
    ]
    return (
        with_row_number(sources, F.col("queue.source").asc_nulls_last(), "turn")
        .withColumn("weight", cycled_weight)
        .drop("turn")
    )


def _with_target_sizes(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources until none is left."""
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        share = F.col("weight") * words_per_weight
        capped_words = F.sum(F.when(cap <= share, cap).otherwise(0)).alias("held")
        # Aggregate integers per distinct weight, so that floating-point summation order cannot change a target.
        totals = (
            sources.groupBy("weight")
            .agg(capped_words, F.count_if(cap > share).alias("open"))
            .collect()
        )
        uncapped_weight = math.fsum(row.weight * row.open for row in totals)
        next_words_per_weight = (
            (word_budget - sum(row.held for row in totals)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap.cast("double"), share))
        words_per_weight = next_words_per_weight
