"""The document model and helpers shared by all corpus operators.

A document is a ``doc_id`` with a ``text``. Null text is treated as empty, and null ids sort last. Duplicate rows
represent the same document. Operators read only the columns they require, so extra columns can have any name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.staging import phase
from wattloom.operators.frames import aggregate

MAX_DOC_ID = 2**63 - 1
KEY_TYPE = "struct<id: bigint, digest: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def build_doc_key(docs: DataFrame) -> Column:
    """Build a non-null key that sorts by id and distinguishes different texts with the same id or a null id."""
    sortable_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(MAX_DOC_ID))
    return F.struct(
        sortable_id.alias("id"), F.xxhash64(text_or_empty(docs)).alias("digest")
    )


def select_keyed_docs(docs: DataFrame) -> DataFrame:
    """Select ``doc`` (the document key), ``doc_id`` and ``text``."""
    return docs.select(
        build_doc_key(docs).alias("doc"),
        docs["doc_id"].cast("long"),
        text_or_empty(docs).alias("text"),
    )


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rows whose document key appears in the ``doc`` column of ``rejected``, preserving all columns."""
    keys = rejected.select("doc")
    return docs.join(keys, build_doc_key(docs) == keys["doc"], "left_anti")


def filter_and_deduplicate(
    docs: DataFrame, classify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one unchanged row per kept key. ``classify`` returns the key ``doc`` and a ``kept`` flag for every row.

    Only rejected or duplicated keys are joined back, which avoids shuffling the texts as long as those keys are few.
    """
    with phase(docs.sparkSession, "surplus") as store_result:
        key_flags = aggregate(
            classify(docs), ["doc"], kept="bool_or(kept)", repeats="count(*) > 1"
        )
        flagged_keys = store_result(key_flags.where("repeats OR NOT kept"))
    unique_docs = exclude_docs(docs, flagged_keys)
    duplicate_keys = flagged_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = docs.select(
        build_doc_key(docs).alias("doc"), F.struct("*").alias("row")
    ).join(duplicate_keys, "doc", "left_semi")
    return unique_docs.union(
        flatten_row_struct(
            aggregate(duplicates, ["doc"], row="min_by(row, xxhash64(string(row)))")
        )
    )


def flatten_row_struct(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace any fields of the same name."""
    replaced = {name.lower() for name in extra_cols}
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(*[F.col("row")[name].alias(name) for name in fields], *extra_cols)


def sample_by_hash(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows by a uniform 64-bit hash, prefiltering the scan to about twice that many."""
    fraction = 2 * limit / max(df.count(), 1)
    return (
        df.where(hash_col <= (2 * fraction - 1) * 2.0**63)
        .distinct()
        .orderBy(hash_col)
        .limit(limit)
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
