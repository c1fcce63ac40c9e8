"""Predefined ``(spark, data_dir)`` jobs that return the processed corpus. See ``queries`` for the reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.llm.corpus import read_table
from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.exact_dedup import drop_exact_copies
from wattloom.llm.near_dedup import drop_near_copies
from wattloom.llm.phrase_dedup import remove_repeated_phrases
from wattloom.llm.queries import build_standard_mix, fit_standard_toxicity_model
from wattloom.llm.suffix_dedup import remove_repeated_bytes


def without_toxic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    return fit_standard_toxicity_model(docs, data_dir).drop_toxic(docs)


def without_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring differences in whitespace."""
    return drop_exact_copies(read_table(spark, data_dir, "documents"))


def without_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_copies(read_table(spark, data_dir, "documents"))


def without_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop documents that overlap with an item of the benchmark in ``data_dir``."""
    return drop_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def without_repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate phrases and return each document's id, remaining text and removed word ranges."""
    return remove_repeated_phrases(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", "removed"
    )


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's id, deduplicated text and removed byte ranges. Truncated characters become U+FFFD."""
    deduplicated = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "make_valid_utf8(string(kept)) AS text", "removed"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the standard mix, with its epoch and stream position."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).documents(
        "epoch", "position"
    )
