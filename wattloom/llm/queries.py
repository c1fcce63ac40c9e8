"""Predefined ``(spark, data_dir)`` jobs that run the corpus operators with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.corpus import in_fold, read_table, text_or_empty
from wattloom.llm.decontamination import find_contamination
from wattloom.llm.exact_dedup import find_exact_copies
from wattloom.llm.katz import KatzModel
from wattloom.llm.licences import LicenceClassifier
from wattloom.llm.mixing import TrainingMix, mix_sources
from wattloom.llm.near_dedup import find_near_copies
from wattloom.llm.phrase_dedup import remove_repeated_phrases
from wattloom.llm.sharding import assign_shards, assign_shard
from wattloom.llm.suffix_dedup import remove_repeated_bytes
from wattloom.llm.toxicity import THRESHOLD, ToxicityModel

NUM_SHARDS = 16

# (number of folds, held-out fold)
_TOXICITY_FOLD = (4, 2)
_LANGUAGE_FOLD = (5, 1)


def build_standard_mix(docs: DataFrame) -> TrainingMix:
    """Mix sources with weights cycling through 3, 1 and 2, a budget of 1.5x the corpus, and at most two epochs each."""
    return mix_sources(docs, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def fit_standard_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, holding out a quarter for evaluation."""
    return ToxicityModel.fit(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").where(
            ~in_fold(*_TOXICITY_FOLD)
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word sequences that also occur in an earlier document."""
    deduplicated = remove_repeated_phrases(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occur earlier in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence families, the number of matching paragraphs and their highest scores."""
    docs = read_table(spark, data_dir, "documents")
    scanned = LicenceClassifier.fit(docs).scan(docs)
    return scanned.selectExpr(
        "doc_id",
        "n_paragraphs",
        "licence",
        "array_join(licences, ',') AS licences",
        "size(findings) AS n_findings",
        "array_max(findings.probability) AS probability",
        "array_max(findings.similarity) AS similarity",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot with 16 shards, and its shard if one more were added."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    sharded = sharded.withColumns(
        {
            "text": text_or_empty(sharded),
            "grown_shard": assign_shard("doc_id", NUM_SHARDS + 1),
        }
    )
    return sharded.selectExpr(
        "bigint(doc_id) AS doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
        "shard",
        "slot",
        "grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the documents, alongside a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*_LANGUAGE_FOLD).alias("held_out")
    model = KatzModel.fit(docs.where(~held_out))
    train_tokens = F.lit(model.estimates.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace differences, and which document is kept."""
    return find_exact_copies(read_table(spark, data_dir, "documents")).drop("doc")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).taken()


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate component and whether the document is kept.

    Two documents are connected if they share at least 75% of their five-word shingles.
    """
    components = find_near_copies(read_table(spark, data_dir, "documents"))
    return components.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability, predicted label and number of toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    scored = (
        fit_standard_toxicity_model(docs, data_dir)
        .score(docs)
        .withColumn("held_out", in_fold(*_TOXICITY_FOLD))
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "score",
        f"int(score >= {THRESHOLD}D) AS predicted",
        "size(passages) AS n_passages",
    )
