"""Integration tests for the built-in corpus jobs and the pipeline, using the test datasets."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpora import collect_row_counts, frame, make_edge_case_rows, split
from tests.llm.test_katz import ReferenceKatzModel
from wattloom.llm import definitions, queries
from wattloom.llm.__main__ import main
from wattloom.llm.corpus import read_table
from wattloom.llm.staging import store
from wattloom.operators.frames import aggregate

TEXT_BYTES_SQL = "SELECT doc_id, encode(coalesce(text, '')) FROM documents"


def tables(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def select(sf_dir: str, statement: str, **overrides) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query on the corpus tables in ``sf_dir``, optionally overriding tables with DataFrames."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels"):
        table = (
            overrides[name].toArrow()
            if name in overrides
            else connection.read_parquet(f"{sf_dir}/{name}.parquet")
        )
        connection.register(name, table)
    return connection.sql(statement)


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.benchmark_contamination, definitions.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_phrases, definitions.REPEATED_PHRASES_SQL),
        (queries.exact_copies, definitions.EXACT_COPIES_SQL),
        (queries.near_copies, definitions.NEAR_COPIES_SQL),
    ],
    ids=["contamination", "phrases", "exact copies", "near copies"],
)
def test_job_matches_sql_definition(spark, job, statement):
    expected = select(tables("sf0.01"), statement)
    assert collect_row_counts(
        job(spark, tables("sf0.01")), *expected.columns
    ) == Counter(expected.fetchall())


def test_toxicity_is_accurate_on_held_out_labels(spark):
    sf_dir = tables("sf0.1")
    held_out_df = queries.toxicity_scores(spark, sf_dir).where("held_out")
    confusion = collect_row_counts(
        held_out_df.join(read_table(spark, sf_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion[1, 1] > 3 * confusion[1, 0] and confusion[1, 1] > 9 * confusion[0, 1]
    )


def test_licence_scan_flags_exactly_the_documents_with_notices(spark):
    licence_phrases = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "General Public": "GPL",
        "MIT License": "MIT",
    }
    licence_phrases["All rights reserved"] = "proprietary"
    expected = Counter(
        (
            doc_id,
            ",".join(
                family
                for phrase, family in licence_phrases.items()
                if phrase.lower() in text.lower()
            ),
        )
        for doc_id, text in select(
            tables("sf0.01"), "SELECT doc_id, coalesce(text, '') FROM documents"
        ).fetchall()
    )
    assert (
        collect_row_counts(
            queries.licence_scan(spark, tables("sf0.01")), "doc_id", "licences"
        )
        == expected
    )


def test_shard_report_lists_each_document_once_with_size_and_checksum(spark):
    texts = select(tables("sf0.001"), TEXT_BYTES_SQL).fetchall()
    shards_df = queries.document_shards(spark, tables("sf0.001"))
    actual = collect_row_counts(
        shards_df, "doc_id", "size", "text_crc32", "grown_shard IN (shard, 16)"
    )
    assert actual == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), True) for doc_id, text in texts
    )


def test_shard_report_matches_pipeline_slot_assignments(spark):
    sf_dir = tables("sf0.001")
    columns = ["doc_id", "shard", "slot"]
    sharded_df = corpus_pipeline.shard(
        spark, read_table(spark, sf_dir, "documents"), sf_dir
    )
    assert collect_row_counts(
        queries.document_shards(spark, sf_dir), *columns
    ) == collect_row_counts(sharded_df, *columns)


def test_source_mix_is_within_one_document_of_each_target(spark):
    mixed_df = queries.source_mix(spark, tables("sf0.1"))
    agg_exprs = {
        "gap": "abs(sum(taken) - max(target))",
        "longest": "max(size)",
        "within": "every(taken <= 2 * size)",
    }
    sources = aggregate(
        mixed_df, ["source", "source_size", "target"], **agg_exprs
    ).collect()
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row.source_size for row in sources)
    )
    assert all(
        row.gap <= row.longest and row.within and row.target <= 2 * row.source_size
        for row in sources
    )


def test_repeated_bytes_cli_output_matches_brute_force(spark, tmp_path):
    main(
        [
            "repeated_bytes",
            "--tables",
            tables("sf0.001"),
            "--output",
            str(tmp_path / "kept"),
        ]
    )
    seen, expected = set(), Counter()
    for doc_id, text in select(
        tables("sf0.001"), f"{TEXT_BYTES_SQL} ORDER BY doc_id"
    ).fetchall():
        removed_mask = bytearray(len(text))
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                removed_mask[i : i + 100] = b"\1" * 100
            seen.add(text[i : i + 100])
        digest = hashlib.sha256(
            bytes(
                byte for byte, is_removed in zip(text, removed_mask) if not is_removed
            )
        ).hexdigest()
        expected[
            doc_id,
            len(text),
            sum(removed_mask),
            (b"\0" + removed_mask).count(b"\0\1"),
            digest,
        ] += 1
    assert (
        collect_row_counts(spark.read.parquet(str(tmp_path / "kept")), "*") == expected
    )


def test_language_model_is_fit_on_training_documents_only(spark):
    texts = dict(
        select(tables("sf0.01"), "SELECT doc_id, text FROM documents").fetchall()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    tokens_by_doc = {
        doc_id: [*split(text, lower=True), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    scores_df = queries.language_model_scores(spark, tables("sf0.01"))
    assert collect_row_counts(
        scores_df, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
    ) == Counter(
        (
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        for doc_id, tokens in tokens_by_doc.items()
    )
    assert (
        scores_df.where("held_out").selectExpr("sum(score - base_score)").first()[0] > 0
    )
    reference = ReferenceKatzModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], (1, 1, 1)
    )
    expected = {doc_id: reference.scores(texts[doc_id])[3] for doc_id in held_out_ids}
    assert dict(
        scores_df.where("held_out").select("doc_id", "score").collect()
    ) == pytest.approx(expected)


def test_each_pipeline_stage_produces_expected_rows(spark):
    sf_dir = tables("sf0.01")
    outputs = [read_table(spark, sf_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(store(stage(spark, outputs[-1], sf_dir), name))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    raw, non_toxic, deduped, decontaminated, mixed, sharded = (
        collect_row_counts(output, "doc_id") for output in outputs
    )

    def get_expected_ids(statement, condition, documents):
        matching_ids = select(
            sf_dir,
            f"SELECT doc_id FROM ({statement}) WHERE {condition}",
            documents=documents,
        )
        return Counter(matching_ids.fetchall())

    assert (
        raw
        > non_toxic
        == collect_row_counts(
            queries.toxicity_scores(spark, sf_dir).where("predicted = 0"), "doc_id"
        )
    )
    assert (
        non_toxic
        > deduped
        == get_expected_ids(definitions.NEAR_COPIES_SQL, "kept", outputs[1])
    )
    assert (
        deduped
        > decontaminated
        == get_expected_ids(
            definitions.BENCHMARK_CONTAMINATION_SQL, "NOT contaminated", outputs[2]
        )
    )
    assert (
        mixed.keys() <= decontaminated.keys()
        and set(mixed.values()) == {1, 2}
        and sharded == mixed
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_pipeline_preserves_clean_edge_case_rows(spark, tmp_path, rows):
    sources = {
        "documents": frame(
            spark,
            [(*row, None) for row in rows],
            "doc_id long, text string, source string",
        ),
        "labels": frame(spark, [(None, None)], "doc_id long, toxic int"),
        "benchmark": frame(spark, [(None, None)], "item_id long, text string"),
    }
    for name, df in sources.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.text for row in result_df.collect()} == {text for _, text in rows} - {
        "ONE"
    }
    assert sorted(result_df.columns) == sorted(sources["documents"].columns)
