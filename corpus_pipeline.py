"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the previous stage's output and passes its columns through unchanged, including any extra columns.
Null and empty texts are treated as clean, unique and of size 0. A null id or source is treated as a regular value.
Long texts are evaluated without truncation, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.llm.corpus import read_table
from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.near_dedup import drop_near_copies
from wattloom.llm.queries import (
    NUM_SHARDS,
    build_standard_mix,
    fit_standard_toxicity_model,
)
from wattloom.llm.sharding import assign_shards, write_shards
from wattloom.llm.staging import phase
from wattloom.session import build_session


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labels in ``sf_dir``. Duplicate rows are all kept or all dropped."""
    return fit_standard_toxicity_model(docs, sf_dir).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of near-duplicates or duplicate rows."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Duplicate rows are all kept or all dropped."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with the standard source mix. Each row appears zero, one or two times."""
    return build_standard_mix(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Duplicate rows get the same shard but distinct slots."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with phase(spark, name) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents, benchmark and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder to write the shards to"
    )
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
