"""Run a corpus job over a folder of Parquet tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from wattloom.llm import outputs, queries
from wattloom.session import build_session

JOBS = [
    queries.benchmark_contamination,
    queries.repeated_phrases,
    queries.repeated_bytes,
    queries.licence_scan,
    queries.document_shards,
    queries.language_model_scores,
    queries.exact_copies,
    queries.source_mix,
    queries.near_copies,
    queries.toxicity_scores,
    outputs.without_toxic,
    outputs.without_exact_copies,
    outputs.without_near_copies,
    outputs.without_contaminated,
    outputs.without_repeated_phrases,
    outputs.without_repeated_bytes,
    outputs.mixed_documents,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wattloom.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--tables",
            required=True,
            help="folder with documents, benchmark and labels.parquet",
        )
        command.add_argument(
            "--output",
            required=True,
            help="new folder to write the result to as Parquet",
        )
    args = parser.parse_args(argv)
    args.job(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
