"""Test the commands that write a processed corpus, using four documents with hand-computed results."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import generate_text
from wattloom.llm.__main__ import main

ARTICLE = generate_text(1, 80)
QUESTION = generate_text(2, 12)
# The first two texts are exact duplicates, and the third differs from them only in its last byte.
TEXTS = [f"{ARTICLE} é", f"{ARTICLE} é", f"{ARTICLE} è", QUESTION]

EXPECTED = {
    "without_toxic": dict(enumerate(TEXTS)),
    "without_exact_copies": {n: TEXTS[n] for n in (0, 2, 3)},
    "without_near_copies": {n: TEXTS[n] for n in (0, 3)},
    "without_contaminated": {n: TEXTS[n] for n in (0, 1, 2)},
    "without_repeated_phrases": {0: TEXTS[0], 1: "", 2: "è", 3: QUESTION},
    "without_repeated_bytes": {0: TEXTS[0], 1: "", 2: "\ufffd", 3: QUESTION},
}


@pytest.fixture
def arguments(spark, tmp_path):
    tables = {
        "documents": {
            "doc_id": range(len(TEXTS)),
            "text": TEXTS,
            "source": ["web"] * len(TEXTS),
        },
        "benchmark": {"item_id": [0], "text": [QUESTION]},
        "labels": {"doc_id": [0, 3], "toxic": [0, 0]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return ["--tables", str(tmp_path), "--output", str(tmp_path / "out")]


def _read_output_rows(arguments, *columns: str) -> Counter:
    return Counter(
        zip(*pq.read_table(arguments[-1], columns=list(columns)).to_pydict().values())
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_command_writes_filtered_corpus(arguments, job):
    main([job, *arguments])
    assert _read_output_rows(arguments, "doc_id", "text") == Counter(
        EXPECTED[job].items()
    )


def test_mixed_output_starts_with_full_epoch(arguments):
    main(["mixed_documents", *arguments])
    stream = [
        (epoch, doc_id)
        for _, epoch, doc_id in sorted(
            _read_output_rows(arguments, "position", "epoch", "doc_id")
        )
    ]
    assert sorted(stream[:4]) == [(0, n) for n in range(4)] and {
        epoch for epoch, _ in stream[4:]
    } == {1}


def test_pipeline_partitions_output_by_shard(arguments, tmp_path):
    corpus_pipeline.main(arguments)
    assert _read_output_rows(arguments, "doc_id", "text", "slot") == {
        (0, TEXTS[0], 0): 1,
        (0, TEXTS[0], 1): 1,
    }
    assert len(list((tmp_path / "out").glob("shard=*"))) == 1
