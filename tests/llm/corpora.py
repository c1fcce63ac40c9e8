"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from wattloom.operators.frames import create_local_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "key",
    "row",
    "size",
    "score",
    "shard",
    "slot",
    "node",
    "place",
    "count",
    "_range",
    "a.b",
]


def words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [
        f"{'wé日'[n % 3]}{n}"
        for n in (rng.randrange(vocabulary) for _ in range(num_words))
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for edit in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{edit}"
    return " ".join(tokens)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return edge cases: null, empty, blank and very long texts, a very long word, duplicate rows and ids, null ids."""
    dup_text = generate_text(901, 70)
    null_id_text = generate_text(902, 70)
    texts = [
        None,
        "",
        " \t\n ",
        "one",
        "ONE",
        "a\x00b\xa0c",
        generate_text(900, 30_000),
        "x" * 20_000,
        "la " * 3000,
        dup_text,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(903, 70)),
        (None, dup_text),
        (None, null_id_text),
        (None, None),
        (-5, "Z z"),
    ]


def frame(spark, rows, schema: str = "doc_id long, text string", partitions: int = 3):
    """Create a repartitioned DataFrame with extra columns to test for name collisions."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_local_df(spark, rows, schema)
        .repartition(partitions)
        .select("*", *extra_columns)
    )


def collect_row_counts(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.selectExpr(*columns).collect()))


def nulls_last_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def split(text: str | None, lower: bool = False) -> list[bytes]:
    """Split text into byte tokens on ASCII whitespace. Optional lowercasing only affects A-Z."""
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
