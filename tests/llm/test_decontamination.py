"""Test benchmark decontamination against a brute-force n-gram comparison."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    frame,
    make_edge_case_rows,
    generate_text,
    words,
)
from wattloom.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_WORDS = words(1, 40)
BENCHMARK = [
    (2, " ".join(QUESTION_WORDS)),
    (2, " ".join(QUESTION_WORDS)),
    (10, ", ".join(QUESTION_WORDS[5:25])),
    (3, "What is 2+2?"),
    (4, "one"),
    (5, "la " * 12),
    (6, " ".join(words(900, 30_000)[-10:])),
    (None, generate_text(2, 10)),
    (7, None),
    (8, "?!"),
]


def _make_corpus():
    excerpts = [
        " ".join(QUESTION_WORDS[i : i + length])
        for i in range(0, 30, 3)
        for length in (9, 10, 11)
    ]
    texts = [
        f"{generate_text(50 + n, n)} {excerpt} {generate_text(90 + n, n % 3)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        "-\n".join(QUESTION_WORDS * 2).replace("w", "W"),
        "so WHAT is 2 2",
        "what is 22",
        generate_text(2, 10),
        generate_text(3, 500),
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


def _brute_force(rows, benchmark_rows):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_rows:
        tokens = tokenize(text)
        for i in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index[tokens[i : i + 10]].add(item_id)
    for doc_id, text in rows:
        tokens, matched_positions, matched_ids = tokenize(text), set(), set()
        for width in set(map(len, ngram_index)):
            for i in (
                i
                for i in range(len(tokens) - width + 1)
                if tokens[i : i + width] in ngram_index
            ):
                matched_positions.update(range(i, i + width))
                matched_ids |= ngram_index[tokens[i : i + width]]
        yield doc_id, len(tokens), len(matched_positions), ",".join(
            sorted(map(str, matched_ids - {None}))
        )


@pytest.mark.parametrize("gram", [1, 5, 10])
def test_finds_all_overlaps_regardless_of_ngram_size(spark, gram):
    result_df = find_contamination(
        frame(spark, _make_corpus()),
        frame(spark, BENCHMARK, BENCHMARK_SCHEMA),
        gram=gram,
    )
    expected = Counter(_brute_force(_make_corpus(), BENCHMARK))
    assert (
        collect_row_counts(
            result_df, "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')"
        )
        == expected
    )


def test_spans_match_hand_computed_values(spark):
    result_df = find_contamination(
        frame(spark, [(1, "a b c d x b c d")]),
        frame(spark, [(7, "a b c d")], BENCHMARK_SCHEMA),
        3,
        2,
    )
    assert result_df.first().spans == [(0, 4), (5, 8)]


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    docs = frame(spark, _make_corpus())
    clean_df = drop_contaminated(docs, frame(spark, BENCHMARK, BENCHMARK_SCHEMA))
    expected = [
        row
        for row, (_, _, n_hit, _) in zip(
            _make_corpus(), _brute_force(_make_corpus(), BENCHMARK)
        )
        if not n_hit
    ]
    assert clean_df.columns == docs.columns and collect_row_counts(
        clean_df, "doc_id", "text"
    ) == Counter(expected)


def test_handles_empty_benchmark_or_corpus(spark):
    assert drop_contaminated(
        frame(spark, make_edge_case_rows()), frame(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(make_edge_case_rows())
    assert (
        find_contamination(
            frame(spark, []), frame(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
