"""Test the toxicity model's accuracy on held-out data. The "toxic" words are harmless synthetic tokens."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pytest import approx

from tests.llm.corpora import (
    collect_row_counts,
    frame,
    make_edge_case_rows,
    get_executed_plan,
    split,
    words,
)
from wattloom.llm.toxicity import THRESHOLD, ToxicityModel

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = [f"grr{n}" for n in range(8)]


def _text(seed: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    tokens = words(seed, rng.randrange(20, 300), vocabulary=500)
    insert_index = rng.randrange(len(tokens))
    return " ".join(
        tokens[:insert_index]
        + rng.choices(TOXIC_WORDS, k=4 * is_toxic)
        + tokens[insert_index:]
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with one label in 37 flipped, plus null, duplicate and conflicting labels."""
    docs = [(n, _text(n, n % 5 == 0)) for n in range(600)] + make_edge_case_rows()
    labels = [(n, int((n % 5 == 0) != (n % 37 == 0))) for n in range(600)]
    labels += [
        (None, 1),
        (1, None),
        (2, 0),
        (9000, 1),
        (9000, 0),
        (9006, 0),
        (77_777, 1),
    ]
    return ToxicityModel.fit(frame(spark, docs), frame(spark, labels, LABELS_SCHEMA))


def test_classifies_held_out_toxic_and_clean_documents(spark, model):
    scored_df = model.score(
        frame(spark, [(n, _text(n, n % 2 == 0)) for n in range(1000, 1200)])
    )
    assert collect_row_counts(scored_df, "doc_id % 2 = 0", f"score >= {THRESHOLD}") == {
        (True, True): 100,
        (False, False): 100,
    }


def test_detects_rare_toxic_words_and_keeps_full_vocabulary(spark):
    rare_words = [f"pfui{n}" for n in range(12)]
    examples = [(_text(n, n % 5 == 0), int(n % 5 == 0)) for n in range(600)]
    # Each rare word appears in three toxic documents.
    examples += [
        (" ".join([_text(600 + n, False), *rare_words[n % 3 :: 3]]), 1)
        for n in range(9)
    ] + [("once", 0)]
    train_df = frame(
        spark,
        [(n, *row) for n, row in enumerate(examples)],
        "doc_id long, text string, toxic int",
    )
    model = ToxicityModel.fit(train_df, train_df)
    test_rows = [
        (
            n,
            " ".join(
                [_text(n, False), *random.Random(n).sample(rare_words, 6 * (n % 2))]
            ),
        )
        for n in range(1000, 1040)
    ]
    confusion_counts = collect_row_counts(
        model.score(frame(spark, test_rows)), "doc_id % 2 = 1", f"score >= {THRESHOLD}"
    )
    assert confusion_counts == {(True, True): 20, (False, False): 20}
    assert collect_row_counts(
        model.drop_toxic(frame(spark, test_rows)), "doc_id % 2"
    ) == {(0,): 20}
    scores = dict(zip(model.lexicon.words.to_pylist(), model.lexicon.scores))
    assert scores.keys() == {word for text, _ in examples for word in split(text)}
    assert scores[b"once"] < 0 < scores[b"pfui0"] < scores[b"grr0"]


def test_finds_all_toxic_passages_in_long_document(spark, model):
    filler = words(1, 40_000, vocabulary=500)
    (row,) = model.score(
        frame(
            spark,
            [(1, " ".join([*TOXIC_WORDS[:4], *filler, "GRR5,", "grr6", "grr7!"]))],
        )
    ).collect()
    assert [(passage.start, passage.stop) for passage in row.passages] == [
        (0, 4),
        (40_004, 40_007),
    ]
    assert row.score > 0.5 and all(0 < passage.e_value < 1 for passage in row.passages)


def test_drop_toxic_preserves_edge_case_rows_without_shuffle(spark, model):
    docs_df = frame(
        spark, [*make_edge_case_rows(), (9000, _text(1, True)), (None, _text(2, True))]
    ).checkpoint()
    clean_df = model.drop_toxic(docs_df)
    assert clean_df.columns == docs_df.columns and collect_row_counts(
        clean_df, "doc_id", "text"
    ) == Counter(make_edge_case_rows())
    assert "Exchange" not in get_executed_plan(clean_df)
    assert collect_row_counts(model.score(clean_df), "score") == {
        (model.calibration.floor,): len(make_edge_case_rows())
    }


def test_saved_model_preserves_scores_and_cannot_be_overwritten(spark, model, tmp_path):
    docs_df = frame(spark, [(n, _text(n, n % 2 == 0)) for n in range(1000, 1020)])
    model.save(spark, tmp_path)
    loaded = ToxicityModel.load(spark, tmp_path)
    columns = ["doc_id", "score", "evidence"]
    assert collect_row_counts(loaded.score(docs_df), *columns) == collect_row_counts(
        model.score(docs_df), *columns
    )
    with pytest.raises(FileExistsError):
        model.save(spark, tmp_path)


def test_score_matches_base_rate_without_predictive_words(spark):
    docs_df = frame(spark, [(n, _text(n, False)) for n in range(200)])
    model = ToxicityModel.fit(
        docs_df,
        frame(spark, [(n, int(n % 10 == 0)) for n in range(200)], LABELS_SCHEMA),
    )
    assert [
        score for (score,) in collect_row_counts(model.score(docs_df), "score")
    ] == [approx(0.1, abs=0.02)]


def test_model_fit_without_labels_keeps_all_rows_and_handles_empty_input(spark):
    model = ToxicityModel.fit(frame(spark, []), frame(spark, [], LABELS_SCHEMA))
    assert model.drop_toxic(frame(spark, make_edge_case_rows())).count() == len(
        make_edge_case_rows()
    )
    assert model.score(frame(spark, [])).collect() == []
