"""Test the Katz backoff language model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pytest import approx

from tests.llm.corpora import frame, make_edge_case_rows, nulls_last_key, split
from wattloom import Location
from wattloom.llm import katz, ngram_tables
from wattloom.llm.blocks import unpack
from wattloom.llm.katz import KatzModel, good_turing_discounts
from wattloom.llm.ngram_tables import PartitionLayout

END_TOKEN = None
WORDS = [f"w{n}" for n in range(60)]


def _generate_sentences(seed: int, count: int) -> list[str]:
    """Generate texts in which each word is often followed by the next word in the vocabulary."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        word_ids = [0]
        for _ in range(rng.randrange(12)):
            word_ids.append(
                word_ids[-1] + 1 if rng.random() < 0.5 else int(rng.paretovariate(0.5))
            )
        texts.append(" ".join(WORDS[word_id % len(WORDS)] for word_id in word_ids[1:]))
    return texts


class ReferenceKatzModel:
    def __init__(self, texts, min_counts):
        self.order, counts = len(min_counts), Counter()
        for text in texts:
            tokens = (END_TOKEN, *split(text, lower=True), END_TOKEN)
            for end in range(2, len(tokens) + 1):
                counts.update(
                    tokens[end - n : end] for n in range(min(self.order, end) + 1)
                )
        self.counts = counts
        self.followers = defaultdict(set)
        self.given_up = {}
        for n, min_count in enumerate(min_counts, 1):
            ngram_counts = {
                ngram: count for ngram, count in counts.items() if len(ngram) == n
            }
            self.given_up[n] = good_turing_discounts(Counter(ngram_counts.values()))
            for ngram in (
                ngram for ngram, count in ngram_counts.items() if count >= min_count
            ):
                self.followers[ngram[:-1]].add(ngram[-1])

    def probability(self, context, word):
        if word in self.followers[context]:
            count = self.counts[*context, word]
            return (
                count - self.given_up[len(context) + 1][min(count, 6)]
            ) / self.counts[context]
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / len(self.followers[()])
        )
        return self.weight(context) * lower_order_prob

    @cache
    def weight(self, context):
        leftover_mass = [
            1 - sum(self.probability(ctx, w) for w in self.followers[context])
            for ctx in (context, context[1:])
        ]
        return leftover_mass[0] / leftover_mass[1] if context else leftover_mass[0]

    def scores(self, text):
        tokens = (END_TOKEN, *split(text, lower=True), END_TOKEN)
        counts = [self.counts[token,] for token in tokens[1:]]
        base_probs = [
            (count + 0.5) / (self.counts[()] + 0.5 * (len(self.followers[()]) + 1))
            for count in counts
        ]
        contexts = [
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        ]
        probs = map(self.probability, contexts, tokens[1:])
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(map(math.log10, base_probs)),
            sum(map(math.log10, probs)),
        )


def _assert_scores(spark, model, reference, rows):
    actual = (
        model.score(frame(spark, rows))
        .select("doc_id", "n_tokens", "n_known", "base_score", "score")
        .collect()
    )
    expected = sorted(
        (nulls_last_key(doc_id), *reference.scores(text)) for doc_id, text in rows
    )
    assert sorted((nulls_last_key(doc_id), *rest) for doc_id, *rest in actual) == [
        approx(row, rel=1e-8) for row in expected
    ]


TRAINING_ROWS = [*enumerate(_generate_sentences(1, 400)), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def model(spark):
    return KatzModel.fit(frame(spark, TRAINING_ROWS))


def test_reloaded_model_matches_reference(spark, model, tmp_path):
    model.save(tmp_path / "model")
    rows = [
        *TRAINING_ROWS,
        *enumerate([*_generate_sentences(2, 50), "W1 never seen w2", "unknown"], 1000),
    ]
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], (1, 1, 1))
    _assert_scores(spark, KatzModel.load(spark, tmp_path / "model"), reference, rows)


def test_batched_scoring_deletes_tokenized_files_before_ngram_lookup(
    spark, model, monkeypatch
):
    tokenize = katz.tokenize
    look_up = katz.look_up
    files = []
    on_disk = []

    def tokenize_spy(docs):
        corpus = tokenize(docs)
        files.extend(Location(spark, file) for file in corpus.frame.inputFiles())
        assert files and all(file.exists() for file in files)
        return corpus

    def look_up_spy(*args):
        on_disk.append(any(file.exists() for file in files))
        return look_up(*args)

    monkeypatch.setattr(katz, "tokenize", tokenize_spy)
    monkeypatch.setattr(katz, "look_up", look_up_spy)
    monkeypatch.setattr(ngram_tables, "TOKEN_BLOCK_BYTES", 2000)
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], (1, 1, 1))
    _assert_scores(
        spark, model, reference, list(enumerate(_generate_sentences(6, 300)))
    )
    assert len(on_disk) > model.estimates.order and not any(on_disk)


def test_lookup_omits_unneeded_backoff_weights(spark, model, monkeypatch):
    look_up, weights = katz.look_up, []

    def look_up_spy(*args):
        responses = look_up(*args)
        weights.extend(
            column for row in responses.collect() for column in unpack(row.payload)[1:]
        )
        return responses

    monkeypatch.setattr(katz, "look_up", look_up_spy)
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], (1, 1, 1))
    _assert_scores(spark, model, reference, TRAINING_ROWS[:100])
    # The first word has no trigram, so the backoff weight of the preceding end token is always requested.
    nonzero_weights = set(np.concatenate(weights).view(np.float64)) - {0}
    assert list(nonzero_weights) == [approx(math.log10(reference.weight((END_TOKEN,))))]


def test_unigram_model_matches_reference(spark):
    rows = list(enumerate([*_generate_sentences(7, 60), "never seen"]))
    model = KatzModel.fit(frame(spark, rows[:40]), (1,))
    _assert_scores(
        spark, model, ReferenceKatzModel([text for _, text in rows[:40]], (1,)), rows
    )


def test_singleton_trigram_affects_score(spark):
    model = KatzModel.fit(frame(spark, [(1, "a b c"), (2, "d b e")]))
    # Both texts have the same unigram and bigram frequencies, so only the trigram distinguishes them.
    seen, unseen = (
        model.score(frame(spark, [(1, "a b c"), (2, "a b e")]))
        .orderBy("doc_id")
        .collect()
    )
    assert seen.score - unseen.score == approx(math.log10(3))


def test_higher_order_model_with_multilevel_aggregation_matches_reference(spark):
    rows = list(enumerate(_generate_sentences(3, 200)))
    min_counts = (1, 1, 1, 2)
    model = KatzModel.fit(
        frame(spark, rows[:150]), min_counts, PartitionLayout(partitions=4, fan_out=2)
    )
    _assert_scores(
        spark,
        model,
        ReferenceKatzModel([text for _, text in rows[:150]], min_counts),
        rows,
    )


def test_probabilities_sum_to_one_including_end_and_unknown_tokens():
    reference = ReferenceKatzModel(_generate_sentences(1, 400), (1, 1, 2))
    for context in [
        (),
        (END_TOKEN,),
        (b"w1",),
        (END_TOKEN, b"w1"),
        (b"w1", b"w2"),
        (b"new", b"w2"),
        (b"w2", b"new"),
    ]:
        words = [*reference.followers[()], *range(len(reference.followers[()]))]
        assert sum(reference.probability(context, word) for word in words) == approx(
            1, 1e-12
        )


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, model):
    scores_df = model.score(frame(spark, list(enumerate(_generate_sentences(4, 200)))))
    gain, error = scores_df.selectExpr(
        "avg(score - base_score)", "max(abs(log10(perplexity) + score / n_tokens))"
    ).first()
    assert gain > 1 and error < 1e-12


def test_gibberish_has_highest_perplexity(spark, model):
    scores_df = model.score(
        frame(
            spark, [(-1, "qq zz xx kk vv jj"), *enumerate(_generate_sentences(5, 50))]
        )
    )
    assert scores_df.orderBy("perplexity").tail(1)[0].doc_id == -1


def test_discounts_match_hand_computed_values():
    # The cutoff correction is 6 * 10 / 1000 of the singleton mass, so a count of 1 is discounted to (0.6 - 0.06) / 0.94.
    assert good_turing_discounts([0, 1000, 300, 120, 60, 30, 10])[:3] == approx(
        [0, 0.4 / 0.94, 0.8 / 0.94]
    )
    assert good_turing_discounts([0, 0, 0, 7, 0, 0, 0])[1:6] == [0.5] * 5


def test_fit_and_score_handle_empty_input(spark, model):
    (row,) = (
        KatzModel.fit(frame(spark, []), (1, 1))
        .score(frame(spark, [(1, "a b")]))
        .collect()
    )
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)
    assert model.score(frame(spark, [])).collect() == []
