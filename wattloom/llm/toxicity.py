"""Toxic passage detection using maximal scoring segments (Ruzzo and Tompa, 1999) and Karlin-Altschul statistics."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm import arrays
from wattloom.llm.blocks import rebatch_into_blocks, map_text_blocks
from wattloom.llm.corpus import select_keyed_docs, sample_by_hash, text_or_empty
from wattloom.llm.staging import store
from wattloom.llm.tokens import LETTERS_AND_DIGITS, WordTokens, build_list_array
from wattloom.sources.locations import Location, PathLike
from wattloom.sources.scratch import scratch_scope

THRESHOLD = 0.3

_NUM_FOLDS = 4
_NUM_SALTS = 256
_LABEL_FOLD_COLUMNS = [
    f"{label}{fold}" for label in ("clean", "toxic") for fold in range(_NUM_FOLDS)
]
_PASSAGES_SCHEMA = (
    "passages array<struct<start: long, stop: long, score: double, e_value: double>>"
)


class Lexicon(NamedTuple):
    """The vocabulary, its log-odds scores and the Karlin-Altschul K. The last score is for out-of-vocabulary words."""

    words: pa.Array
    scores: np.ndarray
    k: float


class Calibration(NamedTuple):
    """A Gumbel CDF mapping evidence to the probability of a toxic label, with a floor and ceiling for label noise."""

    location: float
    scale: float
    floor: float
    ceiling: float

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return self.floor + (self.ceiling - self.floor) * _gumbel_cdf(
            evidence, self.location, self.scale
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity classifier with calibrated probabilities."""

    lexicon: Lexicon
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labels: int = 200_000,
        *,
        prior: float = 0.5,
    ) -> ToxicityModel:
        """Fit on the texts of at most ``max_labels`` (``doc_id``, ``toxic``) rows, sampled by hash.

        Every word is scored by its log-odds under a Dirichlet mixture prior: a word is either neutral or has its own
        odds, with ``prior`` pseudo-counts. Words with a low document frequency shrink towards neutral.
        The calibration is cross-fitted on out-of-fold evidence.

        Null labels and ids are skipped. Texts are deduplicated and take their majority label, with ties going to toxic.
        If no word is informative, every score equals the toxic base rate. With no labels, scores are close to 0.
        """
        label_df = labels.select(
            labels["doc_id"].cast("long"), labels["toxic"].cast("int")
        ).dropna()
        label_df = sample_by_hash(label_df, F.xxhash64("doc_id", "toxic"), max_labels)
        with scratch_scope():
            texts = (
                select_keyed_docs(docs)
                .join(F.broadcast(label_df), "doc_id")
                .groupBy("text")
            )
            texts = texts.agg(F.expr("int(avg(toxic) >= 0.5) AS toxic"))
            texts = store(
                texts.withColumn("fold", F.pmod(F.xxhash64("text"), _NUM_FOLDS)),
                "labelled",
            )
            fit_lexicon = partial(_build_lexicon, *_build_vocabulary(texts), prior)
            out_of_fold = [
                fit_lexicon(np.arange(_NUM_FOLDS) != fold) for fold in range(_NUM_FOLDS)
            ]
            evidence = map_text_blocks(
                texts,
                partial(_score_held_out, out_of_fold),
                "evidence double, toxic int",
            )
            bins = (
                evidence.groupBy(F.round("evidence", 1))
                .agg(F.count("*"), F.sum("toxic"))
                .collect()
            )
        return cls(
            fit_lexicon(np.full(_NUM_FOLDS, True)),
            _calibrate(*np.array(sorted(bins), float).reshape(-1, 3).T),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of every document in a single pass, without a shuffle.

        Returns ``doc_id``, ``score`` (the probability of a toxic label), ``evidence`` and ``passages`` for every row.
        A passage is a maximal scoring segment with an E-value below 1, i.e. expected less than once by chance in a
        clean text of the same length. The evidence is the sum of ``-ln(e_value)`` over passages. Null or empty texts
        have no passages and get the lowest score. Scores depend only on the text, so duplicate rows get the same
        result and ids and other columns are unconstrained. Empty input gives empty output.
        """
        lexicon = self.lexicon
        calibration = self.calibration

        def score_block(rows: pa.Table) -> dict:
            evidence, passages = _score_texts(lexicon, rows["text"])
            score = calibration.probability(evidence)
            return {
                "doc_id": rows["doc_id"],
                "score": score,
                "evidence": evidence,
                "passages": passages,
            }

        return map_text_blocks(
            select_keyed_docs(docs).drop("doc"),
            score_block,
            f"doc_id long, score double, evidence double, {_PASSAGES_SCHEMA}",
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged. Filters during the scan, without a shuffle."""
        lexicon = self.lexicon
        calibration = self.calibration

        def is_clean(texts: pa.Array) -> pa.Array:
            evidence = [
                _score_texts(lexicon, block["text"])[0]
                for block in rebatch_into_blocks([pa.record_batch({"text": texts})])
            ]
            return pa.array(
                calibration.probability(np.concatenate([[], *evidence])) < threshold
            )

        return docs.where(F.arrow_udf(is_clean, "boolean")(text_or_empty(docs)))

    def save(self, spark: SparkSession, path: PathLike) -> None:
        """Atomically write the model to a new directory, as JSON so that the vocabulary can be inspected."""
        words = [
            word.decode(errors="surrogateescape")
            for word in self.lexicon.words.to_pylist()
        ]
        *scores, oov_score = self.lexicon.scores.tolist()
        payload = {
            "words": dict(zip(words, scores)),
            "background": oov_score,
            "calibration": self.calibration._asdict(),
        }
        (Location(spark, path) / "model.json").publish_json(
            payload | {"k": self.lexicon.k}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> ToxicityModel:
        """Load a saved model from a directory."""
        payload = (Location(spark, path) / "model.json").read_json()
        words = pa.array(
            [word.encode(errors="surrogateescape") for word in payload["words"]],
            pa.large_binary(),
        )
        scores = np.array([*payload["words"].values(), payload["background"]])
        # Models saved without K contain only rare, high-scoring words, so K is the background drift between them.
        k = payload.get("k", max(-math.expm1(payload["background"]), 1e-3))
        return cls(Lexicon(words, scores, k), Calibration(**payload["calibration"]))


def find_maximal_segments(
    steps: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return ``(start, stop, score)`` for every maximal scoring segment, in linear time.

    ``steps`` yields the position of each positive score, in order, with the cumulative score before and after it.
    """
    # Each candidate links to the nearest earlier one with a lower starting total, so the search skips those between.
    candidates: list[tuple[int, int, float, float, int]] = []
    for position, low, high in steps:
        start = position
        while True:
            prev_idx = len(candidates) - 1
            while prev_idx >= 0 and candidates[prev_idx][2] >= low:
                prev_idx = candidates[prev_idx][4]
            if prev_idx < 0 or candidates[prev_idx][3] >= high:
                break
            start, _, low, _, _ = candidates[prev_idx]
            del candidates[prev_idx:]
        candidates.append((start, position + 1, low, high, prev_idx))
    return [(start, stop, high - low) for start, stop, low, high, _ in candidates]


def _lookup_word_indices(lexicon: Lexicon, words: pa.Array) -> np.ndarray:
    """Return each word's index in the lexicon, or -1 if it is out of vocabulary.

    The hash table is built from the block's distinct words, as there are far fewer of them than lexicon entries.
    """
    encoded = words.dictionary_encode()
    word_ids = pc.index_in(lexicon.words, encoded.dictionary).fill_null(-1).to_numpy()
    lexicon_ids = np.full(len(encoded.dictionary), -1)
    lexicon_ids[word_ids[word_ids >= 0]] = np.flatnonzero(word_ids >= 0)
    return lexicon_ids[encoded.indices.to_numpy()]


def _score_texts(
    lexicon: Lexicon, texts: pa.ChunkedArray
) -> tuple[np.ndarray, pa.Array]:
    """Return the evidence and significant passages for each text."""
    words = WordTokens(texts, LETTERS_AND_DIGITS, lower=True)
    lexicon_ids = _lookup_word_indices(lexicon, words.strings())
    matches = np.flatnonzero(lexicon_ids >= 0)
    oov_score = lexicon.scores[-1]
    text_ids = np.searchsorted(words.bounds, matches, "right") - 1
    segments = []
    for first, count in zip(*arrays.find_runs(text_ids)):
        text_matches = matches[first : first + count]
        positions, scores = (
            text_matches - words.bounds[text_ids[first]],
            lexicon.scores[lexicon_ids[text_matches]],
        )
        totals = np.cumsum(scores) + oov_score * (positions - np.arange(count))
        steps = zip(
            *(
                column[scores > 0].tolist()
                for column in (positions, totals - scores, totals)
            )
        )
        segments += [
            (text_ids[first], *segment) for segment in find_maximal_segments(steps)
        ]
    segments = np.array(segments).reshape(-1, 4).T
    (text_ids, starts, stops), scores = segments[:3].astype(np.int64), segments[3]

    # The E-value is K n exp(-lambda S), where lambda = 1 for log-odds scores.
    evidence = scores - np.log(lexicon.k * np.diff(words.bounds)[text_ids])
    text_ids, starts, stops, scores, evidence = (
        c[evidence > 0] for c in (text_ids, starts, stops, scores, evidence)
    )
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    passages = build_list_array(
        offsets, start=starts, stop=stops, score=scores, e_value=np.exp(-evidence)
    )
    return np.bincount(text_ids, evidence, len(texts)).astype(float), passages


def _count_words(rows: pa.Table) -> dict:
    """Count each word's document frequency (``holders``) and term frequency (``uses``) by label and fold."""
    words = WordTokens(rows["text"], LETTERS_AND_DIGITS, lower=True)
    encoded = words.strings().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    text_ids = arrays.offsets_to_segment_ids(words.bounds)
    cells = (rows["toxic"].to_numpy() * _NUM_FOLDS + rows["fold"].to_numpy())[
        text_ids
    ] * vocab_size + word_ids
    counts = {"word": encoded.dictionary}
    for metric, indices in (
        ("holders", cells[arrays.distinct(text_ids * vocab_size + word_ids)[0]]),
        ("uses", cells),
    ):
        table = np.bincount(
            indices, minlength=len(_LABEL_FOLD_COLUMNS) * vocab_size
        ).reshape(len(_LABEL_FOLD_COLUMNS), vocab_size)
        counts |= {
            f"{metric}_{label_fold}": column
            for label_fold, column in zip(_LABEL_FOLD_COLUMNS, table)
        }
    return counts


def _build_vocabulary(
    texts: DataFrame,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Collect the vocabulary, grouping words with identical counts.

    Returns the words, the group sizes, and the document and term frequencies indexed by label, fold and group.
    """
    names = [
        f"{metric}_{label_fold}"
        for metric in ("holders", "uses")
        for label_fold in _LABEL_FOLD_COLUMNS
    ]
    counts = map_text_blocks(
        texts,
        _count_words,
        ", ".join(["word binary", *[f"{name} long" for name in names]]),
    )
    counts = store(
        counts.groupBy("word").agg(*[F.sum(name).alias(name) for name in names]),
        "words",
    )
    groups = counts.groupBy(
        *names, F.pmod(F.xxhash64("word"), _NUM_SALTS).alias("salt")
    )
    table = groups.agg(F.sort_array(F.collect_list("word")).alias("words")).toArrow()
    order = pc.sort_indices(table, [(name, "ascending") for name in (*names, "salt")])
    columns = np.empty((len(names), len(table)), np.int64)
    for column, name in zip(columns, names):
        column[:] = table[name].take(order).to_numpy()
    words = (
        table["words"]
        .cast(pa.large_list(pa.large_binary()))
        .combine_chunks()
        .take(order)
    )
    return (
        words.flatten(),
        words.value_lengths().to_numpy(),
        *columns.reshape(2, 2, _NUM_FOLDS, len(table)),
    )


def _informative_probability(
    holders: np.ndarray, sizes: np.ndarray, prior: float
) -> np.ndarray:
    """Return each word group's posterior probability of being informative, given its document frequency per label."""

    def log_pochhammer(start: float, counts: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(np.log(start + np.arange(counts.max()))))[counts]

    base_rates = holders @ sizes / (holders @ sizes).sum()
    log_ratios = sum(
        log_pochhammer(prior * p, freq) - freq * math.log(p)
        for p, freq in zip(base_rates, holders)
    )
    log_ratios -= log_pochhammer(prior, holders.sum(axis=0))
    # Choose the mixture weight by maximum likelihood over the whole vocabulary.
    unique_ratios, inverse = np.unique(log_ratios, return_inverse=True)
    log_odds = np.linspace(-15, 5, 201).reshape(-1, 1)
    log_lik = (
        np.logaddexp(0, log_odds + unique_ratios) - np.logaddexp(0, log_odds)
    ) @ np.bincount(inverse, sizes)
    return np.exp(-np.logaddexp(0, -log_odds[log_lik.argmax()] - log_ratios))


def _build_lexicon(
    words: pa.Array,
    sizes: np.ndarray,
    holders: np.ndarray,
    uses: np.ndarray,
    prior: float,
    folds: np.ndarray,
) -> Lexicon:
    # Append a zero-count group for out-of-vocabulary words.
    holders, uses = (
        np.pad(counts[:, folds].sum(axis=1), ((0, 0), (0, 1)))
        for counts in (holders, uses)
    )
    sizes = np.append(sizes, 1)
    totals = holders @ sizes
    if not totals.all():
        return Lexicon(words, np.zeros(len(words) + 1), 1.0)
    # Pseudo-counts proportional to each label's size shrink every word towards even odds.
    p_informative = _informative_probability(holders, sizes, prior)
    pseudo_counts = prior * totals / totals.sum()
    # Split term frequency across labels by document frequency, so repetition in one text cannot skew a word's score.
    smoothed = holders + pseudo_counts[:, None]
    neutral = holders @ (sizes * (1 - p_informative)) + pseudo_counts
    label_probs = p_informative * smoothed / smoothed.sum(axis=0) + np.outer(
        neutral / neutral.sum(), 1 - p_informative
    )
    counts = label_probs * uses.sum(axis=0) * sizes
    log_clean, log_toxic = np.log(label_probs / counts.sum(axis=1, keepdims=True))
    # Segments start at a positive-scoring word, so K is at most the fraction of such words in toxic text.
    k = counts[1, log_toxic > log_clean].sum() / counts[1].sum()
    return Lexicon(words, np.repeat(log_toxic - log_clean, sizes), float(k) or 1.0)


def _score_held_out(unseen: list[Lexicon], rows: pa.Table) -> dict:
    evidence = np.zeros(len(rows))
    folds = rows["fold"].to_numpy()
    for fold in np.unique(folds):
        evidence[folds == fold] = _score_texts(
            unseen[fold], rows["text"].filter(folds == fold)
        )[0]
    return {"evidence": evidence, "toxic": rows["toxic"]}


def _gumbel_cdf(
    evidence: np.ndarray, location: float | np.ndarray, scale: float | np.ndarray
) -> np.ndarray:
    return (evidence > 0) * np.exp(
        -np.exp(np.minimum((location - evidence) / scale, 50))
    )


def _calibrate(
    evidence: np.ndarray, n_texts: np.ndarray, n_toxic: np.ndarray
) -> Calibration:
    """Fit the calibration as the posterior mean over a parameter grid.

    Unlike the maximum likelihood estimate, the posterior mean is unique even when the labels are separable.
    """
    grid = np.meshgrid(np.geomspace(0.1, 100, 60), 2.0 ** np.arange(-2, 5))
    locations, scales = (axis.reshape(-1, 1) for axis in grid)
    cdf = _gumbel_cdf(evidence, locations, scales)
    floors, ceilings = np.full_like(locations, 0.1), np.full_like(locations, 0.9)
    for _ in range(12):
        prob = floors + (ceilings - floors) * cdf
        floors, ceilings = (
            _expected_rate(
                weight * rate * n_toxic / prob,
                weight * (1 - rate) * (n_texts - n_toxic) / (1 - prob),
                prior,
            )
            for weight, rate, prior in ((1 - cdf, floors, 0.01), (cdf, ceilings, 0.99))
        )
    prob = floors + (ceilings - floors) * cdf
    log_lik = np.log(prob) @ n_toxic + np.log1p(-prob) @ (n_texts - n_toxic)
    log_params = np.log(
        np.hstack([locations, scales, floors, np.maximum(floors, ceilings)])
    )
    return Calibration(
        *np.exp(
            np.average(log_params, axis=0, weights=np.exp(log_lik - log_lik.max()))
        ).tolist()
    )


def _expected_rate(
    n_toxic: np.ndarray, n_clean: np.ndarray, prior: float
) -> np.ndarray:
    return (n_toxic.sum(axis=1, keepdims=True) + prior) / (
        (n_toxic + n_clean).sum(axis=1, keepdims=True) + 1
    )
