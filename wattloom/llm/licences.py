"""Licence notice detection with a trained paragraph classifier, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions import sql
from wattloom.llm import licence_notices
from wattloom.llm.corpus import select_keyed_docs, sample_by_hash
from wattloom.llm.licence_notices import UNKNOWN_FAMILY
from wattloom.llm.staging import store
from wattloom.sources.locations import Location, PathLike
from wattloom.sources.scratch import scratch_scope

LINE_BREAK = "\n"
MIN_SIMILARITY = 0.8

LabelledExamples = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class LicenceClassifier:
    """A multinomial logistic regression on binary unigram and bigram features. The first family is the unknown class.

    ``weights`` has one row per vocabulary n-gram, and ``templates`` holds each family's templates as lists of n-grams.
    """

    families: list[str]
    vocabulary: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    templates: list[list[list[str]]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        examples: LabelledExamples | None = None,
        templates: LabelledExamples | None = None,
        max_background: int = 2000,
        separator: str = LINE_BREAK,
    ) -> LicenceClassifier:
        """Train on ``(family, paragraph)`` examples (the standard notices by default) and negatives from the corpus.

        Up to ``max_background`` documents are sampled by hash, and one paragraph from each is labelled unknown, or
        dropped if it matches a template. A fifth of all examples is held out to fit a temperature and an unknown-class
        bias, so that the probability of that class is calibrated. The corpus may be empty.
        """
        spark = docs.sparkSession
        examples, templates = (
            examples or licence_notices.generate_labelled_notices(),
            templates or licence_notices.templates(),
        )
        families = [
            UNKNOWN_FAMILY,
            *sorted({family for family, _ in examples} - {UNKNOWN_FAMILY}),
        ]
        template_rows = _with_ngrams(_create_examples_df(spark, templates)).collect()
        templates_by_family = [
            [row.grams for row in template_rows if row.family == family and row.grams]
            for family in families
        ]
        labelled = _with_ngrams(_create_examples_df(spark, [*examples, *templates]))
        similarity_sql = _template_similarity_sql(
            "grams",
            _ngram_arrays_sql(
                ngrams for group in templates_by_family for ngrams in group
            ),
        )

        with scratch_scope():
            negatives = store(
                _with_ngrams(
                    _sample_negative_examples(docs, max_background, separator)
                ),
                "background",
            )
            negatives = negatives.where(f"{similarity_sql} < {MIN_SIMILARITY}")
            dataset = labelled.withColumn("given", F.lit(True)).union(
                negatives.withColumn("given", F.lit(False))
            )
            label_sql = f"double(array_position({sql.text_array(families)}, family) - 1) AS label"
            dataset = dataset.selectExpr(
                label_sql, "grams", "given", "pmod(xxhash64(text), 5) = 0 AS held_out"
            )
            dataset = store(dataset.coalesce(1), "examples").coalesce(1)
            # Use only n-grams from the labelled examples, most frequent in the corpus first to speed up scan lookups.
            ngrams = dataset.select(F.explode("grams").alias("gram"), "given").groupBy(
                "gram"
            )
            ngrams = ngrams.agg(
                F.max("given").alias("given"), F.count_if(~F.col("given")).alias("uses")
            ).where("given")
            vocabulary = [
                row.gram
                for row in sorted(
                    ngrams.collect(), key=lambda row: (-row.uses, row.gram)
                )
            ]
            dataset = CountVectorizerModel.from_vocabulary(
                vocabulary, "grams", "features", binary=True
            ).transform(dataset)
            estimator = LogisticRegression(
                family="multinomial", regParam=1e-3, maxIter=30
            )
            model = estimator.fit(
                dataset.where("NOT held_out").withMetadata(
                    "label", _nominal_metadata(len(families))
                )
            )
            held_out = dataset.where("held_out").select("label", "features").collect()

        weights, intercepts = (
            model.coefficientMatrix.toArray().T,
            model.interceptVector.toArray(),
        )
        logits = np.array(
            [row.features.dot(weights) + intercepts for row in held_out]
        ).reshape(-1, len(families))
        temperature, bias = _calibrate(
            logits, np.array([row.label for row in held_out], int)
        )
        intercepts = intercepts / temperature + bias * np.eye(len(families))[0]
        return cls(
            families, vocabulary, weights / temperature, intercepts, templates_by_family
        )

    def scan(
        self,
        docs: DataFrame,
        separator: str = LINE_BREAK,
        min_similarity: float = MIN_SIMILARITY,
    ) -> DataFrame:
        """Split each text on the ``separator`` regex and classify every paragraph, in one pass without a shuffle.

        Returns ``doc_id``, ``n_paragraphs``, ``findings``, ``licences`` and ``licence`` for each row. A finding is a
        paragraph predicted to belong to a known family. It is confirmed if that paragraph and the next (a clause may
        wrap) contain at least ``min_similarity`` of the n-grams in one of the family's templates. ``licences`` lists
        the confirmed families, and ``licence`` is the most probable one, with ties going to the earliest paragraph.
        It is ``unknown`` when nothing is confirmed, including for null or empty text.

        Results depend only on the text, so duplicate rows get the same result, and ids and other columns are
        unconstrained. Long texts are not truncated, and empty input gives empty output.
        """
        weights_sql = f"array({', '.join(map(_double_array_sql, self.weights))})"
        ngram_weights_sql = f"element_at({weights_sql}, int(array_position({sql.text_array(self.vocabulary)}, gram)))"
        add_weights_sql = (
            f"zip_with(sums, {ngram_weights_sql}, (so_far, weight) -> so_far + weight)"
        )
        logits_sql = f"aggregate(grams, {_double_array_sql(self.intercepts)}, (sums, gram) -> {add_weights_sql})"
        templates_sql = (
            f"array({', '.join(map(_ngram_arrays_sql, self.templates))})[p.best]"
        )
        in_vocabulary_sql = sql.is_one_of("gram", self.vocabulary)
        # Each step adds an array column derived from the previous step.
        steps = {
            "paragraphs": _split_paragraphs_sql(separator),
            "worded": f"transform(paragraphs, paragraph -> {_split_words_sql('paragraph')})",
            "known": f"transform(worded, words -> array_distinct(filter({_NGRAMS_SQL}, gram -> {in_vocabulary_sql})))",
            "scored": f"transform(known, (grams, place) -> struct(place, {logits_sql} AS logits))",
            "notices": "transform(filter(scored, p -> array_max(p.logits) > p.logits[0]), p -> struct(p.place,"
            " int(array_position(p.logits, array_max(p.logits))) - 1 AS best,"
            " aggregate(p.logits, 0D, (total, logit) -> total + exp(logit - array_max(p.logits))) AS odds))",
            "findings": "transform(notices, p -> struct(p.place AS paragraph,"
            f" {sql.text_array(self.families)}[p.best] AS family, 1 / p.odds AS probability,"
            f" {_template_similarity_sql('flatten(slice(known, p.place + 1, 2))', templates_sql)} AS similarity))",
            "confirmed": f"filter(findings, f -> f.similarity >= {sql.number(min_similarity)})",
            "ranked": "transform(confirmed, f -> struct(-f.probability, f.paragraph, f.family AS family))",
        }
        df = select_keyed_docs(docs)
        for name, expression in steps.items():
            df = df.withColumn(name, F.expr(expression))
        return df.selectExpr(
            "doc_id",
            "size(paragraphs) AS n_paragraphs",
            f"coalesce(array_min(ranked).family, '{UNKNOWN_FAMILY}') AS licence",
            "sort_array(array_distinct(confirmed.family)) AS licences",
            "findings",
        )

    def save(self, spark: SparkSession, path: PathLike) -> None:
        """Atomically save the classifier to a new directory."""
        model_data = asdict(self) | {
            "weights": self.weights.tolist(),
            "intercepts": self.intercepts.tolist(),
        }
        (Location(spark, path) / "model.json").publish_json(model_data)

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> LicenceClassifier:
        """Load a saved classifier from a directory."""
        model_data = (Location(spark, path) / "model.json").read_json()
        return cls(
            **model_data
            | {name: np.array(model_data[name]) for name in ("weights", "intercepts")}
        )


# Unigrams and bigrams of the `words` array.
_NGRAMS_SQL = "concat(words, zip_with(words, slice(words, 2, size(words)), (one, next) -> concat_ws(' ', one, next)))"


def _split_paragraphs_sql(separator: str) -> str:
    return f"array_remove(split(text, {sql.text(separator)}), '')"


def _split_words_sql(paragraph: str) -> str:
    return rf"array_remove(split(lower({paragraph}), r'[^\p{{L}}\p{{N}}]+'), '')"


def _template_similarity_sql(ngrams: str, templates: str) -> str:
    """Build SQL for the largest fraction of any template's n-grams contained in ``ngrams``."""
    return f"coalesce(array_max(transform({templates}, t -> size(array_intersect(t, {ngrams})) / size(t))), 0D)"


def _ngram_arrays_sql(lists: Iterable[Sequence[str]]) -> str:
    return sql.array(map(sql.text_array, lists), "ARRAY<STRING>")


def _double_array_sql(values: Iterable[float]) -> str:
    return f"array({', '.join(f'{value:.5f}D' for value in values)})"


def _nominal_metadata(num_classes: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": num_classes}}


def _create_examples_df(spark: SparkSession, examples: LabelledExamples) -> DataFrame:
    values = ", ".join(
        f"({sql.text(family)}, {sql.text(text)})" for family, text in examples
    )
    return spark.sql(f"SELECT * FROM VALUES {values} AS examples(family, text)")


def _with_ngrams(df: DataFrame) -> DataFrame:
    tokenized = df.selectExpr("family", "text", f"{_split_words_sql('text')} AS words")
    return tokenized.selectExpr(
        "family", "text", f"array_distinct({_NGRAMS_SQL}) AS grams"
    )


def _sample_negative_examples(docs: DataFrame, limit: int, separator: str) -> DataFrame:
    split_docs = select_keyed_docs(docs).selectExpr(
        "xxhash64(doc) AS draw", f"{_split_paragraphs_sql(separator)} AS paragraphs"
    )
    candidates = split_docs.selectExpr(
        "draw",
        "get(paragraphs, int(pmod(draw, greatest(size(paragraphs), 1)))) AS text",
    )
    return (
        sample_by_hash(candidates, F.col("draw"), limit)
        .dropna()
        .selectExpr(f"'{UNKNOWN_FAMILY}' AS family", "text")
    )


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class bias on held-out log loss, regularised towards no adjustment."""

    def compute_loss(params: tuple[float, float]) -> float:
        temperature, bias = params
        scaled = logits / temperature
        scaled[:, 0] += bias
        log_losses = (
            np.logaddexp.reduce(scaled, axis=1) - scaled[np.arange(len(labels)), labels]
        )
        return log_losses.sum() + (np.log2(temperature) ** 2 + bias**2) / 2

    return min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-4, 4, 17)), key=compute_loss
    )
