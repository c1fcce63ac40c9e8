"""Text classifier that suggests categories for process names missing from the lookup table."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame

from wattloom.functions import sql
from wattloom.models.training import InsufficientDataError
from wattloom.operators.frames import stack
from wattloom.operators.levels import collect_per_level

# Hold out one in five labelled names, selected by hash, to measure the accuracy of the suggestions.
IS_HELD_OUT = f"{sql.hash_bucket('md5(frgnd_proc_name)', 5)} = 0"

_NGRAM_LENGTHS = (4, 5, 6)
_NUM_HASH_FEATURES = 1 << 16
_SMOOTHING = 0.3


def fit_name_classifier(labelled_df: DataFrame) -> PipelineModel:
    """Fit a naive Bayes pipeline that predicts ``suggested_category`` from character n-grams of ``frgnd_proc_name``."""
    categories = sorted(
        row[0]
        for row in collect_per_level(labelled_df.selectExpr("sw_category").distinct())
    )
    if not categories:
        raise InsufficientDataError("there are no labelled names to learn from")
    ngrams = ", ".join(
        f"regexp_extract_all(lower(frgnd_proc_name), '(?s)(?=(.{{{n}}}))', 1)"
        for n in _NGRAM_LENGTHS
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, concat({ngrams}) AS grams FROM __THIS__"),
        HashingTF(
            inputCol="grams",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="suggested_category", labels=categories
        ),
    ]
    indexer = StringIndexerModel.from_labels(
        categories, inputCol="sw_category", outputCol="label"
    )
    return Pipeline(stages=stages).fit(indexer.transform(labelled_df))


def suggest_categories(app_categories: DataFrame, app_usage: DataFrame) -> DataFrame:
    """Suggest a category for each held-out labelled name (``test``) and each unlabelled name in use (``new``)."""
    labelled_df = app_categories.where("sw_category IS NOT NULL")
    model = fit_name_classifier(labelled_df.where(f"NOT ({IS_HELD_OUT})"))
    observed_names = (
        app_usage.selectExpr("frgnd_proc_name")
        .where("frgnd_proc_name IS NOT NULL")
        .distinct()
    )
    names = stack(
        [
            labelled_df.where(IS_HELD_OUT).selectExpr("*", "'test' AS name_role"),
            observed_names.join(labelled_df, "frgnd_proc_name", "left_anti").selectExpr(
                "*", "'new' AS name_role"
            ),
        ]
    )
    return model.transform(names).selectExpr(
        "frgnd_proc_name", "name_role", "sw_category", "suggested_category"
    )
