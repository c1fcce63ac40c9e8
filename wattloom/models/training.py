"""Train/test splitting of a feature matrix, and training and evaluation of linear power models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from wattloom.concurrency import run_concurrently
from wattloom.functions import sql
from wattloom.functions.names import feature_name
from wattloom.models.linear import (
    LinearModel,
    RegressionScore,
    fit_lasso,
    fit_least_squares,
)
from wattloom.operators.frames import get_numeric_columns
from wattloom.operators.moments import GroupKey, Moments, compute_grouped_moments
from wattloom.operators.split import (
    DEFAULT_SEED,
    DEFAULT_TEST_FRACTION,
    Holdout,
    HoldoutSplitter,
)
from wattloom.plans.matrix import Features
from wattloom.sources.schemas import DEVICE_DAY_KEYS

TARGET = "power_mean"
MODEL_TYPES = ("lstsq", "lasso")

_TRAINING_FILES = "training"
_TEST_FILES = "holdout"


class InsufficientDataError(ValueError):
    """Raised when there are too few rows to fit or validate a model."""


class Experiment:
    """A feature matrix with a train/test split.

    Every column except the target and the device-day keys is a feature. Rows are split by key. A matrix stored without
    keys preserves the same split in its file names. Any other keyless matrix, including one being re-split, is split
    on a hash of its feature values, which are rounded so that floating-point error does not change a row's assignment.
    """

    def __init__(
        self,
        matrix: DataFrame,
        target: str = TARGET,
        test_fraction: float = DEFAULT_TEST_FRACTION,
        seed: int = DEFAULT_SEED,
    ):
        keys = [key for key in DEVICE_DAY_KEYS if key in matrix.columns]
        numeric_columns = get_numeric_columns(matrix, keys)
        if target not in numeric_columns:
            raise ValueError(f"the matrix has no numeric target column {target!r}")
        if non_numeric_columns := sorted(
            set(matrix.columns) - {*keys, *numeric_columns}
        ):
            raise ValueError(
                f"the matrix columns {non_numeric_columns} are not numeric"
            )
        self.spark = matrix.sparkSession
        self.matrix = matrix
        self.target = target
        self.seed = seed
        self.columns = [column for column in numeric_columns if column != target]
        self.features = [feature_name(column) for column in self.columns]
        # The 1 / pi offset keeps the rounding boundaries away from 0 and other round numbers.
        rounded_exprs = [
            f"floor({sql.quote(column)} * 1e6 + 1 / pi())" for column in self.columns
        ]
        self.row_hash = f"xxhash64({', '.join(rounded_exprs)})"
        self._splitter = HoldoutSplitter(
            keys if keys == DEVICE_DAY_KEYS else [self.row_hash], test_fraction, seed
        )
        self._takes_stored_split = keys != DEVICE_DAY_KEYS and (
            test_fraction,
            seed,
        ) == (DEFAULT_TEST_FRACTION, DEFAULT_SEED)

    @classmethod
    def of(
        cls,
        features: Features,
        test_fraction: float = DEFAULT_TEST_FRACTION,
        seed: int = DEFAULT_SEED,
    ) -> Experiment:
        """Create an experiment from newly built features, fitting the split and the scaling concurrently."""
        splitter = HoldoutSplitter(DEVICE_DAY_KEYS, test_fraction, seed)
        spark = features.rows.sparkSession
        matrix, holdout = run_concurrently(
            spark, features.matrix, lambda: splitter.fit(features.matrix_keys())
        )
        experiment = cls(matrix, TARGET, test_fraction, seed)
        experiment.holdout = holdout
        return experiment

    @cached_property
    def holdout(self) -> Holdout:
        return self._splitter.fit(self.matrix)

    @cached_property
    def rows(self) -> DataFrame:
        """The feature matrix with an ``is_test`` column added."""
        if self._takes_stored_split and _is_partitioned_by_split(self.matrix):
            return self.matrix.selectExpr(
                "*", f"startswith(_metadata.file_name, '{_TEST_FILES}-') AS is_test"
            )
        return self.holdout.transform(self.matrix)

    @property
    def values(self) -> list[str]:
        """SQL expressions for the features, followed by the target."""
        return [sql.quote(column) for column in [*self.columns, self.target]]

    @property
    def training_rows(self) -> DataFrame:
        return self.rows.where("NOT is_test")

    @property
    def test_rows(self) -> DataFrame:
        return self.rows.where("is_test")

    def sides_without_keys(self) -> dict[str, DataFrame]:
        """Return the training and test sets by file name prefix, with the key columns dropped.

        Writing files with these prefixes preserves the split without an extra column.
        """
        splits = {_TRAINING_FILES: self.training_rows, _TEST_FILES: self.test_rows}
        return {
            prefix: df.drop(*DEVICE_DAY_KEYS, "is_test")
            for prefix, df in splits.items()
        }

    def moments(self) -> tuple[Moments, Moments | None]:
        """Compute the moments of the training and test sets in one pass."""
        training, test = self.moments_by([])
        return training[()], test.get(())

    def moments_by(
        self, group_by: Sequence[str], device_labels_df: DataFrame | None = None
    ) -> tuple[dict[GroupKey, Moments], dict[GroupKey, Moments]]:
        """Compute the per-group moments of the training and test sets in one pass.

        ``group_by`` may reference columns of ``device_labels_df``, which has one row per ``guid``.
        """
        df = (
            self.rows
            if device_labels_df is None
            else self.rows.join(device_labels_df, "guid")
        )
        training, test = {}, {}
        for (is_test, *group_key), moments in compute_grouped_moments(
            df, self.values, ["is_test", *group_by]
        ).items():
            (test if is_test else training)[tuple(group_key)] = moments
        if not training:
            raise InsufficientDataError("the matrix has no training rows")
        return training, test


@dataclass(frozen=True)
class TrainedModel:
    """A fitted model for scoring new data, with its training and test metrics."""

    model: LinearModel
    training: RegressionScore
    test: RegressionScore

    @classmethod
    def scored(
        cls, model: LinearModel, training: Moments, test: Moments | None
    ) -> TrainedModel:
        return cls(model, model.score(training), model.score(test))

    @property
    def coefficients(self) -> dict[str, float]:
        return self.model.coefficients


def train(
    matrix: DataFrame | Experiment, model_type: str = "lstsq", alpha: float = 1.0
) -> TrainedModel:
    """Fit a least-squares (``lstsq``) or ``lasso`` power model on 80% of a matrix and evaluate it on the rest.

    Pass an :class:`Experiment` to set the target, test fraction or seed. The fit is exact, takes one pass,
    and works the same way for any number of features.
    """
    if model_type not in MODEL_TYPES:
        raise ValueError(f"model_type must be one of {MODEL_TYPES}, not {model_type!r}")
    if alpha < 0:
        raise ValueError(f"alpha must not be negative, not {alpha}")
    experiment = matrix if isinstance(matrix, Experiment) else Experiment(matrix)
    training, test = experiment.moments()
    if model_type == "lasso":
        return TrainedModel.scored(
            fit_lasso(training, experiment.features, alpha), training, test
        )
    return TrainedModel.scored(
        fit_least_squares(training, experiment.features), training, test
    )


def train_on_all_rows(matrix: DataFrame) -> LinearModel:
    """Fit a least-squares model on the full matrix, with no holdout, for scoring other days."""
    experiment = Experiment(matrix)
    moments = compute_grouped_moments(matrix, experiment.values).get(())
    if moments is None:
        raise InsufficientDataError("the matrix has no rows")
    return fit_least_squares(moments, experiment.features)


def _is_partitioned_by_split(matrix: DataFrame) -> bool:
    """Return whether the matrix is read from files with the prefixes from :meth:`Experiment.sides_without_keys`."""
    try:
        first_row = matrix.selectExpr("_metadata.file_name").first()
    except AnalysisException:
        return False
    return first_row is not None and first_row.file_name.startswith(
        (f"{_TRAINING_FILES}-", f"{_TEST_FILES}-")
    )
