"""Dense, in-memory reference implementations of the feature matrix and its models, built from the SQL definitions."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import duckdb
import numpy as np
import pandas as pd

from wattloom.queries.definitions import build_sql_definition

KEY_COLUMNS = ["guid", "dt"]


def table(
    duck: duckdb.DuckDBPyConnection, name: str, cutoff: str = "2024-02-01"
) -> pd.DataFrame:
    return (
        duck.sql(build_sql_definition(name).replace("2024-02-01", cutoff))
        .to_arrow_table()
        .to_pandas()
    )


def pivot_features(
    long_df: pd.DataFrame, keys: list[str] = KEY_COLUMNS, value: str = "feature_value"
) -> pd.DataFrame:
    return long_df.pivot(index=keys, columns="feature", values=value)


def hash_bucket(text: str, num_buckets: int) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % num_buckets


@dataclass
class LinearFit:
    """A fitted linear model."""

    weights: pd.Series
    intercept: float

    @classmethod
    def of(cls, result_df: pd.DataFrame) -> LinearFit:
        """Build a model from the coefficients and intercept in a job's output."""
        return cls(
            result_df.set_index("feature").coefficient, result_df.intercept.iloc[0]
        )

    def predict(self, features: pd.DataFrame) -> pd.Series:
        return features[self.weights.index] @ self.weights + self.intercept


@dataclass
class DenseDataset:
    """A dense feature matrix with its target and test-set mask."""

    features: pd.DataFrame
    target: pd.Series
    is_test: pd.Series

    @classmethod
    def load(cls, duck: duckdb.DuckDBPyConnection) -> DenseDataset:
        feature_names = [
            *table(duck, "panel_features").feature,
            *table(duck, "device_encoder_fit").feature,
        ]
        columns = [*feature_names, "day_of_week", "month_of_year", "power_mean"]
        wide_df = (
            pivot_features(table(duck, "feature_matrix"))
            .reindex(columns=columns)
            .fillna(0.0)
        )
        is_test = (
            table(duck, "holdout_split")
            .set_index(KEY_COLUMNS)
            .is_test.reindex(wide_df.index)
        )
        return cls(wide_df.drop(columns="power_mean"), wide_df.power_mean, is_test)

    def __len__(self) -> int:
        return len(self.target)

    def where(self, mask) -> DenseDataset:
        return DenseDataset(self.features[mask], self.target[mask], self.is_test[mask])

    def with_features(self, features: pd.DataFrame) -> DenseDataset:
        return DenseDataset(features, self.target, self.is_test)

    @property
    def train(self) -> DenseDataset:
        return self.where(~self.is_test)

    @property
    def test(self) -> DenseDataset:
        return self.where(self.is_test)

    @property
    def whole(self) -> pd.DataFrame:
        return self.features.assign(power_mean=self.target)

    def key(self, name: str) -> pd.Index:
        return self.target.index.get_level_values(name)

    def folds(self, num_folds: int) -> np.ndarray:
        return np.array(
            [hash_bucket(f"1|{guid}", num_folds) for guid in self.key("guid")]
        )

    def least_squares(self) -> LinearFit:
        means = self.features.mean()
        centred = (self.features - means) * (self.features.nunique() > 1)
        weights = pd.Series(
            np.linalg.lstsq(centred, self.target - self.target.mean(), rcond=1e-5)[0],
            means.index,
        )
        return LinearFit(weights, self.target.mean() - means @ weights)

    def residuals(self, model: LinearFit) -> pd.Series:
        return self.target - model.predict(self.features)

    def mse(self, model: LinearFit) -> float:
        return (self.residuals(model) ** 2).mean()

    def r2(self, model: LinearFit) -> float:
        if self.target.nunique() == 1:
            return float(self.mse(model) < 1e-18)
        return 1 - self.mse(model) / self.target.var(ddof=0)

    def lasso_objective(self, model: LinearFit, alpha: float) -> float:
        return self.mse(model) / 2 + alpha * model.weights.abs().sum()

    def lasso(self, alpha: float) -> LinearFit:
        """Fit a lasso model using accelerated proximal gradient descent."""
        means = self.features.mean()
        centred = (self.features - means).to_numpy()
        gram = centred.T @ centred / len(self)
        target_cov = centred.T @ self.target.to_numpy() / len(self)
        step_size = 1 / np.linalg.eigvalsh(gram).max()
        weights = lookahead = np.zeros(len(means))
        for step in range(5_000):
            updated = lookahead + step_size * (target_cov - gram @ lookahead)
            thresholded = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * alpha, 0
            )
            weights, lookahead = thresholded, thresholded + step / (step + 3) * (
                thresholded - weights
            )
        return LinearFit(
            pd.Series(weights, means.index), self.target.mean() - means @ weights
        )

    def assert_lasso_optimum(self, model: LinearFit, alpha: float) -> None:
        residuals = self.residuals(model)
        neg_gradient = (self.features.T @ residuals / len(self))[model.weights.index]
        assert abs(residuals.mean()) < 1e-6
        assert (neg_gradient[model.weights == 0].abs() <= alpha + 1e-6).all()
        assert (
            (neg_gradient - alpha * np.sign(model.weights))[model.weights != 0].abs()
            < 1e-6
        ).all()


def build_matrix_for_cutoff(
    duck: duckdb.DuckDBPyConnection, dataset: DenseDataset, cutoff
) -> DenseDataset:
    """Rebuild the feature matrix with pivot levels and scaling fit on dates before the cutoff."""
    first_seen = table(duck, "panel_features").set_index("feature").first_seen
    known_features = [
        feature for feature, day in first_seen.items() if day is None or day < cutoff
    ]
    raw = pivot_features(table(duck, "panel_cells"), value="cell")[known_features]
    history = raw[raw.index.get_level_values("dt") < cutoff]
    scale = history.std(ddof=0).where(history.nunique() > 1, 1.0)
    scaled = ((raw - history.mean()) / scale).fillna(0.0).reindex(dataset.target.index)
    return dataset.with_features(
        scaled.join(dataset.features.drop(columns=first_seen.index))
    )
