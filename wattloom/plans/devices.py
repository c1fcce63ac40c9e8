"""Clean device hardware attributes and encode them as numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from wattloom.concurrency import run_concurrently
from wattloom.functions import sql
from wattloom.functions.names import one_hot_feature_name
from wattloom.operators.encoding import (
    ModeImputer,
    ModeImputerModel,
    OneHotEncoder,
    OneHotModel,
    OrdinalEncoder,
)
from wattloom.operators.fitted import Fitted
from wattloom.operators.frames import create_local_df, melt
from wattloom.operators.scaling import Scaling, Standardizer

UNKNOWN = "Unknown"

# Placeholder strings that represent a missing value.
MISSING_MARKERS = ["n/a", "N/A"]

# Screen size categories with no exact size in inches, mostly from desktops; encoded as -1.
UNKNOWN_SCREEN_SIZES = [">24", "<20", "<21", ">60", UNKNOWN]

# Chassis types classified as portable.
PORTABLE_CHASSIS = ["Notebook", "2 in 1", "Tablet"]

# Device age categories in ordinal encoding order, 0 to 7.
AGE_ORDER = [
    UNKNOWN,
    "0-1 year",
    "1-2 years",
    "2-3 years",
    "3-4 years",
    "4-5 years",
    "5-6 years",
    "6+ years",
]

# Categorical attributes are one-hot encoded and numeric ones are standardized. Listed in feature matrix column order.
CATEGORICAL_ATTRIBUTES = [
    "countryname_normalized",
    "modelvendor_normalized",
    "os",
    "graphicsmanuf",
    "cpu_family",
    "cpu_suffix",
    "persona",
]
NUMERIC_ATTRIBUTES = ["ram", "num_cores", "screensize_category"]

AGE_ENCODER = OrdinalEncoder("age_category", AGE_ORDER, null_as=UNKNOWN)
ENCODED_ATTRIBUTES = [*CATEGORICAL_ATTRIBUTES, AGE_ENCODER.column, *NUMERIC_ATTRIBUTES]
REPORTED_ATTRIBUTES = [*CATEGORICAL_ATTRIBUTES, AGE_ENCODER.column]
PORTABLE_FLAG_EXPR = f"IF({sql.is_one_of('chassistype', PORTABLE_CHASSIS)}, 1, 0)"

# True if a raw record's age category is recognized or missing.
CAN_BE_ENCODED = (
    f"({AGE_ENCODER.accepts()} OR {sql.is_one_of(AGE_ENCODER.column, MISSING_MARKERS)})"
)

# True for matched rows in an outer join with the encoded devices, since every encoded device has an age code.
IS_ENCODED = f"{AGE_ENCODER.column} IS NOT NULL"


def clean_records(records_df: DataFrame) -> DataFrame:
    """Normalize missing values, map non-``Core`` processor lines to ``Other``, and map screen sizes to inches or -1.

    Values remain strings, matching is case-sensitive, and columns that are not encoded pass through unchanged.
    """
    exprs = {column: sql.quote(column) for column in records_df.columns}
    for name in ENCODED_ATTRIBUTES:
        exprs[name] = f"IF({sql.is_one_of(name, MISSING_MARKERS)}, '{UNKNOWN}', {name})"
    inches_expr = f"replace({exprs['screensize_category']}, 'x', '')"
    exprs["screensize_category"] = (
        f"IF({sql.is_one_of(inches_expr, UNKNOWN_SCREEN_SIZES)}, '-1', {inches_expr})"
    )
    exprs["cpu_suffix"] = "IF(contains(cpu_suffix, 'Core'), cpu_suffix, 'Other')"
    return records_df.selectExpr(
        *[f"{expr} AS {sql.quote(column)}" for column, expr in exprs.items()]
    )


def accepted(records_df: DataFrame) -> DataFrame:
    """Filter to the records that can be encoded and clean them."""
    return clean_records(records_df.where(CAN_BE_ENCODED))


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the raw records that cannot be encoded, with the rejection reason in ``error``."""
    error_expr = (
        f"concat('unlisted {AGE_ENCODER.column}: ', {AGE_ENCODER.column}) AS error"
    )
    return records_df.where(f"NOT {CAN_BE_ENCODED}").selectExpr("*", error_expr)


def chassis(records_df: DataFrame) -> DataFrame:
    """Return each device's raw chassis type and a 0/1 ``portable`` flag."""
    return records_df.selectExpr(
        "guid", "chassistype", f"{PORTABLE_FLAG_EXPR} AS portable"
    )


def unpivot_attributes(records_df: DataFrame, id_columns: list[str]) -> DataFrame:
    """Unpivot cleaned records to one row per reporting ``attribute`` with its ``level_name``; nulls become Unknown."""
    level_exprs = {
        name: f"coalesce({name}, '{UNKNOWN}')" for name in REPORTED_ATTRIBUTES
    }
    return melt(
        records_df, id_columns, level_exprs, "attribute", "level_name", "string"
    )


class DeviceEncoder(Estimator):
    """Fits category levels, imputation values, means and standard deviations on all valid device records."""

    def _fit(self, dataset: DataFrame) -> DeviceEncoding:
        valid_df = accepted(dataset)

        def fit_numeric_stages() -> tuple[ModeImputerModel, Scaling]:
            imputer = ModeImputer(NUMERIC_ATTRIBUTES).fit(valid_df)
            return imputer, Standardizer(NUMERIC_ATTRIBUTES, fill=0.0).fit(
                imputer.transform(valid_df)
            )

        one_hot_model, (imputer, scaler) = run_concurrently(
            dataset.sparkSession,
            lambda: OneHotEncoder(CATEGORICAL_ATTRIBUTES).fit(valid_df),
            fit_numeric_stages,
        )
        return DeviceEncoding(one_hot_model, imputer, scaler)


@dataclass
class DeviceEncoding(Fitted):
    """Encodes raw device records as features, placed after the passthrough columns. Rejected records are dropped."""

    indicators: OneHotModel
    imputer: ModeImputerModel
    scaling: Scaling

    def features(self) -> list[str]:
        return [*self.indicators.features(), AGE_ENCODER.column, *NUMERIC_ATTRIBUTES]

    def encode_devices(self, records_df: DataFrame) -> DataFrame:
        """Encode the records, returning only ``guid`` and the feature columns."""
        return self.indicators.from_slots(self.codes(records_df))

    def codes(
        self, records_df: DataFrame, passthrough_columns: Sequence[str] = ("guid",)
    ) -> DataFrame:
        """Return the passthrough columns and compact features, with each one-hot block as a single category index."""
        encoded_df = accepted(
            records_df.selectExpr(
                *map(sql.quote, passthrough_columns), *ENCODED_ATTRIBUTES
            )
        )
        for stage in (AGE_ENCODER, self.imputer, self.scaling):
            encoded_df = stage.transform(encoded_df)
        return self.indicators.to_slots(encoded_df)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Summarize the fitted parameters, one row per feature."""
        counts = self.indicators.level_counts
        n_devices = sum(counts[CATEGORICAL_ATTRIBUTES[0]].values())
        null_stats = (None,) * 4
        rows = [
            (one_hot_feature_name(name, level), name, n_rows, *null_stats)
            for name in counts
            for level, n_rows in counts[name].items()
        ]
        rows.append((AGE_ENCODER.column, AGE_ENCODER.column, n_devices, *null_stats))
        for name in NUMERIC_ATTRIBUTES:
            fill = self.imputer.fills[name]
            scale_params = self.scaling.spreads[name]
            stats = (
                (fill.value, fill.n_filled, scale_params.centre, scale_params.deviation)
                if fill.value
                else null_stats
            )
            rows.append((name, name, n_devices, *stats))
        return create_local_df(
            spark,
            [
                (feature, name, index, *rest)
                for index, (feature, name, *rest) in enumerate(rows)
            ],
            "feature string, attribute string, column_index int, n_devices bigint, "
            "fill_value string, n_filled bigint, feature_mean double, deviation double",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_columns = [
            column for column in dataset.columns if column not in ENCODED_ATTRIBUTES
        ]
        return self.indicators.from_slots(self.codes(dataset, passthrough_columns))


@dataclass(frozen=True)
class EncodedDevices:
    """A fitted encoding and the compact device features it produced."""

    encoding: DeviceEncoding
    codes: DataFrame

    @classmethod
    def fit(cls, records_df: DataFrame) -> EncodedDevices:
        encoding = DeviceEncoder().fit(records_df)
        return cls(encoding, encoding.codes(records_df))

    @classmethod
    def from_features(
        cls, encoding: DeviceEncoding, features_df: DataFrame
    ) -> EncodedDevices:
        """Rebuild the compact features from the output of :meth:`DeviceEncoding.encode_devices`."""
        index_exprs = [
            f"{encoding.indicators.slot_from_indicators(name)} AS {name}"
            for name in CATEGORICAL_ATTRIBUTES
        ]
        return cls(
            encoding,
            features_df.selectExpr(
                "guid", *index_exprs, AGE_ENCODER.column, *NUMERIC_ATTRIBUTES
            ),
        )
