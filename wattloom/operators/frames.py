"""Helpers for creating, aggregating and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import NumericType, StructType

from wattloom.functions import sql
from wattloom.functions.names import feature_name


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the key columns and compute SQL aggregates, each aliased to its keyword name."""
    agg_columns = [
        F.expr(f"{expr} AS {sql.quote(alias)}") for alias, expr in measures.items()
    ]
    return df.groupBy(*map(sql.quote, keys)).agg(*agg_columns)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its files and plan. Triggers no Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns not in ``exclude``, in schema order."""
    excluded_columns = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded_columns
    ]


def melt(
    df: DataFrame,
    keys: Sequence[str],
    value_exprs: Mapping[str, str],
    var_name: str,
    value_name: str,
    value_type: str,
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``value_exprs``.

    Each output row has the keys, the entry's label in ``var_name`` and its value in ``value_name``.
    """
    return _melt(df, keys, value_exprs, var_name, value_name, value_type, keep="true")


def to_long(
    wide_df: DataFrame,
    keys: Sequence[str],
    value_name: str = "feature_value",
    value_type: str = "double",
    sparse: Iterable[str] = (),
) -> DataFrame:
    """Unpivot to one row per key and ``feature``, using exact feature names. Omits zeros of ``sparse`` features."""
    sparse = set(sparse)
    feature_exprs = {
        feature_name(column): sql.quote(column)
        for column in wide_df.columns
        if column not in keys
    }
    dense_first_exprs = dict(
        sorted(feature_exprs.items(), key=lambda item: item[0] in sparse)
    )
    predicate = (
        f"_position < {len(feature_exprs.keys() - sparse)} OR {value_name} <> 0"
        if sparse
        else "true"
    )
    return _melt(
        wide_df, keys, dense_first_exprs, "feature", value_name, value_type, predicate
    )


def _melt(
    df: DataFrame,
    keys: Sequence[str],
    value_exprs: Mapping[str, str],
    var_name: str,
    value_name: str,
    value_type: str,
    keep: str,
) -> DataFrame:
    quoted_keys = [sql.quote(key) for key in keys]
    exploded_df = df.selectExpr(
        *quoted_keys,
        f"posexplode({sql.array(value_exprs.values(), value_type)}) AS (_position, {value_name})",
    )
    return exploded_df.where(keep).selectExpr(
        *quoted_keys,
        f"get({sql.text_array(value_exprs)}, _position) AS {var_name}",
        value_name,
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted statistics or coefficients.

    The data is converted through Arrow, so reading it needs no Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct_type)
    arrays = [
        pa.array(values, to_arrow_type(f.dataType))
        for values, f in zip(columns, struct_type, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, names=struct_type.names), struct_type)
