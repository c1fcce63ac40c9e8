"""Parallel JDBC reads of database tables and query results."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

DEFAULT_READ_PARTITIONS = 64

_PREFIX_DIGITS = 4


def build_guid_predicates(num_partitions: int) -> list[str]:
    """Build portable SQL predicates that partition hex GUIDs into even ranges. Each row matches exactly one."""
    num_prefixes = 16**_PREFIX_DIGITS
    if not 2 <= num_partitions <= num_prefixes:
        raise ValueError(
            f"the number of ranges must lie between 2 and {num_prefixes}, not {num_partitions}"
        )
    bounds = [
        f"'{index * num_prefixes // num_partitions:0{_PREFIX_DIGITS}x}'"
        for index in range(1, num_partitions)
    ]
    inner_predicates = [
        f"guid >= {lower} AND guid < {upper}" for lower, upper in pairwise(bounds)
    ]
    return [
        f"guid IS NULL OR guid < {bounds[0]}",
        *inner_predicates,
        f"guid >= {bounds[-1]}",
    ]


def build_day_predicates(column: str) -> list[str]:
    """Build predicates that partition rows into even day-of-month ranges. Each row matches exactly one."""
    day_expr = f"COALESCE(EXTRACT(DAY FROM {column}), 0)"
    return [f"{day_expr} BETWEEN {start} AND {start + 7}" for start in range(0, 32, 8)]


def read_table(
    spark: SparkSession,
    url: str,
    dbtable: str,
    tasks: int = DEFAULT_READ_PARTITIONS,
    day_column: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a table partitioned into ``tasks`` ranges of ``guid``. Spark's ``partitionColumn`` options take precedence.

    With ``day_column``, each range is split into four day-of-month ranges, which reduces skew from high-volume devices.
    """
    if tasks == 1 or "partitionColumn" in options:
        return spark.read.jdbc(url, dbtable, properties=options)
    predicates = build_guid_predicates(tasks)
    if day_column:
        predicates = [
            f"({guid_pred}) AND {day_pred}"
            for guid_pred in predicates
            for day_pred in build_day_predicates(day_column)
        ]
    return spark.read.jdbc(url, dbtable, predicates=predicates, properties=options)


def read_query(spark: SparkSession, url: str, query: str, **options) -> DataFrame:
    """Read the result of a query, pushing its filters and joins down to the database."""
    return read_table(spark, url, f"({query}) extract_rows", **options)
