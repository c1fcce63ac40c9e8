"""Collect the levels of categorical columns, which are needed to plan a wide table."""

from __future__ import annotations

from collections import defaultdict
from typing import Any

from pyspark.sql import DataFrame, Row

Levels = dict[str, list[str]]

MAX_LEVELS_CONFIG_KEY = "spark.sql.pivotMaxValues"


def collect_per_level(per_level_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per level, raising if it exceeds the configured pivot column limit."""
    limit = int(per_level_df.sparkSession.conf.get(MAX_LEVELS_CONFIG_KEY))
    rows = per_level_df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"found more than {limit} levels; choose coarser categories or raise {MAX_LEVELS_CONFIG_KEY}"
        )
    return rows


def collect_levels(levels_df: DataFrame) -> Levels:
    """Return the distinct ``level`` values of each ``level_column``, sorted by code point."""
    levels = defaultdict(list)
    for column, level in sorted(
        collect_per_level(levels_df.selectExpr("level_column", "level").distinct())
    ):
        levels[column].append(level)
    return dict(levels)


def collect_levels_by(levels_df: DataFrame, group_expr: str) -> dict[Any, Levels]:
    """Like :func:`collect_levels`, but grouped by a low-cardinality expression such as a study or a month."""
    distinct_df = levels_df.selectExpr(
        "level_column", "level", f"{group_expr} AS _group"
    ).distinct()
    per_level_df = distinct_df.groupBy("level_column", "level").agg(
        {"_group": "collect_list"}
    )
    levels = defaultdict(dict)
    for column, level, groups in sorted(collect_per_level(per_level_df)):
        for group in groups:
            levels[group].setdefault(column, []).append(level)
    return dict(levels)


def merge_levels(*level_maps: Levels) -> Levels:
    """Return the sorted union of the levels for each column."""
    merged = defaultdict(set)
    for level_map in level_maps:
        for column, levels in level_map.items():
            merged[column].update(levels)
    return {column: sorted(levels) for column, levels in merged.items()}
