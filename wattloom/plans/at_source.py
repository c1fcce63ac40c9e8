"""Extract queries that push cohort filters and daily CPU and power aggregations down to the warehouse.

The queries use only standard SQL supported by Spark, PostgreSQL and PostgreSQL-derived warehouses.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources import jdbc
from wattloom.sources.schemas import TELEMETRY_DATE_COLUMNS

_IN_COHORT = "guid IN (SELECT members.guid FROM {cohort} members)"


def _finite_or_null(column: str) -> str:
    return f"CASE WHEN ABS({column}) <= 1.7976931348623157E308 THEN {column} END"


EXTRACT_QUERIES = {
    "sw_usage": f"""
SELECT guid, event_name AS sw_event_name, frgnd_proc_dt AS dt, frgnd_proc_name, frgnd_proc_duration_ms
FROM {{app_usage}}
WHERE {_IN_COHORT}""",
    "web_usage": f"""
SELECT guid, dt, browser, parent_category AS web_parent_category, sub_category AS web_sub_category, duration_ms
FROM {{web_visits}}
WHERE {_IN_COHORT}""",
    "temp": f"""
SELECT guid, dt, event_name AS temp_event_name, duration_ms, metric_name,
       attribute_metric_level1 AS temp_attribute_metric_level1, nrs, {_finite_or_null("avg_val")} AS avg_val
FROM {{hw_metrics}}
WHERE POSITION('TEMPERATURE' IN metric_name) > 0 AND {_IN_COHORT}""",
    "cpu_util": f"""
SELECT guid, dt, cores * (busy / NULLIF(nrs, 0)) AS norm_usage, nrs
FROM (
    SELECT guid, dt, SUM(is_total) AS total_rows, SUM(samples * busy) AS busy, CAST(SUM(samples) AS BIGINT) AS nrs,
           1 + CAST(MAX(MAX(core)) OVER (PARTITION BY guid) AS INTEGER) AS cores
    FROM (
        SELECT guid, dt, {_finite_or_null("average")} AS busy,
               CASE WHEN cpu_id = '_TOTAL' THEN 1 ELSE 0 END AS is_total,
               CASE WHEN cpu_id = '_TOTAL' THEN sample_count END AS samples,
               CASE WHEN LENGTH(cpu_id) BETWEEN 1 AND 9 AND LENGTH(TRANSLATE(cpu_id, '0123456789', '')) = 0
                    THEN cpu_id END AS core
        FROM {{cpu_states}}
        WHERE {_IN_COHORT}
    ) readings
    GROUP BY guid, dt
) device_days
WHERE total_rows > 0 AND cores IS NOT NULL""",
    "power": f"""
SELECT guid, dt, SUM(nrs * {_finite_or_null("readings.mean")}) / NULLIF(SUM(nrs), 0) AS mean,
       CAST(SUM(nrs) AS BIGINT) AS nrs_sum
FROM {{package_power}} readings
WHERE {_IN_COHORT}
GROUP BY guid, dt""",
}


@dataclass(frozen=True)
class SqlSource:
    """A warehouse queried through SQL. ``names`` maps source tables to their warehouse names where they differ."""

    run: Callable[[str], DataFrame]
    require_table: Callable[[str], object]
    quote_mark: str
    names: Mapping[str, str]

    @classmethod
    def catalog(
        cls, spark: SparkSession, table_names: Mapping[str, str] | None = None
    ) -> SqlSource:
        """Create a source backed by the tables and views in the session catalog."""
        return cls(spark.sql, spark.catalog.getTable, "`", table_names or {})

    @classmethod
    def database(
        cls,
        spark: SparkSession,
        url: str,
        table_names: Mapping[str, str] | None = None,
        **options,
    ) -> SqlSource:
        """Create a JDBC source that reads results in parallel partitions; see :func:`jdbc.read_table` for options."""
        return cls(
            lambda query: jdbc.read_query(
                spark, url, query, day_column="dt", **options
            ),
            lambda table: jdbc.read_table(spark, url, table, **options),
            '"',
            table_names or {},
        )

    def quoted(self, name: str) -> str:
        """Validate a dot-separated table name and quote each part to prevent SQL injection."""
        if "${" in name or "\0" in name or not all(name.split(".")):
            raise ValueError(f"{name!r} is not a table name")
        quote = self.quote_mark
        return ".".join(
            quote + part.replace(quote, 2 * quote) + quote for part in name.split(".")
        )

    def extract_queries(self, cohort_table: str) -> dict[str, str]:
        """Build one standalone query per dataset, filtered on the ``guid`` of ``cohort_table``, which must exist."""
        quoted_cohort = self.quoted(cohort_table)
        self.require_table(quoted_cohort)
        tables = {
            table: self.quoted(self.names.get(table, table))
            for table in TELEMETRY_DATE_COLUMNS
        }
        return {
            dataset: query.strip().format(cohort=quoted_cohort, **tables)
            for dataset, query in EXTRACT_QUERIES.items()
        }
