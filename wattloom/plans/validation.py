"""Validate raw telemetry and quarantine rows that would break or distort the daily features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattloom.concurrency import map_concurrently
from wattloom.functions import sql
from wattloom.operators.frames import aggregate, stack
from wattloom.plans.telemetry import IS_CORE, IS_MACHINE_TOTAL
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.locations import Location
from wattloom.sources.schemas import TELEMETRY_DATE_COLUMNS
from wattloom.sources.warehouse import Warehouse

ACCEPTED = "ok"

# Column-level checks in evaluation order: (failure status, columns, function that builds the validity predicate).
_COLUMN_CHECKS = [
    ("bad_cpu_id", ["cpu_id"], lambda _: f"{IS_MACHINE_TOTAL} OR {IS_CORE}"),
    ("bad_weight", ["nrs", "sample_count"], lambda column: f"{column} >= 1"),
    (
        "bad_reading",
        ["avg_val", "average", "mean"],
        lambda column: f"{sql.finite_or_null(column)} IS NOT NULL",
    ),
    (
        "bad_duration",
        ["duration_ms", "frgnd_proc_duration_ms"],
        lambda column: f"{column} >= 0",
    ),
]


def with_validation_status(df: DataFrame, date_column: str) -> DataFrame:
    """Add a ``verdict`` column with the first check each row fails, or ``ok`` if all checks pass."""
    checks = [
        ("missing_key", f"guid IS NULL OR {date_column} IS NULL"),
        ("future_day", f"{date_column} > {sql.utc_date('load_ts')}"),
    ]
    for status, columns, is_valid in _COLUMN_CHECKS:
        checks += [
            (status, f"({is_valid(column)}) IS NOT TRUE")
            for column in columns
            if column in df.columns
        ]
    when_clauses = " ".join(
        f"WHEN {failure_condition} THEN '{status}'"
        for status, failure_condition in checks
    )
    return df.selectExpr("*", f"CASE {when_clauses} ELSE '{ACCEPTED}' END AS verdict")


class ValidatedTelemetry:
    """Telemetry tables partitioned by status: valid rows under ``verdict=ok``, invalid rows under their failure reason."""

    def __init__(self, location: Location):
        self.location = location

    def validate(self, warehouse: Warehouse) -> ValidatedTelemetry:
        """Validate each telemetry table and write it partitioned by ``verdict``, in one pass without a shuffle."""

        def validate_table(table: str) -> None:
            validated_df = with_validation_status(
                warehouse[table], TELEMETRY_DATE_COLUMNS[table]
            )
            StoredDataset(self.location, table).write(
                validated_df, partition_by=["verdict"]
            )

        map_concurrently(warehouse.spark, validate_table, TELEMETRY_DATE_COLUMNS)
        return self

    def accepted(self, table: str) -> DataFrame:
        """Return a table's valid rows, unchanged."""
        return self._rows(table).where(f"verdict = '{ACCEPTED}'").drop("verdict")

    def quarantined(self, table: str) -> DataFrame:
        """Return a table's invalid rows, with the failure reason in ``verdict``."""
        return self._rows(table).where(f"verdict <> '{ACCEPTED}'")

    def in_place_of(self, warehouse: Warehouse) -> Warehouse:
        """Return a warehouse whose telemetry tables contain only valid rows, for building features on clean data."""
        return warehouse.with_tables(
            **{table: self.accepted(table) for table in TELEMETRY_DATE_COLUMNS}
        )

    def summary(self) -> DataFrame:
        """Count rows and distinct devices per table and validation status."""
        status_df = stack(
            self._rows(table).selectExpr(
                f"'{table}' AS source_table", "verdict", "guid"
            )
            for table in TELEMETRY_DATE_COLUMNS
        )
        return aggregate(
            status_df,
            ["source_table", "verdict"],
            n_rows="count(*)",
            n_devices="count(DISTINCT guid)",
        )

    def _rows(self, table: str) -> DataFrame:
        return StoredDataset(self.location, table).read()
