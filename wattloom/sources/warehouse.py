"""Access to source tables backed by Parquet folders, a catalog, a JDBC database or caller-supplied DataFrames."""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions import sql
from wattloom.sources import jdbc
from wattloom.sources.locations import Location, PathLike
from wattloom.sources.schemas import COLUMN_ALIASES, SCHEMAS, TELEMETRY_DATE_COLUMNS

# Cap micro-batches at 1 TiB to limit the work lost if a job is interrupted while processing a large backlog.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(1 << 40)}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match a source table's declared schema. Raises ValueError if a column is missing."""
    schema = SCHEMAS[table]
    if df.schema == schema:
        return df
    input_columns = {column.lower() for column in df.columns}
    source_columns = {
        name: name if name in input_columns else COLUMN_ALIASES.get(name)
        for name in schema.names
    }
    missing = [
        name for name, column in source_columns.items() if column not in input_columns
    ]
    if missing:
        raise ValueError(f"table {table} lacks the columns {missing}")
    return df.selectExpr(
        *[
            f"CAST({sql.quote(source_columns[f.name])} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        ]
    )


class Warehouse:
    """Provides source tables by name, conformed to their declared schemas. Tables are opened lazily on first access.

    ``repeatable`` declares that an opened telemetry table returns the same rows on every read. This holds for files
    that are listed once, but not for a database or catalog that is still being loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        repeatable: bool = False,
    ):
        self.spark = spark
        self.repeatable = repeatable
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise KeyError(f"unknown table {table!r}; the tables are {list(SCHEMAS)}")
        if table not in self._opened:
            self._opened[table] = conform_to_schema(self._open_table(table), table)
        return self._opened[table]

    @staticmethod
    def from_frames(spark: SparkSession, **dfs: DataFrame) -> Warehouse:
        return Warehouse(spark, dfs.__getitem__)

    @staticmethod
    def from_catalog(
        spark: SparkSession, names: Mapping[str, str] | None = None
    ) -> Warehouse:
        """Create a warehouse from catalog tables or views. ``names`` overrides the catalog name per table."""
        return Warehouse(
            spark, lambda table: spark.table((names or {}).get(table, table))
        )

    @staticmethod
    def from_jdbc(
        spark: SparkSession,
        url: str,
        tables: Mapping[str, Mapping[str, str]] | None = None,
        **options: str,
    ) -> Warehouse:
        """Create a JDBC warehouse. ``tables`` holds per-table :func:`jdbc.read_table` options, such as ``dbtable``."""

        def open_table(table: str) -> DataFrame:
            num_partitions = (
                jdbc.DEFAULT_READ_PARTITIONS if "guid" in SCHEMAS[table].names else 1
            )
            settings = {
                "dbtable": table,
                "tasks": num_partitions,
                "day_column": TELEMETRY_DATE_COLUMNS.get(table),
                **options,
            }
            return jdbc.read_table(
                spark, url, **{**settings, **(tables or {}).get(table, {})}
            )

        return Warehouse(spark, open_table)

    def with_tables(self, **dfs: DataFrame) -> Warehouse:
        """Return a warehouse with the given table overrides, such as a category lookup read from CSV."""
        repeatable = self.repeatable and dfs.keys().isdisjoint(TELEMETRY_DATE_COLUMNS)
        return Warehouse(
            self.spark,
            lambda table: dfs[table] if table in dfs else self[table],
            repeatable,
        )

    def loaded_between(
        self, start: datetime.datetime | None, end: datetime.datetime | None
    ) -> Warehouse:
        """Return a warehouse with its telemetry tables filtered to ``start <= load_ts < end``."""
        conditions = [
            f"load_ts {op} {sql.timestamp_literal(bound)}"
            for op, bound in ((">=", start), ("<", end))
            if bound
        ]
        predicate = " AND ".join(conditions) or "true"
        return Warehouse(
            self.spark,
            lambda name: (
                self[name].where(predicate)
                if name in TELEMETRY_DATE_COLUMNS
                else self[name]
            ),
            self.repeatable,
        )

    def query(self, statement: str) -> DataFrame:
        """Run a Spark SQL query against the source tables. Table names are bound for this query only."""
        referenced_tables = {
            table: self[table]
            for table in SCHEMAS
            if re.search(rf"\b{table}\b", statement, re.IGNORECASE)
        }
        if not referenced_tables:
            raise ValueError(f"the query names none of the tables {list(SCHEMAS)}")
        ctes = ", ".join(
            f"{table} AS (SELECT * FROM {{{table}}})" for table in referenced_tables
        )
        body = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{body}\n)", **referenced_tables
        )


class ParquetWarehouse(Warehouse):
    """A warehouse folder with one ``<table>.parquet`` file or dataset per table. Supports batch and streaming reads."""

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        stream_options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, self._read, repeatable=True)
        self.folder = Location(spark, folder)
        self.stream_options = dict(
            STREAM_OPTIONS if stream_options is None else stream_options
        )

    def stream(self, table: str) -> DataFrame:
        """Return a streaming DataFrame that reads a table's files as they arrive."""
        reader = self.spark.readStream.schema(self[table].schema).options(
            **self.stream_options
        )
        location = self.folder / f"{table}.parquet"
        # The file stream source accepts a single file only as a glob pattern.
        return reader.parquet(
            location.path
            if location.is_folder()
            else f"{self.folder}/{{{table}.parquet}}"
        )

    def _read(self, table: str) -> DataFrame:
        location = self.folder / f"{table}.parquet"
        schema = SCHEMAS[table]
        df = self.spark.read.schema(schema).parquet(location.path)
        # A column missing from the files would silently read as null, so give `conform_to_schema` the actual schema.
        file_columns = location.parquet_columns()
        return (
            df
            if not file_columns or file_columns >= set(schema.names)
            else self.spark.read.parquet(location.path)
        )
