"""Test extract pushdown to the warehouse: equivalent results in Spark and DuckDB, and safe identifier quoting."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_same_table, connect_duckdb
from tests.helpers import assert_same_rows, get_file_mtimes
from wattloom import Cohort, SqlSource, cli
from wattloom.plans.extracts import DATASETS, ExtractStore, extract
from wattloom.queries.definitions import build_sql_definition
from wattloom.sources.schemas import TELEMETRY_DATE_COLUMNS

# A synthetic SQL injection string and a dummy JDBC URL. The tests never connect to the URL.
SQL_INJECTION_NAME = 'x` "y") OR 1=1; -- {cohort}'
JDBC_URL = "jdbc:example://nowhere"
DEFINITIONS = [
    "extract_app_usage",
    "extract_web_usage",
    "extract_temperature",
    "cpu_normalized",
    "daily_power",
]


def test_catalog_extract_matches_cohort_datasets_and_is_idempotent(
    spark, warehouse, folder
):
    for table in TELEMETRY_DATE_COLUMNS:
        warehouse[table].createOrReplaceGlobalTempView(table)
    warehouse["cohort"].where("study = 'baseline'").createOrReplaceTempView(
        SqlSource.catalog(spark).quoted(SQL_INJECTION_NAME)
    )
    command = [
        "extract-at-source",
        SQL_INJECTION_NAME,
        "--tables",
        "catalog:global_temp",
        "--folder",
        folder.path,
    ]
    cli.main(command)
    for name in DATASETS:
        stored_df = ExtractStore(folder / "raw").dataset(name).read()
        assert_same_rows(
            stored_df,
            extract(warehouse, name, Cohort.of_studies(warehouse, "baseline")),
        )
    mtimes_before_rerun = get_file_mtimes(folder)
    cli.main(command)
    assert get_file_mtimes(folder) == mtimes_before_rerun


@pytest.mark.parametrize(
    "name", ["no_such_table", "(SELECT 'a' AS guid)", "${spark.app.name}", "a..b"]
)
def test_invalid_table_name_fails_before_writing(spark, folder, name):
    with pytest.raises((AnalysisException, ValueError)):
        ExtractStore(folder).update_at_source(SqlSource.catalog(spark), name)
    assert folder.names() == []


def test_union_of_jdbc_partitions_matches_full_dataset(odd_dir):
    mock_spark = mock.Mock()
    duckdb_conn = connect_duckdb(
        odd_dir, cohort="FROM stored_cohort WHERE study = 'baseline'"
    )
    source = SqlSource.database(mock_spark, JDBC_URL, tasks=2)
    duckdb_conn.execute(
        f"CREATE VIEW {source.quoted(SQL_INJECTION_NAME)} AS FROM cohort"
    )
    for query, name in zip(
        source.extract_queries(SQL_INJECTION_NAME).values(), DEFINITIONS, strict=True
    ):
        source.run(query)
        (_, subquery), options = mock_spark.read.jdbc.call_args
        union_sql = " UNION ALL ".join(
            f"SELECT * FROM {subquery} WHERE {predicate}"
            for predicate in options["predicates"]
        )
        assert len(options["predicates"]) == 8
        assert_same_table(
            duckdb_conn.sql(union_sql).to_arrow_table(),
            duckdb_conn.sql(build_sql_definition(name)).to_arrow_table(),
        )
