"""Tests for source tables, stored datasets, merge tables and the shared scratch directory."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest

from tests.helpers import get_file_mtimes, frame, get_physical_plan, rows_of
from wattloom import FLEET, ParquetWarehouse, Warehouse
from wattloom.concurrency import run_concurrently
from wattloom.plans.incremental import DailyPowerTable
from wattloom.sources import datasets, jdbc
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.locations import Location
from wattloom.sources.merge_tables import MergeTable, sum_aggregates
from wattloom.sources.schemas import SCHEMAS
from wattloom.sources.scratch import scratch_scope, get_shared_directory, materialize

JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)
SUM_MERGE_ARGS = ["dt"], sum_aggregates("n")


def counts(spark, *rows):
    return frame(spark, "dt date, n bigint", *rows)


def test_missing_column_raises_instead_of_reading_as_null(spark, tmp_path):
    frame(spark, "guid string", "a").write.parquet(str(tmp_path / "cohort.parquet"))
    with pytest.raises(ValueError, match=r"cohort lacks the columns \['study'\]"):
        ParquetWarehouse(spark, tmp_path)["cohort"]


def test_reads_table_partitioned_by_schema_column(spark, tmp_path):
    members_df = frame(spark, "study string, guid string", ("007", "a"))
    members_df.write.parquet(str(tmp_path / "cohort.parquet"), partitionBy="study")
    assert rows_of(ParquetWarehouse(spark, tmp_path)["cohort"]) == [("a", "007")]


def test_catalog_tables_conform_to_declared_schema(spark, warehouse):
    warehouse["sysinfo"].withColumnRenamed(
        "num_cores", "#ofcores"
    ).createOrReplaceTempView("all_machines")
    source_schema = (
        "GUID string, dt string, nrs int, mean float, load_ts string, extra int"
    )
    frame(
        spark, source_schema, ("a", "2024-01-05", 1, 2.5, None, 0)
    ).createOrReplaceTempView("watts")
    catalog = Warehouse.from_catalog(
        spark, {"sysinfo": "all_machines", "package_power": "watts"}
    )
    assert catalog["sysinfo"].schema == SCHEMAS["sysinfo"]
    assert rows_of(catalog["package_power"]) == [("a", JANUARY, 1, 2.5, None)]


def test_every_row_matches_exactly_one_guid_predicate(spark):
    edge_cases_df = frame(spark, "guid string", None, "", "4000", "ZZ", "~")
    guids_df = (
        spark.range(4_000).selectExpr("md5(string(id)) AS guid").union(edge_cases_df)
    )
    predicates = jdbc.build_guid_predicates(4)
    assert guids_df.where(
        " + ".join(f"IF({condition}, 1, 0)" for condition in predicates) + " <> 1"
    ).isEmpty()
    assert (
        min(
            guids_df.selectExpr(
                *[f"count_if({condition})" for condition in predicates]
            ).first()
        )
        > 900
    )


def test_jdbc_tables_are_read_in_parallel(warehouse):
    # The URL is a placeholder; no connection is opened.
    session = mock.Mock()
    url = "jdbc:example://nowhere"
    mock_read = session.read.jdbc
    mock_read.return_value = warehouse["cohort"]
    tables = Warehouse.from_jdbc(
        session, url, {"cohort": {"dbtable": "lists.members"}}, fetchsize="9"
    )
    assert tables["cohort"].schema == SCHEMAS["cohort"]
    mock_read.assert_called_with(
        url,
        "lists.members",
        predicates=jdbc.build_guid_predicates(64),
        properties={"fetchsize": "9"},
    )
    jdbc.read_query(session, url, "SELECT 1", partitionColumn="load_ts")
    mock_read.assert_called_with(
        url, "(SELECT 1) extract_rows", properties={"partitionColumn": "load_ts"}
    )


def test_query_resolves_table_names_without_leaking_temp_views(spark):
    tables = Warehouse.from_frames(
        spark,
        cohort=frame(spark, "guid string, study string", ("a", "{x}"), ("b", "y")),
    )
    result_df = tables.query(
        "WITH odd AS (SELECT * FROM Cohort WHERE study = '{x}') SELECT guid FROM odd;"
    )
    assert rows_of(result_df) == [("a",)]
    assert not spark.catalog.tableExists("cohort")


def simulate_restart():
    """Clear the in-memory record of folders this process wrote, to simulate a new run."""
    datasets._staging_folders.clear()
    datasets._published_folders.clear()


def get_row_counts_across_readers(spark, dataset) -> set[int]:
    path = dataset.location.path
    return {
        dataset.read().count(),
        spark.read.parquet(path).count(),
        len(pd.read_parquet(path)),
    }


def list_data_files(folder) -> set[Path]:
    return {path for path in Path(str(folder)).rglob("*.parquet") if path.is_file()}


def test_overwrite_removes_stale_files_and_preserves_schema_when_empty(spark, folder):
    dataset = StoredDataset(folder, "numbers").write(spark.range(3))
    assert get_row_counts_across_readers(
        spark, dataset.write(dataset.read().where("id > 0"))
    ) == {2}
    assert get_row_counts_across_readers(
        spark, dataset.write(spark.range(0).selectExpr("'a' AS name"))
    ) == {0}
    assert (
        list(pd.read_parquet(f"{folder}/numbers.parquet"))
        == dataset.read().columns
        == ["name"]
    )
    assert (
        list_data_files(folder) == list_data_files(dataset.location)
        and dataset.unused_folders() == []
    )


@pytest.mark.parametrize("restarted", [False, True], ids=["same run", "later run"])
def test_parquet_readers_see_only_current_rows_after_interrupt_resume_and_refresh(
    spark, folder, restarted
):
    dataset = StoredDataset(folder, "numbers")
    with pytest.raises(KeyboardInterrupt):
        dataset.write(spark.range(100), attach=mock.Mock(side_effect=KeyboardInterrupt))
    assert (
        list_data_files(folder)
        and not dataset.is_complete()
        and not dataset.location.exists()
    )
    for n_rows in (3, 5):
        if restarted:
            simulate_restart()
        assert get_row_counts_across_readers(
            spark, dataset.write(spark.range(n_rows))
        ) == {n_rows}
    orphaned_files = {
        file
        for unused_dir in dataset.unused_folders()
        for file in list_data_files(unused_dir)
    }
    assert orphaned_files == list_data_files(folder) - list_data_files(dataset.location)
    assert len(dataset.unused_folders()) == (2 if restarted else 0)


def test_failed_write_preserves_existing_data_and_cleans_up(spark, folder):
    dataset = StoredDataset(folder, "numbers").write(spark.range(3))
    with pytest.raises(OSError):
        dataset.write(spark.range(100), attach=mock.Mock(side_effect=OSError))
    assert (dataset.read().count(), dataset.unused_folders()) == (3, [])


def test_recovers_new_data_after_failure_between_directory_moves(spark, folder):
    dataset = StoredDataset(folder, "numbers").write(spark.range(3))
    original_move = Location.move_to

    def fail_before_second_move(source, target):
        if target.path == dataset.location.path:
            raise OSError("stopped")
        original_move(source, target)

    with mock.patch.object(Location, "move_to", fail_before_second_move), pytest.raises(
        OSError
    ):
        dataset.write(spark.range(5))
    assert get_row_counts_across_readers(spark, dataset) == {5}


def test_overwrite_preserves_externally_written_files(spark, folder):
    dataset = StoredDataset(folder, "numbers")
    spark.range(0, 100, 1, 1).write.parquet(dataset.location.path)
    external_files = [
        Path(folder.path, "notes.txt"),
        Path(dataset.location.path, "_notes.txt"),
    ]
    for path in external_files:
        path.write_text("mine")
    assert get_row_counts_across_readers(
        spark, dataset.write(spark.range(3)).write(spark.range(4))
    ) == {4}
    assert [path.read_text() for path in external_files] == ["mine"] * 2
    assert [
        len(pd.read_parquet(*list_data_files(unused_dir)))
        for unused_dir in dataset.unused_folders()
    ] == [100]

    Path(folder.path, "source.parquet").write_text("mine")
    with pytest.raises(FileExistsError):
        StoredDataset(folder, "source").write(spark.range(3))


@pytest.mark.parametrize("name", ["", ".", "..", "../elsewhere"])
def test_dataset_rejects_empty_and_path_traversal_names(folder, name):
    with pytest.raises(ValueError):
        StoredDataset(folder, name)


def test_merge_does_not_rewrite_files_and_supports_predicate_pushdown(spark, folder):
    table = MergeTable(folder)
    table.merge(
        counts(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 4)), *SUM_MERGE_ARGS, load=1
    )
    mtimes_before = get_file_mtimes(folder)
    table.merge(counts(spark, (FEBRUARY, 10), (None, 10)), *SUM_MERGE_ARGS, load=2)
    assert rows_of(table.read()) == [(None, 14), (JANUARY, 1), (FEBRUARY, 12)]
    assert mtimes_before.items() <= get_file_mtimes(folder).items()
    assert f"EqualTo(dt,{JANUARY})" in get_physical_plan(
        table.read().where(f"dt = '{JANUARY}'"), "formatted"
    )
    assert sorted(pd.read_parquet(table.compact().path).n) == [1, 12, 14]


def test_daily_loads_with_late_rows_have_bounded_read_and_write_amplification(
    spark, folder
):
    def make_readings(n_rows, date_expr):
        return spark.range(n_rows).selectExpr(
            "md5(string(id)) AS guid", f"{date_expr} AS dt", "1L AS nrs", "2D AS mean"
        )

    power = DailyPowerTable(folder)
    original_write = MergeTable._write
    original_read = MergeTable._read
    written_counts = []
    parts_read = set()
    power.apply(make_readings(30_000, "DATE'2023-11-01' + int(id % 60)"), FLEET, 0)
    (history_part,) = power.table.current().parts

    def write_spy(table, df):
        parts = original_write(table, df)
        written_counts.extend(
            len(pd.read_parquet(f"{folder}/{name}")) for name in parts
        )
        return parts

    def read_spy(table, commit):
        parts_read.update(commit.parts)
        return original_read(table, commit)

    with mock.patch.object(MergeTable, "_write", write_spy), mock.patch.object(
        MergeTable, "_read", read_spy
    ):
        for load_id in range(1, 21):
            power.apply(
                make_readings(
                    500, f"DATE'2023-11-01' + int(IF(id < 60, id, 60 + {load_id}))"
                ),
                FLEET,
                load_id,
            )
    assert (
        history_part not in parts_read
        and max(written_counts) <= 8 * 500
        and sum(written_counts) <= 2 * 20 * 500
    )
    assert len(power.table.current().parts) <= 8
    assert power.read().selectExpr("count(*)", "max(nrs_sum)").first() == (
        30_000 + 20 * 440,
        21,
    )


def test_merge_applies_each_load_exactly_once_in_any_order(spark, folder):
    applied = [
        MergeTable(folder).merge(
            counts(spark, (JANUARY, load_id)), *SUM_MERGE_ARGS, load_id
        )
        for load_id in (4, 1, 2, 4, 1, 2)
    ]
    assert applied == [True, True, True, False, False, False]
    assert rows_of(MergeTable(folder).read()) == [(JANUARY, 7)]


def test_failure_before_commit_leaves_table_unchanged(spark, folder):
    MergeTable(folder).merge(counts(spark, (JANUARY, 1)), *SUM_MERGE_ARGS, load=1)
    with mock.patch.object(
        Location, "publish_json", side_effect=OSError
    ), pytest.raises(OSError):
        MergeTable(folder).merge(counts(spark, (JANUARY, 2)), *SUM_MERGE_ARGS, load=2)
    assert rows_of(MergeTable(folder).read()) == [(JANUARY, 1)]
    assert MergeTable(folder).merge(
        counts(spark, (JANUARY, 2)), *SUM_MERGE_ARGS, load=2
    )
    assert rows_of(MergeTable(folder).read()) == [(JANUARY, 3)]


def test_table_cleans_up_only_files_written_by_same_instance(spark, folder):
    MergeTable(folder).merge(counts(spark, (JANUARY, 0), (None, 0)), *SUM_MERGE_ARGS)
    mtimes_before = get_file_mtimes(folder)
    table = MergeTable(folder)
    for _ in range(3):
        table.merge(counts(spark, (JANUARY, 1)), *SUM_MERGE_ARGS)
        pre_compaction_df = table.read()
        table.compact()
    assert rows_of(pre_compaction_df) == [(None, 0), (JANUARY, 3)]
    assert mtimes_before.items() <= get_file_mtimes(folder).items()
    assert len(table.unused_folders()) == 3


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files_across_threads(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    unscoped_df = materialize(spark.range(5), "lasting")
    with scratch_scope():
        run_concurrently(spark, *[lambda: materialize(spark.range(5), "fleeting")] * 2)
        assert len(list(Path(checkpoint_dir).glob("*/fleeting-*"))) == 2
    assert list(Path(checkpoint_dir).glob("*/fleeting-*")) == []
    assert unscoped_df.count() == 5


def test_local_directory_fallback_requires_local_master():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_directory(session)
    session.sparkContext.master = "local[8]"
    assert get_shared_directory(session).startswith("file:")
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_run_concurrently_preserves_result_order_and_finishes_all_steps_on_failure(
    spark,
):
    results = []
    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
