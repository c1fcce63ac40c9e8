"""Tests that jobs reuse persisted output, detect changed inputs, and reach the same state after an interruption."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    rows_of,
    make_warehouse,
    exclude_tables,
)
from wattloom import (
    FLEET,
    Cohort,
    generate_features,
    generate_study_features,
    run_investigation,
)
from wattloom.functions.names import column_name
from wattloom.plans.device_store import DeviceStore
from wattloom.plans.extracts import DATASETS, ExtractStore, extract
from wattloom.plans.incremental import AppTimeTable, IncrementalFeatureMatrix
from wattloom.plans.panel import Usage
from wattloom.plans.validation import ValidatedTelemetry
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.schemas import TELEMETRY_DATE_COLUMNS


def get_outcomes(changes):
    return [change.outcome for change in changes.values()]


def test_interrupted_extraction_resumes_without_rereading_completed_sources(
    warehouse, folder
):
    store = ExtractStore(folder)
    cohort = Cohort.of_studies(warehouse)
    with pytest.raises(ConnectionError):
        store.update(exclude_tables(warehouse, "hw_metrics", "package_power"), cohort)
    mtimes_before = get_file_mtimes(folder)
    changes = store.update(
        exclude_tables(warehouse, "app_usage", "web_visits", "cpu_states"), cohort
    )
    assert get_outcomes(changes) == ["kept", "kept", "built", "kept", "built"]
    assert mtimes_before.items() <= get_file_mtimes(folder).items()
    assert get_outcomes(
        store.update(warehouse, cohort, refresh=True, datasets=["power"])
    ) == ["built"]


def test_interrupted_cohort_switch_can_resume_with_any_cohort(warehouse, folder):
    store = ExtractStore(folder)
    datasets = ["web_usage", "power"]
    first, second, third = (
        Cohort.of_studies(warehouse, study)
        for study in ("baseline", "portables", "high_end")
    )
    store.update(warehouse, first, datasets=datasets)
    with pytest.raises(ConnectionError):
        store.update(
            exclude_tables(warehouse, "package_power"), second, datasets=datasets
        )
    assert get_outcomes(store.update(warehouse, third, datasets=datasets)) == [
        "switched",
        "switched",
    ]
    for name in datasets:
        assert_same_rows(store.dataset(name).read(), extract(warehouse, name, third))


def test_custom_extract_rejects_reserved_dataset_name(warehouse, folder):
    with pytest.raises(ValueError, match="reserved"):
        ExtractStore(folder).store_query(warehouse, DATASETS[0], "SELECT * FROM cohort")


def test_device_upsert_handles_duplicate_batched_and_out_of_order_updates(
    warehouse, folder
):
    bulk_store = DeviceStore(folder / "a")
    incremental_store = DeviceStore(folder / "b")
    updates_df = warehouse["sysinfo_updates"]
    assert bulk_store.take_snapshot(warehouse) and incremental_store.take_snapshot(
        warehouse
    )
    for batch_filter in ("update_id % 2 = 1", "update_id % 2 = 0", "update_id % 3 = 0"):
        merged_df = incremental_store.upsert(updates_df.where(batch_filter))
    assert not incremental_store.take_snapshot(exclude_tables(warehouse, "sysinfo"))
    assert_same_rows(merged_df, bulk_store.upsert(updates_df))


def test_study_is_rebuilt_only_when_inputs_change(warehouse, folder, caplog):
    shared_dir = folder / "shared"
    study_dir = folder / "study"
    cohort = Cohort.of_studies(warehouse, "baseline")
    offline_warehouse = exclude_tables(warehouse, *TELEMETRY_DATE_COLUMNS, "sysinfo")
    first_result = run_investigation(warehouse, "baseline", shared_dir, study_dir)
    assert "device records have an unlisted age" in caplog.text

    mtimes_before = get_file_mtimes(folder)
    assert (
        run_investigation(offline_warehouse, "baseline", shared_dir, study_dir)
        == first_result
    )
    assert generate_features(
        offline_warehouse, cohort, shared_dir, study_dir, keep_keys=True
    ).columns[:2] == ["guid", "dt"]
    assert get_file_mtimes(folder) == mtimes_before

    extract_mtimes = get_file_mtimes(study_dir / "raw")
    DeviceStore(shared_dir).upsert(warehouse["sysinfo_updates"])
    refreshed_df = generate_features(
        offline_warehouse, cohort, shared_dir, study_dir, refresh_devices=True
    )
    assert (
        column_name("countryname_normalized_new ") in refreshed_df.columns
        and "guid" not in refreshed_df.columns
    )
    assert get_file_mtimes(study_dir / "raw") == extract_mtimes


def test_completed_studies_are_skipped_on_restart(warehouse, folder):
    original_write = StoredDataset.write

    def fail_on_pilot_study(dataset, *args, **kwargs):
        if "/pilot/" in dataset.location.path:
            raise OSError("stopped")
        return original_write(dataset, *args, **kwargs)

    with mock.patch.object(StoredDataset, "write", fail_on_pilot_study), pytest.raises(
        OSError
    ):
        generate_study_features(warehouse, folder / "shared", folder / "studies")
    mtimes_before = get_file_mtimes(folder)
    studies = generate_study_features(warehouse, folder / "shared", folder / "studies")
    written_paths = [
        path for path, _ in get_file_mtimes(folder).items() - mtimes_before.items()
    ]
    assert written_paths and all("pilot" in path.parts for path in written_paths)
    assert {Path(study.location.path).parent for study in studies.values()} == {
        Path(folder.path, "studies")
    }


def test_incremental_load_evolves_app_table_schema_and_is_idempotent(warehouse, folder):
    table = AppTimeTable(folder)
    usage = Usage.of(warehouse)
    late_level = "sw_event_name_SNAP.LAYOUT"
    assert table.apply(usage.on_days("dt < '2024-02-01'"), 1)
    assert column_name(late_level) not in table.read().columns
    assert [table.apply(usage.on_days("dt >= '2024-02-01'"), 2) for _ in range(2)] == [
        True,
        False,
    ]
    assert table.since_load()[late_level] == 2
    assert_same_rows(table.read(), usage.pivot("app"))


def test_incremental_append_stores_each_day_once_and_reports_unseen_levels(
    warehouse, folder
):
    matrix = IncrementalFeatureMatrix(folder, Cohort.of_studies(warehouse))
    matrix.store_history(warehouse, date(2024, 2, 1))
    history_df = matrix.read()
    unseen_levels = matrix.append(
        warehouse.loaded_between(None, datetime(2024, 2, 15))
    ) + matrix.append(warehouse)
    assert (
        "sw_event_name_SNAP.LAYOUT" in unseen_levels
        and matrix.read().columns == history_df.columns
    )
    fit = matrix.fit()
    assert_same_rows(
        matrix.read(), fit.matrix(fit.panel(Usage.of(warehouse), warehouse["sysinfo"]))
    )


def test_append_builds_only_days_with_new_rows_or_changed_core_counts(spark, folder):
    device_days = [
        (guid, date(2024, 1, n), datetime(2024, 1, n, 23))
        for n, guid in enumerate("aabaab", start=1)
    ]
    cores = [
        ("a", "0", datetime(2024, 1, 1)),
        ("b", "0", datetime(2024, 1, 1)),
        ("b", "3", datetime(2024, 1, 9)),
    ]
    tables = make_warehouse(
        spark,
        app_usage=[
            (guid, "WAKE", day, "x.exe", 1, load_ts)
            for guid, day, load_ts in device_days
        ],
        hw_metrics=[
            (guid, day, None, 1, "TEMPERATURE", None, 1, 40.0, load_ts)
            for guid, day, load_ts in device_days
        ],
        cpu_states=[
            (guid, day, "_TOTAL", 1, 5.0, load_ts) for guid, day, load_ts in device_days
        ]
        + [(guid, None, core, 1, 5.0, load_ts) for guid, core, load_ts in cores],
        package_power=[
            (guid, day, 1, 7.0, load_ts) for guid, day, load_ts in device_days
        ],
        sysinfo=[("a",), ("b",)],
    )
    matrix = IncrementalFeatureMatrix(folder, FLEET)
    matrix.store_history(tables, date(2024, 1, 2))
    matrix.append(tables.loaded_between(None, datetime(2024, 1, 8)))
    files_before = set(matrix.new_days().inputFiles())
    matrix.append(tables)
    written_df = spark.read.parquet(*set(matrix.new_days().inputFiles()) - files_before)
    assert rows_of(written_df.selectExpr("day(dt)")) == [(3,), (6,)]
    usage_by_day = dict(
        matrix.new_days().selectExpr("day(dt)", "cpu_norm_usage").collect()
    )
    assert usage_by_day == {2: 0, 3: 15, 4: 0, 5: 0, 6: 15}


def test_validation_does_not_drop_or_modify_rows(warehouse, folder):
    validated = ValidatedTelemetry(folder).validate(warehouse)
    valid_df = validated.in_place_of(warehouse)["package_power"]
    quarantined_df = validated.quarantined("package_power")
    assert_same_rows(
        valid_df.unionByName(quarantined_df.drop("verdict")), warehouse["package_power"]
    )
    assert valid_df.where("guid IS NULL OR nrs < 1 OR isnan(mean)").isEmpty()
