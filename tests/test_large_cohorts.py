"""Tests for storing extracts of a cohort that is too large to broadcast. All devices and events are synthetic."""

from __future__ import annotations

import re
from datetime import date
from unittest import mock

import pytest

from tests.helpers import frame, get_physical_plan, rows_of, make_warehouse
from wattloom import Cohort, Location, ParquetWarehouse, Warehouse
from wattloom.operators import joins
from wattloom.plans.extracts import EVENT_DATASETS, ExtractStore
from wattloom.sources.datasets import StoredDataset

DAY = date(2024, 1, 1)
GUIDS = [f"device-{number}" for number in range(3_000)]


@pytest.fixture(scope="module")
def fleet(unbroadcast, tmp_path_factory):
    """Event tables with many duplicate rows for one device and one row with a null guid."""
    warehouse_dir = tmp_path_factory.mktemp("fleet")
    event_guids = [*GUIDS, *[GUIDS[250]] * 50, None]
    rows = {
        "app_usage": [(guid, "switch", DAY, "editor", 5) for guid in event_guids],
        "web_visits": [
            (guid, DAY, "browser", "news", "local", 7) for guid in event_guids
        ],
        "hw_metrics": [
            (guid, DAY, "awake", 9, "TEMPERATURE", None, 1, 40.0)
            for guid in event_guids
        ],
    }
    for table in rows:
        make_warehouse(unbroadcast, **rows)[table].write.parquet(
            f"{warehouse_dir}/{table}.parquet"
        )
    return ParquetWarehouse(unbroadcast, warehouse_dir)


def update(store, warehouse, guids):
    """Store and verify the events for the given devices, and return the number of datasets whose rows were shuffled."""
    cohort = Cohort(frame(warehouse.spark, "guid string", *guids, guids[0], None))
    with mock.patch.object(
        StoredDataset, "write", autospec=True, side_effect=StoredDataset.write
    ) as mock_write:
        store.update(warehouse, cohort, datasets=list(EVENT_DATASETS))
    for name, (table, select) in EVENT_DATASETS.items():
        expected = [row for row in rows_of(select(warehouse[table])) if row[0] in guids]
        assert rows_of(store.dataset(name).read()) == expected
    # Look up writes by path, since jobs from other tests may be writing concurrently.
    dfs_by_path = {
        call.args[0].location.path: call.args[1] for call in mock_write.call_args_list
    }
    plans = [
        get_physical_plan(dfs_by_path[store.dataset(name).location.path], "formatted")
        for name in EVENT_DATASETS
    ]
    return sum(
        bool(re.search(r"\) Exchange\nInput .*duration_ms", plan)) for plan in plans
    )


def test_initial_load_and_cohort_change_do_not_shuffle_events(fleet, tmp_path):
    store = ExtractStore(Location(fleet.spark, tmp_path))
    assert update(store, fleet, GUIDS[:300]) == 0
    assert update(store, fleet, GUIDS[200:600]) == 0


def test_non_repeatable_source_falls_back_to_shuffle_join(fleet, tmp_path):
    live_warehouse = Warehouse(fleet.spark, fleet.__getitem__)
    assert update(
        ExtractStore(Location(fleet.spark, tmp_path)), live_warehouse, GUIDS[:300]
    ) == len(EVENT_DATASETS)


def test_warehouse_is_repeatable_only_if_telemetry_is_repeatable(fleet):
    override_df = frame(fleet.spark, "guid string", "a")
    assert fleet.with_tables(cohort=override_df).loaded_between(None, None).repeatable
    assert not fleet.with_tables(app_usage=override_df).repeatable
    assert (
        not Warehouse.from_catalog(fleet.spark)
        .with_tables(cohort=override_df)
        .loaded_between(None, None)
        .repeatable
    )


@pytest.mark.parametrize(
    "allowance, is_salted", [(joins.SHORT_LIST_BYTES, False), (0, True)]
)
def test_filter_by_lookup_keys_is_exact_with_saturated_bloom_filter(
    unbroadcast, monkeypatch, allowance, is_salted
):
    monkeypatch.setattr(joins, "SHORT_LIST_BYTES", allowance)
    facts_df = frame(
        unbroadcast, "guid string", *GUIDS, GUIDS[0], GUIDS[1].upper(), "", None
    )
    lookup_df = frame(unbroadcast, "guid string", *GUIDS[:1_000], GUIDS[2], None)
    assert (
        joins.apply_bloom_filter(facts_df, lookup_df, "guid", 1).count()
        == facts_df.count()
    )
    matched_df = joins.filter_by_lookup_keys(facts_df, lookup_df, "guid", 1)
    assert rows_of(matched_df) == sorted((guid,) for guid in [*GUIDS[:1_000], GUIDS[0]])
    assert ("_salt" in get_physical_plan(matched_df)) == is_salted
