"""Tests for scaling, one-hot encoding, ordinal encoding and imputation, individually and in a pipeline."""

from __future__ import annotations

from math import nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pytest import approx

from tests.helpers import collect_by_key, frame, rows_of
from wattloom.operators.encoding import ImputationStats, ModeImputer, OneHotEncoder
from wattloom.operators.scaling import (
    Scaling,
    SummaryStats,
    Standardizer,
    collect_summary_stats_by,
)
from wattloom.plans import devices
from wattloom.sources.schemas import SCHEMAS


def column(df):
    return [row[0] for row in df.collect()]


def make_sysinfo_df(spark, *overrides):
    defaults = dict.fromkeys(SCHEMAS["sysinfo"].names, "Unknown")
    rows = [
        tuple({**defaults, "guid": str(index), **override}.values())
        for index, override in enumerate(overrides)
    ]
    return frame(spark, SCHEMAS["sysinfo"], *rows)


def test_standardizer_uses_population_stddev_and_skips_missing_values(spark):
    df = frame(spark, "x double", 1, 2, 3, None, nan)
    assert column(Standardizer(fill=0.0).fit(df).transform(df)) == approx(
        [-1.224745, 0, 1.224745, 0, 0]
    )
    assert column(Standardizer().fit(df).transform(df))[3:] == [None, None]


def test_standardizer_scales_constants_to_zero_and_preserves_keys_and_strings(spark):
    df = frame(
        spark,
        "key int, name string, x double, empty int",
        *[(key, "a", 0.1, None) for key in range(3)],
    )
    scaling = Standardizer(keys=["key"]).fit(df)
    assert rows_of(scaling.transform(df)) == [(key, "a", 0, None) for key in range(3)]
    assert [(stats.deviation, stats.divisor) for stats in scaling.spreads.values()] == [
        (0, 1),
        (None, None),
    ]


def test_merged_group_stats_match_overall_stats(spark):
    df = spark.range(100).selectExpr("id", "1e9 + id * id AS x")
    overall = Standardizer(["x"]).fit(df).spreads["x"]
    pooled = sum(
        (
            stats["x"]
            for stats in collect_summary_stats_by(df, ["x"], "id < 30").values()
        ),
        SummaryStats(),
    )
    assert vars(pooled) == approx(vars(overall))


def test_one_hot_encoder_keeps_all_levels_and_encodes_unseen_as_zeros(spark):
    model = OneHotEncoder(["c"]).fit(
        frame(spark, "c string", "b", None, "a", "None", "O")
    )
    encoded = collect_by_key(
        model.transform(
            frame(spark, "key int, c string", (1, "a"), (2, "z"), (3, None))
        )
    )
    assert list(encoded[1]) == ["c_O", "c_a", "c_b", "c_None"]
    assert [list(row.values()) for row in encoded.values()] == [
        [0, 1, 0, 0],
        [0, 0, 0, 0],
        [0, 0, 0, 1],
    ]


def test_age_encoder_raises_on_unlisted_category(spark):
    ages_df = frame(
        spark, "age_category string", "Unknown", None, "0-1 year", "6+ years"
    )
    assert column(devices.AGE_ENCODER.transform(ages_df)) == [0, 0, 1, 7]
    with pytest.raises(SparkRuntimeException, match="unlisted age_category: 7 years"):
        devices.AGE_ENCODER.transform(
            frame(spark, "age_category string", "7 years")
        ).collect()


def test_mode_imputer_breaks_ties_lexicographically(spark):
    sizes = ["8", "8", "16", "16", "Unknown", None, "8 GB"]
    df = frame(spark, "ram string, none string", *[(size, "?") for size in sizes])
    model = ModeImputer(["ram", "none"]).fit(df)
    assert model.fills == {
        "ram": ImputationStats("16", 3),
        "none": ImputationStats(None, 7),
    }
    assert column(model.transform(df)) == [8, 8, 16, 16, 16, 16, 16]


def test_fitted_pipeline_can_be_saved_and_loaded(spark, tmp_path):
    rows = [(1, "a", "4"), (2, "b", "8"), (3, "b", None), (4, "a", "8")]
    df = frame(spark, "key int, os string, ram string", *rows)
    model = Pipeline(
        stages=[OneHotEncoder(["os"]), ModeImputer(["ram"]), Standardizer(["ram"])]
    ).fit(df)
    model.save(str(tmp_path / "pipeline"))
    encoded = collect_by_key(
        PipelineModel.load(str(tmp_path / "pipeline")).transform(df)
    )
    assert encoded[1] == approx({"os_a": 1, "os_b": 0, "ram": -(3**0.5)})


def test_save_does_not_overwrite_by_default_and_load_validates_type(spark, tmp_path):
    devices.AGE_ENCODER.save(str(tmp_path))
    with pytest.raises(FileExistsError):
        devices.AGE_ENCODER.save(str(tmp_path))
    with pytest.raises(ValueError, match="OrdinalEncoder"):
        Scaling.load(str(tmp_path))


def test_clean_records_is_case_sensitive(spark):
    pairs = [("Core-U", "15x"), ("core-u", ">24x"), ("n/a", "N/A"), (None, "15X")]
    overrides = [
        {"cpu_suffix": suffix, "screensize_category": size, "os": "N/a"}
        for suffix, size in pairs
    ]
    sysinfo_df = make_sysinfo_df(spark, *overrides)
    cleaned = (
        devices.clean_records(sysinfo_df)
        .select("cpu_suffix", "screensize_category", "os")
        .collect()
    )
    assert cleaned == [
        ("Core-U", "15", "N/a"),
        ("Other", "-1", "N/a"),
        ("Other", "-1", "N/a"),
        ("Other", "15X", "N/a"),
    ]


def test_device_encoder_excludes_rejected_devices_and_uses_unit_scale_for_constants(
    spark,
):
    sysinfo_df = make_sysinfo_df(
        spark, {"ram": "8"}, {"ram": "64", "os": "Rare", "age_category": "7 years"}
    )
    encoding = devices.DeviceEncoder().fit(sysinfo_df)
    encoded = collect_by_key(
        encoding.encode_devices(make_sysinfo_df(spark, {"ram": "11", "num_cores": "4"}))
    )["0"]
    assert "os_Rare" not in encoded
    assert (encoded["ram"], encoded["num_cores"]) == (3, 0)
    assert rows_of(
        devices.get_rejected_records(sysinfo_df).select("guid", "error")
    ) == [("1", "unlisted age_category: 7 years")]
