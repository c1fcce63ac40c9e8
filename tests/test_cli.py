"""Test the CLI end to end, from source tables to stored results."""

from __future__ import annotations

import json

from tests.helpers import assert_same_rows
from wattloom import Cohort, Location, cli
from wattloom.plans.extracts import extract
from wattloom.plans.incremental import DailyPowerTable
from wattloom.sources.datasets import StoredDataset
from wattloom.sources.merge_tables import MergeTable


def test_cli_produces_and_monitors_fleet_predictions(spark, odd_dir, tmp_path, capsys):
    table_args = ["--tables", str(odd_dir)]
    study_args = ["--folder", str(tmp_path / "study")]
    cli.main(
        [
            "features",
            *table_args,
            *study_args,
            "--shared",
            str(tmp_path / "shared"),
            "--study",
            "baseline",
        ]
    )
    cli.main(["fit", *study_args, "--model", "lasso", "--alpha", "0.5"])
    report = json.loads(capsys.readouterr().out)
    cli.main(["predict", *table_args, *study_args, "--fleet"])
    predictions_df = StoredDataset(
        Location(spark, tmp_path) / "study" / "out", "predictions"
    ).read()
    n_study_days = report["training"]["n_rows"] + report["test"]["n_rows"]
    assert predictions_df.where("predicted_power IS NOT NULL").count() > n_study_days

    cli.main(["monitor", *table_args, *study_args])
    errors_df = MergeTable(
        Location(spark, tmp_path / "study" / "out" / "monitor" / "daily_errors")
    ).read()
    assert (
        errors_df.selectExpr("sum(n_devices)").first()[0]
        == predictions_df.where("power_mean IS NOT NULL").count()
    )


def test_incremental_loads_by_arrival_time_match_full_extract(
    warehouse, odd_dir, folder, capsys
):
    merge_args = [
        "merge",
        "daily-power",
        "--tables",
        str(odd_dir),
        "--folder",
        folder.path,
    ]
    for load_id, cutoff_flag in (("1", "--until"), ("2", "--since"), ("2", "--since")):
        cli.main([*merge_args, "--load", load_id, cutoff_flag, "2024-01-01"])
    assert [
        json.loads(line)["applied"] for line in capsys.readouterr().out.splitlines()
    ] == [True, True, False]
    expected_df = extract(warehouse, "power", Cohort.of_studies(warehouse))
    assert_same_rows(
        DailyPowerTable(folder).read().select(expected_df.columns), expected_df
    )
