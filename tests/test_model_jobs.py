"""Validate the modelling jobs against dense least squares, optimality conditions and holdout accuracy."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.brute_force import (
    KEY_COLUMNS,
    DenseDataset,
    LinearFit,
    hash_bucket,
    build_matrix_for_cutoff,
    table,
    pivot_features,
)
from tests.comparison import connect_duckdb
from wattloom.queries import features, modelling, reporting, streams

job = pytest.mark.job

ALPHAS = [3, 1, 0.3, 0.1, 0.03]
ALL_DEVICES_SQL = " UNION ".join(
    f"SELECT guid, 'all' AS study FROM stored_{name}"
    for name in ("app_usage", "web_visits", "hw_metrics", "cpu_states", "package_power")
)


@pytest.fixture
def rows(result):
    return result.to_pandas()


@pytest.fixture(scope="module")
def dense(duck):
    return DenseDataset.load(duck)


@pytest.fixture(scope="module")
def line(dense):
    return dense.train.least_squares()


def assert_close(actual, expected):
    """Assert that labels match, ignoring row order, and that values agree within a tolerance of 1e-6."""
    compare = (
        pd.testing.assert_series_equal
        if isinstance(actual, pd.Series)
        else pd.testing.assert_frame_equal
    )
    options = {
        "check_names": False,
        "check_dtype": False,
        "check_index_type": False,
        "rtol": 1e-6,
        "atol": 1e-6,
    }
    compare(actual.sort_index(), expected.sort_index(), **options)


def assert_model_metrics(rows, train, test, line):
    reported = (
        rows[["n_train", "n_test", "test_mse", "test_r2"]]
        .drop_duplicates()
        .to_numpy()
        .tolist()
    )
    assert reported == [approx([len(train), len(test), test.mse(line), test.r2(line)])]


def group_of(feature):
    by_name = {
        "temp_avg": "temperature",
        "cpu_norm_usage": "cpu",
        "nrs": "cpu",
        "day_of_week": "calendar",
    }
    by_prefix = {"sw": "app", "web": "web", "month": "calendar"}
    return by_name.get(feature) or by_prefix.get(feature.split("_")[0], "device")


@job(run=modelling.train_power_model)
def test_least_squares_returns_minimum_norm_solution(rows, dense, line):
    fitted = LinearFit.of(rows)
    assert_close(fitted.weights, line.weights)
    assert fitted.intercept == approx(line.intercept)
    assert (fitted.weights[dense.train.features.nunique() == 1] == 0).all()
    assert_model_metrics(rows, dense.train, dense.test, line)


@job(run=modelling.train_power_lasso)
def test_lasso_is_optimal(rows, dense):
    fitted = LinearFit.of(rows)
    assert set(rows.feature) == set(dense.features)
    dense.train.assert_lasso_optimum(fitted, 1.0)
    assert rows.objective[0] == approx(dense.train.lasso_objective(fitted, 1.0))
    assert_model_metrics(rows, dense.train, dense.test, fitted)


@job(run=modelling.lasso_path)
def test_lasso_path_is_optimal_at_every_step(rows, dense):
    assert rows.groupby("step_no").alpha.first().to_dict() == dict(
        enumerate(ALPHAS, start=1)
    )
    for alpha, step in rows.groupby("alpha"):
        dense.train.assert_lasso_optimum(LinearFit.of(step), alpha)
        assert step.objective.iloc[0] == approx(
            dense.train.lasso_objective(LinearFit.of(step), alpha)
        )
        assert step.train_mse.iloc[0] == approx(dense.train.mse(LinearFit.of(step)))


@job(run=modelling.lasso_alpha_search)
def test_alpha_search_matches_refitting_each_fold(rows, dense):
    train, folds = dense.train, dense.train.folds(5)
    assert rows.sort_values("step_no").alpha.tolist() == ALPHAS
    for row in rows.itertuples():
        splits = [
            (train.where(folds != fold), train.where(folds == fold))
            for fold in set(folds)
        ]
        fits = [
            (cv_train.lasso(row.alpha), cv_train, cv_test)
            for cv_train, cv_test in splits
        ]
        assert row.mean_objective == approx(
            np.mean(
                [cv_train.lasso_objective(fit, row.alpha) for fit, cv_train, _ in fits]
            )
        )
        # With collinear features, equally optimal fits give different predictions for unseen devices.
        if row.alpha >= 1:
            assert row.cv_mse == approx(
                sum(len(cv_test) * cv_test.mse(fit) for fit, _, cv_test in fits)
                / len(train),
                rel=1e-3,
            )
    (chosen,) = rows[rows.chosen].itertuples()
    assert chosen.cv_mse == rows.cv_mse.min()
    assert chosen.test_mse == approx(
        dense.test.mse(train.lasso(chosen.alpha)), rel=1e-3
    )
    assert rows.test_mse.count() == 1


@job(run=modelling.run_investigation)
def test_investigation_fits_model_on_study_cohort(rows, data_dir):
    study = DenseDataset.load(
        connect_duckdb(data_dir, cohort="FROM stored_cohort WHERE study = 'baseline'")
    )
    model = study.train.least_squares()
    assert (rows.n_features[0], rows.n_devices[0]) == (
        study.features.shape[1],
        study.key("guid").nunique(),
    )
    assert rows.intercept[0] == approx(model.intercept)
    assert_model_metrics(rows, study.train, study.test, model)


@job(run=modelling.fleet_power_model)
def test_fleet_model_matches_model_fitted_on_all_devices(rows, data_dir, line):
    fleet = DenseDataset.load(connect_duckdb(data_dir, cohort=ALL_DEVICES_SQL))
    fleet_model = fleet.train.least_squares()
    assert_close(rows.set_index("feature").fleet_coefficient, fleet_model.weights)
    assert_close(
        rows.set_index("feature").cohort_coefficient,
        line.weights.reindex(fleet_model.weights.index),
    )
    assert_model_metrics(rows, fleet.train, fleet.test, fleet_model)


@job(run=modelling.predict_holdout)
def test_loaded_model_predicts_holdout_days(rows, dense, line):
    expected = pd.DataFrame(
        {
            "power_mean": dense.test.target,
            "predicted_power": line.predict(dense.test.features),
        }
    )
    assert_close(rows.set_index(KEY_COLUMNS), expected)


@job(run=modelling.regression_metrics)
def test_metrics_cover_train_and_test_sets(rows, dense, line):
    for row, split in zip(
        rows.sort_values("is_test").to_numpy().tolist(),
        (dense.train, dense.test),
        strict=True,
    ):
        residuals = split.residuals(line)
        expected = [
            len(split),
            split.mse(line),
            split.r2(line),
            residuals.mean(),
            residuals.abs().mean(),
        ]
        assert row[1:] == approx(expected, abs=1e-6)


def get_unmetered_days(duck):
    devices = pivot_features(table(duck, "device_features"), ["guid"])
    days = (
        pivot_features(table(duck, "scaled_cells"))
        .reset_index()
        .merge(devices, on="guid")
    )
    days = days.merge(
        table(duck, "daily_power").dropna(subset="dt"),
        on=KEY_COLUMNS,
        how="left",
        indicator=True,
    )
    days = days.assign(
        day_of_week=[day.weekday() for day in days.dt],
        month_of_year=[day.month for day in days.dt],
    )
    return days[days["mean"].isna()].set_index(KEY_COLUMNS)


@job(run=modelling.predict_unmetered_days)
def test_unmetered_day_predictions_use_same_features_as_training(rows, duck, line):
    days = get_unmetered_days(duck)
    reasons = np.where(days["_merge"] == "both", "no_mean", "no_rows")
    assert_close(
        rows.set_index(KEY_COLUMNS),
        pd.DataFrame({"reason": reasons, "predicted_power": line.predict(days)}),
    )


@job(run=modelling.residuals_by_attribute)
def test_residuals_are_grouped_by_each_attribute(rows, duck, dense, line):
    days = (
        dense.test.residuals(line)
        .rename("residual")
        .reset_index()
        .merge(table(duck, "attribute_levels"))
    )
    expected = (
        days.assign(square=days.residual**2)
        .groupby(["attribute", "level_name"])
        .agg(
            n_days=("guid", "size"),
            n_devices=("guid", "nunique"),
            bias=("residual", "mean"),
            mse=("square", "mean"),
        )
    )
    assert_close(rows.set_index(["attribute", "level_name"]), expected)


@job(run=modelling.power_attribution)
def test_attribution_sums_to_mean_prediction(rows, dense, line):
    effects = (
        dense.features.groupby("guid").mean() - dense.train.features.mean()
    ) * line.weights
    assert_close(
        rows.set_index(["guid", "feature_group"]).watts,
        effects.T.groupby(group_of).sum().T.stack(),
    )
    per_device = rows.groupby("guid")
    mean_prediction = line.predict(dense.features).groupby("guid").mean()
    assert_close(per_device.watts.sum() + per_device.baseline.first(), mean_prediction)
    assert_close(per_device.n_days.first(), dense.target.groupby("guid").size())


@job(run=modelling.chassis_models)
def test_fits_separate_model_per_chassis_class(rows, duck, dense):
    portable_flags = (
        table(duck, "chassis_portable")
        .set_index("guid")
        .portable[dense.key("guid")]
        .to_numpy()
    )
    assert set(rows.portable) == set(portable_flags[~dense.is_test])
    for flag, chassis_rows in rows.groupby("portable"):
        subset = dense.where(portable_flags == flag)
        assert_close(
            LinearFit.of(chassis_rows).weights, subset.train.least_squares().weights
        )
        assert_model_metrics(
            chassis_rows, subset.train, subset.test, subset.train.least_squares()
        )


@job(run=modelling.device_fold_validation)
def test_cross_validation_folds_are_grouped_by_device(rows, dense):
    folds = dense.folds(5)
    assert sorted(rows.fold) == sorted(set(folds))
    for fold, row in rows.groupby("fold"):
        train = dense.where(folds != fold)
        test = dense.where(folds == fold)
        assert row.n_devices.item() == test.key("guid").nunique()
        assert row.train_mse.item() == approx(train.mse(train.least_squares()))
        assert_model_metrics(row, train, test, train.least_squares())


@job(run=modelling.monthly_backtest)
def test_backtest_refits_levels_and_scaling_each_month(rows, duck, dense):
    months = np.array([day.replace(day=1) for day in dense.key("dt")])
    assert sorted(rows.month_start) == sorted(set(months))[1:]
    for month, row in rows.groupby("month_start"):
        refitted = build_matrix_for_cutoff(duck, dense, month)
        train = refitted.where(months < month)
        test = refitted.where(months == month)
        assert row.n_features.item() == refitted.features.shape[1]
        assert row.bias.item() == approx(test.residuals(train.least_squares()).mean())
        assert_model_metrics(row, train, test, train.least_squares())


@job(run=modelling.feature_group_ablation)
def test_ablation_refits_without_each_group(rows, dense):
    assert sorted(rows.dropped_group) == [
        "app",
        "calendar",
        "cpu",
        "device",
        "none",
        "temperature",
        "web",
    ]
    for row in rows.itertuples():
        remaining_features = [
            feature
            for feature in dense.features
            if group_of(feature) != row.dropped_group
        ]
        subset = dense.with_features(dense.features[remaining_features])
        model = subset.train.least_squares()
        assert row[2:] == approx(
            (
                len(remaining_features),
                subset.train.mse(model),
                subset.test.mse(model),
                subset.test.r2(model),
            )
        )


@job(run=modelling.coefficient_stability)
def test_standard_errors_match_grouped_jackknife(rows, dense, line):
    groups = dense.train.folds(20)
    refits = pd.DataFrame(
        [
            dense.train.where(groups != group).least_squares().weights
            for group in set(groups)
        ]
    )
    expected = {
        "coefficient": line.weights,
        "std_error": refits.std(ddof=0) * np.sqrt(len(refits) - 1),
        "min_coefficient": refits.min(),
        "max_coefficient": refits.max(),
        "n_groups": len(refits),
    }
    assert_close(rows.set_index("feature"), pd.DataFrame(expected))


@job(run=modelling.feature_correlations)
def test_correlations_cover_each_pair_once(result, rows, dense):
    matrix = dense.whole
    non_constant = matrix.loc[:, matrix.nunique() > 1]
    corr_matrix = non_constant.corr().reindex(
        index=matrix.columns, columns=matrix.columns
    )
    pairs = corr_matrix.rename_axis("other").stack(future_stack=True)
    expected = pairs[[first < second for first, second in pairs.index]]
    assert_close(rows.set_index(["feature_a", "feature_b"]).correlation, expected)
    assert result["correlation"].null_count == expected.isna().sum()
    assert set(rows.n_rows) == {len(dense)}


@job(run=modelling.robust_power_fit)
def test_robust_fit_minimises_huber_loss(rows, dense, line):
    def huber_loss(model):
        abs_residuals = dense.train.residuals(model).abs()
        return np.where(
            abs_residuals <= 5, abs_residuals**2 / 2, 5 * (abs_residuals - 2.5)
        ).mean()

    fitted = LinearFit.of(rows)
    clipped_residuals = dense.train.residuals(fitted).clip(-5, 5)
    assert abs(clipped_residuals.mean()) < 1e-4
    assert (
        dense.train.features.T @ clipped_residuals / len(clipped_residuals)
    ).abs().max() < 1e-3
    assert rows.objective[0] == approx(huber_loss(fitted))
    assert huber_loss(fitted) <= huber_loss(line) + 1e-12
    assert (fitted.weights[dense.train.features.nunique() == 1] == 0).all()
    assert (rows.n_train[0], rows.test_mae[0]) == approx(
        (len(dense.train), dense.test.residuals(fitted).abs().mean())
    )


@job(run=modelling.nonlinear_power_model)
def test_nonlinear_model_beats_baseline_on_holdout_days(rows, dense, line):
    assert_close(rows.set_index(KEY_COLUMNS).power_mean, dense.test.target)
    mse = np.mean((rows.power_mean - rows.predicted_power).to_numpy() ** 2)
    assert mse < ((dense.test.target - dense.train.target.mean()) ** 2).mean()
    assert len(dense.train) < 10_000 or mse < dense.test.mse(line)


@job(run=modelling.usage_clusters)
def test_clusters_are_a_local_optimum(rows, duck):
    cells = table(duck, "usage_cells").query("block == 1")
    durations = cells.pivot_table(
        "duration_ms", "guid", "feature", "sum", fill_value=0
    ).clip(lower=0)
    profiles = durations.div(durations.sum(axis=1), axis=0).dropna()
    assert sorted(rows.guid) == sorted(profiles.index)
    rows = rows.set_index("guid").reindex(profiles.index)
    centroids = profiles.groupby(rows.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == list(range(6))
    assert rows.distance.to_numpy() == approx(
        distances[np.arange(len(rows)), rows.cluster_id]
    )
    assert (distances.argmin(axis=1) == rows.cluster_id).mean() >= 0.98
    assert_close(
        rows.mean_power,
        table(duck, "measured_days")
        .groupby("guid")
        .power_mean.mean()
        .reindex(rows.index),
    )


@job(run=modelling.suggest_app_categories)
def test_category_suggestions_beat_majority_baseline_on_holdout_names(rows, duck):
    labels = dict(
        duck.sql("FROM app_categories WHERE sw_category IS NOT NULL").fetchall()
    )
    process_names = {
        name
        for (name,) in duck.sql(
            "SELECT DISTINCT frgnd_proc_name FROM app_usage"
        ).fetchall()
    } - {None}
    holdout_labels = {
        name: category for name, category in labels.items() if hash_bucket(name, 5) == 0
    }
    train_labels = pd.Series(
        {
            name: category
            for name, category in labels.items()
            if name not in holdout_labels
        }
    )
    test = rows[rows.name_role == "test"]
    unlabelled = rows[rows.name_role == "new"]
    assert dict(zip(test.frgnd_proc_name, test.sw_category)) == holdout_labels
    assert sorted(unlabelled.frgnd_proc_name) == sorted(process_names - set(labels))
    assert unlabelled.sw_category.isna().all()
    assert set(rows.suggested_category) <= set(train_labels)
    assert (test.suggested_category == test.sw_category).mean() > (
        test.sw_category == train_labels.mode()[0]
    ).mean() + 0.5


@job(run=streams.stream_model_error)
def test_streaming_error_matches_model_trained_on_history(rows, duck, dense):
    refitted = build_matrix_for_cutoff(duck, dense, date(2024, 2, 1))
    is_history = dense.key("dt") < date(2024, 2, 1)
    predicted = (
        refitted.where(is_history)
        .least_squares()
        .predict(refitted.where(~is_history).features)
    )
    days = (
        predicted.rename("predicted").reset_index().merge(table(duck, "measured_days"))
    )
    expected = (
        days.assign(square=(days.power_mean - days.predicted) ** 2)
        .groupby("dt")
        .agg(
            n_devices=("guid", "size"),
            mean_power=("power_mean", "mean"),
            mean_predicted=("predicted", "mean"),
            mse=("square", "mean"),
        )
    )
    assert_close(rows.set_index("dt"), expected)


@job(run=features.study_features)
def test_study_features_match_building_each_study_separately(rows, duck, data_dir):
    for (study,) in duck.sql("SELECT DISTINCT study FROM cohort").fetchall():
        expected = table(
            connect_duckdb(
                data_dir, cohort=f"FROM stored_cohort WHERE study = '{study}'"
            ),
            "generate_features",
        )
        actual = rows[rows.study == study].drop(columns="study")
        assert_close(
            actual.set_index("feature"),
            expected.drop(columns="column_index").set_index("feature"),
        )


@job(run=features.refresh_device_features)
def test_refreshed_matrix_matches_rebuild_from_upserted_devices(
    rows, duck, data_dir, dense
):
    merged_conn = connect_duckdb(data_dir)
    merged_conn.register(
        "upserted", table(duck, "device_upsert").drop(columns=["update_id", "outcome"])
    )
    merged_conn.execute("CREATE OR REPLACE VIEW sysinfo AS FROM upserted")
    old = dense.whole
    new = DenseDataset.load(merged_conn).whole
    sums = pd.DataFrame(
        {"old_sum_squares": (old**2).sum(), "new_sum_squares": (new**2).sum()}
    )
    outcomes = {
        name: "added" if name not in old else "kept" if name in new else "dropped"
        for name in sums.index
    }
    assert_close(rows.set_index("feature")[sums.columns], sums)
    assert dict(zip(rows.feature, rows.outcome)) == outcomes
    assert (set(rows.old_rows), set(rows.new_rows)) == ({len(old)}, {len(new)})


@job(run=reporting.extrapolated_emissions)
def test_emissions_account_for_every_device_and_sample(rows, duck):
    samples_sql = "FROM package_power WHERE guid || dt IS NOT NULL AND nrs > 0 AND isfinite(mean) AND mean >= 0"
    ((kwh, n_days),) = duck.sql(
        f"SELECT sum(nrs * mean) * 5 / 3600000, count(DISTINCT (guid, dt)) {samples_sql}"
    ).fetchall()
    ((n_known_devices,),) = duck.sql(
        f"SELECT count(*) FROM (SELECT guid FROM sysinfo UNION SELECT guid {samples_sql})"
    ).fetchall()
    assert (rows.measured_kwh.sum(), rows.measured_days.sum()) == approx((kwh, n_days))
    assert rows.country.is_unique and rows.n_devices.sum() >= n_known_devices
    assert (rows.drop(columns="country") >= 0).all(axis=None)
    assert_close(
        rows.total_kwh, rows.measured_kwh + rows.modelled_kwh + rows.extrapolated_kwh
    )
    assert_close(rows.emissions_kg_co2e, rows.total_kwh * rows.kg_co2e_per_kwh)
    assert rows.modelled_kwh.sum() / rows.modelled_days.sum() == approx(
        kwh / n_days, rel=0.5
    )


@pytest.fixture(scope="module")
def account(duck, line):
    """Expected energy, carbon intensity and emissions for each device-day."""
    modelled_watts = line.predict(get_unmetered_days(duck)).clip(lower=0)
    days = table(duck, "energy_days").set_index(KEY_COLUMNS)
    peer_totals = days.groupby(["cpu_family", "portable"])[
        ["measured_kwh", "measured_hours"]
    ].transform("sum")
    estimates = pd.DataFrame(
        {"same_day": days.own_watts, "model": modelled_watts.reindex(days.index)}
    ).assign(
        peers=1000 * peer_totals.measured_kwh / peer_totals.measured_hours,
        fleet=1000 * days.measured_kwh.sum() / days.measured_hours.sum(),
    )
    days = days.assign(
        basis=estimates.notna().idxmax(axis=1), watts=estimates.bfill(axis=1).same_day
    ).reset_index()
    valid_predicate = "kg_co2e_per_kwh BETWEEN 0 AND 1e9 AND valid_from IS NOT NULL"
    factors = duck.sql(
        f"FROM grid_intensity WHERE {valid_predicate} ORDER BY valid_from DESC, factor_id DESC"
    ).fetchall()
    days["intensity"] = [
        next(
            (
                rate
                for _, grid_country, valid_from, rate in factors
                if grid_country == country and valid_from <= day
            ),
            0.475,
        )
        for country, day in zip(days.country, days["dt"])
    ]
    days["estimated_kwh"] = days.watts * days.unmetered_hours / 1000
    days["energy_kwh"] = days.measured_kwh + days.estimated_kwh
    return days.assign(emissions_kg=days.energy_kwh * days.intensity)


@pytest.fixture(scope="module")
def program_times(duck):
    duration_expr = "coalesce(sum(frgnd_proc_duration_ms), 0)::BIGINT AS spent"
    durations = duck.sql(
        f"SELECT guid, frgnd_proc_dt AS dt, frgnd_proc_name, {duration_expr} FROM app_usage GROUP BY ALL"
    )
    return durations.to_arrow_table().to_pandas().dropna()


@job(run=reporting.daily_energy)
def test_daily_energy_uses_first_available_power_estimate(rows, account):
    assert_close(
        rows.set_index(KEY_COLUMNS), account[rows.columns].set_index(KEY_COLUMNS)
    )


@job(run=reporting.fleet_emissions)
def test_monthly_emissions_use_latest_effective_factor_per_country(rows, account):
    keys = ["country", "month_start"]
    measures = ["measured_kwh", "estimated_kwh", "energy_kwh", "emissions_kg"]
    monthly = account.assign(
        month_start=[day.replace(day=1) for day in account["dt"]]
    ).groupby(keys)
    assert_close(rows.set_index(keys)[measures], monthly[measures].sum())
    assert_close(rows.set_index(keys).n_devices, monthly.guid.nunique())


@job(run=reporting.app_footprint)
def test_footprint_is_fully_allocated_by_process_duration(rows, account, program_times):
    measures = ["energy_kwh", "emissions_kg"]
    usage = account.merge(program_times.query("spent > 0"))
    allocated = usage[measures].mul(
        usage.spent / usage.groupby(KEY_COLUMNS).spent.transform("sum"), axis=0
    )
    by_process = rows.dropna(subset="frgnd_proc_name").set_index("frgnd_proc_name")
    assert_close(by_process[measures], allocated.groupby(usage.frgnd_proc_name).sum())
    assert_close(by_process.n_devices, usage.groupby("frgnd_proc_name").guid.nunique())
    assert_close(rows[measures].sum(), account[measures].sum())
    assert (
        rows.sw_category.isna().tolist()
        == rows.frgnd_proc_name.isna().tolist()
        == (rows.duration_ms == 0).tolist()
    )


@job(run=modelling.process_power_model)
def test_process_watts_match_ridge_fit_with_device_fixed_effects(
    rows, data_dir, program_times
):
    usage = program_times.merge(
        table(connect_duckdb(data_dir, cohort=ALL_DEVICES_SQL), "measured_days")
    )
    hours = (
        usage.pivot(index=KEY_COLUMNS, columns="frgnd_proc_name", values="spent")
        .fillna(0)
        .clip(lower=0)
        / 3_600_000
    )
    x, y = (
        data - data.groupby("guid").transform("mean")
        for data in (hours, usage.groupby(KEY_COLUMNS).power_mean.first())
    )
    weights = pd.Series(
        np.linalg.solve(x.T @ x + 10 * np.eye(x.shape[1]), x.T @ y), x.columns
    )
    assert_close(rows.set_index("frgnd_proc_name").coefficient, weights)
    assert_close(rows.set_index("frgnd_proc_name").n_days, (hours > 0).sum())
    objective = ((y - x @ weights) ** 2).sum() + 10 * weights @ weights
    assert (rows.n_train[0], rows.objective[0]) == approx((len(y), objective))
