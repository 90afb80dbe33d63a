"""Test that the models outperform simple baselines on held-out jobs without data leakage."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, least, when

from clustercost.definitions import load_definition
from clustercost.models import outcomes, profiles, queries, quoting
from clustercost.models.forecast import forecast_daily_submissions
from clustercost.models.queries import CUTOFF
from clustercost.sources.editions import latest_version_path
from clustercost.sources.tables import read_table, table_path
from tests import building
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def history(large_data):
    return pd.read_parquet(table_path(large_data, "job_history")).set_index("id")


def backtest(spark, data_dir, outcome_name, model_dir):
    jobs = read_table(spark, data_dir, "job_history")
    result = outcomes.run_backtest(
        jobs, outcomes.OUTCOMES[outcome_name], CUTOFF, str(model_dir)
    )
    return result.table.toArrow().to_pandas().set_index("id").iloc[:, -1], result.report


@pytest.mark.parametrize(
    "name, limit", [("walltime", 0.75), ("wait", 0.75), ("memory", 0.6)]
)
def test_model_outperforms_median_baseline(
    spark, large_data, history, tmp_path, name, limit
):
    queued = history.queued_time
    start = history.start_time
    end = history.end_time
    secs = history.walltime_secs
    waits = (start - queued)[(queued > 0) & (queued <= start)]
    transform, values, train_mask, test_mask = {
        "walltime": (
            np.log,
            secs[secs > 0],
            (queued < CUTOFF) & (end < CUTOFF),
            queued >= CUTOFF,
        ),
        "wait": (np.log1p, waits, start < CUTOFF, queued >= CUTOFF),
        "memory": (
            np.log1p,
            history.mem_gb,
            end < CUTOFF,
            history.mem_gb.isna() | (end >= CUTOFF),
        ),
    }[name]
    labels = transform(values).reindex(history.index)

    predicted, report = backtest(spark, large_data, name, tmp_path)

    assert sorted(predicted.index) == sorted(history.index[test_mask])
    model_mae = (transform(predicted) - labels[test_mask]).abs().mean()
    baseline_mae = (labels[train_mask].median() - labels[test_mask]).abs().mean()
    assert model_mae <= limit * baseline_mae
    assert report["model_error"] == pytest.approx(model_mae)
    assert report["baseline_error"] == pytest.approx(baseline_mae, rel=0.01)


def test_risk_ranks_failures_and_is_calibrated(spark, large_data, history, tmp_path):
    risk, report = backtest(spark, large_data, "failure", tmp_path)
    failed = history.exit_status[risk.index].dropna() != 0
    risk = risk[failed.index]
    failure_count = failed.sum()
    auc = (risk.rank()[failed].mean() - (failure_count + 1) / 2) / (
        len(failed) - failure_count
    )
    assert auc >= 0.65 and report["area_under_roc"] == pytest.approx(auc)
    assert risk.between(0, 1).all() and abs(risk.mean() - failed.mean()) <= 0.05


@pytest.mark.parametrize("name", outcomes.OUTCOMES)
def test_predictions_are_finite_and_have_no_data_leakage(
    spark, awkward_data, tmp_path, name
):
    jobs = read_table(spark, awkward_data, "job_history")
    outcome = outcomes.OUTCOMES[name]
    is_held_out = least("queued_time", "start_time", "end_time") >= CUTOFF
    outcome_cols = (
        "walltime_secs",
        "start_time",
        "end_time",
        "exit_status",
        "mem_gb",
        "cpu_time",
    )
    perturbed_jobs = jobs.withColumns(
        {
            column: col(column) + when(is_held_out, 777).otherwise(0)
            for column in outcome_cols
        }
    )
    predicted = collect_rows(
        outcomes.run_backtest(jobs, outcome, CUTOFF, str(tmp_path)).table
    )
    assert predicted and all(0 <= row[-1] < np.inf for row in predicted)
    perturbed_result = outcomes.run_backtest(
        perturbed_jobs, outcome, CUTOFF, str(tmp_path)
    )
    assert_same_rows(perturbed_result.table, predicted)


def test_predicts_walltime_from_previous_runs_of_same_program(spark, tmp_path):
    def make_runs(program: str, secs: int) -> list[dict]:
        base_job = {
            "user_name": "ann",
            "queued_time": 1,
            "end_time": 2,
            "walltime_secs": secs,
        }
        return [base_job | {"job_name": f"{program}_{i}"} for i in range(20)]

    walltime = outcomes.OUTCOMES["walltime"]
    train_jobs = building.jobs(
        spark, *make_runs("quick", 10), *make_runs("slow", 1000), *make_runs("slow", 0)
    )
    outcomes.train(train_jobs, walltime, CUTOFF, str(tmp_path))
    names = ("quick_99", "slow", "unseen", None)
    new_jobs = building.jobs(
        spark, *({"user_name": "ann", "job_name": name} for name in names)
    )
    predicted = dict(collect_rows(outcomes.predict(new_jobs, walltime, str(tmp_path))))
    assert predicted == pytest.approx({1: 10, 2: 1000, 3: 100, 4: 100}, rel=0.01)


def test_model_predicts_with_empty_training_set(spark, tmp_path):
    walltime = outcomes.OUTCOMES["walltime"]
    outcomes.train(building.jobs(spark), walltime, CUTOFF, str(tmp_path))
    predicted = outcomes.predict(building.jobs(spark, {}), walltime, str(tmp_path))
    assert collect_rows(predicted) == [(1, 1.0)]


def test_cost_quotes_outperform_flat_rate_baseline(spark, large_data, history):
    quotes = (
        queries.quote_job_costs(spark, large_data).toArrow().to_pandas().set_index("id")
    )
    assert sorted(quotes.index) == sorted(history.index[history.queued_time >= CUTOFF])
    actuals = (
        run_sql(load_definition("estimate_costs"), large_data)
        .to_pandas()
        .set_index("id")
    )
    log_costs = np.log1p(actuals.job_cost)
    log_quotes = np.log1p(quotes.quoted_cost)
    labels = log_costs.reindex(log_quotes.dropna().index)
    flat_rate = log_costs[actuals.end_time < CUTOFF].median()
    assert (log_quotes - labels).abs().mean() <= 0.5 * (flat_rate - labels).abs().mean()
    assert (
        quotes.instancetype == actuals.instancetype.reindex(quotes.index)
    ).mean() >= 0.75


def test_cost_quote_requires_only_submission_fields(spark, tmp_path):
    train_job = {"queued_time": 1, "end_time": 2, "walltime_secs": 7200, "mem_gb": 3}
    model_paths = [str(tmp_path / name) for name in ("walltime", "memory")]
    for name, model_path in zip(("walltime", "memory"), model_paths):
        outcomes.train(
            building.jobs(spark, train_job), outcomes.OUTCOMES[name], CUTOFF, model_path
        )
    request = {"node_ct": 3, "mem_gb": None, "walltime_hrs": None}
    submitted = building.jobs(spark, request, request | {"num_cpus": None})
    offers = building.offers(spark, {"instancetype": "c1.large", "spotprice": 0.1})
    assert_same_rows(
        quoting.quote_job_costs(submitted, offers, *model_paths).drop("cluster_name"),
        [(1, 2.0, 3, "c1.large", 0.6), (2, 2.0, 3, None, None)],
    )


def test_profiles_have_low_inertia_and_assign_most_jobs_to_nearest_centroid(
    spark, large_data, history, tmp_path
):
    jobs = read_table(spark, large_data, "job_history")
    assigned = profiles.learn_job_profiles(jobs, str(tmp_path)).toArrow().to_pandas()
    features = history[list(profiles.CENTROID_FEATURES.values())]
    assert sorted(assigned.id) == sorted(features.index[(features > 0).all(axis=1)])
    points = np.log2(features.loc[assigned.id].to_numpy())
    labels = assigned.profile_no.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    assert np.allclose(assigned[list(profiles.CENTROID_FEATURES)], centroids[labels])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    inertia = ((points - centroids[labels]) ** 2).sum()
    assert inertia <= 0.27 * ((points - points.mean(axis=0)) ** 2).sum()
    stored = spark.read.parquet(latest_version_path(spark, str(tmp_path)))
    assert_same_rows(
        stored.select("profile_no", "jobs"), enumerate(np.bincount(labels))
    )


def test_identical_jobs_produce_single_profile(spark, tmp_path):
    jobs = building.jobs(
        spark, *[{"num_cores": 4, "mem_gb": 2, "walltime_secs": 8}] * 3, {}
    )
    assigned = profiles.learn_job_profiles(jobs, str(tmp_path))
    assert_same_rows(assigned, [(job_id, 0, 2.0, 1.0, 3.0) for job_id in (1, 2, 3)])


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_data, history):
    forecast = (
        queries.forecast_daily_submissions(spark, large_data).toArrow().to_pandas()
    )
    dates = pd.to_datetime(history.queued_time, unit="s").dt.date
    counts = history.groupby(["cluster_name", dates]).size()
    assert len(forecast) == 14 * history.cluster_name.nunique()
    for row in forecast.itertuples():
        lag = pd.Timedelta(weeks=(row.forecast_date.day + 6) // 7)
        assert row.actual_jobs == counts.get((row.cluster_name, row.forecast_date), 0)
        assert row.baseline_jobs == counts[row.cluster_name].get(
            row.forecast_date - lag, 0
        )
    model_mae, baseline_mae = (
        (forecast[column] - forecast.actual_jobs).abs().mean()
        for column in ("forecast_jobs", "baseline_jobs")
    )
    assert model_mae <= 0.95 * baseline_mae


def test_forecast_is_exact_for_constant_weekly_pattern(spark):
    days = [day for day in range(42) for _ in range(day % 7)]
    submitted = [
        {"queued_time": building.BASE_EPOCH_SECS + day * 86400} for day in days
    ]
    jobs = building.jobs(
        spark, *submitted, {}, submitted[-1] | {"cluster_name": "too new"}
    )
    period = datetime.date(2024, 1, 1), datetime.date(2024, 1, 28)
    counts = forecast_daily_submissions(jobs, *period).drop("forecast_date")
    assert_same_rows(
        counts, [("tarn", float(day % 7), day % 7, day % 7) for day in range(14)]
    )


def test_forecast_is_finite_for_sparse_history(spark, awkward_data):
    forecast = queries.forecast_daily_submissions(spark, awkward_data)
    values = [value for (value,) in collect_rows(forecast.select("forecast_jobs"))]
    assert values and all(0 <= value < np.inf for value in values)
