"""Train the models on a data directory's earlier jobs and apply them to the later ones."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clustercost.models import forecast, outcomes, profiles, quoting
from clustercost.session import run_concurrently
from clustercost.sources.scratch import scratch_path
from clustercost.sources.tables import read_jobs_and_offers, read_table

FIRST_TRAINING_DAY = datetime.date(2023, 11, 1)
LAST_TRAINING_DAY = datetime.date(2024, 1, 31)
CUTOFF = int(datetime.datetime(2024, 2, 1, tzinfo=datetime.UTC).timestamp())


def _backtest(spark: SparkSession, data_dir: str, outcome_name: str) -> DataFrame:
    jobs = read_table(spark, data_dir, "job_history")
    model_dir = scratch_path(spark, "model")
    return outcomes.run_backtest(
        jobs, outcomes.OUTCOMES[outcome_name], CUTOFF, model_dir
    ).table


def predict_walltime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's run time at submission, so that its cost can be quoted in advance."""
    return _backtest(spark, data_dir, "walltime")


def predict_queue_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's queue wait time, to decide whether to send it to the cloud."""
    return _backtest(spark, data_dir, "wait")


def predict_job_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's failure probability at submission, before it incurs any cost."""
    return _backtest(spark, data_dir, "failure")


def impute_job_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute job memory usage, so that records missing it can be sized instead of dropped."""
    return _backtest(spark, data_dir, "memory")


def quote_job_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote each job's instance type and cost at submission, from its predicted time and memory."""
    jobs, offers = read_jobs_and_offers(spark, data_dir)

    def train_model(outcome_name: str) -> str:
        model_dir = scratch_path(spark, "model")
        outcomes.train(jobs, outcomes.OUTCOMES[outcome_name], CUTOFF, model_dir)
        return model_dir

    model_dirs = run_concurrently(
        spark, partial(train_model, "walltime"), partial(train_model, "memory")
    )
    return quoting.quote_job_costs(
        jobs.filter(jobs.queued_time >= CUTOFF), offers, *model_dirs
    )


def learn_job_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs into up to eight profiles by core count, memory and duration."""
    jobs = read_table(spark, data_dir, "job_history")
    return profiles.learn_job_profiles(jobs, scratch_path(spark, "profiles"))


def forecast_daily_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each cluster's daily submissions two weeks ahead, for budgeting."""
    jobs = read_table(spark, data_dir, "job_history")
    return forecast.forecast_daily_submissions(
        jobs, FIRST_TRAINING_DAY, LAST_TRAINING_DAY
    )
