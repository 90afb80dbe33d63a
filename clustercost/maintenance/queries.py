"""Run the maintenance jobs on a data directory in two batches, writing to scratch storage."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clustercost.defaults import session_market
from clustercost.maintenance import backfill, jobs, periods, prices
from clustercost.operators.offers import build_offers
from clustercost.operators.quotes import get_valid_quotes
from clustercost.plans.pricing import resolve_region_codes
from clustercost.sources.prices import write_price_sheets
from clustercost.sources.scratch import materialize, scratch_path
from clustercost.sources.tables import (
    read_jobs_and_offers,
    read_price_sources,
    read_table,
)
from clustercost.streaming.replay import split_into_batches


def upsert_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the job history into a table with one row per job."""
    path = scratch_path(spark, "latest-runs")
    for load_id, batch in split_into_batches(
        read_table(spark, data_dir, "job_history"), "id"
    ).items():
        table = jobs.upsert_latest_runs(batch, path, load_id)
    return table


def merge_slurm_exports(
    spark: SparkSession,
    data_dir: str,
    merge_from: datetime.date = datetime.date(2024, 2, 1),
) -> DataFrame:
    """Load the Slurm exports before ``merge_from``, then merge the rest into each job's state."""
    sacct = read_table(spark, data_dir, "slurm_sacct")
    path = scratch_path(spark, "slurm-jobs")
    is_earlier = col("export_date") < merge_from
    jobs.merge_slurm_exports(sacct.filter(is_earlier), path, "earlier")
    return jobs.merge_slurm_exports(sacct.filter(~is_earlier), path, "later")


def backfill_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write on-time end records partitioned by day, then backfill the late-arriving records."""
    records = backfill.get_dated_end_records(read_table(spark, data_dir, "torque_log"))
    path = scratch_path(spark, "end-records")
    backfill.create_record_table(records.filter(~backfill.is_late()), path)
    return backfill.backfill_records(records.filter(backfill.is_late()), path)


def refresh_price_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh offers into the stored price sheets and return each offer's change status."""
    sources = read_price_sources(spark, data_dir)
    sheets_path = scratch_path(spark, "sheets")
    regions = resolve_region_codes(sources.regions)
    write_price_sheets(read_table(spark, data_dir, "offers"), sheets_path, regions)
    change_log_path = scratch_path(spark, "price-changes")
    return prices.refresh_price_sheets(
        build_offers(sources), sheets_path, change_log_path, regions
    )


def reprice_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate costs from stored offers, reprice with fresh ones, and return the changed jobs."""
    (history, stored_offers), path = read_jobs_and_offers(
        spark, data_dir
    ), scratch_path(spark, "estimate")
    prices.reprice_estimate(history, stored_offers, path, "stored-prices")
    sources = read_price_sources(spark, data_dir).in_regions(
        [session_market(spark).region]
    )
    fresh_offers = materialize(build_offers(sources), "offers")
    return prices.reprice_estimate(history, fresh_offers, path, "fresh-prices")


def spot_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of spot price periods incrementally, merging in late-arriving quotes."""
    quotes = read_table(spark, data_dir, "spot_quotes")
    path = scratch_path(spark, "price-history")
    for load_id, batch in split_into_batches(quotes, *quotes.columns).items():
        valid_quotes = get_valid_quotes(batch, session_market(spark).product)
        table = periods.merge_price_periods(valid_quotes, path, load_id)
    return table
