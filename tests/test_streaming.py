"""Tests for incremental jobs across runs, restarts and crashes. All log lines are synthetic."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col, count_distinct

from clustercost.defaults import HOME_REGION, HOME_ZONE
from clustercost.functions.times import DAY
from clustercost.sources import schemas
from clustercost.sources.keyed_table import KeyedTable
from clustercost.sources.streams import read_parquet_stream
from clustercost.streaming import jobs, logs, quotes
from clustercost.streaming.runner import StreamFolders, append_stream
from tests import building
from tests.comparing import assert_same_rows, collect_rows
from tests.exports import (
    SACCT_HEADER,
    get_data_file_mtimes,
    make_end_record,
    write_lines,
)


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


@pytest.fixture
def folders(tmp_path, source):
    return StreamFolders(
        str(source), str(tmp_path / "output"), str(tmp_path / "checkpoint")
    )


def make_spot_offer(spark, spot_price: float):
    return building.offers(spark, {"instancetype": "c1.large", "spotprice": spot_price})


def append_source_jobs(spark, paths: StreamFolders, *rows: dict) -> None:
    building.jobs(spark, *rows).write.parquet(paths.source, mode="append")


def test_new_log_files_are_estimated_at_processing_time_prices(
    spark, tmp_path, source, folders
):
    estimate_paths = StreamFolders(
        folders.output, str(tmp_path / "estimate"), str(tmp_path / "priced")
    )

    def run_pipeline(spot_price: float):
        logs.ingest_new_logs(spark, "torque", folders)
        estimate = jobs.estimate_new_jobs(
            make_spot_offer(spark, spot_price), estimate_paths
        )
        return estimate.select("source_job_id", "log_day", "job_cost")

    write_lines(source / "20240115", make_end_record("1.head"))
    assert_same_rows(run_pipeline(0.1), [("1.head", 15, 1.0)])

    os.utime(
        write_lines(source / "20240131", make_end_record("2.head", day=3)), (1000, 1000)
    )
    expected = [("1.head", 15, 1.0), ("2.head", 3, 2.0)]
    assert_same_rows(run_pipeline(0.2), expected)

    mtimes_before = get_data_file_mtimes(tmp_path)
    assert_same_rows(run_pipeline(0.3), expected)
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_duplicate_lines_keep_distinct_ids_and_extra_columns_in_estimate(
    spark, tmp_path, source, folders
):
    write_lines(source / "20240115", *[make_end_record("1.head", more="project=x")] * 2)
    logs.ingest_new_logs(spark, "torque", folders, ["project"])
    estimate_paths = StreamFolders(
        folders.output, str(tmp_path / "estimate"), str(tmp_path / "priced")
    )
    estimate = jobs.estimate_new_jobs(make_spot_offer(spark, 0.1), estimate_paths)
    by_project = estimate.groupBy("project").agg(
        *map(count_distinct, ("id", "line_id"))
    )
    assert collect_rows(by_project) == [("x", 2, 2)]


def test_end_record_joins_start_records_within_previous_14_days(spark, source, folders):
    timestamps = (
        "1/1/2024 0:0:0",
        "1/1/2024 0:0:1",
        "1/15/2024 0:0:1",
        "1/15/2024 0:0:2",
    )
    write_lines(
        source / "20240115",
        f"{timestamps[2]};E;1;",
        *(f"{timestamp};S;1;" for timestamp in timestamps),
    )
    pairs = logs.stream_pair_starts_ends(spark, folders)
    assert_same_rows(pairs.select("run_secs"), [(14 * 86400,), (0,)])


def test_slurm_ingestion_handles_initially_empty_source(spark, source, folders):
    assert logs.ingest_new_logs(spark, "slurm", folders).isEmpty()
    write_lines(
        source / "sacct-2024-01-07.txt", SACCT_HEADER, "9|02:00:00|8|FAILED|bo|batch|"
    )
    ingested_df = logs.ingest_new_logs(spark, "slurm", folders)
    assert collect_rows(
        ingested_df.select("source_job_id", "log_day", "walltime_secs")
    ) == [("9", 7, 7200)]


def test_append_recovers_from_mid_batch_crash_without_duplicates(spark, folders):
    append_source_jobs(spark, folders, *[{}] * 8)
    stream_df = read_parquet_stream(spark, folders.source, schemas.JOB_HISTORY).select(
        "id"
    )
    with pytest.raises(StreamingQueryException):
        append_stream(stream_df.filter(assert_true(col("id") != 8).isNull()), folders)
    assert_same_rows(
        append_stream(stream_df, folders), [(job_id,) for job_id in range(1, 9)]
    )


def test_crash_between_write_and_commit_does_not_double_count_jobs(
    spark, folders, monkeypatch
):
    offers = make_spot_offer(spark, 0.1)
    original_apply = KeyedTable.apply

    def apply_then_crash(*args):
        original_apply(*args)
        raise RuntimeError("stopped")

    append_source_jobs(spark, folders, {"end_time": 10})
    jobs.stream_hourly_cost(offers, folders)
    append_source_jobs(spark, folders, {"end_time": 5}, {"end_time": 5, "num_cpus": 99})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "apply", apply_then_crash)
        jobs.stream_hourly_cost(offers, folders)

    hourly_costs = jobs.stream_hourly_cost(offers, folders)
    assert collect_rows(
        hourly_costs.select("jobs", "unmatched_jobs", "total_cost")
    ) == [(3, 1, 0.2)]


def test_deduplicates_lines_across_runs(spark, source, folders):
    write_lines(source / "20240115", *[make_end_record("1.head")] * 500)
    logs.stream_dedupe_lines(spark, folders)
    write_lines(
        source / "20240229",
        make_end_record("1.head"),
        make_end_record("1.head", day=16),
    )
    assert logs.stream_dedupe_lines(spark, folders).count() == 2


def test_late_failure_merges_two_bursts(spark, folders):
    def run_batch(*end_times: int):
        append_source_jobs(
            spark,
            folders,
            *({"exit_status": 1, "end_time": end_time} for end_time in end_times),
        )
        return collect_rows(
            jobs.stream_failure_bursts(spark, folders).select("first_end", "failures")
        )

    assert run_batch(1, 2, 3602, 3603) == []
    assert run_batch(1802) == [(1, 5)]


def test_late_job_moves_alert_to_day_budget_is_exactly_reached(spark, folders):
    def run_batch(*hours_by_day: tuple[int, float]):
        timings = (
            (building.BASE_EPOCH_SECS + (day - 1) * DAY, hours)
            for day, hours in hours_by_day
        )
        append_source_jobs(
            spark,
            folders,
            *({"end_time": end, "walltime_hrs": hours} for end, hours in timings),
        )
        alerts = jobs.stream_budget_alerts(make_spot_offer(spark, 1.0), folders)
        return collect_rows(alerts.select("budget", "crossed_on", "spent"))

    assert run_batch((5, 9.5), (20, 4.0), (32, 9.0)) == [(10, date(2024, 1, 20), 13.5)]
    assert run_batch((2, 0.5)) == [(10, date(2024, 1, 5), 10.0)]


def test_late_start_record_does_not_reopen_finished_job(spark, source, folders):
    def run_batch(filename: str, *records: tuple[int, str, str]):
        lines = (
            f"1/1/2024 0:0:{second};{record_type};{job_id};"
            for second, record_type, job_id in records
        )
        write_lines(source / filename, *lines)
        return logs.stream_open_jobs(spark, folders).drop("cluster_name", "since")

    open_jobs = run_batch("20240101", (30, "E", "1"), (10, "S", "2"), (10, "Q", "2"))
    assert_same_rows(open_jobs, [("2", "running", 20)])
    assert_same_rows(
        run_batch("20240102", (30, "S", "1"), (25, "R", "2")), [("2", "waiting", 5)]
    )


def test_late_quote_updates_price_range_but_not_current_price(spark, folders):
    home_zone = {"zone_name": HOME_ZONE, "region_code": HOME_REGION}
    zones = building.table(spark, schemas.CLOUD_ZONES, [home_zone])

    def run_batch(*prices: tuple[int, str]):
        building.quotes(spark, *prices).write.parquet(folders.source, mode="append")
        latest_quotes = quotes.stream_latest_quotes(zones, folders)
        return collect_rows(
            latest_quotes.select("spotprice", "lowest_price", "highest_price")
        )

    assert run_batch((50, "0.5"), (50, "0.4"), (60, "99")) == [(0.4, 0.4, 0.5)]
    assert run_batch((10, "0.1")) == [(0.4, 0.1, 0.5)]
