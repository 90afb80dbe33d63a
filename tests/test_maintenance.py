"""Tests for table maintenance with late-arriving, duplicate and overlapping synthetic loads."""

import datetime

from clustercost.defaults import HOME_REGION
from clustercost.maintenance import backfill, jobs, periods, prices
from clustercost.operators.normalize import normalize_torque
from clustercost.operators.quotes import get_valid_quotes
from clustercost.sources import schemas
from clustercost.sources.editions import latest_version_path
from clustercost.sources.keyed_table import KeyedTable
from clustercost.sources.logs import read_torque_log
from clustercost.sources.prices import read_price_sheet, write_price_sheets
from tests import building
from tests.comparing import assert_same_rows, collect_rows
from tests.exports import get_data_file_mtimes, make_end_record, write_lines


def test_upsert_counts_late_older_run_without_overwriting_latest(spark, tmp_path):
    path = str(tmp_path)
    first_batch = building.jobs(
        spark, {"id": 1, "source_job_id": "a", "end_time": 200}, {"id": 2}
    )
    second_batch = building.jobs(
        spark,
        {"id": 3, "source_job_id": "a", "end_time": 100},
        {"id": 4, "source_job_id": "b"},
    )
    jobs.upsert_latest_runs(first_batch, path, "monday")
    jobs.upsert_latest_runs(second_batch, path, "tuesday")
    mtimes_before = get_data_file_mtimes(tmp_path)

    table = jobs.upsert_latest_runs(second_batch, path, "tuesday")

    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert_same_rows(table.select("id", "records_seen"), [(1, 2), (4, 1)])
    assert collect_rows(
        KeyedTable(spark, f"{path}/unidentified", ["id"]).read().select("id")
    ) == [(2,)]


def test_upsert_from_text_logs_counts_each_record_exactly_once(spark, tmp_path):
    def read_batch(name: str):
        raw = read_torque_log(spark, str(tmp_path / name / "tarn"))
        return normalize_torque(raw, extra_keys=())

    path = str(tmp_path / "table")
    for name in ("monday", "tuesday"):
        write_lines(
            tmp_path / name / "tarn" / "20240115",
            make_end_record(""),
            make_end_record("1.head"),
        )
        jobs.upsert_latest_runs(read_batch(name), path, name)
    table = jobs.upsert_latest_runs(read_batch("monday"), path, "monday-resent")
    assert collect_rows(table.select("records_seen")) == [(2,)]
    assert KeyedTable(spark, f"{path}/unidentified", ["id"]).read().count() == 2


def test_merge_ignores_duplicate_export_with_new_load_id(spark, tmp_path):
    def make_export(day: int, state: str):
        row = {
            "export_date": datetime.date(2024, 1, day),
            "jobid": "7",
            "job_state": state,
        }
        return building.table(spark, schemas.SLURM_SACCT, [row], cluster_name="tarn")

    jobs.merge_slurm_exports(make_export(7, "RUNNING"), str(tmp_path), "week-1")
    jobs.merge_slurm_exports(make_export(14, "FAILED"), str(tmp_path), "week-2")
    table = jobs.merge_slurm_exports(
        make_export(7, "RUNNING"), str(tmp_path), "week-1-resent"
    )
    assert collect_rows(table.select("job_state", "exports", "finished")) == [
        ("FAILED", 2, True)
    ]


def test_backfill_writes_only_partitions_with_new_records(spark, tmp_path):
    def make_records(*entries):
        rows = (
            {"col0": f"01/{day}/2024 10:00:00", "col2": job_id}
            for day, job_id in entries
        )
        return backfill.get_dated_end_records(building.log(spark, *rows))

    path = tmp_path / "records"
    late_df = make_records((10, None), (11, "c"), (11, "c"), (13, "d"))
    backfill.create_record_table(
        make_records((10, None), (11, "a"), (12, "b")), str(path)
    )
    mtimes_before = get_data_file_mtimes(path)

    report = backfill.backfill_records(late_df, str(path))

    counts = report.selectExpr("day(record_date)", "* EXCEPT (record_date)")
    assert_same_rows(counts, [(10, 1, 1, 0, 1), (11, 2, 1, 1, 2), (13, 1, 0, 1, 1)])
    mtimes_after = get_data_file_mtimes(path)
    assert mtimes_before.items() <= mtimes_after.items()
    updated_partitions = {
        name.split("/")[0] for name in mtimes_after.keys() - mtimes_before.keys()
    }
    assert updated_partitions == {"record_date=2024-01-11", "record_date=2024-01-13"}
    assert (
        backfill.backfill_records(late_df, str(path))
        .filter("records_added > 0")
        .isEmpty()
    )
    assert get_data_file_mtimes(path) == mtimes_after


def catalog(spark, **spot_prices):
    rows = (
        {"instancetype": name, "spotprice": price}
        for name, price in spot_prices.items()
    )
    return building.offers(spark, *rows)


def test_price_refresh_applies_and_logs_changes_idempotently(spark, tmp_path):
    sheets_path = str(tmp_path / "sheets")
    change_log_path = str(tmp_path / "changes")
    write_price_sheets(
        catalog(spark, kept=0.1, gone=0.2, quoted=None), sheets_path, [HOME_REGION]
    )
    new_offers = catalog(spark, kept=0.1, quoted=0.3, new=0.4)

    prices.refresh_price_sheets(new_offers, sheets_path, change_log_path, [HOME_REGION])

    stored = read_price_sheet(spark, sheets_path)
    assert_same_rows(stored.drop("offer_id"), collect_rows(new_offers.drop("offer_id")))
    change_log = spark.read.parquet(latest_version_path(spark, change_log_path))
    assert_same_rows(
        change_log.select("instancetype", "change_kind"),
        [("gone", "dropped"), ("quoted", "changed"), ("new", "added")],
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    rerun = prices.refresh_price_sheets(
        new_offers, sheets_path, change_log_path, [HOME_REGION]
    )
    assert collect_rows(rerun.select("change_kind")) == [("same",)] * 3
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_repricing_updates_stored_estimate(spark, tmp_path):
    history = building.jobs(spark, {}, {"num_gpus": 1})
    path = str(tmp_path)
    prices.reprice_estimate(history, catalog(spark, c1=0.1, p1=0.5), path, "winter")

    changes = prices.reprice_estimate(history, catalog(spark, c1=0.2), path, "spring")

    assert_same_rows(
        changes,
        [(1, "repriced", "c1", "c1", 0.1, 0.2), (2, "dropped", "p1", None, 0.5, None)],
    )
    assert collect_rows(
        KeyedTable(spark, path, ["id"]).read().select("id", "job_cost")
    ) == [(1, 0.2)]
    assert prices.reprice_estimate(
        history, catalog(spark, c1=0.2), path, "summer"
    ).isEmpty()


def test_late_quotes_split_and_merge_price_periods(spark, tmp_path):
    def merge(load_id, *quotes):
        valid_quotes = get_valid_quotes(building.quotes(spark, *quotes))
        table = periods.merge_price_periods(valid_quotes, str(tmp_path), load_id)
        bounds = (
            f"unix_seconds(valid_{bound}) - {building.BASE_EPOCH_SECS}"
            for bound in ("from", "to")
        )
        return collect_rows(
            table.orderBy("valid_from").selectExpr(*bounds, "spotprice", "quotes")
        )

    first_period = (0, 10, 9.0, 1)
    assert merge("first", (0, "9"), (10, "1"), (30, "1.0")) == [
        first_period,
        (10, None, 1.0, 2),
    ]
    split_periods = [
        first_period,
        (10, 20, 1.0, 1),
        (20, 30, 2.0, 1),
        (30, None, 1.0, 1),
    ]
    assert merge("spike", (20, "2")) == split_periods
    assert merge("spike", (20, "2")) == split_periods
    assert merge("lower", (20, "1")) == [first_period, (10, None, 1.0, 3)]
