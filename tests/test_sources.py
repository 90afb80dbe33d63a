"""Tests for readers, writers and persisted tables. All log lines are synthetic."""

import datetime
import gzip
from contextlib import ExitStack
from unittest.mock import Mock

import pyarrow.parquet
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import expr, lit

from clustercost.session import default_settings
from clustercost.sources import (
    editions,
    jobs,
    keyed_table,
    logs,
    scans,
    schemas,
    scratch,
)
from clustercost.sources.keyed_table import KeyedTable
from clustercost.sources.tables import read_table
from tests import building
from tests.comparing import assert_same_rows, collect_rows
from tests.exports import SACCT_HEADER, write_lines


def test_log_lines_are_split_without_quoting_or_trimming(spark, tmp_path):
    lines = [r'"a;E; b ;c\;fifth', "#short", ";;é", "", " \t"]
    write_lines(tmp_path / "cluster_name=007" / "20240124", *lines)
    raw_log = logs.read_torque_log(spark, str(tmp_path))
    cluster_and_date = ("007", datetime.date(2024, 1, 24))
    assert_same_rows(
        raw_log.drop("line_id"),
        [
            (*cluster_and_date, '"a', "E", " b ", "c\\"),
            (*cluster_and_date, "#short", None, None, None),
            (*cluster_and_date, None, None, "é", None),
        ],
    )


def test_reads_nested_and_compressed_files_from_cluster_directory(spark, tmp_path):
    write_lines(tmp_path / "tarn" / "2024" / "20240101", "t;E;1;x", "t;E;1;x")
    (tmp_path / "tarn" / "20240102.gz").write_bytes(gzip.compress(b"t;E;2;x\r\n"))
    raw_log = logs.read_torque_log(spark, str(tmp_path / "tarn"))
    expected = [("tarn", "1", "x"), ("tarn", "1", "x"), ("tarn", "2", "x")]
    assert_same_rows(raw_log.select("cluster_name", "col2", "col3"), expected)
    assert raw_log.select("line_id").distinct().count() == 3


def test_line_ids_are_independent_of_input_splits(spark, tmp_path):
    for filename in ("20240101", "20240102"):
        write_lines(tmp_path / filename, *(f"t;E;{i // 2};x" for i in range(300)))
    expected = collect_rows(logs.read_torque_log(spark, str(tmp_path)))
    assert len({row[0] for row in expected}) == 600
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "900",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with default_settings(spark, small_split_settings):
        assert_same_rows(logs.read_torque_log(spark, str(tmp_path)), expected)


def test_slurm_reader_casts_columns_and_takes_date_from_filename(spark, tmp_path):
    lines = (
        SACCT_HEADER,
        "7|00:01:00|4|COMPLETED|ann|batch|60",
        "8.0|INVALID|many|FAILED|||",
    )
    path = write_lines(tmp_path / "sacct-2024-01-07.txt", *lines)
    log_date = datetime.date(2024, 1, 7)
    assert_same_rows(
        logs.read_slurm_sacct(spark, path).drop("line_id", "cluster_name"),
        [
            (log_date, "7", "00:01:00", 4, "COMPLETED", "ann", "batch", 60),
            (log_date, "8.0", "INVALID", None, "FAILED", None, None, None),
        ],
    )


def test_date_range_read_prunes_partitions_and_merges_schemas(spark, tmp_path):
    def make_jobs_for_days(*days):
        return building.jobs(
            spark, *(dict(zip(schemas.DATE_PARTITIONS, day)) for day in days)
        )

    path = str(tmp_path / "jobs")
    jobs.write_jobs(
        make_jobs_for_days((2023, 11, 30), (2023, 12, 1)).drop("account"), path
    )
    new_jobs = make_jobs_for_days((2024, 1, 31), (2024, 2, 1), (2024, 1, None), ())
    jobs.write_jobs(new_jobs.withColumn("account", lit("lab")), path, append=True)
    assert jobs.read_jobs(spark, path).count() == 6

    jobs_in_range = jobs.read_jobs(
        spark, path, jobs.logged_between((2023, 12, 1), (2024, 1, 31))
    )
    for partition in ("log_year=2023/log_month=11", "log_year=2024/log_month=2"):
        next((tmp_path / "jobs" / partition).rglob("part-*")).write_text(
            "must never be opened"
        )
    assert_same_rows(
        jobs_in_range.select("log_day", "account"), [(1, None), (31, "lab")]
    )


def test_writers_do_not_overwrite_existing_directory(spark, tmp_path):
    write_lines(tmp_path / "keep.txt", "kept")
    for write in (jobs.write_jobs, jobs.write_estimate):
        with pytest.raises(AnalysisException, match="already exists"):
            write(building.jobs(spark, {}), str(tmp_path))
    assert (tmp_path / "keep.txt").exists()


def test_uncommitted_version_is_never_read(spark, tmp_path):
    table_dir = str(tmp_path)
    with editions.new_edition(spark, table_dir) as path:
        spark.range(1).write.parquet(path)
    with pytest.raises(RuntimeError), editions.new_edition(spark, table_dir) as path:
        spark.range(2).write.parquet(path)
        raise RuntimeError("stopped")
    assert (
        spark.read.parquet(editions.latest_version_path(spark, table_dir)).count() == 1
    )
    with editions.new_edition(spark, table_dir) as path:
        spark.range(3).write.parquet(path)
    assert (
        spark.read.parquet(editions.latest_version_path(spark, table_dir)).count() == 3
    )


def make_key_value_df(spark, values: dict):
    rows = [{"key": key, "value": value} for key, value in values.items()]
    return building.table(spark, {"key": "string", "value": "int"}, rows)


def test_keyed_table_matches_dict_semantics_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    batches = [{"a": 1, None: 1}, {"b": 2, None: 2}, {"b": None}, {"a": 4}, {"": 5}]
    for batch_id, batch in enumerate(batches):
        table.apply(f"load-{batch_id}", make_key_value_df(spark, batch))
        expected |= batch
        assert_same_rows(table.read(), expected.items())
    table.apply("load-1", make_key_value_df(spark, {"b": 99}))
    assert_same_rows(table.read(), expected.items())

    changes = table.replace("reset", make_key_value_df(spark, {"a": 4, "c": 6}))
    assert_same_rows(changes.select("key"), [(None,), ("",), ("b",), ("c",)])
    assert_same_rows(table.read(), [("a", 4), ("c", 6)])


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.apply("first", make_key_value_df(spark, {"a": 1}))
    failing_df = table.read().withColumn("value", expr("CAST(raise_error(key) AS int)"))
    with pytest.raises(PySparkException):
        table.apply("second", failing_df)
    assert collect_rows(table.read()) == [("a", 1)]
    table.apply("second", make_key_value_df(spark, {"a": 2}))
    assert collect_rows(table.read()) == [("a", 2)]


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_directory_raises():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_repartitions_only_inputs_with_few_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scans, "MIN_SPREAD_BYTES", 1)
    arrow_table = pyarrow.table({"id": range(100)})
    df = spark.range(100)

    def is_repartitioned(name: str) -> bool:
        return scans.repartition_scan(df, str(tmp_path / name), "id") is not df

    pyarrow.parquet.write_table(arrow_table, tmp_path / "whole.parquet")
    pyarrow.parquet.write_table(
        arrow_table, tmp_path / "groups.parquet", row_group_size=10
    )
    for day in range(10):
        write_lines(tmp_path / "days" / f"{day}.gz", "never read")
    assert is_repartitioned("whole.parquet") and is_repartitioned("days/0.gz")
    assert not is_repartitioned("groups.parquet") and not is_repartitioned("days")


def test_default_settings_respect_explicit_config_and_revert_on_exit(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(explicit_key)
    with default_settings(spark, {explicit_key: "77", unset_key: "77"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            original_value,
            "77",
        )
    assert spark.conf.get(unset_key, None) is None


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with default_settings(spark, {config_key: "77"}):
            stack.enter_context(default_settings(spark, {config_key: "77"}))
        assert spark.conf.get(config_key) == "77"
    assert spark.conf.get(config_key, None) is None


def test_missing_table_error_includes_filename(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="job_history.parquet"):
        read_table(spark, str(tmp_path), "job_history")
