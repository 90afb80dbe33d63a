"""Detect malformed, duplicate and missing lines in a four-field accounting log."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    date_add,
    date_diff,
    date_sub,
    explode,
    isnull,
    lag,
    lit,
    when,
)

from clustercost.functions.attributes import NODE_REQUEST_KEY
from clustercost.functions.times import parse_record_timestamp
from clustercost.operators.events import EVENT_ORDER
from clustercost.operators.records import END_RECORD
from clustercost.operators.repeats import digest, flag_duplicates
from clustercost.plans.results import JobResult, finish
from clustercost.session import default_settings
from clustercost.sources import files
from clustercost.sources.scratch import materialize

CLEAN, QUARANTINE = "clean", "quarantine"


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Add ``reason``: the first check that a line fails, or null if it passes them all."""
    dedup_keys = ("cluster_name", "col0", "col1", "col2", digest("col3"))
    flagged = flag_duplicates(raw, dedup_keys, "line_id")
    return flagged.withColumn("reason", _first_failed_check()).drop("is_repeat")


def _first_failed_check() -> Column:
    record_type, job_id, detail = (
        coalesce(name, lit("")) for name in ("col1", "col2", "col3")
    )
    padded_detail = concat(lit(" "), detail, lit(" "))
    return (
        when(~record_type.isin(*EVENT_ORDER), "bad_type")
        .when(parse_record_timestamp(col("col0")).isNull(), "bad_time")
        .when(job_id == "", "no_job_id")
        .when(col("is_repeat"), "repeat")
        .when(record_type != END_RECORD, None)
        .when(detail == "", "no_detail")
        .when(padded_detail.rlike(" [^ =]*+ "), "bad_token")
        .when(~padded_detail.rlike(f"(?i) {re.escape(NODE_REQUEST_KEY)}"), "no_request")
    )


def run_quarantine(raw: DataFrame, output_path: str) -> JobResult:
    """Split a log into two Parquet tables in one write, and count rejected lines by reason.

    Valid lines go to ``output_path/verdict=clean``, which can be normalized like any other log.
    Rejected lines and their ``reason`` go to ``output_path/verdict=quarantine``, which is returned.
    """
    spark = raw.sparkSession
    validated = with_reject_reason(raw)
    verdict = when(isnull("reason"), CLEAN).otherwise(QUARANTINE)
    # Concurrent file writers let Spark skip sorting by the partition column.
    with default_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}):
        validated.withColumn("verdict", verdict).write.partitionBy("verdict").parquet(
            output_path
        )
    partition_paths = {
        name: f"{output_path}/verdict={name}" for name in (CLEAN, QUARANTINE)
    }
    for path in partition_paths.values():
        if not files.exists(spark, path):
            validated.limit(0).write.parquet(path)
    rejected = spark.read.schema(validated.schema).parquet(partition_paths[QUARANTINE])
    return finish(
        "quarantine", rejected, **dict(rejected.groupBy("reason").count().collect())
    )


def missing_log_days(raw: DataFrame) -> DataFrame:
    """Return each cluster's date ranges with no log lines, within the log's overall date range.

    Line counts for the days before and after each gap indicate how much data may be missing.
    """
    daily_counts = raw.groupBy("cluster_name", "log_date").agg(
        count("*").alias("lines")
    )
    daily_counts = materialize(daily_counts, "log-days")
    date_bounds = daily_counts.agg(
        array(date_sub(F.min("log_date"), 1), date_add(F.max("log_date"), 1))
    )
    window = Window.partitionBy("cluster_name").orderBy("log_date")
    # Add sentinel dates just outside the range so leading and trailing gaps need no special case.
    sentinels = (
        daily_counts.select("cluster_name")
        .distinct()
        .withColumn("edges", date_bounds.scalar())
    )
    padded_counts = daily_counts.unionByName(
        sentinels.select("cluster_name", explode("edges").alias("log_date")),
        allowMissingColumns=True,
    )
    previous_date = lag("log_date").over(window)
    gaps = padded_counts.select(
        "cluster_name",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("log_date", 1).alias("gap_end"),
        (date_diff("log_date", previous_date) - 1).alias("missing_days"),
        lag("lines").over(window).alias("lines_before"),
        col("lines").alias("lines_after"),
    )
    return gaps.filter(col("missing_days") > 0)
