"""Batch job that normalizes an accounting log into a date-partitioned table of finished jobs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import count

from clustercost.operators.normalize import normalize_sge_long_names
from clustercost.plans.results import JobResult, ObservedMetrics, finish
from clustercost.plans.schedulers import get_scheduler
from clustercost.sources.jobs import read_jobs, write_jobs
from clustercost.sources.scans import repartition_scan


def run_normalize(
    spark: SparkSession,
    scheduler: str,
    log_path: str,
    output_path: str,
    extra_keys: Sequence[str] | None = None,
    long_names: bool = False,
    append: bool = False,
) -> JobResult:
    """Normalize a scheduler's log into the new directory ``output_path`` and report input metrics.

    Additional attributes in the log become string columns. Pass ``extra_keys`` to skip the scan
    that discovers them. ``long_names`` selects the long column names used by SGE sites. With
    ``append``, jobs are appended to the existing table at ``output_path``.
    """
    scheduler_spec = get_scheduler(scheduler)
    if long_names and scheduler_spec.name != "sge":
        raise ValueError("only SGE logs have a long-named layout")
    normalize = normalize_sge_long_names if long_names else scheduler_spec.normalize
    observed_log = ObservedMetrics(
        scheduler_spec.read(spark, log_path), input_rows=count("*")
    )
    jobs = normalize(
        repartition_scan(observed_log.rows, log_path, "line_id"), extra_keys
    )
    write_jobs(jobs, output_path, append)
    return finish(
        f"normalize {scheduler_spec.name}",
        (
            read_jobs(spark, output_path)
            if append
            else spark.read.schema(jobs.schema).parquet(output_path)
        ),
        **observed_log.figures(),
        input_schema=observed_log.rows.schema.simpleString(),
    )
