"""Compact summaries of a large jobs table: sketches, heavy hitters and a weighted sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    length,
    lit,
    percentile_approx,
    posexplode,
    shiftrightunsigned,
    struct,
    trunc,
    xxhash64,
)

from clustercost.functions.numbers import safe_divide
from clustercost.functions.times import utc_date
from clustercost.functions.usage import core_secs
from clustercost.operators.lookups import join_lookup

# 2^14 registers: at most 16 KB per sketch, and a standard error below 1%.
SKETCH_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
USAGE_METRICS = ("walltime_secs", "mem_gb", "num_cores")
SHAPE_COLUMNS = ("node_ct", "num_cpus", "num_gpus", "mem_gb")


def append_activity_sketches(jobs: DataFrame, path: str) -> DataFrame:
    """Append daily HLL sketches of each cluster's users and programs; return all stored sketches.

    Sketches for the same day are mergeable, so late-arriving jobs can simply be appended.
    """
    # The length prefix avoids collisions between concatenated names, and stops the sketch from
    # skipping an empty name.
    user_key = concat(length("user_name").cast("string"), lit(":"), "user_name")
    sketches = (
        jobs.filter(isnotnull("end_time"))
        .groupBy("cluster_name", utc_date(col("end_time")).alias("end_date"))
        .agg(
            count("*").alias("jobs"),
            hll_sketch_agg(user_key, SKETCH_PRECISION).alias("users"),
            hll_sketch_agg(concat(user_key, "job_name"), SKETCH_PRECISION).alias(
                "programs"
            ),
        )
    )
    sketches.write.parquet(path, mode="append")
    return jobs.sparkSession.read.schema(sketches.schema).parquet(path)


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and programs by cluster and month; null keys mark subtotals."""
    group_keys = ("cluster_name", "month_start")
    sketch_columns = ("users", "programs")
    monthly_sketches = (
        sketches.withColumn("month_start", trunc("end_date", "month"))
        .groupBy(*group_keys)
        .agg(
            F.sum("jobs").alias("jobs"),
            *(hll_union_agg(name).alias(name) for name in sketch_columns)
        )
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_columns
    )
    return monthly_sketches.cube(*group_keys).agg(
        F.sum("jobs").alias("jobs"), *estimates
    )


def approx_usage_quantiles(
    jobs: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the ``USAGE_METRICS`` per cluster and overall (null cluster)."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("value_count"),
            percentile_approx(metric, fractions, QUANTILE_ACCURACY).alias("quantiles"),
        )
        for metric in USAGE_METRICS
    )
    return (
        jobs.rollup("cluster_name")
        .agg(array(*summaries).alias("summaries"))
        .select("cluster_name", inline("summaries"))
        .select("*", posexplode("quantiles").alias("place", "quantile_value"))
        .withColumn("percentile", get(lit(list(percentiles)), "place"))
        .select("cluster_name", "metric", "percentile", "value_count", "quantile_value")
    )


def frequent_shapes(jobs: DataFrame, min_per_mille: int = 5) -> DataFrame:
    """Return the resource shapes used by at least ``min_per_mille`` of every thousand jobs.

    Shapes have such low cardinality that exact partial counts are about as small as a sketch.
    """
    counts = (
        jobs.dropna(subset=SHAPE_COLUMNS)
        .groupBy(*SHAPE_COLUMNS)
        .agg(count("*").alias("jobs"))
    )
    counts_with_total = counts.withColumn(
        "total_jobs", counts.agg(F.sum("jobs")).scalar()
    )
    return counts_with_total.filter(
        col("jobs") * 1000 >= col("total_jobs") * min_per_mille
    )


def sample_jobs_by_size(
    jobs: DataFrame, mean_rate: float = 0.05, min_rate: float = 0.01, seed: int = 0
) -> DataFrame:
    """Sample jobs with probability proportional to core-seconds; ``weight`` is its inverse.

    A job of its cluster's mean size is sampled at ``mean_rate``; ``min_rate`` is the lower bound.
    Sampling uses a hash of the job's id, so it doesn't depend on partitioning or row order.
    """
    sized_jobs = jobs.filter("num_cores > 0 AND walltime_secs > 0").withColumn(
        "core_secs", core_secs()
    )
    total = F.sum(col("core_secs").cast("decimal(19,0)"))
    means = sized_jobs.groupBy("cluster_name").agg(
        safe_divide(total, count("*")).alias("mean_secs")
    )
    proportional_rate = mean_rate * col("core_secs") / col("mean_secs")
    probability = least(lit(1.0), greatest(lit(min_rate), proportional_rate))
    uniform = shiftrightunsigned(xxhash64("id", lit(seed)), 11) / 2.0**53
    return (
        join_lookup(sized_jobs, means, ["cluster_name"])
        .filter(uniform < probability)
        .select("id", "cluster_name", "core_secs", (1 / probability).alias("weight"))
    )
