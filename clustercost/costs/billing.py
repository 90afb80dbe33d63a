"""Aggregate the estimated costs from ``matching.get_costed_jobs`` by owner, time and outcome."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    grouping,
    isnotnull,
    lag,
    least,
    min_by,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from clustercost.functions.money import cast_decimals_to_double, job_cost, sheet_price
from clustercost.functions.numbers import ceil_div, floor_div, safe_divide, sum_or_zero
from clustercost.functions.times import (
    DAY,
    epoch_day_to_date,
    days_spanned,
    day_overlap_seconds,
)
from clustercost.functions.usage import has_run_times
from clustercost.operators.ranking import histogram, with_positions
from clustercost.operators.timeline import forward_fill_periods
from clustercost.sources.scratch import materialize

# Maps each job outcome's cost column to its exit status predicate.
OUTCOME_CONDITIONS = {
    "ok_cost": "exit_status = 0",
    "error_cost": "exit_status BETWEEN 1 AND 127",
    "signal_cost": "exit_status >= 128",
    "stopped_cost": "exit_status < 0",
    "unknown_cost": "exit_status IS NULL",
}


def _job_count() -> Column:
    return count("*").alias("jobs")


def _total_instance_hours() -> Column:
    return F.sum("instance_hours").alias("instance_hours")


def _total_cost() -> Column:
    return F.sum("job_cost").alias("total_cost")


def monthly_chargeback(costed_jobs: DataFrame) -> DataFrame:
    """Roll up cost by month, cluster, group and user, from ``depth`` 4 to the grand total (0)."""
    month_cols = ["log_year", "log_month"]
    owner_cols = ["cluster_name", "group_name", "user_name"]
    grouping_sets = [
        [],
        *(month_cols + owner_cols[:n] for n in range(len(owner_cols) + 1)),
    ]
    depth = sum(1 - grouping(name) for name in ("log_month", *owner_cols))
    measures = ("jobs", "instance_hours", "total_cost")
    # Pre-aggregate to the finest grain, since grouping sets replicate every input row.
    user_totals = costed_jobs.groupBy(*month_cols, *owner_cols).agg(
        _job_count(), _total_instance_hours(), _total_cost()
    )
    totals = user_totals.groupingSets(grouping_sets, *month_cols, *owner_cols).agg(
        depth.alias("depth"), *(F.sum(name).alias(name) for name in measures)
    )
    return cast_decimals_to_double(
        totals.select("depth", *month_cols, *owner_cols, *measures)
    )


def daily_cost_trend(costed_jobs: DataFrame) -> DataFrame:
    """Return cost per cluster and job end date, with a 7-day average and month-to-date total.

    Days with no finished jobs are filled with zeros.
    """
    daily_totals = (
        costed_jobs.filter(col("end_time") > 0)
        .groupBy("cluster_name", floor_div(col("end_time"), DAY).alias("day"))
        .agg(_job_count(), _total_cost())
    )
    zero_if_filler = when(col("is_filler"), 0)
    all_days = forward_fill_periods(daily_totals, ["cluster_name"], "day").select(
        "cluster_name",
        epoch_day_to_date(col("day")).alias("cost_date"),
        zero_if_filler.otherwise(col("jobs")).alias("jobs"),
        zero_if_filler.otherwise(col("total_cost")).alias("day_cost"),
    )
    week_window = (
        Window.partitionBy("cluster_name").orderBy("cost_date").rowsBetween(-6, 0)
    )
    month_window = Window.partitionBy(
        "cluster_name", trunc("cost_date", "month")
    ).orderBy("cost_date")
    trend_cols = {
        "week_average": safe_divide(
            F.sum("day_cost").over(week_window), count("*").over(week_window)
        ),
        "month_to_date": F.sum("day_cost").over(month_window),
    }
    return cast_decimals_to_double(all_days.withColumns(trend_cols))


def top_spenders(costed_jobs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each cluster's top users by cost, with their cost share and most expensive job."""
    top_job_id = min_by("id", struct(-col("job_cost"), "id")).alias("dearest_id")
    user_totals = costed_jobs.groupBy("cluster_name", "user_name").agg(
        _job_count(), _total_cost(), top_job_id
    )
    user_totals = materialize(user_totals, "spenders")
    cluster_totals = user_totals.groupBy("cluster_name").agg(
        F.sum("total_cost").alias("cluster_cost")
    )
    rank_window = Window.partitionBy("cluster_name").orderBy(
        desc("total_cost"), "user_name"
    )
    top_users = (
        user_totals.filter(isnotnull("user_name"))
        .withColumn("spend_rank", row_number().over(rank_window))
        .filter(col("spend_rank") <= top_n)
        .join(cluster_totals, "cluster_name")
        .withColumn("cost_share", safe_divide(col("total_cost"), col("cluster_cost")))
    )
    measures = ("jobs", "total_cost", "cost_share", "dearest_id")
    return cast_decimals_to_double(
        top_users.select("cluster_name", "spend_rank", "user_name", *measures)
    )


def instance_mix(costed_jobs: DataFrame) -> DataFrame:
    """Summarize usage, spot savings over on-demand and unused capacity per instance type."""
    hours = col("instance_hours")
    spot_cost = F.sum("job_cost")
    on_demand_cost = F.sum(job_cost(sheet_price("ondemandprice")))
    type_totals = costed_jobs.groupBy("instancetype").agg(
        _job_count(),
        _total_instance_hours(),
        spot_cost.alias("spot_cost"),
        on_demand_cost.alias("ondemand_cost"),
        (on_demand_cost - spot_cost).alias("saving"),
        F.sum((col("vcpu") - col("num_cpus")) * hours).alias("spare_vcpu_hours"),
        F.sum((col("memory") - col("mem_gb")) * hours).alias("spare_gb_hours"),
    )
    return cast_decimals_to_double(type_totals)


def failed_job_cost(costed_jobs: DataFrame) -> DataFrame:
    """Break down each queue's cost by ``OUTCOME_CONDITIONS``, with the share spent on failures."""

    def sum_cost_if(condition: str) -> Column:
        return sum_or_zero(when(expr(condition), col("job_cost")))

    queue_totals = costed_jobs.groupBy("cluster_name", "queue").agg(
        _job_count(),
        *(
            sum_cost_if(condition).alias(name)
            for name, condition in OUTCOME_CONDITIONS.items()
        ),
        safe_divide(sum_cost_if("exit_status <> 0"), F.sum("job_cost")).alias(
            "wasted_share"
        ),
    )
    return cast_decimals_to_double(queue_totals)


def cost_concentration(costed_jobs: DataFrame, buckets: int = 100) -> DataFrame:
    """Rank jobs by descending cost, split them into equal-frequency buckets and aggregate each.

    Jobs of equal cost are interchangeable, so only distinct costs are ranked. Each covers the rank
    range ``(rank_offset, end_rank]``, which is split across the buckets it overlaps.
    """
    total_jobs = col("group_size")
    bucket = col("bucket")
    rank_offset = total_jobs - col("position")
    end_rank = rank_offset + col("frequency")

    def get_bucket(offset: Column) -> Column:
        return (floor_div(offset * buckets, total_jobs) + 1).cast("int")

    def get_last_rank(bucket_number: Column) -> Column:
        return ceil_div(bucket_number * total_jobs, buckets)

    overlap_count = least(end_rank, get_last_rank(bucket)) - greatest(
        rank_offset, get_last_rank(bucket - 1)
    )
    bucket_range = sequence(get_bucket(rank_offset), get_bucket(end_rank - 1))
    totals = (
        with_positions(histogram(costed_jobs, [], "job_cost"), [], "job_cost")
        .withColumn("bucket", explode(bucket_range))
        .groupBy("bucket")
        .agg(
            F.sum(overlap_count).alias("jobs"),
            F.max("job_cost").alias("max_cost"),
            F.min("job_cost").alias("min_cost"),
            F.sum(overlap_count * col("job_cost")).alias("total_cost"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per bucket.
    running_window = Window.orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = safe_divide(
        F.sum("total_cost").over(running_window), F.sum("total_cost").over(full_window)
    )
    return cast_decimals_to_double(totals.withColumn("cumulative_share", share))


def cost_change_factors(costed_jobs: DataFrame) -> DataFrame:
    """Decompose each group's month-over-month cost change into volume and hourly rate factors."""
    group_cols = ("cluster_name", "group_name")
    month_cols = ("log_year", "log_month")
    window = Window.partitionBy(*group_cols).orderBy(*month_cols)
    month_index = col("log_year").cast("bigint") * 12 + col("log_month")
    lag_cols = {
        "previous_cost": lag("total_cost").over(window),
        "previous_hours": lag("instance_hours").over(window),
        "months_apart": month_index - lag(month_index).over(window),
    }
    hours = col("instance_hours")
    previous_hours = col("previous_hours")
    factors = {
        "volume_factor": safe_divide(hours, previous_hours),
        "rate_factor": safe_divide(
            safe_divide(col("total_cost"), hours),
            safe_divide(col("previous_cost"), previous_hours),
        ),
    }
    return cast_decimals_to_double(
        costed_jobs.dropna(subset=month_cols)
        .groupBy(*group_cols, *month_cols)
        .agg(_total_cost(), _total_instance_hours())
        .filter(hours > 0)
        .withColumns(lag_cols)
        .filter("months_apart = 1")
        .drop("months_apart")
        .withColumns(factors)
    )


def prorate_cost_by_day(costed_jobs: DataFrame) -> DataFrame:
    """Prorate each job's cost over its run time and aggregate by cluster and UTC day."""
    start = col("start_time")
    end = col("end_time")
    day = col("day")
    overlap_secs = day_overlap_seconds(start, end, day)
    accrued_cost = col("job_cost").cast("double") * (overlap_secs / (end - start))
    return (
        costed_jobs.filter(has_run_times())
        .withColumn("day", explode(days_spanned(start, end)))
        .groupBy("cluster_name", epoch_day_to_date(day).alias("usage_date"))
        .agg(
            _job_count(),
            F.sum(col("node_ct") * overlap_secs).alias("node_secs"),
            F.sum(accrued_cost).alias("accrued_cost"),
        )
    )
