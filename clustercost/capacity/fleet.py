"""Size one cloud fleet for all clusters from the output of ``matching.join_cheapest_fit``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from clustercost.functions.instances import instance_family
from clustercost.functions.usage import has_run_times
from clustercost.operators.running import (
    log_scale_block,
    running_from_current,
    running_through_current,
    with_running_aggregates,
)
from clustercost.operators.timeline import (
    with_running_over_time,
    event,
    build_load_intervals,
    sum_net_changes,
)
from clustercost.sources.scratch import materialize

UTILIZATION_PERCENTS = (1, 10, 30, 60, 90)


def _filter_valid_runs(matched: DataFrame) -> DataFrame:
    return matched.filter(has_run_times() & (col("node_ct") > 0))


def instance_quota_needs(matched: DataFrame) -> DataFrame:
    """Return the peak concurrent vCPU and instance counts for each instance family."""
    nodes = col("node_ct")
    vcpus = nodes * col("vcpu")
    changes = sum_net_changes(
        _filter_valid_runs(matched).withColumn(
            "family", instance_family(col("instancetype"))
        ),
        ["family"],
        event("start_time", jobs=1, vcpus=vcpus, instances=nodes),
        event("end_time", jobs=0, vcpus=-vcpus, instances=-nodes),
    )
    totals = {
        name: running_through_current(F.sum, name)
        for name in ("jobs", "vcpus", "instances")
    }
    return (
        with_running_over_time(changes, ["family"], **totals)
        .groupBy("family")
        .agg(
            F.max("jobs").alias("jobs"),
            F.max("vcpus").alias("peak_vcpus"),
            max_by("second", struct("vcpus", -col("second"))).alias("peak_time"),
            F.max("instances").alias("peak_instances"),
        )
    )


def reserved_capacity_plan(
    matched: DataFrame, utilization_percents: Sequence[int] = UTILIZATION_PERCENTS
) -> DataFrame:
    """Count the instances of each type that meet each utilization threshold over the full period.

    These are worth reserving if a reservation breaks even at that utilization. ``covered_secs`` is
    the instance-seconds they would serve, and ``overflow_secs`` is the remaining unreserved demand.
    """
    keys, load = ["instancetype"], col("load")
    load_levels = (
        build_load_intervals(_filter_valid_runs(matched), keys, col("node_ct"))
        .groupBy(*keys, "load")
        .agg(
            F.sum(col("until") - col("second")).alias("secs"),
            F.min("second").alias("since"),
            F.max("until").alias("until"),
        )
    )
    load_levels = materialize(load_levels, "demand-levels")
    period_secs = load_levels.agg(F.max("until") - F.min("since")).scalar()
    duration_curve = with_running_aggregates(
        load_levels,
        keys,
        "load",
        log_scale_block("load"),
        secs_reached=running_from_current(F.sum, "secs"),
        demand_reached=running_from_current(F.sum, load * col("secs")),
    ).withColumn("period_secs", period_secs)
    total_demand = F.max("demand_reached")

    def build_plan(percent: int) -> Column:
        meets_threshold = col("secs_reached") * 100 >= col("period_secs") * percent
        excess_demand = col("demand_reached") - load * col("secs_reached")
        overflow = coalesce(F.min(when(meets_threshold, excess_demand)), total_demand)
        return struct(
            lit(percent).alias("busy_percent"),
            F.max(when(meets_threshold, load).otherwise(0)).alias("instances"),
            (total_demand - overflow).alias("covered_secs"),
            overflow.alias("overflow_secs"),
        )

    plans = duration_curve.groupBy(*keys).agg(
        array(*map(build_plan, utilization_percents)).alias("plans")
    )
    return plans.select(*keys, inline("plans"))
