"""Bin-pack single-node jobs that overlap in time onto shared instances.

The baseline estimate gives every job dedicated instances, which are rarely fully utilized and not
always of the type with the lowest price per CPU. Here, jobs in a cluster form a cohort if they have
the same resource shape, similar durations and the same start window. Each cohort is sorted by end
time and split into batches of 2, 4, 8 or more, whichever is cheapest. Each batch shares the
cheapest instance that fits all of its jobs at once.

The heuristic is the same at any job volume; a busier cluster only yields more closely aligned
batches. No job is delayed or migrated and no instance is oversubscribed, so the savings are
achievable. The result is a conservative estimate, not an optimal packing.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    log2,
    rank,
    sequence,
    struct,
    try_sum,
    when,
    zeroifnull,
)

from clustercost.functions.numbers import floor_div, safe_divide
from clustercost.functions.times import HOUR
from clustercost.functions.usage import has_run_times
from clustercost.operators.matching import join_cheapest_fit, filter_quoted_offers
from clustercost.operators.running import (
    running_before_current,
    with_quantile_blocks,
    with_running_aggregates,
)
from clustercost.sources.scratch import materialize

_COHORT_KEYS = [
    "cluster_name",
    "solo_type",
    "num_cpus",
    "num_gpus",
    "doublings",
    "window",
]


def pack_jobs_on_instances(jobs: DataFrame, offers: DataFrame) -> DataFrame:
    """Assign each matched job to an instance, identified by the ``id`` of the first job on it.

    Instances are billed per second. ``solo_cost`` is the job's cost on dedicated instances of type
    ``solo_type``. Jobs that share an instance split its cost in proportion to ``solo_cost``; the
    resulting ``packed_cost`` never exceeds ``solo_cost``. Multi-node jobs and jobs without run
    times stay on dedicated instances.
    """
    hours = when(has_run_times(), (col("end_time") - col("start_time")) / HOUR)
    solo_cost = col("spotprice") * col("node_ct") * coalesce(hours, "walltime_hrs")
    is_packable = expr("node_ct = 1 AND num_cpus > 0 AND mem_gb >= 0 AND spotprice > 0")
    matched = join_cheapest_fit(jobs, offers).select(
        *("id", "cluster_name", "start_time", "end_time"),
        *("node_ct", "num_cpus", "mem_gb", "num_gpus"),
        col("instancetype").alias("solo_type"),
        solo_cost.alias("solo_cost"),
        (has_run_times() & is_packable).eqNullSafe(True).alias("may_share"),
    )
    ranked = _rank_within_cohorts(matched.filter("may_share"))
    assigned = ranked.join(
        _assign_shared_instances(ranked, filter_quoted_offers(offers)),
        [*_COHORT_KEYS, "place"],
        "left",
    )
    packed_cost = col("solo_cost") * coalesce("cost_share", lit(1.0))
    return assigned.unionByName(
        matched.filter("NOT may_share"), allowMissingColumns=True
    ).select(
        *("id", "cluster_name", "node_ct", "solo_type", "solo_cost"),
        coalesce("instance_id", "id").alias("instance_id"),
        coalesce("instancetype", "solo_type").alias("instancetype"),
        packed_cost.alias("packed_cost"),
        (col("solo_cost") - packed_cost).alias("saving"),
    )


def _rank_within_cohorts(runs: DataFrame) -> DataFrame:
    """Add the cohort keys and ``place``, each job's zero-based rank by end time within its cohort.

    The length of a job's start window is its duration in seconds, rounded up to a power of two.
    """
    log2_duration = least(ceil(log2(col("end_time") - col("start_time"))), lit(62))
    cohort_runs = (
        runs.withColumn("doublings", log2_duration.cast("int"))
        .withColumn("window", expr("shiftright(start_time, doublings)"))
        .withColumn("finish", struct("end_time", "id"))
    )
    with_blocks = with_quantile_blocks(cohort_runs, [*_COHORT_KEYS, "end_time", "id"])
    ranked = with_running_aggregates(
        with_blocks,
        _COHORT_KEYS,
        "finish",
        col("block"),
        place=running_before_current(F.sum, lit(1)),
    )
    ranked = ranked.withColumn("place", zeroifnull("place")).drop("finish", "block")
    return materialize(ranked, "cohorts")


def _assign_shared_instances(ranked: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the instance and packed-to-solo cost ratio for each ``place`` where sharing is cheaper.

    Batch size is chosen independently for each cohort segment, whose length is the maximum batch size.
    """
    max_vcpus = max(offers.agg(F.max("vcpu")).first()[0] or 0, 2)
    batch_sizes = [2**power for power in range(1, max_vcpus.bit_length())]
    batches = (
        ranked.withColumn("size", explode(lit(batch_sizes)))
        .groupBy(*_COHORT_KEYS, "size", floor_div(col("place"), col("size")))
        .agg(
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
            F.min(struct("start_time", "id"))["id"].alias("instance_id"),
            ((F.max("end_time") - F.min("start_time")) / HOUR).alias("hours"),
            F.sum("num_cpus").alias("all_cpus"),
            try_sum("mem_gb").alias("mem_gb"),
            # Sum as decimal so the result does not depend on row order.
            F.sum(col("solo_cost").try_cast("decimal(34,18)"))
            .cast("double")
            .alias("alone"),
        )
        .withColumns({"cohort": struct(*_COHORT_KEYS), "num_cpus": col("all_cpus")})
    )
    batch_cost = col("spotprice") * col("hours")
    segment = floor_div(col("first_place"), batch_sizes[-1])
    segment_window = Window.partitionBy("cohort", "stretch")
    total_saving = F.sum("saving").over(
        segment_window.orderBy("size").rangeBetween(0, 0)
    )
    return (
        join_cheapest_fit(batches, offers)
        .withColumns(
            {
                "saving": (col("alone") - batch_cost).cast("decimal(28,9)"),
                "stretch": segment,
            }
        )
        .filter("saving > 0")
        .withColumn("total_saving", total_saving)
        .withColumn(
            "rank", rank().over(segment_window.orderBy(desc("total_saving"), "size"))
        )
        .filter("rank = 1")
        .select(
            *("cohort.*", "instance_id", "instancetype"),
            (batch_cost / col("alone")).alias("cost_share"),
            explode(sequence("first_place", "last_place")).alias("place"),
        )
    )


def packing_savings(placements: DataFrame) -> DataFrame:
    """Sum instance counts and costs per cluster, before and after ``pack_jobs_on_instances``."""
    is_first_job = col("instance_id") == col("id")
    return placements.groupBy("cluster_name").agg(
        count("*").alias("jobs"),
        count_if(~is_first_job).alias("guest_jobs"),
        F.sum("node_ct").alias("solo_instances"),
        F.sum(when(is_first_job, col("node_ct"))).alias("packed_instances"),
        *(F.sum(name).alias(name) for name in ("solo_cost", "packed_cost", "saving")),
        safe_divide(F.sum("saving"), F.sum("solo_cost")).alias("saving_share"),
    )
