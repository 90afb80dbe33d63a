"""What-if cost estimates for alternative regions, markets and job sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from clustercost.functions.money import cast_decimals_to_double, job_cost, sheet_price
from clustercost.functions.numbers import (
    ceil_div,
    extract_full_match_group,
    safe_divide,
    sum_or_zero,
)
from clustercost.functions.times import HOUR
from clustercost.functions.usage import has_wait, wait_secs
from clustercost.operators.cells import CELL_COLUMN, build_size_cells
from clustercost.operators.lookups import join_bounded, join_lookup
from clustercost.operators.matching import (
    join_cheapest_fit,
    filter_quoted_offers,
    rank_offers,
    with_job_cost,
)
from clustercost.operators.staging import with_pushdown_barrier
from clustercost.sources.scratch import materialize

WAIT_THRESHOLDS_SECS = (600, 3600, 14400, 86400)
INCREMENTS_SECS = (1, 60, HOUR)
BOOT_SECS = 120
OFFERS_PER_CHUNK = 1000


def compare_regions(
    jobs: DataFrame, offers: DataFrame, regions: Sequence[str]
) -> DataFrame:
    """Price each cluster's workload per region, ranking by fewest unmatched jobs, then lowest cost.

    Offers without a spot quote are excluded; otherwise a region with no quotes would appear free.
    """
    cells = build_size_cells(
        jobs, filter_quoted_offers(offers).filter(col("region_code").isin(*regions))
    )
    prices = cells.offers.groupBy("region_code", CELL_COLUMN).agg(
        F.min(sheet_price("spotprice")).alias("price")
    )
    rank_window = Window.partitionBy("cluster_name").orderBy(
        "unmatched_jobs", "total_cost", "region_code"
    )
    exploded_regions = explode(lit(list(regions)).cast("array<string>"))
    jobs_by_region = cells.jobs.withColumn("region_code", exploded_regions)
    return cast_decimals_to_double(
        join_bounded(
            jobs_by_region,
            prices,
            ["region_code", CELL_COLUMN],
            cells.grid_size * len(regions),
            "left",
        )
        .groupBy("cluster_name", "region_code")
        .agg(
            count("price").alias("matched_jobs"),
            count_if(isnull("price")).alias("unmatched_jobs"),
            sum_or_zero(job_cost(col("price"))).alias("total_cost"),
        )
        .withColumn("region_rank", row_number().over(rank_window))
    )


def burst_overflow_cost(
    costed_jobs: DataFrame, thresholds_secs: Sequence[int] = WAIT_THRESHOLDS_SECS
) -> DataFrame:
    """Compute the cost and wait time savings of bursting jobs that waited beyond each threshold."""

    def aggregate_burst_metrics(threshold: int) -> Column:
        should_burst = wait_secs() > threshold
        cost = sum_or_zero(when(should_burst, col("job_cost")))
        return struct(
            lit(threshold).alias("threshold_secs"),
            count_if(should_burst).alias("burst_jobs"),
            cost.cast("double").alias("burst_cost"),
            sum_or_zero(when(should_burst, wait_secs() - threshold)).alias(
                "wait_saved_secs"
            ),
            safe_divide(cost, F.sum("job_cost")).alias("cost_share"),
        )

    return (
        costed_jobs.filter(has_wait())
        .groupBy("cluster_name")
        .agg(array(*map(aggregate_burst_metrics, thresholds_secs)).alias("policies"))
        .select("cluster_name", inline("policies"))
    )


def billing_increment_cost(
    costed_jobs: DataFrame,
    increments_secs: Sequence[int] = INCREMENTS_SECS,
    boot_secs: int = BOOT_SECS,
) -> DataFrame:
    """Compute each cluster's cost with boot time added and usage rounded up to whole increments."""
    nodes = col("node_ct")
    walltime_secs = col("walltime_secs")

    def aggregate_billing_metrics(increment: int) -> Column:
        billed_secs = nodes * ceil_div(walltime_secs + boot_secs, increment) * increment
        return struct(
            lit(increment).alias("increment_secs"),
            count("*").alias("jobs"),
            F.sum(nodes * walltime_secs).alias("run_secs"),
            F.sum(billed_secs).alias("billed_secs"),
            safe_divide(F.sum(sheet_price("spotprice") * billed_secs), lit(HOUR)).alias(
                "billed_cost"
            ),
            F.sum("job_cost").cast("double").alias("estimated_cost"),
        )

    return (
        costed_jobs.filter(walltime_secs >= 0)
        .groupBy("cluster_name")
        .agg(array(*map(aggregate_billing_metrics, increments_secs)).alias("bills"))
        .select("cluster_name", inline("bills"))
    )


def estimate_with_fallback(jobs: DataFrame, offers: DataFrame) -> DataFrame:
    """Price every job at the lowest positive spot or on-demand price, so no offer appears free."""
    spot, on_demand = (
        when(col(name) > 0, col(name)) for name in ("spotprice", "ondemandprice")
    )
    min_price = least(spot, on_demand)
    priced_offers = offers.withColumns(
        {
            "hourly_price": min_price,
            "market": when(spot == min_price, "spot").otherwise("on_demand"),
        }
    )
    cost = job_cost(sheet_price("hourly_price")).cast("double")
    matched = join_cheapest_fit(
        jobs, priced_offers, keep_unmatched=True, price="hourly_price"
    )
    return matched.select(
        "id", "instancetype", "market", "hourly_price", cost.alias("job_cost")
    )


def estimate_by_gpu_count(jobs: DataFrame, offers: DataFrame) -> DataFrame:
    """Price ``gpus=N`` jobs on instances with at least N GPUs; flag undersized standard matches."""
    requested_gpus = extract_full_match_group(
        col("gpu_type"), "gpus=([0-9]{1,9})", 1
    ).try_cast("int")
    gpu_jobs = jobs.filter(col("gpu_type").startswith("gpus=")).filter(
        requested_gpus > 0
    )
    cells = build_size_cells(
        gpu_jobs.withColumns({"gpus_wanted": requested_gpus, "num_gpus": lit(1)}),
        offers,
    )
    # An offer can only be selected if it is the cheapest or has more GPUs than every cheaper one.
    rank_window = Window.partitionBy(CELL_COLUMN).orderBy("offer_rank")
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    offer_struct = struct("offer_rank", "instancetype", "gpu", "spotprice")
    candidates_by_cell = (
        rank_offers(cells.offers, [CELL_COLUMN])
        .withColumn("cheaper_gpus", zeroifnull(F.max("gpu").over(preceding_window)))
        .filter("offer_rank = 1 OR gpu > cheaper_gpus")
        .groupBy(CELL_COLUMN)
        .agg(sort_array(collect_list(offer_struct)).alias("ladder"))
    )
    max_candidates = offers.select("gpu").distinct().count()
    standard_offer = get("ladder", 0)
    selected_offer = get(
        F.filter("ladder", lambda offer: offer.gpu >= col("gpus_wanted")), 0
    )
    is_undersized = standard_offer.isNotNull() & (
        zeroifnull(standard_offer.gpu) < col("gpus_wanted")
    )
    return (
        cells.attach(candidates_by_cell, "left", rows_per_cell=max_candidates)
        .withColumn("chosen", selected_offer)
        .select("*", "chosen.*")
        .transform(with_job_cost)
        .select(
            "id",
            "gpus_wanted",
            standard_offer.instancetype.alias("standard_type"),
            "instancetype",
            "gpu",
            "spotprice",
            col("job_cost").cast("double"),
            is_undersized.alias("undersized"),
        )
    )


def rightsizing_savings(jobs: DataFrame, offers: DataFrame) -> DataFrame:
    """Return jobs that cost less when sized by their actual CPU usage and memory per node."""
    nodes = col("node_ct")
    used_cpus = ceil_div(ceil_div(col("cpu_time"), col("walltime_secs")), nodes)
    jobs_with_usage = jobs.filter(
        "node_ct > 0 AND num_cpus > 0 AND walltime_secs > 0 AND cpu_time > 0"
    )
    offers = offers.withColumn("price", sheet_price("spotprice"))
    resized_jobs = join_cheapest_fit(jobs_with_usage, offers).select(
        "id",
        "node_ct",
        "walltime_hrs",
        "num_gpus",
        least(used_cpus, "num_cpus").cast("int").alias("num_cpus"),
        ceil_div(col("mem_gb"), nodes).alias("mem_gb"),
        struct("instancetype", "price").alias("requested"),
    )
    costed_jobs = with_pushdown_barrier(
        join_cheapest_fit(resized_jobs, offers).filter("price < requested.price"),
        job_cost=job_cost(col("requested.price")),
        rightsized_cost=job_cost(col("price")),
    )
    savings = costed_jobs.filter("rightsized_cost < job_cost").select(
        "id",
        col("num_cpus").alias("used_cpus"),
        col("mem_gb").alias("node_mem_gb"),
        "requested.instancetype",
        "job_cost",
        col("instancetype").alias("rightsized_type"),
        "rightsized_cost",
        (col("job_cost") - col("rightsized_cost")).alias("saving"),
    )
    return cast_decimals_to_double(savings)


def reshape_jobs(jobs: DataFrame, offers: DataFrame) -> DataFrame:
    """Find the cheapest single-type fleet for each CPU job, allowing any number of instances.

    The search runs once per distinct combination of total cores and memory, not once per job.
    """
    shape_cols = ["num_cores", "mem_gb"]
    cpu_jobs = jobs.filter("num_gpus = 0 AND num_cores > 0 AND mem_gb IS NOT NULL")
    fleets = _find_cheapest_fleets(cpu_jobs.select(*shape_cols).distinct(), offers)
    costed_jobs = join_lookup(cpu_jobs, fleets, shape_cols).select(
        "id",
        "instancetype",
        "instances",
        "hourly_price",
        job_cost(col("price"), "instances").alias("job_cost"),
    )
    return cast_decimals_to_double(costed_jobs)


def _filter_pareto_optimal_offers(offers: DataFrame) -> DataFrame:
    """Drop offers dominated by a cheaper offer with at least as many CPUs and as much memory."""
    offers_as_jobs = offers.selectExpr(
        "struct(*) AS own", "vcpu AS num_cpus", "memory AS mem_gb", "0 AS num_gpus"
    )
    is_cheapest = sheet_price("own.spotprice").eqNullSafe(sheet_price("spotprice"))
    return materialize(
        join_cheapest_fit(offers_as_jobs, offers).filter(is_cheapest).select("own.*"),
        "offers",
    )


def _find_cheapest_fleets(shapes: DataFrame, offers: DataFrame) -> DataFrame:
    """Find the cheapest fleet for each job shape, chunking the offers to limit array size."""
    candidates = _filter_pareto_optimal_offers(
        filter_quoted_offers(offers).filter("vcpu > 0 AND memory > 0")
    )
    chunk_count = candidates.count() // OFFERS_PER_CHUNK + 1
    offer_struct = struct(
        "instancetype", "vcpu", "memory", sheet_price("spotprice").alias("price")
    )
    chunks = candidates.groupBy(
        pmod(F.hash("offer_id"), lit(chunk_count)).alias("menu_no")
    ).agg(collect_list(offer_struct).alias("menu"))

    def build_fleet(offer: Column) -> Column:
        instances = greatest(
            ceil_div(col("num_cores"), offer.vcpu),
            ceil_div(col("mem_gb"), offer.memory),
        )
        return struct(
            (instances * offer.price).alias("hourly_price"),
            instances.alias("instances"),
            offer.instancetype.alias("instancetype"),
            offer.price.alias("price"),
        )

    return (
        shapes.withColumn("menu_no", explode(sequence(lit(0), lit(chunk_count - 1))))
        .join(broadcast(chunks) if chunk_count == 1 else chunks, "menu_no")
        .groupBy(*shapes.columns)
        .agg(F.min(array_min(transform("menu", build_fleet))).alias("fleet"))
        .select(*shapes.columns, "fleet.*")
    )
