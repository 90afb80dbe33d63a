"""Estimate diagnostics: offer coverage, unmatched jobs and row counts per stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from clustercost.functions.instances import is_gpu_type
from clustercost.functions.numbers import sum_or_zero
from clustercost.operators.cells import CELL_COLUMN, SizeCells, build_size_cells
from clustercost.operators.matching import select_cheapest_offers, gpu_offers
from clustercost.sources import schemas


def _count_jobs_per_cell(cells: SizeCells) -> DataFrame:
    return cells.jobs.groupBy(CELL_COLUMN).agg(
        count("*").alias("jobs"),
        count_if(col("num_gpus") == 0).alias("cpu_jobs"),
        count_if(col("num_gpus") > 0).alias("gpu_jobs"),
    )


def offer_coverage(jobs: DataFrame, offers: DataFrame) -> DataFrame:
    """Count the jobs each offer can run, and those for which it is the cheapest in its region."""
    cells = build_size_cells(jobs, offers)
    cheapest_offers = select_cheapest_offers(cells.offers, ["region_code", CELL_COLUMN])
    flagged_offers = cells.offers.withColumn("wins", lit(False)).unionByName(
        cheapest_offers.withColumn("wins", lit(True))
    )
    is_cheapest = col("wins")
    job_counts = (
        flagged_offers.join(cells.lookup(_count_jobs_per_cell(cells)), CELL_COLUMN)
        .groupBy("offer_id")
        .agg(
            F.sum(when(~is_cheapest, col("cpu_jobs"))).alias("cpu_jobs_fit"),
            F.sum(when(~is_cheapest, col("gpu_jobs"))).alias("gpu_jobs_fit"),
            F.sum(when(is_cheapest, col("jobs"))).alias("jobs_won"),
        )
    )
    all_offers = offers.select("offer_id", "region_code", "instancetype")
    return all_offers.join(job_counts, "offer_id", "left").fillna(0)


def unmatched_jobs(jobs: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the jobs excluded from an estimate, each with the first applicable reason."""
    priced_offers = offers.filter(isnotnull("spotprice"))
    cells = build_size_cells(jobs, priced_offers)
    max_capacity = (
        priced_offers.withColumn("needs_gpu", lit(False))
        .unionByName(gpu_offers(priced_offers).withColumn("needs_gpu", lit(True)))
        .groupBy("needs_gpu")
        .agg(F.max("vcpu").alias("vcpu"), F.max("memory").alias("memory"))
    )
    reason = expr("""CASE
            WHEN num_cpus IS NULL OR mem_gb IS NULL OR (num_gpus >= 0) IS NOT TRUE
                THEN 'unknown_needs'
            WHEN (vcpu >= num_cpus) IS NOT TRUE THEN 'too_many_cpus'
            WHEN (memory >= mem_gb) IS NOT TRUE THEN 'too_much_memory'
            ELSE 'no_single_offer'
        END""")
    resource_cols = ("num_cpus", "mem_gb", "num_gpus", "walltime_secs")
    return (
        cells.attach(cells.offers.select(CELL_COLUMN).distinct(), "left_anti")
        .withColumn("needs_gpu", col("num_gpus") > 0)
        .join(broadcast(max_capacity), "needs_gpu", "left")
        .select("id", "cluster_name", *resource_cols, reason.alias("reason"))
    )


def stage_profile(jobs: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the row count and schema of each logical estimate stage, in one pass over the jobs.

    Job-offer pairs are counted by multiplication, without materializing the cross join.
    """
    cells = build_size_cells(jobs, offers.filter(isnotnull("spotprice")))
    offers_per_cell = cells.offers.groupBy(CELL_COLUMN).agg(count("*").alias("fitting"))
    counts = _count_jobs_per_cell(cells).join(
        cells.lookup(offers_per_cell), CELL_COLUMN, "left"
    )
    counts = counts.unionByName(
        offers.select("offer_id", "instancetype"), allowMissingColumns=True
    )
    cpu_job_count = sum_or_zero("cpu_jobs")
    gpu_job_count = sum_or_zero("gpu_jobs")
    offer_count = count("offer_id")
    gpu_offer_count = count_if(is_gpu_type(col("instancetype")))
    feasible_count = col("fitting")
    matched_job_count = sum_or_zero(when(feasible_count > 0, col("jobs")))
    job_schema = dict(jobs.dtypes)
    offer_schema = dict(offers.dtypes)
    pair_schema = job_schema | offer_schema
    stages = (
        _stage_struct("jobs", sum_or_zero("jobs"), job_schema),
        _stage_struct("cpu_jobs", cpu_job_count, job_schema),
        _stage_struct("gpu_jobs", gpu_job_count, job_schema),
        _stage_struct("offers", offer_count, offer_schema),
        _stage_struct("gpu_offers", gpu_offer_count, offer_schema),
        _stage_struct("cpu_pairs", cpu_job_count * offer_count, pair_schema),
        _stage_struct("gpu_pairs", gpu_job_count * gpu_offer_count, pair_schema),
        _stage_struct(
            "cpu_feasible", sum_or_zero(feasible_count * col("cpu_jobs")), pair_schema
        ),
        _stage_struct(
            "gpu_feasible", sum_or_zero(feasible_count * col("gpu_jobs")), pair_schema
        ),
        _stage_struct("estimate", matched_job_count, schemas.ESTIMATE | job_schema),
    )
    return counts.agg(array(*stages).alias("stages")).select(inline("stages"))


def _stage_struct(name: str, row_count: Column, schema: schemas.Schema) -> Column:
    ddl = ", ".join(f"{column} {sql_type}" for column, sql_type in schema.items())
    return struct(
        lit(name).alias("stage"),
        row_count.alias("row_count"),
        lit(ddl).alias("schema_text"),
    )
