"""Match jobs to instance offers and compute their cost. ``offers`` must be from a single region."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, row_number

from clustercost.functions.instances import is_gpu_type
from clustercost.functions.money import instance_hours, job_cost, sheet_price
from clustercost.operators.cells import CELL_COLUMN, join_first_fit, build_size_cells

# Sort columns that break ties between offers with the same price.
_TIE_BREAKERS = ("instancetype", "offer_id")


def split_by_gpu(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split jobs into CPU and GPU jobs. Jobs with unknown ``num_gpus`` are excluded from both."""
    return jobs.filter(col("num_gpus") == 0), jobs.filter(col("num_gpus") > 0)


def gpu_offers(offers: DataFrame) -> DataFrame:
    """Return the offers eligible for GPU jobs. CPU jobs can use any offer."""
    return offers.filter(is_gpu_type(col("instancetype")))


def filter_quoted_offers(offers: DataFrame) -> DataFrame:
    """Keep offers with a positive spot price. Price sheets list unquoted offers at 0."""
    return offers.filter(col("spotprice") > 0)


def feasible_offers(jobs: DataFrame, offers: DataFrame) -> DataFrame:
    """Join each job to every offer that meets its requirements, regardless of price."""
    cells = build_size_cells(jobs, offers)
    return cells.attach(cells.offers, rows_per_cell=offers.count())


def rank_offers(
    candidates: DataFrame, keys: Sequence[str], price: str = "spotprice"
) -> DataFrame:
    """Rank each group's priced offers as ``offer_rank`` by price, then type, then ``offer_id``."""
    price_window = Window.partitionBy(*keys).orderBy(price, *_TIE_BREAKERS)
    priced_offers = candidates.filter(isnotnull(price))
    return priced_offers.withColumn("offer_rank", row_number().over(price_window))


def select_cheapest_offers(
    candidates: DataFrame, keys: Sequence[str], price: str = "spotprice"
) -> DataFrame:
    """Return the cheapest offer in each group, as ordered by ``rank_offers``."""
    return (
        rank_offers(candidates, keys, price).filter("offer_rank = 1").drop("offer_rank")
    )


def join_cheapest_fit(
    jobs: DataFrame,
    offers: DataFrame,
    keep_unmatched: bool = False,
    price: str = "spotprice",
) -> DataFrame:
    """Join each job to the cheapest offer that meets its requirements.

    Unmatched jobs are dropped, or kept with null offer columns if ``keep_unmatched`` is set.
    """
    priced_offers = offers.filter(isnotnull(price))
    return join_first_fit(
        jobs,
        priced_offers,
        (price, *_TIE_BREAKERS),
        "left" if keep_unmatched else "inner",
    )


def top_offers(jobs: DataFrame, offers: DataFrame, k: int = 3) -> DataFrame:
    """Return each job's ``k`` cheapest feasible types and their hourly premium over the cheapest."""
    cells = build_size_cells(jobs, offers)
    cheapest_per_type = select_cheapest_offers(
        cells.offers, [CELL_COLUMN, "instancetype"]
    )
    price = sheet_price("spotprice")
    extra_price = (price - F.min(price).over(Window.partitionBy(CELL_COLUMN))).cast(
        "double"
    )
    top_k = rank_offers(cheapest_per_type, [CELL_COLUMN]).filter(col("offer_rank") <= k)
    return cells.attach(
        top_k.withColumn("extra_price", extra_price), rows_per_cell=k
    ).select("id", "offer_rank", "instancetype", "spotprice", "extra_price")


def with_job_cost(matched: DataFrame) -> DataFrame:
    """Add the decimal ``job_cost``: spot price * nodes * hours, or null if any input is null."""
    return matched.withColumn("job_cost", job_cost(sheet_price("spotprice")))


def estimate_costs(
    jobs: DataFrame,
    offers: DataFrame,
    keep_unmatched: bool = False,
    require_spot: bool = False,
) -> DataFrame:
    """Estimate the cost of each CPU or GPU job on its cheapest feasible spot instance.

    Unquoted offers are priced at 0 and so rank first, unless ``require_spot`` excludes them.
    """
    candidates = filter_quoted_offers(offers) if require_spot else offers
    matched = join_cheapest_fit(jobs, candidates, keep_unmatched)
    return with_job_cost(matched).drop("offer_id", "region_code")


def get_costed_jobs(jobs: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the jobs that have a cost, with ``instance_hours``, for aggregation in cost reports."""
    billable_jobs = jobs.filter(isnotnull("node_ct") & isnotnull("walltime_hrs"))
    return estimate_costs(billable_jobs, offers).withColumn(
        "instance_hours", instance_hours()
    )
