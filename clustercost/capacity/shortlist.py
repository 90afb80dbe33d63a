"""Select a small set of instance types that covers the most jobs at the lowest cost."""

from decimal import Decimal

import pyarrow
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, least, when, zeroifnull

from clustercost.functions.money import HOURS_TYPE, instance_hours, sheet_price
from clustercost.functions.numbers import sum_or_zero
from clustercost.operators.cells import CELL_COLUMN, build_size_cells
from clustercost.operators.matching import filter_quoted_offers
from clustercost.sources.scratch import materialize

_SHORTLIST_SCHEMA = "pick_no int, offer_id bigint, instancetype string, covered_jobs bigint, total_cost double"


def instance_shortlist(
    jobs: DataFrame, offers: DataFrame, max_offers: int = 8
) -> DataFrame:
    """Greedily select quoted offers by additional jobs covered, breaking ties by lowest cost.

    Each row reports the jobs covered by the offers selected so far, and their cost on the cheapest
    of those offers that fit. Jobs are scanned once; each iteration uses only totals per size cell.
    """
    candidates = filter_quoted_offers(offers).withColumn(
        "price", sheet_price("spotprice")
    )
    cells = build_size_cells(
        jobs.filter("node_ct > 0 AND walltime_hrs > 0"), candidates
    )
    demand = cells.jobs.groupBy(CELL_COLUMN).agg(
        count("*").alias("jobs"),
        F.sum(instance_hours()).cast(HOURS_TYPE).alias("hours"),
    )
    cost = (col("price") * col("hours")).cast("decimal(36,8)")
    offer_costs = cells.offers.join(cells.lookup(demand), CELL_COLUMN).withColumn(
        "cost", cost
    )
    # Keep offers that fit no jobs as candidates with zero marginal gain.
    offer_costs = offer_costs.select(
        "offer_id", "instancetype", CELL_COLUMN, "jobs", "cost"
    ).unionByName(
        candidates.select("offer_id", "instancetype"), allowMissingColumns=True
    )
    offer_costs = materialize(offer_costs, "bids")
    selected_offers = []
    covered_jobs = 0
    total_cost = Decimal(0)
    for rank in range(1, max_offers + 1):
        best_offer = _select_next_offer(
            offer_costs, [row["offer_id"] for row in selected_offers]
        )
        if best_offer is None:
            break
        covered_jobs += best_offer.more_jobs
        total_cost += best_offer.more_cost
        selected_offers.append(
            {
                "pick_no": rank,
                "offer_id": best_offer.offer_id,
                "instancetype": best_offer.instancetype,
                "covered_jobs": covered_jobs,
                "total_cost": float(total_cost),
            }
        )
    rows = pyarrow.Table.from_pylist(selected_offers) if selected_offers else []
    return jobs.sparkSession.createDataFrame(rows, _SHORTLIST_SCHEMA)


def _select_next_offer(offer_costs: DataFrame, selected_ids: list[int]) -> Row | None:
    is_selected = col("offer_id").isin(selected_ids)
    current_costs = (
        offer_costs.filter(is_selected)
        .groupBy(CELL_COLUMN)
        .agg(F.min("cost").alias("current_cost"))
    )
    cost_delta = least("cost", "current_cost") - zeroifnull("current_cost")
    return (
        offer_costs.filter(~is_selected)
        .join(current_costs, CELL_COLUMN, "left")
        .groupBy("offer_id", "instancetype")
        .agg(
            sum_or_zero(when(isnull("current_cost"), col("jobs"))).alias("more_jobs"),
            sum_or_zero(cost_delta).alias("more_cost"),
        )
        .orderBy(desc("more_jobs"), "more_cost", "instancetype", "offer_id")
        .first()
    )
