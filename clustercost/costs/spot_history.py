"""Cost estimates based on one zone's spot price history, from ``quotes.get_zone_ticks``.

To avoid a range join between jobs and quotes, the distinct lookup timestamps are merged into each
instance type's price timeline. Running aggregates resolve all lookups in a single pass, and the
results are joined back on instance type and timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from clustercost.functions.money import QUOTE_PRICE_TYPE, job_cost, sheet_price
from clustercost.functions.numbers import floor_div, safe_divide, sum_or_zero
from clustercost.functions.times import HOUR
from clustercost.functions.usage import has_run_times
from clustercost.operators.cells import CELL_COLUMN, build_size_cells
from clustercost.operators.lookups import broadcast_if_few_rows, join_salted
from clustercost.operators.matching import join_cheapest_fit
from clustercost.operators.running import (
    RunningAggregate,
    running_after_current,
    running_before_current,
    running_through_current,
)
from clustercost.operators.timeline import with_running_over_time, lookup_span_endpoints
from clustercost.sources.scratch import materialize

CAP_PERCENTS = (40, 60, 100)


def _build_price_timeline(
    ticks: DataFrame, lookup_times: DataFrame, key: str
) -> DataFrame:
    """Merge ticks and lookup times into one row per key and second; non-tick rows hold nulls."""
    value_cols = [name for name in ticks.columns if name not in (key, "second")]
    merged = ticks.unionByName(
        lookup_times.select(key, "second"), allowMissingColumns=True
    )
    return merged.groupBy(key, "second").agg(
        *(F.min(name).alias(name) for name in value_cols)
    )


def _latest_tick(value_col: str, *extra_cols: str) -> RunningAggregate:
    """Forward-fill the latest tick as a struct of ``second`` and the given columns."""
    return running_through_current(
        F.max, when(isnotnull(value_col), struct("second", value_col, *extra_cols))
    )


def best_offer_at_start(
    jobs: DataFrame, offers: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Match each job to the cheapest eligible instance type as of its start time.

    Most types are pruned per hour because their minimum price in that hour exceeds another
    eligible type's maximum. Exact prices are looked up only for the remaining candidates.
    """
    hour = floor_div(col("start_time"), HOUR)
    started_jobs = jobs.filter(isnotnull("start_time")).withColumn("hour", hour)
    cells = build_size_cells(
        started_jobs.withColumnRenamed("start_time", "second"), offers
    )
    ticks = materialize(ticks, "ticks")
    start_times = materialize(
        cells.jobs.select(CELL_COLUMN, "hour", "second").distinct(), "starts"
    )
    eligible_types = cells.offers.select(CELL_COLUMN, "instancetype").distinct()
    hourly_candidates = _find_hourly_candidates(
        start_times.select(CELL_COLUMN, "hour").distinct(), eligible_types, ticks
    )
    candidates = materialize(
        start_times.join(hourly_candidates, [CELL_COLUMN, "hour"]), "candidates"
    )
    timeline = _build_price_timeline(ticks, candidates, "instancetype")
    prices = with_running_over_time(
        timeline, ["instancetype"], tick=_latest_tick("price")
    )
    best_offers = (
        candidates.join(prices.filter(isnotnull("tick")), ["instancetype", "second"])
        .groupBy(CELL_COLUMN, "second")
        .agg(F.min(struct("tick.price", "instancetype", "tick.second")).alias("best"))
    )
    return join_salted(cells.jobs, best_offers, [CELL_COLUMN, "second"]).select(
        "id",
        "best.instancetype",
        col("best.price").cast("double").alias("spotprice"),
        timestamp_seconds("best.second").alias("quoted_at"),
        job_cost(col("best.price")).cast("double").alias("job_cost"),
    )


def _find_hourly_candidates(
    cell_hours: DataFrame, eligible_types: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Return the instance types that could be a cell's cheapest at some point in each hour."""
    candidates = cell_hours.join(eligible_types, CELL_COLUMN)
    ticks_with_hour = ticks.withColumn("hour", floor_div(col("second"), HOUR))
    hour_window = Window.partitionBy("instancetype").orderBy("hour")
    preceding_window = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    price_bounds = (
        ticks_with_hour.unionByName(
            candidates.drop(CELL_COLUMN), allowMissingColumns=True
        )
        .groupBy("instancetype", "hour")
        .agg(
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            max_by("price", "second").alias("closing"),
        )
        .withColumn("opening", last("closing", ignorenulls=True).over(preceding_window))
        .select(
            "instancetype",
            "hour",
            least("opening", "low").alias("low"),
            # A type with no price for part of the hour cannot be used to prune other types.
            when(isnotnull("opening"), greatest("opening", "high")).alias("high"),
        )
    )
    return (
        candidates.join(price_bounds, ["instancetype", "hour"])
        .withColumn(
            "ceiling", F.min("high").over(Window.partitionBy(CELL_COLUMN, "hour"))
        )
        .filter(col("low") <= coalesce("ceiling", "low"))
        .select(CELL_COLUMN, "hour", "instancetype")
    )


def estimate_over_price_history(
    jobs: DataFrame, offers: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Price each matched job at its instance type's time-weighted spot price over the run.

    ``accrued`` is the cumulative sum of the price at each second, so a run's cost follows from the
    difference between its end and start values. Seconds before a type's first quote are not priced.
    """
    key_cols = ["instancetype"]
    runs = join_cheapest_fit(jobs.filter(has_run_times()), offers)
    endpoints = runs.select(
        *key_cols, explode(array("start_time", "end_time")).alias("second")
    )
    cumulative_prices = _compute_cumulative_prices(ticks, endpoints)
    priced_secs = col("at_end.priced") - col("at_start.priced")
    accrued = when(priced_secs > 0, col("at_end.accrued") - col("at_start.accrued"))
    return lookup_span_endpoints(runs, cumulative_prices, key_cols, "id").select(
        "id",
        "instancetype",
        priced_secs.alias("priced_secs"),
        (col("end_time") - col("start_time") - priced_secs).alias("unpriced_secs"),
        safe_divide(accrued, priced_secs).alias("mean_price"),
        (accrued.cast("double") * col("node_ct") / HOUR).alias("history_cost"),
    )


def _compute_cumulative_prices(ticks: DataFrame, lookup_times: DataFrame) -> DataFrame:
    """Compute each type's cumulative ``priced`` seconds and ``accrued`` price at the lookup times.

    A price change at second s adds ``change * (t - s)`` by second t, so two running sums suffice.
    """
    key_cols = ["instancetype"]
    second = col("second")
    price_delta = col("price") - zeroifnull("previous.price")
    ticks_with_previous = with_running_over_time(
        ticks, key_cols, previous=running_before_current(F.max, struct(second, "price"))
    )
    running_sums = with_running_over_time(
        _build_price_timeline(
            ticks_with_previous.select(*key_cols, second, price_delta.alias("change")),
            lookup_times,
            "instancetype",
        ),
        key_cols,
        first_quoted=running_through_current(F.min, when(isnotnull("change"), second)),
        price=running_through_current(F.sum, "change"),
        offset=running_through_current(F.sum, col("change") * second),
    )
    # Downcast the sums: at decimal precision 38, further arithmetic would lose scale.
    accrued = col("price").cast(QUOTE_PRICE_TYPE) * second - col("offset").cast(
        "decimal(35,12)"
    )
    return running_sums.filter(second > 0).select(
        *key_cols,
        second,
        zeroifnull(second - col("first_quoted")).alias("priced"),
        zeroifnull(accrued).alias("accrued"),
    )


def interruption_exposure(
    jobs: DataFrame,
    offers: DataFrame,
    ticks: DataFrame,
    cap_percents: Sequence[int] = CAP_PERCENTS,
) -> DataFrame:
    """Estimate the number of interrupted jobs and lost run time per instance type and price cap.

    A cap is a percentage of the matched offer's on-demand price.
    """
    started_jobs = jobs.filter(has_run_times()).withColumnRenamed(
        "start_time", "second"
    )
    runs = join_cheapest_fit(started_jobs, offers)
    on_demand = sheet_price("ondemandprice").alias("on_demand")
    on_demand_prices = offers.select("offer_id", "instancetype", on_demand)
    offer_ticks = ticks.join(
        broadcast_if_few_rows(on_demand_prices), "instancetype"
    ).drop("instancetype")

    def exceeds_cap(cap: int, prefix: str = "") -> Column:
        return col(f"{prefix}price") * 100 > col(f"{prefix}on_demand") * cap

    next_spikes = {
        f"next_above_{cap}": running_after_current(
            F.min, when(exceeds_cap(cap), col("second"))
        )
        for cap in cap_percents
    }
    timeline = with_running_over_time(
        _build_price_timeline(offer_ticks, runs, "offer_id"),
        ["offer_id"],
        tick=_latest_tick("price", "on_demand"),
        **next_spikes,
    )

    def aggregate_exposure_metrics(cap: int) -> Column:
        start = col("second")
        interrupted_at = when(exceeds_cap(cap, "tick."), start).otherwise(
            col(f"next_above_{cap}")
        )
        lost_secs = when(interrupted_at < col("end_time"), interrupted_at - start)
        return struct(
            lit(cap).alias("cap_percent"),
            count("*").alias("jobs"),
            count(lost_secs).alias("exposed_jobs"),
            sum_or_zero(lost_secs).alias("lost_secs"),
        )

    return (
        join_salted(runs, timeline, ["offer_id", "second"])
        .groupBy("instancetype")
        .agg(array(*map(aggregate_exposure_metrics, cap_percents)).alias("caps"))
        .select("instancetype", inline("caps"))
    )
