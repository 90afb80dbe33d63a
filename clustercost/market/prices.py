"""Daily spot price statistics and spike detection by instance type and availability zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    zeroifnull,
)

from clustercost.functions.money import cast_decimals_to_double
from clustercost.functions.numbers import floor_div, safe_divide
from clustercost.functions.times import DAY, WEEK, epoch_day_to_date
from clustercost.operators.quotes import SERIES_KEY, price_ticks, join_quotes_to_zones
from clustercost.operators.timeline import forward_fill_periods
from clustercost.sources.scratch import materialize

SPIKE_PERCENT = 150
MIN_BASELINE_QUOTES = 3


def _epoch_day() -> Column:
    return floor_div(col("second"), DAY).alias("day")


def spot_daily_bars(valid_quotes: DataFrame) -> DataFrame:
    """Compute each series' open, high, low and close (OHLC) prices for every UTC day with quotes.

    ``weighted_price`` is the day's time-weighted average, with the previous close carried forward
    until the day's first quote.
    """
    second = col("second")
    price = col("price")
    day_start = col("day") * DAY
    next_tick_time = lead(second).over(
        Window.partitionBy(*SERIES_KEY, "day").orderBy(second)
    )
    previous_close = lag("close_price").over(
        Window.partitionBy(*SERIES_KEY).orderBy("day")
    )
    daily_stats = (
        price_ticks(valid_quotes)
        .select("*", _epoch_day())
        .withColumn(
            "held_secs",
            (coalesce(next_tick_time, day_start + DAY) - second).cast("int"),
        )
        .groupBy(*SERIES_KEY, "day")
        .agg(
            count("*").alias("quotes"),
            min_by(price, second).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            max_by(price, second).alias("close_price"),
            F.sum("held_secs").alias("held_secs"),
            F.sum(price * col("held_secs")).cast("decimal(20,12)").alias("accrued"),
        )
        .withColumn("carried", previous_close)
    )
    weighted_sum = col("accrued")
    held_secs = col("held_secs")
    full_day_avg = safe_divide(
        weighted_sum + col("carried") * (DAY - held_secs), lit(DAY)
    )
    bars = daily_stats.select(
        *SERIES_KEY,
        epoch_day_to_date(col("day")).alias("quote_date"),
        *("quotes", "open_price", "high_price", "low_price", "close_price"),
        coalesce(full_day_avg, safe_divide(weighted_sum, held_secs)).alias(
            "weighted_price"
        ),
    )
    return cast_decimals_to_double(bars)


def cheapest_zone_daily(valid_quotes: DataFrame, zones: DataFrame) -> DataFrame:
    """Find the cheapest zone per region, instance type and day by forward-filled closing price."""
    close_price = max_by("price", struct("second", -col("price"))).alias("price")
    daily_closes = join_quotes_to_zones(
        valid_quotes.groupBy(*SERIES_KEY, _epoch_day()).agg(close_price), zones
    )
    daily_closes = materialize(daily_closes, "daily-closes")
    last_day = daily_closes.agg(F.max("day")).scalar()
    return cast_decimals_to_double(
        forward_fill_periods(daily_closes, SERIES_KEY, "day", last_day)
        .groupBy(
            "region_code",
            "instancetype",
            epoch_day_to_date(col("day")).alias("price_date"),
        )
        .agg(
            count("*").cast("int").alias("zones_priced"),
            min_by("availabilityzone", struct("price", "availabilityzone")).alias(
                "best_zone"
            ),
            F.min("price").alias("best_price"),
            F.max("price").alias("worst_price"),
        )
    )


def spot_price_spikes(valid_quotes: DataFrame) -> DataFrame:
    """Flag price spikes by comparing each tick with its series' trailing one-week mean.

    Each series is partitioned by week, and each partition includes a copy of the previous week.
    The baseline is the difference of two cumulative windows, because Spark would recompute a
    sliding window aggregate for every row.
    """
    price = col("price")
    tick_week = floor_div(col("second"), WEEK)
    week_window = Window.partitionBy(*SERIES_KEY, "week").orderBy("second")

    def aggregate_trailing_week(agg_expr: Column) -> Column:
        cumulative_now, cumulative_week_ago = (
            zeroifnull(
                agg_expr.over(
                    week_window.rangeBetween(Window.unboundedPreceding, -lag_secs)
                )
            )
            for lag_secs in (1, WEEK + 1)
        )
        return cumulative_now - cumulative_week_ago

    baseline_count = col("baseline_quotes")
    baseline_total = col("baseline_total")
    exceeds_threshold = (
        price * 100 * baseline_count.cast("int") > baseline_total * SPIKE_PERCENT
    )
    baseline_cols = {
        "baseline_quotes": aggregate_trailing_week(count("*")),
        "baseline_total": aggregate_trailing_week(F.sum(price)),
    }
    return (
        price_ticks(valid_quotes)
        .withColumn("week", explode(array(tick_week, tick_week + 1)))
        .withColumns(baseline_cols)
        .filter(col("week") == tick_week)
        .select(
            *SERIES_KEY,
            timestamp_seconds("second").alias("quoted_at"),
            price.cast("double").alias("spotprice"),
            baseline_count,
            safe_divide(baseline_total, baseline_count).alias("baseline_price"),
            ((baseline_count >= MIN_BASELINE_QUOTES) & exceeds_threshold).alias(
                "is_spike"
            ),
        )
    )
