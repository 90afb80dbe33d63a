"""A history table (SCD Type 2) of spot prices and their validity periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    timestamp_seconds,
    when,
)

from clustercost.functions.numbers import floor_div
from clustercost.functions.times import DAY
from clustercost.operators.joins import union_by_name
from clustercost.operators.lookups import materialize_lookup
from clustercost.operators.quotes import SERIES_KEY, price_ticks
from clustercost.sources.keyed_table import KeyedTable


def build_price_periods(ticks: DataFrame) -> DataFrame:
    """Merge each series' consecutive equal-price ticks. The last period has a null ``valid_to``.

    Ticks are first merged per day. Only a day's first and last periods can extend into another
    day, so a window partition holds at most one day of a series, or two rows per day.
    """
    intervals = ticks.selectExpr(
        *SERIES_KEY,
        "price",
        "second AS since",
        "CAST(NULL AS bigint) AS until",
        "1L AS quotes",
    )
    daily_periods = _merge_equal_price_periods(intervals, floor_div(col("since"), DAY))
    return _merge_equal_price_periods(
        daily_periods, expr("IF(number = 1 OR until IS NULL, NULL, scope)")
    ).select(
        *SERIES_KEY,
        timestamp_seconds("since").alias("valid_from"),
        timestamp_seconds("until").alias("valid_to"),
        col("price").cast("double").alias("spotprice"),
        "quotes",
    )


def _merge_equal_price_periods(intervals: DataFrame, scope: Column) -> DataFrame:
    """Within each scope, close open intervals at the next start and merge equal-price runs."""
    window_spec = Window.partitionBy(*SERIES_KEY, "scope").orderBy("since")
    open_price = when(isnull("until"), col("price"))
    is_continuation = lag(open_price).over(window_spec) == col("price")
    until = coalesce("until", lead("since").over(window_spec))
    return (
        intervals.withColumn("scope", scope)
        .withColumns({"opens": when(is_continuation, 0).otherwise(1), "until": until})
        .withColumn("number", F.sum("opens").over(window_spec))
        .groupBy(*SERIES_KEY, "scope", "number", "price")
        .agg(
            F.min("since").alias("since"),
            max_by("until", "since").alias("until"),
            F.sum("quotes").alias("quotes"),
        )
    )


def merge_price_periods(valid_quotes: DataFrame, path: str, load_id: str) -> DataFrame:
    """Merge a load of valid quotes, however late, into ``path/periods``, and return that table.

    A late quote can split a period, and period rows don't retain quote timestamps, so the ticks
    are stored in ``path/ticks``. Only the series in the load are recomputed, starting from the
    period that precedes their earliest new tick.
    """
    spark = valid_quotes.sparkSession
    ticks_table = KeyedTable(spark, f"{path}/ticks", [*SERIES_KEY, "second"])
    periods_table = KeyedTable(spark, f"{path}/periods", [*SERIES_KEY, "valid_from"])
    ticks_table.merge(load_id, valid_quotes, price_ticks)
    if not periods_table.exists():
        periods_table.apply(load_id, build_price_periods(ticks_table.read()))
    elif not periods_table.has_load(load_id):
        existing_df = periods_table.read()
        recompute_starts = materialize_lookup(
            _find_recompute_starts(valid_quotes, existing_df)
        )

        def filter_affected(df: DataFrame, timestamp: Column) -> DataFrame:
            return (
                df.join(recompute_starts, list(SERIES_KEY))
                .filter(timestamp >= col("restart"))
                .drop("restart")
            )

        rebuilt_df = build_price_periods(
            filter_affected(ticks_table.read(), timestamp_seconds("second"))
        )
        periods_table.replace(
            load_id, rebuilt_df, filter_affected(existing_df, col("valid_from"))
        )
    return periods_table.read()


def _find_recompute_starts(valid_quotes: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the timestamp to recompute from for each series in a load.

    This is the last period start before the earliest new quote, falling back to that quote's time.
    """
    earliest = timestamp_seconds(F.min("second")).alias("earliest")
    earliest_by_series = materialize_lookup(
        valid_quotes.groupBy(*SERIES_KEY).agg(earliest)
    )
    prior_periods = periods.join(earliest_by_series, list(SERIES_KEY)).filter(
        "valid_from < earliest"
    )
    recompute_start = coalesce(F.max("valid_from"), F.max("earliest")).alias("restart")
    return (
        union_by_name(prior_periods, earliest_by_series)
        .groupBy(*SERIES_KEY)
        .agg(recompute_start)
    )
