"""Clean spot quotes and aggregate them into current prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    isnotnull,
    row_number,
    sort_array,
    unix_seconds,
    when,
    zeroifnull,
)

from clustercost.defaults import SPOT_PRODUCT
from clustercost.functions.money import QUOTE_PRICE_TYPE
from clustercost.functions.numbers import parse_decimal
from clustercost.operators.lookups import broadcast_if_few_rows
from clustercost.operators.staging import with_pushdown_barrier

# Quotes at or above this value are sentinels for "no capacity", not real prices.
PRICE_CEILING = 99

SERIES_KEY = ("instancetype", "availabilityzone")


def get_valid_quotes(quotes: DataFrame, product: str = SPOT_PRODUCT) -> DataFrame:
    """Return the product's valid quotes as series key, epoch ``second`` and decimal ``price``."""
    product_quotes = quotes.filter(col("productdescription") == product)
    parsed = with_pushdown_barrier(
        product_quotes.dropna(subset=[*SERIES_KEY, "quoted_at"]),
        second=unix_seconds("quoted_at"),
        price=parse_decimal(col("spotprice"), QUOTE_PRICE_TYPE),
    )
    return parsed.filter(col("price") < PRICE_CEILING).select(
        *SERIES_KEY, "second", "price"
    )


def price_ticks(usable: DataFrame) -> DataFrame:
    """Deduplicate quotes by series and second, keeping the lowest price."""
    return usable.groupBy(*SERIES_KEY, "second").agg(F.min("price").alias("price"))


def get_zone_ticks(
    quotes: DataFrame, zone: str, product: str = SPOT_PRODUCT
) -> DataFrame:
    """Return the lowest ``price`` per ``instancetype`` and ``second`` for a single zone."""
    valid_quotes = get_valid_quotes(
        quotes.filter(col("availabilityzone") == zone), product
    )
    return valid_quotes.groupBy("instancetype", "second").agg(
        F.min("price").alias("price")
    )


def group_zones_by_region(zones: DataFrame) -> DataFrame:
    """Return the sorted zone names and zone count for each region."""
    return zones.groupBy("region_code").agg(
        sort_array(collect_list("zone_name")).alias("zone_names"),
        count("*").alias("zone_count"),
    )


def join_quotes_to_zones(
    quotes: DataFrame, zones: DataFrame, max_zones: int | None = None
) -> DataFrame:
    """Inner join quotes to ``zones``, adding zone columns such as ``region_code``."""
    zone_lookup = zones.withColumnRenamed("zone_name", "availabilityzone")
    return quotes.join(
        broadcast_if_few_rows(zone_lookup, max_zones), "availabilityzone"
    )


def recent_quotes(
    quotes: DataFrame, zones: DataFrame, product: str = SPOT_PRODUCT
) -> DataFrame:
    """Return the latest N quotes per region and instance type, where N is the region's zone count.

    Duplicate quotes and quotes without a valid ``spotprice`` still count toward N.
    """
    regions = group_zones_by_region(zones)
    agg_exprs = (zeroifnull(agg_func("zone_count")) for agg_func in (F.max, F.sum))
    max_zone_count, total_zones = regions.agg(*agg_exprs).first()
    zone_lookup = regions.select(
        "region_code", "zone_count", explode("zone_names").alias("zone_name")
    )
    recency_window = Window.partitionBy("region_code", "instancetype").orderBy(
        desc_nulls_last("quoted_at"), "availabilityzone", asc_nulls_last("spotprice")
    )
    return (
        join_quotes_to_zones(quotes, zone_lookup, total_zones)
        .filter((col("productdescription") == product) & isnotnull("instancetype"))
        .withColumn("spotprice", parse_decimal(col("spotprice")))
        .withColumn("recency", row_number().over(recency_window))
        # A constant limit lets Spark apply a window group limit in each task before the shuffle.
        .filter(
            (col("recency") <= max_zone_count) & (col("recency") <= col("zone_count"))
        )
    )


def lowest_spot_prices(
    quotes: DataFrame, zones: DataFrame, product: str = SPOT_PRODUCT
) -> DataFrame:
    """Return the current spot price per region and type: the minimum of ``recent_quotes``, if any."""
    price = col("spotprice")
    return (
        recent_quotes(quotes, zones, product)
        .groupBy("region_code", "instancetype", "zone_count")
        .agg(
            count("*").alias("quotes_kept"),
            F.max("quoted_at").alias("newest_at"),
            F.min(when(price < PRICE_CEILING, price)).alias("spotprice"),
        )
    )
