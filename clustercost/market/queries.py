"""Run the spot market reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clustercost.defaults import session_market
from clustercost.market import correlation, prices
from clustercost.operators.quotes import get_valid_quotes
from clustercost.sources.tables import read_table


def _read_valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_quotes(
        read_table(spark, data_dir, "spot_quotes"), session_market(spark).product
    )


def spot_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into daily open, high, low, close and time-weighted prices."""
    return prices.spot_daily_bars(_read_valid_quotes(spark, data_dir))


def cheapest_zone_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's cheapest zone for every instance type and day."""
    zones = read_table(spark, data_dir, "cloud_zones")
    return prices.cheapest_zone_daily(_read_valid_quotes(spark, data_dir), zones)


def spot_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag quotes that spike above their series' trailing one-week mean."""
    return prices.spot_price_spikes(_read_valid_quotes(spark, data_dir))


def spot_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price correlations between instance types to help diversify a spot fleet."""
    return correlation.spot_price_correlation(_read_valid_quotes(spark, data_dir))
