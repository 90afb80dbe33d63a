"""Incremental processing of spot quotes from a Parquet file stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, timestamp_seconds

from clustercost.defaults import SPOT_PRODUCT
from clustercost.functions.money import cast_decimals_to_double
from clustercost.operators.quotes import (
    SERIES_KEY,
    join_quotes_to_zones,
    get_valid_quotes,
)
from clustercost.sources import schemas
from clustercost.sources.streams import read_parquet_stream
from clustercost.streaming.runner import StreamFolders, upsert_stream


def stream_latest_quotes(
    zones: DataFrame, folders: StreamFolders, product: str = SPOT_PRODUCT
) -> DataFrame:
    """Upsert the latest, minimum and maximum price per instance type and zone.

    A late quote may update the minimum or maximum, but never overwrites a newer price.
    """
    quote_stream = read_parquet_stream(
        zones.sparkSession, folders.source, schemas.SPOT_QUOTES
    )
    prices = (
        join_quotes_to_zones(get_valid_quotes(quote_stream, product), zones)
        .groupBy(*SERIES_KEY, "region_code")
        .agg(
            timestamp_seconds(F.max("second")).alias("quoted_at"),
            max_by("price", struct("second", -col("price"))).alias("spotprice"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
        )
    )
    return upsert_stream(cast_decimals_to_double(prices), folders, SERIES_KEY)
