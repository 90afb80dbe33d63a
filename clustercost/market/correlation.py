"""Pairwise spot price correlation between instance types within an availability zone.

The result is one correlation matrix per zone, so its size depends on the catalog rather than the
number of quotes. Quotes are first aggregated into one vector of daily prices per series. The matrix
is then computed in tiles with a bounded number of types, which avoids a row per pair per day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from clustercost.functions.numbers import ceil_div, floor_div
from clustercost.functions.times import DAY
from clustercost.market.pearson import correlate_tile
from clustercost.operators.quotes import SERIES_KEY
from clustercost.operators.staging import on_all_tasks
from clustercost.session import pickle_by_value
from clustercost.sources.scratch import materialize

TYPES_PER_BAND = 256

_CORRELATION_SCHEMA = "availabilityzone string, type_a string, type_b string, common_days bigint, correlation double"


def spot_price_correlation(
    valid_quotes: DataFrame, types_per_band: int = TYPES_PER_BAND
) -> DataFrame:
    """Correlate daily low prices for each pair of types with at least two common days in a zone."""
    price_vectors = (
        valid_quotes.groupBy(*SERIES_KEY, floor_div(col("second"), DAY).alias("day"))
        .agg(F.min("price").cast("double").alias("price"))
        .groupBy(*SERIES_KEY)
        .agg(collect_list(struct("day", "price")).alias("lows"))
        .select(
            *SERIES_KEY,
            col("lows.day").alias("days"),
            col("lows.price").alias("prices")
        )
    )
    price_vectors = materialize(price_vectors, "daily-lows")
    num_bands = ceil_div(count("*"), types_per_band).alias("bands")
    return (
        price_vectors.join(
            price_vectors.groupBy("availabilityzone").agg(num_bands), "availabilityzone"
        )
        .withColumn("band", pmod(xxhash64("instancetype"), col("bands")))
        .withColumn("other_band", explode(sequence(lit(0), col("bands") - 1)))
        .withColumn("tile", sort_array(array("band", "other_band")))
        .transform(on_all_tasks, "availabilityzone", "tile")
        .groupBy("availabilityzone", "tile")
        .applyInPandas(pickle_by_value(correlate_tile), _CORRELATION_SCHEMA)
    )
