"""Combine products and spot prices into instance offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when, zeroifnull

from clustercost.operators import products
from clustercost.operators.quotes import lowest_spot_prices
from clustercost.sources import schemas
from clustercost.sources.prices import PriceSources


def attach_spot_price(instances: DataFrame, spot_prices: DataFrame) -> DataFrame:
    """Add each product's current ``spotprice`` in its region, or null if it has none."""
    join_keys = ["region_code", "instancetype"]
    return instances.join(
        spot_prices.select(*join_keys, "spotprice"), join_keys, "left"
    )


def with_spot_discount(offers: DataFrame) -> DataFrame:
    """Add the spot discount as an integer percentage, then round both prices to 5 decimal places.

    Unquoted offers get 0 for both the spot price and the discount.
    """
    on_demand = col("ondemandprice")
    spot = col("spotprice")
    discount_percent = (try_divide(on_demand - spot, on_demand) * 100).try_cast(
        "bigint"
    )
    return offers.withColumns(
        {
            "discount": when(spot.isNull(), 0).otherwise(discount_percent),
            "ondemandprice": F.round(on_demand, 5),
            "spotprice": F.round(zeroifnull(spot), 5),
        }
    )


def build_offers(sources: PriceSources) -> DataFrame:
    """Build ``schemas.OFFERS`` rows for the source regions, using document ids as offer ids."""
    instances = (
        products.flatten_products(sources.price_list)
        .transform(products.eligible_products)
        .transform(products.exclude_exotic_types)
        .dropna(subset=["vcpu", "memory", "ondemandprice"])
        .transform(products.products_in_regions, sources.regions)
    )
    spot_prices = lowest_spot_prices(sources.quotes, sources.zones, sources.product)
    offers = with_spot_discount(attach_spot_price(instances, spot_prices))
    return offers.withColumnRenamed("entry_id", "offer_id").select(*schemas.OFFERS)
