"""Report the product documents that are rejected when building offers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from clustercost.functions.instances import is_standard_type
from clustercost.operators import products
from clustercost.operators.staging import with_pushdown_barrier


def rejected_products(price_list: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each document excluded from all price sheets, with its first rejection reason."""
    reason = (
        when(~col("is_readable"), "unreadable")
        .when(isnull("region_code"), "unknown_location")
        .when(~products.is_eligible(), "not_eligible")
        .when(~is_standard_type(col("instancetype")), "exotic")
        .when(isnull("vcpu") | isnull("memory"), "no_specs")
        .when(isnull("ondemandprice"), "no_price")
    )
    enriched = (
        products.parse_products(price_list)
        .transform(products.with_instance_specs)
        .transform(products.products_in_regions, regions, "left")
        .transform(products.with_on_demand_price)
    )
    classified = with_pushdown_barrier(enriched, reason=reason)
    return classified.filter(isnotnull("reason")).select("entry_id", "reason")
