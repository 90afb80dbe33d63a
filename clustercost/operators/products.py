"""Parse the provider's product documents and select the products eligible to become offers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    lower,
    map_keys,
    map_values,
    regexp_extract,
    replace,
    reverse,
    transform,
)

from clustercost.functions.instances import is_standard_type
from clustercost.functions.numbers import DECIMAL_PATTERN, parse_decimal, parse_integer
from clustercost.operators.staging import with_pushdown_barrier

# Attribute values a product must have to become an offer (case-insensitive).
ELIGIBILITY_CRITERIA = {
    "operatingSystem": "Linux",
    "preInstalledSw": "NA",
    "tenancy": "Shared",
    "capacityStatus": "Used",
    "currentGeneration": "yes",
}

# Keep terms as a JSON string so a malformed term cannot break parsing of the whole document.
_DOCUMENT_SCHEMA = "product struct<attributes: map<string, string>>, terms string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def product_attribute(name: str) -> Column:
    """Look up a ``parse_products`` attribute case-insensitively, using the last of any duplicates."""
    return get(
        "attr_values", array_position("attr_names", name.lower()).cast("int") - 1
    )


def parse_products(price_list: DataFrame) -> DataFrame:
    """Parse each document. ``is_readable`` flags complete JSON objects that have attributes."""
    attributes = col("document.product.attributes")
    # from_json accepts truncated documents and ignores trailing text. This check rejects both.
    is_valid_json = json_array_length(
        concat(lit("["), "product_json", lit("]"))
    ).eqNullSafe(1)
    parsed = with_pushdown_barrier(
        price_list.withColumn(
            "document",
            from_json("product_json", _DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS),
        ),
        is_readable=attributes.isNotNull() & is_valid_json,
        attr_names=reverse(transform(map_keys(attributes), lambda name: lower(name))),
        attr_values=reverse(map_values(attributes)),
        terms=col("document.terms"),
    )
    return parsed.drop("product_json", "document")


def with_instance_specs(products: DataFrame) -> DataFrame:
    """Add ``instancetype``, ``vcpu``, ``gpu`` (0 if absent) and ``memory`` in whole gigabytes."""
    memory = regexp_extract(
        replace(product_attribute("memory"), lit(",")), DECIMAL_PATTERN, 0
    )
    return products.withColumns(
        {
            "instancetype": product_attribute("instanceType"),
            "vcpu": parse_integer(product_attribute("vcpu")),
            "memory": memory.try_cast("decimal(19,0)").try_cast("bigint"),
            "gpu": parse_integer(coalesce(product_attribute("gpu"), lit("0"))),
        }
    )


def with_on_demand_price(products: DataFrame) -> DataFrame:
    """Add ``ondemandprice`` from the first on-demand term's first dimension, in document order."""
    dimension = _first_member(
        _first_member(col("terms"), "OnDemand"), "priceDimensions"
    )
    price_usd = from_json(dimension, "pricePerUnit struct<USD: string>")[
        "pricePerUnit"
    ]["USD"]
    return products.withColumn("ondemandprice", parse_decimal(price_usd))


def _first_member(json_text: Column, field: str) -> Column:
    members = from_json(json_text, f"{field} map<string, string>")[field]
    return get(map_values(members), 0)


def flatten_products(price_list: DataFrame) -> DataFrame:
    """Flatten valid product documents into rows with instance specs and on-demand prices."""
    valid_products = parse_products(price_list).filter("is_readable")
    return with_on_demand_price(with_instance_specs(valid_products))


def is_eligible() -> Column:
    """Build a predicate that checks whether a product meets all ``ELIGIBILITY_CRITERIA``."""
    conditions = (
        lower(product_attribute(name)).eqNullSafe(value.lower())
        for name, value in ELIGIBILITY_CRITERIA.items()
    )
    return reduce(and_, conditions)


def eligible_products(products: DataFrame) -> DataFrame:
    """Keep current-generation, shared-tenancy Linux instances without licensed software."""
    return products.filter(is_eligible())


def exclude_exotic_types(products: DataFrame) -> DataFrame:
    """Keep only products in the standard instance families."""
    return products.filter(is_standard_type(col("instancetype")))


def products_in_regions(
    products: DataFrame, regions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each product's ``region_code`` with a case-insensitive join on location."""
    locations = regions.select("region_code", lower("location_name").alias("_location"))
    keyed_products = products.withColumn(
        "_location", lower(product_attribute("location"))
    )
    return keyed_products.join(locations, "_location", how).drop("_location")
