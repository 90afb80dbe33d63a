"""Discover the attributes in a log's end records and extract them in long or wide format."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    lit,
    posexplode_outer,
    transform,
    when,
)

from clustercost.functions import attributes
from clustercost.functions.attributes import (
    NODE_REQUEST_KEY,
    get_attribute,
    token_key,
    token_value,
)
from clustercost.operators import records
from clustercost.session import JVM_SETTINGS, default_settings

# Attribute keys derived from the node request, mapped to their ``with_node_request`` columns.
REQUEST_KEYS = {
    "resource_list_nodes": "nodes",
    "resource_list_cpu": "cpus",
    "resource_list_gpu": "num_gpus",
    "resource_list_gpu_type": "gpu_type",
}


def log_attributes(raw: DataFrame) -> DataFrame:
    """Return one row per end record and attribute, excluding the node request."""
    key, position = col("attr_key"), col("place")
    return (
        records.end_records(raw)
        .select("line_id", attributes.split_tokens(col("col3")).alias("tokens"))
        .withColumn("keys", transform("tokens", token_key))
        .select("*", posexplode_outer("keys").alias("place", "attr_key"))
        .filter(
            (key != NODE_REQUEST_KEY) & (array_position("keys", key) == position + 1)
        )
        .select(
            "line_id", key, token_value(get("tokens", position)).alias("attr_value")
        )
    )


def attribute_keys(raw: DataFrame) -> DataFrame:
    """Return each attribute key's end record count, cluster count, and first and last dates.

    Most records list the same keys in the same order, so only distinct layouts are parsed.
    """

    def extract_keys(token: Column) -> Column:
        *common_keys, gpu_type_key = REQUEST_KEYS
        return (
            when(token_key(token) != NODE_REQUEST_KEY, array(token_key(token)))
            .when(token.like("%:%:%"), lit([*common_keys, gpu_type_key]))
            .otherwise(lit(common_keys))
        )

    keys = flatten(transform(attributes.split_tokens(col("layout")), extract_keys))
    return (
        records.end_records(raw)
        .groupBy("cluster_name", attributes.key_layout(col("col3")).alias("layout"))
        .agg(
            count("*").alias("records"),
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
        )
        .withColumn("attr_key", explode(array_distinct(keys)))
        .groupBy("attr_key")
        .agg(
            F.sum("records").alias("records"),
            count_distinct("cluster_name").alias("clusters"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def resolve_extra_keys(
    raw: DataFrame, keys: Sequence[str] | None = None, exclude: Collection[str] = ()
) -> list[str]:
    """Return the normalized ``keys`` if given, or scan the log for all keys not in ``exclude``."""
    if keys is not None:
        return sorted(set(map(attributes.normalized_key, keys)))
    discovered_keys = attribute_keys(raw.withColumn("cluster_name", lit(""))).select(
        "attr_key"
    )
    with default_settings(raw.sparkSession, JVM_SETTINGS):
        return sorted(key for (key,) in discovered_keys.collect() if key not in exclude)


def attribute_columns(keys: Sequence[str], taken: Collection[str] = ()) -> list[Column]:
    """Return a string column per key, for records parsed with ``keys`` and ``with_node_request``.

    Keys that are empty or collide with a name in ``taken`` are prefixed with ``attr_``.
    """
    return [
        _attribute_value(key).alias(name)
        for key, name in _resolve_column_names(keys, {"", *taken}).items()
    ]


def widen_attributes(raw: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Return each end record's source columns and a string column per key, null if missing."""
    source_columns = ("line_id", "cluster_name", "log_date", "source_job_id")
    keys = resolve_extra_keys(raw, keys)
    parsed = records.with_node_request(records.finished_jobs(raw, keys))
    return parsed.select(
        *source_columns, *attribute_columns(keys, taken=source_columns)
    )


def _attribute_value(key: str) -> Column:
    if key in REQUEST_KEYS:
        return coalesce(col(REQUEST_KEYS[key]).cast("string"), get_attribute(key))
    return get_attribute(key)


def _resolve_column_names(keys: Sequence[str], taken: set[str]) -> dict[str, str]:
    names = {}
    for key in keys:
        name = key
        while name in taken or (name != key and name in keys) or name in names.values():
            name = f"attr_{name}"
        names[key] = name
    return names
