"""Build small test tables from partial rows, using defaults for the remaining columns."""

import datetime
from collections.abc import Iterable

import pyarrow
from pyspark.sql import DataFrame, SparkSession

from clustercost.defaults import HOME_REGION, HOME_ZONE, SPOT_PRODUCT
from clustercost.sources import schemas

BASE_EPOCH_SECS = 1704067200

_ARROW_TYPES = {
    "string": pyarrow.string(),
    "int": pyarrow.int32(),
    "bigint": pyarrow.int64(),
    "float": pyarrow.float32(),
    "double": pyarrow.float64(),
    "date": pyarrow.date32(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
}

_JOB_DEFAULTS = {
    "cluster_name": "tarn",
    "job_status": "E",
    "node_ct": 1,
    "num_cpus": 1,
    "num_gpus": 0,
    "mem_gb": 1,
    "walltime_hrs": 1.0,
}
_OFFER_DEFAULTS = {
    "region_code": HOME_REGION,
    "vcpu": 2,
    "memory": 4,
    "gpu": 0,
    "ondemandprice": 1.0,
}
_LOG_LINE_DEFAULTS = {
    "cluster_name": "tarn",
    "log_date": datetime.date(2024, 1, 15),
    "col0": "01/15/2024 10:30:00",
    "col1": "E",
    "col2": "1.head",
}
_QUOTE_DEFAULTS = {
    "instancetype": "c1.large",
    "availabilityzone": HOME_ZONE,
    "productdescription": SPOT_PRODUCT,
}


def to_utc_datetime(epoch_secs: int) -> datetime.datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.datetime.fromtimestamp(epoch_secs, datetime.UTC)


def arrow_table(rows: Iterable[dict], schema: schemas.Schema) -> pyarrow.Table:
    """Build an Arrow table with the given schema. Missing fields are null."""
    arrow_schema = pyarrow.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in schema.items()]
    )
    return pyarrow.Table.from_pylist(list(rows), arrow_schema)


def table(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict], **defaults
):
    """Build a DataFrame from rows. If the first column is an id, it auto-increments from 1."""
    first_column = next(iter(schema))
    filled_rows = (
        ({first_column: row_id} if first_column.endswith("id") else {}) | defaults | row
        for row_id, row in enumerate(rows, 1)
    )
    return spark.createDataFrame(arrow_table(filled_rows, schema))


def jobs(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a jobs DataFrame, defaulting to one CPU and 1 GB of memory for an hour."""
    return table(spark, schemas.JOB_HISTORY, rows, **_JOB_DEFAULTS)


def offers(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build an offers DataFrame, defaulting to 2 vCPUs and 4 GB of memory in the home region."""
    return table(spark, schemas.OFFERS, rows, **_OFFER_DEFAULTS)


def log(spark: SparkSession, *rows: dict | str) -> DataFrame:
    """Build a Torque log DataFrame, defaulting to end records. A string row is used as ``col3``."""
    lines = (row if isinstance(row, dict) else {"col3": row} for row in rows)
    return table(spark, schemas.TORQUE_LOG, lines, **_LOG_LINE_DEFAULTS)


def quotes(spark: SparkSession, *prices: tuple[int, str], **series: str) -> DataFrame:
    """Build one series of spot quotes from (seconds after ``BASE_EPOCH_SECS``, price) pairs."""
    rows = (
        {"quoted_at": to_utc_datetime(BASE_EPOCH_SECS + offset), "spotprice": price}
        for offset, price in prices
    )
    return table(spark, schemas.SPOT_QUOTES, rows, **_QUOTE_DEFAULTS | series)
