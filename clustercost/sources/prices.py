"""I/O for the provider's price list and spot quotes, and the CSV price sheets built from them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from clustercost.defaults import HOME_REGION, SPOT_PRODUCT
from clustercost.functions.money import sheet_price
from clustercost.operators.joins import union_by_name
from clustercost.session import run_concurrently
from clustercost.sources import files, schemas
from clustercost.sources.editions import (
    latest_version_path,
    new_edition,
    list_published_datasets,
)
from clustercost.sources.scans import repartition_scan
from clustercost.sources.scratch import materialize

# Maps each column name to its field name in a spot price history export.
QUOTE_FIELDS = {
    "instancetype": "InstanceType",
    "availabilityzone": "AvailabilityZone",
    "productdescription": "ProductDescription",
    "spotprice": "SpotPrice",
    "quoted_at": "Timestamp",
}
# Names of the product and quote arrays in the provider's API responses.
PRODUCT_PAGE = "PriceList"
QUOTE_PAGE = "SpotPriceHistory"

logger = logging.getLogger("clustercost")


def read_price_list(spark: SparkSession, path: str) -> DataFrame:
    """Read product documents from a Parquet table, JSON Lines or saved API response pages."""
    if files.is_parquet_path(spark, path):
        documents = spark.read.schema(schemas.to_ddl(schemas.PRICE_LIST)).parquet(path)
    else:
        page = from_json("value", f"{PRODUCT_PAGE} array<string>")[PRODUCT_PAGE]
        items = _read_json_texts(spark, path).select(
            explode(coalesce(page, array("value")))
        )
        documents = items.select(monotonically_increasing_id(), "col").toDF(
            *schemas.PRICE_LIST
        )
    return repartition_scan(documents, path, "entry_id")


def read_spot_history(spark: SparkSession, path: str) -> DataFrame:
    """Read spot quotes from Parquet, or from ``QUOTE_FIELDS`` in JSON Lines or saved API responses.

    An offer without quotes is priced at zero, so malformed input must not be treated as empty.
    Logs a warning with the number of malformed lines, and raises ``ValueError`` if a file contains
    only malformed lines.
    """
    if files.is_parquet_path(spark, path):
        return spark.read.schema(schemas.to_ddl(schemas.SPOT_QUOTES)).parquet(path)
    quote_ddl = schemas.to_ddl(
        {field: schemas.SPOT_QUOTES[name] for name, field in QUOTE_FIELDS.items()}
    )
    quote_or_page_ddl = f"{quote_ddl}, {QUOTE_PAGE} array<struct<{quote_ddl}>>"
    parsed = from_json("value", quote_or_page_ddl, {"timeZone": "UTC"})
    documents = _read_json_texts(spark, path).select("file", inline(array(parsed)))
    quotes = coalesce(QUOTE_PAGE, array(struct(*QUOTE_FIELDS.values())))
    documents = documents.select("file", quotes.alias("quotes"))
    _require_readable(documents, path)
    return documents.select(inline("quotes")).toDF(*QUOTE_FIELDS)


def _read_json_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read raw JSON as ``value`` and ``file``: one row per line, or per file if pretty-printed."""
    first_line = spark.read.text(path).first()
    is_multiline = first_line is not None and first_line.value.strip() == "{"
    raw = spark.read.text(path, wholetext=is_multiline).filter(
        col("value").rlike(r"\S")
    )
    return raw.select("value", col("_metadata.file_path").alias("file"))


def _require_readable(documents: DataFrame, path: str) -> None:
    type_field = QUOTE_FIELDS["instancetype"]
    price_field = QUOTE_FIELDS["spotprice"]
    has_quote = exists(
        "quotes", lambda q: q[type_field].isNotNull() & q[price_field].isNotNull()
    )
    # The last page of a response may be empty.
    file_counts = documents.groupBy("file").agg(
        count_if(has_quote).alias("readable"),
        count_if(~has_quote & (size("quotes") > 0)).alias("unreadable"),
    )
    valid_count, malformed_count, malformed_file = file_counts.selectExpr(
        "sum(readable)",
        "sum(unreadable)",
        "min(IF(readable = 0 AND unreadable > 0, file, NULL))",
    ).first()
    if malformed_file or valid_count == 0:
        raise ValueError(f"{malformed_file or path} holds no readable spot quote")
    if malformed_count:
        logger.warning(
            "%s: %d lines hold no readable spot quote", path, malformed_count
        )


def read_parquet_or_csv(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    """Read a Parquet or CSV table. CSV columns are matched by header, ignoring order and case."""
    if files.is_parquet_path(spark, path):
        return spark.read.schema(schemas.to_ddl(schema)).parquet(path)
    df = spark.read.csv(path, header=True)
    df = df.toDF(*(name.strip().lower() for name in df.columns))
    missing = [name for name in schema if name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df.select(
        *(col(name).try_cast(dtype).alias(name) for name, dtype in schema.items())
    )


@dataclass(frozen=True)
class PriceSources:
    """The inputs for building offers, and the product used to filter spot quotes."""

    price_list: DataFrame
    quotes: DataFrame
    regions: DataFrame
    zones: DataFrame
    product: str = SPOT_PRODUCT

    def in_regions(self, region_codes: Sequence[str]) -> "PriceSources":
        """Return a copy with ``regions`` and ``zones`` filtered to the given region codes."""
        predicate = col("region_code").isin(*region_codes)
        return replace(
            self,
            regions=self.regions.filter(predicate),
            zones=self.zones.filter(predicate),
        )


def write_price_sheet(offers: DataFrame, folder: str, region: str) -> str:
    """Publish a new version of a region's price sheet in ``folder/region``, and return its path.

    A sheet is a single CSV file with a header and 5-decimal prices. It has no id column, so rows
    are sorted by ``offer_id`` to preserve the tie-breaking order of equal offers.
    """
    sheet = (
        offers.filter(col("region_code") == region)
        .coalesce(1)
        .sortWithinPartitions("offer_id")
        .withColumns(
            {name: sheet_price(name) for name in ("ondemandprice", "spotprice")}
        )
        .select(*schemas.PRICE_SHEET)
    )
    with new_edition(offers.sparkSession, f"{folder}/{region}") as path:
        sheet.write.csv(
            path,
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return path


def write_price_sheets(offers: DataFrame, folder: str, regions: Sequence[str]) -> None:
    """Publish new price sheets for the given regions only, including those with no offers."""
    writes = [partial(write_price_sheet, offers, folder, region) for region in regions]
    run_concurrently(offers.sparkSession, *writes)


def read_price_sheet(
    spark: SparkSession, path: str, region: str = HOME_REGION
) -> DataFrame:
    """Read a region's current offers as ``schemas.OFFERS``.

    ``path`` is a folder of sheets written by ``write_price_sheets``, a single CSV sheet, or a
    Parquet table of offers for all regions.
    """
    if files.is_parquet_path(spark, path):
        return read_parquet_or_csv(spark, path, schemas.OFFERS).filter(
            col("region_code") == region
        )
    regions = list_published_datasets(spark, path)
    if not regions:
        sheet = read_parquet_or_csv(
            spark, latest_version_path(spark, path), schemas.OFFER_TERMS
        )
        return _with_offer_ids(sheet.withColumn("region_code", lit(region)))
    if region not in regions:
        raise ValueError(f"{path} has no sheet for region {region}")
    return _with_offer_ids(_read_stored_sheet(spark, path, region))


def read_price_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current offers for all regions in a folder of sheets as ``schemas.OFFERS``."""
    sheets = [
        _read_stored_sheet(spark, folder, code)
        for code in list_published_datasets(spark, folder)
    ]
    if not sheets:
        return spark.createDataFrame([], schemas.to_ddl(schemas.OFFERS))
    return _with_offer_ids(union_by_name(*sheets))


def _read_stored_sheet(spark: SparkSession, folder: str, region: str) -> DataFrame:
    path = latest_version_path(spark, f"{folder}/{region}")
    sheet = spark.read.csv(path, schemas.to_ddl(schemas.PRICE_SHEET), header=True)
    return sheet.withColumn("region_code", lit(region))


def _with_offer_ids(sheet: DataFrame) -> DataFrame:
    """Add ``offer_id`` in row order. Such ids must be materialized before a stream can join them."""
    numbered = sheet.withColumn("offer_id", monotonically_increasing_id())
    return materialize(numbered.select(*schemas.OFFERS), "sheet")
