"""Read input tables from a data directory. Each is a file or directory named ``<table>.parquet``.

The workflow's output directory is also a valid data directory: its jobs are read as
``job_history`` and its price sheets as ``offers``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clustercost.defaults import session_market
from clustercost.sources import files, prices, schemas
from clustercost.sources.editions import latest_version_path
from clustercost.sources.scans import repartition_scan

WORKFLOW_FOLDERS = {"job_history": "jobs", "offers": "pricing"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``schemas.TABLES`` with its declared schema."""
    path = table_path(data_dir, name)
    if name in WORKFLOW_FOLDERS and not files.exists(spark, path):
        workflow_dir = f"{data_dir}/{WORKFLOW_FOLDERS[name]}"
        if not files.exists(spark, workflow_dir):
            raise FileNotFoundError(f"there is neither {path} nor {workflow_dir}")
        if name == "offers":
            return prices.read_price_sheets(spark, workflow_dir)
        path = latest_version_path(spark, workflow_dir)
    return spark.read.schema(schemas.to_ddl(schemas.TABLES[name])).parquet(path)


def read_table_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a log or the price list, repartitioning if needed to parallelize parsing."""
    df = read_table(spark, data_dir, name)
    return repartition_scan(df, table_path(data_dir, name), unique_id=df.columns[0])


def read_region_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored offers for the session's region."""
    offers = read_table(spark, data_dir, "offers")
    return offers.filter(col("region_code") == session_market(spark).region)


def read_jobs_and_offers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the inputs of an estimate: the job history and the offers for the session's region."""
    return read_table(spark, data_dir, "job_history"), read_region_offers(
        spark, data_dir
    )


def read_price_sources(
    spark: SparkSession, data_dir: str, product: str | None = None
) -> prices.PriceSources:
    """Read the four price tables from Parquet, falling back to JSON or CSV exports."""

    def resolve_path(name: str, fallback_ext: str) -> str:
        path = table_path(data_dir, name)
        return (
            path if files.exists(spark, path) else f"{data_dir}/{name}.{fallback_ext}"
        )

    return prices.PriceSources(
        price_list=prices.read_price_list(spark, resolve_path("price_list", "json")),
        quotes=prices.read_spot_history(spark, resolve_path("spot_quotes", "json")),
        regions=prices.read_parquet_or_csv(
            spark, resolve_path("cloud_regions", "csv"), schemas.CLOUD_REGIONS
        ),
        zones=prices.read_parquet_or_csv(
            spark, resolve_path("cloud_zones", "csv"), schemas.CLOUD_ZONES
        ),
        product=product or session_market(spark).product,
    )
