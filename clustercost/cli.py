"""Command-line interface. Each command is a function whose parameters become its options."""

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clustercost import registry
from clustercost.defaults import HOME_REGION, HOME_ZONE, SETTING_PREFIX, SPOT_PRODUCT
from clustercost.maintenance import backfill as late_records
from clustercost.maintenance import jobs as job_tables
from clustercost.maintenance import periods
from clustercost.maintenance import prices as repricing
from clustercost.models import outcomes
from clustercost.operators.offers import build_offers
from clustercost.operators.quotes import get_valid_quotes
from clustercost.plans.estimate import run_estimate, run_estimate_of_logs
from clustercost.plans.normalize import run_normalize
from clustercost.plans.pricing import resolve_region_codes, run_pricing
from clustercost.plans.workflow import run_workflow
from clustercost.quality.logs import run_quarantine
from clustercost.session import build_session
from clustercost.sources import catalog, files, schemas
from clustercost.sources.jobs import conform_to_schema, read_jobs
from clustercost.sources.logs import read_slurm_sacct, read_torque_log
from clustercost.sources.prices import (
    read_parquet_or_csv,
    read_price_sheet,
    read_spot_history,
)
from clustercost.sources.tables import read_price_sources
from clustercost.streaming import jobs as job_streams
from clustercost.streaming import logs as log_streams
from clustercost.streaming.quotes import stream_latest_quotes
from clustercost.streaming.runner import StreamFolders

PLAIN_STREAMS = {
    "dedupe-lines": log_streams.stream_dedupe_lines,
    "pair-starts-ends": log_streams.stream_pair_starts_ends,
    "open-jobs": log_streams.stream_open_jobs,
    "failure-bursts": job_streams.stream_failure_bursts,
}
PRICED_STREAMS = {
    "estimates": job_streams.estimate_new_jobs,
    "log-estimates": log_streams.stream_log_estimates,
    "hourly-cost": job_streams.stream_hourly_cost,
    "budget-alerts": job_streams.stream_budget_alerts,
}

PlainStream = Literal[tuple(PLAIN_STREAMS)]
PricedStream = Literal[tuple(PRICED_STREAMS)]
Outcome = Literal[tuple(outcomes.OUTCOMES)]

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    """Register a CLI command. If it returns a DataFrame, the first rows are shown."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def workflow(
    spark: SparkSession,
    customer: str,
    scheduler: str,
    logs: str,
    region: str,
    prices: str,
    output: str,
    product: str = SPOT_PRODUCT,
    keep_unmatched: bool = False,
    require_spot: bool = False,
) -> None:
    """Build a queryable estimate from a customer's raw logs and a directory of price tables."""
    sources = read_price_sources(spark, prices, product)
    run_workflow(
        spark,
        customer,
        scheduler,
        logs,
        region,
        sources,
        output,
        keep_unmatched,
        require_spot,
    )


@command
def normalize(
    spark: SparkSession,
    scheduler: str,
    logs: str,
    output: str,
    extra_keys: list[str] | None = None,
    long_names: bool = False,
    append: bool = False,
) -> None:
    """Normalize a scheduler log into a date-partitioned table of finished jobs."""
    run_normalize(spark, scheduler, logs, output, extra_keys, long_names, append)


@command
def build_pricing(
    spark: SparkSession,
    prices: str,
    sheets: str,
    regions: list[str] | None = None,
    product: str = SPOT_PRODUCT,
) -> None:
    """Build regional price sheets from a directory of price tables."""
    run_pricing(read_price_sources(spark, prices, product), sheets, regions)


@command
def estimate(
    spark: SparkSession,
    jobs: str,
    sheets: str,
    output: str,
    region: str = HOME_REGION,
    keep_unmatched: bool = False,
    require_spot: bool = False,
) -> None:
    """Estimate costs for a jobs table using a region's price sheet."""
    run_estimate(spark, jobs, sheets, output, region, keep_unmatched, require_spot)


@command
def estimate_logs(
    spark: SparkSession,
    sheets: str,
    output: str,
    torque: str = "",
    sge: str = "",
    slurm: str = "",
    region: str = HOME_REGION,
    require_spot: bool = False,
    extra_keys: list[str] | None = None,
) -> None:
    """Build a single cost estimate table from the logs of multiple schedulers."""
    log_paths = {"torque": torque, "sge": sge, "slurm": slurm}
    logs = {scheduler: path for scheduler, path in log_paths.items() if path}
    run_estimate_of_logs(spark, logs, sheets, output, region, require_spot, extra_keys)


@command
def register(
    spark: SparkSession,
    customer: str,
    scheduler: str,
    home: str,
    logs: str,
    sheet: str,
    jobs: str,
    estimate: str,
) -> DataFrame:
    """Register a customer's logs, price sheet, jobs and estimate as catalog tables."""
    folders = catalog.CustomerFolders(home, logs, sheet, jobs, estimate)
    database = catalog.register_tables(spark, customer, scheduler, folders)
    return catalog.describe_tables(spark, database)


@command
def quarantine(spark: SparkSession, logs: str, output: str) -> None:
    """Split a Torque log into a clean table and a table of rejected lines."""
    run_quarantine(read_torque_log(spark, logs), output)


@command
def ingest(
    spark: SparkSession,
    scheduler: str,
    source: str,
    output: str,
    checkpoint: str,
    extra_keys: list[str] | None = None,
) -> None:
    """Append jobs from new log files to a jobs table."""
    keys = log_streams.EXTRA_KEYS if extra_keys is None else extra_keys
    log_streams.ingest_new_logs(
        spark, scheduler, StreamFolders(source, output, checkpoint), keys
    )


@command
def stream(
    spark: SparkSession, job: PlainStream, source: str, output: str, checkpoint: str
) -> DataFrame:
    """Run a streaming job on new log or job files."""
    return PLAIN_STREAMS[job](spark, StreamFolders(source, output, checkpoint))


@command
def stream_costs(
    spark: SparkSession,
    job: PricedStream,
    source: str,
    sheets: str,
    output: str,
    checkpoint: str,
    region: str = HOME_REGION,
) -> DataFrame:
    """Run a streaming cost job on new files using the current price sheet."""
    offers = read_price_sheet(spark, sheets, region)
    return PRICED_STREAMS[job](offers, StreamFolders(source, output, checkpoint))


@command
def stream_quotes(
    spark: SparkSession,
    source: str,
    zones: str,
    output: str,
    checkpoint: str,
    product: str = SPOT_PRODUCT,
) -> DataFrame:
    """Update the table of current spot prices from new quotes."""
    zones_df = read_parquet_or_csv(spark, zones, schemas.CLOUD_ZONES)
    return stream_latest_quotes(
        zones_df, StreamFolders(source, output, checkpoint), product
    )


@command
def upsert_runs(spark: SparkSession, jobs: str, table: str, load_id: str) -> DataFrame:
    """Upsert a batch of job records, keeping the latest run of each job."""
    return job_tables.upsert_latest_runs(read_jobs(spark, jobs), table, load_id)


@command
def merge_slurm(
    spark: SparkSession, exports: str, table: str, load_id: str
) -> DataFrame:
    """Merge Slurm exports into the table of each job's last known state."""
    return job_tables.merge_slurm_exports(
        read_slurm_sacct(spark, exports), table, load_id
    )


@command
def merge_quotes(
    spark: SparkSession,
    quotes: str,
    table: str,
    load_id: str,
    product: str = SPOT_PRODUCT,
) -> DataFrame:
    """Merge a batch of spot quotes into the price period history."""
    valid_quotes = get_valid_quotes(read_spot_history(spark, quotes), product)
    return periods.merge_price_periods(valid_quotes, table, load_id)


@command
def backfill(spark: SparkSession, logs: str, table: str) -> DataFrame:
    """Backfill a log's job end records into a date-partitioned table, creating it if missing."""
    records = late_records.get_dated_end_records(read_torque_log(spark, logs))
    if not files.exists(spark, table):
        late_records.create_record_table(records.filter(~late_records.is_late()), table)
        records = records.filter(late_records.is_late())
    return late_records.backfill_records(records, table)


@command
def refresh_prices(
    spark: SparkSession,
    prices: str,
    sheets: str,
    change_log: str,
    regions: list[str] | None = None,
    product: str = SPOT_PRODUCT,
) -> DataFrame:
    """Update the price sheets that have changed, and log the changes."""
    sources = read_price_sources(spark, prices, product)
    region_codes = resolve_region_codes(sources.regions, regions)
    latest_offers = build_offers(sources.in_regions(region_codes))
    return repricing.refresh_price_sheets(
        latest_offers, sheets, change_log, region_codes
    )


@command
def reprice(
    spark: SparkSession,
    jobs: str,
    sheets: str,
    table: str,
    load_id: str,
    region: str = HOME_REGION,
) -> DataFrame:
    """Reprice a stored estimate using the current price sheet."""
    offers = read_price_sheet(spark, sheets, region)
    return repricing.reprice_estimate(read_jobs(spark, jobs), offers, table, load_id)


@command
def train(
    spark: SparkSession, outcome: Outcome, jobs: str, cutoff: str, model: str
) -> None:
    """Train an outcome model on jobs before a UTC cutoff date and evaluate it on later jobs."""
    cutoff_time = datetime.datetime.fromisoformat(cutoff).replace(tzinfo=datetime.UTC)
    history = conform_to_schema(read_jobs(spark, jobs), schemas.JOB_HISTORY)
    outcomes.run_backtest(
        history, outcomes.OUTCOMES[outcome], int(cutoff_time.timestamp()), model
    )


@command
def predict(
    spark: SparkSession, outcome: Outcome, jobs: str, model: str, output: str
) -> None:
    """Score every job with a saved model and write the predictions."""
    jobs_df = conform_to_schema(read_jobs(spark, jobs), schemas.JOB_HISTORY)
    outcomes.predict(jobs_df, outcomes.OUTCOMES[outcome], model).write.parquet(output)


@command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str = "",
    region: str = HOME_REGION,
    zone: str = HOME_ZONE,
    product: str = SPOT_PRODUCT,
) -> DataFrame | None:
    """Run a named query over a data directory, and show its result or write it as Parquet."""
    queries = registry.get_all_queries()
    if name not in queries:
        raise ValueError(f"unknown query {name!r}; the list command names them all")
    for setting, value in {"region": region, "zone": zone, "product": product}.items():
        spark.conf.set(SETTING_PREFIX + setting, value)
    result = queries[name](spark, data)
    return result.write.parquet(output) if output else result


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    required = parameter.default is parameter.empty
    kwargs = {"required": True} if required else {"default": parameter.default}
    if parameter.annotation is bool:
        kwargs["action"] = "store_true"
    elif parameter.annotation == list[str] | None:
        kwargs["nargs"] = "*"
    elif typing.get_origin(parameter.annotation) is Literal:
        kwargs["choices"] = typing.get_args(parameter.annotation)
    if not required and parameter.default:
        kwargs["help"] = "default: %(default)s"
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "clustercost", description="Price cluster jobs in the cloud."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
    subparsers.add_parser("list", help="Name the queries and say what each is for.")
    return parser


def _list_queries() -> None:
    for package in registry.PACKAGES:
        print(package)
        for name, function in registry.get_package_queries(package).items():
            print(f"  {name:<28} {function.__doc__}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid arguments or inputs, print an error and exit with status 2."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    name = options.pop("command")
    if name == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clustercost").setLevel(logging.INFO)
    try:
        result = COMMANDS[name](build_session(f"clustercost {name}"), **options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
    if result is not None:
        result.show()
