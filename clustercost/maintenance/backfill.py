"""Backfill late and resent lines into a date-partitioned table of deduplicated end records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from clustercost.functions.times import parse_record_timestamp, utc_date
from clustercost.operators.joins import union_by_name, join_null_safe
from clustercost.operators.records import RECORD_DEDUP_KEY, end_records, with_digest
from clustercost.operators.staging import with_pushdown_barrier
from clustercost.sources.jobs import write_partitioned
from clustercost.sources.scratch import materialize

_RECORD_COLUMNS = (*RECORD_DEDUP_KEY, "col3", "record_date")


def get_dated_end_records(raw_df: DataFrame) -> DataFrame:
    """Return the end records that have a valid timestamp, with their ``record_date``."""
    dated_df = with_pushdown_barrier(
        end_records(raw_df), record_date=utc_date(parse_record_timestamp(col("col0")))
    )
    return with_digest(dated_df.filter(isnotnull("record_date")))


def is_late() -> Column:
    """Return whether a ``get_dated_end_records`` row arrived in a later day's log file."""
    return col("log_date") > col("record_date")


def create_record_table(records: DataFrame, path: str) -> None:
    """Write deduplicated ``get_dated_end_records`` rows to a new table, partitioned by date."""
    write_partitioned(
        records.select(*_RECORD_COLUMNS).distinct(), path, ["record_date"]
    )


def backfill_records(late_df: DataFrame, path: str) -> DataFrame:
    """Append missing ``get_dated_end_records`` rows and return row counts per affected date.

    Only the affected partitions are read. Writes are append-only, so no file is ever rewritten,
    and an interrupted run can be completed by rerunning it.
    """
    late_df = materialize(late_df.select(*_RECORD_COLUMNS), "late-lines")
    affected_dates = [
        row.record_date for row in late_df.select("record_date").distinct().collect()
    ]

    def read_affected_partitions() -> DataFrame:
        table = late_df.sparkSession.read.schema(late_df.schema).parquet(path)
        return table.filter(col("record_date").isin(affected_dates))

    existing_df = read_affected_partitions()
    existing_keys = existing_df.select(*RECORD_DEDUP_KEY)
    missing_df = join_null_safe(
        late_df.distinct(), existing_keys, RECORD_DEDUP_KEY, "left_anti"
    )
    new_df = materialize(missing_df, "new-records")
    if not new_df.isEmpty():
        write_partitioned(new_df, path, ["record_date"], append=True)
    # A DataFrame's file listing is fixed at creation, so the append doesn't affect ``existing_df``.
    return _count_by_day(
        late_lines=late_df,
        records_before=existing_df,
        records_added=new_df,
        records_after=read_affected_partitions(),
    )


def _count_by_day(**tables: DataFrame) -> DataFrame:
    tagged_dfs = (
        df.select("record_date", lit(1).alias(name)) for name, df in tables.items()
    )
    counts = (count(name).alias(name) for name in tables)
    return union_by_name(*tagged_dfs).groupBy("record_date").agg(*counts)
