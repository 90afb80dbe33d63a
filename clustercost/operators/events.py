"""Parse four-field log records into timestamped job lifecycle events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, isnotnull, lit, pmod

from clustercost.functions.numbers import floor_div
from clustercost.functions.times import parse_record_timestamp
from clustercost.operators.staging import with_pushdown_barrier

# Tie-break order within the same second: queued, requeued, started, deleted, aborted, ended.
EVENT_ORDER = ("Q", "R", "S", "D", "A", "E")

JOB_KEY = ("cluster_name", "source_job_id")


def parse_job_events(raw: DataFrame) -> DataFrame:
    """Return records with a job id, a known ``event`` type and a valid time (epoch ``second``)."""
    known_events = raw.filter(col("col1").isin(*EVENT_ORDER) & (col("col2") != ""))
    return (
        with_pushdown_barrier(known_events, second=parse_record_timestamp(col("col0")))
        .filter(isnotnull("second"))
        .withColumnsRenamed({"col1": "event", "col2": "source_job_id"})
        .select("line_id", *JOB_KEY, "event", "second")
    )


def event_sort_key() -> Column:
    """Build a numeric key ordered by time, then event type, so ``max`` finds the latest event."""
    event_index = array_position(lit(list(EVENT_ORDER)), col("event")) - 1
    return col("second") * len(EVENT_ORDER) + event_index


def second_from_sort_key(sort_key: Column) -> Column:
    """Extract the epoch second from an ``event_sort_key``."""
    return floor_div(sort_key, len(EVENT_ORDER))


def event_from_sort_key(sort_key: Column) -> Column:
    """Extract the event type from an ``event_sort_key``."""
    return get(
        lit(list(EVENT_ORDER)), pmod(sort_key, lit(len(EVENT_ORDER))).cast("int")
    )
