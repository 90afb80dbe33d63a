"""Parse scheduler durations, memory sizes and states, and derive metrics from the jobs table."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    concat,
    floor,
    left,
    length,
    lit,
    signum,
    split,
    substring_index,
    try_multiply,
    when,
)

from clustercost.functions.numbers import extract_full_match_group, parse_decimal
from clustercost.functions.times import DAY, HOUR

# Slurm states of jobs that have not ended yet.
UNFINISHED_STATES = ("PENDING", "RUNNING", "SUSPENDED", "REQUEUED", "RESIZING")

_GB_PER_KB = Decimal("0.000001")
_SECONDS_TYPE = "decimal(31,12)"
_CLOCK_FIELD_PATTERN = r"([0-9]++(?:\.[0-9]{1,12})?)[0-9]*+"
_STRICT_CLOCK_PATTERN = r"([0-9]{1,9}):([0-9]{2}):([0-9]{2})"
_ELAPSED_PATTERN = r"(?:([0-9]+)-)?([0-9]{2}):([0-9]{2}):([0-9]{2})"


def parse_clock_seconds(text: Column) -> Column:
    """Parse ``[[hours:]minutes:]seconds`` to whole seconds; 0 if absent, null if malformed.

    Fields may be fractional. Any field to the left of the hours is ignored.
    """
    fields = split(concat(lit("0:0:"), when(text != "", text).otherwise("0")), ":")

    def accumulate_field(acc: Column, field: Column) -> Column:
        return (
            acc * 60
            + extract_full_match_group(field, _CLOCK_FIELD_PATTERN, 1).try_cast(
                _SECONDS_TYPE
            )
        ).try_cast(_SECONDS_TYPE)

    return aggregate(
        F.slice(fields, -3, 3), lit(0).cast(_SECONDS_TYPE), accumulate_field
    ).try_cast("bigint")


def parse_strict_clock_seconds(text: Column) -> Column:
    """Parse ``hours:MM:SS`` to seconds; null for any other format."""
    hours, minutes, seconds = (
        extract_full_match_group(text, _STRICT_CLOCK_PATTERN, group).try_cast("bigint")
        for group in (1, 2, 3)
    )
    return hours * HOUR + minutes * 60 + seconds


def parse_elapsed_seconds(text: Column) -> Column:
    """Parse Slurm's ``[D-]HH:MM:SS`` to seconds; null for any other format."""
    days = concat(
        lit("0"), extract_full_match_group(text, _ELAPSED_PATTERN, 1)
    ).try_cast("decimal(19,0)")
    hours, minutes, seconds = (
        extract_full_match_group(text, _ELAPSED_PATTERN, group).try_cast("int")
        for group in (2, 3, 4)
    )
    return (days * DAY + (hours * HOUR + minutes * 60 + seconds)).try_cast("bigint")


def parse_memory_gb(text: Column) -> Column:
    """Parse a size like ``53305348kb`` to gigabytes, rounded up; 1 if absent, null if malformed.

    The two-character unit suffix is ignored and the value is always treated as kilobytes.
    """
    kilobytes = parse_decimal(left(text, length(text) - 2), "decimal(38,12)")
    gigabytes = ceil(ceil(kilobytes) * _GB_PER_KB).try_cast("bigint")
    return when(text != "", gigabytes).otherwise(1)


def rounded_hours(seconds: Column) -> Column:
    """Convert seconds to hours, rounded half up to 3 places. Scaling first keeps ties exact."""
    thousandths = floor(F.abs(seconds.cast("double")) * 1000 / HOUR + 0.5)
    return (thousandths * signum(seconds).cast("int") / 1000).cast("float")


def normalize_slurm_state(job_state: Column) -> Column:
    """Strip the suffix from a Slurm state: ``CANCELLED by 5012`` becomes ``CANCELLED``."""
    return substring_index(job_state, " ", 1)


def is_terminal_slurm_state(job_state: Column) -> Column:
    """Check whether a Slurm state is non-null and terminal."""
    return job_state.isNotNull() & ~normalize_slurm_state(job_state).isin(
        *UNFINISHED_STATES
    )


def core_secs() -> Column:
    """Return the core-seconds that a job reserved."""
    return try_multiply("num_cores", "walltime_secs")


def has_run_times() -> Column:
    """Check whether a job's start and end times form a valid, non-empty interval."""
    return (col("start_time") > 0) & (col("start_time") < col("end_time"))


def has_wait() -> Column:
    """Check whether a job's queue and start times form a valid interval, possibly of 0 seconds."""
    return (col("queued_time") > 0) & (col("queued_time") <= col("start_time"))


def wait_secs() -> Column:
    """Return a job's queue wait time in seconds."""
    return col("start_time") - col("queued_time")
