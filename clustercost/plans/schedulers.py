"""Registry of schedulers with supported accounting log formats."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clustercost.operators import normalize
from clustercost.sources import logs


@dataclass(frozen=True)
class Scheduler:
    """A scheduler's ``read(spark, path, stream)`` and ``normalize(raw, extra_keys)`` functions."""

    name: str
    read: Callable[..., DataFrame]
    normalize: Callable[..., DataFrame]


SCHEDULERS = (
    Scheduler("torque", logs.read_torque_log, normalize.normalize_torque),
    Scheduler("sge", logs.read_sge_log, normalize.normalize_sge),
    Scheduler("slurm", logs.read_slurm_sacct, normalize.normalize_slurm),
)


def get_scheduler(name: str) -> Scheduler:
    """Look up a scheduler by name (case-insensitive)."""
    for scheduler in SCHEDULERS:
        if scheduler.name == name.lower():
            return scheduler
    supported_names = ", ".join(scheduler.name for scheduler in SCHEDULERS)
    raise ValueError(f"unknown scheduler {name!r}; expected one of {supported_names}")
