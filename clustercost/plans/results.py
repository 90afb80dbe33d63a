"""Batch job results and metrics collection."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

logger = logging.getLogger("clustercost")


@dataclass(frozen=True)
class JobResult:
    """A job's output table, read back from storage, and its reported metrics."""

    table: DataFrame
    report: dict[str, Any]


def finish(job: str, table: DataFrame, **metrics: Any) -> JobResult:
    """Log a job's metrics and return them with its output table."""
    logger.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return JobResult(table, metrics)


class ObservedMetrics:
    """Aggregate metrics collected during the first action on ``rows``, avoiding an extra scan."""

    def __init__(self, df: DataFrame, **aggregates: Column):
        metric_columns = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()
        self._own_pass = df.agg(*metric_columns)
        self.rows = df.observe(self._observation, *metric_columns)

    def figures(self) -> dict[str, Any]:
        """Return the metrics by name. Call this only after an action on ``rows``."""
        # Spark drops the observation when it prunes a plan with an empty result. In that case,
        # fall back to a separate aggregation.
        if self._observation._jo.getRow().size():
            return self._observation.get
        return self._own_pass.first().asDict()
