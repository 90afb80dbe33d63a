"""Match jobs to offers with enough capacity using an equi-join, for a catalog of any size.

An offer fits a job if it has at least the job's CPUs and memory and, for a GPU job, is a GPU type.
Nulls never match. The distinct offer capacities bucket job requirements into grid cells, and all
jobs in a cell match the same offers. Offer selection therefore runs once per cell, on a table that
doesn't grow with the number of jobs. Each job's cell is found by binary search and used as the join
key. This avoids a cross join of jobs and offers, and jobs may be a streaming DataFrame.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit, sequence, when

from clustercost.functions.instances import is_gpu_type
from clustercost.operators.lookups import broadcast_if_few_rows, join_bounded

CELL_COLUMN = "size_cell"

# Above this grid size, scanning jobs for occupied cells is cheaper than exploding offers to all cells.
CELLS_WORTH_A_SCAN = 20_000

# Maps each offer capacity column to the job requirement column it must satisfy.
_REQUIREMENT_BY_CAPACITY = {"vcpu": "num_cpus", "memory": "mem_gb"}


@dataclass(frozen=True)
class SizeCells:
    """Jobs keyed by ``CELL_COLUMN``, and offers exploded to one row per cell they fit."""

    jobs: DataFrame
    offers: DataFrame
    grid_size: int

    def lookup(self, cell_table: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with one row per cell, if the grid is small enough."""
        return broadcast_if_few_rows(cell_table, self.grid_size)

    def attach(
        self, cell_table: DataFrame, how: str = "inner", rows_per_cell: int = 1
    ) -> DataFrame:
        """Join the jobs to ``cell_table`` on the cell key."""
        max_rows = self.grid_size * rows_per_cell
        return join_bounded(self.jobs, cell_table, [CELL_COLUMN], max_rows, how).drop(
            CELL_COLUMN
        )


def build_size_cells(jobs: DataFrame, offers: DataFrame) -> SizeCells:
    """Bucket jobs by ``num_cpus``, ``mem_gb`` and ``num_gpus``, and match offers to each cell."""
    offers, levels = _get_offers_and_levels(offers)
    bucketed_jobs = _with_cell(jobs, levels)
    num_memory_levels = len(levels["memory"])
    grid_size = 2 * math.prod(map(len, levels.values()))
    exploded_offers = _explode_by_cpu_level(offers, levels["vcpu"])
    first_cell = col("_column") * num_memory_levels
    last_cell = first_cell + expr(_level_index_sql("memory", levels["memory"]))
    if jobs.isStreaming or grid_size <= CELLS_WORTH_A_SCAN:
        cell_offers = exploded_offers.withColumn(
            CELL_COLUMN, explode(sequence(first_cell, last_cell))
        )
    else:
        occupied_cells = bucketed_jobs.selectExpr(
            CELL_COLUMN, f"{CELL_COLUMN} div {num_memory_levels} AS _column"
        ).distinct()
        cell_offers = exploded_offers.withColumn("_last", last_cell).join(
            occupied_cells, "_column"
        )
        cell_offers = cell_offers.filter(
            col(CELL_COLUMN).between(first_cell, col("_last"))
        )
    return SizeCells(bucketed_jobs, cell_offers.drop("_column", "_last"), grid_size)


def join_first_fit(
    jobs: DataFrame, offers: DataFrame, order: Sequence[str], how: str
) -> DataFrame:
    """Join each job to the first offer that fits it, with offers sorted by the ``order`` columns.

    For a given GPU flag and CPU level, an offer can be the first fit only if it has more memory
    than all preceding offers. These offers define non-overlapping memory ranges, and each job
    joins to the range that contains its memory requirement.
    """
    offers, levels = _get_offers_and_levels(offers)
    preceding_window = (
        Window.partitionBy(CELL_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    memory_ranges = (
        _explode_by_cpu_level(offers, levels["vcpu"])
        .withColumnRenamed("_column", CELL_COLUMN)
        .withColumns(
            {"_above": F.max("memory").over(preceding_window), "_up_to": col("memory")}
        )
        .filter("_above IS NULL OR _above < _up_to")
    )
    # Without coalesce, Spark would infer a filter on mem_gb and re-parse records to evaluate it.
    in_range = expr(
        "coalesce(mem_gb <= _up_to, false) AND coalesce(_above < mem_gb, true)"
    )
    bucketed_jobs = _with_cell(jobs, {"vcpu": levels["vcpu"]})
    max_ranges = 2 * math.prod(map(len, levels.values()))
    matched = join_bounded(
        bucketed_jobs, memory_ranges, [CELL_COLUMN], max_ranges, how, in_range
    )
    return matched.drop(CELL_COLUMN, "_above", "_up_to")


def _get_offers_and_levels(offers: DataFrame) -> tuple[DataFrame, dict[str, list[int]]]:
    """Return offers with non-null capacities and each capacity's sorted distinct values (levels)."""
    valid_offers = offers.dropna(subset=list(_REQUIREMENT_BY_CAPACITY))
    distinct_levels = valid_offers.agg(
        *map(collect_set, _REQUIREMENT_BY_CAPACITY)
    ).first()
    return valid_offers, {
        capacity: sorted(levels or [0])
        for capacity, levels in zip(_REQUIREMENT_BY_CAPACITY, distinct_levels)
    }


def _explode_by_cpu_level(offers: DataFrame, cpu_levels: list[int]) -> DataFrame:
    """Explode offers to one row per (GPU flag, CPU level) they satisfy, indexed by ``_column``."""
    gpu_flags = when(is_gpu_type(col("instancetype")), lit([0, 1])).otherwise(lit([0]))
    first_index = col("_gpu") * len(cpu_levels)
    grid_indices = sequence(
        first_index, first_index + expr(_level_index_sql("vcpu", cpu_levels))
    )
    flagged_offers = offers.withColumn("_gpu", explode(gpu_flags))
    return flagged_offers.withColumn("_column", explode(grid_indices)).drop("_gpu")


def _with_cell(jobs: DataFrame, levels: dict[str, list[int]]) -> DataFrame:
    """Add each job's cell ID from its GPU flag and smallest sufficient levels, or -1 if none fit."""
    cell_sql = "IF(num_gpus > 0, 1L, 0L)"
    bounds_checks = ["num_gpus >= 0"]
    search_steps = {}
    for capacity, bounds in levels.items():
        requirement, index_sql, num_steps = (
            _REQUIREMENT_BY_CAPACITY[capacity],
            "0",
            (len(bounds) - 1).bit_length(),
        )
        padded_bounds = _array_literal_sql(
            bounds + bounds[-1:] * (2**num_steps - len(bounds))
        )
        for step in (2**power for power in reversed(range(num_steps))):
            step_col = f"_{capacity}_place_{step}"
            search_steps[step_col] = (
                f"{index_sql} + IF({requirement} > {padded_bounds}[{index_sql} + {step - 1}], {step}, 0)"
            )
            index_sql = step_col
        cell_sql = f"({cell_sql}) * {len(bounds)} + {index_sql}"
        bounds_checks.append(f"{requirement} <= {bounds[-1]}")
    binary_search_exprs = (
        f"{sql} AS {step_col}" for step_col, sql in search_steps.items()
    )
    cell_id_expr = f"IF({' AND '.join(bounds_checks)}, {cell_sql}, -1) AS {CELL_COLUMN}"
    return jobs.selectExpr("*", *binary_search_exprs, cell_id_expr).drop(*search_steps)


def _level_index_sql(capacity: str, levels: list[int]) -> str:
    return f"array_position({_array_literal_sql(levels)}, {capacity}) - 1"


def _array_literal_sql(levels: list[int]) -> str:
    return f"array({', '.join(f'{level}L' for level in levels)})"
