"""Tests that blockwise running aggregates match standard window functions over entire groups."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from clustercost.operators import running
from tests import building
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(2)
    positions = [-(2**63), 2**63 - 1, *range(-100, 100)]
    records = (
        {
            "key": rng.choice(["hot", "hot", "", None]),
            "at": position,
            "n": rng.choice([None, -1, 5]),
        }
        for position in positions
    )
    return building.table(
        spark, {"key": "string", "at": "bigint", "n": "bigint"}, records
    )


@pytest.mark.parametrize("blocks", ["one", "tens", "magnitudes"])
def test_running_aggregates_are_independent_of_block_strategy(rows, blocks):
    block_exprs = {
        "one": lit(0),
        "tens": floor(col("at") / 10),
        "magnitudes": running.log_scale_block("at"),
    }
    actual = running.with_running_aggregates(
        rows,
        ["key"],
        "at",
        block_exprs[blocks],
        so_far=running.running_through_current(F.sum, "n"),
        previous=running.running_before_current(F.max, "at"),
        rest=running.running_from_current(F.sum, "n"),
        following=running.running_after_current(F.min, "at"),
    )
    window = Window.partitionBy("key").orderBy("at")
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    expected = rows.select(
        "*",
        F.sum("n").over(window.rowsBetween(frame_start, 0)),
        F.max("at").over(window.rowsBetween(frame_start, -1)),
        F.sum("n").over(window.rowsBetween(0, frame_end)),
        F.min("at").over(window.rowsBetween(1, frame_end)),
    )
    assert_same_rows(actual, collect_rows(expected))


def test_quantile_blocks_split_skewed_key(rows):
    blocked_df = running.with_quantile_blocks(rows, ["key", "at"], blocks=10)
    assert (
        max(size for _, size in collect_rows(blocked_df.groupBy("block").count())) <= 30
    )
