"""Tests for dependency graph traversals, including workflows too large for a single task."""

import random

import pandas as pd
import pyarrow.parquet
import pytest

from clustercost.definitions import load_definition
from clustercost.dependencies import slices, traversals, workflows
from clustercost.sources import schemas
from clustercost.sources.tables import read_table, table_path
from tests import awkward_tables, building
from tests.comparing import assert_matches_sql, assert_same_rows

# Parent IDs by job: a chain with a diamond, a fan-out, a cycle, and a separate two-node component.
PARENTS = {
    1: [],
    2: [1],
    3: [1, 1, 3],
    4: [2, 3, 99],
    5: [4, 6],
    6: [5],
    **{job: [2] for job in range(7, 14)},
    20: [],
    21: [20],
}
FAILED = {1, 5, 7, 20}


@pytest.fixture(scope="module")
def graph_data(tmp_path_factory):
    data_dir = awkward_tables.write_input_tables(str(tmp_path_factory.mktemp("graph")))
    jobs = [
        {
            "id": 100 - job,
            "cluster_name": "tarn",
            "source_job_id": str(job),
            "depend": ":".join(["afterok", *map(str, parents)]),
            "exit_status": int(job in FAILED),
            "end_time": job,
            "walltime_secs": job % 4,
            "num_cores": 2,
        }
        for job, parents in PARENTS.items()
    ]
    table = building.arrow_table(jobs, schemas.JOB_HISTORY)
    pyarrow.parquet.write_table(table, table_path(data_dir, "job_history"))
    return data_dir


@pytest.mark.parametrize(
    "name", ["dependency_workflows", "critical_paths", "failure_blast_radius"]
)
def test_workflow_exceeding_task_limit_matches_reference_sql(spark, graph_data, name):
    history = read_table(spark, graph_data, "job_history")
    report = getattr(workflows, name)(history, links_per_task=6)
    assert_matches_sql(report, load_definition(name), graph_data)


def make_edges(pairs, failed_ids) -> pd.DataFrame:
    edges = pd.DataFrame(pairs, columns=["parent", "child"])
    flags = {
        f"{column}_failed": edges[column].isin(failed_ids)
        for column in ("parent", "child")
    }
    return edges.assign(child_core_secs=edges["child"], **flags)


@pytest.mark.parametrize("seed", range(10))
def test_blast_radii_match_reference_bfs(seed):
    rng = random.Random(seed)
    pairs = sorted({tuple(rng.sample(range(30), 2)) for _ in range(35)})
    failed = set(rng.sample(range(30), 10))
    expected = set()
    children_of_failed = {child for parent, child in pairs if parent in failed}
    for root in failed.intersection(parent for parent, _ in pairs) - children_of_failed:
        distances = {root: 0}
        for depth in range(30):
            for parent, child in pairs:
                if distances.get(parent) == depth:
                    distances.setdefault(child, depth + 1)
        descendants = distances.keys() - {root}
        expected.add(
            (
                root,
                len(descendants),
                len(descendants & failed),
                max(distances.values()),
                sum(descendants),
            )
        )
    radii = traversals.blast_radii(make_edges(pairs, failed))
    assert set(radii.itertuples(index=False, name=None)) == expected


def test_blast_radii_scale_to_long_chain_with_many_failures():
    chain = [(job, job + 1) for job in range(100_000)]
    radii = traversals.blast_radii(make_edges(chain, range(0, 100_000, 2)))
    assert len(radii) == 50_000
    assert (radii["descendants"] == 100_000 - radii["id"]).all()
    assert (radii["farthest"] == radii["descendants"]).all()


def test_multi_source_search_handles_chain_with_two_parents_per_job():
    last_id = 20_000
    chain = [
        (job - lag, job) for job in range(last_id + 1) for lag in (1, 2) if job >= lag
    ]
    radii = traversals.blast_radii(make_edges(chain, range(0, last_id, 10)))
    assert len(radii) == last_id // 10
    assert (radii["descendants"] == last_id - radii["id"]).all()
    assert (radii["farthest"] == radii["descendants"] // 2).all()


def test_deep_workflow_partitions_are_computed_only_once(spark):
    chain = spark.range(1, 41).selectExpr(
        *("0 AS workflow", "id AS child", "id - 1 AS parent", "id AS child_end_time"),
        *("2L AS child_secs", "2L AS parent_path", "0 AS parent_depth"),
    )
    # All results are retained, so recomputing a partition would produce duplicate rows.
    expected = [(job, 2 * job + 2, job, job - 1) for job in range(1, 41)]
    assert_same_rows(slices.compute_partitioned_paths(chain, 4), expected)
