"""Walks over a bounded batch of links. These run inside tasks."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd

PATHS_SCHEMA = "id bigint, path_secs bigint, depth int, critical_parent bigint"
REACH_SCHEMA = "descendants bigint, failed_descendants bigint, farthest int, downstream_core_secs bigint"
BLAST_RADIUS_SCHEMA = f"id bigint, {REACH_SCHEMA}"

ORIGINS_PER_SEARCH = 1024
DISTANCES_PER_SEARCH = 2**26
_UNREACHED = 2**30
_JOBS_PER_PRODUCT = 4096

AdjacencyList = dict[int, set[int]]


def longest_paths(links: pd.DataFrame) -> pd.DataFrame:
    """Each child's longest chain. A parent that is no child here brings its own path and depth."""
    known: dict[int, tuple[int, int, int]] = {}
    columns = ["child", "child_secs", "parent", "parent_path", "parent_depth"]
    in_order = links.sort_values(["child_end_time", "parent"])[columns]
    for child, secs, parent, path, depth in in_order.itertuples(index=False, name=None):
        if parent in known:
            path, depth, _ = known[parent]
        longest, deepest, critical = known.get(child, (-1, 0, parent))
        if path + secs > longest:
            longest, critical = path + secs, parent
        known[child] = (longest, max(deepest, depth + 1), critical)
    rows = [(child, *values) for child, values in known.items()]
    return pd.DataFrame(rows, columns=["id", "path_secs", "depth", "critical_parent"])


def blast_radii(links: pd.DataFrame) -> pd.DataFrame:
    """Total what can be reached from every failed parent that has no failed parent itself."""
    children, own = _build_graph(links)
    folded = _collapse_subtrees(children, own)
    worth = {job: reach.plus(folded[job], 0) for job, reach in own.items()}
    below_failure = links[links["parent_failed"]]
    origins = np.setdiff1d(below_failure["parent"], below_failure["child"])
    seeds = pd.DataFrame({"origin": origins, "id": origins, "distance": 0})
    rows = [
        (origin, *folded[origin].plus(reach, 0))
        for block, jobs, distances in _iter_distance_blocks(children, seeds)
        for origin, reach in zip(block, _sum_reachable_metrics(jobs, distances, worth))
    ]
    return pd.DataFrame(rows, columns=["id", *_Reach._fields])


def search_slice(links: pd.DataFrame, seeds: pd.DataFrame) -> pd.DataFrame:
    """Go on from the known distances of origins to some jobs of a slice.

    Each origin gets a row at distance 0 with its totals over the slice's children, and a row for
    each exit that it reaches.
    """
    children, own = _build_graph(links)
    exits = set(links["child"][links["is_exit"]])
    rows = []
    for block, jobs, distances in _iter_distance_blocks(children, seeds):
        totals = _sum_reachable_metrics(jobs, distances, own)
        rows += [(origin, origin, 0, *reach) for origin, reach in zip(block, totals)]
        for job, row in zip(jobs, distances):
            if job in exits:
                reached = np.flatnonzero((row > 0) & (row < _UNREACHED))
                rows += [(block[at], job, row[at], *_Reach()) for at in reached]
    found = pd.DataFrame(rows, columns=["origin", "id", "distance", *_Reach._fields])
    return found.assign(block=seeds["block"].iloc[0])


class _Reach(NamedTuple):
    descendants: int = 0
    failed_descendants: int = 0
    farthest: int = 0
    downstream_core_secs: int = 0

    def plus(self, other: "_Reach", distance: int) -> "_Reach":
        return _Reach(
            self.descendants + other.descendants,
            self.failed_descendants + other.failed_descendants,
            max(self.farthest, other.farthest + distance),
            self.downstream_core_secs + other.downstream_core_secs,
        )


def _build_graph(links: pd.DataFrame) -> tuple[AdjacencyList, dict[int, _Reach]]:
    children, own = defaultdict(set), {}
    columns = ["parent", "child", "child_failed", "child_core_secs"]
    for parent, child, failed, core_secs in links[columns].itertuples(
        index=False, name=None
    ):
        children[parent].add(child)
        own[child] = _Reach(1, int(failed), 0, core_secs)
    return children, own


def _iter_distance_blocks(
    children: AdjacencyList, seeds: pd.DataFrame
) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """Blocks of origins, the jobs that a block reaches, and their distances, a row for each job."""
    numbers, origins = pd.factorize(seeds["origin"], sort=True)
    all_jobs = len(set(children).union(*children.values()))
    width = min(ORIGINS_PER_SEARCH, DISTANCES_PER_SEARCH // (all_jobs + 1) + 1)
    blocks, columns = np.divmod(numbers, width)
    for number, own in seeds.assign(column=columns).groupby(blocks):
        block = origins[number * width : (number + 1) * width].tolist()
        jobs = _topological_order(children, own["id"].tolist())
        places = {job: place for place, job in enumerate(jobs)}
        distances = np.full((len(jobs), len(block)), _UNREACHED, np.int32)
        distances[[places[job] for job in own["id"]], own["column"]] = own["distance"]
        _relax_edges(
            list(distances),
            [[places[child] for child in children[job]] for job in jobs],
        )
        yield block, jobs, distances


def _topological_order(children: AdjacencyList, starts: Iterable[int]) -> list[int]:
    """All jobs that can be reached, each before its children unless they share a cycle."""
    finished = []
    seen = set()
    stack = [(None, iter(starts))]
    while stack:
        for child in stack[-1][1]:
            if child not in seen:
                seen.add(child)
                stack.append((child, iter(children[child])))
                break
        else:
            finished.append(stack.pop()[0])
    return finished[-2::-1]


def _relax_edges(rows: list[np.ndarray], children: list[list[int]]) -> None:
    """Pass the distances from all origins down each link at once.

    Without cycles one sweep settles everything. A job that a cycle improves after its turn waits
    for the next sweep, which runs the other way.
    """
    waiting, direction = set(range(len(rows))), 1
    while waiting:
        queue = [direction * job for job in waiting]
        heapify(queue)
        while queue:
            job = direction * heappop(queue)
            waiting.remove(job)
            offered = rows[job] + 1
            for child in children[job]:
                if child not in waiting and (offered < rows[child]).any():
                    waiting.add(child)
                    if direction * child > direction * job:
                        heappush(queue, direction * child)
                np.minimum(rows[child], offered, out=rows[child])
        direction = -direction


def _sum_reachable_metrics(
    jobs: list[int], distances: np.ndarray, worth: dict[int, _Reach]
) -> list[_Reach]:
    """For each origin, the sum of what the other jobs that it reaches are worth."""
    weights = np.array([worth.get(job, _Reach()) for job in jobs], np.int64)
    totals = np.zeros((4, distances.shape[1]), np.int64)
    farthest = 0
    for start in range(0, len(jobs), _JOBS_PER_PRODUCT):
        own, part = (
            each[start : start + _JOBS_PER_PRODUCT] for each in (weights, distances)
        )
        reached = (part > 0) & (part < _UNREACHED)
        totals += np.einsum("jw,jo->wo", own, reached.astype(np.int64))
        depths = part + _Reach(*own.T).farthest.astype(np.int32)[:, None]
        farthest = np.maximum(farthest, (depths * reached).max(axis=0))
    columns = _Reach(*totals.tolist())._replace(farthest=farthest.tolist())
    return list(map(_Reach, *columns))


def _collapse_subtrees(
    children: AdjacencyList, own: dict[int, _Reach]
) -> dict[int, _Reach]:
    """Take the trees that hang from a single job out of ``children``, and total them in that job.

    A long chain is then walked once, and not once for each failure along it.
    """
    parent_counts = Counter(child for jobs in children.values() for child in jobs)
    only_parent = {
        child: job
        for job, jobs in children.items()
        for child in jobs
        if parent_counts[child] == 1
    }
    folded = defaultdict(_Reach)
    leaves = [job for job in only_parent if not children[job]]
    while leaves:
        leaf = leaves.pop()
        parent = only_parent[leaf]
        folded[parent] = folded[parent].plus(own[leaf], 1).plus(folded[leaf], 1)
        children[parent].remove(leaf)
        if parent in only_parent and not children[parent]:
            leaves.append(parent)
    return folded
