"""Join up a bounded batch of links with NumPy. This runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pandas as pd


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Link the nodes ``left`` to ``right``. A node's label is the least node connected to it."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        apart = left != right
        if not apart.any():
            return labels
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped


def local_components(
    limit: int, seed: int | None, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Name a representative for both ends of every link, taking ``limit`` links at a time.

    Representatives are drawn by a hash of ``seed``. Without a seed they are the least ids.
    """
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        while size >= limit:
            links = pd.concat(held)
            yield _find_local_components(links[:limit], seed)
            held, size = [links[limit:]], size - limit
    if size:
        yield _find_local_components(pd.concat(held), seed)


def _find_local_components(links: pd.DataFrame, seed: int | None) -> pd.DataFrame:
    ids, ends = np.unique(links.to_numpy().ravel(), return_inverse=True)
    if seed is not None:
        drawn = np.argsort(pd.util.hash_array(ids ^ seed))
        ids, ends = ids[drawn], np.argsort(drawn)[ends]
    labels = merge_labels(np.arange(len(ids)), ends[0::2], ends[1::2])
    return pd.DataFrame({"id": ids, "component": ids[labels]})
