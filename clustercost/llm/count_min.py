"""A sharded count-min sketch for detecting possible duplicate keys.

A key's high bits select its shard, and its low bits select one counter in each row of that shard.
Counters saturate at 2. A partition's sketch is nearly empty, so it is serialized in sparse form:
as sorted keys, each listed at most twice. Up to that cap, counts are never underestimated.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from clustercost.llm.batches import run_start_mask
from clustercost.llm.words import combine_hashes

KEY_BITS = 28
DEPTH = 3
# This width gives a false positive rate of about 1% for keys that occur only once.
COUNTERS_PER_KEY = 4


def hashes_to_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map 64-bit hashes to sketch keys. The mapping is monotonically non-decreasing."""
    return (hashes // np.uint64(2**64 // (shards << KEY_BITS) + 1)).astype(np.int64)


def iter_shard_slices(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield a ``(shard, slice)`` pair for each shard present in the sorted keys."""
    shards = keys >> KEY_BITS
    boundaries = [*np.flatnonzero(run_start_mask(shards)), len(keys)]
    return (
        (int(shards[start]), slice(start, end)) for start, end in pairwise(boundaries)
    )


def build_sparse_sketches(keys: np.ndarray) -> dict[int, bytes]:
    """Build a sparse sketch for each shard present in one partition's keys."""
    keys = np.sort(keys)
    capped_keys = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
    return {
        shard: delta_encode_keys(capped_keys[key_slice])
        for shard, key_slice in iter_shard_slices(capped_keys)
    }


def delta_encode_keys(keys: np.ndarray) -> bytes:
    """Delta-encode one shard's sorted keys, split into byte planes for better compression."""
    deltas = np.diff(keys % 2**KEY_BITS, prepend=0).astype("<u4")
    return deltas.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes, shard: int) -> np.ndarray:
    """Decode keys encoded by ``delta_encode_keys``."""
    deltas = np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4")
    return np.cumsum(deltas, dtype=np.int64) + (shard << KEY_BITS)


class MergedShardSketch:
    """The sum of one shard's per-partition sketches, with its width sized to their key count."""

    def __init__(self, shard: int, sketches: Sequence[bytes]):
        num_keys = sum(len(sketch) // 4 for sketch in sketches)
        self.counters = np.zeros(
            (DEPTH, int(COUNTERS_PER_KEY * num_keys) + 1), np.uint8
        )
        for sketch in sketches:
            for row, indices in self._cells(unpack(sketch, shard)):
                indices.sort()
                row[indices] = np.minimum(row[indices] + 1, 2)
                row[indices[~run_start_mask(indices)]] = 2

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as its minimum counter: 0, 1, or 2 for two or more."""
        return np.minimum.reduce([row[indices] for row, indices in self._cells(keys)])

    def _cells(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each counter row with the keys' indices in it, computed by double hashing."""
        hash1, hash2 = (
            combine_hashes(keys.view(np.uint64), np.uint64(1))
            .view(np.uint32)
            .reshape(-1, 2)
            .T
        )
        for i, row in enumerate(self.counters):
            yield row, (hash1 + i * hash2).astype(np.int64) * len(row) >> 32
