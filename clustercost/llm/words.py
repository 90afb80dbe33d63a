"""Whitespace tokenization of text batches into flat arrays, and rolling hashes of word windows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from clustercost.llm.batches import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_SHORT_WORD_BYTES = 32
_HASH_CACHE_SIZE = 2**14


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace. A null text has no words.

    Word i is ``data[starts[i]:ends[i]]``. Text t spans the words from ``offsets[t]`` to
    ``offsets[t + 1]``. Its bytes start at ``byte_offsets[t]`` and are padded with a trailing space.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.byte_offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
        self.data = np.frombuffer(
            padded.buffers()[2] or b"", np.uint8, self.byte_offsets[-1]
        )
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        self._edges = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self._edges, self.byte_offsets) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their indices and the distinct UTF-8 words."""
        boundaries = np.append(self._edges, len(self.data))
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        text_ends = np.repeat(self.offsets[1:], self.counts)
        return np.flatnonzero(np.arange(width, len(self) + width) <= text_ends)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash per word. Short words are hashed in bulk, eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        masks = np.array([256**length - 1 for length in range(9)], np.uint64)
        length_hashes = combine_hashes(
            np.arange(_SHORT_WORD_BYTES + 1, dtype=np.uint64), np.uint64(seed)
        )
        lengths = self.ends - self.starts
        hashes = length_hashes.take(lengths, mode="clip")
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            word_masks = masks.take(lengths[pending] - offset, mode="clip")
            hashes[pending] = combine_hashes(
                hashes[pending], uint64_view[self.starts[pending] + offset] & word_masks
            )
            pending = np.flatnonzero(lengths > offset + 8)
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]], seed
            )
        return hashes

    def texts_without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts with the flagged words and their trailing whitespace removed."""
        pad_positions = self.byte_offsets[1:] - 1
        next_starts = np.append(self.starts[1:], len(self.data))[: len(self)]
        span_ends = np.minimum(
            next_starts[remove_mask], pad_positions[self.owners()[remove_mask]]
        )
        deltas = np.zeros(len(self.data), np.int8)
        deltas[self.starts[remove_mask]] += 1
        deltas[span_ends] -= 1
        keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
        keep_mask[pad_positions] = False
        sizes = np.add.reduceat(keep_mask, self.byte_offsets[:-1], dtype=np.int32)
        buffers = [sizes_to_offsets(sizes).astype(np.int32), self.data[keep_mask]]
        return pa.StringArray.from_buffers(len(sizes), *map(pa.py_buffer, buffers))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    mixed = first * _GOLDEN
    mixed += second
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values, in about log2(width) passes."""
    chunks = [hashes[:0]]
    for start in range(0, len(hashes), _HASH_CACHE_SIZE):
        chunk = hashes[start : start + _HASH_CACHE_SIZE + width - 1]
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            chunk = combine_hashes(chunk[:-step], chunk[step:])
            current_width += step
        chunks.append(chunk)
    return np.concatenate(chunks)


def span_coverage_mask(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Return whether each of ``size`` positions is covered by a span. Starts must be unique."""
    span_ends = np.zeros(size, np.int64)
    span_ends[starts] = starts + lengths
    return np.maximum.accumulate(span_ends) > np.arange(size)
