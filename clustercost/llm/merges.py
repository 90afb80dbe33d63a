"""Apply byte-pair encoding (BPE) merges to batches of words. Runs on the executors."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from clustercost.llm.batches import run_start_mask


class MergeTable:
    """BPE merge rules stored as sorted pair keys, each with its rank and merged symbol.

    Rules are (left, right, merged) symbol ids in rank order. A rule must come after the rules
    that produce its two input symbols, as it does in any trained vocabulary.
    ``reach`` is the maximum token length, measured in initial symbols.
    """

    def __init__(self, rules: Sequence[tuple[int, int, int]], reach: int):
        left, right, self.merged = np.array(rules, np.int64).reshape(-1, 3).T
        keys = _pair_keys(left, right)
        order = np.argsort(keys)
        self.no_rule = len(rules)
        # Append a sentinel key so that binary search results stay in bounds.
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, self.no_rule).astype(np.int32)
        self.reach = reach

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words, and return the tokens with their word ids.

        ``word_ids`` maps each symbol to its word and must be non-decreasing. Each pass merges the
        lowest-rank pairs in every word, looks up ranks only for new pairs, and moves finished
        words to the output.
        """
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        output_symbols = [symbols[:0]]
        output_word_ids = [word_ids[:0]]
        while len(symbols):
            starts = np.flatnonzero(run_start_mask(word_ids))
            lengths = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks < self.no_rule
            output_symbols.append(symbols[~is_active])
            output_word_ids.append(word_ids[~is_active])
            if lengths.max() > 3 * self.reach:
                min_ranks = np.maximum(min_ranks, self._lowest_nearby(ranks))
            merge_positions = _select_non_overlapping_pairs(
                ranks, (ranks == min_ranks) & (ranks < self.no_rule)
            )
            symbols = symbols.copy()
            symbols[merge_positions] = self.merged[ranks[merge_positions]]
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            is_active[merge_positions + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, word_ids, changed)
        symbols = np.concatenate(output_symbols)
        word_ids = np.concatenate(output_word_ids)
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up ranks of pairs starting at ``positions``, one binary search per distinct pair."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        codes, keys = pd.factorize(
            _pair_keys(symbols[positions], symbols[next_positions]), size_hint=1024
        )
        indices = np.searchsorted(self.keys, keys)
        ranks = np.where(
            self.keys[indices] == keys, self.ranks[indices], np.int32(self.no_rule)
        )[codes]
        ranks[
            (word_ids[positions] != word_ids[next_positions])
            | (positions == next_positions)
        ] = self.no_rule
        return ranks

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return the minimum rank in a window of at least ``reach`` symbols around each position.

        A merge outside the window cannot grow into a token that consumes either of a pair's
        symbols. Very long words can therefore merge at many positions at once, in few passes.
        """
        block_minima = np.minimum.reduceat(ranks, np.arange(0, len(ranks), self.reach))
        padded = np.pad(block_minima, 1, mode="edge")
        return np.minimum.reduce([padded[:-2], block_minima, padded[2:]]).repeat(
            self.reach
        )[: len(ranks)]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _select_non_overlapping_pairs(
    ranks: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Select pairs to merge. In overlapping runs (``aaaa``), take every other from the start."""
    candidates = np.flatnonzero(is_candidate)
    overlaps_previous = (np.diff(candidates, prepend=-2) == 1) & (
        ranks[candidates - 1] == ranks[candidates]
    )
    run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, candidates))
    return candidates[
        ((candidates - run_starts) % 2 == 0)
        & (ranks[run_starts - 1] != ranks[run_starts])
    ]
