"""Vectorized byte-pair encoding (BPE) merges, driven by an index of pair occurrences.

All words are concatenated into one linked list of symbols. The index maps the rank of each
mergeable pair to all positions where it occurs. Merges are applied in ascending rank order, each to
all its positions in one step, and only the pairs adjacent to a merge are reindexed. The cost
therefore scales with the number of merges, regardless of word length.
"""

import heapq
from collections.abc import Sequence

import numpy as np

# Sentinel that separates words and replaces symbols merged into their left neighbour.
WORD_BOUNDARY = -1
_INDEX_BATCH_SIZE = 1 << 17


class MergeRules:
    """A vocabulary's merge rules as (left id, right id, merged id), ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self.table = np.array(merges, np.int32).reshape(-1, 3)
        last_rank_by_token = {
            merged: rank for rank, (_, _, merged) in enumerate(merges)
        }
        for rank, (left, right, _) in enumerate(merges):
            if (
                max(last_rank_by_token.get(left, -1), last_rank_by_token.get(right, -1))
                > rank
            ):
                raise ValueError(f"Merge {rank} uses a token that a later merge makes")
        codes = self._codes(self.table[:, 0], self.table[:, 1])
        self._ranks = np.argsort(codes).astype(np.min_scalar_type(len(merges)))
        self._sorted_codes = np.append(codes[self._ranks], np.iinfo(np.int64).max)

    @staticmethod
    def _codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the mergeable pairs, and the ranks of those pairs."""
        codes = self._codes(left, right)
        indices = self._sorted_codes.searchsorted(codes)
        is_mergeable = self._sorted_codes[indices] == codes
        return is_mergeable, self._ranks[indices[is_mergeable]]


class _PairIndex:
    """Maps each active rank to the positions of its pair's left symbol. Entries may be stale."""

    def __init__(self, symbols: np.ndarray, rules: MergeRules) -> None:
        self._symbols, self._rules = symbols, rules
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._active)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        is_mergeable, ranks = self._rules.look_up(
            self._symbols[left], self._symbols[right]
        )
        if not len(ranks):
            return
        order = ranks.argsort(kind="stable")
        ranks = ranks[order]
        positions = left[is_mergeable][order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:stop])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._active)
        return rank, np.concatenate(self._positions.pop(rank))


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical symbols, starting from the left."""
    positions = np.unique(positions)
    indices = np.arange(len(positions))
    overlaps_previous = np.append(False, next_pos[positions[:-1]] == positions[1:])
    run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
    return positions[(indices - run_starts) % 2 == 0]


def apply_merges(symbols: np.ndarray, rules: MergeRules) -> None:
    """Apply merges in place. `symbols` must have a `WORD_BOUNDARY` before and after each word."""
    n_pairs = len(symbols) - 1
    dtype = np.min_scalar_type(-len(symbols) - 1)
    prev_pos, next_pos = (
        np.arange(shift, len(symbols) + shift, dtype=dtype) for shift in (-1, 1)
    )
    index = _PairIndex(symbols, rules)
    for start in range(0, n_pairs, _INDEX_BATCH_SIZE):
        batch_positions = np.arange(start, min(start + _INDEX_BATCH_SIZE, n_pairs))
        index.add(batch_positions, batch_positions + 1)
    while index:
        rank, pos = index.pop_lowest()
        left, right, merged = rules.table[rank].tolist()
        pos = pos[(symbols[pos] == left) & (symbols[next_pos[pos]] == right)]
        if not len(pos):
            continue
        if left == right:
            pos = _drop_overlapping_pairs(pos, next_pos)
        right_pos = next_pos[pos]
        successors = next_pos[right_pos]
        symbols[pos], symbols[right_pos] = merged, WORD_BOUNDARY
        next_pos[pos], prev_pos[successors] = successors, pos
        index.add(
            np.concatenate([prev_pos[pos], pos]), np.concatenate([pos, successors])
        )
