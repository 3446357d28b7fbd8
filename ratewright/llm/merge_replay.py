"""Vectorized application of BPE merges to a batch of words."""

from __future__ import annotations

import heapq

import numpy as np

_TOMBSTONE = -1


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class _PairIndex:
    """Inverted index from the rank of each mergeable pair to the positions where it has occurred."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._ranks = ranks
        self._positions: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._due)

    def add(self, positions: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        keys = pair_keys(left, right)
        key_indices = np.searchsorted(self._keys, keys)
        mergeable = self._keys[key_indices] == keys
        ranks = self._ranks[key_indices[mergeable]]
        order = np.argsort(ranks)
        ranks = ranks[order]
        positions = positions[mergeable][order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._due, rank)
            self._positions[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions. Some positions may be stale after other merges."""
        rank = heapq.heappop(self._due)
        return rank, np.concatenate(self._positions.pop(rank))


def replay_merges(
    symbols: np.ndarray, offsets: np.ndarray, keys: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to the words delimited by ``offsets`` in ``symbols``, and return their tokens and new offsets.

    Each pair in the sorted ``keys`` merges into the corresponding token in ``ranks``, lowest rank first and across all
    words at once. Tokens are stored as linked lists, so a merge only visits its own positions and their two neighbours.
    """
    # A sentinel after the last position is the neighbour of both ends of every word and never merges.
    sentinel = len(symbols)
    tokens = np.append(symbols, np.int32(_TOMBSTONE))
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos[offsets - 1] = prev_pos[offsets] = sentinel
    key_by_rank = dict(zip(ranks.tolist(), keys.tolist()))

    index = _PairIndex(keys, ranks)
    for positions in np.array_split(
        np.arange(sentinel, dtype=np.int32), sentinel // 2**19 + 1
    ):
        index.add(positions, tokens[positions], tokens[next_pos[positions]])
    while index:
        rank, positions = index.pop()
        left, right = divmod(key_by_rank[rank], 2**32)
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _drop_overlapping_pairs(np.sort(positions), next_pos)
        right_positions = next_pos[positions]
        tokens[positions], tokens[right_positions] = rank, _TOMBSTONE
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        predecessors = prev_pos[positions]
        affected = np.concatenate(
            [positions, predecessors[tokens[predecessors] != rank]]
        )
        index.add(affected, tokens[affected], tokens[next_pos[affected]])
    live_positions = np.flatnonzero(tokens != _TOMBSTONE)
    return tokens[live_positions], np.searchsorted(live_positions, offsets)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of identical tokens, so that overlapping pairs merge left to right."""
    indices = np.arange(len(positions))
    overlaps_prev = np.append(False, next_pos[positions[:-1]] == positions[1:])
    return positions[
        (indices - np.maximum.accumulate(np.where(overlaps_prev, 0, indices))) % 2 == 0
    ]
