"""Trees represented as leaf bounding boxes, for scoring and explaining one Arrow batch at a time."""

from __future__ import annotations

from functools import reduce
from operator import iand
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from ratewright.schema import FEATURES

_WORD_BITS = 64
# Score this many leaves and rows at a time so that the working set fits in a CPU core's cache.
_LEAVES_PER_BATCH = 128 * _WORD_BITS
_ROWS_PER_BATCH = 120


class Leaves(NamedTuple):
    """A set of leaves, one per row. A feature vector z reaches a leaf if ``low < z <= high`` holds in every column.

    ``share`` is the fraction of training weight that passes each feature's splits on the path to the leaf.
    """

    value: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def ends(self, feature: int) -> np.ndarray:
        """Return the upper bounds of the intervals into which the leaves partition a feature."""
        return np.unique(
            np.concatenate([self.low[:, feature], self.high[:, feature], [np.inf]])
        )

    def admits(self, feature: int, values: np.ndarray) -> np.ndarray:
        """Return a (value, leaf) mask that is true where the value is within the leaf's bounds for ``feature``."""
        return (self.low[:, feature] < values[:, None]) & (
            values[:, None] <= self.high[:, feature]
        )


def leaves_by_tree(stored_nodes: pa.StructArray) -> list[Leaves]:
    """Return each tree's leaves, propagating and tightening bounds from the roots breadth-first across all trees."""
    nodes = (
        pa.Table.from_struct_array(stored_nodes)
        .to_pandas()
        .sort_values(["tree_no", "node_no"])
    )
    index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
    left = index.get_indexer(pd.MultiIndex.from_frame(nodes[["tree_no", "left_no"]]))
    right = index.get_indexer(pd.MultiIndex.from_frame(nodes[["tree_no", "right_no"]]))
    features, thresholds, covers = (
        nodes[name].to_numpy() for name in ("feature_no", "threshold", "cover")
    )
    low, high, cover_fraction = (
        np.full((len(nodes), len(FEATURES)), initial)
        for initial in (-np.inf, np.inf, 1.0)
    )
    frontier = np.flatnonzero(nodes["node_no"] == 0)
    while (parents := frontier[left[frontier] >= 0]).size:
        feature = features[parents].astype(int)
        for child in (left[parents], right[parents]):
            low[child], high[child], cover_fraction[child] = (
                low[parents],
                high[parents],
                cover_fraction[parents],
            )
            cover_fraction[child, feature] *= covers[child] / covers[parents]
        high[left[parents], feature] = np.minimum(
            high[parents, feature], thresholds[parents]
        )
        low[right[parents], feature] = np.maximum(
            low[parents, feature], thresholds[parents]
        )
        frontier = np.concatenate([left[parents], right[parents]])
    values = nodes["leaf_value"].to_numpy()
    leaf_rows = np.flatnonzero(left < 0)
    rows_by_tree = np.split(
        leaf_rows, np.flatnonzero(np.diff(nodes["tree_no"].to_numpy()[leaf_rows])) + 1
    )
    return [
        Leaves(values[rows], low[rows], high[rows], cover_fraction[rows])
        for rows in rows_by_tree
    ]


class LeafMasks:
    """Finds each row's exit leaves in several trees without traversal (based on QuickScorer, Lucchese et al., 2015).

    Each feature interval has a bitmask of the leaves whose bounds contain it. ANDing the masks of a row's eight
    intervals gives one set bit per tree. Trees are padded to whole words, so each word has at most one such bit.
    """

    def __init__(self, leaves: Leaves) -> None:
        self.ends = [leaves.ends(feature) for feature in range(len(FEATURES))]
        in_bounds = (
            leaves.admits(feature, edges) for feature, edges in enumerate(self.ends)
        )
        self.masks = [
            np.packbits(bits, axis=1, bitorder="little").view("<u8")
            for bits in in_bounds
        ]
        # A word with no set bit indexes the extra column of zeros.
        self.values = np.pad(
            leaves.value.reshape(-1, _WORD_BITS), ((0, 0), (0, 1))
        ).ravel()

    @classmethod
    def covering(cls, trees: list[Leaves]) -> list[LeafMasks]:
        """Build masks for all leaves of ``trees``, in batches. Padding leaves never match a row."""

        def pad_to_word(array: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [array, np.zeros((-len(array) % _WORD_BITS, *array.shape[1:]))]
            )

        fields = [
            np.concatenate([pad_to_word(array) for array in arrays])
            for arrays in zip(*trees, strict=True)
        ]
        starts = range(0, len(fields[0]), _LEAVES_PER_BATCH)
        return [
            cls(Leaves(*(field[start : start + _LEAVES_PER_BATCH] for field in fields)))
            for start in starts
        ]

    def leaf_sums(self, z: np.ndarray) -> np.ndarray:
        intervals = np.array(
            [
                edges.searchsorted(column)
                for edges, column in zip(self.ends, z.T, strict=True)
            ]
        )
        word_starts = np.arange(0, len(self.values), _WORD_BITS + 1)
        sums = np.empty(len(z))
        for start in range(0, len(z), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            leaf_bits = reduce(
                iand,
                (
                    mask.take(idx, axis=0)
                    for mask, idx in zip(self.masks, intervals[:, rows])
                ),
            )
            sums[rows] = self.values.take(
                np.bitwise_count(leaf_bits - 1) + word_starts
            ).sum(axis=1)
        return sums
