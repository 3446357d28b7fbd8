"""Histogram-based regression trees grown level by level, and the per-block statistics used to train them.

A histogram holds the sum of weights and the sum of weighted residuals for each active node and feature bin.
Histograms are additive, so each task builds them from its own records and splits are chosen from their total.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Minimum gain relative to the parent node, large enough that rounding error alone never causes a split.
_MIN_SPLIT_GAIN = 1e-12
_NO_SPLIT = np.iinfo(np.uint16).max
# Poisson(1) CDF: the probability that a record appears at most 0, 1, 2, ... times in a bootstrap sample.
_BOOTSTRAP_POISSON_CDF = np.array(
    list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))
)


class Block(NamedTuple):
    """A block of records: their ``bins`` (one row per feature), ``residuals`` and hash ``keys``.

    If ``starts`` is set, it holds the offset of each run of records with identical bins. Each run shares one column of
    ``bins``.
    """

    bins: np.ndarray
    residuals: np.ndarray
    keys: np.ndarray
    starts: np.ndarray | None = None

    def merged(self) -> Block:
        """Return the block with ``bins`` run-length encoded: one column per run of records with identical bins."""
        starts = np.flatnonzero(np.append(True, np.diff(self.bins).any(axis=0)))
        return self._replace(bins=self.bins.take(starts, axis=1), starts=starts)

    def amounts(self, tree: Tree) -> list[np.ndarray]:
        """Return the weight and weighted residual of each column of ``bins`` in the tree's sample."""
        weights = tree.weights(self)
        stats = [weights, weights * self.residuals]
        return (
            stats
            if self.starts is None
            else [np.add.reduceat(stat, self.starts) for stat in stats]
        )

    def drawn_for(self, trees: Sequence[Tree]) -> Block | BlockSamples:
        """Precompute ``amounts`` for ``trees``, or return the block as is if they would take over twice the memory."""
        if self.bins.shape[1] * len(trees) > 2 * len(self.keys):
            return self
        return BlockSamples(
            self.bins, {tree.seed: self.amounts(tree) for tree in trees}
        )


class BlockSamples(NamedTuple):
    """A block's bins with precomputed sample weights and weighted residuals, keyed by tree seed."""

    bins: np.ndarray
    by_seed: Mapping[int, list[np.ndarray]]

    def amounts(self, tree: Tree) -> list[np.ndarray]:
        return self.by_seed[tree.seed]


class Regularization(NamedTuple):
    """The minimum leaf weight ``min_leaf``, and the ``l2`` penalty added to a leaf's weight to compute its value."""

    min_leaf: float = 1
    l2: float = 0

    def value(self, sums: np.ndarray) -> np.ndarray:
        return sums[1] / np.maximum(sums[0] + self.l2, 1)

    def merit(self, sums: np.ndarray) -> np.ndarray:
        """Return the reduction in squared error for a leaf with these sums of weights and weighted residuals."""
        return sums[1] * self.value(sums)


class Splits(NamedTuple):
    """The total sums per node (``whole``) and, for nodes ``chosen`` to split, the ``best`` bin and child sums."""

    whole: np.ndarray
    chosen: np.ndarray
    best: np.ndarray
    children: np.ndarray


@dataclass
class Tree:
    """A regression tree stored as parallel arrays indexed by node.

    Node n routes a record to ``left[n]`` if its bin for ``feature[n]`` is at most ``bin[n]``, and to ``left[n] + 1``
    otherwise. Leaves point to themselves. The tree may split on ``features``. Each record is sampled with probability
    ``share``, or by Poisson bootstrap if ``share`` is None.
    """

    seed: int
    features: Sequence[int]
    share: float | None
    feature: np.ndarray = field(default_factory=lambda: np.zeros(1, np.intp))
    bin: np.ndarray = field(default_factory=lambda: np.full(1, _NO_SPLIT, np.uint16))
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, np.intp))
    cover: np.ndarray = field(default_factory=lambda: np.zeros(1))
    value: np.ndarray = field(default_factory=lambda: np.zeros(1))

    @property
    def is_leaf(self) -> np.ndarray:
        return self.bin == _NO_SPLIT

    def weights(self, block: Block) -> np.ndarray:
        """Return each record's sample weight, derived from its key so that it is stable across tasks and retries."""
        hashed = (block.keys ^ np.uint64(self.seed)) * np.uint64(0x9E3779B97F4A7C15)
        uniform = (
            (hashed ^ (hashed >> 32)) * np.uint64(0xBF58476D1CE4E5B9) >> 32
        ).astype(np.uint32) / 2**32
        return (
            _BOOTSTRAP_POISSON_CDF.searchsorted(uniform)
            if self.share is None
            else uniform < self.share
        ).astype(float)

    def nodes_of(self, block: Block | BlockSamples) -> np.ndarray:
        """Return the index of the leaf node reached by each column of ``block.bins``."""
        rows = np.arange(block.bins.shape[1])
        nodes = np.zeros_like(rows)
        feature_offsets = self.feature * len(rows)
        level_end = 1
        while level_end < len(self.left):
            nodes = self.left[nodes] + (
                block.bins.ravel()[feature_offsets[nodes] + rows] > self.bin[nodes]
            )
            level_end = self.left[:level_end].max() + 2
        return nodes

    def histograms(
        self, block: Block | BlockSamples, nodes: range, bin_starts: np.ndarray
    ) -> np.ndarray:
        """Sum weights and weighted residuals by bin and active node. ``bin_starts`` holds each feature's bin offset."""
        node_offsets = self.nodes_of(block) - nodes.start
        is_active = (node_offsets >= 0) & (node_offsets < len(nodes))
        node_offsets = node_offsets.clip(0, len(nodes) - 1)
        stats = [stat * is_active for stat in block.amounts(self)]
        sums = np.zeros((2, bin_starts[-1] * len(nodes)))
        for feature in self.features:
            flat_indices = block.bins[feature] * np.intp(len(nodes)) + node_offsets
            start, stop = bin_starts[feature : feature + 2] * len(nodes)
            sums[:, start:stop] = [
                np.bincount(flat_indices, stat, stop - start) for stat in stats
            ]
        return sums.reshape(2, -1, len(nodes))

    def best_splits(
        self, histograms: np.ndarray, bin_starts: np.ndarray, limits: Regularization
    ) -> Splits:
        """Find the best split for each node in ``histograms``, skipping nodes where no split has enough gain."""
        cumulative = [
            histogram.cumsum(axis=1)
            for histogram in np.split(histograms, bin_starts[1:-1], axis=1)
        ]
        parent_sums = cumulative[self.features[0]][:, -1]
        left = np.concatenate(cumulative, axis=1)
        right = parent_sums[:, None] - left
        is_valid = np.minimum(left[0], right[0]) >= max(limits.min_leaf, 1)
        scores = (limits.merit(left) + limits.merit(right)) * is_valid
        split_nodes = np.flatnonzero(
            scores.max(axis=0) > limits.merit(parent_sums) * (1 + _MIN_SPLIT_GAIN)
        )
        best_bins = scores.argmax(axis=0)[split_nodes]
        child_sums = np.stack(
            [left[:, best_bins, split_nodes], right[:, best_bins, split_nodes]], axis=2
        ).reshape(2, -1)
        return Splits(parent_sums, split_nodes, best_bins, child_sums)

    def split(
        self,
        nodes: range,
        splits: Splits,
        bin_starts: np.ndarray,
        limits: Regularization,
    ) -> None:
        """Apply ``splits`` to ``nodes``, appending two children for each node that is split."""
        parent_sums, split_nodes, best_bins, child_sums = splits
        parents = nodes.start + split_nodes
        self.cover[nodes], self.value[nodes] = parent_sums[0], limits.value(parent_sums)
        self.feature[parents] = bin_starts.searchsorted(best_bins, "right") - 1
        self.bin[parents] = best_bins - bin_starts[self.feature[parents]]
        children = len(self.left) + np.arange(2 * len(parents))
        self.left[parents] = children[::2]
        self.feature = np.pad(self.feature, (0, len(children)))
        self.bin = np.pad(self.bin, (0, len(children)), constant_values=_NO_SPLIT)
        self.left = np.append(self.left, children)
        self.cover, self.value = np.append(self.cover, child_sums[0]), np.append(
            self.value, limits.value(child_sums)
        )


def leaf_overlaps(
    block: Block | BlockSamples, trees: Sequence[Tree]
) -> list[np.ndarray]:
    """Return a leaf co-occurrence matrix for each pair of trees, using the later tree's sample weights."""
    leaf_indices = [(tree.is_leaf.cumsum() - 1)[tree.nodes_of(block)] for tree in trees]
    leaf_counts = [tree.is_leaf.sum() for tree in trees]
    overlaps = []
    for i, tree in enumerate(trees):
        weights, _ = block.amounts(tree)
        # These matrices make up half of all task output, so use the smallest integer type that fits.
        min_dtype = np.min_scalar_type(int(weights.sum()))
        for j in range(i):
            pair_indices = leaf_indices[i] * leaf_counts[j] + leaf_indices[j]
            sums = np.bincount(pair_indices, weights, leaf_counts[i] * leaf_counts[j])
            overlaps.append(sums.astype(min_dtype).reshape(leaf_counts[i], -1))
    return overlaps


def boost_sequentially(
    trees: Sequence[Tree],
    overlaps: Sequence[np.ndarray],
    learning_rate: float,
    limits: Regularization,
) -> None:
    """Refit each tree's leaf values to the residuals of the preceding trees and shrink them by ``learning_rate``."""
    overlap_iter = iter(overlaps)
    for i, tree in enumerate(trees):
        prediction_sums = sum(
            next(overlap_iter) @ prev_tree.value[prev_tree.is_leaf]
            for prev_tree in trees[:i]
        )
        is_leaf = tree.is_leaf
        tree.value[is_leaf] = learning_rate * (
            tree.value[is_leaf] - limits.value([tree.cover[is_leaf], prediction_sums])
        )


def update_residuals(block: Block, trees: Sequence[Tree]) -> Block:
    predictions = sum(tree.value[tree.nodes_of(block)] for tree in trees)
    if block.starts is not None:
        predictions = np.repeat(
            predictions, np.diff(block.starts, append=len(block.keys))
        )
    return block._replace(residuals=block.residuals - predictions)
