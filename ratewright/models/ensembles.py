"""Distributed training of random forests and gradient-boosted trees.

Each tree level takes one pass over the data, in which every partition builds histograms of its records. All trees of
a forest share these passes, as do the trees of one boosting *step*. The trees of a step choose their splits together.
Their leaf values are then fitted sequentially, each on the exact residuals of the preceding trees. A step contains as
many rounds as add up to the learning rate ``rate_per_step``. A value of 0 gives standard boosting, one round per step.

Records with identical bins follow the same path through every tree. In large datasets they are co-located and merged
into one weighted row, after each has been sampled independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row

from ratewright.functions.hashing import row_hash
from ratewright.models.growing import (
    Block,
    BlockSamples,
    Regularization,
    Tree,
    update_residuals,
    boost_sequentially,
    leaf_overlaps,
)
from ratewright.models.model import NODE_TYPE, Model
from ratewright.models.moments import Moments
from ratewright.operators.frames import project
from ratewright.operators.joins import find_hot_keys
from ratewright.operators.quantiles import compute_cut_points
from ratewright.operators.scaling import Scaler
from ratewright.schema import FEATURES, INDICATORS, TARGET
from ratewright.session import get_checkpoint_dir

# L2 regularization for boosting: added to a leaf's record count to shrink the values of small leaves towards 0.
_BOOSTING_L2 = 1.0
# Maximum number of sums a task computes per pass. Levels that need more are split across several passes.
SUMS_PER_PASS = 2**22
# Up to this many tasks, partial sums are collected directly to the driver to avoid a shuffle.
_MAX_TASKS_TO_COLLECT = 2
_MIN_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 4_000_000
# Below this row count, too few records have identical bins for merging to be worthwhile.
_LEAST_ROWS_TO_MERGE = 500_000
# Sample size per task, large enough to detect hot bin combinations that would overload a task.
_PROBED_ROWS_PER_TASK = 10_000
_BATCHES_PER_BLOCK = 4
_BATCHES_PER_MERGED_BLOCK = 32
# A checkpoint writes a full copy of the records, so take one only when the lineage would get too deep for a task.
_STEPS_PER_CHECKPOINT = 50
_RECORD_TYPE = np.dtype(
    [("bins", np.uint16, len(FEATURES)), ("residuals", np.float64), ("keys", np.uint64)]
)
_BINS_TYPE = pa.binary(_RECORD_TYPE["bins"].itemsize)

Parameters = Mapping[str, float]
Sums = list[np.ndarray]


@dataclass(frozen=True, eq=False)
class SplitGrid:
    """Candidate split thresholds for each feature."""

    cuts: Sequence[np.ndarray]

    @classmethod
    def fit(cls, records: DataFrame, max_bins: int) -> SplitGrid:
        if not 2 <= max_bins < 2**16:
            raise ValueError("max_bins must lie between 2 and 65535")
        numeric_cuts = compute_cut_points(
            records, [name for name in FEATURES if name not in INDICATORS], max_bins
        )
        # A threshold of 0 separates an indicator's two values, whether or not it has been standardised.
        return cls([numeric_cuts.get(name, np.zeros(1)) for name in FEATURES])

    @property
    def bin_starts(self) -> np.ndarray:
        return np.cumsum([0, *(len(cuts) + 1 for cuts in self.cuts)])

    def stored_nodes(self, trees: Sequence[Tree], scaler: Scaler) -> pa.StructArray:
        """Convert the trees' nodes to the storage schema, replacing bin indices with standardised thresholds."""
        bin_edges = [
            np.append(cuts - center, 0) / scale
            for cuts, center, scale in zip(self.cuts, *scaler, strict=True)
        ]
        feature, split_bin, left, cover, value, is_leaf = (
            np.concatenate([getattr(tree, name) for tree in trees])
            for name in ("feature", "bin", "left", "cover", "value", "is_leaf")
        )
        threshold = np.concatenate(bin_edges)[
            self.bin_starts[feature] + split_bin * ~is_leaf
        ]
        columns = [
            np.repeat(np.arange(len(trees)), [len(tree.left) for tree in trees]),
            np.concatenate([np.arange(len(tree.left)) for tree in trees]),
            *(
                pa.array(split_field, mask=is_leaf)
                for split_field in (feature, threshold, left, left + 1)
            ),
            pa.array(value, mask=~is_leaf),
            np.maximum(cover, 1),
        ]
        return pa.StructArray.from_arrays(columns, NODE_TYPE.names).cast(NODE_TYPE)


def _bin_records(keyed: DataFrame, grid: SplitGrid, mean: float) -> DataFrame:
    """Return each record's ``bins`` packed into one binary value, its ``residual`` from ``mean``, and its ``key``."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.empty((len(batch), len(FEATURES)), np.uint16)
            for feature_index, (name, cuts) in enumerate(
                zip(FEATURES, grid.cuts, strict=True)
            ):
                bins[:, feature_index] = cuts.searchsorted(batch[name].to_numpy())
            packed = pa.Array.from_buffers(
                _BINS_TYPE, len(batch), [None, pa.py_buffer(bins)]
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "bins": packed,
                    "residual": batch[TARGET].to_numpy() - mean,
                    "key": batch["key"],
                }
            )

    return keyed.mapInArrow(bin_batches, "bins binary, residual double, key long")


class _CachedBlocks:
    """Binned records and their residuals, cached on the executors. Spark recomputes any lost partition.

    An RDD is used because training makes many short passes whose output arrays only need to be summed.
    """

    def __init__(self, records: DataFrame, moments: Moments, grid: SplitGrid) -> None:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in batched(
                batches,
                _BATCHES_PER_MERGED_BLOCK if should_merge else _BATCHES_PER_BLOCK,
            ):
                batch = pa.concat_batches(chunk)
                packed = np.empty(len(batch), _RECORD_TYPE)
                _, bins = batch["bins"].cast(_BINS_TYPE).buffers()
                packed["bins"] = np.frombuffer(bins, _RECORD_TYPE["bins"], len(batch))
                packed["residuals"], packed["keys"] = (
                    batch["residual"].to_numpy(),
                    batch["key"].to_numpy(),
                )
                yield pa.record_batch({"block": [packed.tobytes()]})

        def unpack(row: Row) -> Block:
            packed = np.frombuffer(row.block, _RECORD_TYPE)
            block = Block(*(packed[name].T.copy() for name in _RECORD_TYPE.names))
            return block.merged() if should_merge else block

        get_checkpoint_dir(records.sparkSession)
        mean = moments.target_mean
        parallelism = records.sparkSession.sparkContext.defaultParallelism
        num_rows = moments.count
        should_merge = moments.count >= _LEAST_ROWS_TO_MERGE
        num_tasks = math.ceil(
            max(
                2,
                min(parallelism, num_rows // _MIN_ROWS_PER_TASK),
                num_rows / _MOST_ROWS_PER_TASK,
            )
        )
        keyed = project(
            records,
            *FEATURES,
            key=row_hash(records.columns),
            **{TARGET: f"double({TARGET})"},
        )
        binned = _bin_records(keyed, grid, mean)
        if should_merge:
            sample = keyed.filter(
                f"pmod(key, {math.ceil(num_rows / num_tasks / _PROBED_ROWS_PER_TASK)}) = 0"
            )
            salt_buckets = find_hot_keys(
                _bin_records(sample, grid, mean), ["bins"]
            ).parts_of(["bins"])
            salted = project(binned, "*", part=f"pmod(key, {salt_buckets})")
            partitioned = (
                salted.repartition(num_tasks, "bins", "part")
                .drop("part")
                .sortWithinPartitions("bins", "key")
            )
        else:
            partitioned = binned.repartition(num_tasks, "key").sortWithinPartitions(
                "key"
            )
        self._first = (
            partitioned.mapInArrow(pack, "block binary")
            .rdd.map(unpack)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._blocks = self._drawn = self._first
        self._merges = should_merge
        self._outdated = []
        self._steps = []

    def draw(self, trees: Sequence[Tree]) -> None:
        """If records are merged, cache the samples for ``trees`` so that all training passes can reuse them."""
        if self._merges:
            self._drawn = self._blocks.map(
                lambda block: block.drawn_for(trees)
            ).persist(StorageLevel.MEMORY_AND_DISK)

    def total(
        self,
        map_fn: Callable[[Block | BlockSamples], Sums],
        finalizers: Sequence[Callable[[np.ndarray], Any]],
    ) -> list:
        """Sum the n-th array returned by ``map_fn`` across all blocks, apply ``finalizers[n]`` and collect the results.

        Unless there are very few tasks, both steps run on the executors, so the amount of data sent to the driver does
        not grow with the number of records or tasks.
        """

        def add_sums(acc: Sums, sums: Sums) -> Sums:
            return [
                np.add(left, right, dtype=float)
                for left, right in zip(acc, sums, strict=True)
            ]

        def sum_partition(
            partition_id: int, blocks: Iterable[Block | BlockSamples]
        ) -> Iterator[tuple[int, tuple[int, np.ndarray]]]:
            block_sums = map(map_fn, blocks)
            for i, sums in enumerate(
                reduce(add_sums, block_sums, next(block_sums, []))
            ):
                yield i, (partition_id, sums)

        def sum_in_order(partial_sums: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
            """Sum in partition order so that floating-point rounding, and therefore every tree, is deterministic."""
            return reduce(
                partial(np.add, dtype=float), (sums for _, sums in sorted(partial_sums))
            )

        num_tasks = self._drawn.getNumPartitions()
        if num_tasks <= _MAX_TASKS_TO_COLLECT:
            results = [
                finalizers[i](sums)
                for i, sums in enumerate(self._drawn.map(map_fn).reduce(add_sums))
            ]
        else:
            grouped = self._drawn.mapPartitionsWithIndex(sum_partition).groupByKey(
                math.isqrt(num_tasks - 1) + 1
            )
            totals = grouped.map(
                lambda group: (group[0], finalizers[group[0]](sum_in_order(group[1])))
            )
            results = [result for _, result in sorted(totals.collect())]
            totals.cleanShuffleDependencies()
        while self._outdated:
            self._outdated.pop().unpersist()
        return results

    def subtract(self, trees: Sequence[Tree]) -> None:
        broadcast_trees = self._blocks.context.broadcast(trees)
        self._steps.append(broadcast_trees)
        self._outdated.append(self._blocks)
        if self._drawn is not self._blocks:
            self._drawn.unpersist()
        self._blocks = self._drawn = self._blocks.map(
            lambda block: update_residuals(block, broadcast_trees.value)
        )
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        if len(self._steps) % _STEPS_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def close(self) -> None:
        for blocks in {self._blocks, self._drawn, *self._outdated}:
            blocks.unpersist()
        self._first.cleanShuffleDependencies()
        for broadcast_trees in self._steps:
            broadcast_trees.destroy()


def _compute_histograms(
    block: Block | BlockSamples,
    work: Sequence[tuple[Tree, range]],
    bin_starts: np.ndarray,
) -> Sums:
    return [tree.histograms(block, nodes, bin_starts) for tree, nodes in work]


def _grow_trees(
    trees: Sequence[Tree],
    blocks: _CachedBlocks,
    grid: SplitGrid,
    max_depth: int,
    limits: Regularization,
) -> None:
    bin_starts, level_starts = grid.bin_starts, [0] * len(trees)
    max_nodes = max(SUMS_PER_PASS // (2 * int(bin_starts[-1])), 1)
    blocks.draw(trees)
    for _ in range(max_depth):
        levels = [
            (tree, range(start, len(tree.left)))
            for tree, start in zip(trees, level_starts, strict=True)
        ]
        work = [
            (tree, nodes[i : i + max_nodes])
            for tree, nodes in levels
            for i in range(0, len(nodes), max_nodes)
        ]
        level_starts = [len(tree.left) for tree in trees]
        for batch in batched(
            work, max_nodes // max((len(nodes) for _, nodes in work), default=1)
        ):
            split_finders = [
                partial(tree.best_splits, bin_starts=bin_starts, limits=limits)
                for tree, _ in batch
            ]
            best_splits = blocks.total(
                partial(_compute_histograms, work=batch, bin_starts=bin_starts),
                split_finders,
            )
            for (tree, nodes), splits in zip(batch, best_splits, strict=True):
                tree.split(nodes, splits, bin_starts, limits)


def _compute_leaf_overlaps(trees: Sequence[Tree], blocks: _CachedBlocks) -> Sums:
    def downcast(weights: np.ndarray) -> np.ndarray:
        return weights.astype(np.min_scalar_type(int(weights.max())))

    num_pairs = math.comb(len(trees), 2)
    return (
        blocks.total(partial(leaf_overlaps, trees=trees), [downcast] * num_pairs)
        if num_pairs
        else []
    )


def _init_trees(
    parameters: Parameters, features: int, share: float | None
) -> list[Tree]:
    rng = np.random.default_rng(parameters["random_state"])
    return [
        Tree(
            int(rng.integers(2**63)),
            rng.permutation(len(FEATURES))[:features].tolist(),
            share,
        )
        for _ in range(parameters["n_estimators"])
    ]


def _fit_random_forest(
    blocks: _CachedBlocks, grid: SplitGrid, parameters: Parameters
) -> list[Tree]:
    trees = _init_trees(parameters, len(FEATURES), share=None)
    _grow_trees(trees, blocks, grid, parameters["max_depth"], Regularization())
    for tree in trees:
        # Shrink leaf values slightly so that rounding cannot push their sum outside the target range.
        tree.value *= (1 - 1e-10) / len(trees)
    return trees


def _fit_boosted_trees(
    blocks: _CachedBlocks, grid: SplitGrid, parameters: Parameters
) -> list[Tree]:
    num_features = max(int(parameters["colsample_bytree"] * len(FEATURES)), 1)
    trees = _init_trees(parameters, num_features, parameters["subsample"])
    learning_rate = parameters["learning_rate"]
    limits = Regularization(parameters["min_child_weight"], _BOOSTING_L2)
    rounds_per_step = min(
        max(int(parameters["rate_per_step"] / learning_rate + 1e-9), 1), len(trees)
    )
    if math.comb(rounds_per_step, 2) * 4 ** parameters["max_depth"] > SUMS_PER_PASS:
        raise ValueError(
            f"steps of {rounds_per_step} trees this deep have too many pairs of leaves; lower rate_per_step"
        )
    for step_trees in batched(trees, rounds_per_step):
        _grow_trees(step_trees, blocks, grid, parameters["max_depth"], limits)
        boost_sequentially(
            step_trees,
            _compute_leaf_overlaps(step_trees, blocks),
            learning_rate,
            limits,
        )
        blocks.subtract(step_trees)
    return trees


TREE_TRAINERS = {
    "random_forest": _fit_random_forest,
    "boosted_trees": _fit_boosted_trees,
}


def fit_trees(
    records: DataFrame, moments: Moments, family: str, parameters: Parameters
) -> Model:
    """Fit a tree ensemble on all ``records``. Row sampling is determined by a hash of all columns, including ids."""
    grid = SplitGrid.fit(records, parameters["max_bins"])
    with closing(_CachedBlocks(records, moments, grid)) as blocks:
        trees = TREE_TRAINERS[family](blocks, grid, parameters)
    return Model(
        family,
        moments.scaler,
        float(moments.target_mean),
        nodes=grid.stored_nodes(trees, moments.scaler),
    )
