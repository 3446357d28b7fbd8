"""Exact Shapley (SHAP) values of tree models for one batch of rows. Runs on the executors.

The value of a feature coalition is the expected score given only those features: a split on any other feature takes
the cover-weighted average of both children. Computation is deduplicated at three levels: across rows that no tree
distinguishes, rows that a given tree doesn't distinguish, and rows that satisfy a leaf's bounds on the same features.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import iadd
from typing import NamedTuple

import numpy as np
import pandas as pd

from ratewright.models.leaves import Leaves
from ratewright.schema import FEATURES

_WIDTH = len(FEATURES)
_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss((_WIDTH + 1) // 2)


class _EncodedColumn(NamedTuple):
    """A dictionary-encoded feature column: its distinct values and each row's index into them."""

    values: np.ndarray
    codes: np.ndarray


def _merge_into_cells(
    edges: Sequence[np.ndarray], columns: Sequence[_EncodedColumn]
) -> tuple[np.ndarray, list[_EncodedColumn]]:
    """Group rows into the grid cells defined by ``edges``. Return each row's cell and the cells' upper bounds."""
    key, bounds = 0, []
    for feature_edges, (values, codes) in zip(edges, columns, strict=True):
        occupied_bins, bin_codes = np.unique(
            feature_edges.searchsorted(values), return_inverse=True
        )
        key = key * len(occupied_bins) + bin_codes.take(codes)
        bounds.append(feature_edges[occupied_bins])
    row_to_cell, keys = pd.factorize(key)
    return row_to_cell, list(
        map(
            _EncodedColumn,
            bounds,
            np.unravel_index(keys, [len(values) for values in bounds]),
        )
    )


def _leaf_shap_values(
    leaf_values: np.ndarray, cover_ratio: np.ndarray, in_bounds: np.ndarray
) -> np.ndarray:
    """Compute per-leaf Shapley values, where ``in_bounds`` marks the features that satisfy the leaf's bounds.

    A leaf's contribution to the expected score is a product with one factor per feature: ``in_bounds`` if the feature
    is known, otherwise ``cover_ratio``. The Shapley values of a product are integrals of polynomials (Owen, 1972),
    which Gauss-Legendre quadrature evaluates exactly.
    """
    factors = cover_ratio + np.multiply.outer(
        (_POINTS + 1) / 2, in_bounds - cover_ratio
    )
    leave_one_out = factors.prod(axis=2, keepdims=True) / factors
    return (
        leaf_values[:, None]
        * (in_bounds - cover_ratio)
        * np.tensordot(_WEIGHTS / 2, leave_one_out, axes=1)
    )


def _tree_shap_values(tree: Leaves, columns: Sequence[_EncodedColumn]) -> np.ndarray:
    split_features = np.flatnonzero((tree.share < 1).any(axis=0)).tolist()
    row_to_cell, cells = _merge_into_cells(
        [tree.ends(f) for f in split_features], [columns[f] for f in split_features]
    )
    # For each (leaf, cell) pair, a bitmask of the features that violate the leaf's bounds.
    violations = sum(
        (~tree.admits(feature, values).T * np.uint8(1 << feature))[:, codes]
        for feature, (values, codes) in zip(split_features, cells, strict=True)
    )
    # Pack the leaf index and bitmask into one key and deduplicate. Each leaf has only a few distinct masks.
    pair_to_key, keys = pd.factorize(
        ((np.arange(len(tree.value))[:, None] << _WIDTH) + violations).ravel()
    )
    leaf = keys >> _WIDTH
    in_bounds = (~keys[:, None] >> np.arange(_WIDTH)) & 1
    key_shap = _leaf_shap_values(tree.value[leaf], tree.share[leaf], in_bounds)
    cell_shap = reduce(
        iadd,
        (
            key_shap.take(indices, axis=0)
            for indices in pair_to_key.reshape(violations.shape)
        ),
    )
    return cell_shap.take(row_to_cell, axis=0)


def shapley_values(trees: Sequence[Leaves], z: np.ndarray) -> np.ndarray:
    """Return one row of Shapley values for each row of the standardised features ``z``."""
    all_leaves = Leaves(*map(np.concatenate, zip(*trees, strict=True)))
    columns = [
        _EncodedColumn(*np.unique(column, return_inverse=True)) for column in z.T
    ]
    row_to_cell, cells = _merge_into_cells(
        [all_leaves.ends(feature) for feature in range(_WIDTH)], columns
    )
    cell_shap = np.zeros((row_to_cell.max() + 1, _WIDTH))
    for tree in trees:
        if len(tree.value) > 1:
            cell_shap += _tree_shap_values(tree, cells)
    return cell_shap[row_to_cell]
