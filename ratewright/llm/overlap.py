"""Exact Jaccard similarity checks per tile, using matrix multiplication."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewright.llm.arrays import from_list_array, label_components
from ratewright.operators.frames import project

_COLUMNS_PER_BATCH = 4096


def find_links_in_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return one row per tile and set whose similarity to a set in the tile's other block meets ``threshold``.

    ``b`` is the set, ``links`` is the sum of ``copies`` over its matches, and ``a`` is the representative of its
    connected component within the tile. These edges yield the same components as all similar pairs, in far fewer rows.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        low, high = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("in_low", "in_high")
        )
        elements, offsets = from_list_array(tile["elements"].combine_chunks())
        sizes = np.diff(offsets)
        intersection = _count_shared_elements(elements, sizes, low, high)
        is_match = (
            intersection / (sizes[low, None] + sizes[high] - intersection) >= threshold
        )
        rows, columns = np.nonzero(
            np.triu(is_match, 1) if np.array_equal(low, high) else is_match
        )
        left, right = low[rows], high[columns]
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        edges = pa.table(
            {
                "a": ids[label_components(len(ids), left, right)],
                "b": ids,
                "links": links.astype(np.int64),
            }
        )
        return edges.filter(links > 0)

    flagged = project(
        tiles,
        "low",
        "high",
        "set_id",
        "copies",
        "elements",
        in_low="block = low",
        in_high="block = high",
    )
    return flagged.groupBy("low", "high").applyInArrow(
        compare_tile, "a long, b long, links long"
    )


def find_earliest_matches_in_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Per tile, pair each set ``b`` with the lowest-id set ``a`` that meets ``threshold`` and has a lower ``text_id``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_numpy()
        text_ids = tile["text_id"].to_numpy()
        low, high = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("in_low", "in_high")
        )
        elements, offsets = from_list_array(tile["elements"].combine_chunks())
        sizes = np.diff(offsets)
        intersection = _count_shared_elements(elements, sizes, low, high)
        rows, columns = np.nonzero(
            intersection / (sizes[low, None] + sizes[high] - intersection) >= threshold
        )
        min_ids = ids.copy()
        for left, right in (low[rows], high[columns]), (high[columns], low[rows]):
            is_earlier = text_ids[left] < text_ids[right]
            np.minimum.at(min_ids, right[is_earlier], ids[left[is_earlier]])
        return pa.table({"a": min_ids, "b": ids}).filter(min_ids < ids)

    flagged = project(
        tiles,
        "low",
        "high",
        "set_id",
        "text_id",
        "elements",
        in_low="block = low",
        in_high="block = high",
    )
    return flagged.groupBy("low", "high").applyInArrow(compare_tile, "a long, b long")


def _count_shared_elements(
    elements: np.ndarray, sizes: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes between the sets in ``low`` and ``high``. Self-pairs may be undercounted."""
    order = np.argsort(elements)
    _, frequencies = np.unique(elements[order], return_counts=True)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    intersection = np.zeros((len(low), len(high)))
    offset = 0
    for batch_start in range(0, len(frequencies), _COLUMNS_PER_BATCH):
        counts = frequencies[batch_start : batch_start + _COLUMNS_PER_BATCH]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[set_indices[offset : offset + len(columns)], columns] = 1
        intersection += incidence[low] @ incidence[high].T
        offset += len(columns)
    return intersection
