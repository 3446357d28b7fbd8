"""Word shingling and MinHash signatures for batches of texts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ratewright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    splitmix64,
)

# Bytes of text per batch, sized so that the shingle arrays fit in the CPU cache.
SLAB_BYTES = 2**20


class HashedWords(NamedTuple):
    """Hashes of the lowercased words in a batch of texts, with the offsets of each text and line."""

    hashes: np.ndarray
    text_bounds: np.ndarray
    line_bounds: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    lines = pc.split_pattern(pc.utf8_lower(texts), "\n")
    tokens = pc.ascii_split_whitespace(lines.flatten())
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]
    is_word = hashes != xxh3_64_intdigest(b"")
    line_offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return HashedWords(
        hashes[is_word], line_offsets[lines.offsets.to_numpy()], line_offsets
    )


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining overlapping windows of doubling size."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size = window_size + step
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    return reduce_sliding_windows(
        hashes, width, lambda left, right: splitmix64(left * np.uint64(3) + right)
    )


def compute_shingles(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles of each word range and their offsets. Short or empty ranges are padded to one shingle."""
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[expand_ranges(padded_offsets[:-1], lengths)] = hashes[
        expand_ranges(starts, lengths)
    ]
    counts = np.diff(padded_offsets) - width + 1
    return rolling_hashes(padded, width)[
        expand_ranges(padded_offsets[:-1], counts)
    ], lengths_to_offsets(counts)


def to_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Deduplicate the shingles in each list and return them as signed 64-bit integers for Spark."""
    shingles = shingles.astype(np.int64)
    for start, stop in zip(offsets[:-1], offsets[1:]):
        shingles[start:stop].sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = shingles[1:] != shingles[:-1]
    is_new[offsets[:-1]] = True
    return to_list_array(shingles[is_new], lengths_to_offsets(is_new)[offsets])


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int, seed: int
) -> np.ndarray:
    """Compute ``n_hashes`` MinHash values per list. Each value's collision probability is the Jaccard similarity."""
    factors = (
        np.random.default_rng(seed).integers(0, 2**32, (n_hashes, 2), np.uint32) | 1
    )
    low = shingles.astype(np.uint32)
    high = (shingles >> 32).astype(np.uint32)
    minhashes = np.empty((len(offsets) - 1, n_hashes), np.uint32)
    for i, (low_factor, high_factor) in enumerate(factors):
        minhashes[:, i] = np.minimum.reduceat(
            low * low_factor + high * high_factor, offsets[:-1]
        )
    return minhashes
