"""Batch text encoding that deduplicates words so the tokenizer processes each only once.

Byte-level tokenizers start a new piece at any space followed by a non-whitespace character. Splitting texts into
*chunks* at those positions does not change the tokens, and most chunks in a batch are duplicates.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from ratewright.llm.arrays import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    from_string_array,
    slice_by_size,
)

SLAB_BYTES = 2**25

_CHUNKS_PER_RUN = 256
_CHUNKS_PER_BATCH = 2**17
# Lookup table of bytes that cannot start a whitespace character in UTF-8.
_IS_NON_SPACE_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def encode_by_chunks(
    texts: pa.Array, encode: Callable[[pa.Array], np.ndarray], token_sizes: np.ndarray
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Encode ``texts``, yielding one slice of rows and its token ids at a time.

    ``encode`` returns the concatenated ids of an array of strings. ``token_sizes`` maps each id to its length in bytes.
    """
    chunks, chunk_indices, text_offsets = _deduplicate_chunks(texts)
    data, offsets = from_string_array(chunks)
    # A chunk that starts at a split point can be appended to any other, which avoids one tokenizer call per chunk.
    is_run_start = ~_find_chunk_boundaries(data, offsets[:-1])[offsets]
    is_run_start[::_CHUNKS_PER_RUN] = True
    ids = encode(to_string_array(data, offsets[is_run_start], pa.string()))
    ids_by_chunk = to_list_array(
        ids, np.searchsorted(lengths_to_offsets(token_sizes[ids]), offsets)
    )
    for rows in slice_by_size(np.diff(text_offsets) + 1, _CHUNKS_PER_BATCH):
        row_offsets = text_offsets[rows.start : rows.stop + 1]
        id_lists = ids_by_chunk.take(chunk_indices[row_offsets[0] : row_offsets[-1]])
        yield rows, to_list_array(
            id_lists.flatten(),
            id_lists.offsets.to_numpy()[row_offsets - row_offsets[0]],
        )


def _find_chunk_boundaries(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mark spaces followed by non-whitespace in the same string. The mask covers every byte plus the end offset."""
    is_non_space = np.append(_IS_NON_SPACE_BYTE[data], [False, False])
    is_non_space[starts] = False
    is_boundary = is_non_space[1:]
    is_boundary[:-1] &= data == ord(" ")
    return is_boundary


def _deduplicate_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct chunks, the dictionary index of every chunk, and each text's offset into those indices."""
    data, offsets = from_string_array(texts)
    is_boundary = _find_chunk_boundaries(data, offsets)
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = to_string_array(data, chunk_offsets, pa.string()).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, offsets),
    )
