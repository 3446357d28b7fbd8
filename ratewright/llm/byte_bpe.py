"""Byte-level BPE encoding by merge replay, and decoding.

Instead of merging word by word, each task collects the distinct words in its partition, in batches of 32 MB of text,
and applies the vocabulary's merges to all of them in rank order. No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewright.functions.sql import quoted
from ratewright.llm.arrays import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    from_string_array,
    slice_by_size,
    row_sizes,
    rebatch_by_size,
)
from ratewright.llm.chunks import SLAB_BYTES, encode_by_chunks
from ratewright.llm.corpus import PLAIN_TEXT
from ratewright.llm.merge_replay import pair_keys, replay_merges
from ratewright.operators.frames import project
from ratewright.sources.tables import parsed_schema

# GPT-2 style pre-tokenization pattern. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` indexed by ID, the ID of each byte, and sorted pair keys with their merged IDs."""

    tokens: list[bytes | None]
    byte_ids: np.ndarray
    merge_keys: np.ndarray
    merge_ranks: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a rank file where each line holds a Base64-encoded token and its rank, which is also its ID."""
        with open(path, "rb") as rank_file:
            return cls.from_ranks(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, rank_file)
                }
            )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        merges = [
            (*_find_last_merge(token, ranks), rank)
            for token, rank in ranks.items()
            if len(token) > 1
        ]
        left_ids, right_ids, merged_ids = np.array(merges, np.int32).reshape(-1, 3).T
        merge_keys = pair_keys(left_ids, right_ids)
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            tokens, byte_ids, np.sort(merge_keys), merged_ids[np.argsort(merge_keys)]
        )

    def decoding_table(self) -> pa.Array:
        """Return the tokens indexed by ID, with a trailing null sentinel for unknown IDs."""
        return pa.array([*self.tokens, None], pa.binary())


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the two IDs left after applying lower-rank merges to ``token``. No other pair can produce it."""
    token_rank = ranks[token]
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        index = pair_ranks.index(min(pair_ranks))
        if pair_ranks[index] >= token_rank:
            raise ValueError(f"{token!r} is not a merge of two tokens of lower rank")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def encode(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full text, replacing ``text`` with ``ids``. Special tokens are treated as ordinary text.

    Null or empty text produces no IDs, and invalid UTF-8 is replaced before encoding. Identical pairs merge left to
    right. Rows are encoded independently, regardless of their other columns, and an empty input returns no rows.

    ``round_trip`` adds the decoded bytes as ``decoded``, avoiding the second Python worker a separate step would need.
    """
    sc = documents.sparkSession.sparkContext
    encoding_tables_bc = sc.broadcast(
        (vocabulary.byte_ids, vocabulary.merge_keys, vocabulary.merge_ranks)
    )
    decoding_table_bc = sc.broadcast(vocabulary.decoding_table())

    def encode_strings(strings: pa.Array) -> np.ndarray:
        byte_ids, merge_keys, merge_ranks = encoding_tables_bc.value
        words = _pretokenize(strings).dictionary_encode()
        pa.default_memory_pool().release_unused()
        word_bytes, word_offsets = from_string_array(words.dictionary)
        encoded_words = to_list_array(
            *replay_merges(byte_ids[word_bytes], word_offsets, merge_keys, merge_ranks)
        )
        return encoded_words.take(words.indices).flatten().to_numpy()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, SLAB_BYTES):
            for row_slice, ids in encode_by_chunks(
                batch["text"], encode_strings, token_lengths
            ):
                encoded = (
                    batch[row_slice].append_column("ids", ids).drop_columns("text")
                )
                yield (
                    encoded.append_column(
                        "decoded", _decode_token_lists(ids, decoding_table_bc.value)
                    )
                    if round_trip
                    else encoded
                )
            pa.default_memory_pool().release_unused()

    token_lengths = np.array(
        [len(token or b"") for token in vocabulary.tokens], np.int16
    )
    encoded_schema = parsed_schema(
        "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    )
    # Alias passthrough columns by position, since Python UDFs do not support every column name.
    passthrough_cols = documents.drop("text", *encoded_schema.names).columns
    input_df = project(
        documents,
        text=PLAIN_TEXT,
        **{f"_{index}": quoted(name) for index, name in enumerate(passthrough_cols)},
    )
    output_schema = StructType([*input_df.drop("text").schema, *encoded_schema])
    return input_df.mapInArrow(encode_partition, output_schema).toDF(
        *passthrough_cols, *encoded_schema.names
    )


def _pretokenize(strings: pa.Array) -> pa.Array:
    find_pretokens = regex.compile(SPLIT_PATTERN).findall
    chunks = [
        pa.array(
            [
                pretoken
                for string in strings[row_slice].to_pylist()
                for pretoken in find_pretokens(string)
            ],
            pa.string(),
        )
        for row_slice in slice_by_size(row_sizes(strings), 2**19)
    ]
    return pa.chunked_array(chunks, pa.string()).combine_chunks()


def decoded(spark: SparkSession, ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ID lists to bytes. The result is null if the list is null or contains a null or unknown ID."""
    decoding_table_bc = spark.sparkContext.broadcast(vocabulary.decoding_table())

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                _decode_token_lists(id_lists[row_slice], decoding_table_bc.value)
                for row_slice in slice_by_size(lengths + 1, 2**19)
            ]
        )

    return decode(ids)


def _decode_token_lists(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    list_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    decoded_tokens = tokens.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    token_bytes, token_offsets = from_string_array(decoded_tokens.fill_null(b""))
    cumulative_null_counts = np.searchsorted(
        np.flatnonzero(decoded_tokens.is_null()), list_offsets
    )
    is_decodable = id_lists.is_valid().to_numpy(zero_copy_only=False) & (
        np.diff(cumulative_null_counts) == 0
    )
    return pc.if_else(
        is_decodable,
        to_string_array(token_bytes, token_offsets[list_offsets], pa.binary()),
        None,
    )
