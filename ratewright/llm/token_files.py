"""Token id storage using directly addressable codes (DACs).

A token store is a directory of two Parquet tables, so Spark can commit it on any file system and retry failed tasks:

- ``segments``: one file per ``part``, a range partition of the documents. Each row holds complete documents, about
  300,000 tokens in total: their ``doc_ids``, their token ``bounds``, the first token's ``offset`` within the partition,
  and the DAC ``levels``.
- ``parts``: the global token offset (``part_start``) of each ``part``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from ratewright.llm.addressable_codes import (
    Level,
    decode_levels,
    encode_levels,
    decode_at_positions,
)
from ratewright.llm.arrays import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    from_list_array,
    slice_by_size,
    row_sizes,
    rebatch_by_size,
)
from ratewright.llm.chunks import SLAB_BYTES, encode_by_chunks
from ratewright.llm.corpus import PLAIN_TEXT
from ratewright.operators.frames import aggregate, project
from ratewright.operators.joins import lookup_join
from ratewright.operators.ordering import with_running_totals
from ratewright.sources.location import Location
from ratewright.sources.outputs import read_parquet
from ratewright.sources.tables import parsed_schema

_SEGMENT_SCHEMA = """offset long, size long, doc_ids array<long>, bounds array<long>,
    levels array<struct<width: int, chunks: binary, continues: binary, ranks: binary>>"""
# Store the codes without further compression, in row groups of a few segments.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}
_TEXT_BYTES_PER_CALL = 2**19
_PAGE_TOKENS = 2**16


@dataclass(frozen=True)
class TokenStore:
    folder: Location

    def write(self, documents: DataFrame, tokenizer_path: str, end_id: int) -> None:
        """Tokenize each text in full with a Hugging Face ``tokenizers`` file, append ``end_id`` and write the ids.

        Documents are sorted by ascending ``doc_id``, with nulls last and ties broken by text hash. Duplicate rows are
        preserved. A null or empty text produces only ``end_id``, and special token strings are encoded as ordinary
        text. Empty input creates an empty store, and extra columns are ignored. The write is atomic and fails if the
        directory already exists.
        """
        spark = documents.sparkSession
        with open(tokenizer_path, encoding="utf-8") as file:
            tokenizer_json = file.read()
        tokenizer_broadcast = spark.sparkContext.broadcast(
            (tokenizer_json, _get_token_sizes(json.loads(tokenizer_json)))
        )
        schema = to_arrow_schema(parsed_schema(_SEGMENT_SCHEMA))

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            offset = 0
            for doc_ids, token_lists in _tokenize_batches(
                batches, *tokenizer_broadcast.value
            ):
                ids, bounds = from_list_array(token_lists)
                ids = np.insert(ids, bounds[1:], end_id)
                segment = {
                    "offset": offset,
                    "size": len(ids),
                    "doc_ids": doc_ids.to_pylist(),
                    "bounds": bounds + np.arange(len(bounds)),
                    "levels": [level._asdict() for level in encode_levels(ids)],
                }
                yield pa.RecordBatch.from_pylist([segment], schema)
                offset += len(ids)

        sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
        texts = project(documents, doc_id="bigint(doc_id)", text=PLAIN_TEXT).orderBy(
            *sort_keys
        )
        segments = project(
            texts.mapInArrow(encode_partition, _SEGMENT_SCHEMA),
            "*",
            part="spark_partition_id()",
        )
        with self.folder.staged() as staging_dir:
            segments.write.options(**_FILE_OPTIONS).parquet(
                (staging_dir / "segments").path
            )
            sizes = aggregate(
                TokenStore(staging_dir)._segments(), "part", size="sum(size)"
            )
            partitions = with_running_totals(
                sizes, [], ["part"], block="part DIV 4096", end="size"
            )
            project(partitions, "part", part_start="end - size").write.parquet(
                (staging_dir / "parts").path
            )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global token offset (``start``), ``n_tokens`` and token ``ids``.

        The ids include the end-of-document token and are packed as little-endian unsigned 32-bit integers.
        """

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in _iter_rows(batches):
                ids = decode_levels(
                    [Level(**level) for level in segment["levels"]], segment["size"]
                )
                bounds = np.array(segment["bounds"])
                columns = {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_string_array(
                        ids.astype("<u4", copy=False).view(np.uint8),
                        4 * bounds,
                        pa.binary(),
                    ),
                }
                yield pa.record_batch(columns)

        return self._located().mapInArrow(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the token ``id`` at each distinct global ``position``, skipping null and out-of-range positions."""

        def decode_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in _iter_rows(batches):
                token_positions = np.array(segment["positions"])
                ids = decode_at_positions(
                    [Level(**level) for level in segment["levels"]],
                    token_positions - segment["start"],
                )
                yield pa.record_batch({"position": token_positions, "id": ids})

        segments = self._located()
        pages_expr = f"explode(sequence(start DIV {_PAGE_TOKENS}, (start + size - 1) DIV {_PAGE_TOKENS}))"
        unique_positions = project(positions, position="bigint(position)").distinct()
        paged_positions = project(
            unique_positions, "position", page=f"position DIV {_PAGE_TOKENS}"
        )
        candidates = paged_positions.join(
            project(segments, "start", "size", page=pages_expr), "page"
        )
        in_range = candidates.where("position >= start AND position < start + size")
        positions_by_segment = aggregate(
            in_range, "start", positions="collect_list(position)"
        )
        matched_segments = lookup_join(
            segments.select("start", "levels"), positions_by_segment, ["start"], "start"
        )
        return matched_segments.mapInArrow(decode_tokens, "position long, id long")

    def _segments(self) -> DataFrame:
        return read_parquet(f"{_SEGMENT_SCHEMA}, part int", self.folder / "segments")

    def _located(self) -> DataFrame:
        partitions = read_parquet("part int, part_start long", self.folder / "parts")
        segments = lookup_join(self._segments(), partitions, ["part"], "offset")
        return project(
            segments, "size", "doc_ids", "bounds", "levels", start="part_start + offset"
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _get_token_sizes(config: dict) -> np.ndarray | None:
    """Return byte lengths by token id, or None unless the tokenizer is a plain byte-level BPE that allows chunking."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(model["vocab"].values()) + 1, np.int16)
    sizes[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    return sizes


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    token_sizes: np.ndarray | None,
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield document ids and their token id lists, one segment at a time."""
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batched(texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        for rows in slice_by_size(row_sizes(texts), _TEXT_BYTES_PER_CALL):
            encodings = tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
            yield rows, to_list_array(
                ids,
                lengths_to_offsets(np.array([len(encoding) for encoding in encodings])),
            )

    def encode_flat(texts: pa.Array) -> np.ndarray:
        return pa.chunked_array(
            [token_lists.flatten() for _, token_lists in encode_batched(texts)],
            pa.uint32(),
        ).to_numpy()

    for batch in rebatch_by_size(batches, SLAB_BYTES):
        texts = batch["text"]
        encoded = (
            encode_batched(texts)
            if token_sizes is None
            else encode_by_chunks(texts, encode_flat, token_sizes)
        )
        for rows, token_lists in encoded:
            yield batch["doc_id"][rows], token_lists
