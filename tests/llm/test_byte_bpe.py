import base64
import random
from hashlib import sha256

import pytest
import tiktoken

from ratewright.llm import byte_bpe
from ratewright.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decoded, encode
from ratewright.llm.chunks import get_tokenizer_path
from ratewright.llm.queries import bpe_round_trip
from tests.llm.samples import EDGE_CASE_ROWS, corpus, generate_tokenizer_edge_cases

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(name):
    with open(get_tokenizer_path(name), "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_input_documents_match_tiktoken(spark, delivered, delivered_rows):
    encoding = build_tiktoken_encoding("byte_bpe_50k.tiktoken")
    for row, input_row in zip(
        sorted(bpe_round_trip(spark, delivered).collect()), delivered_rows, strict=True
    ):
        ids = encoding.encode_ordinary(input_row[1])
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), input_row[1])
        )
        assert tuple(row) == (input_row[0], len(ids), *digests)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, name, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SLAB_BYTES", 20_000)
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_tokenizer_edge_cases(3000), 100)]
    vocabulary = Vocabulary.from_file(get_tokenizer_path(name))
    encoded_df = encode(
        corpus(spark, rows, clashing=True).selectExpr("*", "text AS original"),
        vocabulary,
    )
    actual = encoded_df.withColumn("back", decoded(spark, "ids", vocabulary)).collect()
    encoding = build_tiktoken_encoding(name)
    assert len(actual) == len(rows)
    for row in actual:
        assert row.ids == encoding.encode_ordinary(row.original or ""), row.original
        assert row.back == (row.original or "").encode() and row.tokens == {"own": 1}


def test_overlapping_pairs_merge_left_to_right(spark):
    ranks = BYTE_RANKS | {
        b"aa": 256,
        b"ab": 257,
        b"aaaa": 258,
        b"abab": 259,
        b"aaa": 260,
        b"aab": 261,
    }
    encoding = tiktoken.Encoding(
        "small", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(random.Random(n).choices("aaab", k=n % 40)) for n in range(400)]
    actual = encode(
        corpus(spark, enumerate(texts)), Vocabulary.from_ranks(ranks)
    ).collect()
    assert [row.ids for row in actual] == encoding.encode_ordinary_batch(texts)


def test_rejects_ranks_not_derivable_from_merges():
    with pytest.raises(ValueError, match="not a merge"):
        Vocabulary.from_ranks(BYTE_RANKS | {b"abc": 256, b"ab": 257})


def test_unknown_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [([104, 105],), ([],), (None,), ([1, None],), ([999],), ([-1],)],
        "ids array<int>",
    )
    actual = (
        ids_df.coalesce(1)
        .select(decoded(spark, "ids", Vocabulary.from_ranks(BYTE_RANKS)))
        .collect()
    )
    assert [row[0] for row in actual] == [b"hi", b"", None, None, None, None]


def test_empty_table_and_only_empty_texts(spark):
    vocabulary = Vocabulary.from_ranks(BYTE_RANKS)
    assert encode(corpus(spark, []), vocabulary).collect() == []
    assert [
        row.ids
        for row in encode(corpus(spark, [(1, None), (2, "")]), vocabulary).collect()
    ] == [[], []]
