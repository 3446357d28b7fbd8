from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratewright.llm.addressable_codes import (
    decode_levels,
    encode_levels,
    decode_at_positions,
)
from ratewright.llm.chunks import get_tokenizer_path
from ratewright.llm.queries import token_file_digests
from ratewright.llm.token_files import TokenStore
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    corpus,
    sort_rows,
    generate_tokenizer_edge_cases,
)


def get_reference_token_ids(tokenizer_name, rows, end_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@given(st.lists(st.integers(0, 20) | st.integers(0, 2**32 - 1), max_size=200))
def test_encoding_round_trips_and_supports_random_access(values):
    levels = encode_levels(np.array(values, np.uint32))
    assert decode_levels(levels, len(values)).tolist() == values
    assert (
        decode_at_positions(levels, np.arange(len(values))[::-1]).tolist()
        == values[::-1]
    )


def test_skewed_values_encode_compactly_in_multiple_levels():
    values = np.minimum(np.random.default_rng(1).zipf(1.2, 100_000), 60_000)
    levels = encode_levels(values)
    assert len(levels) > 1 and sum(
        len(part) for level in levels for part in level[1:]
    ) < 1.25 * len(values)
    assert np.array_equal(decode_at_positions(levels, np.arange(len(values))), values)


def test_token_file_digests_match_reference_tokenizer(spark, delivered, delivered_rows):
    token_ids = get_reference_token_ids("byte_bpe_50k.json", delivered_rows, 0)
    expected = [
        (row[0], start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        for row, ids, start in zip(
            delivered_rows, token_ids, accumulate(map(len, token_ids), initial=0)
        )
    ]
    assert sort_rows(token_file_digests(spark, delivered).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_store_round_trips_edge_cases_and_supports_random_access(
    spark, folder, name, as_if_large
):
    rows = [*enumerate(generate_tokenizer_edge_cases(2000), 100), *EDGE_CASE_ROWS]
    store = TokenStore(folder / "tokens")
    store.write(
        corpus(spark, rows, clashing=True), get_tokenizer_path(name), end_id=70_000
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
        for row in store.documents().sort("start").collect()
    ]
    assert sort_rows(actual) == sort_rows(
        zip((row[0] for row in rows), get_reference_token_ids(name, rows, 70_000))
    )
    assert [row[0] for row in actual] == sorted(
        (row[0] for row in rows), key=lambda id_: (id_ is None, id_)
    )

    tokens = [token for _, ids in actual for token in ids]
    positions = [*range(0, len(tokens), 97), len(tokens) - 1]
    positions_df = spark.createDataFrame(
        zip([*positions, 0, -1, None, len(tokens)]), "position long"
    )
    assert sorted(map(tuple, store.tokens_at(positions_df).collect())) == [
        (i, tokens[i]) for i in sorted({*positions})
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, folder):
    store = TokenStore(folder / "tokens")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    store.write(corpus(spark, []), tokenizer_path, 0)
    with pytest.raises(FileExistsError):
        store.write(corpus(spark, [(1, None)]), tokenizer_path, 0)
    assert store.documents().collect() == []
