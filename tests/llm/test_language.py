from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from ratewright.llm.language import (
    NgramFeatures,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from ratewright.llm.queries import predicted_languages
from tests.llm.samples import EDGE_CASE_ROWS, corpus, generate_text

ALPHABETS = {"low": "abcdefgh", "high": "stuvwxyz"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(10)
    ]
    return fit_language_model(
        corpus(
            spark,
            [*rows, *EDGE_CASE_ROWS, (1, "123", "digits"), (2, None, "none")],
            clashing=True,
        )
    )


def test_held_out_accuracy(spark, delivered, delivered_rows):
    actual = sorted(predicted_languages(spark, delivered).collect())
    assert [row.held_out for row in actual] == [
        crc32(str(row[0]).encode()) % 4 == 2 for row in delivered_rows
    ]
    is_correct = [
        row.lang_pred == input_row[2]
        for row, input_row in zip(actual, delivered_rows, strict=True)
        if row.held_out
    ]
    assert np.mean(is_correct) >= 0.95
    assert all(0 <= row.score <= 1 for row in actual)


def test_features_ignore_adjacent_rows_case_and_punctuation():
    def extract_features(texts, index):
        buckets, offsets = NgramFeatures().extract(pa.array(texts))
        return [
            bucket_ids[offsets[index] : offsets[index + 1]].tolist()
            for bucket_ids in buckets
        ]

    assert extract_features(["ab cd"], 0) == extract_features(
        ["xy", "", "!Ab, 12 CD.", "?", "z"], 2
    )
    assert len(extract_features(["ab cd"], 0)[0]) == len(" ab cd")
    assert [
        len(extract_features(["", "1 2", "é", "-"], index)[0]) for index in range(4)
    ] == [1, 1, 2, 1]


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("high", "low")
    mixed_language_row = (
        20,
        f"{generate_text(1, 3000, ALPHABETS['low'])} {generate_text(2, 9000, ALPHABETS['high'])}",
    )
    actual = identify_languages(
        corpus(spark, [*EDGE_CASE_ROWS, mixed_language_row], clashing=True), model
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    for row in actual:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in model.languages
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
        assert 0 <= row.score <= 1 and row.guess == {"own": 1}
    assert [row.lang_pred for row in actual if row.doc_id == 20] == ["high"]


def test_filters_out_unknown_scripts_and_unselected_languages(spark, model):
    rows = [
        (1, generate_text(50, 30, ALPHABETS["low"])),
        (2, generate_text(50, 30, ALPHABETS["high"])),
        (3, "日本語の文"),
        (4, None),
    ]
    assert [
        row.doc_id for row in filter_by_language(corpus(spark, rows), model).collect()
    ] == [1, 2]
    assert [
        row.doc_id
        for row in filter_by_language(corpus(spark, rows), model, ["high"]).collect()
    ] == [2]


def test_breaks_ties_alphabetically(spark):
    documents_df = corpus(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions_df = (
        identify_languages(documents_df, fit_language_model(documents_df))
        .select("lang_pred", "score")
        .distinct()
    )
    assert list(map(tuple, predictions_df.collect())) == [("a", 0.5)]


def test_empty_training_set_and_empty_input(spark, model):
    untrained_model = fit_language_model(corpus(spark, []))
    assert (
        identify_languages(corpus(spark, [(1, "text")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(corpus(spark, []), model).collect() == []
