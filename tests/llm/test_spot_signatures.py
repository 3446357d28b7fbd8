import random

import pytest
import regex

from ratewright.llm.queries import spot_signature_classes
from ratewright.llm.spot_signatures import (
    SpotSettings,
    cluster_by_signatures,
    with_signatures,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    find_connected_components,
    corpus,
    mutate_words,
    sort_rows,
    jaccard,
    get_min_id,
    find_similar_sets,
    generate_text,
)


def signatures(text, settings=SpotSettings()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def get_chain(position):
        content_words = [
            word
            for word in words[position + 1 : position + 200]
            if word not in settings.anchors
        ]
        return content_words[settings.distance - 1 :: settings.distance][
            : settings.chain
        ]

    spot_sigs = {
        (word, *get_chain(i))
        for i, word in enumerate(words)
        if word in settings.anchors and get_chain(i)
    }
    fallback_sigs = {
        (word, *get_chain(i))
        for i, word in enumerate(words)
        if word not in settings.anchors
    }
    return (
        spot_sigs | fallback_sigs
        if len(fallback_sigs) > settings.chains_per_spot * len(spot_sigs)
        else spot_sigs or {(text or "",)}
    )


def generate_text_with_stopwords(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["the", "of", word, word])
        for word in generate_text(seed, num_words).split()
    )


def compute_expected_clusters(rows):
    clusters = find_connected_components(
        find_similar_sets([signatures(row[1]) for row in rows], 0.8)
    )
    return [(row[0], get_min_id(rows, cluster)) for row, cluster in zip(rows, clusters)]


@pytest.mark.parametrize(
    "settings", [SpotSettings(), SpotSettings(chain=2, distance=2)]
)
def test_signature_similarity_matches_brute_force(spark, settings):
    text = generate_text_with_stopwords(1, 80)
    rows = [
        *EDGE_CASE_ROWS,
        (20, text),
        (21, mutate_words(text, 1, 5)),
        (22, f"Home | Login | Cart\n{text.upper()}!"),
    ]
    rows += [
        (23, "the of the"),
        (24, "cats chase mice of"),
        (25, "cats chase mice"),
        (26, "see the end"),
    ]
    actual = with_signatures(corpus(spark, rows, clashing=True), settings).collect()
    expected = [signatures(row.text, settings) for row in actual]
    assert len(actual) == len(rows) and all(row.words == {"own": 1} for row in actual)
    for row, chains in zip(actual, expected):
        assert row.signatures == sorted(set(row.signatures)) and len(
            row.signatures
        ) == len(chains)
        assert [
            jaccard({*row.signatures}, {*other.signatures}) for other in actual
        ] == [jaccard(chains, other) for other in expected]
    by_id = {row.doc_id: row.signatures for row in actual}
    assert by_id[20] == by_id[22]


def test_input_document_clusters_match_brute_force(spark, delivered, delivered_rows):
    assert sort_rows(spot_signature_classes(spark, delivered).collect()) == sort_rows(
        compute_expected_clusters(delivered_rows)
    )


def test_edge_cases_skewed_groups_and_varied_lengths_match_brute_force(
    spark, as_if_large
):
    text = generate_text_with_stopwords("original", 120)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, mutate_words(text, n, n % 6)) for n in range(90)),
    ]
    for n in range(60):
        words = generate_text_with_stopwords(n, 30 + 3 * n).split()
        rows += [
            (200 + n, " ".join(words)),
            (300 + n, " ".join(words[: int(0.9 * len(words))])),
        ]
    actual = cluster_by_signatures(corpus(spark, rows, clashing=True)).collect()
    assert sort_rows(actual) == sort_rows(compute_expected_clusters(rows))


def test_sparse_anchors_do_not_dominate_similarity(spark):
    items = generate_text("items", 300, "bcgjkpqx")
    footer = "\nback to the top page"
    texts = [
        items,
        mutate_words(items, 1, 2),
        generate_text("other items", 300, "bcgjkpqx"),
    ]
    rows = [(n, text + footer) for n, text in enumerate(texts)]
    by_id = {
        row.doc_id: set(row.signatures)
        for row in with_signatures(corpus(spark, rows)).collect()
    }
    assert jaccard(by_id[0], by_id[1]) >= 0.8 and jaccard(by_id[0], by_id[2]) < 0.1


def test_empty_table(spark):
    assert cluster_by_signatures(corpus(spark, [])).collect() == []
