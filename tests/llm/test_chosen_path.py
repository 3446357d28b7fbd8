import pytest

from ratewright.llm.chosen_path import JoinSettings, drop_near_duplicates, jaccard_join
from ratewright.llm.queries import near_duplicate_classes
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    find_connected_components,
    corpus,
    mutate_words,
    sort_rows,
    get_min_id,
    find_similar_sets,
    generate_text,
    shingles,
)


def compute_expected_clusters(rows):
    neighbours = find_similar_sets([shingles(row[1]) for row in rows], 0.8)
    clusters = find_connected_components(neighbours)
    return [
        (row[0], get_min_id(rows, cluster), len(cluster), len(links))
        for row, cluster, links in zip(rows, clusters, neighbours)
    ]


def test_input_documents_match_brute_force(spark, delivered, delivered_rows):
    actual = near_duplicate_classes(spark, delivered).collect()
    assert sort_rows(actual) == sort_rows(compute_expected_clusters(delivered_rows))
    assert any(row.n_links for row in actual)


def test_edge_cases_and_skewed_groups_match_brute_force(spark, as_if_large):
    original = generate_text("original", 150)
    passage = generate_text("passage", 60)
    rows = [
        *EDGE_CASE_ROWS,
        (10, LONG_TEXT.upper() + " end"),
        (11, LONG_TEXT[: len(LONG_TEXT) // 2]),
    ]
    rows += [(100 + n, original) for n in range(80)]
    rows += [(200 + n, mutate_words(original, n, 1 + n % 4)) for n in range(60)]
    rows += [(300 + n, f"{passage} {generate_text(n, 30)}") for n in range(60)]
    actual = jaccard_join(
        corpus(spark, rows, clashing=True), JoinSettings(small_bucket=8)
    ).collect()
    assert sort_rows(actual) == sort_rows(compute_expected_clusters(rows))


def test_meets_recall_at_threshold_and_excludes_pairs_below_it(spark):
    word_lists = [generate_text(n, 54).split() for n in range(1500)]
    rows = [(2 * n, " ".join(words)) for n, words in enumerate(word_lists)]
    rows += [
        (2 * n + 1, " ".join(words[: 44 if n < 1400 else 43]))
        for n, words in enumerate(word_lists)
    ]
    linked_ids = [
        row.doc_id for row in jaccard_join(corpus(spark, rows)).collect() if row.n_links
    ]
    assert len(linked_ids) >= 0.995 * 2800
    assert max(linked_ids) < 2800


def test_deeper_paths_need_more_runs():
    assert JoinSettings().runs_needed(4) < JoinSettings().runs_needed(16)
    with pytest.raises(ValueError):
        JoinSettings(recall=1)


def test_keeps_one_row_per_cluster(spark):
    text = generate_text("kept", 100)
    documents_df = corpus(
        spark,
        [*EDGE_CASE_ROWS, (21, text), (20, mutate_words(text, 1, 1)), (None, text)],
        clashing=True,
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected_ids = [1, 4, 5, 6, 7, 8, 9, 9, 20, None, -(2**63)]
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip(expected_ids)
    )


def test_empty_table(spark):
    assert jaccard_join(corpus(spark, [])).collect() == []
