from hashlib import md5
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from ratewright.llm import substring_dedup
from ratewright.llm.queries import without_repeated_passages
from ratewright.llm.substring_dedup import DedupSettings, remove_duplicate_passages
from ratewright.session import get_checkpoint_dir
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    find_connected_components,
    corpus,
    mutate_words,
    sort_rows,
    jaccard,
    find_similar_sets,
    generate_text,
    shingles,
    words_of,
)


def extract_paragraph_runs(text):
    """Yield the paragraph boundaries, ordered shingles and shingle set for each run of paragraphs."""
    words = words_of(text.lower())
    boundaries = sorted(
        {0, *accumulate(len(words_of(line)) for line in text.split("\n"))}
    )
    ranges = [
        (start, min(b for b in boundaries if b >= start + 50))
        for start in boundaries
        if start + 50 <= len(words)
    ]
    if ranges and ranges[-1][1] < len(words):
        ranges.insert(-1, (ranges[-1][0], len(words)))
    for start, stop in ranges:
        shingle_list = [tuple(words[i : i + 5]) for i in range(start, stop - 4)]
        yield [b for b in boundaries if start <= b <= stop], shingle_list, set(
            shingle_list
        )


def find_duplicate_runs(texts):
    """Yield the text index and word range to remove for each near-duplicate of a run in an earlier text."""
    seen_runs = []
    for doc_index, text in enumerate(texts):
        runs = list(extract_paragraph_runs(text))
        for boundaries, shingle_list, shingle_set in runs:
            source_run = next(
                (
                    run
                    for run in seen_runs
                    if not shingle_set.isdisjoint(run[2])
                    and jaccard(shingle_set, run[2]) >= 0.8
                ),
                None,
            )
            if source_run and len(boundaries) + len(source_run[0]) > 4:
                shared_offsets = [
                    i
                    for i, shingle in enumerate(shingle_list, boundaries[0])
                    if shingle in source_run[2]
                ]
                span = range(
                    max(b for b in boundaries if b <= shared_offsets[0]),
                    min(b for b in boundaries if b >= shared_offsets[-1] + 5),
                )
                if len(span) >= 50:
                    yield doc_index, span
        seen_runs += runs


def wrap_words(text, words_per_line):
    words = text.split()
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


def compute_expected_words(rows):
    """Return each row's ID and the words that remain after deduplication."""
    documents = {(row[0], row[1] or "") for row in rows}
    documents = sorted(
        documents,
        key=lambda row: (row[0] is None, row[0], md5(row[1].encode()).digest()),
    )
    removed_offsets = [set() for _ in documents]
    first_seen = {}
    paragraphs = []
    for doc_index, (_, text) in enumerate(documents):
        words, start = words_of(text.lower()), 0
        for i in range(len(words) - 49):
            if (
                first_seen.setdefault(hash(tuple(words[i : i + 50])), doc_index)
                < doc_index
            ):
                removed_offsets[doc_index].update(range(i, i + 50))
        for line in text.split("\n"):
            if (length := len(words_of(line))) >= 50:
                paragraphs.append(
                    (doc_index, range(start, start + length), shingles(line))
                )
            start += length
    for (doc_index, span, _), cluster in zip(
        paragraphs,
        find_connected_components(find_similar_sets([p[2] for p in paragraphs], 0.8)),
    ):
        if paragraphs[min(cluster)][0] < doc_index:
            removed_offsets[doc_index].update(span)
    for doc_index, span in find_duplicate_runs(text for _, text in documents):
        removed_offsets[doc_index].update(span)
    removed_by_doc = dict(zip(documents, removed_offsets))
    return [
        (
            row[0],
            [
                word
                for i, word in enumerate(words_of(row[1]))
                if i not in removed_by_doc[row[0], row[1] or ""]
            ],
        )
        for row in rows
    ]


def get_remaining_words(rows):
    return sort_rows((row.doc_id, words_of(row.text)) for row in rows)


def test_input_documents_match_brute_force(spark, delivered, delivered_rows):
    actual = without_repeated_passages(spark, delivered).collect()
    assert get_remaining_words(actual) == sort_rows(
        compute_expected_words(delivered_rows)
    )
    assert any(row.removed_words for row in actual)


def test_edge_cases_and_skewed_paragraphs_match_brute_force(spark, as_if_large):
    paragraph = generate_text("paragraph", 160)
    passage = generate_text("passage", 51)
    rows = [
        *EDGE_CASE_ROWS,
        (10, f"start {LONG_TEXT[-3000:]}"),
        (None, generate_text("twice", 70)),
    ]
    rows += [
        (100 + n, f"{generate_text(n, 8)}\n{mutate_words(paragraph, n, n % 3)}")
        for n in range(60)
    ]
    rows += [
        (200 + n, f"{generate_text(-n, n)} {passage} {generate_text(n + 0.5, 70)}")
        for n in range(60)
    ]
    actual = remove_duplicate_passages(corpus(spark, rows, clashing=True)).collect()
    assert get_remaining_words(actual) == sort_rows(compute_expected_words(rows))
    assert set(EDGE_CASE_ROWS) <= {(row.doc_id, row.text) for row in actual}
    assert all(row.digest == row["a.b"] == {"own": 1} for row in actual)


def test_removes_only_long_cross_document_duplicates(spark):
    words = generate_text("paragraph", 97).split()
    passage = generate_text("passage", 50)
    short_passage = generate_text("short", 49)
    # The variant shares no 50 consecutive words with the paragraph, so only LSH banding can find it.
    paragraph = " ".join(words)
    variant = " ".join([*words[:48], "changed", *words[49:]])
    intra_doc_repeat = generate_text("own", 60)
    rows = [
        (1, f"title\n{paragraph}\na {passage} b"),
        (2, f"before\n{variant}\nafter"),
        (3, f"{generate_text(3, 30)} left  {passage}\tright {short_passage} x"),
        (4, f"{generate_text(4, 30)} {short_passage} y"),
        (5, f"{intra_doc_repeat}\n{intra_doc_repeat}"),
    ]
    by_id = {
        row.doc_id: row
        for row in remove_duplicate_passages(corpus(spark, rows)).collect()
    }
    assert by_id[2].text == "before\nafter"
    assert list(map(tuple, by_id[2].repeats)) == [(1, 97, True, 1)]
    assert by_id[3].text == f"{generate_text(3, 30)} left  right {short_passage} x"
    assert [(by_id[n].repeated_words, by_id[n].removed_words) for n in range(1, 6)] == [
        (147, 0),
        (97, 97),
        (50, 50),
        (0, 0),
        (0, 0),
    ]
    assert [by_id[n].text for n in (1, 4, 5)] == [rows[n - 1][1] for n in (1, 4, 5)]


def test_removes_near_duplicate_passage_spanning_short_paragraphs(spark):
    words = generate_text("passage", 60).split()
    variants = [" ".join([*words[:30], f"changed{n}", *words[31:]]) for n in range(3)]
    rows = [
        (1, wrap_words(" ".join(words), 20)),
        (2, f"before\n{wrap_words(variants[0], 20)}\nafter"),
        (3, variants[1]),
        (4, wrap_words(variants[2], 27)),
        (5, f"{wrap_words(generate_text('short', 49), 20)}\nx"),
        (6, f"{wrap_words(generate_text('short', 49), 20)}\ny"),
    ]
    by_id = {
        row.doc_id: row
        for row in remove_duplicate_passages(corpus(spark, rows)).collect()
    }
    assert [by_id[n].text for n in range(1, 7)] == [
        rows[0][1],
        "before\nafter",
        "",
        "",
        rows[4][1],
        rows[5][1],
    ]
    assert [list(map(tuple, by_id[n].repeats)) for n in (1, 2)] == [
        [(0, 60, False, 1)],
        [(1, 60, True, 1)],
    ]


def test_overlapping_runs_do_not_chain_unrelated_text(spark):
    shared_text = generate_text("shared", 60)
    new_text = generate_text("own", 200)
    rows = [
        (1, shared_text),
        (2, f"{shared_text} {new_text}"),
        (3, f"{shared_text} {new_text} end"),
    ]
    actual = remove_duplicate_passages(
        corpus(spark, [(n, wrap_words(text, 2)) for n, text in rows])
    ).collect()
    assert get_remaining_words(actual) == [
        (1, shared_text.split()),
        (2, new_text.split()),
        (3, ["end"]),
    ]


def test_lsh_banding_meets_target_recall():
    for settings in (
        DedupSettings(),
        DedupSettings(threshold=0.5, recall=0.999, max_hashes=200),
    ):
        num_bands, rows_per_band = settings.banding()
        assert (
            1 - (1 - settings.threshold**rows_per_band) ** num_bands >= settings.recall
        )
        assert num_bands * rows_per_band <= settings.max_hashes


def test_empty_table(spark):
    assert remove_duplicate_passages(corpus(spark, [])).collect() == []


def test_temporary_band_and_shingle_tables_are_deleted_before_final_step(spark):
    original_cut = substring_dedup._cut
    temp_schemas = []

    def capture_schemas_and_cut(*dfs):
        temp_schemas.extend(
            map(
                pq.read_schema,
                Path(get_checkpoint_dir(spark)).glob("substring-*/*/*.parquet"),
            )
        )
        return original_cut(*dfs)

    passage = "\n".join(
        " ".join(f"w{line}x{position}" for position in range(30)) for line in range(2)
    )
    documents_df = spark.createDataFrame(
        [(1, passage), (2, f"{passage}\nend")], "doc_id long, text string"
    )
    with patch.object(substring_dedup, "_cut", capture_schemas_and_cut):
        assert dict(
            remove_duplicate_passages(documents_df).select("doc_id", "text").collect()
        ) == {1: passage, 2: "end"}
    assert temp_schemas and not [
        schema for schema in temp_schemas if "bands" in str(schema.types + schema.names)
    ]
    assert not [schema for schema in temp_schemas if "elements" in schema.names]
