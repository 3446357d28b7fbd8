from collections import Counter

import corpus_pipeline
from ratewright.sources.outputs import publish
from tests.llm.samples import EDGE_CASE_ROWS, corpus, mutate_words, generate_text


def run_pipeline_stages(spark, df, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = df.dtypes
        df = publish(stage(spark, df, output_dir.path), output_dir / name)
        assert df.dtypes == input_dtypes or name == "byte_bpe"
        results[name] = df.collect()
    return results


def test_every_stage_takes_effect_on_edge_case_rows(spark, folder):
    footer = "\nacknowledged feedback 7"
    duplicated_text = "\n".join(generate_text(f"popular {n}", 60) for n in range(8))
    rows = [
        (100 + n, generate_text(n, 400) + footer, "xx", f"source {n % 3}")
        for n in range(60)
    ]
    rows += [
        (200 + n, mutate_words(duplicated_text, n, n % 2), "xx", "source 0")
        for n in range(20)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (300, "これは日本語の文です", None, "source 0"),
        (301, footer, "xx", "source 0"),
    ]
    results = run_pipeline_stages(spark, corpus(spark, rows, clashing=True), folder)
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert not {1, 2, 3, 5, 300} & set(id_counts["language_id"])
    assert {7, 8, 9, None, 301, *range(100, 160), *range(200, 220)} <= set(
        id_counts["language_id"]
    )
    assert id_counts["language_id"] - id_counts["line_dedup"] == {301: 1}
    texts = {row.doc_id: row.text for row in results["line_dedup"]}
    assert texts[100] == generate_text(0, 400) and texts[200] == duplicated_text
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert id_counts["line_dedup"] - id_counts["near_duplicates"] == dict.fromkeys(
        [8, *range(201, 220)], 1
    )
    assert (
        id_counts["mixing"][100] == 2
        and not id_counts["mixing"]
        - id_counts["near_duplicates"]
        - id_counts["near_duplicates"]
    )
    assert id_counts["byte_bpe"] == id_counts["mixing"]
    assert all(
        row.is_lossless and row.n_tokens == len(row.ids) > 0
        for row in results["byte_bpe"]
    )


def test_input_documents_are_deduplicated_and_tokenized_losslessly(
    spark, delivered, delivered_rows
):
    actual = corpus_pipeline.run(spark, delivered).collect()
    texts = {row[0]: row[1] for row in delivered_rows}
    retained_ids = {row.doc_id for row in actual}
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > len(texts) / 2
    )
    assert all(row.is_lossless for row in actual)


def test_empty_table(spark, folder):
    assert not any(run_pipeline_stages(spark, corpus(spark, []), folder).values())
