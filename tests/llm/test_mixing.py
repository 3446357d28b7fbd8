from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ratewright.llm.mixing import (
    MixSettings,
    allocate_capped_shares,
    mix_sources,
    sainte_lague,
)
from ratewright.llm.queries import source_mix
from ratewright.llm.queries_sql import SOURCE_TARGETS
from tests.llm.samples import EDGE_CASE_ROWS, corpus, sort_rows, generate_text, words_of


@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 40)), min_size=1, max_size=8),
    st.integers(0, 150),
)
def test_sainte_lague_allocates_by_highest_quotient(parties, seats):
    quotients = [
        (-votes / (2 * n + 1), party)
        for party, (votes, cap) in enumerate(parties)
        if votes
        for n in range(cap)
    ]
    expected_seats = Counter(party for _, party in sorted(quotients)[:seats])
    votes, limits = np.array(parties).T
    assert sainte_lague(votes.astype(float), seats, limits).tolist() == [
        expected_seats[party] for party in range(len(parties))
    ]


def test_redistributes_excess_until_all_shares_are_within_limits():
    weights = np.array([5.0, 2, 1, 0])
    limits = np.array([10, 55, 1000, 9])
    assert allocate_capped_shares(weights, limits, 100).tolist() == [10, 55, 35, 0]
    assert allocate_capped_shares(weights, limits, 5000).tolist() == [10, 55, 1000, 0]


def test_input_sources_are_sampled_within_one_block_of_target(
    spark, delivered, delivered_rows
):
    actual = sorted(source_mix(spark, delivered).collect())
    assert [(row.doc_id, row.size) for row in actual] == [
        (row[0], len(words_of(row[1]))) for row in delivered_rows
    ]
    assert all(0 <= row.taken <= 2 * row.size for row in actual)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{delivered}/documents.parquet").create_view("documents")
        targets = conn.sql(SOURCE_TARGETS).fetchall()
    for source, size, target in targets:
        source_rows = [row for row in actual if row.source == source]
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= MixSettings.block_words
        )


def test_edge_cases_meet_shard_quotas_deterministically(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS,
        (20, None, None, "blank"),
        (21, "unwanted words", None, "unweighted"),
    ]
    rows += [
        (100 + n, generate_text(n, 20 + n % 50), None, "hot" if n % 3 else "small")
        for n in range(300)
    ]
    rows += [(1000, "the very same row", None, "hot")] * 200
    weights = {"hot": 3, "small": 5, None: 2, "blank": 1}
    settings = MixSettings(0.4, 2, 16, 4000)
    mix = mix_sources(corpus(spark, rows, clashing=True), weights, settings)
    actual = mix.documents.collect()
    assert sort_rows((row.doc_id, row.size) for row in actual) == sort_rows(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    shard_word_counts = Counter()
    for row in actual:
        assert row.taken == sum(span.words for span in row.spans) <= 2 * row.size
        assert all(0 <= span.first_word <= row.size - span.words for span in row.spans)
        for span in row.spans:
            shard_word_counts[row.source, span.shard] += span.words
    targets = {row.source: row.target for row in actual}
    assert targets["blank"] == targets["unweighted"] == 0 and targets[
        "hot"
    ] == pytest.approx(1.5 * targets[None])
    quotas = mix.quotas.collect()
    num_shards = len({row.shard for row in quotas})
    for source, shard, num_blocks in quotas:
        assert 0 <= 16 * num_blocks - shard_word_counts[source, shard] < 16
        assert abs(16 * num_blocks - targets[source] / num_shards) <= 20
    rerun_rows = mix_sources(
        corpus(spark, rows[::-1]).repartition(3), weights, settings
    ).documents.collect()
    assert num_shards > 3 and sort_rows(rerun_rows) == sort_rows(actual)


def test_seed_controls_sampling_and_apply_upsamples_documents(spark):
    documents_df = corpus(
        spark, [(n, generate_text(n, 32), None, "ab"[n % 2]) for n in (0, *range(40))]
    )

    def count_copies(seed):
        mixed_df = mix_sources(
            documents_df, {"a": 42, "b": 10}, MixSettings(budget=52 / 41, seed=seed)
        ).apply(documents_df)
        assert mixed_df.dtypes == documents_df.dtypes
        return Counter(row.doc_id for row in mixed_df.collect())

    first_counts = count_copies(1)
    second_counts = count_copies(2)
    assert (
        first_counts != second_counts
        and first_counts.total() == second_counts.total() == 52
    )
    assert first_counts[0] == 4 and all(first_counts[n] == 2 for n in range(2, 40, 2))


def test_empty_table(spark):
    mix = mix_sources(corpus(spark, []), {})
    assert mix.documents.collect() == mix.quotas.collect() == []
