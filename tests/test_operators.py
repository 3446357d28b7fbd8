"""Edge-case tests for the DataFrame operators and SQL expression helpers."""

import hashlib
import math
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.functions import bins
from ratewright.functions.display import dollar_text, risk_tier
from ratewright.functions.hashing import content_hash, random_sort_key, row_hash
from ratewright.functions.metrics import error_metrics, is_degraded
from ratewright.functions.numbers import nearest_whole
from ratewright.functions.sql import literal
from ratewright.operators import joins, quantiles, sampling
from ratewright.operators.capping import cap_outliers
from ratewright.operators.drift import compute_table_drift
from ratewright.operators.frames import aggregate, project
from ratewright.operators.ordering import with_running_totals, with_previous_row
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows

NUMBERS = st.one_of(
    st.floats(-1e300, 1e300), st.integers(-3, 3).map(float), st.floats(1, 1 + 1e-12)
)
fast_hypothesis_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)


def create_numbers_df(spark, values, column_name="x"):
    return spark.createDataFrame(pd.DataFrame({column_name: np.array(values, float)}))


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


@fast_hypothesis_settings
@given(st.lists(NUMBERS, min_size=1, max_size=60))
def test_quantiles_and_capping_match_numpy(spark, values):
    capped = cap_outliers(
        create_numbers_df(spark, values), ["x"], also_measure={"x": [0.5]}
    )
    q1, q3 = np.quantile(values, [0.25, 0.75])
    expected = np.clip(values, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    assert sorted(row.x for row in capped.records.collect()) == pytest.approx(
        sorted(expected)
    )
    assert capped.statistics["x"].quantile(0.5) == pytest.approx(np.median(expected))


def test_dense_bucket_is_subdivided_until_quantiles_are_exact(spark):
    values = 1e6 + np.random.default_rng(0).random(5001) ** 8
    with patch.object(quantiles, "_SLICES", 8):
        stats = quantiles.compute_order_statistics(
            create_numbers_df(spark, [*values, np.nan, np.inf]), {"x": [0.1, 0.5]}
        )["x"]
    assert (stats.count, stats.quantile(0.1), stats.quantile(0.5)) == (
        5001,
        *np.quantile(values, [0.1, 0.5]),
    )


@pytest.mark.parametrize(
    ("count", "about"),
    [(1, 1), (5, 5), (15, 15), (1338, 1338), (1338, 1), (1338, 10**18)],
)
def test_exact_split_selects_smallest_keys_regardless_of_row_count_estimate(
    spark, count, about
):
    sorted_ids = sorted(
        range(count),
        key=lambda row_id: hashlib.md5(f"42|{row_id}".encode()).hexdigest(),
    )
    with patch.object(sampling, "_SLICES", 16):
        split = sampling.exact_split(
            spark.range(count).repartition(3), random_sort_key(42, "id"), 0.2, about
        )
    assert {row.id for row in split.test.collect()} == set(
        sorted_ids[: math.ceil(count / 5)]
    )
    assert (split.train_rows, split.test_rows) == (
        split.train.count(),
        math.ceil(count / 5),
    )


def test_exact_split_distinguishes_keys_with_common_prefix(spark):
    split = sampling.exact_split(
        spark.range(10), "concat(md5('same'), id)", 0.3, about=10
    )
    assert sorted(row.id for row in split.test.collect()) == [0, 1, 2]


@fast_hypothesis_settings
@given(
    *[
        st.lists(
            st.integers(-20, 20).map(lambda cents: cents / 100), min_size=1, max_size=40
        )
    ]
    * 2
)
def test_psi_matches_numpy_including_values_on_bin_edges(spark, baseline, current):
    [row] = compute_table_drift(
        create_numbers_df(spark, baseline),
        create_numbers_df(spark, [*current, np.nan]),
        target="y",
    ).collect()
    assert (
        row.psi
        == pytest.approx(brute_force.psi(baseline, current))
        == bins.compute_psi(row.baseline_counts, row.counts)
    )
    edges = bins.bin_edge_exprs(
        *bins.outer_edge_exprs(literal(min(baseline)), literal(max(baseline)))
    )
    assert evaluate(spark, *edges) == bins.compute_bin_edges(
        min(baseline), max(baseline)
    )


def test_drift_compares_shared_floating_point_columns_with_unusual_names(spark):
    shared_columns = [
        f"double(id) AS `{name}`"
        for name in ("a.b c", "value", "bin", "_hidden", "target")
    ]
    baseline_df = spark.range(10).selectExpr(
        "id", *shared_columns, "1D AS only_old", "double(NULL) AS void"
    )
    current_df = spark.range(0).selectExpr(
        "id", *shared_columns, "1D AS only_new", "1D AS void"
    )
    scores = (
        compute_table_drift(baseline_df, current_df, "target")
        .select("feature", "psi")
        .collect()
    )
    assert dict(scores) == pytest.approx({"a.b c": 0, "value": 0, "bin": 0})


@pytest.fixture
def skewed(spark):
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_above_broadcast_limit_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "string(id) AS name")
    with patch.object(joins, "BROADCAST_LIMIT_BYTES", 1000):
        joined_df = joins.lookup_join(skewed, lookup_df, ["key"], "id", how)
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


def test_salting_spreads_hot_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = session.range(9000).selectExpr("id", "IF(id % 2 = 0, 7L, NULL) AS key")
    joined_df = joins.salted_join(
        facts_df, session.range(500).toDF("key"), ["key"], "id", "left"
    )
    partition_counts = aggregate(
        project(joined_df, task="spark_partition_id()"), "task", rows="count(*)"
    ).collect()
    assert max(partition.rows for partition in partition_counts) < 9000 / 4


def test_running_totals_and_previous_rows_span_block_boundaries(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(300).selectExpr(
        "id", "id >= 290 AS key", "IF(id % 2 = 0, id, NULL) AS even"
    )
    totals = (
        with_running_totals(df, ["key"], ["id"], total="id").orderBy("id").collect()
    )
    assert [row.total for row in totals] == [
        *accumulate(range(290)),
        *accumulate(range(290, 300)),
    ]
    lagged_rows = with_previous_row(df, ["key"], ["id"], "even").orderBy("id").collect()
    assert [row.previous for row in lagged_rows] == [
        None if n in (0, 290) else (totals[n - 1].even,) for n in range(300)
    ]


def test_content_hash_ignores_only_row_order(spark):
    datasets = [
        [("a", "b")],
        [("ab", "")],
        [("a", None)],
        [(None, "a")],
        [("", "a")],
        [("a", "b")] * 2,
    ]
    datasets += [
        [("a", "b"), ("c", "d")],
        [("a", "d"), ("c", "b")],
        [("c", "d"), ("a", "b")],
    ]
    df = spark.createDataFrame(
        [(n, *row) for n, dataset in enumerate(datasets) for row in dataset],
        "n int, x string, y string",
    )
    hashes = [
        row.hash
        for row in aggregate(df, "n", hash=content_hash(row_hash(["x", "y"])))
        .orderBy("n")
        .collect()
    ]
    assert len(set(hashes)) == len(hashes) - 1
    assert hashes[-1] == hashes[-3]


def test_rounding_and_risk_tiers_at_boundary_values(spark):
    dollar_cases = {
        12344.5: "$12,345",
        -1200.0: "-$1,200",
        -0.3: "-$0",
        999999.5: "$1,000,000",
    }
    rounding_cases = {2.5: 3, -2.5: -2, 3.5: 4, 0.49999999999999994: 0}
    tier_cases = {
        -5.0: "Low Risk",
        7999.99: "Low Risk",
        8000.0: "Medium Risk",
        20000.0: "High Risk",
        math.nan: None,
    }
    for build_expr, cases in (
        (dollar_text, dollar_cases),
        (nearest_whole, rounding_cases),
        (risk_tier, tier_cases),
    ):
        assert evaluate(
            spark, *(build_expr(literal(amount)) for amount in cases)
        ) == list(cases.values())


def test_metric_edge_cases(spark):
    assert evaluate(
        spark, error_metrics("3D", "3D")["r2"], error_metrics("4D", "3D")["r2"]
    ) == [1, 0]
    baselines = ["100D", "99D", "0D", "-1D", "double(NULL)"]
    assert evaluate(
        spark, *(is_degraded("110D", baseline, 10) for baseline in baselines)
    ) == [False, True, *[False] * 3]


def test_literals_round_trip_special_strings_and_numbers(spark):
    values = [
        'it\'s \\ "x"\n%_',
        "${spark.app.name}",
        "\\u0041",
        0.1 + 0.2,
        5e-324,
        -math.inf,
        -(2**63),
    ]
    assert evaluate(spark, *map(literal, values)) == values
