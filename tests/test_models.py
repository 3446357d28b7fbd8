"""The solvers, the tree growing and the explanations, on their hard cases."""

import pickle
import random
import time
from contextlib import closing
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.errors import PythonException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from ratewright.models import ensembles, explaining, linear, training
from ratewright.models.scoring import evaluate_models, with_prediction
from ratewright.models.training import TrainingSet, out_of_fold_predictions
from ratewright.operators.encoding import encode
from ratewright.operators.frames import replace_columns
from ratewright.queries.inputs import load_registry
from ratewright.schema import FEATURES, ID, IMPACTS, PREDICTION, RECORD_SCHEMA
from ratewright.session import get_checkpoint_dir
from ratewright.settings import DEFAULTS, FAMILIES
from ratewright.sources.location import Location
from ratewright.sources.tables import create_small_dataframe
from tests import brute_force
from tests.awkward import add_sequential_ids, generate_policy
from tests.helpers import assert_same_rows, collect_rows

TREE_FAMILIES = ["random_forest", "boosted_trees"]


@pytest.fixture(scope="module")
def records(spark):
    draw = random.Random(5)
    rows = add_sequential_ids(ID, [generate_policy(draw) for _ in range(1500)])
    return encode(
        create_small_dataframe(spark, rows, f"{ID} bigint, {RECORD_SCHEMA}"), ID
    )


def fit_model(records, family, **parameters):
    return TrainingSet.of(records).fit(
        family, DEFAULTS.for_family(family, **parameters).parameters
    )


def test_collinear_and_constant_features_get_the_shortest_weights(records):
    narrow = records.where("region_northwest + region_southeast = 1 AND sex = 1")
    model = fit_model(narrow, "linear_regression")
    assert model.weights == pytest.approx(
        brute_force.fit(narrow.toPandas())["weights"], abs=1e-6
    )
    assert (model.weights[1], model.scaler.centers[1], model.scaler.scales[1]) == (
        0,
        1,
        1,
    )


@pytest.mark.parametrize("family", FAMILIES)
def test_single_record_is_predicted_as_itself(records, family):
    one = records.where(f"{ID} = 0")
    assert evaluate_models(one, [fit_model(one, family)])[0]["rmse"] == pytest.approx(
        0, abs=1e-8
    )


def test_lasso_that_does_not_converge_is_an_error(records):
    with patch.object(linear, "_LASSO_SWEEPS", 2), pytest.raises(
        ArithmeticError, match="converge"
    ):
        fit_model(records, "lasso")


def predictions(records, model):
    return (
        with_prediction(records, model)
        .toPandas()
        .sort_values(ID)[PREDICTION]
        .to_numpy()
    )


def test_one_tree_is_the_tree_that_mllib_grows(records):
    coarse = records.withColumn("bmi", records.bmi.cast("int"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        coarse
    )
    learner = DecisionTreeRegressor(
        labelCol="charges", maxDepth=4, maxBins=100, minInstancesPerNode=20
    )
    expected = (
        learner.fit(vectors)
        .transform(vectors)
        .drop("features")
        .toPandas()
        .sort_values(ID)
        .prediction
    )
    plain = {
        "learning_rate": 1,
        "subsample": 1,
        "colsample_bytree": 1,
        "max_depth": 4,
        "min_child_weight": 20,
    }
    with patch.multiple(ensembles, _BOOSTING_L2=0, SUMS_PER_PASS=700):
        model = fit_model(coarse, "boosted_trees", n_estimators=1, **plain)
    np.testing.assert_allclose(predictions(coarse, model), expected)


def test_each_boosted_leaf_fits_what_the_trees_before_it_leave_over(records):
    model = fit_model(
        records,
        "boosted_trees",
        n_estimators=8,
        max_depth=3,
        learning_rate=0.25,
        subsample=1,
    ).to_row()
    table = records.toPandas()
    residuals = table.charges - model["intercept"]
    for number in range(8):
        tree = {
            **model,
            "intercept": 0,
            "nodes": [node for node in model["nodes"] if node["tree_no"] == number],
        }
        step = brute_force.score(tree, table)
        by_leaf = residuals.groupby(step)
        np.testing.assert_allclose(
            0.25 * by_leaf.sum() / (by_leaf.size() + 1), by_leaf.sum().index
        )
        residuals = residuals - step


def test_neither_steps_nor_one_more_bin_change_the_error_much(records):
    variants = [
        {"max_bins": 64},
        {"max_bins": 65},
        {"max_bins": 64, "rate_per_step": 0},
    ]
    models = [
        fit_model(records, "boosted_trees", n_estimators=10, max_depth=3, **variant)
        for variant in variants
    ]
    errors = [figures["rmse"] for figures in evaluate_models(records, models)]
    assert max(errors) < 1.02 * min(errors)


@pytest.mark.parametrize("family", TREE_FAMILIES)
def test_trees_follow_their_hyperparameters_for_any_partitioning(records, family):
    model, again = (
        fit_model(frame, family, n_estimators=12, max_depth=3)
        for frame in (records, records.repartition(7))
    )
    nodes = pd.DataFrame(model.nodes.to_pylist())
    assert (nodes.tree_no.nunique(), nodes.node_no.max()) == (12, 14)
    share, least = (0.8, 3) if family == "boosted_trees" else (1, 1)
    assert nodes[nodes.node_no == 0].cover.mean() == pytest.approx(
        share * 1500, rel=0.02
    )
    assert nodes.cover.min() >= least
    assert_same_rows(
        *(collect_rows(with_prediction(records, each)) for each in (model, again))
    )


def test_records_with_equal_features_are_drawn_one_by_one(records):
    alike = records.selectExpr(ID, *(f"0 AS {name}" for name in FEATURES), "charges")
    leaves = (
        pd.DataFrame(fit_model(alike, "random_forest").nodes.to_pylist()).leaf_value
        * 100
    )
    assert leaves.std() == pytest.approx(alike.toPandas().charges.sem(), rel=0.25)


@pytest.mark.parametrize("family", TREE_FAMILIES)
@pytest.mark.parametrize("max_bins", [32, 128])
def test_saved_trees_predict_like_the_fitted_ones_and_beat_a_line(
    records, workspace, family, max_bins
):
    train = records.where(f"{ID} >= 300")
    test = records.where(f"{ID} < 300")
    faster = {"learning_rate": 0.3} if family == "boosted_trees" else {}
    model = fit_model(
        train, family, n_estimators=15, max_depth=4, max_bins=max_bins, **faster
    )
    reloaded = workspace.registry.load_model(
        workspace.registry.log_run(DEFAULTS.for_family(family), "data", model)
    )
    own, saved, line = evaluate_models(
        test, [model, reloaded, fit_model(train, "linear_regression")]
    )
    assert own["rmse"] == pytest.approx(saved["rmse"], rel=1e-12)
    assert own["rmse"] < line["rmse"]


@pytest.mark.parametrize(
    "settings", [DEFAULTS, DEFAULTS.for_family("boosted_trees", n_estimators=10)]
)
def test_fold_predictions_see_neither_the_charges_nor_the_features_of_their_fold(
    records, settings
):
    before = out_of_fold_predictions(records, settings)
    changes = {
        "charges": "IF(fold_no = 2, -charges, charges)",
        "bmi": f"bmi / IF(fold_no = 2 AND {ID} % 2 = 1, 3, 1)",
    }
    after = out_of_fold_predictions(
        replace_columns(before, changes).select(records.columns), settings
    )
    untouched = f"fold_no = 2 AND {ID} % 2 = 0"
    assert_same_rows(
        *(
            collect_rows(frame.where(untouched).select(ID, PREDICTION))
            for frame in (before, after)
        )
    )


def test_failed_explanation_gives_zeros_only_where_that_is_asked_for(
    spark, awkward, records
):
    def fail(*_):
        raise MemoryError

    model = load_registry(spark, awkward).latest_model("random_forest")
    with patch.object(explaining, "shapley_values", fail):
        served = explaining.with_explanation(
            records, model, zero_on_failure=True
        ).toPandas()
        with pytest.raises(PythonException, match="MemoryError"):
            explaining.with_explanation(records, model).collect()
    assert served[PREDICTION].notna().all()
    assert not served[list(IMPACTS)].to_numpy().any()


def test_importance_sample_grows_until_it_is_precise_enough(spark, awkward, records):
    model = load_registry(spark, awkward).latest_model("boosted_trees")
    exact = (
        explaining.with_explanation(records, model)
        .toPandas()[list(IMPACTS)]
        .abs()
        .mean()
    )
    with patch.object(explaining, "_FIRST_SAMPLE", 50):
        for error in (0.3, 0.001):
            count, means = explaining.estimate_importance(
                records, model, relative_error=error, absolute_error=1e-9
            )
            assert (count, list(means.values())) == (
                1500,
                pytest.approx(list(exact), rel=error),
            )


def test_boosting_steps_write_no_copies_of_the_records(spark, records):
    get_checkpoint_dir(spark)
    checkpoints = Location(spark, spark.sparkContext.getCheckpointDir())
    before = set(checkpoints.children())
    fit_model(records, "boosted_trees", n_estimators=3, max_depth=1, rate_per_step=0)
    assert set(checkpoints.children()) <= before


def test_boosting_is_the_same_after_lost_partitions_and_across_a_checkpoint(records):
    subtract = ensembles._CachedBlocks.subtract

    def lose_cache(blocks, trees):
        subtract(blocks, trees)
        for earlier in blocks._outdated:
            earlier.unpersist(blocking=True)

    steps = {"n_estimators": 5, "max_depth": 1, "rate_per_step": 0}
    with patch.object(ensembles._CachedBlocks, "subtract", lose_cache), patch.object(
        ensembles, "_STEPS_PER_CHECKPOINT", 3
    ):
        disturbed = fit_model(records, "boosted_trees", **steps)
    assert disturbed.nodes == fit_model(records, "boosted_trees", **steps).nodes


def test_large_folds_are_fitted_two_at_a_time(records):
    running, seen = [], []

    def fit_slowly(_, moments, *__):
        running.append(None)
        time.sleep(1)
        seen.append(len(running))
        running.pop()
        return linear.fit_linear(moments, "linear_regression", {})

    with patch.multiple(training, fit_trees=fit_slowly, _HELD_ROWS_PER_CORE=1):
        out_of_fold_predictions(records, DEFAULTS.for_family("boosted_trees"))
    assert len(seen) == 5 and max(seen) <= 2


@pytest.fixture(scope="module")
def few_kinds(records):
    """Records with at most eight different sets of features."""
    coarse = {"age": "int(age > 40)", "bmi": "double(bmi > 30)", "smoker": "smoker"}
    return replace_columns(records, dict.fromkeys(FEATURES, "0") | coarse)


@pytest.mark.parametrize("family", TREE_FAMILIES)
@pytest.mark.parametrize("table", ["records", "few_kinds"])
def test_merging_records_with_equal_bins_changes_no_tree(request, table, family):
    frame = request.getfixturevalue(table)
    small = {"n_estimators": 8, "max_depth": 2} | (
        {"learning_rate": 0.25} if family == "boosted_trees" else {}
    )
    with patch.object(ensembles, "_LEAST_ROWS_TO_MERGE", 1):
        merged = fit_model(frame, family, **small)
    nodes = (
        pd.DataFrame(model.nodes.to_pylist())
        for model in (merged, fit_model(frame, family, **small))
    )
    pd.testing.assert_frame_equal(*nodes, rtol=1e-9)


def test_many_equal_records_take_one_way_per_block_and_fill_tasks_evenly(spark):
    alike = spark.range(600_000).selectExpr(
        "id", *(f"0 AS {name}" for name in FEATURES), "double(id) AS charges"
    )
    with closing(
        ensembles._CachedBlocks(
            alike, TrainingSet.of(alike).moments, ensembles.SplitGrid.fit(alike, 256)
        )
    ) as blocks:
        ways, sizes = zip(
            *blocks._blocks.map(
                lambda block: (block.bins.shape[1], len(block.keys))
            ).collect()
        )
    assert set(ways) == {1}
    assert sum(sizes) == 600_000 and len(sizes) >= blocks._blocks.getNumPartitions()


def fit_partitioned_model(records, tasks, family, **parameters):
    """A model from records that lie in so many partitions, and the bytes that its passes brought back."""
    collect, fetched = RDD.collect, []

    def counted(rdd):
        fetched.append(collect(rdd))
        return fetched[-1]

    with patch.object(RDD, "collect", counted), patch.object(
        ensembles, "_MOST_ROWS_PER_TASK", 1500 // tasks
    ):
        return fit_model(records, family, **parameters), len(pickle.dumps(fetched))


def test_more_tasks_send_no_more_back_for_the_same_trees(records):
    small = {"n_estimators": 4, "max_depth": 2}
    (few, sent_by_few), (many, sent_by_many) = (
        fit_partitioned_model(records, n, "boosted_trees", **small) for n in (3, 12)
    )
    assert sent_by_many < 1.1 * sent_by_few
    expected = pd.DataFrame(
        fit_model(records, "boosted_trees", **small).nodes.to_pylist()
    )
    for model in (few, many):
        pd.testing.assert_frame_equal(
            pd.DataFrame(model.nodes.to_pylist()), expected, rtol=1e-9
        )


def test_only_the_chosen_splits_are_fetched_however_many_bins_there_are(records):
    coarse, fine = (
        fit_partitioned_model(
            records, 4, "random_forest", n_estimators=4, max_depth=2, max_bins=bins
        )[1]
        for bins in (8, 256)
    )
    assert fine < 1.1 * coarse
