"""Queries that train and compare the model families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.sql import literal
from ratewright.models.linear import fit_ridge_per_group
from ratewright.models.scoring import with_prediction
from ratewright.models.training import TrainingSet, out_of_fold_predictions
from ratewright.operators.frames import expand, project
from ratewright.plans.evaluation import evaluate_run
from ratewright.plans.experiments import (
    compare_families,
    cross_validate,
    compute_fold_metrics,
    sweep_lasso,
    train_model,
)
from ratewright.plans.workspace import Workspace
from ratewright.queries.inputs import (
    empty_without_training_data,
    load_initial_split,
    load_processed_initial,
)
from ratewright.schema import FEATURES, ID, IMPACT_SCHEMA, PREDICTION, TARGET
from ratewright.session import new_scratch_location
from ratewright.settings import DEFAULTS
from ratewright.sources.tables import read_stream, create_small_dataframe
from ratewright.streaming.refit import LinearRefit

LASSO_ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0)

_COEFFICIENT_SCHEMA = "term string, coefficient double"
_SCALED_COEFFICIENT_SCHEMA = f"{_COEFFICIENT_SCHEMA}, center double, scale double"
_PREDICTION_SCHEMA = "record_id bigint, charges double, predicted_charge double"
_METRICS_SCHEMA = (
    "train_rows bigint, test_rows bigint, rmse double, mae double, r2 double"
)
_FAMILY_RANKING_SCHEMA = f"model_family string, {_METRICS_SCHEMA}, rmse_rank int"
_FOLD_METRICS_SCHEMA = f"fold_no int, {_METRICS_SCHEMA}"
_SWEEP_SCHEMA = "alpha double, nonzero_weights int, weight_norm double, train_rmse double, test_rmse double"


def _fit_coefficients(
    spark: SparkSession, data_dir: str, family: str, schema: str
) -> DataFrame:
    training_set = TrainingSet.of(load_initial_split(spark, data_dir).train)
    run = train_model(
        training_set, Workspace.scratch(spark), DEFAULTS.for_family(family)
    )
    return create_small_dataframe(spark, run.model.terms(), schema)


def _predict_test_set(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    split = load_initial_split(spark, data_dir).materialized()
    workspace = Workspace.scratch(spark)
    run = train_model(
        TrainingSet.of(split.train), workspace, DEFAULTS.for_family(family)
    )
    saved_model = workspace.registry.load_model(run.run_id)
    return project(with_prediction(split.test, saved_model), ID, TARGET, PREDICTION)


@empty_without_training_data(_SCALED_COEFFICIENT_SCHEMA)
def train_active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and scaler parameters of the configured model (default: lasso with alpha 1)."""
    return _fit_coefficients(
        spark, data_dir, DEFAULTS.family, _SCALED_COEFFICIENT_SCHEMA
    )


@empty_without_training_data(_COEFFICIENT_SCHEMA)
def train_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares on the standardised training set and return the coefficients."""
    return _fit_coefficients(spark, data_dir, "linear_regression", _COEFFICIENT_SCHEMA)


@empty_without_training_data(_COEFFICIENT_SCHEMA)
def train_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression with alpha 1 on the standardised training set and return the coefficients."""
    return _fit_coefficients(spark, data_dir, "ridge", _COEFFICIENT_SCHEMA)


@empty_without_training_data(_PREDICTION_SCHEMA)
def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the random forest, then score the test set with the saved model."""
    return _predict_test_set(spark, data_dir, "random_forest")


@empty_without_training_data(_PREDICTION_SCHEMA)
def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the boosted trees, then score the test set with the saved model."""
    return _predict_test_set(spark, data_dir, "boosted_trees")


@empty_without_training_data(
    f"{_PREDICTION_SCHEMA}, base_value double, {IMPACT_SCHEMA}"
)
def train_and_explain_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest and compute exact Shapley values for each test prediction."""
    split = load_initial_split(spark, data_dir).materialized()
    workspace = Workspace.scratch(spark)
    run = train_model(
        TrainingSet.of(split.train), workspace, DEFAULTS.for_family("random_forest")
    )
    return evaluate_run(run.run_id, split.test, workspace).attributions


@empty_without_training_data(_FAMILY_RANKING_SCHEMA)
def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all five model families on the same split and rank them by test RMSE."""
    results = compare_families(
        load_initial_split(spark, data_dir).materialized(),
        Workspace.scratch(spark),
        DEFAULTS,
    )
    return create_small_dataframe(spark, results, _FAMILY_RANKING_SCHEMA)


@empty_without_training_data(_FOLD_METRICS_SCHEMA)
def cross_validate_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold lasso metrics from five-fold cross-validation, refitting the scaler for each fold."""
    predictions = out_of_fold_predictions(
        load_processed_initial(spark, data_dir, ID), DEFAULTS.for_family("lasso")
    )
    return create_small_dataframe(
        spark, compute_fold_metrics(predictions), _FOLD_METRICS_SCHEMA
    )


@empty_without_training_data(
    "record_id bigint, fold_no int, charges double, predicted_charge double"
)
def cross_validate_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's out-of-fold prediction from five-fold cross-validation of the boosted trees."""
    records = load_processed_initial(spark, data_dir, ID)
    return cross_validate(
        records, Workspace.scratch(spark), DEFAULTS.for_family("boosted_trees")
    )


@empty_without_training_data(_SWEEP_SCHEMA)
def lasso_alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lasso sparsity and error metrics for each regularisation strength."""
    results = sweep_lasso(
        load_initial_split(spark, data_dir),
        LASSO_ALPHAS,
        Workspace.scratch(spark),
        DEFAULTS,
    )
    return create_small_dataframe(spark, results, _SWEEP_SCHEMA)


def train_model_per_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one ridge model per broker on all of that broker's records and return the coefficients."""
    alpha = DEFAULTS.for_family("ridge").parameters["alpha"]
    fitted = fit_ridge_per_group(
        load_processed_initial(spark, data_dir, "broker_id"), "broker_id", alpha
    )
    models = Workspace.scratch(spark).output("broker_models").write(fitted)
    coef_exprs = {
        "intercept": "intercept",
        **{feature: f"weights[{index}]" for index, feature in enumerate(FEATURES)},
    }
    terms = (
        {"term": literal(term), "coefficient": expr, "records": "records"}
        for term, expr in coef_exprs.items()
    )
    return expand(models, ["broker_id"], terms)


def stream_refit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on the initial records and refit it as the holdout records stream in."""
    records = read_stream(spark, data_dir, "holdout_policies")
    output_dir = new_scratch_location(spark, "stream")
    refit = LinearRefit(
        records,
        output_dir,
        lambda: load_processed_initial(spark, data_dir),
        DEFAULTS.for_family("ridge"),
    )
    return project(refit.catch_up(), "term", "coefficient", "records")
