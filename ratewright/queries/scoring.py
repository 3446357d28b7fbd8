"""Queries that score new records with stored models and explain the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.explaining import (
    background_means,
    estimate_importance,
    with_explanation,
)
from ratewright.models.scoring import with_prediction
from ratewright.operators.frames import project
from ratewright.operators.sampling import sample_background
from ratewright.plans.evaluation import evaluate_run
from ratewright.plans.monitoring import compute_model_decay
from ratewright.plans.scoring import (
    rank_stored_models,
    score_with_production,
    compute_segment_errors,
)
from ratewright.plans.workspace import Workspace
from ratewright.queries.inputs import load_initial_split, load_registry, sound_holdout
from ratewright.schema import FEATURES, ID, IMPACT_SCHEMA, PREDICTION, TARGET
from ratewright.session import run_concurrently, ensure_parallelism
from ratewright.settings import DEFAULTS
from ratewright.sources.tables import holdout_policies, create_small_dataframe

_ATTRIBUTION_SCHEMA = (
    f"record_id bigint, predicted_charge double, base_value double, {IMPACT_SCHEMA}"
)
_EVALUATION_SCHEMA = "run_id string, model_family string, test_rows bigint, rmse double, mae double, r2 double"
_IMPORTANCE_SCHEMA = (
    "feature string, records bigint, mean_abs_impact double, importance_rank int"
)
_MODEL_RANKING_SCHEMA = (
    "run_id string, model_family string, records bigint, rmse double, mae double, r2 double, rmse_rank int, "
    "is_production boolean, beats_production boolean"
)


def _write_attributions(attributions: DataFrame) -> DataFrame:
    return (
        Workspace.scratch(attributions.sparkSession)
        .output("attributions")
        .write(attributions.drop(*FEATURES, TARGET))
    )


def evaluate_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the latest stored lasso model, logging them and its attributions to its run."""
    workspace = Workspace.scratch(spark, history=data_dir)
    split, run_id = run_concurrently(
        spark,
        lambda: load_initial_split(spark, data_dir),
        lambda: workspace.registry.latest_run("lasso"),
    )
    rows = (
        [evaluate_run(run_id, split.test, workspace).metrics]
        if run_id is not None and split.test_rows
        else []
    )
    return create_small_dataframe(spark, rows, _EVALUATION_SCHEMA)


def batch_score_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's prediction and risk tier for every holdout record."""
    workspace = Workspace.scratch(spark, history=data_dir)
    return score_with_production(
        holdout_policies(spark, data_dir), workspace, DEFAULTS.model_name
    )


def score_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid holdout record with the latest stored random forest and boosted trees models."""
    registry = load_registry(spark, data_dir)
    records, forest_model, boosted_model = run_concurrently(
        spark,
        lambda: ensure_parallelism(sound_holdout(spark, data_dir, ID)),
        lambda: registry.latest_model("random_forest"),
        lambda: registry.latest_model("boosted_trees"),
    )
    forest_predictions = with_prediction(records, forest_model).withColumnRenamed(
        PREDICTION, "forest_charge"
    )
    return project(
        with_prediction(forest_predictions, boosted_model),
        ID,
        "forest_charge",
        boosted_charge=PREDICTION,
    )


def degradation_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's RMSE per holdout batch, flagging batches over 10% above the logged RMSE."""
    registry = load_registry(spark, data_dir)
    records = sound_holdout(spark, data_dir, "batch_no")
    return compute_model_decay(
        registry.production(DEFAULTS.model_name),
        records,
        registry,
        DEFAULTS,
        "batch_no",
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every stored model's holdout error metrics with those of the production model."""
    results = rank_stored_models(
        sound_holdout(spark, data_dir),
        load_registry(spark, data_dir),
        DEFAULTS.model_name,
    )
    return create_small_dataframe(spark, results, _MODEL_RANKING_SCHEMA)


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's holdout error metrics by region, smoker and BMI band, with all subtotals."""
    production = load_registry(spark, data_dir).production(DEFAULTS.model_name)
    return compute_segment_errors(
        holdout_policies(spark, data_dir), production and production.model
    )


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample of 50 holdout records used as background data for attributions."""
    return (
        Workspace.scratch(spark)
        .output("background")
        .write(sample_background(sound_holdout(spark, data_dir, ID)))
    )


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature attributions for the latest lasso's holdout predictions, relative to the background sample."""
    records = sound_holdout(spark, data_dir, ID)
    registry = load_registry(spark, data_dir)
    model, background = run_concurrently(
        spark, lambda: registry.latest_model("lasso"), lambda: background_means(records)
    )
    if model is None:
        return create_small_dataframe(spark, [], _ATTRIBUTION_SCHEMA)
    return _write_attributions(with_explanation(records, model, background))


def _explain_latest_tree_model(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    model = load_registry(spark, data_dir).latest_model(family)
    if model is None:
        return create_small_dataframe(spark, [], _ATTRIBUTION_SCHEMA)
    return _write_attributions(
        with_explanation(ensure_parallelism(sound_holdout(spark, data_dir, ID)), model)
    )


def tree_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values for each holdout prediction of the latest random forest model."""
    return _explain_latest_tree_model(spark, data_dir, "random_forest")


def boosted_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values for each holdout prediction of the latest boosted trees model."""
    return _explain_latest_tree_model(spark, data_dir, "boosted_trees")


def approx_boosted_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest boosted model's features by mean absolute attribution, estimated within 5% or 10 dollars."""
    model = load_registry(spark, data_dir).latest_model("boosted_trees")
    if model is None:
        return create_small_dataframe(spark, [], _IMPORTANCE_SCHEMA)
    records = sound_holdout(spark, data_dir, ID)
    record_count, importances = estimate_importance(
        records, model, relative_error=0.05, absolute_error=10
    )
    ranked_features = sorted(
        importances, key=lambda feature: (-importances[feature], feature)
    )
    rows = (
        {
            "feature": feature,
            "records": record_count,
            "mean_abs_impact": importances[feature],
            "importance_rank": rank,
        }
        for rank, feature in enumerate(ranked_features, 1)
    )
    return create_small_dataframe(spark, rows, _IMPORTANCE_SCHEMA)
