"""Training experiments: single runs, model family comparison, lasso penalty sweeps and cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from statistics import fmean
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from ratewright.functions.hashing import content_hash, document_hash, row_hash
from ratewright.functions.metrics import error_metrics
from ratewright.models.linear import rmse_from_moments
from ratewright.models.model import Model
from ratewright.models.moments import COLUMNS
from ratewright.models.scoring import evaluate_models
from ratewright.models.training import TrainingSet, out_of_fold_predictions
from ratewright.operators.frames import aggregate, project
from ratewright.operators.sampling import Split
from ratewright.operators.scaling import Scaler
from ratewright.plans.workspace import Workspace
from ratewright.schema import ID, PREDICTION, TARGET
from ratewright.session import run_concurrently, ensure_parallelism
from ratewright.settings import FAMILIES, Settings

# A sweep treats weights with an absolute value up to this threshold as zero.
_NEGLIGIBLE_WEIGHT = 0.001


class ExperimentRun(NamedTuple):
    run_id: str
    model: Model


def train_model(
    data: TrainingSet,
    workspace: Workspace,
    settings: Settings,
    scaled_by: Scaler | None = None,
    attempt: str = "",
) -> ExperimentRun:
    """Fit the configured model family, save the model with its scaler, log the run and attach its metadata.

    If the records are already standardised, pass their scaler as ``scaled_by``. It is stored with the saved model,
    which always takes unscaled features.
    """
    model = data.fit(settings.family, settings.parameters)
    if scaled_by:
        model = model.with_scaler(scaled_by)
    run_id = workspace.registry.log_run(settings, data.content_hash, model, attempt)
    info_file = workspace.registry.artifacts(run_id) / "model_info.json"
    if not info_file.exists():
        info_file.publish_json(
            {
                "run_id": run_id,
                "model_family": settings.family,
                "hyperparameters": settings.parameters,
            }
        )
    return ExperimentRun(run_id, model)


def compare_families(
    split: Split, workspace: Workspace, settings: Settings
) -> list[dict[str, Any]]:
    """Train, evaluate and log every model family on the same split. Return their metrics, lowest RMSE first."""
    training_set = TrainingSet.of(split.train)
    training_tasks = (
        partial(train_model, training_set, workspace, settings.for_family(family))
        for family in FAMILIES
    )
    runs = run_concurrently(workspace.spark, *training_tasks)
    results = []
    for run, metrics in zip(
        runs,
        evaluate_models(ensure_parallelism(split.test), [run.model for run in runs]),
        strict=True,
    ):
        workspace.registry.log_evaluation(run.run_id, metrics)
        results.append(
            {
                "run_id": run.run_id,
                "model_family": run.model.family,
                **split.sizes,
                **metrics,
            }
        )
    results.sort(key=lambda result: (result["rmse"], result["model_family"]))
    return [{**result, "rmse_rank": rank} for rank, result in enumerate(results, 1)]


def sweep_lasso(
    split: Split, alphas: Sequence[float], workspace: Workspace, settings: Settings
) -> list[dict[str, Any]]:
    """Fit and log a lasso model for each alpha. All fits and errors are computed from the train and test moments."""
    train_set, test_set = run_concurrently(
        workspace.spark,
        *(partial(TrainingSet.of, df) for df in (split.train, split.test)),
    )

    def run_trial(alpha: float) -> dict[str, Any]:
        run_id, model = train_model(
            train_set, workspace, settings.for_family("lasso", alpha=alpha)
        )
        train_rmse, test_rmse = (
            rmse_from_moments(model, dataset.moments)
            for dataset in (train_set, test_set)
        )
        workspace.registry.log_metrics(
            run_id, {"train_rmse": train_rmse, "rmse": test_rmse}
        )
        return {
            "alpha": alpha,
            "nonzero_weights": sum(
                abs(weight) > _NEGLIGIBLE_WEIGHT for weight in model.weights
            ),
            "weight_norm": sum(map(abs, model.weights)),
            "train_rmse": train_rmse,
            "test_rmse": test_rmse,
        }

    return run_concurrently(
        workspace.spark, *(partial(run_trial, alpha) for alpha in alphas)
    )


def compute_fold_metrics(
    predictions: DataFrame, **extra_aggregations: str
) -> list[dict[str, Any]]:
    """Compute each fold's row counts and error metrics from out-of-fold predictions."""
    aggregations = {
        "test_rows": "count(*)",
        **error_metrics(PREDICTION, TARGET),
        **extra_aggregations,
    }
    folds = aggregate(predictions, "fold_no", **aggregations).collect()
    total_rows = sum(fold.test_rows for fold in folds)
    return [
        {**fold.asDict(), "train_rows": total_rows - fold.test_rows}
        for fold in sorted(folds)
    ]


def cross_validate(
    records: DataFrame, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Write and return out-of-fold predictions, and log a run with the per-fold metrics and their means."""
    scored_df = out_of_fold_predictions(records, settings)
    hashed_df = project(
        scored_df, ID, "fold_no", TARGET, PREDICTION, row=row_hash(COLUMNS)
    )
    predictions_df = workspace.output("out_of_fold_predictions").write(hashed_df)
    folds = compute_fold_metrics(predictions_df, content=content_hash("row"))
    metrics = {}
    for name in ("rmse", "mae", "r2"):
        metrics |= {f"fold_{fold['fold_no']}_{name}": fold[name] for fold in folds}
        metrics[f"mean_{name}"] = fmean(fold[name] for fold in folds)
    run_id = workspace.registry.log_run(
        settings, document_hash([fold["content"] for fold in folds]), model=None
    )
    workspace.registry.log_metrics(run_id, metrics)
    return predictions_df.drop("row")
