"""Monitor new data for drift and the production model for decay, and retrain when either is detected."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame

from ratewright.functions.metrics import degradation_pct, error_metrics, is_degraded
from ratewright.functions.sql import typed_literal
from ratewright.models.scoring import evaluate_models, with_prediction
from ratewright.models.training import TrainingSet
from ratewright.operators.drift import MODERATE_PSI, Baseline, compute_drift_scores
from ratewright.operators.encoding import encode_valid_records
from ratewright.operators.frames import aggregate, project
from ratewright.plans.experiments import train_model
from ratewright.plans.ingestion import ingest_holdout, merge_holdout
from ratewright.plans.preparation import split_table
from ratewright.plans.training_table import MergeResult
from ratewright.plans.workspace import Workspace
from ratewright.registry.store import Registry, ModelVersion
from ratewright.schema import PREDICTION, TARGET
from ratewright.session import cached, run_concurrently
from ratewright.settings import Settings
from ratewright.sources.location import Location
from ratewright.sources.outputs import utc_now
from ratewright.sources.tables import read_policies


def _classify_drift(psi: float, threshold: float) -> str:
    return (
        "significant"
        if psi >= threshold
        else "moderate" if psi >= MODERATE_PSI else "stable"
    )


def report_drift(
    current_df: DataFrame, baseline: Baseline, workspace: Workspace, threshold: float
) -> dict[str, Any]:
    """Compare the features in ``current_df`` with the baseline, then write and return the drift report."""
    rows = sorted(
        compute_drift_scores(current_df, baseline).collect(),
        key=lambda row: row.column_no,
    )
    report = {
        "computed_at": utc_now().isoformat(),
        "threshold": threshold,
        "drift_detected": any(row.psi >= threshold for row in rows),
        "max_psi": max((row.psi for row in rows), default=None),
        "scores": {
            row.feature: {
                "psi": round(row.psi, 6),
                "level": _classify_drift(row.psi, threshold),
                "new_missing": row.missing,
                "new_outside": row.outside,
            }
            for row in rows
        },
    }
    workspace.output("drift_report").write_document(report)
    return report


def compute_model_decay(
    version: ModelVersion | None,
    records: DataFrame,
    registry: Registry,
    settings: Settings,
    *group_keys: str,
) -> DataFrame:
    """Compare a model version's RMSE on each group of labelled ``records`` with the RMSE logged for its run."""
    metrics_df = aggregate(
        with_prediction(records, version and version.model),
        *group_keys,
        records="count(*)",
        rmse=error_metrics(PREDICTION, TARGET)["rmse"],
        baseline_rmse=typed_literal(
            version and registry.recorded_rmse(version.run_id), "double"
        ),
    )
    return project(
        metrics_df,
        "*",
        degradation_pct=degradation_pct("rmse", "baseline_rmse"),
        degraded=is_degraded("rmse", "baseline_rmse", settings.degradation_limit_pct),
    )


def decide_retraining(
    drift_report: Mapping[str, Any],
    decay: Mapping[str, Any],
    workspace: Workspace,
    merge_fn: Callable[[], MergeResult],
) -> dict[str, Any]:
    """Decide whether to retrain, given a drift report and a row from ``compute_model_decay``.

    If retraining is needed, call ``merge_fn`` and write the retrain signal.
    """
    triggers = {
        "drift": drift_report["drift_detected"],
        "degraded_rmse": decay["degraded"],
    }
    reasons = [name for name, triggered in triggers.items() if triggered]
    row_count = workspace.training_table.rows
    decision = {
        "max_psi": drift_report["max_psi"],
        "drift_detected": drift_report["drift_detected"],
        "holdout_rmse": decay["rmse"],
        "baseline_rmse": decay["baseline_rmse"],
        "rmse_degraded": decay["degraded"],
        "retrain": bool(reasons),
        **(merge_fn() if reasons else MergeResult(row_count, row_count))._asdict(),
    }
    if reasons:
        signal = {
            "raised_at": utc_now().isoformat(),
            "reasons": reasons,
            **decision,
            "scores": drift_report["scores"],
        }
        workspace.output("retrain_signal").write_document(signal)
    return decision


def monitor(
    holdout: Location, workspace: Workspace, settings: Settings
) -> dict[str, Any]:
    """Decide whether the holdout records trigger retraining. If so, merge them and write the retrain signal.

    Drift is measured against the stored baselines, which only ``refresh_baselines`` updates. A retry therefore
    reaches the same decision, and finds the batches already merged.
    """
    baseline = workspace.drift_baseline()
    registry = workspace.registry
    # Cache the holdout records because every step below reads them.
    with cached(read_policies(holdout, "batch_no")) as records:
        drift_report, decay = run_concurrently(
            workspace.spark,
            lambda: report_drift(
                ingest_holdout(holdout, workspace),
                baseline,
                workspace,
                settings.psi_threshold,
            ),
            compute_model_decay(
                registry.production(settings.model_name),
                encode_valid_records(records),
                registry,
                settings,
            ).first,
        )
        return decide_retraining(
            drift_report, decay, workspace, lambda: merge_holdout(holdout, workspace)
        )


def retrain(workspace: Workspace, settings: Settings) -> dict[str, Any]:
    """Fit and register a model on the current training table, and evaluate it against the production model."""
    table = workspace.training_table
    registry = workspace.registry
    split, production = run_concurrently(
        workspace.spark,
        lambda: split_table(table, settings),
        lambda: registry.production(settings.model_name),
    )
    run = train_model(TrainingSet.of(split.train), workspace, settings)
    metrics, *production_metrics = evaluate_models(
        split.test, [run.model, production.model] if production else [run.model]
    )
    registry.log_evaluation(run.run_id, metrics)
    production_rmse = production_metrics[0]["rmse"] if production_metrics else None
    return {
        "run_id": run.run_id,
        "model_family": settings.family,
        "version_no": registry.register(settings.model_name, run.run_id)[0],
        **split.sizes,
        **metrics,
        "production_rmse": production_rmse,
        "improved": production_rmse is None or metrics["rmse"] < production_rmse,
    }
