"""End-to-end pipeline from delivered CSV files to a monitored production model."""

from __future__ import annotations

from typing import Any

from ratewright.models.scoring import evaluate_models
from ratewright.plans.experiments import compare_families
from ratewright.plans.ingestion import ingest_initial, refresh_baselines
from ratewright.plans.monitoring import monitor, retrain
from ratewright.plans.preparation import split_table
from ratewright.plans.sourcing import split_source
from ratewright.plans.training_table import HOLDOUT, INITIAL
from ratewright.plans.workspace import Workspace
from ratewright.session import run_concurrently
from ratewright.settings import Settings
from ratewright.sources.location import Location


def adopt(version_no: int, workspace: Workspace, settings: Settings) -> None:
    """Promote a retrained version to production and refresh the drift baselines from the training table."""
    run_concurrently(
        workspace.spark,
        lambda: workspace.registry.promote(settings.model_name, version_no),
        lambda: refresh_baselines(workspace),
    )


def select_model(workspace: Workspace, settings: Settings) -> list[dict[str, Any]]:
    """Train and register every model family on the training table. Return the results, best first.

    The best model is ``promoted`` unless the production model performs at least as well on the same test set.
    """
    split = split_table(workspace.training_table, settings)
    registry = workspace.registry
    results = compare_families(split, workspace, settings)
    version_numbers = registry.register(
        settings.model_name, *(result["run_id"] for result in results)
    )
    production = registry.production(settings.model_name)
    is_better = (
        not production
        or results[0]["rmse"]
        < evaluate_models(split.test, [production.model])[0]["rmse"]
    )
    if is_better:
        registry.promote(settings.model_name, version_numbers[0])
    production_version_no = version_numbers[0] if is_better else production.version_no
    versioned_results = zip(results, version_numbers, strict=True)
    return [
        {**result, "version_no": number, "promoted": number == production_version_no}
        for result, number in versioned_results
    ]


def run_lifecycle(
    source: Location, workspace: Workspace, settings: Settings
) -> list[dict[str, Any]]:
    """Split and ingest the source, select a model, monitor the holdout, and retrain the selected family if needed.

    Returns every version that was registered, with its metrics, its ``phase``, its final ``stage`` and the
    monitoring decision.
    """
    split_dir = workspace.root / "source_split"
    split_source(source, split_dir, seed=settings.seed)
    ingest_initial(split_dir / INITIAL, workspace)
    versions = [
        {
            **result,
            "phase": "selection",
            "stage": "Production" if result["promoted"] else "None",
        }
        for result in select_model(workspace, settings)
    ]
    decision = monitor(split_dir / HOLDOUT, workspace, settings)
    if decision["retrain"]:
        challenger = retrain(
            workspace, settings.for_family(versions[0]["model_family"])
        )
        if challenger["improved"]:
            adopt(challenger["version_no"], workspace, settings)
            versions = [
                {**version, "stage": "Archived" if version["promoted"] else "None"}
                for version in versions
            ]
        stage = "Production" if challenger["improved"] else "None"
        versions.append({**challenger, "phase": "retraining", "stage": stage})
    return [{**version, **decision} for version in versions]
