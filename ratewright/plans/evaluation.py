"""Evaluate and explain a run's saved model."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from ratewright.functions.metrics import error_metrics
from ratewright.models.explaining import background_means, with_explanation
from ratewright.operators.scaling import Scaler
from ratewright.plans.workspace import Workspace
from ratewright.schema import FEATURES, PREDICTION, TARGET
from ratewright.session import ensure_parallelism
from ratewright.sources.outputs import SnapshotStore, observe_aggregates


class Evaluation(NamedTuple):
    """A run's metrics and the saved feature attributions for its test set."""

    metrics: dict[str, Any]
    attributions: DataFrame


def evaluate_run(
    run_id: str, test_df: DataFrame, workspace: Workspace, standardised: bool = False
) -> Evaluation:
    """Score and explain ``test_df`` in one pass, and attach the results and the baselines to the run.

    Set ``standardised`` if the run's scaler has already been applied to the features.
    """
    registry = workspace.registry
    model = registry.load_model(run_id)
    artifacts = registry.artifacts(run_id)
    if standardised:
        model = model.with_scaler(Scaler())
    if model.has_trees:
        explained_df = with_explanation(ensure_parallelism(test_df), model)
    else:
        explained_df = with_explanation(test_df, model, background_means(test_df))
    observed_df, observation = observe_aggregates(
        explained_df.drop(*FEATURES),
        test_rows="count(*)",
        **error_metrics(PREDICTION, TARGET),
    )
    attributions_df = SnapshotStore(artifacts / "attributions").write(observed_df)
    if workspace.baselines.latest():
        SnapshotStore(artifacts / "baselines").write_document(
            workspace.baselines.read_document()
        )
    metrics = {"run_id": run_id, "model_family": model.family, **observation.get}
    registry.log_evaluation(run_id, metrics)
    workspace.output("metrics").write_document(metrics)
    return Evaluation(metrics, attributions_df)
