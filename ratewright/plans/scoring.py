"""Batch scoring with stored models, and model evaluation on new labelled records."""

from __future__ import annotations

from itertools import batched
from typing import Any

from pyspark.sql import DataFrame

from ratewright.functions.display import bmi_band, risk_tier
from ratewright.functions.sql import typed_literal
from ratewright.models.model import Model
from ratewright.models.scoring import evaluate_models, with_prediction
from ratewright.operators.encoding import encode, encode_valid_records
from ratewright.operators.frames import (
    aggregate,
    columns,
    collect_summary,
    project,
    replace_columns,
)
from ratewright.plans.workspace import Workspace
from ratewright.registry.store import Registry
from ratewright.schema import ID, PREDICTION, TARGET
from ratewright.session import run_concurrently, ensure_parallelism

# Number of stored models to load and evaluate in each pass over the data.
_MODELS_PER_PASS = 16


def score_with_production(
    records: DataFrame, workspace: Workspace, model_name: str
) -> DataFrame:
    """Write and return the production model's predictions, or return an empty DataFrame if there is no such model."""
    production = workspace.registry.production(model_name)
    scored = project(
        with_prediction(encode(records, ID), production and production.model),
        ID,
        version_no=typed_literal(production and production.version_no, "bigint"),
        predicted_charge=PREDICTION,
        risk_tier=risk_tier(PREDICTION),
    )
    return (
        workspace.output("predictions").write(scored) if production else scored.limit(0)
    )


def rank_stored_models(
    labelled: DataFrame, registry: Registry, model_name: str
) -> list[dict[str, Any]]:
    """Evaluate all stored models on the same records, rank them by ascending RMSE and compare each to production."""

    def evaluate_stored_models() -> list[dict[str, Any]]:
        records = ensure_parallelism(labelled)
        results = []
        for batch in batched(
            collect_summary(registry.table("stored_models").select("run_id")),
            _MODELS_PER_PASS,
        ):
            models = registry.load_models([row.run_id for row in batch])
            for (run_id, model), metrics in zip(
                models.items(), evaluate_models(records, list(models.values()))
            ):
                results.append(
                    {"run_id": run_id, "model_family": model.family, **metrics}
                )
        return sorted(results, key=lambda result: (result["rmse"], result["run_id"]))

    results, production = run_concurrently(
        labelled.sparkSession,
        evaluate_stored_models,
        lambda: registry.production(model_name),
    )
    production_result = next(
        (
            result
            for result in results
            if production and result["run_id"] == production.run_id
        ),
        None,
    )
    return [
        {
            **result,
            "rmse_rank": rank,
            "is_production": result is production_result,
            "beats_production": production_result
            and result["rmse"] < production_result["rmse"],
        }
        for rank, result in enumerate(results, 1)
    ]


def compute_segment_errors(records: DataFrame, model: Model | None) -> DataFrame:
    """Compute error metrics on valid records by region, smoker and BMI band, with subtotals labelled 'all'.

    The cube runs on pre-aggregated sums at the finest grain, so each record is aggregated once instead of 8 times.
    """
    segments = {"region": "region", "smoker": "smoker", "bmi_band": bmi_band("bmi")}
    segmented = project(
        records, "*", **{f"_{name}": expr for name, expr in segments.items()}
    )
    scored = with_prediction(
        encode_valid_records(segmented, *(f"_{name}" for name in segments)), model
    )
    errors = project(
        scored,
        error=f"{PREDICTION} - {TARGET}",
        **{name: f"_{name}" for name in segments},
    )
    sums = {
        "n": "count(error)",
        "squared": "sum(error * error)",
        "absolute": "sum(abs(error))",
        "signed": "sum(error)",
    }
    metrics = {
        "records": "sum(n)",
        "rmse": "sqrt(sum(squared) / sum(n))",
        "mae": "sum(absolute) / sum(n)",
        "bias": "sum(signed) / sum(n)",
    }
    cube = (
        aggregate(errors, *segments, **sums)
        .filter("n > 0")
        .cube(*segments)
        .agg(*columns(metrics))
    )
    return replace_columns(
        cube, {name: f"coalesce({name}, 'all')" for name in segments}
    )
