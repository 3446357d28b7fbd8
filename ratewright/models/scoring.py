"""Scoring features with models. Linear models stay in generated code, and trees take Arrow batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.metrics import error_metrics
from ratewright.functions.sql import case_when, literal, total
from ratewright.models.leaves import LeafMasks, leaves_by_tree
from ratewright.models.model import Model
from ratewright.operators.frames import aggregate, project, unpivot
from ratewright.operators.scaling import Scaler
from ratewright.schema import FEATURES, PREDICTION, TARGET


def standardise_features(features: Sequence[pd.Series], scaler: Scaler) -> np.ndarray:
    return (np.array(features, float).T - scaler.centers) / scaler.scales


def linear_score(model: Model) -> str:
    """The score without the trees; null if a feature is."""
    terms = (
        f"{literal(slope)} * ({feature} - {literal(center)})"
        for slope, feature, center in zip(
            model.slopes, FEATURES, model.scaler.centers, strict=True
        )
    )
    return total([literal(model.intercept), *terms])


def _sum_leaf_values(model: Model, wanted: str) -> Column:
    masks = LeafMasks.covering(leaves_by_tree(model.nodes))
    scaler = model.scaler

    @F.pandas_udf("double")
    def leaf_sum(is_wanted: pd.Series, *features: pd.Series) -> pd.Series:
        z = standardise_features(features, scaler)
        sums = np.zeros(len(is_wanted))
        usable = is_wanted.to_numpy() & ~np.isnan(z).any(axis=1)
        sums[usable] = sum(group.leaf_sums(z[usable]) for group in masks)
        return pd.Series(sums)

    return leaf_sum(F.expr(wanted), *FEATURES)


def score(model: Model, wanted: str = "TRUE") -> Column:
    """The model's score of a row's features; null if one of them is. Trees skip the rows that aren't ``wanted``."""
    linear = F.expr(linear_score(model))
    return linear + _sum_leaf_values(model, wanted) if model.has_trees else linear


def with_prediction(features: DataFrame, model: Model | None) -> DataFrame:
    """Add ``predicted_charge``, which is null without a model."""
    return features.withColumn(
        PREDICTION, score(model) if model else F.expr("double(NULL)")
    )


def with_routed_prediction(
    features: DataFrame, column: str, models: Mapping[Any, Model]
) -> DataFrame:
    """Add ``predicted_charge`` from the model that ``column`` names, or null if it names none. One pass."""
    routes = {
        f"_score_{place}": f"{column} <=> {literal(key)}"
        for place, key in enumerate(models)
    }
    scores = {
        name: score(model, route)
        for (name, route), model in zip(routes.items(), models.values(), strict=True)
    }
    chosen = case_when(
        ((route, name) for name, route in routes.items()), otherwise="double(NULL)"
    )
    return project(
        features.withColumns(scores), *features.columns, **{PREDICTION: chosen}
    )


def evaluate_models(
    records: DataFrame, models: Sequence[Model]
) -> list[dict[str, float]]:
    """For each model the number of ``records`` and its ``error_metrics`` on them, in one pass; none if empty."""
    scores = {f"_score_{place}": score(model) for place, model in enumerate(models)}
    predictions = unpivot(records.withColumns(scores), scores, TARGET)
    measured = aggregate(
        predictions, "column_no", records="count(*)", **error_metrics("value", TARGET)
    ).collect()
    return [
        {name: value for name, value in row.asDict().items() if name != "column_no"}
        for row in sorted(measured)
    ]
