"""Exact Shapley values: each feature's contribution to a prediction, relative to the model's base value."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.numbers import is_present
from ratewright.functions.sql import array, literal, total
from ratewright.models.leaves import Leaves, leaves_by_tree
from ratewright.models.model import Model
from ratewright.models.scoring import standardise_features, with_prediction
from ratewright.models.shapley import shapley_values
from ratewright.operators.frames import aggregate, project
from ratewright.operators.sampling import sample_background
from ratewright.operators.scaling import Scaler
from ratewright.schema import FEATURES, ID, IMPACT_SCHEMA, IMPACTS, PREDICTION

log = logging.getLogger(__name__)

# Larger chunks let more rows share the same computation.
_BATCHES_PER_CHUNK = 10
_FIRST_SAMPLE = 8_000
_SAMPLE_ROWS_PER_TASK = 1_000
# An estimate is accepted once its error tolerance spans this many standard errors.
_CONFIDENCE_Z_SCORE = 4.5


def background_means(records: DataFrame) -> list[float] | None:
    """Return the feature means of the background sample, or None if there are no records."""
    means = aggregate(
        sample_background(records), **{name: f"avg({name})" for name in FEATURES}
    ).first()
    return None if means[0] is None else list(means)


def _with_tree_impacts(
    features: DataFrame, scaler: Scaler, trees: list[Leaves], zero_on_failure: bool
) -> DataFrame:
    def explain(z: np.ndarray) -> np.ndarray:
        try:
            return shapley_values(trees, z)
        except (ArithmeticError, MemoryError, ValueError):
            if not zero_on_failure:
                raise
            log.exception(
                "explaining failed, so %d predictions get impacts of 0", len(z)
            )
            return np.full_like(z, np.nan)

    @F.pandas_udf(IMPACT_SCHEMA)
    def tree_impacts(
        batches: Iterator[tuple[pd.Series, ...]],
    ) -> Iterator[pd.DataFrame]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            z = np.concatenate(
                [standardise_features(columns, scaler) for columns in chunk]
            )
            yield pd.DataFrame(explain(z), columns=IMPACTS)

    return features.withColumn("_trees", tree_impacts(*FEATURES))


def with_explanation(
    features: DataFrame,
    model: Model,
    background: Sequence[float] | None = None,
    zero_on_failure: bool = False,
) -> DataFrame:
    """Add ``predicted_charge``, ``base_value`` and the per-feature impacts that sum to their difference.

    In the linear term, a feature outside the coalition takes its ``background`` mean (by default the training mean).
    In a tree, splits on it take the cover-weighted average of both children. The input must have no missing feature
    values. With ``zero_on_failure``, a prediction that cannot be explained is kept, with impacts of 0.
    """
    background = background or model.scaler.centers
    base_value = model.intercept + model.slopes @ np.subtract(
        background, model.scaler.centers
    )
    impact_exprs = {
        impact: f"{literal(slope)} * ({feature} - {literal(mean)})" if slope else "0D"
        for impact, feature, slope, mean in zip(
            IMPACTS, FEATURES, model.slopes, background, strict=True
        )
    }
    scored = with_prediction(features, model)
    if model.has_trees:
        leaves = leaves_by_tree(model.nodes)
        base_value += sum(tree.value @ tree.share.prod(axis=1) for tree in leaves)
        scored = _with_tree_impacts(scored, model.scaler, leaves, zero_on_failure)
        impact_exprs = {
            impact: f"{linear_expr} + _trees.{impact}"
            for impact, linear_expr in impact_exprs.items()
        }
    if zero_on_failure:
        scored = project(
            scored, "*", _is_explained=is_present(total(impact_exprs.values()))
        )
        impact_exprs = {
            impact: f"IF(_is_explained, {expr}, 0D)"
            for impact, expr in impact_exprs.items()
        }
    return project(
        scored,
        *features.columns,
        PREDICTION,
        base_value=literal(base_value),
        **impact_exprs,
    )


def estimate_importance(
    records: DataFrame, model: Model, relative_error: float, absolute_error: float
) -> tuple[int, dict[str, float]]:
    """Return the record count and each feature's mean absolute impact, within the larger of the two tolerances.

    Impacts are computed on a uniform sample. The sample grows, up to the full dataset, until its standard errors are
    small enough to meet the tolerance.
    """
    num_rows = records.count()
    sample_size = _FIRST_SAMPLE
    if not num_rows:
        return 0, {}
    while True:
        sample = records.where(
            f"double(xxhash64({ID})) <= {literal((sample_size / num_rows - 0.5) * 2.0**64)}"
        )
        num_tasks = min(
            math.ceil(sample_size / _SAMPLE_ROWS_PER_TASK),
            records.sparkSession.sparkContext.defaultParallelism,
        )
        stats = aggregate(
            with_explanation(sample.repartition(num_tasks), model),
            size="count(*)",
            means=array(f"avg(abs({impact}))" for impact in IMPACTS),
            deviations=array(f"stddev_pop(abs({impact}))" for impact in IMPACTS),
        ).first()
        tolerance = np.maximum(np.multiply(stats.means, relative_error), absolute_error)
        required_size = math.ceil(
            ((_CONFIDENCE_Z_SCORE * np.array(stats.deviations) / tolerance) ** 2).max()
        )
        if stats.size >= min(required_size, num_rows):
            return num_rows, dict(zip(FEATURES, stats.means, strict=True))
        sample_size = 2 * max(sample_size, required_size)
