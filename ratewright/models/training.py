"""Training and cross-validation for all model families."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame

from ratewright.functions.hashing import content_hash, assign_fold, row_hash
from ratewright.functions.sql import literal
from ratewright.models.ensembles import fit_trees
from ratewright.models.linear import SOLVERS, fit_linear
from ratewright.models.model import Model
from ratewright.models.moments import COLUMNS, Moments, aggregate_moments
from ratewright.models.scoring import with_routed_prediction
from ratewright.operators.frames import project
from ratewright.schema import ID
from ratewright.session import run_concurrently, materialize, ensure_parallelism
from ratewright.settings import Settings

# Each running fit caches a copy of the records. More than two folds run concurrently only within this row budget.
_HELD_ROWS_PER_CORE = 2_000_000


class NoTrainingData(ValueError):
    """Raised when there are no records to fit a model on."""


@dataclass(frozen=True)
class TrainingSet:
    """Encoded records with their moments and content hash, computed in one pass and shared by all model families."""

    records: DataFrame
    moments: Moments
    content_hash: str

    @classmethod
    def of(cls, records: DataFrame, known_hash: str | None = None) -> TrainingSet:
        hashed = project(records, "*", row_hash=row_hash(COLUMNS))
        hash_expr = literal(known_hash) if known_hash else content_hash("row_hash")
        row = aggregate_moments(hashed, content_hash=hash_expr).first()
        if not row.records:
            raise NoTrainingData("the training set is empty")
        return cls(records, Moments.from_aggregates(row), row.content_hash)

    def fit(self, family: str, parameters: Mapping[str, float]) -> Model:
        if family in SOLVERS:
            return fit_linear(self.moments, family, parameters)
        return fit_trees(self.records, self.moments, family, parameters)


def _fit_linear_models_by_fold(
    records: DataFrame, settings: Settings
) -> dict[int, Model]:
    moments = {
        row.fold_no: Moments.from_aggregates(row)
        for row in aggregate_moments(records, "fold_no").collect()
    }
    train_moments_by_fold = {
        fold: [moments[other] for other in sorted(moments) if other != fold]
        for fold in moments
    }
    return {
        fold: fit_linear(
            reduce(add, train_moments), settings.family, settings.parameters
        )
        for fold, train_moments in train_moments_by_fold.items()
        if train_moments
    }


def _fit_tree_models_by_fold(
    records: DataFrame, settings: Settings
) -> dict[int, Model]:
    def fit_fold(fold: int) -> Model:
        return TrainingSet.of(records.filter(f"fold_no <> {fold}")).fit(
            settings.family, settings.parameters
        )

    spark = records.sparkSession
    fold_sizes = dict(records.groupBy("fold_no").count().collect())
    concurrency = (
        _HELD_ROWS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(sum(fold_sizes.values()), 1)
    )
    models = run_concurrently(
        spark,
        *(partial(fit_fold, fold) for fold in fold_sizes),
        at_once=max(concurrency, 2),
    )
    return dict(zip(fold_sizes, models, strict=True))


def out_of_fold_predictions(records: DataFrame, settings: Settings) -> DataFrame:
    """Add each record's ``fold_no`` and its ``predicted_charge`` from a model trained only on the other folds.

    The scaler and the trees' split points also exclude the held-out fold, which avoids data leakage.
    """
    with_folds = project(
        records, "*", fold_no=assign_fold(settings.seed, ID, settings.folds)
    )
    if settings.family in SOLVERS:
        models = _fit_linear_models_by_fold(with_folds, settings)
    else:
        with_folds = materialize(ensure_parallelism(with_folds))
        models = _fit_tree_models_by_fold(with_folds, settings)
    if len(models) < 2:
        raise NoTrainingData("cross-validation needs records in at least two folds")
    return with_routed_prediction(with_folds, "fold_no", models)
