"""The starting points that several queries share."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ratewright.models.training import NoTrainingData
from ratewright.operators.capping import cap_outliers
from ratewright.operators.encoding import encode_valid_records
from ratewright.operators.sampling import Split
from ratewright.plans.preparation import split_raw_records
from ratewright.plans.workspace import Workspace
from ratewright.registry.store import Registry
from ratewright.schema import ID
from ratewright.settings import DEFAULTS
from ratewright.sources.tables import (
    holdout_policies,
    initial_policies,
    create_small_dataframe,
)

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def load_processed_initial(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    """The sound initial records, encoded, with BMI and charges capped."""
    return cap_outliers(
        encode_valid_records(initial_policies(spark, data_dir), *kept)
    ).records


def load_baseline_features(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    """Like ``processed_initial``, for jobs that don't look at the charges and so need no fences for them."""
    return cap_outliers(
        encode_valid_records(initial_policies(spark, data_dir), *kept), ["bmi"]
    ).records


def sound_holdout(spark: SparkSession, data_dir: str, *kept: str) -> DataFrame:
    """The sound holdout records, encoded and not capped."""
    return encode_valid_records(holdout_policies(spark, data_dir), *kept)


def load_initial_split(spark: SparkSession, data_dir: str) -> Split:
    split, _ = split_raw_records(initial_policies(spark, data_dir), DEFAULTS)
    return split


def load_registry(spark: SparkSession, data_dir: str) -> Registry:
    return Workspace.scratch(spark, history=data_dir).registry


def create_training_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    """A new workspace whose training table holds the processed initial records."""
    workspace = Workspace.scratch(spark, history=data_dir)
    workspace.training_table.replace(load_processed_initial(spark, data_dir, ID))
    return workspace


def empty_without_training_data(schema: str) -> Callable[[Query], Query]:
    """Make a query give no rows, instead of failing like the job behind it, if there is nothing to learn from."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoTrainingData as reason:
                log.warning("%s gives no rows: %s", query.__name__, reason)
                return create_small_dataframe(spark, [], schema)

        return guarded

    return decorate
