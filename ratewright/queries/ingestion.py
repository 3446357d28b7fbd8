"""Queries that transform raw records and requests into model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.sql import literal
from ratewright.operators.encoding import fit_categories, one_hot_encode
from ratewright.operators.frames import project, union_all
from ratewright.operators.requests import encode_request_bodies
from ratewright.plans.ingestion import ingest_holdout, ingest_initial, merge_holdout
from ratewright.plans.preparation import PreparedDatasets, FeatureTransforms
from ratewright.plans.workspace import Workspace
from ratewright.queries.inputs import (
    load_initial_split,
    sound_holdout,
    create_training_workspace,
)
from ratewright.schema import FEATURES, ID, TARGET
from ratewright.session import ensure_parallelism
from ratewright.sources.tables import (
    holdout_policies,
    initial_policies,
    read_table,
    table_location,
)


def ingest_initial_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table after ingestion: valid records only, with outliers capped and categories encoded."""
    workspace = Workspace.scratch(spark)
    ingest_initial(table_location(spark, data_dir, "initial_policies"), workspace)
    return project(workspace.training_table.read(), ID, *FEATURES, TARGET)


def ingest_holdout_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all holdout records like the training data, without filtering or capping."""
    return ingest_holdout(
        table_location(spark, data_dir, "holdout_policies"), Workspace.scratch(spark)
    )


def merge_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid holdout records into the training table and return the result."""
    workspace = create_training_workspace(spark, data_dir)
    merge_holdout(table_location(spark, data_dir, "holdout_policies"), workspace)
    return project(
        workspace.training_table.read(), "origin", ID, "batch_no", *FEATURES, TARGET
    )


def prepare_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the train and test sets, with features standardised using train set statistics only."""
    datasets = PreparedDatasets.write(
        load_initial_split(spark, data_dir),
        Workspace.scratch(spark).output("prepared").upcoming(),
    )
    return union_all(
        datasets.read(name).selectExpr(
            ID, f"{literal(name)} AS split", *FEATURES, TARGET
        )
        for name in ("train", "test")
    )


def apply_training_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap and standardise the valid holdout records using the transforms saved during training."""
    transforms_output = Workspace.scratch(spark).output("transforms")
    transforms_output.write_document(
        FeatureTransforms.fit(initial_policies(spark, data_dir)).to_document()
    )
    transformed = FeatureTransforms.from_document(
        transforms_output.read_document()
    ).apply(sound_holdout(spark, data_dir, ID))
    return project(transformed, ID, *FEATURES, "bmi_capped", TARGET)


def onehot_fitted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the holdout regions using the categories fitted on the initial records."""
    fitted_categories = fit_categories(initial_policies(spark, data_dir), "region")
    saved_categories = (
        Workspace.scratch(spark).output("region_categories").write(fitted_categories)
    )
    return one_hot_encode(holdout_policies(spark, data_dir), "region", saved_categories)


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validity flag for each stored request, plus its eight features if it is valid."""
    requests = project(
        read_table(spark, data_dir, "predict_requests"), "request_id", "request_body"
    )
    return encode_request_bodies(
        ensure_parallelism(requests), "request_body", "request_id"
    ).distinct()
