"""Queries that profile the training data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ratewright.operators import profiles
from ratewright.operators.capping import cap_outliers
from ratewright.operators.encoding import encode_valid_records
from ratewright.plans.ingestion import (
    init_running_baselines,
    update_running_baselines,
    write_baselines,
)
from ratewright.plans.workspace import Workspace
from ratewright.queries.inputs import load_baseline_features, sound_holdout
from ratewright.sources.outputs import observe_aggregates
from ratewright.sources.tables import (
    initial_policies,
    read_policies,
    read_table,
    create_small_dataframe,
    table_location,
)

log = logging.getLogger(__name__)


def feature_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each training feature and save them as the baselines document."""
    source = table_location(spark, data_dir, "initial_policies")
    capped = cap_outliers(
        encode_valid_records(read_policies(source)),
        ["bmi"],
        also_measure=profiles.PROFILE_QUANTILES,
    )
    profile = profiles.profile_features(capped.records, capped.statistics)
    write_baselines(profile, capped.count, source, Workspace.scratch(spark))
    schema = "feature string, count bigint, " + ", ".join(
        f"{name} double" for name in profiles.STATISTICS
    )
    return create_small_dataframe(
        spark,
        ({"feature": feature, **stats} for feature, stats in profile.items()),
        schema,
    )


def approx_baselines_by_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature by broker, using approximate quartiles with a rank error of at most 0.01."""
    records = encode_valid_records(initial_policies(spark, data_dir), "broker_id")
    return profiles.compute_approximate_profiles(records, "broker_id", rank_error=0.01)


def incremental_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative training data profile after each holdout batch, without rescanning earlier records."""
    workspace = Workspace.scratch(spark)
    init_running_baselines(load_baseline_features(spark, data_dir), workspace)
    return update_running_baselines(
        sound_holdout(spark, data_dir, "batch_no"), workspace
    )


def read_baseline_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the runs' baseline documents into one row per run and feature, and report malformed documents."""
    runs = read_table(spark, data_dir, "training_runs")
    malformed, observation = observe_aggregates(
        profiles.find_malformed_profile_documents(runs), documents="count(*)"
    )
    report = Workspace.scratch(spark).output("unreadable_baselines")
    report.write(malformed)
    if malformed_count := observation.get["documents"]:
        log.warning(
            "%d baseline documents can't be read and are listed in %s",
            malformed_count,
            report.folder.path,
        )
    return profiles.parse_profile_documents(runs)
