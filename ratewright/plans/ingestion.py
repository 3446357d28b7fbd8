"""Ingest raw policy records into the processed tables and maintain the drift baselines."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame

from ratewright.functions.records import ERROR, IS_VALID_RECORD, WARNING
from ratewright.operators.capping import cap_outliers
from ratewright.operators.encoding import encode, encode_valid_records
from ratewright.operators.feedback import to_training_batch, extract_labelled_records
from ratewright.operators.frames import project, union_all
from ratewright.operators.profiles import (
    PROFILE_QUANTILES,
    Profile,
    batch_summaries,
    compute_cumulative_profiles,
    profile_features,
)
from ratewright.operators.quality import (
    QualityCounts,
    compute_quality_counts,
    with_validation_results,
)
from ratewright.operators.quantiles import compute_order_statistics
from ratewright.plans.training_table import (
    FEEDBACK,
    ConflictingRecordsError,
    MergeResult,
)
from ratewright.plans.workspace import Workspace
from ratewright.schema import ID
from ratewright.session import run_concurrently, materialize
from ratewright.sources.location import Location
from ratewright.sources.outputs import observe_aggregates, utc_now
from ratewright.sources.tables import read_policies

log = logging.getLogger(__name__)


class InvalidRecordsError(ValueError):
    """Raised when strict ingestion finds missing values or unknown categories."""


def _get_failure_counts(quality_counts: QualityCounts, severity: str) -> dict[str, int]:
    return {
        check.label: count
        for check, count in quality_counts.failures.items()
        if check.severity == severity
    }


def quarantine(records: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Write invalid records to the quarantine table with their original values and failure reasons."""
    return workspace.output(f"quarantined_{name}").write(
        with_validation_results(records.filter(f"NOT {IS_VALID_RECORD}"))
    )


def validate_and_quarantine(
    records: DataFrame, workspace: Workspace, name: str
) -> DataFrame:
    """Write each record to the accepted or quarantine table, and return their union with the validation results."""
    accepted_df = with_validation_results(records.filter(IS_VALID_RECORD))
    return union_all(
        run_concurrently(
            workspace.spark,
            lambda: workspace.output(f"accepted_{name}").write(accepted_df),
            lambda: quarantine(records, workspace, name),
        )
    )


def write_baselines(
    profile: Profile, row_count: int, source: Location, workspace: Workspace
) -> None:
    metadata = {
        "computed_at": utc_now().isoformat(),
        "row_count": row_count,
        "source": source.path,
    }
    workspace.baselines.write_document({**profile, "_meta": metadata})


def ingest_initial(
    source: Location, workspace: Workspace, strict: bool = False
) -> dict[str, Any]:
    """Validate, encode and cap the records at ``source``, write them as a new training table and profile it.

    Invalid records are quarantined or, if ``strict``, fail the run before anything is written. Returns the
    published report, which includes the row count for each step.
    """
    records = read_policies(source)
    quality_counts, capped = run_concurrently(
        workspace.spark,
        lambda: compute_quality_counts(records),
        lambda: cap_outliers(
            encode_valid_records(records, ID), also_measure=PROFILE_QUANTILES
        ),
    )
    if strict and quality_counts.unsound:
        raise InvalidRecordsError(
            f"{quality_counts.unsound} records of {source.path} are unsound: {_get_failure_counts(quality_counts, ERROR)}"
        )
    if warnings := _get_failure_counts(quality_counts, WARNING):
        log.warning("values out of range in %s: %s", source.path, warnings)

    def write_and_profile() -> Profile:
        workspace.training_table.replace(capped.records)
        return profile_features(workspace.training_table.read(), capped.statistics)

    profile, _ = run_concurrently(
        workspace.spark,
        write_and_profile,
        lambda: quarantine(records, workspace, "initial"),
    )
    write_baselines(profile, capped.count, source, workspace)
    row_counts = {
        "read": quality_counts.records,
        "quarantined": quality_counts.unsound,
        "cleaned": capped.count,
    }
    report = {
        "source": source.path,
        "rows": {**row_counts, "written": workspace.training_table.rows},
        "errors": _get_failure_counts(quality_counts, ERROR),
        "warnings": warnings,
        "fences": capped.fences,
    }
    workspace.output("initial_ingestion").write_document(report)
    return report


def ingest_holdout(source: Location, workspace: Workspace) -> DataFrame:
    """Apply the training encoding to new records, without filtering or capping, and return the written table."""
    encoded_df, observation = observe_aggregates(
        encode(read_policies(source, "batch_no"), ID, "batch_no"), rows="count(*)"
    )
    processed_df = workspace.output("processed_holdout").write(encoded_df)
    workspace.output("holdout_ingestion").write_document(
        {"source": source.path, **observation.get}
    )
    return processed_df


def merge_holdout(source: Location, workspace: Workspace) -> MergeResult:
    """Insert valid records missing from the training table, without capping, and quarantine invalid records."""
    records = read_policies(source, "batch_no")
    merge_result, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.training_table.merge(
            encode_valid_records(records, ID, "batch_no")
        ),
        lambda: quarantine(records, workspace, "holdout"),
    )
    return merge_result


def merge_feedback(
    feedback_df: DataFrame, workspace: Workspace, batch_no: int
) -> MergeResult:
    """Upsert labelled feedback records into the training table, keyed by ``prediction_id``."""
    labelled_df = to_training_batch(extract_labelled_records(feedback_df), batch_no)
    return workspace.training_table.upsert(labelled_df, FEEDBACK, "prediction_id")


def refresh_baselines(workspace: Workspace) -> None:
    """Recompute the baselines from the current training table, so that merged batches no longer count as drift."""
    table = workspace.training_table
    records = table.read()
    profile = profile_features(
        records, compute_order_statistics(records, PROFILE_QUANTILES)
    )
    write_baselines(profile, table.rows, table.folder, workspace)


def init_running_baselines(features_df: DataFrame, workspace: Workspace) -> None:
    """Summarise the training features as the initial state for ``update_running_baselines``."""
    workspace.output("batch_summaries").write(
        batch_summaries(project(features_df, "*", batch_no="int(NULL)"))
    )


def update_running_baselines(
    batches_df: DataFrame, workspace: Workspace, late_rows: bool = False
) -> DataFrame:
    """Write and return the cumulative profile after each batch. Batches redelivered unchanged are skipped.

    Summaries don't track individual records, so different content under an existing ``batch_no`` is an error
    unless ``late_rows`` marks it as late-arriving records that weren't already in the batch.
    """
    summary_store = workspace.output("batch_summaries")
    existing_df = summary_store.read()
    new_df = materialize(
        batch_summaries(batches_df).join(
            existing_df, ["batch_no", "content"], "left_anti"
        )
    )
    if not late_rows and (
        conflict := new_df.join(existing_df, "batch_no", "left_semi").first()
    ):
        raise ConflictingRecordsError(
            f"batch {conflict.batch_no} is already in the baselines with other content"
        )
    profiles_df = compute_cumulative_profiles(
        summary_store.write(union_all([existing_df, new_df]))
    )
    return workspace.output("running_baselines").write(
        profiles_df.filter("batch_no IS NOT NULL").distinct()
    )
