"""Monitor raw CSV deliveries, treating each month's files as one batch."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, Row

from ratewright.functions.hashing import content_hash, row_hash
from ratewright.functions.records import IS_VALID_RECORD
from ratewright.functions.sql import literal
from ratewright.operators.deliveries import find_duplicate_files
from ratewright.operators.drift import Baseline, get_comparable_columns, fit_baseline
from ratewright.operators.encoding import encode, encode_valid_records
from ratewright.operators.frames import aggregate, collect_summary, project
from ratewright.operators.joins import lookup_join
from ratewright.operators.quantiles import compute_column_ranges
from ratewright.plans.ingestion import quarantine
from ratewright.plans.monitoring import (
    compute_model_decay,
    decide_retraining,
    report_drift,
)
from ratewright.plans.sourcing import parse_deliveries
from ratewright.plans.workspace import Workspace
from ratewright.schema import ID, RECORD_COLUMNS, TARGET
from ratewright.session import run_concurrently, get_checkpoint_dir
from ratewright.settings import Settings
from ratewright.sources.csv_files import is_table, read_deliveries
from ratewright.sources.location import Location
from ratewright.sources.outputs import (
    format_sequence_number,
    observe_aggregates,
    read_parquet,
)

log = logging.getLogger(__name__)


def _load_new_records(
    source: Location, workspace: Workspace, batch_no: int | None
) -> DataFrame:
    """Load the data rows with an ID and batch number. Skip and report duplicate files and files missing columns."""
    files_df = read_deliveries(source)
    parsed = parse_deliveries(source)
    # Paths in a directory are unique, so only a table source can contain duplicate files.
    duplicates_df = project(
        find_duplicate_files(files_df if is_table(source) else files_df.limit(0)),
        "file_id",
        is_resent="TRUE",
    )
    file_status_df = project(
        parsed.headers.join(files_df.select("file_id", "delivered_at"), "file_id").join(
            duplicates_df, "file_id", "left"
        ),
        *parsed.headers.columns,
        batch_no=(
            "year(delivered_at) * 100 + month(delivered_at)"
            if batch_no is None
            else literal(batch_no)
        ),
        reason="CASE WHEN absent_columns <> '' THEN 'absent_columns' WHEN is_resent THEN 'sent_before' END",
    )
    skipped_df, observation = observe_aggregates(
        file_status_df.filter("reason IS NOT NULL"), files="count(*)"
    )
    workspace.output("skipped_files").write(skipped_df)
    if observation.get["files"]:
        log.warning(
            "%d files are skipped and listed in skipped_files", observation.get["files"]
        )
    accepted_df = file_status_df.filter("reason IS NULL").select("file_id", "batch_no")
    lines_df = lookup_join(
        parsed.lines.filter("row_no IS NOT NULL"), accepted_df, ["file_id"], "row_no"
    )
    return project(
        lines_df, "batch_no", *RECORD_COLUMNS, **{ID: "xxhash64(file_id, row_no)"}
    )


class _BatchMonitor:
    """Evaluates batches sequentially against the training table, including any earlier batches merged into it."""

    def __init__(
        self, records: DataFrame, workspace: Workspace, settings: Settings
    ) -> None:
        self._records = records
        self._workspace = workspace
        self._settings = settings
        self._production = workspace.registry.production(settings.model_name)
        self._baselines: dict[str, Baseline] = {}

    def _baseline(self, current_df: DataFrame) -> Baseline:
        table = self._workspace.training_table
        if table.content_hash not in self._baselines:
            training_df = table.read().drop(ID, "batch_no")
            ranges = compute_column_ranges(
                training_df,
                get_comparable_columns(training_df, current_df, TARGET, integers=True),
            )
            self._baselines[table.content_hash] = fit_baseline(training_df, ranges)
        return self._baselines[table.content_hash]

    def _evidence(self, records: DataFrame) -> dict[str, Any]:
        workspace = self._workspace
        encoded_df = encode(records, ID, "batch_no")
        baseline, processed_df, decay, _ = run_concurrently(
            workspace.spark,
            lambda: self._baseline(encoded_df),
            lambda: workspace.output("processed_holdout").write(encoded_df),
            lambda: compute_model_decay(
                self._production,
                encode_valid_records(records),
                workspace.registry,
                self._settings,
            ).first(),
            lambda: quarantine(records, workspace, "holdout"),
        )
        drift_report = report_drift(
            processed_df, baseline, workspace, self._settings.psi_threshold
        )
        return {"drift": drift_report, "decay": decay.asDict()}

    def decision(self, batch: Row) -> dict[str, Any]:
        """Return the batch's retraining decision, merging the batch if it triggers retraining.

        Drift and decay metrics are saved before a merge changes the baseline, so a retry reaches the same decision.
        """
        batch_df = self._records.filter(f"batch_no = {batch.batch_no}")
        table = self._workspace.training_table
        journal_dir = (
            self._workspace.root
            / "delivery_decisions"
            / f"{format_sequence_number(batch.batch_no)}-{batch.content}"
        )
        metrics = (journal_dir / "evidence.json").json_once(
            lambda: self._evidence(batch_df)
        )

        def decide_and_merge() -> dict[str, Any]:
            valid_df = encode_valid_records(batch_df, ID, "batch_no")
            return decide_retraining(
                metrics["drift"],
                metrics["decay"],
                self._workspace,
                lambda: table.merge(valid_df),
            )

        return {
            **batch.asDict(),
            **(journal_dir / "decision.json").json_once(decide_and_merge),
        }


def monitor_deliveries(
    source: Location,
    workspace: Workspace,
    settings: Settings,
    batch_no: int | None = None,
) -> list[dict[str, Any]]:
    """Check delivered CSV files for data drift and model decay, and merge the batches that trigger retraining.

    If ``batch_no`` is given, all files form one batch. Otherwise they are batched by delivery month, e.g. 202503.
    Returns one decision per batch, in order. An unchanged batch reuses its stored decision. A batch whose content
    has changed is re-evaluated, and a merge then adds only the records missing from the training table.
    """
    with Location(workspace.spark, get_checkpoint_dir(workspace.spark)).temporary_child(
        "deliveries"
    ) as temp_dir:
        parsed_df = _load_new_records(source, workspace, batch_no)
        parsed_df.write.parquet((temp_dir / "records").path, partitionBy="batch_no")
        records = read_parquet(parsed_df.schema, temp_dir / "records")
        batches_df = aggregate(
            records,
            "batch_no",
            records="count(*)",
            sound_records=f"count_if({IS_VALID_RECORD})",
            content=content_hash(row_hash([ID, *RECORD_COLUMNS])),
        )
        return list(
            map(
                _BatchMonitor(records, workspace, settings).decision,
                sorted(collect_summary(batches_df)),
            )
        )
