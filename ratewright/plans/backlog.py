"""Process queued batches in order, merging each drifted batch before checking the next."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, Row

from ratewright.functions.bins import compute_psi
from ratewright.functions.sql import is_in
from ratewright.models.training import NoTrainingData
from ratewright.operators.drift import Histogram, count_bins, fit_baseline
from ratewright.operators.frames import collect_summary, union_all
from ratewright.operators.quantiles import ValueRange, compute_column_ranges
from ratewright.plans.workspace import Workspace
from ratewright.schema import FEATURES
from ratewright.session import run_concurrently
from ratewright.sources.outputs import format_sequence_number

Decision = dict[str, Any]


class _BacklogHistograms:
    """Histograms of the training data and of every queued batch, with shared bin edges.

    All batches are binned in one pass, and merging a batch just adds its counts to the baseline. A feature is
    rebinned only if a merged batch has widened its range, and not until the next batch is checked.
    """

    def __init__(self, training_df: DataFrame, queued_df: DataFrame) -> None:
        self._training = training_df
        self._queue = queued_df
        self._merged: list[int] = []
        self._baseline: dict[str, Histogram] = {}
        self._batches: dict[int, dict[str, Row]] = {}
        self._spans = compute_column_ranges(training_df, FEATURES)
        self._count(self._spans)

    def _count(self, ranges: Mapping[str, ValueRange]) -> None:
        training_df = union_all(
            [self._training, self._queue.filter(is_in("batch_no", self._merged))]
        )
        baseline, batch_histograms = run_concurrently(
            training_df.sparkSession,
            lambda: fit_baseline(training_df, ranges),
            lambda: collect_summary(
                count_bins(self._queue, ranges, "batch_no", describe=True)
            ),
        )
        self._baseline.update(baseline)
        for row in batch_histograms:
            self._batches.setdefault(row.batch_no, {})[row.feature] = row

    def batch_sizes(self) -> dict[int, int]:
        return {
            batch_no: self._batches[batch_no][FEATURES[0]].records
            for batch_no in sorted(self._batches)
        }

    def max_psi(self, batch_no: int) -> float:
        if widened := {
            name: bounds
            for name, bounds in self._spans.items()
            if bounds != self._baseline[name].span
        }:
            self._count(widened)
        return max(
            compute_psi(self._baseline[name].counts, row.counts)
            for name, row in self._batches[batch_no].items()
        )

    def merge(self, batch_no: int) -> None:
        self._merged.append(batch_no)
        for name, row in self._batches[batch_no].items():
            self._spans[name] = self._spans[name].including(row.least, row.greatest)
            self._baseline[name] = self._baseline[name].plus(row.counts)


def _batch_filter_expr(decisions: Iterable[Decision]) -> str:
    return is_in("batch_no", (decision["batch_no"] for decision in decisions))


def catch_up(
    batches_df: DataFrame, workspace: Workspace, threshold: float
) -> list[Decision]:
    """Check each pending batch for drift, merge the drifted ones and return all decisions.

    Each decision is journalled immediately, and the merges are applied in a single write at the end. A rerun after
    an interruption applies any outstanding merges first.
    """
    table = workspace.training_table
    journal_dir = workspace.root / "batch_decisions"
    decisions = [entry.read_json() for entry in journal_dir.children()]

    def merge_drifted_batches() -> None:
        if drifted := [decision for decision in decisions if decision["merged"]]:
            table.merge(batches_df.filter(_batch_filter_expr(drifted)))

    merge_drifted_batches()
    row_count = table.rows
    if not row_count:
        raise NoTrainingData(
            "the training table is empty, so nothing can drift from it"
        )
    histograms = _BacklogHistograms(
        table.read(), batches_df.filter(f"NOT {_batch_filter_expr(decisions)}")
    )
    for batch_no, batch_size in histograms.batch_sizes().items():
        max_psi = histograms.max_psi(batch_no)
        decision = {
            "batch_no": batch_no,
            "max_psi": max_psi,
            "merged": max_psi >= threshold,
            "rows_before": row_count,
        }
        if decision["merged"]:
            histograms.merge(batch_no)
            row_count += batch_size
        decisions.append({**decision, "rows_after": row_count})
        (journal_dir / f"{format_sequence_number(len(decisions))}.json").publish_json(
            decisions[-1]
        )
    merge_drifted_batches()
    return decisions
