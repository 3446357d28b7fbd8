"""Daily feature drift of live traffic against the training baseline."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratewright.functions.bins import sum_bin_counts
from ratewright.functions.records import FEATURE_EXPRESSIONS
from ratewright.functions.traffic import IS_SUCCESS
from ratewright.operators.drift import (
    Baseline,
    Histogram,
    count_bins,
    is_drifted,
    get_baseline_spans,
    with_psi,
)
from ratewright.operators.frames import aggregate, project
from ratewright.operators.quantiles import ValueRange
from ratewright.operators.requests import encode_valid_request_bodies
from ratewright.schema import FEATURES
from ratewright.sources.location import Location
from ratewright.sources.outputs import AppendTable
from ratewright.streaming.job import StatefulJob
from ratewright.streaming.predictions import BODY, deduplicate_requests
from ratewright.streaming.service_metrics import deduplicate_calls
from ratewright.streaming.state import IncrementalAggregate, sums


class _DriftJob(StatefulJob):
    """Maintains daily bin counts and publishes drift scores after every micro-batch.

    Counts can only be summed if their bin edges match, so the baseline is loaded once and persisted on first start.
    """

    scores_schema: str

    def __init__(
        self,
        source: DataFrame,
        folder: Location,
        event_time_col: str,
        load_baseline: Callable[[], Baseline],
    ) -> None:
        super().__init__(
            project(source, *FEATURES, day=f"date({event_time_col})"), folder
        )
        stored_baseline = self.fixed_at_first_start("baseline", load_baseline)
        self._baseline = {
            feature: Histogram(ValueRange(*bounds), counts)
            for feature, (bounds, counts) in stored_baseline.items()
        }
        schema = "day date, column_no int, feature string, records bigint, counts array<bigint>"
        self._counts = IncrementalAggregate(
            folder / "counts",
            schema,
            {**sums("records"), "counts": sum_bin_counts("counts")},
        )
        self._scores = AppendTable(
            folder / "scores", self.scores_schema, pack_every=None
        )

    @abstractmethod
    def report(self, scores_df: DataFrame) -> DataFrame:
        """Build the output table from the ``psi`` and ``records`` of each ``day`` and ``feature``."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.add(
            count_bins(batch, get_baseline_spans(self._baseline), "day"), batch_id
        )
        self._scores.append(
            self.report(with_psi(self._counts.after(batch_id), self._baseline)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._scores.last_part()


class DailyDrift(_DriftJob):
    """Computes daily PSI per feature over valid requests. A late request updates the score for its event date."""

    scores_schema = (
        "received_on date, feature string, requests bigint, psi double, drifted boolean"
    )

    def __init__(
        self,
        requests: DataFrame,
        folder: Location,
        load_baseline: Callable[[], Baseline],
        threshold: float,
    ) -> None:
        encoded_df = encode_valid_request_bodies(
            deduplicate_requests(requests), BODY, "received_at"
        )
        super().__init__(encoded_df, folder, "received_at", load_baseline)
        self.threshold = threshold

    def report(self, scores_df: DataFrame) -> DataFrame:
        return project(
            scores_df,
            "feature",
            "psi",
            received_on="day",
            requests="records",
            drifted=is_drifted(self.threshold),
        )


class DriftGauge(_DriftJob):
    """Computes PSI per feature for the latest day of successful calls."""

    scores_schema = "feature string, served_on date, calls bigint, drift_score double"

    def __init__(
        self, calls: DataFrame, folder: Location, load_baseline: Callable[[], Baseline]
    ) -> None:
        inputs_df = calls.filter(f"{IS_SUCCESS} AND inputs IS NOT NULL").select(
            "prediction_id", "served_at", "inputs.*"
        )
        super().__init__(
            deduplicate_calls(inputs_df, "served_at", **FEATURE_EXPRESSIONS),
            folder,
            "served_at",
            load_baseline,
        )

    def report(self, scores_df: DataFrame) -> DataFrame:
        return aggregate(
            scores_df,
            "feature",
            served_on="max(day)",
            calls="max_by(records, day)",
            drift_score="max_by(psi, day)",
        )
