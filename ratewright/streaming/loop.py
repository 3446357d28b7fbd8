"""Closed-loop retraining: serve requests, monitor drift and feedback, then retrain, promote and deploy the model."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from ratewright.functions.sql import literal
from ratewright.functions.traffic import IS_SUCCESS
from ratewright.models.training import NoTrainingData
from ratewright.operators.capping import apply_fences
from ratewright.operators.drift import compute_drift_scores
from ratewright.operators.feedback import (
    to_training_batch,
    extract_labelled_records,
    get_latest_per_prediction,
)
from ratewright.operators.frames import collect_summary, project, union_all
from ratewright.operators.requests import encode_request_bodies
from ratewright.plans.lifecycle import adopt
from ratewright.plans.monitoring import compute_model_decay, retrain
from ratewright.plans.training_table import FEEDBACK
from ratewright.plans.workspace import Workspace
from ratewright.registry.store import ModelVersion
from ratewright.schema import FEATURE_SCHEMA, FEATURES, TARGET
from ratewright.session import run_concurrently
from ratewright.settings import Settings
from ratewright.sources.location import Location
from ratewright.sources.outputs import (
    AppendTable,
    format_sequence_number,
    publish,
    utc_now,
)
from ratewright.sources.tables import create_small_dataframe
from ratewright.streaming import predictions
from ratewright.streaming.feedback import Posts, join_posts_with_calls
from ratewright.streaming.job import StatefulJob
from ratewright.streaming.predictions import BODY, REQUEST_KEY, deduplicate_requests

_LABEL_SCHEMA = f"prediction_id string, received_at timestamp_ntz, post_id bigint, {FEATURE_SCHEMA}, {TARGET} double"
_REPORT_SCHEMA = (
    "cycle_no int, first_day date, served_version bigint, requests bigint, max_psi double, drift_detected boolean, "
    "labelled bigint, rmse double, baseline_rmse double, rmse_degraded boolean, new_version bigint, "
    "new_rmse double, production_rmse double, promoted boolean"
)
# Periods are counted from a Monday.
_PERIOD_ORIGIN = "DATE '1970-01-05'"


@dataclass
class RetrainingCycle:
    """State and outcome of one cycle, evaluated on all data received from cycle ``evidence_from`` onwards."""

    cycle_no: int
    first_day: str
    evidence_from: int = 1
    closed_by_batch: int | None = None
    next_day: str | None = None
    served_version: int | None = None
    requests: int = 0
    max_psi: float | None = None
    drift_detected: bool = False
    labelled: int = 0
    rmse: float | None = None
    baseline_rmse: float | None = None
    rmse_degraded: bool = False
    new_version: int | None = None
    new_rmse: float | None = None
    production_rmse: float | None = None
    promoted: bool = False

    @property
    def calls_for_retraining(self) -> bool:
        # Drift only triggers retraining if there are new labels. Without them, retraining would repeat the last fit.
        return (
            self.served_version is None
            or self.rmse_degraded
            or (self.drift_detected and self.labelled > 0)
        )

    def successor(self) -> RetrainingCycle:
        next_no = self.cycle_no + 1
        return RetrainingCycle(
            next_no,
            self.next_day,
            next_no if self.calls_for_retraining else self.evidence_from,
        )


class RetrainingLoop(StatefulJob):
    """Serves predictions and retrains automatically. Requires a workspace with a training table and baselines.

    Requests are scored immediately with the production model. A posted actual charge becomes a label once both the
    feedback post and its preceding call have arrived, in either order. Only the latest label per prediction is used.
    Labels are capped like the initial charges used for the baseline RMSE; otherwise ordinary outliers alone would
    look like model decay.

    A cycle spans ``cycle_days`` of event time and is closed by the first request or label of a later period, so
    cycles are independent of micro-batch size. Late rows count towards the open cycle. When a cycle closes, all data
    received since the last retraining is evaluated. On drift or decay, the job upserts the latest labels into the
    training table, retrains, and promotes the new version if it outperforms production on the new test set.
    """

    def __init__(
        self,
        requests: DataFrame,
        posts: Posts,
        calls: DataFrame,
        workspace: Workspace,
        settings: Settings,
    ) -> None:
        folder = workspace.stream_folder("retraining_loop")
        encoded = encode_request_bodies(
            deduplicate_requests(requests), BODY, *REQUEST_KEY, BODY
        )
        successful_calls = project(
            calls.filter(IS_SUCCESS), "prediction_id", "served_at"
        )
        matched = join_posts_with_calls(
            posts.stream, successful_calls, posts.hot_ids(folder)
        ).filter("received_at >= served_at")
        super().__init__(union_all([encoded, matched]), folder)
        self.workspace = workspace
        self.settings = settings
        self.responses = AppendTable(
            folder / "responses", f"{predictions.RESPONSE_SCHEMA}, {FEATURE_SCHEMA}"
        )
        self.dead_letters = AppendTable(
            folder / "dead_letters", predictions.DEAD_LETTER_SCHEMA
        )
        self._labels = AppendTable(folder / "labels", _LABEL_SCHEMA)
        self._journal = folder / "cycles"

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch, as every cycle reads it several times. With a cache, each reading task would report
        # the metrics of every partition of every state store. The write also updates the streaming state, once.
        with self.folder.temporary_child("_batch") as temp_folder:
            self.process(publish(batch, temp_folder / "rows"), batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Clamp future timestamps to now so they cannot open a cycle that no real row could close.
        day_expr = f"date(least(received_at, {literal(utc_now())}))"
        period_expr = f"string(date_sub({day_expr}, pmod(datediff({day_expr}, {_PERIOD_ORIGIN}), {self.settings.cycle_days})))"
        rows = project(batch, "*", period=period_expr)
        periods = sorted(
            row.period for row in collect_summary(rows.select("period").distinct())
        )
        if not periods:
            return
        cycle = self._open_before(batch_id) or RetrainingCycle(
            1, self.fixed_at_first_start("first_day", lambda: periods[0])
        )
        for next_day in [start for start in periods if start > cycle.first_day]:
            cycle.closed_by_batch, cycle.next_day = batch_id, next_day
            cycle = self._close(
                cycle, rows.filter(f"period < {literal(next_day)}")
            ).successor()
            rows = rows.filter(f"period >= {literal(next_day)}")
        self._take_in(rows, cycle, batch_id)

    def result(self) -> DataFrame:
        """Return one row per closed cycle. ``requests`` and ``labelled`` are counts since the last retraining."""
        if not self._journal.children():
            return create_small_dataframe(self.spark, [], _REPORT_SCHEMA)
        return self.spark.read.json(self._journal.path, _REPORT_SCHEMA, multiLine=True)

    def _entry(self, cycle_no: int) -> Location:
        return self._journal / f"{format_sequence_number(cycle_no)}.json"

    def _open_before(self, batch_id: int) -> RetrainingCycle | None:
        """Return the cycle that was open when the batch was first attempted, or None if it was the first cycle."""
        closed_cycles = (
            RetrainingCycle(**entry.read_json())
            for entry in reversed(self._journal.children())
        )
        return next(
            (
                cycle.successor()
                for cycle in closed_cycles
                if cycle.closed_by_batch < batch_id
            ),
            None,
        )

    def _take_in(
        self, rows: DataFrame, cycle: RetrainingCycle, batch_id: int
    ) -> ModelVersion | None:
        """Score the requests and write responses, dead letters and labels. Return the production version, if any."""
        version = self.workspace.registry.production(self.settings.model_name)
        append_kwargs = {"part": batch_id, "series": cycle.cycle_no}
        writes = [
            lambda: self._labels.append(
                extract_labelled_records(rows.drop("is_valid", *FEATURES)),
                **append_kwargs,
            ),
            lambda: self.dead_letters.append(
                predictions.dead_letters(rows, version), **append_kwargs
            ),
        ]
        if version:
            requests = project(rows, *REQUEST_KEY, "is_valid", *FEATURES)
            writes.append(
                lambda: self.responses.append(
                    predictions.responses(requests, version), **append_kwargs
                )
            )
        run_concurrently(self.spark, *writes)
        return version

    def _close(self, cycle: RetrainingCycle, last_rows: DataFrame) -> RetrainingCycle:
        def compute_outcome() -> dict:
            self._judge(cycle, self._take_in(last_rows, cycle, cycle.closed_by_batch))
            if cycle.calls_for_retraining:
                self._retrain(cycle)
            return asdict(cycle)

        # Journal the outcome before applying it, so a restart finishes applying it instead of re-evaluating the cycle.
        closed_cycle = RetrainingCycle(
            **self._entry(cycle.cycle_no).json_once(compute_outcome)
        )
        if (
            closed_cycle.promoted
            and not self._entry(closed_cycle.cycle_no + 1).exists()
        ):
            adopt(closed_cycle.new_version, self.workspace, self.settings)
        return closed_cycle

    def _latest_labels(self) -> DataFrame:
        labels = get_latest_per_prediction(self._labels.read(), *FEATURES, TARGET)
        fence = self.workspace.fences().get(TARGET)
        return apply_fences(labels, {TARGET: fence}) if fence else labels

    def _judge(self, cycle: RetrainingCycle, version: ModelVersion | None) -> None:
        new_label_keys = self._labels.read(cycle.evidence_from).select(
            "prediction_id", "post_id"
        )
        new_labels = self._latest_labels().join(
            new_label_keys, new_label_keys.columns, "left_semi"
        )
        drift_scores, decay = run_concurrently(
            self.spark,
            compute_drift_scores(
                self.responses.read(cycle.evidence_from),
                self.workspace.drift_baseline(),
            ).collect,
            lambda: compute_model_decay(
                version, new_labels, self.workspace.registry, self.settings
            ).first(),
        )
        cycle.served_version = version and version.version_no
        cycle.labelled, cycle.rmse, cycle.baseline_rmse = (
            decay.records,
            decay.rmse,
            decay.baseline_rmse,
        )
        cycle.rmse_degraded = decay.degraded
        if drift_scores and drift_scores[0].records:
            cycle.requests, cycle.max_psi = drift_scores[0].records, max(
                score.psi for score in drift_scores
            )
            cycle.drift_detected = cycle.max_psi >= self.settings.psi_threshold

    def _retrain(self, cycle: RetrainingCycle) -> None:
        labels = to_training_batch(self._latest_labels(), cycle.cycle_no)
        self.workspace.training_table.upsert(labels, FEEDBACK, "prediction_id")
        try:
            training_result = retrain(self.workspace, self.settings)
        except NoTrainingData:
            return
        cycle.new_version, cycle.new_rmse = (
            training_result["version_no"],
            training_result["rmse"],
        )
        cycle.production_rmse, cycle.promoted = (
            training_result["production_rmse"],
            training_result["improved"],
        )
