"""Streaming jobs for feedback posts, in which callers report actual charges."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState

from ratewright.functions.metrics import is_degraded
from ratewright.functions.sql import literal
from ratewright.functions.traffic import HAS_PREDICTION, IS_VALID_FEEDBACK
from ratewright.operators.frames import aggregate, project
from ratewright.operators.joins import SaltingPlan, find_hot_keys
from ratewright.registry.store import Registry
from ratewright.registry.versions import with_recorded_rmse
from ratewright.schema import PREDICTION, TABLE_SCHEMAS
from ratewright.session import cached, run_concurrently
from ratewright.settings import Settings
from ratewright.sources.location import Location
from ratewright.sources.outputs import AppendTable
from ratewright.sources.tables import read_stream, read_table
from ratewright.streaming.job import StatefulJob, StreamJob
from ratewright.streaming.service_metrics import deduplicate_calls
from ratewright.streaming.state import IncrementalAggregate, sums

# A feedback post matches a call if it is received at most this many days after the call.
JOIN_WINDOW_DAYS = 7

# Minimum salt buckets per id in the join state. Posts are spread across them, and the call is replicated to each.
_MIN_SALT_BUCKETS = 4
# Number of micro-batches between full rewrites of the per-prediction table.
_COMPACTION_INTERVAL = 50
# Passing a key's state to Python takes milliseconds, so predictions are bucketed. Stored state depends on this value.
_LABEL_BUCKETS = 2**13

_POST_SCHEMA = TABLE_SCHEMAS["feedback_posts"]
_CHARGE_SCHEMA = (
    "prediction_id string, posts bigint, "
    "latest struct<received_at timestamp_ntz, post_id bigint, actual_charge double, predicted_charge double>"
)
_PAIR_SCHEMA = (
    "post_id bigint, prediction_id string, model_version string, actual_charge double, served_charge double, "
    "error double"
)
_LABEL_TYPES = {
    "moment": "bigint",
    "post_id": "bigint",
    "model_version": "string",
    "error": "double",
}
_ERROR_SCHEMA = (
    "model_version string, magnitude bigint, labelled bigint, squares double"
)
_DECAY_SCHEMA = "model_version string, labelled bigint, rmse double, baseline_rmse double, degraded boolean"


class Posts(NamedTuple):
    """Feedback posts as a ``stream`` and as a batch DataFrame of those that have ``arrived`` so far."""

    stream: DataFrame
    arrived: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Posts:
        return cls(
            *(
                reader(spark, data_dir, "feedback_posts")
                for reader in (read_stream, read_table)
            )
        )

    def hot_ids(self, folder: Location) -> SaltingPlan:
        """Return the salting plan saved when the job in ``folder`` first started. Its state keys depend on the plan."""
        stored_plan = (folder / "hot_ids.json").json_once(
            lambda: find_hot_keys(self.arrived, ["prediction_id"])._asdict()
        )
        return SaltingPlan(**stored_plan)


class FeedbackLog(StreamJob):
    """Appends valid posts with their absolute error to the log, counts them, and quarantines invalid posts."""

    def __init__(self, posts: DataFrame, folder: Location) -> None:
        flagged_df = project(
            posts,
            "*",
            is_valid=IS_VALID_FEEDBACK,
            error=f"abs(actual_charge - {PREDICTION})",
        )
        super().__init__(flagged_df, folder)
        self.log = AppendTable(folder / "log", f"{_POST_SCHEMA}, error double")
        self.invalid = AppendTable(folder / "invalid", _POST_SCHEMA)
        self.count = IncrementalAggregate(
            folder / "count", "logged_posts bigint", sums("logged_posts")
        )

    def _append(self, posts: DataFrame, batch_id: int) -> None:
        logged_df = self.log.append(posts, batch_id)
        self.count.add(aggregate(logged_df, logged_posts="count(*)"), batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            run_concurrently(
                self.spark,
                lambda: self._append(batch.where("is_valid"), batch_id),
                lambda: self.invalid.append(batch.where("NOT is_valid"), batch_id),
            )

    def result(self) -> DataFrame:
        return self.log.read()


class CurrentCharges(StreamJob):
    """Tracks the latest valid post and the number of valid posts for each prediction id."""

    def __init__(self, posts: DataFrame, folder: Location) -> None:
        post_struct = f"struct(received_at, post_id, actual_charge, {PREDICTION})"
        super().__init__(
            project(
                posts.where(IS_VALID_FEEDBACK),
                "prediction_id",
                latest=post_struct,
                posts="1L",
            ),
            folder,
        )
        merge_exprs = {"latest": "max(latest)", **sums("posts")}
        self._charges = IncrementalAggregate(
            folder / "charges", _CHARGE_SCHEMA, merge_exprs, _COMPACTION_INTERVAL
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._charges.add(batch, batch_id)

    def result(self) -> DataFrame:
        fields = (
            f"latest.{name}"
            for name in ("post_id", "received_at", "actual_charge", PREDICTION)
        )
        return self._charges.read().selectExpr("prediction_id", *fields, "posts")


def _select_valid_charges(posts: DataFrame) -> DataFrame:
    return project(
        posts.where(IS_VALID_FEEDBACK),
        "post_id",
        "received_at",
        "prediction_id",
        "actual_charge",
    )


def join_posts_with_calls(
    posts: DataFrame, calls: DataFrame, salting_plan: SaltingPlan
) -> DataFrame:
    """Join the post and call streams on a salted ``prediction_id``. Rows are buffered, so either may arrive first.

    Hot keys in ``salting_plan`` are spread across the whole cluster. Another placeholder id can become hot at any
    time, long after the state keys are fixed, so all other ids also get a few salt buckets.
    """
    num_salts_expr = (
        f"greatest({salting_plan.parts_of(['prediction_id'])}, {_MIN_SALT_BUCKETS})"
    )
    salted_posts_df = project(
        posts, "*", share=f"int(pmod(xxhash64(post_id), {num_salts_expr}))"
    )
    unique_calls_df = deduplicate_calls(calls, *calls.drop("prediction_id").columns)
    replicated_calls_df = project(
        unique_calls_df, "*", share=f"explode(sequence(0, {num_salts_expr} - 1))"
    )
    return salted_posts_df.join(replicated_calls_df, ["prediction_id", "share"]).drop(
        "share"
    )


class FeedbackPairs(StatefulJob):
    """Joins each valid post to its prediction served within the preceding week, however late either row arrives."""

    def __init__(self, posts: Posts, calls: DataFrame, folder: Location) -> None:
        scored_calls_df = calls.where(HAS_PREDICTION)
        predictions_df = project(
            scored_calls_df,
            "prediction_id",
            "served_at",
            "model_version",
            served_charge=PREDICTION,
        )
        in_join_window = f"served_at BETWEEN received_at - INTERVAL {JOIN_WINDOW_DAYS} DAYS AND received_at"
        pairs_df = join_posts_with_calls(
            _select_valid_charges(posts.stream), predictions_df, posts.hot_ids(folder)
        ).where(in_join_window)
        super().__init__(
            project(pairs_df, "*", error="abs(actual_charge - served_charge)"), folder
        )
        self._pairs = AppendTable(folder / "pairs", _PAIR_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._pairs.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self._pairs.read()


def _upsert_label_state(
    _: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert the latest label for each prediction into the bucket's state.

    For each change, emit the new error with a ``sign`` of 1 and retract any previous error with a ``sign`` of -1.
    """
    stored_labels = {row[0]: row[1:] for row in zip(*state.get)} if state.exists else {}
    updates = {}
    for chunk in chunks:
        labels = zip(*(chunk[name].tolist() for name in _LABEL_TYPES))
        for prediction_id, label in zip(
            chunk["prediction_id"].tolist(), labels, strict=True
        ):
            if label > (
                updates.get(prediction_id) or stored_labels.get(prediction_id, ())
            ):
                updates[prediction_id] = label
    if updates:
        changes = [(*label[2:], 1) for label in updates.values()]
        changes += [
            (*stored_labels[prediction_id][2:], -1)
            for prediction_id in updates
            if prediction_id in stored_labels
        ]
        stored_labels |= updates
        state.update((list(stored_labels), *map(list, zip(*stored_labels.values()))))
        yield pd.DataFrame(changes, columns=["model_version", "error", "sign"])


def _compute_error_deltas(pairs_df: DataFrame) -> DataFrame:
    """Compute signed deltas to each model version's label count and squared error from joined posts and calls.

    Errors are summed by order of magnitude, so retracting a huge mistyped charge leaves no residual rounding error.
    """
    epoch_micros_expr = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
    )
    bucket_expr = f"pmod(xxhash64(prediction_id), {_LABEL_BUCKETS})"
    labels_df = project(
        pairs_df,
        "*",
        bucket=bucket_expr,
        moment=epoch_micros_expr,
        error=f"{PREDICTION} - actual_charge",
    )
    column_types = {"prediction_id": "string", **_LABEL_TYPES}
    by_bucket = labels_df.select("bucket", *column_types).groupBy("bucket")
    state_schema = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in column_types.items()
    )
    changes_df = by_bucket.applyInPandasWithState(
        _upsert_label_state,
        "model_version string, error double, sign bigint",
        state_schema,
        "append",
        "NoTimeout",
    )
    delta_exprs = {
        "magnitude": "floor(log10(1 + abs(error)))",
        "labelled": "sign",
        "squares": "sign * error * error",
    }
    return project(changes_df, "model_version", **delta_exprs)


class PerformanceDecay(StatefulJob):
    """Compares each served model version's RMSE on the latest actual charges with the RMSE of its training run.

    A micro-batch only updates the state buckets of its own predictions, retracting old errors and adding new ones.
    """

    def __init__(
        self,
        posts: Posts,
        calls: DataFrame,
        folder: Location,
        registry: Registry,
        settings: Settings,
    ) -> None:
        model_filter = f"{HAS_PREDICTION} AND model_name = {literal(settings.model_name)} AND model_version IS NOT NULL"
        predictions_df = project(
            calls.where(model_filter), "prediction_id", "model_version", PREDICTION
        )
        pairs_df = join_posts_with_calls(
            _select_valid_charges(posts.stream), predictions_df, posts.hot_ids(folder)
        )
        super().__init__(_compute_error_deltas(pairs_df), folder)
        self.registry, self.settings = registry, settings
        self._errors = IncrementalAggregate(
            folder / "errors", _ERROR_SCHEMA, sums("labelled", "squares")
        )
        self._figures = AppendTable(folder / "figures", _DECAY_SCHEMA, pack_every=None)

    def _report(self, errors: DataFrame) -> DataFrame:
        metric_exprs = {
            "labelled": "sum(labelled)",
            "rmse": "sqrt(greatest(sum(squares), 0D) / sum(labelled))",
        }
        metrics_df = aggregate(
            errors.where("labelled > 0"), "model_version", **metric_exprs
        )
        versions_df = self.registry.of_model("model_versions", self.settings.model_name)
        recorded_rmse_df = with_recorded_rmse(
            versions_df, self.registry.table("run_metrics")
        )
        baselines_df = project(
            recorded_rmse_df, model_version="string(version_no)", baseline_rmse="rmse"
        )
        degraded_expr = is_degraded(
            "rmse", "baseline_rmse", self.settings.degradation_limit_pct
        )
        return project(
            metrics_df.join(baselines_df, "model_version", "left"),
            "*",
            degraded=degraded_expr,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._errors.add(batch, batch_id)
        self._figures.append(self._report(self._errors.after(batch_id)), batch_id)

    def result(self) -> DataFrame:
        return self._figures.last_part()
