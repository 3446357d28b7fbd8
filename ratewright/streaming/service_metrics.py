"""The prediction service's counters, histograms and time series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratewright.functions.numbers import null_if_missing
from ratewright.functions.sql import literal
from ratewright.functions.traffic import (
    HAS_LATENCY,
    IS_SUCCESS,
    IS_ERROR,
    IS_REJECTED,
    IS_VALID_FEEDBACK,
)
from ratewright.operators.frames import aggregate_to_rows, project, union_all
from ratewright.operators.ordering import with_running_totals
from ratewright.schema import PREDICTION
from ratewright.sources.location import Location
from ratewright.streaming.job import StatefulJob
from ratewright.streaming.state import IncrementalAggregate, sums

METRICS_WINDOW_DURATION = "15 seconds"

# Maps each counter to the predicate for the calls it counts. Rejected calls never reach the model.
CALL_COUNTERS = {
    "prediction_requests_total": f"NOT {IS_REJECTED}",
    "prediction_errors_total": IS_ERROR,
    "prediction_rejections_total": IS_REJECTED,
}
FEEDBACK_COUNTERS = {"feedback_submissions_total": IS_VALID_FEEDBACK}

# Maps each histogram to its observed value expression and bucket upper bounds.
HISTOGRAMS = {
    "prediction_latency_seconds": (
        "latency_ms / 1000",
        (0.001, 0.005, 0.01, 0.025, 0.05, 0.1, 0.2, 0.5, 1.0),
    ),
    "predicted_cost_value": (
        PREDICTION,
        (1000, 5000, 10000, 20000, 30000, 50000, 100000),
    ),
}


def deduplicate_calls(calls: DataFrame, *kept: str, **expressions: str) -> DataFrame:
    """Select the ID and given columns of each call's first occurrence. Only ``prediction_id`` is stored as state."""
    return project(calls, "prediction_id", *kept, **expressions).dropDuplicates(
        ["prediction_id"]
    )


class ServiceCounters(StatefulJob):
    """Running totals of requests, errors, rejections and feedback."""

    def __init__(self, calls: DataFrame, posts: DataFrame, folder: Location) -> None:
        counter_flags = [
            deduplicate_calls(calls, **CALL_COUNTERS).drop("prediction_id"),
            project(posts, **FEEDBACK_COUNTERS),
        ]
        super().__init__(union_all(counter_flags), folder)
        self._totals = IncrementalAggregate(
            folder / "totals", "metric string, total bigint", sums("total")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        totals = (
            {"metric": literal(metric), "total": f"count_if({metric})"}
            for metric in batch.columns
        )
        self._totals.add(aggregate_to_rows(batch, [], totals), batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()


class ServiceHistograms(StatefulJob):
    """Cumulative buckets, count and sum of latency and predicted charge for successful calls."""

    def __init__(self, calls: DataFrame, folder: Location) -> None:
        observations = {
            metric: null_if_missing(f"({expression})")
            for metric, (expression, _) in HISTOGRAMS.items()
        }
        super().__init__(
            deduplicate_calls(calls.filter(IS_SUCCESS), **observations), folder
        )
        schema = "metric string, le string, bucket_count bigint, value_count bigint, value_sum double"
        self._buckets = IncrementalAggregate(
            folder / "buckets", schema, sums("bucket_count", "value_count", "value_sum")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        buckets = (
            {
                "metric": literal(metric),
                "le": literal(str(bound)),
                "bucket_count": f"count_if({metric} <= {literal(float(bound))})",
                "value_count": f"count({metric})",
                "value_sum": f"coalesce(sum({metric}), 0D)",
            }
            for metric, (_, bounds) in HISTOGRAMS.items()
            for bound in (*bounds, "+Inf")
        )
        self._buckets.add(aggregate_to_rows(batch, [], buckets), batch_id)

    def result(self) -> DataFrame:
        return self._buckets.read()


class WindowedServiceMetrics(StatefulJob):
    """Request count, error count and mean latency per tumbling window, with running totals at each window's end."""

    def __init__(self, calls: DataFrame, folder: Location) -> None:
        accepted_calls = calls.filter(f"NOT {IS_REJECTED}")
        latency_expr = f"IF({HAS_LATENCY}, latency_ms, NULL)"
        super().__init__(
            deduplicate_calls(
                accepted_calls, "served_at", is_error=IS_ERROR, latency_ms=latency_expr
            ),
            folder,
        )
        schema = "window_start timestamp_ntz, requests bigint, errors bigint, timed bigint, latency_ms double"
        merge_exprs = sums("requests", "errors", "timed", "latency_ms")
        self._windows = IncrementalAggregate(
            folder / "windows", schema, merge_exprs, fold_every=20
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        increments = project(
            batch,
            "latency_ms",
            window_start=f"window(served_at, {literal(METRICS_WINDOW_DURATION)}).start",
            requests="1L",
            errors="bigint(is_error)",
            timed="bigint(latency_ms IS NOT NULL)",
        )
        self._windows.add(increments, batch_id)

    def result(self) -> DataFrame:
        derived_metrics = {"mean_latency_ms": "try_divide(latency_ms, timed)"}
        windows = project(
            self._windows.read(),
            "window_start",
            "requests",
            "errors",
            **derived_metrics,
        )
        totals = {"requests_total": "requests", "errors_total": "errors"}
        return with_running_totals(
            windows, [], ["window_start"], block="date(window_start)", **totals
        )
