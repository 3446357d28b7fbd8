"""Streaming jobs that serve prediction requests. Redelivered requests are deduplicated."""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame

from ratewright.functions.sql import array, is_in, literal, struct
from ratewright.models.explaining import with_explanation
from ratewright.models.model import Model
from ratewright.models.scoring import with_routed_prediction
from ratewright.operators.frames import aggregate, project, replace_columns, union_all
from ratewright.operators.requests import (
    encode_request_bodies,
    encode_valid_request_bodies,
    find_rejected_fields,
)
from ratewright.registry.store import Registry, ModelVersion
from ratewright.registry.versions import production_version_expr
from ratewright.schema import (
    ANSWERED,
    FEATURES,
    IMPACT_SCHEMA,
    IMPACTS,
    NO_MODEL,
    PREDICTION,
    REJECTED,
    TABLE_SCHEMAS,
)
from ratewright.session import run_concurrently
from ratewright.sources.location import Location
from ratewright.sources.outputs import AppendTable
from ratewright.sources.tables import create_small_dataframe
from ratewright.streaming.job import StatefulJob

BODY = "request_body"
REQUEST_KEY = ("request_id", "received_at")

_REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz"
DEAD_LETTER_SCHEMA = f"{_REQUEST_SCHEMA}, {BODY} string, field string, reason string"
RESPONSE_SCHEMA = f"{_REQUEST_SCHEMA}, model_name string, model_version string, {PREDICTION} double, {IMPACT_SCHEMA}"


def deduplicate_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate by ``request_id``, keeping the key, body and ``extra_cols`` of the first occurrence."""
    return project(requests, *REQUEST_KEY, BODY, *extra_cols).dropDuplicates(
        ["request_id"]
    )


def responses(encoded: DataFrame, version: ModelVersion) -> DataFrame:
    """Return the valid encoded requests with their prediction, feature impacts, model name and model version."""
    explained = with_explanation(
        encoded.filter("is_valid"), version.model, zero_on_failure=True
    )
    model_metadata = {
        "model_name": literal(version.model_name),
        "model_version": literal(str(version.version_no)),
    }
    return project(explained, "*", **model_metadata)


def dead_letters(encoded: DataFrame, version: ModelVersion | None) -> DataFrame:
    """Return dead-letter records for invalid requests, and also for valid requests if no model is loaded."""
    rejected = find_rejected_fields(
        project(encoded.filter("NOT is_valid"), *REQUEST_KEY, BODY), BODY
    )
    if version:
        return rejected
    unscorable = project(
        encoded.filter("is_valid"),
        *REQUEST_KEY,
        BODY,
        field="'model'",
        reason="'not_loaded'",
    )
    return union_all([rejected, unscorable])


class DeadLetters(StatefulJob):
    """Records every rejected field of a request, with the rejection reason and the raw request body."""

    def __init__(self, requests: DataFrame, folder: Location) -> None:
        super().__init__(
            find_rejected_fields(deduplicate_requests(requests), BODY), folder
        )
        self.dead_letters = AppendTable(folder / "dead_letters", DEAD_LETTER_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.dead_letters.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.dead_letters.read()


class Predictions(StatefulJob):
    """Scores and explains each request with the model that was in production when the job started."""

    def __init__(
        self, requests: DataFrame, folder: Location, registry: Registry, model_name: str
    ) -> None:
        self.version = registry.production(model_name)
        encoded = encode_request_bodies(
            deduplicate_requests(requests), BODY, *REQUEST_KEY, BODY
        )
        if self.version:
            # Only dead letters need the request body downstream.
            encoded = replace_columns(encoded, {BODY: f"IF(is_valid, NULL, {BODY})"})
        super().__init__(encoded, folder)
        self.responses = AppendTable(folder / "responses", RESPONSE_SCHEMA)
        self.dead_letters = AppendTable(folder / "dead_letters", DEAD_LETTER_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        writes = [
            lambda: self.dead_letters.append(
                dead_letters(batch, self.version), batch_id
            )
        ]
        if self.version:
            writes.append(
                lambda: self.responses.append(responses(batch, self.version), batch_id)
            )
        run_concurrently(self.spark, *writes)

    def result(self) -> DataFrame:
        return self.responses.read()


class _ProductionHistory:
    """Point-in-time lookup of the version that was in production when a request was received.

    The registry is read for every micro-batch, so promotions and rollbacks take effect without a restart.
    """

    def __init__(self, registry: Registry, model_name: str) -> None:
        self._registry = registry
        self._model_name = model_name
        self._models: dict[str, Model] = {}

    def route(self, batch: DataFrame) -> tuple[DataFrame, Mapping[int, ModelVersion]]:
        """Return the batch with ``version_no`` added, and the versions in its time range that have a stored model."""
        (earliest, latest), periods = run_concurrently(
            batch.sparkSession,
            aggregate(batch, first="min(received_at)", last="max(received_at)").first,
            lambda: self._registry.periods(self._model_name),
        )
        periods = [
            period
            for period in periods
            if earliest and period.overlaps(earliest, latest)
        ]
        run_ids = {period.run_id for period in periods}
        self._models = {
            run_id: model for run_id, model in self._models.items() if run_id in run_ids
        }
        if uncached_run_ids := run_ids - self._models.keys():
            self._models |= self._registry.load_models(uncached_run_ids)
        versions = {
            period.version_no: ModelVersion(
                self._model_name,
                period.version_no,
                period.run_id,
                self._models[period.run_id],
            )
            for period in periods
            if period.run_id in self._models
        }
        return (
            project(
                batch, "*", version_no=production_version_expr("received_at", periods)
            ),
            versions,
        )


class VersionedPredictions(StatefulJob):
    """Scores each valid request with the version that was in production when the request was received."""

    def __init__(
        self, requests: DataFrame, folder: Location, registry: Registry, model_name: str
    ) -> None:
        super().__init__(
            encode_valid_request_bodies(
                deduplicate_requests(requests), BODY, *REQUEST_KEY
            ),
            folder,
        )
        schema = "request_id bigint, version_no bigint, http_status int, predicted_charge double"
        self.responses = AppendTable(folder / "responses", schema)
        self._history = _ProductionHistory(registry, model_name)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        routed, versions = self._history.route(batch)
        with_status = project(
            routed,
            "*",
            http_status=f"IF({is_in('version_no', versions)}, {ANSWERED}, {NO_MODEL})",
        )
        models = {version_no: version.model for version_no, version in versions.items()}
        self.responses.append(
            with_routed_prediction(with_status, "version_no", models), batch_id
        )

    def result(self) -> DataFrame:
        return self.responses.read()


class ServingLog(StatefulJob):
    """Scores and explains each request with its point-in-time version, and logs every call, including failures.

    ``log`` uses the ``serving_log`` schema, so the counter, card and feedback jobs can read it. Latency is measured
    from when the job starts processing the micro-batch until the call's explanation is computed.
    """

    def __init__(
        self, requests: DataFrame, folder: Location, registry: Registry, model_name: str
    ) -> None:
        extra_cols = ("broker_id", "logged_at")
        super().__init__(
            encode_request_bodies(
                deduplicate_requests(requests, *extra_cols),
                BODY,
                *REQUEST_KEY,
                *extra_cols,
                "inputs",
            ),
            folder,
        )
        self.log = self.log_in(folder)
        self._history = _ProductionHistory(registry, model_name)

    @staticmethod
    def log_in(folder: Location) -> AppendTable:
        return AppendTable(
            folder / "log", f"{TABLE_SCHEMAS['serving_log']}, input_features string"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        elapsed_ms = f"double(reflect('java.lang.System', 'currentTimeMillis')) - {literal(1000 * time.time())}"
        impacts = (
            struct({"feature": literal(name), "impact": impact})
            for name, impact in zip(FEATURES, IMPACTS)
        )
        response_exprs = {
            "latency_ms": f"greatest({elapsed_ms}, 0D)",
            "feature_importance": array(impacts),
        }
        routed, versions = self._history.route(batch)
        has_model = f"coalesce({is_in('version_no', versions)}, FALSE)"
        calls = project(
            routed,
            "*",
            prediction_id="string(request_id)",
            served_at="received_at",
            http_status=f"IF(is_valid, IF({has_model}, {ANSWERED}, {NO_MODEL}), {REJECTED})",
            input_features="to_json(inputs)",
        )
        response_dfs = [
            project(
                responses(calls.filter(f"version_no = {version_no}"), version),
                "*",
                **response_exprs,
            )
            for version_no, version in versions.items()
        ]
        empty_log = create_small_dataframe(self.spark, [], self.log.schema)
        self.log.append(
            union_all(
                [calls.filter(f"http_status <> {ANSWERED}"), *response_dfs, empty_log]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.log.read()
