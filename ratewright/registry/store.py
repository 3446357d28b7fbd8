"""Model registry backed by five append-only tables."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from ratewright.functions.hashing import document_hash
from ratewright.functions.sql import is_in, literal
from ratewright.models.model import Model
from ratewright.operators.frames import aggregate, collect_summary, project, union_all
from ratewright.registry.runs import FINISHED, METRICS, get_latest_metrics
from ratewright.registry.versions import (
    PRODUCTION,
    VERSION_KEY,
    ProductionPeriod,
    assign_new_versions,
    compute_production_periods,
    compute_promotion_stages,
    with_production_flag,
)
from ratewright.schema import TABLE_SCHEMAS
from ratewright.session import materialize
from ratewright.settings import Settings
from ratewright.sources.location import Location
from ratewright.sources.outputs import (
    AppendTable,
    SnapshotStore,
    format_sequence_number,
    publish,
    publish_rows,
    read_parquet,
    utc_now,
)
from ratewright.sources.tables import create_small_dataframe, table_location


class ModelVersion(NamedTuple):
    """A registered version and its stored model."""

    model_name: str
    version_no: int
    run_id: str
    model: Model


@dataclass(frozen=True)
class Registry:
    """Registry of runs, metrics, models, versions and aliases.

    New rows are written to ``folder``. The optional ``history`` data directory holds earlier registry tables
    and is read-only. All writes are idempotent, so they are safe to retry after an interruption.
    Version and alias commits use sequence numbers: if two jobs race for the same number, the second fails.
    """

    folder: Location
    history: str | None = None

    def _own(self, name: str) -> AppendTable:
        return AppendTable(self.folder / name, TABLE_SCHEMAS[name])

    def _next_change(self, name: str) -> Location:
        return SnapshotStore(self.folder / name).upcoming()

    def table(self, name: str) -> DataFrame:
        history_locations = (
            [table_location(self.folder.spark, self.history, name)]
            if self.history
            else []
        )
        locations = [*history_locations, *(self.folder / name).children()]
        return (
            read_parquet(TABLE_SCHEMAS[name], *locations)
            if locations
            else self._own(name).read()
        )

    def artifacts(self, run_id: str) -> Location:
        """Return the artifact directory for a run."""
        return (
            self.folder
            / "artifacts"
            / (run_id if run_id.isalnum() else document_hash(run_id))
        )

    def log_run(
        self,
        settings: Settings,
        dataset_hash: str,
        model: Model | None,
        attempt: str = "",
    ) -> str:
        """Log a finished run and save its model. The same data, settings and ``attempt`` return the same run ID."""
        run = {
            "model_name": settings.model_name,
            "model_family": settings.family,
            "params_json": json.dumps(settings.parameters, sort_keys=True),
            "git_commit": settings.code_version,
            "dataset_hash": dataset_hash,
        }
        run_id = document_hash([run, attempt])
        now = utc_now()
        if model:
            self._own("stored_models").append_rows(
                [{"run_id": run_id, "saved_at": now, **model.to_row()}], run_id
            )
        run |= {"run_id": run_id, "started_at": now, "run_status": FINISHED}
        self._own("training_runs").append_rows([run], run_id)
        return run_id

    def log_metrics(self, run_id: str, metrics: Mapping[str, float]) -> None:
        """Log metrics for a run, skipping the write if they match its most recently logged metrics."""
        table = self._own("run_metrics")
        run_hash = document_hash(run_id)
        metrics_hash = document_hash(metrics)
        existing_parts = [
            part.name
            for part in table.folder.children()
            if part.name.startswith(run_hash)
        ]
        if not (existing_parts and existing_parts[-1].endswith(metrics_hash)):
            metadata = {"run_id": run_id, "logged_at": utc_now()}
            rows = (
                {**metadata, "metric_name": name, "metric_value": value}
                for name, value in metrics.items()
            )
            table.append_rows(
                rows,
                f"{run_hash}-{format_sequence_number(len(existing_parts))}-{metrics_hash}",
            )

    def log_evaluation(self, run_id: str, metrics: Mapping[str, float]) -> None:
        """Log the standard run metrics in ``metrics``, ignoring any other keys."""
        self.log_metrics(
            run_id, {name: metrics[name] for name in METRICS if name in metrics}
        )

    def recorded_rmse(self, run_id: str) -> float | None:
        rows = get_latest_metrics(
            self.table("run_metrics").filter(f"run_id = {literal(run_id)}"), "rmse"
        ).collect()
        return rows[0].rmse if rows else None

    def load_models(self, run_ids: Collection[str]) -> dict[str, Model]:
        """Load the given runs' models, keyed by run ID. Runs without a stored model are omitted."""
        stored = self.table("stored_models").filter(is_in("run_id", run_ids)).toArrow()
        return {
            run_id: Model.from_row(stored.slice(i, 1))
            for i, run_id in enumerate(stored["run_id"].to_pylist())
        }

    def load_model(self, run_id: str) -> Model:
        models = self.load_models([run_id])
        if not models:
            raise LookupError(f"run {run_id!r} has no stored model")
        return models[run_id]

    def latest_run(self, family: str) -> str | None:
        """Return the run ID of the family's most recently saved model, if any."""
        runs = project(
            self.table("stored_models").filter(f"model_family = {literal(family)}"),
            "saved_at",
            "run_id",
        )
        latest = runs.orderBy("saved_at", "run_id", ascending=False).first()
        return latest.run_id if latest else None

    def latest_model(self, family: str) -> Model | None:
        run_id = self.latest_run(family)
        return None if run_id is None else self.load_model(run_id)

    def of_model(self, table: str, model_name: str) -> DataFrame:
        return self.table(table).filter(f"model_name = {literal(model_name)}")

    def production(self, model_name: str) -> ModelVersion | None:
        """Return the current production version, or ``None`` if the alias, version or stored model is missing."""
        versions, aliases = (
            self.of_model(table, model_name)
            for table in ("model_versions", "alias_changes")
        )
        current = (
            with_production_flag(versions, aliases).filter("is_production").first()
        )
        model = (
            self.load_models([current.run_id]).get(current.run_id) if current else None
        )
        return (
            ModelVersion(model_name, current.version_no, current.run_id, model)
            if model
            else None
        )

    def periods(self, model_name: str) -> list[ProductionPeriod]:
        tables = (
            self.of_model(table, model_name)
            for table in ("model_versions", "alias_changes")
        )
        return [
            ProductionPeriod(*row)
            for row in collect_summary(compute_production_periods(*tables))
        ]

    def register(self, model_name: str, *run_ids: str) -> list[int]:
        """Register runs under ``model_name`` and return their version numbers, reusing any existing versions."""
        commit_location = self._next_change("model_versions")
        registered_expr = f"collect_list(struct(run_id, version_no)) FILTER (WHERE {is_in('run_id', run_ids)})"
        versions = self.of_model("model_versions", model_name)
        summary = aggregate(
            versions, highest="coalesce(max(version_no), 0)", registered=registered_expr
        ).first()
        existing_versions = dict(sorted(summary.registered))
        unregistered_ids = [
            run_id
            for run_id in dict.fromkeys(run_ids)
            if run_id not in existing_versions
        ]
        new_versions = {
            run_id: version
            for version, run_id in enumerate(unregistered_ids, summary.highest + 1)
        }
        if new_versions:
            metadata = {"model_name": model_name, "created_at": utc_now()}
            rows = (
                {"version_no": version, "run_id": run_id, **metadata}
                for run_id, version in new_versions.items()
            )
            publish_rows(rows, TABLE_SCHEMAS["model_versions"], commit_location)
        return [(existing_versions | new_versions)[run_id] for run_id in run_ids]

    def register_evaluated_runs(self) -> DataFrame:
        """Register every evaluated run that has no version. Return all versions, flagging new ones with ``is_new``."""
        commit_location = self._next_change("model_versions")
        versions = self.table("model_versions")
        pending_versions = assign_new_versions(
            self.table("training_runs"), self.table("run_metrics"), versions
        )
        new_versions = publish(
            project(pending_versions, "*", created_at=literal(utc_now())),
            commit_location,
        )
        flagged = ((versions, "FALSE"), (new_versions, "TRUE"))
        return union_all(
            project(df, *VERSION_KEY, "run_id", is_new=flag) for df, flag in flagged
        )

    def _move_production(self, targets: DataFrame, commit_location: Location) -> None:
        if targets.isEmpty():
            return
        latest = aggregate(
            self.table("alias_changes"),
            id="coalesce(max(change_id), 0)",
            at="max(changed_at)",
        ).first()
        new_changes = project(
            targets,
            change_id=f"bigint({latest.id}) + row_number() OVER (ORDER BY model_name)",
            model_name="model_name",
            alias_name=literal(PRODUCTION),
            version_no="version_no",
            # Guard against clock skew: a new change must sort after all earlier ones.
            changed_at=f"greatest({literal(utc_now())}, {literal(latest.at)})",
        )
        publish(new_changes, commit_location)

    def promote(self, model_name: str, version_no: int) -> None:
        """Point the model's production alias to the given version."""
        commit_location = self._next_change("alias_changes")
        version = self.of_model("model_versions", model_name).filter(
            f"version_no = {literal(version_no)}"
        )
        rows = with_production_flag(version, self.table("alias_changes")).collect()
        if not rows:
            raise LookupError(f"{model_name!r} has no version {version_no}")
        targets = [row.asDict() for row in rows if not row.is_production]
        self._move_production(
            create_small_dataframe(
                self.folder.spark, targets, TABLE_SCHEMAS["model_versions"]
            ),
            commit_location,
        )

    def promote_best(self) -> DataFrame:
        """Promote each model's version with the lowest recorded RMSE. Return every version with its new stage."""
        commit_location = self._next_change("alias_changes")
        stages = materialize(
            compute_promotion_stages(
                *map(self.table, ("model_versions", "alias_changes", "run_metrics"))
            )
        )
        self._move_production(
            stages.filter("stage = 'Production' AND NOT was_production"),
            commit_location,
        )
        return stages
