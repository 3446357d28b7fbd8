"""Model versions and the production alias: current version, alias history and promotion rules."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from ratewright.functions.sql import case_when, literal
from ratewright.operators.frames import aggregate, project
from ratewright.operators.ordering import with_running_totals
from ratewright.registry.runs import get_evaluated_runs, get_latest_metrics

PRODUCTION = "production"
VERSION_KEY = ["model_name", "version_no"]


class ProductionPeriod(NamedTuple):
    """A row returned by ``compute_production_periods``."""

    model_name: str
    valid_from: datetime
    valid_to: datetime | None
    version_no: int
    run_id: str | None

    def overlaps(self, start: datetime, end: datetime) -> bool:
        return self.valid_from <= end and (
            self.valid_to is None or start < self.valid_to
        )

    def contains(self, time_col: str) -> str:
        return f"{time_col} >= {literal(self.valid_from)} AND coalesce({time_col} < {literal(self.valid_to)}, TRUE)"


def production_version_expr(time_col: str, periods: Iterable[ProductionPeriod]) -> str:
    """Build a SQL expression for the production version as of ``time_col`` (NULL if none), avoiding a range join."""
    return case_when(
        ((period.contains(time_col), literal(period.version_no)) for period in periods),
        "bigint(NULL)",
    )


def _get_production_changes(aliases: DataFrame) -> DataFrame:
    return aliases.filter(f"alias_name = {literal(PRODUCTION)}")


def with_production_flag(versions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``is_production``, true for the version set by each model's latest production alias change."""
    target_expr = "max(struct(changed_at, change_id, version_no)).version_no"
    targets = aggregate(
        _get_production_changes(aliases), "model_name", target=target_expr
    )
    joined = versions.join(targets, "model_name", "left")
    return project(joined, *versions.columns, is_production="version_no <=> target")


def with_recorded_rmse(versions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add the ``rmse`` of each version's run. Unregistered runs are filtered out before aggregation."""
    registered_metrics = metrics.join(versions.select("run_id"), "run_id", "left_semi")
    return versions.join(
        get_latest_metrics(registered_metrics, "rmse"), "run_id", "left"
    )


def compute_production_periods(versions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each contiguous interval ``[valid_from, valid_to)`` during which a version was in production."""
    window = "OVER (PARTITION BY model_name ORDER BY changed_at)"
    deduplicated = aggregate(
        _get_production_changes(aliases),
        "model_name",
        "changed_at",
        version_no="max_by(version_no, change_id)",
    )
    transitions = project(
        deduplicated, "*", moved=f"NOT version_no <=> lag(version_no) {window}"
    ).filter("moved")
    periods = project(
        transitions,
        *VERSION_KEY,
        valid_from="changed_at",
        valid_to=f"lead(changed_at) {window}",
    )
    return project(
        periods.join(versions, VERSION_KEY),
        "model_name",
        "valid_from",
        "valid_to",
        "version_no",
        "run_id",
    )


def build_model_cards(
    versions: DataFrame, aliases: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return each registered model's production version and that version's recorded RMSE."""
    return aggregate(
        with_production_flag(with_recorded_rmse(versions, metrics), aliases),
        "model_name",
        model_version="coalesce(string(max(IF(is_production, version_no, NULL))), 'none')",
        model_stage="IF(bool_or(is_production), 'Production', 'not loaded')",
        rmse="max(IF(is_production, rmse, NULL))",
    )


def assign_new_versions(
    runs: DataFrame, metrics: DataFrame, versions: DataFrame
) -> DataFrame:
    """Assign each model's next version numbers to its unregistered evaluated runs, oldest run first."""
    unregistered = get_evaluated_runs(runs, metrics).join(
        versions.select("run_id"), "run_id", "left_anti"
    )
    order_by = ["started_at", "run_id"]
    numbered = with_running_totals(
        project(unregistered, "model_name", *order_by),
        ["model_name"],
        order_by,
        place="1",
    )
    max_versions = aggregate(versions, "model_name", highest="max(version_no)")
    joined = numbered.join(max_versions, "model_name", "left")
    return project(
        joined, "model_name", version_no="coalesce(highest, 0) + place", run_id="run_id"
    )


def compute_promotion_stages(
    versions: DataFrame, aliases: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Compute each version's ``stage`` after promoting the version with the lowest RMSE.

    Ties prefer the current production version, then the newest version.
    """
    flagged = with_production_flag(with_recorded_rmse(versions, metrics), aliases)
    rank_window = "PARTITION BY model_name ORDER BY rmse NULLS LAST, is_production DESC, version_no DESC"
    ranked = project(flagged, "*", place=f"row_number() OVER ({rank_window})")
    stage_rules = {
        "place = 1 AND (rmse IS NOT NULL OR is_production)": "'Production'",
        "is_production": "'Archived'",
    }
    stage_expr = case_when(stage_rules.items(), otherwise="'None'")
    return project(
        ranked, *VERSION_KEY, "rmse", was_production="is_production", stage=stage_expr
    )
