"""The root folder for state and outputs shared between jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ratewright.operators.capping import Fence
from ratewright.operators.drift import Baseline
from ratewright.operators.profiles import baseline_from_profile
from ratewright.plans.training_table import TrainingTable
from ratewright.registry.store import Registry
from ratewright.session import new_scratch_location
from ratewright.sources.location import Location
from ratewright.sources.outputs import SnapshotStore


@dataclass(frozen=True)
class Workspace:
    """Shared job storage. ``history`` is a data folder whose registry tables the workspace's registry extends."""

    root: Location
    history: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, history: str | None = None) -> Workspace:
        """Create a workspace in the session's shared scratch folder."""
        return cls(new_scratch_location(spark, "workspace"), history)

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def registry(self) -> Registry:
        return Registry(self.root / "registry", self.history)

    @property
    def training_table(self) -> TrainingTable:
        return TrainingTable(self.root / "training_table")

    @property
    def baselines(self) -> SnapshotStore:
        return self.output("baselines")

    def drift_baseline(self) -> Baseline:
        return baseline_from_profile(self.baselines.read_document())

    def fences(self) -> dict[str, Fence]:
        """Return per-column outlier bounds from the latest initial ingestion, or an empty dict if none has run."""
        report = self.output("initial_ingestion").latest()
        return (
            {
                column: Fence(*bounds)
                for column, bounds in report.read_json()["fences"].items()
            }
            if report
            else {}
        )

    def output(self, name: str) -> SnapshotStore:
        return SnapshotStore(self.root / name)

    def stream_folder(self, name: str) -> Location:
        return self.root / "streams" / name
