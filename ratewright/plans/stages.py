"""The main training job: prepare, train, evaluate and register.

Each completed stage checkpoints its input hash and result. A stage is skipped if its inputs match its latest
checkpoint, which also lets an interrupted run resume at the first incomplete stage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from ratewright.functions.hashing import document_hash
from ratewright.models.training import TrainingSet
from ratewright.plans.evaluation import evaluate_run
from ratewright.plans.experiments import train_model
from ratewright.plans.preparation import PreparedDatasets, split_table
from ratewright.plans.workspace import Workspace
from ratewright.settings import Settings
from ratewright.sources.outputs import SnapshotStore, utc_now

log = logging.getLogger(__name__)

STAGES = ("prepare", "train", "evaluate", "register")

StageResult = dict[str, Any]


@dataclass(frozen=True)
class TrainingStages:
    """Pipeline stages for a workspace's training table. Each can run alone on the previous stage's latest result."""

    workspace: Workspace
    settings: Settings
    force: bool = False

    def _records(self, stage: str) -> SnapshotStore:
        return self.workspace.output(f"stages/{stage}")

    def _result(self, stage: str) -> StageResult:
        return self._records(stage).read_document()["result"]

    def _unless_unchanged(
        self, stage: str, inputs: Any, work: Callable[[], StageResult]
    ) -> StageResult:
        checkpoints = self._records(stage)
        input_hash = document_hash([inputs, self.settings.code_version])
        if (
            not self.force
            and checkpoints.latest()
            and (latest := checkpoints.read_document())["inputs"] == input_hash
        ):
            log.info("the inputs of %s are unchanged, so it is skipped", stage)
            return latest["result"]
        result = work()
        checkpoints.write_document(
            {
                "finished_at": utc_now().isoformat(),
                "inputs": input_hash,
                "result": result,
            }
        )
        return result

    def _sets(self, snapshot_name: str) -> PreparedDatasets:
        return PreparedDatasets(
            self.workspace.output("prepared").folder / snapshot_name
        )

    def prepare(self) -> StageResult:
        """Split the training table, then write the standardised train and test sets and the scaler."""
        table = self.workspace.training_table
        dataset_hash = document_hash(
            [table.content_hash, self.settings.test_share, self.settings.seed]
        )

        def run_stage() -> StageResult:
            split = split_table(table, self.settings)
            datasets = PreparedDatasets.write(
                split, self.workspace.output("prepared").upcoming()
            )
            return {
                "sets": datasets.folder.name,
                "dataset_hash": dataset_hash,
                **split.sizes,
            }

        return self._unless_unchanged("prepare", dataset_hash, run_stage)

    def train(self) -> StageResult:
        """Fit the configured model family on the train set, save the model and log the run."""
        prepared = self._result("prepare")

        def run_stage() -> StageResult:
            datasets = self._sets(prepared["sets"])
            attempt = self._records("train").upcoming().name
            training_set = TrainingSet.of(
                datasets.read("train"), known_hash=prepared["dataset_hash"]
            )
            run = train_model(
                training_set, self.workspace, self.settings, datasets.scaler, attempt
            )
            return {"sets": prepared["sets"], "run_id": run.run_id}

        model_config = [
            self.settings.model_name,
            self.settings.family,
            self.settings.parameters,
        ]
        return self._unless_unchanged("train", [prepared, model_config], run_stage)

    def evaluate(self) -> StageResult:
        """Evaluate and explain the trained model on the test set."""
        trained = self._result("train")

        def run_stage() -> StageResult:
            test_set = self._sets(trained["sets"]).read("test")
            return evaluate_run(
                trained["run_id"], test_set, self.workspace, standardised=True
            ).metrics

        return self._unless_unchanged("evaluate", trained, run_stage)

    def register(self) -> StageResult:
        """Register the evaluated run as the next model version. Promotion is a separate step."""
        model_name = self.settings.model_name
        run_id = self._result("evaluate")["run_id"]

        def run_stage() -> StageResult:
            return {
                "model_name": model_name,
                "version_no": self.workspace.registry.register(model_name, run_id)[0],
            }

        return self._unless_unchanged("register", [model_name, run_id], run_stage)

    def run_all(self) -> StageResult:
        return {**self.prepare(), **self.train(), **self.evaluate(), **self.register()}
