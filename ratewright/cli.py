"""Command-line interface with one subcommand per job, each operating on a workspace directory."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from ratewright.operators.encoding import encode_valid_records
from ratewright.plans import backlog, deliveries, ingestion, lifecycle, monitoring
from ratewright.plans.evaluation import evaluate_run
from ratewright.plans.preparation import split_table
from ratewright.plans.scoring import score_with_production
from ratewright.plans.sourcing import SUMMARY_FILE, split_source
from ratewright.plans.stages import STAGES, TrainingStages
from ratewright.plans.workspace import Workspace
from ratewright.queries import QUERY_GROUPS
from ratewright.queries.inputs import Query
from ratewright.schema import ID
from ratewright.session import build_session
from ratewright.settings import DEFAULTS, Settings
from ratewright.sources.csv_files import deliveries_location
from ratewright.sources.location import Location
from ratewright.sources.outputs import publish
from ratewright.sources.tables import (
    read_policies,
    read_stream,
    read_table,
    table_location,
)
from ratewright.streaming import drift, feedback, predictions, service_metrics
from ratewright.streaming.files import create_file_ingestion_job
from ratewright.streaming.job import StreamJob
from ratewright.streaming.loop import RetrainingLoop
from ratewright.streaming.refit import LinearRefit


def _get_public_functions(namespace: Any, module_name: str) -> dict[str, Any]:
    functions = {
        name: value
        for name, value in vars(namespace).items()
        if inspect.isfunction(value)
    }
    return {
        name: func
        for name, func in functions.items()
        if func.__module__ == module_name and name[0] != "_"
    }


def get_builtin_queries() -> dict[str, Query]:
    modules = [
        importlib.import_module(f"ratewright.queries.{group}") for group in QUERY_GROUPS
    ]
    return {
        name: query
        for module in modules
        for name, query in _get_public_functions(module, module.__name__).items()
    }


class Streams:
    """Factory for streaming jobs over a data directory. Each job resumes from the state it stores in the workspace."""

    def __init__(
        self, name: str, data_dir: str, workspace: Workspace, settings: Settings
    ) -> None:
        self._data_dir = data_dir
        self._workspace = workspace
        self._settings = settings
        self._folder = workspace.stream_folder(name)
        self._registry = workspace.registry

    def _read(self, table_name: str) -> DataFrame:
        """Stream a table from the data directory. A missing ``serving_log`` falls back to the service's own log."""
        spark = self._workspace.spark
        if (
            table_name == "serving_log"
            and not table_location(spark, self._data_dir, table_name).exists()
        ):
            return predictions.ServingLog.log_in(
                self._workspace.stream_folder(table_name).require()
            ).read_stream()
        return read_stream(spark, self._data_dir, table_name)

    def _posts_and_calls(self) -> tuple[feedback.Posts, DataFrame]:
        return feedback.Posts.read(self._workspace.spark, self._data_dir), self._read(
            "serving_log"
        )

    def files(self) -> StreamJob:
        source = deliveries_location(self._workspace.spark, self._data_dir)
        return create_file_ingestion_job(source, self._folder)

    def predictions(self) -> StreamJob:
        requests = self._read("predict_requests")
        return predictions.Predictions(
            requests, self._folder, self._registry, self._settings.model_name
        )

    def versioned_predictions(self) -> StreamJob:
        requests = self._read("predict_requests")
        return predictions.VersionedPredictions(
            requests, self._folder, self._registry, self._settings.model_name
        )

    def serving_log(self) -> StreamJob:
        requests = self._read("predict_requests")
        return predictions.ServingLog(
            requests, self._folder, self._registry, self._settings.model_name
        )

    def dead_letters(self) -> StreamJob:
        return predictions.DeadLetters(self._read("predict_requests"), self._folder)

    def counters(self) -> StreamJob:
        return service_metrics.ServiceCounters(
            self._read("serving_log"), self._read("feedback_posts"), self._folder
        )

    def histograms(self) -> StreamJob:
        return service_metrics.ServiceHistograms(
            self._read("serving_log"), self._folder
        )

    def scrape_windows(self) -> StreamJob:
        return service_metrics.WindowedServiceMetrics(
            self._read("serving_log"), self._folder
        )

    def daily_drift(self) -> StreamJob:
        requests = self._read("predict_requests")
        return drift.DailyDrift(
            requests,
            self._folder,
            self._workspace.drift_baseline,
            self._settings.psi_threshold,
        )

    def drift_gauge(self) -> StreamJob:
        return drift.DriftGauge(
            self._read("serving_log"), self._folder, self._workspace.drift_baseline
        )

    def feedback_log(self) -> StreamJob:
        return feedback.FeedbackLog(self._read("feedback_posts"), self._folder)

    def current_charges(self) -> StreamJob:
        return feedback.CurrentCharges(self._read("feedback_posts"), self._folder)

    def feedback_pairs(self) -> StreamJob:
        return feedback.FeedbackPairs(*self._posts_and_calls(), self._folder)

    def performance_decay(self) -> StreamJob:
        return feedback.PerformanceDecay(
            *self._posts_and_calls(), self._folder, self._registry, self._settings
        )

    def linear_refit(self) -> StreamJob:
        records = self._read("holdout_policies")
        return LinearRefit(
            records, self._folder, self._workspace.training_table.read, self._settings
        )

    def retraining_loop(self) -> StreamJob:
        return RetrainingLoop(
            self._read("predict_requests"),
            *self._posts_and_calls(),
            self._workspace,
            self._settings,
        )


class Commands:
    """One method per subcommand. Required parameters become positional arguments, and the rest become options."""

    def __init__(self, workspace: Workspace, settings: Settings) -> None:
        self._workspace = workspace
        self._settings = settings

    def _at(self, path: str) -> Location:
        return Location(self._workspace.spark, path)

    def split(self, source: str, output: str, batch: str = "1") -> Any:
        """Run a one-time split of delivered CSV files into initial and holdout datasets."""
        split_source(
            self._at(source),
            self._at(output),
            seed=self._settings.seed,
            batch_no=int(batch),
        )
        return (self._at(output) / SUMMARY_FILE).read_json()

    def ingest(self, source: str, strict: bool = False) -> Any:
        """Validate, cap and encode policy records into a new training table, and store its baselines."""
        return ingestion.ingest_initial(self._at(source), self._workspace, strict)

    def ingest_holdout(self, source: str) -> Any:
        """Apply the training data's encoding to new records, without cleaning them."""
        return ingestion.ingest_holdout(self._at(source), self._workspace)

    def train(self, stage: str | None = None, force: bool = False) -> Any:
        """Prepare, train, evaluate and register, skipping the stages whose inputs are unchanged."""
        return getattr(
            TrainingStages(self._workspace, self._settings, force), stage or "run_all"
        )()

    def evaluate(self, run_id: str) -> Any:
        """Evaluate and explain a run's saved model on the test split of the current training table."""
        test_df = split_table(self._workspace.training_table, self._settings).test
        return evaluate_run(run_id, test_df, self._workspace).metrics

    def select(self) -> Any:
        """Train and register all five model families, and promote the best if it outperforms the production model."""
        return lifecycle.select_model(self._workspace, self._settings)

    def register_runs(self) -> Any:
        """Register every evaluated run that has no model version yet."""
        return self._workspace.registry.register_evaluated_runs()

    def promote(self, version: str | None = None) -> Any:
        """Promote a model version to production. Defaults to the lowest-RMSE version of each registered model."""
        registry = self._workspace.registry
        return (
            registry.promote(self._settings.model_name, int(version))
            if version
            else registry.promote_best()
        )

    def score(self, source: str) -> Any:
        """Score every record with the production model and write the predictions."""
        return score_with_production(
            read_policies(self._at(source)), self._workspace, self._settings.model_name
        )

    def monitor(self, holdout: str) -> Any:
        """Check new records for data drift and performance decay, and merge them if retraining is needed."""
        return monitoring.monitor(self._at(holdout), self._workspace, self._settings)

    def monitor_csv(self, source: str, batch: str | None = None) -> Any:
        """Run monitor on delivered CSV files, batched by delivery month or as a single batch with --batch."""
        return deliveries.monitor_deliveries(
            self._at(source), self._workspace, self._settings, batch and int(batch)
        )

    def merge_feedback(self, data_dir: str, batch: str = "1") -> Any:
        """Upsert the actual charges posted by clients, replacing any earlier value for the same prediction."""
        feedback_df = read_table(self._workspace.spark, data_dir, "feedback_posts")
        return ingestion.merge_feedback(
            feedback_df, self._workspace, int(batch)
        )._asdict()

    def merge(self, holdout: str) -> Any:
        """Merge records that are not already in the training table."""
        return ingestion.merge_holdout(self._at(holdout), self._workspace)._asdict()

    def catch_up(self, holdout: str) -> Any:
        """Check queued batches in order, and merge each one that has drifted."""
        batches_df = encode_valid_records(
            read_policies(self._at(holdout), "batch_no"), ID, "batch_no"
        )
        return backlog.catch_up(
            batches_df, self._workspace, self._settings.psi_threshold
        )

    def retrain(self, adopt: bool = False) -> Any:
        """Fit and register a model on the current training table. With --adopt, promote it if it performs better."""
        result = monitoring.retrain(self._workspace, self._settings)
        if adopt and result["improved"]:
            lifecycle.adopt(result["version_no"], self._workspace, self._settings)
        return result

    def refresh_baselines(self) -> Any:
        """Recompute baselines from the current training table, so merged batches no longer count as drift."""
        return ingestion.refresh_baselines(self._workspace)

    def lifecycle(self, source: str) -> Any:
        """Run the end-to-end pipeline from delivered CSV files to a monitored production model."""
        return lifecycle.run_lifecycle(
            self._at(source), self._workspace, self._settings
        )

    def stream(self, job: str, data_dir: str, interval: str | None = None) -> Any:
        """Run a streaming job on the available input, or indefinitely with a trigger interval such as '15 seconds'."""
        stream_job = getattr(
            Streams(job, data_dir, self._workspace, self._settings), job
        )()
        stream_job.start(interval).awaitTermination()
        return stream_job.result()

    def query(self, name: str, data_dir: str, output: str | None = None) -> Any:
        """Run a built-in query on a data directory, and optionally write the result to a new directory."""
        result_df = get_builtin_queries()[name](self._workspace.spark, data_dir)
        return publish(result_df, self._at(output)) if output else result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratewright", description=__doc__)
    parser.add_argument(
        "--workspace", default="workspace", help="the folder of all outputs"
    )
    parser.add_argument("--config", help="a TOML file of settings")
    parser.add_argument(
        "--history", help="a data folder with the registry's earlier tables"
    )
    choices = {
        "stage": STAGES,
        "job": _get_public_functions(Streams, __name__),
        "name": get_builtin_queries(),
    }
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, method in _get_public_functions(Commands, __name__).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method)
        for param in list(inspect.signature(method).parameters.values())[1:]:
            arg_name = param.name if param.default is param.empty else f"--{param.name}"
            kwargs = (
                {"action": "store_true"}
                if param.default is False
                else {"choices": choices.get(param.name)}
            )
            subparser.add_argument(arg_name, default=param.default, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    root, config, history, method = (
        options.pop(name) for name in ("workspace", "config", "history", "method")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratewright").setLevel(logging.INFO)
    spark = build_session()
    settings = (
        Settings.from_toml(Location(spark, config).read_text()) if config else DEFAULTS
    )
    result = method(
        Commands(Workspace(Location(spark, root), history), settings), **options
    )
    if isinstance(result, DataFrame):
        result.show()
    elif result is not None:
        print(json.dumps(result, indent=2))
