"""Tests for batch job outputs, input validation, failure recovery and idempotency."""

import json
import random
from collections import Counter
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from ratewright.cli import main
from ratewright.models.scoring import evaluate_models
from ratewright.operators.frames import replace_columns
from ratewright.plans import (
    backlog,
    experiments,
    ingestion,
    monitoring,
    sourcing,
    stages,
)
from ratewright.plans.deliveries import monitor_deliveries
from ratewright.plans.lifecycle import select_model
from ratewright.plans.stages import TrainingStages
from ratewright.plans.training_table import ConflictingRecordsError
from ratewright.plans.workspace import Workspace
from ratewright.queries import (
    baselines,
    baselines_sql,
    drift,
    feedback_sql,
    ingestion_sql,
)
from ratewright.queries.inputs import (
    load_baseline_features,
    load_initial_split,
    sound_holdout,
)
from ratewright.schema import FEATURES, ID, RECORD_COLUMNS
from ratewright.session import materialize, temporary_tables
from ratewright.settings import DEFAULTS, Settings
from ratewright.sources.location import Location
from ratewright.sources.outputs import SnapshotStore
from ratewright.sources.tables import (
    holdout_policies,
    initial_policies,
    read_table,
    table_location,
)
from tests import brute_force
from tests.awkward import CSV_HEADER, VALID_CSV_LINE, generate_policy
from tests.helpers import assert_same_rows, collect_rows, run_sql


class SimulatedJobFailure(Exception):
    """Raised to simulate a failure partway through a job."""


@pytest.fixture
def initial(spark, awkward):
    return table_location(spark, awkward, "initial_policies")


@pytest.fixture
def holdout(spark, awkward):
    return table_location(spark, awkward, "holdout_policies")


@pytest.fixture
def ingested(folder, awkward, initial):
    workspace = Workspace(folder / "ingested", history=awkward)
    ingestion.ingest_initial(initial, workspace)
    return workspace


@pytest.fixture
def csv_folder(tmp_path, folder):
    """Write synthetic source files: 200 valid rows, one row with a missing value, and a file with missing columns."""
    rng = random.Random(3)
    lines = [
        ",".join(str(record[name]) for name in RECORD_COLUMNS)
        for record in (generate_policy(rng) for _ in range(200))
    ]
    file_contents = {
        "a.csv": "\n".join([CSV_HEADER, *lines]),
        "broker/b.csv": f"\N{BYTE ORDER MARK}{CSV_HEADER}\r\n30,male,NA,1,no,northeast,1000\r\n",
        "c.csv": "age,sex\n30,male\n",
        "notes.txt": "not a delivery",
    }
    for name, text in file_contents.items():
        (tmp_path / "source_files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "source_files" / name).write_bytes(text.encode())
    return folder / "source_files"


def test_split_writes_summary_and_is_idempotent(csv_folder, folder, tmp_path, caplog):
    first_rows = collect_rows(sourcing.split_source(csv_folder, folder / "split"))
    summary = (folder / "split" / "summary.json").read_json()
    assert summary == {
        "initial": 160,
        "holdout": 41,
        "refused_files": 1,
        "missing": {"bmi": 1},
    }
    assert "'bmi': 1" in caplog.text
    assert_same_rows(
        collect_rows(sourcing.split_source(csv_folder, folder / "elsewhere")),
        first_rows,
    )
    (tmp_path / "source_files" / "a.csv").write_text(CSV_HEADER)
    assert_same_rows(
        collect_rows(sourcing.split_source(csv_folder, folder / "split", seed=1)),
        first_rows,
    )


def test_failed_split_leaves_no_partial_output(csv_folder, folder, tmp_path):
    with patch.object(
        Location, "write_json", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        sourcing.split_source(csv_folder, folder / "out" / "split")
    assert not list((tmp_path / "out").iterdir())


def test_split_rejects_output_directory_with_unrelated_files(csv_folder):
    with pytest.raises(FileExistsError):
        sourcing.split_source(csv_folder, csv_folder / "broker")


def test_missing_inputs_and_columns_raise_errors(
    spark, folder, workspace, awkward, holdout
):
    with pytest.raises(FileNotFoundError):
        sourcing.split_source(folder / "nowhere", folder / "split")
    with pytest.raises(FileNotFoundError, match="baselines"):
        monitoring.monitor(holdout, workspace, DEFAULTS)
    holdout_policies(spark, awkward).drop("bmi").write.parquet((folder / "narrow").path)
    for job in (ingestion.ingest_initial, ingestion.ingest_holdout):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            job(folder / "nowhere", workspace)
        with pytest.raises(ValueError, match="absent: bmi"):
            job(folder / "narrow", workspace)


def test_strict_ingestion_fails_before_writing(initial, workspace):
    with pytest.raises(ingestion.InvalidRecordsError, match="sex:category"):
        ingestion.ingest_initial(initial, workspace, strict=True)
    assert not workspace.root.exists()


def test_ingestion_writes_or_quarantines_every_record(
    spark, awkward, ingested, initial
):
    report = ingested.output("initial_ingestion").read_document()
    profile = ingested.baselines.read_document()
    valid_df = ingested.training_table.read()
    quarantined_df = ingested.output("quarantined_initial").read()
    assert_same_rows(
        collect_rows(valid_df.select(ID).union(quarantined_df.select(ID))),
        collect_rows(initial_policies(spark, awkward)[[ID]]),
    )
    assert (report["rows"]["written"], report["rows"]["quarantined"]) == (
        valid_df.count(),
        quarantined_df.count(),
    )
    assert report["warnings"]["age:range"] == 2
    assert list(profile) == [*FEATURES, "_meta"]
    assert (profile["_meta"]["row_count"], profile["_meta"]["source"]) == (
        valid_df.count(),
        initial.path,
    )


def test_merge_is_order_independent_and_idempotent(spark, awkward, ingested):
    table = ingested.training_table
    batches_df = sound_holdout(spark, awkward, ID, "batch_no")
    rows_before = table.rows
    snapshot_df = table.read()
    results = [
        table.merge(batches_df.where(predicate))
        for predicate in ("batch_no = 4", "batch_no > 1", "TRUE", "TRUE")
    ]
    assert_same_rows(
        collect_rows(table.read()),
        run_sql(awkward, ingestion_sql.MERGED_TRAINING_TABLE),
    )
    assert results[-1] == results[-2] == (rows_before, rows_before + batches_df.count())
    assert snapshot_df.count() == rows_before


def test_merge_inserts_late_rows_and_rejects_conflicting_rows(spark, awkward, ingested):
    table = ingested.training_table
    batch_df = sound_holdout(spark, awkward, ID, "batch_no").where("batch_no = 1")
    rows_before = table.rows
    for predicate in (f"{ID} < 100", f"{ID} BETWEEN 100 AND 199", "TRUE", "TRUE"):
        assert table.merge(batch_df.where(predicate)).rows_after == table.read().count()
    with pytest.raises(ConflictingRecordsError, match="batch 1"):
        table.merge(
            replace_columns(batch_df, {"charges": f"IF({ID} = 7, 1D, charges)"})
        )
    assert table.rows == table.read().count() == rows_before + batch_df.count()


def test_splits_with_same_batch_number_are_both_merged(
    csv_folder, folder, tmp_path, ingested
):
    rows_before = ingested.training_table.rows
    holdout_counts = []
    for name in ("march", "april"):
        (tmp_path / "source_files" / "a.csv").write_text(
            "\n".join(
                [
                    CSV_HEADER,
                    *[f"{VALID_CSV_LINE}{len(holdout_counts)}"] * len(name) * 20,
                ]
            )
        )
        split_df = sourcing.split_source(csv_folder, folder / name)
        holdout_counts.append(
            split_df.where("destination = 'holdout' AND bmi IS NOT NULL").count()
        )
        result = ingestion.merge_holdout(folder / name / "holdout", ingested)
    assert result == (
        rows_before + holdout_counts[0],
        rows_before + sum(holdout_counts),
    )
    assert result.rows_after == ingested.training_table.read().count()


def test_second_feedback_export_upserts_labels(spark, awkward, ingested):
    posts_df = read_table(spark, awkward, "feedback_posts")
    table = ingested.training_table
    for predicate in ("received_at < '2025-03-06'", "TRUE", "TRUE"):
        assert (
            ingestion.merge_feedback(posts_df.where(predicate), ingested, 1).rows_after
            == table.read().count()
        )
    merged_df = (
        table.read()
        .where("origin = 'feedback'")
        .withColumnRenamed(ID, "post_id")
        .drop("origin", "batch_no")
    )
    assert_same_rows(
        collect_rows(merged_df), run_sql(awkward, feedback_sql.LABELLED_RECORDS)
    )


def test_csv_batch_monitoring_is_idempotent_and_accepts_late_files(
    csv_folder, tmp_path, ingested
):
    def run_monitoring():
        [decision] = monitor_deliveries(
            csv_folder, ingested, replace(DEFAULTS, psi_threshold=0), batch_no=3
        )
        assert decision["rows_after"] == ingested.training_table.read().count()
        return decision

    rows_before = ingested.training_table.rows
    first_decision = run_monitoring()
    assert [
        first_decision[key] for key in ("records", "sound_records", "rows_after")
    ] == [201, 200, rows_before + 200]
    assert ingested.output("skipped_files").read().select("reason").collect() == [
        ("absent_columns",)
    ]
    assert [
        ingested.output(name).read().count()
        for name in ("quarantined_holdout", "processed_holdout")
    ] == [1, 201]
    assert list(ingested.output("drift_report").read_document()["scores"]) == list(
        FEATURES
    )
    assert "drift" in ingested.output("retrain_signal").read_document()["reasons"]
    assert run_monitoring() == first_decision
    (tmp_path / "source_files" / "late.csv").write_text(
        f"{CSV_HEADER}\n{VALID_CSV_LINE}"
    )
    assert run_monitoring()["rows_after"] == rows_before + 201


def test_merge_fills_missing_columns_with_null(spark, awkward, ingested):
    ingested.training_table.merge(
        sound_holdout(spark, awkward, ID, "batch_no", "broker_id").drop("children")
    )
    not_null_flags_df = ingested.training_table.read().selectExpr(
        "origin", "isnotnull(broker_id)", "isnotnull(children)"
    )
    assert sorted(not_null_flags_df.distinct().collect()) == [
        ("holdout", True, False),
        ("initial", False, True),
    ]


def test_monitoring_merges_once_and_only_when_retraining_is_needed(ingested, holdout):
    manifest = ingested.training_table.manifest()
    decision = monitoring.monitor(
        holdout,
        ingested,
        replace(DEFAULTS, psi_threshold=99, degradation_limit_pct=1e9),
    )
    assert not decision["retrain"]
    assert ingested.training_table.manifest() == manifest
    assert ingested.output("retrain_signal").latest() is None
    first, second = (monitoring.monitor(holdout, ingested, DEFAULTS) for _ in range(2))
    assert second == pytest.approx(first)
    assert (
        first["rows_before"]
        < first["rows_after"]
        == ingested.training_table.read().count()
    )
    assert (
        "degraded_rmse" in ingested.output("retrain_signal").read_document()["reasons"]
    )
    assert list(ingested.output("drift_report").read_document()["scores"]) == list(
        FEATURES
    )


def test_catch_up_resumes_from_first_uncommitted_batch(spark, awkward, ingested):
    batches_df = sound_holdout(spark, awkward, ID, "batch_no")
    original_publish_json = Location.publish_json

    def fail_on_batch_five(location, decision):
        if decision["batch_no"] == 5:
            raise SimulatedJobFailure
        original_publish_json(location, decision)

    with patch.object(Location, "publish_json", fail_on_batch_five), pytest.raises(
        SimulatedJobFailure
    ):
        backlog.catch_up(batches_df, ingested, 0.2)
    decisions = backlog.catch_up(batches_df, ingested, 0.2)
    assert_same_rows(
        decisions, collect_rows(drift.catch_up_drift_merges(spark, awkward))
    )
    assert (
        decisions[0]["rows_before"]
        < decisions[-1]["rows_after"]
        == ingested.training_table.read().count()
    )


def test_running_baselines_ignore_replayed_batch(spark, awkward, workspace):
    batches_df = sound_holdout(spark, awkward, "batch_no")
    ingestion.init_running_baselines(load_baseline_features(spark, awkward), workspace)
    for predicate in ("batch_no >= 4", "batch_no <= 4"):
        result_df = ingestion.update_running_baselines(
            batches_df.where(predicate), workspace
        )
    assert_same_rows(
        collect_rows(result_df), run_sql(awkward, baselines_sql.CUMULATIVE_PROFILES)
    )


def test_running_baselines_accept_late_rows_only_when_enabled(
    spark, awkward, workspace
):
    batches_df = sound_holdout(spark, awkward, ID, "batch_no")
    ingestion.init_running_baselines(load_baseline_features(spark, awkward), workspace)
    ingestion.update_running_baselines(batches_df.where(f"{ID} >= 50"), workspace)
    with pytest.raises(ConflictingRecordsError, match="batch 1"):
        ingestion.update_running_baselines(batches_df, workspace)
    for _ in range(2):
        result_df = ingestion.update_running_baselines(
            batches_df.where(f"{ID} < 50"), workspace, late_rows=True
        )
    assert_same_rows(
        collect_rows(result_df), run_sql(awkward, baselines_sql.CUMULATIVE_PROFILES)
    )


def test_malformed_baseline_documents_are_reported(spark, awkward, workspace, caplog):
    with patch.object(Workspace, "scratch", return_value=workspace):
        baselines.read_baseline_documents(spark, awkward)
    reported_counts = Counter(
        row.baselines_json
        for row in workspace.output("unreadable_baselines").read().collect()
    )
    assert reported_counts == dict.fromkeys(
        ['{"age": {"mean": 1}', '{"age": {}} x', "[]"], 10
    )
    assert "30 baseline documents" in caplog.text


def test_sweeps_and_cross_validation_log_their_runs(spark, awkward, workspace):
    def get_metric_by_params(metric):
        runs_df, metrics_df = (
            workspace.registry.table(name) for name in ("training_runs", "run_metrics")
        )
        run_metrics_df = runs_df.join(
            metrics_df.where(f"metric_name = '{metric}'"), "run_id"
        )
        return dict(run_metrics_df.select("params_json", "metric_value").collect())

    split = load_initial_split(spark, awkward)
    sweep_results = experiments.sweep_lasso(split, [0.5, 50.0], workspace, DEFAULTS)
    assert get_metric_by_params("rmse") == {
        f'{{"alpha": {row["alpha"]}}}': row["test_rmse"] for row in sweep_results
    }
    by_fold = (
        experiments.cross_validate(split.records, workspace, DEFAULTS)
        .toPandas()
        .groupby("fold_no")
    )
    fold_metrics = [
        brute_force.errors(fold.predicted_charge, fold) for _, fold in by_fold
    ]
    assert get_metric_by_params("fold_3_mae") == {
        '{"alpha": 1.0}': pytest.approx(fold_metrics[3]["mae"])
    }
    assert get_metric_by_params("mean_r2") == {
        '{"alpha": 1.0}': pytest.approx(sum(fold["r2"] for fold in fold_metrics) / 5)
    }


def test_metric_reverting_to_earlier_value_is_logged(workspace):
    for value in (1.0, 2.0, 1.0, 1.0):
        workspace.registry.log_metrics("run", {"rmse": value})
    assert (
        workspace.registry.recorded_rmse("run"),
        workspace.registry.table("run_metrics").count(),
    ) == (1.0, 3)


def test_model_selection_does_not_promote_worse_challenger(ingested):
    with patch.object(experiments, "FAMILIES", ["lasso"]):
        [champion], [challenger] = (
            select_model(ingested, DEFAULTS.for_family("lasso", alpha=alpha))
            for alpha in (1.0, 1e5)
        )
    assert champion["promoted"] and not challenger["promoted"]
    assert (
        ingested.registry.production("charge_model").version_no
        == champion["version_no"]
        < challenger["version_no"]
    )


def test_materialized_result_survives_temporary_table_cleanup(spark):
    with temporary_tables(spark, "test") as write_temp_table:
        temp_df = write_temp_table(spark.range(5))
        files = temp_df.inputFiles()
        result_df = materialize(temp_df)
    assert (
        result_df.count() == 5
        and files
        and not any(Location(spark, path).exists() for path in files)
    )


def test_stages_resume_after_failure_and_rerun_only_when_changed_or_forced(
    spark, awkward, ingested, initial
):
    def count_stage_runs():
        return [
            len(ingested.output(f"stages/{stage}").folder.children())
            for stage in stages.STAGES
        ]

    with patch.object(
        stages, "evaluate_run", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        TrainingStages(ingested, DEFAULTS).run_all()
    assert count_stage_runs() == [1, 1, 0, 0]
    first_result = TrainingStages(ingested, DEFAULTS).run_all()
    ingestion.ingest_initial(initial, ingested)
    assert TrainingStages(ingested, DEFAULTS).run_all() == first_result
    assert (first_result["version_no"], count_stage_runs()) == (8, [1, 1, 1, 1])
    assert (
        TrainingStages(ingested, DEFAULTS.for_family("ridge")).run_all()["version_no"]
        == 9
    )
    assert count_stage_runs() == [1, 2, 2, 2]
    assert (
        TrainingStages(ingested, DEFAULTS.for_family("ridge"), force=True).run_all()[
            "version_no"
        ]
        == 10
    )
    assert count_stage_runs() == [2, 3, 3, 3]
    assert ingested.registry.production("charge_model").version_no == 1


@pytest.mark.parametrize("family", ["lasso", "random_forest"])
def test_saved_model_reproduces_evaluation_rmse_on_raw_features(
    spark, awkward, ingested, family
):
    result = TrainingStages(ingested, DEFAULTS.for_family(family)).run_all()
    registry = ingested.registry
    [metrics] = evaluate_models(
        load_initial_split(spark, awkward).test, [registry.load_model(result["run_id"])]
    )
    assert (
        registry.recorded_rmse(result["run_id"])
        == result["rmse"]
        == pytest.approx(metrics["rmse"])
    )
    artifacts = registry.artifacts(result["run_id"])
    assert [entry.name for entry in artifacts.children()] == [
        "attributions",
        "baselines",
        "model_info.json",
    ]
    assert (
        SnapshotStore(artifacts / "attributions").read().count() == result["test_rows"]
    )


def test_registration_and_promotion_are_idempotent(folder, awkward):
    registry = Workspace(folder, history=awkward).registry
    assert not registry.register_evaluated_runs().where("is_new").isEmpty()
    assert registry.register_evaluated_runs().where("is_new").isEmpty()
    assert registry.register("new_name", "a", "b") == [1, 2]
    assert registry.register("new_name", "c", "a") == [3, 1]
    history = collect_rows(registry.table("alias_changes"))
    promoted_count = (
        registry.promote_best()
        .where("stage = 'Production' AND NOT was_production")
        .count()
    )
    assert (
        registry.promote_best()
        .where("(stage = 'Production') <> was_production")
        .isEmpty()
    )
    changes = collect_rows(registry.table("alias_changes"))
    assert (
        len({change["change_id"] for change in changes})
        == len(changes)
        == len(history) + promoted_count
        > len(history)
    )
    with pytest.raises(LookupError):
        registry.promote("charge_model", 3)


@pytest.mark.parametrize(
    "text", ['family = "svm"', "test_share = 1.0", "[hyperparameters.lasso]\ndepth = 3"]
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)


def test_cli_end_to_end(spark, csv_folder, tmp_path, capsys):
    def run_cli(*args):
        main(
            [
                "--workspace",
                f"{tmp_path}/work",
                "--config",
                f"{tmp_path}/settings.toml",
                *args,
            ]
        )
        return capsys.readouterr().out

    (tmp_path / "settings.toml").write_text(
        'family = "ridge"\npsi_threshold = 0.0\n[hyperparameters.ridge]\nalpha = 2.0'
    )
    assert (
        json.loads(run_cli("split", csv_folder.path, f"{tmp_path}/split"))["holdout"]
        == 41
    )
    run_cli("ingest", f"{tmp_path}/split/initial")
    train_result = json.loads(run_cli("train"))
    assert train_result["model_family"] == "ridge"
    assert json.loads(run_cli("evaluate", train_result["run_id"]))[
        "rmse"
    ] == pytest.approx(train_result["rmse"])
    run_cli("promote", "--version", "1")
    assert "Risk" in run_cli("score", f"{tmp_path}/split/holdout")
    assert (
        json.loads(run_cli("monitor", f"{tmp_path}/split/holdout"))["rows_after"] == 200
    )
    assert json.loads(run_cli("retrain", "--adopt"))["version_no"] == 2
    assert (
        json.loads(run_cli("monitor-csv", csv_folder.path, "--batch", "2"))[0][
            "rows_after"
        ]
        == 400
    )
    assert "only showing top 20 rows" in run_cli("stream", "files", str(tmp_path))
    assert "absent_columns" in run_cli("query", "validate_source_files", str(tmp_path))
