"""Test that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from ratewright.cli import Streams
from ratewright.operators.serving import build_prediction_cards
from ratewright.plans.ingestion import ingest_initial
from ratewright.plans.workspace import Workspace
from ratewright.queries import drift_sql, feedback_sql, files_sql, serving, serving_sql
from ratewright.settings import DEFAULTS
from ratewright.sources.location import Location
from ratewright.sources.outputs import AppendTable, utc_now
from ratewright.sources.tables import (
    STREAM_OPTIONS,
    create_small_dataframe,
    table_location,
)
from ratewright.streaming import feedback, loop
from ratewright.streaming.state import IncrementalAggregate, sums
from tests import brute_force
from tests.awkward import (
    CSV_HEADER,
    VALID_CSV_LINE,
    START_TIME,
    generate_edge_case_tables,
    body,
)
from tests.helpers import append_table_file, assert_same_rows, collect_rows, run_sql

SERVING_AND_FEEDBACK_TABLES = ["serving_log", "feedback_posts"]
JOBS = {
    "files": (["source_files"], files_sql.CURRENT_FILE_RECORDS),
    "dead_letters": (["predict_requests"], serving_sql.REJECTED_FIELDS),
    "counters": (SERVING_AND_FEEDBACK_TABLES, serving_sql.SERVICE_COUNTERS),
    "histograms": (["serving_log"], serving_sql.METRIC_HISTOGRAMS),
    "scrape_windows": (["serving_log"], serving_sql.SCRAPE_WINDOWS),
    "daily_drift": (["predict_requests"], drift_sql.DAILY_REQUEST_DRIFT),
    "drift_gauge": (["serving_log"], drift_sql.LATEST_DAY_DRIFT),
    "feedback_log": (["feedback_posts"], feedback_sql.FEEDBACK_LOG),
    "current_charges": (["feedback_posts"], feedback_sql.CURRENT_CHARGES),
    "feedback_pairs": (SERVING_AND_FEEDBACK_TABLES, feedback_sql.FEEDBACK_PAIRS),
    "performance_decay": (SERVING_AND_FEEDBACK_TABLES, feedback_sql.DECAY_BY_VERSION),
}


@pytest.fixture
def workspace(folder, awkward):
    return Workspace(folder / "workspace", history=awkward)


@pytest.fixture
def ingested(spark, workspace, awkward):
    ingest_initial(table_location(spark, awkward, "initial_policies"), workspace)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def start_anew(workspace, inbox):
    return lambda name, settings=DEFAULTS: getattr(
        Streams(name, inbox, workspace, settings), name
    )()


def inject_failure_after_writes(job):
    """Fail a micro-batch after all its writes complete, so that Spark replays it on restart."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    with patch.object(job, "process", process_then_fail), pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        job.catch_up()


def run_with_restarts(create_job, tables, inbox):
    """Append shuffled rows in three chunks, restarting the job for each and injecting a failure in the second."""
    shuffled_rows = {
        table: random.Random(1).sample(rows, len(rows))
        for table, rows in generate_edge_case_tables().items()
    }
    for chunk_index in range(3):
        for table in tables:
            append_table_file(inbox, table, shuffled_rows[table][chunk_index::3])
        if chunk_index == 1:
            inject_failure_after_writes(create_job())
        result_df = create_job().catch_up()
    return result_df


@pytest.mark.parametrize("name", JOBS)
def test_batching_and_restarts_do_not_change_result(
    request, start_anew, inbox, awkward, name
):
    if "drift" in name:
        request.getfixturevalue("ingested")
    tables, reference_sql = JOBS[name]
    expected = run_sql(awkward, reference_sql)
    assert_same_rows(
        collect_rows(
            run_with_restarts(lambda: start_anew(name), tables, inbox).select(
                *expected[0]
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "query"),
    [
        ("predictions", serving.stream_predict),
        ("versioned_predictions", serving.stream_predict_model_reload),
    ],
)
def test_incremental_predictions_match_single_batch(
    spark, start_anew, inbox, awkward, name, query
):
    expected_df = query(spark, awkward)
    result_df = run_with_restarts(lambda: start_anew(name), ["predict_requests"], inbox)
    assert_same_rows(
        collect_rows(result_df.select(expected_df.columns)), collect_rows(expected_df)
    )


def test_incremental_refit_matches_full_fit(start_anew, ingested, inbox, awkward):
    result_df = run_with_restarts(
        lambda: start_anew("linear_refit"), ["holdout_policies"], inbox
    )
    model = brute_force.fit(
        pd.concat([brute_force.processed(awkward), brute_force.sound_holdout(awkward)]),
        lasso=1,
    )
    assert_same_rows(
        collect_rows(result_df.select("term", "coefficient")),
        brute_force.get_coefficient_rows(model),
        1e-7,
    )


def test_running_stream_reloads_promoted_model(start_anew, workspace, inbox):
    def send_request(request_id):
        append_table_file(
            inbox,
            "predict_requests",
            [
                {
                    "request_id": request_id,
                    "received_at": utc_now(),
                    "request_body": body(),
                }
            ],
        )

    send_request(1)
    job = start_anew("versioned_predictions")
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        workspace.registry.promote("charge_model", 4)
        send_request(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        job.result().select("request_id", "version_no", "http_status").collect()
    ) == [(1, 1, 200), (2, 4, 200)]


def test_requests_are_dead_lettered_when_no_model_is_loaded(spark, folder, inbox):
    bodies = [body(), "{"]
    append_table_file(
        inbox,
        "predict_requests",
        [
            {"request_id": n, "received_at": START_TIME, "request_body": bodies[n]}
            for n in (0, 1)
        ],
    )
    job = Streams(
        "predictions", inbox, Workspace(folder / "empty"), DEFAULTS
    ).predictions()
    assert job.catch_up().isEmpty()
    dead_letters = (
        job.dead_letters.read().select("request_id", "request_body", "reason").collect()
    )
    assert sorted(dead_letters) == [
        (0, bodies[0], "not_loaded"),
        (1, bodies[1], "malformed"),
    ]


def test_correcting_extreme_charge_preserves_rmse_precision(start_anew, inbox):
    log_row = {
        "served_at": START_TIME,
        "http_status": 200,
        "model_name": "charge_model",
        "model_version": "1",
    }
    append_table_file(
        inbox,
        "serving_log",
        [
            {**log_row, "prediction_id": prediction_id, "predicted_charge": 100.0}
            for prediction_id in "ab"
        ],
    )
    for post_id, (prediction_id, charge) in enumerate(
        [("a", 103.0), ("b", 1e200), ("b", 104.0)]
    ):
        post = {
            "post_id": post_id,
            "received_at": START_TIME,
            "predicted_charge": 100.0,
            "input_features": "{}",
        }
        append_table_file(
            inbox,
            "feedback_posts",
            [{**post, "prediction_id": prediction_id, "actual_charge": charge}],
        )
        result_df = start_anew("performance_decay").catch_up()
    assert result_df.select("labelled", "rmse").collect() == [(2, 12.5**0.5)]


def test_hot_key_is_spread_across_tasks_and_restart_loses_no_pairs(
    spark, start_anew, inbox
):
    def append_and_run(prediction_id, post_ids):
        post = {
            "received_at": START_TIME,
            "actual_charge": 3.0,
            "predicted_charge": 1.0,
            "input_features": "{}",
        }
        append_table_file(
            inbox,
            "feedback_posts",
            [{**post, "prediction_id": prediction_id, "post_id": n} for n in post_ids],
        )
        return start_anew("feedback_pairs").catch_up()

    log_row = {"served_at": START_TIME, "http_status": 200, "predicted_charge": 1.0}
    append_table_file(
        inbox,
        "serving_log",
        [
            {**log_row, "prediction_id": prediction_id}
            for prediction_id in ("hot", "hot later")
        ],
    )
    num_tasks = (
        append_and_run("hot", range(500))
        .selectExpr("input_file_name()")
        .distinct()
        .count()
    )
    assert num_tasks > 4, "an ordinary id reaches four tasks at most"
    assert sorted(
        row.post_id for row in append_and_run("hot later", range(500, 2000)).collect()
    ) == list(range(2000))


def test_retraining_loop_resumes_interrupted_promotion(
    start_anew, ingested, workspace, inbox
):
    tables = generate_edge_case_tables()
    tables["feedback_posts"] = [
        post
        for post in tables["feedback_posts"]
        if post["received_at"] < START_TIME + timedelta(2)
    ]
    tables["serving_log"] = [
        {**log_row, "served_at": START_TIME} for log_row in tables["serving_log"]
    ]
    for table in ("predict_requests", *SERVING_AND_FEEDBACK_TABLES):
        append_table_file(inbox, table, tables[table])
    with patch.object(loop, "adopt", side_effect=RuntimeError), pytest.raises(
        StreamingQueryException
    ):
        start_anew("retraining_loop").catch_up()
    assert workspace.registry.production("charge_model").version_no == 1
    job = start_anew("retraining_loop")
    promoted = job.catch_up().where("promoted").orderBy("cycle_no").collect()
    assert [cycle.new_version for cycle in promoted] == [8]
    append_table_file(
        inbox,
        "predict_requests",
        [{"request_id": -1, "received_at": START_TIME, "request_body": body()}],
    )
    start_anew("retraining_loop").catch_up()
    versions = job.responses.read().select("request_id", "model_version").collect()
    assert len(dict(versions)) == len(versions)
    assert dict(versions)[-1] == "8"


def test_retraining_loop_handles_early_feedback_few_labels_and_corrections(
    start_anew, ingested, workspace, inbox, awkward
):
    def append_and_run(day, served_ids=(), posts=(), request_ids=()):
        time_fields = {"received_at": START_TIME + timedelta(day)}
        post = {**time_fields, "predicted_charge": 1.0, "input_features": body()}
        post_rows = [
            {
                **post,
                "post_id": n,
                "prediction_id": prediction_id,
                "actual_charge": charge,
            }
            for n, prediction_id, charge in posts
        ]
        append_table_file(inbox, "feedback_posts", post_rows)
        log_rows = [
            {
                "prediction_id": prediction_id,
                "served_at": START_TIME,
                "http_status": 200,
            }
            for prediction_id in served_ids
        ]
        append_table_file(inbox, "serving_log", log_rows)
        append_table_file(
            inbox,
            "predict_requests",
            [
                {**time_fields, "request_id": n, "request_body": body()}
                for n in request_ids
            ],
        )
        return start_anew("retraining_loop").catch_up().orderBy("cycle_no").collect()

    assert (
        append_and_run(
            2, posts=[(1, "a", 90_000.0), (2, "b", 700.0), (3, "never served", 5.0)]
        )
        == []
    )
    [first_cycle] = append_and_run(9, served_ids="aab", request_ids=[1])
    _, upper_bound = brute_force.compute_charge_iqr_bounds(awkward)
    assert 800 < upper_bound < 90_000
    records = pd.DataFrame(
        [(47, 1, 23.75, 3, 0, 0, 0, 1)] * 2, columns=brute_force.FEATURES
    ).assign(charges=[upper_bound, 700])
    rmse = brute_force.compute_error_metrics(
        brute_force.production_model(awkward), records
    )["rmse"]
    assert (first_cycle.labelled, first_cycle.rmse, first_cycle.rmse_degraded) == (
        2,
        pytest.approx(rmse),
        True,
    )
    assert len(append_and_run(10, posts=[(4, "b", 800.0)])) == 1
    assert append_and_run(16, request_ids=[2])[1].labelled == 1
    labels_df = (
        workspace.training_table.read()
        .where("origin = 'feedback'")
        .select("prediction_id", "charges")
    )
    assert sorted(labels_df.collect()) == [
        ("a", pytest.approx(upper_bound)),
        ("b", 800),
    ]


def test_state_access_per_micro_batch_does_not_grow_with_history(
    spark, workspace, inbox
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    for file_index in range(24):
        ids = [f"{file_index}-{n}" for n in range(10)] + ["0-0"]
        append_table_file(
            inbox,
            "serving_log",
            [
                {"prediction_id": id_, "http_status": 200, "latency_ms": 1.0}
                for id_ in ids
            ],
        )
    with patch.dict(STREAM_OPTIONS, maxFilesPerTrigger="1"):
        job = Streams(
            "histograms",
            inbox,
            Workspace(Location(session, workspace.root.path)),
            DEFAULTS,
        ).histograms()
    query = job.start()
    query.awaitTermination()
    batch_metrics = [
        (progress.numInputRows, progress.stateOperators[0])
        for progress in query.recentProgress
    ]
    assert [(num_rows, state.numRowsUpdated) for num_rows, state in batch_metrics] == [
        (11, 10)
    ] * 24
    assert (
        max(state.customMetrics["rocksdbGetCount"] for _, state in batch_metrics)
        <= 2 * 11
    )
    assert (
        job.result().selectExpr("max(value_count)").first()[0] == 240
        and len(job.result().inputFiles()) <= 2
    )


def test_feedback_log_quarantines_invalid_posts_and_counts_valid_posts(
    start_anew, inbox
):
    post = {
        "received_at": START_TIME,
        "prediction_id": "p",
        "predicted_charge": 10.0,
        "input_features": "{}",
    }
    for post_id, charge in enumerate([4.0, -1.0, 15.0]):
        append_table_file(
            inbox,
            "feedback_posts",
            [{**post, "post_id": post_id, "actual_charge": charge}],
        )
        (job := start_anew("feedback_log")).catch_up()
    assert sorted(job.log.read().select("post_id", "error").collect()) == [
        (0, 6),
        (2, 5),
    ]
    assert (
        job.invalid.read().select("post_id").collect(),
        job.count.read().collect(),
    ) == ([(1,)], [(2,)])


def test_overwritten_file_replaces_its_rows_unless_rejected(start_anew, inbox):
    def write_and_run(file_name, *lines):
        (landing_dir / file_name).write_text("\n".join([CSV_HEADER, *lines]))
        return sorted(row.charges for row in start_anew("files").catch_up().collect())

    (landing_dir := Path(inbox, "source_files")).mkdir(parents=True)
    assert write_and_run(
        "a [1] 100%.csv", VALID_CSV_LINE + "1", VALID_CSV_LINE + "2"
    ) == [1000.51, 1000.52]
    (landing_dir / "b.csv").write_text(f"{CSV_HEADER}\n{VALID_CSV_LINE}")
    inject_failure_after_writes(start_anew("files"))
    assert write_and_run("a [1] 100%.csv", VALID_CSV_LINE + "3") == [1000.5, 1000.53]
    assert write_and_run("b.csv", "30,male,NA,1,no,northeast,1") == [1000.5, 1000.53]
    [rejected] = start_anew("files").quarantine.read().collect()
    assert (
        rejected.verdict == "missing_values"
        and rejected.file_path.endswith("/b.csv")
        and ",NA," in rejected.csv_text
    )


def test_generated_serving_log_feeds_counters_cards_and_feedback_pairs(
    spark, start_anew, inbox, awkward
):
    log_df = run_with_restarts(
        lambda: start_anew("serving_log"), ["predict_requests"], inbox
    )
    single_batch_df = serving.stream_serving_log(spark, awkward)
    assert_same_rows(
        *(
            collect_rows(df.drop("latency_ms", "feature_importance"))
            for df in (log_df, single_batch_df)
        )
    )
    status_counts = Counter(row.http_status for row in log_df.collect())
    log_row = log_df.where("http_status = 200").first()
    post = {
        "post_id": 1,
        "received_at": log_row.served_at,
        "actual_charge": 5.0,
        "predicted_charge": 1.0,
    }
    append_table_file(inbox, "feedback_posts", [log_row.asDict() | post])
    assert dict(start_anew("counters").catch_up().collect()) == {
        "prediction_requests_total": status_counts[200] + status_counts[503],
        "prediction_errors_total": status_counts[503],
        "prediction_rejections_total": status_counts[422],
        "feedback_submissions_total": 1,
    }
    pairs_df = (
        start_anew("feedback_pairs").catch_up().select("model_version", "served_charge")
    )
    assert pairs_df.collect() == [(log_row.model_version, log_row.predicted_charge)]
    assert (
        build_prediction_cards(log_df, 200).count() == status_counts[200]
        and len(status_counts) == 3
    )


def test_compaction_reduces_file_count_without_duplicating_rows(spark, folder):
    table = AppendTable(folder, "id bigint", pack_every=3)
    for batch_id in range(7):
        table.append(
            spark.range(4 * batch_id, 4 * batch_id + 4, numPartitions=2), batch_id
        )
        table.append(spark.range(-1, 0), batch_id)
        assert sorted(row.id for row in table.read().collect()) == list(
            range(4 * batch_id + 4)
        )
    assert len(table.read().inputFiles()) == 1 + 1 + 2


def test_compaction_does_not_merge_across_series(spark, folder):
    table = AppendTable(folder, "id bigint", pack_every=3)
    for row_id, (series, batch_id) in enumerate(
        [(1, 0), (1, 1), (2, 1), (2, 2), (3, 2), (3, 4)]
    ):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1), batch_id, series)
    actual = {
        min_series: sorted(row.id for row in table.read(min_series).collect())
        for min_series in (1, 2, 3, 4)
    }
    assert actual == {1: [0, 1, 2, 3, 4, 5], 2: [2, 3, 4, 5], 3: [4, 5], 4: []}
    assert len(table.read().inputFiles()) == 4


def test_incremental_aggregate_is_unchanged_by_compaction(spark, folder):
    aggregate = IncrementalAggregate(
        folder, "name string, n bigint", sums("n"), fold_every=3
    )
    for batch_id in range(5):
        batch_df = create_small_dataframe(
            spark,
            [{"name": "all", "n": 1}, {"name": f"b{batch_id}", "n": 2}],
            aggregate.schema,
        )
        aggregate.add(batch_df, batch_id)
        aggregate.add(batch_df, batch_id)
        assert dict(aggregate.read().collect()) == {
            "all": batch_id + 1,
            **{f"b{n}": 2 for n in range(batch_id + 1)},
        }
    assert {
        Location(spark, path).parent.name[-1] for path in aggregate.read().inputFiles()
    } == {"3", "4"}


def test_retraining_loop_reads_batch_from_staging_table_then_deletes_it(
    start_anew, inbox
):
    append_table_file(
        inbox,
        "predict_requests",
        [{"request_id": 1, "received_at": START_TIME, "request_body": body()}] * 2,
    )
    for table in SERVING_AND_FEEDBACK_TABLES:
        append_table_file(inbox, table, [])
    job = start_anew("retraining_loop")
    captured_batches = []
    with patch.object(
        job,
        "process",
        lambda batch_df, _: captured_batches.append(
            (batch_df.count(), batch_df.inputFiles())
        ),
    ):
        job.catch_up()
    [(count, files)] = captured_batches
    assert count == 1 and files
    assert not any(Location(job.spark, path).exists() for path in files)


def test_bucketed_state_keeps_latest_label_per_prediction(start_anew, inbox):
    def append_and_run(*posts):
        common_fields = {
            "received_at": START_TIME,
            "predicted_charge": 100.0,
            "input_features": "{}",
        }
        columns = ("post_id", "prediction_id", "actual_charge")
        append_table_file(
            inbox,
            "feedback_posts",
            [dict(zip(columns, post), **common_fields) for post in posts],
        )
        with patch.object(feedback, "_LABEL_BUCKETS", 3):
            job = start_anew("performance_decay")
        query = job.start()
        query.awaitTermination()
        [label_state] = (
            state
            for state in query.lastProgress.stateOperators
            if "Pandas" in state.operatorName
        )
        return (
            label_state.numRowsUpdated,
            *job.result().select("labelled", "rmse").first(),
        )

    log_row = {
        "served_at": START_TIME,
        "http_status": 200,
        "model_name": "charge_model",
        "model_version": "1",
    }
    append_table_file(
        inbox,
        "serving_log",
        [
            {**log_row, "prediction_id": str(n), "predicted_charge": 100.0}
            for n in range(100)
        ],
    )
    assert append_and_run(*((100 + n, str(n), 101.0) for n in range(99))) == (
        3,
        99,
        1.0,
    )
    late = [(1, "0", 500.0)]
    corrected = [(301, "1", 103.0), (300, "1", 700.0)]
    new = [(302, "99", 102.0)]
    assert append_and_run(*late, *corrected, *new)[1:] == (
        100,
        pytest.approx(((98 + 9 + 4) / 100) ** 0.5),
    )
