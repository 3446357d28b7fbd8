"""Test edge cases of the report queries on small synthetic inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from ratewright.queries import feedback, quality, registry, serving
from ratewright.schema import TABLE_SCHEMAS
from tests.helpers import append_table_file

NAN = float("nan")


def at(day, hours=0.0):
    return datetime(2024, 5, day) + timedelta(hours=hours)


def record(record_id, **overrides):
    defaults = {
        "age": 40,
        "sex": "male",
        "bmi": 25.0,
        "children": 1,
        "smoker": "no",
        "region": "northeast",
    }
    return {
        "record_id": record_id,
        "batch_no": 1,
        **defaults,
        "charges": 100.0,
        **overrides,
    }


def make_serving_log_row(prediction_id, **overrides):
    defaults = {
        "http_status": 200,
        "model_version": "1",
        "latency_ms": 10.0,
        "predicted_charge": 100.0,
    }
    return {"prediction_id": prediction_id, "served_at": at(1), **defaults, **overrides}


def post(post_id, prediction_id, **overrides):
    defaults = {
        "actual_charge": 100.0,
        "predicted_charge": 100.0,
        "input_features": "{}",
    }
    return {
        "post_id": post_id,
        "prediction_id": prediction_id,
        "received_at": at(1),
        **defaults,
        **overrides,
    }


def version(model_name, version_no, run_id):
    return {
        "model_name": model_name,
        "version_no": version_no,
        "run_id": run_id,
        "created_at": at(1),
    }


def make_alias_change_row(
    change_id, day, version_no, model_name="m", alias_name="production"
):
    alias_key = {"model_name": model_name, "alias_name": alias_name}
    return {
        "change_id": change_id,
        "changed_at": at(day),
        "version_no": version_no,
        **alias_key,
    }


def rmse(run_id, value, day=1):
    return {
        "run_id": run_id,
        "metric_name": "rmse",
        "metric_value": value,
        "logged_at": at(day),
    }


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that returns a query's sorted rows for the given tables. All other tables are empty."""

    def run_query(query, **tables):
        for table in TABLE_SCHEMAS:
            append_table_file(tmp_path, table, tables.get(table, []))
        return sorted(map(tuple, query(spark, str(tmp_path)).collect()))

    return run_query


def test_iqr_bounds_are_inclusive_and_ignore_invalid_records(answer):
    # The quartiles are 20 and 40, so the IQR outlier bounds are -10 and 70.
    charges = [-10.5, -10.0, 20.0, 25.0, 30.0, 35.0, 40.0, 70.0, 70.5]
    records = [
        *(record(n, charges=value) for n, value in enumerate(charges)),
        record(9, sex="Male", charges=1e9),
    ]
    assert answer(quality.iqr_outlier_records, initial_policies=records) == [
        (0, "charges", -10.5, "low", -10),
        (8, "charges", 70.5, "high", 70),
    ]


def test_range_checks_are_inclusive_and_only_warn(answer):
    records = [
        record(1, age=18, bmi=60.0, children=10, charges=0.0),
        record(2, age=17, charges=200_000.5),
        record(3, sex="male ", bmi=float("inf"), children=11, region=None),
    ]
    assert answer(quality.quarantine_bad_records, holdout_policies=records) == [
        (2, "", "age:range,charges:range", "keep"),
        (3, "sex:category,bmi:missing,region:missing", "children:range", "quarantine"),
    ]


def test_prediction_card_risk_tier_uses_unrounded_charge(answer):
    log_rows = [
        *[
            make_serving_log_row(
                "a",
                predicted_charge=7999.5,
                model_name="Charge_model_b",
                latency_ms=199.9,
            )
        ]
        * 2,
        make_serving_log_row(
            "b", predicted_charge=20_000.0, latency_ms=200.0, model_version=None
        ),
        make_serving_log_row("c", predicted_charge=-0.3, latency_ms=NAN),
        make_serving_log_row("d", predicted_charge=NAN),
        make_serving_log_row("e", http_status=500),
    ]
    assert answer(serving.prediction_cards, serving_log=log_rows) == [
        ("a", "Low Risk", "$8,000", "Charge model b", "v1", True),
        ("b", "High Risk", "$20,000", None, None, False),
        ("c", "Low Risk", "-$0", None, "v1", False),
    ]


def test_impact_ranking_is_stable_and_rounds_half_toward_positive_infinity(answer):
    impacts = [("smoker", -2.5), None, ("bmi", NAN), ("age", 2.5), ("height", 2.6)]
    log_rows = [
        make_serving_log_row("a", feature_importance=impacts),
        make_serving_log_row("b", feature_importance=[]),
    ]
    assert answer(serving.rank_feature_impact, serving_log=log_rows * 2) == [
        ("a", 1, "height", 3),
        ("a", 2, "Smoker", -2),
        ("a", 3, "Age", 3),
    ]


def test_chart_labels_format_zero_with_plus_sign(answer):
    log_rows = [
        make_serving_log_row(
            "a", feature_importance=[("age", -0.4), (None, -2500.0), ("bmi", 12_499.5)]
        )
    ]
    assert answer(serving.impact_chart_texts, serving_log=log_rows) == [
        ("a", "+$12,500; -$2,500; +$0", "$-2k", "$13k")
    ]


def test_latency_at_threshold_meets_sla(answer):
    log_rows = [
        make_serving_log_row("a", latency_ms=199.0),
        make_serving_log_row("b", latency_ms=200.0),
        *[make_serving_log_row("c", latency_ms=201.0)] * 2,
    ]
    log_rows += [
        make_serving_log_row("d", latency_ms=200.5, model_version=None),
        make_serving_log_row("e", latency_ms=None),
    ]
    assert answer(serving.latency_sla_report, serving_log=log_rows) == [
        (date(2024, 5, 1), "1", 3, 200, 201, 1, False),
        (date(2024, 5, 1), "unknown", 1, 200.5, 200.5, 1, True),
    ]


def test_reconciliation_assigns_first_matching_outcome(answer):
    log_rows = [
        *[make_serving_log_row("a")] * 2,
        make_serving_log_row("failed", http_status=500, served_at=at(2)),
        make_serving_log_row("later", served_at=at(2)),
    ]
    posts = [
        post(1, "nowhere", actual_charge=-1.0),
        post(2, "A"),
        post(3, "failed"),
        post(4, "later"),
        post(5, "a", predicted_charge=0.0),
    ]
    assert answer(
        feedback.feedback_reconciliation, serving_log=log_rows, feedback_posts=posts
    ) == [
        (1, "invalid", None, None),
        (2, "unknown_prediction", None, None),
        (3, "not_answered", None, None),
        (4, "before_prediction", None, None),
        (5, "matched", "1", -100),
    ]


def test_rolling_mae_spans_seven_calendar_days_weighted_by_post_count(answer):
    charges = [(1, 99.0), (1, 107.0), (7, 90.0), (8, 120.0)]
    posts = [
        post(n, "a", received_at=at(day), actual_charge=charge)
        for n, (day, charge) in enumerate(charges)
    ]
    assert answer(feedback.feedback_accuracy_daily, feedback_posts=posts) == [
        (date(2024, 5, 1), 2, 4, 5, -3, 4),
        (date(2024, 5, 7), 1, 10, 10, 10, 6),
        (date(2024, 5, 8), 1, 20, 20, -20, 15),
    ]


def test_feedback_delay_uses_first_post_after_prediction(answer):
    log_rows = [
        *[make_serving_log_row("a", served_at=at(1, 1))] * 2,
        make_serving_log_row("b"),
        make_serving_log_row("c", served_at=at(2)),
    ]
    posts = [
        post(n, "a", received_at=timestamp)
        for n, timestamp in enumerate([at(1), at(1, 2.5), at(30)])
    ]
    assert answer(
        feedback.feedback_coverage, serving_log=log_rows, feedback_posts=posts
    ) == [
        (date(2024, 5, 1), 2, 1, 2, 0.5, 1.5),
        (date(2024, 5, 2), 1, 0, 0, 0, None),
    ]


def test_production_interval_ends_only_on_effective_alias_change(answer):
    changes = [
        make_alias_change_row(1, 1, 1),
        make_alias_change_row(2, 2, 2),
        make_alias_change_row(3, 2, 1),
        make_alias_change_row(4, 3, 2, alias_name="Production"),
    ]
    changes += [
        make_alias_change_row(5, 4, 9),
        make_alias_change_row(6, 5, 1),
        make_alias_change_row(7, 6, None),
        make_alias_change_row(8, 7, 2),
    ]
    versions = [version("m", 1, "a"), version("m", 2, "b")]
    assert answer(
        registry.production_history, model_versions=versions, alias_changes=changes
    ) == [
        ("m", at(1), at(4), 1, "a"),
        ("m", at(5), at(6), 1, "a"),
        ("m", at(7), None, 2, "b"),
    ]


def test_promotion_tie_break_prefers_production_then_latest_version(answer):
    runs_by_model = {
        "kept": ["good", "good"],
        "lost": ["bad", "good", "good"],
        "unmeasured": [None],
    }
    versions = [
        version(name, version_no, run_id)
        for name in runs_by_model
        for version_no, run_id in enumerate(runs_by_model[name], 1)
    ]
    metrics = [
        rmse("good", 5.0),
        rmse("good", NAN, day=2),
        rmse("bad", 1.0),
        rmse("bad", 9.0, day=2),
    ]
    changes = [
        make_alias_change_row(n, 1, 1, name) for n, name in enumerate(runs_by_model)
    ]
    actual = answer(
        registry.promote_best_version,
        model_versions=versions,
        run_metrics=metrics,
        alias_changes=changes,
    )
    assert actual == [
        ("kept", 1, 5, True, "Production"),
        ("kept", 2, 5, False, "None"),
        ("lost", 1, 9, True, "Archived"),
        ("lost", 2, 5, False, "None"),
        ("lost", 3, 5, False, "Production"),
        ("unmeasured", 1, None, True, "Production"),
    ]


def test_new_versions_increment_from_max_in_run_start_order(answer):
    def make_run_row(run_id, day, model_name="m", status="FINISHED"):
        return {
            "run_id": run_id,
            "started_at": at(day),
            "model_name": model_name,
            "run_status": status,
        }

    runs = [
        make_run_row("a", 3),
        make_run_row("c", 2),
        make_run_row("b", 2),
        make_run_row("d", 1, "M"),
        make_run_row("e", 1, status="FAILED"),
        make_run_row("known", 1),
    ]
    tables = {
        "training_runs": [*runs, make_run_row("unmeasured", 1)],
        "run_metrics": [rmse(run["run_id"], 1.0) for run in runs],
        "model_versions": [version("m", 4, "known")],
    }
    assert answer(registry.register_model_versions, **tables) == [
        ("M", 1, "d", True),
        ("m", 4, "known", False),
        ("m", 5, "b", True),
        ("m", 6, "c", True),
        ("m", 7, "a", True),
    ]
