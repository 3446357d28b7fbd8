"""Check the monitoring jobs' decisions against in-memory reference implementations."""

from datetime import date

import pandas as pd
import pytest

from ratewright.queries import drift, feedback_sql, files_sql, inputs_sql, lifecycle
from ratewright.settings import FAMILIES
from tests import brute_force
from tests.helpers import assert_same_rows, parametrize_queries, run_sql


@parametrize_queries(lifecycle.monitor_retrain_decision)
def test_retrain_decision(rows, data_dir):
    baseline = brute_force.processed(data_dir)
    valid_holdout = brute_force.sound_holdout(data_dir)
    max_psi = brute_force.max_psi(
        baseline,
        brute_force.query_to_pandas(
            data_dir, f"WITH {inputs_sql.HOLDOUT_CTE} FROM holdout"
        ),
    )
    model = brute_force.production_model(data_dir)
    rmse = brute_force.compute_error_metrics(model, valid_holdout)["rmse"]
    flags = {
        "drift_detected": max_psi >= 0.2,
        "rmse_degraded": bool(rmse > 1.1 * model["rmse"]),
    }
    retrain = any(flags.values())
    row_counts = {
        "rows_before": len(baseline),
        "rows_after": len(baseline) + retrain * len(valid_holdout),
    }
    expected = {
        "max_psi": max_psi,
        "holdout_rmse": rmse,
        "baseline_rmse": model["rmse"],
        "retrain": retrain,
        **flags,
        **row_counts,
    }
    assert_same_rows(rows, [expected])


@parametrize_queries(drift.catch_up_drift_merges)
def test_merged_batch_updates_baseline_for_next_batch(rows, data_dir):
    baseline = brute_force.processed(data_dir)
    expected = []
    for batch_no, records in brute_force.sound_holdout(data_dir).groupby("batch_no"):
        max_psi = brute_force.max_psi(baseline, records)
        rows_before = len(baseline)
        baseline = pd.concat([baseline, records]) if max_psi >= 0.2 else baseline
        row_counts = {"rows_before": rows_before, "rows_after": len(baseline)}
        expected.append(
            {
                "batch_no": batch_no,
                "max_psi": max_psi,
                "merged": max_psi >= 0.2,
                **row_counts,
            }
        )
    assert_same_rows(rows, expected)


@parametrize_queries(lifecycle.monitor_csv_deliveries)
def test_monthly_deliveries_are_compared_with_cumulative_baseline(rows, data_dir):
    baseline = brute_force.processed(data_dir)
    model = brute_force.production_model(data_dir)
    expected = []
    for month_start, lines in brute_force.query_to_pandas(
        data_dir, files_sql.NEW_LINES_BY_MONTH
    ).groupby("month_start"):
        valid_lines = lines[lines.is_sound]
        max_psi = brute_force.max_psi(baseline, lines)
        rmse = (
            brute_force.compute_error_metrics(model, valid_lines)["rmse"]
            if len(valid_lines)
            else None
        )
        retrain = bool(max_psi >= 0.2 or (rmse or 0) > 1.1 * model["rmse"])
        rows_before = len(baseline)
        baseline = pd.concat([baseline, valid_lines]) if retrain else baseline
        row_counts = {
            "records": len(lines),
            "sound_records": len(valid_lines),
            "rows_before": rows_before,
            "rows_after": len(baseline),
        }
        expected.append(
            {
                "month_start": month_start,
                "max_psi": max_psi,
                "rmse": rmse,
                "retrain": retrain,
                **row_counts,
            }
        )
    assert len(expected) > 1
    assert_same_rows(rows, expected)


@parametrize_queries(lifecycle.run_full_lifecycle)
def test_lifecycle_trains_on_source_files_and_ends_with_one_production_version(
    rows, data_dir
):
    candidates = [version for version in rows if version["phase"] == "selection"]
    assert sorted(version["model_family"] for version in candidates) == sorted(FAMILIES)
    assert min(candidates, key=lambda version: version["rmse"])["stage"] in (
        "Production",
        "Archived",
    )
    assert [version["stage"] for version in rows].count("Production") == 1
    assert (
        len({version["version_no"] for version in rows})
        == len(FAMILIES) + rows[0]["retrain"]
    )
    [counts] = run_sql(
        data_dir,
        f"SELECT count(*) AS sound FROM ({files_sql.CSV_RECORDS}) WHERE {inputs_sql.IS_VALID_RECORD}",
    )
    assert rows[0]["rows_before"] == pytest.approx(0.8 * counts["sound"], rel=0.05)
    for version in rows:
        expected_count = (
            rows[0]["rows_before"] if version in candidates else counts["sound"]
        )
        assert version["train_rows"] + version["test_rows"] == expected_count


@parametrize_queries(lifecycle.continuous_retraining_loop)
def test_retraining_loop_evaluates_accumulated_labels_weekly_and_serves_promoted_version(
    rows, data_dir
):
    cycles = sorted(rows, key=lambda cycle: cycle["cycle_no"])
    model = brute_force.production_model(data_dir)
    feedback = brute_force.query_to_pandas(data_dir, feedback_sql.SERVED_LABELS)
    last_retrain_week = date.min
    served_version = model["version_no"]
    feedback["charges"] = feedback.charges.clip(
        *brute_force.compute_charge_iqr_bounds(data_dir)
    )
    assert len(cycles) > 1
    for cycle in cycles:
        latest_feedback = feedback[feedback.week <= cycle["first_day"]].drop_duplicates(
            "prediction_id", keep="last"
        )
        labels = latest_feedback[latest_feedback.week > last_retrain_week]
        assert (
            cycle["served_version"],
            cycle["labelled"],
            cycle["first_day"].weekday(),
        ) == (served_version, len(labels), 0)
        if served_version == model["version_no"] and len(labels):
            rmse = brute_force.compute_error_metrics(model, labels)["rmse"]
            assert (cycle["rmse"], cycle["rmse_degraded"]) == (
                pytest.approx(rmse),
                rmse > 1.1 * model["rmse"],
            )
        if cycle["new_version"]:
            last_retrain_week = cycle["first_day"]
        if cycle["promoted"]:
            assert cycle["new_rmse"] < cycle["production_rmse"]
            served_version = cycle["new_version"]
