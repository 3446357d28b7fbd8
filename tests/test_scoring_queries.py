"""Test stored models' predictions, error metrics and attributions against a brute-force tree traversal."""

import json
from itertools import product

import numpy as np
import pandas as pd
import pytest

from ratewright.queries import inputs_sql, scoring, serving
from ratewright.schema import CATEGORIES, INPUTS
from tests import brute_force
from tests.brute_force import (
    FEATURES,
    latest_model,
    compute_error_metrics,
    production_model,
    score,
    shapley_values,
)
from tests.helpers import assert_same_rows, parametrize_queries, read_table_rows


@pytest.fixture
def holdout(data_dir):
    return brute_force.sound_holdout(data_dir)


@pytest.fixture
def requests(data_dir):
    received_sql = "SELECT DISTINCT request_id, received_at FROM predict_requests"
    return brute_force.query_to_pandas(
        data_dir,
        f"WITH {inputs_sql.REQUESTS_CTE} FROM accepted JOIN ({received_sql}) USING (request_id)",
    )


def columns_to_rows(**columns):
    pdf = pd.DataFrame(columns).astype(object)
    return pdf.where(pdf.notna(), None).to_dict("records")


@parametrize_queries(scoring.batch_score_production)
def test_production_model_scores_every_record(rows, data_dir):
    model = production_model(data_dir)
    records = brute_force.query_to_pandas(
        data_dir, f"WITH {inputs_sql.HOLDOUT_CTE} FROM holdout"
    )
    charges = score(model, records)
    tiers = pd.cut(
        charges,
        [-np.inf, 8000, 20000, np.inf],
        right=False,
        labels=["Low Risk", "Medium Risk", "High Risk"],
    )
    expected = columns_to_rows(
        record_id=records.record_id,
        version_no=model["version_no"],
        predicted_charge=charges,
        risk_tier=tiers,
    )
    assert_same_rows(rows, expected)


@parametrize_queries(scoring.score_tree_models)
def test_tree_predictions_match_reference(rows, data_dir, holdout):
    forest, boosted = (
        score(latest_model(data_dir, family), holdout)
        for family in ("random_forest", "boosted_trees")
    )
    expected = columns_to_rows(
        record_id=holdout.record_id, forest_charge=forest, boosted_charge=boosted
    )
    assert_same_rows(rows, expected)


@parametrize_queries(scoring.evaluate_model_run)
def test_evaluates_latest_lasso_run(rows, data_dir):
    model, (_, test) = latest_model(
        data_dir, "lasso"
    ), brute_force.load_train_test_split(data_dir)
    expected = {
        "run_id": model["run_id"],
        "model_family": "lasso",
        "test_rows": len(test),
        **compute_error_metrics(model, test),
    }
    assert_same_rows(rows, [expected])


@parametrize_queries(scoring.degradation_by_batch)
def test_degradation_by_batch(rows, data_dir, holdout):
    model, expected = production_model(data_dir), []
    for batch_no, records in holdout.groupby("batch_no"):
        rmse = compute_error_metrics(model, records)["rmse"]
        degradation = {
            "degradation_pct": (rmse / model["rmse"] - 1) * 100,
            "degraded": bool(rmse > 1.1 * model["rmse"]),
        }
        expected.append(
            {
                "batch_no": batch_no,
                "records": len(records),
                "rmse": rmse,
                "baseline_rmse": model["rmse"],
                **degradation,
            }
        )
    assert_same_rows(rows, expected)


@parametrize_queries(scoring.compare_stored_models)
def test_ranks_stored_models_and_compares_to_production(rows, data_dir, holdout):
    production = production_model(data_dir)
    metrics = pd.DataFrame(
        {
            "run_id": model["run_id"],
            "model_family": model["model_family"],
            **compute_error_metrics(model, holdout),
        }
        for model in read_table_rows(data_dir, "stored_models")
    ).sort_values(["rmse", "run_id"])
    expected = columns_to_rows(
        **metrics,
        records=len(holdout),
        rmse_rank=range(1, len(metrics) + 1),
        is_production=metrics.run_id == production["run_id"],
        beats_production=metrics.rmse
        < compute_error_metrics(production, holdout)["rmse"],
    )
    assert_same_rows(rows, expected)


@parametrize_queries(scoring.error_by_segment)
def test_errors_by_segment(rows, data_dir, holdout):
    raw = (
        pd.DataFrame(read_table_rows(data_dir, "holdout_policies"))
        .set_index("record_id")
        .loc[holdout.record_id]
    )
    bands = pd.cut(
        raw.bmi,
        [-np.inf, 18.5, 25, 30, np.inf],
        right=False,
        labels=["Underweight", "Normal", "Overweight", "Obese"],
    )
    errors = score(production_model(data_dir), holdout) - raw.charges
    expected = []
    for group_keys in product(
        *(
            [segment.astype(str), np.full(len(raw), "all")]
            for segment in (raw.region, raw.smoker, bands)
        )
    ):
        for (region, smoker, band), segment_errors in errors.groupby(list(group_keys)):
            metrics = {
                "records": len(segment_errors),
                "rmse": (segment_errors**2).mean() ** 0.5,
                "mae": segment_errors.abs().mean(),
                "bias": segment_errors.mean(),
            }
            expected.append(
                {"region": region, "smoker": smoker, "bmi_band": band, **metrics}
            )
    assert_same_rows(rows, expected)


@parametrize_queries(scoring.linear_attribution)
def test_linear_attributions_are_relative_to_background_mean(rows, data_dir, holdout):
    model = latest_model(data_dir, "lasso")
    background = holdout[:50]
    impacts = (
        (holdout[FEATURES] - background[FEATURES].mean())
        * model["weights"]
        / model["scales"]
    )
    scores = {
        "predicted_charge": score(model, holdout),
        "base_value": score(model, background).mean(),
    }
    expected = columns_to_rows(
        record_id=holdout.record_id, **scores, **impacts.add_prefix("impact_")
    )
    assert_same_rows(rows, expected, 1e-7)


@pytest.mark.parametrize(
    ("query", "family"),
    [
        (scoring.tree_attribution, "random_forest"),
        (scoring.boosted_attribution, "boosted_trees"),
    ],
)
def test_tree_attributions_match_shapley_values(rows, data_dir, holdout, family):
    model = latest_model(data_dir, family)
    expected = columns_to_rows(
        record_id=holdout.record_id,
        predicted_charge=score(model, holdout),
        **shapley_values(model, holdout),
    )
    assert_same_rows(rows, expected, 1e-7)


@parametrize_queries(scoring.approx_boosted_importance)
def test_approximate_importance_is_close_to_exact(rows, spark, data_dir, holdout):
    exact = scoring.boosted_attribution(spark, data_dir).toPandas().abs().mean()
    rows.sort(key=lambda row: -row["mean_abs_impact"])
    assert [(row["importance_rank"], row["records"]) for row in rows] == [
        (rank, len(holdout)) for rank in range(1, 9)
    ]
    for row in rows:
        assert row["mean_abs_impact"] == pytest.approx(
            exact[f"impact_{row['feature']}"], rel=0.05, abs=10
        )


@parametrize_queries(serving.stream_predict)
def test_streaming_predictions_and_impacts_match_reference(rows, data_dir, requests):
    model = production_model(data_dir)
    impacts = {
        name: values
        for name, values in shapley_values(model, requests).items()
        if name != "base_value"
    }
    identifiers = {
        "request_id": requests.request_id,
        "model_version": str(model["version_no"]),
    }
    expected = columns_to_rows(
        **identifiers, predicted_charge=score(model, requests), **impacts
    )
    assert_same_rows(rows, expected, 1e-7)


def get_production_versions(requests, data_dir):
    """Yield the production ``(version_no, run_id)`` as of each request's ``received_at``."""

    def read_charge_model_rows(table):
        return [
            row
            for row in read_table_rows(data_dir, table)
            if row["model_name"] == "charge_model"
        ]

    run_by_version = {
        version["version_no"]: version["run_id"]
        for version in read_charge_model_rows("model_versions")
    }
    changes = sorted(
        read_charge_model_rows("alias_changes"),
        key=lambda change: (change["changed_at"], change["change_id"]),
    )
    for received_at in requests.received_at:
        history = [
            c["version_no"]
            for c in changes
            if c["alias_name"] == "production" and c["changed_at"] <= received_at
        ]
        yield (
            (history[-1], run_by_version[history[-1]])
            if history and history[-1] in run_by_version
            else (None, None)
        )


@parametrize_queries(serving.stream_predict_model_reload)
def test_uses_production_version_as_of_request_time(rows, data_dir, requests):
    scores = {
        model["run_id"]: score(model, requests)
        for model in read_table_rows(data_dir, "stored_models")
    }
    expected = []
    for request, (version_no, run_id) in zip(
        requests.itertuples(), get_production_versions(requests, data_dir), strict=True
    ):
        charge = scores[run_id][request.Index] if run_id in scores else None
        response = {
            "version_no": version_no,
            "http_status": 503 if charge is None else 200,
            "predicted_charge": charge,
        }
        expected.append({"request_id": request.request_id, **response})
    assert_same_rows(rows, expected)


@parametrize_queries(serving.stream_serving_log)
def test_serving_log_records_every_request_with_response_and_attributions(
    rows, data_dir, requests
):
    requests_by_id = {
        str(request["request_id"]): request
        for request in read_table_rows(data_dir, "predict_requests")
    }
    assert sorted(row["prediction_id"] for row in rows) == sorted(requests_by_id)
    versions = list(get_production_versions(requests, data_dir))
    index_by_id = dict(zip(map(str, requests.request_id), requests.index))
    models = [
        model
        for model in read_table_rows(data_dir, "stored_models")
        if model["run_id"] in dict(versions).values()
    ]
    outputs_by_run = {
        model["run_id"]: pd.DataFrame(shapley_values(model, requests)).assign(
            base_value=score(model, requests)
        )
        for model in models
    }
    for row in rows:
        request, index = requests_by_id[row["prediction_id"]], index_by_id.get(
            row.pop("prediction_id")
        )
        expected = dict.fromkeys(row) | {
            name: request[name] for name in ("broker_id", "logged_at")
        }
        expected |= {"served_at": request["received_at"], "http_status": 422}
        if index is not None:
            body, (version_no, run_id) = (
                json.loads(request["request_body"]),
                versions[index],
            )
            inputs = {
                name: body[name].lower() if name in CATEGORIES else float(body[name])
                for name in INPUTS
            }
            row["input_features"] = json.loads(row["input_features"])
            expected |= {"http_status": 503, "inputs": inputs, "input_features": inputs}
            if run_id in outputs_by_run:
                charge, *impacts = (
                    pytest.approx(value, abs=1e-6)
                    for value in outputs_by_run[run_id].iloc[index]
                )
                expected |= {
                    "http_status": 200,
                    "model_name": "charge_model",
                    "model_version": str(version_no),
                }
                expected |= {
                    "predicted_charge": charge,
                    "latency_ms": abs(row["latency_ms"]),
                }
                expected["feature_importance"] = [
                    {"feature": f, "impact": i} for f, i in zip(FEATURES, impacts)
                ]
        assert row == expected
