"""Test training queries against in-memory reference fits, and tree models by their held-out accuracy."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from ratewright.queries import lifecycle, training
from ratewright.schema import IMPACTS
from tests import brute_force
from tests.brute_force import get_coefficient_rows, errors, fit, compute_error_metrics
from tests.helpers import assert_same_rows, parametrize_queries, read_table_rows


@pytest.fixture
def sets(data_dir):
    return brute_force.load_train_test_split(data_dir)


def sizes(train, test):
    return {"train_rows": len(train), "test_rows": len(test)}


def align_to_records(result, records):
    """Return the query result in the order of ``records``, asserting that record IDs and charges match."""
    result_pdf = pd.DataFrame(result).set_index("record_id")
    assert sorted(result_pdf.index) == sorted(records.record_id)
    result_pdf = result_pdf.loc[records.record_id]
    np.testing.assert_allclose(result_pdf.charges, records.charges)
    return result_pdf


@pytest.mark.parametrize(
    ("query", "ridge"),
    [(training.train_linear_regression, 0), (training.train_ridge, 1)],
)
def test_least_squares_and_ridge_match_reference(rows, sets, ridge):
    assert_same_rows(rows, get_coefficient_rows(fit(sets[0], ridge=ridge)), 1e-7)


@parametrize_queries(training.train_active_model)
def test_active_model_matches_reference_lasso_and_scaler(rows, sets):
    model = fit(sets[0], lasso=1)
    scaler = zip([None, *model["centers"]], [None, *model["scales"]], strict=True)
    expected = [
        {**term, "center": c, "scale": s}
        for term, (c, s) in zip(get_coefficient_rows(model), scaler, strict=True)
    ]
    assert_same_rows(rows, expected, 1e-7)


@parametrize_queries(training.lasso_alpha_sweep)
def test_lasso_sweep(rows, sets):
    models = {alpha: fit(sets[0], lasso=alpha) for alpha in training.LASSO_ALPHAS}
    expected = [
        {
            "alpha": alpha,
            "nonzero_weights": int((np.abs(model["weights"]) > 0.001).sum()),
            "weight_norm": np.abs(model["weights"]).sum(),
            "train_rmse": compute_error_metrics(model, sets[0])["rmse"],
            "test_rmse": compute_error_metrics(model, sets[1])["rmse"],
        }
        for alpha, model in models.items()
    ]
    assert_same_rows(rows, expected, 1e-7)


@parametrize_queries(training.cross_validate_lasso)
def test_lasso_cross_validation(rows, data_dir):
    records = brute_force.processed(data_dir)
    expected = []
    for fold_no, test in records.groupby("fold_no"):
        train = records.drop(test.index)
        expected.append(
            {
                "fold_no": fold_no,
                **sizes(train, test),
                **compute_error_metrics(fit(train, lasso=1), test),
            }
        )
    assert_same_rows(rows, expected, 1e-7)


@parametrize_queries(training.train_model_per_broker)
def test_trains_one_ridge_model_per_broker(rows, data_dir):
    expected = [
        {"broker_id": broker_id, **term, "records": len(records)}
        for broker_id, records in brute_force.processed(data_dir).groupby("broker_id")
        for term in get_coefficient_rows(fit(records, ridge=1))
    ]
    assert_same_rows(rows, expected, 1e-6)


@parametrize_queries(training.stream_refit_ridge)
def test_streaming_ridge_matches_full_refit(rows, data_dir):
    records = pd.concat(
        [brute_force.processed(data_dir), brute_force.sound_holdout(data_dir)]
    )
    expected = [
        {**term, "records": len(records)}
        for term in get_coefficient_rows(fit(records, ridge=1))
    ]
    assert_same_rows(rows, expected, 1e-7)


@parametrize_queries(training.train_random_forest, training.train_boosted_trees)
def test_tree_models_outperform_least_squares(rows, sets, query):
    train, test = sets
    predicted = align_to_records(rows, test).predicted_charge
    assert (
        errors(predicted, test)["rmse"]
        < compute_error_metrics(fit(train), test)["rmse"]
    )
    if query is training.train_random_forest:
        assert predicted.between(train.charges.min(), train.charges.max()).all()


@parametrize_queries(training.compare_model_families)
@pytest.mark.parametrize("data_dir", ["larger"], indirect=True)
def test_tree_models_outperform_least_squares_by_20_percent_on_large_dataset(rows):
    rmse = {row["model_family"]: row["rmse"] for row in rows}
    assert rows[0]["train_rows"] >= 20_000
    assert (
        max(rmse["random_forest"], rmse["boosted_trees"])
        <= 0.8 * rmse["linear_regression"]
    )


@parametrize_queries(training.cross_validate_boosted_trees)
def test_out_of_fold_boosting_outperforms_least_squares(rows, data_dir):
    records = brute_force.processed(data_dir).sort_values("fold_no")
    rows = align_to_records(rows, records)
    linear_predictions = [
        brute_force.score(fit(records.drop(test.index)), test)
        for _, test in records.groupby("fold_no")
    ]
    assert list(rows.fold_no) == list(records.fold_no)
    assert (
        errors(rows.predicted_charge, records)["rmse"]
        < errors(np.concatenate(linear_predictions), records)["rmse"]
    )


@parametrize_queries(training.train_and_explain_forest)
def test_forest_attributions_are_additive_and_identify_top_features(rows, sets):
    rows = align_to_records(rows, sets[1])
    impacts = rows[list(IMPACTS)]
    np.testing.assert_allclose(
        rows.base_value + impacts.sum(axis=1), rows.predicted_charge
    )
    assert list(rows.base_value.unique()) == [
        pytest.approx(sets[0].charges.mean(), rel=0.02)
    ]
    assert set(impacts.abs().mean().nlargest(3).index) == {
        "impact_smoker",
        "impact_age",
        "impact_bmi",
    }


@parametrize_queries(training.compare_model_families)
def test_model_family_comparison(rows, sets):
    rows = {row["model_family"]: row for row in rows}
    for family, penalty in {
        "linear_regression": {},
        "ridge": {"ridge": 1},
        "lasso": {"lasso": 1},
    }.items():
        expected = {
            **sizes(*sets),
            **compute_error_metrics(fit(sets[0], **penalty), sets[1]),
        }
        assert {name: rows[family][name] for name in expected} == pytest.approx(
            expected
        )
    assert [
        row["rmse_rank"] for row in sorted(rows.values(), key=lambda row: row["rmse"])
    ] == [1, 2, 3, 4, 5]
    assert {rows["random_forest"]["rmse_rank"], rows["boosted_trees"]["rmse_rank"]} == {
        1,
        2,
    }


@parametrize_queries(lifecycle.run_all_training_stages)
def test_training_pipeline_registers_next_version(rows, data_dir, sets):
    versions = [
        row["version_no"]
        for row in read_table_rows(data_dir, "model_versions")
        if row["model_name"] == "charge_model"
    ]
    identifiers = {
        "model_name": "charge_model",
        "version_no": max(versions) + 1,
        "model_family": "lasso",
    }
    [row] = rows
    assert row.pop("run_id")
    assert_same_rows(
        [row],
        [
            {
                **identifiers,
                **sizes(*sets),
                **compute_error_metrics(fit(sets[0], lasso=1), sets[1]),
            }
        ],
        1e-7,
    )


@parametrize_queries(lifecycle.retrain_after_merge)
def test_retrains_on_merged_table(rows, data_dir):
    merged = pd.concat(
        [brute_force.processed(data_dir), brute_force.sound_holdout(data_dir)]
    )
    merged["draw"] = [
        hashlib.md5(f"42|{record_id}".encode()).hexdigest()
        for record_id in merged.record_id
    ]
    merged, test_size = merged.sort_values("draw", kind="stable"), math.ceil(
        len(merged) / 5
    )
    train = merged[test_size:]
    test = merged[:test_size]
    new_metrics, prod_metrics = (
        compute_error_metrics(model, test)
        for model in (fit(train, lasso=1), brute_force.production_model(data_dir))
    )
    comparison = {
        "production_rmse": prod_metrics["rmse"],
        "improved": bool(new_metrics["rmse"] < prod_metrics["rmse"]),
    }
    expected = {
        **sizes(train, test),
        "rmse": new_metrics["rmse"],
        "mae": new_metrics["mae"],
        **comparison,
    }
    assert_same_rows(rows, [expected], 1e-7)
