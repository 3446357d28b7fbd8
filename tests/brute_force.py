"""Brute-force reference implementations of the model computations, run on in-memory tables."""

import math
from itertools import product

import numpy as np
import pandas as pd

from ratewright.queries import inputs_sql
from tests.helpers import run_sql

FEATURES = inputs_sql.FEATURE_NAMES


def query_to_pandas(data_dir, statement):
    return pd.DataFrame(run_sql(data_dir, statement))


def processed(data_dir):
    """Return the preprocessed initial records with their ``split`` and ``fold_no`` columns."""
    fold_expr = "('0x' || md5('42|' || record_id)[:8])::BIGINT % 5"
    return query_to_pandas(
        data_dir,
        f"WITH {inputs_sql.SPLIT_CTE} SELECT *, {fold_expr} AS fold_no FROM divided",
    )


def compute_charge_iqr_bounds(data_dir):
    q1, q3 = processed(data_dir).charges.quantile([0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def load_train_test_split(data_dir):
    records = processed(data_dir)
    return records[records.split == "train"], records[records.split == "test"]


def sound_holdout(data_dir):
    return query_to_pandas(
        data_dir,
        f"WITH {inputs_sql.VALID_HOLDOUT_CTE} FROM sound_holdout ORDER BY md5('0|' || record_id)",
    )


def production_model(data_dir):
    """Return the stored production model with its ``version_no`` and recorded ``rmse``."""
    ctes = f"{inputs_sql.PRODUCTION_CTE}, {inputs_sql.LATEST_METRICS_CTE}"
    return run_sql(
        data_dir,
        f"WITH {ctes} FROM production_model LEFT JOIN recorded_rmse USING (run_id)",
    )[0]


def latest_model(data_dir, family):
    return run_sql(
        data_dir,
        f"FROM stored_models WHERE model_family = '{family}' ORDER BY saved_at, run_id",
    )[-1]


def standardise_features(model, records):
    return (records[FEATURES].to_numpy(float) - model["centers"]) / model["scales"]


def fit(records, ridge=0.0, lasso=0.0):
    """Fit a linear model by least squares, or by proximal gradient descent when ``lasso`` is set."""
    x = records[FEATURES].to_numpy(float)
    y = records.charges.to_numpy()
    has_variance = np.ptp(x, axis=0) > 0
    model = {
        "centers": x.mean(axis=0),
        "scales": np.where(has_variance, x.std(axis=0), 1),
        "intercept": y.mean(),
        "nodes": [],
    }
    z = standardise_features(model, records) * has_variance
    penalty = math.sqrt(ridge) * np.eye(8)
    weights = np.linalg.lstsq(
        np.vstack([z, penalty]), np.append(y - y.mean(), np.zeros(8)), rcond=1e-9
    )[0]
    gram = z.T @ z / len(y)
    target_cov = z.T @ (y - y.mean()) / len(y)
    for _ in range(5000 if lasso else 0):
        updated_weights = weights - (gram @ weights - target_cov) / 8
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - lasso / 8, 0
        )
    return {**model, "weights": weights}


def get_coefficient_rows(model):
    coefficients = zip(
        ["intercept", *FEATURES], [model["intercept"], *model["weights"]], strict=True
    )
    return [{"term": term, "coefficient": value} for term, value in coefficients]


def score(model, records, feature_mask=(True,) * 8):
    """Return the expected prediction given only the features selected by ``feature_mask``."""
    z = standardise_features(model, records)
    nodes = {(node["tree_no"], node["node_no"]): node for node in model["nodes"]}

    def evaluate_node(node):
        if node.get("feature_no") is None:
            return node["leaf_value"]
        left, right = (
            nodes[node["tree_no"], node[side]] for side in ("left_no", "right_no")
        )
        if feature_mask[node["feature_no"]]:
            return np.where(
                z[:, node["feature_no"]] <= node["threshold"],
                evaluate_node(left),
                evaluate_node(right),
            )
        return (
            left["cover"] * evaluate_node(left) + right["cover"] * evaluate_node(right)
        ) / node["cover"]

    tree_scores = sum(
        evaluate_node(node) for node in nodes.values() if node["node_no"] == 0
    )
    return model["intercept"] + (z * feature_mask) @ model["weights"] + tree_scores


def shapley_values(model, records):
    """Compute ``base_value`` and exact Shapley values from the expected predictions of all 256 coalitions."""
    coalition_values = {
        mask: score(model, records, mask) for mask in product((False, True), repeat=8)
    }
    impacts = {
        f"impact_{feature}": sum(
            (coalition_values[(*mask[:i], True, *mask[i + 1 :])] - value_without)
            / (8 * math.comb(7, sum(mask)))
            for mask, value_without in coalition_values.items()
            if not mask[i]
        )
        for i, feature in enumerate(FEATURES)
    }
    return {"base_value": coalition_values[(False,) * 8], **impacts}


def errors(predictions, records):
    residuals = np.asarray(predictions) - records.charges.to_numpy()
    r2 = 1 - np.mean(residuals**2) / records.charges.var(ddof=0)
    return {
        "rmse": np.sqrt(np.mean(residuals**2)),
        "mae": np.mean(np.abs(residuals)),
        "r2": r2,
    }


def compute_error_metrics(model, records):
    return errors(score(model, records), records)


def psi(baseline, current):
    baseline_counts, bin_edges = np.histogram(baseline, bins=10)
    current_counts, _ = np.histogram(
        pd.Series(current, dtype=float).dropna(), bins=bin_edges
    )
    expected, actual = (
        np.maximum(counts, 0.001) / np.maximum(counts, 0.001).sum()
        for counts in (baseline_counts, current_counts)
    )
    return float(sum((actual - expected) * np.log(actual / expected)))


def max_psi(baseline, current):
    return max(psi(baseline[feature], current[feature]) for feature in FEATURES)
