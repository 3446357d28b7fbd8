"""Policy record fields, model features and schemas for all input tables."""

ID = "record_id"
TARGET = "charges"
PREDICTION = "predicted_charge"

# Policy record column types, and the ranges and categories allowed by validation.
RECORD_TYPES = {
    "age": "int",
    "sex": "string",
    "bmi": "double",
    "children": "int",
    "smoker": "string",
    "region": "string",
    "charges": "double",
}
RANGES = {
    "age": (18, 100),
    "bmi": (10, 60),
    "children": (0, 10),
    "charges": (0, 200000),
}
CATEGORIES = {
    "sex": ("male", "female"),
    "smoker": ("yes", "no"),
    "region": ("northeast", "northwest", "southeast", "southwest"),
}

RECORD_COLUMNS = tuple(RECORD_TYPES)
INPUTS = RECORD_COLUMNS[:-1]
CAPPED_COLUMNS = ("bmi", TARGET)

REGION_FEATURES = {f"region_{region}": region for region in CATEGORIES["region"][1:]}
FEATURES = (*INPUTS[:-1], *REGION_FEATURES)
FEATURE_TYPES = {
    feature: "double" if feature == "bmi" else "int" for feature in FEATURES
}
INDICATORS = ("sex", "smoker", *REGION_FEATURES)
IMPACTS = tuple(f"impact_{feature}" for feature in FEATURES)

# HTTP status codes for prediction calls.
ANSWERED = 200
REJECTED = 422
FAILED = 500
NO_MODEL = 503

RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_TYPES.items())
INPUT_SCHEMA = ", ".join(f"{name} {RECORD_TYPES[name]}" for name in INPUTS)
FEATURE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())
IMPACT_SCHEMA = ", ".join(f"{name} double" for name in IMPACTS)
NODE_SCHEMA = (
    "tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int, "
    "leaf_value double, cover double"
)

TABLE_SCHEMAS = {
    "initial_policies": f"record_id bigint, broker_id bigint, {RECORD_SCHEMA}",
    "holdout_policies": f"record_id bigint, broker_id bigint, batch_no int, {RECORD_SCHEMA}",
    "source_files": (
        "file_id bigint, broker_id bigint, file_path string, delivered_at timestamp_ntz, csv_text string"
    ),
    "predict_requests": (
        "request_id bigint, broker_id bigint, received_at timestamp_ntz, logged_at timestamp_ntz, "
        "request_body string"
    ),
    "serving_log": (
        "prediction_id string, broker_id bigint, served_at timestamp_ntz, logged_at timestamp_ntz, "
        "http_status int, model_name string, model_version string, latency_ms double, "
        f"predicted_charge double, inputs struct<{INPUT_SCHEMA}>, "
        "feature_importance array<struct<feature string, impact double>>"
    ),
    "feedback_posts": (
        "post_id bigint, received_at timestamp_ntz, prediction_id string, actual_charge double, "
        "predicted_charge double, input_features string"
    ),
    "training_runs": (
        "run_id string, model_name string, model_family string, started_at timestamp_ntz, "
        "run_status string, params_json string, git_commit string, dataset_hash string, baselines_json string"
    ),
    "run_metrics": "run_id string, metric_name string, metric_value double, logged_at timestamp_ntz",
    "model_versions": "model_name string, version_no bigint, run_id string, created_at timestamp_ntz",
    "alias_changes": (
        "change_id bigint, model_name string, alias_name string, version_no bigint, changed_at timestamp_ntz"
    ),
    "stored_models": (
        "run_id string, model_family string, saved_at timestamp_ntz, intercept double, "
        "centers array<double>, scales array<double>, weights array<double>, "
        f"nodes array<struct<{NODE_SCHEMA}>>"
    ),
}
