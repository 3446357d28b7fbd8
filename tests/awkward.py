"""Small test tables covering edge cases. All data is synthetic, including the malformed CSV and JSON."""

import json
import random
from datetime import datetime, timedelta

from ratewright.schema import (
    CATEGORIES,
    FEATURES,
    INPUTS,
    RECORD_COLUMNS,
    TABLE_SCHEMAS,
)
from tests.helpers import append_table_file

NAN, INF = float("nan"), float("inf")
START_TIME = datetime(2025, 3, 1)
CSV_HEADER = ",".join(RECORD_COLUMNS)
VALID_CSV_LINE = "30,male,25.5,1,no,northeast,1000.5"
VALID_REQUEST_BODY = {
    "age": 47,
    "sex": "female",
    "bmi": 23.75,
    "children": 3,
    "smoker": "no",
    "region": "southwest",
}
LINE_ITEM_SCHEMA = (
    "l_orderkey bigint, l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
    "_weight double, l_shipdate timestamp_ntz"
)

INVALID_FIELD_OVERRIDES = [
    *({column: None} for column in RECORD_COLUMNS),
    *(
        {column: value}
        for column in ("bmi", "charges")
        for value in (NAN, INF, -INF, -5.0, 0.0, 250000.0)
    ),
    *({"sex": value} for value in ("Male", " male", "", "x" * 3000)),
    *(
        {"region": value}
        for value in (
            "NorthEast",
            "",
            "central",
            "Ｓouthwest",
            "\U0001f5fa",
            "southeast\xa0",
        )
    ),
    *({"age": value} for value in (17, 18, 100, 101)),
    {"children": -1},
    {"children": 11, "smoker": "YES", "bmi": NAN},
    dict.fromkeys(RECORD_COLUMNS),
]

CSV_TEXTS = [
    f"{CSV_HEADER}\n{VALID_CSV_LINE}\n{VALID_CSV_LINE}\n",
    f"\N{BYTE ORDER MARK}{CSV_HEADER}\r\n\r\n{VALID_CSV_LINE}\r\n\n{VALID_CSV_LINE}",
    f"\n\n{CSV_HEADER}\n{VALID_CSV_LINE},surplus,fields\n",
    '"region",note,charges,age,sex,bmi,children,smoker,age\n"southwest","a, ""b""",1e3,"35.0",female, 30 ,+2,yes,99\n',
    f"{CSV_HEADER}\n17,male,61,11,no,northeast,-1\n",
    f'{CSV_HEADER}\n35.5,NA,abc,3000000000,"null",None,1e999\n,,,,,,\n30,male\n \n1d,"",.5,0x1,n/a,nan,inf\n',
    f'{CSV_HEADER}\n30,Male,25,1, no,"sud, ""ouest""",5\n',
    "age,sex,BMI,children,smoker\n30,male,25,1,no\n30,,25,1,maybe\n",
    f"{CSV_HEADER}\n",
    CSV_HEADER,
    "\N{BYTE ORDER MARK}",
    "",
    None,
]


def body(**members):
    """Build a JSON request body, overriding the given members with raw JSON text. None omits a member."""
    json_values = {
        name: json.dumps(value) for name, value in VALID_REQUEST_BODY.items()
    } | members
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}'
            for name, text in json_values.items()
            if text is not None
        )
        + "}"
    )


EDGE_CASE_NUMBERS = [
    '"52"',
    '" 52.0 "',
    "52.0",
    "5.2e1",
    '"+52"',
    "52.5",
    "5",
    "100",
    "101",
    "1e30",
    "1e999",
    '"1e999"',
    "-0.5",
]
EDGE_CASE_VALUES = [
    "null",
    "true",
    '""',
    '"abc"',
    "[1]",
    '{"a": 1}',
    '"52\\n"',
    '"NaN"',
    "NaN",
    "052",
    None,
]
EDGE_CASE_BODIES = [
    *(
        body(**{name: text})
        for name in ("age", "bmi")
        for text in EDGE_CASE_NUMBERS + EDGE_CASE_VALUES
    ),
    *(
        body(sex=text)
        for text in ['"FEMALE"', '"\\u006dale"', '" male"', "1", *EDGE_CASE_VALUES]
    ),
    body(
        children="0",
        smoker='"Yes"',
        region='"SouthWest"',
        note='{"age": [1, {"a": null}], "s": "}],\\""}',
    ),
    body(age=None, Age="35"),
    body(age="7", sex="7", bmi=None, children="1.5", region='"mars"'),
    f" \n{body()}\t",
    body() + " x",
    body() + body(),
    f"{body()},{body()}",
    body()[:-1] + ",}",
    body()[:-9],
    body().replace('"', "'"),
    f"[{body()}]",
    json.dumps(body()),
    *("{}", "[]", "null", "7", "", " ", None),
]


def generate_policy(rng, age_shift=0):
    record = {column: rng.choice(allowed) for column, allowed in CATEGORIES.items()}
    record |= {
        "age": rng.randint(18, 64) + age_shift,
        "bmi": round(rng.gauss(30, 6), 1),
        "children": rng.randint(0, 4),
    }
    smoker_surcharge = (record["smoker"] == "yes") * (
        8000 + 15000 * (record["bmi"] > 30)
    )
    return {
        **record,
        "charges": round(
            250 * record["age"] + smoker_surcharge + rng.expovariate(1 / 1500), 2
        ),
    }


def generate_policies(rng, count, age_shift=0):
    """Generate ``count`` regular records, one per invalid field override, and five duplicates.

    Broker IDs are skewed: broker 1 has about half of the records, while some brokers have only one.
    """
    records = [generate_policy(rng, age_shift) for _ in range(count)] + [
        generate_policy(rng) | override for override in INVALID_FIELD_OVERRIDES
    ]
    records += records[:5]
    broker_ids = [1, 1, 1, 2, 3]
    return [
        {"broker_id": rng.choice([*broker_ids, rng.randint(4, 90)]), **record}
        for record in records
    ]


def holdout_policies(rng):
    batches = {
        1: generate_policies(rng, 300),
        2: generate_policies(rng, 200, 25),
        4: generate_policies(rng, 300, 8),
        7: generate_policies(rng, 100, 50),
    }
    batches[5] = [record for record in batches[4] if record["broker_id"] == 1][::-1]
    batches[6] = [*batches[5], batches[5][0]]
    batches[9] = [{**generate_policy(rng), "broker_id": 999, "sex": None, "age": 500}]
    return [
        {**record, "batch_no": batch_no}
        for batch_no, records in batches.items()
        for record in records
    ]


def source_files(rng):
    def generate_csv(row_count):
        records = (generate_policy(rng) for _ in range(row_count))
        return "\n".join(
            [
                CSV_HEADER,
                *(
                    ",".join(str(record[name]) for name in RECORD_COLUMNS)
                    for record in records
                ),
            ]
        )

    unique_path_files = [
        (f"own/{index}.csv", text)
        for index, text in enumerate([generate_csv(300), *CSV_TEXTS])
    ]
    shared_path_files = [
        (f"shared/{rng.randint(0, 5)}.csv", rng.choice(CSV_TEXTS)) for _ in range(60)
    ]
    return [
        {
            "broker_id": 1,
            "file_path": path,
            "delivered_at": START_TIME + rng.randint(0, 3) * timedelta(25),
            "csv_text": text,
        }
        for path, text in unique_path_files + shared_path_files
    ]


def generate_timestamp(rng, days=12):
    return START_TIME + timedelta(
        days=rng.randrange(days), seconds=rng.choice([0, 14.999999, 15, 30, 86399.5])
    )


def generate_request_body(rng):
    record = generate_policy(rng)
    return json.dumps({name: record[name] for name in INPUTS})


def predict_requests(rng):
    bodies = [*EDGE_CASE_BODIES, *(generate_request_body(rng) for _ in range(200))]
    requests = [
        {
            "request_id": index,
            "received_at": generate_timestamp(rng),
            "logged_at": START_TIME,
            "request_body": text,
        }
        for index, text in enumerate(bodies)
    ]
    return requests + requests[::7] + requests[-1:] * 100


def serving_log(rng):
    def generate_explanation():
        impacts = [
            0.0,
            2.5,
            -2.5,
            -0.3,
            0.49999999999999994,
            None,
            NAN,
            rng.gauss(0, 900),
            rng.gauss(0, 90),
        ]
        entries = [
            {
                "feature": rng.choice([*FEATURES, "Age", None]),
                "impact": rng.choice(impacts),
            }
            for _ in range(8)
        ]
        failed_explanation = [
            {"feature": "age", "impact": 0.0},
            {"feature": None, "impact": 3.0},
        ]
        return rng.choice(
            [entries, entries, [*entries, None], failed_explanation, [], None]
        )

    calls = [
        {
            "prediction_id": f"p{index}",
            "served_at": generate_timestamp(rng),
            "logged_at": START_TIME,
            "http_status": rng.choice([200] * 9 + [422, 500, 503]),
            "model_name": rng.choice(["charge_model"] * 4 + ["Other_model_x", None]),
            "model_version": rng.choice(["1", "2", "4", "04", "unknown", None]),
            "latency_ms": rng.choice(
                [rng.expovariate(1 / 150)] * 6 + [200.0, 25.0, -1.0, NAN, -INF, None]
            ),
            "predicted_charge": rng.choice(
                [rng.gauss(14000, 9000)] * 14
                + [8000.0, 20000.0, 12344.5, -1200.0, -0.3, 1e7, NAN, INF, None]
            ),
            "inputs": rng.choice(
                [
                    generate_policy(rng),
                    generate_policy(rng),
                    generate_policy(rng) | rng.choice(INVALID_FIELD_OVERRIDES),
                    None,
                ]
            ),
            "feature_importance": generate_explanation(),
        }
        for index in range(400)
    ]
    calls[0] |= {
        "http_status": 200,
        "served_at": START_TIME + timedelta(2),
        "predicted_charge": 9000.0,
    }
    return calls + calls[::9] + calls[:1] * 150


def feedback_posts(rng):
    def generate_charge():
        return rng.choice(
            [round(rng.uniform(0, 30000), 2)] * 40 + [0.0, -1.0, NAN, INF, None]
        )

    payloads = [
        *EDGE_CASE_BODIES,
        '{"note": "a,\\"b\\"\\né"}',
        *(generate_request_body(rng) for _ in range(600)),
    ]
    return [
        {
            "received_at": generate_timestamp(rng, days=rng.choice([12, 30])),
            "prediction_id": rng.choice(
                [f"p{rng.randrange(420)}"] * 16 + ["p0"] * 8 + ["", " p1", "P1", None]
            ),
            "actual_charge": generate_charge(),
            "predicted_charge": generate_charge(),
            "input_features": payload,
        }
        for payload in payloads
    ]


def training_runs(rng):
    params = [
        '{"alpha": 1, "n_estimators": 100.0, "max_depth": 5, "learning_rate": 5e-2}',
        '{"alpha": "1", "n_estimators": 10.5, "max_depth": 3000000000, "learning_rate": true}',
        *(
            '{"alpha": null, "Max_depth": 3}',
            '{"alpha": 0.1',
            '{"alpha": NaN}',
            '[{"alpha": 2}]',
            "{}",
            None,
        ),
    ]
    profiles = [
        '{"age": {"mean": 39.5, "min": 18, "count": 1070.0}, "_meta": {"row_count": 1070, "source": "a.csv"}}',
        '{"a.b c": {"mean": "1", "std": null, "count": 1.5}, "": {}, "n": 3, "s": "{}", "l": [{}], "_x": {"mean": 1}}',
        '{"bmi": {"p25": -1e-3, "Max": 2}, "_meta": {"row_count": "7", "source": 7}}',
        *(
            '{"sex": {"max": 1}, "_meta": 5}',
            '{"age": {"mean": 1}',
            '{"age": {}} x',
            "{}",
            "[]",
            None,
        ),
    ]
    return [
        {
            "run_id": f"r{index}",
            "model_name": rng.choice(
                ["charge_model", "charge_model", "Charge_model", "other", "tied"]
            ),
            "model_family": rng.choice(["lasso", "ridge", "random_forest"]),
            "started_at": START_TIME + timedelta(rng.randint(0, 3)),
            "run_status": rng.choice(["FINISHED"] * 4 + ["FAILED", "RUNNING"]),
            "params_json": params[index % len(params)],
            "dataset_hash": rng.choice(["abc", None]),
            "baselines_json": profiles[index % len(profiles)],
        }
        for index in range(90)
    ]


def run_metrics(rng):
    rmse_by_run = {
        "r1": 5000.0,
        "r2": 0.0,
        "r4": 900000.0,
        "r5": 4000.0,
        "r6": 4000.0,
        "r7": 4000.0,
    }
    names = ["rmse", "rmse", "mae", "r2", "inference_latency_ms", "other"]
    values = [200.0, 201.0, 4000.0, NAN, INF, None]
    metrics = [(run_id, "rmse", value) for run_id, value in rmse_by_run.items()]
    metrics += [
        (f"r{rng.randint(10, 99)}", rng.choice(names), rng.choice(values))
        for _ in range(600)
    ]
    return [
        {
            "run_id": run_id,
            "metric_name": name,
            "metric_value": value,
            "logged_at": START_TIME + timedelta(rng.randint(0, 1)),
        }
        for run_id, name, value in metrics
    ]


def model_versions():
    versions_by_model = {
        "charge_model": {1: "r1", 2: "r2", 4: "r4", 5: "r5", 6: None, 7: "r3"},
        "tied": {1: "r5", 2: "r6", 3: "r7"},
        "other": {1: "r5", 3: "r6", 4: "r1"},
        "unmeasured": {1: "r8", 2: None},
        "unused": {1: "r9"},
    }
    return [
        {
            "model_name": name,
            "version_no": version_no,
            "run_id": run_id,
            "created_at": START_TIME,
        }
        for name, versions in versions_by_model.items()
        for version_no, run_id in versions.items()
    ]


def alias_changes():
    production = {
        "charge_model": [
            (1, 1),
            (2, 1),
            (3, 2),
            (4, None),
            (5, 5),
            (6, 3),
            (7, 6),
            (8, 2),
            (8, 7),
            (9, 4),
            (10, 1),
        ],
        "tied": [(0, 3), (1, 2)],
        "other": [(0, None), (1, 1), (2, 2)],
        "unmeasured": [(0, 1), (1, None), (1, 1)],
        "unregistered": [(0, 1)],
    }
    changes = [
        (name, "production", day, version_no)
        for name, history in production.items()
        for day, version_no in history
    ]
    changes += [("charge_model", "Production", 11, 2), ("unused", "staging", 11, 1)]
    return [
        {
            "model_name": name,
            "alias_name": alias,
            "version_no": version_no,
            "changed_at": START_TIME + timedelta(day),
        }
        for name, alias, day, version_no in changes
    ]


def generate_tree(rng, tree_no, depth, stop=0.2):
    """Generate a decision tree's nodes. Thresholds match values in the data and may contradict ancestor splits."""
    nodes = []

    def build_subtree(remaining_depth):
        node = {"tree_no": tree_no, "node_no": len(nodes)}
        nodes.append(node)
        if remaining_depth == 0 or rng.random() < stop:
            node |= {"leaf_value": rng.gauss(0, 1000), "cover": rng.uniform(1, 50)}
        else:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            node |= {
                "feature_no": rng.randrange(7),
                "threshold": rng.choice([-1.0, -0.5, 0.0, 0.5, 1.0]),
            }
            node |= {
                "left_no": left["node_no"],
                "right_no": right["node_no"],
                "cover": left["cover"] + right["cover"],
            }
        return node

    build_subtree(depth)
    return nodes


def stored_models(rng):
    def generate_model(run_id, family, tree_count=0):
        nodes = [
            node
            for index in range(tree_count)
            for node in generate_tree(rng, 3 * index, depth=4)
        ]
        nodes += (
            generate_tree(rng, 1000, depth=7, stop=0)
            if family == "boosted_trees"
            else []
        )
        weights = [
            0.0 if tree_count or feature == "sex" else rng.gauss(0, 3000)
            for feature in FEATURES
        ]
        scaler = {
            "centers": [40.0, 0.5, 30.0, 1.0, 0.5, 0.0, 0.0, 0.0],
            "scales": [10.0, 0.5, 5.0, 2.0, 0.5, 1.0, 1.0, 1.0],
        }
        fitted_params = {
            "intercept": 12000.0,
            "weights": weights,
            "nodes": rng.sample(nodes, len(nodes)),
            **scaler,
        }
        return {
            "run_id": run_id,
            "model_family": family,
            "saved_at": START_TIME,
            **fitted_params,
        }

    linear_models = [
        generate_model("r2", "lasso"),
        generate_model("r20", "lasso"),
        generate_model("r3", "ridge"),
    ]
    return [
        generate_model("r1", "random_forest", 8),
        generate_model("r4", "boosted_trees", 70),
        *linear_models,
    ]


def generate_line_items(rng):
    dates = [datetime(2000, 6, 30), datetime(2000, 7, 1), datetime(2001, 1, 1), None]
    return [
        {
            "l_quantity": rng.choice(
                [float(rng.randint(1, 50))] * 9 + [None, NAN, INF]
            ),
            "l_extendedprice": rng.random(),
            "l_discount": rng.randint(0, 10) / 100,
            "l_tax": 0.03,
            "_weight": rng.random(),
            "l_shipdate": rng.choice(dates),
        }
        for _ in range(400)
    ]


def add_sequential_ids(id_column, rows):
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows, -3)]


def generate_edge_case_tables():
    """Generate the rows of every table, keyed by table name. Initial and holdout record IDs overlap."""
    rng = random.Random(7)
    return {
        "initial_policies": add_sequential_ids(
            "record_id", generate_policies(rng, 600)
        ),
        "holdout_policies": add_sequential_ids("record_id", holdout_policies(rng)),
        "source_files": add_sequential_ids("file_id", source_files(rng)),
        "predict_requests": predict_requests(rng),
        "serving_log": serving_log(rng),
        "feedback_posts": add_sequential_ids("post_id", feedback_posts(rng)),
        "training_runs": training_runs(rng),
        "run_metrics": run_metrics(rng),
        "model_versions": model_versions(),
        "alias_changes": add_sequential_ids("change_id", alias_changes()),
        "stored_models": stored_models(rng),
        "lineitem": add_sequential_ids("l_orderkey", generate_line_items(rng)),
    }


def write_edge_case_tables(data_dir):
    """Write each edge-case table as two files, with its rows in random order."""
    for table, rows in generate_edge_case_tables().items():
        random.Random(table).shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            append_table_file(
                data_dir,
                table,
                file_rows,
                LINE_ITEM_SCHEMA if table == "lineitem" else None,
            )


def write_empty_tables(data_dir):
    for table, schema in {**TABLE_SCHEMAS, "lineitem": LINE_ITEM_SCHEMA}.items():
        append_table_file(data_dir, table, [], schema)
