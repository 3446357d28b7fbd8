"""Check request body and CSV parsing against Python's standard library. All test data is synthetic."""

import csv
import io
import json
import random
import re

from ratewright.functions.json_values import is_object
from ratewright.operators.deliveries import (
    parse_files,
    records_of_lines,
    verdicts_of_lines,
)
from ratewright.operators.encoding import encode
from ratewright.operators.frames import replace_columns
from ratewright.operators.profiles import parse_profile_documents
from ratewright.operators.requests import encode_request_bodies, find_rejected_fields
from ratewright.plans.sourcing import parse_deliveries
from ratewright.schema import CATEGORIES, FEATURES, INPUTS, RANGES, RECORD_SCHEMA
from ratewright.sources.location import Location
from ratewright.sources.tables import create_small_dataframe
from tests.awkward import (
    VALID_REQUEST_BODY,
    CSV_TEXTS,
    CSV_HEADER,
    VALID_CSV_LINE,
    EDGE_CASE_BODIES,
    body,
    generate_policy,
)
from tests.helpers import assert_same_rows, collect_rows


def create_texts_df(spark, texts, schema="id bigint, text string"):
    return spark.createDataFrame(list(enumerate(texts)), schema)


def parse_whole_file_lines(spark, texts):
    files_df = create_texts_df(spark, texts).selectExpr(
        "id AS file_id", "'' AS file_path", "text AS csv_text"
    )
    return parse_files(files_df).lines


def strict_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def get_expected_rejection_reason(payload, field):
    if field not in payload:
        return "missing"
    value = payload[field]
    if field in CATEGORIES:
        if not isinstance(value, str):
            return "wrong_type"
        return None if value.lower() in CATEGORIES[field] else "not_allowed"
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *", value
    ):
        value = float(value)
    if type(value) not in (int, float) or (field != "bmi" and value % 1 > 0):
        return "wrong_type"
    return None if RANGES[field][0] <= value <= RANGES[field][1] else "out_of_range"


def corrupt_text(rng, text):
    for _ in range(rng.randint(1, 2)):
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", *'{}[]",:\\ \n\t\0.-+0159eEnMé/'])
            + text[offset + rng.randint(0, 2) :]
        )
    return text


def test_rejection_reasons_for_corrupted_bodies_match_strict_parser(spark):
    rng = random.Random(0)
    seed_bodies = [body()] * 60 + [text for text in EDGE_CASE_BODIES if text]
    texts = EDGE_CASE_BODIES + [
        corrupt_text(rng, rng.choice(seed_bodies)) for _ in range(20000)
    ]
    payloads = list(map(strict_object, texts))
    expected = set()
    for index, payload in enumerate(payloads):
        reasons = {"body": "malformed"}
        if payload is not None:
            reasons = {
                field: get_expected_rejection_reason(payload, field) for field in INPUTS
            }
        expected |= {
            (texts[index], field, reason) for field, reason in reasons.items() if reason
        }
    df = create_texts_df(spark, texts)
    assert set(find_rejected_fields(df, "text").drop("id").collect()) == expected
    is_object_by_text = dict(df.selectExpr("text", is_object("text")).collect())
    assert is_object_by_text == {
        text: payload is not None for text, payload in zip(texts, payloads, strict=True)
    }


def test_request_encoding_matches_record_encoding(spark):
    rng = random.Random(0)
    records = [
        {**generate_policy(rng), "bmi": 30.25, "id": record_id}
        for record_id in range(60)
    ]
    formatters = [lambda value: value, lambda value: str(value).upper()]
    texts = [
        json.dumps({name: rng.choice(formatters)(record[name]) for name in INPUTS})
        for record in records
    ]
    expected_df = encode(
        create_small_dataframe(spark, records, f"id bigint, {RECORD_SCHEMA}"), "id"
    ).drop("charges")
    assert_same_rows(
        collect_rows(
            encode_request_bodies(create_texts_df(spark, texts), "text", "id").drop(
                "is_valid"
            )
        ),
        collect_rows(expected_df),
    )


def test_bodies_with_duplicate_keys_or_large_extra_fields_are_valid(spark):
    extra_fields = {f"extra_{index}": index for index in range(20000)}
    texts = [
        body()[:-1] + ', "age": 47}',
        body(x='{"a": 1, "a": 2}'),
        body(x=json.dumps("é\n" * 10**5)),
        json.dumps(VALID_REQUEST_BODY | extra_fields),
    ]
    encoded = (
        encode_request_bodies(create_texts_df(spark, texts), "text")
        .select(*FEATURES)
        .collect()
    )
    assert encoded == [(47, 1, 23.75, 3, 0, 0, 0, 1)] * len(texts)


def test_validation_handles_oversized_keys_and_values(spark):
    expected = {
        body(note="7" * 1200): [],
        body(**{"k" * 60_000: "1"}): [],
        body(bmi="23." + "7" * 1200, age=f'"{"0" * 1200}47"'): [],
        body(age="7" * 1200): [("age", "out_of_range")],
        body(sex=f'"{"x" * 1200}"'): [("sex", "not_allowed")],
        body(note="0" + "7" * 1200): [("body", "malformed")],
        body(note=f'"{"x" * 1200}\\q"'): [("body", "malformed")],
    }
    rejections = find_rejected_fields(
        create_texts_df(spark, expected), "text"
    ).collect()
    assert [
        [row[2:] for row in rejections if row.text == text] for text in expected
    ] == list(expected.values())


def generate_nested_json(rng, depth, innermost="1"):
    wrappers = rng.choices(
        [
            ("[", "]"),
            ('{"a]":', "}"),
            ("[0,{},", ',"}"]'),
            ('{"b":[],"c": ', ' ,"d":2}'),
        ],
        k=depth,
    )
    return (
        "".join(prefix for prefix, _ in wrappers)
        + innermost
        + "".join(suffix for _, suffix in reversed(wrappers))
    )


def test_validation_is_independent_of_nesting_depth(spark):
    rng = random.Random(0)
    expected = {
        body(note=generate_nested_json(rng, depth)): []
        for depth in (449, 450, 451, 899, 900, 1100, 50_000)
    }
    expected |= {
        body(
            a=generate_nested_json(rng, 1400),
            b=generate_nested_json(rng, 1000),
            age="17",
        ): [("age", "out_of_range")],
        body(sex=generate_nested_json(rng, 1100)): [("sex", "wrong_type")],
        body(note=generate_nested_json(rng, 1100, "01")): [("body", "malformed")],
        body(note=generate_nested_json(rng, 1100, "[}")): [("body", "malformed")],
        body(note=generate_nested_json(rng, 449, "[1] [2]")): [("body", "malformed")],
        body(note=generate_nested_json(rng, 1100)) + ",{}": [("body", "malformed")],
        "\f" + body(note=generate_nested_json(rng, 1100)): [("body", "malformed")],
    }
    rejections = find_rejected_fields(
        create_texts_df(spark, expected), "text"
    ).collect()
    assert [
        [row[2:] for row in rejections if row.text == text] for text in expected
    ] == list(expected.values())


def test_malformed_json_is_detected_at_any_depth(spark):
    rng = random.Random(0)
    texts = [
        corrupt_text(rng, body(note=generate_nested_json(rng, 1100)))
        for _ in range(400)
    ]
    expected = [strict_object(text) is not None for text in texts]
    assert dict(
        create_texts_df(spark, texts).selectExpr("id", is_object("text")).collect()
    ) == dict(enumerate(expected))
    assert 10 < sum(expected) < 390


def test_parses_profile_document_with_oversized_values(spark):
    feature_name = "long" * 300
    document = f'{{"{feature_name}": {{"min": 1, "note": {generate_nested_json(random.Random(0), 1100)}}}, "n": {"7" * 1200}}}'
    runs_df = create_texts_df(spark, [document], "run_id bigint, baselines_json string")
    assert parse_profile_documents(runs_df).select("feature", "min").collect() == [
        (feature_name, 1)
    ]


def test_profile_keys_are_deduplicated(spark):
    document = '{"age": {"min": 1}, "age": {"min": 1}, "bmi": {"min": 2, "min": 2}, "n": 3, "l": [{"min": 4}], "s": "{}"}'
    runs_df = create_texts_df(spark, [document], "run_id bigint, baselines_json string")
    assert sorted(
        parse_profile_documents(runs_df).select("feature", "min").collect()
    ) == [("age", 1), ("bmi", 2)]


def test_csv_round_trip_for_any_column_order_quoting_and_line_ending(spark):
    rng, texts, expected = random.Random(0), [], []
    for file_id in range(200):
        records = [
            generate_policy(rng)
            | {"region": "".join(rng.choices("a,\"\\ é'", k=rng.randint(1, 5)))}
            for _ in range(5)
        ]
        buffer = io.StringIO()
        csv_options = {
            "quoting": rng.randrange(3),
            "lineterminator": rng.choice(["\n", "\r\n"]),
        }
        writer = csv.DictWriter(
            buffer,
            rng.sample([*records[0], "a,b"], 8),
            restval='"' * rng.choice([0, 20000]),
            **csv_options,
        )
        writer.writeheader()
        writer.writerows(records)
        texts.append(buffer.getvalue())
        expected += [
            {"file_id": file_id, "row_no": row_no, **record}
            for row_no, record in enumerate(records, 1)
        ]
    assert_same_rows(
        collect_rows(records_of_lines(parse_whole_file_lines(spark, texts))), expected
    )


def test_partitioned_file_reads_match_whole_file_reads(spark, tmp_path):
    texts = [text for text in CSV_TEXTS if text and "age" in text]
    texts.append(
        "\r\n".join(
            [
                "",
                CSV_HEADER,
                *(
                    f"{VALID_CSV_LINE}{index}" if index % 9 else ""
                    for index in range(500)
                ),
            ]
        )
    )
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = parse_deliveries(Location(session, str(tmp_path))).lines
    assert len(lines_df.inputFiles()) == len(
        texts
    ), "the lines are read from the files, not from a copy"
    rekeyed_df = replace_columns(
        lines_df, {"file_id": "bigint(regexp_extract(file_path, '([0-9]+).csv'))"}
    )
    for transform in (records_of_lines, verdicts_of_lines):
        assert_same_rows(
            collect_rows(transform(rekeyed_df)),
            collect_rows(transform(parse_whole_file_lines(spark, texts))),
        )
