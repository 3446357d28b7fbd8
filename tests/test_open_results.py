"""Check invariants of queries with no fixed expected output: rank error bounds, split sizes and hash equality."""

import math

import pandas as pd
import pytest

from ratewright.queries import baselines, files, files_sql, inputs_sql, quality, serving
from ratewright.schema import RECORD_COLUMNS
from tests import brute_force
from tests.helpers import assert_same_rows, parametrize_queries, run_sql


def assert_within_rank_error(values, estimate, probability, relative_error):
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - relative_error) * len(
        values
    ) - 1
    assert values.min() <= estimate <= values.max()


@pytest.fixture
def sound(data_dir):
    return brute_force.query_to_pandas(
        data_dir, f"WITH {inputs_sql.VALID_INITIAL_CTE} FROM sound_initial"
    )


@parametrize_queries(quality.approx_iqr_fences)
def test_approx_iqr_fences(rows, sound):
    assert sorted(row["column_name"] for row in rows) == ["bmi", "charges"]
    for row in pd.DataFrame(rows).itertuples():
        values = sound[row.column_name]
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert_within_rank_error(values, row.q1, 0.25, 0.001)
        assert_within_rank_error(values, row.q3, 0.75, 0.001)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert (row.records, row.outliers) == (
            len(values),
            (~values.between(row.lower_fence, row.upper_fence)).sum(),
        )


@parametrize_queries(baselines.approx_baselines_by_broker)
def test_approx_baselines_by_broker(rows, sound):
    by_broker = sound.groupby("broker_id")
    assert (
        len(rows)
        == len({(row["broker_id"], row["feature"]) for row in rows})
        == 8 * len(by_broker)
    )
    for row in rows:
        values = by_broker.get_group(row["broker_id"])[row["feature"]]
        expected = [
            len(values),
            values.mean(),
            values.std() if len(values) > 1 else None,
            values.min(),
            values.max(),
        ]
        assert [
            row[name] for name in ("count", "mean", "std", "min", "max")
        ] == pytest.approx(expected)
        assert row["p25"] <= row["p50"] <= row["p75"]
        for name, probability in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            assert_within_rank_error(values, row[name], probability, 0.01)


@parametrize_queries(serving.approx_latency_percentiles)
def test_approx_latency_percentiles(rows, data_dir):
    latency_sql = "SELECT served_at::DATE AS day, latency_ms FROM calls WHERE http_status = 200 AND isfinite(latency_ms)"
    latency_by_day = (
        brute_force.query_to_pandas(
            data_dir, f"WITH {inputs_sql.CALLS_CTE} {latency_sql}"
        )
        .groupby("day")
        .latency_ms
    )
    assert len(rows) == len(latency_by_day)
    for row in pd.DataFrame(rows).itertuples():
        values = latency_by_day.get_group(row.served_on)
        assert (row.calls, row.max_ms) == (len(values), values.max())
        for estimate, probability in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert_within_rank_error(values, estimate, probability, 0.002)


@parametrize_queries(files.split_source_files)
def test_source_split_preserves_all_lines_and_holds_out_20_percent(rows, data_dir):
    complete_file_ids = {
        row["file_id"]
        for row in run_sql(data_dir, files_sql.FILE_VALIDATION_RESULTS)
        if not row["absent_columns"]
    }
    expected = [
        {
            "file_id": line["file_id"],
            "row_no": line["row_no"],
            "has_missing": any(line[c] is None for c in RECORD_COLUMNS),
        }
        for line in run_sql(data_dir, files_sql.CSV_RECORDS)
        if line["file_id"] in complete_file_ids
    ]
    destinations = [row.pop("destination") for row in rows]
    assert_same_rows(rows, expected)
    assert (
        destinations.count("holdout")
        == math.ceil(len(rows) / 5)
        == len(rows) - destinations.count("initial")
    )


@parametrize_queries(files.delivery_fingerprints)
def test_fingerprints_detect_duplicate_deliveries(rows, data_dir):
    assert all(row.pop("fingerprint") for row in rows)
    assert_same_rows(rows, run_sql(data_dir, files_sql.DUPLICATE_DELIVERIES))
