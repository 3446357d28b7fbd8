"""Check the physical plan properties that keep jobs fast on large tables."""

import re
from unittest.mock import Mock

import pytest

from ratewright.models.explaining import with_explanation
from ratewright.operators.deliveries import parse_files
from ratewright.queries import feedback, ingestion, quality, serving
from ratewright.queries.inputs import load_registry, sound_holdout
from ratewright.session import get_checkpoint_dir, unless_configured
from ratewright.sources.csv_files import read_deliveries
from ratewright.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def extract_scanned_columns(plan_text):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan_text)
    ]


def test_reports_use_column_pruning_and_predicate_pushdown(spark, awkward, plan):
    plan_text = plan(serving.risk_tier_by_bmi_band(spark, awkward))
    assert extract_scanned_columns(plan_text) == [
        {"prediction_id", "http_status", "predicted_charge", "inputs", "bmi"}
    ]
    assert "EqualTo(http_status,200)" in plan_text


def test_outlier_filter_is_pushed_down_to_scan(spark, awkward, plan):
    plan_text = plan(quality.iqr_outlier_records(spark, awkward))
    assert re.search(r"PushedFilters: .*GreaterThan\(charges", plan_text)
    assert "Exchange" not in plan_text


@pytest.mark.parametrize(
    ("family", "needs_python"), [("lasso", False), ("random_forest", True)]
)
def test_explanations_avoid_shuffle_and_use_python_udf_only_for_trees(
    spark, awkward, plan, family, needs_python
):
    plan_text = plan(
        with_explanation(
            sound_holdout(spark, awkward),
            load_registry(spark, awkward).latest_model(family),
        )
    )
    assert ("ArrowEvalPython" in plan_text) == needs_python
    assert "Exchange" not in plan_text


def test_request_bodies_and_csv_lines_are_parsed_once(spark, awkward, plan):
    assert (
        plan(ingestion.encode_requests(spark, awkward).filter("is_valid")).count(
            "regexp_replace("
        )
        == 1
    )
    lines_df = parse_files(read_table(spark, awkward, "source_files")).lines
    assert plan(lines_df).count("regexp_extract_all(concat(line#") == 1


@pytest.mark.parametrize(
    "query", [feedback.feedback_reconciliation, feedback.feedback_coverage]
)
def test_feedback_joins_calls_on_salted_key(spark, awkward, plan, query):
    [join_keys] = re.findall(r"Left keys .*", plan(query(spark, awkward)))
    assert "_salt" in join_keys


def test_file_id_filter_prunes_other_files(spark, tmp_path, folder):
    (tmp_path / "wanted.csv").write_text("a")
    (tmp_path / "too_large.csv").write_text("b" * 100)
    with unless_configured(spark, {"spark.sql.sources.binaryFile.maxLength": "10"}):
        file_id = (
            read_deliveries(folder)
            .select("file_id", "file_path")
            .sort("file_path")
            .collect()[-1]
            .file_id
        )
        assert [
            row.csv_text
            for row in read_deliveries(folder)
            .filter(f"file_id IN ({file_id}, 0)")
            .collect()
        ] == ["a"]


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
