"""Queries on delivered CSV files and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.records import IS_COMPLETE
from ratewright.operators.deliveries import (
    fingerprint_batches,
    detect_file_changes,
    records_of_lines,
    verdicts_of_lines,
)
from ratewright.operators.frames import project
from ratewright.plans.sourcing import parse_deliveries, split_source
from ratewright.plans.workspace import Workspace
from ratewright.session import new_scratch_location
from ratewright.sources.csv_files import deliveries_location, read_deliveries
from ratewright.sources.tables import holdout_policies
from ratewright.streaming.files import create_file_ingestion_job


def read_policy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the delivered files into a typed record, matching columns by header name."""
    records = records_of_lines(
        parse_deliveries(deliveries_location(spark, data_dir)).lines
    )
    return Workspace.scratch(spark).output("records").write(records)


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file, rejecting those with missing columns, missing values or unknown categories."""
    validation_results = verdicts_of_lines(
        parse_deliveries(deliveries_location(spark, data_dir)).lines
    )
    return Workspace.scratch(spark).output("file_validation").write(validation_results)


def split_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 20% of the delivered rows as holdout data, and keep the rest as initial data."""
    lines = split_source(
        deliveries_location(spark, data_dir), new_scratch_location(spark, "split")
    )
    return project(
        lines,
        "file_id",
        "row_no",
        has_missing=f"NOT {IS_COMPLETE}",
        destination="destination",
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they arrive, and return the encoded records of the latest valid delivery for each path."""
    return create_file_ingestion_job(
        deliveries_location(spark, data_dir), new_scratch_location(spark, "stream")
    ).catch_up()


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's MD5 checksum and size, and whether the content at its path changed."""
    return detect_file_changes(read_deliveries(deliveries_location(spark, data_dir)))


def delivery_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent hash of each broker's holdout batch, which also identifies duplicate batches."""
    return fingerprint_batches(holdout_policies(spark, data_dir))
