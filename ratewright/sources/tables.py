"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewright.schema import ID, RECORD_COLUMNS, TABLE_SCHEMAS
from ratewright.sources.location import Location

# By default, Spark ignores late files whose modification time is over a week older than that of the newest file.
STREAM_OPTIONS = {"maxFilesPerTrigger": "10000", "maxFileAge": "36500d"}


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the location of ``<name>.parquet`` in ``data_dir``, which may be a single file or a directory."""
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(spark, data_dir, name).path
    )


def stream_files(table: Location, schema: str) -> DataFrame:
    """Read a Parquet table as a file stream. A backlog is split across multiple micro-batches."""
    # The file source requires a directory or a glob, so pass a single file as a glob that matches it.
    source = table.parent / f"{{{table.name}}}" if table.require().is_file() else table
    return (
        table.spark.readStream.schema(schema)
        .options(**STREAM_OPTIONS)
        .parquet(source.path)
    )


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from ``data_dir`` with its declared schema."""
    return stream_files(table_location(spark, data_dir, name), TABLE_SCHEMAS[name])


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Validate that ``df`` contains all of ``columns`` and return it. Extra columns are allowed."""
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise ValueError(f"required columns are absent: {', '.join(missing_columns)}")
    return df


def read_policies(source: Location, *extra_required_columns: str) -> DataFrame:
    """Read policy records with their stored schema, so a missing column raises an error instead of reading as null."""
    return require_columns(
        source.spark.read.parquet(source.path),
        (ID, *extra_required_columns, *RECORD_COLUMNS),
    )


def initial_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_policies(table_location(spark, data_dir, "initial_policies"))


def holdout_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_policies(
        table_location(spark, data_dir, "holdout_policies"), "batch_no"
    )


@cache
def parsed_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def to_arrow_table(rows: Iterable[Mapping[str, Any]], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(parsed_schema(schema)))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients. Keys not in ``schema`` are ignored."""
    return spark.createDataFrame(to_arrow_table(rows, schema), parsed_schema(schema))
