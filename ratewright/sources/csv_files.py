"""Read delivered CSV files from a directory or from the ``source_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewright.schema import TABLE_SCHEMAS
from ratewright.sources.location import Location
from ratewright.sources.tables import table_location

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_LISTING_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
# file_id is stable across runs, but changes when the file at a given path is modified.
_FILE_METADATA_COLUMNS = (
    "xxhash64(_metadata.file_path, _metadata.file_modification_time, _metadata.file_size) AS file_id",
    "_metadata.file_path AS file_path",
)


def deliveries_location(spark: SparkSession, data_dir: str) -> Location:
    """Return the location of the ``source_files`` table, falling back to the CSV directory of the same name."""
    table = table_location(spark, data_dir, "source_files")
    return table if table.exists() else table.parent / "source_files"


def is_table(source: Location) -> bool:
    """Return whether the source is a ``source_files`` table (one row per file) rather than a directory of files."""
    return source.name.endswith(".parquet")


def read_deliveries(source: Location) -> DataFrame:
    """Read files with the ``source_files`` schema. Each file is loaded as a single value, so it must be under 2 GB.

    For a directory, a filter on ``file_id`` is pushed down to the file listing, so other files are not opened.
    """
    spark = source.require().spark
    if is_table(source):
        return spark.read.schema(TABLE_SCHEMAS["source_files"]).parquet(source.path)
    return spark.read.load(
        source.path, "binaryFile", _BINARY_FILE_SCHEMA, **_FILE_LISTING_OPTIONS
    ).selectExpr(
        *_FILE_METADATA_COLUMNS,
        "bigint(NULL) AS broker_id",
        "convert_timezone(current_timezone(), 'UTC', modificationTime) AS delivered_at",
        "string(content) AS csv_text",
    )


def read_blocks(folder: Location) -> DataFrame:
    """Read files of any size as one ``value`` per line, with the offset of the line's input split as ``block``."""
    lines_df = folder.require().spark.read.text(
        folder.path, lineSep="\n", **_FILE_LISTING_OPTIONS
    )
    return lines_df.selectExpr(
        *_FILE_METADATA_COLUMNS, "_metadata.file_block_start AS block", "value"
    )
