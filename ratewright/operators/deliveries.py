"""Parsing, validation and fingerprinting of delivered CSV files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from ratewright.functions.csv_fields import (
    clean_line,
    parse_field,
    split_fields,
    split_lines,
    unquote_field,
)
from ratewright.functions.hashing import content_hash, row_hash
from ratewright.functions.records import get_checks_by_name
from ratewright.functions.sql import case_when, literal, total
from ratewright.operators.frames import aggregate, project, project_once
from ratewright.operators.joins import lookup_join
from ratewright.operators.ordering import with_previous_row
from ratewright.schema import RECORD_COLUMNS, RECORD_TYPES
from ratewright.session import materialize, ensure_parallelism

PASSED = "passed"

_FILE_COLUMNS = ("file_id", "file_path", "absent_columns")
# Maps each record column to the helper column that holds its index in the header, or -1 if it is absent.
_POSITION_COLUMNS = {column: f"_{column}_at" for column in RECORD_COLUMNS}


def _with_column_positions(
    files: DataFrame, header: str, *passthrough: str
) -> DataFrame:
    """Select the ``passthrough`` columns, each record column's index in the ``header`` line, and ``absent_columns``."""
    names = f"coalesce(transform({split_fields(header)}, name -> {unquote_field('name')}), array())"
    positions = {
        pos: f"int(array_position(names, {literal(column)})) - 1"
        for column, pos in _POSITION_COLUMNS.items()
    }
    absent = (
        f"IF({pos} < 0, {literal(column)}, NULL)"
        for column, pos in _POSITION_COLUMNS.items()
    )
    with_positions = project_once(
        project(files, *passthrough, names=names), *passthrough, **positions
    )
    return project(
        with_positions, "*", absent_columns=f"concat_ws(',', {', '.join(absent)})"
    )


def _with_parsed_values(lines: DataFrame) -> DataFrame:
    metadata = [*_FILE_COLUMNS, *_POSITION_COLUMNS.values(), "row_no"]
    split = project(lines, *metadata, fields=split_fields("line"))
    raw = project(
        split,
        *metadata,
        **{
            column: unquote_field(f"get(fields, {pos})")
            for column, pos in _POSITION_COLUMNS.items()
        },
    )
    return project(
        raw,
        *metadata,
        **{
            column: parse_field(column, dtype) for column, dtype in RECORD_TYPES.items()
        },
    )


class ParsedFiles(NamedTuple):
    """Parsed CSV files. Both DataFrames have ``file_id``, ``file_path`` and the header's ``absent_columns``.

    ``headers`` has one row per file. ``lines`` has each data line's 1-based ``row_no`` and seven values, null if
    missing. It also has placeholder rows with a null ``row_no`` so that every file is represented.
    """

    headers: DataFrame
    lines: DataFrame


def parse_files(files: DataFrame) -> ParsedFiles:
    """Parse files whose entire contents are in the ``csv_text`` column."""
    split = project(
        ensure_parallelism(files), "file_id", "file_path", lines=split_lines("csv_text")
    )
    with_header = _with_column_positions(split, "get(lines, 0)", *split.columns)
    lines = with_header.selectExpr(
        "*", "posexplode_outer(slice(lines, 2, size(lines))) AS (place, line)"
    )
    return ParsedFiles(
        with_header.select(*_FILE_COLUMNS),
        _with_parsed_values(project(lines, "*", row_no="place + 1")),
    )


def parse_blocks(text: DataFrame) -> ParsedFiles:
    """Parse files that are read in blocks.

    An initial scan counts the lines per block. Each block's row offset and file header are then joined to its lines
    without shuffling them. The job fails if a later scan partitions the files differently.
    """
    cleaned = project(
        text, "file_id", "file_path", "block", line=clean_line("value")
    ).filter("line <> ''")
    lines = project(cleaned, "*", line_id="monotonically_increasing_id()")
    keys = ["file_id", "file_path", "block"]
    window = "OVER (PARTITION BY file_id ORDER BY block)"
    blocks = aggregate(
        lines, *keys, n="count(*)", first_id="min(line_id)", top="min_by(line, line_id)"
    )
    with_offsets = project(
        blocks, "*", before=f"sum(n) {window} - n", header=f"first(top) {window}"
    )
    block_metadata = materialize(
        _with_column_positions(with_offsets, "header", *keys, "n", "first_id", "before")
    )
    joined = lookup_join(
        lines, block_metadata.drop("file_path"), ["file_id", "block"], "line_id", "left"
    )
    error = "raise_error('the files were cut differently on a second scan; set spark.sql.files.minPartitionNum')"
    exprs = {
        "row_no": "int(nullif(line_id - first_id + before, 0))",
        "absent_columns": "absent_columns",
    }
    guarded = {
        name: f"IF(line_id - first_id BETWEEN 0 AND n - 1, {expr}, {error})"
        for name, expr in exprs.items()
    }
    numbered = project(
        joined, "file_id", "file_path", "line", *_POSITION_COLUMNS.values(), **guarded
    )
    return ParsedFiles(
        block_metadata.filter("before = 0").select(*_FILE_COLUMNS),
        _with_parsed_values(numbered),
    )


def records_of_lines(lines: DataFrame) -> DataFrame:
    """Return one typed record per parsed data line, with its ``file_id`` and ``row_no``."""
    return project(
        lines.filter("row_no IS NOT NULL"), "file_id", "row_no", *RECORD_COLUMNS
    )


def verdicts_of_lines(lines: DataFrame) -> DataFrame:
    """Validate parsed lines and return each file's failure counts and ``verdict``: a rejection reason or 'passed'."""

    def count_failures(check_name: str) -> str:
        failures = total(
            f"int({_POSITION_COLUMNS[check.column]} >= 0 AND {check.fails})"
            for check in get_checks_by_name(check_name)
        )
        return f"sum(IF(row_no IS NULL, 0, {failures}))"

    failure_counts = {
        "missing_values": count_failures("missing"),
        "out_of_range": count_failures("range"),
        "bad_categories": count_failures("category"),
    }
    summary = aggregate(
        lines, "file_id", "absent_columns", row_count="count(row_no)", **failure_counts
    )
    rejection_rules = {
        "absent_columns <> ''": "'absent_columns'",
        "missing_values > 0": "'missing_values'",
        "bad_categories > 0": "'bad_categories'",
    }
    verdict = case_when(rejection_rules.items(), otherwise=literal(PASSED))
    return project(
        summary,
        "file_id",
        "row_count",
        "absent_columns",
        *failure_counts,
        verdict=verdict,
    )


def detect_file_changes(files: DataFrame) -> DataFrame:
    """Return each file's MD5, size and status (new, changed or unchanged) relative to its path's previous delivery."""
    digests = project(
        files,
        "file_id",
        "file_path",
        "delivered_at",
        md5="md5(csv_text)",
        size="octet_length(csv_text)",
    )
    with_previous = with_previous_row(
        materialize(digests), ["file_path"], ["delivered_at", "file_id"], "md5"
    )
    change = case_when(
        [("previous IS NULL", "'new'"), ("previous.md5 <=> md5", "'unchanged'")],
        "'changed'",
    )
    return project(
        with_previous, "file_id", "md5", size_bytes="bigint(size)", change=change
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each file with the same path and contents as an earlier one."""
    digests = materialize(
        project(
            files, "file_id", "file_path", "delivered_at", text="sha2(csv_text, 256)"
        )
    )
    first_deliveries = aggregate(
        digests,
        "file_path",
        "text",
        file_id="min(struct(delivered_at, file_id)).file_id",
    )
    return digests.join(first_deliveries, "file_id", "left_anti").select("file_id")


def fingerprint_batches(records: DataFrame) -> DataFrame:
    """Compute each batch's content hash and link duplicates to the broker's earliest batch with the same content."""
    hashed = project(
        records, "broker_id", "batch_no", row_hash=row_hash(RECORD_COLUMNS)
    )
    batches = aggregate(
        hashed,
        "broker_id",
        "batch_no",
        row_count="count(*)",
        fingerprint=content_hash("row_hash"),
    )
    first_batch_no = "min(batch_no) OVER (PARTITION BY broker_id, fingerprint)"
    return project(
        batches,
        "*",
        same_as_batch=f"IF({first_batch_no} < batch_no, {first_batch_no}, NULL)",
    )
