"""Source file parsing and the one-time split into initial and holdout data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ratewright.functions.hashing import random_sort_key
from ratewright.functions.sql import literal
from ratewright.operators.deliveries import (
    ParsedFiles,
    parse_blocks,
    parse_files,
    records_of_lines,
)
from ratewright.operators.frames import project, union_all
from ratewright.operators.sampling import exact_split
from ratewright.plans.training_table import HOLDOUT, INITIAL
from ratewright.schema import ID, RECORD_COLUMNS, RECORD_SCHEMA
from ratewright.session import run_concurrently
from ratewright.sources.csv_files import is_table, read_blocks, read_deliveries
from ratewright.sources.location import Location
from ratewright.sources.outputs import observe_aggregates, read_parquet

log = logging.getLogger(__name__)

SUMMARY_FILE = "summary.json"

# Deliberate overestimate. It only affects the width of the search range for the split boundary.
_BYTES_PER_LINE = 100
_LINE_SCHEMA = f"{ID} bigint, file_id bigint, row_no int, {RECORD_SCHEMA}"


def parse_deliveries(source: Location) -> ParsedFiles:
    """Parse the delivered files from either a table or a folder."""
    return (
        parse_files(read_deliveries(source))
        if is_table(source)
        else parse_blocks(read_blocks(source))
    )


def _write_lines(lines: DataFrame, folder: Location) -> dict[str, int]:
    """Write the initial and holdout tables in one pass. Return row counts per table and null counts per column."""
    count_exprs = {
        name: f"count_if(destination = {literal(name)})" for name in (INITIAL, HOLDOUT)
    }
    observed, observation = observe_aggregates(
        lines,
        **count_exprs,
        **{name: f"count_if({name} IS NULL)" for name in RECORD_COLUMNS},
    )
    with folder.temporary_child("_lines") as temp_dir:
        observed.write.parquet(temp_dir.path, mode="append", partitionBy="destination")
        for name in count_exprs:
            if observation.get[name]:
                (temp_dir / f"destination={name}").rename_to(folder / name)
            else:
                lines.drop("destination").limit(0).write.parquet((folder / name).path)
    return observation.get


def _write_split(
    source: Location,
    folder: Location,
    holdout_fraction: float,
    seed: int,
    batch_no: int,
) -> None:
    headers, lines = parse_deliveries(source)
    records = records_of_lines(lines.filter("absent_columns = ''")).selectExpr(
        f"xxhash64(file_id, row_no) AS {ID}", "*"
    )
    # Sampling needs only file_id and row_no, so each line's values are parsed once, at write time.
    sort_key = random_sort_key(seed, "file_id", "row_no")
    split = exact_split(
        records, sort_key, holdout_fraction, about=source.size() // _BYTES_PER_LINE
    )
    with_destination = project(
        records,
        "*",
        destination=f"IF({split.is_test}, {literal(HOLDOUT)}, {literal(INITIAL)})",
    )
    with_batch_no = project(
        with_destination,
        "*",
        batch_no=f"IF(destination = {literal(HOLDOUT)}, {literal(batch_no)}, NULL)",
    )
    rejected_files, observation = observe_aggregates(
        headers.filter("absent_columns <> ''"), refused_files="count(*)"
    )
    counts, _ = run_concurrently(
        folder.spark,
        lambda: _write_lines(with_batch_no, folder),
        lambda: rejected_files.write.parquet((folder / "refused_files").path),
    )
    if observation.get["refused_files"]:
        log.warning(
            "%(refused_files)d files lack a required column and are listed in refused_files",
            observation.get,
        )
    if null_counts := {
        column: counts[column] for column in RECORD_COLUMNS if counts[column]
    }:
        log.warning("missing values per column: %s", null_counts)
    (folder / SUMMARY_FILE).write_json(
        {
            INITIAL: counts[INITIAL],
            HOLDOUT: counts[HOLDOUT],
            **observation.get,
            "missing": null_counts,
        }
    )


def split_source(
    source: Location,
    output: Location,
    holdout_fraction: float = 0.2,
    seed: int = 42,
    batch_no: int = 1,
) -> DataFrame:
    """Split the rows of the delivered files into ``initial`` and ``holdout`` tables under ``output``.

    Both tables are published atomically. An existing split is never overwritten, because models were trained on it.
    Holdout rows are assigned to batch ``batch_no``. Returns all rows of the split with a ``destination`` column.
    """
    if (output / SUMMARY_FILE).exists():
        log.info("%s already holds a split, which is kept", output.path)
    elif output.exists():
        raise FileExistsError(
            f"{output.path} exists but holds no split; name a new folder"
        )
    else:
        with output.staged() as staging_dir:
            _write_split(source, staging_dir, holdout_fraction, seed, batch_no)
    splits = {
        name: read_parquet(_LINE_SCHEMA, output / name) for name in (INITIAL, HOLDOUT)
    }
    return union_all(
        project(lines, "*", destination=literal(name)) for name, lines in splits.items()
    )
