"""Incremental ingestion of delivered CSV files."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from ratewright.functions.sql import is_in, literal
from ratewright.operators.deliveries import PASSED, parse_files, verdicts_of_lines
from ratewright.operators.encoding import encode_valid_records
from ratewright.operators.frames import project
from ratewright.schema import FEATURE_SCHEMA, TABLE_SCHEMAS
from ratewright.session import cached, run_concurrently
from ratewright.sources.csv_files import is_table, read_deliveries
from ratewright.sources.location import Location
from ratewright.sources.outputs import AppendTable, format_sequence_number
from ratewright.sources.tables import stream_files
from ratewright.streaming.job import StreamJob
from ratewright.streaming.state import IncrementalAggregate

_FILES_PER_BATCH = 10_000

_VALIDATION_RESULT_SCHEMA = "file_id bigint, verdict string, absent_columns string, missing_values bigint, bad_categories bigint"
_QUARANTINE_SCHEMA = f"{_VALIDATION_RESULT_SCHEMA}, file_path string, delivered_at timestamp_ntz, csv_text string"
_RECORD_SCHEMA = f"file_id bigint, row_no int, {FEATURE_SCHEMA}, charges double"
_CURRENT_FILE_SCHEMA = (
    "file_path string, file struct<delivered_at timestamp_ntz, file_id bigint>"
)


class FileIngestion(StreamJob):
    """Maintains the encoded records of the latest valid file delivered to each path.

    Records are stored by file as they are parsed, and are visible only while a second table marks that file as current
    for its path. That table is updated last, so a path's rows are replaced atomically without rewriting any data.
    """

    def __init__(self, files: DataFrame, folder: Location) -> None:
        super().__init__(files, folder)
        self.verdicts = AppendTable(folder / "verdicts", _VALIDATION_RESULT_SCHEMA)
        self.quarantine = AppendTable(folder / "quarantine", _QUARANTINE_SCHEMA)
        self._records = AppendTable(folder / "records", _RECORD_SCHEMA)
        self._current = IncrementalAggregate(
            folder / "current_files",
            _CURRENT_FILE_SCHEMA,
            {"file": "max(file)"},
            fold_every=20,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(parse_files(batch).lines) as lines_df:
            validation_df, _ = run_concurrently(
                self.spark,
                lambda: self.verdicts.append(verdicts_of_lines(lines_df), batch_id),
                lambda: self._records.append(
                    encode_valid_records(lines_df, "file_id", "row_no"), batch_id
                ),
            )
        valid_df = batch.join(
            validation_df.filter(f"verdict = {literal(PASSED)}"), "file_id"
        )
        rejected_df = batch.join(
            validation_df.filter(f"verdict <> {literal(PASSED)}"), "file_id"
        )
        self.quarantine.append(rejected_df, batch_id)
        self._current.add(
            project(valid_df, "file_path", file="struct(delivered_at, file_id)"),
            batch_id,
        )

    def result(self) -> DataFrame:
        current_files_df = project(self._current.read(), file_id="file.file_id")
        return self._records.read().join(current_files_df, "file_id", "left_semi")


class FolderIngestion(FileIngestion):
    """Ingests a directory of CSV files that may be modified in place.

    Spark's file source tracks files by path and would miss such updates. Instead, each trigger lists the directory and
    reads the files whose combination of path, modification time and size has no validation result yet.
    """

    def __init__(self, landing_dir: Location, folder: Location) -> None:
        trigger_df = folder.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        super().__init__(trigger_df, folder)
        self._landing = landing_dir.require()

    def _unseen(self) -> list[int]:
        new_files_df = (
            read_deliveries(self._landing)
            .select("file_id")
            .join(self.verdicts.read(), "file_id", "left_anti")
        )
        return [row.file_id for row in new_files_df.limit(_FILES_PER_BATCH).collect()]

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Write each batch's file manifest first. The batch is committed once its last table is written.
        for file_batch_id in count(len(self._current.folder.children())):
            manifest = (
                self.folder
                / "listings"
                / f"{format_sequence_number(file_batch_id)}.json"
            )
            if not manifest.exists():
                if not (new_file_ids := self._unseen()):
                    return
                manifest.publish_json(new_file_ids)
            self.process(
                read_deliveries(self._landing).filter(
                    is_in("file_id", manifest.read_json())
                ),
                file_batch_id,
            )


def create_file_ingestion_job(source: Location, folder: Location) -> FileIngestion:
    """Create the ingestion job for a ``source_files`` table or a directory of CSV files."""
    if is_table(source):
        return FileIngestion(
            stream_files(source, TABLE_SCHEMAS["source_files"]), folder
        )
    return FolderIngestion(source, folder)
