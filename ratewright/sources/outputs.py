"""Immutable outputs, written atomically as plain Parquet directories and JSON files."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewright.sources.location import Location
from ratewright.sources.tables import (
    STREAM_OPTIONS,
    to_arrow_table,
    parsed_schema,
    create_small_dataframe,
)

_COMPACTED_FILE_BYTES = 2**27


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_sequence_number(number: int) -> str:
    """Zero-pad a sequence number so that output names sort in numeric order."""
    return f"{number:010d}"


def read_parquet(schema: StructType | str, *locations: Location) -> DataFrame:
    return (
        locations[0]
        .spark.read.schema(schema)
        .parquet(*(location.path for location in locations))
    )


def publish(df: DataFrame, target: Location) -> DataFrame:
    """Atomically write ``df`` to a new location and return the written table."""
    with target.staged() as staging_location:
        df.write.parquet(staging_location.path)
    return read_parquet(df.schema, target)


def publish_rows(
    rows: Iterable[Mapping[str, Any]], schema: str, target: Location
) -> None:
    """Atomically write a few rows as a Parquet table in a new location."""
    buffer = io.BytesIO()
    pq.write_table(to_arrow_table(rows, schema), buffer)
    with target.staged() as staging_location:
        (staging_location / "rows.parquet").write_bytes(buffer.getvalue())


def observe_aggregates(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``aggregates`` during the next action on ``df``, avoiding an extra scan."""
    observation = Observation()
    columns = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return df.observe(observation, *columns), observation


@dataclass(frozen=True)
class SnapshotStore:
    """An output stored as numbered full snapshots in a directory. The latest snapshot is the current one."""

    folder: Location

    def latest(self) -> Location | None:
        snapshots = self.folder.children()
        return snapshots[-1] if snapshots else None

    def current(self) -> Location:
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return latest

    def upcoming(self, suffix: str = "") -> Location:
        latest = self.latest()
        next_version = int(latest.name.partition(".")[0]) + 1 if latest else 0
        return self.folder / f"{format_sequence_number(next_version)}{suffix}"

    def write(self, df: DataFrame) -> DataFrame:
        return publish(df, self.upcoming())

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet(self.current().path)

    def write_document(self, document: Any) -> None:
        self.upcoming(".json").publish_json(document)

    def read_document(self) -> Any:
        return self.current().read_json()


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of named parts. Appends are idempotent: reusing an existing part name is a no-op.

    A stream writes many small, sequentially numbered parts. Every ``pack_every`` parts, they are compacted into a few
    large files under ``_packs``, which readers use instead. The default is hourly for 15-second micro-batches.
    A retention policy may delete the original parts once they are compacted and downstream streams have read them.
    """

    folder: Location
    schema: str
    pack_every: int | None = 240

    @property
    def _packs(self) -> Location:
        return self.folder / "_packs"

    def _part(self, part: int | str) -> Location:
        return self.folder / (
            format_sequence_number(part) if isinstance(part, int) else part
        )

    def append(
        self, df: DataFrame, part: int | str, series: int | None = None
    ) -> DataFrame:
        """Append ``df``, selecting only the columns in the table schema, and return the stored part.

        Numbered parts may be grouped into consecutive ``series``, which can be read separately.
        """
        target = self._part(
            part
            if series is None
            else f"{format_sequence_number(series)}-{format_sequence_number(part)}"
        )
        if not target.exists():
            with target.staged() as staging_location:
                df.selectExpr(*parsed_schema(self.schema).names).write.parquet(
                    staging_location.path
                )
        if (
            self.pack_every
            and isinstance(part, int)
            and (part + 1) % self.pack_every == 0
        ):
            self._pack()
        return read_parquet(self.schema, target)

    def _parts_after(self, compacted: list[Location]) -> list[Location]:
        return [
            part
            for part in self.folder.children()
            if not compacted or part.name > compacted[-1].name
        ]

    def _pack(self) -> None:
        """Compact the remaining parts of each series, naming the output after its last part."""
        uncompacted = self._parts_after(self._packs.children())
        for _, series in groupby(
            uncompacted, lambda part: part.name.rpartition("-")[0]
        ):
            parts = list(series)
            num_files = math.ceil(
                sum(part.size() for part in parts) / _COMPACTED_FILE_BYTES
            )
            publish(self._read(parts).coalesce(num_files), self._packs / parts[-1].name)

    def append_rows(self, rows: Iterable[Mapping[str, Any]], part: int | str) -> None:
        """Append a few rows directly from the driver, without running a Spark job."""
        if not self._part(part).exists():
            publish_rows(rows, self.schema, self._part(part))

    def _read(self, parts: list[Location]) -> DataFrame:
        return (
            read_parquet(self.schema, *parts)
            if parts
            else create_small_dataframe(self.folder.spark, [], self.schema)
        )

    def read(self, min_series: int | None = None) -> DataFrame:
        """Read the whole table, or only the series numbered ``min_series`` and above."""
        compacted = self._packs.children()
        parts = [*compacted, *self._parts_after(compacted)]
        return self._read(
            [
                part
                for part in parts
                if min_series is None or part.name >= format_sequence_number(min_series)
            ]
        )

    def read_stream(self) -> DataFrame:
        """Stream the numbered parts as they are committed."""
        reader = self.folder.spark.readStream.schema(self.schema).options(
            **STREAM_OPTIONS
        )
        return reader.parquet((self.folder / "[0-9]*").path)

    def last_part(self) -> DataFrame:
        return self._read(self.folder.children()[-1:])
