"""State tables that store the running aggregates of streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratewright.operators.frames import aggregate, union_all
from ratewright.sources.location import Location
from ratewright.sources.outputs import (
    AppendTable,
    SnapshotStore,
    format_sequence_number,
    read_parquet,
)
from ratewright.sources.tables import parsed_schema, create_small_dataframe


@dataclass(frozen=True)
class IncrementalAggregate:
    """Running aggregates per key across micro-batches. ``merges`` maps each value column to its merge expression.

    Each batch writes only its own partial aggregates, which are merged on read. Every ``fold_every``-th batch
    compacts the earlier parts into its own, so a read never merges more than ``fold_every`` parts.
    """

    folder: Location
    schema: str
    merges: Mapping[str, str]
    fold_every: int = 1

    def merged(self, df: DataFrame) -> DataFrame:
        group_keys = (
            name for name in parsed_schema(self.schema).names if name not in self.merges
        )
        return aggregate(df, *group_keys, **self.merges)

    def parts_through(self, batch_id: int) -> DataFrame:
        """Read the partial aggregates that, once merged, give the running aggregates as of ``batch_id``."""
        if batch_id < 0:
            return create_small_dataframe(self.folder.spark, [], self.schema)
        part_ids = range(batch_id - batch_id % self.fold_every, batch_id + 1)
        return read_parquet(
            self.schema,
            *(self.folder / format_sequence_number(part_id) for part_id in part_ids),
        )

    def after(self, batch_id: int) -> DataFrame:
        parts = self.parts_through(batch_id)
        return self.merged(parts) if batch_id % self.fold_every else parts

    def add(self, df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % self.fold_every == 0:
            df = union_all([df, self.parts_through(batch_id - 1)])
        AppendTable(self.folder, self.schema, pack_every=None).append(
            self.merged(df), batch_id
        )

    def read(self) -> DataFrame:
        latest = SnapshotStore(self.folder).latest()
        return self.after(int(latest.name) if latest else -1)


def sums(*columns: str) -> dict[str, str]:
    """Build a ``merges`` mapping that sums each of the given columns."""
    return {column: f"sum({column})" for column in columns}
