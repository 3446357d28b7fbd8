"""The persisted training table, seeded with the initial data and extended by incremental batch merges."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from ratewright.functions.hashing import content_hash, document_hash, row_hash
from ratewright.functions.sql import is_in, literal
from ratewright.operators.frames import aggregate, collect_summary, project, union_all
from ratewright.schema import ID
from ratewright.sources.location import Location
from ratewright.sources.outputs import (
    SnapshotStore,
    observe_aggregates,
    publish,
    read_parquet,
    utc_now,
)

INITIAL = "initial"
HOLDOUT = "holdout"
FEEDBACK = "feedback"


class ConflictingRecordsError(ValueError):
    """Raised when a batch is redelivered with different values for an existing record."""


class MergeResult(NamedTuple):
    """Table row counts excluding and including the merged batches. A retried merge reports the same counts."""

    rows_before: int
    rows_after: int


@dataclass(frozen=True)
class TrainingTable:
    """A table of immutable Parquet parts, tracked by versioned manifests.

    A merge writes only new records. Changes become visible to readers atomically when their manifest is published.
    """

    folder: Location

    @property
    def _manifests(self) -> SnapshotStore:
        return SnapshotStore(self.folder / "manifests")

    def manifest(self) -> dict[str, Any]:
        return self._manifests.read_document()

    @property
    def rows(self) -> int:
        return self.manifest()["rows_after"]

    @property
    def content_hash(self) -> str:
        """Hash of the table's content, stable across re-ingestion of the same records."""
        return document_hash(
            sorted(
                (part["origin"], part["content"]) for part in self.manifest()["parts"]
            )
        )

    def read(self) -> DataFrame:
        """Read all records with an ``origin`` column. Columns missing from a part are filled with nulls."""
        return union_all(map(self._read_part, self.manifest()["parts"]))

    def _read_part(self, part: dict[str, Any]) -> DataFrame:
        records = read_parquet(
            StructType.fromJson(part["schema"]), self.folder / "parts" / part["name"]
        )
        return records.selectExpr(f"{literal(part['origin'])} AS origin", "*")

    def _write_part(self, records: DataFrame, origin: str) -> dict[str, Any]:
        name = uuid.uuid4().hex
        hashed = project(records, "*", _hash=row_hash(records.columns))
        observed, observation = observe_aggregates(
            hashed, rows="count(*)", content=content_hash("_hash")
        )
        publish(observed.drop("_hash"), self.folder / "parts" / name)
        return {
            "name": name,
            "origin": origin,
            **observation.get,
            "schema": records.schema.jsonValue(),
        }

    @staticmethod
    def _commit(
        manifest_path: Location, parts: list[dict[str, Any]], rows_before: int
    ) -> int:
        row_counts = {
            "rows_before": rows_before,
            "rows_after": sum(part["rows"] for part in parts),
        }
        manifest_path.publish_json(
            {"written_at": utc_now().isoformat(), **row_counts, "parts": parts}
        )
        return row_counts["rows_after"]

    def replace(self, records: DataFrame) -> None:
        """Overwrite the table with ``records`` as its initial data."""
        part = self._write_part(project(records, "*", batch_no="int(NULL)"), INITIAL)
        self._commit(self._manifests.upcoming(".json"), [{**part, "batches": []}], 0)

    def merge(self, records: DataFrame, origin: str = HOLDOUT) -> MergeResult:
        """Append the ``records`` that have not already been merged from this ``origin``.

        Batches are identified by ``batch_no`` and content hash, so a retry does not scan the table. If an existing
        ``batch_no`` arrives with different content, it is compared record by record: new ids are appended, and an
        existing id with different values raises ``ConflictingRecordsError``.
        """
        manifest_path = self._manifests.upcoming(".json")
        manifest = self.manifest()
        origin_parts = [part for part in manifest["parts"] if part["origin"] == origin]
        row_count = manifest["rows_after"]
        incoming_batches = _fingerprint_batches(records)
        merged_batches = {
            tuple(batch) for part in origin_parts for batch in part["batches"]
        }
        if new_batches := {
            batch_no: digest
            for batch_no, digest, _ in incoming_batches
            if (batch_no, digest) not in merged_batches
        }:
            new_records = records.filter(is_in("batch_no", new_batches))
            if overlapping_parts := [
                part
                for part in origin_parts
                if any(batch_no in new_batches for batch_no, _ in part["batches"])
            ]:
                new_records = _exclude_stored_records(
                    new_records, union_all(map(self._read_part, overlapping_parts))
                )
            part = {
                **self._write_part(new_records, origin),
                "batches": list(new_batches.items()),
            }
            row_count = self._commit(
                manifest_path, [*manifest["parts"], part], row_count
            )
        return MergeResult(
            row_count - sum(batch.rows for batch in incoming_batches), row_count
        )

    def upsert(self, records: DataFrame, origin: str, key: str) -> MergeResult:
        """Upsert ``records`` on ``key`` within this ``origin``, rewriting all of the origin's data."""
        manifest_path = self._manifests.upcoming(".json")
        manifest = self.manifest()
        existing = [
            self._read_part(part).drop("origin")
            for part in manifest["parts"]
            if part["origin"] == origin
        ]
        part = self._write_part(
            union_all(
                [records, *(df.join(records, key, "left_anti") for df in existing)]
            ),
            origin,
        )
        part["batches"] = [
            batch[:2]
            for batch in _fingerprint_batches(self._read_part(part).drop("origin"))
        ]
        other_parts = [
            other for other in manifest["parts"] if other["origin"] != origin
        ]
        return MergeResult(
            manifest["rows_after"],
            self._commit(manifest_path, [*other_parts, part], manifest["rows_after"]),
        )


def _fingerprint_batches(records: DataFrame) -> list[Row]:
    """Return the content hash (``content``) and row count (``rows``) for each ``batch_no``."""
    hashed = project(records, "batch_no", row=row_hash(sorted(records.columns)))
    batches = collect_summary(
        aggregate(hashed, "batch_no", content=content_hash("row"), rows="count(*)")
    )
    if any(batch.batch_no is None for batch in batches):
        raise ValueError("a record without a batch_no can't be merged")
    return sorted(batches)


def _exclude_stored_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``records`` whose (batch_no, id) key is not in ``stored``. Raise if a key's values conflict."""
    join_keys = ["batch_no", ID]
    hash_expr = row_hash([name for name in records.columns if name in stored.columns])
    stored_hashes = aggregate(stored, *join_keys, _known=f"collect_set({hash_expr})")
    joined = records.join(stored_hashes, join_keys, "left")
    if conflict := joined.filter(f"NOT array_contains(_known, {hash_expr})").first():
        raise ConflictingRecordsError(
            f"record {conflict[ID]} of batch {conflict.batch_no} is already merged with other values"
        )
    return joined.filter("_known IS NULL").select(*records.columns)
