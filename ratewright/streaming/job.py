"""Base classes for streaming jobs."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratewright.session import cached, unless_configured
from ratewright.sources.location import Location

# Rows can be arbitrarily late, so there is no watermark. RocksDB keeps state on disk and reads only a batch's keys.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables in one directory.

    On restart, Spark replays the unfinished micro-batch with the same batch id. Each table writes a batch's
    output atomically under that id, so no input is lost or counted twice.
    """

    def __init__(self, source: DataFrame, folder: Location) -> None:
        self.source = source
        self.folder = folder
        self.spark = folder.spark

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``trigger_interval``. If omitted, process the available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.source.writeStream.foreachBatch(self._on_batch).trigger(**trigger)
        return writer.start(checkpointLocation=(self.folder / "checkpoint").path)

    def catch_up(self) -> DataFrame:
        """Process all pending input and return the result."""
        self.start().awaitTermination()
        return self.result()

    def fixed_at_first_start(self, name: str, factory: Callable[[], Any]) -> Any:
        """Return a JSON document that the stored state depends on. It is created once and reloaded on every restart."""
        return (self.folder / f"{name}.json").json_once(factory)


class StatefulJob(StreamJob):
    """A job whose source uses Spark's state store for deduplication or stream-stream joins."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # State commits only if every partition is fully consumed. Materialize exactly once, whatever the job reads.
        with cached(batch):
            batch.write.format("noop").mode("append").save()
            self.process(batch, batch_id)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        # A query copies the session config when it starts, so the original config can be restored immediately.
        with _START_LOCK, unless_configured(self.spark, _STATE_STORE_DEFAULTS):
            return super().start(trigger_interval)
