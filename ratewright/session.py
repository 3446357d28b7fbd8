"""Spark session setup and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ratewright.sources.location import Location

Store = Callable[[DataFrame], DataFrame]

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master, memory and partition counts come from ``spark-submit`` or ``options``."""
    conf = {**_SESSION_DEFAULTS, **(options or {})}
    return SparkSession.builder.appName("ratewright").config(map=conf).getOrCreate()


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of a ``with`` block, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratewright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_location(spark: SparkSession, label: str) -> Location:
    """Return a unique scratch location under the checkpoint directory."""
    return Location(spark, get_checkpoint_dir(spark)) / f"{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    # toDF assigns new expression IDs to the columns. Without them, joining back to the source can fail to resolve.
    return frame.toDF(*frame.columns).checkpoint()


@contextmanager
def temporary_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary table in shared storage and reads it back.

    The tables survive executor loss but are deleted when the block exits, so materialize any result first. Within
    the block, each step's shuffle files are cleaned up as soon as it finishes, since the next reads from a table.
    """
    checkpoint_dir = Location(spark, get_checkpoint_dir(spark))
    with checkpoint_dir.temporary_child(label) as temp_dir, unless_configured(
        spark, _SHUFFLE_CLEANUP_CONF
    ):

        def write_temp_table(frame: DataFrame) -> DataFrame:
            path = (temp_dir / uuid.uuid4().hex).path
            frame.write.parquet(path)
            return spark.read.schema(frame.schema).parquet(path)

        yield write_temp_table


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` up to the default parallelism, if needed, so expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(max_workers=at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
