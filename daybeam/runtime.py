"""Spark session setup and the shared directory used for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from daybeam.sources.files import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 100_000
CONCURRENT_JOBS = 6

T, R = TypeVar("T"), TypeVar("R")

# Recommended defaults for a dedicated session. Job results do not depend on them.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def create_session_builder(app_name: str = "daybeam") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, for the caller to extend."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Non-local sessions must configure one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that the cluster shares"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="daybeam-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{shared_folder(spark)}/daybeam-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Write to Parquet and read back, truncating lineage with accurate size statistics.

    Prefer this to :func:`checkpoint` in loops: a checkpoint inherits its plan's size estimate,
    which joins multiply on every iteration.
    """
    return _materialise_to_parquet(rows, resolve_output_dir(rows.sparkSession))


class ScratchTables:
    """Temporary tables that an iterative job deletes as it runs, to limit disk usage."""

    def __init__(self):
        self._own_folders: list[tuple] = []

    def write(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialise`, but track the table for deletion by :meth:`release`."""
        output_dir = resolve_output_dir(rows.sparkSession)
        rows = _materialise_to_parquet(rows, output_dir)
        self._own_folders.append(locate(rows.sparkSession, output_dir))
        return rows

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialise the next iteration's state and delete all earlier tables."""
        rows = self.write(rows)
        self.release(keep=1)
        return rows

    def release(self, keep: int = 0) -> None:
        """Delete the tables written by this instance, except the ``keep`` most recent."""
        while len(self._own_folders) > keep:
            fs, hadoop_path = self._own_folders.pop(0)
            fs.delete(hadoop_path, True)


def _materialise_to_parquet(rows: DataFrame, output_dir: str) -> DataFrame:
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def create_small_dataframe(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Create a single-partition DataFrame via Arrow, so reading it needs no Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)


def get_cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return a partition count for CPU-bound stages, which AQE would otherwise coalesce by size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``count`` is within ``MAX_BROADCAST_ROWS``."""
    return rows.hint("broadcast") if count <= MAX_BROADCAST_ROWS else rows


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to a few items in a thread pool to overlap latency-bound Spark jobs."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrap once per item, since threads must not share a copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
