"""Parquet tables and fitted pipelines with atomic writes, backed by commit markers.

Each write goes to a new directory under ``data/`` and becomes visible once a marker under
``commits/`` references it. An interrupted write leaves the last commit readable, and nothing is
ever overwritten, renamed or deleted. Concurrent writers to the same path are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybeam.schema import SITE
from daybeam.sources import files
from daybeam.sources.tables import InputError, append

# Write directories use Hive-style partition names so Spark can read several as one table.
WRITE_ID_COL = "write"


class _Commit(NamedTuple):
    replaces_from: int
    folder: str
    batch: str


class CommitLog:
    """A log of the committed writes under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._known: dict[int, _Commit] = {}

    def version(self) -> int:
        """Return the number of commits, using exponential search to limit file system calls."""
        count, step = max(self._known, default=-1) + 1, 1
        while step:
            if self._entry(count + step - 1):
                count, step = count + step, 2 * step
            else:
                step //= 2
        return count

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._entry(0) is not None

    def has_batch(self, batch: str) -> bool:
        """Return whether a write with this batch name has been committed."""
        self._index_batch(self.version() - 1)
        return files.exists(self.spark, self._batch_marker(quote(batch, safe="")))

    def folders(self) -> list[str]:
        """Return the data directories from the last replacement onwards, oldest first."""
        active_commits, version = [], self.version()
        while version:
            active_commits.insert(0, self._entry(version - 1))
            version = active_commits[0].replaces_from
        if not active_commits:
            raise InputError(f"no table or model is stored at {self.path}")
        return [commit.folder for commit in active_commits]

    def _commit(
        self, write_func: Callable[[str], object], replaces: bool, batch: str = ""
    ) -> None:
        version = self.version()
        write_id = uuid.uuid4().hex
        self._index_batch(version - 1)
        write_func(self._folder(write_id))
        marker = f"{0 if replaces else version}.{write_id}.{quote(batch, safe='')}"
        files.create_marker(self.spark, f"{self.path}/commits/{version}/{marker}")

    def _folder(self, write_id: str) -> str:
        return f"{self.path}/data/{WRITE_ID_COL}={write_id}"

    def _entry(self, version: int) -> _Commit | None:
        if version >= 0 and version not in self._known:
            for marker in files.list_names(
                self.spark, f"{self.path}/commits/{version}"
            ):
                replaces_from, write_id, batch = marker.split(".", 2)
                self._known[version] = _Commit(
                    int(replaces_from), self._folder(write_id), batch
                )
        return self._known.get(version)

    def _batch_marker(self, batch: str) -> str:
        return f"{self.path}/batches/batch={batch}"

    def _index_batch(self, version: int) -> None:
        """Index a commit's batch name for fast lookup. The commit marker is the source of truth."""
        commit = self._entry(version)
        marker = commit and commit.batch and self._batch_marker(commit.batch)
        if marker and not files.exists(self.spark, marker):
            files.create_marker(self.spark, marker)


class StoredPipeline(CommitLog):
    """A fitted Spark ML pipeline, stored in one directory that ``PipelineModel.load`` can read."""

    def save(self, model: PipelineModel) -> None:
        """Commit the model as the version to serve. Earlier versions are retained."""
        self._commit(model.save, replaces=True)

    def load(self) -> PipelineModel:
        """Load the latest committed model."""
        [model_dir] = self.folders()
        return PipelineModel.load(model_dir)


class StoredTable(CommitLog):
    """A table that supports atomic appends and full replacement."""

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        return self._scan(self.folders())

    def append(self, rows: DataFrame) -> None:
        """Atomically append rows."""
        self._commit(partial(self._write, rows), replaces=False)

    def replace(self, rows: DataFrame) -> None:
        """Atomically replace the table's contents."""
        self._commit(partial(self._write, rows), replaces=True)

    def _write(self, rows: DataFrame, output_dir: str) -> None:
        rows.write.parquet(output_dir)

    def _scan(self, data_dirs: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*map(files.escape_glob, data_dirs))


class SitePartitionedTable(StoredTable):
    """A stored table partitioned by site."""

    def read(self, site: str | None = None) -> DataFrame:
        """Read the whole table, or a single site using partition pruning."""
        df = super().read()
        if site is not None:
            partition_filter = col(
                files.SITE_PARTITION_COL
            ) == files.encode_site_partition(lit(site))
            df = df.filter(partition_filter & (col(SITE) == site))
        return df.drop(files.SITE_PARTITION_COL)

    def _write(self, rows: DataFrame, output_dir: str) -> None:
        files.write_partitioned_by_site(rows, output_dir)

    def _scan(self, data_dirs: Sequence[str]) -> DataFrame:
        return append(StoredTable._scan(self, [data_dir]) for data_dir in data_dirs)
