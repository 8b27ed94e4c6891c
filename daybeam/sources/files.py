"""Helpers for Hadoop-compatible file systems and for writing tables partitioned by site."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, md5, regexp_replace, substring, when

from daybeam.schema import SITE

SITE_PARTITION_COL = "site"
_SAFE_NAME_PATTERN = r"\A[A-Za-z][A-Za-z0-9 _,()-]{0,179}\z"


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for a path, including its file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_uri`, but without percent-encoding."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _list_status(spark: SparkSession, folder: str):
    fs, hadoop_path = locate(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    return sorted(entry.getPath().getName() for entry in _list_status(spark, folder))


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the file and directory paths matching a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return (entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or [])


def count_dir_entries(spark: SparkSession, folder: str) -> int:
    """Count a directory's entries, which is much faster than fetching their names."""
    return len(_list_status(spark, folder))


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, failing if it already exists."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def concatenate_files(
    spark: SparkSession, header: str, parts: Iterable[str], path: str
) -> None:
    """Concatenate a header and part files into a temporary file, then rename it to ``path``."""
    parent_dir, _, filename = path.rpartition("/")
    fs, temp_path = locate(spark, f"{parent_dir}/.{filename}.unfinished")
    with closing(fs.create(temp_path, False)) as output_stream:
        output_stream.write(header.encode())
        for source_fs, part_path in (locate(spark, part) for part in parts):
            with closing(source_fs.open(part_path)) as input_stream:
                input_stream.transferTo(output_stream)
    if exists(spark, path) or not fs.rename(temp_path, locate(spark, path)[1]):
        raise FileExistsError(path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def slugify_run_name(run_name: str) -> str:
    """Convert a run name to a path slug: lower case, with hyphens for spaces."""
    if not run_name.strip(". ") or re.search(r"[/\\:]", run_name):
        raise ValueError(f"run name {run_name!r} cannot be part of a file name")
    return run_name.lower().replace(" ", "-")


def encode_site_partition(site: Column) -> Column:
    """Return a site's partition value: its name if path-safe, else a sanitised prefix and hash."""
    prefix = substring(regexp_replace(site, "[^A-Za-z0-9]+", "-"), 1, 60)
    hashed_name = concat_ws("_", prefix, md5(site.cast("binary")))
    return when(site.rlike(_SAFE_NAME_PATTERN), site).otherwise(hashed_name)


def write_partitioned_by_site(rows: DataFrame, path: str) -> None:
    """Write Parquet partitioned by site, keeping the original site name as a data column.

    The rebalance hint co-locates each site's rows but splits skewed sites across tasks and files.
    """
    output_df = rows.withColumn(SITE_PARTITION_COL, encode_site_partition(col(SITE)))
    output_df.hint("rebalance", SITE_PARTITION_COL).write.partitionBy(
        SITE_PARTITION_COL
    ).parquet(path)
    if not any(
        glob_paths(rows.sparkSession, f"{escape_glob(path)}/{SITE_PARTITION_COL}=*")
    ):
        # Empty input creates no partitions, so write an empty file to preserve the schema.
        output_df.limit(0).write.mode("append").parquet(path)
