"""Read input tables as file streams and write their micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybeam.schema import TABLE_SCHEMAS
from daybeam.sources.files import count_dir_entries, escape_glob, exists
from daybeam.sources.tables import (
    InputError,
    normalise_columns,
    open_parquet,
    find_schema_errors,
    get_table_path,
)


@dataclass(frozen=True)
class StreamOptions:
    """File source and trigger options for a streaming job.

    max_files: maximum number of files per table in one micro-batch.
    every: a trigger interval such as ``"5 minutes"``, to run until stopped. If unset, the job
        processes the available files and returns, which suits scheduled runs.
    """

    max_files: int = 1000
    every: str | None = None

    def read(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        further_columns: bool = False,
    ) -> DataFrame:
        """Read a table's Parquet files as a stream with its declared schema.

        With ``further_columns``, also include undeclared columns found in the existing files.
        """
        path = get_table_path(data_dir, table)
        declared_schema = TABLE_SCHEMAS[table]
        if not exists(spark, path):
            raise InputError(f"{table}: no data at {path}")
        existing_df = open_parquet(spark, escape_glob(path))
        actual_schema = declared_schema if existing_df is None else existing_df.schema
        if errors := find_schema_errors(actual_schema, declared_schema):
            raise InputError(f"{table}: {'; '.join(errors)}")
        extra_fields = [
            f
            for f in actual_schema
            if further_columns and f.name not in declared_schema.names
        ]
        reader = spark.readStream.schema(StructType([*declared_schema, *extra_fields]))
        # By default, Spark ignores files modified more than a week before the newest file.
        reader = reader.options(maxFilesPerTrigger=self.max_files, maxFileAge="36500d")
        # A glob pattern lets the path refer to either a single file or a directory of incoming files.
        pattern = get_table_path(escape_glob(data_dir), f"{{{table}}}")
        return normalise_columns(reader.parquet(pattern), declared_schema)

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], object],
        job_dir: str,
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, checkpointing under ``job_dir``.

        The stream is stateless: arbitrarily late readings are accepted, so history is kept in
        stored tables. On restart, an unfinished batch is replayed with the same ID.
        """
        spark = stream_df.sparkSession
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{job_dir}/progress")
        query = writer.foreachBatch(
            lambda df, batch_id: process_batch(df, str(batch_id))
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not count_dir_entries(spark, f"{job_dir}/progress/commits"):
            # No files have arrived yet. Process an empty batch so the tables exist for downstream readers.
            process_batch(spark.createDataFrame([], stream_df.schema), "empty")


AVAILABLE_NOW = StreamOptions()
