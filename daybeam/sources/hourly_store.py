"""The five input tables, pre-aggregated by hour and bucketed for shuffle-free joins.

All tables are bucketed and sorted identically by site and time, and read through the session
catalog so Spark can use that layout. Each stored row records how many input rows it aggregates.
Rejected rows are counted in one row per site with a null time, so counts reconcile with the input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, zeroifnull

from daybeam.functions.times import hour_start
from daybeam.operators.resample import ROW_COUNT, average_by_hour, average_by_time
from daybeam.runtime import (
    map_concurrently,
    get_cpu_bound_partition_count,
    create_small_dataframe,
)
from daybeam.schema import ID, KEYS, SITE, TARGET, TARGETS, TIME
from daybeam.sources.files import qualify_path
from daybeam.sources.keys import STATUS_COL, parse_keys
from daybeam.sources.stored import StoredTable
from daybeam.sources.tables import Tables

INPUT_TABLE_COL = "input_table"


class HourlyStore:
    """Bucketed hourly tables under a path. Each load replaces all of them atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.loads = StoredTable(spark, f"{path}/loads")

    def load(self, tables: Tables, num_buckets: int | None = None) -> None:
        """Aggregate and store each input in one scan, then commit the load by recording its totals.

        Joins run one task per bucket; the default is one bucket per shuffle partition.
        """
        load_id, num_buckets = (
            uuid.uuid4().hex,
            num_buckets or get_cpu_bound_partition_count(self.spark),
        )

        def write_table(table_name: str) -> dict:
            hourly_df = _aggregate_table(table_name, tables[table_name])
            observation = Observation()
            rejected_count = when(isnull(TIME), col(ROW_COUNT))
            observed_df = hourly_df.repartition(num_buckets, SITE, TIME).observe(
                observation,
                zeroifnull(F.sum(ROW_COUNT)).alias("read_rows"),
                zeroifnull(F.sum(rejected_count)).alias("rejected_rows"),
            )
            writer = observed_df.write.bucketBy(num_buckets, SITE, TIME).sortBy(
                SITE, TIME
            )
            writer.saveAsTable(
                _get_catalog_table_name(load_id, table_name),
                "parquet",
                path=self._folder(load_id, table_name),
            )
            layout = {
                "load": load_id,
                "buckets": num_buckets,
                "columns": hourly_df.schema.toDDL(),
            }
            return {INPUT_TABLE_COL: table_name, **observation.get, **layout}

        self.loads.replace(
            create_small_dataframe(
                self.spark, map_concurrently(self.spark, write_table, tables)
            )
        )

    def totals(self) -> DataFrame:
        """Return the latest load's read and rejected row counts per input table."""
        return self.loads.read().select(INPUT_TABLE_COL, "read_rows", "rejected_rows")

    def tables(self) -> Tables:
        """Return the valid rows, which can replace the raw inputs in any job using hourly means."""
        stored_tables = self.ledgers().items()
        return {
            table_name: df.dropna(subset=TIME).drop(ROW_COUNT)
            for table_name, df in stored_tables
        }

    def ledgers(self) -> Tables:
        """Return the tables as stored, including ``row_count`` and the rejected row counts."""
        return {
            metadata[INPUT_TABLE_COL]: self._open(metadata)
            for metadata in self.loads.read().collect()
        }

    def _open(self, metadata: Row) -> DataFrame:
        """Read a table, first registering it and its bucket spec in the catalog if needed."""
        catalog_table_name = _get_catalog_table_name(
            metadata["load"], metadata[INPUT_TABLE_COL]
        )
        table_dir = self._folder(metadata["load"], metadata[INPUT_TABLE_COL])
        escaped_path = table_dir.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {catalog_table_name} ({metadata["columns"]}) USING parquet
            CLUSTERED BY ({SITE}, {TIME}) SORTED BY ({SITE}, {TIME}) INTO {metadata["buckets"]} BUCKETS
            LOCATION '{escaped_path}'""")
        return self.spark.table(catalog_table_name)

    def _folder(self, load_id: str, table_name: str) -> str:
        # The catalog would resolve a relative path against its warehouse directory.
        return qualify_path(self.spark, f"{self.path}/tables/{load_id}/{table_name}")


def _get_catalog_table_name(load_id: str, table_name: str) -> str:
    return f"daybeam_{table_name}_{load_id}"


def _aggregate_table(table_name: str, df: DataFrame) -> DataFrame:
    """Aggregate by site and hour (or by key), grouping a site's rejected rows under a null time."""
    if table_name == KEYS:
        is_valid = col(STATUS_COL) == "ok"
        key_cols = (when(is_valid, col(column)).alias(column) for column in (TIME, ID))
        return (
            parse_keys(df)
            .groupBy(SITE, *key_cols)
            .agg(count(STATUS_COL).alias(ROW_COUNT))
        )
    if table_name == TARGETS:
        is_valid = col(TARGET).isNotNull() & (col(TIME) == hour_start())
        targets_df = df.select(SITE, when(is_valid, col(TIME)).alias(TIME), TARGET)
        return average_by_time(targets_df, counted=True)
    return average_by_hour(df, counted=True)
