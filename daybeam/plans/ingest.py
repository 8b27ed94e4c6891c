"""Jobs that ingest a delivery of per-site folders and CSV files into multi-site tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybeam.plans.training_quality import input_check
from daybeam.runtime import resolve_output_dir
from daybeam.schema import TEMPLATE
from daybeam.sources import files, keys, site_folders
from daybeam.sources.delivery import KEYS_FILE, TEMPLATE_FILE, open_delivery
from daybeam.sources.stored import SitePartitionedTable
from daybeam.sources.tables import InputError, get_table_path


def ingest_weather(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all sites' weather to the table ``<output_dir>/weather``. A rerun overwrites it."""
    rows = site_folders.read_weather_folders(spark, delivery_dir)
    return _write_table(rows, f"{resolve_output_dir(spark, output_dir)}/weather")


def ingest_targets(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one label per site and time to ``<output_dir>/targets``. A rerun overwrites it."""
    rows = site_folders.read_target_folders(spark, delivery_dir)
    return _write_table(rows, f"{resolve_output_dir(spark, output_dir)}/targets")


def ingest_keys(
    spark: SparkSession, delivery_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid request keys by site, report rejected ones, and return all with their status."""
    request_keys = keys.read_keys_csv(spark, f"{delivery_dir}/{KEYS_FILE}")
    return keys.ingest_keys(request_keys, resolve_output_dir(spark, output_dir))


def import_delivery(
    spark: SparkSession, delivery_dir: str, output_dir: str
) -> DataFrame:
    """Convert a delivery into input tables for downstream jobs and return a per-site input report."""
    if any(
        files.exists(spark, get_table_path(output_dir, name))
        for name in site_folders.FILE_NAMES
    ):
        raise InputError(f"{output_dir} already holds tables; import into a new folder")
    tables = open_delivery(spark, delivery_dir)
    if files.exists(spark, f"{delivery_dir}/{TEMPLATE_FILE}"):
        tables[TEMPLATE] = keys.read_template_csv(
            spark, f"{delivery_dir}/{TEMPLATE_FILE}"
        )
    for name, rows in tables.items():
        rows.write.parquet(get_table_path(output_dir, name))
    return input_check(spark, output_dir)


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    table = SitePartitionedTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
