"""CSV ingestion for the forecast keys (requested site-hours) and the submission template."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, nullif, when

from daybeam.functions.columns import quoted
from daybeam.functions.times import parse_time
from daybeam.runtime import materialise
from daybeam.schema import ID, PREDICTION, SITE, TIME
from daybeam.sources.files import escape_glob, exists
from daybeam.sources.stored import SitePartitionedTable, StoredTable
from daybeam.sources.tables import InputError

STATUS_COL = "status"
RAW_TIME_COL = "raw_time"
_COLUMN_TYPES = {ID: "bigint", TIME: "string", PREDICTION: "double", SITE: "string"}


def read_keys_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the forecast keys. Quoted fields may contain commas, quotes and line breaks."""
    return _read_csv(spark, path, [ID, TIME, SITE], multiline=True)


def read_template_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the ids that a submission must contain."""
    return _read_csv(spark, path, [ID], multiline=False)


def read_submission_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an external submission from a single file or a directory of part files."""
    return _read_csv(spark, path, [ID, PREDICTION], multiline=False)


def _read_csv(
    spark: SparkSession, path: str, columns: list[str], multiline: bool
) -> DataFrame:
    """Read a CSV with explicit column types, taking only the column order from the header."""
    if not exists(spark, path):
        raise InputError(f"no CSV data at {path}")
    reader = spark.read.options(header=True, escape='"')
    pattern = escape_glob(path)
    header = reader.csv(pattern).columns
    if missing_columns := [name for name in columns if name not in header]:
        raise InputError(f"{path}: column {', '.join(missing_columns)} is missing")
    schema = ", ".join(
        f"{quoted(name)} {_COLUMN_TYPES.get(name, 'string')}" for name in header
    )
    df = reader.csv(
        pattern, schema, enforceSchema=False, multiLine=multiline, mode="FAILFAST"
    )
    return df.select(columns)


def parse_keys(keys_df: DataFrame) -> DataFrame:
    """Parse each key's timestamp and add a status: ``ok``, ``bad_time`` or ``no_location``."""
    parsed_df = keys_df.select(
        ID, SITE, parse_time(col(TIME)).alias(TIME), col(TIME).alias(RAW_TIME_COL)
    )
    status = (
        when(isnull(TIME), "bad_time").when(isnull(SITE), "no_location").otherwise("ok")
    )
    return parsed_df.withColumn(STATUS_COL, status)


def get_valid_keys(keys_df: DataFrame) -> DataFrame:
    """Return keys with a site and a valid timestamp. See :func:`get_rejected_keys` for the rest."""
    return keys_df.select(ID, SITE, parse_time(col(TIME)).alias(TIME)).dropna(
        subset=[SITE, TIME]
    )


def get_rejected_keys(keys_df: DataFrame) -> DataFrame:
    """Return invalid keys with their rejection reason and raw timestamp string."""
    return (
        parse_keys(keys_df)
        .filter(col(STATUS_COL) != "ok")
        .select(ID, SITE, RAW_TIME_COL, STATUS_COL)
    )


def ingest_keys(keys_df: DataFrame, output_dir: str) -> DataFrame:
    """Write valid keys by site and rejected keys separately; return every key with its status."""
    # A multiline CSV file is parsed by a single task, so materialise it to parse it only once.
    keys_df = materialise(keys_df.withColumn(SITE, nullif(SITE, lit(""))))
    parsed_df = parse_keys(keys_df).drop(RAW_TIME_COL)
    valid_df = parsed_df.filter(col(STATUS_COL) == "ok").drop(STATUS_COL)
    SitePartitionedTable(keys_df.sparkSession, f"{output_dir}/keys").replace(valid_df)
    StoredTable(keys_df.sparkSession, f"{output_dir}/rejected_keys").replace(
        get_rejected_keys(keys_df)
    )
    return parsed_df
