"""Jobs that load the hourly store and build training and test sets solely from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit

from daybeam.functions.columns import move_columns_first
from daybeam.operators.datasets import ROW_KEY, prepare_requests
from daybeam.operators.long_sites import LargeSites
from daybeam.operators.resample import ROW_COUNT
from daybeam.plans.runs import TableSource, open_all_tables
from daybeam.runtime import resolve_output_dir
from daybeam.schema import (
    ESTIMATED_WEATHER,
    KEYS,
    OBSERVED_WEATHER,
    SITE,
    TARGET,
    TARGETS,
    TEST_WEATHER,
    TIME,
)
from daybeam.sources.hourly_store import INPUT_TABLE_COL, HourlyStore
from daybeam.sources.tables import Tables, append, union_training_weather

# A stored row is matched if any of the listed tables has a row with the same site and time.
_JOIN_TABLES = {
    OBSERVED_WEATHER: [TARGETS],
    ESTIMATED_WEATHER: [TARGETS],
    TARGETS: [OBSERVED_WEATHER, ESTIMATED_WEATHER],
    TEST_WEATHER: [KEYS],
    KEYS: [TEST_WEATHER],
}


def hourly_store_load(
    spark: SparkSession,
    data_dir: TableSource,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Aggregate raw inputs into stored hourly tables for later runs, and reconcile row counts.

    Rejects targets that have no value or are not on the hour, and keys without a site or a valid
    timestamp. Returns the read, rejected, stored and matched row counts per input table and site.
    A rerun overwrites the tables.
    """
    tables = open_all_tables(spark, data_dir)
    store = HourlyStore(spark, resolve_output_dir(spark, output_dir))
    store.load(tables, buckets)
    audit_tables = store.ledgers()
    return append(_summarise_row_counts(audit_tables, name) for name in _JOIN_TABLES)


def train_set_from_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Join stored hourly weather with stored production using a bucketed join."""
    tables = HourlyStore(spark, store_dir).tables()
    targets = tables[TARGETS]
    joined_tables = {
        name: tables[name].join(targets, [SITE, TIME])
        for name in (OBSERVED_WEATHER, ESTIMATED_WEATHER)
    }
    return move_columns_first(union_training_weather(joined_tables), *ROW_KEY, TARGET)


def test_set_from_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Join stored keys with stored forecast weather, add rolling means and back-fill."""
    tables = HourlyStore(spark, store_dir).tables()
    joined_df = tables[KEYS].join(tables[TEST_WEATHER], [SITE, TIME], "left")
    return prepare_requests(joined_df, long_sites=LargeSites.find(tables[KEYS]))


def _summarise_row_counts(audit_tables: Tables, name: str) -> DataFrame:
    rows = audit_tables[name].select(SITE, TIME, ROW_COUNT)
    for join_table in _JOIN_TABLES[name]:
        join_keys_df = audit_tables[join_table].select(SITE, TIME).distinct()
        rows = rows.join(
            join_keys_df.withColumn(join_table, lit(True)), [SITE, TIME], "left"
        )
    counts = rows.groupBy(SITE).agg(
        F.sum(ROW_COUNT).alias("read_rows"),
        F.sum(col(ROW_COUNT) * isnull(TIME).cast("int")).alias("rejected_rows"),
        count(TIME).alias("stored_rows"),
        count(coalesce(*_JOIN_TABLES[name])).alias("matched_rows"),
    )
    return counts.select(lit(name).alias(INPUT_TABLE_COL), "*")
