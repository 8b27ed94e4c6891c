from __future__ import annotations

from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from daybeam.sources import files
from daybeam.sources.keyed import KeyedTable, Scope, RunningTotalsTable, FULL_SCOPE
from daybeam.sources.stored import SitePartitionedTable
from daybeam.sources.tables import InputError
from daybeam.streaming.scopes import plan_recompute, get_changed_days_scope
from tests.fleet import HISTORY_HOURS


def make_df(spark, values_by_site: dict[str, int | None], month: int = 1):
    rows = [
        (site, datetime(2025, month, 1), value)
        for site, value in values_by_site.items()
    ]
    return spark.createDataFrame(
        rows, "location string, time timestamp_ntz, value long"
    )


def collect_as_dict(df) -> dict[str, int | None]:
    pairs = df.select("location", "value").collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(InputError, match="no table"):
        SitePartitionedTable(spark, str(tmp_path)).read()


def test_rewrite_applies_inserts_updates_and_deletes_across_compactions(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["location", "time"])
    snapshots = [
        {"a": 1, "b": 2},
        {"a": None, "c": 3},
        {"c": 3},
        {"b": 5, "c": 3},
        {},
        {"a": 7},
    ]
    for snapshot in snapshots:
        table.rewrite(FULL_SCOPE, make_df(spark, snapshot))
        assert collect_as_dict(table.read()) == snapshot
    assert len(table.folders()) == 1


def test_rewrite_respects_scope_and_writes_only_changed_month_partitions(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path / "run [1]"), ["location", "time"])
    unchanged_df = make_df(spark, {"at rest": 5}, month=5)
    table.upsert(make_df(spark, {"a": 1, "b": 2, "c": 3}).union(unchanged_df))
    source_df = make_df(spark, {"a": 1, "b": 9, "d": 4}).union(unchanged_df)
    table.rewrite(Scope(lambda df: df.filter("location < 'c'")), source_df)
    assert collect_as_dict(table.read()) == {"a": 1, "b": 9, "c": 3, "at rest": 5}
    [partition_dir] = Path(table.folders()[-1]).glob("*=*")
    assert partition_dir.name.endswith("2025-01-01")


def test_running_totals_accumulate_and_retain_batch_ids_across_compactions(
    spark, tmp_path
):
    table = RunningTotalsTable(spark, str(tmp_path), ["location", "time"])
    for batch_index in range(3):
        table.upsert(
            make_df(spark, {"a": 1, f"b{batch_index}": None}),
            batch=f"2025/01.{batch_index}",
        )
    assert collect_as_dict(table.read()) == {"a": 3, "b0": None, "b1": None, "b2": None}
    assert table.has_batch("2025/01.0") and not table.has_batch("2025/01")


def test_single_day_batch_prunes_month_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["location", "time"])
    year_df = spark.sql("""
        SELECT 'A' AS location, TIMESTAMP_NTZ '2025-01-01' + id * INTERVAL 1 HOUR AS time,
               id AS value
        FROM range(8760)""")
    table.upsert(year_df)
    day_df = year_df.filter("date(time) = '2025-12-05'")

    def corrupt_partitions_before(month: str) -> None:
        """Corrupt the partitions before `month` so that any attempt to read them fails."""
        for path in tmp_path.glob("data/*/*/*.parquet"):
            if path.parent.name[-10:] < month:
                path.write_bytes(b"not Parquet")

    corrupt_partitions_before("2025-11")
    scope, recent_df = plan_recompute(day_df, table.read, window_rows=24)
    table.rewrite(scope, recent_df.withColumn("value", -col("value")))
    assert table.read(scope).filter("value < 0").count() == (7 + 27) * 24
    corrupt_partitions_before("2025-12")
    assert table.read(get_changed_days_scope(day_df)).count() == 24


def test_commit_log_is_read_only_back_to_last_overwrite(spark, tmp_path):
    for version in range(500):
        (tmp_path / "commits" / str(version)).mkdir(parents=True)
        (tmp_path / "commits" / str(version) / f"{version}.superseded.").touch()
    SitePartitionedTable(spark, str(tmp_path)).replace(make_df(spark, {"a": 1}))
    with mock.patch.object(
        files, "list_names", wraps=files.list_names
    ) as list_names_spy:
        table = SitePartitionedTable(spark, str(tmp_path))
        assert collect_as_dict(table.read()) == {"a": 1} and table.version() == 501
    assert list_names_spy.call_count < 40


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["location", "time"])
    table.upsert(make_df(spark, {"a": 1}))
    failing_expr = when(col("location") == "b", raise_error("lost")).otherwise(
        col("value")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(
            make_df(spark, {"a": 2, "b": 2})
            .repartition(2)
            .withColumn("value", failing_expr)
        )
    assert collect_as_dict(table.read()) == {"a": 1}


def test_arbitrary_site_names_get_separate_partitions(spark, tmp_path):
    table = SitePartitionedTable(spark, str(tmp_path))
    table.replace(make_df(spark, HISTORY_HOURS))
    partition_dirs = [path.name for path in Path(table.folders()[0]).glob("site=*")]
    assert len(partition_dirs) == len(HISTORY_HOURS) and "site=A" in partition_dirs
    assert collect_as_dict(table.read()) == HISTORY_HOURS
    assert collect_as_dict(table.read(site="007")) == {"007": HISTORY_HOURS["007"]}
    table.replace(make_df(spark, {}))
    assert collect_as_dict(table.read()) == {}
