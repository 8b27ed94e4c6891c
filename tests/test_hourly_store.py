from __future__ import annotations

from unittest import mock

import pytest

from daybeam.operators.datasets import request_set, training_set
from daybeam.plans import datasets_sql, hourly
from daybeam.plans.hourly_sql import ROW_RECONCILIATION
from daybeam.sources.hourly_store import HourlyStore
from daybeam.sources.stored import StoredTable
from tests.compare import as_pandas, assert_same_rows, run_sql
from tests.fleet import write_tables


@pytest.fixture(scope="module")
def store_dir(spark, fleet_dir, tmp_path_factory) -> str:
    """Load an hourly store, then drop its catalog entries to simulate a new Spark session."""
    store_path = str(tmp_path_factory.mktemp("hourly") / "night's load")
    hourly.hourly_store_load(spark, fleet_dir, store_path, buckets=3)
    for table in spark.catalog.listTables(pattern="daybeam_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return store_path


def test_train_and_test_sets_from_store_match_reference_sql(
    spark, fleet_dir, store_dir
):
    tables = HourlyStore(spark, store_dir).tables()
    for actual_df, query in (
        (hourly.train_set_from_store(spark, store_dir), datasets_sql.TRAIN_SET_JOINED),
        (hourly.test_set_from_store(spark, store_dir), datasets_sql.TEST_SET_MEAN),
        (training_set(tables), datasets_sql.TRAIN_SET_MEAN),
        (request_set(tables), datasets_sql.TEST_SET_MEAN),
    ):
        assert_same_rows(actual_df, run_sql(fleet_dir, query))


def test_bucketed_tables_join_without_shuffle_or_sort(
    spark, store_dir, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for job, num_joins in (
        (hourly.train_set_from_store, 2),
        (hourly.test_set_from_store, 1),
    ):
        job(spark, store_dir).explain()
        _, *join_subplans = capsys.readouterr().out.split("SortMergeJoin")
        assert len(join_subplans) == num_joins
        assert not any("Exchange" in plan or "Sort [" in plan for plan in join_subplans)


def test_row_counts_reconcile_after_failed_load_and_reload(spark, fleet_dir, store_dir):
    expected = as_pandas(run_sql(fleet_dir, ROW_RECONCILIATION))
    totals = expected.groupby("input_table", as_index=False)[
        ["read_rows", "rejected_rows"]
    ].sum()
    assert (
        totals["rejected_rows"].gt(0).sum() == 2
        and expected["location"].isna().sum() == 1
    )
    with mock.patch.object(
        StoredTable, "replace", side_effect=RuntimeError("power cut")
    ):
        with pytest.raises(RuntimeError, match="power cut"):
            hourly.hourly_store_load(spark, fleet_dir, store_dir)
    assert_same_rows(HourlyStore(spark, store_dir).totals(), totals)
    assert_same_rows(hourly.hourly_store_load(spark, fleet_dir, store_dir), expected)
    assert_same_rows(HourlyStore(spark, store_dir).totals(), totals)


def test_empty_inputs_load_as_empty_tables(spark, fleet, tmp_path):
    data_dir = write_tables(tmp_path, {name: pdf[:0] for name, pdf in fleet.items()})
    assert hourly.hourly_store_load(spark, data_dir, data_dir).isEmpty()
    assert {
        row.read_rows for row in HourlyStore(spark, data_dir).totals().collect()
    } == {0}
