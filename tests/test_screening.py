from __future__ import annotations

from daybeam.plans.runs import Run
from daybeam.plans.training_quality_sql import REJECTED_KEYS
from daybeam.schema import KEYS, TARGETS
from daybeam.sources.tables import read_tables
from tests.compare import as_pandas, run_sql


def test_screening_records_rejected_counts_and_sizes_sites_in_single_scan(
    spark, fleet, fleet_dir, tmp_path
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    tables = read_tables(spark, fleet_dir, TARGETS, KEYS)
    run = Run.start(spark, str(tmp_path), "Nightly")
    instrumented_tables = {
        name: df.mapInArrow(count_rows, df.schema) for name, df in tables.items()
    }
    screening = run.screen(instrumented_tables)
    assert rows_scanned.value == len(fleet[TARGETS]) + len(fleet[KEYS])
    assert not screening.training.exist and not screening.requests.exist

    status_counts = as_pandas(run_sql(fleet_dir, REJECTED_KEYS))[
        "status"
    ].value_counts()
    status_counts["ok"] = len(fleet[KEYS]) - status_counts.sum()
    is_null_target = fleet[TARGETS]["pv_measurement"].isna()
    expected = {(KEYS, status): count for status, count in status_counts.items()}
    expected |= {
        (TARGETS, "ok"): (~is_null_target).sum(),
        (TARGETS, "null_target"): is_null_target.sum(),
    }
    recorded = run.table("inputs").read().collect()
    assert {
        (row.input_table, row.status): row.row_count for row in recorded
    } == expected


def test_screening_detects_long_sites_and_reports_zero_counts_for_empty_tables(
    spark, fleet_dir, limit_site_rows
):
    limit_site_rows(1000)
    tables = read_tables(spark, fleet_dir, TARGETS, KEYS)
    tables[KEYS] = tables[KEYS].where("id < 0")
    screening = Run.start(spark, None, "Empty").screen(tables)
    assert sorted(screening.training.names) == ["A", "B"]
    assert [
        count for (table, _), count in screening.counts.items() if table == KEYS
    ] == [0, 0, 0]
