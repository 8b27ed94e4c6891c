from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from daybeam.runtime import (
    ScratchTables,
    resolve_output_dir,
    shared_folder,
    materialise,
)


def make_mock_session(master: str, checkpoint_dir: str | None):
    spark = mock.Mock()
    sc = spark.sparkContext
    spark.conf.get.return_value, sc.master = checkpoint_dir, master
    sc.getCheckpointDir.return_value = None
    sc.setCheckpointDir = lambda path: setattr(
        sc.getCheckpointDir, "return_value", path
    )
    return spark


def test_output_dir_defaults_to_unique_subdirectory_of_shared_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir.startswith("hdfs:///shared/daybeam-") and first_dir != second_dir


def test_cluster_session_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session("yarn", None))


def test_local_session_falls_back_to_temp_dir():
    assert Path(shared_folder(make_mock_session("local[2]", None))).is_dir()


def test_scratch_cleanup_deletes_only_its_own_tables(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("daybeam.runtime.shared_folder", lambda _: str(tmp_path))
    scratch = ScratchTables()
    df = materialise(spark.range(3))
    [unrelated_dir] = tmp_path.iterdir()
    for _ in range(3):
        df = scratch.advance(df.selectExpr("id + 1 AS id"))
    assert (
        sorted(df.collect()) == [(3,), (4,), (5,)]
        and len(list(tmp_path.iterdir())) == 2
    )
    scratch.release()
    assert list(tmp_path.iterdir()) == [unrelated_dir]
