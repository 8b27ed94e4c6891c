"""The submission: a CSV of ``id,prediction``."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from daybeam.runtime import checkpoint, resolve_output_dir
from daybeam.schema import ID, PREDICTION
from daybeam.sources.files import (
    concatenate_files,
    escape_glob,
    exists,
    list_names,
    slugify_run_name,
)

log = logging.getLogger(__name__)


def write_submission(
    predictions_df: DataFrame, output_dir: str, run_name: str, one_file: bool = False
) -> DataFrame:
    """Write ``submissions/<timestamp>-<run name>.csv`` and return the rows read back from it.

    By default this is a directory of CSV part files with headers (one part unless the submission
    is large). With ``one_file`` it is a single file sorted by id, concatenated from parts written
    in parallel. Existing submissions are never overwritten; on a name collision, the timestamp is
    incremented by one second.
    """
    spark = predictions_df.sparkSession
    submission_df = predictions_df.select(ID, PREDICTION)
    slug = slugify_run_name(run_name)
    timestamp = datetime.now()
    while exists(
        spark,
        path := f"{output_dir}/submissions/{timestamp:%Y-%m-%d_%H-%M-%S}-{slug}.csv",
    ):
        timestamp += timedelta(seconds=1)
    if one_file:
        concatenate_files(
            spark, f"{ID},{PREDICTION}\n", _list_sorted_part_files(submission_df), path
        )
    else:
        submission_df.hint("rebalance", ID).sortWithinPartitions(ID).write.csv(
            path, header=True
        )
    log.info("wrote submission %s", path)
    return read_submission(spark, path)


def _list_sorted_part_files(df: DataFrame) -> list[str]:
    staging_dir = resolve_output_dir(df.sparkSession)
    # Checkpoint first: a global sort samples its input, which would compute the predictions twice.
    checkpoint(df).orderBy(ID).write.csv(staging_dir)
    part_names = [
        name
        for name in list_names(df.sparkSession, staging_dir)
        if name.startswith("part-")
    ]
    return [
        f"{staging_dir}/{name}"
        for name in sorted(part_names, key=lambda name: int(name.split("-")[1]))
    ]


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission written by :func:`write_submission`."""
    return spark.read.csv(
        escape_glob(path), f"{ID} bigint, {PREDICTION} double", header=True
    )


def fill_template(template_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Left join predictions onto the template's ids; unmatched ids get a null prediction."""
    return template_df.select(ID).join(predictions_df, ID, "left")


def validate_against_template(
    submission_df: DataFrame, template_df: DataFrame
) -> DataFrame:
    """Assign each id a status: ``missing``, ``unexpected``, ``null_prediction`` or ``ok``."""
    submitted_df = submission_df.select(ID, PREDICTION, lit(True).alias("submitted"))
    expected_df = template_df.select(ID, lit(True).alias("expected"))
    status = (
        when(isnull("submitted"), "missing")
        .when(isnull("expected"), "unexpected")
        .when(isnull(PREDICTION), "null_prediction")
        .otherwise("ok")
    )
    return submitted_df.join(expected_df, ID, "full").select(
        ID, PREDICTION, status.alias("status")
    )
