"""Shared helpers for training jobs: loading training data and storing run outputs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from daybeam.functions.features import CLIP_BELOW, clip_predictions
from daybeam.models.examples import Examples
from daybeam.models.store import ModelStore
from daybeam.operators.datasets import (
    FEATURED,
    DatasetConfig,
    get_feature_columns,
    training_set,
)
from daybeam.operators.folds import NUM_FOLDS
from daybeam.operators.screening import ScreeningResult, screen
from daybeam.runtime import resolve_output_dir, create_small_dataframe
from daybeam.schema import ID, KEYS, REQUEST_TABLES, TRAINING_TABLES
from daybeam.sources.files import slugify_run_name
from daybeam.sources.stored import StoredPipeline, StoredTable
from daybeam.sources.submission import fill_template, write_submission
from daybeam.sources.tables import Tables, read_tables

log = logging.getLogger(__name__)

# Either the directory containing the input tables, or the already loaded tables.
TableSource = str | Tables


@dataclass(frozen=True)
class Run:
    """A named run whose output directory holds ``submissions/``, ``models/`` and other tables."""

    spark: SparkSession
    folder: str
    name: str

    @classmethod
    def start(cls, spark: SparkSession, output_dir: str | None, name: str) -> Run:
        """Create a run, validating its name up front so it cannot fail after hours of training."""
        return cls(spark, resolve_output_dir(spark, output_dir), slugify_run_name(name))

    def models(self, other_run: str | None = None) -> ModelStore:
        """Return the model store for this run, or for another run in the same directory."""
        return ModelStore(self.spark, self.folder, other_run or self.name)

    def pipeline(self) -> StoredPipeline:
        """Return a handle to the run's fitted Spark ML pipeline at ``pipelines/<run name>``."""
        return StoredPipeline(self.spark, f"{self.folder}/pipelines/{self.name}")

    def screen(self, tables: Tables) -> ScreeningResult:
        """Validate site sizes and append the invalid row counts to ``inputs/<run name>``."""
        result = screen(tables)
        screened_at = datetime.now(UTC)
        counts = [
            {
                "screened_at": screened_at,
                "input_table": table,
                "status": status,
                "row_count": count,
            }
            for (table, status), count in result.counts.items()
        ]
        self.table("inputs").append(create_small_dataframe(self.spark, counts))
        return result

    def table(self, kind: str) -> StoredTable:
        """Return a handle to the run's output table at ``<kind>/<run name>``."""
        return StoredTable(self.spark, f"{self.folder}/{kind}/{self.name}")

    def record(self, kind: str, df: DataFrame) -> DataFrame:
        """Overwrite the run's ``kind`` table with ``df`` and read it back."""
        table = self.table(kind)
        table.replace(df)
        log.info("recorded %s", table.path)
        return table.read()

    def record_best(self, trials: DataFrame) -> DataFrame:
        """Write each site's best trial to ``settings/<run name>`` and return the stored rows."""
        return self.record("settings", trials.filter("is_best").drop("is_best"))

    def submit(
        self,
        tables: Tables,
        predictions: DataFrame,
        clip_below: float = CLIP_BELOW,
        one_file: bool = False,
    ) -> DataFrame:
        """Write a submission with every requested id, and return its rows."""
        submission = fill_template(
            tables[KEYS], predictions.select(ID, clip_predictions(below=clip_below))
        )
        return write_submission(submission, self.folder, self.name, one_file)


def open_tables(spark: SparkSession, source: TableSource, *names: str) -> Tables:
    """Return only the named tables, reading and validating them if ``source`` is a path."""
    if isinstance(source, str):
        return read_tables(spark, source, *names)
    return {name: source[name] for name in names}


def open_all_tables(spark: SparkSession, source: TableSource) -> Tables:
    """Return all five input tables required for a forecast."""
    return open_tables(spark, source, *TRAINING_TABLES, *REQUEST_TABLES)


def load_rows_with_folds(
    spark: SparkSession, data_dir: str, config: DatasetConfig = FEATURED
) -> DataFrame:
    """Load the training set for all sites, with cross-validation folds assigned."""
    return training_set(
        read_tables(spark, data_dir, *TRAINING_TABLES), config, NUM_FOLDS
    )


def load_training_examples(
    spark: SparkSession, data_dir: str, config: DatasetConfig = FEATURED
) -> Examples:
    """Load the training set for all sites as ``Examples``, ready for fitting."""
    train_df = load_rows_with_folds(spark, data_dir, config)
    return Examples.pack(train_df, get_feature_columns(train_df))
