"""Jobs that build training sets, test sets and model matrices."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from daybeam.functions.columns import move_columns_first
from daybeam.operators import datasets
from daybeam.operators.datasets import (
    ROW_KEY,
    DatasetConfig,
    get_feature_columns,
    find_large_hourly_sites,
    request_set,
    training_set,
)
from daybeam.operators.folds import NUM_FOLDS
from daybeam.operators.long_sites import LargeSites
from daybeam.operators.scaling import SCALED_FLAG, SiteScalerModel, scaling_statistics
from daybeam.operators.screening import ScreeningResult, screen
from daybeam.runtime import (
    checkpoint,
    map_concurrently,
    resolve_output_dir,
    materialise,
)
from daybeam.schema import (
    FEATURE,
    ESTIMATED_FLAG,
    FOLD_COL,
    ID,
    KEYS,
    REQUEST_TABLES,
    ROW_INDEX_COL,
    SITE,
    TARGET,
    TARGETS,
    TIME,
    TRAINING_TABLES,
)
from daybeam.sources.stored import StoredTable
from daybeam.sources.tables import Tables, append, read_tables

SPLIT = "split"


def train_set(spark: SparkSession, data_dir: str, recipe: DatasetConfig) -> DataFrame:
    """Build the training set for the given dataset config."""
    return training_set(read_tables(spark, data_dir, *TRAINING_TABLES), recipe)


def train_set_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly means of observed and forecast weather with measured production."""
    return train_set(spark, data_dir, datasets.JOINED)


def train_set_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling means to the joined set, back-fill, and drop stuck or implausible readings."""
    return train_set(spark, data_dir, datasets.MEAN)


def train_set_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned training set with hourly minima and maxima added."""
    return train_set(spark, data_dir, datasets.STATS)


def train_set_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join production with each hour's four 15-minute weather slots, pivoted to columns."""
    return train_set(spark, data_dir, datasets.SLOTS)


def train_set_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weather at its native resolution with production interpolated within each hour."""
    return train_set(spark, data_dir, datasets.INSTANT)


def train_set_interpolated_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rolling means to the 15-minute set, back-fill, and drop faulty production readings."""
    return train_set(spark, data_dir, replace(datasets.MEAN, resampling="instant"))


def train_set_featured(
    spark: SparkSession, data_dir: str, month_period: float = 1
) -> DataFrame:
    """Add time encodings and interactions to the cleaned set and drop uninformative features."""
    return train_set(
        spark, data_dir, replace(datasets.FEATURED, month_period=month_period)
    )


def fold_assignment(
    spark: SparkSession, data_dir: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign each cleaned training row a chronological index and contiguous fold within its site."""
    rows = training_set(
        read_tables(spark, data_dir, *TRAINING_TABLES), datasets.MEAN, folds
    )
    return rows.select(*ROW_KEY, ROW_INDEX_COL, FOLD_COL)


def test_set(spark: SparkSession, data_dir: str, recipe: DatasetConfig) -> DataFrame:
    """Build the test set for the given dataset config."""
    return request_set(read_tables(spark, data_dir, *REQUEST_TABLES), recipe)


def test_set_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return back-filled hourly mean forecast weather with rolling means for each requested id.

    Logs the number of rejected keys; the ``rejected_keys`` job lists them.
    """
    tables = read_tables(spark, data_dir, *REQUEST_TABLES)
    return request_set(tables, datasets.MEAN, screen(tables).requests)


def test_set_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test set with hourly minima and maxima added."""
    return test_set(spark, data_dir, datasets.STATS)


def test_set_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each requested hour's four 15-minute forecast weather slots to columns."""
    return test_set(spark, data_dir, datasets.SLOTS)


def test_set_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast weather at each exact requested timestamp, for 15-minute models."""
    return test_set(spark, data_dir, datasets.INSTANT)


def preprocess_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save the median, mean and scale per site and feature for :func:`load_scaler`."""
    tables = read_tables(spark, data_dir, *TRAINING_TABLES)
    long_sites = find_large_hourly_sites(tables[TARGETS])
    rows = training_set(tables, datasets.FEATURED, long_sites=long_sites)
    table = StoredTable(spark, f"{resolve_output_dir(spark, output_dir)}/scaling")
    table.replace(scaling_statistics(rows, get_feature_columns(rows), long_sites))
    return table.read()


def load_scaler(spark: SparkSession, output_dir: str) -> SiteScalerModel:
    """Load the scaler saved by :func:`preprocess_fit`."""
    statistics = StoredTable(spark, f"{output_dir}/scaling").read()
    feature_cols = [
        row[FEATURE] for row in statistics.select(FEATURE).distinct().collect()
    ]
    return SiteScalerModel(statistics, feature_cols)


def model_matrix_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training and test rows, imputed and standardised with per-site training statistics."""
    tables = read_tables(spark, data_dir, *TRAINING_TABLES, *REQUEST_TABLES)
    return _with_split(build_standardised_sets(tables, datasets.FEATURED), SCALED_FLAG)


def model_matrix_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training and test rows with month, hour and six interactions, filling nulls with 0."""
    tables = read_tables(spark, data_dir, *TRAINING_TABLES, *REQUEST_TABLES)
    return _with_split(union_train_and_test(tables, datasets.CALENDAR))


def union_train_and_test(
    tables: Tables,
    recipe: DatasetConfig,
    folds: int | None = None,
    screening: ScreeningResult = ScreeningResult(),
) -> DataFrame:
    """Union the training rows (null id) with the test rows (null label)."""
    is_hourly = recipe.resampling != "instant"
    builders = [
        partial(
            training_set,
            folds=folds,
            long_sites=screening.training if is_hourly else None,
        ),
        partial(request_set, long_sites=screening.requests),
    ]
    spark = tables[KEYS].sparkSession
    return append(
        map_concurrently(spark, lambda build: build(tables, recipe), builders)
    )


def build_standardised_sets(
    tables: Tables,
    recipe: DatasetConfig,
    folds: int | None = None,
    screening: ScreeningResult | None = None,
) -> DataFrame:
    """Build imputed and standardised training and test sets, checking hourly site sizes only once."""
    screening = screening or screen(tables)
    long_sites = screening.training if recipe.resampling != "instant" else None
    return impute_and_standardise(
        union_train_and_test(tables, recipe, folds, screening), long_sites
    )


def impute_and_standardise(
    rows: DataFrame, long_sites: LargeSites | None = None
) -> DataFrame:
    """Fit imputation and scaling on labelled rows only, then apply them to all rows."""
    rows = checkpoint(rows).withColumn(SCALED_FLAG, col(ESTIMATED_FLAG))
    feature_cols = get_feature_columns(rows.drop(ESTIMATED_FLAG))
    # Materialise the statistics so Spark knows their size and broadcasts them, avoiding a shuffle.
    statistics = materialise(
        scaling_statistics(rows.dropna(subset=TARGET), feature_cols, long_sites)
    )
    return SiteScalerModel(statistics, feature_cols).transform(rows)


def _with_split(rows: DataFrame, *leading_cols: str) -> DataFrame:
    split = when(col(ID).isNull(), "train").otherwise("test")
    return move_columns_first(
        rows.withColumn(SPLIT, split),
        SITE,
        SPLIT,
        ID,
        TIME,
        ESTIMATED_FLAG,
        TARGET,
        *leading_cols,
    )
