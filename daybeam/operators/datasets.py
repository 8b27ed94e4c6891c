"""Build training and test sets from weather data, production targets and request keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit

from daybeam.functions.columns import move_columns_first, columns_except, pick
from daybeam.functions.features import INTERACTIONS
from daybeam.functions.times import slot_number
from daybeam.operators import resample
from daybeam.operators.cleaning import DEFAULT_RULES, CleaningRules
from daybeam.operators.filling import interpolate_within_hour
from daybeam.operators.folds import with_folds
from daybeam.operators.long_sites import LargeSites
from daybeam.operators.series import (
    ROLLING_FEATURES,
    WINDOW_ROWS,
    SiteSeries,
    transform_site_series,
    add_rolling_means,
    get_rolling_column_name,
)
from daybeam.operators.stages import ColumnDropper, ConstantFiller, FeatureAdder
from daybeam.operators.summaries import join_summary
from daybeam.schema import (
    ESTIMATED_FLAG,
    FOLD_COL,
    ID,
    KEYS,
    ROW_INDEX_COL,
    SITE,
    SITE_ROW_COUNT_COL,
    TARGET,
    TARGETS,
    TEST_WEATHER,
    TIME,
)
from daybeam.sources.keys import get_valid_keys
from daybeam.sources.tables import Tables, union_training_weather

RESAMPLING_METHODS = ("mean", "stats", "slots", "instant")
ROW_KEY = (SITE, TIME, ESTIMATED_FLAG)
_NON_FEATURE_COLUMNS = (
    SITE,
    TIME,
    ID,
    TARGET,
    FOLD_COL,
    ROW_INDEX_COL,
    SITE_ROW_COUNT_COL,
    resample.ROW_COUNT,
)

# Weather features that have shown no predictive signal.
UNINFORMATIVE_FEATURES = (
    "elevation_m",
    "fresh_snow_1h_cm",
    "ceiling_height_agl_m",
    "snow_density_kgm3",
    "wind_speed_w_1000hpa_ms",
    "snow_drift_idx",
    "fresh_snow_3h_cm",
    "is_in_shadow_idx",
    "dew_or_rime_idx",
    "fresh_snow_6h_cm",
    "prob_rime_p",
)


@dataclass(frozen=True)
class DatasetConfig:
    """Preprocessing settings, shared by the training and test sets to keep them consistent.

    resampling: ``mean`` for hourly means, ``stats`` to add hourly min and max, ``slots`` for one
        column per feature and quarter hour, or ``instant`` to keep the original weather
        timestamps and interpolate hourly production onto them.
    rolling: features that get a rolling mean over ``window_rows``. If non-empty, all columns are
        then backfilled.
    cleaning: the rules that remove faulty training rows, or ``None`` to skip cleaning.
    time_features: ``cyclic``, ``calendar`` or ``none``.
    fill_value: replaces remaining null features; ``None`` leaves them for the model to handle.
    """

    resampling: str = "mean"
    rolling: tuple[str, ...] = ROLLING_FEATURES
    window_rows: int = WINDOW_ROWS
    cleaning: CleaningRules | None = DEFAULT_RULES
    time_features: str = "none"
    month_period: float = 1
    interactions: tuple[str, ...] = ()
    drop: tuple[str, ...] = ()
    fill_value: float | None = None

    def __post_init__(self):
        if self.resampling not in RESAMPLING_METHODS:
            raise ValueError(
                f"resampling must be one of {RESAMPLING_METHODS}, not {self.resampling!r}"
            )

    def resample(
        self,
        weather_df: DataFrame,
        by: tuple[str, ...] = (),
        include_count: bool = False,
    ) -> DataFrame:
        """Aggregate raw weather to one row per site, ``by`` columns and timestamp."""
        if self.resampling == "instant":
            return resample.average_by_time(weather_df, by, counted=include_count)
        if self.resampling == "slots":
            return resample.pivot_hourly_slots(weather_df, by)
        min_max_features = (
            resample.EXTREME_FEATURES if self.resampling == "stats" else ()
        )
        return resample.average_by_hour(weather_df, by, min_max_features, include_count)

    def smooth(self, series: SiteSeries, value_cols: list[str]) -> SiteSeries:
        """Add the rolling means, then backfill them along with ``value_cols``."""
        if not self.rolling:
            return series
        rolling_cols = [
            get_rolling_column_name(name, self.window_rows) for name in self.rolling
        ]
        return add_rolling_means(series, self.rolling, self.window_rows).backfill(
            value_cols + rolling_cols
        )

    def feature_stages(self) -> PipelineModel:
        """Build a Spark ML pipeline of the row-wise feature transformations."""
        stages = [
            FeatureAdder(
                timeFeatures=self.time_features,
                monthPeriod=self.month_period,
                interactions=self.interactions,
            ),
            ColumnDropper(inputCols=self.drop),
        ]
        if self.fill_value is not None:
            stages.append(ConstantFiller(value=self.fill_value))
        return PipelineModel(stages)


JOINED = DatasetConfig(rolling=(), cleaning=None)
MEAN = DatasetConfig()
STATS = DatasetConfig("stats")
INSTANT = DatasetConfig("instant", rolling=(), cleaning=None)
SLOTS = DatasetConfig("slots", rolling=(), cleaning=None)
FEATURED = DatasetConfig(
    time_features="cyclic", interactions=(*INTERACTIONS,), drop=UNINFORMATIVE_FEATURES
)
FEATURED_STATS = replace(FEATURED, resampling="stats")
CALENDAR = DatasetConfig(
    time_features="calendar",
    interactions=(
        "sun_rad_1",
        "sun_rad_2",
        "sun_wind_2",
        "temp_sun",
        "rad_day_1",
        "mult_coulds",
    ),
    drop=UNINFORMATIVE_FEATURES,
    fill_value=0.0,
)


def training_set(
    tables: Tables,
    recipe: DatasetConfig = MEAN,
    folds: int | None = None,
    long_sites: LargeSites | None = None,
) -> DataFrame:
    """Build the training set, with one row per site, timestamp and weather source.

    If ``folds`` is set, drop unlabelled rows and add ``row_index``, ``site_rows`` and ``fold``.
    """
    df = join_weather_with_targets(tables, recipe)
    if recipe.rolling or recipe.cleaning or folds:
        long_sites = long_sites or find_large_training_sites(tables, recipe)
        df = clean_training_rows(df, recipe, folds, long_sites)
    return recipe.feature_stages().transform(df)


def find_large_training_sites(tables: Tables, recipe: DatasetConfig) -> LargeSites:
    """Find the sites whose training set may exceed the row limit."""
    if recipe.resampling != "instant":
        return find_large_hourly_sites(tables[TARGETS])
    weather_keys_df = union_training_weather(tables).select(*ROW_KEY)
    return LargeSites.after_reducing(weather_keys_df, weather_keys_df.distinct())


def join_weather_with_targets(
    tables: Tables, recipe: DatasetConfig = JOINED
) -> DataFrame:
    """Resample observed and forecast weather and join it with measured production."""
    weather_df = recipe.resample(union_training_weather(tables), by=(ESTIMATED_FLAG,))
    # Replicate the narrow targets per flag so the join does not reshuffle the wide weather data.
    targets_df = tables[TARGETS].filter(col(TARGET).isNotNull())
    replicated_df = targets_df.select(
        SITE, TIME, TARGET, explode(lit([0, 1])).alias(ESTIMATED_FLAG)
    )
    labels_df = resample.average_by_time(replicated_df, by=[ESTIMATED_FLAG])
    join_keys = [SITE, ESTIMATED_FLAG, TIME]
    if recipe.resampling == "instant":
        # Likewise, shuffle only the weather key columns for the hourly interpolation.
        weather_keys_df = union_training_weather(tables).select(join_keys).distinct()
        labels_df = interpolate_within_hour(
            weather_keys_df.join(labels_df, join_keys, "left")
        )
        joined_df = weather_df.join(labels_df.dropna(subset=TARGET), join_keys, "left")
    else:
        joined_df = weather_df.join(labels_df, join_keys)
    return move_columns_first(joined_df, *ROW_KEY, TARGET)


def find_large_hourly_sites(targets_df: DataFrame) -> LargeSites:
    """Find the sites whose hourly training set may exceed the row limit."""
    return LargeSites.find(targets_df, hourly_row_bound())


def hourly_row_bound() -> Column:
    """Return an aggregate over targets that bounds hourly training rows at two per measured hour."""
    hour_index = slot_number(minutes=60)
    return 2 * least(count(lit(1)), F.max(hour_index) - F.min(hour_index) + 1)


def clean_training_rows(
    labelled: DataFrame,
    recipe: DatasetConfig = MEAN,
    folds: int | None = None,
    long_sites: LargeSites | None = None,
) -> DataFrame:
    """Apply smoothing, fault removal and fold assignment to each site's time series."""

    def clean_series(series: SiteSeries) -> SiteSeries:
        # Hourly labels are never backfilled, so their spread can share a sort with the rolling means.
        rules = recipe.cleaning
        labels_are_final = recipe.resampling != "instant"
        if rules and labels_are_final:
            series = rules.with_spread(series)
        series = recipe.smooth(series, columns_except(labelled, ROW_KEY))
        if rules and not labels_are_final:
            series = rules.with_spread(series)
        if rules:
            series = series.transform(rules.remove_faults)
        if folds:
            series = series.transform(lambda df: df.dropna(subset=TARGET)).numbered()
        return series

    cleaned_df = transform_site_series(
        labelled, [TIME, ESTIMATED_FLAG], clean_series, long_sites
    )
    return with_folds(cleaned_df, folds) if folds else cleaned_df


def request_set(
    tables: Tables, recipe: DatasetConfig = MEAN, long_sites: LargeSites | None = None
) -> DataFrame:
    """Build the test set: one feature row per request id that has a site and a valid timestamp."""
    keys_df = get_valid_keys(tables[KEYS])
    weather_df = recipe.resample(tables[TEST_WEATHER])
    long_sites = long_sites or LargeSites.find(keys_df)
    # Only large sites can have a skewed (site, hour) key, which requires a splittable join.
    join_fn = join_summary if long_sites.exist else DataFrame.join
    return prepare_requests(
        join_fn(keys_df, weather_df, [SITE, TIME], "left"), recipe, long_sites
    )


def prepare_requests(
    df: DataFrame, recipe: DatasetConfig = MEAN, long_sites: LargeSites | None = None
) -> DataFrame:
    """Apply smoothing and feature stages to request keys left-joined with resampled weather."""
    if recipe.rolling:
        feature_cols = get_feature_columns(df)
        df = transform_site_series(
            df,
            [TIME, ID],
            lambda series: recipe.smooth(series, feature_cols),
            long_sites,
        )
    df = move_columns_first(df.withColumn(ESTIMATED_FLAG, lit(1)), ID, *ROW_KEY)
    return recipe.feature_stages().transform(df)


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the feature column names of a training or test set."""
    return columns_except(df, _NON_FEATURE_COLUMNS)


def split_features_and_label(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a training set into feature and label DataFrames, both keyed by ``ROW_KEY``."""
    return df.drop(TARGET), pick(df, [*ROW_KEY, TARGET])
