"""Weather data quality reports: coverage, gaps, distributions, drift and forecast skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    element_at,
    expr,
    first,
    isnull,
    lag,
    lit,
    minute,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from daybeam.functions.columns import sql_per_column, move_columns_first
from daybeam.functions.times import slot_number, slot_start
from daybeam.operators.resample import ROW_COUNT, average_by_hour, average_by_time
from daybeam.operators.summaries import (
    INDEX,
    VALUE,
    join_summary,
    compute_approx_quantiles,
    summarise,
)
from daybeam.schema import (
    CONSTANT_TOLERANCE,
    ESTIMATED_WEATHER,
    FEATURE,
    ISSUE_TIME,
    OBSERVED_WEATHER,
    SITE,
    SOURCE,
    TIME,
    WEATHER_FEATURES,
)
from daybeam.sources.tables import read_table, read_tables, read_weather

_SLOT_MINUTES = 15
_WORD_BITS = 64


def minute_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of hours in which each minute value occurs, per site and source."""
    series_keys = [SITE, SOURCE]
    times = read_weather(spark, data_dir).select(
        *series_keys,
        slot_number(minutes=60).alias("hour"),
        minute(TIME).alias("minute"),
    )
    # The second grouping set adds one row per hour with a null minute, used to count total hours.
    hour_keys = [*series_keys, "hour"]
    counts = times.groupingSets(
        [[*hour_keys, "minute"], hour_keys], *hour_keys, "minute"
    ).count()
    minute_counts = counts.groupBy(*series_keys, "minute").agg(
        F.sum("count").alias(ROW_COUNT), count(lit(1)).alias("hour_count")
    )
    total_hours = F.max("hour_count").over(Window.partitionBy(*series_keys))
    return minute_counts.withColumn(
        "hour_share", col("hour_count") / total_hours
    ).dropna(subset="minute")


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing 15-minute slots per site and source, which row-based windows would span.

    Populated slots are first packed into 64-bit bitmasks, so a year of one site's data needs fewer
    than 600 rows to shuffle and sort, regardless of how many feeds it has.
    """
    slot = slot_number(_SLOT_MINUTES)
    slots = read_weather(spark, data_dir).withColumns(
        {"slot": slot, "bit": slot % _WORD_BITS}
    )
    bitmasks = slots.groupBy(SITE, SOURCE, expr("slot - bit").alias("start")).agg(
        expr("bit_or(shiftleft(1L, int(bit)))").alias("bits")
    )
    present_slots_sql = f"filter(sequence(start, start + {_WORD_BITS - 1}), s -> getbit(bits, s - start) = 1)"
    window = Window.partitionBy(SITE, SOURCE).orderBy("start")
    slot_pairs = (
        bitmasks.withColumn("present", expr(present_slots_sql))
        .withColumn("before", lag(element_at("present", -1)).over(window))
        .select("*", posexplode("present").alias("position", "next"))
        .withColumn("seen", expr("coalesce(get(present, position - 1), before)"))
    )
    return slot_pairs.filter("next > seen + 1").select(
        SITE,
        SOURCE,
        slot_start(col("seen") + 1, _SLOT_MINUTES).alias("gap_start"),
        slot_start(col("next") - 1, _SLOT_MINUTES).alias("gap_end"),
        (col("next") - col("seen") - 1).alias("missing_slots"),
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and summary statistics for every feature, per site and source."""
    return summarise(
        read_weather(spark, data_dir),
        [SITE, SOURCE],
        WEATHER_FEATURES,
        count(VALUE).alias("value_count"),
        count_if(isnull(VALUE)).alias("null_count"),
        F.min(VALUE).alias("min_value"),
        F.max(VALUE).alias("max_value"),
        avg(VALUE).alias("mean_value"),
        stddev_pop(VALUE).alias("std_value"),
        F.min(VALUE).eqNullSafe(F.max(VALUE)).alias("is_constant"),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of every observed feature, per site."""
    return compute_approx_quantiles(
        read_table(spark, data_dir, OBSERVED_WEATHER), [SITE], WEATHER_FEATURES
    )


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each site's hourly training and test weather.

    ``shift`` is the change in mean, in training standard deviations. ``outside_share`` is the
    fraction of test values outside the training range, where tree models cannot extrapolate.
    """
    hourly_df = average_by_hour(read_weather(spark, data_dir), [SOURCE])
    features = sorted(WEATHER_FEATURES)
    is_test = col(SOURCE) == "test"
    train_stats = summarise(
        hourly_df.filter(~is_test),
        [SITE],
        features,
        count(VALUE).alias("size"),
        avg(VALUE).alias("mean"),
        stddev_pop(VALUE).alias("deviation"),
        F.min(VALUE).alias("lowest"),
        F.max(VALUE).alias("highest"),
    )
    sorted_stats = sort_array(collect_list(struct(*train_stats.drop(SITE).columns)))
    site_stats = train_stats.groupBy(SITE).agg(sorted_stats.alias("train"))
    feature_stats = col("train")[col(INDEX)]
    train_mean = first(feature_stats["mean"])
    train_std = first(feature_stats["deviation"])
    is_out_of_range = ~col(VALUE).between(
        feature_stats["lowest"], feature_stats["highest"]
    )
    return summarise(
        join_summary(hourly_df.filter(is_test), site_stats),
        [SITE],
        features,
        first(feature_stats["size"]).alias("train_count"),
        count(VALUE).alias("test_count"),
        train_mean.alias("train_mean"),
        avg(VALUE).alias("test_mean"),
        when(
            train_std >= CONSTANT_TOLERANCE, (avg(VALUE) - train_mean) / train_std
        ).alias("shift"),
        avg(is_out_of_range.cast("int")).alias("outside_share"),
    )


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather forecast bias and MAE by site, feature and lead time in days."""
    tables = read_tables(spark, data_dir, OBSERVED_WEATHER, ESTIMATED_WEATHER)
    observed_df = average_by_time(tables[OBSERVED_WEATHER])
    forecast_df = average_by_time(
        tables[ESTIMATED_WEATHER].dropna(subset=ISSUE_TIME), by=[ISSUE_TIME]
    )
    joined_df = forecast_df.alias("forecast").join(
        observed_df.alias("observed"), [SITE, TIME]
    )
    errors = joined_df.select(
        SITE,
        datediff(col(TIME).cast("date"), col(ISSUE_TIME).cast("date")).alias(
            "lead_days"
        ),
        *sql_per_column("forecast.{0} - observed.{0}", WEATHER_FEATURES),
    )
    summary = summarise(
        errors,
        [SITE, "lead_days"],
        WEATHER_FEATURES,
        count(VALUE).alias("pair_count"),
        avg(VALUE).alias("bias"),
        avg(F.abs(VALUE)).alias("mae"),
    )
    return move_columns_first(summary.filter("pair_count > 0"), SITE, FEATURE)
