"""Data quality reports for training inputs: completeness, key validity and production readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    covar_pop,
    isnotnull,
    lit,
    size,
    stddev_pop,
    when,
)

from daybeam.functions.times import hour_start
from daybeam.operators import datasets
from daybeam.operators.cleaning import (
    DEFAULT_RULES,
    DIFFUSE_RADIATION,
    ROLLING_STD,
    CleaningRules,
    transform_readings,
    find_static_runs,
)
from daybeam.operators.datasets import (
    ROW_KEY,
    get_feature_columns,
    join_weather_with_targets,
    find_large_hourly_sites,
)
from daybeam.operators.series import SiteSeries, transform_site_series
from daybeam.operators.summaries import VALUE, summarise
from daybeam.plans.datasets import train_set
from daybeam.schema import (
    CONSTANT_TOLERANCE,
    ESTIMATED_WEATHER,
    FEATURE,
    ESTIMATED_FLAG,
    KEYS,
    OBSERVED_WEATHER,
    SITE,
    TARGET,
    TARGETS,
    TEST_WEATHER,
    TIME,
    TRAINING_TABLES,
)
from daybeam.sources import keys
from daybeam.sources.tables import (
    InputError,
    append,
    read_table,
    read_tables,
    union_training_weather,
)

_COUNT_COLUMNS = {
    OBSERVED_WEATHER: "observed_rows",
    ESTIMATED_WEATHER: "estimated_rows",
    TARGETS: "target_rows",
    TEST_WEATHER: "test_rows",
    KEYS: "key_rows",
}
_MAX_SITES_IN_MESSAGE = 20


def input_check(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Report each site's row count per input table, and the tables it is missing from.

    If ``strict`` is set, raise ``InputError`` when any site is incomplete.
    """
    tables = read_tables(spark, data_dir, *_COUNT_COLUMNS)
    union_df = append(
        df.select(SITE, lit(name).alias("table")) for name, df in tables.items()
    )
    counts = [
        count_if(col("table") == name).alias(alias)
        for name, alias in _COUNT_COLUMNS.items()
    ]
    missing_tables = [
        when(col(_COUNT_COLUMNS[name]) == 0, name) for name in sorted(_COUNT_COLUMNS)
    ]
    report = (
        union_df.dropna(subset=SITE)
        .groupBy(SITE)
        .agg(*counts)
        .withColumn("missing", array_compact(array(*missing_tables)))
        .withColumn("ready", size("missing") == 0)
    )
    if strict and (
        incomplete := report.filter("NOT ready")
        .orderBy(SITE)
        .take(_MAX_SITES_IN_MESSAGE)
    ):
        messages = (
            f"{row[SITE]!r} lacks {', '.join(row['missing'])}" for row in incomplete
        )
        raise InputError(f"sites are incomplete, among them: {'; '.join(messages)}")
    return report


def rejected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested ids that cannot be forecast, with the reason and raw timestamp."""
    return keys.get_rejected_keys(read_table(spark, data_dir, KEYS))


def drop_static_production(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Filter out meter readings from periods where the value is nearly constant."""
    readings = transform_readings(
        read_table(spark, data_dir, TARGETS), rules.with_spread
    )
    return readings.filter(~rules.is_static()).select(SITE, TIME, TARGET, ROLLING_STD)


def static_stretches(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the periods in which a site's meter was stuck or read zero."""
    return find_static_runs(read_table(spark, data_dir, TARGETS), rules)


def implausible_production(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Report high-production, low-radiation hours at any site and whether cleaning drops them."""
    flagged_df = train_set(spark, data_dir, datasets.JOINED).select(
        *ROW_KEY,
        TARGET,
        DIFFUSE_RADIATION,
        rules.broken_limit().alias("rule"),
        rules.at_dark_site().alias("removed"),
    )
    return flagged_df.dropna(subset="rule")


def cleaning_funnel(
    spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the hourly rows dropped at each step of building the training set, per site."""

    def add_rule_inputs(series: SiteSeries) -> SiteSeries:
        return rules.with_spread(series).backfill([DIFFUSE_RADIATION])

    def count_rows(*steps: str):
        return count_if(col("step").isin(*steps))

    tables = read_tables(spark, data_dir, *TRAINING_TABLES)
    labelled_df = join_weather_with_targets(tables).select(
        *ROW_KEY, TARGET, DIFFUSE_RADIATION
    )
    enriched_df = transform_site_series(
        labelled_df,
        [TIME, ESTIMATED_FLAG],
        add_rule_inputs,
        find_large_hourly_sites(tables[TARGETS]),
    )
    status = when(rules.is_static(), "static").when(
        rules.is_implausible(), "implausible"
    )
    weather_hours = (
        union_training_weather(tables)
        .select(SITE, ESTIMATED_FLAG, hour_start())
        .distinct()
    )
    steps_df = append(
        [
            enriched_df.select(SITE, status.otherwise("kept").alias("step")),
            weather_hours.select(SITE, lit("weather").alias("step")),
            tables[TARGETS].select(SITE),
        ]
    )
    return steps_df.groupBy(SITE).agg(
        count_rows("weather").alias("weather_hours"),
        (count_rows("weather") - count_rows("static", "implausible", "kept")).alias(
            "without_target"
        ),
        *(
            count_rows(step).alias(f"{step}_rows")
            for step in ("static", "implausible", "kept")
        ),
    )


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Pearson correlation with production, per site."""
    train_df = train_set(spark, data_dir, datasets.FEATURED)
    moments = summarise(
        train_df,
        [SITE],
        get_feature_columns(train_df),
        count(VALUE).alias("pair_count"),
        covar_pop(VALUE, TARGET).alias("covariance"),
        stddev_pop(VALUE).alias("of_input"),
        stddev_pop(when(isnotnull(VALUE), col(TARGET))).alias("of_target"),
    )
    correlation = f"""
        CASE WHEN least(of_input, of_target) >= {CONSTANT_TOLERANCE}
             THEN greatest(-1D, least(1D, covariance / of_input / of_target)) END AS correlation"""
    return moments.selectExpr(SITE, FEATURE, "pair_count", correlation)
