"""Grouped statistics over multiple columns, and exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    log2,
    percentile,
    percentile_approx,
    posexplode,
    sequence,
    signum,
    spark_partition_id,
    struct,
    when,
)

from daybeam.functions.columns import sql_array
from daybeam.operators.long_sites import LargeSites
from daybeam.schema import FEATURE, SITE, TARGET

INDEX, VALUE = "_index", "value"
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# This sketch size gives a quantile rank error of about 0.1%.
SKETCH_SIZE = 1000
_SKETCHES_PER_MERGE = 256
_APPROX_PERCENTILE_ACCURACY = 10_000
_BANDS_PER_OCTAVE, _RANKS_PER_BLOCK = 16, 1024


def summarise(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Unpivot ``columns`` and aggregate ``value``, returning one row per group and ``feature``.

    The unpivot runs in the aggregation stage, so only partial aggregates are shuffled.
    This is several times faster than a wide aggregate, which is too large for code generation.
    """
    return _with_feature_names(
        _unpivot(rows, columns).groupBy(*keys, INDEX).agg(*agg_exprs), columns
    )


def summarise_with_medians(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Like :func:`summarise`, but also compute the exact ``median`` for groups of any size."""
    return _with_feature_names(
        compute_exact_median(
            _unpivot(rows, columns), [*keys, INDEX], VALUE, *agg_exprs
        ),
        columns,
    )


def compute_global_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column, omitting all-null columns.

    Values must be finite and single precision. The first pass finds the magnitude buckets that
    contain the middle values. The second counts each distinct value in them (under a million per
    bucket). Both use simple aggregates that support code generation.
    """
    values = _unpivot(rows, columns).select(INDEX, VALUE).dropna()
    bucket_aggs = (
        F.count(VALUE).alias("rows"),
        F.min(VALUE).alias("low"),
        F.max(VALUE).alias("high"),
    )
    buckets = values.groupBy(INDEX, *_bucket_by_magnitude()).agg(*bucket_aggs)
    column_window = Window.partitionBy(INDEX)
    rows_past_midpoint = (
        F.sum("rows").over(column_window.orderBy("low"))
        - F.sum("rows").over(column_window) / 2
    )
    median_buckets = buckets.withColumn("past", rows_past_midpoint).filter(
        "past BETWEEN 0 AND rows"
    )
    bound_rows = (
        median_buckets.groupBy(INDEX).agg(F.min("low"), F.max("high")).collect()
    )
    bounds_by_index = {index: bounds for index, *bounds in bound_rows}
    lower_bound, upper_bound = (
        lit(
            [
                bounds_by_index.get(index, (0.0, 0.0))[side]
                for index in range(len(columns))
            ]
        )[col(INDEX)]
        for side in (0, 1)
    )
    counts = values.groupBy(
        INDEX, least(greatest(VALUE, lower_bound), upper_bound).alias(VALUE)
    ).count()
    medians = counts.groupBy(INDEX).agg(percentile(VALUE, 0.5, col("count")))
    return {columns[index]: median for index, median in medians.collect()}


def _unpivot(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(
        "*", posexplode(sql_array("double({0})", columns)).alias(INDEX, VALUE)
    )


def aggregate_per_column(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], agg_template: str
) -> DataFrame:
    """Like :func:`summarise`, but for a single SQL aggregate that builds a list or a sketch.

    ``{0}`` in ``agg_template`` is the column placeholder. Spark falls back to sort-based
    aggregation for these when there are many groups, so the unpivot runs after aggregating.
    """
    wide_df = rows.groupBy(*keys).agg(sql_array(agg_template, columns).alias("_all"))
    return _with_feature_names(
        wide_df.select(*keys, posexplode("_all").alias(INDEX, VALUE)), columns
    )


def _with_feature_names(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = lit(list(columns))
    return rows.withColumn(INDEX, names[col(INDEX)]).withColumnRenamed(INDEX, FEATURE)


def unpack_quantiles(quantiles: Column) -> list[Column]:
    """Split an array of the ``QUANTILES`` into one named column per quantile."""
    return [quantiles[index].alias(name) for index, name in enumerate(QUANTILES)]


def compute_approx_quantiles(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the exact ``value_count`` and approximate ``QUANTILES`` per group and column.

    KLL sketches are merged in two stages, so a group present in every input partition does not send
    all its sketches to one task. They are randomised: above ``SKETCH_SIZE`` values, reruns can differ.
    """
    salt = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    sketch_template = f"kll_sketch_agg_double({{0}}, {SKETCH_SIZE})"
    partial_sketches = aggregate_per_column(
        rows.withColumn("_salt", salt), [*keys, "_salt"], columns, sketch_template
    )
    merge_expr = kll_merge_agg_double(VALUE, SKETCH_SIZE).alias(VALUE)
    merged_sketches = partial_sketches.groupBy(*keys, FEATURE).agg(merge_expr)
    count = kll_sketch_get_n_double(VALUE)
    quantiles = kll_sketch_get_quantile_double(VALUE, lit(list(QUANTILES.values())))
    return merged_sketches.select(
        *keys,
        FEATURE,
        count.alias("value_count"),
        *unpack_quantiles(when(count > 0, quantiles)),
    )


def compute_exact_median(
    rows: DataFrame, keys: Sequence[str], column: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each group's exact ``median`` without collecting all its values in one task.

    A mergeable sketch first bounds the middle values. Clamping to those bounds preserves the
    median and leaves few distinct values for the exact aggregate. Any ``extra_aggs`` on the
    column are computed in the same pass.
    """
    margin = 3 / _APPROX_PERCENTILE_ACCURACY
    values = rows.select(*keys, column)
    bounds_expr = percentile_approx(
        column, [0.5 - margin, 0.5 + margin], _APPROX_PERCENTILE_ACCURACY
    )
    bounds = values.groupBy(*keys).agg(bounds_expr.alias("_bracket"))
    clamped = least(greatest(column, col("_bracket")[0]), col("_bracket")[1])
    median = F.median(when(isnotnull(column), clamped)).alias("median")
    return join_summary(values, bounds, keys).groupBy(*keys).agg(median, *extra_aggs)


def rank_distinct_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the zero-based ``first_rank`` and ``last_rank`` of each distinct finite ``value`` per group.

    Values are sorted within magnitude buckets, and only bucket counts are combined across a group.
    A bucket holds under a million distinct single-precision values, regardless of row count.
    """
    value_counts = (
        rows.groupBy(*keys, VALUE)
        .count()
        .withColumn("_band", struct(*_bucket_by_magnitude()))
    )
    bucket_counts = value_counts.groupBy(*keys, "_band").agg(
        F.sum("count").alias("count")
    )

    def count_preceding(*partition_cols: str, order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("count")

    bucket_offsets = bucket_counts.select(
        *keys, "_band", count_preceding(*keys, order_col="_band").alias("_start")
    )
    first_rank = col("_start") + count_preceding(*keys, "_band", order_col=VALUE)
    rank_cols = first_rank.alias("first_rank"), (first_rank + col("count") - 1).alias(
        "last_rank"
    )
    return value_counts.join(bucket_offsets, [*keys, "_band"]).select(
        *keys, VALUE, *rank_cols
    )


def _bucket_by_magnitude() -> tuple[Column, Column]:
    """Return a value's sign and log-scale bucket, which together sort in value order."""
    log_bucket = floor(log2(F.abs(VALUE)) * _BANDS_PER_OCTAVE)
    return signum(VALUE).cast("int"), (signum(VALUE) * log_bucket).cast("long")


def lookup_values_at_ranks(
    ranked_values: DataFrame, requested_ranks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Look up each group's ``value`` at each requested ``rank`` in :func:`rank_distinct_values` output."""
    first_block, last_block, rank_block = (
        expr(f"{name} div {_RANKS_PER_BLOCK}")
        for name in ("first_rank", "last_rank", "rank")
    )
    blocks = ranked_values.withColumn(
        "_block", explode(sequence(first_block, last_block))
    )
    candidates = requested_ranks.withColumn("_block", rank_block).join(
        blocks, [*keys, "_block"]
    )
    return candidates.filter("rank BETWEEN first_rank AND last_rank").select(
        *requested_ranks.columns, VALUE
    )


def compute_site_medians(
    rows: DataFrame, column: str, long_sites: LargeSites, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``median`` per site and ``by`` columns, in one pass except for large sites."""
    keys = [SITE, *by]
    return long_sites.route(
        rows,
        short=lambda df: df.groupBy(*keys).agg(F.median(column).alias("median")),
        long=lambda df: compute_exact_median(df, keys, column),
    )


def summarise_production(rows: DataFrame, long_sites: LargeSites) -> DataFrame:
    """Return each site's row count (``train_rows``) and exact median production (``baseline``)."""
    counts = rows.groupBy(SITE).agg(F.count(lit(1)).alias("train_rows"))
    medians = compute_site_medians(rows, TARGET, long_sites).withColumnRenamed(
        "median", "baseline"
    )
    return counts.join(medians, SITE, "left")


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str] = (SITE,),
    how: str = "inner",
) -> DataFrame:
    """Join a grouped aggregate back to its rows while allowing skew join optimisation.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Recomputing the first join key hides the aggregate's partitioning, which forces that shuffle.
    The aggregate is still broadcast if it is small enough at runtime.
    """
    return rows.join(
        summary.withColumn(keys[0], greatest(keys[0], keys[0])), list(keys), how
    )
