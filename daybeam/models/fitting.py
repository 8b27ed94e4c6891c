"""Train the models for all sites in one Spark job.

A *fit* is a (site, learner, held-out fold) combination, and a table of fits defines what to train.
Fits are cogrouped with their sites' rows, so thousands of sites, learners and folds train in
parallel. Sites too large for one task use Spark aggregations, which produce the same models.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from daybeam.models.aggregate_fit import fit_by_aggregates
from daybeam.models.examples import FIT_ROWS, INPUTS, Examples, input_matrix
from daybeam.models.regressor import TrainingData, Regressor, fit_regressors
from daybeam.models.scoring import MODEL_SCHEMA, build_model_table, predict_per_learner
from daybeam.models.settings import Learner, Learners, SiteLearners
from daybeam.operators.folds import HOLDOUT_FOLD
from daybeam.operators.long_sites import LargeSites
from daybeam.runtime import broadcast_if_small, checkpoint
from daybeam.schema import (
    FOLD_COL,
    HELD_OUT_COL,
    HISTORY_ROW_COUNT_COL,
    LEARNER_COL,
    MODEL,
    PREDICTION,
    ROW_INDEX_COL,
    SITE,
    SITE_ROW_COUNT_COL,
    TARGET,
)

log = logging.getLogger(__name__)

# Work is estimated as rows times tree levels. A bundle of fits takes from under a second to minutes.
_MIN_BUNDLE_WORK, _MAX_BUNDLE_WORK = 1e6, 5e8
_BUNDLES_PER_CORE = 6
_MAX_PARTITIONS_PER_CORE = 32
_SITES_PER_RANKING = 4096
# A bundle is full when it reaches the site limit or its row capacity, which lies in this range.
_MAX_SITES_PER_BUNDLE = 8
_MIN_BUNDLE_ROWS = 1 << 13
_MAX_BUNDLE_ROWS = 1 << 15
# Maximum total rows for fits that are trained as one batch within a bundle.
_ROWS_FITTED_TOGETHER = 1 << 18
# Also cap the number of fits: each needs its own bin edges and histograms, regardless of row count.
_MAX_FITS_PER_BATCH = 64
_WORK, _BUNDLE = "_work", "_bundle"


def list_fits(
    examples: Examples,
    learners: Learners,
    held_out_folds: Sequence[int] = (HOLDOUT_FOLD,),
) -> DataFrame:
    """List one fit per trainable site, learner and held-out fold; ``HOLDOUT_FOLD`` uses all folds."""
    learner_col = explode(SiteLearners.of(learners).column()).alias(LEARNER_COL)
    return expand_holdout_fits(
        examples.trainable_sites().select(SITE, learner_col), held_out_folds
    )


def expand_holdout_fits(
    learners: DataFrame, held_out_folds: Sequence[int]
) -> DataFrame:
    """Expand a table of sites and ``learner`` settings into one fit per held-out fold.

    ``history_rows`` may be set afterwards to restrict a fit to its site's first N rows.
    """
    return learners.select(
        SITE,
        LEARNER_COL,
        explode(lit(list(held_out_folds))).alias(HELD_OUT_COL),
        lit(None).cast("long").alias(HISTORY_ROW_COUNT_COL),
    )


def fit_models(examples: Examples, fits: DataFrame) -> DataFrame:
    """Train every fit and return the checkpointed model table, with one row per fit."""
    rows = examples.in_folds().rows.select(
        SITE, ROW_INDEX_COL, FOLD_COL, TARGET, INPUTS
    )
    train_examples = examples.with_rows(rows)
    large_sites = examples.long_sites
    if large_sites.exist:
        large_sites = LargeSites.find(examples.sites, F.max(FIT_ROWS))
    models = large_sites.route(
        fits,
        short=lambda routed_fits: _run_fit_bundles(
            train_examples, routed_fits, _fit_model_table, MODEL_SCHEMA
        ),
        long=lambda routed_fits: fit_by_aggregates(train_examples, routed_fits),
    )
    return checkpoint(models)


def held_out_predictions(examples: Examples, fits: DataFrame) -> DataFrame:
    """Train every fit and score its held-out fold, returning one row per fit and held-out row.

    Models trained in a single task are not persisted. The result is lazy, so each action retrains them.
    """

    def fit_and_score_in_task(routed_fits: DataFrame) -> DataFrame:
        schema = (
            examples.rows.drop(INPUTS)
            .schema.add(MODEL, "string")
            .add(PREDICTION, "double")
        )
        return _run_fit_bundles(examples, routed_fits, _predict_held_out, schema)

    def fit_then_score(routed_fits: DataFrame) -> DataFrame:
        fit_keys = routed_fits.selectExpr(
            SITE, f"{LEARNER_COL}.name AS {MODEL}", f"{HELD_OUT_COL} AS {FOLD_COL}"
        )
        rows = examples.rows.join(fit_keys, [SITE, FOLD_COL], "semi")
        scored = predict_per_learner(
            examples.with_rows(rows), fit_models(examples, routed_fits)
        )
        return scored.join(fit_keys, [SITE, MODEL, FOLD_COL], "semi")

    return examples.long_sites.route(
        fits, short=fit_and_score_in_task, long=fit_then_score
    )


def pivot_predictions(predictions: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot predictions from one row per model to one column per model."""
    id_cols = predictions.drop(MODEL, PREDICTION).columns
    model_cols = [
        F.max(when(col(MODEL) == name, col(PREDICTION))).alias(name) for name in names
    ]
    return predictions.groupBy(*id_cols).agg(*model_cols)


def _run_fit_bundles(
    examples: Examples,
    fits: DataFrame,
    run_bundle: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Group the fits into bundles and apply `run_bundle` to each, with a copy of its sites' rows.

    In a large fleet each site maps to one bundle, so rows are shuffled once and the fixed cost per
    tree level is amortised across sites; more rows per core allow more sites per bundle. If there
    are few sites, or one is expensive, a site's fits span many bundles to keep all cores busy.
    """
    levels = greatest(f"{LEARNER_COL}.rounds", lit(10)) * (
        col(f"{LEARNER_COL}.depth") + 2
    )
    fits = fits.join(examples.sites, SITE).withColumn(
        _WORK, levels * col(FIT_ROWS) * 1.0
    )
    fit_count, total_work = fits.agg(count(_WORK), F.sum(_WORK)).fillna(0).first()
    cores = fits.sparkSession.sparkContext.defaultParallelism
    budget = min(
        max(total_work / cores / _BUNDLES_PER_CORE, _MIN_BUNDLE_WORK), _MAX_BUNDLE_WORK
    )
    num_partitions = min(
        max(round(total_work / budget), cores), cores * _MAX_PARTITIONS_PER_CORE
    )
    rows_per_bundle = examples.row_count // cores // _BUNDLES_PER_CORE
    capacity = min(max(rows_per_bundle, _MIN_BUNDLE_ROWS), _MAX_BUNDLE_ROWS)
    log.info("training %d fits in %d tasks", fit_count, num_partitions)

    bundles = checkpoint(_bundled(fits, budget, examples.site_count, capacity))
    site_bundles = broadcast_if_small(
        bundles.select(SITE, _BUNDLE).distinct(), fit_count
    )
    grouped_rows, grouped_fits = (
        df.repartitionById(num_partitions, _BUNDLE).groupBy(_BUNDLE)
        for df in (
            examples.rows.join(site_bundles, SITE),
            bundles.toDF(*bundles.columns),
        )
    )
    return grouped_rows.cogroup(grouped_fits).applyInArrow(run_bundle, schema)


def _bundled(
    fits: DataFrame, budget: float, site_count: int, capacity: int = _MIN_BUNDLE_ROWS
) -> DataFrame:
    """Assign each fit a bundle ID, numbering bundles in descending order of cost.

    Training is CPU-bound, so Spark cannot balance it by data size. Assigning these IDs to
    partitions round-robin does. Sites are ranked within hash groups to avoid a single-task sort.
    Adjacent sites share a bundle until it reaches the work ``budget`` or ``capacity`` rows.
    """
    num_groups = 1 + site_count // _SITES_PER_RANKING
    site_window = Window.partitionBy("_group", SITE).orderBy(
        desc(_WORK), LEARNER_COL, HELD_OUT_COL
    )
    cost_window = Window.partitionBy("_group").orderBy(desc("_cost"), SITE, "_part")
    part_window = Window.partitionBy("_group", SITE, "_part")
    # Convert work to row equivalents: a full work budget counts as `capacity` rows.
    cost_in_rows = ceil(col("_cost") / budget * capacity)
    min_size = lit(capacity // _MAX_SITES_PER_BUNDLE)
    part_size = least(
        greatest(cost_in_rows, col(SITE_ROW_COUNT_COL), min_size), lit(capacity)
    )
    is_first = row_number().over(part_window.orderBy(HELD_OUT_COL)) == 1
    offset = F.sum(when(col("_is_first"), part_size)).over(cost_window) - part_size
    return (
        fits.withColumn("_group", pmod(F.hash(SITE), lit(num_groups)))
        .repartition("_group")
        .withColumn(
            "_part", floor((F.sum(_WORK).over(site_window) - col(_WORK)) / budget)
        )
        .withColumns({"_cost": F.sum(_WORK).over(part_window), "_is_first": is_first})
        .withColumn("_place", floor(offset / capacity).cast("int"))
        .withColumn(_BUNDLE, col("_place") * num_groups + col("_group"))
        .select(_BUNDLE, SITE, LEARNER_COL, HELD_OUT_COL, HISTORY_ROW_COUNT_COL)
    )


def _train_bundle(
    rows: pa.Table, x: np.ndarray, fits: pa.Table
) -> Iterator[tuple[dict, Regressor]]:
    """Yield a bundle's (fit, model) pairs. Fits with the same training rows share preprocessing."""
    y, fold, row_index = (
        rows[name].to_numpy() for name in (TARGET, FOLD_COL, ROW_INDEX_COL)
    )
    sort_order = row_index.argsort(stable=True)
    fits_by_subset = defaultdict(list)
    is_trainable = (fold != HOLDOUT_FOLD) & np.isfinite(y)
    for fit in fits.to_pylist():
        fits_by_subset[
            fit.get(SITE), fit[HELD_OUT_COL], fit[HISTORY_ROW_COUNT_COL]
        ].append(fit)
    trainable_masks = {
        site: is_trainable & site_mask
        for site, site_mask in _site_masks(rows, fits).items()
    }

    def build_training_data(
        site: str | None, held_out_fold: int, history_rows: int | None
    ) -> TrainingData:
        train_mask = trainable_masks[site] & (fold != held_out_fold)
        if history_rows is not None:
            train_mask &= row_index < history_rows
        train_idx = sort_order[train_mask[sort_order]]
        return TrainingData(
            x[train_idx], y[train_idx], row_index[train_idx].astype(np.int64)
        )

    for subsets in _batch_subsets(
        {
            subset: np.count_nonzero(trainable_masks[subset[0]])
            for subset in fits_by_subset
        }
    ):
        yield from _train_batch(
            [
                (build_training_data(*subset), fits_by_subset[subset])
                for subset in subsets
            ]
        )


def _site_masks(rows: pa.Table, fits: pa.Table) -> dict[str | None, np.ndarray]:
    """Return a row mask per site in `fits`. Without a site column, one mask selects all rows."""
    if SITE not in fits.column_names:
        return {None: np.ones(len(rows), bool)}
    return {
        site.as_py(): pc.equal(rows[SITE], site).to_numpy()
        for site in fits[SITE].unique()
    }


def _batch_subsets(subset_sizes: dict[tuple, int]) -> Iterator[list[tuple]]:
    """Group training subsets, in order, into batches small enough to be fitted together."""
    batch, batch_rows = [], 0
    for subset, size in subset_sizes.items():
        if batch and (
            batch_rows + size > _ROWS_FITTED_TOGETHER
            or len(batch) == _MAX_FITS_PER_BATCH
        ):
            yield batch
            batch, batch_rows = [], 0
        batch.append(subset)
        batch_rows += size
    if batch:
        yield batch


def _train_batch(
    subsets: Sequence[tuple[TrainingData, list[dict]]],
) -> Iterator[tuple[dict, Regressor]]:
    """Yield a batch's (fit, model) pairs, training all fits of each learner in shared passes."""
    by_learner = defaultdict(list)
    for training_data, fits in subsets:
        for fit in fits:
            by_learner[Learner(**fit[LEARNER_COL])].append((fit, training_data))
    for learner, pairs in by_learner.items():
        fits, training_data = zip(*pairs)
        yield from zip(fits, fit_regressors(learner, training_data))


def _fit_model_table(rows: pa.Table, fits: pa.Table) -> pa.Table:
    return build_model_table(_train_bundle(rows, input_matrix(rows), fits))


def _predict_held_out(rows: pa.Table, fits: pa.Table) -> pa.Table:
    x = input_matrix(rows)
    fold = rows[FOLD_COL].to_numpy()
    scored_tables = []
    passthrough = rows.drop_columns([INPUTS, _BUNDLE])
    site_masks = _site_masks(rows, fits)
    for fit, model in _train_bundle(rows, x, fits):
        is_held_out = site_masks[fit[SITE]] & (fold == fit[HELD_OUT_COL])
        held_out_rows = passthrough.filter(is_held_out)
        with_model_name = held_out_rows.append_column(
            MODEL, pa.repeat(fit[LEARNER_COL]["name"], len(held_out_rows))
        )
        scored_tables.append(
            with_model_name.append_column(
                PREDICTION, pa.array(model.predict(x[is_held_out]))
            )
        )
    return pa.concat_tables(scored_tables).combine_chunks()
