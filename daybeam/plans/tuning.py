"""Jobs for hyperparameter tuning, model and feature selection, and preprocessing comparison."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, nullif

from daybeam.functions.features import clip_predictions
from daybeam.models import presets
from daybeam.models.elimination import eliminate_inputs
from daybeam.models.examples import Examples
from daybeam.models.fitting import fit_models, held_out_predictions, list_fits
from daybeam.models.scoring import (
    compute_errors_by_round,
    compute_feature_importances,
    predict_per_learner,
)
from daybeam.models.search import Search, cross_validate, run_search
from daybeam.models.settings import Learner
from daybeam.operators import datasets
from daybeam.operators.datasets import get_feature_columns, training_set
from daybeam.operators.errors import mae, rank_within_site
from daybeam.operators.folds import NUM_FOLDS, LAST_FOLD
from daybeam.operators.resample import EXTREME_COLUMNS
from daybeam.operators.summaries import compute_site_medians
from daybeam.plans.runs import Run, load_rows_with_folds, load_training_examples
from daybeam.runtime import checkpoint
from daybeam.schema import (
    FEATURE,
    FOLD_COL,
    LEARNER_COL,
    MODEL,
    PREDICTION,
    SITE,
    TARGET,
    TRAINING_TABLES,
)
from daybeam.sources.tables import append, read_tables


def tune_random_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str = "Random Search",
    site: str = presets.MAIN_SITE,
    search: Search = presets.RANDOM_SEARCH,
) -> DataFrame:
    """Tune absolute-loss boosted trees for one site with a cross-validated random search."""
    trials = _tune_site(Run.start(spark, output_dir, run_name), data_dir, site, search)
    param_columns = (
        "rounds",
        "learning_rate",
        "depth",
        "l2_penalty",
        "bins - 1 AS borders",
    )
    return trials.selectExpr("trial", SITE, *param_columns, "cv_mse", "is_best")


def tune_guided_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str = "Guided Search",
    site: str = presets.MAIN_SITE,
    search: Search = presets.GUIDED_SEARCH,
) -> DataFrame:
    """Tune subsampled boosted trees for one site with a staged search guided by earlier scores."""
    trials = _tune_site(Run.start(spark, output_dir, run_name), data_dir, site, search)
    param_columns = ("rounds", "learning_rate", "depth", "row_share", "input_share")
    return trials.select("trial", SITE, "stage", *param_columns, "cv_mse", "is_best")


def _tune_site(run: Run, data_dir: str, site: str, search: Search) -> DataFrame:
    tables = read_tables(run.spark, data_dir, *TRAINING_TABLES)
    site_tables = {name: df.filter(col(SITE) == site) for name, df in tables.items()}
    train_df = training_set(
        site_tables, replace(datasets.FEATURED_STATS, fill_value=0.0), NUM_FOLDS
    )
    trials = run_search(Examples.pack(train_df, get_feature_columns(train_df)), search)
    run.record_best(trials)
    return trials.select("*", f"{LEARNER_COL}.*")


def automatic_model_selection(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[Learner] = presets.MODEL_FAMILIES,
) -> DataFrame:
    """Rank model families (ten by default) per site by cross-validated mean absolute error."""
    examples = load_training_examples(spark, data_dir)
    candidates = list_fits(examples, families)
    hyperparams = candidates.select(SITE, f"{LEARNER_COL}.*")
    model_metadata = hyperparams.selectExpr(SITE, f"name AS {MODEL}", "kind", "loss")
    scores = model_metadata.join(cross_validate(examples, candidates), [SITE, MODEL])
    ranked_df = scores.withColumn("model_rank", rank_within_site("cv_mae", MODEL))
    return ranked_df.withColumn("is_best", col("model_rank") == 1)


def boosting_round_selection(
    spark: SparkSession,
    data_dir: str,
    rounds: int = 100,
    learner: Learner = presets.SQUARED,
) -> DataFrame:
    """Report each site's training and holdout error per boosting round, and flag the best round."""
    examples = load_training_examples(spark, data_dir)
    models = fit_models(
        examples, list_fits(examples, replace(learner, rounds=rounds), [LAST_FOLD])
    )
    round_rank = rank_within_site("holdout_mse", "boosting_round")
    return compute_errors_by_round(examples, models, vectorised=True).withColumn(
        "is_best", round_rank == 1
    )


def feature_importance(
    spark: SparkSession, data_dir: str, learner: Learner = presets.SQUARED
) -> DataFrame:
    """Rank each site's features by their share of a boosted model's loss reduction."""
    examples = load_training_examples(spark, data_dir)
    importances = compute_feature_importances(
        fit_models(examples, list_fits(examples, learner)), examples.inputs
    )
    return importances.withColumn(
        "importance_rank", rank_within_site(desc("importance"), FEATURE)
    )


def feature_elimination(
    spark: SparkSession, data_dir: str, learner: Learner = presets.SQUARED
) -> DataFrame:
    """Build each site's drop list by recursively eliminating features that no tree split uses."""
    examples = load_training_examples(spark, data_dir)
    final_models, dropped_features = eliminate_inputs(examples, learner, LAST_FOLD)
    holdout = examples.of_fold(LAST_FOLD)
    errors = (
        predict_per_learner(holdout, final_models)
        .groupBy(SITE)
        .agg(mae().alias("holdout_mae"))
    )
    report = compute_feature_importances(final_models, examples.inputs).join(
        dropped_features, [SITE, FEATURE], "left"
    )
    importance = nullif("importance", lit(0.0)).alias("importance")
    return report.select(SITE, FEATURE, "dropped_in_round", importance).join(
        errors, SITE
    )


def preparation_comparison(
    spark: SparkSession, data_dir: str, learner: Learner = presets.ABSOLUTE
) -> DataFrame:
    """Compare mean, stats and calendar preprocessing using the same learner and holdout set."""
    stats_df = checkpoint(load_rows_with_folds(spark, data_dir, datasets.STATS))
    means_df = stats_df.drop(*EXTREME_COLUMNS)
    variants = {
        "calendar": datasets.CALENDAR.feature_stages().transform(means_df),
        "mean": datasets.FEATURED.feature_stages().transform(means_df),
        "stats": datasets.FEATURED_STATS.feature_stages().transform(stats_df),
    }
    examples = Examples.of_checkpoint(stats_df, ())
    predictions = append(
        held_out_predictions(
            examples.repack(df, get_feature_columns(df)),
            list_fits(examples, replace(learner, name=variant), [LAST_FOLD]),
        )
        for variant, df in variants.items()
    )
    medians = compute_site_medians(
        stats_df.filter(col(FOLD_COL) != LAST_FOLD), TARGET, examples.long_sites
    )
    scores = (
        predictions.join(medians, SITE)
        .groupBy(SITE, col(MODEL).alias("variant"))
        .agg(
            count(PREDICTION).alias("holdout_rows"),
            mae("median").alias("baseline_mae"),
            mae(clip_predictions()),
        )
    )
    return scores.withColumn("is_best", rank_within_site("mae", "variant") == 1)
