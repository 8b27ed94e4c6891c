"""Retrain on newer data and promote the new model only at sites where it performs better."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybeam.functions.features import clip_predictions
from daybeam.models import presets
from daybeam.models.examples import Examples
from daybeam.models.settings import Learners
from daybeam.models.store import ModelSpec, SiteModels
from daybeam.operators.datasets import FEATURED, ROW_KEY
from daybeam.operators.errors import error, mae
from daybeam.operators.folds import LAST_FOLD
from daybeam.plans.runs import Run, load_training_examples
from daybeam.runtime import checkpoint
from daybeam.schema import FOLD_COL, SITE, TARGET

_MODEL_ROLES = ("incumbent", "challenger")


def model_promotion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str = "Serving Models",
    learner: Learners = presets.SERVING,
) -> DataFrame:
    """Train a challenger on each site's first four folds and compare it with the incumbent on the fifth.

    Challengers with a lower MAE are promoted in a single write; the replaced models remain
    available through ``ModelStore.load(version=...)``. If a site has no serving model, one is
    first trained on its first three folds. Decisions and error metrics are appended to
    ``promotions/<run name>``. Returns the fifth fold with predictions from the incumbent, the
    challenger and the resulting serving model.
    """
    run, examples = Run.start(spark, output_dir, run_name), load_training_examples(
        spark, data_dir
    )
    examples, store = examples.of_sites(examples.trainable_sites()), run.models()
    spec = ModelSpec.of(FEATURED, examples.inputs, learner)

    def get_examples_before(fold: int) -> Examples:
        return examples.with_rows(examples.rows.filter(col(FOLD_COL) < fold))

    incumbents = store.train(
        get_examples_before(LAST_FOLD - 1), FEATURED, learner, refit_changed=False
    )
    challengers = SiteModels(spec, spec.fit(get_examples_before(LAST_FOLD)))
    holdout = examples.of_fold(LAST_FOLD)
    for role, models in zip(_MODEL_ROLES, (incumbents, challengers)):
        holdout = holdout.with_rows(
            models.predict(holdout, role).withColumn(role, clip_predictions(role))
        )
    holdout = holdout.with_rows(checkpoint(holdout.rows))

    mae_exprs = [mae(role).alias(f"{role}_mae") for role in _MODEL_ROLES]
    # Summing per-row differences gives exactly 0 for identical models, regardless of summation order.
    error_reduction = F.sum(F.abs(error("incumbent")) - F.abs(error("challenger")))
    decisions = checkpoint(
        holdout.rows.groupBy(SITE).agg(
            *mae_exprs, (error_reduction > 0).alias("promoted")
        )
    )
    run.table("promotions").append(
        decisions.withColumn("version", lit(store.table.version()))
    )
    store.add(
        challengers.table.join(decisions.filter("promoted"), SITE, "semi"),
        get_examples_before(LAST_FOLD),
    )

    serving_predictions = store.load().predict(holdout).join(decisions, SITE)
    return serving_predictions.select(
        *ROW_KEY, TARGET, *_MODEL_ROLES, "promoted", clip_predictions()
    )
