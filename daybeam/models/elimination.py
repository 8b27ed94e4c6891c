"""Per-site recursive feature elimination: drop unused inputs and refit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, transform, when, zip_with

from daybeam.models.examples import INPUTS, Examples
from daybeam.models.fitting import fit_models, list_fits
from daybeam.models.scoring import GAINS
from daybeam.models.settings import Learner
from daybeam.runtime import materialise
from daybeam.schema import FEATURE, SITE
from daybeam.sources.tables import append


def eliminate_inputs(
    examples: Examples, learner: Learner, held_out_fold: int
) -> tuple[DataFrame, DataFrame]:
    """Drop the inputs that no split uses and refit, until every remaining input is used.

    Returns each site's final model, and its dropped features with their ``dropped_in_round``.
    Each round refits only the sites that dropped a feature in the previous round.
    """
    active_examples, rounds = examples, []
    feature_masks = examples.sites.select(
        SITE, lit([True] * len(examples.inputs)).alias("offered")
    )
    while not rounds or not feature_masks.isEmpty():
        models = fit_models(
            active_examples, list_fits(active_examples, learner, [held_out_fold])
        ).join(feature_masks, SITE)
        used_mask = transform(GAINS, lambda gain: gain > 0)
        round_number = lit(len(rounds) + 1)
        rounds.append(
            materialise(models.withColumns({"used": used_mask, "pass": round_number}))
        )
        feature_masks = (
            rounds[-1].filter("used != offered").selectExpr(SITE, "used AS offered")
        )
        masked_inputs = zip_with(
            INPUTS, "offered", lambda value, keep: when(keep, value)
        )
        rows = examples.rows.join(feature_masks, SITE).withColumn(INPUTS, masked_inputs)
        active_examples = examples.of_sites(feature_masks).with_rows(rows)

    history = append(rounds)
    feature_usage = history.select(
        SITE, "pass", posexplode("used").alias("input", "is_used")
    )
    feature = lit(list(examples.inputs))[col("input")].alias(FEATURE)
    dropped = feature_usage.filter("NOT is_used").groupBy(SITE, feature)
    return history.filter("used = offered"), dropped.agg(
        F.min("pass").alias("dropped_in_round")
    )
