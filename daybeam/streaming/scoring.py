"""Incrementally update production forecasts from a stream of weather forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybeam.functions.columns import numeric_columns
from daybeam.functions.features import clip_predictions
from daybeam.functions.times import hour_start
from daybeam.models.examples import INPUTS, input_array
from daybeam.models.store import MODEL_VERSION, SiteModels
from daybeam.operators.datasets import prepare_requests
from daybeam.operators.long_sites import LargeSites
from daybeam.operators.resample import EXTREME_FEATURES, ROW_COUNT
from daybeam.plans.forecasts import STORED_RUN, train_site_models
from daybeam.plans.runs import Run
from daybeam.runtime import broadcast_if_small, checkpoint
from daybeam.schema import ID, KEYS, SITE, TEST_WEATHER, TIME
from daybeam.sources.keyed import KeyedTable, Scope, FULL_SCOPE, filter_by_scope
from daybeam.sources.keys import get_valid_keys
from daybeam.sources.tables import read_table
from daybeam.streaming.feeds import AVAILABLE_NOW, StreamOptions
from daybeam.streaming.means import RunningMeans
from daybeam.streaming.scopes import plan_recompute

_KEY_COLS = [ID, SITE, TIME]


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: StreamOptions = AVAILABLE_NOW,
    run_name: str = STORED_RUN,
) -> DataFrame:
    """Maintain an up-to-date prediction for every requested ID, using a run's saved models.

    If the run's models are missing or incomplete, they are trained and saved before the stream starts.
    Sites that were retrained or retired since the stream last started are rescored.
    """
    run = Run.start(spark, output_dir, run_name)
    keys_df = get_valid_keys(read_table(spark, data_dir, KEYS))
    weather_df = feed.read(spark, data_dir, TEST_WEATHER, further_columns=True)
    if not run.models().is_finished():
        train_site_models(spark, data_dir, run.folder, run.name)
    scorer = IncrementalScorer(
        run.models().load(), keys_df, f"{run.folder}/live_scores/{run.name}"
    )
    return scorer.follow(weather_df, feed)


class IncrementalScorer:
    """Maintains predictions for the requested keys and the resampled weather they are based on."""

    def __init__(self, models: SiteModels, keys_df: DataFrame, job_dir: str):
        self.models = models
        self.recipe = models.design.recipe
        spark = keys_df.sparkSession
        if self.recipe.resampling == "slots":
            raise ValueError("models of quarter-hour slots cannot follow a stream")
        self.keys, self.folder = keys_df, job_dir
        versions_df = checkpoint(models.table.select(SITE, MODEL_VERSION).distinct())
        self.versions = broadcast_if_small(versions_df, versions_df.count())
        min_max_cols = EXTREME_FEATURES if self.recipe.resampling == "stats" else ()
        self.weather = RunningMeans(spark, f"{job_dir}/weather", extremes=min_max_cols)
        self.predictions = KeyedTable(spark, f"{job_dir}/predictions", _KEY_COLS)

    def follow(
        self, weather_df: DataFrame, feed: StreamOptions = AVAILABLE_NOW
    ) -> DataFrame:
        """Process a stream of raw weather forecasts and return the predictions once it terminates."""
        if self.predictions.exists():
            self._catch_up()
        if self.recipe.resampling != "instant":
            weather_df = weather_df.withColumn(TIME, hour_start())
        feed.run(weather_df, self.update, self.folder)
        predictions_df = self.predictions.read().drop(INPUTS, MODEL_VERSION)
        return predictions_df.withColumnRenamed(ROW_COUNT, "weather_rows")

    def update(self, weather_df: DataFrame, batch: str) -> None:
        """Ingest a batch of weather and rescore the keys whose inputs changed."""
        changed_df = self.weather.add(weather_df, batch)
        recipe = self.recipe
        if self.predictions.exists():
            value_cols = numeric_columns(weather_df)
            self._score(
                *plan_recompute(
                    changed_df,
                    self._matched,
                    recipe.window_rows,
                    value_cols,
                    recipe.rolling,
                )
            )
        else:
            self._score(
                FULL_SCOPE, self._matched(FULL_SCOPE), LargeSites.find(self.keys)
            )

    def _catch_up(self) -> None:
        """Rescore sites whose model version changed or whose keys were added, changed or removed.

        Rolling means and fills are computed over a site's keys, so its other predictions may change too.
        """
        scored_df = self.predictions.read().select(*_KEY_COLS, MODEL_VERSION)
        removed_df = checkpoint(scored_df.join(self.keys, _KEY_COLS, "anti"))
        pending_df = self._with_versions(self.keys).join(
            scored_df, scored_df.columns, "anti"
        )
        sites_df = checkpoint(
            removed_df.unionByName(pending_df).select(SITE).distinct()
        )
        if num_sites := sites_df.count():
            scope = Scope(
                lambda rows: rows.join(
                    broadcast_if_small(sites_df, num_sites), SITE, "semi"
                )
            )
            self._score(
                scope, self._matched(scope), LargeSites.find(self.keys), removed_df
            )

    def _score(
        self,
        scope: Scope,
        joined_df: DataFrame,
        long_sites: LargeSites | None = None,
        gone: DataFrame | None = None,
    ) -> None:
        rows = filter_by_scope(
            scope, prepare_requests(joined_df, self.recipe, long_sites)
        )
        rows = self._with_versions(rows)
        compare_cols = [*_KEY_COLS, ROW_COUNT, INPUTS, MODEL_VERSION]
        if self.predictions.exists():
            rows = rows.withColumn(INPUTS, input_array(self.models.design.inputs))
            rows = rows.join(self.predictions.read(scope), compare_cols, "anti")
        scored_df = self.models.predict(self.models.pack(rows))
        self.predictions.upsert(
            scored_df.select(*compare_cols, clip_predictions()), gone=gone
        )

    def _with_versions(self, rows: DataFrame) -> DataFrame:
        """Add the model version for each row's site, or 0 if the site has no model."""
        return rows.join(self.versions, SITE, "left").fillna(0, MODEL_VERSION)

    def _matched(self, scope: Scope) -> DataFrame:
        weather_df = self.weather.read(scope, counted=True)
        return (
            filter_by_scope(scope, self.keys)
            .join(weather_df, [SITE, TIME], "left")
            .fillna(0, ROW_COUNT)
        )
