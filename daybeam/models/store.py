"""Model persistence: one directory per run, partitioned by site."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, pmod, transform, xxhash64

from daybeam.models.ensembles import fit_bagged, predict_bagged
from daybeam.models.examples import INPUTS, Examples
from daybeam.models.fitting import fit_models, list_fits
from daybeam.models.scoring import predict
from daybeam.models.settings import Learner, Learners, SiteLearners
from daybeam.operators.cleaning import CleaningRules
from daybeam.operators.datasets import DatasetConfig
from daybeam.runtime import checkpoint
from daybeam.schema import FOLD_COL, MODEL, PREDICTION, ROW_INDEX_COL, SITE, TARGET
from daybeam.sources import files
from daybeam.sources.stored import SitePartitionedTable, StoredTable
from daybeam.sources.tables import InputError, append

log = logging.getLogger(__name__)

MODEL_VERSION = "model_version"
_DESIGN, _FINGERPRINT = "design", "fingerprint"
# Each wave (batch of sites) scans the examples once, so cap the wave count as the fleet grows.
_MAX_WAVES = 16
_WAVE_ROWS_PER_CORE = 250_000


@dataclass(frozen=True)
class ModelSpec:
    """The run configuration needed for scoring. Multiple learners form a bagged ensemble.

    With a single learner, ``by_site`` holds per-site overrides of its size hyperparameters.
    """

    recipe: DatasetConfig
    inputs: tuple[str, ...]
    learners: tuple[Learner, ...]
    by_site: tuple[tuple[str, Learner], ...] = ()

    @classmethod
    def of(
        cls, dataset_config: DatasetConfig, inputs: tuple[str, ...], learners: Learners
    ) -> ModelSpec:
        """Build a spec from a single learner, a list of learners, or one learner per site."""
        learners = SiteLearners.of(learners)
        if learners.by_site and len(learners.names) > 1:
            raise ValueError(
                "stored models can differ by site only in the sizes of one learner"
            )
        by_site = tuple(
            (site, learner) for site, [learner] in sorted(learners.by_site.items())
        )
        return cls(dataset_config, inputs, tuple(learners.default), by_site)

    @property
    def site_learners(self) -> SiteLearners:
        """The learners passed to :meth:`of`, rebuilt as :class:`SiteLearners`."""
        return SiteLearners(
            self.learners, {site: [learner] for site, learner in self.by_site}
        )

    def to_json(self) -> str:
        """Serialise the spec to the JSON stored with the models."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> ModelSpec:
        """Deserialise a spec written by :meth:`to_json`."""
        values = json.loads(
            text, object_hook=lambda d: {k: _lists_to_tuples(v) for k, v in d.items()}
        )
        rules = values["recipe"].pop("cleaning")
        dataset_config = DatasetConfig(
            **values["recipe"], cleaning=rules and CleaningRules(**rules)
        )
        learners = tuple(Learner(**settings) for settings in values["learners"])
        by_site = tuple(
            (site, Learner(**settings)) for site, settings in values["by_site"]
        )
        return cls(dataset_config, values["inputs"], learners, by_site)

    def fit(self, examples: Examples) -> DataFrame:
        """Fit models on the examples and return the model table."""
        if len(self.learners) > 1:
            return fit_bagged(examples, self.learners)
        return fit_models(examples, list_fits(examples, self.site_learners))


def _lists_to_tuples(value):
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


@dataclass(frozen=True)
class SiteModels:
    """A run's spec and fitted models, ready for scoring."""

    design: ModelSpec
    table: DataFrame

    def pack(self, df: DataFrame) -> Examples:
        """Build :class:`Examples` from rows prepared with the spec's dataset config."""
        missing_cols = [name for name in self.design.inputs if name not in df.columns]
        if missing_cols:
            raise InputError(
                f"the models need inputs that are missing: {', '.join(missing_cols)}"
            )
        return Examples.pack(df, self.design.inputs)

    def predict(
        self, examples: Examples, output_col: str = PREDICTION, vectorised: bool = False
    ) -> DataFrame:
        """The examples' rows with an unclipped prediction; null at sites without a model."""
        if examples.inputs != self.design.inputs:
            raise InputError(
                "the examples do not have the inputs that the models were fitted on"
            )
        learners = self.design.learners
        if len(learners) > 1:
            return predict_bagged(
                examples, self.table, learners, output_col, vectorised
            )
        name = learners[0].name
        return predict(examples, self.table, [name], vectorised).withColumnRenamed(
            name, output_col
        )


class ModelStore:
    """Versioned storage for one run's models, under ``<output_dir>/models/<run name>``."""

    def __init__(self, spark: SparkSession, output_dir: str, run_name: str):
        self.table = SitePartitionedTable(
            spark, f"{output_dir}/models/{files.slugify_run_name(run_name)}"
        )
        self.designs = StoredTable(spark, f"{self.table.path}/{_DESIGN}")
        self._finished = f"{self.table.path}/finished"

    def exists(self) -> bool:
        """Return whether the run's model table exists."""
        return self.table.exists()

    def is_finished(self) -> bool:
        """Return whether the training completion marker exists."""
        return files.exists(self.table.spark, self._finished)

    def load(self, unfinished: bool = False, version: int | None = None) -> SiteModels:
        """Load the latest model for each site. No training data is required.

        Set ``unfinished`` to load an incomplete run. Pass an earlier ``table.version()`` to load
        the models as of that version.
        """
        if not unfinished and not self.is_finished():
            raise InputError(f"no finished training run at {self.table.path}")
        spec_json = self.designs.read().first()[_DESIGN]
        models = self.table.read()
        if version is not None:
            models = models.filter(col(MODEL_VERSION) <= version)
        if len(self.table.folders()) > 1:
            latest_version = F.max(MODEL_VERSION).over(Window.partitionBy(SITE))
            models = models.withColumn("_newest", latest_version).filter(
                f"{MODEL_VERSION} = _newest"
            )
        return SiteModels(
            ModelSpec.from_json(spec_json), models.dropna(subset=MODEL).drop("_newest")
        )

    def add(self, models: DataFrame, training_examples: Examples) -> None:
        """Append models as a new version in one write. Superseded versions are retained."""
        versioned_df = models.withColumn(MODEL_VERSION, lit(self.table.version() + 1))
        self.table.append(
            versioned_df.join(_compute_fingerprints(training_examples), SITE)
        )

    def retire(self, sites_df: DataFrame) -> None:
        """Stop serving these sites. Each gets a version without a model; earlier ones remain."""
        tombstones_df = sites_df.select(
            SITE, lit(self.table.version() + 1).alias(MODEL_VERSION)
        )
        self.table.append(
            append([self.table.read().limit(0), tombstones_df.distinct()])
        )

    def train(
        self,
        examples: Examples,
        dataset_config: DatasetConfig,
        learners: Learners,
        waves: int | None = None,
        refit_changed: bool = True,
    ) -> SiteModels:
        """Fit and store models for sites that have none yet, and return all of the run's models.

        With ``refit_changed``, sites whose training data has changed are also refitted, or retired
        if too few rows remain, so the result matches a fresh run. Sites are trained in waves:
        batches sized to saturate the cluster. Each wave is written on completion, so an
        interrupted run loses at most one wave.
        """
        spark = self.table.spark
        spec = ModelSpec.of(dataset_config, examples.inputs, learners)
        model_dfs = []
        pending_df = examples.trainable_sites()
        if self.exists():
            stored_models = self.load(unfinished=True)
            if stored_models.design != spec:
                raise ValueError(f"{self.table.path} holds models with other settings")
            current_df = stored_models.table.select(SITE, _FINGERPRINT)
            if refit_changed:
                if not (
                    untrainable_df := current_df.join(pending_df, SITE, "anti")
                ).isEmpty():
                    self.retire(untrainable_df)
                current_df = current_df.join(
                    _compute_fingerprints(examples), [SITE, _FINGERPRINT], "semi"
                )
            pending_df = checkpoint(pending_df.join(current_df, SITE, "anti"))
            model_dfs.append(
                stored_models.table.join(checkpoint(current_df), SITE, "semi")
            )
        else:
            self.designs.replace(spark.sql(f"SELECT ? AS {_DESIGN}", [spec.to_json()]))
        rows_per_wave = _WAVE_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        waves = waves or min(1 + examples.row_count // rows_per_wave, _MAX_WAVES)
        for wave in range(waves):
            wave_examples = examples.of_sites(
                pending_df.filter(pmod(xxhash64(SITE), lit(waves)) == wave)
            )
            if model_dfs and wave_examples.trainable_sites().isEmpty():
                continue
            model_dfs.append(spec.fit(wave_examples))
            self.add(model_dfs[-1], wave_examples)
            log.info("stored wave %d of %d in %s", wave + 1, waves, self.table.path)
        if not self.is_finished():
            files.create_marker(spark, self._finished)
        return SiteModels(spec, append(model_dfs))


def _compute_fingerprints(examples: Examples) -> DataFrame:
    """Hash each site's training rows to detect changes in values, nulls or positions."""
    feature_hashes = transform(INPUTS, lambda value: xxhash64(value))
    row_hash = xxhash64(
        ROW_INDEX_COL, FOLD_COL, col(TARGET).cast("float"), feature_hashes
    )
    fingerprint = bit_xor(row_hash).alias(_FINGERPRINT)
    return examples.in_folds().rows.groupBy(SITE).agg(fingerprint)
