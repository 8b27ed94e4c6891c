"""Learner hyperparameters, and learner lists with per-site overrides."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, when

from daybeam.schema import SITE

LEARNER_KINDS = ("boosted", "forest", "linear")
LOSSES = ("squared", "absolute")
_SQL_TYPES = {"str": "string", "int": "int", "float": "double"}


@dataclass(frozen=True)
class Learner:
    """Hyperparameters for gradient-boosted trees, a random forest, or a ridge regression.

    ``rounds`` is the number of trees. ``row_share`` and ``input_share`` are the fractions of rows
    and features sampled per tree; a forest resamples features at each level. ``min_gain`` is the
    loss reduction that a split must exceed. ``seed`` controls sampling, and the quantiles used as
    bin edges when a feature has more distinct values than ``bins``.
    """

    name: str
    kind: str = "boosted"
    loss: str = "squared"
    rounds: int = 50
    learning_rate: float = 0.12
    depth: int = 4
    bins: int = 128
    min_leaf_rows: int = 8
    l2_penalty: float = 1.0
    min_gain: float = 0.0
    row_share: float = 1.0
    input_share: float = 1.0
    seed: int = 0

    def __post_init__(self):
        checks = {
            f"kind must be one of {LEARNER_KINDS}": self.kind in LEARNER_KINDS,
            f"loss must be one of {LOSSES}": self.loss in LOSSES,
            "a linear learner has squared loss": self.kind != "linear"
            or self.loss == "squared",
            "depth must be 1 to 30": 1 <= self.depth <= 30,
            "bins must be 2 to 1024": 2 <= self.bins <= 1024,
            "min_leaf_rows must be positive": self.min_leaf_rows >= 1,
            "rounds, l2_penalty, min_gain and seed cannot be negative": (
                min(self.rounds, self.l2_penalty, self.min_gain, self.seed) >= 0
            ),
            "learning_rate, row_share and input_share must lie in (0, 1]": all(
                0 < rate <= 1
                for rate in (self.learning_rate, self.row_share, self.input_share)
            ),
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError(f"learner {self.name}: {'; '.join(errors)}")

    @property
    def tree_count(self) -> int:
        """The number of trees, or 0 for a linear learner."""
        return 0 if self.kind == "linear" else self.rounds

    def column(self, **overrides: Column) -> Column:
        """Return the settings as a struct column, replacing the fields given in ``overrides``."""
        settings = _build_settings_array([self])[0]
        for name, value in overrides.items():
            settings = settings.withField(name, value.cast(_SETTING_TYPES[name]))
        return settings


_SETTING_TYPES = {setting.name: _SQL_TYPES[setting.type] for setting in fields(Learner)}


def _build_settings_array(learners: Sequence[Learner]) -> Column:
    fields_ddl = ", ".join(
        f"{name}: {sql_type}" for name, sql_type in _SETTING_TYPES.items()
    )
    return from_json(
        lit(json.dumps(list(map(asdict, learners)))), f"array<struct<{fields_ddl}>>"
    )


@dataclass(frozen=True)
class SiteLearners:
    """The ``default`` learners for all sites, with per-site overrides in ``by_site``."""

    default: Sequence[Learner]
    by_site: Mapping[str, Sequence[Learner]] = field(default_factory=dict)

    def __post_init__(self):
        for learners in self._lists():
            if not learners or len({learner.name for learner in learners}) < len(
                learners
            ):
                raise ValueError(
                    "a site needs at least one learner, and distinct names for them"
                )

    @classmethod
    def of(cls, learners: Learners) -> SiteLearners:
        """Coerce to :class:`SiteLearners`. A single learner or a list applies to all sites."""
        if isinstance(learners, cls):
            return learners
        return cls([learners] if isinstance(learners, Learner) else learners)

    @property
    def names(self) -> list[str]:
        """The distinct learner names across all sites."""
        return list(
            dict.fromkeys(
                learner.name for learners in self._lists() for learner in learners
            )
        )

    def column(self) -> Column:
        """Return an array column with the learner settings for each row's site."""
        settings = _build_settings_array(self.default)
        for site, learners in self.by_site.items():
            settings = when(
                col(SITE) == site, _build_settings_array(learners)
            ).otherwise(settings)
        return settings

    def _lists(self) -> list[Sequence[Learner]]:
        return [self.default, *self.by_site.values()]


Learners = Learner | Sequence[Learner] | SiteLearners
