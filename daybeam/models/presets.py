"""Default learners and hyperparameter search spaces used by the jobs."""

from dataclasses import replace

from daybeam.models.search import Choice, Range, Search
from daybeam.models.settings import Learner, SiteLearners

# The site with the longest history. It gets larger ensembles and is used for tuning.
MAIN_SITE = "A"

SQUARED = Learner("base_squared", seed=1)
ABSOLUTE = Learner("base_absolute", loss="absolute", learning_rate=0.15, seed=2)
SUBSAMPLED = Learner("base_sampled", depth=5, row_share=0.8, input_share=0.5, seed=3)
DEEP = Learner("deep", depth=10, seed=4)
DEEP_ABSOLUTE = replace(ABSOLUTE, name="deep_absolute", depth=10, seed=5)
_SHALLOW = [Learner(f"shallow_{n}", depth=3 + n % 2, seed=10 + n) for n in range(1, 5)]

# Hyperparameters found by earlier searches, in `_HYPERPARAM_NAMES` order.
_HYPERPARAM_NAMES = (
    "rounds",
    "learning_rate",
    "depth",
    "bins",
    "l2_penalty",
    "min_leaf_rows",
)
_TUNED_HYPERPARAMS = {
    "long": (828, 0.013, 13, 158, 7.68, 8),
    "wide": (283, 0.045, 9, 217, 6.24, 8),
    "medium": (239, 0.047, 7, 139, 5.29, 8),
    "site_a": (300, 0.1, 7, 256, 5.0, 1),
    "site_b": (153, 0.054, 7, 201, 5.68, 3),
    "site_c": (290, 0.028, 5, 243, 8.85, 8),
}


def _build_tuned_learner(preset: str, **overrides) -> Learner:
    hyperparams = dict(zip(_HYPERPARAM_NAMES, _TUNED_HYPERPARAMS[preset]))
    return replace(Learner(preset, **hyperparams), **overrides)


THREE_BASE_LEARNERS = (SQUARED, ABSOLUTE, SUBSAMPLED)
_FIVE_BASE_LEARNERS = [DEEP_ABSOLUTE, DEEP, *_SHALLOW[:3]]

MEAN_STACK = SiteLearners(
    _FIVE_BASE_LEARNERS,
    {
        MAIN_SITE: [
            *_FIVE_BASE_LEARNERS,
            _SHALLOW[3],
            replace(DEEP, name="deep_2", seed=6),
            _build_tuned_learner("long", seed=7),
        ]
    },
)

STATS_STACK = SiteLearners(
    _FIVE_BASE_LEARNERS,
    {
        MAIN_SITE: [
            _build_tuned_learner("long", loss="absolute", seed=7),
            Learner("deeper", rounds=500, learning_rate=0.023, depth=12, seed=8),
            DEEP,
            *_SHALLOW[:3],
        ]
    },
)

CALENDAR_STACK = SiteLearners(
    [
        SQUARED,
        _build_tuned_learner("wide", seed=2),
        _build_tuned_learner("medium", seed=3),
        _build_tuned_learner("medium", name="medium_2", seed=4),
    ]
)

SUBSAMPLED_STACK = SiteLearners(
    [ABSOLUTE, SQUARED, *_SHALLOW[:3]],
    {
        MAIN_SITE: [
            ABSOLUTE,
            SQUARED,
            *_SHALLOW[:3],
            replace(
                SUBSAMPLED,
                rounds=258,
                learning_rate=0.031,
                depth=8,
                row_share=0.92,
                input_share=0.64,
                min_gain=0.31,
            ),
        ]
    },
)

HOURLY_STORE_STACK = SiteLearners(
    _SHALLOW,
    {
        "A": [
            _build_tuned_learner("site_a", seed=1),
            _build_tuned_learner("wide", seed=2),
            *_SHALLOW[:2],
        ],
        "B": [
            _build_tuned_learner("site_b", seed=1),
            _build_tuned_learner("medium", seed=2),
            *_SHALLOW[:2],
        ],
        "C": [
            _build_tuned_learner("site_c", seed=1),
            _build_tuned_learner("medium", seed=2),
            *_SHALLOW[:2],
        ],
    },
)

SERVING = SiteLearners(
    [replace(SQUARED, name="serving")],
    {
        site: [_build_tuned_learner(f"site_{site.lower()}", name="serving", seed=1)]
        for site in "ABC"
    },
)
# Spark ML gives its first tree full weight, so it needs far fewer rounds than the per-site learner.
FLEET = Learner(
    "fleet", rounds=25, learning_rate=0.08, depth=6, bins=64, min_leaf_rows=20, seed=30
)

FOREST = Learner(
    "forest",
    kind="forest",
    rounds=16,
    depth=8,
    min_leaf_rows=4,
    l2_penalty=0.0,
    row_share=0.63,
    input_share=0.5,
    seed=20,
)
RIDGE = Learner("ridge", kind="linear", rounds=0, l2_penalty=3.0)
BAGGED_MEMBERS = (ABSOLUTE, FOREST, RIDGE)

# Candidates for automatic model selection, one per model family.
MODEL_FAMILIES = (
    Learner("constant_median", loss="absolute", rounds=0),
    replace(RIDGE, name="least_squares", l2_penalty=0.0),
    RIDGE,
    replace(FOREST, name="single_tree", rounds=1, row_share=1.0, input_share=1.0),
    replace(FOREST, name="random_forest"),
    replace(FOREST, name="median_forest", loss="absolute"),
    Learner("additive_stumps", depth=1, learning_rate=0.25),
    replace(SQUARED, name="boosted_squared"),
    replace(ABSOLUTE, name="boosted_absolute"),
    replace(SUBSAMPLED, name="stochastic_boosting"),
)

RANDOM_SEARCH = Search(
    Learner("trial", loss="absolute", seed=4),
    {
        "rounds": Range(100, 999),
        "learning_rate": Range(0.01, 0.31),
        "depth": Range(5, 14),
        "l2_penalty": Range(1.0, 11.0),
        "bins": Range(2, 255),
    },
)

GUIDED_SEARCH = Search(
    Learner("trial", seed=12),
    {
        "rounds": Range(50, 500),
        "learning_rate": Range(0.01, 0.3),
        "depth": Range(2, 12),
        "row_share": Range(0.1, 1.0),
        "input_share": Range(0.1, 1.0),
        "l2_penalty": Range(1e-9, 1e-4),
    },
    stages=(6, 4),
)

PER_SITE_SEARCH = Search(
    Learner("trial", loss="absolute", seed=2),
    {
        "rounds": Range(100, 300),
        "learning_rate": Range(0.01, 0.2, log=True),
        "depth": Range(2, 7),
        "bins": Range(200, 255),
        "min_leaf_rows": Range(1, 10),
        "l2_penalty": Range(5.0, 10.0, log=True),
        "row_share": Choice((0.66, 0.8, 1.0)),
    },
    stages=(6, 4),
)

FLEET_SEARCH = Search(
    FLEET,
    {
        "preparation": Choice(("mean", "stats", "calendar")),
        "loss": Choice(("squared", "absolute")),
        "rounds": Range(2, 12, log=True),
        "learning_rate": Range(0.05, 0.5, log=True),
        "depth": Range(2, 6),
    },
    stages=(6, 4),
)
