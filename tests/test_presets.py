"""Pin the default models' hyperparameters, since they are part of each job's contract."""

from __future__ import annotations

import pytest

from daybeam.models import presets

STACKS = {
    "mean": (presets.MEAN_STACK, 8, 5, 1),
    "stats": (presets.STATS_STACK, 6, 5, 1),
    "subsampled": (presets.SUBSAMPLED_STACK, 6, 5, 1),
    "calendar": (presets.CALENDAR_STACK, 4, 4, 0),
    "on stored": (presets.HOURLY_STORE_STACK, 4, 4, 0),
}


def get_site_base_learners(stack, site: str) -> list:
    return list(stack.by_site.get(site, stack.default))


def sizes(learners) -> list[tuple]:
    return [
        (learner.depth, learner.rounds, learner.learning_rate) for learner in learners
    ]


@pytest.mark.parametrize("name", STACKS)
@pytest.mark.parametrize("site", ["A", "B", "C", "elsewhere"])
def test_stacks_have_expected_base_learners_and_subsampling(name, site):
    stack, main_site_count, other_site_count, absolute_loss_count = STACKS[name]
    base_learners = get_site_base_learners(stack, site)
    assert len({learner.seed for learner in base_learners}) == (
        main_site_count if site == "A" else other_site_count
    )
    assert [learner.loss for learner in base_learners].count(
        "absolute"
    ) == absolute_loss_count
    assert {learner.kind for learner in base_learners} == {"boosted"} and min(
        b.rounds for b in base_learners
    ) >= 50
    subsampled = [
        learner
        for learner in base_learners
        if min(learner.row_share, learner.input_share) < 1
    ]
    if (name, site) == ("subsampled", "A"):
        assert [(b.loss, b.row_share, b.input_share) for b in subsampled] == [
            ("squared", 0.92, 0.64)
        ]
        assert sizes(subsampled) == [(8, 258, 0.031)]
    else:
        assert not subsampled


def test_large_base_learners_have_expected_hyperparameters():
    mean_stack, stats_stack = (
        get_site_base_learners(stack, "A")
        for stack in (presets.MEAN_STACK, presets.STATS_STACK)
    )
    assert (13, 828, 0.013) in sizes(mean_stack) and (12, 500, 0.023) in sizes(
        stats_stack
    )
    assert sizes(learner for learner in stats_stack if learner.loss == "absolute") == [
        (13, 828, 0.013)
    ]
    stacks = (
        mean_stack,
        stats_stack,
        presets.MEAN_STACK.default,
        presets.STATS_STACK.default,
    )
    assert [sum(learner.depth == 10 for learner in stack) for stack in stacks] == [
        3,
        1,
        2,
        2,
    ]
    assert sizes(presets.CALENDAR_STACK.default[1:]) == [
        (9, 283, 0.045),
        *[(7, 239, 0.047)] * 2,
    ]


@pytest.mark.parametrize("learners", [presets.HOURLY_STORE_STACK, presets.SERVING])
def test_tuned_sites_have_expected_hyperparameters(learners):
    tuned_learners = [get_site_base_learners(learners, site)[0] for site in "ABC"]
    assert sizes(tuned_learners) == [(7, 300, 0.1), (7, 153, 0.054), (5, 290, 0.028)]
    assert [learner.min_leaf_rows for learner in tuned_learners] == [1, 3, 8]
