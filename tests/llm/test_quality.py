from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pytest

from daybeam.llm import decision_lists, queries
from daybeam.llm.corpus import read_table
from daybeam.llm.decision_lists import Condition, Rule, first_matching_rule, learn_rules
from daybeam.llm.quality import (
    learn_quality_rules,
    with_quality_verdicts,
    with_text_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    by_id,
    documents,
    prose,
    read_column_by_id,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def by_brute_force(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_report_has_exact_counts_and_agrees_with_labels(spark, small_dir):
    rows = by_id(queries.quality_verdicts(spark, small_dir))
    expected = list(map(by_brute_force, read_column_by_id(small_dir).values()))
    assert [row[1:7] for row in rows.values()] == expected
    assert all(
        row.kept == (not row.base_failed and row.rule is None) for row in rows.values()
    )
    labels = read_column_by_id(small_dir, "labels", "quality").items()
    assert (
        np.mean(
            [
                rows[doc_id].kept == label
                for doc_id, label in labels
                if not rows[doc_id].base_failed
            ]
        )
        > 0.98
    )


def test_rules_from_bounded_sample_generalise_to_holdout(spark, small_dir):
    counts_df = with_text_counts(read_table(spark, small_dir, "documents"))
    labels_df = read_table(spark, small_dir, "labels")
    rules = learn_quality_rules(
        counts_df, labels_df.filter("doc_id % 2 = 0"), max_examples=150
    )
    holdout_df = with_quality_verdicts(counts_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    predictions_df = holdout_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[0] < 0.2 and keep_rates[1] > 0.98


def test_counts_match_brute_force_for_edge_cases_and_base_thresholds(spark):
    repeated_text = "a b c d e x a b c d e " + " ".join(f"w{i}" for i in range(38))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        repeated_text,
        repeated_text + " last",
        "a " * 5,
        "a " * 6,
        prose(1, 9),
    ]
    texts += [prose(2, 10), prose(3, 100_000) + " " + prose(3, 7)]
    verdicts_df = with_quality_verdicts(with_text_counts(documents(spark, texts)), [])
    rows = by_id(verdicts_df.select("doc_id", *BASE_COLUMNS, "kept")).values()
    assert [row[1:-1] for row in rows] == list(map(by_brute_force, texts))
    assert all(row.kept != row.base_failed for row in rows)


def test_learned_rule_features_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        string.printable,
        "ÀÉ ٣ « » … AB 12 ?!",
        "a\n\n \r\na\r\na\n\u2028\n",
    ]
    char_classes = string.ascii_uppercase, string.digits, string.punctuation
    columns = "n_capitals", "n_digits", "n_punctuation", "n_lines", "n_vocabulary"
    rows = by_id(
        with_text_counts(documents(spark, texts)).select("doc_id", *columns)
    ).values()
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        char_counts = (
            sum(character in char_class for character in text)
            for char_class in char_classes
        )
        n_lines = sum(bool(WORD_PATTERN.search(line)) for line in text.split("\n"))
        assert row[1:] == (*char_counts, n_lines, len(set(WORD_PATTERN.findall(text))))


@pytest.mark.parametrize(
    ("count", "labels"), [(0, [(1, 0)]), (3, []), (3, [(1, None), (None, 0)])]
)
def test_applies_only_base_rules_without_usable_labels(spark, count, labels):
    counts_df = with_text_counts(
        documents(spark, [prose(1, 30)] * count, ids=[1, 1, None][:count])
    )
    rules = learn_quality_rules(
        counts_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert (
        rules == []
        and with_quality_verdicts(counts_df, rules).filter("kept").count() == count
    )


def test_sequential_covering_recovers_conjunctions_despite_noisy_labels():
    def make_dataset(seed: int):
        features = dict(zip("abcd", np.random.default_rng(seed).random((4, 6000))))
        return features, (features["a"] > 0.9) | (
            (features["b"] <= 0.3) & (features["c"] > 0.6)
        )

    (train_features, train_labels), (test_features, test_labels) = make_dataset(
        1
    ), make_dataset(2)
    rules = learn_rules(train_features, train_labels ^ (np.arange(6000) % 40 == 0))
    predicted = np.any([rule.holds(test_features) for rule in rules], axis=0)
    assert (predicted == test_labels).mean() > 0.99 and len(rules) <= 8


def test_rule_and_condition_counts_are_unbounded():
    rng = np.random.default_rng(3)
    features = {"x": rng.integers(0, 100, 5000) / 1}
    is_odd = features["x"] % 2 == 1
    rules = learn_rules(features, is_odd)
    assert len(rules) > 32
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == is_odd
    ).mean() > 0.95

    flags = dict(zip("abcdefghi", (rng.random((9, 5000)) < 0.8) / 1))
    [rule] = learn_rules(flags, np.all(list(flags.values()), axis=0))
    assert len(rule.conditions) == 9


@pytest.mark.parametrize("above", [True, False])
def test_best_threshold_matches_exhaustive_search_and_prefers_strictest_on_ties(above):
    def compute_gain(threshold: float) -> float:
        covered = is_target[Condition("x", above, threshold).holds({"x": values})]
        return (
            covered.sum() * np.log2(covered.mean() / is_target.mean())
            if covered.any()
            else 0
        )

    rng, ties = np.random.default_rng(5), 0
    for _ in range(200):
        values, is_target = rng.permutation(12) // 2 / 1, rng.permutation(12) < 3
        strictest_first = sorted(np.arange(0.5, 5), reverse=above)
        best = max(strictest_first, key=compute_gain)
        ties += list(map(compute_gain, strictest_first)).count(compute_gain(best)) > 1
        (actual_gain, _), condition = decision_lists._best_threshold(
            "x", above, values, is_target
        )
        assert (actual_gain, condition.threshold) == (
            pytest.approx(compute_gain(best)),
            best,
        )
    assert ties


def test_threshold_separates_adjacent_floats():
    values = np.resize([np.nextafter(1.0, 0), 1.0], 60)
    [rule] = learn_rules({"x": values}, values < 1)
    assert np.array_equal(rule.holds({"x": values}), values < 1)


def test_verdict_reports_first_matching_rule(spark):
    lower_bound = Condition("id", True, 1)
    upper_bound = Condition("id", False, 2)
    df = spark.range(1, 4)
    verdicts = df.select(
        first_matching_rule(
            [Rule((lower_bound, upper_bound)), Rule((lower_bound,))], df
        )
    ).collect()
    assert verdicts == [(None,), ("id > 1 and id <= 2",), ("id > 1",)]
