"""All words in this module, including the misspellings, are synthetic test data."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from daybeam.llm import spelling_variants
from daybeam.llm.spelling_variants import count_words, group_variants, word_occurrences
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def vocabulary(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, "word string, n long"))


def compute_reference_variants(counts: dict[str, int]) -> list[tuple]:
    """Compute the expected variants by brute force over single-character deletions and substitutions."""
    neighbours = defaultdict(set)
    substitution_groups = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            substitution_groups[word[:i], word[i + 1 :]].add(word)
            if (shorter := word[:i] + word[i + 1 :]) in counts:
                neighbours[word].add(shorter)
                neighbours[shorter].add(word)
    for words in substitution_groups.values():
        for word in words:
            neighbours[word] |= words - {word}

    def find_parent(word: str) -> str | None:
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        return best if best is not None and counts[best] >= 10 * counts[word] else None

    def find_root(word: str) -> str:
        return word if find_parent(word) is None else find_root(find_parent(word))

    return [
        (
            word,
            find_parent(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(find_parent(word)),
        )
        for word, n in sorted(counts.items())
    ]


@pytest.mark.parametrize("block_words", [4096, 5])
def test_dense_vocabulary_matches_brute_force_across_block_sizes(
    spark, monkeypatch, block_words
):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    rng = random.Random(4)
    words = [
        "".join(word)
        for size in range(7)
        for word in itertools.product("aé😀", repeat=size)
    ]
    words += [
        f"common{''.join(rng.choices('abc', k=rng.randint(4, 6)))}" for _ in range(900)
    ]
    counts = {
        word: rng.choice([1, 2, 2, 20, 20, 199, 200, 3000, 50_000]) for word in words
    }
    expected = compute_reference_variants(counts)
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)
    assert (
        sorted(group_variants(vocabulary(spark, list(counts.items()))).collect())
        == expected
    )


def test_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(1).choices("abc", k=300))
    counts = {
        word: 50,
        word[1:]: 2,
        word + "x": 2,
        f"{word[:150]}x{word[151:]}": 2,
        word[2:-1]: 9,
    }
    counts["z" * 3000] = 7
    result = group_variants(vocabulary(spark, list(counts.items())))
    assert sorted(result.collect()) == compute_reference_variants(counts)


def test_group_variants_handles_ties_thresholds_chains_and_invalid_rows(spark):
    rows = [
        ("weather", 150),
        ("weather", 50),
        ("leather", 200),
        ("eather", 20),
        ("eathe", 2),
    ]
    rows += [("weathers", 21), (None, 5), ("wether", None), ("heather", 0)]
    assert sorted(group_variants(vocabulary(spark, rows)).collect()) == [
        ("eathe", "eather", "leather", 2, 1, 20),
        ("eather", "leather", "leather", 20, 3, 200),
        ("leather", None, "leather", 200, 2, None),
        ("weather", None, "weather", 200, 3, None),
        ("weathers", None, "weathers", 21, 1, None),
    ]


def test_word_counts_split_on_non_letters_and_aggregate_all_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCLAIRS Éclairs, éclairs sunbeam2SUNBEAM",
        "daylight " * 50_000,
    ]
    docs = documents(
        spark, [*texts, "twinkle", "twinkle"], ids=[None, *[1] * (len(texts) + 1)]
    )
    counts = dict(count_words(word_occurrences(docs)).collect())
    assert counts == {
        "Éclairs": 2,
        "sunbeam": 2,
        "daylight": 50_000,
        "endoftext": 2,
        "twinkle": 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert group_variants(count_words(word_occurrences(documents(spark, [])))).isEmpty()
