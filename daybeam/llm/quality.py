"""Quality filtering with two fixed rules and a decision list learned from labelled documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
    xxhash64,
)

from daybeam.llm.arrays import (
    TokenizedTexts,
    first_rows,
    factorize_rows,
    parent_indices,
    split_words,
    word_windows,
)
from daybeam.llm.corpus import ID, LABEL, SPACE, TEXT, WORD, sample_labelled, text_udf
from daybeam.llm.decision_lists import Rule, first_matching_rule, learn_rules

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
CHUNK_BYTES = 1 << 19

# The character class for each count column. All are ASCII-only.
_CHAR_CLASS_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": "[A-Z]",
    "n_digits": "[0-9]",
    "n_punctuation": r"\p{Punct}",
}
# Matches runs of characters other than ASCII uppercase letters, digits and punctuation.
_IGNORED_CHARS_PATTERN = "[^!-`{-~]+"
_WORD_COUNTS = ("n_words", "n_repeat_words", "n_vocabulary")
COUNTS = ("word_chars", *_CHAR_CLASS_PATTERNS, "n_lines", "n_dup_lines", *_WORD_COUNTS)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add or replace the COUNTS columns, computed over each full text.

    word_chars counts code points in words, n_lines counts non-blank lines, and n_dup_lines counts
    those that duplicate an earlier line. n_repeat_words counts words covered by a 5-gram that
    occurs more than once in the text. All counts are 0 for a null or empty text. Rows are processed
    independently, regardless of id or length. Empty input returns an empty result.
    """
    text = coalesce(TEXT, lit(""))
    schema = ", ".join(f"{name} long" for name in _WORD_COUNTS)
    word_counts = text_udf(lambda: _count_words, schema, CHUNK_BYTES)(TEXT)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    # Strip irrelevant characters once so that each character class count scans a short string.
    relevant_chars = regexp_replace(text, _IGNORED_CHARS_PATTERN, "")
    counts = {
        "word_chars": length(regexp_replace(text, SPACE, "")),
        **{
            name: regexp_count(relevant_chars, lit(pattern))
            for name, pattern in _CHAR_CLASS_PATTERNS.items()
        },
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        **{name: word_counts[name] for name in _WORD_COUNTS},
    }
    return docs.withColumns({name: counts[name].cast("long") for name in COUNTS})


def quality_statistics() -> dict[str, Column]:
    """Return the features available to rules, as expressions over the COUNTS columns."""
    ratios = {
        "word_length": ("word_chars", "n_words"),
        "line_words": ("n_words", "n_lines"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "punctuation_per_word": ("n_punctuation", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "repeat_share": ("n_repeat_words", "n_words"),
        "vocabulary_share": ("n_vocabulary", "n_words"),
    }
    ratio_cols = {name: col(a) / greatest(b, lit(1)) for name, (a, b) in ratios.items()}
    return {"words": col("n_words").cast("double"), **ratio_cols}


def fails_base_rules() -> Column:
    """Return a predicate for texts with too few words or too high a share in repeated n-grams."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    text_counts: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 100_000,
) -> list[Rule]:
    """Learn rules to reject documents that are labelled 0 but pass the base rules.

    Training uses a deterministic sample of at most `max_examples` labelled rows of `text_counts`.
    Null labels are ignored and ids are deduplicated. No rules are returned if either class is
    missing, including for empty input. Ties between thresholds resolve to the strictest.
    """
    passing = text_counts.filter(~fails_base_rules()).select(ID, *COUNTS)
    sample = sample_labelled(passing, labels, label_col, max_examples).withColumns(
        quality_statistics()
    )
    table = (
        sample.select(xxhash64(ID).alias(ID), LABEL, *quality_statistics())
        .toArrow()
        .sort_by(ID)
    )
    features = {name: table[name].to_numpy() for name in quality_statistics()}
    return learn_rules(features, table[LABEL].to_numpy() == 0)


def with_quality_verdicts(text_counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace base_failed, rule (the first learned rule that rejects the text) and kept."""
    failed = fails_base_rules()
    rule = first_matching_rule(rules, quality_statistics())
    verdicts = {"base_failed": failed, "rule": rule, "kept": ~failed & rule.isNull()}
    return text_counts.withColumns(verdicts)


def _count_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    doc_idx = parent_indices(np.diff(words.offsets))
    selectors = _repeated_window_mask(words), first_rows([doc_idx, words.codes])
    counts = [
        np.bincount(doc_idx[selector], minlength=len(texts)) for selector in selectors
    ]
    columns = [np.diff(words.offsets), *counts]
    return pa.StructArray.from_arrays(
        [pa.array(column) for column in columns], _WORD_COUNTS
    )


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    doc_idx, starts, codes = word_windows(words, REPEAT_WINDOW)
    window_ids = factorize_rows([doc_idx, *codes])
    mask = np.zeros(len(words.codes), bool)
    mask[
        starts[np.bincount(window_ids)[window_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return mask
