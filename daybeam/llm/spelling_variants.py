"""Group rare spelling variants in a corpus under frequent words at edit distance 1.

Two such words match before and after their first differing position. If that position lies in a
range, they therefore match everywhere outside it. The letters outside the range serve as the
*blocking key*. The ranges partition all positions, so each pair is found in exactly one block.
An oversized block has its range bisected until it fits in a task. A bit-sliced index then counts
each word's neighbours and selects the most frequent, without enumerating pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat,
    explode,
    inline,
    left,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from daybeam.llm.arrays import lengths_to_offsets, runs
from daybeam.llm.corpus import ID, TEXT, lower_ascii, integer_divide, sanitise_utf8
from daybeam.llm.position_index import find_one_edit_neighbours
from daybeam.runtime import ScratchTables, materialise

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
BLOCK_WORDS, BLOCK_POSITIONS = 4096, 32
WORDS_PER_INDEX = 4096
_NEIGHBOUR_SCHEMA = "word string, n_near long, form string, form_n long"


def word_occurrences(docs: DataFrame, min_letters: int = 7) -> DataFrame:
    """Return doc_id and the ASCII-lowercased word for each run of `min_letters` or more Latin letters.

    Every row is processed regardless of its id. Null and empty texts produce no words, texts are
    never truncated, and other columns are ignored.
    """
    matches = regexp_extract_all(
        TEXT, lit(f"{LETTER_PATTERN}{{{max(min_letters, 1)},}}"), 0
    )
    return docs.select(ID, explode(matches).alias("word")).withColumn(
        "word", lower_ascii("word")
    )


def count_words(
    occurrences: DataFrame, min_letters: int = 7, min_count: int = 2
) -> DataFrame:
    """Return the occurrence count `n` of each word that meets the length and count thresholds."""
    filtered = occurrences.filter(F.length("word") >= min_letters)
    return (
        filtered.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def group_variants(vocabulary: DataFrame, ratio: float = 10) -> DataFrame:
    """Return word, form, root, n, n_near and form_n for a vocabulary of `word` and count `n`.

    Neighbours differ by one inserted, deleted or substituted code point, and n_near counts them.
    A word's form is its most frequent neighbour, with ties broken by code point order, provided
    that neighbour is at least `ratio` times as frequent; otherwise it is null. The root is found
    by following forms transitively, and a word with no form is its own root.

    Counts for duplicate words are summed. Rows with a null word or without a positive count are
    dropped, and other columns are ignored. Words may have any length, and empty input returns an
    empty result.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    valid_words = vocabulary.filter(col("word").isNotNull() & (col("n") > 0))
    by_word = valid_words.groupBy(sanitise_utf8("word").alias("word"))
    words = materialise(by_word.agg(F.sum("n").cast("long").alias("n")))

    neighbours = _candidate_blocks(
        _split_oversized_blocks(_blocking_entries(words))
    ).mapInArrow(_search_blocks, _NEIGHBOUR_SCHEMA)
    candidate = when(col("n_near") > 0, struct((-col("form_n")).alias("order"), "form"))
    totals = (
        words.unionByName(neighbours, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            zeroifnull(F.sum("n_near")).alias("n_near"),
            F.min(candidate).alias("best"),
        )
    )
    best = when(-col("best.order") >= ratio * col("n"), col("best"))
    form_columns = best["form"].alias("form"), (-best["order"]).alias("form_n")
    word_forms = materialise(totals.select("word", "n", "n_near", *form_columns))
    with_roots = word_forms.join(_find_roots(word_forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n"
    )


def _blocking_entries(words: DataFrame) -> DataFrame:
    """Emit each word once per `size` (its length and length - 1) and half of the position range.

    Position `size` is one past the end, where words first differ if a letter is appended.
    """
    length = F.length("word").cast("long")
    entries = words.withColumn("size", explode(array(length, length - 1)))
    return _bisect_ranges(
        entries.withColumns({"low": lit(0).cast("long"), "high": col("size") + 1})
    )


def _bisect_ranges(entries: DataFrame) -> DataFrame:
    midpoint = integer_divide(col("low") + col("high"), 2)
    halves = array(
        struct("low", midpoint.alias("high")), struct(midpoint.alias("low"), "high")
    )
    return entries.select("word", "n", "size", inline(halves)).filter("low < high")


def _extra_length() -> Column:
    return F.length("word") - col("size")


def _block() -> list[Column]:
    """Return the blocking key columns: the size, the position range and the letters outside it."""
    suffix = substr("word", col("high") + _extra_length() + 1)
    outside = concat(left("word", "low"), suffix).alias("outside")
    return [col("size"), col("low"), col("high"), outside]


def _split_oversized_blocks(entries: DataFrame) -> DataFrame:
    """Repeatedly bisect the ranges of blocks with too many words or positions until none remain.

    A single-position block cannot be split, but its words differ in at most two letters.
    """
    finalised = entries.limit(0)
    width = (col("high") - col("low")).alias("width")
    is_oversized = (col("count") > BLOCK_WORDS) | (col("width") > BLOCK_POSITIONS)
    while True:
        keyed = entries.withColumn("block", xxhash64(*_block()))
        block_sizes = (
            keyed.groupBy("block", width).count().filter("count > 1 AND width > 1")
        )
        oversized_blocks = materialise(block_sizes.filter(is_oversized).select("block"))
        if oversized_blocks.isEmpty():
            return finalised.unionByName(entries)
        finalised = finalised.unionByName(
            keyed.join(oversized_blocks, "block", "anti").drop("block")
        )
        entries = _bisect_ranges(
            materialise(keyed.join(oversized_blocks, "block", "semi"))
        )


def _candidate_blocks(entries: DataFrame) -> DataFrame:
    """Return blocks that may contain a matching pair, with `members` sorted by descending count."""
    width = col("high") - col("low")
    inside = substr("word", col("low") + 1, width + _extra_length()).alias("inside")
    is_longer = (_extra_length() > 0).alias("is_longer")
    member = struct((-col("n")).alias("order"), "word", inside, is_longer)
    keys = ("size", "low", "high", "outside")
    partitioned = entries.select("word", "n", *_block()).repartition(*keys)
    blocks = partitioned.groupBy(*keys).agg(
        sort_array(collect_list(member)).alias("members")
    )
    is_candidate = (size("members") > 1) & array_contains("members.is_longer", False)
    return blocks.filter(is_candidate).select(width.alias("width"), "members")


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and most frequent neighbour of each matched word, per block."""
    for batch in batches:
        batch = batch.sort_by([("width", "descending")])
        sizes = batch["members"].value_lengths().to_numpy()
        widths = batch["width"].to_numpy()
        for start, count in zip(
            *runs(lengths_to_offsets(sizes)[:-1] // WORDS_PER_INDEX)
        ):
            block_slice = slice(start, start + count)
            negated_counts, words, inside, is_longer = (
                batch["members"][block_slice].flatten().flatten()
            )
            is_longer = is_longer.to_numpy(zero_copy_only=False)
            n_near, best_neighbour = find_one_edit_neighbours(
                inside, is_longer, sizes[block_slice], widths[block_slice]
            )
            matched = np.flatnonzero(n_near)
            forms = {
                "form": words.take(best_neighbour[matched]),
                "form_n": -negated_counts.to_numpy()[best_neighbour[matched]],
            }
            yield pa.record_batch(
                {"word": words.take(matched), "n_near": n_near[matched], **forms}
            )


def _find_roots(word_forms: DataFrame) -> DataFrame:
    """Return (word, root) for each word that has a form, using pointer doubling."""
    edges = word_forms.dropna(subset="form").selectExpr("word", "form AS root")
    scratch = ScratchTables()
    while True:
        next_hops = scratch.advance(
            edges.join(edges.toDF("root", "next"), "root", "left")
        )
        edges = next_hops.selectExpr("word", "nvl(next, root) AS root")
        if next_hops.dropna(subset="next").isEmpty():
            return edges
