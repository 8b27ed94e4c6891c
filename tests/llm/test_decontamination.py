from __future__ import annotations

import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybeam.llm import decontamination, fm_index, queries, queries_sql
from daybeam.llm.arrays import lengths_to_offsets
from daybeam.llm.decontamination import find_contamination, remove_contamination
from daybeam.llm.fm_index import FMIndex, WaveletTree
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    prose,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def compute_reference_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    """Return (n_words, matched word positions, item ids) using brute-force n-gram matching."""
    words = WORD_PATTERN.findall((text or "").encode().lower())
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall((item_text or "").encode().lower())
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + size])
            for pos in range(len(item_words) - size + 1)
            if item_words
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + size]) in ngrams:
                hit_positions.update(range(pos, pos + size))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    ("size", "alphabet"), [(0, 1), (63, 1), (127, 2), (500, 3), (900, 70)]
)
def test_fm_index_search_matches_linear_scan(monkeypatch, size, alphabet):
    monkeypatch.setattr(fm_index, "PHRASES_AT_ONCE", 7)
    rng = np.random.default_rng(size)
    text = rng.integers(0, alphabet, size)
    phrases = [rng.integers(0, alphabet + 1, rng.integers(1, 5)) for _ in range(60)]
    phrases += [text[pos : pos + 9] for pos in range(0, size, 31)]
    index = FMIndex(text, alphabet + 1)
    matches = index.search(
        np.concatenate(phrases), lengths_to_offsets(list(map(len, phrases)))
    )
    for phrase, first, count in zip(phrases, *matches):
        expected = [
            pos
            for pos in range(size)
            if np.array_equal(text[pos : pos + len(phrase)], phrase)
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_wavelet_rank_counts_preceding_occurrences():
    symbols = np.random.default_rng(1).choice([0, 1, 4, 5, 9], 256)
    tree = WaveletTree(symbols, 11)
    positions = np.arange(257)
    for symbol in range(11):
        ranks = tree.rank(np.full(257, symbol), positions)
        assert np.array_equal(ranks, lengths_to_offsets(symbols == symbol))
    assert np.array_equal(tree.read(positions[:-1])[0], symbols)


def test_report_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.register(table, pq.read_table(f"{small_dir}/{table}.parquet"))
        expected = pa.table(conn.sql(queries_sql.BENCHMARK_OVERLAP))
    assert 0 < sum(expected["contaminated"].to_pylist()) < len(expected) / 2
    assert_same_rows(queries.benchmark_overlap(spark, small_dir), expected)


@pytest.mark.parametrize("block_bytes", [1 << 26, 6000])
def test_edge_cases_match_brute_force_for_any_block_size(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 2000)
    rng = random.Random(3)
    passages = [prose(seed, 30).split() for seed in range(12)]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        items[2],
        (100, items[2][1]),
        (None, "no break"),
        (3, "One, two!"),
        (20, "ÄÖÜ"),
    ]
    items += [(21, None), (22, ""), (23, "?!"), (24, "la " * 9)]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 5000,
        " ".join(passages[0][:3]),
        " ".join(passages[0][3:6]),
    ]
    for seed in range(60):
        excerpts = [
            rng.choice(passages)[rng.randrange(25) :][: rng.randint(4, 12)]
            for _ in "ab"
        ]
        pieces = prose(100 + seed, seed % 4), *map(
            rng.choice([" ", ",\n", "--"]).join, excerpts
        )
        texts.append(" ".join(pieces).replace("ka", "KA"))

    rows = by_id(
        find_contamination(documents(spark, texts), make_benchmark_df(spark, items), 6)
    )
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows.values()):
        hit_positions = [
            pos for span in row.spans for pos in range(span.start.word, span.end.word)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
        ) == compute_reference_contamination(text, items, 6)
        assert row.n_hit == len(hit_positions) and not any(
            span.end.word in hit_positions for span in row.spans
        )
        words = list(WORD_PATTERN.finditer((text or "").encode().lower()))
        for start, end in row.spans:
            assert (start.byte, end.byte) == (
                words[start.word].start(),
                words[end.word - 1].end(),
            )


def test_finds_passage_across_shard_boundary(spark):
    passage = prose(1, 10)
    prefix_words = decontamination.SHARD_WORDS - 4
    text = f"{prose(2, prefix_words)} {passage} and on"
    [row] = find_contamination(
        documents(spark, [text]), make_benchmark_df(spark, [(5, passage)])
    ).collect()
    assert (row.n_words, row.n_hit, row.spans[0].start.word) == (
        prefix_words + 12,
        10,
        prefix_words,
    )


def test_removes_only_contaminated_spans(spark):
    texts = [
        "Süß: The answer, is 42. So THE ANSWER is",
        "answer",
        None,
        "a",
        "the answer is",
        "",
    ]
    docs_df = documents(spark, texts, ids=[0, 1, 2, 3, 3, None]).selectExpr(
        "*", "1 AS spans"
    )
    cleaned_df = remove_contamination(
        docs_df, make_benchmark_df(spark, [(1, "The answer is")])
    )
    assert cleaned_df.columns == docs_df.columns
    assert [row.text for row in by_id(cleaned_df).values()] == [
        "Süß:  42. So ",
        "answer",
        None,
        "",
    ]


def test_empty_tables(spark):
    [row] = find_contamination(
        documents(spark, ["two words"]), make_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.spans, row.item_ids) == (2, 0, [], [])
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "word")])
    ).isEmpty()
