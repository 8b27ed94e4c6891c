from __future__ import annotations

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybeam.llm import anchors, queries, repeated_spans
from daybeam.llm.repeated_spans import remove_repeated_spans
from daybeam.llm.suffix_arrays import lcp_array, suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    apply_random_edits,
    prose,
    read_column_by_id,
)


def find_spans_brute_force(texts, min_length: int):
    """Yield the removed spans and the remaining byte segments for each text."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removed_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", removed_mask)]
        yield spans, [
            data[slice(*match.span())] for match in re.finditer(b"\0+", removed_mask)
        ]


def assert_equals_brute_force(spark, texts, min_length: int) -> None:
    rows = by_id(remove_repeated_spans(documents(spark, texts), min_length)).values()
    for text, row, (spans, segments) in zip(
        texts, rows, find_spans_brute_force(texts, min_length), strict=True
    ):
        assert list(map(tuple, row.spans)) == spans and row.kept_bytes == b"".join(
            segments
        )
        assert (
            row.n_bytes
            == len((text or "").encode())
            == row.n_removed + len(row.kept_bytes)
        )
        assert row.text == (
            text and "".join(segment.decode(errors="ignore") for segment in segments)
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"abcabcabd"]), min_size=1),
    st.integers(8, 60),
)
def test_suffix_array_is_sorted_and_lcp_array_is_exact(parts, depth):
    text = b"".join(parts) * 3
    data = np.frombuffer(text, np.uint8)
    order, rank = suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:]))]
    assert lcp_array(data, order, rank, depth).tolist() == expected


def test_report_matches_brute_force_and_reuses_shuffle(spark, small_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = queries.repeated_spans(spark, small_dir)
    texts = read_column_by_id(small_dir).values()
    rows = by_id(result_df).values()
    for row, (spans, segments) in zip(
        rows, find_spans_brute_force(texts, 100), strict=True
    ):
        kept_bytes = b"".join(segments)
        n_removed = sum(end - start for start, end in spans)
        assert row[1:4] == (len(kept_bytes) + n_removed, n_removed, len(spans))
        assert row.kept_sha256 == hashlib.sha256(kept_bytes).hexdigest()
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_cases_boundaries_overlaps_and_split_utf8_characters(spark):
    passage = prose(1, 99).encode("ascii", "ignore").decode()
    long_text = prose(2, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        passage[:99],
        f"<{passage[:100]}>",
    ]
    texts += [passage[:60], passage[60:120], passage[200:300] + passage[:100]]
    texts += [
        "a" * 100,
        "b" * 101,
        "ab" * 30_000,
        f"é{passage}é",
        f"ĩ{passage}è",
        long_text + long_text,
    ]
    assert_equals_brute_force(spark, texts, 100)


@pytest.mark.parametrize("length", [8, 100, 500])
def test_finds_repeats_across_shards_and_around_frequent_anchors(
    spark, configure, monkeypatch, length
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 3000)
    monkeypatch.setattr(repeated_spans, "STRETCH_BYTES", 600)
    monkeypatch.setattr(repeated_spans, "MAX_MERGED_RUNS", 40)
    monkeypatch.setattr(anchors, "STEP_BYTES", 1000)
    passages = [prose(seed, 150) for seed in range(6)]
    rng = random.Random(length)
    texts = []
    for seed in range(100, 400):
        passage = apply_random_edits(
            passages[min(rng.randrange(10), 5)], seed % 40, seed % 3
        )
        texts.append(
            f"{prose(seed, 30)} {prose(seed % 25, 4)} {passage} {prose(seed % 70, 9)}"
        )
    assert_equals_brute_force(spark, texts, length)


def test_handles_long_periodic_text_and_many_spans(spark):
    repeated_span = "".join(map(chr, range(0x100, 0x140)))
    texts = [
        "a" * 5_000_000,
        "".join(f"{n % 10}{n}{repeated_span}" for n in range(30_000)),
    ]
    assert_equals_brute_force(spark, texts, 100)
    data = np.zeros(1_000_000, np.uint8)
    assert (
        len(anchors.anchor_runs(np.arange(1), data, np.array([0, len(data)]), 100))
        < 10_000
    )


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    text = prose(3, 50)
    docs_df = documents(
        spark, [text, text, text, "", text], ids=[None, -5, -5, 2**62, 2**62]
    )
    rows = by_id(remove_repeated_spans(docs_df))
    assert {doc_id: row.text for doc_id, row in rows.items()} == {-5: text, 2**62: ""}
    assert remove_repeated_spans(documents(spark, [])).count() == 0
