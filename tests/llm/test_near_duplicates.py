from __future__ import annotations

import random
import string
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from daybeam.llm import near_duplicates, queries, queries_sql
from daybeam.llm.components import connected_components
from daybeam.llm.lsh_forest import Forest
from daybeam.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from daybeam.llm.packed_sets import PackedSets
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    by_id,
    documents,
    apply_random_edits,
    make_templated_texts,
    prose,
    run_sql,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingle_sets(texts, shingle_size: int) -> list[set]:
    shingle_sets = []
    for words in (
        WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
        for text in texts
    ):
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    return shingle_sets


def deduplicate_brute_force(
    texts, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = build_shingle_sets(texts, shingle_size)
    group_ids = np.arange(len(texts))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b) if group_ids[i] != group_ids[j] else 0
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            group_ids[group_ids == max(group_ids[i], group_ids[j])] = min(
                group_ids[i], group_ids[j]
            )
    return [
        (i, len(shingles), group_ids[i], group_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def groups(spark, texts, shingle_size: int, threshold_pct: int) -> list[tuple]:
    result_df = near_duplicate_groups(
        documents(spark, texts), shingle_size, threshold_pct / 100
    )
    return list(map(tuple, by_id(result_df).values()))


def test_report_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, "documents", queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicates(spark, small_dir), expected)


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_edge_cases_chains_and_threshold_pairs_match_brute_force(spark, size, percent):
    long_text = prose(0, 150_000)
    chain_words = prose(1, 900).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 1, 50),
        long_text[: len(long_text) // 2],
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 700, 14)]
    for pair_id in range(60):
        words = [f"w{pair_id}.{i}" for i in range(100 + size - 1)]
        texts += [" ".join(words), " ".join(words[: percent + size - 1 - pair_id % 2])]
    random.Random(1).shuffle(texts)
    assert groups(spark, texts, size, percent) == deduplicate_brute_force(
        texts, size, percent
    )


def test_finds_matches_far_from_dense_cluster_centre(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "RECHECK_DOCUMENTS", 100)
    base_text = prose(2, 150)
    texts = [base_text] * 200 + [
        apply_random_edits(base_text, seed, 1 + seed % 6) for seed in range(400)
    ]
    texts += [
        apply_random_edits(text, 1000 + seed, 2)
        for seed, text in enumerate(texts[205::6])
    ]
    texts += [
        f"{base_text[:700]} {prose(seed // 2, 40)} {seed}" for seed in range(200, 350)
    ]
    random.Random(2).shuffle(texts)
    expected = deduplicate_brute_force(texts, 3, 85)
    assert sum(is_kept for *_, is_kept in expected) > 100
    assert groups(spark, texts, 3, 85) == expected


def test_avoids_pairwise_comparison_of_nearby_clusters(spark, monkeypatch):
    original_compare = near_duplicates._compare
    doc_counts = []

    def compare_spy(blocks_df, link):
        documents_per_row = "1" if "text" in blocks_df.columns else "size(ids)"
        doc_counts.append(blocks_df.selectExpr(f"sum({documents_per_row})").first()[0])
        return original_compare(blocks_df, link)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    monkeypatch.setattr(near_duplicates, "RECHECK_DOCUMENTS", 20)
    base_texts = [
        f"{prose(1, 175)} {prose(suffix_seed, 25)}" for suffix_seed in (2, 3, 4)
    ]
    texts = [apply_random_edits(base_texts[seed % 3], seed, 1) for seed in range(900)]
    expected = deduplicate_brute_force(texts, 3, 85)
    assert sum(is_kept for *_, is_kept in expected) == 3
    assert groups(spark, texts, 3, 85) == expected
    assert len(doc_counts) == 2 and sum(doc_counts) < 4 * len(texts)


def test_later_passes_find_matches_not_pruned_by_count_filter(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "RECHECK_DOCUMENTS", 25)
    # Fill every template slot from the same few values so that no text has a unique shingle.
    rng = random.Random(4)
    parts = [prose(seed, 5) for seed in range(16)]
    texts = [
        " ".join(f"{part} {rng.choice('xy')}" for part in parts) for _ in range(500)
    ]
    expected = deduplicate_brute_force(texts, 3, 85)
    assert 10 < sum(is_kept for *_, is_kept in expected) < 400
    assert groups(spark, texts, 3, 85) == expected


def test_finds_pairs_across_lsh_leaves_in_dense_region(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "Forest", partial(Forest, leaf_size=2, neighbours=0)
    )
    monkeypatch.setattr(near_duplicates, "RECHECK_DOCUMENTS", 100)
    texts = make_templated_texts(pairs=250, changes=16, every=6)
    expected = deduplicate_brute_force(texts, 3, 85)
    assert sum(is_kept for *_, is_kept in expected) == 250
    assert groups(spark, texts, 3, 85) == expected


def test_packed_sets_are_compact_and_overlaps_match_python_sets():
    def pack_texts(texts: list[str]) -> pa.Table:
        return pa.table(
            PackedSets.of(np.arange(len(texts)), pa.array(texts), 3).to_row()
        )

    templated_texts = make_templated_texts(pairs=150, changes=16, every=6)
    assert pack_texts(templated_texts).nbytes < len("".join(templated_texts)) / 15
    texts = [f"{text} {prose(i % 100, 8)}" for i, text in enumerate(templated_texts)]
    left, right = (
        PackedSets.from_row(pack_texts(side)) for side in (texts[:130], texts[100:])
    )
    shingle_sets = build_shingle_sets(texts, 3)
    assert left.overlaps(right).tolist() == [
        [len(a & b) for b in shingle_sets[100:]] for a in shingle_sets[:130]
    ]


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    text = prose(3, 50)
    docs_df = documents(
        spark, [text, text, text, "a", "b", text], ids=[7, 7, -(2**63), 9, 9, None]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert {doc_id: row.text for doc_id, row in by_id(deduplicated_df).items()} == {
        -(2**63): text,
        9: "b",
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_documents_are_not_grouped(spark, texts):
    assert groups(spark, texts, 3, 85) == [(n, 0, n, True) for n in range(len(texts))]


def test_forest_leaves_are_deeper_only_in_dense_regions():
    forest = Forest(0.85, leaf_size=4, neighbours=1)
    prefix_lengths = np.array([5, 5, 5, 0, 9, 9, 5, 7, 7, 4])
    candidate_pairs = {
        pair for sides in forest.candidates(prefix_lengths) for pair in zip(*sides)
    }
    leaves = [range(4), range(4, 7), range(7, 10)]
    assert candidate_pairs == {
        (6, 7),
        *(pair for leaf in leaves for pair in combinations(leaf, 2)),
    }


def test_connected_components_on_path_and_star_graphs(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    parents_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 1000) for n in [*range(1001, 3000), 5000]
    ]
    assert sorted(parents_df.collect()) == expected
