from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from daybeam.llm import queries
from daybeam.llm.sharding import assign_balanced_shards, partition_by_differencing
from tests.compare import as_pandas
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_column_by_id


def shard_bytes(assignment_df, texts) -> np.ndarray:
    """Check the shard assignment invariants and return each shard's size in bytes."""
    rows = as_pandas(assignment_df.orderBy("doc_id"))
    encoded_texts = [(text or "").encode() for text in texts]
    assert rows["size"].tolist() == [len(text) + 16 for text in encoded_texts]
    assert rows["text_crc32"].tolist() == list(map(zlib.crc32, encoded_texts))
    assert len(set(zip(encoded_texts, rows["shard"]))) == len(set(encoded_texts))
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    return np.bincount(rows["shard"], rows["size"])


def compute_reference_differencing(weights: list[int], num_shards: int) -> list[int]:
    partials = [[0] * (num_shards - 1) + [weight] for weight in weights]
    while len(partials) > 1:
        *partials, second, first = sorted(partials, key=lambda sums: sums[-1] - sums[0])
        partials.append(sorted(a + b for a, b in zip(first, reversed(second))))
    return partials[0]


@pytest.mark.parametrize("shards", [1, 2, 3, 7, 40])
def test_differencing_matches_karmarkar_karp_reference(shards):
    weights = random.Random(shards).sample(range(1, 10**12), 90)
    sums = np.bincount(partition_by_differencing(weights, [0] * shards), weights)
    assert sorted(sums) == compute_reference_differencing(weights, shards)


def test_differencing_beats_greedy_and_balances_initial_loads():
    weights = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_by_differencing(weights, [0, 0]), weights)) == [
        14,
        16,
    ]
    assert partition_by_differencing([3, 9], [10, 1, 7]).tolist() == [2, 1]


def test_report_balances_forty_shards(spark, small_dir):
    result_df = queries.shard_assignment(spark, small_dir)
    sizes = shard_bytes(result_df, read_column_by_id(small_dir).values())
    assert len(sizes) == 40 and np.ptp(sizes) < sizes.mean() / 1000
    assert result_df.select("law", "grown_shard").distinct().collect() == [
        ("bytes", None)
    ]


def test_balances_skewed_groups_deterministically_across_buckets(spark, configure):
    rng = random.Random(1)
    texts = [f"{n}" + "x" * int(rng.lognormvariate(4, 1.5)) for n in range(6000)]
    texts += [*EDGE_CASE_TEXTS, *["hot" * 100] * 3000, *["warm"] * 4000, "é" * 50_000]
    first_df = assign_balanced_shards(documents(spark, texts), 8, bucket_groups=200)
    *other_sizes, largest_size = sorted(shard_bytes(first_df, texts))
    assert (
        largest_size == 3000 * 316
        and len(other_sizes) == 7
        and np.ptp(other_sizes) < 30
    )
    configure("spark.sql.shuffle.partitions", 19)
    rerun_df = assign_balanced_shards(
        documents(spark, texts).coalesce(1), 8, bucket_groups=200
    )
    assert sorted(first_df.collect()) == sorted(rerun_df.collect())


def test_handles_duplicate_ids_null_ids_few_groups_and_empty_input(spark):
    docs_df = documents(spark, ["a", "a", None, "b", "c"], ids=[1, 1, 2, 2, None])
    assert sorted(shard_bytes(assign_balanced_shards(docs_df, 40), ["a", "b"]))[
        -2:
    ] == [17, 17]
    assert assign_balanced_shards(documents(spark, []), 40).count() == 0
