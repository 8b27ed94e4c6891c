"""Size-balanced sharding that co-locates identical texts, using Karmarkar-Karp differencing.

Differencing needs all its items in one task, so groups are hashed into buckets of bounded size
and assigned in a few waves, from heaviest to lightest. Each bucket partitions its groups while
compensating for its share of the imbalance left by earlier waves. Only aggregate totals are
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from daybeam.llm.components import label_components
from daybeam.llm.corpus import ID, TEXT, deduplicate_by_key, utf8_bytes, with_offsets
from daybeam.runtime import materialise

# A group is fine-grained if this many groups of its weight fit in one bucket's share of a shard.
GRANULARITY = 8


def assign_balanced_shards(
    docs: DataFrame,
    num_shards: int,
    row_overhead: int = 16,
    bucket_groups: int = 16_384,
) -> DataFrame:
    """Return doc_id, size, text_crc32, shard and slot (0-based within the shard) per document.

    The size is the text's UTF-8 byte length plus `row_overhead`. Identical texts share a shard,
    with null treated as empty. A group larger than the target shard size gets a dedicated shard,
    and the remaining shards are balanced. The result depends only on the input rows. Rows with a
    null id are dropped, and duplicate ids keep the greatest text. Other columns are ignored, and
    empty input returns an empty result.
    """
    if num_shards < 1 or bucket_groups < 1 or row_overhead < 0:
        raise ValueError(
            "shards and bucket_groups must be positive, row_overhead not negative"
        )
    text_bytes = utf8_bytes(TEXT)
    doc_sizes = deduplicate_by_key(docs.select(ID, TEXT), ID, TEXT).select(
        ID,
        (octet_length(text_bytes).cast("long") + row_overhead).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(sha2(text_bytes, 256)).alias("group"),
    )
    doc_sizes = materialise(doc_sizes)
    groups = materialise(doc_sizes.groupBy("group").agg(F.sum("size").alias("weight")))
    assignments = materialise(
        doc_sizes.join(_assign_groups(groups, num_shards, bucket_groups), "group").drop(
            "group"
        )
    )
    numbered = with_offsets(assignments, "shard", lit(1), assignments.count(), seed=0)
    return numbered.select(
        ID, "size", "text_crc32", "shard", col("offset").alias("slot")
    )


def partition_by_differencing(
    weights: Sequence[int], loads: Sequence[int]
) -> np.ndarray:
    """Assign each weight to a shard so that totals, including existing `loads`, are nearly equal.

    The loads form one partial partition, and each weight forms another whose other subsets are
    empty. The two partitions with the largest spread are merged, pairing the heaviest subset of
    one with the lightest of the other, until one remains. A subset is stored as its sum and a
    representative member; empty subsets are omitted.
    """
    num_shards = len(loads)
    initial_subsets = sorted(
        ((load, shard) for shard, load in enumerate(loads)), reverse=True
    )
    heap = [
        (-weight, item, [(weight, item)])
        for item, weight in enumerate(weights, num_shards)
    ]
    heap.append((min(loads) - max(loads), 0, initial_subsets))
    heapify(heap)
    merged_pairs = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heappop(heap), heappop(heap)
        # Merge only the subsets that cannot be paired with an empty subset of the other partition.
        num_merges = max(0, len(first) + len(second) - num_shards)
        subsets = first[: len(first) - num_merges] + second[: len(second) - num_merges]
        for (sum_a, member_a), (sum_b, member_b) in zip(
            first[len(first) - num_merges :], reversed(second)
        ):
            subsets.append((sum_a + sum_b, member_a))
            merged_pairs.append((member_a, member_b))
        subsets.sort(reverse=True)
        min_sum = subsets[-1][0] if len(subsets) == num_shards else 0
        heappush(heap, (min_sum - subsets[0][0], tiebreaker, subsets))
    edges = np.array(merged_pairs, np.int64).reshape(-1, 2).T
    return label_components(num_shards + len(weights), *edges)[num_shards:]


def _assign_groups(groups: DataFrame, num_shards: int, bucket_groups: int) -> DataFrame:
    """Assign every group to a shard and return (group, shard) rows."""
    num_groups, total_weight = groups.agg(count("*"), F.sum("weight")).first()
    if not num_groups:
        return groups.select("group", lit(0).alias("shard"))
    # Fewer than `bucket_groups` groups can be heavy enough for the first wave. It also gets one
    # bucket sampled regardless of weight to balance them, as does the last wave to balance the rest.
    sample_bucket = pmod(F.hash("group"), lit(math.ceil(num_groups / bucket_groups)))
    is_heavy = col("weight") > total_weight / bucket_groups
    avg_weight = groups.filter(~is_heavy).agg(avg("weight")).first()[0] or 0
    wave = (
        when(is_heavy | (sample_bucket == 0), 0)
        .when(
            col("weight")
            > avg_weight * max(1, bucket_groups / num_shards / GRANULARITY),
            1,
        )
        .when(sample_bucket > 1, 2)
        .otherwise(3)
    )
    wave_stats = groups.groupBy(wave).agg(count("*"), F.sum("weight")).collect()
    loads = np.zeros(num_shards, np.int64)
    assignments = []
    for wave_id, wave_size, wave_weight in sorted(wave_stats):
        num_buckets = math.ceil(wave_size / bucket_groups)
        relative_imbalance = (loads - loads.min()) / max(wave_weight, 1)
        assignments.append(
            materialise(
                _assign_wave(
                    groups.filter(wave == wave_id), num_buckets, relative_imbalance
                )
            )
        )
        for shard, added_weight in (
            assignments[-1].groupBy("shard").sum("weight").collect()
        ):
            loads[shard] += added_weight
    return reduce(DataFrame.union, assignments).drop("weight")


def _assign_wave(
    groups: DataFrame, num_buckets: int, relative_imbalance: np.ndarray
) -> DataFrame:
    """Partition each bucket, with initial shard loads of `relative_imbalance` times its weight."""

    def assign_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.select(["group", "weight"]).sort_by("group")
        weights = bucket["weight"].to_pylist()
        loads = np.rint(relative_imbalance * sum(weights)).astype(np.int64).tolist()
        return bucket.append_column(
            "shard", pa.array(partition_by_differencing(weights, loads), pa.int32())
        )

    bucketed = groups.withColumn("bucket", pmod(xxhash64("group"), lit(num_buckets)))
    bucketed = bucketed.repartition(num_buckets, "bucket").groupBy("bucket")
    return bucketed.applyInArrow(assign_bucket, "group binary, weight long, shard int")
