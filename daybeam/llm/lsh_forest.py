"""An LSH forest (Bawa, Condie and Ganesan, 2005), stored as sorted rows.

Each tree rotates the MinHash signature by a different offset, giving every document one label per
tree. When sorted by label, a subtree is a run of rows with a common prefix, and the most similar
documents are adjacent. Subtrees are split only while they exceed the leaf size.
Splitting can separate a true pair, so oversized buckets are also emitted whole for an exact search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from daybeam.llm.arrays import byte_view
from daybeam.llm.components import EDGE_SCHEMA, spanning_forest
from daybeam.llm.corpus import ID, join_aggregate


@dataclass(frozen=True)
class Forest:
    """An LSH forest that finds pairs with a Jaccard similarity of at least `similarity`.

    Labels start `stride` bytes apart in the signature. A leaf is the shallowest subtree with at
    most `leaf_size` documents. Each document is compared with the rest of its leaf and with the
    `neighbours` rows on either side. `miss_rate` is the probability that a pair exactly at the
    threshold does not share a minimum-depth subtree in any tree.
    """

    similarity: float
    trees: int = 24
    stride: int = 8
    leaf_size: int = 64
    neighbours: int = 8
    miss_rate: float = 1e-5

    @property
    def length(self) -> int:
        """The number of MinHash values in a signature."""
        return self.trees * self.stride

    @property
    def least_depth(self) -> int:
        """The longest prefix that candidates can be required to share within the miss rate."""
        miss_rates = (
            (1 - self.similarity**depth) ** self.trees
            for depth in range(1, self.stride + 1)
        )
        return max(1, sum(rate <= self.miss_rate for rate in miss_rates))

    @property
    def least_agreement(self) -> float:
        """The minimum MinHash matches: five standard deviations below the mean at the threshold."""
        expected = self.length * self.similarity
        return expected - 5 * math.sqrt(expected * (1 - self.similarity))

    def plant(self, signatures: DataFrame) -> DataFrame:
        """Return the rows that share a bucket (`region`, a minimum-depth subtree) with another row.

        Adds the shared buckets as `places` and their total size as `company`, which is highest for
        a cluster's most representative member. An oversized bucket has its minimum id as `head`.
        """
        tree = explode(sequence(lit(0), lit(self.trees - 1))).alias("tree")
        bucket_key = xxhash64("tree", self._label(self.least_depth)).alias("region")
        entries = signatures.select(ID, "signature", tree).select(
            ID, "tree", bucket_key
        )
        buckets = entries.groupBy("region").agg(
            count(ID).alias("count"), F.min(ID).alias("head")
        )
        shared_buckets = buckets.filter(col("count") > 1)
        is_oversized = col("count") > self.leaf_size
        representative_id = when(is_oversized, col("head")).alias("head")
        bucket = struct(
            "tree", "region", is_oversized.alias("crowded"), representative_id
        )
        aggregates = collect_list(bucket).alias("places"), F.sum("count").alias(
            "company"
        )
        doc_buckets = (
            join_aggregate(entries, shared_buckets, "region")
            .groupBy(ID)
            .agg(*aggregates)
        )
        return signatures.join(doc_buckets, ID)

    def likely_links(self, bucketed_docs: DataFrame) -> DataFrame:
        """Return edges connecting all candidate pairs whose signatures meet `least_agreement`.

        Oversized buckets are range-partitioned by label; other buckets stay in one partition each.
        """
        rows = bucketed_docs.select(ID, "signature", inline("places"))
        rows = rows.select(
            ID, "region", "crowded", self._label(self.length).alias("label")
        )
        sort_keys = [col("label"), xxhash64("region", ID)]
        partitioned = rows.repartitionByRange(
            "region", *(when(col("crowded"), c) for c in sort_keys)
        )
        return partitioned.sortWithinPartitions("region", *sort_keys).mapInArrow(
            self._walk, EDGE_SCHEMA
        )

    def crowd_links(self, bucketed_docs: DataFrame) -> DataFrame:
        """Return edges connecting all members of each oversized bucket, regardless of signature."""
        parent_ids = array_distinct(array_compact("places.head"))
        return bucketed_docs.select(
            col(ID).alias("node"), explode(parent_ids).alias("parent")
        )

    def candidates(self, lcp: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs; `lcp[i]` is the common prefix length of sorted rows i and i + 1."""
        leaf_size = self.leaf_size
        # A row's leaf is one level below the deepest oversized subtree that contains the row.
        oversized_depth = sliding_window_view(np.pad(lcp, leaf_size), leaf_size).min(
            axis=1
        )
        leaf_depth = sliding_window_view(oversized_depth, leaf_size + 1).max(axis=1) + 1

        lcp = np.append(lcp, 0)
        rows, pair_lcp = np.arange(len(lcp)), lcp
        for gap in range(1, leaf_size):
            required_depth = (
                self.least_depth if gap <= self.neighbours else leaf_depth[rows]
            )
            is_candidate = pair_lcp >= np.maximum(required_depth, self.least_depth)
            rows = rows[is_candidate]
            yield rows, rows + gap
            pair_lcp = np.minimum(pair_lcp[is_candidate], lcp[rows + gap])

    def _label(self, depth: int) -> Column:
        doubled_signature = concat("signature", "signature")
        return substring(doubled_signature, col("tree") * self.stride + 1, depth)

    def _walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.Table.from_batches([*overlap, batch])
            overlap = rows[-self.leaf_size :].to_batches()
            ids = rows[ID].to_numpy()
            bucket_keys = rows["region"].to_numpy()
            labels = byte_view(rows["label"])[0].reshape(len(rows), self.length)
            prefix_matches = np.logical_and.accumulate(
                labels[1:] == labels[:-1], axis=1
            )
            lcp = prefix_matches.sum(axis=1) * (bucket_keys[1:] == bucket_keys[:-1])

            pairs = []
            for left, right in self.candidates(lcp):
                is_similar = (labels[left] == labels[right]).sum(
                    axis=1
                ) >= self.least_agreement
                pairs.append([ids[left[is_similar]], ids[right[is_similar]]])
            yield spanning_forest(*np.concatenate(pairs, axis=1))
