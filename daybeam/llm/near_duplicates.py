"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, keeping the lowest id.
2. Cluster the remaining documents into neighbourhoods of candidates with an LSH forest.
3. Verify edges on the full shingle sets, in blocks of bounded size. Most neighbourhoods fit in one
   block. In larger ones, the most representative member (the pivot) is replicated to every block,
   which connects a very large duplicate cluster in linear time.
4. Expand neighbourhoods to fully include the forest's dense regions, so that a true edge almost
   never crosses a neighbourhood boundary, however large the region.
5. Compare members not yet connected to their pivot with every member that an overlap bound cannot
   prune. This runs in rounds of increasing size, each recomputing the bound from the components
   found so far. A second large cluster nearby is therefore connected by a few of its members,
   and the rest are pruned. These comparisons run in large tiles that contain only packed sets of
   64-bit shingle hashes, not texts.

Tasks emit one edge per document rather than every pair they compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from daybeam.llm.arrays import (
    binary_array,
    chunk_slices,
    list_array,
    lengths_to_offsets,
    runs,
)
from daybeam.llm.components import EDGE_SCHEMA, connected_components, label_components
from daybeam.llm.corpus import ID, TEXT, join_aggregate, deduplicate_by_key
from daybeam.llm.lsh_forest import Forest
from daybeam.llm.packed_sets import PACKED_SCHEMA, PackedSets
from daybeam.llm.shingles import (
    overlaps,
    shingle_hashes,
    shingle_sets,
    minhash_signatures,
)
from daybeam.runtime import (
    ScratchTables,
    broadcast_if_small,
    get_cpu_bound_partition_count,
    materialise,
)

CHUNK_BYTES = 1 << 19
BLOCK_SHINGLES = 500_000
BLOCK_DOCUMENTS = 64
RECHECK_SHINGLES = 2_000_000
RECHECK_DOCUMENTS = 4096
ROWS_PER_CHUNK = 64
WAVE_GROWTH = 8

HOOD, FAMILY = "neighbourhood", "family"
_SIGNATURE_SCHEMA = f"{ID} long, n_shingles long, digest binary, signature binary"
_TILE_SIDE_SCHEMA = f"{HOOD} long, side long, {PACKED_SCHEMA}"
_SHINGLE_STATS_SCHEMA = "hash long, lowest long, highest long, ids array<long>"


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the lowest connected id) and kept per document.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text shorter than `shingle_words`
    words yields one shingle; a null or blank text yields none and matches nothing. Texts are never
    truncated. Rows with a null id are dropped, and duplicate ids resolve to the greatest text.
    Other columns are ignored. Empty input returns an empty result.
    """
    if shingle_words < 1 or not 0.5 <= similarity <= 1:
        raise ValueError(
            "shingle_words must be positive and similarity between 0.5 and 1"
        )
    forest = Forest(similarity)
    matcher = _ShingleMatcher(
        shingle_words, Fraction(similarity).limit_denominator(10**6), forest.length
    )
    docs = deduplicate_by_key(docs.select(col(ID).cast("long"), TEXT), ID, TEXT)
    signatures = materialise(docs.mapInArrow(matcher.sign, _SIGNATURE_SCHEMA))

    non_empty = signatures.filter(col("n_shingles") > 0)
    canonical_ids = non_empty.groupBy("digest").agg(F.min(ID).alias("original"))
    signatures = materialise(
        join_aggregate(signatures, canonical_ids, "digest", "left").drop("digest")
    )
    lsh_index = materialise(forest.plant(signatures.filter(col(ID) == col("original"))))
    neighbourhoods = connected_components(forest.likely_links(lsh_index))
    expanded = connected_components(neighbourhoods.union(forest.crowd_links(lsh_index)))
    members = materialise(_neighbourhood_members(lsh_index, expanded).join(docs, ID))
    edges = _find_block_edges(
        _neighbourhood_members(lsh_index, neighbourhoods).join(
            members.select(ID, TEXT), ID
        ),
        matcher,
    )
    parents = _complete_components(connected_components(edges), members, matcher)

    grouped = signatures.join(parents, coalesce("original", ID) == col("node"), "left")
    component_id = coalesce("parent", "original", ID)
    return grouped.select(
        ID,
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col(ID)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the lowest-id row of each group from :func:`near_duplicate_groups`, with all columns.

    Duplicate ids resolve to the row with the greatest text, then the greatest remaining values.
    """
    docs = deduplicate_by_key(docs, ID, TEXT)
    duplicates = near_duplicate_groups(docs, shingle_words, similarity).filter(
        ~col("kept")
    )
    duplicates = duplicates.select(col(ID).alias("copy"))
    return docs.join(duplicates, docs[ID] == duplicates["copy"], "left_anti")


@dataclass(frozen=True)
class _ShingleMatcher:
    """Executor-side operations for shingling, hashing and comparing texts."""

    shingle_words: int
    threshold: Fraction
    signature_length: int

    def is_met(self, overlap, sizes):
        """Check the Jaccard threshold, given the `overlap` of two sets and their summed `sizes`."""
        return (
            overlap * self.threshold.denominator
            >= (sizes - overlap) * self.threshold.numerator
        )

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch[TEXT], CHUNK_BYTES):
                sets = shingle_sets(batch[TEXT][chunk], self.shingle_words)
                minhashes, digests = minhash_signatures(sets, self.signature_length)
                row_offsets = np.append(0, np.cumsum(sets.sizes > 0))
                yield pa.record_batch(
                    {
                        ID: batch[ID][chunk],
                        "n_shingles": sets.sizes,
                        "digest": binary_array(digests.ravel(), row_offsets * 16),
                        "signature": binary_array(
                            minhashes.ravel(), row_offsets * self.signature_length
                        ),
                    }
                )

    def compare(self, block: pa.Table) -> pa.Table:
        """Compare all document pairs in a block and return the connected components."""
        # Sort so that a retried task emits the same edges.
        block = block.sort_by(ID)
        ids = block[ID].to_numpy()
        sets = shingle_sets(block[TEXT].combine_chunks(), self.shingle_words)
        edges = np.nonzero(
            self.is_met(overlaps(sets), sets.sizes[:, None] + sets.sizes)
        )
        return pa.table(
            {"node": ids, "parent": ids[label_components(len(ids), *edges)]}
        )

    def pack(self, side: pa.Table) -> pa.Table:
        """Pack the shingle sets of one side of a tile into a single row."""
        side = side.sort_by(ID)
        sets = PackedSets.of(
            side[ID].to_numpy(), side[TEXT].combine_chunks(), self.shingle_words
        )
        return pa.table(
            {HOOD: side[HOOD][:1], "side": side["side"][:1], **sets.to_row()}
        )

    def compare_sides(self, tile: pa.Table) -> pa.Table:
        """Compare documents across a tile's two sides and return the connected components."""
        tile = tile.sort_by("asks")
        left, right = (PackedSets.from_row(row) for row in (tile[:1], tile[-1:]))
        ids = np.concatenate([left.ids, right.ids])
        overlap = left.overlaps(right)
        labels = np.arange(len(ids))
        for start in range(0, len(left.ids), ROWS_PER_CHUNK):
            chunk = slice(start, start + ROWS_PER_CHUNK)
            is_disconnected = (
                labels[: len(left.ids)][chunk, None] != labels[len(left.ids) :]
            )
            is_match = self.is_met(
                overlap[chunk].astype(np.int64), left.sizes[chunk, None] + right.sizes
            )
            left_idx, right_idx = np.nonzero(is_match & is_disconnected)
            edges = labels[start + left_idx], labels[len(left.ids) + right_idx]
            labels = label_components(len(ids), *edges)[labels]
        return pa.table({"node": ids, "parent": ids[labels]}).filter(ids != ids[labels])

    def tally(self, block: pa.Table) -> pa.Table:
        """Return each shingle's min and max component id, plus its doc ids if the two are equal."""
        sets = shingle_sets(block[TEXT].combine_chunks(), self.shingle_words)
        hashes = shingle_hashes(sets).view(np.int64) ^ block[HOOD][0].as_py()
        order = np.argsort(hashes)
        starts, counts = runs(hashes[order])
        ids, component_ids = (
            block[name].to_numpy()[sets.owners[order]] for name in (ID, FAMILY)
        )
        lowest, highest = (
            ufunc.reduceat(component_ids, starts) for ufunc in (np.minimum, np.maximum)
        )
        is_exclusive = lowest == highest
        postings = list_array(
            ids[np.repeat(is_exclusive, counts)],
            lengths_to_offsets(counts * is_exclusive),
        )
        return pa.table(
            {
                "hash": hashes[order[starts]],
                "lowest": lowest,
                "highest": highest,
                "ids": postings,
            }
        )


def _block_count(docs_per_block: int, shingles_per_block: int) -> Column:
    """Return an aggregate expression for the number of blocks needed to meet both size targets."""
    return ceil(
        F.sum(greatest("n_shingles", lit(shingles_per_block // docs_per_block)))
        / shingles_per_block
    )


def _block_id(blocks: str) -> Column:
    return pmod(xxhash64(ID), col(blocks))


def _all_block_ids(blocks: str) -> Column:
    return sequence(lit(0), col(blocks) - 1)


def _neighbourhood_members(
    lsh_index: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Return each neighbourhood's documents with the metadata needed to split it into blocks."""
    roots = neighbourhoods.select("parent").distinct().select("parent", "parent")
    members = neighbourhoods.union(roots).toDF(ID, HOOD).join(lsh_index, ID)
    stats = members.groupBy(HOOD).agg(
        _block_count(BLOCK_DOCUMENTS, BLOCK_SHINGLES).alias("blocks"),
        max_by(ID, struct("company", ID)).alias("pivot"),
        F.min("n_shingles").alias("smallest"),
        bool_or(array_contains("places.crowded", True)).alias("crowded"),
    )
    is_pivot = (col(ID) == col("pivot")).alias("is_pivot")
    members = join_aggregate(members, stats, HOOD)
    return members.select(
        ID, HOOD, "n_shingles", "blocks", "smallest", "crowded", is_pivot
    )


def _find_block_edges(members: DataFrame, matcher: _ShingleMatcher) -> DataFrame:
    """Return edges spanning each block's components, with the pivot replicated to every block."""
    own_block = array(_block_id("blocks"))
    block = explode(
        when(col("is_pivot"), _all_block_ids("blocks")).otherwise(own_block)
    )
    return _compare(
        members.select(HOOD, block.alias("block"), ID, TEXT), matcher.compare
    )


def _complete_components(
    parents: DataFrame, members: DataFrame, matcher: _ShingleMatcher
) -> DataFrame:
    """Merge the block-level components using the remaining edges within each neighbourhood."""
    members = members.filter((col("blocks") > 1) | col("crowded"))
    texts = members.select(ID, TEXT)
    labelled = _with_component_ids(members.drop(TEXT), parents)
    unmatched = materialise(_exclude_pivot_components(labelled, labelled))
    max_tile_rows = 1
    while not unmatched.isEmpty():
        candidates = _filter_link_candidates(unmatched, labelled, texts, matcher)
        if candidates.isEmpty():
            break
        # A document that cannot match outside its component can be pruned as a target too.
        labelled = labelled.join(
            unmatched.join(candidates, ID, "left_anti"), ID, "left_anti"
        )
        row_counts = _count_tile_sides(
            candidates, "rows", F.max("reach").alias("largest")
        )
        candidates = candidates.join(row_counts, HOOD).withColumn(
            "row", _block_id("rows")
        )
        queries = candidates.filter(col("row") < max_tile_rows)
        tiles = _build_tiles(
            queries, labelled.join(row_counts, HOOD), texts, max_tile_rows, matcher
        )
        parents = connected_components(
            parents.union(_compare(tiles, matcher.compare_sides))
        )
        pending = candidates.filter(col("row") >= max_tile_rows).select(ID)
        if pending.isEmpty():
            break
        labelled = _with_component_ids(
            labelled.join(row_counts, HOOD, "left_semi"), parents
        )
        unmatched = materialise(
            _exclude_pivot_components(labelled.join(pending, ID), labelled)
        )
        max_tile_rows *= WAVE_GROWTH
    return parents


def _compare(blocks: DataFrame, link: Callable[[pa.Table], pa.Table]) -> DataFrame:
    return blocks.groupBy(HOOD, "block").applyInArrow(
        lambda table: link(table), EDGE_SCHEMA
    )


def _filter_link_candidates(
    unmatched: DataFrame, members: DataFrame, texts: DataFrame, matcher: _ShingleMatcher
) -> DataFrame:
    """Keep documents that could match another component, adding the max matchable size as `reach`.

    Overlap with other components is bounded by the shingles not exclusive to the document's own.
    """
    blocks = members.select(HOOD, _block_id("blocks").alias("block"), ID, FAMILY)
    blocks = blocks.join(texts, ID).groupBy(HOOD, "block")
    scratch = ScratchTables()
    shingle_stats = scratch.write(
        blocks.applyInArrow(lambda table: matcher.tally(table), _SHINGLE_STATS_SCHEMA)
    )
    is_exclusive = (F.min("lowest") == F.max("highest")).alias("is_private")
    exclusive_shingles = (
        shingle_stats.groupBy("hash").agg(is_exclusive).filter("is_private")
    )
    postings = join_aggregate(shingle_stats, exclusive_shingles, "hash").select(
        explode("ids").alias(ID)
    )

    max_overlap = col("n_shingles") - zeroifnull("count")
    min_total_size = col("n_shingles") + greatest("smallest", max_overlap)
    max_target_size = ceil(max_overlap * float(1 + 1 / matcher.threshold)) - col(
        "n_shingles"
    )
    unmatched = members.join(
        unmatched.join(postings.groupBy(ID).count(), ID, "left"), ID
    )
    candidates = unmatched.filter(matcher.is_met(max_overlap, min_total_size))
    return scratch.advance(candidates.withColumn("reach", max_target_size))


def _count_tile_sides(
    members: DataFrame, blocks: str, *extra_aggs: Column
) -> DataFrame:
    """Count the tile sides needed to hold each neighbourhood's members."""
    side_count = _block_count(RECHECK_DOCUMENTS, RECHECK_SHINGLES).alias(blocks)
    stats = materialise(members.groupBy(HOOD).agg(side_count, *extra_aggs))
    return broadcast_if_small(stats, stats.count())


def _build_tiles(
    queries: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    max_tile_rows: int,
    matcher: _ShingleMatcher,
) -> DataFrame:
    """Build tiles pairing the first `max_tile_rows` query rows with members within the size bound.

    Each grid row and column is shingled and packed once before being replicated to its tiles.
    """
    targets = members.filter(col("n_shingles") <= col("largest"))
    n_rows = least(F.max("rows"), lit(max_tile_rows)).alias("rows")
    grids = _count_tile_sides(targets, "columns", n_rows)
    side = col("side")

    def pack_and_replicate(
        sides: DataFrame, is_query: bool, count_col: str, block: Column
    ) -> DataFrame:
        groups = sides.toDF(HOOD, "side", ID).join(texts, ID).groupBy(HOOD, "side")
        packed = groups.applyInArrow(
            lambda table: matcher.pack(table), _TILE_SIDE_SCHEMA
        )
        replicas = packed.join(grids, HOOD).withColumn(
            "other", explode(_all_block_ids(count_col))
        )
        return replicas.withColumns({"block": block, "asks": lit(is_query)})

    width = col("columns")
    other_side = col("other")
    columns = (
        targets.select(HOOD, ID)
        .join(grids, HOOD)
        .select(HOOD, _block_id("columns"), ID)
    )
    tiles = pack_and_replicate(
        queries.select(HOOD, "row", ID), True, "columns", side * width + other_side
    )
    tiles = tiles.union(
        pack_and_replicate(columns, False, "rows", other_side * width + side)
    )
    # Tiles are small but CPU-heavy, so prevent Spark from coalescing partitions by size.
    return tiles.repartition(
        get_cpu_bound_partition_count(texts.sparkSession), HOOD, "block"
    )


def _with_component_ids(members: DataFrame, parents: DataFrame) -> DataFrame:
    joined = members.join(parents.toDF(ID, "parent"), ID, "left")
    return materialise(joined.withColumn(FAMILY, coalesce("parent", ID)).drop("parent"))


def _exclude_pivot_components(candidates: DataFrame, members: DataFrame) -> DataFrame:
    pivots = members.filter("is_pivot").select(FAMILY)
    return candidates.join(
        broadcast_if_small(pivots, pivots.count()), FAMILY, "left_anti"
    ).select(ID)
