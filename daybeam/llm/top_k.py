"""Exact top-k inner product search using distributed histogram selection.

The query-candidate cross product is split into tiles of bounded size, and each pass scores every
tile. The score matrix is never stored or shuffled. Each pass only builds histograms, which are
summed across tiles to narrow the interval around each query's kth highest score by a factor of
BINS. A final pass emits the scores within or above that interval.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from daybeam.llm.arrays import concat_ranges, runs
from daybeam.llm.corpus import deduplicate_by_key, integer_divide
from daybeam.runtime import get_cpu_bound_partition_count, materialise

VEC_ID = "vec_id"
VECTOR = "embedding"
QUERY_ID = "query_id"
_TILE_KEYS = ("task", "row", "column")
BINS = 256
TILE_QUERIES = 4096
TILE_CANDIDATES = 8192
SCORES_PER_BATCH = 1 << 20
# The difference between two scores must also fit in 64 bits.
MAX_SCORE = 2**62 - 1


def quantise(vector: Column | str, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return query_id, rank, vec_id and score for up to k top candidates per query.

    Both inputs need `vec_id` and an integer `embedding`; other columns are ignored. Candidates
    with the query's own id are excluded, and ties are broken by lowest id. Rows with a null id,
    vector or component are dropped; duplicate ids keep the greatest vector. Shorter vectors are
    zero-padded. If either input is empty, the result is empty. An overflow error is raised only
    if the absolute score of an eligible pair exceeds MAX_SCORE.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (queries, query_count), (candidates, candidate_count) = _filter_valid_vectors(
        queries
    ), _filter_valid_vectors(candidates)
    score_bound = col("norm") * _max_other_norm(candidates) * (1 + 1e-9)
    max_score_bound = queries.agg(F.max(score_bound)).first()[0] or 0.0
    tiles = _TileGrid(candidates, query_count, candidate_count, max_score_bound)

    # The product of the norms bounds each score. `wanted` results are needed from [low, high].
    initial_high = when(score_bound < MAX_SCORE, ceil(score_bound)).otherwise(MAX_SCORE)
    queries = queries.select(
        col(VEC_ID).alias(QUERY_ID), VECTOR, initial_high.alias("high")
    )
    pending = queries.withColumns({"low": -col("high"), "wanted": lit(k).cast("long")})
    if (
        max_score_bound > MAX_SCORE
        and tiles.scan(pending, _find_overflows, f"{VEC_ID} long").count()
    ):
        raise ValueError(
            "inner products of these vectors are too large to compare in 64 bits"
        )
    converged = pending.limit(0)
    while not pending.isEmpty():
        counts = tiles.scan(
            pending, _histograms, f"{QUERY_ID} long, bin long, count long"
        )
        narrowed = materialise(_narrow_intervals(pending, counts))
        converged = converged.unionByName(narrowed.filter("settled").drop("settled"))
        pending = narrowed.filter(~col("settled")).drop("settled")

    matches = tiles.scan(
        converged, _select_top_candidates, f"{QUERY_ID} long, {VEC_ID} long, score long"
    )
    rank = row_number().over(
        Window.partitionBy(QUERY_ID).orderBy(desc("score"), VEC_ID)
    )
    return matches.select(QUERY_ID, rank.alias("rank"), VEC_ID, "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a `norm` column, and their row count."""
    vectors = vectors.select(col(VEC_ID).cast("long"), col(VECTOR).cast("array<long>"))
    vectors = materialise(vectors.filter(forall(VECTOR, lambda x: x.isNotNull())))
    squared_norm = aggregate(
        VECTOR, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors = deduplicate_by_key(vectors, VEC_ID, VECTOR).withColumn(
        "norm", sqrt(squared_norm)
    )
    return vectors, vectors.count()


def _max_other_norm(candidates: DataFrame) -> Column:
    """Return the largest candidate norm, excluding the candidate with the current row's id."""
    top_two = candidates.select(VEC_ID, "norm").orderBy(desc("norm")).take(2)
    return coalesce(
        *(when(col(VEC_ID) != vec_id, norm) for vec_id, norm in top_two), lit(0)
    )


class _TileGrid:
    """Cross product of query blocks and candidate blocks."""

    def __init__(
        self, candidates: DataFrame, queries: int, count: int, max_score_bound: float
    ):
        self.rows = max(1, math.ceil(queries / TILE_QUERIES))
        cores = candidates.sparkSession.sparkContext.defaultParallelism
        self.columns = max(
            math.ceil(count / TILE_CANDIDATES), math.ceil(cores / self.rows)
        )
        self.candidates = candidates.select(
            VEC_ID,
            VECTOR,
            _explode_block_ids(self.rows, "row"),
            _own(VEC_ID, self.columns, "column"),
        )
        # Float multiplication is fastest, and is exact if every partial sum fits in the mantissa.
        dtype_limits = ((np.float32, 2**23), (np.float64, 2**52), (np.int64, math.inf))
        self.number_type = next(
            dtype for dtype, limit in dtype_limits if max_score_bound < limit
        )

    def scan(self, queries: DataFrame, reducer: Callable, schema: str) -> DataFrame:
        """Score every tile and return the result of applying `reducer` to each batch of scores."""
        dtype = self.number_type
        column_names = [field.split()[0] for field in schema.split(",")]

        def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            parts = [np.zeros((len(column_names), 0), np.int64)]
            parts += [
                reducer(*batch)
                for batch in _scores(query_block, candidate_block, dtype)
            ]
            return pa.table(list(np.concatenate(parts, axis=1)), column_names)

        block_ids = _own(QUERY_ID, self.rows, "row"), _explode_block_ids(
            self.columns, "column"
        )
        num_tasks = min(
            self.rows * self.columns,
            4 * get_cpu_bound_partition_count(queries.sparkSession),
        )
        task_id = ((col("row") * self.columns + col("column")) % num_tasks).cast("int")
        left, right = (
            df.withColumn("task", task_id)
            .repartitionById(num_tasks, "task")
            .groupBy(*_TILE_KEYS)
            for df in (queries.select("*", *block_ids), self.candidates)
        )
        return left.cogroup(right).applyInArrow(process_tile, schema)


def _own(key: str, blocks: int, name: str) -> Column:
    return pmod(xxhash64(key), lit(blocks)).alias(name)


def _explode_block_ids(blocks: int, name: str) -> Column:
    return explode(sequence(lit(0), lit(blocks - 1).cast("long"))).alias(name)


def _matrix(rows: pa.Table, dtype: type) -> np.ndarray:
    vectors = rows[VECTOR].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(rows), lengths.max()), dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _scores(queries: pa.Table, candidates: pa.Table, dtype: type) -> Iterator[tuple]:
    """Yield (query batch, row indices, vec_ids, scores) for scores at or above each query's `low`.

    The arrays are ordered by row index, then vec_id.
    """
    if not len(queries) or not len(candidates):
        return
    candidates = candidates.sort_by(VEC_ID)
    left = _matrix(queries, dtype)
    right = _matrix(candidates, dtype)
    dim = min(left.shape[1], right.shape[1])
    ids = candidates[VEC_ID].to_numpy()
    batch_size = max(1, SCORES_PER_BATCH // len(ids))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        scores = _inner_products(
            left[start : start + batch_size, :dim], right[:, :dim].T
        )
        mask = scores >= batch["low"].to_numpy()[:, None]
        mask &= batch[QUERY_ID].to_numpy()[:, None] != ids
        rows = np.repeat(np.arange(len(batch)), mask.sum(axis=1))
        yield batch, rows, np.broadcast_to(ids, mask.shape)[mask], scores[mask]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute int64 inner products, marking out-of-range scores as MAX_SCORE + 1.

    Intermediate integer wraparound does not affect scores that are in range.
    """
    scores = left @ right
    if scores.dtype == np.int64:
        approx_scores = left.astype(float) @ right.astype(float)
        return np.where(np.abs(approx_scores) >= MAX_SCORE, MAX_SCORE + 1, scores)
    # Only self-match scores, which are never used, can exceed the float type's exact range.
    with np.errstate(invalid="ignore"):
        return scores.astype(np.int64)


def _find_overflows(
    queries: pa.Table, _, ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    return [ids[scores > MAX_SCORE][:1]]


def _histograms(
    queries: pa.Table, rows: np.ndarray, _, scores: np.ndarray
) -> list[np.ndarray]:
    """Return (query_id, bin, count) arrays, pruning bins below this tile's local top-k cutoff."""
    low, high, needed = (queries[name].to_numpy() for name in ("low", "high", "wanted"))
    bins = (scores - low[rows]) // ((high - low) // BINS + 1)[rows]
    flat_indices = (rows * BINS + bins)[scores <= high[rows]]
    counts = np.bincount(flat_indices, minlength=len(queries) * BINS).reshape(-1, BINS)
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (count_above < needed[:, None]))
    return [queries[QUERY_ID].to_numpy()[rows], bins, counts[rows, bins]]


def _narrow_intervals(queries: DataFrame, counts: DataFrame) -> DataFrame:
    """Narrow each query's interval to the bin containing its lowest top-k score."""
    totals = counts.groupBy(QUERY_ID, "bin").agg(F.sum("count").alias("count"))
    window = Window.partitionBy(QUERY_ID).orderBy(desc("bin"))
    count_above = F.sum("count").over(window) - col("count")
    totals = totals.withColumns(
        {"above": count_above, "next": lead("bin").over(window)}
    )

    needed = col("wanted") - col("above")
    is_cutoff_bin = (needed > 0) & ((needed <= col("count")) | col("next").isNull())
    bin_width = integer_divide(col("high") - col("low"), BINS) + 1
    low = col("low") + col("bin") * bin_width
    cutoff_bins = queries.join(totals, QUERY_ID).filter(is_cutoff_bin)
    return cutoff_bins.select(
        QUERY_ID,
        VECTOR,
        least(low + bin_width - 1, "high").alias("high"),
        low.alias("low"),
        needed.alias("wanted"),
        ((bin_width == 1) | (col("count") <= needed)).alias("settled"),
    )


def _select_top_candidates(
    queries: pa.Table, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Return (query_id, vec_id, score) arrays for this tile's top-k candidates.

    Keeps all candidates above the query's interval, plus the `wanted` lowest ids within it.
    """
    keep = scores > queries["high"].to_numpy()[rows]
    tied = np.flatnonzero(~keep)
    tie_ranks = concat_ranges(0, runs(rows[tied])[1])
    keep[tied] = tie_ranks < queries["wanted"].to_numpy()[rows[tied]]
    return [queries[QUERY_ID].to_numpy()[rows[keep]], ids[keep], scores[keep]]
