"""Exact substring deduplication across a corpus, using suffix arrays.

1. Anchors filter out windows that cannot be duplicates. The segments covering the remaining
   windows are sorted to co-locate related documents, then split into shards of bounded size.
2. Each shard builds its suffix array and LCP array to find local duplicates. This leaves one
   occurrence of a passage per shard, regardless of how many copies it has.
3. Remaining windows that may also occur in another shard are shuffled by anchor, as sorted runs
   of the suffix array. The runs from all shards are then merged by binary search.

Every removal is verified by an exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    isnull,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from daybeam.llm.anchors import BYTES, ngram_hashes, find_candidate_runs
from daybeam.llm.arrays import (
    binary_array,
    byte_view,
    chunk_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from daybeam.llm.corpus import ID, TEXT, deduplicate_by_key, integer_divide, utf8_bytes
from daybeam.llm.suffix_arrays import (
    lcp_array,
    mark_duplicate_suffixes,
    merge_runs,
    suffix_array,
)
from daybeam.runtime import broadcast_if_small, materialise

SHARD_BYTES = 1 << 18
STRETCH_BYTES = 1 << 14
MAX_MERGED_RUNS = 1024

# Each row is a sorted run (`order` holds its window offsets in `bytes`) or a confirmed duplicate span.
_SEARCH_RESULT_SCHEMA = (
    f"key long, {ID} long, start long, end long, {BYTES} binary, order binary"
)
_SPAN_SCHEMA = f"{ID} long, start long, end long"


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    An earlier occurrence is in a document with a lower id, or at a lower offset in the same one.
    Substrings may overlap but never cross documents. Returns one row per document with doc_id,
    n_bytes, n_removed, spans (the maximal removed byte ranges, `end` exclusive), kept_bytes, and
    text (the kept bytes without partial characters at span boundaries).

    Null text is treated as empty and stays null. Texts are never truncated. Rows with a null id
    are dropped, and duplicate ids keep the greatest text. Other columns are ignored, and empty
    input returns an empty result.
    """
    if not 8 <= min_bytes <= STRETCH_BYTES:
        raise ValueError(f"min_bytes must be between 8 and {STRETCH_BYTES}")
    docs = deduplicate_by_key(docs.select(col(ID).cast("long"), TEXT), ID, TEXT)
    docs = docs.select(ID, col(TEXT).cast("binary").alias(BYTES))

    segments = _extract_candidate_segments(
        docs, materialise(find_candidate_runs(docs, min_bytes)), min_bytes
    )
    sort_keys = ("family", "section", ID, "start")
    shards = segments.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    search_results = shards.mapInArrow(
        partial(_search_shards, min_bytes), _SEARCH_RESULT_SCHEMA
    )
    shuffled = search_results.repartition("key").sortWithinPartitions(
        "key", ID, "start"
    )
    spans = shuffled.mapInArrow(partial(_merge_shards, min_bytes), _SPAN_SCHEMA)
    # Both joins with `docs` reuse the same shuffle exchange.
    return _remove_spans(docs.join(_merge_spans(spans), ID, "left"))


def _extract_candidate_segments(
    docs: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Group adjacent candidate runs into segments and return each segment's bytes and runs.

    Documents with the same minimum candidate anchor, such as duplicates, share a `family`.
    """
    hot_anchors = (
        candidates.filter(col("copies") > MAX_MERGED_RUNS).select("anchor").distinct()
    )
    hot_anchors = broadcast_if_small(
        hot_anchors.withColumn("hot", lit(True)), hot_anchors.count()
    )
    candidates = candidates.join(hot_anchors, "anchor", "left").fillna({"hot": False})

    doc_window = Window.partitionBy(ID).orderBy("first")
    # Gaps and islands: adjacent runs have the same cumulative count of skipped windows.
    skipped = col("first") + col("windows") - F.sum("windows").over(doc_window)
    candidates = candidates.withColumns(
        {
            "skipped": skipped,
            "section": integer_divide(col("first"), STRETCH_BYTES),
            "family": F.min("anchor").over(Window.partitionBy(ID)),
        }
    )
    run = struct("first", "windows", "anchor", "copies", "hot")
    segments = candidates.groupBy(ID, "family", "section", "skipped").agg(
        F.min("first").alias("start"),
        (F.sum("windows") + length - 1).alias("size"),
        sort_array(collect_list(run)).alias("runs"),
    )
    segment_bytes = substring(BYTES, col("start") + 1, col("size")).alias(BYTES)
    run_columns = (
        col("runs")[name].alias(name) for name in ("windows", "anchor", "copies", "hot")
    )
    return docs.join(segments, ID).select(
        ID, "family", "section", "start", segment_bytes, *run_columns
    )


def _search_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in each shard, merging a batch's shards map-side to reduce the shuffle."""

    def to_result_batch(spans: dict) -> pa.RecordBatch:
        nulls = pa.nulls(len(spans[ID]), pa.binary())
        return pa.record_batch(
            {"key": spans[ID], **spans, BYTES: nulls, "order": nulls}
        )

    for batch in batches:
        pending_runs = []
        for shard_slice in chunk_slices(batch[BYTES], SHARD_BYTES):
            spans, sorted_runs = _search_shard(
                _sort_batch(batch[shard_slice], ID, "start"), length
            )
            pending_runs.append(sorted_runs)
            yield to_result_batch(spans)
        spans, remaining_runs = _merge_sorted_runs(
            _sort_batch(pa.concat_batches(pending_runs), "key", ID, "start"), length
        )
        yield from (to_result_batch(spans), remaining_runs)


def _sort_batch(rows: pa.RecordBatch, *columns: str) -> pa.RecordBatch:
    return rows.sort_by([(column, "ascending") for column in columns])


def _search_shard(shard: pa.RecordBatch, length: int) -> tuple[dict, pa.RecordBatch]:
    """Return a shard's local duplicate spans and the sorted runs to compare across shards."""
    data, offsets = byte_view(shard[BYTES])
    windows = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    is_window = np.zeros(len(data), bool)
    is_window[windows] = True
    order, rank = suffix_array(data, length)
    is_duplicate = mark_duplicate_suffixes(
        order, lcp_array(data, order, rank, length) == length, is_window
    )

    sizes, anchors, copies, is_hot = (
        shard[name].flatten().to_numpy(zero_copy_only=False)
        for name in ("windows", "anchor", "copies", "hot")
    )
    run_ids = parent_indices(sizes)
    needs_merge = _occurs_elsewhere(anchors, copies)[run_ids] & ~is_duplicate[windows]
    windows = windows[needs_merge]
    run_ids = run_ids[needs_merge]
    keys = anchors[run_ids]
    if is_hot[run_ids].any():
        # Key the windows of a hot anchor by their own hash to avoid partition skew.
        keys = np.where(
            is_hot[run_ids], ngram_hashes(data, length).view(np.int64)[windows], keys
        )

    starts, counts = runs(run_ids, keys)
    byte_starts = windows[starts]
    byte_lengths = windows[starts + counts - 1] - windows[starts] + length
    suffix_order = np.lexsort((rank[windows], parent_indices(counts)))
    relative_offsets = (windows[suffix_order] - np.repeat(byte_starts, counts)).astype(
        np.uint8
    )
    sorted_runs = {
        "key": keys[starts],
        **_to_document_spans(shard, offsets, byte_starts, byte_lengths),
        BYTES: binary_array(
            data[concat_ranges(byte_starts, byte_lengths)],
            lengths_to_offsets(byte_lengths),
        ),
        "order": binary_array(relative_offsets, lengths_to_offsets(counts)),
    }
    return _windows_to_spans(
        shard, offsets, np.flatnonzero(is_duplicate), length
    ), pa.record_batch(sorted_runs)


def _occurs_elsewhere(anchors: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Return a mask of the runs whose anchor also occurs outside this shard."""
    _, inverse, local_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    global_counts = np.zeros_like(local_counts)
    np.maximum.at(global_counts, inverse, copies)
    return (global_counts != local_counts)[inverse]


def _merge_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge runs by key. If a key spans batches, carry over only runs with first occurrences."""
    carryover = []
    for batch in batches:
        yield batch.filter(batch["order"].is_null()).select([ID, "start", "end"])
        spans, remaining_runs = _merge_sorted_runs(
            pa.concat_batches([*carryover, batch.drop_null()]), length
        )
        carryover = [
            remaining_runs.filter(
                remaining_runs["key"].to_numpy() == batch["key"][-1].as_py()
            )
        ]
        yield pa.record_batch(spans)


def _merge_sorted_runs(
    rows: pa.RecordBatch, length: int
) -> tuple[dict, pa.RecordBatch]:
    """Return spans duplicating an earlier run of the same key, and runs with first occurrences."""
    (data, offsets), (relative_offsets, run_offsets) = byte_view(
        rows[BYTES]
    ), byte_view(rows["order"])
    run_sizes = np.diff(run_offsets)
    group_sizes = runs(rows["key"].to_numpy())[1]
    starts = np.repeat(offsets[:-1], run_sizes) + relative_offsets
    is_duplicate = merge_runs(data, starts, run_sizes, group_sizes, length)
    spans = _windows_to_spans(rows, offsets, np.sort(starts[is_duplicate]), length)
    return spans, rows.filter(~np.logical_and.reduceat(is_duplicate, run_offsets[:-1]))


def _windows_to_spans(
    rows: pa.RecordBatch, offsets: np.ndarray, windows: np.ndarray, length: int
) -> dict:
    """Convert ascending window positions in the batch's byte buffer to document spans."""
    starts, counts = runs(windows - np.arange(len(windows)))
    return _to_document_spans(rows, offsets, windows[starts], counts + length - 1)


def _to_document_spans(
    rows: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray, sizes: np.ndarray
) -> dict:
    """Map ranges in the batch's byte buffer to ranges in the source documents."""
    row_indices = np.searchsorted(offsets, positions, "right") - 1
    start = rows["start"].to_numpy()[row_indices] + positions - offsets[row_indices]
    return {ID: rows[ID].to_numpy()[row_indices], "start": start, "end": start + sizes}


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return a sorted array of them per document."""
    doc_window = Window.partitionBy(ID).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
    spans = spans.withColumn("number", count_if("opens").over(doc_window))
    span = struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    merged = spans.groupBy(ID, "number").agg(span)
    return merged.groupBy(ID).agg(sort_array(collect_list("span")).alias("spans"))


def _remove_spans(docs: DataFrame) -> DataFrame:
    size = zeroifnull(octet_length(BYTES)).cast("long")
    zero = lit(0).cast("long")
    starts = array_prepend("spans.end", zero)
    ends = array_append("spans.start", size)

    def build_kept_text(slice_fn: Callable[[Column, Column, Column], Column]) -> Column:
        def concat_slices(data: Column) -> Column:
            return array_join(
                zip_with(starts, ends, lambda start, end: slice_fn(data, start, end)),
                "",
            )

        # Passing the text as a lambda argument copies it from the row once, not once per span.
        kept_text = transform(array(BYTES), concat_slices)[0]
        return when(isnull("spans"), col(BYTES).cast("string")).otherwise(kept_text)

    spans = coalesce("spans", array())
    n_removed = aggregate(
        spans, zero, lambda total, span: total + span.end - span.start
    )
    return docs.select(
        ID,
        size.alias("n_bytes"),
        n_removed.alias("n_removed"),
        spans.alias("spans"),
        utf8_bytes(build_kept_text(_slice_bytes)).alias("kept_bytes"),
        build_kept_text(_slice_whole_characters).alias(TEXT),
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start).cast("string")


def _slice_whole_characters(data: Column, start: Column, end: Column) -> Column:
    def is_char_boundary(position: Column) -> Column:
        return ~substring(data, position + 1, 1).between(b"\x80", b"\xbf")

    start = array_min(F.filter(sequence(start, start + 3), is_char_boundary))
    return _slice_bytes(
        data, start, array_max(F.filter(sequence(end - 3, end), is_char_boundary))
    )
