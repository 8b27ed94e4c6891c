"""Find candidate duplicate windows in a corpus without shuffling its text.

A window's anchor is its minimum-hash substring of one third the window length (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Duplicate windows select the same anchor at different
positions, so a window whose anchor is selected only once in the corpus is guaranteed unique. Hash
collisions only add false positives. Adjacent windows usually share an anchor and form one run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from daybeam.llm.arrays import GOLDEN_RATIO_64, binary_array, byte_view, runs, mix64
from daybeam.llm.corpus import ID
from daybeam.llm.suffix_arrays import uint64_windows
from daybeam.runtime import get_cpu_bound_partition_count

BYTES = "bytes"
# A window count of up to 2 * MAX_CHOICES - 1 fits in one byte.
MAX_CHOICES = 128
STEP_BYTES = 1 << 16
TEXT_BYTES_PER_BUCKET = 1 << 26

_RUN_DTYPE = np.dtype(
    [("anchor", "i8"), (ID, "i8"), ("copies", "i4"), ("first", "i4"), ("windows", "u1")]
)
_CANDIDATE_SCHEMA = f"{ID} long, first int, windows short, anchor long, copies long"


def find_candidate_runs(docs: DataFrame, length: int) -> DataFrame:
    """Find runs of `length`-byte windows in `docs.bytes` whose anchor is selected more than once.

    Columns: doc_id, first (offset of the first window), windows, anchor and copies. At least one
    run per anchor holds the anchor's occurrence count in `copies`; the others may hold 0.
    """
    total_bytes = docs.agg(F.sum(octet_length(BYTES))).first()[0] or 0
    buckets = max(
        get_cpu_bound_partition_count(docs.sparkSession),
        math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET),
    )
    # Sort so that bucket assignment is deterministic across task retries.
    docs = docs.sortWithinPartitions(ID)
    packed = docs.mapInArrow(
        partial(_bucket_runs, length, buckets), "bucket int, runs binary"
    )
    return packed.repartitionById(buckets, "bucket").mapInArrow(
        _filter_repeated_runs, _CANDIDATE_SCHEMA
    )


def ngram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of every `size`-byte substring. The high bits are the best mixed."""
    span = min(size, 8)
    hashes = uint64_windows(data, ">")[: len(data) - span + 1] >> 8 * (8 - span)
    hashes *= GOLDEN_RATIO_64
    while span < size:
        step = min(span, size - span)
        hashes = (
            (hashes[:-step] ^ (hashes[:-step] >> 29)) + hashes[step:]
        ) * GOLDEN_RATIO_64
        span += step
    return hashes


def anchor_runs(
    ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Find runs of consecutive windows that share an anchor in concatenated texts.

    `copies` counts the positions where a run's anchor is selected, which exceeds 1 in periodic
    text. A run split at a chunk boundary counts twice, which at worst adds a false positive.
    """
    anchor_size = max(length // 3, length - MAX_CHOICES + 1)
    run_chunks = [np.zeros(0, _RUN_DTYPE)]
    for start in range(0, len(data) - length + 1, STEP_BYTES):
        hashes = ngram_hashes(
            data[start : start + STEP_BYTES + length - 1], anchor_size
        )
        anchor_positions = _sliding_argmin(hashes, length - anchor_size + 1)
        first, count = runs(anchor_positions)
        anchor = mix64(hashes[anchor_positions[first]]).view(np.int64)

        # A run is shorter than a window, so only the document it ends in can contain its windows.
        stop = start + first + count
        doc_idx = np.searchsorted(offsets, stop - 1, "right") - 1
        first = np.maximum(start + first, offsets[doc_idx])
        count = np.minimum(stop, offsets[doc_idx + 1] - length + 1) - first
        anchor, doc_idx, first, count = (
            field[count > 0] for field in (anchor, doc_idx, first, count)
        )
        run_starts, copies = runs(anchor, doc_idx, first // MAX_CHOICES)
        fields = [
            anchor[run_starts],
            ids[doc_idx[run_starts]],
            copies,
            (first - offsets[doc_idx])[run_starts],
        ]
        run_chunks.append(
            np.rec.fromarrays(
                [*fields, np.add.reduceat(count, run_starts)], dtype=_RUN_DTYPE
            )
        )
    return np.concatenate(run_chunks)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing high bits only."""
    keys = hashes >> 24 << 24 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return (keys & 0xFFFFFF).view(np.int64)


def _bucket_runs(
    length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's runs by bucket.

    One run per anchor goes to that anchor's bucket with the pre-aggregated count for the batch.
    The rest are known candidates and are spread across buckets to avoid skew from hot anchors.
    """
    for batch in batches:
        records = anchor_runs(batch[ID].to_numpy(), *byte_view(batch[BYTES]), length)
        order = np.argsort(records["anchor"], kind="stable")
        starts, _ = runs(records["anchor"][order])
        copies = np.add.reduceat(records["copies"][order], starts)
        records["copies"] = 0
        records["copies"][order[starts]] = copies
        salt = records[ID] + records["first"]
        bucket = np.where(records["copies"] > 0, records["anchor"], salt) % buckets
        order = np.argsort(bucket, kind="stable")
        starts, _ = runs(bucket[order])
        packed = records.take(order).view(np.uint8)
        yield pa.record_batch(
            {
                "bucket": bucket[order[starts]].astype(np.int32),
                "runs": binary_array(
                    packed, np.append(starts, len(records)) * _RUN_DTYPE.itemsize
                ),
            }
        )


def _filter_repeated_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffers = [byte_view(batch["runs"])[0] for batch in batches]
    if not buffers:
        return
    records = np.concatenate(buffers).view(_RUN_DTYPE)
    order = np.argsort(records["anchor"])
    starts, sizes = runs(records["anchor"][order])
    copies = np.repeat(
        np.add.reduceat(records["copies"][order], starts, dtype=np.int64), sizes
    )
    records = records.take(order[copies != 1])
    copies = copies[copies != 1]
    location_cols = {
        ID: records[ID],
        "first": records["first"],
        "windows": records["windows"].astype(np.int16),
    }
    yield pa.record_batch(
        {**location_cols, "anchor": records["anchor"], "copies": copies}
    )
