"""Shared corpus helpers: column names, text functions, deduplication, sampling, running totals."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    coalesce,
    col,
    desc_nulls_last,
    greatest,
    lit,
    make_valid_utf8,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    translate,
    xxhash64,
    zeroifnull,
)

from daybeam.functions.columns import columns_except, quoted
from daybeam.llm.arrays import chunk_slices
from daybeam.runtime import get_cpu_bound_partition_count

ID = "doc_id"
TEXT = "text"
SOURCE = "source"
LABEL = "label"
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_RANGE_BUCKET = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table (documents, labels, embeddings, pages, etc.) from Parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def sanitise_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences with the Unicode replacement character."""
    return make_valid_utf8(text)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact over the full range of a long."""
    return call_function("div", dividend, lit(divisor))


def text_udf(
    init_task: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    chunk_bytes: int,
) -> Callable[[Column | str], Column]:
    """Build a vectorised text UDF whose memory use scales with `chunk_bytes`, not batch size.

    `init_task` is called once per task and returns the function applied to each chunk. That
    function may keep state between chunks.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = init_task()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    process_chunk(texts[chunk])
                    for chunk in chunk_slices(texts, chunk_bytes)
                ]
            )

    return arrow_udf(process_batches, result_type)


def deduplicate_by_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest `order_cols` for each key.

    Ties are broken by the greatest JSON encoding of the remaining columns. If there are no
    duplicates, only the keys are shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    rank_col = f"place_{uuid.uuid4().hex}"
    tiebreaker = to_json(struct(*map(quoted, columns_except(df, order_cols))))
    window = Window.partitionBy(key).orderBy(
        *map(desc_nulls_last, [*order_cols, tiebreaker])
    )
    ranked = df.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) == 1).drop(rank_col)


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate back to its source rows while allowing skew join optimisation.

    Adaptive query execution splits a skewed join only if both sides come straight from a shuffle.
    Recomputing the join key hides the aggregate's partitioning, which forces a separate shuffle.
    """
    return df.join(aggregate.withColumn(key, greatest(key, key)), key, how)


def sample_labelled(
    df: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled rows, one per document, adding a binary `label` column.

    Sampling is deterministic: it selects the documents with the lowest id hashes. Labels other
    than 0 and 1 are treated as missing, and conflicting labels resolve to 1.
    """
    valid_labels = labels.filter(col(label_col).cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy(ID).agg(
        F.max(col(label_col).cast("int")).alias(LABEL)
    )
    valid_labels = valid_labels.join(df.select(ID), ID, "left_semi")
    sample_key = shiftrightunsigned(xxhash64(ID), 11) / 2**53
    # Downsample first to keep the final sort small regardless of the number of labels.
    fraction = (2 * limit + 100) / max(valid_labels.count(), 1)
    sample = (
        valid_labels.filter(sample_key < fraction).orderBy(sample_key, ID).limit(limit)
    )
    value_cols = [column for column in df.columns if column != ID]
    return deduplicate_by_key(df, ID, *value_cols).join(broadcast(sample), ID)


def with_offsets(
    df: DataFrame, group_col: str, amount: Column, count: int, seed: int
) -> DataFrame:
    """Add `offset`, the running total of `amount` over preceding documents in the same group.

    Documents are ordered pseudorandomly by a hash of their id and the seed. The hash range is
    split into buckets, sized for `count` total rows, so no task has to process an entire group.
    """
    num_buckets = max(
        count // ROWS_PER_RANGE_BUCKET, get_cpu_bound_partition_count(df.sparkSession)
    )
    sort_key = xxhash64(ID, lit(seed))
    bucketed = df.withColumn(
        "lane", shiftright(sort_key, 64 - num_buckets.bit_length())
    )
    frame = (Window.unboundedPreceding, -1)

    totals = bucketed.groupBy(group_col, "lane").agg(F.sum(amount).alias("total"))
    bucket_window = Window.partitionBy(group_col).orderBy("lane").rowsBetween(*frame)
    bucket_offsets = totals.select(
        group_col, "lane", F.sum("total").over(bucket_window).alias("offset")
    )

    row_window = (
        Window.partitionBy(group_col, "lane").orderBy(sort_key, ID).rowsBetween(*frame)
    )
    offset = zeroifnull("offset") + zeroifnull(F.sum(amount).over(row_window))
    return (
        bucketed.join(bucket_offsets, [group_col, "lane"])
        .withColumn("offset", offset)
        .drop("lane")
    )
