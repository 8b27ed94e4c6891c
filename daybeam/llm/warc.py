"""Write pages to sharded, byte-for-byte reproducible WARC archives and read them back.

Pages are range-partitioned and sorted by id, one shard per task. A task rolls over to a new file
when the compressed size would exceed a limit. Files are renamed into place only once complete, and
task retries are idempotent. Committing the manifest publishes the archive; readers open only the
files it lists, so orphaned files from failed tasks are never read.
"""

from __future__ import annotations

import hashlib
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from daybeam.llm import warc_records as records
from daybeam.llm.corpus import join_aggregate, deduplicate_by_key, utf8_bytes
from daybeam.runtime import materialise
from daybeam.sources.files import create_marker, escape_glob, qualify_uri, list_names

PAGE_ID = "page_id"
MAX_SHARDS = 32_768
SAMPLES_PER_SHARD = 64
BATCH_BYTES = 1 << 23
BUFFER_BYTES = 1 << 20

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        PAGE_ID: pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcOptions:
    """Options for writing a WARC archive.

    Each shard holds about `shard_bytes` of payload, or more if needed to stay within MAX_SHARDS.
    Compressed files are capped at `file_bytes`, unless a single record is larger. Duplicate
    payloads of at least `min_revisit_bytes` are stored once, on the page with the largest id.
    All records use the fixed `date` instead of the current time to keep reruns reproducible.
    """

    shard_bytes: int = 1 << 25
    file_bytes: int = 10**9
    min_revisit_bytes: int = 0
    compression_level: int = 6
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, folder: str, options: WarcOptions = WarcOptions()
) -> DataFrame:
    """Archive `pages` (page_id, url, html) in a shared folder and return the manifest.

    Each page is one record regardless of length, and null html becomes an empty payload. A missing
    url becomes ``urn:page:<id>``; characters invalid in a header are percent-encoded. Rows with a
    null id are dropped, and duplicate ids keep the greatest html. Other columns are ignored. Empty
    input produces an archive with no files. A committed archive is never overwritten.
    """
    spark = pages.sparkSession
    if list_names(spark, f"{folder}/committed"):
        raise FileExistsError(f"{folder} already holds an archive")
    pages = pages.select(
        col(PAGE_ID).cast("long"), "url", utf8_bytes("html").alias("payload")
    )
    pages = deduplicate_by_key(pages, PAGE_ID, "payload", "url")
    size = octet_length("payload")
    content_hash = unhex(sha2("payload", 256))
    index = materialise(
        pages.select(PAGE_ID, size.alias("size"), content_hash.alias("content"))
    )
    bounds = _shard_bounds(index, options.shard_bytes)

    def assign_shards(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.to_numpy(), "right"), pa.int32())

    # Sort each revisit marker next to its page to avoid shuffling the payloads for a join.
    rows = pages.unionByName(_find_revisits(index, options), allowMissingColumns=True)
    rows = rows.withColumn("shard", arrow_udf(assign_shards, "int")(PAGE_ID))
    rows = rows.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions(
        PAGE_ID, "original"
    )
    write_files = partial(_write_shard, qualify_uri(spark, folder), options)
    attempt_id = uuid.uuid4().hex
    manifest = rows.mapInArrow(write_files, from_arrow_schema(_MANIFEST_SCHEMA))
    manifest.write.parquet(f"{folder}/manifests/{attempt_id}")
    create_marker(spark, f"{folder}/committed/{attempt_id}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record count, size, checksum and id range of each file in a committed archive."""
    if not (committed := list_names(spark, f"{folder}/committed")):
        raise FileNotFoundError(f"{folder} holds no finished archive")
    path = escape_glob(f"{folder}/manifests/{committed[0]}")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(path)


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read an archive as one row per page record, verifying its digests.

    For revisit records, `payload` is null, while `payload_bytes` and `payload_digest` still
    describe the full original payload.
    """
    manifest = read_manifest(spark, folder)
    schema = (
        _PAGE_SCHEMA
        if with_payloads
        else _PAGE_SCHEMA.remove(_PAGE_SCHEMA.get_field_index("payload"))
    )
    read_files = partial(_read_files, qualify_uri(spark, folder), schema)
    repartitioned = manifest.repartition(max(1, manifest.count()))
    return repartitioned.mapInArrow(read_files, from_arrow_schema(schema))


def _find_revisits(index: DataFrame, options: WarcOptions) -> DataFrame:
    index = index.where(col("size") >= options.min_revisit_bytes)
    originals = index.groupBy("content").agg(F.max(PAGE_ID).alias("original"))
    pages = join_aggregate(index, originals, "content")
    return pages.where(col(PAGE_ID) != col("original")).select(PAGE_ID, "original")


def _shard_bounds(index: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the range partition boundaries: the starting id of each shard after the first.

    Spark's range sampling is non-deterministic, so ids are sampled by hash, with probability
    proportional to payload size.
    """
    weight = col("size").cast("long") + 1
    total_weight = index.agg(F.sum(weight)).first()[0] or 1
    num_shards = min(MAX_SHARDS, math.ceil(total_weight / shard_bytes))
    sample_interval = math.ceil(total_weight / num_shards / SAMPLES_PER_SHARD)
    sample = index.where(pmod(xxhash64(PAGE_ID), lit(sample_interval)) < weight)
    sample = sample.select(
        PAGE_ID, greatest(weight, lit(sample_interval)).alias("stands_for")
    )
    ids, weights = (
        column.to_numpy() for column in sample.toArrow().sort_by(PAGE_ID).columns
    )
    shard_ids = np.floor(
        (np.cumsum(weights) - weights) / max(weights.sum(), 1) * num_shards
    )
    return ids[1:][np.diff(shard_ids) > 0]


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shard(
    uri: str, options: WarcOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    files = groupby(_assign_records_to_files(rows, options), itemgetter(0))
    entries = [_write_file(uri, name, members) for name, members in files]
    yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)


def _assign_records_to_files(
    rows: Iterable[dict], options: WarcOptions
) -> Iterator[tuple[str, int, bytes]]:
    """Yield (file name, page id, compressed bytes) for each page in a shard."""
    compress = partial(
        zlib.compress, level=options.compression_level, wbits=records.GZIP_FORMAT
    )
    seq_num, size = 0, math.inf
    for page_id, (page, *revisit_markers) in groupby(rows, itemgetter(PAGE_ID)):
        original = revisit_markers[0]["original"] if revisit_markers else None
        record = records.page_record(
            page_id, page["url"], page["payload"], original, options.date
        )
        member = compress(record)
        if size + len(member) > options.file_bytes:
            name = f"pages-{page['shard']:05d}-{seq_num:05d}.warc.gz"
            seq_num = seq_num + 1
            size = 0
            member = compress(records.info_record(name, options.date)) + member
        size += len(member)
        yield name, page_id, member


def _write_file(uri: str, name: str, members: Iterable[tuple[str, int, bytes]]) -> dict:
    fs, folder = _file_system(uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
    checksum = hashlib.sha256()
    entry = {"file": name, "records": 0, "bytes": 0}
    with fs.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
        for _, page_id, member in members:
            checksum.update(member)
            entry["bytes"] += stream.write(member)
            entry["records"] += 1
            entry.setdefault("first_page_id", page_id)
    fs.move(temp_path, f"{folder}/{name}")
    return entry | {"sha256": checksum.hexdigest(), "last_page_id": page_id}


def _read_files(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _file_system(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        pages, buffered_bytes, record_count = [], 0, 0
        with fs.open_input_stream(
            f"{folder}/{entry['file']}", None, BUFFER_BYTES
        ) as stream:
            for headers, block in records.read_records(stream):
                if records.PAGE_HEADER in headers:
                    pages.append(_parse_page(headers, block) | {"file": entry["file"]})
                    buffered_bytes, record_count = (
                        buffered_bytes + len(block),
                        record_count + 1,
                    )
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_bytes = [], 0
        if record_count != entry["records"]:
            raise ValueError(
                f"{entry['file']} holds {record_count} of {entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(pages, schema)


def _parse_page(headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = records.split_head(block)
    is_revisit = headers["WARC-Type"] == "revisit"
    if not is_revisit and records.digest(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(
            f"record {headers['WARC-Record-ID']} does not match its payload digest"
        )
    return {
        PAGE_ID: int(headers[records.PAGE_HEADER]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": int(headers[records.ORIGINAL_HEADER]) if is_revisit else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].partition(":")[2],
        "payload": None if is_revisit else payload,
    }
