from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path
from unittest import mock

import pytest

from daybeam.llm import queries, warc
from daybeam.llm.warc import WarcOptions, read_manifest, read_warc, write_warc
from daybeam.llm.warc_records import read_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    prose,
    read_column_by_id,
    with_conflicting_columns,
)

SMALL_FILE_OPTIONS = WarcOptions(shard_bytes=60_000, file_bytes=12_000)
# Synthetic page and URL content that mimics WARC record framing.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
HTML = [
    *EDGE_CASE_TEXTS,
    FAKE_WARC_HEADER,
    prose(0, 20_000),
    *(prose(n % 150, 200) for n in range(200)),
]
URLS = [
    None,
    "",
    *(f"http://example.org/{path}" for path in (f"é {FAKE_WARC_HEADER}", *range(300))),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string, html string")
    )


def build_expected_records(html_by_id: dict) -> list[tuple]:
    payloads = {page_id: (text or "").encode() for page_id, text in html_by_id.items()}
    last_ids = {payload: page_id for page_id, payload in payloads.items()}
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_ids[payload] == page_id
            else ("revisit", last_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]


def read_archive_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archives") / "crawl [1] 100%"
    write_warc(
        make_pages_df(spark, zip(range(1000), URLS, HTML)),
        str(archive_dir),
        SMALL_FILE_OPTIONS,
    )
    return archive_dir


def test_report_lists_every_page(spark, small_dir):
    expected = build_expected_records(read_column_by_id(small_dir, "pages", "html"))
    assert sorted(queries.archived_pages(spark, small_dir).collect()) == expected


def test_edge_case_pages_round_trip_and_duplicates_refer_to_last_occurrence(
    spark, archive
):
    rows = by_id(read_warc(spark, str(archive)), "page_id")
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    actual = [tuple(row[name] for name in columns) for row in rows.values()]
    assert actual == build_expected_records(dict(enumerate(HTML)))
    for row, html in zip(rows.values(), HTML):
        assert rows.get(row.refers_to, row).payload == (html or "").encode()
    assert [rows[page_id].url for page_id in (0, 3)] == ["urn:page:0", URLS[3]]


def test_files_hold_sorted_id_ranges_within_size_limit(spark, archive):
    files, last_id = read_archive_files(archive), -1
    for entry in by_id(read_manifest(spark, str(archive)), "file").values():
        data = files.pop(entry.file)
        assert (len(data), hashlib.sha256(data).hexdigest()) == (
            entry.bytes,
            entry.sha256,
        )
        assert entry.bytes <= SMALL_FILE_OPTIONS.file_bytes or entry.records == 1
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        assert (entry.first_page_id, entry.last_page_id) == (
            last_id + 1,
            last_id + entry.records,
        )
        last_id = entry.last_page_id
    assert (
        not files
        and not list(archive.glob("*.open"))
        and entry.file > "pages-00003-00001"
    )


def test_revisits_reference_their_response_record_id(archive):
    headers = []
    for path in archive.glob("*.warc.gz"):
        with path.open("rb") as stream:
            headers += [header for header, _ in read_records(stream)]
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert len(headers_by_id) == len(headers) and len(revisits) == 51
    for revisit in revisits:
        assert (
            headers_by_id[revisit["WARC-Refers-To"]]["Page-ID"]
            == revisit["Refers-To-Page-ID"]
        )


def test_interrupted_write_is_uncommitted_and_retry_is_byte_identical(
    spark, archive, tmp_path
):
    pages_df = make_pages_df(
        spark, reversed(list(zip(range(1000), URLS, HTML)))
    ).repartition(5)
    with mock.patch.object(
        warc, "create_marker", side_effect=RuntimeError("power cut")
    ):
        with pytest.raises(RuntimeError, match="power cut"):
            write_warc(pages_df, str(tmp_path), SMALL_FILE_OPTIONS)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(pages_df, str(tmp_path), SMALL_FILE_OPTIONS)
    assert read_archive_files(tmp_path) == read_archive_files(archive)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_small_payloads_duplicate_ids_and_truncated_file(spark, tmp_path):
    pages = [
        (1, "ab"),
        (2, "ab"),
        (3, "abc"),
        (3, "abc"),
        (4, "a"),
        (4, "abc"),
        (None, "abc"),
    ]
    pages_df = make_pages_df(spark, ((page_id, None, text) for page_id, text in pages))
    write_warc(pages_df, str(tmp_path), WarcOptions(min_revisit_bytes=3))
    records_df = read_warc(spark, str(tmp_path)).select("page_id", "refers_to")
    assert sorted(records_df.collect()) == [(1, None), (2, None), (3, 4), (4, None)]
    # Deliberately truncate the file.
    [(name, data)] = read_archive_files(tmp_path).items()
    (tmp_path / name).write_bytes(data[:-20])
    with pytest.raises(Exception, match="ends within a record"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
