"""Tests for WARC reading and writing, using synthetic pages and some deliberately corrupted archives."""

import io
import struct
from hashlib import sha1
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from panelmend.llm import queries, warc
from panelmend.llm.warc_records import (
    InvalidRecord,
    format_record,
    format_digest,
    parse_record,
    read_frames,
)
from tests.helpers import assert_tables_equal, collect_rows
from tests.llm.corpus import (
    in_order,
    make_edge_case_rows,
    prose,
    run_statement_on_table,
    create_df,
    add_conflicting_columns,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

RECORD = format_record(
    {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2024-07-01T12:00:00Z",
        "WARC-Block-Digest": format_digest(sha1(b"hello").digest()),
        "Remark": "folded\r\n over two lines",
    },
    b"hello",
)


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def test_parses_valid_record():
    fields, _, payload = parse_record(RECORD)
    assert (fields["remark"], payload) == ("folded over two lines", b"hello")


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.1", b"WARC/9.9", "version"),
        (b"WARC-Type", b"WARC-Kind", "missing warc-type"),
        (b"Remark:", b"Remark", "header line"),
        (b"Remark:", b"WARC-Type:", "repeated"),
        (b"T12:00:00Z", b" at noon", "date"),
        (b"Length: 5", b"Length: 4", "does not end"),
        (b"hello\r\n\r\n", b"hello", "does not end"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "does not end"),
        (b"hello", b"jello", "warc-block-digest"),
    ],
)
def test_rejects_malformed_record(old, new, complaint):
    with pytest.raises(InvalidRecord, match=complaint):
        parse_record(RECORD.replace(old, new))


@pytest.mark.parametrize("wrap", [bytes, zstandard.compress])
def test_read_frames_uses_leading_dictionary_and_continues_after_corruption(wrap):
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + prose(n).encode() for n in range(99)]
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress(RECORD)
    dictionary_frame = make_skippable_frame(0x184D2A5D, wrap(dictionary.as_bytes()))
    corrupt_frame = frame[:-2] + b"??"
    parts = [
        dictionary_frame,
        frame,
        make_skippable_frame(0x184D2A50, b"extension"),
        corrupt_frame,
        frame,
        frame[:-9],
    ]
    frames = list(read_frames(io.BytesIO(b"".join(parts))))
    assert [frame.content for frame in frames] == [RECORD, None, RECORD, None]
    assert (
        frames[0].offset == len(dictionary_frame) and "ends inside" in frames[-1].error
    )
    assert [frame.content for frame in read_frames(io.BytesIO(frame))] == [None]


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    long_html = "é" * 500
    short_html = "é" * 499 + "e"
    duplicates = [(doc_id, long_html) for doc_id in (None, 30, 30, 31, 32, 32)] + [
        (33, short_html),
        (34, short_html),
    ]
    filler_rows = [(doc_id, prose(doc_id, 900)) for doc_id in range(100, 500)]
    rows = [*make_edge_case_rows(), *duplicates, (35, RECORD.decode()), *filler_rows]
    urls = [None, "", "http://example.org/é x\r\nWARC-Type: forged"]
    pages = [
        (page_id, urls[index % 3], html) for index, (page_id, html) in enumerate(rows)
    ]
    pages = add_conflicting_columns(create_df(spark, pages, PAGE_SCHEMA).coalesce(1))
    archives_df = warc.write_archives(
        pages, str(tmp_path / "my crawl"), archive_bytes=100_000
    )
    files = list(Path(tmp_path / "my crawl").glob("*.warc.zst"))
    assert len(files) == archives_df.count() > 1
    assert all(file.read_bytes().startswith(b"\x5d\x2a\x4d\x18") for file in files)

    expected = []
    for page_id, html in rows:
        payload = (html or "").encode()
        is_revisit = html == long_html and page_id != 32
        type_and_reference = ("revisit", 32) if is_revisit else ("response", None)
        expected.append(
            (page_id, payload, sha1(payload).hexdigest(), *type_and_reference, None)
        )
    records_df = warc.resolve_revisits(
        warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    )
    columns = (
        "page_id",
        "payload",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )
    assert collect_rows(records_df, *columns) == in_order(expected)


def test_reports_errors_per_record(spark, tmp_path):
    revisit = RECORD.replace(b"resource", b"revisit")
    frames = map(zstandard.compress, [RECORD, RECORD[:-1], revisit])
    (tmp_path / "damaged.warc.zst").write_bytes(b"".join(frames))
    records_df = warc.resolve_revisits(
        warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    )
    assert [error for _, error in collect_rows(records_df, "offset", "error")] == [
        None,
        "the block does not end after 5 bytes",
        "the revisited record is missing",
    ]


def test_empty_input_produces_no_archives(spark):
    archives_df = warc.write_archives(create_df(spark, [], PAGE_SCHEMA))
    assert warc.resolve_revisits(warc.read_archives(archives_df)).collect() == []


def test_sample_round_trip_matches_reference_sql(spark, sample_dir):
    expected = run_statement_on_table("warc_round_trip", "pages", sample_dir)
    assert_tables_equal(queries.warc_round_trip(spark, sample_dir), expected)
