"""Read and write Zstandard-compressed WARC archives of web pages in a shared folder.

Each archive is streamed by a single task. Tasks write to unique file names, and the manifest
returned by ``write_archives`` lists only the output of successful tasks. Use the manifest rather
than listing the folder, which may also contain orphaned files from a lost executor.
"""

import io
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    sha1,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelmend import task_files
from panelmend.llm import warc_records
from panelmend.llm.arrays import BLOCK_BYTES, block_slices
from panelmend.llm.cluster import (
    Batches,
    is_broadcastable,
    map_batches,
    salted_join,
    stored,
    get_task_count,
)
from panelmend.llm.warc_records import Frame, InvalidRecord
from panelmend.sinks.table import resolve_output_folder

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_URL_SAFE_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

# Bytes of leading records used to train each archive's compression dictionary.
_SAMPLE_BYTES = 1_000_000

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "error": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    *,
    revisit_bytes: int = 1000,
    archive_bytes: int = 1_000_000_000,
) -> DataFrame:
    """Write one WARC record per page and return a manifest with each archive's ``path``.

    Reads ``page_id``, ``url`` and ``html`` and ignores other columns. The payload is the UTF-8
    encoded HTML, or empty if null. A null URL is written as ``about:blank``.

    Payloads of at least ``revisit_bytes`` are deduplicated: every row with the largest page ID is
    written as a response, and the rest as revisit records. Null IDs sort lowest. The writer rolls
    over to a new archive once the current one reaches ``archive_bytes``.
    """
    output_dir = resolve_output_folder(pages.sparkSession, folder, "warc")
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    rows = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    rows = rows.withColumn("digest", unhex(sha1("payload")))
    originals = (
        rows.where(length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
    )
    originals = stored(originals.where("copies > 1").drop("copies"), "originals")
    if is_broadcastable(originals, row_bytes=100):
        rows = rows.join(broadcast(originals), "digest", "left")
    else:
        rows = salted_join(rows, originals, ["digest"], spread_by="page_id", how="left")
    date = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write, output_dir.uri(), date, archive_bytes)
    manifest = map_batches(rows, write_partition, "path string, records long")
    manifest.write.parquet((output_dir / "manifest").path)
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        (output_dir / "manifest").path
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every ``.warc.zst`` file under ``folder``, for external archives."""
    options = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(folder)
    return files.select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read each archive ``path`` into one row per frame, with the parsed record or an ``error``.

    Validates versions, mandatory fields, dates, lengths, checksums and digests. A corrupt frame or
    record yields a row with only ``path``, ``offset`` and ``error``, and reading continues.
    """
    paths = archives.select("path").dropna()
    partitioned_paths = paths.repartitionByRange(get_task_count(paths.count()), "path")
    return map_batches(
        partitioned_paths, _read, from_arrow_schema(_RECORD_SCHEMA).toDDL()
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response, adding that page's ID as ``refers_to`` and its payload.

    Drop the ``payload`` column first if only sizes and digests are needed. A revisit gets an
    ``error`` if its response is missing from ``records`` or has a different digest.
    """
    records = stored(records, "records")
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    join_keys = ["refers_to_record", "payload_digest"]
    responses = records.where(~is_revisit).selectExpr(
        "record_id AS refers_to_record",
        "payload_digest",
        "page_id AS refers_to",
        *payload_columns,
    )
    responses = stored(responses.dropDuplicates(join_keys), "responses")
    revisits = records.where(is_revisit).drop(*payload_columns)
    revisits = salted_join(
        revisits, responses, join_keys, spread_by="offset", how="left"
    )
    unmatched_error = when(
        col("payload_bytes").isNull(), "the revisited record is missing"
    )
    return records.where(~is_revisit).unionByName(
        revisits.withColumn("error", unmatched_error), allowMissingColumns=True
    )


def _write(folder: str, date: str, archive_bytes: int, batches: Batches) -> Batches:
    records = (
        _record(page, date)
        for batch in batches
        for row_slice in block_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    while samples := _take_until_size(records, _SAMPLE_BYTES, len):
        path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        count = 0
        bytes_written = 0
        with task_files.create(path) as stream:
            compressor = warc_records.start_archive(stream, samples)
            for count, record in enumerate(chain(samples, records), start=1):
                bytes_written += stream.write(compressor.compress(record))
                if bytes_written >= archive_bytes and count >= len(samples):
                    break
        yield pa.record_batch({"path": [path], "records": [count]})


def _record(page: dict, date: str) -> bytes:
    is_revisit = page["original_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(date, page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _UNKNOWN_URL, _URL_SAFE_CHARACTERS),
        "WARC-Payload-Digest": warc_records.format_digest(page["digest"]),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER.format(len(page["payload"])).encode()
    if not is_revisit:
        return warc_records.format_record(fields, http_header + page["payload"])
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(date, page["original_id"], page["digest"])
    return warc_records.format_record(fields, http_header)


def _record_id(date: str, page_id: int | None, digest: bytes) -> str:
    # IDs are deterministic so that a revisit can reference a response written by another task.
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_id} {digest.hex()}').urn}>"


def _read(batches: Batches) -> Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(task_files.open_file(path), BLOCK_BYTES) as stream:
            frames = warc_records.read_frames(stream)
            while block := _take_until_size(
                frames, BLOCK_BYTES, lambda frame: len(frame.content or "") + 500
            ):
                rows = [
                    {"path": path, "offset": frame.offset} | _frame_to_row(frame)
                    for frame in block
                ]
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _frame_to_row(frame: Frame) -> dict:
    if frame.error:
        return {"error": frame.error}
    try:
        fields, _, payload = warc_records.parse_record(frame.content)
        digest = fields.get("warc-payload-digest")
        page_id = fields.get("page-id", "")
        is_int64 = (
            re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
        )
        return {
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "date": fields["warc-date"],
            "url": fields.get("warc-target-uri"),
            "page_id": int(page_id) if is_int64 else None,
            "refers_to_record": fields.get("warc-refers-to"),
            "payload_digest": digest and warc_records.parse_digest(digest).hex(),
            "payload_bytes": len(payload),
            "payload": payload,
        }
    except InvalidRecord as error:
        return {"error": str(error)}


def _take_until_size(items: Iterator, limit: int, size_fn: Callable) -> list:
    """Consume items until their total size reaches ``limit``, including the one that reaches it."""
    chunk = []
    for item in items:
        chunk.append(item)
        if (limit := limit - size_fn(item)) <= 0:
            break
    return chunk
