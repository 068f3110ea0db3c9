"""Write web pages to WARC 1.1 archives with deduplicated payloads, and read them back through their index.

The output folder holds the ``archives``, with one gzip member per record; the sorted ``runs`` of their index
lines; and the ``index`` that :mod:`playshelf.llm.capture_index` builds by merging those runs.
"""

import base64
import gzip
import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playshelf.llm import files
from playshelf.llm.arrays import Batches, slice_batches
from playshelf.llm.capture_index import (
    SORTED_RUN_SCHEMA,
    escape_url,
    format_index_line,
    merge_runs,
    read_index,
)
from playshelf.session import get_task_count
from playshelf.sources.folders import Folder
from playshelf.sources.scratch import materialize

MAX_ARCHIVE_BYTES = 1 << 30
# Limits the number of index lines per archive, which are sorted in memory.
MAX_ARCHIVE_RECORDS = 100_000
BATCH_BYTES = 1 << 22
PLACEHOLDER_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER_TERMINATOR = b"\r\n\r\n"

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(capture: dict, digest: str) -> str:
    name = f"{capture['url']} {capture['date']} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR


def _build_record(
    capture: dict, payload: bytes, digest: str, original: dict | None
) -> bytes:
    """Build a response record with its payload or, given an ``original``, a revisit record with only HTTP headers."""
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": escape_url(capture["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": escape_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + HEADER_TERMINATOR


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(HEADER_TERMINATOR)
    return dict(re.findall(r"\n([^:]+): ([^\r]*)", headers.decode())), body


def _parse_record(record: bytes) -> dict:
    fields, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(fields["Content-Length"])])
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"]
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not have its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _write_archive(
    out: pa.NativeFile, filename: str, pages: Iterator[dict], compression: int
) -> list[str]:
    """Write records from ``pages`` until the archive is full, and return its sorted index lines."""
    index_lines = []
    for page in pages:
        capture = page["capture"]
        original = page["original"]
        digest = _digest(page["payload"])
        member = gzip.compress(
            _build_record(capture, page["payload"], digest, original),
            compression,
            mtime=0,
        )
        metadata = {
            "record_type": "revisit" if original else "response",
            "digest": digest,
        }
        location = {"filename": filename, "offset": out.tell(), "length": len(member)}
        out.write(member)
        url = capture["url"]
        date = capture["date"]
        page_id = capture["page_id"]
        index_lines.append(
            format_index_line(url, date, page_id=page_id, **metadata, **location)
        )
        if out.tell() >= MAX_ARCHIVE_BYTES:
            break
    return sorted(index_lines)


def _with_original_captures(
    pages: DataFrame, captured_at: Column | datetime, min_revisit_bytes: int
) -> DataFrame:
    """Return each ``capture`` and its ``payload``, plus the ``original`` capture if the payload is a duplicate."""
    timestamp = F.coalesce(
        F.lit(captured_at).cast("timestamp"), F.timestamp_seconds(F.lit(0))
    )
    seconds = F.make_dt_interval(secs=F.unix_seconds(timestamp))
    date = F.concat(
        F.translate(
            (F.expr("timestamp_ntz '1970-01-01'") + seconds).cast("string"), " ", "T"
        ),
        F.lit("Z"),
    )
    capture = F.struct(
        F.col("page_id").isNull().alias("anonymous"),
        F.col("page_id").cast("bigint").alias("page_id"),
        date.alias("date"),
        F.coalesce(F.nullif("url", F.lit("")), F.lit(PLACEHOLDER_URL)).alias("url"),
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # Deduplicate on SHA-256, because SHA-1, used for the WARC digest, has known collisions.
    rows = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    groups = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = groups.agg(
        F.min("capture").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    joined = rows.join(materialize(duplicates), "content", "left")
    revisit_target = F.when(F.col("original") != F.col("capture"), F.col("original"))
    return joined.select("capture", "payload", revisit_target.alias("original"))


def write_archives(
    pages: DataFrame,
    folder: Folder,
    captured_at: Column | datetime,
    *,
    min_revisit_bytes: int = 0,
    compression: int = 1,
    archive_records: int = MAX_ARCHIVE_RECORDS,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder, and build the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest ``page_id`` becomes
    a response and the others become revisits of it. Ties are broken by capture time, then URL. Exact duplicates of a
    response row are also written as responses.

    Null ``html`` becomes an empty payload, a null or empty ``url`` becomes ``about:blank``, and a null time becomes
    the Unix epoch. A null ``page_id`` sorts last. Empty input produces an empty index. Other columns are ignored.
    """
    archives_uri = (folder / "archives").create().uri

    def write_partition(batches: Batches) -> Batches:
        rows = itertools.chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        for first_row in rows:
            filename = files.unique_file_name(
                TaskContext.get().partitionId(), ".warc.gz"
            )
            archive_rows = itertools.chain(
                [first_row], itertools.islice(rows, archive_records - 1)
            )
            with files.create(archives_uri, filename) as out:
                run = _write_archive(out, filename, archive_rows, compression)
            yield pa.record_batch({"lines": [run]})

    runs = _with_original_captures(pages, captured_at, min_revisit_bytes).mapInArrow(
        write_partition, SORTED_RUN_SCHEMA
    )
    merge_runs(materialize(runs, folder / "runs"), folder / "index")


def read_archives(folder: Folder, captures: DataFrame | None = None) -> DataFrame:
    """Read the records for the index entries in ``captures``, or for the whole index by default.

    The result follows ``RECORD_SCHEMA``. Revisit records have a null ``payload``.
    """
    archives_uri = (folder / "archives").uri
    if captures is None:
        captures = read_index(folder / "index")

    def read_partition(batches: Batches) -> Batches:
        entries = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        records, buffered_bytes = [], 0
        for filename, file_entries in itertools.groupby(
            entries, lambda entry: entry["filename"]
        ):
            with files.open_seekable(archives_uri, filename) as source:
                for entry in file_entries:
                    record = gzip.decompress(
                        source.read_at(entry["length"], entry["offset"])
                    )
                    records.append(_parse_record(record))
                    if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    locations = captures.select("filename", "offset", "length")
    partitioned = locations.repartitionByRange(
        get_task_count(folder.spark), "filename", "offset"
    )
    return partitioned.sortWithinPartitions("filename", "offset").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )
