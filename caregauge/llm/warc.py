"""Write web pages to WARC archives and read them back, tolerating corruption.

Tasks stream files through Arrow filesystems, so a folder may be on a shared disk, HDFS, S3 or GCS.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.llm.batches import Columns, map_partitions
from caregauge.llm.documents import fill_null_id
from caregauge.llm.warc_records import (
    Segment,
    Reader,
    digest,
    encode_record,
    salvage_records,
)
from caregauge.llm.workspace import workspace
from caregauge.operators.joins import salted_join
from caregauge.sources import files
from caregauge.sources.storage import materialize, write_table

log = logging.getLogger(__name__)

ARCHIVE_BYTES = 256 << 20
MAX_RECORD_BYTES = 512 << 20
_BUFFER_BYTES = 4 << 20
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "original_id": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "page-id",
}
_READ_COLUMNS = {
    "archive": "string",
    "member": "long",
    "offset": "long",
    "length": "long",
    "fault": "string",
    **dict.fromkeys(_HEADER_COLUMNS, "string"),
    "payload": "binary",
    "payload_digest": "string",
}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _record_id(page: dict, fingerprint: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], fingerprint))).urn}>"


def _target_uri(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _encode_page_record(row: dict, date: str, level: int | None) -> bytes:
    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    http_headers = _HTTP_HEAD % len(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, row["fingerprint"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, row["fingerprint"])
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
    return encode_record(
        headers, http_headers if original else http_headers + payload, level
    )


def _write(
    folder: str,
    date: str,
    level: int | None,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write archives to temp files and rename on completion. Deterministic names keep task retries idempotent."""
    fs, path = _resolve_filesystem(folder)
    records = (
        _encode_page_record(row, date, level)
        for batch in batches
        for row in batch.to_pylist()
    )
    for file_index, first_record in enumerate(records):
        name = f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc{'' if level is None else '.gz'}"
        temp_path = f"{path}/_pending-{uuid.uuid4().hex}"
        size = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            for count, record in enumerate(chain([first_record], records), start=1):
                size += archive.write(record)
                if size >= archive_bytes:
                    break
        fs.move(temp_path, f"{path}/{name}")
        yield {"archive": [f"{folder}/{name}"], "records": [count], "bytes": [size]}


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    level: int | None = 3,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to an empty folder and return the manifest.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the first page by ID, then URL, becomes a response
    record and the rest become revisit records. Each record is its own gzip member unless ``level`` is None.
    Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. Null IDs sort last, duplicate rows produce duplicate records, and other columns are ignored.
    The folder's ``manifest`` table is written last. If it is missing or unfinished, the archives are incomplete.
    """
    folder = files.make_empty_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = F.struct(
        fill_null_id("page_id").alias("rank"),
        F.col("url").cast("string").alias("url"),
        "page_id",
    )
    df = pages.select(
        page.alias("page"), F.expr("binary(coalesce(html, '')) AS payload")
    )
    df = df.withColumn("fingerprint", F.unhex(F.sha2("payload", 256)))
    with workspace(pages.sparkSession) as store:
        originals = df.filter(f"length(payload) >= {revisit_from_bytes}").groupBy(
            "fingerprint"
        )
        originals = originals.agg(
            F.min("page").alias("first"), F.count("*").alias("copies")
        )
        originals = store(originals.filter("copies > 1"), "firsts")
        df = salted_join(
            df,
            originals,
            ["fingerprint"],
            "left",
            spread_by=["page"],
            counted_in="copies",
        )
        df = df.selectExpr(
            "page",
            "payload",
            "fingerprint",
            "if(first <> page, first, NULL) AS original",
        )
        df = df.sortWithinPartitions("page.rank", "page", "fingerprint")
        write_partition = partial(_write, folder, date, level, archive_bytes)
        manifest = map_partitions(
            df, write_partition, "archive string, records long, bytes long"
        )
        return write_table(manifest, f"{folder}/manifest")


def _make_buffered_reader(file: pa.NativeFile) -> Reader:
    start, buffer, file_size = 0, b"", file.size()

    def read(offset: int, count: int) -> bytes:
        nonlocal start, buffer
        if offset >= file_size:
            return b""
        if offset < start or min(offset + count, file_size) > start + len(buffer):
            start, buffer = offset, file.read_at(
                min(max(count, _BUFFER_BYTES), file_size - offset), offset
            )
        return buffer[offset - start : offset - start + count]

    return read


def _segment_to_row(archive: str, segment: Segment) -> tuple:
    headers, payload, payload_digest = {}, None, None
    if segment.record:
        headers = segment.record.headers
        if headers["warc-type"] == "revisit":
            payload_digest = (
                headers.get("warc-payload-digest", "").partition(":")[2] or None
            )
        else:
            payload = segment.record.payload
            payload_digest = digest(payload)
    header_values = map(headers.get, _HEADER_COLUMNS.values())
    return (
        archive,
        segment.member,
        segment.offset,
        segment.length,
        segment.fault,
        *header_values,
        payload,
        payload_digest,
    )


def _read(most_bytes: int, listing: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, batch_bytes = [], 0
    for archive in (path for batch in listing for path in batch["path"].to_pylist()):
        fs, path = _resolve_filesystem(archive)
        with fs.open_input_file(path) as file:
            for segment in salvage_records(_make_buffered_reader(file), most_bytes):
                rows.append(_segment_to_row(archive, segment))
                batch_bytes += 512 + (
                    len(segment.record.block) if segment.record else 0
                )
                if batch_bytes >= _BUFFER_BYTES:
                    yield dict(zip(_READ_COLUMNS, zip(*rows)))
                    rows, batch_bytes = [], 0
    if rows:
        yield dict(zip(_READ_COLUMNS, zip(*rows)))


def read_archives(
    spark: SparkSession, folder: str, most_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder, one row per valid record or gap (corrupt byte range).

    Every row has ``archive``, ``offset`` and ``length``. Records also have their main headers, the ``payload`` (null
    for revisits) and its base32 SHA-1. Gaps add only ``fault``, the first error in the range: a bad gzip checksum,
    header, length or digest. A record must fit in one row, so exceeding ``most_record_bytes`` is also a fault.
    In a multi-record gzip member, offsets and lengths refer to the decompressed data and ``member`` is its file offset.
    """
    listing = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
    )
    schema = ", ".join(map(" ".join, _READ_COLUMNS.items()))
    segments = map_partitions(
        listing.load(folder).select("path"), partial(_read, most_record_bytes), schema
    )
    return segments.withColumn("page_id", F.col("page_id").try_cast("long"))


def quarantine_log(segments: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges in the output of ``read_archives``."""
    return segments.filter("fault IS NOT NULL").select(
        "archive", "member", "offset", "length", "fault"
    )


def resolve_revisits(segments: DataFrame, inherited_cols: list[str]) -> DataFrame:
    """Return the valid records from ``read_archives``, filling each revisit's ``inherited_cols`` from its original.

    ``refers_to`` is the original's ``page_id``. It and the inherited columns are null if the original is missing.
    ``segments`` is scanned several times, so it should be materialized first.
    """
    revisits = segments.filter("record_type = 'revisit'")
    non_revisits = segments.filter("record_type <> 'revisit'")
    originals = non_revisits.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *inherited_cols
    )
    originals = originals.dropDuplicates(["original_id"])
    revisits = salted_join(
        revisits.drop(*inherited_cols),
        originals,
        ["original_id"],
        "left",
        spread_by=["record_id"],
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def recover_records(
    df: DataFrame, inherited_cols: list[str], quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Resolve revisits and write the ``quarantine_log`` to ``quarantine_path``, scanning the archives only once.

    If there are corrupt byte ranges, log a warning, or raise ``OSError`` when ``strict`` is set.
    """
    df = materialize(df, "records")
    num_gaps, lost_bytes = (
        write_table(quarantine_log(df), quarantine_path)
        .agg(F.count("*"), F.sum("length"))
        .first()
    )
    if num_gaps and strict:
        raise OSError(
            f"{lost_bytes} bytes in {num_gaps} gaps could not be read; see {quarantine_path}"
        )
    if num_gaps:
        log.warning(
            "%d bytes in %d gaps could not be read; see %s",
            lost_bytes,
            num_gaps,
            quarantine_path,
        )
    return resolve_revisits(df.drop("fault"), inherited_cols)
