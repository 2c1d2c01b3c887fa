"""Write web pages as segmented, deduplicated WARC records and reassemble them on read."""

import re
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultlens.llm.corpus import (
    shuffle_file_cleanup,
    checkpoint_to_storage,
    text_or_empty,
)
from faultlens.llm.warc_format import (
    MalformedRecordError,
    encode_chunked,
    extract_http_payload,
    serialize_record,
    iter_records,
    sha1_base32,
    parse_non_negative_int,
)
from faultlens.operators.hot_keys import salted_join, with_group_aggregates
from faultlens.sources.folders import Folder

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20

_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin_id": pa.string(),
        "number": pa.int64(),
        "archive": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "n_segments": pa.int32(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Maximum sizes in bytes of an HTTP chunk, a record's block, and all blocks in one file."""

    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    archive_bytes: int = 64 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write ``(page_id, url, html)`` to a new directory of ``.warc.gz`` files, one gzip member per record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written
    as a response record and its duplicates as revisit records. Blocks larger than one segment are split
    into continuation records, which may end up in the next file.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and characters that are invalid
    in a URI are percent-encoded. Null ids sort last. Duplicate rows are written as identical records.
    Other columns are ignored, and empty input produces a directory with no records.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 digest used by the format has known collisions.
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    pages = pages.withColumn(
        "record", F.md5(F.to_json(F.struct("page_id", "url", "content")))
    )
    revisits = _find_revisits(pages.where(F.length("payload") >= min_revisit_bytes))
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def serialize_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for page in rows:
            yield from (
                {"member": _gzip_without_last_byte(record)}
                for record in _serialize_page_records(page, warc_date, layout)
            )

    members = _map_partitions(
        pages.drop("content").join(revisits, "record", "left"),
        serialize_partition,
        _MEMBER_SCHEMA,
        "member",
    )
    writer = members.select(F.col("member").cast("string")).write
    writer = writer.option(
        "maxRecordsPerFile", max(1, layout.archive_bytes // layout.segment_bytes)
    )
    with shuffle_file_cleanup(pages.sparkSession):
        writer.text(path, compression="none", lineSep="\0")
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return ``(record, original)`` for each record that duplicates an earlier page's payload."""
    sort_key = F.struct(F.col("page_id").isNull(), "page_id", "record")
    digests = checkpoint_to_storage(pages.select("record", "page_id", "content"))
    with_originals = with_group_aggregates(
        digests, "content", "record", original=F.min(sort_key)["record"]
    )
    return checkpoint_to_storage(
        with_originals.where("record != original")
        .select("record", "original")
        .distinct()
    )


def _serialize_page_records(
    page: dict, warc_date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    record_id = uuid.UUID(page["record"], version=3)
    url = quote(page["url"] or "about:blank", safe=string.punctuation)
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": url}
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_fields,
        "Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(page['payload'])}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["original"]:
        original_id = uuid.UUID(page["original"], version=3)
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original_id.urn}>",
        }
        yield serialize_record(fields, _HTTP_HEADER)
        return
    block = _HTTP_HEADER + encode_chunked(page["payload"], layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid.uuid3(record_id, str(segment_number)).urn}>",
                **common_fields,
                "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield serialize_record(fields, block[offset : offset + layout.segment_bytes])


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and drop the final zero byte, which Spark's text writer adds back as the line separator.

    The text writer is used because it supports every file system and commits each task exactly once.
    A gzip member ends with the most significant byte of its uncompressed length; if that byte is
    nonzero, an empty member is appended.
    """
    member = zlib.compress(record, level=3, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``.warc`` and ``.warc.gz`` files under ``path``, one row per logical record.

    Segments are grouped by origin id across all files, sorted by number and validated against the total
    length; unsegmented records are not shuffled. ``payload`` is the block, or the dechunked body for HTTP,
    and ``payload_digest`` is its base32 SHA-1. Both are null for revisits. Each file must fit in a
    task's memory.

    Malformed records do not fail the job: their rows have a ``problem`` and no payload. The unreadable
    remainder of a file is reported as one such row. Duplicate records are preserved.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.warc{,.gz}"
    )
    files = reader.load(path).select("path", "content")
    segments = _map_partitions(files, _read_segments, _SEGMENT_SCHEMA, "block")
    sorted_segments = segments.repartition("origin_id").sortWithinPartitions(
        "origin_id", "number"
    )
    unsegmented_records = _map_partitions(
        files, _read_unsegmented_records, _RECORD_SCHEMA, "payload"
    )
    return unsegmented_records.unionByName(
        _map_partitions(
            sorted_segments, _reassemble_segments, _RECORD_SCHEMA, "payload"
        )
    )


def _read_unsegmented_records(files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        try:
            for fields, block in iter_records(file["content"]):
                if "warc-segment-number" not in fields:
                    yield _decode_record(file["path"], fields, block, 1)
        except MalformedRecordError as error:
            yield {"archive": file["path"], "problem": str(error)}


def _read_segments(files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        try:
            for fields, block in iter_records(file["content"]):
                if "warc-segment-number" in fields:
                    yield {
                        "origin_id": fields.get(
                            "warc-segment-origin-id", fields.get("warc-record-id")
                        ),
                        "number": parse_non_negative_int(fields["warc-segment-number"]),
                        "archive": file["path"],
                        "fields": fields,
                        "block": block,
                    }
        except MalformedRecordError:
            continue  # Reported once, by _read_unsegmented_records.


def _reassemble_segments(ordered: Iterator[dict]) -> Iterator[dict]:
    for origin_id, group in groupby(ordered, itemgetter("origin_id")):
        segments_by_number, n_copies = {}, 0
        for segment in group:
            segments_by_number.setdefault(segment["number"], segment)
            n_copies += segment["number"] == 1
        parts = list(segments_by_number.values())
        archive_path = parts[0]["archive"]
        fields = dict(parts[0]["fields"]) | {"warc-record-id": origin_id}
        total_length = parse_non_negative_int(
            dict(parts[-1]["fields"]).get("warc-segment-total-length")
        )
        block = b"".join(part["block"] for part in parts)
        if total_length is None or list(segments_by_number) != list(
            range(1, len(parts) + 1)
        ):
            record = _extract_record_metadata(archive_path, fields, len(parts)) | {
                "problem": "missing segment"
            }
        elif total_length != len(block):
            record = _extract_record_metadata(archive_path, fields, len(parts)) | {
                "problem": "wrong total length"
            }
        else:
            record = _decode_record(archive_path, fields, block, len(parts))
        for _ in range(max(n_copies, 1)):
            yield record


def _extract_record_metadata(
    archive_path: str, fields: dict[str, str], n_segments: int
) -> dict:
    page_id = fields.get("page-id", "")
    is_valid_int64 = (
        re.fullmatch("-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return {
        "archive": archive_path,
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if is_valid_int64 else None,
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "n_segments": n_segments,
    }


def _decode_record(
    archive_path: str, fields: dict[str, str], block: bytes, n_segments: int
) -> dict:
    record = _extract_record_metadata(archive_path, fields, n_segments)
    if record["record_type"] == "revisit":
        return record
    try:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = extract_http_payload(block) if is_http else block
    except MalformedRecordError as error:
        return record | {"problem": str(error)}
    digest = sha1_base32(payload)
    declared_digest = re.fullmatch(
        "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    if declared_digest and declared_digest[1] != digest:
        return record | {"problem": "wrong payload digest"}
    return record | {"payload": payload, "payload_digest": digest}


def build_payload_index(records: DataFrame) -> DataFrame:
    """Replace each record's payload with its length (``payload_bytes``) and resolve revisits.

    A revisit takes the length and digest of the response it references, plus that page's id as
    ``refers_to``. If the response is missing or malformed, these are null and ``problem`` is set.
    """
    index = checkpoint_to_storage(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = index.where(F.col("payload_digest").isNotNull()).select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = index.where(is_revisit).drop("payload_bytes", "payload_digest")
    revisits = salted_join(
        revisits, originals.distinct(), "refers_to_record", "record_id", "left"
    )
    revisits = revisits.withColumn(
        "problem", F.when(F.col("payload_digest").isNull(), "missing original")
    )
    return index.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
    payload_column: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` in batches of a few megabytes.

    Output batch size is estimated from the length of ``payload_column``.
    """

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows_per_slice = max(1, batch.num_rows * _BATCH_BYTES // (batch.nbytes + 1))
            for start in range(0, batch.num_rows, rows_per_slice):
                yield from batch.slice(start, rows_per_slice).to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes, row_overhead = [], 0, 512
        for row in transform(iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += len(row.get(payload_column, b"")) + row_overhead
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))
