"""Write and read WARC files, using revisit records for duplicates and segments for large records.

A record's segments can be spread across files in any order. Spark groups them by the first
segment's ID, sorts them by segment number and validates the total length. Unsegmented records are
not shuffled.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    length,
    lit,
    min_by,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from funnelworks.llm.batches import SLICE_BYTES, slice_text_batches
from funnelworks.llm.task_files import claim_folder, create_file, open_file
from funnelworks.llm.warc_format import (
    HTTP_HEAD,
    HTTP_RESPONSE,
    REVISIT_PROFILE,
    FormatError,
    build_chunked_response,
    extract_http_payload,
    compute_payload_digest,
    read_records,
    serialize_record,
    record_id,
    serialize_segmented_records,
    parse_int64,
)
from funnelworks.operators.joins import salted_join
from funnelworks.operators.skew import profile_keys
from funnelworks.runtime import materialize
from funnelworks.sources.files import STRICT_READ_OPTIONS, Folder

_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_GZIP_MAGIC = b"\x1f\x8b"
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "total": pa.int64(),
        "file": pa.string(),
        "headers": _HEADERS_TYPE,
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ArchiveLayout:
    """Options that control how pages are written to records and files."""

    # UTC timestamp for all records. Pages have no timestamp, and jobs never read the system clock.
    captured_at: datetime = datetime(1970, 1, 1)
    # Payloads smaller than this are not deduplicated.
    min_revisit_bytes: int = 0
    segment_bytes: int = 1 << 14
    chunk_bytes: int = 1 << 12
    file_bytes: int = 1 << 30
    gzip_level: int = 4


def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> int:
    """Write one record per row of ``pages`` to a new folder and return the number of files.

    The payload is the UTF-8 encoded ``html``, which can be any length and is empty for null. Among
    pages with identical payloads, the one with the largest ``page_id`` is written as the response
    and the rest as revisits. Ties go to the greatest ``url``, and nulls sort first. Duplicate rows
    produce duplicate records, null IDs and arbitrary URLs round-trip unchanged, empty input
    produces no files, and other columns are ignored. Each record is a separate gzip member.
    ``_SUCCESS`` is written last.
    """
    spark = pages.sparkSession
    folder = claim_folder(spark, folder)
    page = struct(
        col("page_id").cast("long").alias("id"), col("url").cast("string").alias("url")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(page, payload, sha2(payload, 256)).toDF(
        "page", "payload", "key"
    )
    metadata = materialize(
        hashed_pages.select("key", "page", length("payload").alias("size"))
    )
    originals = materialize(
        metadata.where(col("size") >= layout.min_revisit_bytes)
        .groupBy("key")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined = salted_join(
        hashed_pages, originals, ["key"], "left", profile_keys(metadata, ["key"])
    )
    written_files = joined.sortWithinPartitions("page", "key").mapInArrow(
        partial(_write_files, folder, layout), "file STRING"
    )
    num_files = written_files.count()
    Folder(spark, folder).create_text("_SUCCESS", "")
    return num_files


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path``, one row per logical record.

    ``payload`` is the HTTP body with chunked encoding removed, or the full block for non-HTTP
    records. It is null for revisits until :func:`resolve_revisits` is applied. A corrupt record
    (missing or conflicting segments, or an invalid length, framing or digest) has ``problem`` set
    instead. If a file cannot be parsed past some point, one such row reports the error. Duplicate
    records are kept, and the result is empty if there are no files.

    Files are streamed twice, for unsegmented records and for segments, to avoid persisting either.
    """
    options = STRICT_READ_OPTIONS | {
        "pathGlobFilter": "*.{warc,warc.gz}",
        "recursiveFileLookup": "true",
    }
    files = spark.read.format("binaryFile").options(**options).load(path).select("path")
    unsegmented = files.mapInArrow(
        _read_unsegmented_records, from_arrow_schema(_RECORD_SCHEMA)
    )
    segments = files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    return unsegmented.unionByName(
        _group_segments(segments).mapInArrow(_reassemble_segments, unsegmented.schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload columns from the response it refers to.

    The response's ``page_id`` is added as ``refers_to``. Drop ``payload`` first if only its size
    and digest are needed. ``problem`` is set for revisits whose response is not in ``records``.
    """
    records = materialize(records)
    copied_cols = [
        name for name in (*_PAYLOAD_COLUMNS, "problem") if name in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    referenced_ids = revisits.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    responses = (
        non_revisits.join(referenced_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.max(struct("page_id", *copied_cols)).alias("response"))
    )
    updates = {name: col("response")[name] for name in copied_cols}
    updates["problem"] = expr(
        "if(response IS NULL, 'missing response', response.problem)"
    )
    resolved = salted_join(
        revisits, responses, ["refers_to_record"], "left"
    ).withColumns(updates | {"refers_to": col("response.page_id")})
    return non_revisits.unionByName(resolved.drop("response"), allowMissingColumns=True)


def _write_files(folder: str, layout: ArchiveLayout, batches: Batches) -> Batches:
    pages = (
        page
        for batch in slice_text_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    records = (record for page in pages for record in _build_page_records(page, layout))
    for file_index, first_record in enumerate(records):
        file_name = (
            f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        with create_file(f"{folder}/{file_name}") as file:
            file.write(
                gzip.compress(_build_warcinfo_record(file_name, layout), mtime=0)
            )
            for record in chain([first_record], records):
                file.write(gzip.compress(record, layout.gzip_level, mtime=0))
                if file.tell() >= layout.file_bytes:
                    break
        yield pa.record_batch({"file": [file_name]})


def _build_warcinfo_record(file_name: str, layout: ArchiveLayout) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(file_name, layout.captured_at),
        "WARC-Date": f"{layout.captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return serialize_record(
        headers, b"software: funnelworks\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_records(row: dict, layout: ArchiveLayout) -> Iterable[bytes]:
    page = row["page"]
    original = row["original"] or row["page"]
    target_uri = _as_uri(page["url"])
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(page, row["key"], layout.captured_at),
        "WARC-Date": f"{layout.captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{compute_payload_digest(row['payload'])}",
        "Content-Type": HTTP_RESPONSE,
        "Page-ID": page["id"],
        "Page-URL": None if target_uri == page["url"] else json.dumps(page["url"]),
    }
    if original == page:
        response = build_chunked_response(row["payload"], layout.chunk_bytes)
        return serialize_segmented_records(headers, response, layout.segment_bytes)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": record_id(original, row["key"], layout.captured_at),
        "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
    }
    return [serialize_record(headers | revisit_headers, HTTP_HEAD)]


def _as_uri(url: str | None) -> str:
    return quote(url, _URI_SAFE_CHARS) if url else "about:blank"


def _iter_raw_records(
    batches: Batches,
) -> Iterator[tuple[str, dict, bytes, str | None]]:
    """Yield ``(file, headers, block, problem)`` per raw record, plus one error per corrupt file."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with io.BufferedReader(open_file(path), 1 << 20) as file:
            is_gzipped = file.peek(2).startswith(_GZIP_MAGIC)
            try:
                for record in read_records(
                    gzip.GzipFile(fileobj=file) if is_gzipped else file
                ):
                    yield path, *record, None
            except (FormatError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                yield path, {}, b"", f"damaged file: {error}"


def _read_unsegmented_records(batches: Batches) -> Batches:
    unsegmented = (
        raw for raw in _iter_raw_records(batches) if "warc-segment-number" not in raw[1]
    )
    return _to_record_batches(
        (_decode_record(*raw) for raw in unsegmented), _RECORD_SCHEMA, "payload"
    )


def _read_segments(batches: Batches) -> Batches:
    rows = (
        {
            "origin": headers.get("warc-segment-origin-id")
            or headers.get("warc-record-id", file),
            "number": parse_int64(headers["warc-segment-number"]) or 0,
            "total": parse_int64(headers.get("warc-segment-total-length")),
            "file": file,
            "headers": headers,
            "block": block,
        }
        for file, headers, block, _ in _iter_raw_records(batches)
        if "warc-segment-number" in headers
    )
    return _to_record_batches(rows, _SEGMENT_SCHEMA, "block")


def _group_segments(segments: DataFrame) -> DataFrame:
    """Group segments by record, then deduplicate, sort and validate their blocks."""
    records = segments.groupBy("origin").agg(
        sort_array(collect_set(struct("number", "block"))).alias("parts"),
        min_by(struct("file", "headers"), struct("number", "file")).alias("first"),
        F.max("total").alias("total"),
        greatest(count_if(col("number") == 1), lit(1)).alias("copies"),
    )
    problem_expr = """CASE
        WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting segments'
        WHEN total IS NULL OR parts.number <> sequence(1L, size(parts)) THEN 'missing segments'
        WHEN total <> aggregate(parts, 0L, (sum, part) -> sum + length(part.block))
            THEN 'wrong total length'
        END AS problem"""
    return records.selectExpr(
        "origin", "first.*", "parts.block AS blocks", "copies", problem_expr
    )


def _reassemble_segments(batches: Batches) -> Batches:
    def iter_records() -> Iterator[dict]:
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            headers = dict(row["headers"]) | {"warc-record-id": row["origin"]}
            record = _decode_record(
                row["file"], headers, b"".join(row["blocks"]), row["problem"]
            )
            yield from (record for _ in range(row["copies"]))

    return _to_record_batches(iter_records(), _RECORD_SCHEMA, "payload")


def _decode_record(file: str, headers: dict, block: bytes, problem: str | None) -> dict:
    record = {
        "file": file,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": parse_int64(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to_record": headers.get("warc-refers-to"),
        "problem": problem,
    }
    try:
        if "page-url" in headers:
            record["url"] = json.loads(headers["page-url"])
        if problem or record["record_type"] == "revisit":
            return record
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = extract_http_payload(block) if is_http else block
    except ValueError as error:
        return record | {"problem": str(error)}
    digest = compute_payload_digest(payload)
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return record | {"problem": "wrong payload digest"}
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_col: str
) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(binary_col, b"")) + 512
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
