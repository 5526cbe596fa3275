"""Write pages to WARC archives, read archives, and assemble their records into captures.

Tasks stream whole archive files on a shared file system, one record in memory at a time.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhall.llm import warc_format
from tallyhall.llm.arrays import split_text_batches
from tallyhall.llm.task_files import resolve_filesystem
from tallyhall.operators.skew import join_skewed_to_aggregate
from tallyhall.sources.files import Folder
from tallyhall.sources.scratch import materialize

RECORD_SCHEMA = """
    archive string, record_number bigint, record_id string, record_type string, date string,
    target_uri string, concurrent_to array<string>, refers_to string, first_line string,
    fields array<struct<name: string, value: string>>, payload_bytes bigint, payload_digest string,
    payload binary"""

_RESPONSE_TYPES = ("response", "revisit", "resource")
_AUXILIARY_TYPES = ("request", "metadata")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_HOST_AND_PATH = re.compile(r"(?:[^/?#]*//(?:[^/?#]*@)?([^/?#]*))?([^#]*)")
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: datetime
) -> DataFrame:
    """Archive (`page_id`, `url`, `html`) rows in a new folder; return `pages` counts by `archive`.

    Each page is written as a request, a response and a metadata record holding the page id, each
    a separate gzip member. Payloads are deduplicated: the page with the largest id gets the
    response and the others get revisit records that refer to it. `captured_at` is in UTC.

    Null html becomes an empty payload, a null url becomes `about:blank`, and null ids sort first.
    Rows that match on all three columns share record ids, so they are read back as one capture.
    Empty input produces no archives, and extra columns are ignored. Each task writes one file
    atomically, so tasks are safe to retry.
    """
    folder = Folder(pages.sparkSession, output_dir)
    if folder.find("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    write = partial(
        _write_file, folder=folder.uri, date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    )
    files = _mark_revisits(pages).mapInArrow(write, "archive string, pages bigint")
    manifest = materialize(files, "archives")
    folder.create_text("_SUCCESS", "")
    return manifest


def read_records(
    spark: SparkSession, input_dir: str, with_payload: bool = True
) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files into one `RECORD_SCHEMA` row per record.

    For HTTP messages, `first_line` and `fields` hold the start line and headers, and the payload is
    the raw body. For field lists such as metadata, `fields` holds the parsed fields. Sizes and
    digests are computed from the bytes read. A corrupt file fails the job with an error naming it.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    schema = schema if with_payload else schema[:-1]
    read = partial(_read_files, schema=to_arrow_schema(schema))
    return reader.load(input_dir).select("_metadata.file_path").mapInArrow(read, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: `capture_id`, `response`, `original`, `requests` and `metadata`.

    Each response, revisit or resource record defines a capture, which may span archives. A request
    or metadata record belongs to it if either references the other in `concurrent_to`, or both
    reference the same id. Metadata that references a request inherits that request's capture.
    `original` is the record that a revisit refers to, which holds the full payload.

    A record that matches several captures is assigned to the smallest id, and an unmatched record
    forms a capture without a response. Records are deduplicated by id, and those with no id or of
    other types are dropped. The nested records keep all columns of `records`.
    """
    record = struct("*").alias("record")
    supported = records.where(
        col("record_type").isin(*_RESPONSE_TYPES, *_AUXILIARY_TYPES)
    )
    deduplicated = supported.dropna(subset="record_id").dropDuplicates(["record_id"])
    materialized = materialize(
        deduplicated.select("record_id", "record_type", record), "records"
    )
    response_records = materialized.where(col("record_type").isin(*_RESPONSE_TYPES))
    auxiliary_records = materialized.where(col("record_type").isin(*_AUXILIARY_TYPES))

    direct_ids = materialize(
        _assign_capture_ids(auxiliary_records, response_records), "capture-ids"
    )
    requests = direct_ids.where("record_type = 'request'").selectExpr(
        "record_id AS handle", "coalesce(capture_id, record_id) AS followed"
    )
    inherited_ids = _explode_lookup_keys(
        auxiliary_records.where("record_type = 'metadata'")
    ).join(requests, "handle")
    inherited_ids = inherited_ids.groupBy("record_id").agg(
        F.min("followed").alias("followed")
    )
    assigned = auxiliary_records.join(direct_ids.drop("record_type"), "record_id")
    auxiliary_by_capture = (
        assigned.join(inherited_ids, "record_id", "left")
        .groupBy(coalesce("capture_id", "followed", "record_id").alias("capture_id"))
        .agg(
            _collect_sorted_records("request").alias("requests"),
            _collect_sorted_records("metadata").alias("metadata"),
        )
    )

    responses = response_records.selectExpr(
        "record_id AS capture_id", "record AS response"
    )
    originals = response_records.selectExpr(
        "record_id AS refers_to", "record AS original"
    )
    has_reference = expr(
        "response.record_type = 'revisit' AND response.refers_to IS NOT NULL"
    )
    revisits = responses.where(has_reference).select("*", "response.refers_to")
    resolved = revisits.join(originals, "refers_to", "left").drop("refers_to")
    resolved = resolved.unionByName(
        responses.where(~has_reference), allowMissingColumns=True
    )
    non_null_arrays = {
        name: coalesce(name, array()) for name in ("requests", "metadata")
    }
    return resolved.join(auxiliary_by_capture, "capture_id", "full").withColumns(
        non_null_arrays
    )


def field_value(record: Column, name: str) -> Column:
    """Return the first value for the lower-case `name` in a record's `fields`, or null."""
    return get(F.filter(record["fields"], lambda field: field["name"] == name), 0)[
        "value"
    ]


def _explode_lookup_keys(records: DataFrame) -> DataFrame:
    """Return one row per lookup key (`handle`): a record's own id and its `concurrent_to` ids."""
    lookup_keys = array_append(
        coalesce("record.concurrent_to", array()), col("record_id")
    )
    return records.select(
        "record_id", "record_type", explode(lookup_keys).alias("handle")
    )


def _assign_capture_ids(
    auxiliary_records: DataFrame, response_records: DataFrame
) -> DataFrame:
    capture_ids = (
        _explode_lookup_keys(response_records)
        .groupBy("handle")
        .agg(F.min("record_id").alias("capture_id"))
    )
    joined = join_skewed_to_aggregate(
        _explode_lookup_keys(auxiliary_records), capture_ids, "handle", "left"
    )
    return joined.groupBy("record_id", "record_type").agg(
        F.min("capture_id").alias("capture_id")
    )


def _collect_sorted_records(record_type: str) -> Column:
    records = collect_list(when(col("record_type") == record_type, col("record")))
    return array_sort(
        records, lambda a, b: when(a.record_id < b.record_id, -1).otherwise(1)
    )


def _mark_revisits(pages: DataFrame) -> DataFrame:
    """Return each `page` with its payload as `text` and, for revisits, the `original` page."""
    payload = coalesce("html", lit("")).cast("binary")
    page = struct(
        col("page_id").cast("bigint").alias("page_id"),
        coalesce("url", lit("about:blank")).alias("url"),
        sha2(payload, 256).alias("content"),
    )
    page_payloads = pages.select(page.alias("page"), payload.alias("text"))
    digest_index = materialize(page_payloads.select("page", "page.content"), "payloads")
    aggregates = F.max("page").alias("original"), count("*").alias("copies")
    duplicates = digest_index.groupBy("content").agg(*aggregates).where("copies > 1")
    revisits = join_skewed_to_aggregate(digest_index, duplicates, "content").where(
        "page != original"
    )
    revisits = materialize(revisits.select("page", "original").distinct(), "revisits")
    return page_payloads.join(revisits, "page", "left")


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in split_text_batches(batches) for row in batch.to_pylist())
    if (first_row := next(rows, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    filesystem, root = resolve_filesystem(folder)
    filesystem.create_dir(root)
    temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
    num_pages = 0
    with filesystem.open_output_stream(temp_path, buffer_size=_BATCH_BYTES) as stream:
        for row in chain([first_row], rows):
            for record in _build_page_records(
                row["page"], row["text"], row["original"], date
            ):
                stream.write(gzip.compress(record, compresslevel=1, mtime=0))
            num_pages += 1
    filesystem.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"archive": [f"{folder}/{filename}"], "pages": [num_pages]})


def _build_page_records(
    page: dict, payload: bytes, original: dict | None, date: str
) -> list[bytes]:
    """Build the request, response (or revisit) and metadata records for one page."""

    def make_id(source_page: dict, role: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((role, date, *source_page.values()))).urn}>"

    def build_record(
        record_type: str,
        record_id: str,
        subtype: str,
        block: bytes,
        *extra_headers: tuple,
    ) -> bytes:
        headers = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
        ]
        headers += [
            ("WARC-Target-URI", uri),
            ("Content-Type", f"application/{subtype}"),
            *extra_headers,
        ]
        return warc_format.format_record(headers, block)

    uri = quote(page["url"], _URI_CHARACTERS)
    response_id = make_id(page, "answer")
    host, path = _HOST_AND_PATH.match(uri).groups("")
    request = f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    http_headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(payload)),
    ]
    response = (
        b"HTTP/1.1 200 OK\r\n" + warc_format.format_fields(http_headers) + b"\r\n"
    )
    warc_headers = [
        ("WARC-Payload-Digest", f"sha1:{warc_format.payload_digest(payload)}")
    ]
    if original:
        warc_headers += [
            ("WARC-Profile", _IDENTICAL_PAYLOAD_PROFILE),
            ("WARC-Refers-To", make_id(original, "answer")),
            ("WARC-Refers-To-Target-URI", quote(original["url"], _URI_CHARACTERS)),
            ("WARC-Refers-To-Date", date),
        ]
    response_type, response = (
        ("revisit", response) if original else ("response", response + payload)
    )
    metadata = warc_format.format_fields([("page-id", page["page_id"])])
    concurrent_to = ("WARC-Concurrent-To", response_id)
    return [
        build_record(
            "request",
            make_id(page, "request"),
            "http; msgtype=request",
            request,
            concurrent_to,
        ),
        build_record(
            response_type,
            response_id,
            "http; msgtype=response",
            response,
            *warc_headers,
        ),
        build_record(
            "metadata",
            make_id(page, "metadata"),
            "warc-fields",
            metadata,
            concurrent_to,
        ),
    ]


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        for row in _read_file(unquote(uri)):
            rows.append(row)
            buffered_bytes += row["payload_bytes"] + 1_000
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_file(archive: str) -> Iterable[dict]:
    filesystem, path = resolve_filesystem(archive)
    try:
        with io.BufferedReader(filesystem.open_input_stream(path), 1 << 20) as stream:
            for index, (headers, block) in enumerate(warc_format.parse_records(stream)):
                yield {"archive": archive, "record_number": index} | _record_to_row(
                    headers, block
                )
    except (OSError, ValueError) as error:
        raise ValueError(f"{archive} can't be read: {error}") from error


def _record_to_row(headers: warc_format.Fields, block: bytes) -> dict:
    header_map = dict(headers)
    first_line, fields, payload = None, [], block
    if header_map.get("content-type", "").startswith("application/http"):
        first_line, fields, payload = warc_format.split_http(block)
    elif header_map.get("content-type", "").startswith("application/warc-fields"):
        fields = warc_format.parse_fields(block)
    return {
        "record_id": header_map.get("warc-record-id"),
        "record_type": header_map.get("warc-type"),
        "date": header_map.get("warc-date"),
        "target_uri": header_map.get("warc-target-uri"),
        "concurrent_to": [
            value for name, value in headers if name == "warc-concurrent-to"
        ],
        "refers_to": header_map.get("warc-refers-to"),
        "first_line": first_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_digest": warc_format.payload_digest(payload),
        "payload": payload,
    }
