"""WARC archives (ISO 28500): writing pages, reading records, and assembling captures.

A fetch is archived as a *transaction*: request, response and metadata records that reference each
other through ``WARC-Concurrent-To``. They may appear in any order and in different files, so
captures are assembled by joining on those identifiers. Spark builds and parses the headers; Python
only handles record framing and compression.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poolspeed.llm.files import create_empty_folder, open_stream, publish
from poolspeed.llm.frames import (
    broadcast_if_small,
    bound,
    materialize,
    materialize_compact,
    stored_in_place,
)
from poolspeed.llm.tasks import limit_arrow_batches
from poolspeed.operators.partitioning import join_salted, join_summary

PAGE_ID_FIELD = "page-id"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The base-32 alphabets of Spark's ``conv`` and of RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CRLF = "\r\n"
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 8 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 of a string or binary column in WARC digest format (upper-case base 32)."""

    def hex_to_base32(hex_digits: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digits, start, 10), 16, 32)
            for start in (1, 11, 21, 31)
        )
        digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
        return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)

    return bound(F.sha1(payload), hex_to_base32)


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    compression: int = 3,
) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``); return each file's name and page count.

    Each page produces a request, a response and a metadata record containing its id, each written
    as a gzip member. Identical payloads are deduplicated: the page with the highest id gets the
    response, and the others get revisit records that reference it. ``folder`` must be new or empty,
    on storage shared by all executors. ``fetched_at`` defaults to the current time.

    A null ``html`` is written as an empty payload, and a null or empty ``url`` as ``about:blank``.
    Whitespace in a URL is percent-encoded. A null id sorts lowest and is omitted from the metadata.
    Duplicate rows produce duplicate records with the same ids. Other columns are ignored, and an
    empty input writes no files.
    """
    limit_arrow_batches(pages.sparkSession)
    uri = create_empty_folder(pages.sparkSession, folder)
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        url.alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", payload_digest("payload"))

    by_digest = hashed_pages.groupBy("digest").agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = materialize_compact(by_digest.where("copies > 1"), "repeated-payloads")
    joined = join_salted(hashed_pages, duplicates, "digest", "copies", F.col("page_id"))
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        count = 0
        with publish(f"{uri}/{name}") as stream:
            for batch in chain([first], batches):
                count += len(batch)
                for record in chain.from_iterable(zip(*batch.columns, strict=True)):
                    stream.write(
                        zlib.compress(record.as_buffer(), compression, _GZIP_WBITS)
                    )
        yield pa.record_batch({"file": [name], "n_pages": [count]})

    transactions = joined.select(*_build_transaction_records(date))
    return materialize(
        transactions.mapInArrow(write_partition, "file string, n_pages bigint"),
        "warc-files",
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a folder, returning one row per record.

    The columns are ``record_id``, ``record_type``, ``target_uri``, ``date``, ``concurrent_to`` (an
    array), ``refers_to``, ``payload_digest`` (as declared), ``http_head`` and ``payload``. The
    payload is the raw body for an HTTP message, and the whole content block for any other record.

    Files are streamed, so memory usage scales with the largest record. Missing fields are null.
    A corrupt or truncated file fails the job with a ``ValueError`` that includes its path.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(folder).select("_metadata.file_path")
    raw_records = files.mapInArrow(
        _parse_warc_files, "head binary, http_head binary, payload binary"
    )
    parsed_records = raw_records.withColumn("head", _fields(F.col("head")))

    def get_headers(name: str) -> Column:
        return F.filter("head", lambda field: field["name"] == name)["value"]

    def get_header(name: str) -> Column:
        return F.get(get_headers(name), 0)

    return parsed_records.select(
        get_header("warc-record-id").alias("record_id"),
        get_header("warc-type").alias("record_type"),
        get_header("warc-target-uri").alias("target_uri"),
        F.try_to_timestamp(get_header("warc-date")).alias("date"),
        get_headers("warc-concurrent-to").alias("concurrent_to"),
        get_header("warc-refers-to").alias("refers_to"),
        get_header("warc-payload-digest").alias("payload_digest"),
        F.make_valid_utf8(F.col("http_head").cast("string")).alias("http_head"),
        "payload",
    )


def assemble_captures(
    records: DataFrame, content: Column | str = "payload"
) -> DataFrame:
    """Return one nested row per capture: ``capture_id``, ``response``, ``requests``, ``metadata``.

    ``response`` is a response, revisit or resource record, whose id is the ``capture_id``. It
    includes ``content``: the payload, or a smaller expression derived from it. ``requests`` and
    ``metadata`` are arrays sorted by record id, with metadata parsed into named fields. They are
    moved to their response's partition, so content is never shuffled. A link may be declared by
    either record, and metadata may be linked indirectly through a request.

    Records are deduplicated, and one linked to several captures is assigned to the lowest capture
    id. Unmatched request and metadata records are returned with a null ``response``. Records of
    other types, such as ``warcinfo``, and records without an id are dropped. All records of one
    capture, which come from a single fetch, are held in memory by one task.
    """
    record_type = F.col("record_type")
    is_response = record_type.isin("response", "revisit", "resource")
    status = F.regexp_extract("http_head", r"^HTTP/\S+ (\d{3})", 1).try_cast("int")
    response = F.struct(
        *(
            "record_type",
            "target_uri",
            "date",
            "refers_to",
            "payload_digest",
            "http_head",
        ),
        status.alias("http_status"),
        (F.col(content) if isinstance(content, str) else content).alias("content"),
    )
    request = F.struct("record_id", "http_head", "payload")
    metadata = F.struct("record_id", _fields(F.col("payload")).alias("fields"))
    valid_records = records.where(F.col("record_id").isNotNull()).select(
        "record_id",
        "concurrent_to",
        is_response.alias("is_response"),
        F.when(is_response, response).alias("response"),
        F.when(record_type == "request", request).alias("request"),
        F.when(record_type == "metadata", metadata).alias("metadata"),
    )
    with stored_in_place(valid_records, "warc-records") as stored_records:
        responses = stored_records.where("is_response")
        related_records = stored_records.where(
            "request IS NOT NULL OR metadata IS NOT NULL"
        )
        capture_index = materialize_compact(
            _build_capture_index(responses, related_records), "warc-outlines"
        )
        join_keys = ["place", "capture_id"]
        matched = (
            responses.select(
                "place", F.col("record_id").alias("capture_id"), "response"
            )
            .dropDuplicates(join_keys)
            .join(capture_index.hint("merge"), join_keys)
        )
        captures = matched.unionByName(
            capture_index.where("place IS NULL"), allowMissingColumns=True
        )
        return materialize_compact(captures.drop("place"), "captures")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``: the ``metadata`` and ``content`` of the capture that a revisit refers to.

    It is null for non-revisits, and for a revisit whose original is not in ``captures``. The input
    is scanned several times, so it should be materialized, as ``assemble_captures`` output is.
    """
    captures = captures.withColumn("refers_to", F.col("response.refers_to"))
    revisit_counts = materialize(
        captures.dropna(subset="refers_to").groupBy("refers_to").count(), "revisited"
    )
    candidates = captures.select(
        F.col("capture_id").alias("refers_to"),
        F.struct("metadata", "response.content").alias("original"),
    )
    originals = materialize_compact(
        candidates.join(broadcast_if_small(revisit_counts), "refers_to"), "originals"
    )
    revisits = captures.dropna(subset="refers_to")
    resolved = join_salted(
        revisits, originals, "refers_to", "count", F.col("capture_id")
    )
    non_revisits = captures.where("refers_to IS NULL")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop(
        "refers_to", "count"
    )


def get_metadata_field(metadata: Column | str, name: str) -> Column:
    """Return the first value of metadata field ``name`` (lower case), or null if it is missing."""
    fields = F.flatten(F.transform(metadata, lambda record: record["fields"]))
    return F.get(F.filter(fields, lambda field: field["name"] == name), 0)["value"]


def _build_capture_index(responses: DataFrame, related_records: DataFrame) -> DataFrame:
    """Collect each capture's ``requests``, ``metadata`` and response ``place``, if any."""
    capture_id = F.coalesce("capture_id", F.array_min("concurrent_to"), "record_id")
    assigned = join_summary(
        related_records,
        _resolve_capture_ids(responses, related_records),
        "record_id",
        "left",
    )
    response_partitions = responses.select(
        F.col("record_id").alias("capture_id"), "place"
    )
    return (
        assigned.select(capture_id.alias("capture_id"), "request", "metadata")
        .unionByName(response_partitions, allowMissingColumns=True)
        .groupBy("capture_id")
        .agg(
            F.min("place").alias("place"),
            F.sort_array(F.array_distinct(F.collect_list("request"))).alias("requests"),
            F.sort_array(F.array_distinct(F.collect_list("metadata"))).alias(
                "metadata"
            ),
        )
    )


def _resolve_capture_ids(responses: DataFrame, related_records: DataFrame) -> DataFrame:
    """Map each request or metadata record to its capture id, omitting unmatched records.

    Two records are linked when they reference the same identifier, including their own ids. This
    handles links declared in either direction.
    """
    reference = F.explode(F.array_append("concurrent_to", F.col("record_id"))).alias(
        "mention"
    )
    related_refs = related_records.select("record_id", reference)
    response_refs = responses.select(reference, "record_id").groupBy("mention")
    matched = join_summary(
        related_refs,
        response_refs.agg(F.min("record_id").alias("capture_id")),
        "mention",
    )
    min_capture_id = F.min("capture_id").alias("capture_id")
    direct_links = materialize_compact(
        matched.groupBy("record_id").agg(min_capture_id), "warc-links"
    )
    unmatched = related_refs.join(direct_links, "record_id", "anti")
    indirect_links = unmatched.join(
        direct_links.withColumnRenamed("record_id", "mention"), "mention"
    )
    return direct_links.unionByName(
        indirect_links.groupBy("record_id").agg(min_capture_id)
    )


def _fields(lines: Column) -> Column:
    """Parse ``Name: value`` lines into structs, lower-casing names and joining folded lines."""
    text = F.regexp_replace(
        F.make_valid_utf8(lines.cast("string")), r"\r?\n[ \t]+", " "
    )

    def parse_field(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t\r"))
        name = F.lower(F.substring_index(line, ":", 1))
        return F.struct(name.alias("name"), value.alias("value"))

    return F.transform(
        F.filter(F.split(text, "\n"), lambda line: line.contains(":")), parse_field
    )


def _build_transaction_records(date: str) -> list[Column]:
    """Serialize a page's request, response (or revisit) and metadata records as binary columns."""
    page = F.struct("page_id", "url")
    original = F.col("original")
    is_revisit = original.isNotNull() & (original != page)

    def build_record_id(record_type: str, page_key: Column = page) -> Column:
        id_hash = F.md5(
            F.concat_ws(
                " ", F.lit(record_type), page_key["page_id"], page_key["url"], "digest"
            )
        )
        uuid_template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
        return F.regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", uuid_template
        )

    def build_record(
        record_type: str, block: Column, fields: dict[str, Column | str]
    ) -> Column:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": build_record_id(record_type),
            "WARC-Date": date,
            "WARC-Target-URI": F.col("url"),
            **fields,
            "Content-Length": F.octet_length(block),
        }
        lines = (
            F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
        )
        header = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, F.lit(_CRLF))
        parts = (header, block, F.lit(2 * _CRLF))
        return F.concat(*(part.cast("binary") for part in parts)).alias(record_type)

    host, path = (
        F.regexp_extract("url", "^[^/]*//([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = F.format_string("GET /%s HTTP/1.1\r\nHost: %s\r\n\r\n", path, host)
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.octet_length("payload"),
    )
    response = F.concat(
        http_header.cast("binary"), F.when(is_revisit, b"").otherwise(F.col("payload"))
    )
    response_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("response", original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": "application/http;msgtype=response",
    }
    metadata = F.coalesce(
        F.concat(F.lit(f"{PAGE_ID_FIELD}: "), "page_id", F.lit(_CRLF)), F.lit("")
    )
    link = {"WARC-Concurrent-To": build_record_id("response")}
    return [
        build_record(
            "request",
            request,
            link | {"Content-Type": "application/http;msgtype=request"},
        ),
        build_record("response", response, response_fields),
        build_record(
            "metadata", metadata, link | {"Content-Type": "application/warc-fields"}
        ),
    ]


def _parse_warc_files(listings: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(column, pa.binary()) for column in zip(*records, strict=True)
        ]
        return pa.record_batch(columns, ["head", "http_head", "payload"])

    buffer, buffered_bytes = [], 0
    for path in chain.from_iterable(listing[0].to_pylist() for listing in listings):
        try:
            with io.BufferedReader(open_stream(unquote(path)), 1 << 20) as stream:
                for header, http_header, payload in _parse_warc_stream(stream):
                    buffer.append((header, http_header, payload))
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield to_record_batch(buffer)
                        buffer, buffered_bytes = [], 0
        except (OSError, ValueError) as error:
            raise ValueError(f"{path} is not a readable WARC file: {error}") from error
    if buffer:
        yield to_record_batch(buffer)


def _parse_warc_stream(
    stream: io.BufferedReader,
) -> Iterator[tuple[bytes, bytes | None, bytes]]:
    """Yield each record's WARC header, HTTP header and payload, framed only by Content-Length."""
    for line in stream:
        if line.isspace():
            continue
        lines = [line]
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            lines.append(line)
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not (header.startswith(b"WARC/") and length_match):
            raise ValueError("a record lacks its version or length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError("the last record is cut off")
        if _HTTP_CONTENT_TYPE.search(header):
            http_header, *body = _BLANK_LINE.split(block, maxsplit=1)
            yield header, http_header, b"".join(body)
        else:
            yield header, None, block
