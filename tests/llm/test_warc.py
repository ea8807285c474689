"""Tests for WARC writing, parsing and capture assembly. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from poolspeed.llm import queries, warc

SCHEMA = "page_id bigint, url string, html string"
EMBEDDED_WARC_RECORD = (
    "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nb\r\n\r\n"
)
PAGES = [
    (1, "http://example.com/a?b=c#d", "<p>twice</p>"),
    (7, "http://example.org", "<p>twice</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://example.com/é x\r\nWARC-Type: revisit", EMBEDDED_WARC_RECORD),
    (5, "not a url", "größer 🙂" * 400_000),
    (None, "http://example.com/no-id", "<p>twice</p>"),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected_report(pages):
    sorted_pages = sorted(pages, key=lambda page: (page[0] is not None, page[0]))
    original_id_by_html = {html or "": page_id for page_id, _, html in sorted_pages}
    for page_id, _, html in pages:
        original_id = original_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len((html or "").encode()), digest(
            html
        ), *type_and_ref, 200, 1, 1


def build_warc_record(record_type, record_id, concurrent_to=(), block=b"", more=""):
    links = "".join(
        f"warc-concurrent-to:\r\n <{linked_id}>\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def collect_archive_report(spark, tmp_path, pages_df):
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    return sorted(
        map(tuple, queries.archived_pages(spark, str(tmp_path)).collect()), key=repr
    )


def test_archived_pages_handles_edge_cases_and_duplicates(spark, tmp_path):
    pages_df = spark.createDataFrame([*PAGES, *PAGES[:2]], SCHEMA).withColumn(
        "digest", F.lit("mine")
    )
    assert collect_archive_report(spark, tmp_path, pages_df) == sorted(
        expected_report(PAGES), key=repr
    )


def test_archived_pages_assembles_captures_with_full_payloads(
    spark, tmp_path, monkeypatch
):
    resolve_revisits = warc.resolve_revisits
    payloads = []

    def spy_resolve_revisits(captures):
        payloads.extend(
            row.content for row in captures.select("response.content").collect()
        )
        return resolve_revisits(captures)

    monkeypatch.setattr(warc, "resolve_revisits", spy_resolve_revisits)
    pages = [*PAGES[:2], PAGES[4]]
    actual = collect_archive_report(
        spark, tmp_path, spark.createDataFrame(pages, SCHEMA)
    )
    assert actual == sorted(expected_report(pages), key=repr)
    assert sorted(payloads) == [b"", b"<p>twice</p>", EMBEDDED_WARC_RECORD.encode()]


def test_archived_pages_handles_empty_input(spark, tmp_path):
    assert (
        collect_archive_report(spark, tmp_path, spark.createDataFrame([], SCHEMA)) == []
    )


def test_archived_pages_matches_expected_on_generated_data(spark, sample_dir):
    pages = queries.read_corpus_table(spark, sample_dir, "pages").collect()
    actual = queries.archived_pages(spark, sample_dir).collect()
    assert sorted(actual) == sorted(expected_report(pages))


def test_revisits_resolve_to_original_payload(spark, tmp_path):
    warc_dir = str(tmp_path / "odd name 100%")
    assert warc.write_warc(spark.createDataFrame(PAGES, SCHEMA), warc_dir).count() > 1
    captures_df = warc.resolve_revisits(
        warc.assemble_captures(warc.read_records(spark, warc_dir))
    )
    page_id = warc.get_metadata_field("metadata", warc.PAGE_ID_FIELD).cast("bigint")
    payloads_df = captures_df.select(
        page_id, F.coalesce("original.content", "response.content")
    )
    assert dict(payloads_df.collect()) == {
        page[0]: (page[2] or "").encode() for page in PAGES
    }
    with pytest.raises(FileExistsError):
        warc.write_warc(spark.createDataFrame(PAGES, SCHEMA), warc_dir)


def test_each_record_is_a_well_formed_gzip_member(spark, output):
    pages_df = spark.createDataFrame(PAGES[:1], SCHEMA)
    warc.write_warc(pages_df, output, fetched_at=datetime(2025, 9, 1, tzinfo=UTC))
    (warc_file,) = Path(output).iterdir()
    remaining, records = warc_file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-09-01T00:00:00Z")
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        records.append(fields | {"block": block})
        remaining = decompressor.unused_data
    request, response, metadata = records
    assert request["block"].startswith(b"GET /a?b=c HTTP/1.1\r\nHost: example.com\r\n")
    assert response["WARC-Payload-Digest"] == f"sha1:{digest(PAGES[0][2])}"
    assert {request["WARC-Concurrent-To"], metadata["WARC-Concurrent-To"]} == {
        response["WARC-Record-ID"]
    }


def test_concurrent_to_links_resolve_bidirectionally_and_across_files(spark, tmp_path):
    content_type = "Content-Type: application/http; msgtype=response\r\n"
    records = [
        build_warc_record("warcinfo", "info", block=b"software: test\r\n"),
        build_warc_record(
            "response",
            "a",
            block=b"HTTP/1.0 404 No\r\nA: b\r\n\r\nx\r\n\r\ny",
            more=content_type,
        ),
        build_warc_record("request", "a-ask", ["a"]),
        build_warc_record(
            "metadata", "a-note", ["a-ask"], b"via: http://example.com/\r\nvia: two\r\n"
        ),
        build_warc_record("response", "b", ["b-ask", "b-note"]),
        build_warc_record("request", "b-ask"),
        build_warc_record("metadata", "b-note"),
        build_warc_record("metadata", "b-more", ["b-ask"]),
        build_warc_record("revisit", "c", ["c-ask"], more="WARC-Refers-To: <lost>\r\n"),
        build_warc_record("request", "c-ask", ["c"]),
        build_warc_record("resource", "d"),
        build_warc_record("request", "e-ask", ["e"]),
        build_warc_record("metadata", "e-note", ["e"]),
        build_warc_record("request", "f-ask"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2]))
    )
    assembled_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    captures_df = warc.resolve_revisits(assembled_df)
    columns = (
        "capture_id",
        "response.record_type",
        "requests.record_id",
        "metadata.record_id",
    )
    assert sorted(captures_df.select(*columns).collect()) == [
        ("<a>", "response", ["<a-ask>"], ["<a-note>"]),
        ("<b>", "response", ["<b-ask>"], ["<b-more>", "<b-note>"]),
        ("<c>", "revisit", ["<c-ask>"], []),
        ("<d>", "resource", [], []),
        ("<e>", None, ["<e-ask>"], ["<e-note>"]),
        ("<f-ask>", None, ["<f-ask>"], []),
    ]
    capture_a = captures_df.where("capture_id = '<a>'").first()
    assert (capture_a.response.http_status, capture_a.response.content) == (
        404,
        b"x\r\n\r\ny",
    )
    assert capture_a.metadata[0].fields == [
        ("via", "http://example.com/"),
        ("via", "two"),
    ]
    assert captures_df.where("original IS NOT NULL").isEmpty()


@pytest.mark.parametrize(
    "name, content",
    [
        ("cut.warc", build_warc_record("resource", "a", block=b"0123456789")[:-9]),
        ("cut.warc.gz", gzip.compress(build_warc_record("resource", "a"))[:-12]),
        ("other.warc", b"<html>\r\n\r\n"),
    ],
    ids=["cut block", "cut member", "no archive"],
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(PythonException, match=f"{name} is not a readable"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_capture_assembly_does_not_shuffle_payloads(spark, output):
    def get_shuffle_write_bytes():
        sc = spark.sparkContext._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    html = F.concat(
        *(F.sha2(F.format_string(f"%d {n}", "id"), 512) for n in range(160))
    )
    pages_df = spark.range(200).select("id", F.lit("http://example.com/"), html)
    warc.write_warc(pages_df.toDF("page_id", "url", "html"), output)
    bytes_before = get_shuffle_write_bytes()
    tables_before = spark.catalog.listTables()
    captures_df = warc.resolve_revisits(
        warc.assemble_captures(warc.read_records(spark, output))
    )
    assert (
        captures_df.where(F.octet_length("response.content") == 160 * 128).count()
        == 200
    )
    assert 0 < get_shuffle_write_bytes() - bytes_before < 200 * 160 * 128 / 4
    assert spark.catalog.listTables() == tables_before
