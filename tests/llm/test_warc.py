"""Tests for WARC archive round trips and file format compatibility with other tools."""

import io
import struct
from hashlib import sha256

import pytest
import zstandard
from pyspark.errors import AnalysisException

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
)
from tests.llm.made_up import (
    INPUT_SCHEMAS,
    write_input_tables,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import frame
from tillstar.llm.duckdb_sql import ARCHIVED_PAGES
from tillstar.llm.seekable import SeekableReader, SeekableWriter
from tillstar.llm.warc import Archive, archived_pages, parse_record, resolve_revisits

# Synthetic payload that mimics a WARC record boundary.
EDGE_CASE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 5
HTML = [
    None,
    "",
    "x" * 99,
    "x" * 99,
    "é" * 50,
    "é" * 50,
    EDGE_CASE_PAYLOAD,
    generate_text(0, 300_000),
    EDGE_CASE_PAYLOAD,
]
PAGES = [
    *((20 - n, f"http://example.org/{n}", html) for n, html in enumerate(HTML)),
    *((100 + n, None, generate_text(n % 70, 400)) for n in range(200)),
    *[
        (12, "http://example.org/8", EDGE_CASE_PAYLOAD),
        (None, "http://example.org/a b\r\nc", EDGE_CASE_PAYLOAD),
    ],
]


def expected_report(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    min_id_by_payload = {
        payload: n
        for n, payload in sorted(p for p in payloads if p[0] is not None)[::-1]
    }
    for page_id, payload in payloads:
        is_revisit = len(payload) >= 100 and page_id != min_id_by_payload[payload]
        type_and_reference = (
            ("revisit", min_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), sha256(payload).hexdigest(), *type_and_reference


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archives") / "a [b]"
    pages_df = with_conflicting_columns(
        frame(spark, PAGES, **INPUT_SCHEMAS["pages"]), "record_id"
    )
    Archive(spark, str(path)).write(pages_df, frame_bytes=8000, bundle_bytes=9000)
    return path


def test_round_trip_preserves_payloads(spark, folder):
    records_df = resolve_revisits(Archive(spark, str(folder)).records(), "payload")
    expected = [
        (page_id, url and url.replace(" b\r\n", "%20b%0D%0A"), (html or "").encode())
        for page_id, url, html in PAGES
    ]
    assert_same_rows(records_df.select("page_id", "url", "payload"), expected)


def test_standard_zstd_decoder_reads_bundles_as_plain_warc(folder):
    record_count = 0
    for path in (folder / "bundles").iterdir():
        decoder = zstandard.ZstdDecompressor()
        reader = decoder.stream_reader(path.read_bytes(), read_across_frames=True)
        stream = io.BytesIO(reader.read())
        while version := stream.readline():
            headers = dict(
                line.strip().split(b": ") for line in iter(stream.readline, b"\r\n")
            )
            stream.read(int(headers[b"Content-Length"]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            record_count += headers[b"WARC-Type"] != b"warcinfo"
        assert path.name.endswith(".warc.zst")
    assert record_count == len(PAGES)


def test_archive_fetches_records_by_id_and_rejects_overwrite(spark, folder):
    archive = Archive(spark, str(folder))
    entry = next(
        e for e in collect_dicts(archive.index()) if e["frame"] > 1 and e["offset"] > 0
    )
    lookup_df = archive.index().filter(f"record_id = '{entry['record_id']}'")
    assert collect_tuples(archive.records(lookup_df).select("page_id")) == [
        (entry["page_id"],)
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        archive.write(frame(spark, PAGES[:1], **INPUT_SCHEMAS["pages"]))


def test_ignores_orphaned_bundles_from_failed_tasks(spark, tmp_path):
    archive = Archive(spark, str(tmp_path)).write(
        frame(spark, PAGES[:1], **INPUT_SCHEMAS["pages"])
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    bundle.with_name("first-try.warc.zst").write_bytes(bundle.read_bytes())
    bundle.with_name("second-try.warc.zst.open").write_bytes(bundle.read_bytes()[:50])
    assert collect_tuples(archive.records().select("page_id")) == [PAGES[0][:1]]


def test_frames_are_independent_and_corruption_is_detected():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes=10)
    positions = [writer.add(record) for record in (b"aaaa", b"bbbb", b"c" * 30, b"dd")]
    writer.finish()
    assert positions == [(0, 0), (0, 4), (1, 0), (2, 0)]
    assert buffer.getvalue()[-9:] == struct.pack("<IB", 3, 0) + bytes.fromhex(
        "b1ea928f"
    )

    # The first frame is deliberately corrupted.
    reader = SeekableReader(io.BytesIO(buffer.getvalue().replace(b"aaaa", b"aXaa")))
    assert (reader.frame(2), reader.frame(1)) == (b"dd", b"c" * 30)
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(buffer.getvalue()[:-1]))
    with pytest.raises(ValueError, match="whole WARC record"):
        parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")


@pytest.mark.parametrize("pages", [PAGES, []])
def test_report_handles_edge_case_pages(spark, tmp_path, as_if_large, pages):
    report_df = archived_pages(spark, write_input_tables(tmp_path, pages=pages))
    assert_same_rows(report_df, list(expected_report(pages)))


def test_sample_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(archived_pages(spark, sample_dir), ARCHIVED_PAGES, sample_dir)
