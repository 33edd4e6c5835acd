"""Web archives (WARC 1.1) as seekable Zstandard bundles, written and read by the executors.

An archive is a folder. ``bundles`` holds the ``.warc.zst`` files. ``index`` is a Parquet table that
maps each record id to its bundle, frame and offset within the frame, so a record lookup reads only
one frame. Spark commits index rows only for successful tasks, so orphaned bundles from failed
tasks are never indexed or read.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.llm.batches import limit_batch_bytes
from tillstar.llm.prefilter import split_by_bloom_filter
from tillstar.llm.seekable import SeekableReader, SeekableWriter
from tillstar.operators.joins import skew_safe_join
from tillstar.session import shuffle_partitions
from tillstar.sources.folder import Folder, escape_glob
from tillstar.sources.inputs import read_table
from tillstar.sources.scratch import materialize, scratch_folder

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_id": pa.string(),
        "payload": pa.binary(),
    }
)
# The standard WARC profile for a revisit whose payload matches an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_PLACEHOLDER_URL = "about:invalid"
_FRAMES_PER_READ = 16


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    all_fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_fields.items()
        if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one WARC record into its header fields and content block."""
    header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or rest[int(fields["Content-Length"]) :] != b"\r\n\r\n"
    ):
        raise ValueError("these bytes are not one whole WARC record")
    return fields, rest[:-4]


class Archive:
    """An archive in a folder accessible to all executors: HDFS, S3, GCS or a shared mount."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        limit_batch_bytes(spark)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        frame_bytes: int = 1 << 20,
        bundle_bytes: int = 256 << 20,
    ) -> "Archive":
        """Write one record per ``(page_id, url, html)`` row into a folder that has no archive yet.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
        written as a response and the others as revisits. Null ids sort last, and the lowest URL
        breaks ties. Duplicate rows produce duplicate records with the same id. Null HTML becomes an
        empty payload, and an oversized payload gets its own frame. Invalid URL characters are
        percent-encoded. Other columns are ignored, and empty input gives an empty archive.
        """
        bundles_uri = (self.folder / "bundles").create().uri
        date = f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = _iter_rows(batches)
            for first_row in rows:
                pending_rows = chain([first_row], rows)
                index = _write_bundle(
                    pending_rows, bundles_uri, date, frame_bytes, bundle_bytes
                )
                yield pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)

        captures = _deduplicate_payloads(pages, min_revisit_bytes)
        index = captures.mapInArrow(write_bundles, from_arrow_schema(_INDEX_SCHEMA))
        index.write.parquet((self.folder / "index").path)
        return self

    def index(self) -> DataFrame:
        """Read the index: ``record_id, page_id, bundle, frame, offset, length`` per record."""
        return self.spark.read.parquet(escape_glob((self.folder / "index").path))

    def records(self, entries: DataFrame | None = None) -> DataFrame:
        """Return the records for the given index entries (default: all), reading only their frames.

        A revisit has a null ``payload``, and the id of its response as ``refers_to_id``.
        """
        bundles_uri = (self.folder / "bundles").uri

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = _resolve_filesystem(bundles_uri)
            for bundle, bundle_entries in groupby(
                _iter_rows(batches), itemgetter("bundle")
            ):
                with fs.open_input_file(f"{folder}/{bundle}") as file:
                    reader = SeekableReader(file)
                    for frame_index, frame_entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        frame = reader.frame(frame_index)
                        raw_records = [
                            frame[e["offset"] : e["offset"] + e["length"]]
                            for e in frame_entries
                        ]
                        yield pa.RecordBatch.from_pylist(
                            list(map(_record_to_page, raw_records)), _RECORD_SCHEMA
                        )

        frame_group = F.floor(F.col("frame") / _FRAMES_PER_READ)
        return (
            (self.index() if entries is None else entries)
            .select("bundle", "frame", "offset", "length")
            .repartition(shuffle_partitions(self.spark), "bundle", frame_group)
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read_frames, from_arrow_schema(_RECORD_SCHEMA))
        )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add that page id as ``refers_to``."""
    records = materialize(records)
    revisits = records.where("record_type = 'revisit'").drop(*columns)
    responses = records.where("record_type = 'response'")
    originals = responses.select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    referenced, _ = split_by_bloom_filter(originals, revisits, "refers_to_id")
    referenced = materialize(referenced.dropDuplicates(["refers_to_id"]))
    resolved = skew_safe_join(revisits, referenced, "refers_to_id")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _deduplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each ``page`` with its payload or, for duplicates, its ``original`` page instead."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct(
        F.isnull("page_id").alias("has_no_id"),
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
    )
    captures = pages.select(
        page.alias("page"),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    digests = materialize(
        captures.where(F.col("size") >= min_bytes).select("digest", "page")
    )
    originals = materialize(
        digests.groupBy("digest")
        .agg(F.min("page").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    candidates, unmatched = split_by_bloom_filter(captures, originals, "digest")
    is_revisit = F.col("original") != F.col("page")
    candidates = skew_safe_join(
        candidates, originals, "digest", keys_from=digests
    ).withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )
    return candidates.unionByName(unmatched, allowMissingColumns=True)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, path = uri.partition(":")
    return (
        (LocalFileSystem(), path)
        if scheme == "file"
        else FileSystem.from_uri(_to_arrow_uri(uri))
    )


def _to_arrow_uri(hadoop_uri: str) -> str:
    return quote(hadoop_uri.replace("s3a://", "s3://", 1), safe=":/@")


def _write_bundle(
    captures: Iterator[dict],
    folder_uri: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> list[dict]:
    """Write captures to a new bundle until it is full, and return its index entries."""
    fs, folder = _resolve_filesystem(folder_uri)
    name, index = f"{uuid4().hex}.warc.zst", []
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    with fs.open_output_stream(f"{folder}/{name}.open", compression=None) as file:
        writer = SeekableWriter(file, frame_bytes)
        writer.add(
            format_record(
                warcinfo, b"software: tillstar\r\nformat: WARC File Format 1.1\r\n"
            )
        )
        for capture in captures:
            fields = _fields(capture, date)
            record = format_record(
                fields, _HTTP_HEADER_TEMPLATE % capture["size"] + capture["payload"]
            )
            entry = (
                fields["WARC-Record-ID"],
                fields["Page-ID"],
                name,
                *writer.add(record),
            )
            index.append(dict(zip(_INDEX_SCHEMA.names, (*entry, len(record)))))
            if file.tell() >= bundle_bytes:
                break
        writer.finish()
    fs.move(f"{folder}/{name}.open", f"{folder}/{name}")
    return index


def _fields(capture: dict, date: str) -> dict[str, object]:
    page = capture["page"]
    original = capture["original"]
    digest = capture["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    return fields


def _target_uri(page: dict) -> str:
    return (
        _PLACEHOLDER_URL
        if page["url"] is None
        else quote(page["url"], safe=_URL_SAFE_CHARS)
    )


def _record_id(page: dict, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid5(NAMESPACE_URL, repr((page['page_id'], page['url'], digest))).urn}>"


def _record_to_page(record: bytes) -> dict:
    fields, block = parse_record(record)
    is_response = fields["WARC-Type"] == "response"
    url = fields["WARC-Target-URI"]
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": None if url == _PLACEHOLDER_URL else url,
        "refers_to_id": fields.get("WARC-Refers-To"),
        "payload": block.partition(b"\r\n\r\n")[2] if is_response else None,
    }


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in scratch space, read them back, and report payload sizes and digests."""
    archive = Archive(spark, scratch_folder(spark).path).write(
        read_table(spark, data_dir, "pages")
    )
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = archive.records().withColumns(payload_columns).drop("payload", "url")
    resolved = resolve_revisits(records, *payload_columns)
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")
