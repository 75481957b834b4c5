"""Write WARC archives, make monolithic ones seekable, and read records through an index.

An archive compressed as a single gzip stream isn't splittable: one task must read it from the
start. After ``normalise``, any task can fetch any record. Tasks access files through
``pyarrow.fs``, so folders may be on a shared mount, HDFS, S3 or GCS. Each task attempt writes to
unique file names, and the returned DataFrames are checkpointed manifests of the valid files. At
worst, a lost executor leaves an orphaned file.
"""

from __future__ import annotations

import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm import warc_format
from jobtide.llm.arrays import slice_by_size
from jobtide.llm.tasks import SLICE_BYTES, checkpoint, map_partitions
from jobtide.operators.joins import lookup_join
from jobtide.sources.files import Location

_INDEX_SCHEMA = "file string, offset bigint, length bigint, record_id string, type string, url string"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BUFFER_BYTES = 1 << 20


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, adding the URI percent-encoding that pyarrow expects."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _open_output_stream(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_path(path)
    fs.create_dir(posixpath.dirname(fs_path))
    return fs.open_output_stream(fs_path, compression=None, buffer_size=_BUFFER_BYTES)


def _open(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_path(path)
    return fs.open_input_file(fs_path)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _record_id(*key_cols: Column | str) -> Column:
    digest = F.md5(F.to_json(F.struct(*key_cols)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _with_originals(
    pages: DataFrame, fetched_at: str, min_revisit_bytes: int
) -> DataFrame:
    """Add the ``original`` that each page revisits, if any. Groups by digest, not by payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    records = (
        pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8("url").alias("url"),
            payload,
        )
        .withColumn("digest", F.unhex(F.sha2("payload", 256)))
        .withColumn(
            "record_id", _record_id("page_id", "url", "digest", F.lit(fetched_at))
        )
    )
    latest = F.max(F.struct("page_id", "record_id", "url")).alias("original")
    duplicates = checkpoint(
        records.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(latest, F.count("*").alias("count"))
        .filter("count > 1")
    )
    joined = lookup_join(
        records, duplicates, "digest", "record_id", how="left", counts=duplicates
    )
    original = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    return joined.select(
        "page_id", "url", "payload", "record_id", original.alias("original")
    )


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=_URI_PUNCTUATION)


def _format_page(page: dict, fetched_at: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": fetched_at,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": fetched_at,
        }
    http_header = _HTTP_HEADER + b"Content-Length: %d\r\n\r\n" % len(payload)
    return warc_format.format_record(
        fields, http_header if original else http_header + payload
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 28,
) -> DataFrame:
    """Write one record per page to monolithic gzip archives, and return each archive's ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response and the others as revisit records. An archive is closed
    once its uncompressed size reaches ``archive_bytes``.

    Null ``html`` is an empty payload, a missing ``url`` becomes about:blank, and a null ``page_id``
    ranks last and is omitted from the header. Duplicate rows produce identical records.
    """
    folder = Location(pages.sparkSession, folder).qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        records = (_format_page(page, fetched_at) for page in _iter_rows(batches))
        for first_record in records:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
            size = 0
            with _open_output_stream(path) as archive:
                for record in chain([first_record], records):
                    archive.write(compressor.compress(record))
                    if (size := size + len(record)) >= archive_bytes:
                        break
                archive.write(compressor.flush())
            yield {"path": [path]}

    records = _with_originals(pages, fetched_at, min_revisit_bytes)
    return checkpoint(map_partitions(records, write_partition, "path string"))


def _normalise_file(source: str, folder: str, level: int) -> dict:
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    name = f"{stem}-{uuid.uuid4().hex[:12]}.warc.gz"
    path = f"{folder}/{name}"
    index = f"{folder}/{name}.idx"
    count, error_msg = 0, None
    with _open(source) as infile, _open_output_stream(
        path
    ) as archive, _open_output_stream(index) as sidecar:
        try:
            for offset, length, fields in warc_format.rewrite_as_members(
                infile, archive, level
            ):
                entry = {
                    "file": name,
                    "offset": offset,
                    "length": length,
                    "record_id": fields.get("warc-record-id"),
                    "type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                sidecar.write(json.dumps(entry).encode() + b"\n")
                count += 1
        except warc_format.CorruptArchiveError as error:
            error_msg = str(error)
    return {
        "source": source,
        "path": path,
        "index": index,
        "records": count,
        "damage": error_msg,
    }


def normalise(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the archive at each ``path`` with one gzip member per record and a sidecar index.

    Returns one row per archive: its ``source``, the URIs ``path`` and ``index`` in ``folder``, the
    number of ``records``, and ``damage``: null, or the error that stopped reading after those
    records. The index has one JSON line per record. Null and duplicate paths are dropped.
    """
    folder = Location(archives.sparkSession, folder).qualified()

    def normalise_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _iter_rows(batches):
            result = _normalise_file(row["path"], folder, level)
            yield {name: [value] for name, value in result.items()}

    paths = archives.select("path").dropna().distinct()
    # Each path is a tiny row but takes minutes to process, so partition by row count, not by size.
    repartitioned = paths.repartitionByRange(max(paths.count(), 1), "path")
    schema = "source string, path string, index string, records bigint, damage string"
    return checkpoint(map_partitions(repartitioned, normalise_files, schema))


def read_index(normalised: DataFrame) -> DataFrame:
    """Read each record's ``path``, ``offset``, ``length``, ``record_id``, ``type`` and ``url``."""

    def read_sidecars(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive in _iter_rows(batches):
            with io.BufferedReader(_open(archive["index"])) as sidecar:
                while lines := sidecar.readlines(SLICE_BYTES):
                    yield {"path": [archive["path"]] * len(lines), "line": lines}

    repartitioned = normalised.select("path", "index").repartition(
        max(normalised.count(), 1)
    )
    lines = map_partitions(repartitioned, read_sidecars, "path string, line string")
    return lines.select(
        "path", F.inline(F.array(F.from_json("line", _INDEX_SCHEMA)))
    ).drop("file")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the record for each index row by its offset.

    Returns the header ``fields`` keyed by lowercase name, the ``payload``, and the
    ``payload_digest`` of the bytes that were read. A revisit record has an empty payload.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for chunk in slice_by_size(batch["length"].to_numpy(), SLICE_BYTES):
                records = []
                for path, entries in groupby(
                    batch[chunk].to_pylist(), key=itemgetter("path")
                ):
                    with _open(path) as archive:
                        members = (
                            archive.read_at(e["length"], e["offset"]) for e in entries
                        )
                        records += map(warc_format.read_member, members)
                yield {
                    "fields": [fields for fields, _ in records],
                    "payload": [payload for _, payload in records],
                    "payload_digest": [
                        warc_format.payload_digest(data) for _, data in records
                    ],
                }

    schema = "fields map<string, string>, payload binary, payload_digest string"
    return map_partitions(
        index.select("path", "offset", "length"), fetch_records, schema
    )


def list_pages(records: DataFrame) -> DataFrame:
    """Summarise archived pages, resolving each revisit record to the response it references.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, and ``refers_to``
    (the response's page id). The payload columns and ``refers_to`` are null for a revisit whose
    response isn't in ``records``.
    """
    fields = F.col("fields")
    summaries = checkpoint(
        records.select(
            fields["page-id"].try_cast("bigint").alias("page_id"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            "payload_digest",
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response_id"
            ),
        )
    )
    responses = summaries.filter("record_type = 'response'")
    revisits = lookup_join(
        summaries.filter("record_type = 'revisit'").select(
            "page_id", "record_type", "response_id"
        ),
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct(),
        "response_id",
        row_id="page_id",
        how="left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response_id")
