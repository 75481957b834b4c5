"""Reading and writing the twelve-column CSV export, and ingesting untrusted files."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.binding import pushdown_barrier
from jobtide.functions.csv_text import BYTE_ORDER_MARK, has_unclosed_quote, split_fields
from jobtide.functions.text import empty_to_null
from jobtide.operators.joins import lookup_join
from jobtide.operators.parallel import coalesce_by_input_size, ensure_parallelism
from jobtide.sources.csv_records import join_lines
from jobtide.sources.files import Location, list_input_files
from jobtide.sources.schemas import CSV_HEADER, FLAT_POSTING, POSTING_COLUMNS
from jobtide.sources.scratch import materialize

# Quotes are doubled rather than escaped with a backslash, and values are never trimmed.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CSV_FILES = "*.{csv,CSV}"
_ARCHIVED_LINES_PER_RANGE = 100_000
# Above 32 folders, Spark lists files in parallel, with one recursive listing task per folder.
_RESTORED_GROUPS = 64

ROWS_PER_FILE = 1_000_000
QUARANTINE_COLUMNS = ("file_id", "path", "record_no", "reason", "record")


def write_export(postings: DataFrame, path: str, *folder_per: str) -> None:
    """Write flat postings as CSV files, partitioned by the ``folder_per`` columns.

    Spreadsheets need a byte order mark to recognise UTF-8. Prepending it to the first column's
    name puts it at the start of every file.
    """
    header = dict(CSV_HEADER, company=BYTE_ORDER_MARK + CSV_HEADER["company"])
    renamed = postings.select(*folder_per, *POSTING_COLUMNS).withColumnsRenamed(header)
    writer = renamed.write.partitionBy(*folder_per)
    writer.options(**_DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def write_run_exports(postings: DataFrame, path: str) -> None:
    """Write one folder per run, with rows sorted by ``list_no`` across files in filename order.

    Every file except the last has ``ROWS_PER_FILE`` rows, few enough to open in a spreadsheet.
    """
    chunked = postings.withColumn(
        "part", F.floor((F.col("list_no") - 1) / ROWS_PER_FILE)
    )
    # Many small runs produce many files from little data, so use at least one partition per core.
    cores = postings.sparkSession.sparkContext.defaultParallelism
    repartitioned = chunked.repartitionByRange(
        max(cores, postings.count() // ROWS_PER_FILE), "run_id", "part"
    )
    write_export(
        repartitioned.sortWithinPartitions("run_id", "list_no"), path, "run_id"
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_export``, failing on malformed records."""
    reader = spark.read.schema(FLAT_POSTING).options(
        **_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path)


class ExportFiles(NamedTuple):
    """A file ``listing``, including empty files, and the files' ``lines`` for ``join_lines``.

    The listing has the columns ``file``, ``file_id``, ``path`` and ``exported_at``.
    """

    listing: DataFrame
    lines: DataFrame


def _normalise_uri(uri_col: str) -> Column:
    return F.replace(F.col(uri_col), F.lit(":///"), F.lit(":/"))


def _open(spark: SparkSession, kind: str, folder: str, pattern: str) -> DataFrame:
    reader = spark.read.format(kind).options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return (reader.schema("line string") if kind == "text" else reader).load(
        folder, lineSep="\n"
    )


def _extract_lines(text: DataFrame) -> DataFrame:
    """Tag lines with their file split. IDs increase within a task, so they preserve line order."""
    lines = text.select(
        _normalise_uri("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col("_metadata.file_block_start").alias("range_no"),
        F.monotonically_increasing_id().alias("line_no"),
        "line",
    )
    return coalesce_by_input_size(lines, text)


def _build_listing(text: DataFrame) -> DataFrame:
    path = _normalise_uri("uri")
    id_from_path = F.regexp_extract(path, r".*/file_id=(-?\d+)/", 1).try_cast("bigint")
    return list_input_files(text).select(
        path.alias("file"),
        F.coalesce(id_from_path, F.xxhash64(path)).alias("file_id"),
        path.alias("path"),
    )


def archived_files(export_file: DataFrame) -> ExportFiles:
    """Read archived exports directly from the table, without unpacking them to files."""
    files = export_file.withColumn("file", F.col("file_id").cast("string"))
    text = F.regexp_replace("csv_text", rf"\A{BYTE_ORDER_MARK}", "")
    lines = files.select(
        "file",
        F.octet_length("csv_text").alias("file_bytes"),
        F.posexplode(F.split(text, "\n")).alias("line_no", "line"),
    )
    return ExportFiles(
        files.select(
            "file", "file_id", F.lit(None).cast("string").alias("path"), "exported_at"
        ),
        lines.withColumn(
            "range_no", F.floor(F.col("line_no") / _ARCHIVED_LINES_PER_RANGE)
        ),
    )


def _write_files(files: DataFrame, folder: str) -> None:
    """Write each ``csv_text`` with a trailing CRLF to a file in ``group=<group>/file_id=<id>``.

    On a mounted file system, tasks write directly. Hadoop would spawn a process to set permissions
    on every file, checksum and folder, and then move them sequentially on the driver.
    """
    mounted_path = Location(files.sparkSession, folder).mounted_path()
    if mounted_path is None:
        files.write.partitionBy("group", "file_id").text(folder, lineSep="\r\n")
        return

    def write_partition(rows: Iterable[Row]) -> None:
        for group, file_id, content in rows:
            parent = Path(mounted_path, f"group={group}", f"file_id={file_id}")
            parent.mkdir(parents=True, exist_ok=True)
            # Readers skip hidden files, so failed or repeated tasks leave just one complete file.
            temp_path = parent / f".{uuid.uuid4().hex}.pending"
            temp_path.write_bytes(content + b"\r\n")
            temp_path.replace(
                parent / f"{hashlib.sha256(content).hexdigest()[:16]}.txt"
            )

    Path(mounted_path).mkdir(parents=True)
    text = F.coalesce("csv_text", F.lit(""))
    files.select("group", "file_id", text.cast("binary")).foreachPartition(
        write_partition
    )


def restore_files(export_file: DataFrame, folder: str) -> ExportFiles:
    """Unpack each archived export into its own ``file_id=<id>`` folder and read it back.

    Each file gets a trailing CRLF, the only line ending that cannot change how its records parse.
    The folders are bucketed into groups so that listing takes one task per group, not per file.
    """
    num_groups = max(
        _RESTORED_GROUPS, export_file.sparkSession.sparkContext.defaultParallelism
    )
    files = ensure_parallelism(export_file.select("file_id", "csv_text"))
    _write_files(
        files.withColumn("group", F.pmod(F.xxhash64("file_id"), F.lit(num_groups))),
        folder,
    )
    text = _open(export_file.sparkSession, "text", folder, "*.txt")
    listing = _build_listing(text).join(
        export_file.select("file_id", "exported_at"), "file_id"
    )
    return ExportFiles(listing, _extract_lines(text))


def read_files(
    spark: SparkSession, folder: str, is_due: Callable[[Column], Column] | None = None
) -> ExportFiles:
    """Read the CSV files under ``folder``, optionally filtering on export time with ``is_due``.

    The export time is the file's modification time in UTC. Zero-byte files have none and are never
    due. The file ID comes from a ``file_id=<id>`` folder, falling back to a hash of the path.
    """
    text = _open(spark, "text", folder, _CSV_FILES)
    listing = _build_listing(text)
    if listing.isEmpty():
        raise FileNotFoundError(f"{folder} has no CSV files")

    epoch_micros = F.unix_micros("_metadata.file_modification_time")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    modified_at = F.timestamp_add("MICROSECOND", epoch_micros, epoch)
    # This scan and the filter below use only metadata, so neither opens a file.
    export_times = _open(spark, "binaryFile", folder, _CSV_FILES).select(
        _normalise_uri("_metadata.file_path").alias("file"),
        modified_at.alias("exported_at"),
    )
    listing = listing.join(export_times, "file", "left")
    if is_due:
        listing = listing.filter(is_due(F.col("exported_at")))
        text = text.filter(is_due(modified_at))
    return ExportFiles(listing, _extract_lines(text))


def _rejection_reason(record: Column, fields: Column) -> Column:
    skill_count = F.get(fields, POSTING_COLUMNS.index("skill_count"))
    is_integer = (
        skill_count.rlike(r"\A-?[0-9]+\z") & skill_count.try_cast("int").isNotNull()
    )
    return (
        F.when(has_unclosed_quote(record), "unclosed quote")
        .when(F.size(fields) != len(POSTING_COLUMNS), "wrong number of fields")
        .when((skill_count != "") & ~is_integer, "skill count is not an integer")
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse valid records into posting columns. Rejects get a ``reason`` and the raw ``record``."""
    record = F.col("record")
    fields = F.col("fields")
    is_first = F.col("record_no") == 0
    is_header = (fields == F.lit(list(CSV_HEADER.values()))) & ~has_unclosed_quote(
        record
    )
    reason = F.when(~is_first, _rejection_reason(record, fields)).when(
        ~is_header, "wrong header"
    )
    parsed = records.select("*", pushdown_barrier(split_fields(record).alias("fields")))
    is_valid = F.col("reason").isNull() & ~is_first
    posting_cols = (
        F.when(
            is_valid, empty_to_null(F.get(fields, index)).cast(field.dataType)
        ).alias(field.name)
        for index, field in enumerate(FLAT_POSTING)
    )
    raw_record = F.when(~is_valid, record).alias("record")
    parsed = parsed.withColumn("reason", reason)
    return parsed.select("file", "record_no", *posting_cols, "reason", raw_record)


def parse_files(files: ExportFiles) -> DataFrame:
    """Return one row per record following a valid header, plus one row per rejected file.

    All rows have ``file_id``, ``exported_at`` and ``record_no``. Valid records have the posting
    columns and a null ``reason``. Rejected rows have the quarantine columns.
    """
    records = materialize(_parse_records(join_lines(files.lines)))
    has_header = F.bool_or((F.col("record_no") == 0) & F.isnull("reason")).alias(
        "has_header"
    )
    file_stats = records.groupBy("file").agg(has_header, F.count("*").alias("count"))
    file_stats = materialize(files.listing.join(file_stats, "file", "left"))
    output_records = lookup_join(
        records, file_stats, "file", "record_no", counts=file_stats
    ).filter(F.col("has_header") == (F.col("record_no") > 0))
    empty_files = file_stats.filter("count IS NULL").withColumn(
        "reason", F.lit("empty file")
    )
    return output_records.unionByName(empty_files, allowMissingColumns=True).drop(
        "file", "has_header", "count"
    )
