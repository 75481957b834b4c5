"""Tests for reading and writing CSV exports."""

import csv
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobtide.analytics.charts import REPORT_CHARTS
from jobtide.functions.csv_text import has_unclosed_quote, split_fields
from jobtide.operators.frames import literal_table
from jobtide.plans import exports
from jobtide.sources import csv_exports
from jobtide.sources.csv_records import join_lines
from jobtide.sources.files import Location
from jobtide.sources.schemas import CSV_HEADER
from jobtide.sources.store import Store
from tests import brute_force as plain
from tests.odd_tables import BOM
from tests.support import NOON, assert_same_rows, configured, collect_rows


@pytest.mark.parametrize("unpack", [True, False])
def test_every_record_is_parsed_or_quarantined(spark, any_dir, tmp_path, unpack):
    valid_rows, invalid_counts = plain.ingest_exports(any_dir)
    assert_same_rows(
        exports.export_csv_ingest(spark, any_dir, tmp_path, unpack), valid_rows
    )
    quarantine = collect_rows(Store(spark, tmp_path).read("csv_quarantine"))
    assert Counter(row["file_id"] for row in quarantine) == invalid_counts
    assert all(row["reason"] for row in quarantine)


def create_archive_df(spark, texts):
    rows = [(file_id, NOON, text) for file_id, text in texts]
    return literal_table(
        spark, rows, "file_id bigint, exported_at timestamp_ntz, csv_text string"
    )


def test_many_small_exports_are_restored_and_read_in_few_tasks(spark, tmp_path):
    archive_df = create_archive_df(
        spark, [(file_id, f"line {file_id}") for file_id in range(1_500)]
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "restoring")
    try:
        lines = csv_exports.restore_files(
            archive_df, str(tmp_path / "files")
        ).lines.collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(row.line for row in lines) == sorted(
        f"line {n}\r" for n in range(1_500)
    )

    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("restoring"))
    task_counts = [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert 0 < sum(task_counts) < 100


@pytest.mark.parametrize("is_mounted", [True, False])
def test_restore_preserves_content_on_any_file_system(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    # Synthetic edge cases: a leading BOM, empty or null content, and truncated quoted fields.
    texts = {-1: f"{BOM}가,b\n", 0: "", 1: 'a,"cut\r', 2: 'a,"cut\r', 3: None}
    restore_dir = tmp_path / "받은 files"
    restored = csv_exports.restore_files(
        create_archive_df(spark, texts.items()), f"file:{restore_dir}"
    )
    assert sorted(row.file_id for row in restored.listing.collect()) == list(texts)
    for file_id, text in texts.items():
        (file,) = restore_dir.glob(f"*/file_id={file_id}/*.txt")
        assert file.read_bytes() == f"{text or ''}\r\n".encode()


def make_split_config(max_bytes):
    return {
        "spark.sql.files.maxPartitionBytes": str(max_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }


def test_input_splits_do_not_affect_rows_or_quarantine(spark, odd_dir, tmp_path):
    valid_rows, invalid_counts = plain.ingest_exports(odd_dir)
    with configured(spark, make_split_config(97)):
        assert_same_rows(
            exports.export_csv_ingest(spark, odd_dir, tmp_path), valid_rows
        )
    quarantine = collect_rows(Store(spark, tmp_path).read("csv_quarantine"))
    assert Counter(row["file_id"] for row in quarantine) == invalid_counts


def test_records_match_csv_module_across_split_boundaries(spark, tmp_path):
    # Generate random strings from characters that affect CSV parsing.
    rng = random.Random(1)
    tokens = ["a", ",", '"', '"', '""', "\n", "\r\n", "\r", "\\", " ", BOM]
    texts = ["".join(rng.choices(tokens, k=n % 25 if n else 3_000)) for n in range(700)]
    for file_id, text in enumerate(texts):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())

    with configured(spark, make_split_config(7)):
        lines_df = csv_exports.read_files(spark, str(tmp_path)).lines
        partition_ids_df = lines_df.filter(F.col("file").endswith("/0.csv")).select(
            F.spark_partition_id()
        )
        assert partition_ids_df.distinct().count() > 1
        records_df = join_lines(lines_df).orderBy("record_no")
    records_per_file = [[] for _ in texts]
    fields = F.when(
        ~has_unclosed_quote(records_df.record), split_fields(records_df.record)
    )
    for file, values in records_df.select("file", fields).collect():
        records_per_file[int(Path(file).stem)].append(values)
    assert dict(zip(texts, records_per_file)) == {
        text: plain.parse_csv_records(text) for text in texts
    }


def test_quarantine_records_rejection_reasons(spark, tmp_path):
    # Synthetic, deliberately malformed files.
    header = ",".join(CSV_HEADER.values())
    files = {
        "empty.csv": "",
        "reordered.csv": ",".join(reversed(CSV_HEADER.values())) + "\n,,,,,,,,,,,\n",
        "mixed.csv": f'{header}\nA,,,,,,,,3,,,u\r\na,b\n,,,,,,,,3개,,,u\n,,,,,,,,,,,"cut',
    }
    input_dir = tmp_path / "받은 files"
    input_dir.mkdir()
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())

    valid_df = exports.export_csv_ingest(spark, input_dir, tmp_path / "out")
    assert [(row.company, row.skill_count, row.url) for row in valid_df.collect()] == [
        ("A", 3, "u")
    ]
    quarantine = Store(spark, tmp_path / "out").read("csv_quarantine").collect()
    assert sorted(
        (Path(row.path).name, row.reason, row.record_no) for row in quarantine
    ) == [
        ("empty.csv", "empty file", None),
        ("mixed.csv", "skill count is not an integer", 3),
        ("mixed.csv", "unclosed quote", 4),
        ("mixed.csv", "wrong number of fields", 2),
        ("reordered.csv", "wrong header", 0),
    ]


def test_market_report_and_charts_match_brute_force(spark, any_dir, tmp_path):
    expected = list(plain.market_report(any_dir))
    assert_same_rows(exports.market_report(spark, any_dir, tmp_path), expected)
    for chart in REPORT_CHARTS:
        chart_rows = [row for row in expected if row["section"].split(":")[0] == chart]
        assert_same_rows(Store(spark, tmp_path).read(chart), chart_rows)


def test_export_overwrites_previous_and_round_trips_as_standard_csv(
    spark, small_data_dir, odd_dir, tmp_path
):
    exports.posting_csv_export(spark, small_data_dir, tmp_path)
    exported = collect_rows(exports.posting_csv_export(spark, odd_dir, tmp_path))
    (csv_dir,) = Store(spark, tmp_path).paths("csv")

    records = []
    for file in Path(csv_dir).glob("*.csv"):
        assert file.read_bytes().startswith(
            ",".join(CSV_HEADER.values()).encode("utf-8-sig")
        )
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            records += list(csv.reader(csv_file))[1:]
    expected = [
        ["" if value is None else str(value) for value in row.values()]
        for row in exported
    ]
    assert sorted(records) == sorted(expected)

    assert_same_rows(
        exports.export_csv_ingest(spark, csv_dir).drop("file_id"), exported
    )
    report_df = exports.market_report(spark, odd_dir, csv_dir=csv_dir)
    assert report_df.filter("section = 'total'").first().posting_count == len(exported)
