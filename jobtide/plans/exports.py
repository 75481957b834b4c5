"""Jobs that read or write CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.analytics import charts
from jobtide.load import deliveries
from jobtide.load.flatten import flatten_postings
from jobtide.sources import csv_exports
from jobtide.sources.schemas import POSTING_COLUMNS
from jobtide.sources.scratch import materialize
from jobtide.sources.store import Store
from jobtide.sources.tables import read_skill_dictionary, read_tables


def export_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unpack: bool = True,
) -> DataFrame:
    """Ingest CSV exports into a typed ``posting_feed``, routing bad records to ``csv_quarantine``.

    ``data_dir`` contains either CSV files or an archive of them in the table ``export_file``.
    An archive is unpacked to ``export_files``, so quarantined records point to files that can be
    opened and fixed. With ``unpack=False`` it is parsed in place, which is much faster.
    """
    draft = Store(spark, output_dir).draft()
    feed = deliveries.ingest(draft, deliveries.open_exports(draft, data_dir, unpack))
    draft.commit()
    return feed.select(F.col("run_id").alias("file_id"), *POSTING_COLUMNS)


def market_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    unpack: bool = True,
) -> DataFrame:
    """Aggregate CSV exports into one table per chart: structure, top skills, top companies, groups.

    ``data_dir`` contains ``skill_keyword`` and, unless ``csv_dir`` points to a directory of CSV
    files, the archived exports, which are read the same way as in ``export_csv_ingest``.
    """
    draft = Store(spark, output_dir).draft()
    records = csv_exports.parse_files(
        deliveries.open_exports(draft, csv_dir or data_dir, unpack)
    )
    dictionary = read_skill_dictionary(spark, data_dir)
    report = materialize(
        charts.build_report_sections(records.filter("reason IS NULL"), dictionary)
    )
    chart_name = F.substring_index("section", ":", 1)
    draft.write_apart(
        report, chart_name, dict.fromkeys(charts.REPORT_CHARTS, report.columns)
    )
    draft.commit()
    return report


def posting_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Denormalise the stored tables into a spreadsheet-ready export in ``csv`` and read it back."""
    tables = read_tables(spark, data_dir, "job_posting", "company", "job_skill")
    flat_postings = flatten_postings(*tables, read_skill_dictionary(spark, data_dir))
    draft = Store(spark, output_dir).draft()
    csv_exports.write_export(flat_postings, draft.folder("csv"))
    return csv_exports.read_export(spark, *draft.commit().paths("csv"))
