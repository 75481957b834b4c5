"""Tests for the command-line interface."""

import inspect
from datetime import datetime

import pytest

from jobtide import cli
from jobtide.sources.store import Store


def test_every_job_parameter_has_a_flag(capsys):
    for name, job in cli.JOBS.items():
        with pytest.raises(SystemExit):
            cli.main([name, "--help"])
        usage = capsys.readouterr().out
        parameters = set(inspect.signature(job).parameters)
        for parameter in parameters - {"spark", "data_dir", "output_dir"}:
            assert "--" + parameter.replace("_", "-") in usage


def test_job_output_can_be_read_by_downstream_jobs(
    spark, small_data_dir, tmp_path, capsys
):
    warehouse_dir = str(tmp_path / "warehouse")
    report_dir = str(tmp_path / "report")
    load_args = ["raw_layer_load", "--input", small_data_dir, "--output", warehouse_dir]
    cli.main([*load_args, "--load-time", "2026-06-01T09:00+09:00"])
    assert Store(spark, warehouse_dir).read(
        "job_posting"
    ).first().created_at == datetime(2026, 6, 1)

    cli.main(
        [
            "top_companies",
            "--input",
            warehouse_dir,
            "--output",
            report_dir,
            "--limit",
            "3",
        ]
    )
    assert Store(spark, report_dir).read("top_companies").count() == 3
    assert Store(spark, report_dir).paths("top_companies")[0] in capsys.readouterr().out

    query = "SELECT skill_name FROM mart_skill_demand WHERE skill_rank = 1"
    cli.main(["sql", "--input", warehouse_dir, "--query", query])
    assert "Python" in capsys.readouterr().out


def test_prints_row_count_schema_and_units(spark, small_data_dir, capsys):
    query = """SELECT 12.25 AS share_pct, double(NULL) AS pct, 317 AS posting_count,
        2.5D AS avg_skill_count"""
    cli.main(
        ["sql", "--input", small_data_dir, "--query", query, "--outline", "--units"]
    )
    stdout = capsys.readouterr().out
    assert (
        "rows: 1\ncolumns: share_pct decimal(4,2), pct double, posting_count int,"
        in stdout
    )
    assert "|12.3%|NULL|317건|2.5|" in stdout.replace(" ", "")


def test_sql_report_reads_extra_queries_from_files(spark, small_data_dir, tmp_path):
    query_file = tmp_path / "employers.sql"
    query_file.write_text("SELECT count(*) > 0 AS any FROM company;\n")
    output_dir = str(tmp_path / "out")
    io_args = ["--input", small_data_dir, "--output", output_dir]
    cli.main(["sql_report", *io_args, "--extra-questions", str(query_file)])
    assert Store(spark, output_dir).read("employers").first().any


@pytest.mark.parametrize(
    ("job", "message"),
    [
        ("kpi_row", "has no table job_posting, company"),
        ("export_csv_ingest", "has no CSV files"),
    ],
)
def test_missing_input_exits_with_one_line_error(spark, tmp_path, job, message):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(SystemExit, match=message):
        cli.main([job, "--input", str(tmp_path)])
