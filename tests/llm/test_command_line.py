"""Tests for the training-data query CLI."""

from jobtide.llm.__main__ import main
from tests.support import read_table_rows


def test_writes_result_as_parquet(spark, small_data_dir, tmp_path):
    main(
        [
            "page_main_text",
            "--input",
            small_data_dir,
            "--output",
            f"{tmp_path}/texts.parquet",
        ]
    )
    assert len(read_table_rows(tmp_path, "texts")) == len(
        read_table_rows(small_data_dir, "pages")
    )
