"""Tests for landing and reading source files."""

import gzip
from pathlib import Path

import pytest
from orderloom.schemas import FILE_LINES
from orderloom.session import session_settings
from orderloom.sources.dataset import read_table
from orderloom.sources.order_files import read_sales_tsv
from tests.samples import make_df, make_raw_line, to_tsv


def delivery(spark, **files):
    rows = [(name, line) for name, lines in files.items() for line in lines]
    return make_df(
        spark, FILE_LINES, [(number, *row) for number, row in enumerate(rows)]
    )


def read_landed_text(root: Path, name: str) -> str:
    return "".join(
        part.read_text("utf-8")
        for part in sorted(root.glob(f"*/lines/copy={name}-*/part-*"))
    )


def test_hidden_and_empty_files_are_landed_and_validated(spark, tmp_path):
    for number, name in enumerate(
        ["a.tsv", "_march.tsv", ".draft [1].tsv", "b[1]*.tsv"]
    ):
        (tmp_path / name).write_text(
            to_tsv([make_raw_line(number), make_raw_line(number + 10)])
        )
    (tmp_path / "empty.tsv").touch()
    files = read_sales_tsv(spark, str(tmp_path))
    assert (
        files.files_refused == 1
        and files.checks.filter("NOT accepted").first().file_name == "empty.tsv"
    )
    assert sorted(
        files.records.filter("record_no = 2").select("row_id", "file_name").collect()
    ) == [
        *(
            ("10", "a.tsv"),
            ("11", "_march.tsv"),
            ("12", ".draft [1].tsv"),
            ("13", "b[1]*.tsv"),
        )
    ]


def test_record_order_is_preserved_across_file_splits(spark, tmp_path):
    text = to_tsv([make_raw_line(number) for number in range(1, 301)])
    (tmp_path / "week 1+2.csv").write_bytes(
        text.replace("\n", "\r\n").encode("utf-8-sig")
    )
    (tmp_path / "packed.tsv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "commas.csv").write_text(text.replace("\t", ","))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        files = read_sales_tsv(spark, str(tmp_path))
    assert files.files_refused == 1
    assert sorted(
        files.records.select("file_name", "record_no", "row_id", "profit").collect()
    ) == [
        (name, number, str(number), "3.25")
        for name in ("packed.tsv.gz", "week 1+2.csv")
        for number in range(1, 301)
    ]
