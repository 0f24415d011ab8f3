"""Close files: CSV records by header name, periods of commentary files, and the close built from files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from closekit.operators import mapping
from closekit.operators.quality import QualityGateFailed
from closekit.plans import file_close
from closekit.sources.close_files import FileSources, commentary_files, csv_records, ledger_extracts
from closekit.sources.workbook import sheet_rows
from tests.conftest import data_dir
from tests.xlsx import write_xlsx


def _files(spark, contents: dict[str, bytes]):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in contents.items()], "path string, content binary")


def test_csv_columns_are_taken_by_header_name(spark):
    # Made-up extracts: byte-order mark, CRLF line ends, another column order, quoted commas and line breaks.
    files = _files(spark, {
        "a.csv": b'\xef\xbb\xbfx,y\r\n1,"a ""b"", c"\r\n2,"line\r\nbreak"\r\n',
        "b.csv": b"y,extra,x\n,,3\n\n d ,e,4\n",
        "empty.csv": b"x,y\n",
    })
    rows = {(r.path, r.x, r.y) for r in csv_records(files, ["x", "y"]).collect()}
    assert rows == {("a.csv", "1", 'a "b", c'), ("a.csv", "2", "line\r\nbreak"), ("b.csv", "3", ""), ("b.csv", "4", " d ")}


def test_files_are_spread_over_tasks(spark, scratch):
    write_xlsx(f"{scratch}/spread.xlsx", {"S": [["x"], ["1"]]})
    with open(f"{scratch}/spread.xlsx", "rb") as book:
        books = _files(spark, dict.fromkeys(map(str, range(12)), book.read())).coalesce(1)
    extracts = _files(spark, dict.fromkeys(map(str, range(12)), b"x\n1\n")).coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for rows in (csv_records(extracts, ["x"]), sheet_rows(books, {"S": ["x"]})):
            tasks = [r[0] for r in rows.select(F.spark_partition_id()).collect()]
            assert len(tasks) == 12 and len(set(tasks)) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_missing_csv_column_fails(spark):
    with pytest.raises(Exception, match="lacks the columns"):
        csv_records(_files(spark, {"a.csv": b"x,z\n1,2\n"}), ["x", "y"]).collect()


def test_null_tokens_of_extracts_become_null_and_spaces_stay(spark):
    # A made-up ledger line.
    text = (b"line_id,document_no,posting_date,cost_center,account_name,amount_vnd,memo,extracted_at\n"
            b'7,D1,2026-09-01,N/A,Utilities,"1,000","", \n')
    row = ledger_extracts(_files(spark, {"ledger/a.csv": text, "sales/a.csv": b"no ledger"})).first()
    assert (row.line_id, row.cost_center, row.amount_vnd, row.memo, row.extracted_at) == ("7", None, "1,000", None, " ")


def test_commentary_period_comes_from_the_file_name(spark):
    # Made-up commentary.
    files = _files(spark, {"commentary/2026-09_1.txt": " Có 5%\n".encode(), "commentary/draft_2.txt": b"",
                           "commentary/2026-13_3.txt": b"x", "notes/2026-09_4.txt": b"x"})
    assert {(r.path[11:], r.period, r.text) for r in commentary_files(files).collect()} == {
        ("2026-09_1.txt", "2026-09", " Có 5%\n"), ("draft_2.txt", None, ""), ("2026-13_3.txt", None, "x")}


def test_close_from_files_holds_every_ledger_line_and_budget_cell(spark):
    root = data_dir("sf0.001")
    fact = file_close.close_from_files(spark, root)
    sources = FileSources(spark, root)
    lines = sources.gl_lines().drop("line_id", "extracted_at").distinct().count()
    wide = sources.budget_wide()
    counts = {r.scenario: r["count"] for r in fact.groupBy("scenario").count().collect()}
    assert counts == {"Actual": lines, "Budget": wide.count() * (len(wide.columns) - 2)}
    sold = sources.volume_price().agg(F.sum("revenue")).first()[0]
    assert fact.where("scenario = 'Actual' and pnl_group = 'Revenue'").agg(F.sum("amount")).first()[0] == sold


def test_a_line_lost_in_the_build_fails_the_row_count_check(spark, monkeypatch):
    build = mapping.actual_fact_rows
    root = data_dir("sf0.001")
    lost = FileSources(spark, root).gl_lines().where("account_name ilike '%utilities%'").agg(F.min("line_id")).first()[0]
    monkeypatch.setattr(mapping, "actual_fact_rows", lambda lines, lookup: build(lines.where(F.col("line_id") != lost), lookup))
    with pytest.raises(QualityGateFailed, match="actual_row_count"):
        file_close.close_from_files(spark, root)
