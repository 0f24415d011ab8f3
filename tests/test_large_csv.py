"""One large CSV file read in small blocks, against Python's own reader."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile

import pytest

from closekit.sources.files import read_ledger_csv
from closekit.sources.large_csv import read_large_csv
from closekit.sources.workbook import MissingColumns


@pytest.fixture
def small_blocks(spark):
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.set(name, "700b")
    yield
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.unset(name)


def written(scratch, text, encoding="utf-8"):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "one.csv")
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_whole_wherever_blocks_end(spark, scratch, small_blocks, line_end):
    rnd = random.Random(4)
    parts = ["a", "é漢", ",", '"', "\n", "\r\n", " ", '""', "x,y", "\\", "1", "\n\n"]
    rows = [["".join(rnd.choices(parts, k=rnd.randint(0, 9))) for _ in range(3)] for _ in range(400)]
    # Some records reach over several blocks.
    rows += [["long", "line\n" * 600, '"\n,' * 500], ["", "", "last\n"]]
    rnd.shuffle(rows)
    out = io.StringIO()
    csv.writer(out, lineterminator=line_end).writerows([["b", "unused", "a"], *rows])
    table = read_large_csv(spark, written(scratch, out.getvalue(), "utf-8-sig"), ["a", "b"])
    assert sorted(tuple(r) for r in table.collect()) == sorted((a, b) for b, _, a in rows)


def test_missing_column_and_empty_file(spark, scratch):
    with pytest.raises(MissingColumns, match="memo"):
        read_ledger_csv(spark, written(scratch, "line_id,document_no,posting_date,cost_center,account_name,amount_vnd,extracted_at\n"))
    with pytest.raises(MissingColumns):
        read_large_csv(spark, written(scratch, ""), ["a"])
    assert read_large_csv(spark, written(scratch, "a,b\n"), ["b"]).collect() == []
