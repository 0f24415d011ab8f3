"""Every operator on nulls, empty and long texts, repeated rows, clashing column names and empty tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from closekit.llm import (
    decontaminate,
    importance,
    licenses,
    ngrams,
    packing,
    pii,
    quality,
    repeats,
    search,
    secrets,
    simhash,
    urls,
    warc,
)

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          "row string, found string, p bigint, n bigint, component string, m string, kept string, label string")
LONG = "lorem ipsum " * 60_000


def rows():
    texts = [(1, "one two three four five"), (1, "one two three four five"), (2, None), (3, ""), (4, " \n\t "), (None, "one two"),
             (5, LONG), (6, "x" * 300_000), (7, "1" * 100_000), (8, "a@" * 20_000), (9, "é ß 漢字 \x00   İ Σς")]
    return [(i, t, None, "s", None, *["clash", "clash", 7, 7, "clash", "clash", "clash", "clash"]) for i, t in texts]


OPERATORS = {
    "simhash": lambda d: simhash.simhash_groups(d),
    "one of each group": lambda d: simhash.keep_one_of_each_group(d),
    "benchmark": lambda d: decontaminate.find_benchmark_passages(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "personal data": lambda d: pii.find_personal_data(d),
    "secrets": lambda d: secrets.find_secrets(d),
    "packing": lambda d: packing.pack(packing.tokenize(d)),
    "model": lambda d: ngrams.score_documents(d, F.col("doc_id") == 1),
    "quality": lambda d: quality.judge_documents(d),
    "licenses": lambda d: licenses.find_licenses(d),
    "importance": lambda d: importance.draw_like_target(d, d),
    "repeats": lambda d: repeats.find_repeats(d),
    "search": lambda d: search.search_documents(d, d, query_id="doc_id"),
    "urls": lambda d: urls.judge_urls(d, urls.hosts_with_words(d, "text"), url="text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back(spark, name):
    documents = spark.createDataFrame(rows(), SCHEMA)
    found = OPERATORS[name](documents).collect()
    if name == "one of each group":
        assert len(found) < len(rows()) and found[0].asDict().keys() == set(documents.columns)
    elif name == "packing":
        assert len({(r.sequence_id, r.offset) for r in found}) == len(found) > len(rows())
    elif name == "search":
        assert {r["rank"] for r in found} == set(range(1, 4)) and None in {r.doc_id for r in found}
    else:
        assert len(found) == len(rows())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_empty_result(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_archives_keep_odd_pages(spark, scratch):
    # Made-up pages: some hold the text that begins a record, one a header of its own.
    inner = "A WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\nWARC/1.0\r\nx"
    pages = [(1, "http://a/x", "plain"), (2, "http://b\r\nContent-Length: 3", inner), (3, None, None), (4, "u", ""),
             (5, "u", "WARC/1.0\r\n"), (6, "u", "é\r\n\r\nü"), (7, "u", "plain")]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(2), f"{scratch}/archive")
    found = {int(r.id): r for r in warc.read_archives(spark, f"{scratch}/archive").collect()}
    assert {i: bytes(r.payload).decode() for i, r in found.items() if r.record_type == "response"} == {
        1: "plain", 2: inner, 3: "", 5: "WARC/1.0\r\n", 6: "é\r\n\r\nü"}
    assert {i: (r.refers_to, r.payload_bytes) for i, r in found.items() if r.record_type == "revisit"} == {4: ("3", 0), 7: ("1", 5)}


def test_archives_of_an_empty_table_repeated_rows_and_clashing_names(spark, scratch):
    schema = "page_id bigint, url string, html string, id string, digest string, size string, first string"
    clash = ["clash"] * 4
    for name, pages in (("none", []), ("twice", [(1, "u", "x", *clash), (1, "u", "x", *clash), (2, "u", "y", *clash)])):
        warc.write_archives(spark.createDataFrame(pages, schema), f"{scratch}/archive-{name}")
        found = warc.read_archives(spark, f"{scratch}/archive-{name}").collect()
        assert sorted((r.id, r.record_type) for r in found) == [(str(p[0]), "response") for p in pages]


def test_records_have_the_mandatory_headers(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{scratch}/archive-headers", captured=datetime(2026, 1, 2, 3, tzinfo=timezone.utc))
    records = [r.value for r in spark.read.option("lineSep", warc.MAGIC).text(f"{scratch}/archive-headers").collect() if r.value]
    assert len(records) == 2
    for record in records:
        headers = dict(line.split(": ", 1) for line in record.split("\r\n\r\n")[0].split("\r\n"))
        assert {"WARC-Type", "WARC-Record-ID", "Content-Length"} <= headers.keys() and headers["WARC-Date"] == "2026-01-02T03:00:00Z"
        assert ("WARC-Profile" in headers) == ("WARC-Refers-To" in headers) == (headers["WARC-Type"] == "revisit")
