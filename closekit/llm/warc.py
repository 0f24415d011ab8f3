"""WARC archives of web pages: written with repeated payloads as revisits, read back by boundary chains.

The text "WARC/1.0" can stand inside a page, so not every place that looks like a record is one.  Reading cuts
the archives there anyway, in parallel; each piece names the place where the record after it must start.  From
the start of each file these pointers are followed by pointer jumping, which doubles the distance covered in
each round.  Only places on the chain are records; pieces between them are put back into their payload.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closekit.plans.workspace import job_folder, stage_table
from closekit.sources.tables import read_table

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"

# Tells readers that a revisit's payload has the digest of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

# Payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 0

# Bounds the size of an archive file.
RECORDS_PER_FILE = 20_000


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: 40 bits at a time are written in base 32 and put in its alphabet."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_shared_bytes: int = MIN_SHARED_BYTES, captured: datetime | None = None) -> None:
    """Write one record per page below folder, as compressed archive files dated captured, by default now.

    Of pages with equal payloads the one with the smallest id is a response and the others revisit it.  A null
    page has an empty payload; a page without an id is never the one revisited unless its whole group has none.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
                        F.coalesce(html, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload").cast("binary"))).withColumn("size", F.octet_length("payload"))
    # Only digests that occur again are joined; written out, their size tells Spark whether to send them to the pages.
    repeated = stage_table(rows.where(F.col("size") >= min_shared_bytes).groupBy("digest")
                           .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"),
                           "warc-repeated")
    rows = rows.join(repeated, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(GAP))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit(f"{MAGIC}WARC-Date: {date}\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(GAP), block)
    (rows.select(record.alias("value")).write.option("lineSep", GAP).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def cut_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The archives cut at every magic: each piece with a hash of its file's path, its number n, size and order there.

    The text before a file's first magic is a piece too, and empty in a well-formed archive.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("n"), F.octet_length("value").alias("size"), "value")
    return stage_table(pieces, "warc-pieces")


def _field(header: Column, name: str, value: str) -> Column:
    """The group of the pattern value in a header line, or null."""
    found = F.regexp_extract(header, rf"(?:^|\r\n){name}: {value}(?:\r\n|$)", 1)
    return F.when(found != "", found)


def claimed_successors(pieces: DataFrame) -> DataFrame:
    """(file, n, at, next): where each piece's magic stands, and where the next record starts by the piece's own header.

    next is null when the piece has no readable header.
    """
    header = F.substring_index("value", GAP, 1)
    claims = pieces.select("file", "block", "n", "size", (
        F.octet_length(header) + 2 * len(GAP) + _field(header, "Content-Length", r"(\d{1,15})").cast("bigint")).alias("claims"))
    before = Window.partitionBy("file").orderBy("block", "n").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.col("size") + len(MAGIC)).over(before), F.lit(0)) - len(MAGIC)
    return claims.withColumn("at", at).select("file", "n", "at", (F.col("at") + len(MAGIC) + F.col("claims")).alias("next"))


def follow_chains(successors: DataFrame) -> DataFrame:
    """Mark as reached the places on the chain that starts at the beginning of each file.

    Each round adds the targets of all reached places and lets every pointer jump to its target's pointer, so
    a chain of n records takes about log2(n) rounds.
    """
    state = successors.withColumn("reached", F.col("at") == 0)
    before, now = -1, 0
    while before < now:
        hits = state.where("reached").select("file", F.col("next").alias("at"), F.lit(True).alias("hit")).distinct()
        targets = state.select("file", F.col("at").alias("next"), F.col("next").alias("beyond"))
        state = stage_table(
            state.join(hits, ["file", "at"], "left").join(targets, ["file", "next"], "left")
            .select("file", "n", "at", F.col("beyond").alias("next"), (F.col("reached") | F.coalesce("hit", F.lit(False))).alias("reached")),
            "warc-chain")
        before, now = now, state.where("reached").count()
    return state.select("file", "n", "at", "reached")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record: id, record_type, refers_to, digest (as written), payload_bytes and payload.

    A revisit has no payload; its size is the one its HTTP header states.  An empty folder gives no rows.
    """
    pieces = cut_archives(spark, folder)
    places = follow_chains(stage_table(claimed_successors(pieces), "warc-successors"))
    in_order = Window.partitionBy("file").orderBy("at")
    owned = places.withColumn("owner", F.last(F.when(F.col("reached"), F.col("n")), ignorenulls=True).over(in_order))
    follows = F.lead("reached").over(in_order)
    # Pieces that are not one whole record: parts of a payload that holds the magic, and text before the first record.
    apart = stage_table(owned.withColumn("split", ~F.col("reached") | ~F.coalesce(follows, F.lit(True)))
                        .where("split").select("n", "owner"), "warc-apart")
    whole = pieces.join(apart, "n", "left_anti").select("value")
    parts = F.sort_array(F.collect_list(F.struct("n", "value")))["value"]
    stitched = (pieces.join(apart.where("owner is not null"), "n").groupBy("owner")
                .agg(F.array_join(parts, MAGIC).alias("value")).select("value"))

    header = F.substring_index("value", GAP, 1)
    rows = whole.unionByName(stitched).withColumn("header", header)
    start = F.octet_length("header") + len(GAP) + 1
    rows = rows.withColumn("block", F.substring(F.col("value").cast("binary"), start, _field(F.col("header"), "Content-Length", r"(\d+)").cast("int")))
    http = F.substring_index(F.substring("value", F.length("header") + len(GAP) + 1, F.length("value")), GAP, 1)
    rows = rows.withColumn("http", http)
    kind = _field(F.col("header"), "WARC-Type", r"(\w+)")
    payload = F.when(kind == "response", F.substring("block", F.octet_length("http") + len(GAP) + 1, F.octet_length("block")))
    page = r"<urn:page:([^>]*)>"
    return rows.select(
        _field(F.col("header"), "WARC-Record-ID", page).alias("id"), kind.alias("record_type"),
        _field(F.col("header"), "WARC-Refers-To", page).alias("refers_to"),
        _field(F.col("header"), "WARC-Payload-Digest", r"sha1:(\w+)").alias("digest"),
        F.coalesce(F.octet_length(payload), _field(F.col("http"), "Content-Length", r"(\d+)")).cast("bigint").alias("payload_bytes"),
        payload.alias("payload"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the folder's pages to archives in the shared folder, read them back and describe each record.

    The digest of a response is taken from the payload that was read, not from its header.
    """
    pages = read_table(spark, folder, "pages")
    archive = os.path.join(job_folder(spark, "warc"), "archive")
    write_archives(pages, archive)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, archive).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes",
        F.when(F.col("payload").isNotNull(), base32_sha1(F.col("payload"))).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
