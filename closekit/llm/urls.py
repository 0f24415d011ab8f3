"""URL filters: ordered host and path rules, and for all other URLs a Bloom filter cascade over listed hosts or addresses.

The first filter holds the listed keys.  The keys of the tables that pass it by chance are known in advance, so
the second filter holds them; listed keys that pass the second by chance go to the third, and so on until no
chance hit is left.  A key is listed when it passes an odd number of filters in a row.  As the cascade is built
over every key that is looked up, its answers are exact, and no URL is joined or shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.plans.workspace import stage_table
from closekit.sources.tables import read_table

# Verdict by host and path prefix; a rule also covers the subdomains of its host, and the longest rule wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# A host is put on the list when a part of its name between dots or hyphens is one of these words.
LISTED_WORDS = ("adult", "bets", "casino", "pills")

# A page is garbled when more than this share of its characters are among these signs; prose and markup hold few of them.
GARBLED_SIGNS = "#$%*"
GARBLED_SHARE = 0.05

HASHES = 4
BITS_PER_KEY = 8

# Listed keys in one cascade, about 2 bytes each in every task; longer lists get several, each for its share of the keys.
MAX_LISTED = 50_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty for null and for texts without '://'."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers the host and begins the path, or null; of equal lengths the first in the alphabet."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def _filter(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row with the filter's bits as an array of 64-bit words."""
    spark = keys.sparkSession
    words = (keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("at"))
             .groupBy(F.expr("at div 64").alias("id")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")))
    every = spark.range(bits // 64).join(words, "id", "left").select("id", F.coalesce("bits", F.lit(0)).alias("bits"))
    return every.agg(F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"].alias("words"))


def _passes(key: Column, level: int, bits: int, words: DataFrame) -> Column:
    passed = F.lit(True)
    for at in _positions(key, level, bits):
        word = F.get(words.scalar(), F.floor(at / 64).cast("int"))
        passed = passed & (F.getbit(word, (at % 64).cast("int")) == 1)
    return passed


def bloom_cascade(keys: DataFrame) -> list[tuple[int, DataFrame]]:
    """Filters (number of bits, one-row table of words) for keys (key, listed), which must hold every key looked up.

    Levels end when no key of the other side passes; without listed keys there are none.
    """
    levels: list[tuple[int, DataFrame]] = []
    side = True
    playing = keys
    while n := playing.where(F.col("listed") == side).count():
        bits = 64 * (1 + n * BITS_PER_KEY // 64)
        level = len(levels)
        words = stage_table(_filter(playing.where(F.col("listed") == side), level, bits), "url-filter")
        levels.append((bits, words))
        playing = playing.where((F.col("listed") == side) | _passes(F.col("key"), level, bits, words))
        side = not side
    return levels


def is_listed(key: Column, levels: list[tuple[int, DataFrame]]) -> Column:
    """Whether a key of the cascade's universe is listed: it passes an odd number of levels in a row."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        answer = F.when(_passes(key, level, *levels[level]), answer).otherwise(level % 2 == 1)
    return answer


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", rules: dict[str, str] = RULES,
               max_listed: int = MAX_LISTED, by_address: bool = False) -> DataFrame:
    """Allow or block every URL: by its longest fitting rule, else block it if its host is among the listed keys.

    With by_address=True the listed keys are addresses, a host followed by a path, instead of hosts.

    Returns (row, host, path, rule, verdict); row holds all columns of pages, so no name can clash.  Null and
    malformed URLs have an empty host and path, fit no rule and are looked up like any other.  Nulls and
    repeats in listed do no harm.
    """
    host, path = host_and_path(url)
    parts = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"),
                         (F.concat(host, path) if by_address else host).alias("key"))
    names = listed.select(F.col(listed.columns[0]).alias("key")).where("key is not null").distinct()
    names = stage_table(names.withColumn("listed", F.lit(True)), "url-list")
    shares = 1 + names.count() // max(1, max_listed)
    keys = parts.groupBy("key").agg(F.lit(False).alias("listed")).unionByName(names)
    keys = stage_table(keys.groupBy("key").agg(F.max("listed").alias("listed")), "url-keys")

    share_of = F.pmod(F.xxhash64("key", F.lit("share")), F.lit(shares))
    judged = [parts.where(share_of == share).withColumn(
        "block", is_listed(F.col("key"), bloom_cascade(keys.where(share_of == share)))) for share in range(shares)]
    parts = reduce(DataFrame.unionByName, judged)
    block = F.col("block")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.when(block, "block").otherwise("allow")
    for value in set(rules.values()):
        verdict = F.when(F.col("rule").isin([r for r, v in rules.items() if v == value]), value).otherwise(verdict)
    return parts.withColumn("rule", rule).select("row", "host", "path", "rule", verdict.alias("verdict"))


def hosts_with_words(pages: DataFrame, url: str = "url", words: tuple[str, ...] = LISTED_WORDS) -> DataFrame:
    """The distinct hosts whose name has one of words as a part between dots or hyphens."""
    host, _ = host_and_path(url)
    return pages.select(host.alias("host")).where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words)))).distinct()


def unwanted_addresses(pages: DataFrame, url: str = "url", html: str = "html", words: tuple[str, ...] = LISTED_WORDS,
                       share: float = GARBLED_SHARE) -> DataFrame:
    """The distinct addresses of pages that are garbled, or whose host has one of words in its name.

    Null and empty pages are not garbled.
    """
    host, path = host_and_path(url)
    signs = F.length(html) - F.length(F.translate(html, GARBLED_SIGNS, ""))
    named = F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words)))
    return pages.where(named | F.coalesce(signs > share * F.length(html), F.lit(False))).select(
        F.concat(host, path).alias("address")).distinct()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page of the folder; pages without a rule are blocked if garbled or badly named."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages.select("page_id", "url"), unwanted_addresses(pages), by_address=True).select(
        "row.page_id", "host", "path", "rule", "verdict")
