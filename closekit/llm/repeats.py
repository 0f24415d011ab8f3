"""Removes passages that occur more than once, byte by byte, by prefix doubling spread over Spark.

The question for every place of every text is whether the string of `length` bytes that starts there also starts
anywhere else.  Strings get names: the name of a string is made from the names of its two halves, so names of
8, 16, 32, ... bytes follow from each other at growing offsets.  Both halves lie in the same text, so this part
needs no shuffle.  Spark then compares names across all texts, at growing lengths: a place whose name is unique
is done and leaves, and the others are ranked again by longer strings, until the wanted length is reached.

Places are taken in runs, not one by one.  Each string holds an anchor, its half-length string with the smallest
name; equal strings have equal anchors at the same offset.  Neighbours with one anchor make a run: if no other
run has the anchor, none of its strings is repeated; if all runs with the anchor span the same bytes, all are.
Only runs that differ around a shared anchor, at the ends of repeated passages, are cut into shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.llm.joins import join_facts
from closekit.plans.workspace import stage_table
from closekit.sources.tables import read_table

LENGTH = 400

# Most places of a run in the rounds after the first.  With one place a run is a string and leaves no doubt.
RUN_PLACES = (16, 1)

# Places named at a time, a power of two; bounds memory for long texts.
CHUNK_PLACES = 1 << 16

RUNS = "key binary, anchor int, start int, places int, core bigint, whole binary, copies bigint"
_KINDS = [pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.int64()]


def _paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names for strings from the names of two parts that cover them."""
    x = first * np.uint64(0x9E3779B97F4A7C15)
    x += second
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def string_names(text: bytes, length: int) -> np.ndarray:
    """64-bit names of the strings of length bytes, 8 or more, at every place of text, by prefix doubling."""
    names = np.empty(max(0, len(text) - 7), np.uint64)
    for k in range(min(8, len(names))):
        names[k::8] = np.frombuffer(text, "<u8", count=(len(text) - k) // 8, offset=k)
    names, size = _paired(names, names), 8
    while size < length:
        offset = min(size, length - size)
        names, size = _paired(names[:max(0, len(names) - offset)], names[offset:]), size + offset
    return names


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each width neighbours."""
    blocks = np.append(x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(x) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchored_runs(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, start, places, core) of each run of places whose strings share an anchor.

    anchor is where the shared half-length string starts and core is its name.  Of equal names the first counts.
    """
    half = length // 2
    width = length - half + 1
    for begin in range(0, len(text) - length + 1, CHUNK_PLACES):
        names = string_names(text[begin:begin + CHUNK_PLACES + length - 1], half)
        # The last bits of a name give way to its place, so the smallest tells where it is.
        bits = np.uint64(2 * max(CHUNK_PLACES, length) - 1)
        anchors = _sliding_min(names & ~bits | np.arange(len(names), dtype=np.uint64), width) & bits
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        ends = np.append(starts[1:], len(anchors))
        at = anchors[starts].astype(np.int64)
        yield from zip((at + begin).tolist(), (starts + begin).tolist(), (ends - starts).tolist(),
                       names[at].view(np.int64).tolist())


def shorter_runs(text: bytes, length: int, most: int, anchor: int, start: int, places: int) -> Iterator[tuple[int, int, int, int]]:
    """A run cut into runs of at most so many places, at fixed distances from the anchor, each with its core."""
    first, last = anchor - start, anchor - start - places + 1
    for block in range(last // most, first // most + 1):
        near, far = block * most, block * most + most - 1
        core = xxhash.xxh3_64_intdigest(text[anchor - near:anchor - far + length])
        low = anchor - min(far, first)
        yield anchor, low, anchor - max(near, last) - low + 1, core - (1 << 64) if core >> 63 else core


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _KINDS)],
                                      ["key", "anchor", "start", "places", "core", "whole", "copies"])


def _first_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of all texts (key, text)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                text = text.as_py() or b""
                for anchor, start, places, core in anchored_runs(text, length):
                    whole = xxhash.xxh3_128_digest(text[start:start + places - 1 + length])
                    rows.append((key, anchor, start, places, core, whole, 1))
                    if len(rows) == 50_000:
                        yield _batch(rows)
                        rows = []
            if rows:
                yield _batch(rows)

    return texts.where(F.octet_length("text") >= length).mapInArrow(read, RUNS)


def _next_runs(texts: DataFrame, open_runs: DataFrame, length: int, most: int) -> DataFrame:
    """The open runs, cut into shorter ones."""
    wanted = stage_table(open_runs.groupBy("place.key").agg(
        F.collect_list(F.struct("place.anchor", "place.start", "place.places",
                                F.when(F.col("repeated"), 2).otherwise(1).alias("copies"))).alias("runs"),
        F.max("n").alias("n")),
        "repeat-places")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, runs in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2)):
                text = text.as_py()
                for run in runs.as_py():
                    for anchor, start, places, core in shorter_runs(text, length, most, run["anchor"], run["start"], run["places"]):
                        whole = xxhash.xxh3_128_digest(text[start:start + places - 1 + length])
                        rows.append((key, anchor, start, places, core, whole, run["copies"]))
                if len(rows) >= 50_000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    found = join_facts(texts, wanted, "key", width=F.size("runs") * 32 + 64).select("key", "text", "runs")
    return found.mapInArrow(read, RUNS)


def _repeated_runs(runs: DataFrame, again: bool = False) -> tuple[DataFrame, DataFrame]:
    """Runs of which every string is repeated, and one of each kind of those still open (whole, n, repeated, place).

    again tells that the runs come from an earlier round: copies of a text then give the same run again, which
    counts once, and copies holds how many runs of its kind there were.
    """
    place = F.xxhash64("key", "start")
    repeated = ((F.max("copies") > 1) | (F.min(place) < F.max(place)) if again else F.count("*") > 1).alias("repeated")
    cores = stage_table(runs.groupBy("core").agg(
        F.count("*").alias("n"), repeated, (F.min(F.xxhash64("whole")) < F.max(F.xxhash64("whole"))).alias("open"))
        .where("repeated").drop("repeated"), "repeat-cores")
    shared = stage_table(join_facts(runs, cores, "core", width=32).drop("n"), "repeat-shared")
    kinds = stage_table(shared.where("open").groupBy("whole").agg(
        F.count("*").alias("n"), repeated, F.min(F.struct("key", "anchor", "start", "places")).alias("place")), "repeat-kinds")
    settled = shared.where("not open").select("key", "start", "places")
    copied = join_facts(shared.where("open"), kinds.where("repeated").select("whole", "n"), "whole")
    return settled.unionByName(copied.select("key", "start", "places")), kinds


def _merged(length: int):
    """A column function that joins runs of places into the byte ranges that their strings cover."""

    @F.arrow_udf("array<int>")
    def merged(runs: pa.Array) -> pa.Array:
        found = []
        for own in runs.to_pylist():
            flat: list[int] = []
            for start, places in sorted((r["start"], r["places"]) for r in own):
                end = start + places - 1 + length
                if flat and start <= flat[-1]:
                    flat[-1] = max(flat[-1], end)
                else:
                    flat += [start, end]
            found.append(flat)
        return pa.array(found, pa.list_(pa.int32()))

    return merged


def find_repeats(documents: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Find every byte covered by a string of length bytes that also starts anywhere else, in the same text or another.

    Returns (row, spans): row holds all columns of documents as they are, so no name can clash; spans are the
    covered byte ranges of the UTF-8 text as start, end, start, end, ..., none touching the next, empty if there are
    none.  Strings never reach over the end of a text.  Null, empty and short texts have no spans.  Repeated rows
    count as copies of each other, so all of a long text is covered then.  length is 16 or more.
    """
    if length < 16:
        raise ValueError("length must be 16 bytes or more")
    keyed = documents.select(F.struct("*").alias("row"), F.unhex(F.md5(F.col(text).cast("binary"))).alias("key"))
    texts = keyed.select("key", F.col("row")[text].alias("text"))
    runs = stage_table(_first_runs(texts, length), "repeat-runs")
    covered, kinds = _repeated_runs(runs)
    for most in RUN_PLACES:
        if kinds.isEmpty():
            break
        runs = stage_table(_next_runs(texts, kinds, length, most), "repeat-runs")
        more, kinds = _repeated_runs(runs, again=True)
        covered = covered.unionByName(more)
    spans = stage_table(covered.groupBy("key").agg(
        _merged(length)(F.collect_set(F.struct("start", "places"))).alias("spans"), F.count("*").alias("n")), "repeat-spans")
    found = join_facts(keyed, spans, "key", "left", width=F.size("spans") * 4 + 64)
    return found.select("row", F.coalesce("spans", F.array().cast("array<int>")).alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of text outside the spans, concatenated; null counts as empty."""

    @F.arrow_udf("binary")
    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rest = []
        for whole, cut in zip(texts.cast(pa.binary()), spans.to_pylist()):
            whole = whole.as_py() or b""
            edges = [0, *cut, len(whole)]
            rest.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pa.array(rest, pa.binary())

    return kept(text, spans)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its bytes, how many lie in repeated passages, and a digest of what is left."""
    found = find_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("bigint")
    kept = found.select("row.doc_id", n_bytes.alias("n_bytes"), (F.size("spans") / 2).cast("bigint").alias("n_spans"),
                        without_spans(F.col("row.text"), F.col("spans")).alias("kept"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
