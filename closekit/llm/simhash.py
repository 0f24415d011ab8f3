"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A covering family of bit masks replaces random bit samples: each of the 64 positions gets a vector of
radius+1 bits, and each non-zero vector v makes one mask of the positions whose vector has an odd inner
product with v.  Up to radius differing positions are radius linear conditions on v, so some non-zero v
meets them all: its mask leaves out every differing bit and the pair shares that table's bucket.  No pair
within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.llm.components import connected_components
from closekit.llm.joins import join_facts
from closekit.plans.workspace import stage_table
from closekit.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Buckets with more fingerprints than this are dealt out again by masks over their open bits.
BUCKET_LIMIT = 2048


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text over its lower-cased word shingles, repeats included.

    Words are parted by ASCII white space and only A-Z are lower-cased.  A text shorter than one shingle
    is hashed whole; null, empty and blank texts give 0.  A bit is set when over half the hashes have it.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1)[: len(words) - size + 1].tolist()
    ends = (ends[size - 1:] - 1).tolist()
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), 1 << 15):
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + (1 << 15)], ends[at:at + (1 << 15)])], np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS):
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(x, shingle_words) for x in texts.cast(pa.binary()).to_pylist()], np.uint64)
        return pa.array(found.view(np.int64), pa.int64())

    return simhash(F.col(text))


def covering_masks(radius: int, positions: list[int] | None = None) -> list[int]:
    """2^(radius+1)-1 bit masks over positions; any two words that differ there in at most radius bits agree under one.

    The non-zero vectors are dealt to the positions in turn, so each mask holds about half of them.
    """
    positions = list(range(BITS)) if positions is None else positions
    vectors = (1 << (radius + 1)) - 1
    return [sum(1 << p for i, p in enumerate(positions) if ((i % vectors + 1) & v).bit_count() & 1)
            for v in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the components of each pair (a, b)."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], low)
        np.minimum.at(new, labels[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def bucket_links(prints: np.ndarray, bucket_end: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within radius bits inside their buckets, at most one per fingerprint.

    Rows lie bucket by bucket; bucket_end is the row after each row's bucket.  Every pair of a bucket is
    compared, one row distance at a time over all buckets together; only a spanning set is returned.
    """
    words = prints.view(np.uint64)
    labels, at, step, pairs, held = np.arange(len(prints)), np.arange(len(prints)), 0, [], 0
    while True:
        step += 1
        at = at[at + step < bucket_end[at]]
        near = at[np.bitwise_count(words[at] ^ words[at + step]) <= radius]
        if len(near):
            pairs.append((near, near + step))
            held += len(near)
        if pairs and (held > 1_000_000 or not len(at)):
            labels = _merge(labels, *(np.concatenate(x) for x in zip(*pairs)))
            pairs, held = [], 0
        if not len(at):
            linked = np.flatnonzero(labels != np.arange(len(prints)))
            return prints[linked], prints[labels[linked]]


def _bucket_pass(members: DataFrame, radius: int, limit: int) -> DataFrame:
    """Links (a, b) inside the buckets of members (t, k, p); the members of larger buckets come back as they are.

    A bucket is a run of equal (t, k) in its sorted partition.  At most limit rows of an unfinished run
    are held, so memory does not depend on the size of a bucket.
    """

    def rows(t=None, k=None, p=None, a=None, b=None) -> pa.RecordBatch:
        n = len(a if p is None else p)
        kinds = {"t": pa.int32(), "k": pa.int64(), "p": pa.int64(), "a": pa.int64(), "b": pa.int64()}
        return pa.RecordBatch.from_arrays(
            [pa.nulls(n, kinds[c]) if x is None else pa.array(x, kinds[c]) for c, x in zip(kinds, (t, k, p, a, b))],
            list(kinds))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        passed_on = None
        for batch in chain(batches, [None]):
            if batch is None:
                t, k, p = held
            else:
                t, k, p = (np.concatenate((x, batch.column(i).to_numpy(zero_copy_only=False)))
                           for i, x in enumerate(held))
            if not len(t):
                continue
            starts = np.concatenate(([0], np.flatnonzero((t[1:] != t[:-1]) | (k[1:] != k[:-1])) + 1))
            sizes = np.diff(np.append(starts, len(t)))
            large = sizes > limit
            large[0] |= (t[0], k[0]) == passed_on
            passed_on = (t[-1], k[-1]) if large[-1] else None
            kept = len(t) if batch is None or large[-1] else starts[-1]
            held = t[kept:], k[kept:], p[kept:]
            of_large = np.repeat(large, sizes)[:kept]
            if of_large.any():
                yield rows(t[:kept][of_large], k[:kept][of_large], p[:kept][of_large])
            ends = np.repeat(np.cumsum(np.where(large, 0, sizes)), sizes)[:kept][~of_large]
            a, b = bucket_links(p[:kept][~of_large], ends, radius)
            if len(a):
                yield rows(a=a, b=b)

    return (members.repartition("t", "k").sortWithinPartitions("t", "k")
            .mapInArrow(links, "t int, k bigint, p bigint, a bigint, b bigint"))


def _members(prints: DataFrame, masks: list[tuple[int, int]]) -> DataFrame:
    """One row (t, k, p) per fingerprint p and mask: table number t and the bits k that the mask keeps."""
    tables = F.array(*[F.struct(F.lit(t).alias("t"), F.col("p").bitwiseAND(F.lit(_signed(m))).alias("k"))
                       for t, m in masks])
    return prints.select("p", F.explode(tables).alias("m")).select("m.t", "m.k", "p")


def near_fingerprints(prints: DataFrame, radius: int = MAX_DISTANCE, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints p differing in at most radius bits, directly or through others.

    Buckets over bucket_limit are dealt out again by a covering family over the bits their mask leaves
    open; with the default radius such a bucket has at most 16 open bits, which bounds it.
    """
    masks = list(enumerate(covering_masks(radius)))
    first = stage_table(_bucket_pass(_members(prints, masks), radius, bucket_limit), "simhash-links")
    links = first.where("a is not null").select("a", "b")
    large = first.where("a is null").select("t", "p")
    finer = F.create_map(*[x for t, m in masks for x in (F.lit(t), F.array(*[
        F.lit(_signed(m | f)) for f in covering_masks(radius, [i for i in range(BITS) if not m >> i & 1])]))])
    again = large.select("t", "p", F.posexplode(finer[F.col("t")]).alias("v", "m")).select(
        (F.col("t") * len(masks) + F.col("v")).cast("int").alias("t"), F.col("p").bitwiseAND(F.col("m")).alias("k"), "p")
    return links.unionByName(_bucket_pass(again, radius, 1 << BITS // 2).select("a", "b"))


def near_duplicate_groups(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """(p, component) for every fingerprint linked to another; component is one fingerprint of its group."""
    links = near_fingerprints(prints.select("p").distinct(), radius)
    return connected_components(links).select(F.col("node").alias("p"), "component")


def simhash_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Give each document its fingerprint and the smallest document id reachable through near fingerprints.

    Returns one row per input row: the id, fingerprint (16 lower-case hex digits) and component_id.
    Null, empty and blank texts share the zero fingerprint and are linked like any other.  Repeated rows
    each come back.  Null ids are passed over when the smallest is sought; a group of null ids only has a
    null component_id.  Other columns are not read, whatever their names.
    """
    prints = stage_table(documents.select(F.col(doc_id).alias("doc_id"), fingerprint_column(text, shingle_words).alias("p")),
                         "simhash")
    smallest = prints.groupBy("p").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("n"))
    groups = near_duplicate_groups(prints, radius)
    named = groups.join(smallest, "p")
    roots = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    linked = named.join(roots, "component").select("p", "component_id")
    group_of = stage_table(smallest.join(linked, "p", "left")
                           .select("p", F.coalesce("component_id", "smallest").alias("component_id"), "n"), "simhash-groups")
    return join_facts(prints, group_of, "p", width=40).select(
        F.col("doc_id").alias(doc_id), F.lower(F.lpad(F.hex("p"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the folder's documents table."""
    return simhash_groups(read_table(spark, folder, "documents"))


def keep_one_of_each_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row left of each near-duplicate group: the one with the smallest id.

    Null ids rank last and repeated rows count as copies.  All columns and names of documents are kept.
    """
    rows = stage_table(documents.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("n"),
        fingerprint_column(text).alias("p")), "simhash-rows")
    ids = rows.select("p", F.col("row")[doc_id].alias("id"), "n")
    groups = near_duplicate_groups(ids)
    # Copies share a fingerprint, so each is reduced to its first row before groups are looked up.
    firsts = ids.groupBy("p").agg(F.min(F.struct(F.col("id").isNull(), "id", "n")).alias("first"))
    kept = (firsts.join(groups, "p", "left")
            .groupBy(F.coalesce("component", "p").alias("component")).agg(F.min("first")["n"].alias("n")))
    return rows.join(kept.select("n"), "n", "left_semi").select("row.*")
