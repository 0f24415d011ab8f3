"""Personal data in texts: pattern rules, then a skip-chain conditional random field for what they miss.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers exactly.  The field labels every
word of a text that holds a digit or an at sign (others cannot be of these kinds).  Neighbouring words share a
chain potential; words that repeat, or repeat but for their punctuation, and numbers that end in the same digits
however they are written, share a skip potential however far apart they stand.  Loopy belief propagation then settles one consistent label per entity over the whole text,
so a number seen once in full is also found where it is written in another way.  Rule matches are fixed
evidence and are never changed; the field only adds spans outside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.llm.spans import Cover, Span, joined
from closekit.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Documents, at most about this many, on which the field's weights are fitted with the rules' matches as labels.
TRAINING_DOCUMENTS = 20_000

# Texts with more words that may be personal data don't take part in the fit; they are searched like all others.
TRAINING_WORDS = 200

# An added span needs this probability after message passing.
MIN_PROBABILITY = 0.95

MESSAGE_ROUNDS = 10

# Numbers of at least so many digits are the same if so many last ones are, with or without a country code.
NUMBER_DIGITS = 9

# Log odds that two words of one number have the same label.
SAME_NUMBER = 12.0
FEATURE_SLOTS = 1 << 12

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DATA_WORD = re.compile(r"[0-9@][^ \t-\r]*+")
_SPACE = frozenset(" \t\n\x0b\x0c\r")
_EDGE = "\"'`()[]{}<>,;:!?."


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, at sign and dotted domain, found from each at sign outwards in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", end if domain else at + 1)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """The four kinds' matches, by kind and start; leftmost and non-overlapping within a kind."""
    found = [("email", *s) for s in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) >= 16 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def passes_checks(word: str) -> bool | None:
    """Whether a long number has a valid check digit, or a dotted one fits an address; None for other words."""
    if word.isascii() and word.isdigit() and 16 <= len(word) <= 19:
        return passes_luhn(word)
    parts = word.split(".")
    if len(parts) == 4 and all(p.isascii() and p.isdigit() for p in parts):
        return all(len(p) <= 3 and int(p) <= 255 for p in parts)
    return None


class Field:
    """The words of one text that can hold personal data, with their links: the graph of the random field."""

    def __init__(self, text: str, known: list[Span]):
        self.places: list[tuple[int, int]] = []
        self.features: list[list[int]] = []
        self.labels: list[int] = []
        self.links: list[tuple[int, int, int]] = []
        cover, last_seen, before = Cover(known), {}, -1
        for m in _DATA_WORD.finditer(text):
            start, end = m.span()
            while start > before and start > 0 and text[start - 1] not in _SPACE:
                start -= 1
            gap, before = text[before:start] if before >= 0 else None, end
            word = text[start:end]
            start += len(word) - len(word.lstrip(_EDGE))
            end = start + len(word.strip(_EDGE))
            if start >= end:
                continue
            span, node = cover.first(start, end), len(self.places)
            self.places.append((start, end))
            self.labels.append(KINDS.index(span[0]) + 1 if span else 0)
            self.features.append(self._features(word, gap))
            if node and gap is not None and len(gap) <= 2:
                self.links.append((node - 1, node, 0))
            form = re.sub(r"[^0-9a-z@]", "", word.lower())
            if form in last_seen and len(form) >= 6:
                self.links.append((last_seen[form], node, 1))
            last_seen[form] = node
        self._link_numbers(text)

    def _link_numbers(self, text: str) -> None:
        """Link numbers with the same last digits, whatever separators and words they are written in.

        Words that follow each other closely make one number.  Each of its words is linked to the first word of the
        number seen before, so a kind known for one way of writing holds for the others.
        """
        runs: list[list[int]] = []
        for node, (start, end) in enumerate(self.places):
            if not any(map(str.isdigit, text[start:end])) or "@" in text[start:end]:
                continue
            close = runs and runs[-1][-1] == node - 1 and start - self.places[node - 1][1] <= 2
            if close and not set(text[self.places[node - 1][1]:start]) & set(",;\n"):
                runs[-1].append(node)
            else:
                runs.append([node])
        seen: dict[str, int] = {}
        for run in runs:
            digits = "".join(filter(str.isdigit, text[self.places[run[0]][0]:self.places[run[-1]][1]]))
            if len(digits) >= NUMBER_DIGITS:
                first = seen.setdefault(digits[-NUMBER_DIGITS:], run[0])
                self.links += [(first, node, 2) for node in run if node != first]

    @staticmethod
    def _features(word: str, gap: str | None) -> list[int]:
        core = word.strip(_EDGE)[:64]
        exact = re.sub("[0-9]", "9", re.sub("[^\\W0-9_]+", "a", core))
        shape = re.sub("9+", "9", exact)
        joint = gap is not None and len(gap) <= 2
        checked = passes_checks(core)
        names = (f"exact {exact} {checked}", f"shape {shape} {checked}", f"digits {min(20, sum(map(str.isdigit, core)))}",
                 f"wrapped {word[0]} {shape} {checked}", f"joint {joint} {exact} {checked}", "any")
        return [crc32(n.encode()) % FEATURE_SLOTS for n in names]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_weights(features: np.ndarray, labels: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piecewise training: logistic weights for single words, association of label pairs for neighbours and repeats.

    Words of one number get the fixed potential SAME_NUMBER.

    Without any labelled word all weights are zero and the field adds nothing.
    """
    k = len(KINDS) + 1
    weights, pairs = np.zeros((FEATURE_SLOTS, k)), np.zeros((3, k, k))
    pairs[2] = np.eye(k) * SAME_NUMBER
    if not labels.any():
        return weights, pairs
    target = np.eye(k)[labels]
    for _ in range(150):
        score = weights[features].sum(axis=1)
        error = target - np.exp(score - _log_sum(score, 1)[:, None])
        step = np.zeros_like(weights)
        for column in features.T:
            np.add.at(step, column, error)
        seen = np.maximum(1, np.bincount(features.ravel(), minlength=FEATURE_SLOTS))[:, None]
        weights += step / seen - 1e-3 * weights
    share = target.mean(axis=0) + 1e-3
    for kind in range(2):
        a, b = labels[links[links[:, 2] == kind][:, :2]].reshape(-1, 2).T
        count = np.zeros((k, k))
        np.add.at(count, (a, b), 1)
        count = count + count.T + np.outer(share, share) + np.diag(share) * kind
        pairs[kind] = np.clip(np.log(count / count.sum()) - np.log(np.outer(share, share) / share.sum() ** 2), -3, 3)
    return weights, pairs


def infer(unary: np.ndarray, links: np.ndarray, pairs: np.ndarray, rounds: int = MESSAGE_ROUNDS) -> np.ndarray:
    """Label probabilities of each word after loopy sum-product message passing over all links at once."""
    n = len(links)
    source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    table = np.concatenate([pairs[links[:, 2]], pairs[links[:, 2]].transpose(0, 2, 1)])
    messages, belief = np.zeros((2 * n, unary.shape[1])), unary
    for _ in range(rounds if n else 0):
        outgoing = belief[source] - np.concatenate([messages[n:], messages[:n]])
        new = _log_sum(outgoing[:, :, None] + table, 1)
        messages = 0.5 * messages + 0.5 * (new - _log_sum(new, 1)[:, None])
        belief = unary.copy()
        np.add.at(belief, target, messages)
    return np.exp(belief - _log_sum(belief, 1)[:, None])


def added_spans(field: Field, known: list[Span], weights: np.ndarray, pairs: np.ndarray) -> list[Span]:
    """Spans that the field finds outside the rules' matches; linked neighbours of one kind are joined."""
    if not field.places or all(field.labels):
        return []
    labels = np.array(field.labels)
    unary = weights[np.array(field.features)].sum(axis=1)
    unary[labels > 0] = -30
    unary[labels > 0, labels[labels > 0]] = 0
    chance = infer(unary, np.array(field.links, np.int64).reshape(-1, 3), pairs)
    best, cover, chained = chance.argmax(axis=1), Cover(known), {b for _, b, kind in field.links if not kind}
    found: list[list] = []
    last = -2
    for i in np.flatnonzero((best > 0) & (labels == 0) & (chance.max(axis=1) >= MIN_PROBABILITY)).tolist():
        start, end = field.places[i]
        if cover.first(start, end):
            continue
        if last == i - 1 and i in chained and found[-1][0] == KINDS[best[i] - 1]:
            found[-1][2] = end
        else:
            found.append([KINDS[best[i] - 1], start, end])
        last = i
    return [tuple(s) for s in found]


def fit_on(documents: DataFrame, text: str, limit: int = TRAINING_DOCUMENTS,
           words: int = TRAINING_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Weights fitted on about limit distinct texts, picked by their hash; the rules label their words.

    Texts with more words of data than given are left out of the fit, which bounds what comes to the driver.
    """
    total = max(1, documents.agg(F.approx_count_distinct(F.xxhash64(text))).first()[0])
    share = min(1.0, limit / total)

    def graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = [Field(x, rule_spans(x)) for x in batch.column(0).to_pylist() if x]
            fields = [f for f in fields if 0 < len(f.places) <= words]
            yield pa.RecordBatch.from_arrays(
                [pa.array([[s for w in f.features for s in w] for f in fields], pa.list_(pa.int32())),
                 pa.array([f.labels for f in fields], pa.list_(pa.int32())),
                 pa.array([[x for link in f.links for x in link] for f in fields], pa.list_(pa.int32()))],
                ["features", "labels", "links"])

    # The share is taken of the whole range of 64-bit hashes, so it never rounds to nothing.
    picked = documents.where(F.xxhash64(text, F.lit("fit")) <= min(2**63 - 1, int(share * 2**64) - 2**63))
    rows = picked.select(text).distinct().mapInArrow(graphs, "features array<int>, labels array<int>, links array<int>").collect()
    features, labels, links, n = [], [], [], 0
    # Sorted, so that the weights don't depend on the order in which rows arrive.
    for r in sorted(rows):
        features += r["features"]
        labels += r["labels"]
        links += [(a + n, b + n, kind) for a, b, kind in zip(*[iter(r["links"])] * 3)]
        n = len(labels)
    return fit_weights(np.array(features, np.int64).reshape(n, len(features) // max(1, n)), np.array(labels, np.int64),
                       np.array(links, np.int64).reshape(-1, 3))


def find_personal_data(documents: DataFrame, text: str = "text", training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Find personal data in every whole text.

    Returns (row, found): row holds all columns of documents, so no name can clash; found has counts (rule
    matches by kind, in the order of KINDS), base (the rule matches) and spans (these and the added ones), both
    as kind:start:end by kind and start, in code points.  Null texts count as empty; they have no spans.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_on(documents, text, training_documents))

    @F.arrow_udf("struct<counts array<bigint>, base string, spans string>")
    def scan(texts: pa.Array) -> pa.Array:
        counts, base, spans = [], [], []
        for x in texts.to_pylist():
            known = rule_spans(x) if x else []
            extra = added_spans(Field(x, known), known, *model.value) if x else []
            counts.append([sum(s[0] == k for s in known) for k in KINDS])
            base.append(joined(known))
            spans.append(joined(sorted(known + extra, key=lambda s: (KINDS.index(s[0]), s[1]))))
        return pa.StructArray.from_arrays([pa.array(counts, pa.list_(pa.int64())), pa.array(base, pa.string()),
                                           pa.array(spans, pa.string())], ["counts", "base", "spans"])

    return documents.select(F.struct("*").alias("row"), scan(text).alias("found"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: rule matches by kind, their digest, and all spans of personal data."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", *[F.col("found.counts")[i].alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2("found.base", 256).alias("base_sha256"), "found.spans")
