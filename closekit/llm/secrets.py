"""Secrets in texts: pattern rules, then a token-efficiency test for random strings.

A subword vocabulary spells natural words and names in few tokens and random strings in many, so few
characters per token expose a key that no pattern knows.  Digests of the usual lengths, UUIDs and plain
numbers look as random but are public identifiers, and are left out first.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.llm.spans import Cover, Span, joined
from closekit.sources.tables import read_table

KINDS = ("assign", "access", "hex")
RANDOM = "random"
VOCABULARY = "byte_bpe_50k.tiktoken"

# A string of at least MIN_LENGTH letters or digits with fewer characters per token than this is taken for random.
MIN_CHARS_PER_TOKEN = 2.0
MIN_LENGTH = 16

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}+" % MIN_LENGTH)
_DIGEST = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)")
_DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
_UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")

# How the vocabulary's texts are cut before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("subwords", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def rule_spans(text: str) -> list[Span]:
    """Assigned secrets, access keys and long hexadecimal strings, by start, then kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def is_identifier(string: str) -> bool:
    """Whether a string has the form of a digest, a UUID or a number."""
    return (string.isdigit() or _UUID.fullmatch(string) is not None
            or len(string) in _DIGEST_LENGTHS and _DIGEST.fullmatch(string) is not None)


def random_spans(text: str, known: list[Span], vocabulary: str) -> list[Span]:
    """Strings with letters, with or without digits, outside the known spans that take many tokens for their length."""
    found, cover = [], None
    for m in _STRING.finditer(text):
        string = m[0]
        if not any(c.isalpha() for c in string) or is_identifier(string):
            continue
        cover = cover or Cover(known)
        if not cover.first(*m.span()) and len(string) < MIN_CHARS_PER_TOKEN * len(_encoding(vocabulary).encode_ordinary(string)):
            found.append((RANDOM, *m.span()))
    return found


def all_spans(text: str, vocabulary: str) -> tuple[list[Span], list[Span]]:
    """The rules' spans, and these with the random strings, by start, then kind."""
    known = rule_spans(text)
    extra = random_spans(text, known, vocabulary)
    return known, sorted(known + extra, key=lambda s: (s[1], (*KINDS, RANDOM).index(s[0]))) if extra else known


def masked(text: str, spans: list[Span], by: str = "[secret]") -> str:
    """The text with each stretch covered by spans replaced."""
    parts, end = [], 0
    for _, start, stop in spans:
        if start >= end:
            parts += [text[end:start], by]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file below tokenizer_dir, or below the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def find_secrets(documents: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Find secrets in every whole text.

    Returns (row, found): row holds all columns of documents, so no name can clash; found has counts (rule
    matches by kind, in the order of KINDS), base and spans (kind:start:end by start, in code points), and
    masked, the text with every span replaced.  Null texts count as empty and stay null in masked.
    """
    path = vocabulary_path(tokenizer_dir)

    @F.arrow_udf("struct<counts array<bigint>, base string, spans string, masked string>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for x in texts.to_pylist():
            known, spans = all_spans(x, path) if x else ([], [])
            rows.append(([sum(s[0] == k for s in known) for k in KINDS], joined(known), joined(spans),
                         masked(x, spans) if spans else x))
        counts, base, spans, clean = zip(*rows) if rows else ((), (), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.list_(pa.int64())), pa.array(base, pa.string()), pa.array(spans, pa.string()),
             pa.array(clean, pa.string())], ["counts", "base", "spans", "masked"])

    return documents.select(F.struct("*").alias("row"), scan(text).alias("found"))


def secret_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: rule matches by kind, their digest, and all spans that hold secrets."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", *[F.col("found.counts")[i].alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2("found.base", 256).alias("base_sha256"), "found.spans")
