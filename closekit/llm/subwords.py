"""Fast subword ids for a tokenizer file of the `tokenizers` library whose words end in a marker.

Ids of a text are the ids of its words, so each distinct word is merged once and remembered as bytes.
Unseen words of plain Latin script are merged many at a time by tiktoken, from the same vocabulary with the end
marker written as a zero byte; all others go to the tokenizer itself.  Both give the same ids.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex

VOCABULARY = "word_bpe_49k.json"

# Words that one Python worker remembers before it starts anew; bounds its memory.
MAX_WORDS = 600_000

_PLAIN = regex.compile(r"[!-~¡-ʯ]+")
_END = "</w>"


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file below tokenizer_dir, or below the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 up."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordIds:
    """Ids of whole texts as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        byte, ranks = _byte_of_character(), {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in special:
                core = bytes(byte[c] for c in token.removesuffix(_END))
                ranks[core + b"\0" * token.endswith(_END)] = rank
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[rank for token, rank in ranks.items() if len(token) > 1 and token[-1] == 0]] = True
        self.merger = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = special
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        plain, other = [], []
        for word in words:
            text = word.decode()
            marked = "<|" in text and any(s in text for s in self.special)
            (plain if _PLAIN.fullmatch(text) and not marked else other).append((word, text))
        pieces = [self.pieces.findall(text.lower()) for _, text in plain]
        ids = np.array(self.merger.encode_ordinary("".join(p + "\0" for ps in pieces for p in ps)), "<u4")
        piece_ends = np.concatenate(([0], np.flatnonzero(self.ends[ids]) + 1)) * 4
        data, at = ids.tobytes(), 0
        for (word, _), ps in zip(plain, pieces):
            self.known[word] = data[piece_ends[at]:piece_ends[at + len(ps)]]
            at += len(ps)
        for (word, _), e in zip(other, self.tokenizer.encode_batch([t for _, t in other], add_special_tokens=False)):
            self.known[word] = np.array(e.ids, "<u4").tobytes()

    def of(self, text: bytes | None) -> bytes:
        """The ids of one UTF-8 text; null has none."""
        words = text.split() if text else []
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        known = self.known
        missing = [w for w in set(words) if w not in known]
        if missing:
            self._learn(missing)
        return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One instance per Python process."""
    return WordIds(path)
