"""Two ways to part UTF-8 texts into lower-cased words, shared by the text operators."""

from __future__ import annotations

# Every byte but digits, letters and those of non-ASCII characters becomes a space; A-Z become a-z.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def space_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; null has none."""
    return text.lower().split() if text else []


def letter_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased; null has none."""
    return text.translate(_LETTERS).split() if text else []
