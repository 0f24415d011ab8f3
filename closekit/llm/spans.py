"""Marked stretches of text as (kind, start, end): code points, end exclusive."""

from __future__ import annotations

from bisect import bisect_left

Span = tuple[str, int, int]


def joined(spans: list[Span]) -> str:
    """kind:start:end of each span, comma-joined in the given order."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


class Cover:
    """Answers which spans overlap a stretch; spans may overlap each other."""

    def __init__(self, spans: list[Span]):
        self.spans = sorted(spans, key=lambda s: s[1])
        self.starts = [s[1] for s in self.spans]
        self.reach = []
        for s in self.spans:
            self.reach.append(max(s[2], self.reach[-1] if self.reach else 0))

    def first(self, start: int, end: int) -> Span | None:
        """A span overlapping start to end, or None."""
        i = bisect_left(self.starts, end) - 1
        while i >= 0 and self.reach[i] > start:
            if self.spans[i][2] > start:
                return self.spans[i]
            i -= 1
        return None
