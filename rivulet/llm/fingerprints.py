"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first i characters, for every i, is a prefix array modulo
a prime.  Two entries give the hash of any span, so spans are compared in
constant time, and the longest common extension of two places is found by
binary search.  A fingerprint holds the hashes of spans that cover the whole
text.  The characters around a place decide whether a span ends there, so equal
passages are cut alike wherever they stand.  It also keeps a few entries of the
prefix array, at lengths that grow by a constant factor, from the start and
from the end of the text.  From two fingerprints follows how much text their
documents share.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

PRIME = (1 << 31) - 1
BASE = 1_103_515_245
# Lengths at which fingerprints have an entry: all up to 8, then each about 15 % more than the last.
GROWTH = 1.15
# A span ends where the hash of the next WINDOW characters is the least of REACH places on either side.
# So spans have more than REACH characters, and about twice as many on average.
# Text that repeats itself has no such places and is cut by length.
WINDOW = 8
REACH = 16
LONGEST = 255


def _rungs(longest: int = 1 << 31) -> np.ndarray:
    out = list(range(1, 9))
    while out[-1] < longest:
        out.append(int(out[-1] * GROWTH) + 1)
    return np.array(out[:-1], dtype=np.int64)


_RUNGS = _rungs()


def _by_length(here: np.ndarray, start: int, end: int) -> list[int]:
    """Starts of spans of LONGEST characters at most, counted from the first least place, which moves with the text."""
    if end - start <= LONGEST:
        return [start]
    at = start + REACH + int(np.argmin(here[start + REACH:end - REACH]))
    return [start, *range(at - (at - start - 1) // LONGEST * LONGEST, end, LONGEST)]


class PrefixHashes:
    """The prefix array of one text (code points)."""

    def __init__(self, text: str) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(points)
        self.powers = _powers(self.size + 1)
        self.sums = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum(points * self.powers[:-1] % np.uint64(PRIME), out=self.sums[1:])
        self.sums %= np.uint64(PRIME)

    def span(self, start: int, end: int) -> int:
        """The hash of text[start:end], the same wherever the span stands."""
        return int(self.spans(np.array([start]), np.array([end]))[0])

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """``span`` of many places at once."""
        difference = self.sums[ends] + np.uint64(PRIME) - self.sums[starts]
        return difference % np.uint64(PRIME) * _powers(self.size + 1, INVERSE)[starts] % np.uint64(PRIME)

    def cuts(self) -> np.ndarray:
        """Where the text's spans start and end, 0 and its length included."""
        if self.size < WINDOW + 2 * REACH:
            return np.array([0, self.size])
        count = self.size - WINDOW + 1
        difference = self.sums[WINDOW:] + np.uint64(PRIME) - self.sums[:count]
        here = (difference * _powers(count, INVERSE) % np.uint64(PRIME)).astype(np.uint32)
        least, width = here, 1  # the least of the next ``width`` places
        while width < REACH:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        middle = here[REACH:count - REACH]
        inner = np.flatnonzero((middle < least[:len(middle)]) & (middle <= least[REACH + 1:])) + REACH
        cuts = np.concatenate([[0], inner, [self.size]])
        if np.diff(cuts).max() > LONGEST:
            cuts = np.array([c for a, b in pairwise(cuts.tolist()) for c in _by_length(here, a, b)] + [self.size])
        return cuts

    def common_extension(self, at: int, other: PrefixHashes, other_at: int) -> int:
        """How many characters from ``at`` on equal those of ``other`` from ``other_at`` on."""
        low, high = 0, min(self.size - at, other.size - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(at, at + middle) == other.span(other_at, other_at + middle):
                low = middle
            else:
                high = middle - 1
        return low


INVERSE = pow(BASE, -1, PRIME)
_POWERS = {base: np.ones(1, dtype=np.uint64) for base in (BASE, INVERSE)}


def _powers(n: int, base: int = BASE) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo PRIME; the longest array so far is kept."""
    while len(known := _POWERS[base]) < n:
        step = np.uint64(pow(base, len(known), PRIME))
        _POWERS[base] = np.concatenate([known, known * step % np.uint64(PRIME)])
    return known[:n]


def fingerprint(text: str | None) -> bytes:
    """Length (8 bytes), entries from the start, from the end and for the whole text (4 each), hashes (4) and lengths (1) of the spans.

    Null counts as empty.
    """
    text = text or ""
    rungs = _rungs_of(len(text))
    ahead, back = PrefixHashes(text), PrefixHashes(text[::-1])
    cuts = ahead.cuts()
    hashes = np.concatenate([ahead.sums[rungs], back.sums[rungs], ahead.sums[-1:], back.sums[-1:], ahead.spans(cuts[:-1], cuts[1:])])
    return len(text).to_bytes(8, "big") + hashes.astype(">u4").tobytes() + np.diff(cuts).astype(np.uint8).tobytes()


def _rungs_of(size: int) -> np.ndarray:
    return _RUNGS[:np.searchsorted(_RUNGS, size, side="right")]


def _parts(f: bytes) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """A fingerprint's length, entries from the start and from the end, and spans (hash and length in one number)."""
    size = int.from_bytes(f[:8], "big")
    n = len(_rungs_of(size))
    spans = (len(f) - 8 - 4 * (2 * n + 2)) // 5
    hashes = np.frombuffer(f, dtype=">u4", count=2 * n + 2 + spans, offset=8)
    lengths = np.frombuffer(f, dtype=np.uint8, offset=len(f) - spans)
    return size, hashes[:n], hashes[n:2 * n], hashes[2 * n + 2:].astype(np.int64) << 8 | lengths


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Characters up to the last common entry, by binary search: once two prefixes differ, all longer ones do."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[middle - 1] == b[middle - 1]:
            low = middle
        else:
            high = middle - 1
    return int(_RUNGS[low - 1]) if low else 0


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Characters in the spans that two texts share; a repeated span counts as often as both have it."""
    (x, times), (y, others) = (np.unique(s, return_counts=True) for s in (a, b))
    both, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return int(((both & LONGEST) * np.minimum(times[i], others[j])).sum())


def likeness(a: bytes, b: bytes) -> float:
    """The share of the longer text that the other one has too, 0 to 1; 1 for equal texts.

    Counted are the spans that both have, wherever they stand, or the common
    start and end where these cover more.
    """
    if a == b:
        return 1.0
    (n, start, end, spans), (m, other_start, other_end, others) = _parts(a), _parts(b)
    ends = _agreeing(start, other_start) + _agreeing(end, other_end)
    return min(max(ends, _shared(spans, others)), n, m) / max(n, m)


@F.pandas_udf(BinaryType())
def fingerprint_of(texts: pd.Series) -> pd.Series:
    """``fingerprint`` of a text column."""
    return texts.where(texts.notna(), None).map(fingerprint, na_action=None)


@F.pandas_udf(DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """``likeness`` of two fingerprint columns."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)
