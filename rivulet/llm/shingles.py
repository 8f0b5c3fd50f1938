"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

Texts are handled as UTF-8 bytes.  A-Z is lower-cased, words are the runs
between ASCII white space, and a shingle is five consecutive words; a text with
fewer words, but at least one, has its whole word sequence as its only shingle.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15  # odd, so powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finisher of splitmix64)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


# One random-looking value per byte, with A-Z given those of a-z.
_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE[65:91] = _BYTE[97:123]


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    have = 1
    while have < n:
        step = np.uint64(pow(base, have, 1 << 64))
        take = min(have, n - have)
        out[have:have + take] = out[:take] * step
        have += take
    return out[:n]


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for every span, from one array of prefix sums."""
    n = len(values)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, n), out=total[1:])
    return (total[ends] - total[starts]) * powers(_INVERSE, n + 1)[starts]


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, hashes): text i has the distinct shingle hashes hashes[offsets[i]:offsets[i + 1]], ascending."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    text_start = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])]).astype(np.int64)
    edge = np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    words = mixed(_spans(_BYTE[data], starts, ends) + (ends - starts).astype(np.uint64))
    first = np.searchsorted(starts, text_start)  # of each text among all words
    counts = np.diff(first)
    n_sh = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    owner = np.repeat(np.arange(len(raw)), n_sh)
    within = np.arange(n_sh.sum()) - np.repeat(np.cumsum(n_sh) - n_sh, n_sh)
    begin = first[:-1][owner] + within
    length = np.minimum(counts, SHINGLE_WORDS)[owner]
    hashes = mixed(_spans(words, begin, begin + length) + length.astype(np.uint64))
    at = np.concatenate([[0], np.cumsum(n_sh)])
    sets = [np.unique(hashes[at[i]:at[i + 1]]) for i in range(len(raw))]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
    return offsets.astype(np.int64), np.concatenate(sets) if sets else hashes
