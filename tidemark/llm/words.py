"""Words of UTF-8 text as 64-bit hashes, computed on whole byte arrays.

A word is a run of word bytes; A-Z count as a-z. Every byte of a non-ASCII
character is a word byte, so runs never split a character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np



def _table(separators: bytes) -> bytes:
    """Maps separators to 0, A-Z to a-z, and every other byte to itself."""
    table = bytearray(range(256)).lower()
    table[0] = separators[-1]  # a separator's own code is free, and 0 is taken
    for byte in separators:
        table[byte] = 0
    return bytes(table)


#: Words between white space: tab to carriage return, and space.
BETWEEN_SPACES = _table(b"\t\n\v\f\r ")
#: Words of ASCII digits, ASCII letters and everything beyond ASCII.
ALPHANUMERIC = _table(bytes(b for b in range(128) if not chr(b).isalnum()))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 17
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * _BLOCK), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Hashes of the words of several texts; text ``i`` has ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    #: Where each word starts and ends in the bytes.
    start: np.ndarray
    end: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def fitting(self, k: int) -> np.ndarray:
        """At which words ``k`` consecutive words of one text start."""
        n = max(len(self.hashes) - k + 1, 0)
        inside = np.ones(n + k, bool)
        for i in range(1, k):
            # Texts without words can end before the first word.
            at = self.first[1:] - i
            inside[at[at >= 0]] = False
        return inside[:n]

    def runs(self, k: int) -> np.ndarray:
        """Hashes of ``k`` consecutive words by first word, also where they don't fit in one text."""
        n = max(len(self.hashes) - k + 1, 0)
        h = self.hashes[:n].copy()
        for i in range(1, k):
            h = h * np.uint64(_BASE) + self.hashes[i : i + n]
        return mix(h)

    def stems(self, data: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """Hashes of the first ``n`` bytes of the words ``at``; ``data`` has the bytes of the texts."""
        h = np.full(len(at), n, np.uint64)
        for i in range(n):
            byte = data[self.start[at] + i]
            upper = (byte >= ord("A")) & (byte <= ord("Z"))
            h = h * np.uint64(_BASE) + byte + upper * np.uint64(32)
        return mix(h)


def _blocks(data: np.ndarray):
    """Byte ranges that end after a separator, about ``_BLOCK`` bytes each."""
    lo, n = 0, len(data)
    while lo < n:
        hi = min(lo + _BLOCK, n)
        while hi < n and data[hi - 1]:
            ahead = np.flatnonzero(data[hi : hi + 4096] == 0)
            hi = hi + int(ahead[0]) + 1 if len(ahead) else min(hi + 4096, n)
        yield lo, hi
        lo = hi


def words_of(data: np.ndarray, offsets: np.ndarray, table: bytes) -> Words:
    """Find and hash the words of the texts that lie one after the other in ``data``."""
    data = np.frombuffer(data.tobytes().translate(table), np.uint8)
    hashes, starts, ends = [], [], []
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    for lo, hi in _blocks(data):
        part, cuts = data[lo:hi], cut[lo : hi + 1]
        inside = part != 0
        outside = ~inside
        begins = inside.copy()
        begins[1:] &= outside[:-1] | cuts[1:-1]
        stops = inside.copy()
        stops[:-1] &= outside[1:] | cuts[1:-1]
        b, e = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(part * _powers_of(_BASE, hi - lo), out=sums[1:])
        hashes.append((sums[e] - sums[b]) * _powers_of(_INVERSE, hi - lo)[b])
        starts.append(b + lo)
        ends.append(e + lo)
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    start = np.concatenate(starts)
    return Words(mix(np.concatenate(hashes)), np.searchsorted(start, offsets), start, np.concatenate(ends))
