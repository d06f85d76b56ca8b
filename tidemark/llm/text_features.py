"""Binary features of texts: hashed words and binned statistics of their structure."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidemark.llm.columns import text_bytes
from tidemark.llm.words import ALPHANUMERIC, words_of

#: Each statistic falls into one of so many bins.
BINS = 16
_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "line": b"\n", "space": b" \t\r\v\f"}
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_FEW = b".,;:'\"-?()"
_KIND = bytearray(256)
for _i, _chars in enumerate([*_KINDS.values(), _MARKS, bytes(b for b in _MARKS if b not in _FEW)], 1):
    for _c in _chars:
        _KIND[_c] = _i
_N_KINDS = max(_KIND) + 1
#: upper-case, digits, lines, spaces, common marks, rare marks (all per byte), distinct words,
#: most frequent word (per word), bytes per word, words, characters, and metadata
N_STATISTICS = 11


def n_features(bits: int, n_metadata: int = 0) -> int:
    return (1 << bits) + 1 + (N_STATISTICS + n_metadata) * BINS


def _bin(share: np.ndarray) -> np.ndarray:
    """Bins of equal ratio for shares: 0, then from 1/2048 upward."""
    return np.clip(np.ceil(np.log2(np.maximum(share, 1e-9)) * 1.25 + BINS - 1), 0, BINS - 1).astype(np.int64)


def features_of(
    column: pa.Array, bits: int, structure: bool = False, metadata: tuple[pa.Array, ...] = (), stems: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, and how many each text has (at least one).

    A text has the hashed bucket of each distinct word and one constant
    feature. ``stems`` adds the first so many bytes of each longer word, which
    inflected and compound forms of a word share. With ``structure`` it also has one bin of each statistic and of
    each ``metadata`` number; a null number has no bin.
    """
    data, offsets = text_bytes(column)
    words = words_of(data, offsets, ALPHANUMERIC)
    rows, counts = len(column), words.counts
    row = np.repeat(np.arange(rows), counts)
    width = n_features(bits, len(metadata))
    keys, repeats = np.unique(
        row * width + (words.hashes >> np.uint64(64 - bits)).astype(np.int64), return_counts=True
    )
    found = [keys, np.arange(rows) * width + (1 << bits)]
    for n in stems:
        long = np.flatnonzero(words.end - words.start > n)
        found.append(np.unique(row[long] * width + (words.stems(data, long, n) >> np.uint64(64 - bits)).astype(np.int64)))
    if structure:
        size = np.maximum(np.diff(offsets), 1)
        kinds = np.frombuffer(data.tobytes().translate(bytes(_KIND)), np.uint8)
        at = np.repeat(np.arange(rows) * _N_KINDS, np.diff(offsets)) + kinds
        kinds = np.bincount(at, minlength=rows * _N_KINDS).reshape(rows, _N_KINDS)
        n = np.maximum(counts, 1)
        own = keys // width
        most = np.zeros(rows)
        np.maximum.at(most, own, repeats)
        shares = [
            *(kinds[:, 1:] / size[:, None]).T, np.bincount(own, minlength=rows) / n, most / n,
            size / n / 64, counts / 4096, size / 32768,
        ]
        base = np.arange(rows) * width + (1 << bits) + 1
        found += [base + i * BINS + _bin(x) for i, x in enumerate(shares)]
        for i, x in enumerate(metadata, N_STATISTICS):
            x = np.asarray(x.to_numpy(zero_copy_only=False), float)
            there = np.isfinite(x)
            found.append((base + i * BINS)[there] + _bin(x[there] / 32768))
    keys = np.unique(np.concatenate(found))
    return keys % width, np.bincount(keys // width, minlength=rows)
