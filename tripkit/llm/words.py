"""Words and shingles of whole texts as 64-bit hashes, computed a column at a time.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased.  All six separators
and A-Z are single bytes in UTF-8, so the Arrow buffer of a text column can be
hashed without decoding it or creating a Python object per word.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

_IS_WORD = np.ones(256, dtype=np.uint8)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_IS_ALPHANUMERIC = np.zeros(256, dtype=np.uint8)
_IS_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LONG_WORD = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(n: int, salt: int = 1) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers; another ``salt`` gives others."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 20)) * _STEP)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's first byte (one entry more than
    rows).  Nulls count as empty texts."""
    if column.null_count:
        column = column.fill_null("")
    wide = column.cast(pa.large_string())
    _, offsets, data = wide.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[wide.offset : wide.offset + len(wide) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(wide) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def lowered_bytes(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[raw]


def word_spans(raw: np.ndarray, rows: np.ndarray, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; the end of a row also ends a word.  ``plain`` words
    also end at ASCII punctuation."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = (_IS_ALPHANUMERIC if plain else _IS_WORD)[raw]
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    inner = rows[1:-1]
    joined = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)]
    joined = joined[np.diff(joined, prepend=-1) > 0]
    if len(joined):
        starts = np.insert(starts, np.searchsorted(starts, joined), joined)
        ends = np.insert(ends, np.searchsorted(ends, joined), joined)
    return starts, ends


def hash_words(column: pa.Array, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column in order, and each row's first word
    (one entry more than rows).  ``plain`` words have no ASCII punctuation.  Words are read
    eight bytes at a time."""
    raw, rows = text_bytes(column)
    starts, ends = word_spans(raw, rows, plain)
    padded = np.zeros(len(raw) + 8, dtype=np.uint8)
    np.take(_LOWER, raw, out=padded[: len(raw)])
    eights = np.ndarray(len(raw) + 1, dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64)
    kept_bits = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
    left, at = np.arange(len(starts)), 0
    while len(left):
        part = eights[starts[left] + at] & kept_bits[np.minimum(lengths[left] - at, 8)]
        hashes[left] = mix((hashes[left] ^ part) * _STEP)
        at += 8
        left = left[(lengths[left] > at) & (lengths[left] <= _LONG_WORD)]
    for i in np.flatnonzero(lengths > _LONG_WORD):
        digest = hashlib.blake2b(padded[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, dtype="<u8")[0]
    return hashes, np.searchsorted(starts, rows)


def hash_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``width``-word shingles of each row, sorted within the row, and each
    row's first shingle (one entry more than rows).  A row of fewer words has its whole
    word sequence as its only shingle; a row without words has none."""
    hashes, firsts = hash_words(column)
    counts = np.diff(firsts)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    place = np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes) + np.repeat(firsts[:-1], sizes)
    ends = np.repeat(firsts[1:], sizes)
    padded = np.concatenate((hashes, np.zeros(width, dtype=np.uint64)))
    shingles = np.zeros(len(place), dtype=np.uint64)
    for j in range(width):
        shingles = mix(shingles * _STEP + np.where(place + j < ends, padded[place + j], np.uint64(j)))
    for lo, hi in zip(offsets[:-1], offsets[1:]):
        shingles[lo:hi].sort()
    fresh = np.ones(len(shingles), dtype=bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[offsets[:-1][sizes > 0]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return shingles[fresh], kept[offsets]
