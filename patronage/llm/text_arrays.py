"""Words of whole Arrow text columns as numpy arrays of 64-bit hashes.

A word is a longest run of characters other than blank, tab, line feed,
vertical tab, form feed and carriage return; A-Z count as a-z. Nulls count as
empty texts. Work goes in slices of about a megabyte that end between words, so
memory follows the number of words and not eight times the bytes of a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BYTE = mix((_LOWER + np.uint64(1)) * _BASE)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(
        np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]))
        for base in (_BASE, inverse)
    )


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset at which each text starts, then the end."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each text the number of its first word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    word = ~_SPACE[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets] = True
    start = word.copy()
    start[1:] &= ~word[:-1] | begins[1:-1]
    end = word.copy()
    end[:-1] &= ~word[1:] | begins[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of values; the spans are in order and do not overlap.

    Values are text bytes, or 64-bit hashes for spans of words. An empty span has hash 0.
    """
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, side="right")))
        first, last = starts[i], ends[j - 1]
        size = SLICE_BYTES if last - first <= SLICE_BYTES else 1 << int(last - first).bit_length()
        power, inverse = _powers(size)
        part = values[first:last]
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum((_BYTE[part] if part.dtype == np.uint8 else part) * power[: last - first], out=total[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((total[e] - total[s]) * inverse[s])
        i = j
    return out


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the number of its first word."""
    data, offsets = utf8(column)
    starts, ends, firsts = word_spans(data, offsets)
    return hash_spans(data, starts, ends), firsts


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` neighbouring words."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = out * _BASE + words[k : k + len(out)]
    return mix(out)


def shingle_sets(column: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct runs of `width` words as sorted hashes.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, firsts = hashed_words(column)
    runs = windows(words, width)
    for first, last in zip(firsts[:-1], firsts[1:], strict=True):
        if last - first >= width:
            yield np.unique(runs[first : last - width + 1])
        else:
            yield windows(words[first:last], last - first) if last > first else words[:0]
