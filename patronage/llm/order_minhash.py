"""Fingerprints of texts that tell apart what was edited or moved: order min-hash.

A text is its runs of eight characters, each numbered by how often the text held it
before. Every one of 64 random orders picks the two least runs; the fingerprint keeps a
hash of the two in the order in which they stand in the text. Texts that share few runs,
or the same ones in another order, therefore agree in few places of their fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 8  # characters; a power of two
PLACES = 64
DIGITS = 4  # hexadecimal digits of the fingerprint a place
_ORDERS = np.random.default_rng(1).integers(0, 1 << 32, (PLACES, 1), np.uint32) | np.uint32(1)
_ROWS = np.arange(PLACES)
_SLICE = 4_096
_TOGETHER = 1 << 19
_BASES = [np.uint32(pow(0x9E3779B1, 1 << k, 1 << 32)) for k in range(RUN.bit_length())]
_WIDE = np.uint64(32)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 32-bit values so that every bit depends on every input bit."""
    values = values ^ (values >> np.uint32(16))
    values *= np.uint32(0x7FEB352D)
    values ^= values >> np.uint32(15)
    values *= np.uint32(0x846CA68B)
    values ^= values >> np.uint32(16)
    return values


def _runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every numbered run, the place where it starts, and a hash of the run alone.

    Also the number of the first run of each text. A text of fewer characters than a run is
    filled up; an empty text has no run.
    """
    filled = [t.ljust(RUN, "\0") if t else "" for t in texts]
    hashes = np.frombuffer("".join(filled).encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
    begins = np.concatenate([[0], np.cumsum([len(t) for t in filled], dtype=np.int64)])
    for k in range(RUN.bit_length() - 1):
        hashes = hashes[: -(1 << k)] * _BASES[k] + hashes[1 << k :]
    # Equal runs of a text become neighbours, in text order.
    ordered = _mix(hashes).astype(np.uint64)
    ordered <<= _WIDE
    ordered |= np.arange(len(hashes), dtype=np.uint64)
    parts = [ordered[a : b - RUN + 1] for a, b in zip(begins[:-1], begins[1:], strict=True) if a < b]
    for part in parts:
        part.sort()
    firsts = np.concatenate([[0], np.cumsum(np.maximum(np.diff(begins) - RUN + 1, 0))])
    ordered = np.concatenate([ordered[:0], *parts])
    run = (ordered >> _WIDE).astype(np.uint32)
    again = run[1:] == run[:-1]
    again[firsts[(firsts > 0) & (firsts < len(run))] - 1] = False
    repeats = np.flatnonzero(again) + 1
    # How many repeats stand in a row up to each.
    place = np.arange(len(repeats))
    number = place - np.maximum.accumulate(np.where(np.diff(repeats, prepend=-1) > 1, place, 0)) + 1
    numbered = run.copy()
    numbered[repeats] = _mix(run[repeats] + number.astype(np.uint32) * _BASES[0])
    return numbered, ordered.astype(np.uint32), run, firsts


def _least(numbered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each order the two least runs of a text; the same one twice when there is one."""
    least, at = [], []
    for start in range(0, len(numbered), _SLICE):
        part = values[:, : len(numbered) - start]
        np.multiply(numbered[start : start + _SLICE], _ORDERS, out=part)
        for _ in range(2):
            best = part.argmin(axis=1)
            at.append(start + best)
            least.append(part[_ROWS, best])
            part[_ROWS, best] = 0xFFFFFFFF
    if len(at) == 2:
        return np.array(at)
    chosen = np.argsort(np.array(least), axis=0, kind="stable")[:2]
    return np.array(at)[chosen, _ROWS]


def fingerprints(texts: list[str | None]) -> list[str]:
    """The order min-hash of each text in hexadecimal digits; a null counts as empty."""
    if not any(texts):
        return ["0" * PLACES * DIGITS] * len(texts)
    numbered, places, runs, firsts = _runs([t or "" for t in texts])
    values = np.empty((PLACES, _SLICE), np.uint32)
    found = np.zeros((2, len(texts), PLACES), np.int64)
    for k, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
        if a < b:
            found[:, k] = _least(numbered[a:b], values) + a
    one, other = np.where(places[found[0]] <= places[found[1]], found, found[::-1])
    total = _mix(_mix(runs[one]) + runs[other]) >> np.uint32(32 - 4 * DIGITS)
    total[firsts[:-1] == firsts[1:]] = 0
    digits = total.astype(">u2").tobytes().hex()
    return [digits[i : i + PLACES * DIGITS] for i in range(0, len(digits), PLACES * DIGITS)]


def _by_size(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts in lists of about half a million characters, or of one longer text."""
    part, size = [], 0
    for text in (t.as_py() for t in column):
        if size + len(text or "") > _TOGETHER and part:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    yield part


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column by a column of its fingerprints; `columns` maps old names to new.

    Rows keep their other columns and their order. Equal texts have equal fingerprints, and
    nulls count as empty texts. A text is held in memory whole, with about 50 bytes for each
    of its characters. An empty table gives no rows.
    """
    kept = [f for f in texts.schema.fields if f.name not in columns]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([f for part in _by_size(batch.column(c)) for f in fingerprints(part)], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in kept], *made], [*[f.name for f in kept], *columns.values()])

    schema = texts.select(*[f.name for f in kept], *[F.lit("").alias(c) for c in columns.values()]).schema
    return texts.mapInArrow(add, schema)


def likeness(one: Column, other: Column) -> Column:
    """The share of places in which two fingerprints agree, from 0 to 1."""
    starts = F.sequence(F.lit(1), F.lit(PLACES * DIGITS), F.lit(DIGITS))
    same = F.filter(starts, lambda i: F.substr(one, i, F.lit(DIGITS)) == F.substr(other, i, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(PLACES))
