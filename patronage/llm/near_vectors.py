"""Link near-equal vectors by counting collisions on random lines.

Within a block, vectors are sorted along many random lines; each looks through a
window around its own place on every line and counts how often it meets another.
Pairs met often enough are compared exactly. Blocks join vectors that lie on the
same side of a few random planes, and several such divisions make up for pairs
that a plane separates. Their number follows from the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.components import connected, link_groups

LINES = 12
BLOCK_ROWS = 1024


def divisions(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Planes in each division and number of divisions for so many vectors.

    A pair at the given cosine shares a block in some division with probability
    `recall`; a nearer pair does so more often.
    """
    planes = max(0, math.ceil(math.log2(max(1, rows) / BLOCK_ROWS)))
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, 1 if together >= recall else math.ceil(math.log(1 - recall) / math.log(1 - together))


def window(cosine: float, recall: float) -> tuple[float, int]:
    """Half the width of a window, and the collisions that a pair at the given cosine reaches."""
    spread = math.sqrt(2 - 2 * cosine)
    met = math.erf(2 / math.sqrt(2))  # a window of two standard deviations to each side
    chance = [math.comb(LINES, k) * met**k * (1 - met) ** (LINES - k) for k in range(LINES + 1)]
    return 2 * spread, max(k for k in range(LINES + 1) if sum(chance[k:]) >= recall)


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.95,
    recall: float = 0.995,
) -> DataFrame:
    """Each vector's number of links and the group it is linked into.

    Two vectors link when their cosine in double precision is at least `cosine`.
    Returns `id_col`, n_links (other rows linked directly), component_id (the
    smallest identifier reachable by links) and kept (whether that is the row's own).

    Vectors that are null, zero, or hold a null or non-finite component link with
    nothing, and so do vectors of different lengths. Equal vectors always link; one of
    them is compared for all. Rows without an identifier link with nothing. An empty
    table gives no rows. No pair below `cosine` is linked, and of the pairs at
    exactly `cosine` the share `recall` is expected to be found, of nearer ones more.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull()
    rows = rows.select("id", F.when(usable, F.col("v")).alias("v"))
    distinct = (
        rows.where("v is not null").groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    ).checkpoint()
    planes, times = divisions(distinct.count(), cosine, recall)
    half, least = window(cosine, 1 - (1 - recall) / 10)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v")
            sizes = np.diff(v.offsets.to_numpy())
            flat, first = v.flatten().to_numpy(), np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                unit = flat[first[own][:, None] + np.arange(size)]
                unit = unit / np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                sides = unit @ np.random.default_rng(size).normal(size=(size, times * planes)) > 0
                cell = sides.reshape(len(own), times, planes) @ (1 << np.arange(planes, dtype=np.int64))
                cells = pa.array([c.tobytes() for c in cell], pa.binary())
                units = pa.array([u.tobytes() for u in unit], pa.binary())
                for t in range(times):
                    group = (cell[:, t] * times + t) * 65_521 + size
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group), batch.column("id").take(pa.array(own)), batch.column("copies").take(pa.array(own)),
                         pa.array(np.full(len(own), t, np.int64)), cells, units],
                        ["group", "id", "copies", "division", "cells", "unit"],
                    )

    def compare(table: pa.Table, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        unit = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(len(block), -1)
        cells = np.frombuffer(b"".join(table["cells"].to_pylist()), np.int64).reshape(len(block), -1)
        division, two = table["division"][0].as_py(), block.any()
        lines = unit @ np.random.default_rng(unit.shape[1] + 1).normal(size=(unit.shape[1], LINES))
        place, low, high = (np.empty((LINES, len(block)), np.int32) for _ in range(3))
        for k, line in enumerate(lines.T):
            order = np.argsort(line)
            place[k, order] = np.arange(len(order))
            low[k] = np.searchsorted(line[order], line - half)
            high[k] = np.searchsorted(line[order], line + half, side="right")
        for a in range(0, len(block), 256):
            query = slice(a, a + 256)
            met = np.zeros((len(block[query]), len(block)), np.int8)
            for k in range(LINES):
                met += (place[k] >= low[k, query, None]) & (place[k] < high[k, query, None])
            left, right = np.nonzero(met >= least)
            left += a
            ahead = (left < right) & ((block[left] != block[right]) | (not two))
            left, right = left[ahead], right[ahead]
            for c in range(0, len(left), 1 << 16):
                i, j = left[c : c + (1 << 16)], right[c : c + (1 << 16)]
                near = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
                i, j = i[near], j[near]
                # A pair counts in the first division that joins it.
                new = ~(cells[i, :division] == cells[j, :division]).any(axis=1)
                yield i[new], j[new]

    cells = distinct.mapInArrow(
        divide, "group long, id long, copies long, division long, cells binary, unit binary"
    )
    found = link_groups(cells, compare, BLOCK_ROWS, weight="copies").checkpoint()
    classes = (
        distinct.withColumnRenamed("id", "first_id")
        .join(found.groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("others")), "first_id", "left")
        .join(connected(found, "id", "root").withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "v",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    return rows.join(classes, "v", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(False)).alias("kept"),
    )
