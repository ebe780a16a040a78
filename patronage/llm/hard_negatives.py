"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Rows lie in blocks of bounded size, and every block holds an inverted multi-index: the
first and the second half of the vectors have a codebook each, and a pair of codewords
is a cell. An anchor visits the cells of a block in the order of the highest score that
a row there can have, which the codewords and their radii bound, and stops once no
other cell can change what it has found. All results are therefore exact. Anchors pass
a block as a stream, so memory follows the block and not the number of anchors.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_NUMBERS = 1 << 20  # vector components in a block
CELL_ROWS = 512
SAMPLE_ROWS = 2_048  # rows that a block's codebooks are fitted on
_FOUND = "anchor_id long, place int, id long, score long"


def _codebook(half: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres, the centre of each row, and the largest distance from each centre."""
    sample = half[:: max(1, len(half) // SAMPLE_ROWS)]
    centres = sample[np.linspace(0, len(sample) - 1, words).astype(int)].copy()
    nearest = lambda rows: np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
    for _ in range(4):
        own = nearest(sample)
        for k in np.unique(own):
            centres[k] = sample[own == k].mean(axis=0)
    own = nearest(half)
    radii = np.zeros(words)
    np.maximum.at(radii, own, np.linalg.norm(half - centres[own], axis=1))
    return centres, own, radii


class MultiIndex:
    """The rows of a block, all of one length, by cell."""

    def __init__(self, ids: np.ndarray, labels: list[str], vectors: np.ndarray):
        names, labels = np.unique(np.array(labels, dtype=object), return_inverse=True)
        self.names = {name: k for k, name in enumerate(names)}
        # Doubles hold whole numbers below 2**53, so they give exact scores up to there.
        self.largest = float(np.abs(vectors).max(initial=1)) * max(1, vectors.shape[1])
        values, self.cut = vectors.astype(float), vectors.shape[1] // 2
        words = max(1, round(math.sqrt(len(ids) / CELL_ROWS)))
        self.books, cell = [], 0
        for half in (values[:, : self.cut], values[:, self.cut :]):
            centres, own, radii = _codebook(half, words)
            self.books.append((centres, radii))
            cell = cell * words + own
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.values, self.whole = ids[order], labels[order], values[order], vectors[order]
        starts = np.searchsorted(cell[order], np.arange(words * words + 1))
        self.cells = [slice(a, b) for a, b in zip(starts[:-1], starts[1:], strict=True)]

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[slice, float]]:
        """Cells from the highest bound down, each with the bound of all that follow."""
        bounds = []
        for (centres, radii), half in zip(self.books, (anchor[: self.cut], anchor[self.cut :]), strict=True):
            bound = centres @ half + radii * np.linalg.norm(half)
            order = np.argsort(-bound)
            bounds.append((bound[order].tolist(), order.tolist()))
        (first, one), (second, two) = bounds
        slack = 1e-9 * (abs(first[0]) + abs(second[0]) + abs(first[-1]) + abs(second[-1])) + 1e-6
        heap, words = [(-first[0] - second[0], 0, 0)], len(one)
        while heap:
            _, i, j = heapq.heappop(heap)
            # Every pair is reached once: along the second half, and from its start along the first.
            if j + 1 < words:
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < words:
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = self.cells[one[i] * words + two[j]]
            if cell.start < cell.stop or not heap:
                yield cell, (-heap[0][0] + slack if heap else -math.inf)

    def search(
        self, own_id: int, label: str, anchor: np.ndarray, same: bool, windows: list[tuple[float, float]], count: int
    ) -> list[tuple[int, int, int]]:
        """For each window of scores (lowest, highest), its `count` best rows as (window, id, score)."""
        exact = self.largest * float(np.abs(anchor).max(initial=1)) < 2**53
        query, rows = (anchor.astype(float), self.values) if exact else (anchor, self.whole)
        label, lowest = self.names.get(label, -1), min(low for low, _ in windows)
        scores, ids, seen, due = np.zeros(0, rows.dtype), np.zeros(0, np.int64), [], 1
        best: list[np.ndarray] = []
        for visited, (cell, rest) in enumerate(self.visit(anchor.astype(float)), 1):
            seen.append((cell, rows[cell] @ query))
            if visited < due and rest > -math.inf and rest >= lowest:
                continue
            due = 2 * visited
            fresh = np.concatenate([s for _, s in seen])
            near = np.concatenate([(self.labels[c] == label) == same for c, _ in seen]) & (fresh >= lowest)
            own = np.concatenate([self.ids[c] for c, _ in seen])
            near &= own != own_id
            scores, ids, seen = np.concatenate([scores, fresh[near]]), np.concatenate([ids, own[near]]), []
            order = np.lexsort((ids, -scores))
            scores, ids = scores[order], ids[order]
            best, certain = [], True
            for low, high in windows:
                a, b = np.searchsorted(-scores, -high, side="left"), np.searchsorted(-scores, -low, side="right")
                found = np.arange(a, min(b, a + count))
                best.append(found)
                # Nothing unseen reaches the window, or the last place in it.
                certain &= rest < low or (len(found) == count and rest < scores[found[-1]])
            if certain:
                break
        return [(k, int(ids[i]), int(scores[i])) for k, found in enumerate(best) for i in found]


def _search_blocks(same: bool, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def vectors(batch: pa.RecordBatch) -> list[np.ndarray]:
        column = batch.column("v")
        offsets = column.offsets.to_numpy()
        flat = column.values.to_numpy(zero_copy_only=False)
        return [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, index, last, rows = None, {}, None, []
        for batch in batches:
            out: list[tuple[int, int, int, int]] = []
            columns = [batch.column(c).to_pylist() for c in ("block", "anchor", "id", "label", "low", "high")]
            for at, anchor, own, label, low, high, v in zip(*columns, vectors(batch), strict=True):
                if at != block:
                    block, index, last, rows = at, {}, None, []
                if (anchor, own) == last:
                    continue
                last = (anchor, own)
                if not anchor:
                    rows.append((own, label, v.copy()))
                    continue
                if rows:
                    for size in {len(r[2]) for r in rows}:
                        alike = [r for r in rows if len(r[2]) == size]
                        index[size] = MultiIndex(
                            np.array([r[0] for r in alike]), [r[1] for r in alike], np.array([r[2] for r in alike])
                        )
                    rows = []
                if len(v) in index and low:
                    windows = list(zip(low, high, strict=True))
                    out += [(own, *f) for f in index[len(v)].search(own, label, v, same, windows, count)]
            ids, places, found, scores = zip(*out, strict=True) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(places, pa.int32()), pa.array(found, pa.int64()), pa.array(scores, pa.int64())],
                ["anchor_id", "place", "id", "score"],
            )

    return search


def _best(rows: DataFrame, anchors: DataFrame, blocks: int, same: bool, count: int) -> DataFrame:
    """The `count` best rows of each anchor's windows over all blocks, ranked from 1."""
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    none = F.array().cast("array<double>")
    held = rows.select(block.alias("block"), F.lit(False).alias("anchor"), "id", "label", "v", none.alias("low"), none.alias("high"))
    asked = anchors.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("anchor"), "id", "label", "v", "low", "high"
    )
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return (
        held.unionByName(asked)
        .repartitionById(blocks, "block")
        .sortWithinPartitions("block", "anchor", "id", "label", "v")
        .mapInArrow(_search_blocks(same, count), _FOUND)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count)
    )


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
) -> DataFrame:
    """For each anchor and each of its nearest rows of its own label, the best rows of other labels.

    Components are multiplied by `scale` and rounded down, and a score is the whole inner
    product with the anchor, so equal inputs tie and results never depend on rounding. An
    anchor's positives are the `positives` best other rows of its label. A negative has
    another label and a score of `lowest` to `highest` percent of the positive's. Higher
    scores come first and ties go to the smaller identifier. `anchors` selects the anchors.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Anchors without a positive and positives without a negative give no
    rows. Rows without an identifier, label or vector, or with a null or non-finite
    component, take no part, and vectors of different lengths never meet. Of rows that
    share an identifier the one with the smallest label, then vector, takes part. An
    empty table gives no rows. Other columns are not read. Scores must fit 63 bits.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("string").alias("label"),
        whole.alias("v"),
        F.coalesce(anchors, F.lit(False)).alias("asked"),
    )
    numbers = rows.agg(F.sum(F.size("v"))).first()[0] or 1
    blocks = math.ceil(numbers / BLOCK_NUMBERS)
    asked = rows.where("asked").drop("asked")
    everything = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    near = _best(rows, asked.select("*", everything[0].alias("low"), everything[1].alias("high")), blocks, True, positives)
    near = near.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("near")
    ).checkpoint()
    # The whole scores within the given shares of a positive's score.
    low = F.transform("near", lambda p: F.ceil(p.positive_score * lowest / F.lit(100)).cast("double"))
    high = F.transform("near", lambda p: F.floor(p.positive_score * highest / F.lit(100)).cast("double"))
    windows = asked.join(near.withColumnRenamed("anchor_id", "id"), "id").select("id", "label", "v", low.alias("low"), high.alias("high"))
    pairs = near.select("anchor_id", F.posexplode("near").alias("place", "near")).select("anchor_id", "place", "near.*").drop("rank")
    return (
        _best(rows, windows, blocks, False, negatives)
        .join(pairs, ["anchor_id", "place"])
        .select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        )
    )
