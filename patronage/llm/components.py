"""Connected components of a link table, and pairwise work within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.session import checkpointed, shuffles_dropped


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every linked node, component being the smallest node reachable.

    Alternates two steps until nothing changes: hang every node's larger neighbours
    on its smallest one, then its smaller neighbours too. Each step sends a row for
    each link at most, so a node with very many links is never gathered in one task.
    """
    edges = checkpointed(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    )
    seen = None
    while True:
        with shuffles_dropped(edges.sparkSession):
            state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = checkpointed(
            hung.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest)
            .distinct()
        )


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of `size` rows by the given links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


#: Compares the rows of one or two blocks; gets them in order of id, with each row's
#: block (0 or 1), and yields arrays of linked rows. Pairs within a block count only
#: where the table has a single block.
Compare = Callable[[pa.Table, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def link_groups(rows: DataFrame, compare: Compare, block_rows: int = 1024, weight: str | None = None) -> DataFrame:
    """Compare all rows that share a group, without gathering a group in one task.

    `rows` has group, id (whole numbers) and whatever `compare` reads. A group of
    more than `block_rows` rows is cut into blocks, and every two blocks meet in a
    task of their own. Returns (id, root, links): root is an id that the row is
    linked with in that task, directly or not, links how many rows (or how much
    `weight`) it is linked with directly. Rows come once for each task with a link.
    """
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    last = F.floor((F.col("size") - 1) / block_rows).cast("int")
    bins = 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (
        rows.join(sizes, "group")
        .withColumn("last", last)
        .drop("size")
        .withColumn("own", F.pmod(F.xxhash64(F.lit(1), "id"), F.col("last") + 1).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .withColumn("bin", F.pmod(F.xxhash64("group", "low", "high"), F.lit(bins)).cast("int"))
        .drop("other", "last")
    )

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("group", "low", "high", "id")]).combine_chunks()
        keys = np.stack([table[c].to_numpy() for c in ("group", "low", "high")])
        first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        out = []
        for a, b in zip(first, np.append(first[1:], table.num_rows), strict=True):
            part = table.slice(a, b - a)
            two = keys[1, a] != keys[2, a]
            block = (part["own"].to_numpy() == keys[2, a]).astype(int) if two else np.zeros(b - a, int)
            if b - a < 2 or (two and block.min() == block.max()):
                continue
            found = [*compare(part, block)]
            left = np.concatenate([np.zeros(0, int), *(x for x, _ in found)])
            right = np.concatenate([np.zeros(0, int), *(y for _, y in found)])
            if not len(left):
                continue
            weights = part[weight].to_numpy() if weight else np.ones(b - a, np.int64)
            links = np.zeros(b - a, np.int64)
            np.add.at(links, left, weights[right])
            np.add.at(links, right, weights[left])
            ids, roots, linked = part["id"].to_numpy(), local_roots(b - a, left, right), np.flatnonzero(links)
            out.append(pa.table({"id": ids[linked], "root": ids[roots[linked]], "links": links[linked]}))
        none = pa.table({c: pa.array([], pa.int64()) for c in ("id", "root", "links")})
        return pa.concat_tables([none, *out])

    return dealt.groupBy("bin").applyInArrow(work, "id long, root long, links long")
