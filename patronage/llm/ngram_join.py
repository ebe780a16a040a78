"""Link documents that share most of their word n-grams.

The overlap of two documents is an entry of the product of the document by n-gram
matrix with its transpose. The product is taken in blocks of documents, leaves out
documents whose sizes alone rule a link out, and runs only within families:
documents that agree in at least one of many short signatures of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm import text_arrays as ta
from patronage.llm.components import connected, link_groups
from patronage.session import checkpointed

#: A signature joins the smallest n-grams of a document under random orders of its own,
#: so signatures agree independently. With 80 signatures of 5, two documents that share
#: three quarters of their n-grams agree in none with a probability of (1 - 0.75**5)**80,
#: about four in ten billion.
SIGNATURES = 80
ORDERS_A_SIGNATURE = 5
ORDERS = SIGNATURES * ORDERS_A_SIGNATURE
_DRAW = np.random.default_rng(7)
_FACTORS = _DRAW.integers(0, 1 << 63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ENTRIES = 1 << 16
_ROWS = 128


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signatures of each set, none of which may be empty."""
    lowest = np.empty((len(sets), ORDERS), np.uint64)
    i = 0
    while i < len(sets):
        j, size = i + 1, len(sets[i])
        while j < len(sets) and size + len(sets[j]) <= _ENTRIES:
            size += len(sets[j])
            j += 1
        entries = np.concatenate(sets[i:j])
        first = np.cumsum([0, *map(len, sets[i : j - 1])])
        for k, factor in enumerate(_FACTORS):
            lowest[i:j, k] = np.minimum.reduceat(entries * factor, first)
        i = j
    out = np.tile(np.arange(1, SIGNATURES + 1, dtype=np.uint64), (len(sets), 1))
    for k in range(ORDERS_A_SIGNATURE):
        out = ta.mix(out * _FACTORS[0] + lowest[:, k::ORDERS_A_SIGNATURE])
    return out


def overlapping(sets: list[np.ndarray], block: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sets whose intersection is at least `percent` of their union.

    With two blocks, only pairs between them.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    first = np.concatenate([[0], np.cumsum(sizes)])
    _, columns = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    block, two = block[order], block.any()
    place = np.full(columns.max() + 1, -1)
    b = 0
    while b < len(order):
        a = b
        b = max(a + 1, min(a + _ROWS, int(np.searchsorted(first, first[a] + 2 * _ENTRIES, side="right")) - 1))
        # Later rows are larger; beyond this size no link is possible.
        end = int(np.searchsorted(sizes * percent, 100 * sizes[b - 1], side="right"))
        used = np.unique(columns[first[a] : first[b]])
        place[used] = np.arange(len(used))
        rows = np.zeros((len(used), b - a), np.int32)
        rows[place[columns[first[a] : first[b]]], np.repeat(np.arange(b - a), sizes[a:b])] = 1
        c = a
        while c < end:
            d = max(c + 1, min(end, int(np.searchsorted(first, first[c] + _ENTRIES, side="right")) - 1))
            at = place[columns[first[c] : first[d]]]
            met = at >= 0
            owner = np.repeat(np.arange(d - c), sizes[c:d])[met]
            overlap = np.zeros((d - c, b - a), np.int64)
            if len(owner):
                begin = np.flatnonzero(np.diff(owner, prepend=-1))
                overlap[owner[begin]] = np.add.reduceat(rows[at[met]], begin, axis=0)
            union = sizes[c:d, None] + sizes[None, a:b] - overlap
            later, earlier = np.nonzero(100 * overlap >= percent * union)
            later, earlier = later + c, earlier + a
            good = (later > earlier) & ((block[later] != block[earlier]) | (not two))
            yield order[earlier[good]], order[later[good]]
            c = d
        place[used] = -1


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """Each document's number of n-grams and the group it is linked into.

    Two documents link when the n-grams they share make at least `percent` of all
    that either has. N-grams are runs of `width` words, A-Z counted as a-z; a shorter
    text has one, its whole word sequence. Returns `id_col` (a whole number),
    n_shingles and component_id, the smallest identifier reachable by links.

    Texts that are null or have no words link with nothing. Texts with the same
    n-grams link whatever their number, and only one of them takes part in the
    product. Repeated rows each come back. Different texts that share an identifier, or
    have none, are linked each by itself; component_id is null when no linked row has an
    identifier. An empty table gives no rows. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body")).withColumn(
        "text_hash", F.xxhash64("body")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 2000):
                part = batch.slice(k, 2000)
                sets = [*ta.shingle_sets(part.column("body"), width)]
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                entries = np.concatenate([np.zeros(0, np.uint64), *sets])
                first = np.cumsum(sizes) - sizes
                digest = np.zeros((2, len(sets)), np.uint64)
                marks = np.zeros((len(sets), SIGNATURES), np.uint64)
                if len(full):
                    digest[0, full] = np.add.reduceat(ta.mix(entries), first[full])
                    digest[1, full] = np.add.reduceat(ta.mix(entries ^ _FACTORS[1]), first[full])
                    marks[full] = signatures([sets[i] for i in full])
                lengths = np.where(sizes > 0, SIGNATURES, 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_hash"), pa.array(sizes), pa.array(digest[0].view(np.int64)),
                     pa.array(digest[1].view(np.int64)),
                     pa.ListArray.from_arrays(
                         pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(marks[full].ravel().view(np.int64)))],
                    ["id", "text_hash", "n_shingles", "set_1", "set_2", "marks"],
                )

    read_rows = checkpointed(
        rows.mapInArrow(read, "id long, text_hash long, n_shingles long, set_1 long, set_2 long, marks array<long>")
    )
    same = ["n_shingles", "set_1", "set_2"]
    # Different texts may share an identifier, so the set of n-grams names what is linked.
    distinct = (
        read_rows.where("n_shingles > 0")
        .groupBy(*same)
        .agg(
            F.min("id").alias("smallest_id"),
            F.min(F.struct("id", "text_hash")).alias("first"),
            F.first("marks").alias("marks"),
        )
        .withColumn("own", F.xxhash64(*same))
    )
    marks = distinct.select("own", F.explode("marks").alias("mark"))
    shared = marks.groupBy("mark").agg(F.min("own").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    families = checkpointed(connected(marks.join(shared, "mark").select("own", "hub"), "own", "hub"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in ta.shingle_sets(batch.column("body"), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("group"), batch.column("own"), pa.array(sets, pa.binary())], ["group", "id", "ngrams"]
            )

    def compare(table: pa.Table, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return overlapping([np.frombuffer(x, np.uint64) for x in table["ngrams"].to_pylist()], block, percent)

    wanted = families.select(F.col("node").alias("own"), F.col("component").alias("group")).join(
        distinct.select("own", F.col("first.id").alias("first_id"), F.col("first.text_hash").alias("first_hash")), "own"
    )
    members = (
        rows.join(wanted, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")))
        .dropDuplicates(["id", "text_hash"])
        .select("group", "own", "body")
        .mapInArrow(gather, "group long, id long, ngrams binary")
    )
    linked = connected(link_groups(members, compare), "id", "root")
    classes = (
        distinct.drop("marks")
        .join(linked, F.col("own") == F.col("node"), "left")
        .select(*same, "smallest_id", F.coalesce("component", "own").alias("component"))
    )
    smallest = classes.groupBy("component").agg(F.min("smallest_id").alias("component_id"), F.count(F.lit(1)).alias("sets"))
    classes = classes.join(smallest.where("sets > 1"), "component", "left").select(
        *same, F.coalesce("component_id", "smallest_id").alias("component_id")
    )
    return read_rows.drop("marks", "text_hash").join(classes, same, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
