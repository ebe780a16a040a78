"""Exact duplicates of whole texts, found by sorting the corpus by content.

Sampled splitters cut the content order into ranges, each range is sorted, and
every text is compared in full with its neighbour. Ties are ordered by a hash of
the identifier, so copies of one text spread over as many ranges as they fill;
the few groups that cross a border are added up afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAD_CHARACTERS = 24
SAMPLES_PER_RANGE = 32


def _range_of(key: Column, splitters: list[str]) -> Column:
    """How many splitters are at most `key`, by two short searches."""
    if not splitters:
        return F.lit(0)
    step = math.isqrt(len(splitters) - 1) + 1
    blocks = [splitters[i : i + step] for i in range(0, len(splitters), step)]
    passed = F.size(F.filter(F.array(*[F.lit(b[0]) for b in blocks]), lambda s: s <= key))
    inner = F.get(F.array(*[F.array(*map(F.lit, b)) for b in blocks]), passed - 1)
    return F.when(passed == 0, 0).otherwise(
        (passed - 1) * step + F.size(F.filter(inner, lambda s: s <= key))
    )


def content_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
    ranges: int | None = None,
) -> DataFrame:
    """Each row's group of equal texts and whether the row stays.

    Returns `id_col`, keep_id (the smallest or largest identifier of the group),
    group_size, kept and text_sha256 (of the normalised text). A null text counts
    as an empty one, and all empty texts are equal. Of rows repeated with the
    same identifier and text, one is kept. Rows without an identifier count in
    their group; they are kept only when no row of the group has one. `ranges`
    defaults to four for each shuffle partition. An empty table gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    spark = docs.sparkSession
    best = F.min if keep == "smallest" else F.max
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (
        docs.select(F.col(id_col).alias("id"), (normalise(text) if normalise else text).alias("body"))
        .withColumn("digest", F.sha2("body", 256))
        .withColumn(
            "key",
            F.concat(
                F.rpad(F.substring("body", 1, LEAD_CHARACTERS), LEAD_CHARACTERS, " "),
                "digest",
                F.lpad(F.hex(F.xxhash64("id")), 16, "0"),
            ),
        )
    )
    share = min(1.0, SAMPLES_PER_RANGE * ranges / max(1, docs.count()))
    # One job; the driver gets about SAMPLES_PER_RANGE short keys for each range.
    sampled = sorted(r.key for r in rows.sample(share, seed=7).select("key").collect())
    splitters = sorted({sampled[len(sampled) * i // ranges] for i in range(1, ranges)} if sampled else ())

    ordered = Window.partitionBy("range").orderBy("key")
    same_text = F.lag("body").over(ordered) == F.col("body")
    compared = rows.withColumn("range", _range_of(F.col("key"), splitters)).select(
        "id", "digest", "range", "key",
        F.coalesce(same_text, F.lit(False)).alias("same"),
        F.coalesce(same_text & F.lag("id").over(ordered).eqNullSafe(F.col("id")), F.lit(False)).alias("again"),
    )
    run = Window.partitionBy("range", "run")
    runs = (
        compared.withColumn("run", F.sum(F.when(F.col("same"), 0).otherwise(1)).over(ordered))
        .select(
            "id", "digest", "again", "range", "run",
            best("id").over(run).alias("run_keep"),
            F.count(F.lit(1)).over(run).alias("run_size"),
            F.max("run").over(Window.partitionBy("range")).alias("last_run"),
        )
        .checkpoint()
    )
    # Only the first and last run of a range can go on in the next: two rows a range.
    crossing = (
        runs.where((F.col("run") == 1) | (F.col("run") == F.col("last_run")))
        .groupBy("range", "run", "digest")
        .agg(F.first("run_keep").alias("part_keep"), F.first("run_size").alias("part_size"))
        .groupBy("digest")
        .agg(best("part_keep").alias("all_keep"), F.sum("part_size").alias("all_size"))
    )
    keep_id = F.coalesce("all_keep", "run_keep")
    return runs.join(F.broadcast(crossing), "digest", "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("all_size", "run_size").alias("group_size"),
        (F.col("id").eqNullSafe(keep_id) & ~F.col("again")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
