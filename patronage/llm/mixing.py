"""Mix sources to target weights along a curriculum.

Every source gets a target of words. Its documents stand in a seeded random
order and are repeated until the target is reached; the source's weight schedule,
integrated and inverted, says when in training each of its words is due.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1024


def source_targets(
    sources: DataFrame, weights: Sequence[float], share: float, most_repeats: float
) -> DataFrame:
    """Add weight, drift place and target to (source_key, source_size) rows.

    Weights go to the sources in code-point order and repeat. Together the targets
    make `share` of all words. No target exceeds `most_repeats` times its source;
    the excess goes to the others by weight. One small aggregate runs for each
    time that further sources reach their limit.
    """
    ordered = Window.orderBy("source_key")
    sources = sources.withColumn("place", (F.row_number().over(ordered) - 1) % len(weights))
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.col("place")))
    sources = sources.withColumn("most", F.col("source_size") * F.lit(float(most_repeats))).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, demand = 0.0, min(share, most_repeats) * total
    while True:
        free = F.col("most") > F.col("weight") * F.lit(level)
        full, open_weight = sources.agg(
            F.sum(F.when(~free, F.col("most"))), F.sum(F.when(free, F.col("weight")))
        ).first()
        if not open_weight or (raised := (demand - (full or 0.0)) / open_weight) <= level * (1 + 1e-12):
            break
        level = raised
    target = F.least(F.col("most"), F.col("weight") * F.lit(level)) if open_weight else F.col("most")
    return sources.withColumn("target", target).drop("weight", "most")


def due(done: Column, drift: Column) -> Column:
    """The time from 0 to 1 at which a source has delivered the share `done` of its words.

    A source's rate is 1 + drift * (2 t - 1): it rises for a positive drift. Its
    integral is t + drift * (t * t - t); this is the inverse.
    """
    rest = 1 - drift
    return 2 * done / (rest + F.sqrt(rest * rest + 4 * drift * done))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    drifts: Sequence[float] = (-0.5, 0.0, 0.5),
    share: float = 1.5,
    most_repeats: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 7,
) -> DataFrame:
    """How many words of each document the mix takes, and when.

    Returns `id_col`, size (words), source_size, target, taken (words, repeats
    counted) and positions (a time from 0 to 1 for each repeat, empty when the
    document is not taken), one row per input row. A null text has no words. Rows
    without a source form one source, the last in order. Equal documents are
    distinct documents. An empty table gives no rows.

    Documents are taken whole. Those above a hundredth of their source are chosen
    first, so the shorter ones settle the rest and the source ends near its target.
    """
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.concat(F.lit("a"), F.col(source_col)), F.lit("b")).alias("source_key"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_col).alias("draw"),
    ).withColumn("slot", F.shiftrightunsigned("draw", 64 - SLOTS.bit_length() + 1)).checkpoint()
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, most_repeats)

    # Every slot gets its source's target, so that no source's rows meet in one task.
    every_slot = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLOTS - 1).cast("long")))
    rows = sized.join(targets.withColumn("slot", every_slot), ["source_key", "slot"]).withColumn(
        "long", F.col("size") * 100 > F.col("source_size")
    )
    line = Window.partitionBy("source_key", "long").orderBy("slot")
    slots = (
        rows.groupBy("source_key", "long", "slot")
        .agg(F.sum("size").alias("slot_size"))
        .select(
            "source_key", "long", "slot",
            (F.sum("slot_size").over(line) - F.col("slot_size")).alias("ahead"),
            F.sum("slot_size").over(Window.partitionBy("source_key", "long")).alias("kind_size"),
        )
    )
    within = Window.partitionBy("source_key", "long", "slot").orderBy("draw", "id", "size")
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    placed = (
        rows.join(slots, ["source_key", "long", "slot"])
        .withColumn(
            "before",
            F.col("ahead")
            + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
            - F.col("size"),
        )
        .withColumn("epochs", epochs)
        .withColumn("extra", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("extra_here", F.col("extra") * F.col("kind_size") / F.greatest("source_size", F.lit(1)))
    )
    reached = F.col("before") + F.col("size") / 2 <= F.col("extra_here")
    # Fewer than a hundred long documents a source.
    taken_long = (
        placed.where("long")
        .groupBy("source_key")
        .agg(F.sum(F.when(reached, F.col("size")).otherwise(0)).alias("long_taken"))
    )
    drift = F.get(F.array(*map(F.lit, map(float, drifts))), F.col("place"))
    target = F.greatest("target", F.lit(1.0))
    last_time = due(
        F.least(
            F.lit(1.0),
            (F.col("epochs") * F.col("source_size") + F.col("extra") * F.col("before")
             / F.greatest("extra_here", F.lit(1.0))) / target,
        ),
        drift,
    )
    whole = F.transform(
        F.sequence(F.lit(0), F.lit(int(most_repeats))),
        lambda k: due(
            F.least(
                F.lit(1.0),
                (k + F.col("before") / F.greatest("kind_size", F.lit(1))) * F.col("source_size") / target,
            ),
            drift,
        ),
    )
    copies = F.col("epochs") + F.when(reached, 1).otherwise(0)
    # Handed on by slot, for the same reason.
    taken_long = slots.join(taken_long, "source_key").select("source_key", "long", "slot", "long_taken")
    return (
        placed.join(taken_long, ["source_key", "long", "slot"], "left")
        .withColumn(
            "extra_here",
            F.when(F.col("long"), F.col("extra_here")).otherwise(
                F.greatest(F.lit(0.0), F.col("extra") - F.coalesce("long_taken", F.lit(0)))
            ),
        )
        .withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(F.least(copies, F.lit(most_repeats))))
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).cast("long").alias("taken"),
            F.when(F.col("copies") == 0, F.array().cast("array<double>"))
            .when(F.col("copies") <= F.col("epochs"), F.slice(whole, F.lit(1), F.col("copies").cast("int")))
            .otherwise(F.concat(F.slice(whole, F.lit(1), F.col("epochs").cast("int")), F.array(last_time)))
            .alias("positions"),
        )
    )
