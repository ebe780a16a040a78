"""Turn raw documents into encoded training text.

Each stage takes (spark, docs, folder) and returns what it keeps. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import content_sort, language, mixing, ngram_join, word_pieces
from patronage.llm.queries import vocabulary
from patronage.session import scratch_path, shuffles_dropped
from patronage.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number each; identifiers may be missing or shared by different texts."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is certain enough, and put it into `lang`.

    The stated language counts as the declared one and the source as the host.
    Documents without words go. When no row states a language, none can be learned and
    all rows stay.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    rows = _numbered(docs)
    found = language.identify(
        rows, language.train_letters(docs), id_col="_row", declared=F.col("lang"), host=F.col("source")
    )
    known = found.where("language is not null").select("_row", F.col("language").alias("_known"))
    return rows.join(known, "_row").withColumn("lang", F.col("_known")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first row of those with identical text."""
    rows = _numbered(docs)
    kept = content_sort.content_groups(rows, id_col="_row").where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first row of each group that is linked by shared five-word runs."""
    rows = _numbered(docs)
    kept = ngram_join.similar_documents(rows, id_col="_row").where("component_id = _row").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents to meet the source targets, in training order.

    A document that the mix takes twice comes back as two rows.
    """
    rows = _numbered(docs)
    places = mixing.mix(rows, id_col="_row").select("_row", F.explode("positions").alias("_position"))
    return rows.join(places, "_row").orderBy("_position", "_row").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every row's vocabulary ids and the text decoded from them, with its place in training order.

    Rows written in order keep it in the numbers of their files and of the rows in them,
    while Spark may read the files in any order; `training_position` comes from these.
    """
    part = F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast("long")
    place = F.shiftleft(part, 40) + F.col("_metadata.row_index")
    rows = docs.select(F.struct(place.alias("training_position"), "doc_id").alias("key"), "text")
    pieces = word_pieces.encode_and_decode(rows, vocabulary(), id_col="key")
    return pieces.select("key.*", "n_tokens", "ids", "decoded")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written result of the one before."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        kept = stage(spark, docs, folder)
        with shuffles_dropped(spark):
            kept.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
