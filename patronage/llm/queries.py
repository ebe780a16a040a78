"""Each corpus operator over the whole table it is meant for.

Every function takes (spark, folder), where the folder holds the Parquet tables.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (
    backoff_scores,
    content_sort,
    language,
    line_dedup,
    mixing,
    near_vectors,
    ngram_join,
    quality,
    surrogates,
    word_pieces,
)
from patronage.sources.tables import read_table


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page by its text, its markup and its host."""
    model = language.train_letters(read_table(spark, folder, "documents"))
    return language.identify(
        read_table(spark, folder, "pages"),
        model,
        id_col="page_id",
        text=language.page_text(F.col("html")),
        declared=language.page_language(F.col("html")),
        host=language.address_host(F.col("url")),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of identical texts; the largest identifier stays."""
    return content_sort.content_groups(read_table(spark, folder, "documents"), keep="largest")


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a document belongs to one of `parts` equal shares that models never see."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train_quality(docs, labels.where(~held_out("doc_id", 5, 0)))
    return quality.score_quality(docs, model).select(
        "doc_id",
        held_out("doc_id", 5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "passages",
    )


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the training mix takes and when, in order of first use."""
    return mixing.mix(read_table(spark, folder, "documents")).orderBy(F.get("positions", F.lit(0)), "doc_id")


def vocabulary(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a vocabulary file, by default from the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's pieces, and a checksum of the text decoded from them."""
    pieces = vocabulary()
    encoded = word_pieces.encode_texts(read_table(spark, folder, "documents"), pieces)
    return word_pieces.decode_ids(encoded, pieces).drop("decoded")


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and passages that an earlier one holds."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.95 or more."""
    return near_vectors.similar_vectors(read_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents that share three quarters of their five-word runs."""
    return ngram_join.similar_documents(read_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a word-pair model of six sevenths of them."""
    return backoff_scores.score_texts(read_table(spark, folder, "documents"), ~held_out("doc_id", 7, 2))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for its personal data.

    The key comes from the session setting `spark.patronage.surrogateKey`. Without it
    each call draws a secret one, so that another call gives other surrogates.
    """
    key = spark.conf.get("spark.patronage.surrogateKey", None) or secrets.token_hex(32)
    return surrogates.replace_personal_data(read_table(spark, folder, "documents"), key.encode())
