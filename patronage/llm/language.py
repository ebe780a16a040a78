"""Identify the language of texts by Bayesian fusion of independent evidence.

The posterior of a language is proportional to the product of the likelihood of
the text's letter triples, the likelihood of the declared language, and a prior
for the host. Host priors come from grouped counts and are smoothed towards the
domain, the domain's towards the address suffix, and that towards the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm import text_arrays as ta

BUCKETS = 1 << 16
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _triples(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every letter triple, about a megabyte of text at a time."""
    data, offsets = ta.utf8(column)
    for a in range(0, len(data), ta.SLICE_BYTES):
        part = _FOLD[data[a : a + ta.SLICE_BYTES + 2]]
        if len(part) < 3:
            return
        bucket = ((part[:-2] << 10) ^ (part[1:-1] << 5) ^ part[2:]) & (BUCKETS - 1)
        at = np.arange(a, a + len(bucket))
        row = np.searchsorted(offsets, at, side="right") - 1
        use = (part[1:-1] != 32) & (at + 2 < offsets[row + 1])
        yield row[use], bucket[use]


@dataclass(frozen=True)
class LetterModel:
    """Log-likelihoods of letter triples, one column for each language."""

    languages: list[str]
    table: np.ndarray


def train_letters(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LetterModel:
    """Count letter triples for each language over all labelled rows.

    Rows without a label or text are left out. The driver receives at most 65,536
    counts a language. When no row is labelled, the model knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("body"), F.col(lang_col).alias("lang")).where(
        "lang is not null and body is not null"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            codes, names = names.indices.to_numpy(), names.dictionary.to_pylist()
            for row, bucket in _triples(batch.column("body")):
                counts = np.bincount(codes[row] * BUCKETS + bucket, minlength=len(names) * BUCKETS)
                for name, one in zip(names, counts.reshape(-1, BUCKETS), strict=True):
                    totals[name] = totals.get(name, 0) + one
        for name, one in totals.items():
            used = np.flatnonzero(one)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(one[used])],
                ["lang", "bucket", "times"],
            )

    counts = (
        rows.mapInArrow(count, "lang string, bucket int, times long")
        .groupBy("lang", "bucket").agg(F.sum("times").alias("times")).toPandas()
    )
    if counts.empty:
        return LetterModel([], np.zeros((BUCKETS, 0), np.float32))
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.1)
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["times"]
    return LetterModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def _by_language(size: int, make) -> Column:
    return F.array(*[make(i) for i in range(size)])


def _smoothed(counts: str, parent: Column, size: int, strength: float) -> Column:
    """Language shares of a group, drawn towards those of its parent."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return _by_language(
        size, lambda i: (F.get(counts, F.lit(i)) + strength * F.get(parent, F.lit(i))) / (total + strength)
    )


def identify(
    docs: DataFrame,
    model: LetterModel,
    id_col: str = "doc_id",
    text: Column | str = "text",
    declared: Column | None = None,
    host: Column | None = None,
    strength: float = 5.0,
    full_length: int = 100,
    least: float = 0.5,
) -> DataFrame:
    """The most probable language of each row.

    `declared` is the language that the markup names and `host` the address's host;
    either may be missing. Returns `id_col`, language, probability, text_language
    (by text alone), declared, host and letters (counted triples). The language is null,
    which rejects the row, when the text has no three letters in a row or the best
    probability is below `least`. Null texts count as empty; a null declaration or
    host adds no evidence. Repeated rows each get an answer; ties go to the first
    language by name. An empty table gives no rows, and a model without languages only
    null answers. Other columns are not read.

    Texts count as `full_length` triples at most, since neighbouring triples are
    not independent. `strength` is the number of rows that a parent's shares weigh.
    """
    names, size, table = model.languages, len(model.languages), model.table
    empty = F.lit(None).cast("string")
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.col(text) if isinstance(text, str) else text).alias("body"),
        (F.lower(F.regexp_extract(declared, "^[A-Za-z]+", 0)) if declared is not None else empty).alias("declared"),
        (F.lower(F.nullif(host, F.lit(""))) if host is not None else empty).alias("host"),
    )
    if not names:
        return rows.select(
            F.col("id").alias(id_col),
            empty.alias("language"),
            F.lit(None).cast("double").alias("probability"),
            empty.alias("text_language"),
            "declared",
            "host",
            F.lit(None).cast("long").alias("letters"),
        )
    id_type = rows.schema["id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, letters = np.zeros((len(batch), size)), np.zeros(len(batch), np.int64)
            for row, bucket in _triples(batch.column("body")):
                if len(row):
                    first = np.flatnonzero(np.diff(row, prepend=-1))
                    total[row[first]] += np.add.reduceat(table[bucket].astype(np.float64), first)
                    letters += np.bincount(row, minlength=len(batch))
            scale = np.minimum(letters, full_length) / np.maximum(letters, 1)
            logs = total * scale[:, None]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("declared"), batch.column("host"), pa.array(letters),
                 pa.FixedSizeListArray.from_arrays(pa.array(logs.ravel()), size).cast(pa.list_(pa.float64())),
                 pa.array(np.where(letters > 0, logs.argmax(axis=1), -1).astype(np.int32))],
                ["id", "declared", "host", "letters", "logs", "best"],
            )

    read = rows.mapInArrow(
        score, f"id {id_type}, declared string, host string, letters long, logs array<double>, best int"
    ).checkpoint()

    def tally(table: DataFrame, *keys: str) -> DataFrame:
        return table.groupBy(*keys).agg(_by_language(size, lambda i: F.sum(F.get("votes", F.lit(i)))).alias("votes"))

    votes = _by_language(size, lambda i: (F.col("best") == i).cast("double"))
    hosts = tally(read.where("host is not null").withColumn("votes", votes), "host").select(
        "host",
        F.regexp_extract("host", r"[^.]+\.[^.]+$|^[^.]*$", 0).alias("domain"),
        F.regexp_extract("host", r"[^.]*$", 0).alias("suffix"),
        "votes",
    ).checkpoint()
    domains = tally(hosts, "suffix", "domain")
    suffixes = tally(domains, "suffix")
    # Declarations are cut to the known languages, so this table has a row for each at most.
    said = F.when(F.col("declared").isin(names), F.col("declared")).otherwise("")
    stated = tally(read.withColumn("votes", votes).withColumn("said", said), "said").toPandas()
    seen = np.vstack([np.zeros((1, size)), *stated["votes"]]) if len(stated) else np.zeros((1, size))
    world = [float(x) for x in (seen.sum(axis=0) + 1) / (seen.sum() + size)]
    world_column = F.array(*map(F.lit, world))

    priors = (
        hosts.join(
            domains.withColumnRenamed("votes", "domain_votes").join(
                suffixes.withColumnRenamed("votes", "suffix_votes"), "suffix"
            ),
            ["suffix", "domain"],
        )
        .withColumn("prior", _smoothed("suffix_votes", world_column, size, strength))
        .withColumn("prior", _smoothed("domain_votes", F.col("prior"), size, strength))
        .withColumn("prior", _smoothed("votes", F.col("prior"), size, strength))
        .select("host", "prior")
    )
    agree = dict(zip(stated["said"], stated["votes"], strict=True))
    evidence = F.array(*[F.lit(0.0)] * size)
    for name in names:
        if name in agree:
            share = np.log((np.asarray(agree[name]) + 0.5) / (seen.sum(axis=0) + 0.5 * (size + 1)))
            evidence = F.when(F.col("declared") == name, F.array(*[F.lit(float(x)) for x in share])).otherwise(evidence)
    prior = F.coalesce("prior", world_column)
    joint = _by_language(
        size,
        lambda i: F.get("logs", F.lit(i)) + F.get("evidence", F.lit(i)) + F.log(F.get("all_prior", F.lit(i))),
    )
    best = F.array_max("joint")

    def name_of(place: Column) -> Column:
        return F.get(F.array(*map(F.lit, names)), place)

    return (
        read.join(priors, "host", "left")
        .withColumns({"evidence": evidence, "all_prior": prior})
        .withColumn("joint", joint)
        .withColumn("probability", 1 / F.aggregate("joint", F.lit(0.0), lambda a, x: a + F.exp(x - best)))
        .select(
            F.col("id").alias(id_col),
            F.when(
                (F.col("letters") > 0) & (F.col("probability") >= least),
                name_of((F.array_position("joint", best) - 1).cast("int")),
            ).alias("language"),
            "probability",
            F.when(F.col("best") >= 0, name_of(F.col("best"))).alias("text_language"),
            "declared",
            "host",
            "letters",
        )
    )


def page_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments, tags and character references."""
    return F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?[a-z0-9]+;", " "
    )


def page_language(html: Column) -> Column:
    """The language that a page's html element declares."""
    return F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1)


def address_host(url: Column) -> Column:
    """The host of an address."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
