"""Remove lines and passages that an earlier document already holds.

A passage is a run of words, wherever in a line it begins or ends. Comparing the run
at every word of a corpus would send a row for each word. Therefore every run first
names the smallest hash of the short runs within it, and neighbouring runs of one name
form a stretch. Equal runs have the same name, so stretches whose name occurs once hold
nothing repeated. Of the others, equal stretches are compared as a whole; single runs
only where different stretches of one name are left, which is where passages end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm import text_arrays as ta
from patronage.session import scratch_path

_SECOND = np.uint64(0xD6E8FEB86659FD93)
#: Names keep 40 bits: two that are equal by chance only lead to a needless comparison.
_NAME_SHIFT = np.uint64(24)
_ROWS = 500
#: Bytes of letters and digits; those of longer characters count as such.
_TELLING = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _stretches(words: np.ndarray, firsts: np.ndarray, run: int) -> tuple[np.ndarray, ...]:
    """Text, name, first word and first word of the last run of every stretch of runs of `run` words.

    A stretch lies within one text and has no more runs than can share one short run.
    """
    short = (run + 1) // 2
    most = run - short + 1
    grams = ta.windows(words, short) >> _NAME_SHIFT
    size = max(0, len(words) - run + 1)
    name = grams[:size].copy()
    for k in range(1, most):
        np.minimum(name, grams[k : k + size], out=name)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.flatnonzero(text[:size] == text[run - 1 :])
    text, name = text[at], name[at]
    change = np.flatnonzero((np.diff(name, prepend=0) != 0) | (np.diff(text, prepend=-1) != 0))
    since = np.arange(len(at)) - np.repeat(change, np.diff(np.append(change, len(at))))
    first = np.flatnonzero(since % most == 0)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    return text[first], name[first], at[first], at[last]


def _line_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the first word of each line and of the one after its last.

    Lines without a letter or digit, such as a closing brace, are left out.
    """
    begins = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    lines = np.unique(np.append(np.searchsorted(starts, begins), len(starts)))
    if len(lines) < 2:
        return lines[:0], lines[:0]
    telling = np.logical_or.reduceat(_TELLING[data], starts[lines[:-1]])
    return lines[:-1][telling], lines[1:][telling]


def _cut(body: str, removed: np.ndarray) -> list[tuple[int, int]]:
    """First and last character of what goes with the given words, each a first word and the one after the last.

    A line that goes as a whole takes its line feed along.
    """
    data, offsets = ta.utf8(pa.array([body]))
    starts, _, _ = ta.word_spans(data, offsets)
    depth = np.zeros(len(starts) + 1, np.int64)
    np.add.at(depth, np.minimum(removed >> 32, len(starts)), 1)
    np.add.at(depth, np.minimum(removed & 0xFFFFFFFF, len(starts)), -1)
    edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
    first, after = edges[::2], edges[1::2]
    feeds = np.flatnonzero(data == 10)
    line = np.searchsorted(feeds, starts)
    opens = (first == 0) | (line[first] != line[first - 1])
    closes = np.append(line, -1)[after] != line[after - 1]
    line_begin = np.append(0, feeds + 1)[line[first]]
    line_end = np.append(feeds, len(data))[line[after - 1]]
    begin = np.where(opens & closes, line_begin, starts[first])
    end = np.where(closes, np.minimum(line_end + opens, len(data)), np.append(starts, 0)[after])
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return [*zip(characters[begin].tolist(), characters[end].tolist(), strict=True)]


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written to a fresh folder; what Spark shuffled for it goes at once."""
    conf, setting = table.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, path = conf.get(setting), scratch_path(table.sparkSession, name)
    conf.set(setting, "true")
    try:
        table.write.parquet(path)
    finally:
        conf.set(setting, before)
    return table.sparkSession.read.parquet(path)


def _marked(units: DataFrame, run: int) -> DataFrame:
    """Adds whether an equal unit stands earlier, less than `run` words apart only if the unit is shorter."""
    digest = ["digest_1", "digest_2"]
    firsts = (
        units.groupBy(*digest)
        .agg(F.min(F.struct("id", "own", "span")).alias("first"), F.count(F.lit(1)).alias("times"))
        .where("times > 1")
        .drop("times")
    )
    begin = F.shiftright("span", 32)
    size = F.col("span").bitwiseAND(F.lit(0xFFFFFFFF)) - begin
    later = F.struct("id", "own") > F.struct("first.id", "first.own")
    apart = begin - F.shiftright("first.span", 32) >= F.least(size, F.lit(run))
    return (
        units.join(firsts, digest, "left")
        .withColumn("gone", F.col("first").isNotNull() & (later | apart))
        .drop("first", *digest)
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_words: int = 13
) -> DataFrame:
    """Keep the first occurrence of every line and every passage over the whole corpus.

    Lines are equal when their words are, whatever their white space and A-Z case; so
    are passages, which are runs of `run_words` words or more anywhere in a text. The
    first occurrence is that in the document with the smallest identifier, and there
    the one nearest the start; a run that overlaps its own first occurrence stays.
    Lines without a letter or digit stay, such as the closing braces of program text.
    Returns `id_col`, text (without what is removed), removed (an array of begin and end
    characters in the original text, in order) and removed_characters.

    A null text counts as empty and loses nothing. Rows without an identifier come
    back unchanged. Repeated rows are taken as one document and come back alike;
    different texts that share an identifier are documents of their own. An empty table
    gives no rows. Other columns are not read.
    """
    known = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
    # Tells apart different texts that share an identifier.
    known = known.withColumn("own", F.hash("body"))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), _ROWS):
                part = batch.slice(k, _ROWS)
                text, names, _, _ = _stretches(*ta.hashed_words(part.column("body")), run_words)
                ids = part.column("id").to_numpy(zero_copy_only=False)[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.astype(np.int64)), pa.array(ids.astype(np.int64))], ["name", "id"]
                )

    def units(part: pa.RecordBatch, firsts: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        one, two, first, after, names = columns
        text = np.searchsorted(firsts, first, side="right") - 1
        ids, own = (part.column(c).to_numpy(zero_copy_only=False)[text] for c in ("id", "own"))
        span = (first - firsts[text] << 32) + after - firsts[text]
        two = (two >> np.uint64(32)).astype(np.uint32).view(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(one.view(np.int64)), pa.array(two), pa.array(ids.astype(np.int64)), pa.array(own), pa.array(span), pa.array(names)],
            ["digest_1", "digest_2", "id", "own", "span", "name"],
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), _ROWS):
                part = batch.slice(k, _ROWS)
                data, offsets = ta.utf8(part.column("body"))
                starts, stops, firsts = ta.word_spans(data, offsets)
                words = ta.hash_spans(data, starts, stops)
                line, after = _line_words(data, offsets, starts)
                _, names, first, last = _stretches(words, firsts, run_words)
                shared = np.isin(names, part.column("names").flatten().to_numpy().astype(np.uint64))
                names, first, last = names[shared], first[shared], last[shared]
                digests = []
                for values in (words, ta.mix(words ^ _SECOND)):
                    runs = ta.windows(values, run_words)
                    # The first and the last run cover the whole stretch.
                    whole = ta.mix(ta.mix(runs[first] + (last - first).astype(np.uint64)) + runs[last])
                    digests.append(np.concatenate([ta.hash_spans(values, line, after), whole]))
                yield units(
                    part, firsts, *digests,
                    np.concatenate([line, first]),
                    np.concatenate([after, last + run_words]),
                    np.concatenate([np.full(len(line), -1), names.astype(np.int64)]),
                )

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), _ROWS):
                part = batch.slice(k, _ROWS)
                words, firsts = ta.hashed_words(part.column("body"))
                spans = part.column("spans").flatten().to_numpy()
                text = np.repeat(np.arange(len(part)), part.column("spans").value_lengths().to_numpy())
                first, after = firsts[text] + (spans >> 32), firsts[text] + (spans & 0xFFFFFFFF)
                within = after <= firsts[text + 1]
                first, count = first[within], (after - first - run_words + 1)[within]
                first = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                one, two = (ta.windows(values, run_words)[first] for values in (words, ta.mix(words ^ _SECOND)))
                yield units(part, firsts, one, two, first, first + run_words, np.zeros(len(first), np.int64))

    kind = "digest_1 long, digest_2 int, id long, own int, span long, name long"
    with_id = known.where("id is not null")
    named = with_id.mapInArrow(name, "name long, id long")
    shared = named.groupBy("name").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("name")
    suspects = named.join(shared, "name").groupBy("id").agg(F.collect_set("name").alias("names"))
    found = _stored(
        with_id.join(suspects, "id", "left").select("id", "own", "body", "names").mapInArrow(find, kind), "repeated-stretches"
    )
    marked = _stored(_marked(found, run_words), "marked-stretches")
    left = marked.where("not gone and name >= 0")
    mixed = left.groupBy("name").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("name")
    ends = left.join(mixed, "name").groupBy("id", "own").agg(F.collect_list("span").alias("spans"))
    runs = _stored(with_id.join(ends, ["id", "own"]).select("id", "own", "body", "spans").mapInArrow(single, kind), "repeated-runs")
    spans = (
        marked.union(_marked(runs, run_words).select(*marked.columns))
        .where("gone")
        .groupBy("id", "own")
        .agg(F.collect_list("span").alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, lost = [], [], []
            for body, spans in zip(batch.column("body"), batch.column("spans"), strict=True):
                body = body.as_py() or ""
                gone = _cut(body, spans.values.to_numpy()) if spans.is_valid and body else []
                at = [0, *(x for span in gone for x in span), len(body)]
                kept.append("".join(body[a:b] for a, b in zip(at[::2], at[1::2], strict=True)))
                removed.append([{"begin": a, "end": b} for a, b in gone] or None)
                lost.append(sum(b - a for a, b in gone))
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.string()), pa.array(removed, kind), pa.array(lost, pa.int64())],
                ["id", "text", "removed", "removed_characters"],
            )

    return (
        known.join(spans, ["id", "own"], "left")
        .select("id", "body", "spans")
        .mapInArrow(cut, "id long, text string, removed array<struct<begin:long,end:long>>, removed_characters long")
        .withColumnRenamed("id", id_col)
    )
