"""Score texts with a word n-gram model learned from the same corpus.

The model is a weighted automaton. Its states are the histories seen in training, an
arc reads a word that followed the history, and every state has a failure arc to the
history without its first word. Smoothing sets the weights: with c the training count
and p' the probability after the shorter history, a word w after history h has

    p(w | h) = (c(h w) + strength * p'(w)) / (c(h) + strength)

so the failure arc weighs strength / (c(h) + strength). The last state, without
history, gives (c(w) + 1) / (N + V + 1) for N training tokens, V of them different.

No machine holds the whole automaton. Texts are scored in chunks; a chunk asks the
owners of its n-grams for their counts over the corpus, which gives the part of the
automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm import text_arrays as ta

CHUNK_BYTES = 16 << 20
#: Stands for the end of a text, and before its first word for the end of another.
_END = np.uint64(0x5851F42D4C957F2D)


class _Chunk:
    """The n-grams of some texts: a key for each, and where each token's n-grams are among them."""

    def __init__(self, bodies: pa.Array, order: int):
        words, firsts = ta.hashed_words(bodies)
        sizes = np.diff(firsts)
        self.row = np.repeat(np.arange(len(sizes)), sizes + 2)
        tokens = np.full(len(self.row), _END)
        tokens[np.arange(len(words)) + 2 * np.repeat(np.arange(len(sizes)), sizes) + 1] = words
        start = (firsts[:-1] + 2 * np.arange(len(sizes)))[self.row]
        # Place in the text; 0 is the end mark before it, which is read but not scored.
        self.place = np.arange(len(tokens)) - start
        self.tokens = self.place > 0
        self.keys, self.at, self.has = [], [], []
        for k in range(1, order + 1):
            has = self.place >= max(1, k - 1)
            keys, at = _distinct(ta.windows(tokens, k)[np.flatnonzero(has) - k + 1])
            self.keys.append(keys)
            self.at.append(at)
            self.has.append(has)

    def requests(self, learn: np.ndarray, owners: int) -> Iterator[dict]:
        """Each owner's keys with their counts in the texts marked in `learn`, by n-gram length."""
        bounds = np.array([(i << 64) // owners for i in range(owners)], np.uint64)
        for k, (keys, at, has) in enumerate(zip(self.keys, self.at, self.has, strict=True)):
            counts = np.bincount(at[learn[self.row[has]]], minlength=len(keys)).astype(np.uint32)
            cuts = np.append(np.searchsorted(keys, bounds), len(keys))
            for owner, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                # The owner stands for the highest bits, so their byte stays behind.
                short = keys[a:b].view(np.uint8).reshape(-1, 8)[:, :7]
                yield {"owner": owner, "length": k, "keys": short.tobytes(), "counts": counts[a:b].tobytes()}


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and each key's place among them."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    at = np.empty(len(keys), np.int32)
    at[order] = np.cumsum(new, dtype=np.int32) - 1
    return keys[new], at


def _bodies(table: pa.Table) -> pa.Array:
    return pa.concat_arrays([pa.array([], pa.string()), *table["body"].chunks])


_REQUEST = pa.schema(
    [("owner", pa.int32()), ("length", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("chunk", pa.int32())]
)


def _ask(table: pa.Table, order: int, owners: int) -> pa.Table:
    chunk, own = table["chunk"][0].as_py(), _Chunk(_bodies(table), order)
    rows = [r | {"chunk": chunk} for r in own.requests(table["learn"].to_numpy(), owners)]
    return pa.Table.from_pylist(rows, _REQUEST)


def _answer(table: pa.Table) -> pa.Table:
    """Corpus counts for every chunk's keys, and the owner's number of training tokens and words."""
    asked = [np.frombuffer(k, np.uint8).reshape(-1, 7) for k in table["keys"].to_pylist()]
    sizes = np.cumsum([len(k) for k in asked])
    keys = np.zeros((sizes[-1], 8), np.uint8)
    np.concatenate(asked, out=keys[:, :7])
    keys, at = _distinct(keys.view(np.uint64).ravel())
    own = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
    total = np.bincount(at, weights=own, minlength=len(keys)).astype(np.int64)
    parts = np.split(at, sizes[:-1])
    word = np.zeros(len(keys), bool)
    for length, part in zip(table["length"].to_pylist(), parts, strict=True):
        if length == 0:
            word[part] = True
    rows = table.num_rows
    return pa.table(
        {
            "chunk": table["chunk"],
            "owner": table["owner"],
            "length": table["length"],
            "totals": pa.array([total[part].tobytes() for part in parts], pa.binary()),
            "learned": pa.array(np.full(rows, total[word].sum())),
            "different": pa.array(np.full(rows, (total[word] > 0).sum())),
        }
    )


def _score(texts: pa.Table, answers: pa.Table, order: int, strength: float) -> pa.Table:
    chunk = _Chunk(_bodies(texts), order)
    answers = answers.sort_by([("length", "ascending"), ("owner", "ascending")])
    totals, each = answers["totals"].to_pylist(), answers.num_rows // order
    counts = [np.frombuffer(b"".join(totals[k * each : (k + 1) * each]), np.int64) for k in range(order)]
    learned, different = (int(answers[c].to_numpy()[:each].sum()) for c in ("learned", "different"))
    rows, row = texts.num_rows, chunk.row[chunk.tokens]
    seen = counts[0][chunk.at[0]]
    base = (seen + 1) / (learned + different + 1)
    # Every history's count stands at the token before: a word's at the word itself,
    # an end mark's at any end mark, since each text has one.
    probability, history = np.zeros(len(chunk.row)), np.zeros(len(chunk.row), np.int64)
    probability[chunk.tokens] = base
    history[chunk.tokens] = seen
    ends = np.append(np.flatnonzero(np.diff(chunk.row)), len(chunk.row) - 1)
    history[chunk.place == 0] = history[ends]
    for k in range(2, order + 1):
        at = np.flatnonzero(chunk.has[k - 1])
        longer = counts[k - 1][chunk.at[k - 1]]
        probability[at] = (longer + strength * probability[at]) / (history[at - 1] + strength)
        history = np.zeros_like(history)
        history[at] = longer
    add = partial(np.bincount, row, minlength=rows)
    return pa.table(
        {
            "id": texts["id"],
            "held_out": pa.array(~texts["learn"].to_numpy()),
            "n_tokens": pa.array(add().astype(np.int64)),
            "n_known": pa.array(add(weights=seen > 0).astype(np.int64)),
            "train_tokens": pa.array(np.full(rows, learned)),
            "base_score": pa.array(add(weights=np.log10(base))),
            "score": pa.array(add(weights=np.log10(probability[chunk.tokens]))),
        }
    )


def score_texts(
    docs: DataFrame,
    learn: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: int = 2,
    strength: float = 100.0,
) -> DataFrame:
    """The log10 probability of every whole text under an n-gram model of the marked rows.

    Tokens are words, A-Z counted as a-z, and one end for each text. Returns `id_col`,
    held_out (not learned from), n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (by single tokens) and score (by n-grams up to `order`).

    A null or empty text is its end alone. Rows where `learn` is null are held out.
    Repeated rows count as often as they come and each get their score. With nothing
    to learn from, all tokens are equally likely. An empty table gives no rows.
    """
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("body"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(size // CHUNK_BYTES + 1)).cast("int").alias("chunk"),
    )
    chunks = texts.groupBy("chunk")

    def ask(own: pa.Table) -> pa.Table:
        return _ask(own, order, owners)

    answers = (
        chunks.applyInArrow(ask, "owner int, length int, keys binary, counts binary, chunk int")
        .groupBy("owner")
        .applyInArrow(_answer, "chunk int, owner int, length int, totals binary, learned long, different long")
    )
    id_type = texts.schema["id"].dataType.simpleString()

    def score(own: pa.Table, answered: pa.Table) -> pa.Table:
        return _score(own, answered, order, strength)

    return (
        chunks.cogroup(answers.groupBy("chunk"))
        .applyInArrow(
            score,
            f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
        .withColumnRenamed("id", id_col)
    )
