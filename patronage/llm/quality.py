"""Score text quality by attention over a document's passages.

Labels belong to documents, not to passages. Every passage is encoded, a gated
attention layer learns which passages tell, and the score comes from the weighted
mean of the encodings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm import text_arrays as ta

PASSAGE_WORDS = 128
#: Training reads so many labelled documents, each whole.
LABELLED_DOCUMENTS = 6000

# Character kinds: white space, lower case, upper case, digits, other bytes of
# longer characters, then every ASCII mark for itself.
_KIND = np.full(256, 4, np.int64)
_KIND[:128] = 0
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 1, 2, 3
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND[_MARKS] = np.arange(5, 5 + len(_MARKS))
KINDS = 5 + len(_MARKS)
FEATURES = KINDS + 36 + 3


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and the number of each text's first passage.

    A text without words has one passage whose features are 0.
    """
    data, offsets = ta.utf8(column)
    starts, ends, firsts = ta.word_spans(data, offsets)
    counts = np.maximum(1, -(-np.diff(firsts) // PASSAGE_WORDS))
    first_passage = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(counts)), counts)
    word = firsts[row] + (np.arange(len(row)) - first_passage[row]) * PASSAGE_WORDS
    last = np.minimum(word + PASSAGE_WORDS, firsts[row + 1])
    full = last > word
    begin, end = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
    begin[full], end[full] = starts[word[full]], ends[last[full] - 1]
    out = np.zeros((len(row), FEATURES), np.float32)
    for k in np.flatnonzero(full):
        kind = _KIND[data[begin[k] : end[k]]]
        coarse = np.minimum(kind, 5)
        out[k, :KINDS] = np.bincount(kind, minlength=KINDS) / len(kind)
        out[k, KINDS : KINDS + 36] = np.bincount(coarse[:-1] * 6 + coarse[1:], minlength=36) / len(kind)
    words = ta.hash_spans(data, starts, ends)
    for k in np.flatnonzero(full):
        own = last[k] - word[k]
        out[k, -3:] = len(np.unique(words[word[k] : last[k]])) / own, (end[k] - begin[k]) / own / 10, own / PASSAGE_WORDS
    return np.sqrt(out), first_passage


class AttentionModel:
    """Gated-attention pooling over encoded passages, trained by Adam."""

    def __init__(self, width: int = 32, attention: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, width), "tanh": (width, attention), "gate": (width, attention),
                  "attend": (attention,), "score": (width + 1,)}
        self.weights = {k: draw.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Document scores from passages x; document i has the passages from first[i] on."""
        w, sizes = self.weights, np.diff(np.append(first, len(x)))
        x = np.hstack([x, np.ones((len(x), 1))])
        h = np.maximum(0, x @ w["encode"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        logit = (t * g) @ w["attend"]
        e = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first), sizes))
        a = e / np.repeat(np.add.reduceat(e, first), sizes)
        z = np.add.reduceat(a[:, None] * h, first)
        y = 1 / (1 + np.exp(-(z @ w["score"][:-1] + w["score"][-1])))
        return y, (x, h, t, g, a, z, sizes)

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        w = self.weights
        y, (x, h, t, g, a, z, sizes) = self.forward(x, first)
        dy = (y - label) / len(label)
        dz = np.repeat(dy[:, None] * w["score"][:-1], sizes, axis=0)
        da = (dz * h).sum(axis=1)
        dlogit = a * (da - np.repeat(np.add.reduceat(a * da, first), sizes))
        dt, dg = dlogit[:, None] * w["attend"] * g * (1 - t * t), dlogit[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (h > 0)
        return {"encode": x.T @ dh, "tanh": h.T @ dt, "gate": h.T @ dg, "attend": (t * g).T @ dlogit,
                "score": np.append(z.T @ dy, dy.sum())}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 1500, batch: int = 64,
            rate: float = 0.004, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
        """Learn from one array of passages for each label."""
        draw = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        queue = np.zeros(0, int)
        for step in range(1, steps + 1):
            while len(queue) < min(batch, len(bags)):
                queue = np.append(queue, draw.permutation(len(bags)))
            taken, queue = queue[:batch], queue[batch:]
            own = [bags[k] for k in taken]
            first = np.cumsum([0, *map(len, own[:-1])])
            for k, grad in self.gradients(np.vstack(own), first, labels[taken]).items():
                m, v = moments[k]
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                move = (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                self.weights[k] -= rate * (1 - step / (steps + 1)) * (move + decay * self.weights[k])
        return self


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = LABELLED_DOCUMENTS) -> AttentionModel:
    """Learn from labels (doc_id, label) and their documents (doc_id, text).

    Takes the `documents` labelled rows with the smallest hash of their identifier;
    rows without a label or identifier are left out. When nothing is labelled, the
    model gives every text a score of 0.5.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("id"), F.col("label").cast("double").alias("label"))
        .where("id is not null and label is not null")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(documents)
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, first = passages(batch.column("body"))
            bags = []
            for a, b in zip(first[:-1], first[1:], strict=True):
                bags.append(x[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(bags, pa.binary())], ["id", "label", "bag"]
            )

    # The chosen rows are `documents` pairs of numbers at most.
    found = (
        docs.select(F.col("doc_id").alias("id"), F.col("text").alias("body"))
        .join(F.broadcast(chosen), "id")
        .select(F.col("id").cast("long"), "label", "body")
        .mapInArrow(read, "id long, label double, bag binary")
        .toPandas()
        .sort_values(["id", "bag"])
    )
    if found.empty:
        model = AttentionModel()
        model.weights["score"][:] = 0
        return model
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in found["bag"]]
    return AttentionModel().fit(bags, found["label"].to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, score (0 to 1, higher is better) and passages of every row, by its whole text.

    Null and empty texts count as one passage without words and get that score.
    Repeated rows each get the same score. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                x, first = passages(part.column("body"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(model.forward(x, first[:-1])[0]), pa.array(np.diff(first))],
                    ["id", "score", "passages"],
                )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {id_type}, score double, passages long").withColumnRenamed("id", id_col)
