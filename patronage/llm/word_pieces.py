"""Encode and decode texts with a byte-pair vocabulary whose words end in a marker.

All different words of a batch are encoded together. An index maps each pair of
neighbouring pieces to its positions; the active merge ranks are applied in
ascending order, each at all its positions at once, and the lists of the pairs
next to a merge are updated.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLICE_ROWS = 500


def _numbering() -> defaultdict[str, int]:
    """A mapping that gives every new key the next number."""
    out: defaultdict[str, int] = defaultdict()
    out.default_factory = out.__len__
    return out


def _gather(flat: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of `flat` one after another, and their new bounds."""
    sizes = np.diff(bounds)[chosen]
    out = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.arange(out[-1]) + np.repeat(bounds[chosen] - out[:-1], sizes)], out


def _byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class WordPieces:
    """A vocabulary file's pieces, merges, special tokens and way of cutting texts into words."""

    def __init__(self, vocabulary: str):
        """`vocabulary` is the JSON text of a tokenizer file of this kind."""
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = ids | self.special
        self.names_in_order = np.full(max(names.values()) + 1, "", object)
        self.names_in_order[[*names.values()]] = [*names]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern + "|\n")
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        letters = _byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.int32)
        self.last = np.array([ids[x + (model["end_of_word_suffix"] or "")] for x in letters], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32)
        made = {int(c): rank for rank, c in reversed([*enumerate(self.pairs[:, 2])])}
        for rank, (a, b, _) in enumerate(self.pairs):
            if max(made.get(int(a), -1), made.get(int(b), -1)) >= rank:
                raise ValueError(f"merge {rank} uses a piece that a later merge makes")
        codes = self._code(self.pairs[:, 0], self.pairs[:, 1])
        self.rank_order = np.argsort(codes)
        self.codes = codes[self.rank_order]

    @staticmethod
    def _code(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where there is none."""
        code = self._code(left, right)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.rank_order[at], -1)

    def pieces_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all words one after another, and where each word's begin."""
        data = np.frombuffer(("\n".join([*words, ""])).encode(), np.uint8)
        stop = data == 10
        symbol = self.inner[data]
        before_stop = np.flatnonzero(stop[1:])
        symbol[before_stop] = self.last[data[before_stop]]
        symbol[stop] = -1  # no pair reaches beyond a word
        after = np.arange(1, len(data) + 1, dtype=np.int32)
        before = np.arange(-1, len(data) - 1, dtype=np.int32)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray, rank: np.ndarray) -> None:
            """Add positions to the lists of their pairs."""
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = [*np.flatnonzero(rank[1:] != rank[:-1]) + 1, len(rank)]
            begin = 0
            for end, r in zip(cuts, rank[[c - 1 for c in cuts]].tolist(), strict=True):
                if r in places:
                    places[r].append(at[begin:end])
                elif r >= 0:
                    places[r] = [at[begin:end]]
                    heapq.heappush(active, r)
                begin = end

        if len(data) > 1:
            index(np.arange(len(data) - 1, dtype=np.int32), self._ranks(symbol[:-1], symbol[1:]))
        while active:
            rank = heapq.heappop(active)
            left, right, made = self.pairs[rank]
            found = places.pop(rank)
            i = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            i = i[symbol[i] == left]
            i = i[symbol[after[i]] == right]
            if left == right and len(i) > 1:  # of overlapping pairs the first one merges
                taken, free = [], -1
                for k in i.tolist():
                    if k >= free:
                        taken.append(k)
                        free = int(after[k]) + 1
                i = np.array(taken, np.int32)
            if not len(i):
                continue
            j = after[i]
            k = after[j]
            symbol[i], symbol[j], after[i], before[k] = made, -2, k, i
            h = before[i]
            h = h[h >= 0]
            near = np.concatenate([h, i])
            index(near, self._ranks(symbol[near], symbol[after[near]]))
        kept = symbol >= 0
        count = np.cumsum(kept)
        return symbol[kept], np.concatenate([[0], count[stop]])

    def _chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of texts without blanks and line feeds, and where each one's begin."""
        # Special tokens stand as they are; all other text is composed and lower-cased
        # character by character, so a sigma at the end of a word is like any other.
        parts = [self.cut_special.split(c) if "<|" in c else [c] for c in chunks]
        plain = unicodedata.normalize("NFC", "\n".join(p for own in parts for p in own[::2])).replace("Σ", "σ")
        number = _numbering()
        number["\n"]
        cut = self.words.findall(plain.lower())
        tokens = np.fromiter(map(number.__getitem__, cut), np.int64, len(cut))
        flat, bounds = self.pieces_of([*number][1:])
        gap = tokens == 0
        first = np.concatenate([[0], np.cumsum(~gap)[gap], [len(tokens) - gap.sum()]])
        flat, bounds = _gather(flat, bounds, tokens[~gap] - 1)
        if len(first) == len(chunks) + 1:
            return flat, bounds[first]
        # Some chunk holds special tokens: put their ids between its parts.
        out, sizes, k = [], [], 0
        for own in parts:
            size = 0
            for place, part in enumerate(own):
                if place % 2:
                    out.append(np.array([self.special[part]], np.int32))
                else:
                    out.append(flat[bounds[first[k]] : bounds[first[k + 1]]])
                    k += 1
                size += len(out[-1])
            sizes.append(size)
        return np.concatenate(out), np.concatenate([[0], np.cumsum(sizes)])

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of the column all ids one after another, and where each text's begin."""
        number, read = _numbering(), []
        for k in range(0, len(column), _SLICE_ROWS):
            texts = column.slice(k, _SLICE_ROWS).fill_null("").to_pylist()
            at, sizes = [np.zeros(0, np.int32)], [0]
            for text in texts:
                chunks = text.replace("\n", " ").split(" ")
                at.append(np.fromiter(map(number.__getitem__, chunks), np.int32, len(chunks)))
                sizes.append(len(chunks))
            read.append((np.concatenate(at), np.cumsum(sizes)))
        if read:
            flat, bounds = self._chunks([*number])
        for at, first in read:
            ids, begin = _gather(flat, bounds, at)
            yield ids, begin[first]


@lru_cache(maxsize=1)
def _loaded(vocabulary: str) -> WordPieces:
    return WordPieces(vocabulary)


_ENCODED_BYTES = 4 << 20  # of text encoded together
_DECODED_ROWS = 256  # decoded at a time
Batches = Iterator[pa.RecordBatch]
_DECODED = "n_tokens long, ids_sha256 string, decoded string, decoded_sha256 string"


def _parts(batches: Batches) -> Batches:
    """The batches in parts of about `_ENCODED_BYTES` of text, since an encoder needs many times that memory."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column("body").fill_null("")).to_numpy().astype(np.int64)) // _ENCODED_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for a, b in pairwise(cuts):
            yield batch.slice(a, b - a)


def _encode(vocabulary: str, batches: Batches) -> Batches:
    coder = _loaded(vocabulary)
    for batch in _parts(batches):
        row = 0
        for ids, begin in coder.encode(batch.column("body")):
            own = batch.column("id").slice(row, len(begin) - 1)
            row += len(own)
            yield pa.RecordBatch.from_arrays(
                [own, pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(ids, pa.int32()))], ["id", "ids"]
            )


def _decode(vocabulary: str, keep_ids: bool, batches: Batches) -> Batches:
    names = _loaded(vocabulary).names_in_order
    for batch in (b.slice(k, _DECODED_ROWS) for b in batches for k in range(0, len(b), _DECODED_ROWS)):
        ids = batch.column("ids")
        at, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
        texts, sums = [], []
        for a, b in zip(at[:-1], at[1:], strict=True):
            own = flat[a:b]
            sums.append(sha256(own.astype("<u4").tobytes()).hexdigest())
            # These vocabularies define no way back but a blank between the pieces.
            texts.append(" ".join(names[own]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.string()),
             pa.array(texts, pa.string()), pa.array([sha256(t.encode()).hexdigest() for t in texts], pa.string()),
             *([ids] if keep_ids else [])],
            ["id", "n_tokens", "ids_sha256", "decoded", "decoded_sha256", *(["ids"] if keep_ids else [])],
        )


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and ids (array of int) of every row, by its whole text.

    `vocabulary` is the text of the vocabulary file. A null or empty text has no ids.
    Repeated rows each get their ids. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_encode, vocabulary), f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id") -> DataFrame:
    """Add the decoded text, and digests of the ids and of that text, to encoded rows.

    Returns `id_col`, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    numbers), decoded, and decoded_sha256 (of its UTF-8 bytes). Null ids count as none.
    """
    rows = encoded.select(F.col(id_col).alias("id"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_decode, vocabulary, False), f"id {id_type}, {_DECODED}").withColumnRenamed("id", id_col)


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of `decode_ids`, and the ids, of every row; both ways in one Python worker."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    id_type = rows.schema["id"].dataType.simpleString()

    def both(batches: Batches) -> Batches:
        return _decode(vocabulary, True, _encode(vocabulary, batches))

    return rows.mapInArrow(both, f"id {id_type}, {_DECODED}, ids array<int>").withColumnRenamed("id", id_col)
