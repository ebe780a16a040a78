"""Hard negatives, repaired conversations and order-sensitive fingerprints; all rows are made up."""

import heapq

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm.hard_negatives import hard_negatives
from patronage.llm.order_minhash import add_fingerprints, likeness
from patronage.llm.turn_repair import repair_conversations

VECTORS = "vec_id long, embedding array<float>, label string, language string"


def brute_negatives(rows, step):
    usable = {}
    for i, v, label, _ in sorted((r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None), key=lambda r: (r[0], r[2])):
        if all(x is not None and np.isfinite(x) for x in v):
            usable.setdefault(i, (np.floor(256 * np.array(v, np.float32).astype(float)), label))
    found = set()
    for i, (v, label) in usable.items():
        if i % step == 0:
            score = {j: int(w @ v) for j, (w, _) in usable.items() if j != i and len(w) == len(v)}
            first = lambda ids: sorted(ids, key=lambda j: (-score[j], j))
            for p in first(j for j in score if usable[j][1] == label)[:5]:
                fit = [j for j in score if usable[j][1] != label and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
                found |= {(i, p, k, j, score[p], score[j]) for k, j in enumerate(first(fit)[:3], 1)}
    return found


@pytest.mark.parametrize("block", [200, 1 << 20])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("patronage.llm.hard_negatives.BLOCK_NUMBERS", block)
    monkeypatch.setattr("patronage.llm.hard_negatives.CELL_ROWS", 8)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6)).tolist(), "abc"[i % 3], "x") for i in range(150)]
    rows += [(150 + k, rows[0][1], "b", "x") for k in range(9)]  # ties
    rows += [(200, None, "a", None), (201, [float("nan")] * 6, "a", None), (202, [None] * 6, "b", None), (203, rows[1][1], None, None)]
    rows += [(204, [1.0, 2.0], "a", None), (205, [0.0] * 6, "a", None), rows[3], (10, rows[4][1], "a", None), (None, rows[5][1], "a", None)]
    table = spark.createDataFrame(rows, VECTORS)
    out = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in out.collect()} == brute_negatives(rows, 10)
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def cheapest(rows):
    """Cheapest, then ASCII-least edits by a search over all of them."""
    seen, faults = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        faults.append("-" if not words or (role, text) in seen else "~" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    after, turn = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}], "uuau"
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, i, q, out = heapq.heappop(heap)
        if i == len(rows) and q in (0, 3):
            return cost, edits, [(r, t) for r, t in out]
        if (i, q) in done:
            continue
        done.add((i, q))
        role = {"u": "user", "a": "assistant"}[turn[q]]
        heapq.heappush(heap, (cost + 2, edits + "I", i, after[q][turn[q]], (*out, (role, ""))))
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, q, out))
            own, text = rows[i]
            if faults[i] != "-":
                extra = faults[i] == "~"
                if own[:1] in after[q]:
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, after[q][own[0]], (*out, rows[i])))
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", i + 1, after[q][turn[q]], (*out, (role, text))))


def test_conversation_repair_matches_search(spark):
    rng = np.random.default_rng(3)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Yes.", "no", " ", "", "Why?", "Well!\n"]
    # One conversation holds most rows, so that it spreads over several partitions.
    sizes = [700, *rng.integers(1, 12, 40)]
    rows = [
        (c, t, roles[rng.integers(len(roles))], texts[k] + (f" {t}." if k in (0, 4) else ""), "x")
        for c, n in enumerate(sizes) for t in range(n) for k in [rng.integers(len(texts))]
    ]
    rows += [rows[5]] * 3 + [(7, None, "user", "First?", None), (900, 0, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, language string")
    conf = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf, "false")
    try:
        edits = repair_conversations(table).orderBy("conv_id", "place").collect()
    finally:
        spark.conf.unset(conf)
    assert len({e.place >> 33 for e in edits if e.conv_id == 0}) > 2
    for c in {r[0] for r in rows}:
        own = [e for e in edits if e.conv_id == c]
        given = sorted([r for r in rows if r[0] == c], key=lambda r: (r[1] is not None, r[1] or 0))
        cost, audit, turns = cheapest([(r[2] or "", r[3] or "") for r in given])
        assert (sum(e.cost for e in own), "".join(e.edit * e.times for e in own)) == (cost, audit)
        assert [(e.role, e.text) for e in own if e.edit != "D"] == turns
        initials = [(r[2] or "?")[:1] or "?" for r in given]
        assert sum(e.illegal for e in own) == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    assert repair_conversations(table.limit(0)).count() == 0


def test_fingerprints_follow_edits_and_order(spark):
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefghijklmnop"), 7)) for _ in range(900)]
    text = " ".join(words)
    others = {
        "same": text, "one word": text.replace(words[450], "other"), "half": " ".join(words[:450] + words[:0:-2]),
        "moved": " ".join(words[450:] + words[:450]), "unlike": text[::-1], "empty": "", "none": None, "short": "ab", "long": text * 200,
    }
    table = spark.createDataFrame([(k, text, t) for k, t in others.items()], "name string, a string, b string")
    marked = add_fingerprints(table, {"a": "one", "b": "other"})
    near = {r[0]: r[1] for r in marked.select("name", likeness(F.col("one"), F.col("other"))).collect()}
    assert near["same"] == 1 and near["one word"] > 0.9
    assert near["one word"] > near["half"] > near["unlike"]
    # The same runs in another order agree in about half of the places.
    assert 0.3 < near["moved"] < 0.7
    assert near["unlike"] == near["empty"] == near["none"] == near["short"] == 0
    prints = {r.name: r.other for r in marked.collect()}
    assert prints["empty"] == prints["none"] and len({len(p) for p in prints.values()}) == 1
    assert add_fingerprints(table.limit(0), {"a": "one"}).count() == 0
