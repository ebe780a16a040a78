import os
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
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

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and stone river green under seven walks light over time blue house paper".split()


def prose(seed, size):
    return " ".join(np.random.default_rng(seed).choice(WORDS, size))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty, null and very long texts, and repeated rows."""
    base = [prose(i, 40) for i in range(12)]
    texts = [*base, base[0], base[0], base[1] + " end", base[2].upper(), "", None, " \n", "two words", prose(99, 30_000), base[3]]
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, base[5], None, None, None)], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_exact_groups(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    for keep, best in (("smallest", min), ("largest", max)):
        out = content_sort.content_groups(docs, keep=keep, ranges=5).collect()
        assert len(out) == len(rows)
        for r in out:
            own = [i for i, t in rows if t == next(t for i, t in rows if i == r.doc_id)]
            assert (r.keep_id, r.group_size) == (best(i for i in own if i is not None), len(own))
        assert sum(r.kept for r in out) == len({t for _, t in rows})
    assert content_sort.content_groups(docs.limit(0)).count() == 0


def test_similar_documents_match_brute_force(docs):
    rows = {r.doc_id: words(r.text) for r in docs.where("doc_id is not null").collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in rows.items()}
    group = {i: i for i in rows}
    for _ in rows:
        for a, b in combinations(rows, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect() if r.doc_id is not None}
    assert found == {i: (len(sets[i]), group[i]) for i in rows}
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_overlaps_across_blocks_match_brute_force():
    draw = np.random.default_rng(1)
    sets = [np.unique(draw.integers(0, 30, draw.integers(1, 30))).astype(np.uint64) for _ in range(300)]
    block = draw.integers(0, 2, 300)
    found = {frozenset(p) for a, b in ngram_join.overlapping(sets, block, 75) for p in zip(a.tolist(), b.tolist(), strict=True)}
    wanted = {frozenset((i, j)) for i, j in combinations(range(300), 2) if block[i] != block[j]
              and 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}
    assert found == wanted


def test_signatures_agree_independently():
    draw = np.random.default_rng(4)
    pairs = [draw.integers(0, 1 << 63, 80, dtype=np.uint64) for _ in range(1500)]
    # 60 of 80 entries are shared, so the overlap is exactly 75 %.
    one, two = (ngram_join.signatures([np.sort(np.delete(p, range(k, k + 10))) for p in pairs]) for k in (0, 10))
    agreeing = (one == two).sum(axis=1)
    share = agreeing.mean() / ngram_join.SIGNATURES
    assert share == pytest.approx(0.75**ngram_join.ORDERS_A_SIGNATURE, rel=0.1)
    assert agreeing.var() < 1.25 * ngram_join.SIGNATURES * share * (1 - share)


def test_similar_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centre = draw.normal(size=(6, 16))
    made = [*(centre[draw.integers(0, 6, 2500)] + draw.normal(size=(2500, 16)) * 0.25), centre[0], centre[0]]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None]), (None, [1.0] * 16)]
    out = near_vectors.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = {r.vec_id: r for r in out.collect()}
    unit = np.array(made) / np.linalg.norm(made, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = near.sum(axis=1) - 1
    assert links.sum() > 1000
    assert all(found[i].n_links <= links[i] for i in range(len(made)))
    assert sum(found[i].n_links for i in range(len(made))) >= 0.99 * links.sum()
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, _ in odd if i)


def test_mix_meets_targets(docs):
    out = mixing.mix(docs).collect()
    assert len(out) == docs.count()
    assert all(r.taken <= 2 * r.size and r.size * len(r.positions) == r.taken for r in out)
    assert all(0 <= p <= 1 for r in out for p in r.positions)
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(docs).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_pieces_match_the_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = tokenizers.Tokenizer.from_file(str(path))
    odd = ["a<|endoftext|>b", "ΑΣ ΣΑΣ", "é it's", "aaaaaaa hahaha", "x\x85y z\x1c1", "한국어 😀😃 123", None]
    texts = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string").union(docs.select("doc_id", "text"))
    encoded = word_pieces.encode_texts(texts, path.read_text(encoding="utf-8"))
    got = Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect())
    assert got == Counter((r.doc_id, tuple(reference.encode(r.text or "", add_special_tokens=False).ids)) for r in texts.collect())
    back = word_pieces.decode_ids(encoded, path.read_text(encoding="utf-8")).where("doc_id = 2").first()
    assert back.decoded == reference.decode(reference.encode(odd[2], add_special_tokens=False).ids, skip_special_tokens=False)


def test_text_probabilities_match_brute_force(docs):
    learn = F.col("doc_id") % 4 != 1
    out = backoff_scores.score_texts(docs, learn, order=3, strength=10.0).collect()
    rows = [(r.doc_id, [None, *words(r.text), None]) for r in docs.collect()]
    counts = [Counter(tuple(t[i - k : i + 1]) for d, t in rows if d is not None and d % 4 != 1 for i in range(max(1, k), len(t)))
              for k in range(3)]
    total, kinds = sum(counts[0].values()), len(counts[0])

    def log10(text):
        result = 0.0
        for i in range(1, len(text)):
            p = (counts[0][text[i],] + 1) / (total + kinds + 1)
            for k in range(1, min(i, 2) + 1):
                p = (counts[k][tuple(text[i - k : i + 1])] + 10 * p) / (counts[k - 1][tuple(text[i - k : i])] + 10)
            result += np.log10(p)
        return result

    wanted = {d: log10(t) for d, t in rows}
    assert all(r.score == pytest.approx(wanted[r.doc_id]) and r.train_tokens == total for r in out)


def test_repeated_lines_go_once(spark):
    line = prose(5, 12)
    rows = [(1, f"a\n{line}\nb"), (2, f"c\n{line.upper()}\nd\n{line}"), (3, None), (4, ""), (None, line)]
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (out[1].text, out[2].text, out[3].text, out[None].text) == (rows[0][1], "c\nd\n", "", line)
    assert [rows[1][1][s.begin : s.end].strip() for s in out[2].removed] == [line.upper(), line]


def test_short_repeated_lines_go_once(spark):
    rows = [(1, "All rights reserved.\n\none"), (2, "two\nall  rights reserved.\n\none\nthree"), (3, "one")]
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: rows[0][1], 2: "two\nthree", 3: ""}


def test_lines_of_marks_alone_stay(spark):
    rows = [(1, "one() {\n  a\n}\n\ntwo() {\n  b\n}"), (2, "three() {\n  é\n}\n---\n"), (3, "}"), (4, "  é")]
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == dict(rows) | {4: ""}


def test_repeated_passages_go_wherever_they_stand(spark):
    passage, again = prose(6, 20), prose(7, 60)
    rows = [
        (1, f"one {passage} two"),
        (2, f"é three  {passage.upper()} four\nfive"),
        (3, f"six {passage}\nseven"),
        (4, f"{again} eight {again}"),
        (5, "ha " * 12 + "ha"),
        (6, " ".join(passage.split()[:12])),
        (7, "nine " + passage.replace(" ", "\n", 3) + " ten"),
    ]
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wanted = {1: rows[0][1], 2: "é three  four\nfive", 3: "six \nseven", 4: f"{again} eight ", 5: rows[4][1], 6: rows[5][1], 7: "nine ten"}
    assert {i: r.text for i, r in out.items()} == wanted
    assert all(r.removed_characters == len(rows[i - 1][1]) - len(r.text) for i, r in out.items())


def test_repeated_runs_match_brute_force(spark):
    draw, run = np.random.default_rng(3), 13
    parts = [prose(100 + i, int(draw.integers(5, 40))) for i in range(30)]
    texts = [" ".join(parts[k] for k in draw.integers(0, 30, 6)) for _ in range(40)] + ["ha " * 60]
    seen, wanted = {}, {}
    for i, text in enumerate(texts):
        w = text.split()
        gone = set()
        for k in range(len(w) - run + 1):
            j, at = seen.setdefault(tuple(w[k : k + run]), (i, k))
            if j < i or k >= at + run:
                gone.update(range(k, k + run))
        wanted[i] = [x for k, x in enumerate(w) if k not in gone]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in line_dedup.drop_repeated_lines(docs).collect()} == wanted


def test_languages(spark):
    # Made-up pages; the last two name no language themselves.
    rows = [(i, t, la, f"www.{la}.example.org") for i, (t, la) in enumerate(
        [("the river and the stone under the house", "en"), ("der Fluss und der Stein unter dem Haus", "de")] * 20)]
    pages = spark.createDataFrame([*rows, (90, "der Stein", None, None), (91, None, "en", "x"), (92, "12 34", "de", None)],
                                  "doc_id int, text string, lang string, host string")
    model = language.train_letters(pages)
    out = {r.doc_id: r.language for r in language.identify(pages, model, declared=F.col("lang"), host=F.col("host")).collect()}
    assert out == {i: la for i, _, la, _ in rows} | {90: "de", 91: None, 92: None}


def test_quality_gradients_and_learning():
    draw = np.random.default_rng(3)
    model = quality.AttentionModel()
    x, first, label = draw.random((7, quality.FEATURES)), np.array([0, 3]), np.array([1.0, 0.0])
    grad = model.gradients(x, first, label)["tanh"][2, 3]

    def loss():
        y = model.forward(x, first)[0]
        return -np.mean(label * np.log(y) + (1 - label) * np.log(1 - y))

    low = loss()
    model.weights["tanh"][2, 3] += 1e-5
    assert (loss() - low) / 1e-5 == pytest.approx(grad, rel=1e-2, abs=1e-7)
    texts = [prose(i, 200) if i % 2 else prose(i, 100) + " " + "@@## " * 100 for i in range(80)]
    x, first = quality.passages(pa.array([*texts, None, ""]))
    bags = [x[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    model.fit(bags[:60], np.arange(60) % 2.0, steps=300)
    assert ((model.forward(x, first[:-1])[0][60:80] > 0.5) == np.arange(60, 80) % 2).all()


def test_surrogates(spark):
    # All personal data here is made up for the test.
    rows = [(1, "Frau Anna Schmidt, anna@example.org, +49 30 1234567"), (2, "Herr Schmidt: ANNA@example.org password=ab12cd34ef"),
            (3, None), (4, "Господин Иван Петров 10.0.0.1 2024-01-02")]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), b"key").collect()}
    new = {i: {dict(rows)[i][x.begin : x.end].lower(): x.surrogate for x in r.replaced} for i, r in out.items()}
    assert new[1]["schmidt"] == new[2]["schmidt"] and new[1]["anna@example.org"] == new[2]["anna@example.org"]
    assert set(new[4]) == {"иван", "петров", "10.0.0.1"} and re.fullmatch("[А-я]+", new[4]["иван"])
    assert re.fullmatch(r"\+\d\d \d\d \d{7}", new[1]["+49 30 1234567"]) and out[3].text is None
    assert not any(old in (out[i].text or "").lower() for i, own in new.items() for old in own)


def test_times_and_dates_stay_apart_from_numbers():
    # The telephone number is made up for the test.
    for before in ("12:30 ", "2024-05-06 ", "9:15 2024-05-06 "):
        text = before + "030 1234567"
        assert surrogates.find_entities(text) == [(len(before), len(text), "phone", "0301234567")]
