"""Texts that share an identifier, or have none, are documents of their own; all texts are made up."""

import os
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import line_dedup, ngram_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, language string"


def prose(seed, size=60):
    words = "the river runs under green hills while seven birds sing about winter snow and old paper boats".split()
    return " ".join(np.random.default_rng(seed).choice(words, size)) + "."


def test_repeated_lines_of_one_identifier(spark):
    rows = [(0, "all rights reserved\nfirst"), (1, "all rights reserved\nsecond"), (1, "entirely different words\nthird"), (None, "second")]
    for order in (rows, rows[::-1]):
        out = line_dedup.drop_repeated_lines(spark.createDataFrame(order, "doc_id long, text string"))
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in out.collect()) == [
            (-1, "second"), (0, "all rights reserved\nfirst"), (1, "entirely different words\nthird"), (1, "second")
        ]


def test_near_copies_of_one_identifier(spark):
    a, b = prose(1), prose(2)
    rows = [(5, a), (7, b), (7, f"{a} End"), (9, f"{b} End"), (None, f"{a} Close"), (7, b)]
    for order in (rows, rows[::-1]):
        out = ngram_join.similar_documents(spark.createDataFrame(order, "doc_id long, text string"))
        assert sorted((r.doc_id or -1, r.component_id) for r in out.collect()) == [(-1, 5), (5, 5), (7, 5), (7, 7), (7, 7), (9, 7)]


def test_pipeline_keeps_every_clean_text_in_order(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no vocabulary folder")
    import corpus_pipeline

    own = [(i % 5 if i % 3 else None, prose(i), "en", f"s{i % 2}", 1, "x") for i in range(40)]
    copies = [own[0], (8, own[3][1] + " End", None, None, None, None), (9, None, "en", None, None, None)]
    docs = spark.createDataFrame([*own, *copies], SCHEMA)
    scratch = corpus_pipeline.scratch_path(spark, "test")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        last = docs.columns if k < 4 else None
        made = stage(spark, docs, "")
        assert last is None or made.columns == last
        made.write.parquet(f"{scratch}/{k}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{k}")
        if k == 2:
            # Neither a missing nor a shared identifier costs a text.
            assert sorted(r.text for r in docs.collect()) == sorted(r[1] for r in own)
    out = docs.orderBy("training_position").collect()
    assert len({r.training_position for r in out}) == len(out) == before.count()
    written = [r.text for k in sorted(f for f in os.listdir(f"{scratch}/3".removeprefix("file:")) if f.endswith("parquet"))
               for r in spark.read.parquet(f"{scratch}/3/{k}").select("text").collect()]
    assert [r.decoded.replace(" ", "").replace("</w>", "") for r in out] == [t.replace(" ", "") for t in written]
    assert all(a.training_position < b.training_position for a, b in pairwise(out))
    assert all(r.n_tokens == len(r.ids) for r in out)
