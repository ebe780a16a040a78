"""Names without a form of address, account numbers, and tables without labels; all data is made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.llm import language, quality, surrogates

SCHEMA = "doc_id long, text string, lang string, language string, kind string"


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Mr John Smith called. Later Smith said that John agreed.", {"john", "smith"}),
        ("Dr Jane Miller and Prof. Adam Cole", {"jane", "miller", "adam", "cole"}),
        ("Anna Schmidt's car", {"anna", "schmidt"}),
        ("Frau Prof. Dr. Julia von der Berg wrote to Mr O'Neil", {"julia", "berg", "o'neil"}),
        ("The river Thames and Anna without a surname", set()),
    ],
)
def test_every_mention_of_a_name_is_found(text, names):
    found = surrogates.find_entities(text)
    assert {value for *_, value in found} == names
    left = list(text.lower())
    for begin, end, *_ in reversed(found):
        del left[begin:end]
    assert not any(name in "".join(left) for name in names)


def test_account_numbers_with_a_country():
    plain = "DE89370400440532013000"
    for mention in (plain, "DE89 3704 0044 0532 0130 00"):
        assert surrogates.find_entities(f"to {mention}.") == [(3, 3 + len(mention), "iban", plain)]
    # Wrong check digits: no account number.
    assert not [e for e in surrogates.find_entities("DE88370400440532013000") if e[2] == "iban"]
    new = surrogates.surrogate("iban", plain, 0, b"key")
    assert new != plain and surrogates.find_entities(new) == [(0, len(new), "iban", new)]
    assert surrogates.write_like("DE89 3704 0044 0532 0130 00", "iban", new).replace(" ", "") == new


def test_a_name_has_one_surrogate_in_all_texts(spark):
    rows = [(1, "Mr John was here", None, "x", "y"), (2, "John Miller came", None, "x", "y"), (2, "Miss Miller", None, None, None),
            (None, "John Miller " * 3000, None, None, None), (3, "", None, None, None), (4, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = surrogates.replace_personal_data(docs, b"key").collect()
    texts = {(r.doc_id, len(r.replaced)): r.text for r in out}
    john = texts[1, 1].split()[1]
    miller = texts[2, 1].split()[1]
    assert texts[2, 2] == f"{john} {miller} came" and texts[None, 6000] == f"{john} {miller} " * 3000
    assert (texts[3, 0], texts[4, 0]) == ("", None)
    assert surrogates.replace_personal_data(docs.limit(0), b"key").count() == 0


def test_languages_without_labels_and_of_long_texts(spark):
    rows = [(1, "the river", None, "x", "y"), (2, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for table, size in ((docs, 2), (docs.limit(0), 0)):
        out = language.identify(table, language.train_letters(table), declared=F.col("lang")).collect()
        assert [r.language for r in out] == [None] * size
    long = [(1, "the river under the house " * 60_000, "en", None, None), (2, "der Fluss unter dem Haus " * 60_000, "de", None, None)]
    docs = spark.createDataFrame(long, SCHEMA)
    out = language.identify(docs, language.train_letters(docs)).collect()
    assert {r.doc_id: r.language for r in out} == {1: "en", 2: "de"}


def test_quality_without_labels_and_of_long_texts(spark):
    rows = [(1, "the river", None, None, None), (1, None, None, None, None), (2, "word " * 200_000, None, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(7, 1), (None, 0)], "doc_id long, label int")
    model = quality.train_quality(docs, labels)
    out = quality.score_quality(docs, model).collect()
    assert [r.score for r in out] == [0.5] * 3
    assert sum(r.passages for r in out) == 2 + int(np.ceil(200_000 / quality.PASSAGE_WORDS))
    assert quality.score_quality(docs.limit(0), model).count() == 0
