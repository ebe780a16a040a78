"""Replace personal data by surrogates that read alike and stay consistent.

Each different person, address or number of the corpus gets one surrogate, made from
a secret key, of the same kind and format; names keep gender and script. Surrogates
are checked against each other and against all real values over the whole corpus,
and those that collide are drawn again, so different values stay different and every
mention of one value gets the same surrogate.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"\d{1,3}(?:\.\d{1,3}){3}(?![\w.]*\d)")
_DATE = re.compile(r"(?:\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4})(?!\d)")
# Addresses and dates come first, so that a number after them is not taken for their rest.
# Nor does a number begin with the minutes of a time.
_NUMBER = re.compile(
    rf"(?<![\w.,])(?!(?<=\d:)\d\d\b)(?:{_ADDRESS.pattern}|{_DATE.pattern}|(?:\+|\(?(?=\d))[\d(](?:[ ().-]{{0,2}}\d){{6,}}(?!\w))"
)
_VALUE = re.compile(r"[:=]\s*[\"']?([A-Za-z0-9_/+.~-]{8,})")
_SECRET_NAME = re.compile(r"(?i)(?:password|passwd|pwd|secret|token|api[_ -]?key)[\"']?\s*$")
# An account number that begins with a country, with or without blanks.
_IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
# Forms of address, by the gender they state.
_TITLES = {
    "male": ["Mr", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Signor", "Господин", "Κύριος"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Signora", "Госпожа", "Κυρία"],
    "surname": ["Dr", "Prof", "Professor", "Doctor"],
}
# Common given names; with a surname after them they need no form of address.
_GIVEN = {
    "male": (
        "Adam Alexander Andreas Andrew Anthony Brian Carlos Charles Daniel David Edward François George Giovanni "
        "Giuseppe Hans Ivan Jacques James Jean John José Joseph Joshua Juan Jürgen Kenneth Kevin Klaus Luis Marco "
        "Matthew Michael Miguel Paul Pedro Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang "
        "Александр Дмитрий Иван Сергей Γιώργος Νίκος"
    ).split(),
    "female": (
        "Ana Anna Barbara Carmen Claire Elena Elizabeth Emily Francesca Giulia Ingrid Isabelle Jane Jennifer Jessica "
        "Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary María Michelle Monika Nancy Patricia Petra Sabine "
        "Sandra Sarah Sophie Susan Ursula Анна Елена Мария Наталья Ольга Ελένη Μαρία"
    ).split(),
}
_GENDER = {name: gender for gender, names in _GIVEN.items() for name in names}
_NAME_KINDS = ("female", "male", "surname")
# A capitalised word; O'Neil is one, and so is the name in Smith's.
_NAME = regex.compile(r"(?<!\p{L})\p{Lu}(?:\p{L}|['’-](?=\p{Lu}))+")
_FULL_NAME = rf"{_NAME.pattern}(?: (?:\p{{Lu}}\. |(?:van|von|der|den|de|la|del|di|da) ){{0,3}}{_NAME.pattern}){{0,2}}"
_TITLE = "|".join(t for titles in _TITLES.values() for t in titles)
_ADDRESSED = regex.compile(rf"\b(?P<titles>(?:(?:{_TITLE})\b\.?[ \n])+)(?P<name>{_FULL_NAME})")
_GIVEN_NAME = re.compile("(?:" + "|".join(_GENDER) + ") ")
_AFTER_GIVEN = regex.compile(rf"(?:\p{{Lu}}\. |(?:van|von|der|den|de|la|del|di|da) ){{0,3}}(?P<name>(?<=[ ]){_NAME.pattern})")
# Consonants, vowels and the last letters of male and female names, by script.
_SCRIPTS = {
    "latin": ("bdfgklmnprstv", "aeiou", {"m": "o", "f": "a"}),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", {"m": "й", "f": "а"}),
    "greek": ("βγδκλμνπρστ", "αειου", {"m": "ς", "f": "α"}),
}


def _iban_rest(account: str) -> int:
    """An account number's remainder modulo 97, which is 1 when its check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _persons(text: str) -> dict[str, str]:
    """The parts of the names that the text introduces, in lower case, with their kind.

    A name is introduced by a form of address or by a common given name before a surname.
    """
    found: dict[str, str] = {}

    def add(part: str, kind: str) -> None:
        # A part known as a given name stays one.
        found[part.lower()] = min(kind, found.get(part.lower(), kind))

    for m in _ADDRESSED.finditer(text):
        titles = regex.findall(r"\p{L}+", m["titles"])
        stated = min(kind for kind in _NAME_KINDS for t in titles if t in _TITLES[kind])
        *given, last = _NAME.findall(m["name"])
        for part in given:
            add(part, _GENDER.get(part, stated))
        add(last, "surname")
    for m in _GIVEN_NAME.finditer(text):
        if m.start() and (text[m.start() - 1].isalnum() or text[m.start() - 1] in "-'’"):
            continue
        if after := _AFTER_GIVEN.match(text, m.end()):
            given = m[0][:-1]
            add(given, _GENDER[given])
            add(after["name"], _GENDER.get(after["name"], "surname"))
    return found


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Begin, end, kind and plain value of each piece of personal data, in order, not overlapping.

    Every capitalised mention of a name counts once the text introduces it anywhere.
    """
    found = []
    for m in _IBAN.finditer(text):
        account = m[0].replace(" ", "")
        if _iban_rest(account) == 1:
            found.append((*m.span(), "iban", account))
    if "@" in text:
        found += [(*m.span(), "email", m[0].lower()) for m in _EMAIL.finditer(text)]
    for m in _VALUE.finditer(text):
        if _SECRET_NAME.search(text, max(0, m.start() - 24), m.start()):
            found.append((*m.span(1), "secret", m[1]))
    for m in _NUMBER.finditer(text):
        digits = re.sub(r"\D", "", m[0])
        if _ADDRESS.fullmatch(m[0]):
            if all(int(part) < 256 for part in m[0].split(".")):
                found.append((*m.span(), "address", m[0]))
        elif not _DATE.fullmatch(m[0]):
            found.append((*m.span(), "phone" if len(digits) < 13 else "account", digits))
    if persons := _persons(text):
        for m in _NAME.finditer(text):
            if kind := persons.get(m[0].lower()):
                found.append((*m.span(), kind, m[0].lower()))
    found.sort(key=lambda x: (x[0], -x[1]))
    out, end = [], 0
    for entity in found:
        if entity[0] >= end:
            out.append(entity)
            end = entity[1]
    return out


def _check_digit(digits: str) -> str:
    """The last digit that card numbers carry as a checksum of the others."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """The surrogate of a plain value; later attempts give others, and from the eighth on longer ones."""
    seed = hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256")
    draw = np.random.default_rng(int.from_bytes(seed))
    longer = attempt // 8
    if kind in _NAME_KINDS:
        script = "cyrillic" if regex.search(r"\p{Cyrillic}", value) else "greek" if regex.search(r"\p{Greek}", value) else "latin"
        consonants, vowels, last = _SCRIPTS[script]
        size = max(2, (len(value) + 1) // 2) + longer
        name = "".join(str(draw.choice([*consonants])) + str(draw.choice([*vowels])) for _ in range(size))
        return name if kind == "surname" else name[:-1] + last["m" if kind == "male" else "f"]
    if kind == "address":
        return ".".join(str(x) for x in draw.integers(1, 255, 4))

    def like(text: str) -> str:
        return "".join(
            str(draw.integers(0, 10)) if c.isdigit()
            else chr(draw.integers(97, 123)) if c.islower()
            else chr(draw.integers(65, 91)) if c.isupper()
            else c
            for c in text
        )

    if kind == "email":
        user, host = value.split("@")
        name, dot, suffix = host.rpartition(".")
        return like(user) + like("x" * longer) + "@" + like(name) + dot + suffix
    if kind == "secret":
        if re.fullmatch("[0-9a-f]+", value):
            return "".join(f"{x:x}" for x in draw.integers(0, 16, len(value) + longer))
        return like(value + "0" * longer)
    if kind == "iban":
        body = like(value[4:] + "0" * longer)
        return f"{value[:2]}{98 - _iban_rest(value[:2] + '00' + body):02d}{body}"
    digits = value[0] + like(value[1:] + "0" * longer)
    if kind == "account" and _check_digit(value[:-1]) == value[-1]:
        return digits[:-1] + _check_digit(digits[:-1])
    return digits


def write_like(mention: str, kind: str, plain: str) -> str:
    """A plain surrogate in the format of the mention it replaces."""
    if kind in ("phone", "account"):
        digits = iter(plain)
        return "".join(next(digits) if c.isdigit() else c for c in mention) + "".join(digits)
    if kind == "iban":
        letters = iter(plain)
        return "".join(c if c == " " else next(letters) for c in mention) + "".join(letters)
    if kind in _NAME_KINDS:
        return plain.upper() if mention.isupper() else plain.capitalize()
    return plain.upper() if kind == "email" and mention.isupper() else plain


def _distinct_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, plain): one surrogate for each value, none used twice and none a real value."""
    settled, attempt = None, 0
    waiting = values
    while True:
        def draw(batches: Iterator[pa.RecordBatch], attempt: int = attempt) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch.column("kind").to_pylist(), batch.column("value").to_pylist(), strict=True)
                plain = [surrogate(k, v, attempt, key) for k, v in pairs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("kind"), batch.column("value"), pa.array(plain, pa.string())],
                    ["kind", "value", "plain"],
                )

        drawn = waiting.mapInArrow(draw, "kind string, value string, plain string")
        taken = values.select("kind", F.col("value").alias("plain"))
        if settled is not None:
            taken = taken.union(settled.select("kind", "plain"))
        first = drawn.groupBy("kind", "plain").agg(F.min("value").alias("value"))
        won = first.join(taken, ["kind", "plain"], "left_anti").select("kind", "value", "plain")
        settled = (won if settled is None else settled.union(won)).checkpoint()
        waiting = values.join(settled, ["kind", "value"], "left_anti").checkpoint()
        if waiting.isEmpty():
            return settled
        attempt += 1


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text with surrogates in place of personal data.

    Finds e-mail and network addresses, telephone, card and account numbers, secrets
    after a name such as `password=`, and names that the text introduces by a form of
    address or a common given name, with all their other mentions in that text. A name
    that comes only without either is not found. Returns
    `id_col`, text, and replaced: kind, begin and end in the original text, and
    surrogate of each replacement, in order.

    A null text stays null. Repeated rows each come back with the same surrogates, also
    those without an identifier. The same key gives the same surrogates as long as the
    corpus brings no new collision. An empty table gives no rows. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).withColumn(
        "row", F.concat(F.xxhash64("id", "body"), F.lit("-"), F.hash("body"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (row, *entity)
                for row, text in zip(batch.column("row").to_pylist(), batch.column("body"), strict=True)
                if text.is_valid
                for entity in find_entities(text.as_py())
            ]
            columns = [*zip(*found, strict=True)] or [()] * 5
            types = [pa.string(), pa.int32(), pa.int32(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["row", "begin", "end", "kind", "value"]
            )

    mentions = rows.mapInArrow(find, "row string, begin int, end int, kind string, value string").checkpoint()
    # A name has one surrogate, also where some texts show it as a given name and others do not.
    kinds = F.when(F.col("kind").isin(*_NAME_KINDS), "name").otherwise(F.col("kind"))
    mentions = mentions.withColumn("group", kinds)
    values = mentions.groupBy("group", "value").agg(F.min("kind").alias("kind")).select("kind", "value").checkpoint()
    chosen = _distinct_surrogates(values, key).withColumn("group", kinds)
    spans = (
        mentions.drop("kind").join(chosen, ["group", "value"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("begin", "end", "kind", "plain"))).alias("spans"))
    )

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, replaced = [], []
            for body, spans in zip(batch.column("body"), batch.column("spans"), strict=True):
                if not spans.is_valid:
                    texts.append(body.as_py())
                    replaced.append([])
                    continue
                text, at, parts, own = body.as_py(), 0, [], []
                for s in spans.as_py():
                    new = write_like(text[s["begin"] : s["end"]], s["kind"], s["plain"])
                    parts += text[at : s["begin"]], new
                    at = s["end"]
                    own.append({"kind": s["kind"], "begin": s["begin"], "end": s["end"], "surrogate": new})
                texts.append("".join(parts) + text[at:])
                replaced.append(own)
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("surrogate", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(texts, pa.string()), pa.array(replaced, kinds)], ["id", "text", "replaced"]
            )

    id_type = rows.schema["id"].dataType.simpleString()
    return (
        rows.join(spans, "row", "left")
        .select("id", "body", "spans")
        .mapInArrow(
            replace,
            f"id {id_type}, text string, replaced array<struct<kind:string,begin:int,end:int,surrogate:string>>",
        )
        .withColumnRenamed("id", id_col)
    )
