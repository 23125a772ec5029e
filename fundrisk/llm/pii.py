"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them.

Numbers of all kinds lie in short islands of digits and separators, so a text is scanned once
for islands and once for ``@``, and the exact patterns run only there. All patterns read each
character a bounded number of times, whatever the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrisk.llm.words import text_slices

#: Kinds in the order in which spans with the same start are listed. The first four are
#: reported whenever their pattern and checks hold, the others if their score reaches the threshold.
KINDS = ("email", "ip", "card", "phone", "iban", "id_number")
ALWAYS = KINDS[:4]

_ISLAND = re.compile(r"[0-9+][0-9+ ().\-]*+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"[A-Z]{2}[0-9]{2}")
_IBAN_REST = r"(?: ?[A-Z0-9]){%s}(?![A-Za-z0-9])"
_ID_NUMBER = re.compile(r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DIGITS = re.compile(r"[0-9]")

#: Characters of an international bank account number, by length, and the countries that use it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN_RESTS = {c: re.compile(_IBAN_REST % (n - 4)) for n, countries in IBAN_LENGTHS.items() for c in countries.split()}
_OTHER_REST = re.compile(_IBAN_REST % "11,30")

#: Words near a span that speak for its kind.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "id_number": ("ssn", "social security", "tax id", "identity"),
}
CONTEXT_CHARS = 40
#: Score of a match by how far its own form proves it: a checksum more than a mere pattern.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.5, "iban": 0.9, "id_number": 0.4}


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97_valid(iban: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with a domain after it, and the longest run of name characters before it."""
    last, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            last = domain.end()
            yield start, last
        else:
            last = max(last, at + 1)
        at = text.find("@", max(at + 1, last))


def _numbers(text: str) -> Iterator[tuple[str, int, int]]:
    for island in _ISLAND.finditer(text):
        start, end = island.span()
        if end - start < 7:
            continue
        for m in _IP.finditer(text, start, end):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                yield "ip", *m.span()
        for m in _CARD.finditer(text, start, end):
            digits = "".join(_DIGITS.findall(m[0]))
            if 12 <= len(digits) <= 19 and luhn_valid(digits):
                yield "card", *m.span()
        for m in _PHONE.finditer(text, start, end):
            if 9 <= len(_DIGITS.findall(m[0])) <= 15:
                yield "phone", *m.span()
        for m in _ID_NUMBER.finditer(text, start, end):
            yield "id_number", *m.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Each number is as long as its country's are, so that words after it are not taken in."""
    last = 0
    for m in _IBAN_START.finditer(text):
        start = m.start()
        if start < last or (start and text[start - 1].isalnum()):
            continue
        rest = _IBAN_RESTS.get(m[0][:2], _OTHER_REST).match(text, m.end())
        if rest and mod97_valid(text[start : rest.end()].replace(" ", "")):
            last = rest.end()
            yield start, last


def find_spans(text: str, threshold: float = 0.6) -> list[tuple[int, int, str, float]]:
    """``start, end, kind, score`` of every span, by start and then kind; ends are exclusive."""
    found = [("email", *s) for s in _emails(text)] + list(_numbers(text)) + [("iban", *s) for s in _ibans(text)]
    spans = []
    for kind, start, end in found:
        near = (text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]).lower()
        score = min(1.0, SCORES[kind] + 0.3 * any(re.search(rf"\b{w}", near) for w in CONTEXT[kind]))
        if kind in ALWAYS or score >= threshold:
            spans.append((start, end, kind, score))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame, threshold: float = 0.6, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: ``<id>, spans``, an array of ``start, end, kind, score``.

    Positions count characters (code points) of the whole text from 0. A null or empty text
    has no spans. Other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "end", "kind", "score")
        for rows, texts in text_slices(batches):
            found = [[dict(zip(names, s, strict=True)) for s in find_spans(t.decode(), threshold)] for t in texts]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(found, _SPANS)], ["id", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<start: long, end: long, kind: string, score: double>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_column)
