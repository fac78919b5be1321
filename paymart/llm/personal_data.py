"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

#: Kinds with fixed rules, then those that need a checksum and a good enough score.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "short_card")
#: Least score of the kinds outside BASE_KINDS.
THRESHOLD = 0.5

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Z0-9])(?=([A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Z0-9])))")
#: Length of a country's account numbers, without spaces.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_DIGIT = re.compile("[0-9]")

#: Score without context, and words that raise it by 0.2 within 40 characters before the span.
_SCORES = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8, "short_card": 0.4}
_CONTEXT = {
    "email": re.compile("mail|contact|write|schreib|correo", re.I),
    "ip": re.compile(r"\bip\b|address|server|host|client", re.I),
    "card": re.compile("card|visa|credit|payment|karte|carte|tarjeta", re.I),
    "phone": re.compile("phone|tel|call|mobile|fax|anruf|appel|llam", re.I),
    "iban": re.compile("iban|account|bank|konto|compte|cuenta", re.I),
    "short_card": re.compile("card|amex|diners|credit|karte|carte|tarjeta", re.I),
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ to both sides, so that a long run of letters is read once."""
    floor, at = 0, text.find("@")
    while at >= 0:
        before = text[floor:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if local else None
        if match:
            yield at - local, match.end()
        floor = match.end() if match else at + 1
        at = text.find("@", floor)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers cut to their country's length, as words in capitals and numbers may follow them.

    Countries without a fixed length take all that looks like a part of the number.
    """
    floor = 0
    for m in _IBAN.finditer(text):
        start, end = m.span(1)
        length = _IBAN_LENGTHS.get(m[1][:2])
        if length:
            end = start + length + (length - 1) // 4 * (m[1][4] == " ")
        whole = end <= m.end(1) and (end == m.end(1) or text[end] == " ")
        if start >= floor and whole and mod97(text[start:end].replace(" ", "")):
            yield start, end
            floor = end


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = _digits(m[0]) if len(m[0]) <= 38 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card" if len(digits) >= 16 else "short_card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end


def find_spans(text: str | None) -> list[Span]:
    """Personal data in ``text``, by kind and then by place; offsets count code points."""
    found = []
    for kind, start, end in _proposed(text or ""):
        near = bool(_CONTEXT[kind].search(text, max(0, start - 40), start))
        score = round(_SCORES[kind] + 0.2 * near, 2)
        if kind in BASE_KINDS or score >= THRESHOLD:
            found.append(Span(kind, start, end, score))
    return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of each document: doc_id, spans (kind, start, end, score).

    A null or empty text has none; repeated rows are searched each; an empty
    table gives no rows.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(text)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    rows = docs.select(docs["doc_id"].cast("string").alias("doc_id"), "text")  # ids with nulls stay exact as text
    found = rows.mapInPandas(search, "doc_id string, spans array<struct<kind string, start long, end long, score double>>")
    return found.withColumn("doc_id", found["doc_id"].cast("long"))


def mask_edits(text: str | None) -> list[tuple[int, int, str]]:
    """Replacements (start, end, new text) that hide the personal data of ``text``."""
    edits, end = [], 0
    for s in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if s.start >= end:
            edits.append((s.start, s.end, f"[{s.kind}]"))
            end = s.end
    return edits
