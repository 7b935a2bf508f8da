"""Finding personal data in texts: patterns propose, checksums confirm, context scores.

Kinds: ``email``, ``ip`` (IPv4), ``card`` (payment cards, confirmed by the Luhn
checksum), ``phone`` (international numbers) and ``iban`` (bank accounts, confirmed
by the mod-97 checksum). Each span gets a score from 0 to 1: what its kind is
worth by itself, raised where a fitting word stands shortly before it.

Edge cases: a null text is scanned as an empty one. The patterns take the leftmost
match and go on behind it; a match that fails its check is not tried again from a
later start. Only bank accounts are: several may stand in a row, divided by blanks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.llm.secret_scan import count_kind, listed
from kahu.llm.texts import one_by_one, pick, scan_texts

KINDS = ("email", "ip", "card", "phone", "iban")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only: a later start gives nothing new.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# How long the account numbers of each country are.
IBAN_LENGTHS = {
    country: int(length)
    for length, *countries in map(
        str.split,
        (
            "15 NO", "16 BE", "18 DK FI FO GL NL SD", "19 MK SI", "20 AT BA EE KZ LT LU XK", "21 CH HR LI LV",
            "22 BG BH CR DE GB GE IE ME RS VA", "23 AE GI IL IQ TL", "24 AD CZ ES MD PK RO SA SE SK TN VG", "25 LY PT ST",
            "26 IS TR", "27 FR GR IT MC MR SM", "28 AL AZ BY CY DO GT HU LB PL SV", "29 BR EG PS QA UA", "30 JO KW MU",
            "31 MT SC", "32 LC",
        ),
    )
    for country in countries
}

ALONE = {"email": 0.9, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.9}
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|address|server|host|login", re.IGNORECASE),
    "card": re.compile(r"card|visa|master|credit|debit|pay", re.IGNORECASE),
    "phone": re.compile(r"phone|call|tel|mobile|fax|contact", re.IGNORECASE),
    "iban": re.compile(r"iban|bank|account|transfer", re.IGNORECASE),
}
NEARBY = 40
CONTEXT_GAIN = 0.5

SPAN = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number's letters and digits give remainder 1, as ISO 13616 asks."""
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each @: the local part reaches back to the last match at most."""
    done, at = 0, text.find("@")
    while at >= 0:
        if at > done and text[at - 1] in LOCAL and (m := DOMAIN.match(text, at)):
            start = at - 1
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            yield start, m.end()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def digits_of(part: str) -> str:
    return "".join(c for c in part if "0" <= c <= "9")


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """IBANs. Words after a spaced number may look like its end, so shorter ends are tried too.

    The end that gives the length usual in the country comes first, then longer ones before shorter ones.
    """
    m = IBAN.search(text)
    while m:
        start, end, ends = m.start(), m.end(), []
        while end - start >= 15:
            ends.append((end, text[start:end].replace(" ", "")))
            end = text.rfind(" ", start, end)
        ends.sort(key=lambda e: len(e[1]) != IBAN_LENGTHS.get(e[1][:2]))
        done = next((end for end, account in ends if mod97(account)), None)
        if done:
            yield start, done
        m = IBAN.search(text, done or start + 1)


def matches(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind number, end) of each confirmed span."""
    for a, b in emails(text):
        yield a, 0, b
    for m in IP.finditer(text):
        parts = (p.lstrip("0") for p in m[0].split("."))
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield m.start(), 1, m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            yield m.start(), 2, m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(digits_of(m[0])) <= 15:
                yield m.start(), 3, m.end()
    for a, b in accounts(text):
        yield a, 4, b


def make_scan():
    def scan(text: str | None) -> dict:
        text = text or ""
        rows = []
        for start, kind, end in sorted(matches(text)):
            name = KINDS[kind]
            near = CONTEXT[name].search(text, max(0, start - NEARBY), start)
            score = ALONE[name] + (1 - ALONE[name]) * CONTEXT_GAIN * bool(near)
            rows.append({"kind": name, "start": start, "end": end, "score": score})
        return {"spans": rows}

    return one_by_one(scan)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each kind, their digest, and every span with its score."""
    found = scan_texts(pick(docs, "doc_id", "text"), "text", make_scan, f"spans {SPAN}", "found")
    spans = F.col("found.spans")
    base = F.filter(spans, lambda s: s["kind"] != "iban")
    return found.select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        spans.alias("scored_spans"),
    )
