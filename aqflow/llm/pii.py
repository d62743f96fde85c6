"""Find personal data: locate anchors in one scan, then expand each by a local parser."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "account", "secret", "login")
BASE_KINDS = KINDS[:4]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"[\s:#.]*(?:no|nr|number)?[\s:#.]*([0-9](?:[ -]?[0-9]){5,19})(?![0-9])")
SECRET = re.compile(r"\s*[:=]\s*[\"']?([^\s\"']{8,})")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)")

# Words that announce an account number or a secret.
ACCOUNT_CUES = ("account", "acct", "iban", "konto", "compte", "cuenta")
SECRET_CUES = ("token", "password", "passwd", "secret", "api_key", "apikey")


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """All anchors: at-signs, schemes, digits, plus signs and cue words."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for text, kind in (("@", "at"), ("+", "plus"), ("://", "scheme")):
        found.add_word(text, (kind, len(text)))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for text in {cue, cue.capitalize(), cue.upper()}:
                found.add_word(text, (kind, len(text)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans (start, end) in code points of every kind, in text order.

    For the base kinds this gives what scanning the text with the kind's
    pattern from left to right gives: ``free`` is where the kind's next match
    may start, and a candidate that fails its check still uses up its text.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)
    tried = -2  # the last digit seen; the rest of its run cannot start an address

    def take(kind: str, match: re.Match | None, good) -> None:
        if match:
            free[kind] = match.end()
            if good(match[0]):
                spans[kind].append(match.span())

    for end, (anchor, length) in anchors().iter(text):
        at = end - length + 1
        if anchor == "digit":
            if at >= free["card"]:
                take("card", CARD.match(text, at), lambda found: 13 <= len(
                    digits := re.sub("[ -]", "", found)) <= 19 and passes_luhn(digits))
            if at >= free["ip"] and at != tried + 1:
                take("ip", IP.match(text, at), lambda found: all(
                    len(part) <= 3 and int(part or 0) <= 255
                    for part in (piece.lstrip("0") for piece in found.split("."))))
            tried = at
        elif anchor == "at":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            domain = DOMAIN.match(text, at + 1) if start < at else None
            if domain:
                free["email"] = domain.end()
                spans["email"].append((start, domain.end()))
        elif anchor == "plus":
            if at >= free["phone"]:
                take("phone", PHONE.match(text, at),
                     lambda found: 9 <= sum(c.isdigit() for c in found) <= 15)
        elif anchor == "scheme":
            if login := LOGIN.match(text, end + 1):
                spans["login"].append(login.span())
        elif end >= free[anchor]:
            expand = ACCOUNT if anchor == "account" else SECRET
            match = expand.match(text, end + 1)
            found = match.span(1) if match else None
            if anchor == "account" and not match:
                iban = IBAN.search(text, end + 1, end + 50)
                found = iban.span() if iban and is_iban(iban[0]) else None
            if found:
                free[anchor] = found[1]
                spans[anchor].append(found)
    return spans


def joined(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of all spans by kind, then start, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Personal data in every whole text: doc_id, counts, base_sha256, spans.

    Emails, IP addresses, card and phone numbers are the base kinds; cue words
    and URL schemes add account numbers, secrets and logins.  Texts are read
    one by one and never cut.  A null or empty text has no spans; repeated rows
    give repeated results.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(text or "") for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"]} | {
                f"n_{kind}": [len(spans[kind]) for spans in found] for kind in BASE_KINDS} | {
                "base_sha256": [hashlib.sha256(joined(spans, BASE_KINDS).encode()).hexdigest()
                                for spans in found],
                "spans": [joined(spans, KINDS) for spans in found]})

    counts = ", ".join(f"n_{kind} bigint" for kind in BASE_KINDS)
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text")).mapInPandas(
        scan, f"doc_id bigint, {counts}, base_sha256 string, spans string")
