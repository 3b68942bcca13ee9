"""Find personal data: fixed patterns plus the spans that a character model adds."""

from __future__ import annotations

import hashlib
import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.batches import score_texts
from feedstar.llm.char_tagger import KINDS, CharTagger, trained_tagger

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does; saying so keeps long runs linear.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")

SCHEMA = (
    "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
    "personal array<struct<kind:string,start:int,end:int,text:string>>"
)


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses found from each at sign outwards, so that long words cost nothing."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", at + 1)
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind index, start, end) of the fixed patterns, by kind and start."""
    if not MARK.search(text):
        return []
    found = [(0, s, e) for s, e in _emails(text)]
    found += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, m.start(), m.end()))
    found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdecimal, m[0])) <= 15]
    return found


def _build(tagger: CharTagger):
    def score(texts: list[str]) -> dict[str, list]:
        written = lambda spans: ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)
        rows: dict[str, list] = {name: [] for name in ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "personal")}
        for text, tagged in zip(texts, tagger.spans(texts)):
            base = base_spans(text)
            added = [x for x in tagged if all(x[2] <= s or e <= x[1] for _, s, e in base)]
            spans = sorted(base + added)
            for k, kind in enumerate(KINDS):
                rows[f"n_{kind}"].append(sum(x[0] == k for x in base))
            rows["base_sha256"].append(hashlib.sha256(written(base).encode()).hexdigest())
            rows["spans"].append(written(spans))
            rows["personal"].append([{"kind": KINDS[k], "start": s, "end": e, "text": text[s:e]} for k, s, e in spans])
        return rows

    return score


def find_personal_data(docs: DataFrame, text: str = "text", tagger: CharTagger | None = None) -> DataFrame:
    """*docs* with the e-mail and IP addresses, card and phone numbers of each whole text.

    Adds ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` (fixed patterns),
    ``base_sha256`` (digest of their spans), ``spans`` and ``personal`` (all
    spans).  The character model adds what the patterns miss, such as numbers
    written without a country code; it never removes or overlaps their spans.
    *tagger* defaults to one trained on generated examples.

    Null and empty texts hold nothing.  Repeated rows are scanned alike.
    """
    build = partial(_build, tagger or trained_tagger())
    found = docs.withColumn("_found", score_texts(F.col(text), SCHEMA, build))
    names = ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "personal")
    return found.withColumns({name: F.col("_found")[name] for name in names}).drop("_found")
