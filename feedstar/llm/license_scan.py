"""Find licence notices, spelled exactly or with a few edits."""

from __future__ import annotations

from functools import partial

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.batches import score_texts

#: Phrases that name a licence wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Short notices, as lower-case words, and the label each one gives.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}
#: Words that name the licence of a notice; edits may not change them.  Other notices are known by their text alone.
NAMES = {
    "mit": ("mit",), "apache": ("apache",), "gpl": ("gnu general public",), "lgpl": ("lesser general public",), "mpl": ("mozilla",),
    "cc-by-nc": ("cc by nc",), "cc-by-sa": ("cc by sa",), "cc-by": ("creative commons attribution 4",), "unlicense": ("public domain",),
}
#: Separators become spaces and A-Z lower case; digits, letters and all bytes above 127 are kept.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, notices array<struct<label:string,first_word:int,end_word:int,edits:int>>"
)


def words_of(text: str) -> str:
    """The text's words, lower-cased, with one space before, between and after them."""
    words = text.encode("utf-8", "replace").translate(FOLD).split()
    return (b" " + b" ".join(words) + b" ").decode("utf-8", "replace") if words else " "


def places(words: str, phrase: str) -> list[int]:
    """Offsets in *words* where the phrase's words stand consecutively."""
    found, at = [], words.find(f" {phrase} ")
    while at >= 0:
        found.append(at)
        at = words.find(f" {phrase} ", at + 1)
    return found


class NoticeSearch:
    """Notices within an edit budget, found through exact pieces.

    A notice with at most k edits keeps one of any k + 1 pieces whole, so the
    pieces locate every candidate and bounded-error matching verifies it.
    """

    def __init__(self, notices: dict[str, str], chars_per_edit: int) -> None:
        self.notices = [(n, label, max(1, len(n) // chars_per_edit)) for n, label in notices.items()]
        self.names = [[name for name in NAMES.get(label, ()) if f" {name} " in f" {n} "] for n, label in notices.items()]
        self.patterns = [regex.compile(f"(?b)(?:{regex.escape(n)}){{e<={k}}}") for n, _, k in self.notices]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (notice, _, edits) in enumerate(self.notices):
            cuts = [len(notice) * j // (edits + 1) for j in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(notice[start:end], []).append((i, start))
        self.seeds = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.seeds.add_word(piece, (len(piece), uses))
        self.seeds.make_automaton()

    def named(self, words: str, match: regex.Match, notice: int) -> bool:
        """The place holds, as whole words, what names the notice's licence."""
        place = words[words.rfind(" ", 0, match.start() + 1) : words.find(" ", match.end() - 1) + 1]
        return all(f" {name} " in place for name in self.names[notice])

    def search(self, words: str) -> list[tuple[int, int, int, int]]:
        """(start, end, notice index, edits) of the verified notices; of overlapping ones the closest."""
        diagonals: dict[int, list[int]] = {}
        for last, (size, uses) in self.seeds.iter(words):
            for i, offset in uses:
                diagonals.setdefault(i, []).append(last + 1 - size - offset)
        found = []
        for i, starts in diagonals.items():
            notice, _, edits = self.notices[i]
            done = -len(notice)
            for start in sorted(set(starts)):
                if start < done:
                    continue
                match = self.patterns[i].search(words, max(0, start - edits), start + len(notice) + 2 * edits)
                if match and self.named(words, match, i):
                    found.append((match.start(), match.end(), i, sum(match.fuzzy_counts)))
                    done = match.end()
        kept: list[tuple[int, int, int, int]] = []
        for x in sorted(found, key=lambda x: (x[3], x[0] - x[1], x)):
            if all(x[1] <= y[0] or y[1] <= x[0] for y in kept):
                kept.append(x)
        return sorted(kept)


def _build(chars_per_edit: int):
    search = NoticeSearch(NOTICES, chars_per_edit)

    def score(texts: list[str]) -> dict[str, list]:
        rows: dict[str, list] = {name: [] for name in
                                 ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices")}
        for text in texts:
            words = words_of(text)
            exact = {p: places(words, p) for p in PHRASES}
            at = [p for found in exact.values() for p in found]
            fuzzy = search.search(words)
            base = {PHRASES[p] for p, found in exact.items() if found}
            near = {search.notices[i][1] for _, _, i, _ in fuzzy}
            close = [1 - edits / len(search.notices[i][0]) for _, _, i, edits in fuzzy]
            rows["n_words"].append(words.count(" ") - 1 if len(words) > 1 else 0)
            rows["n_base"].append(len(at))
            rows["first_word"].append(words.count(" ", 0, min(at)) if at else None)
            rows["last_word"].append(words.count(" ", 0, max(at)) if at else None)
            rows["base_labels"].append(",".join(sorted(base)))
            rows["labels"].append(",".join(sorted(base | near)))
            rows["score"].append(1.0 if base else max(close, default=0.0))
            rows["notices"].append([
                {"label": search.notices[i][1], "first_word": words.count(" ", 0, start + 1) - 1,
                 "end_word": words.count(" ", 0, end), "edits": edits}
                for start, end, i, edits in fuzzy
            ])
        rows["first_word"] = _nullable(rows["first_word"])
        rows["last_word"] = _nullable(rows["last_word"])
        return rows

    return score


def _nullable(values: list[int | None]):
    return pd.array(values, dtype="Int64")


def find_licenses(docs: DataFrame, text: str = "text", chars_per_edit: int = 12) -> DataFrame:
    """*docs* with the licences that each whole text names.

    Adds ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` for the exact phrases; ``labels`` (with those of the
    notices), ``score`` (1 for an exact phrase, else the share of the best
    notice left unedited) and ``notices`` (their word spans and edits).  A
    notice may differ by one edit for each *chars_per_edit* characters, but not
    in the words that name its licence.

    Null and empty texts have no words, labels or places.
    """
    found = docs.withColumn("_found", score_texts(F.col(text), SCHEMA, partial(_build, chars_per_edit)))
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices")
    return found.withColumns({name: F.col("_found")[name] for name in names}).drop("_found")
