"""Find benchmark passages in documents, exact or with a few edits, by counting shared q-grams."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.batches import score_texts

#: Items are cut into overlapping passages of so many characters, one every so many; a shorter item is one passage.
PASSAGE, PASSAGE_STEP = 60, 10
#: Characters of a passage for each edit it may have.  Twice as many leave every passage a gram to find.
CHARS_PER_EDIT = 24
#: Characters in the grams that find a passage; items with fewer than SHORTEST are matched by words.
GRAM, SHORTEST = 8, 12
#: Characters in the grams that are counted to confirm a passage: first side by side, then at every place.
PIECE, PAIR = 6, 2
#: Places of passages in a text that are looked at together.
TOGETHER = 1 << 18
#: Characters of the benchmark in one index, which takes about 50 bytes for each.
MOST_CHARS = 2_000_000

LEAKS = "array<struct<item:long,start:int,end:int,edits:int>>"
WORD = re.compile(r"\w+")


def fold(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def _sums(codes: np.ndarray, size: int) -> np.ndarray:
    """A number for every *size* characters in a row, each from those of two halves."""
    if size == 1:
        return codes
    half, count = size // 2, codes.shape[-1] - size + 1
    first, rest = _sums(codes, half), _sums(codes, size - half)
    return first[..., :count] * np.uint32(pow(0x9E3779B1, size - half, 1 << 32)) + rest[..., half : half + count]


def _grams(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every *size* characters in a row, along the last axis."""
    if codes.shape[-1] < size:
        return np.empty((*codes.shape[:-1], 0), np.uint32)
    mixed = _sums(codes, size)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA6B)


class PassageIndex:
    """All benchmark passages, found by their rarest grams.

    A passage with at most k edits keeps one of any k + 1 grams that do not
    overlap.  So it is listed under k + 1 grams only, the rarest there are: what
    many items have in common, such as an opening, finds few of them.
    """

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.short: dict[tuple[str, ...], list[int]] = {}
        owners, rows = [], []
        for item, text in items:
            folded = fold(text or "")
            if len(folded) < SHORTEST:
                if words := tuple(WORD.findall(folded)):
                    self.short.setdefault(words, []).append(item)
                continue
            last = max(0, len(folded) - PASSAGE)
            for start in [*range(0, last, PASSAGE_STEP), last]:
                owners.append(item)
                rows.append(folded[start : start + PASSAGE])
        self.items = np.array(owners, np.int64)
        self.sizes = np.array([len(row) for row in rows], np.int64)
        self.edits = self.sizes // CHARS_PER_EDIT
        self.codes = np.array(rows, f"<U{PASSAGE}").view(np.uint32).reshape(len(rows), PASSAGE)
        self.pieces = _grams(self.codes, PIECE)[:, ::PIECE]
        self._list()
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.grams >> np.uint32(12)] = True

    def _list(self) -> None:
        """Chooses each passage's grams and sorts all of them."""
        grams = _grams(self.codes, GRAM)
        inside = np.arange(grams.shape[1]) <= (self.sizes - GRAM)[:, None]
        kinds, place, counts = np.unique(grams[inside], return_inverse=True, return_counts=True)
        uses = np.full(grams.shape, np.inf)
        uses[inside] = counts[place]
        owner, offset = [], []
        for edits in np.unique(self.edits):
            some = np.flatnonzero(self.edits == edits)
            # The least sum of uses for one gram that starts at each place and others before it.
            sums = [uses[some]]
            for _ in range(edits):
                before = np.minimum.accumulate(sums[-1], 1)[:, :-GRAM]
                sums.append(uses[some] + np.pad(before, ((0, 0), (GRAM, 0)), constant_values=np.inf))
            end = np.full(len(some), grams.shape[1])
            for total in reversed(sums):
                best = np.where(np.arange(grams.shape[1]) < end[:, None], total, np.inf).argmin(1)
                owner.append(some)
                offset.append(best)
                end = best - GRAM + 1
        owner, offset = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (owner, offset))
        every = grams[owner, offset]
        order = np.argsort(every, kind="stable")
        self.owner, self.offset = owner[order], offset[order]
        self.grams, self.first, self.uses = np.unique(every[order], return_index=True, return_counts=True)

    def leaks(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) in the folded text: each item's first quote, and the most edits in a passage of it."""
        folded = fold(text)
        found: dict[int, tuple[int, int, int, int]] = {}
        if self.short:
            self._find_short(folded, found)
        codes = _codes(folded)
        grams = _grams(codes, GRAM)
        places = np.flatnonzero(self.seen[grams >> np.uint32(12)]) if len(self.grams) else np.empty(0, np.int64)
        if len(places):
            at = np.minimum(np.searchsorted(self.grams, grams[places]), len(self.grams) - 1)
            real = self.grams[at] == grams[places]
            places, at = places[real], at[real]
        if len(places):
            # Cut where the listed passages add up, so that no text needs more memory.
            parts = np.cumsum(self.uses[at]) // TOGETHER
            pieces, pairs = _grams(codes, PIECE), _grams(codes, PAIR)
            for part in np.unique(parts):
                self._verify(codes, pieces, pairs, places[parts == part], at[parts == part], found)
        return sorted(found.values())

    def _find_short(self, folded: str, found: dict) -> None:
        words = [(m.group(), m.start(), m.end()) for m in WORD.finditer(folded)]
        for size in {len(key) for key in self.short}:
            for at in range(len(words) - size + 1):
                for item in self.short.get(tuple(word for word, _, _ in words[at : at + size]), ()):
                    found.setdefault(item, (item, words[at][1], words[at + size - 1][2], 0))

    def _verify(self, codes: np.ndarray, pieces: np.ndarray, pairs: np.ndarray, places: np.ndarray, at: np.ndarray, found: dict) -> None:
        """Adds the passages that stand in the text near the given places."""
        uses = self.uses[at]
        ends = np.cumsum(uses)
        entry = np.repeat(self.first[at] - (ends - uses), uses) + np.arange(ends[-1] if len(ends) else 0)
        passage, start = self.owner[entry], np.repeat(places, uses) - self.offset[entry]
        keep = self._shares(pieces, self.pieces[passage], start, passage, PIECE)
        if not keep.any():
            return
        near = np.unique(np.stack([start[keep], passage[keep]], 1), axis=0)
        keep = self._shares(pairs, _grams(self.codes[near[:, 1]], PAIR), near[:, 0], near[:, 1], 1)
        start, passage = near[keep, 0], near[keep, 1]
        for size in np.unique(self.sizes[passage]):
            some = self.sizes[passage] == size
            edits = int(size) // CHARS_PER_EDIT
            for first in range(0, np.count_nonzero(some), TOGETHER // PASSAGE):
                part = slice(first, first + TOGETHER // PASSAGE)
                owner = passage[some][part]
                begun, ended, cost = align(self.codes[owner, :size], codes, start[some][part], edits)
                for k in np.flatnonzero(cost <= edits):
                    leak = (int(self.items[owner[k]]), int(begun[k]), int(ended[k]), int(cost[k]))
                    known = found.get(leak[0])
                    if known and leak[1] <= known[2] and known[1] <= leak[2]:
                        found[leak[0]] = (leak[0], min(leak[1], known[1]), max(leak[2], known[2]), max(leak[3], known[3]))
                    elif known is None or leak[1] < known[1]:
                        found[leak[0]] = leak

    def _shares(self, text: np.ndarray, wanted: np.ndarray, start: np.ndarray, passage: np.ndarray, step: int) -> np.ndarray:
        """Whether the grams of the text near each *start* allow the passage, with its edits.

        An edit spoils one of the grams side by side, or two of the pairs at
        every place.  The others lie at most the edits off the diagonal.
        """
        most, shared = int(self.edits[passage].max(initial=0)), np.zeros(wanted.shape, bool)
        where = start[:, None] + np.arange(0, step * wanted.shape[1], step)
        for shift in range(-most, most + 1):
            spot = where + shift
            shared |= (text[np.clip(spot, 0, len(text) - 1)] == wanted) & (spot >= 0) & (spot < len(text))
        size, spoilt = (PIECE, 1) if step == PIECE else (PAIR, PAIR)
        whole = (self.sizes[passage] - size) // step + 1
        shared &= np.arange(wanted.shape[1]) < whole[:, None]
        return np.count_nonzero(shared, axis=1) >= whole - spoilt * self.edits[passage]


def align(wanted: np.ndarray, codes: np.ndarray, start: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, edits) of the closest match of each row of *wanted* that begins within *edits* places of its *start*.

    The edit matrices of all rows are filled together, in a band around the
    diagonal; column d of the band is the diagonal d places into it.
    """
    size, low, span = wanted.shape[1], start - 2 * edits, 4 * edits + 1
    place = low[:, None] + np.arange(size + span)
    around = np.where((place >= 0) & (place < len(codes)), codes[np.clip(place, 0, len(codes) - 1)], 0)
    steps = np.arange(span)
    cost, begun = np.zeros((len(wanted), span), np.int64), np.tile(steps, (len(wanted), 1))
    last = np.full((len(wanted), 1), size)
    for row in range(size):
        change = cost + (around[:, row : row + span] != wanted[:, row, None])
        skipped = np.hstack([cost[:, 1:] + 1, last])
        begun = np.where(skipped < change, np.hstack([begun[:, 1:], last]), begun)
        cost = np.minimum(change, skipped)
        # A cell can also be reached from any to its left, one edit a place.
        reach = cost - steps
        source = np.maximum.accumulate(np.where(reach == np.minimum.accumulate(reach, axis=1), steps, 0), axis=1)
        cost, begun = np.take_along_axis(reach, source, 1) + steps, np.take_along_axis(begun, source, 1)
    best = cost.argmin(1)
    pick = np.arange(len(wanted))
    return np.maximum(0, low + begun[pick, best]), np.minimum(len(codes), low + size + best), cost[pick, best]


def _build(items: list[tuple[int, str]]) -> Callable:
    index = PassageIndex(items)
    names = ("item", "start", "end", "edits")
    return lambda texts: {"leaks": [[dict(zip(names, leak)) for leak in index.leaks(text)] for text in texts]}


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """*docs* with ``leaks``: the benchmark items that each whole text quotes.

    Of an item, any 70 characters in a row with at most two edits are enough;
    one under 60 characters must be there whole, with at most one edit for
    each 24.  Case and white space don't matter.  Items under 12 characters
    are found wherever their words stand in a row, so leave out of the
    benchmark what any text may say.  ``start`` and ``end`` span the item's
    first quote in the folded text, and ``edits`` is the most in any 60
    characters of it.

    A large benchmark is searched in parts of bounded size.  Null and empty
    texts and items match nothing; items without a number are left out.  An
    empty benchmark gives empty lists.
    """
    items = benchmark.where(F.col(item).isNotNull() & F.col(item_text).isNotNull()).select(F.col(item).cast("long").alias("item"), F.col(item_text).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // MOST_CHARS)
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        found.append(score_texts(F.col(text), f"leaks {LEAKS}", partial(_build, [tuple(row) for row in rows]))["leaks"])
    none = F.array().cast(LEAKS)
    return docs.withColumn("leaks", F.concat(*found) if len(found) > 1 else found[0] if found else none)
