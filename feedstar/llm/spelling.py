"""Group spelling variants: words one edit apart, found in sorted lists by edit-matrix rows that shared prefixes reuse."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.batches import whole_groups
from feedstar.llm.tables import small_side
from feedstar.session import shared_folder

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A word's form is its most frequent near word if that is so many times as frequent.
FORM_RATIO = 2
#: Words that one sorted list may hold, and those that are looked up in it together.
BLOCK, TOGETHER = 20_000, 2_000
#: Rows of the search that one task takes; it is far slower a byte than other work.
TASK_ROWS = 100_000


def _count(edit: Callable[[str, str], str] | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[str] = Counter()
        for key, text in zip(batch.column(0), batch.column(1)):
            # Bytes lower only A-Z.
            words = Counter(WORD.findall(text.as_buffer().to_pybytes().lower().decode("utf-8", "replace")))
            if edit:
                name = key.as_py()
                for word, n in words.items():
                    counts[edit(name, word)] += n
            else:
                counts.update(words)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", edit: Callable[[str, str], str] | None = None) -> DataFrame:
    """``word, n`` of all whole texts: runs of Latin letters with only A-Z lower-cased.

    *edit*, if given, gets a document's key as text and a word and returns what
    to count instead.  Null and empty texts have no words.
    """
    rows = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(partial(_count, edit), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_places(block: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the *words* one edit apart within their *block*, in both directions, and where each pair first differs.

    *words* are sorted by block and word, so all that share a prefix stand
    together.  For every word looked up, the row of the edit matrix at a prefix,
    three cells around the diagonal, is worked out once for that whole range.
    A range whose row exceeds one edit is left with all it holds.
    """
    width = max(map(len, words)) + 1
    codes = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    same = codes[1:] == codes[:-1]
    shared = np.concatenate([[-1], np.where(block[1:] == block[:-1], same.argmin(1), -1)])
    # Where the ranges begin that share a prefix of each length.
    starts = [np.flatnonzero(shared < depth) for depth in range(width + 1)]
    inner = [np.append(np.searchsorted(starts[d + 1], starts[d]), len(starts[d + 1])) for d in range(width)]
    sizes, home = np.char.str_len(np.array(words)), np.cumsum(shared < 0) - 1
    left, right = [], []
    for begin in range(0, len(words), TOGETHER):
        asked = np.arange(begin, min(begin + TOGETHER, len(words)))
        ranges = home[asked]
        row = np.tile(np.array([[2], [0], [1]], np.int8), len(asked))
        for depth in range(width):
            counts = inner[depth][ranges + 1] - inner[depth][ranges]
            if not len(counts):
                break
            ends = np.cumsum(counts)
            child = np.repeat(inner[depth][ranges] - (ends - counts), counts) + np.arange(ends[-1])
            asked, row = np.repeat(asked, counts), np.repeat(row, counts, 1)
            place = starts[depth + 1][child]
            char = codes[place, depth]
            over = char == 0
            if over.any():
                # The word ends here; the cell for the whole of the word looked up has the distance.
                cell = sizes[asked[over]] - depth + 1
                fits = (cell >= 0) & (cell <= 2)
                hit = np.flatnonzero(over)[fits][row[cell[fits], np.flatnonzero(over)[fits]] == 1]
                left.append(asked[hit])
                right.append(place[hit])
            before, here, after = (codes[asked, (depth + step) % width] != char for step in (-1, 0, 1))
            low = np.minimum(row[0] + before, row[1] + 1)
            middle = np.minimum(np.minimum(row[1] + here, row[2] + 1), low + 1)
            high = np.minimum(row[2] + after, middle + 1)
            row = np.stack([low, middle, high])
            keep = ~over & (row.min(0) <= 1)
            asked, ranges, row = asked[keep], child[keep], row[:, keep]
    a, b = (np.concatenate(side) if side else np.empty(0, np.int64) for side in (left, right))
    return a, b, (codes[a] == codes[b]).argmin(1) if len(a) else a


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "key"):
        block = np.cumsum(np.append(False, np.not_equal(*(np.array(table["key"].to_pylist(), object)[part] for part in (slice(1, None), slice(None, -1))))))
        a, b, first = near_places(block, table["middle"].to_pylist())
        span, short = table["span"].to_numpy(), table["short"].to_numpy(zero_copy_only=False)
        # Every pair belongs to one list: that of its shorter word's length and its first difference.
        own = (first < span[a]) & (short[a] | short[b])
        found, near = table.take(pa.array(a[own])), table.take(pa.array(b[own]))
        columns = [found["word"], near["word"], near["n"]]
        yield from pa.table(columns, ["word", "near", "near_n"]).to_batches()


def _listed(rows: DataFrame) -> DataFrame:
    """*rows* (``word, n, size, low, high``) with the list each belongs to and the part of the word that differs there."""
    rows = rows.withColumn("tail", F.greatest(F.col("size") - F.col("high"), F.lit(0)))
    return rows.selectExpr(
        "word", "n", "size", "low", "high", "high - low AS span", "length(word) = size AS short",
        "concat_ws(':', size, low, high, left(word, low), right(word, tail)) AS key", "substr(word, low + 1, length(word) - low - tail) AS middle",
    )


def _halves(low: str, high: str) -> str:
    middle = f"int(({low} + {high}) / 2)"
    return f"explode(array(struct({low} AS low, {middle} AS high), struct({middle} AS low, {high} AS high))) AS part"


def sorted_lists(words: DataFrame, most: int = BLOCK) -> DataFrame:
    """*words* dealt to lists, so that any two words one edit apart share exactly one list that counts them.

    Two such words agree before their first difference and, but for one
    character, after it.  A list holds the words of one length, and those one
    longer, that agree outside a range of places in which the first difference
    may lie: at first either half of the word.  Ranges of lists with more than
    *most* words are halved again; at a single place only one character can
    vary, so every list ends up small.
    """
    sizes = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    rows = _listed(sizes.selectExpr("word", "n", "size", _halves("0", "(size + 1)")).select("word", "n", "size", "part.*"))
    while True:
        full = rows.where("span > 1").groupBy("key").count().where(F.col("count") > most).select("key").checkpoint()
        if full.isEmpty():
            return rows
        hot = small_side(full)
        split = rows.join(hot, "key", "left_semi").selectExpr("word", "n", "size", _halves("low", "high")).select("word", "n", "size", "part.*")
        rows = rows.join(hot, "key", "left_anti").select(rows.columns).unionByName(_listed(split))


def near_words(words: DataFrame, most: int = BLOCK) -> DataFrame:
    """``word, near, near_n`` for every two of the distinct *words* (``word, n``) that differ by one inserted, deleted or replaced character."""
    shared_folder(words.sparkSession)
    words = words.checkpoint()
    tasks = max(1, 4 * words.count() // TASK_ROWS)
    lists = sorted_lists(words, most).select("key", "middle", "word", "n", "span", "short")
    return lists.repartition(tasks, "key").sortWithinPartitions("key", "middle").mapInArrow(_search, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for *forms* (``word, form``, without loops): the last form that following them leads to."""
    reached = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).checkpoint()
    while not reached.where("moved").isEmpty():
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
    return reached.select("word", "root")


def spelling_forms(counts: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: float = FORM_RATIO) -> DataFrame:
    """One row a word of *counts* (``word, n``; rows of a word add up) that is long and frequent enough.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent
    of them (ties: the first in code-point order) if it is at least *ratio*
    times as frequent as the word, and ``form_n`` its count; else null.
    ``root`` is the last form that following forms leads to, or the word.
    Null words are left out.
    """
    shared_folder(counts.sparkSession)
    words = counts.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    enough = -F.col("best.rank") >= ratio * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.rank")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
