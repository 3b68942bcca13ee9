"""Near duplicates by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.batches import score_texts
from feedstar.llm.components import connected_components
from feedstar.session import shared_folder

SEED = 42
#: Fingerprints in one tile row, and in one block of a comparison.
TILE, BLOCK = 32_768, 256


def fingerprint(text: str, shingle: int) -> int:
    """Majority of each bit over the XXH64 hashes of the text's word shingles, as a signed long.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _build(shingle: int) -> Callable:
    return lambda texts: {"bits": [fingerprint(text, shingle) for text in texts]}


class Forest:
    """Union-find over the fingerprints of one comparison."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        pairs = np.stack([self.root[left], self.root[right]], 1)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        while len(pairs):
            pairs = np.unique(np.sort(pairs, 1), axis=0)
            lower = np.arange(len(self.root))
            np.minimum.at(lower, pairs[:, 1], pairs[:, 0])
            while (lower[lower] != lower).any():
                lower = lower[lower]
            self.root, pairs = lower[self.root], lower[pairs]
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]


def _byte_counts(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits.view(np.uint8).reshape(-1, 8)).astype(np.int8)


def _blocks(bits: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
    """*bits* sorted by population counts, and each block's bounds and least and greatest counts."""
    bits = bits[np.lexsort(_byte_counts(bits).T)]
    counts = _byte_counts(bits)
    cuts = range(0, len(bits), BLOCK)
    return bits, [(s, min(s + BLOCK, len(bits)), counts[s : s + BLOCK].min(0), counts[s : s + BLOCK].max(0)) for s in cuts]


def linked_fingerprints(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within *radius* bits: one fewer than the fingerprints of each group.

    *right* None compares *left* with itself.  Two blocks are skipped if their
    population counts alone, byte by byte, differ by more than the radius.
    """
    left, left_blocks = _blocks(left)
    right, right_blocks = (left, left_blocks) if right is None else _blocks(right)
    shift = 0 if right is left else len(left)
    forest = Forest(len(left) + (len(right) if shift else 0))
    low, high = (np.array([b[k] for b in right_blocks], np.int16) for k in (2, 3))
    for i, (start, end, least, most) in enumerate(left_blocks):
        apart = np.maximum(0, np.maximum(low - most, least - high)).sum(1)
        for j in np.flatnonzero(apart <= radius):
            if not shift and j < i:
                continue
            from_, to = right_blocks[j][:2]
            near = np.bitwise_count(left[start:end, None] ^ right[None, from_:to]) <= radius
            if near.any():
                a, b = near.nonzero()
                forest.join(a + start, b + from_ + shift)
    all_bits = np.concatenate([left, right]) if shift else left
    moved = np.flatnonzero(forest.root != np.arange(len(all_bits)))
    return all_bits[moved], all_bits[forest.root[moved]]


def _link_tiles(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, same in zip(*(batch.column(k) for k in range(3))):
            a = left.values.to_numpy().view(np.uint64)
            x, y = linked_fingerprints(a, None if same.as_py() else right.values.to_numpy().view(np.uint64), radius)
            if len(x):
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)), pa.array(y.view(np.int64))], ["a", "b"])


def link_fingerprints(bits: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints in column ``bits`` within *radius* bits.

    Fingerprints lie in cells by the population counts of their two halves.
    Only cells whose counts differ by at most the radius together can hold a
    link, so each cell meets its 20 to 40 neighbours and itself.  A cell with
    many fingerprints is several tiles; each pair of tiles is compared by
    itself, in bounded memory.
    """
    halves = [F.bit_count(F.shiftrightunsigned("bits", 32)).alias("high"), F.bit_count(F.col("bits").bitwiseAND(0xFFFFFFFF)).alias("low")]
    cells = bits.select("bits", *halves)
    # At most 33 x 33 rows.
    held = cells.groupBy("high", "low").agg(F.ceil(F.count("*") / F.lit(tile)).alias("tiles")).checkpoint()
    part = F.pmod(F.xxhash64("bits"), F.col("tiles")).alias("tile")
    tiles = (
        cells.join(F.broadcast(held), ["high", "low"]).select("bits", "high", "low", part)
        .groupBy("high", "low", "tile").agg(F.collect_list("bits").alias("held")).checkpoint()
    )
    # One of the two directions between any two cells, and a cell with itself.
    steps = [(h, l) for h in range(radius + 1) for l in range(-radius, radius + 1) if h + abs(l) <= radius and (h, l) >= (0, 0)]
    ways = F.explode(F.array(*(F.struct(F.lit(h).alias("h"), F.lit(l).alias("l")) for h, l in steps))).alias("step")
    sent = tiles.select(F.col("held").alias("mine"), F.struct("high", "low", "tile").alias("home"), "high", "low", ways)
    sent = sent.select("mine", "home", (F.col("high") + F.col("step.h")).alias("high"), (F.col("low") + F.col("step.l")).alias("low"))
    sent = sent.join(F.broadcast(held), ["high", "low"]).withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    met = sent.join(tiles, ["high", "low", "tile"]).withColumn("there", F.struct("high", "low", "tile"))
    met = met.where((F.col("home.high") != F.col("high")) | (F.col("home.low") != F.col("low")) | (F.col("home.tile") <= F.col("tile")))
    compared = met.select("mine", "held", (F.col("home") == F.col("there")).alias("same"))
    return compared.mapInArrow(partial(_link_tiles, radius), "a long, b long")


def _marked(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key, text_hash, bits`` of every document."""
    shared_folder(docs.sparkSession)
    scored = score_texts(F.col(text), "bits long", partial(_build, shingle))
    return docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"), scored.alias("found")).select("key", "text_hash", "found.bits").checkpoint()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row a document: its key, ``bits`` (its fingerprint) and ``component_id``, the least key of its group.

    Documents are linked if their fingerprints differ in at most *radius*
    bits, and a group holds all that links reach.  Copies share a fingerprint
    and are compared once.  Null and empty texts have fingerprint 0 and are
    linked like any other.  A null key belongs to its group but names it only
    if the group has no other key.
    """
    marked = _marked(docs, key, text, shingle)
    distinct = marked.groupBy("bits").agg(F.min("key").alias("least")).checkpoint()
    groups = connected_components(link_fingerprints(distinct, radius))
    linked = distinct.join(groups, distinct["bits"] == groups["node"], "left").select("bits", "least", F.coalesce("component", "bits").alias("component"))
    names = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    named = linked.join(names, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(F.col("key").alias(key), "bits", "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """*docs* without near duplicates: of each group the row with the least key stays.

    Rows are told apart by key and text, so different texts under one key, or
    without a key, are judged each by itself.  A row without a key stays only
    if its group has none with one.  Of equal rows one stays.
    """
    marked = _marked(docs, key, text, shingle)
    distinct = marked.select("bits").distinct().checkpoint()
    groups = connected_components(link_fingerprints(distinct, radius))
    linked = marked.groupBy("bits").agg(F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "text_hash")).alias("least"))
    first = linked.join(groups, linked["bits"] == groups["node"], "left").groupBy(F.coalesce("component", "bits").alias("group")).agg(F.min("least").alias("least"))
    kept = first.select("least.no_key", "least.key", "least.text_hash")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"))
    # Null keys are equal here; the flag keeps them apart from real ones.
    blank = F.lit(0).cast(docs.schema[key].dataType)
    names = ["no_key", "key", "text_hash"]
    rows, kept = (x.withColumn("key", F.coalesce("key", blank)) for x in (rows, kept))
    return rows.join(kept, names, "left_semi").dropDuplicates(names).select("row.*")
