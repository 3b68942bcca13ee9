"""Mix sources to target weights with nested hash thresholds instead of a sort.

Every document has a fixed hash.  A source's share of the mix is the set of
its documents whose hash lies below a threshold, so a larger target always
holds the smaller ones.  Thresholds come from a histogram of sizes by source
and hash bucket; only the bucket that a target ends in is looked at again, at
a finer grain.  No step sorts documents or gathers a source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedstar.llm.tables import small_side

#: Bits of the hash that each pass resolves, and how many passes there are: 48 bits tell 10^14 documents apart.
BITS, PASSES = 12, 4
#: Weights go round the sources in this order.
WEIGHTS = (5, 2, 1)


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total_share: float = 1.5, most_copies: int = 2, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row a source, ``source, source_size, target``, from ``source, size`` rows.

    Sources in code-point order, null last, take the weights in turn and share
    *total_share* of all sizes.  No target exceeds *most_copies* times its
    source; what a full source can't take goes to the others by weight.  Full
    sources are those that fill first, so one pass in that order finds the
    common level: what is left over the weight that is left.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row a source meets in one task here, never one a document.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    limit = F.lit(float(most_copies)) * F.col("source_size")
    each = each.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.lit(total_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    each = each.withColumn("level", left / weight_left)
    # Counting a source as full that isn't only lowers the level, so the highest that fits is the right one.
    level = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    target = F.least(limit, F.coalesce(level * F.col("weight"), limit))
    return each.select("source", "source_size", target.alias("target"))


def _bucket(step: int) -> Column:
    return F.shiftrightunsigned(F.shiftleft(F.col("hash"), BITS * step), 64 - BITS)


def source_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """One row a source: how often it is taken whole, and the hash below which once more.

    *sizes* are ``source, size, hash`` rows and *targets* those of ``source_targets``.

    Whole multiples of a source are taken of all its documents; the rest of
    the target is one more copy of those below the source's threshold.
    """
    wanted = targets.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    # Null sources take part in the joins under a name of their own.
    state = wanted.select(
        F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("name"), "source_size", "target", "copies",
        (F.col("target") - F.col("copies") * F.col("source_size")).alias("rest"), F.lit(0).cast("long").alias("prefix"),
    )
    keys = ["no_source", "name"]
    sizes = _named(sizes)
    for step in range(PASSES):
        # At most 2^BITS rows a source reach the running sum.
        inside = sizes.join(small_side(state.select(*keys, "prefix", "rest")), keys)
        if step:
            inside = inside.where(F.shiftrightunsigned("hash", 64 - BITS * step) == F.col("prefix"))
        histogram = inside.groupBy(*keys, _bucket(step).alias("bucket")).agg(F.sum("size").alias("held"), F.first("rest").alias("rest"))
        running = F.sum("held").over(Window.partitionBy(*keys).orderBy("bucket")) - F.col("held")
        last = (
            histogram.withColumn("below", running).where(F.col("below") <= F.col("rest"))
            .groupBy(*keys).agg(F.max_by(F.struct("bucket", "below"), "bucket").alias("end"))
        )
        state = state.join(last, keys, "left").select(
            *keys, "source_size", "target", "copies",
            (F.col("rest") - F.coalesce("end.below", F.lit(0))).alias("rest"),
            (F.col("prefix") * 2**BITS + F.coalesce("end.bucket", F.lit(0))).alias("prefix"),
        ).checkpoint()
    return state


def _named(sizes: DataFrame) -> DataFrame:
    return sizes.withColumns({"no_source": F.col("source").isNull(), "name": F.coalesce("source", F.lit(""))})


def take_by_hash(sizes: DataFrame, state: DataFrame) -> DataFrame:
    """*sizes* (``source, size, hash`` and others) with the ``times`` each is taken, and the words ``taken``, by ``source_thresholds``."""
    # What shares the last prefix is one document; take it if that comes closer to the target.
    at_end = F.shiftrightunsigned("hash", 64 - BITS * PASSES)
    extra = (at_end < F.col("prefix")) | ((at_end == F.col("prefix")) & (F.col("rest") * 2 >= F.col("size")))
    times = F.col("copies") + F.when(extra & (F.col("copies") * F.col("source_size") < F.col("target")), 1).otherwise(0)
    keys = ["no_source", "name"]
    return _named(sizes).join(small_side(state), keys).withColumn("times", times.cast("int")).withColumn("taken", F.col("times") * F.col("size")).drop(*keys, "copies", "rest", "prefix")


def _hash(key: str, text: str) -> Column:
    """Of the key or, without one, of the text; so reruns agree."""
    return F.when(F.col(key).isNull(), F.xxhash64(F.lit(0), F.col(text))).otherwise(F.xxhash64(F.col(key)))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", total_share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """One row a document: its key, ``source``, ``size`` in words, ``source_size``, ``target`` of its source, ``times`` and words ``taken``.

    The document's hash covers its key or, without one, its text, so reruns
    agree and rows that repeat a key are taken together.  Null and empty texts have size 0; a null
    source is a source of its own.  An empty table gives an empty result.
    """
    sizes = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), _hash(key, text).alias("hash")
    ).checkpoint()
    taken = take_by_hash(sizes, source_thresholds(sizes, source_targets(sizes, total_share, most_copies)))
    return taken.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "times", "taken")


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", total_share: float = 1.5, most_copies: int = 2) -> DataFrame:
    """*docs* as the mix has them: each row as often as ``mix_sources`` says, or not at all.

    One pass counts words and one takes rows by their source's threshold; the
    texts never move.
    """
    measured = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"), _hash(key, text).alias("hash"))
    sizes = measured.drop("row").checkpoint()
    taken = take_by_hash(measured, source_thresholds(sizes, source_targets(sizes, total_share, most_copies))).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
