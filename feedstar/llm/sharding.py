"""Place documents in shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the table; a prime, so that every step size visits all slots.
SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of each slot's shard.

    Each shard prefers the slots in an order of its own, an offset and a step
    hashed from its name.  Shards take turns claiming the first free slot they
    prefer until none is left, so their shares differ by one slot at most, and
    adding or removing a shard moves few of the others' slots.
    """
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError(f"need 1 to {slots} different shard names")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards))[:free]:
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
    return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``slot, shard`` rows of the filled table."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    filled = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    return filled.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """*docs* with the ``shard`` of each row, by a hash of its key.

    The table has a fixed number of slots whatever the data, so it is
    broadcast and *docs* never move.  Rows with equal keys share a shard; rows
    without a key are spread by their other columns.
    """
    others = [F.col(f"`{name}`") for name, kind in docs.dtypes if name not in (key, "shard") and "map<" not in kind and "variant" not in kind]
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*others) if others else F.lit(0)).otherwise(F.xxhash64(F.col(key)))
    table = slot_table(docs.sparkSession, shards, slots).withColumnRenamed("slot", "_slot")
    placed = docs.drop("shard").withColumn("_hash_slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), F.col("_hash_slot") == F.col("_slot")).drop("_slot", "_hash_slot")


def write_shards(placed: DataFrame, path: str) -> None:
    """One folder a shard below *path*."""
    placed.write.partitionBy("shard").parquet(path)
