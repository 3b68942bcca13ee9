"""Surrogate keys: dense numbering of new members after a stored maximum."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.operators.joins import checkpoint_observed
from feedstar.session import shared_folder


def max_key(df: DataFrame, col: str = "id") -> int:
    """Largest key of a table, 0 when empty (one scalar to the driver)."""
    row = df.agg(F.max(F.col(col).cast("bigint")).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def number_rows(df: DataFrame, order: Sequence[str], start: int | Callable[[], int], id_col: str = "id", id_type: str = "int") -> DataFrame:
    """Adds ``id_col`` = start + 1, start + 2, ... in the total order ``order``.

    The rows are range-partitioned and sorted; each partition numbers its own
    rows after those of the partitions before it, whose sizes (one number a
    partition) are all that meets on the driver.  The numbers depend only on
    the rows and the order, never on the partitioning.  *start* may be a
    function, which is called only if there are rows.
    """
    shared_folder(df.sparkSession)
    # Finding the ranges reads the rows twice.
    df, held = checkpoint_observed(df)
    if not held["n"]:
        return df.withColumn(id_col, F.lit(None).cast(id_type))
    start = start() if callable(start) else start
    place = F.monotonically_increasing_id()  # the partition in the upper bits, the row within it in the lower 33
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).checkpoint()
    part = F.shiftright("_place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before, offsets = start + 1, []
    for number, size in sizes:
        offsets.append((number, before))
        before += size
    within = F.col("_place").bitwiseAND((1 << 33) - 1)
    offset = F.create_map(*[F.lit(x).cast("bigint") for pair in offsets for x in pair])[part]
    return placed.withColumn(id_col, (offset + within).cast(id_type)).drop("_place")
