"""Joins with a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that may be broadcast; those of the callers are narrow, under 100 bytes each.
MOST_BROADCAST_ROWS = 200_000


def small_side(side: DataFrame, most: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """*side*, to be broadcast if it has at most *most* rows; else joined by a shuffle, whose skew adaptive execution splits.

    *side* should be cheap to read again, such as a checkpoint.
    """
    return F.broadcast(side) if side.limit(most + 1).count() <= most else side


def join_popular(rows: DataFrame, names: DataFrame, key: str, uses: str, share: int = 1000) -> DataFrame:
    """*rows* with the columns of *names*, where *key* is unique and *uses* counts the rows that have it.

    At most *share* keys can each be used by over one row in *share*.  These
    are broadcast, so no task takes all rows of a popular key; the others join
    by a shuffle.  Both sides should be cheap to read twice.
    """
    popular = F.col(uses) > F.lit(rows.count() / share)
    top, others = F.broadcast(names.where(popular).drop(uses)), names.where(~popular).drop(uses)
    return rows.join(top, key).unionByName(rows.join(top.select(key), key, "left_anti").join(others, key))
