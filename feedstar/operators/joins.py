"""Joins against small tables with a checked broadcast, and row counts that cost no pass of their own."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedstar.config import MAX_BROADCAST_ROWS
from feedstar.session import work_folder


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    small_rows: int | None = None,
) -> DataFrame:
    """Joins ``big`` with ``small``, broadcasting ``small`` only when its row
    count is known (``small_rows``) and within ``MAX_BROADCAST_ROWS``.

    Without a known count no hint is given: adaptive query execution measures
    the small side at run time and turns the sort-merge join into a broadcast
    join when it is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    if small_rows is not None and small_rows <= MAX_BROADCAST_ROWS:
        small = F.broadcast(small)
    return big.join(small, on, how)


class Passing:
    """Aggregates of *df*, taken while another query reads ``rows``."""

    def __init__(self, df: DataFrame, **aggregates: Column) -> None:
        self.source, self.aggregates = df, [value.alias(name) for name, value in aggregates.items()]
        self.seen = Observation(f"passing_{uuid.uuid4().hex}")
        self.rows = df.observe(self.seen, *self.aggregates)

    def get(self) -> dict:
        """The aggregates, once a query has read all rows."""
        try:
            return self.seen.get
        except Py4JJavaError:
            # The optimizer knew that there are no rows, and left this out with them.
            return self.source.agg(*self.aggregates).first().asDict()


def checkpoint_observed(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """*df* checkpointed, and its row count ``n`` and the *aggregates* as the rows passed by."""
    passing = Passing(df, n=F.count(F.lit(1)), **aggregates)
    return passing.rows.checkpoint(), passing.get()


def stored_observed(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Like ``checkpoint_observed``, for as many rows as a feed has.

    They are written as Parquet to a new work folder, so each query that follows
    reads only the columns it needs; a checkpoint is read whole, row by row.
    """
    spark, passing = df.sparkSession, Passing(df, n=F.count(F.lit(1)), **aggregates)
    folder = work_folder(spark, "rows")
    passing.rows.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), passing.get()
