"""Splitting clean rows into staged facts and resolving surrogate keys."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.config import ADJUSTMENT, TURN, VALUE
from feedstar.operators.clean import clean_batch, with_keys
from feedstar.operators.joins import join_small

STAGED_FACT_COLUMNS = ("date_sales", "id_province", ADJUSTMENT, "id_naics", VALUE)
FACT_COLUMNS = ("date_sales", "id_province", "id_seasonal", "id_naics", VALUE)
# Rows among which one task looks for copies of facts.
FACTS_PER_TASK = 1_000_000


def _turns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c == TURN]


def staged_facts(clean_keyed: DataFrame) -> DataFrame:
    """One staged fact per distinct key and value, from clean rows that carry
    an industry code.  Two values at equal keys are two facts, and so are equal
    ones of two turns."""
    return (
        clean_keyed.where(F.col("id_naics").isNotNull())
        .select(*STAGED_FACT_COLUMNS, *_turns(clean_keyed))
        .distinct()
    )


def split_star_facts(feed: DataFrame) -> DataFrame:
    """Staged facts of the whole feed: clean, derive keys, keep coded rows."""
    return staged_facts(with_keys(clean_batch(feed)))


def resolved_facts(clean_keyed: DataFrame, adjustment_dim: DataFrame, dim_rows: int | None = None, rows: int | None = None) -> DataFrame:
    """``staged_facts`` with the adjustment's id for its label.

    Labels become ids first, so that only short rows are shuffled, and those
    of a series-month meet in one task: reports that group by it need no
    further shuffle of the facts.

    Adaptive execution joins shuffle partitions by compressed size, and facts
    compress so well that one task would get millions.  With more clean rows
    (``rows``) than the cores can share, their number decides instead.
    """
    coded = clean_keyed.where(F.col("id_naics").isNotNull()).select(*STAGED_FACT_COLUMNS, *_turns(clean_keyed))
    facts = resolve_adjustment(coded, adjustment_dim, dim_rows)
    many = rows is not None and rows > FACTS_PER_TASK * facts.sparkSession.sparkContext.defaultParallelism
    tasks = [ceil(rows / FACTS_PER_TASK)] if many else []
    return facts.repartition(*tasks, *[c for c in FACT_COLUMNS if c != VALUE]).distinct()


def resolve_adjustment(staged: DataFrame, adjustment_dim: DataFrame, dim_rows: int | None = None) -> DataFrame:
    """Swaps the adjustment label for its id (inner join on the exact name).

    The dimension is first reduced to one id per name, so the join maps each
    row to exactly one, and distinct staged facts stay distinct without another
    shuffle.  The dimension side is broadcast
    when its row count is known and small, else adaptive execution decides
    from its measured size.
    """
    dim = adjustment_dim.groupBy(F.col("name").alias(ADJUSTMENT)).agg(F.min("id").alias("id_seasonal"))
    return join_small(staged, dim, ADJUSTMENT, "inner", dim_rows).select(
        "date_sales",
        F.col("id_province").cast("int").alias("id_province"),
        F.col("id_seasonal").cast("int").alias("id_seasonal"),
        "id_naics",
        VALUE,
        *_turns(staged),
    )
