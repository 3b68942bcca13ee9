"""Quarantine: feed rows that would break the warehouse's keys or types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.config import DGUID, LOAD_COLUMNS, NAICS, REF_DATE, TURN
from feedstar.functions import any_missing, extract_code, first_day, period_or_null
from feedstar.operators.clean import is_wellformed, region_id
from feedstar.operators.dimensions import load_step
from feedstar.operators.joins import join_small

MALFORMED = "malformed"
ORPHAN_REGION = "orphan_region"
ORPHAN_INDUSTRY = "orphan_industry"


def _present(rows: DataFrame, available: DataFrame, key: str, flag: str, rows_known: int | None) -> DataFrame:
    """Adds boolean ``flag``: the row's key is available when the row is loaded."""
    avail = available.groupBy("key").agg(F.min("from_step").alias(f"{flag}_from"))
    joined = join_small(rows, avail, F.col(key) == F.col("key"), "left", rows_known)
    return joined.withColumn(
        flag, F.coalesce(F.col(f"{flag}_from") <= load_step(rows), F.lit(False))
    ).drop("key", f"{flag}_from")


def quarantine_rejects(
    batch: DataFrame,
    region_available: DataFrame,
    industry_available: DataFrame,
    region_rows: int | None = None,
    industry_rows: int | None = None,
) -> DataFrame:
    """One row per rejected feed row (copies included) with its reason, the
    first that applies: ``malformed``; then, for rows whose label has a code,
    ``orphan_region`` (its region id is not in the region dimension at that
    month) or ``orphan_industry`` (its code is not in the industry
    dimension).  Rows with a missing field, or without a code, are dropped,
    not rejected.  ``period`` is the row's month, null when malformed.

    If the batch has turns, a row that several turns reject is kept as often
    as the turn with most copies holds it, as loading them one by one would.
    """
    turns = [TURN] if TURN in batch.columns else []
    a = batch.select(*LOAD_COLUMNS, *turns).where(~any_missing(LOAD_COLUMNS))
    # Each field is parsed once, below the joins; the keys of malformed rows decide nothing.
    a = a.select(
        "*", is_wellformed().alias("wellformed"), first_day(REF_DATE).alias("date_sales"),
        region_id(DGUID).alias("id_province"), extract_code(NAICS).alias("id_naics"),
    )
    a = _present(a, region_available, "id_province", "has_region", region_rows)
    a = _present(a, industry_available, "id_naics", "has_industry", industry_rows)
    coded = F.col("id_naics").isNotNull()
    reason = (
        F.when(~F.col("wellformed"), F.lit(MALFORMED))
        .when(coded & ~F.col("has_region"), F.lit(ORPHAN_REGION))
        .when(coded & ~F.col("has_industry"), F.lit(ORPHAN_INDUSTRY))
    )
    rejected = a.withColumn("reason", reason).where(F.col("reason").isNotNull())
    rejected = rejected.select(*LOAD_COLUMNS, "reason", period_or_null(REF_DATE).alias("period"), *turns)
    if not turns:
        return rejected
    columns = [c for c in rejected.columns if c != TURN]
    most = rejected.groupBy(*columns, TURN).count().groupBy(*columns).agg(F.max("count").alias("copies"))
    return most.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select(columns)


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Rejected rows per (period, reason), copies counted."""
    return rejects.groupBy("period", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
