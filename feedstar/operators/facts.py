"""Accepting resolved facts and combining them with stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.config import ADJUSTMENT, DGUID, NAICS, REF_DATE, TURN
from feedstar.functions import extract_code, key_suffix, period_to_date
from feedstar.operators.clean import annotate
from feedstar.operators.dimensions import load_step
from feedstar.operators.joins import join_small
from feedstar.operators.star import FACT_COLUMNS


def conform_facts(facts: DataFrame) -> DataFrame:
    """Casts facts to the warehouse types: INT ids, text code, DOUBLE value."""
    return facts.select(
        F.col("date_sales").cast("date").alias("date_sales"),
        F.col("id_province").cast("int").alias("id_province"),
        F.col("id_seasonal").cast("int").alias("id_seasonal"),
        F.col("id_naics").cast("string").alias("id_naics"),
        F.col("value").cast("double").alias("value"),
    )


def accept_facts(
    resolved: DataFrame,
    region_available: DataFrame,
    industry_available: DataFrame,
    region_rows: int | None = None,
    industry_rows: int | None = None,
) -> DataFrame:
    """Keeps facts whose region id and industry code are available when
    they are loaded (semi joins, so no fact is duplicated)."""
    step = load_step(resolved)
    usable = lambda key: (F.col(key) == F.col("key")) & (F.col("from_step") <= step)
    out = join_small(resolved, region_available, usable("id_province"), "left_semi", region_rows)
    out = join_small(out, industry_available, usable("id_naics"), "left_semi", industry_rows)
    facts = out.select(*FACT_COLUMNS)
    return facts.distinct() if TURN in resolved.columns else facts


def reconcile_facts(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Counts by month how distinct *stored* facts agree with the distinct *expected* ones.

    Both sides are stacked and grouped, so no join meets a large key.
    """
    typed = conform_facts(expected).select(*FACT_COLUMNS, F.lit(1).alias("expected"), F.lit(0).alias("held"))
    both = typed.unionByName(conform_facts(stored).select(*FACT_COLUMNS, F.lit(0).alias("expected"), F.lit(1).alias("held")))
    facts = both.groupBy(*FACT_COLUMNS).agg(F.max("expected").alias("expected"), F.sum("held").alias("copies"))
    held = F.when(F.col("copies") > 0, 1).otherwise(0)
    keys = [c for c in FACT_COLUMNS if c != "value"]
    by_key = facts.groupBy(*keys).agg(
        F.sum("expected").alias("expected_facts"), F.sum(held).alias("held_facts"), F.sum(held * F.col("expected")).alias("matched"),
        F.sum(F.col("copies") - held).alias("repeated_rows"),
    )
    unexpected = F.col("held_facts") - F.col("matched")
    return by_key.groupBy("date_sales").agg(
        F.sum("expected_facts").alias("expected_facts"), F.sum("held_facts").alias("held_facts"), F.sum("matched").alias("matched"),
        F.sum(F.col("expected_facts") - F.col("matched")).alias("missing"), F.sum(unexpected).alias("unexpected"),
        F.sum(F.when(F.col("expected_facts") > 0, unexpected).otherwise(0)).alias("other_value"), F.sum("repeated_rows").alias("repeated_rows"),
    )


def current_facts(feed: DataFrame) -> DataFrame:
    """The figure in force for every series-month, with the one first published.

    The latest release counts, and among rows released together the largest
    value; a row without a release time is older than any other.  Only
    complete, well-formed rows with an industry code give a figure, so a later
    row without one withdraws nothing.
    """
    rows = annotate(feed, "release_time").where(F.col("complete") & (F.size("reasons") == 0)).select(
        period_to_date(REF_DATE).alias("date_sales"), key_suffix(DGUID).alias("id_province"), ADJUSTMENT,
        extract_code(NAICS).alias("id_naics"), F.col("value_num").alias("value"), F.struct("release_time").alias("release"),
    ).where(F.col("id_naics").isNotNull())
    keys = ["date_sales", "id_province", ADJUSTMENT, "id_naics"]
    # Structs compare a null time as the least, which min() and max() of the time itself would skip.
    values = rows.groupBy(*keys, "value").agg(F.max("release").alias("last"), F.min("release").alias("first"))
    ends = values.groupBy(*keys).agg(
        F.max(F.struct("last", "value")).alias("now"), F.min(F.struct("first", (-F.col("value")).alias("less"))).alias("then"), F.count("*").alias("n_values")
    )
    return ends.select(*keys, F.col("now.value").alias("value"), (-F.col("then.less")).alias("first_value"), F.col("now.last.release_time").alias("released"), "n_values")
