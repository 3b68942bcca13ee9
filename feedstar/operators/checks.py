"""Integrity checks.  Parquet tables enforce no primary or foreign keys and no
text widths, so each constraint is a query returning the offending rows.
Each check aggregates before it joins, so only one row per key value meets
the dimension."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.config import (
    ADJUSTMENT,
    ADJUSTMENT_NAME_WIDTH,
    COORDINATE_WIDTH,
    GEO,
    INDUSTRY_CODE_WIDTH,
    INDUSTRY_NAME_WIDTH,
    NAICS,
    REF_DATE,
    REGION_NAME_WIDTH,
)
from feedstar.functions import extract_code, strip_code
from feedstar.operators.dimensions import build_industry_dimension


class IntegrityError(ValueError):
    """Raised by a load when a check finds offending rows."""


# ----------------------------------------------------------- generic checks

def check_primary_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Key values that are null or occur more than once, with their count."""
    keys = [key] if isinstance(key, str) else list(key)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where((F.col("rows") > 1) | null_key)


def check_foreign_keys(facts: DataFrame, references: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-null fact keys without a row in their dimension.

    ``references`` maps a fact column to (dimension, dimension key column).
    Output: key_column, key_value (as text) and fact_rows (repeats counted).
    """
    parts = []
    for col, (dim, dim_key) in references.items():
        counts = facts.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("k")).agg(
            F.count(F.lit(1)).alias("fact_rows")
        )
        keys = dim.select(F.col(dim_key).alias("k")).distinct()
        # Compare as the dimension's type would: text codes exactly, ids as integers.
        missing = counts.join(keys, counts["k"] == keys["k"], "left_anti")
        parts.append(missing.select(F.lit(col).alias("key_column"), F.col("k").cast("string").alias("key_value"), "fact_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_lengths(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Rows with a text longer (in characters) than its declared width:
    column_name, value, length, max_length."""
    parts = [
        df.where(F.length(c) > n).select(
            F.lit(c).alias("column_name"),
            F.col(c).alias("value"),
            F.length(c).cast("int").alias("length"),
            F.lit(n).cast("int").alias("max_length"),
        )
        for c, n in widths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ids that are null or repeated in each stored table (its primary key):
    table, id (as text) and rows.  All tables are checked in one job."""
    keyed = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table"), F.col("id").cast("string").alias("id"))
        keyed = part if keyed is None else keyed.unionByName(part)
    return check_primary_key(keyed, ["table", "id"])


def orphan_fact_keys(facts: DataFrame, region: DataFrame, adjustment: DataFrame, industry: DataFrame) -> DataFrame:
    """Fact keys with no row in their stored dimension."""
    return check_foreign_keys(
        facts,
        {
            "id_province": (region, "id"),
            "id_seasonal": (adjustment, "id"),
            "id_naics": (industry.select(F.col("id").cast("string").alias("id")), "id"),
        },
    )


def duplicate_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Distinct rows that occur two or more times, with ``copies``."""
    cols = list(columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


# ------------------------------------------------------ checks on the feed

def revised_fact_keys(staged: DataFrame) -> DataFrame:
    """Series-months with two or more distinct staged values."""
    return (
        staged.groupBy("date_sales", "id_province", ADJUSTMENT, "id_naics")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n_values") >= 2)
    )


def _members(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.col("id_province"), F.col(GEO)).agg(
        F.count(F.lit(1)).alias("clean_rows"), F.min(REF_DATE).alias("first_month")
    )


def orphan_regions(clean: DataFrame, lookup: DataFrame, stored_region: DataFrame) -> DataFrame:
    """Region members whose name matches no lookup name exactly, with their
    clean row count and whether their id is already stored."""
    members = _members(clean)
    unmatched = members.join(lookup.select(F.col("name").alias(GEO)), GEO, "left_anti")
    stored_ids = stored_region.select(F.col("id").cast("int").alias("id_province"), F.lit(True).alias("id_stored")).distinct()
    return unmatched.join(stored_ids, "id_province", "left").select(
        "id_province", GEO, "clean_rows", F.coalesce("id_stored", F.lit(False)).alias("id_stored")
    )


def region_id_conflicts(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Region ids given two or more names by the feed."""
    members = _members(clean)
    names = lookup.select(F.col("name").alias(GEO), F.lit(True).alias("matched")).distinct()
    marked = members.join(names, GEO, "left")
    return (
        marked.groupBy("id_province")
        .agg(
            F.sort_array(F.collect_list(GEO)).alias("names"),
            F.sort_array(F.collect_list(F.when(F.col("matched"), F.col(GEO)))).alias("matched"),
            F.min("first_month").alias("first_month"),
        )
        .where(F.size("names") >= 2)
    )


def conflicting_industry_names(clean: DataFrame, stored_industry: DataFrame) -> DataFrame:
    """Codes with two or more trimmed names; the name of the earliest month
    (null when that month itself has several) and the stored name."""
    pairs = build_industry_dimension(clean)
    per_code = pairs.groupBy("id").agg(
        F.sort_array(F.collect_list("name")).alias("names"),
        F.min("first_month").alias("earliest"),
    ).where(F.size("names") >= 2)
    firsts = (
        pairs.join(per_code.select("id", "earliest"), "id")
        .where(F.col("first_month") == F.col("earliest"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("name"))
        .select("id", F.when(F.col("n") == 1, F.col("name")).alias("first_name"))
    )
    stored = stored_industry.select(F.col("id").cast("string").alias("id"), F.col("name").alias("stored_name"))
    return (
        per_code.join(firsts, "id", "left")
        .join(stored, "id", "left")
        .select(F.col("id").alias("id_naics"), "names", "first_name", "stored_name")
    )


def overlong_values(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """Dimension values longer than their declared widths."""
    # Clean rows are read once, and keys derived from their few distinct labels.
    places = lookup.select(F.col("name").alias(GEO), F.col("name").alias("region"), "latitude", "longitude")
    labels = clean.select(GEO, ADJUSTMENT, NAICS).distinct().join(places, GEO, "left")
    code = extract_code(NAICS)
    limits = [
        ("region", "name", F.col("region"), REGION_NAME_WIDTH),
        ("region", "latitude", F.col("latitude"), COORDINATE_WIDTH),
        ("region", "longitude", F.col("longitude"), COORDINATE_WIDTH),
        ("adjustment", "name", F.col(ADJUSTMENT), ADJUSTMENT_NAME_WIDTH),
        ("industry", "id", code, INDUSTRY_CODE_WIDTH),
        ("industry", "name", F.when(code.isNotNull(), strip_code(NAICS)), INDUSTRY_NAME_WIDTH),
    ]
    values = F.array(*[
        F.struct(F.lit(dimension).alias("dimension"), F.lit(column).alias("column_name"), value.alias("value"), F.lit(width).alias("max_length"))
        for dimension, column, value, width in limits
    ])
    return (
        labels.select(F.explode(values).alias("c")).select("c.*")
        .where(F.length("value") > F.col("max_length"))
        .distinct()
        .select(
            "dimension",
            "column_name",
            "value",
            F.length("value").cast("int").alias("length"),
            F.col("max_length").cast("int").alias("max_length"),
        )
    )


def renamed_members(clean: DataFrame, lookup: DataFrame, stored_region: DataFrame, stored_industry: DataFrame) -> DataFrame:
    """Stored members that the feed now names differently (exact comparison)."""
    region_names = (
        clean.select(F.col("id_province").alias("id"), F.col(GEO).alias("feed_name"))
        .distinct()
        .join(lookup.select(F.col("name").alias("feed_name")), "feed_name")
    )
    sr = stored_region.select(F.col("id").cast("int").alias("id"), F.col("name").alias("stored_name"))
    region = region_names.join(sr, "id").where(F.col("feed_name") != F.col("stored_name")).select(
        F.lit("region").alias("dimension"), F.col("id").cast("string").alias("id"), "stored_name", "feed_name"
    )
    ind_names = (
        clean.where(F.col("id_naics").isNotNull())
        .select(F.col("id_naics").alias("id"), F.col("name_naics").alias("feed_name"))
        .distinct()
    )
    si = stored_industry.select(F.col("id").cast("string").alias("id"), F.col("name").alias("stored_name"))
    industry = ind_names.join(si, "id").where(F.col("feed_name") != F.col("stored_name")).select(
        F.lit("industry").alias("dimension"), "id", "stored_name", "feed_name"
    )
    return region.unionByName(industry)
