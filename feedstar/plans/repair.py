"""Repairing a warehouse that blind replays and missing dimension rows damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.operators.dimensions import load_industry_dimension, load_region_dimension
from feedstar.operators.joins import join_small
from feedstar.operators.loadplan import series_members
from feedstar.operators.star import FACT_COLUMNS
from feedstar.plans import warehouse as wh
from feedstar.plans.warehouse import Warehouse, path_exists

#: The folder of facts set aside because a key of theirs has no dimension row.
QUARANTINE = "quarantined_facts"


def repair_warehouse(warehouse: Warehouse, feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keeps each fact once, restores members that the feed knows, and sets aside facts that stay without one.

    Returns every distinct fact with its number of ``copies`` and its
    ``missing_keys``.  Stored dimension rows never change, and only months
    with a damaged fact are written.  Facts reach the quarantine folder before
    they leave the fact table, so a stopped repair can simply run again.
    """
    facts = warehouse.facts().groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))
    series = series_members(feed).checkpoint()
    loads = {
        "id_province": (wh.REGION, load_region_dimension(series, lookup, warehouse.region())),
        "id_naics": (wh.INDUSTRY, load_industry_dimension(series, warehouse.industry())),
    }
    for key, (table, load) in loads.items():
        used = warehouse.facts().select(F.col(key).alias("id")).distinct()
        restored = load.new_rows.join(used, "id", "left_semi").checkpoint()
        if not restored.isEmpty():
            warehouse.append(table, restored)

    for key, table in (("id_province", wh.REGION), ("id_seasonal", wh.ADJUSTMENT), ("id_naics", wh.INDUSTRY)):
        known = warehouse.read(table).select(F.col("id").alias(key)).distinct().withColumn(f"{key}_known", F.lit(True))
        facts = join_small(facts, known, key, "left", known.count())
    missing = [F.when(F.col(f"{key}_known").isNull(), F.lit(key)) for key in ("id_province", "id_seasonal", "id_naics")]
    # Checkpointed, since it reads the months that are replaced.
    judged = facts.select(*FACT_COLUMNS, "copies", F.filter(F.array(*missing), lambda k: k.isNotNull()).alias("missing_keys")).checkpoint()

    aside = judged.where(F.size("missing_keys") > 0).select(*FACT_COLUMNS, "missing_keys")
    path = warehouse.path(QUARANTINE)
    if path_exists(warehouse.spark, path):
        held = warehouse.spark.read.schema(aside.schema).parquet(path)
        aside = aside.join(held, [aside[c].eqNullSafe(held[c]) for c in FACT_COLUMNS], "left_anti").checkpoint()
    aside.write.mode("append").parquet(path)

    damaged = judged.where((F.col("copies") > 1) | (F.size("missing_keys") > 0)).select(F.col("date_sales").alias("month")).distinct()
    months = [r["month"] for r in damaged.collect()]
    if months:
        kept = judged.where(F.size("missing_keys") == 0).join(F.broadcast(damaged), F.col("date_sales").eqNullSafe(F.col("month")), "left_semi")
        warehouse.replace_partitions(wh.FACTS, kept.select(*FACT_COLUMNS), months)
    return judged
