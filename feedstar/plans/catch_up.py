"""Bringing the warehouse up to date with the feed.

The unbroken run of months after the cursor is extracted, loaded in month
order, logged and archived.  Each part resumes by itself: extraction goes on
after the cursor, and whatever lies in the landing folder without a log row
is loaded, also when an earlier run put it there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.config import REF_DATE
from feedstar.operators.dimensions import REPLAY, step_month
from feedstar.operators.landing import is_candidate, path_period
from feedstar.operators.loadplan import default_log_pairs
from feedstar.plans.extract import extract_backfill, read_landing_months
from feedstar.plans.load import star_load
from feedstar.plans.warehouse import Warehouse, path_exists
from feedstar.sources.landing import archive_files, list_landing_folder

REPORT_DDL = (
    "month STRING, feed_rows BIGINT, facts BIGINT, rejected_rows BIGINT, "
    "new_regions BIGINT, new_industries BIGINT, new_adjustments BIGINT"
)


def catch_up(
    warehouse: Warehouse, feed: DataFrame, lookup: DataFrame, landing: str, archive: str, start: str, now: dt.datetime
) -> DataFrame:
    """Loads every month after the cursor up to the first without rows; returns one row per loaded month.

    The months are loaded in one pass that gives each new member the month at
    which a load of one month after the other would have added it.
    """
    spark = warehouse.spark
    extract_backfill(warehouse, feed, landing, start, now)
    if not path_exists(spark, landing):
        return spark.createDataFrame([], REPORT_DDL)
    files = list_landing_folder(spark, landing).where(is_candidate()).select("path", path_period().alias("month")).collect()
    logged = {r["date_sales"] for r in warehouse.log().where(F.col("file_name") == F.concat("date_sales", F.lit(".csv"))).select("date_sales").distinct().collect()}
    months = sorted({f["month"] for f in files} - logged)
    if not months:
        archive_files(spark, [f["path"] for f in files], landing, archive)
        return spark.createDataFrame([], REPORT_DDL)
    rows = read_landing_months(warehouse, landing, months)
    loaded = spark.createDataFrame([(m,) for m in months], "period STRING")
    result = star_load(warehouse, rows, lookup, now, REPLAY, default_log_pairs(loaded))

    counts = [
        rows.groupBy(F.col(REF_DATE).alias("month")).agg(F.count("*").alias("n")).withColumn("what", F.lit("feed_rows")),
        warehouse.facts().where(F.date_format("date_sales", "yyyy-MM").isin(*months)).distinct()
        .groupBy(F.date_format("date_sales", "yyyy-MM").alias("month")).agg(F.count("*").alias("n")).withColumn("what", F.lit("facts")),
        warehouse.rejects().where(F.col("period").isin(*months)).groupBy(F.col("period").alias("month")).agg(F.count("*").alias("n"))
        .withColumn("what", F.lit("rejected_rows")),
        result.entered.groupBy(step_month("from_step").alias("month"), "dimension").agg(F.count("*").alias("n"))
        .select("month", "n", F.concat(F.lit("new_"), "dimension").alias("what")),
    ]
    every = counts[0]
    for more in counts[1:]:
        every = every.unionByName(more)
    of = lambda what: F.coalesce(F.sum(F.when(F.col("what") == what, F.col("n"))), F.lit(0)).cast("bigint")
    # One row a month; checkpointed while the files it counts are still in the landing folder.
    report = every.groupBy("month").agg(
        of("feed_rows").alias("feed_rows"), of("facts").alias("facts"), of("rejected_rows").alias("rejected_rows"),
        of("new_region").alias("new_regions"), of("new_industry").alias("new_industries"), of("new_adjustment").alias("new_adjustments"),
    ).checkpoint()
    archive_files(spark, [f["path"] for f in files], landing, archive)
    return report
