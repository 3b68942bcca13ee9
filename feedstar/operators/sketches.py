"""Approximate aggregates: HyperLogLog++ distinct counts and Greenwald-Khanna
quantiles, both mergeable partial aggregates (one small sketch per group
crosses the shuffle, never the group's rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.config import ADJUSTMENT, DGUID, GEO, NAICS, REF_DATE


def approx_distinct_series_per_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (geo, dguid, adjustment, label) series per month.
    ``rsd`` is the relative standard deviation of the estimate."""
    series = F.struct(GEO, DGUID, ADJUSTMENT, NAICS)
    return clean.groupBy(F.col(REF_DATE).alias("period")).agg(
        F.approx_count_distinct(series, rsd).cast("bigint").alias("series_estimate")
    )


def approx_value_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and estimated median and 90th percentile per industry code
    and year; each estimate is a value of its group, with rank error at most
    1/accuracy of the group size."""
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        facts.groupBy("id_naics", F.year("date_sales").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("id_naics", "year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
