"""Outliers within a series, by a robust z-score.

For each series (region id, adjustment label, industry code) the month value
is the mean of the series-month's distinct staged values.  A month value is
flagged when its distance from the series median exceeds ``threshold`` times
the scaled median absolute deviation (MAD x 1.4826, which matches the
standard deviation for normal data).  Series with a zero MAD flag a value only
when it differs from the median.  ``months`` tells how many months the verdict
rests on.  Medians come from ``percentile_approx`` over one series'
months, which is exact for groups of that size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.config import ADJUSTMENT

MAD_SCALE = 1.4826


def series_outliers(staged: DataFrame, threshold: float = 3.5) -> DataFrame:
    series = ["id_province", ADJUSTMENT, "id_naics"]
    mv = staged.groupBy(*series, "date_sales").agg(F.avg("value").alias("value"))
    w = Window.partitionBy(*series)
    with_median = mv.withColumn("median", F.percentile_approx("value", 0.5, 100_000).over(w)).withColumn(
        "months", F.count(F.lit(1)).over(w)
    )
    dev = F.abs(F.col("value") - F.col("median"))
    with_mad = with_median.withColumn("mad", F.percentile_approx(dev, 0.5, 100_000).over(w))
    scaled = F.col("mad") * MAD_SCALE
    z = F.when(scaled > 0, dev / scaled)
    flag = F.when(scaled > 0, z > threshold).otherwise(dev > 0)
    return with_mad.select(
        *series,
        "date_sales",
        "value",
        "months",
        "median",
        "mad",
        z.alias("robust_z"),
        flag.alias("is_outlier"),
    )
