"""Small feeds built by the tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedstar.config import FEED_DDL

EXTRA = ("Dollars", "thousands", None, "v1", "1.1", "1", None)


def feed(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (ref_date, geo, dguid, adjustment, naics, value[, release])."""
    out = []
    for r in rows:
        release = r[6] if len(r) > 6 else dt.datetime(2000, 1, 1)
        uom, scale, status, vector, coord, dec, term = EXTRA
        out.append((r[0], r[1], r[2], uom, scale, r[3], r[4], r[5], status, vector, coord, dec, term, release))
    return spark.createDataFrame(out, FEED_DDL)


def lookup(spark: SparkSession, names=("North", "South", "East", "West")) -> DataFrame:
    rows = [(n, f"{40 + i}.5", f"-{60 + i}") for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "name STRING, latitude STRING, longitude STRING")


# The hand-worked edge-case batch of one month (made up for the tests).
EDGE_ROWS = [
    ("2020-01", "North", "X35", "Unadjusted", "Food [311]", "100"),
    ("2020-01", "North", "X35", "Unadjusted", "Food [311]", "100"),
    ("2020-01", "North", "X35", "Unadjusted", "Food [311]", "100.0"),
    ("2020-01", "North", "X35", "Unadjusted", "Food [311]", "101"),
    ("2020-01", "North", "X35", "Seasonally adjusted", "All goods, total [31-33]", "900"),
    ("2020-01", "South", "X24", "Unadjusted", "Food [311]", None),
    ("2020-01", "East", "X60", "Unadjusted", "Uncoded goods", "5"),
    ("2020-01", "West", "X61", "Unadjusted", " Padded goods  [303]", "0"),
    ("2020-01", "North", "X35", "Unadjusted", "A [1] and B [2] tail", "-7"),
    ("2020-01", "North", "X35", "Unadjusted", "Tight[312]", "3"),
    ("2020-01", "North", "X35", "Unadjusted", "Food [311]", "NA"),
]


def empty_state(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "region": spark.createDataFrame([], "id BIGINT, name STRING, latitude STRING, longitude STRING"),
        "industry": spark.createDataFrame([], "id STRING, name STRING"),
        "adjustment": spark.createDataFrame([], "id BIGINT, name STRING"),
        "log": spark.createDataFrame([], "id BIGINT, date_sales STRING, file_name STRING, file_date TIMESTAMP_NTZ, status STRING"),
    }
