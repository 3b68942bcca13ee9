"""The reports against rows worked out by hand: a missing month, a zero before, two values in a month and ties."""

import datetime as dt

import pytest

from feedstar.config import FACT_DDL
from feedstar.operators.facts import reconcile_facts


def day(month: str) -> dt.date:
    return dt.date(int(month[:4]), int(month[5:]), 1)


def fact_table(spark, rows):
    return spark.createDataFrame([(day(m), *rest) for m, *rest in rows], FACT_DDL)


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def food(spark):
    """One series (region 1, adjustment 2, code 311) whose February has two values and whose April is missing."""
    months = [("2020-01", 0.0), ("2020-02", 10.0), ("2020-02", 20.0), ("2020-03", 30.0), ("2020-05", 50.0), ("2021-01", 8.0), ("2021-02", 30.0)]
    return fact_table(spark, [(m, 1, 2, "311", v) for m, v in months])


@pytest.fixture(scope="module")
def mixed(spark):
    return fact_table(spark, [
        ("2022-01", 1, 2, "31-33", 100.0), ("2022-02", 1, 2, "31-33", 0.0), ("2022-01", 1, 1, "31-33", 90.0),
        ("2022-01", 1, 2, "311", 25.0), ("2022-02", 1, 2, "311", 5.0), ("2022-01", 1, 2, "312", 30.0), ("2022-01", 2, 2, "311", 7.0),
    ])


def test_reconciliation_counts_each_kind_of_difference(spark):
    expected = fact_table(spark, [("2020-01", 1, 1, "311", 1.0), ("2020-01", 1, 1, "311", 2.0), ("2020-01", 1, 1, "312", 3.0)])
    stored = fact_table(spark, [
        ("2020-01", 1, 1, "311", 1.0), ("2020-01", 1, 1, "311", 1.0), ("2020-01", 1, 1, "311", 9.0), ("2020-02", 1, 1, "311", 4.0),
    ])
    # month, expected, held, matched, missing, unexpected, other value, repeated
    assert got(reconcile_facts(expected, stored)) == [(day("2020-01"), 3, 2, 1, 2, 1, 1, 1), (day("2020-02"), 0, 1, 0, 0, 1, 0, 0)]
