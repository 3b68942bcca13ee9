"""Loads keep what other loads stored: rejects, dimension rows and log rows."""

import datetime as dt

import pytest

from builders import feed, lookup
from feedstar.operators.checks import IntegrityError
from feedstar.operators.dimensions import load_region_dimension
from feedstar.operators.clean import clean_batch, with_keys
from feedstar.operators.facts import current_facts
from feedstar.plans import warehouse as wh
from feedstar.plans.load import star_load, store_clean_batch, store_dimension
from feedstar.plans.warehouse import Warehouse
from test_loads import seeded

T = dt.datetime(2027, 1, 1)
BAD_MONTH = ("2020-13", "North", "X35", "Unadjusted", "Food [311]", "1")
BAD_MONTH_TOO = ("202105", "North", "X35", "Unadjusted", "Food [311]", "2")


def test_rejects_without_a_period_outlive_later_loads(spark, scratch):
    w = seeded(spark, scratch + "/w")
    rejected = lambda: sorted((r["ref_date"], r["reason"]) for r in w.rejects().collect())
    first = feed(spark, [BAD_MONTH, BAD_MONTH, ("2020-01", "Nowhere", "X99", "Unadjusted", "Food [311]", "5")])
    star_load(w, first, lookup(spark), T)
    star_load(w, feed(spark, [BAD_MONTH_TOO]), lookup(spark), T)
    expected = [("2020-01", "orphan_region"), ("2020-13", "malformed"), ("2020-13", "malformed"), ("202105", "malformed")]
    assert rejected() == expected
    star_load(w, first, lookup(spark), T)
    assert rejected() == expected, "the same rows again change nothing"


def test_dimension_is_appended_checked_and_reported(spark, scratch):
    stored = spark.createDataFrame([(35, "Old North", "1", "2")], "id INT, name STRING, latitude STRING, longitude STRING")
    w = Warehouse(spark, scratch + "/w").adopt({wh.REGION: stored})
    rows = [("2020-01", n, f"X{i}", "Unadjusted", "Food [311]", "1") for n, i in (("North", 35), ("South", 24), ("East", 61), ("West", 61))]
    keyed = with_keys(clean_batch(feed(spark, rows)))
    table = store_dimension(w, wh.REGION, load_region_dimension(keyed, lookup(spark), stored))
    assert sorted((r["id"], r["name"]) for r in table.collect()) == [(24, "South"), (35, "Old North")]
    assert [r["key"] for r in spark.read.parquet(w.rejected_keys_path(wh.REGION)).collect()] == ["61"]
    with pytest.raises(IntegrityError):
        store_dimension(w, wh.REGION, load_region_dimension(keyed, lookup(spark), stored))
    assert w.region().count() == 2


def test_malformed_rows_are_set_aside(spark, scratch):
    w = Warehouse(spark, scratch + "/w")
    good = ("2020-01", "North", "X35", "Unadjusted", "Food [311]", "1")
    assert store_clean_batch(w, feed(spark, [good, good, BAD_MONTH])).count() == 1
    assert [r["ref_date"] for r in spark.read.parquet(w.root + "/malformed").collect()] == ["2020-13"]


def test_current_facts_follow_releases(spark):
    at = lambda day: dt.datetime(2020, 5, day) if day else None
    series = ("2020-01", "North", "X35", "Unadjusted", "Food [311]")
    other = ("2020-01", "North", "X35", "Unadjusted", "Glass [500]")
    rows = [(*series, "100", at(2)), (*series, "100.0", at(9)), (*series, "90", at(9)), (*series, "..", at(12)), (*series, "70", None), (*series, "80", None)]
    rows += [(*other, "5", None), ("2020-01", "North", "X35", "Unadjusted", "No code", "5", at(1))]
    found = {r["id_naics"]: (r["value"], r["first_value"], r["released"], r["n_values"]) for r in current_facts(feed(spark, rows)).collect()}
    assert found == {"311": (100.0, 80.0, at(9), 4), "500": (5.0, 5.0, None, 1)}
