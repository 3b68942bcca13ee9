"""Integrity checks and their scenarios."""

import datetime as dt

import pytest

from builders import feed, lookup
from feedstar.operators import checks, clean
from feedstar.operators.checks import IntegrityError
from feedstar.plans import warehouse as wh
from feedstar.plans.load import star_load
from feedstar.plans.warehouse import Warehouse

T = dt.datetime(2027, 1, 1)


def keyed(spark, rows):
    return clean.with_keys(clean.clean_batch(feed(spark, rows)))


def test_repeated_stored_id_fails_before_any_write(spark, scratch):
    w = Warehouse(spark, scratch + "/w").adopt({
        wh.INDUSTRY: spark.createDataFrame([("311", "Food"), ("311", "Food again")], "id STRING, name STRING"),
    })
    rows = [("2020-01", "North", "X35", "Unadjusted", "Food [311]", "1")]
    with pytest.raises(IntegrityError):
        star_load(w, feed(spark, rows), lookup(spark), T)
    assert w.facts().count() == 0 and w.log().count() == 0


def test_overlong_code_and_name_are_reported(spark):
    long_name = "x" * 101
    rows = [
        ("2020-01", "North", "X35", "Unadjusted", "Widgets [12345678901]", "1"),
        ("2020-01", "North", "X35", "Unadjusted", long_name + " [42]", "1"),
    ]
    out = {(r["column_name"], r["length"]) for r in checks.overlong_values(keyed(spark, rows), lookup(spark)).collect()}
    assert out == {("id", 11), ("name", 101)}


def test_region_missing_from_lookup_is_reported(spark):
    rows = [("2020-01", "Atlantis", "X77", "Unadjusted", "Food [311]", "1")]
    stored = spark.createDataFrame([], "id BIGINT, name STRING, latitude STRING, longitude STRING")
    out = checks.orphan_regions(keyed(spark, rows), lookup(spark), stored).collect()
    assert [(r["id_province"], r["geo"], r["clean_rows"], r["id_stored"]) for r in out] == [(77, "Atlantis", 1, False)]


def test_foreign_key_check_counts_repeats(spark):
    facts = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 9, 1, "311", 1.0)] * 2 + [(dt.date(2020, 1, 1), 35, 1, "999", 1.0)],
        "date_sales DATE, id_province BIGINT, id_seasonal BIGINT, id_naics STRING, value DOUBLE",
    )
    region = spark.createDataFrame([(35, "North", "1", "2")], "id BIGINT, name STRING, latitude STRING, longitude STRING")
    adjustment = spark.createDataFrame([(1, "Unadjusted")], "id BIGINT, name STRING")
    industry = spark.createDataFrame([("311", "Food")], "id STRING, name STRING")
    out = {tuple(r) for r in checks.orphan_fact_keys(facts, region, adjustment, industry).collect()}
    assert out == {("id_province", "9", 2), ("id_naics", "999", 1)}


def test_dimension_key_violations_reports_repeats_and_nulls(spark):
    region = spark.createDataFrame([(1, "A", "1", "2"), (1, "B", "1", "2"), (None, "C", "1", "2")], "id BIGINT, name STRING, latitude STRING, longitude STRING")
    industry = spark.createDataFrame([("311", "Food")], "id STRING, name STRING")
    out = {tuple(r) for r in checks.dimension_key_violations({"dim_province": region, "dim_naics": industry}).collect()}
    assert out == {("dim_province", "1", 2), ("dim_province", None, 1)}
