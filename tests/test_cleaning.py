"""Cleaning and key derivation on the hand-worked edge-case batch."""

import datetime as dt

import pytest

from builders import EDGE_ROWS, empty_state, feed, lookup
from feedstar.functions import finite_number
from feedstar.operators import clean, star
from feedstar.operators.loadplan import WarehouseState, plan_load
from feedstar.sources.feed import MissingColumnsError, select_load_columns, to_loader_names

T = dt.datetime(2027, 1, 1)


def test_stage_counts_of_edge_batch(spark):
    f = feed(spark, EDGE_ROWS)
    assert f.count() == 11
    assert clean.drop_nulls(f).count() == 9
    assert clean.clean_batch(f).count() == 7
    facts = star.split_star_facts(f)
    assert facts.count() == 5
    assert sum(r["value"] for r in facts.collect()) == 1094


def test_edge_batch_dimensions(spark):
    f = feed(spark, EDGE_ROWS)
    s = empty_state(spark)
    plan = plan_load(f, lookup(spark), WarehouseState(s["region"], s["industry"], s["adjustment"], s["log"]), T)
    assert sorted(r["id"] for r in plan.region.table.collect()) == [35, 60, 61]
    assert sorted(r["id"] for r in plan.industry.table.collect()) == ["1", "303", "31-33", "311"]
    names = {r["id"]: r["name"] for r in plan.industry.table.collect()}
    assert names["303"] == "Padded goods" and names["1"] == "A tail"
    assert {r["name"]: r["id"] for r in plan.adjustment.table.collect()} == {"Seasonally adjusted": 1, "Unadjusted": 2}
    assert plan.facts.count() == 5




@pytest.mark.parametrize(
    "label,code,name",
    [
        ("A [1] and B [2] tail", "1", "A tail"),
        (" Padded goods  [303]", "303", "Padded goods"),
        ("Tight[312]", None, "Tight[312]"),
        ("Misc []", "", "Misc"),
        ("\tLight ceramic parts [314]", None, "Light ceramic parts [314]"),
        ("Half open [9", None, "Half open [9"),
    ],
)
def test_industry_label_split(spark, label, code, name):
    f = feed(spark, [("2020-01", "North", "X35", "Unadjusted", label, "1")])
    row = clean.split_industry_label(f).first()
    assert (row["id_naics"], row["name_naics"], row["has_code"]) == (code, name, code is not None)


def test_malformed_reasons_and_null_audit(spark):
    rows = [
        ("2020-13", "North", "X35", "Unadjusted", "Food [311]", "1"),
        ("202105", "North", "XXX", "Unadjusted", "Food [311]", ".."),
        (" 2017-03", "North", "X3X", "Unadjusted", "Food [311]", "x"),
        ("2020-01", "North", "X35", "Unadjusted", "Food [311]", " 12.5 "),
        ("2020-01", "North", None, "Unadjusted", "N/A", "1"),
    ]
    f = feed(spark, rows)
    bad = {r["ref_date"]: r["reasons"] for r in clean.malformed_rows(f).collect()}
    assert bad == {"2020-13": ["ref_date"], "202105": ["ref_date", "dguid", "value"], " 2017-03": ["ref_date", "dguid", "value"]}
    audit = clean.null_row_audit(f).collect()
    assert len(audit) == 1 and audit[0]["missing"] == ["dguid", "naics"]
    assert clean.clean_batch(f).first()["value"] == 12.5


def test_missing_column_is_named(spark):
    f = feed(spark, EDGE_ROWS).drop("naics", "geo")
    with pytest.raises(MissingColumnsError) as err:
        select_load_columns(f)
    assert "naics" in str(err.value) and "geo" in str(err.value)
    with pytest.raises(MissingColumnsError):
        to_loader_names(f)


def test_typed_feed_nulls_for_tokens(spark):
    f = feed(spark, [("NA", "North", "", "Unadjusted", "NULL", "nan")])
    r = clean.typed_feed(f).first()
    assert (r["date_sales"], r["id_province"], r["id_naics"], r["name_naics"], r["value"]) == (None, None, None, None, None)


def test_keys_are_derived_once_per_label_and_month(spark):
    # Made up for the test: one series with a new value in every row.
    rows = [("2020-01", "North", "X35", "Unadjusted", " Food  [311]", str(n)) for n in range(50)]
    found = clean.labels_by_month(clean.clean_batch(feed(spark, rows)), "naics")
    assert [(r["id_naics"], r["name_naics"], str(r["date_sales"])) for r in found.collect()] == [("311", "Food", "2020-01-01")]


def test_long_padded_and_overflowing_numbers(spark):
    # Made up for the test.
    texts = ["12.5", " 12.5\t", "1" * 120, "9" * 400, "1e400", "-1e2", ".5", "1d", "inf", None]
    found = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING").orderBy("i").select(finite_number("t")).collect()]
    assert found == [12.5, 12.5, float("1" * 120), None, None, -100.0, 0.5, None, None, None]
