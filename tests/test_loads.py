"""Loads: replays, crashes, month-by-month equivalence and streams."""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import feed, lookup
from feedstar.operators.dimensions import EARLIEST, REPLAY
from feedstar.plans import warehouse as wh
from feedstar.plans.load import star_load
from feedstar.plans.warehouse import Warehouse

T = dt.datetime(2027, 1, 1)

# A small multi-month feed (made up for the tests): a stored region renamed,
# a new region whose first month has two names, a new label in a later month,
# a new code with two names in its first month, revisions and copies.
ROWS = [
    ("2020-01", "North", "X35", "Unadjusted", "Food [311]", "100"),
    ("2020-01", "North", "X35", "Unadjusted", "Food [311]", "100"),
    ("2020-01", "North", "X35", "Unadjusted", "Food [311]", "101"),
    ("2020-01", "West", "X61", "Unadjusted", "Food [311]", "7"),
    ("2020-01", "East", "X61", "Unadjusted", "Food [311]", "8"),
    ("2020-01", "North", "X35", "Unadjusted", "Tools [400]", "1"),
    ("2020-01", "North", "X35", "Unadjusted", "Tool kits [400]", "2"),
    ("2020-02", "West", "X61", "Unadjusted", "Food [311]", "9"),
    ("2020-02", "North", "X35", "Trend", "Food [311]", "3"),
    ("2020-02", "North", "X35", "Unadjusted", "Tools [400]", "4"),
    ("2020-02", "Nowhere", "X99", "Unadjusted", "Food [311]", "5"),
    ("2020-03", "North", "X35", "Seasonally adjusted", "Food [311]", "6"),
    ("2020-03", "South", "X24", "Unadjusted", "Glass [500]", ".."),
    ("2020-03", "South", "X24", "Unadjusted", "Glass [500]", "11"),
    ("2020-13", "South", "X24", "Unadjusted", "Glass [500]", "12"),
]


def seeded(spark, root):
    return Warehouse(spark, root).adopt(
        {
            wh.REGION: spark.createDataFrame([(35, "North", "40.5", "-60")], "id BIGINT, name STRING, latitude STRING, longitude STRING"),
            wh.INDUSTRY: spark.createDataFrame([("311", "Food")], "id STRING, name STRING"),
            wh.ADJUSTMENT: spark.createDataFrame([(1, "Seasonally adjusted"), (2, "Unadjusted")], "id BIGINT, name STRING"),
            wh.FACTS: spark.createDataFrame(
                [(dt.date(2019, 12, 1), 35, 2, "311", 1.0), (dt.date(2020, 1, 1), 35, 2, "311", 99.0)],
                "date_sales DATE, id_province BIGINT, id_seasonal BIGINT, id_naics STRING, value DOUBLE",
            ),
        }
    )


def tables(w):
    out = {}
    for t in (wh.REGION, wh.INDUSTRY, wh.ADJUSTMENT, wh.FACTS, wh.LOG, wh.REJECTS):
        out[t] = sorted(tuple(r) for r in w.read(t).collect())
    return out


def test_load_twice_changes_nothing(spark, scratch):
    w = seeded(spark, scratch + "/w")
    f = feed(spark, ROWS)
    star_load(w, f, lookup(spark), T)
    once = tables(w)
    star_load(w, f, lookup(spark), T)
    assert tables(w) == once
    facts = once[wh.FACTS]
    assert (dt.date(2019, 12, 1), 35, 2, "311", 1.0) in facts
    assert not any(r[4] == 99.0 for r in facts)


def test_crash_between_facts_and_log_then_rerun(spark, scratch):
    f = feed(spark, ROWS)
    clean_run = seeded(spark, scratch + "/a")
    star_load(clean_run, f, lookup(spark), T)

    w = seeded(spark, scratch + "/b")

    def crash(step):
        if step == "facts":
            raise RuntimeError("made-up crash for the test")

    try:
        star_load(w, f, lookup(spark), T, on_step=crash)
    except RuntimeError:
        pass
    assert w.log().count() == 0
    star_load(w, f, lookup(spark), T)
    assert tables(w) == tables(clean_run)


def test_replay_mode_equals_loading_month_by_month(spark, scratch):
    f = feed(spark, ROWS)
    loop = seeded(spark, scratch + "/loop")
    months = sorted({r[0] for r in ROWS if r[0] != "2020-13"})
    for m in months:
        star_load(loop, f.where(F.col("ref_date") == m), lookup(spark), T, mode=EARLIEST)
    one_pass = seeded(spark, scratch + "/one")
    star_load(one_pass, f, lookup(spark), T, mode=REPLAY)
    assert tables(one_pass) == tables(loop)


def test_backfill_rejects_conflicts_everywhere(spark, scratch):
    w = seeded(spark, scratch + "/w")
    star_load(w, feed(spark, ROWS), lookup(spark), T)
    regions = {r["id"] for r in w.region().collect()}
    assert 61 not in regions  # two names (West, East) in its earliest month
    assert "400" not in {r["id"] for r in w.industry().collect()}
    reasons = {(r["ref_date"], r["reason"]) for r in w.rejects().collect()}
    assert ("2020-13", "malformed") in reasons and ("2020-02", "orphan_region") in reasons
    assert {r["name"]: r["id"] for r in w.adjustment().collect()}["Trend"] == 3
