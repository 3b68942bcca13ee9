"""Extraction into a landing folder and consuming it as a queue."""

import datetime as dt
import os
from pathlib import Path

import pytest

from builders import feed, lookup
from feedstar.plans import warehouse as wh
from feedstar.plans.repair import QUARANTINE, repair_warehouse
from test_loads import ROWS, seeded

T = dt.datetime(2027, 1, 1)


def test_repair_keeps_facts_once_and_is_done_after_one_run(spark, scratch):
    day = dt.date(2020, 1, 1)
    facts = [(day, 35, 2, "311", 1.0), (day, 35, 2, "311", 1.0), (day, 24, 2, "500", 2.0), (day, 77, 9, "311", 3.0), (dt.date(2020, 2, 1), 35, 2, "311", 4.0)]
    w = seeded(spark, scratch + "/w")
    w.overwrite(wh.FACTS, spark.createDataFrame(facts, wh.SCHEMAS[wh.FACTS]))
    found = {tuple(r)[1:5]: (r["copies"], r["missing_keys"]) for r in repair_warehouse(w, feed(spark, ROWS), lookup(spark)).collect()}
    assert found == {
        (35, 2, "311", 1.0): (2, []), (24, 2, "500", 2.0): (1, []), (77, 9, "311", 3.0): (1, ["id_province", "id_seasonal"]), (35, 2, "311", 4.0): (1, []),
    }
    kept = sorted(r["value"] for r in w.facts().collect())
    assert kept == [1.0, 2.0, 4.0]
    assert {r["id"] for r in w.region().collect()} == {24, 35}
    aside = lambda: [r["value"] for r in spark.read.parquet(w.path(QUARANTINE)).collect()]
    assert aside() == [3.0]
    repair_warehouse(w, feed(spark, ROWS), lookup(spark))
    assert sorted(r["value"] for r in w.facts().collect()) == kept and aside() == [3.0]
