"""Plan checks: no Python UDFs, month filters prune, dimensions broadcast."""

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import EDGE_ROWS, empty_state, feed, lookup
from feedstar import jobs
from feedstar.operators.checks import overlong_values
from feedstar.operators import star
from feedstar.operators.clean import clean_batch, with_keys
from feedstar.operators.facts import accept_facts
from feedstar.operators.loadplan import WarehouseState, feed_star, plan_load, series_members
from feedstar.operators.star import resolve_adjustment, staged_facts
from feedstar.plans import warehouse as wh
from feedstar.plans.load import star_load
from feedstar.plans.warehouse import Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_reports(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for job in (jobs.clean_batch, jobs.typed_feed, jobs.resolve_fact_keys, jobs.year_over_year_growth, jobs.quarantine_rejects_job):
        text = plan_text(job(spark, tables))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_month_filter_prunes_fact_partitions(spark, scratch):
    w = Warehouse(spark, scratch + "/w").create()
    facts = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 1, 1, "311", 1.0), (dt.date(2020, 2, 1), 1, 1, "311", 2.0)], wh.SCHEMAS[wh.FACTS]
    )
    w.replace_partitions(wh.FACTS, facts, [dt.date(2020, 1, 1), dt.date(2020, 2, 1)])
    q = w.facts().where(F.col("date_sales") == F.lit(dt.date(2020, 2, 1)))
    assert "PartitionFilters: [isnotnull(date_sales" in plan_text(q)
    assert q.count() == 1


def test_dimension_joins_broadcast_when_size_is_known(spark):
    s = empty_state(spark)
    f = feed(spark, EDGE_ROWS)
    plan = plan_load(f, lookup(spark), WarehouseState(s["region"], s["industry"], s["adjustment"], s["log"]), dt.datetime(2027, 1, 1))
    resolved = resolve_adjustment(staged_facts(plan.clean), plan.adjustment.table, 2)
    facts = accept_facts(resolved, plan.region.available, plan.industry.available, 3, 4)
    text = plan_text(facts)
    assert text.count("BroadcastHashJoin") >= 3


def test_tasks_that_read_the_feed_hold_no_rows_to_find_copies(spark):
    before_shuffle = plan_text(clean_batch(feed(spark, EDGE_ROWS))).partition("Exchange")[2]
    assert before_shuffle and "Aggregate" not in before_shuffle


def test_first_months_are_found_without_sorting_the_feed(spark):
    assert "SortAggregate" not in plan_text(series_members(feed(spark, EDGE_ROWS)))


def test_growth_report_shuffles_facts_once(spark, data_dir):
    text = plan_text(jobs.year_over_year_growth(spark, os.path.join(data_dir, "sf0.001")))
    assert sum("Exchange" in line and "date_sales" in line for line in text.splitlines()) == 1


def test_resolved_facts_are_shuffled_without_labels(spark, data_dir):
    text = plan_text(jobs.resolve_fact_keys(spark, os.path.join(data_dir, "sf0.001")))
    assert not any("Exchange hashpartitioning(date_sales" in line and "seasonal_adjustment" in line for line in text.splitlines())


def test_width_check_reads_clean_rows_once(spark):
    text = plan_text(overlong_values(with_keys(clean_batch(feed(spark, EDGE_ROWS))), lookup(spark)))
    assert sum("Exchange" in line and "dguid" in line for line in text.splitlines()) == 1


class WatchedWarehouse(Warehouse):
    """Notes how the facts that it stores are worked out."""

    def replace_partitions(self, table, df, values):
        if table == wh.FACTS:
            self.fact_plan = plan_text(df)
        super().replace_partitions(table, df, values)


def test_load_reads_needed_columns_and_shuffles_no_labels(spark, scratch):
    w = WatchedWarehouse(spark, scratch + "/w").create()
    star_load(w, feed(spark, EDGE_ROWS), lookup(spark), dt.datetime(2027, 1, 1))
    scan = next(line for line in w.fact_plan.splitlines() if "FileScan parquet" in line and "naics" in line)
    assert "geo" not in scan.partition("ReadSchema")[2]
    assert not any("Exchange hashpartitioning" in line and "date_sales" in line and "seasonal_adjustment" in line for line in w.fact_plan.splitlines())


def test_tasks_that_look_for_copies_of_facts_grow_in_number_and_not_in_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(star, "FACTS_PER_TASK", 2)
    rows = feed(spark, [("2020-01", "North", "X35", "Unadjusted", f"Goods [{code}]", "1") for code in range(100, 140)])
    w = WatchedWarehouse(spark, scratch + "/w").create()
    star_load(w, rows, lookup(spark), dt.datetime(2027, 1, 1))
    report = feed_star(rows, lookup(spark), WarehouseState(w.region(), w.industry(), w.adjustment(), w.log())).facts
    for text in (w.fact_plan, plan_text(report)):
        assert any("Exchange hashpartitioning(date_sales" in line and ", 20)" in line for line in text.splitlines())
    assert w.facts().count() == report.count() == 40
