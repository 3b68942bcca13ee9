"""One function per named query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds the input tables as ``<name>.parquet``: the master feed
(``sales_feed``), the region lookup, the warehouse state a loader finds
(``stored_*``, ``load_log``, ``cursor_history``) and a listing of the landing
folder (``landing_files``).  Jobs that write (loads, extraction) work on a
fresh warehouse below the session's shared folder (``spark.checkpoint.dir``),
created from the given state, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.config import (
    ALL_INDUSTRIES_CODE,
    LOAD_COLUMNS,
    REF_DATE,
    SEASONALLY_ADJUSTED,
    UNADJUSTED,
)
from feedstar.operators import analytics, checks, clean, extraction, landing, sketches, star
from feedstar.operators.dimensions import (
    EARLIEST,
    REPLAY,
    build_adjustment_dimension,
    build_industry_dimension,
    build_region_dimension,
    load_adjustment_dimension,
    load_industry_dimension,
    load_region_dimension,
)
from feedstar.operators.facts import current_facts, reconcile_facts
from feedstar.operators.loadplan import FeedStar, WarehouseState, feed_star
from feedstar.operators.outliers import series_outliers
from feedstar.operators.rejects import rejects_by_reason
from feedstar.plans import extract as extract_jobs
from feedstar.plans import reload as reload_jobs
from feedstar.plans import warehouse as wh
from feedstar.plans.catch_up import catch_up
from feedstar.plans.load import star_load, store_clean_batch, store_dimension
from feedstar.plans.repair import repair_warehouse
from feedstar.plans.warehouse import Warehouse, path_is_folder
from feedstar.session import work_folder
from feedstar.sources.feed import to_loader_names
from feedstar.sources.tables import TableSet

# Fixed parameters of the named queries.
START_MONTH = "2004-01"
LOAD_MONTH = "2015-06"
LOAD_TIME = dt.datetime(2027, 1, 1, 0, 0, 0)
BATCH_FROM, BATCH_TO = "2010-01", "2010-12"
MAP_YEAR = 2022
# Micro-batches that a feed of many files is streamed in.
FEED_BATCHES = 3


def _tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def _keyed(t: TableSet) -> DataFrame:
    return clean.with_keys(clean.clean_batch(t.sales_feed()))


def _state(t: TableSet) -> WarehouseState:
    return WarehouseState(t.stored_region(), t.stored_industry(), t.stored_adjustment(), t.load_log())


def _new_warehouse(spark: SparkSession, t: TableSet, job: str, facts: DataFrame | None = None) -> Warehouse:
    """A warehouse in a new work folder with the stored dimensions and log, and the given facts."""
    root = work_folder(spark, job)
    stored = {wh.REGION: t.stored_region(), wh.INDUSTRY: t.stored_industry(), wh.ADJUSTMENT: t.stored_adjustment(), wh.LOG: t.load_log()}
    return Warehouse(spark, root + "/warehouse").adopt(stored if facts is None else stored | {wh.FACTS: facts})


def _stored_month(t: TableSet, month: str) -> DataFrame:
    return t.stored_facts().where(F.col("date_sales") == F.lit(f"{month}-01").cast("date"))


def _cursor_month(t: TableSet) -> F.Column:
    cursor = extraction.current_cursor(t.cursor_history())
    return F.lit(f"{cursor or '0001-01'}-01").cast("date")


def _extraction_warehouse(spark: SparkSession, t: TableSet, job: str) -> Warehouse:
    """A warehouse with the extraction cursor alone."""
    return Warehouse(spark, work_folder(spark, job) + "/warehouse").adopt({wh.CURSOR: t.cursor_history()})


# ------------------------------------------------------------ feed cleaning

def read_feed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six load columns by header name under the loader's names, as text; an absent column is an error naming it."""
    return to_loader_names(_tables(spark, tables_dir).sales_feed())


def typed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with typed keys (month date, region id, industry code and name, value); null where missing or malformed."""
    return clean.typed_feed(_tables(spark, tables_dir).sales_feed())


def null_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a missing load field, with the names of the missing columns."""
    return clean.null_row_audit(_tables(spark, tables_dir).sales_feed())


def malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feed rows whose month, region code or value does not parse, with the failed checks."""
    return clean.malformed_rows(_tables(spark, tables_dir).sales_feed())


def clean_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct complete, well-formed rows of the six load columns, the value as a number; malformed rows are set aside with the failed checks."""
    w = Warehouse(spark, work_folder(spark, "clean_batch"))
    return store_clean_batch(w, _tables(spark, tables_dir).sales_feed())


def split_star_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staged fact per distinct (month, region id, adjustment label, industry code, value) of coded clean rows."""
    return star.split_star_facts(_tables(spark, tables_dir).sales_feed())


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per month read, complete, well-formed, distinct and staged as facts."""
    return clean.stage_row_counts(_tables(spark, tables_dir).sales_feed())


def feed_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five clean rows in a total order."""
    return clean.feed_preview(_tables(spark, tables_dir).sales_feed())


def split_industry_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct industry label with its code, trimmed name and whether it has a code."""
    return clean.split_industry_label(_tables(spark, tables_dir).sales_feed())


# ---------------------------------------------------------- feed checks

def revised_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series-months with several distinct values after cleaning (revisions), all kept as facts."""
    return checks.revised_fact_keys(star.split_star_facts(_tables(spark, tables_dir).sales_feed()))


def orphan_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region members whose name matches no lookup name, and whether their id is already stored."""
    t = _tables(spark, tables_dir)
    return checks.orphan_regions(_keyed(t), t.region_lookup(), t.stored_region())


def region_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region ids that the feed gives two or more names, with the names the lookup knows."""
    t = _tables(spark, tables_dir)
    return checks.region_id_conflicts(_keyed(t), t.region_lookup())


def conflicting_industry_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Industry codes with two or more trimmed names, the earliest month's name and the stored name."""
    t = _tables(spark, tables_dir)
    return checks.conflicting_industry_names(_keyed(t), t.stored_industry())


def overlong_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension values wider than their declared columns."""
    t = _tables(spark, tables_dir)
    return checks.overlong_values(_keyed(t), t.region_lookup())


def renamed_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored regions and industries that the feed now names differently (the stored name stays)."""
    t = _tables(spark, tables_dir)
    return checks.renamed_members(_keyed(t), t.region_lookup(), t.stored_region(), t.stored_industry())


def approx_distinct_series_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct series per month of clean rows (HyperLogLog++, 1% relative error)."""
    return sketches.approx_distinct_series_per_month(clean.clean_batch(_tables(spark, tables_dir).sales_feed()))


def series_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series-month values flagged by a robust z-score within their series."""
    return series_outliers(star.split_star_facts(_tables(spark, tables_dir).sales_feed()))


# -------------------------------------------------------- stored-state checks

def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact keys without a row in their stored dimension, with their fact counts."""
    t = _tables(spark, tables_dir)
    return checks.orphan_fact_keys(t.stored_facts(), t.stored_region(), t.stored_adjustment(), t.stored_industry())


def dimension_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated ids in the stored dimensions and the load log."""
    t = _tables(spark, tables_dir)
    return checks.dimension_key_violations(
        {
            "dim_province": t.stored_region(),
            "dim_naics": t.stored_industry(),
            "dim_seasonal_adjustment": t.stored_adjustment(),
            "dim_file_log": t.load_log(),
        }
    )


def duplicate_stored_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored fact rows that occur more than once, with their number of copies."""
    cols = ["date_sales", "id_province", "id_seasonal", "id_naics", "value"]
    return checks.duplicate_rows(_tables(spark, tables_dir).stored_facts(), cols)


def duplicate_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that the load log records more than once, with their ids and first load time."""
    return landing.duplicate_log_entries(_tables(spark, tables_dir).load_log())


def unloaded_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted months without a load-log row, with their feed row counts."""
    t = _tables(spark, tables_dir)
    return extraction.unloaded_months(t.cursor_history(), t.load_log(), t.sales_feed())


def reconcile_facts_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts against those that the feed gives, counted by month: matched, missing, unexpected, of another value, repeated."""
    t = _tables(spark, tables_dir)
    return reconcile_facts(_whole_feed(t).facts, t.stored_facts())


def repair_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts after a repair: each with its copies and the keys that still have no dimension row."""
    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "repair_warehouse", t.stored_facts())
    found = repair_warehouse(w, t.sales_feed(), t.region_lookup())
    return found.withColumns({key: F.col(key).cast("bigint") for key in ("id_province", "id_seasonal")})


# --------------------------------------------------------------- dimensions

def build_adjustment_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New adjustment labels numbered after the largest stored id, in name order."""
    t = _tables(spark, tables_dir)
    return build_adjustment_dimension(_keyed(t), t.stored_adjustment()).select("id", "name")


def load_adjustment_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The adjustment dimension after a whole-feed load: stored rows plus new labels."""
    t = _tables(spark, tables_dir)
    w = Warehouse(spark, work_folder(spark, "load_adjustment_dimension")).adopt({wh.ADJUSTMENT: t.stored_adjustment()})
    return store_dimension(w, wh.ADJUSTMENT, load_adjustment_dimension(_keyed(t), t.stored_adjustment()))


def build_region_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's region members matched to the lookup, with its coordinates."""
    t = _tables(spark, tables_dir)
    return build_region_dimension(_keyed(t), t.region_lookup())


def load_region_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region dimension after a whole-feed load: stored rows plus accepted new ids."""
    t = _tables(spark, tables_dir)
    w = Warehouse(spark, work_folder(spark, "load_region_dimension")).adopt({wh.REGION: t.stored_region()})
    return store_dimension(w, wh.REGION, load_region_dimension(_keyed(t), t.region_lookup(), t.stored_region()))


def build_industry_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (code, trimmed name) pairs of coded clean rows with their first month."""
    return build_industry_dimension(_keyed(_tables(spark, tables_dir)))


def load_industry_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The industry dimension after a whole-feed load: stored rows plus accepted new codes."""
    t = _tables(spark, tables_dir)
    w = Warehouse(spark, work_folder(spark, "load_industry_dimension")).adopt({wh.INDUSTRY: t.stored_industry()})
    return store_dimension(w, wh.INDUSTRY, load_industry_dimension(_keyed(t), t.stored_industry()))


def _whole_feed(t: TableSet) -> FeedStar:
    """The dimensions and facts of loading the whole feed, for reports."""
    return feed_star(t.sales_feed(), t.region_lookup(), _state(t))


def resolve_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged facts with the adjustment label swapped for its id in the loaded dimension."""
    return _whole_feed(_tables(spark, tables_dir)).resolved


def quarantine_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feed rows that a load diverts, with the first reason that applies, read from the table of rejects."""
    return _stored_rejects(spark, tables_dir, "quarantine_rejects").drop("period")


def _stored_rejects(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    p = _whole_feed(t)
    w = Warehouse(spark, work_folder(spark, job)).create()
    w.append(wh.REJECTS, p.rejects)
    return w.rejects()


def star_rejects_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of rejects that a load of the whole feed leaves."""
    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "star_rejects_table", t.stored_facts())
    star_load(w, t.sales_feed(), t.region_lookup(), LOAD_TIME, mode=EARLIEST)
    return w.rejects().select("period", *LOAD_COLUMNS, "reason")


def current_sales_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figure now in force for every series-month, so that revised months count once."""
    return current_facts(_tables(spark, tables_dir).sales_feed())


def rejects_by_reason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per month and reason."""
    t = _tables(spark, tables_dir)
    p = _whole_feed(t)
    return rejects_by_reason(p.rejects)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and estimated median and 90th percentile of fact values per industry code and year."""
    return sketches.approx_value_quantiles(_whole_feed(_tables(spark, tables_dir)).resolved)


# ---------------------------------------------------------------- fact loads

def _batch_2010(t: TableSet) -> DataFrame:
    f = t.sales_feed()
    return f.where((F.col(REF_DATE) >= BATCH_FROM) & (F.col(REF_DATE) <= BATCH_TO))


def load_facts_replace_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after loading the 2010 months, each month replaced."""
    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "load_facts_replace_months", t.stored_facts())
    star_load(w, _batch_2010(t), t.region_lookup(), LOAD_TIME, fact_mode="replace")
    return w.facts()


def load_facts_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after appending the 2010 facts to what is stored."""
    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "load_facts_append", t.stored_facts())
    star_load(w, _batch_2010(t), t.region_lookup(), LOAD_TIME, fact_mode="append")
    return w.facts()


def _month_facts(w: Warehouse, month: str) -> DataFrame:
    d = dt.date(int(month[:4]), int(month[5:7]), 1)
    return w.facts().where(F.col("date_sales") == F.lit(d)).distinct()


def star_load_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the month after the cursor into the star; returns that month's facts."""
    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "star_load_month", _stored_month(t, LOAD_MONTH))
    batch = extraction.month_rows(t.sales_feed(), LOAD_MONTH)
    star_load(w, batch, t.region_lookup(), LOAD_TIME)
    return _month_facts(w, LOAD_MONTH)


class SimulatedCrash(RuntimeError):
    """Stops a load between two steps."""


def star_load_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A month's load stopped after the fact write, then run again; returns the month's facts."""
    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "star_load_rerun", _stored_month(t, LOAD_MONTH))
    batch = extraction.month_rows(t.sales_feed(), LOAD_MONTH)

    def crash_after_facts(step: str) -> None:
        if step == "rejects":
            raise SimulatedCrash("stopped after the fact write, before the log write")

    try:
        star_load(w, batch, t.region_lookup(), LOAD_TIME, on_step=crash_after_facts)
    except SimulatedCrash:
        pass
    star_load(w, batch, t.region_lookup(), LOAD_TIME)
    return _month_facts(w, LOAD_MONTH)


def star_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the whole feed in one pass; returns the fact table."""
    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "star_backfill", t.stored_facts())
    star_load(w, t.sales_feed(), t.region_lookup(), LOAD_TIME, mode=EARLIEST)
    return w.facts()


def month_by_month_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after loading every month in ascending order (one-pass replay)."""
    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "month_by_month_load", t.stored_facts())
    star_load(w, t.sales_feed(), t.region_lookup(), LOAD_TIME, mode=REPLAY)
    return w.facts()


def catch_up_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracts and loads every month from the cursor to the first without rows; returns what each load did."""
    t = _tables(spark, tables_dir)
    feed = t.sales_feed()
    # No month up to the cursor is loaded, so their facts stay where they are.
    w = _new_warehouse(spark, t, "catch_up_run", t.stored_facts().where(F.col("date_sales") > _cursor_month(t)))
    w.overwrite(wh.CURSOR, t.cursor_history())
    return catch_up(w, feed, t.region_lookup(), w.root + "/../landing", w.root + "/../archive", START_MONTH, LOAD_TIME)


def reload_late_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-extracts and reloads months that received rows after extraction; returns their facts."""
    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "reload_late_months", t.stored_facts())
    months = reload_jobs.reload_late_months(w, t.sales_feed(), t.cursor_history(), t.region_lookup(), w.root + "/../landing", LOAD_TIME)
    d = F.broadcast(spark.createDataFrame([(m,) for m in months], "period STRING").select(
        F.to_date(F.concat("period", F.lit("-01"))).alias("date_sales")
    ))
    return w.facts().join(d, "date_sales", "left_semi").distinct()


# ----------------------------------------------------------- extraction

def next_extract_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month the next extraction targets, the cursor and whether the month has rows."""
    t = _tables(spark, tables_dir)
    return extraction.next_extract_month(spark, t.cursor_history(), t.sales_feed(), START_MONTH)


def extract_next_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracts the target month into the landing folder and advances the cursor; returns the rows written."""
    t = _tables(spark, tables_dir)
    w = _extraction_warehouse(spark, t, "extract_next_month")
    _, rows = extract_jobs.extract_next_month(w, t.sales_feed(), w.root + "/../landing", START_MONTH, LOAD_TIME)
    return rows


def extract_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracts the unbroken run of months after the cursor; returns the rows written."""
    t = _tables(spark, tables_dir)
    w = _extraction_warehouse(spark, t, "extract_backfill")
    _, rows = extract_jobs.extract_backfill(w, t.sales_feed(), w.root + "/../landing", START_MONTH, LOAD_TIME)
    return rows


def late_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows published after their month was extracted."""
    t = _tables(spark, tables_dir)
    return extraction.late_feed_rows(t.sales_feed(), t.cursor_history())


def feed_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing between the feed's first and last month."""
    return extraction.feed_month_gaps(_tables(spark, tables_dir).sales_feed())


# ------------------------------------------------------------- landing

def _pending(t: TableSet) -> DataFrame:
    return landing.pending_files(t.landing_files(), t.load_log())


def pending_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing CSV part files without a load-log row for their period and base name."""
    return _pending(_tables(spark, tables_dir))


def oldest_pending_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pending file to load next."""
    return landing.oldest_pending(_pending(_tables(spark, tables_dir)))


def landing_file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing entry's base name, period, candidacy and legacy period."""
    return landing.file_lineage(_tables(spark, tables_dir).landing_files())


def landing_backlog_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files, bytes and oldest waiting file per month."""
    return landing.landing_backlog(_pending(_tables(spark, tables_dir)))


def load_file_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load log after recording every pending file once."""
    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "load_file_log")
    new = landing.new_log_rows(_pending(t), w.log(), LOAD_TIME).checkpoint()
    if new.count():
        w.append(wh.LOG, new)
    return w.log()


# ------------------------------------------------------------- reports

def _backfill_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _whole_feed(_tables(spark, tables_dir)).facts


def month_sales_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One loaded month's facts with region, industry and adjustment names."""
    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "month_sales_with_names", _stored_month(t, LOAD_MONTH))
    star_load(w, extraction.month_rows(t.sales_feed(), LOAD_MONTH), t.region_lookup(), LOAD_TIME)
    facts = _month_facts(w, LOAD_MONTH)
    return analytics.facts_with_names(facts, w.region(), w.industry(), w.adjustment())


def monthly_sales_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and fact count per month, region and adjustment of a whole-feed load."""
    p = _whole_feed(_tables(spark, tables_dir))
    return analytics.monthly_sales_by_region(p.facts, p.region.table, p.adjustment.table)


def year_over_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series-month against the same month a year earlier."""
    return analytics.year_over_year_growth(_backfill_facts(spark, tables_dir))


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series-month against the previous calendar month."""
    return analytics.month_over_month_change(_backfill_facts(spark, tables_dir))


def rolling_twelve_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' sum over the trailing twelve calendar months."""
    return analytics.rolling_twelve_month_sales(_backfill_facts(spark, tables_dir))


def industry_share_of_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each industry's share of its region's all-industries total per month and adjustment."""
    return analytics.industry_share_of_region(_backfill_facts(spark, tables_dir))


def top_industries_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest industries per region, adjustment and year."""
    return analytics.top_industries_per_region(_backfill_facts(spark, tables_dir))


def _adjustment_id(adjustment_table: DataFrame, name: str) -> int | None:
    row = adjustment_table.where(F.col("name") == name).agg(F.min("id").alias("id")).first()
    return None if row is None else row["id"]


def adjusted_vs_unadjusted_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonally adjusted against unadjusted values for the same region, industry and month."""
    p = _whole_feed(_tables(spark, tables_dir))
    adj = _adjustment_id(p.adjustment.table, SEASONALLY_ADJUSTED)
    un = _adjustment_id(p.adjustment.table, UNADJUSTED)
    return analytics.adjusted_vs_unadjusted_gap(p.facts, adj, un)


def region_map_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's 2022 all-industries unadjusted total with its coordinates."""
    p = _whole_feed(_tables(spark, tables_dir))
    un = _adjustment_id(p.adjustment.table, UNADJUSTED)
    return analytics.region_map_totals(p.facts, p.region.table, MAP_YEAR, ALL_INDUSTRIES_CODE, un)


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' first and last month, months present and months missing."""
    return analytics.series_coverage(_backfill_facts(spark, tables_dir))


def latest_value_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' latest month and its value."""
    return analytics.latest_value_per_series(_backfill_facts(spark, tables_dir))



# ------------------------------------------------------------- streaming

def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed as a stream, whether its table is one file or a folder of many."""
    from feedstar.streaming.star_stream import stream_feed

    t = _tables(spark, tables_dir)
    if path_is_folder(spark, t.path("sales_feed")):
        files = len(t.sales_feed().inputFiles())
        return stream_feed(spark, t.path("sales_feed"), files_per_trigger=ceil(files / FEED_BATCHES))
    return stream_feed(spark, tables_dir, glob="sales_feed.parquet")


def star_load_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the feed as a stream of micro-batches; returns the fact table."""
    from feedstar.streaming.star_stream import StreamingStarLoad, run_stream_load

    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "star_load_stream", t.stored_facts())
    loader = StreamingStarLoad(w, t.region_lookup(), LOAD_TIME)
    run_stream_load(_feed_stream(spark, tables_dir), loader, w.root + "/../stream-checkpoint")
    return w.facts()


class StoppedStream(RuntimeError):
    """Stops a streaming load inside a micro-batch."""


def star_stream_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A streaming load stopped inside a micro-batch and restarted from its checkpoint; returns the fact table."""
    from feedstar.streaming.star_stream import StreamingStarLoad, run_stream_load

    t = _tables(spark, tables_dir)
    w = _new_warehouse(spark, t, "star_stream_restart", t.stored_facts())
    checkpoint = w.root + "/../stream-checkpoint"

    def stop_between_facts_and_log(batch_id: int, step: str) -> None:
        if step == "facts":
            raise StoppedStream(f"stopped in batch {batch_id} after the fact write")

    try:
        run_stream_load(_feed_stream(spark, tables_dir), StreamingStarLoad(w, t.region_lookup(), LOAD_TIME, on_step=stop_between_facts_and_log), checkpoint)
    except StreamingQueryException as stopped:
        if StoppedStream.__name__ not in str(stopped):
            raise
    run_stream_load(_feed_stream(spark, tables_dir), StreamingStarLoad(w, t.region_lookup(), LOAD_TIME), checkpoint)
    return w.facts()


def stream_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-month stage counts kept by checkpointed streaming aggregations."""
    from feedstar.streaming.stage_counts import read_stage_counts, run_stage_counts

    root = work_folder(spark, "stream_stage_counts")
    run_stage_counts(lambda: _feed_stream(spark, tables_dir), root + "/counts", root + "/checkpoints")
    return read_stage_counts(spark, root + "/counts")
