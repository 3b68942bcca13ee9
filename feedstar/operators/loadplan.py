"""The pure plan of one load: what a batch adds to each table.

``plan_load`` derives, from a batch of feed rows and the warehouse state the
load starts from, the new dimension rows, the accepted facts, the rejects
and the new log rows.  Nothing is written here; ``plans.load`` validates and
writes a plan.  Because each part is a DataFrame, a caller can also use the
plan as a query (for example the facts a load would store).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.config import ADJUSTMENT, DGUID, GEO, NAICS, REF_DATE
from feedstar.functions import first_day, min_period, period_to_date
from feedstar.operators.clean import clean_batch, labels_by_month, region_id, wellformed_rows, with_keys
from feedstar.operators.dimensions import (
    EARLIEST,
    REPLAY,
    DimensionLoad,
    load_adjustment_dimension,
    load_industry_dimension,
    load_region_dimension,
)
from feedstar.operators.facts import accept_facts
from feedstar.operators.joins import checkpoint_observed, join_small
from feedstar.operators.landing import new_log_rows
from feedstar.operators.rejects import quarantine_rejects
from feedstar.operators.star import resolve_adjustment, resolved_facts, staged_facts


@dataclass
class WarehouseState:
    """The tables a load starts from."""

    region: DataFrame
    industry: DataFrame
    adjustment: DataFrame
    log: DataFrame


@dataclass
class LoadPlan:
    clean: DataFrame
    adjustment: DimensionLoad
    region: DimensionLoad
    industry: DimensionLoad
    resolved: DataFrame
    facts: DataFrame
    rejects: DataFrame
    months: DataFrame
    log_rows: DataFrame


def batch_months(clean: DataFrame) -> DataFrame:
    """The months of a batch's clean rows: period text and first day."""
    return clean.select(F.col(REF_DATE).alias("period")).distinct().select(
        "period", period_to_date("period").alias("date_sales")
    )


def default_log_pairs(months: DataFrame) -> DataFrame:
    """One log entry per month, named ``YYYY-MM.csv``."""
    return months.select("period", F.concat(F.col("period"), F.lit(".csv")).alias("file_name"))


def plan_load(
    batch: DataFrame,
    lookup: DataFrame,
    state: WarehouseState,
    load_time: dt.datetime,
    mode: str = EARLIEST,
    log_pairs: DataFrame | None = None,
    clean: DataFrame | None = None,
    lookup_rows: int | None = None,
    months: DataFrame | None = None,
) -> LoadPlan:
    """Plans loading ``batch`` over ``state``.

    ``mode`` is ``earliest`` (one load of the whole batch) or ``replay`` (the
    result of loading the batch's months one at a time, in order).
    ``log_pairs`` are the (period, file_name) entries to log; by default one
    ``YYYY-MM.csv`` entry per month of the clean rows.  ``clean`` may pass in
    already materialised clean rows of ``batch``, and ``months``
    their months.
    """
    if clean is None:
        clean = clean_batch(batch)
    months = batch_months(clean) if months is None else months
    if mode == REPLAY and log_pairs is None:
        # A month-by-month replay only ever loads months that have clean rows.
        batch = batch.join(F.broadcast(months.select(F.col("period").alias(REF_DATE))), REF_DATE, "left_semi")
    adjustment = load_adjustment_dimension(labels_by_month(clean, ADJUSTMENT), state.adjustment, mode)
    region = load_region_dimension(labels_by_month(clean, GEO, DGUID), lookup, state.region, mode, lookup_rows)
    industry = load_industry_dimension(labels_by_month(clean, NAICS), state.industry, mode)
    keyed = with_keys(clean)
    resolved = resolve_adjustment(staged_facts(keyed), adjustment.table)
    facts = accept_facts(resolved, region.available, industry.available)
    rejects = quarantine_rejects(batch, region.available, industry.available)
    log_rows = new_log_rows(log_pairs if log_pairs is not None else default_log_pairs(months), state.log, load_time)
    return LoadPlan(keyed, adjustment, region, industry, resolved, facts, rejects, months, log_rows)


@dataclass
class FeedStar:
    """The dimensions and facts that one load of a whole feed gives."""

    adjustment: DimensionLoad
    region: DimensionLoad
    industry: DimensionLoad
    resolved: DataFrame
    facts: DataFrame
    rejects: DataFrame


def series_labels(feed: DataFrame) -> DataFrame:
    """Each distinct set of labels of well-formed rows with its keys, first month and number of rows, so that keys are derived once per series and not per row."""
    labels = wellformed_rows(feed).groupBy(GEO, DGUID, ADJUSTMENT, NAICS)
    return with_keys(labels.agg(min_period(REF_DATE).alias(REF_DATE), F.count(F.lit(1)).alias("feed_rows")))


def series_members(feed: DataFrame) -> DataFrame:
    """One row per series of well-formed rows with its first month: all that the dimensions are built from."""
    return series_labels(feed).groupBy("id_province", GEO, ADJUSTMENT, "id_naics", "name_naics").agg(min_period(REF_DATE).alias(REF_DATE))


def feed_star(feed: DataFrame, lookup: DataFrame, state: WarehouseState) -> FeedStar:
    """The star of ``feed`` over ``state``, for reports.

    Only series and dimensions are checkpointed.  Facts and rejects stay
    plans over the scan, so a report's filters and columns reach it, and they
    join dimensions whose sizes are known.
    """
    series, held = checkpoint_observed(series_labels(feed), feed_rows=F.sum("feed_rows"))
    adjustment = load_adjustment_dimension(series, state.adjustment)
    region = load_region_dimension(series, lookup, state.region)
    industry = load_industry_dimension(series, state.industry)
    adjustment, region, industry = (load.settled() for load in (adjustment, region, industry))
    sizes = [load.rows for load in (adjustment, region, industry)]
    codes = series.select(NAICS, "id_naics").where(F.col("id_naics").isNotNull()).distinct()
    coded = join_small(wellformed_rows(feed), codes, NAICS, "inner", held["n"])
    keyed = coded.withColumns({"date_sales": first_day(REF_DATE), "id_province": region_id(DGUID)})
    resolved = resolved_facts(keyed, adjustment.table, sizes[0], held["feed_rows"])
    facts = accept_facts(resolved, region.available, industry.available, *sizes[1:])
    rejects = quarantine_rejects(feed, region.available, industry.available, *sizes[1:])
    return FeedStar(adjustment, region, industry, resolved, facts, rejects)


__all__ = ["EARLIEST", "REPLAY", "FeedStar", "LoadPlan", "WarehouseState", "batch_months", "feed_star", "plan_load", "series_labels", "series_members"]
