"""Building and loading the three dimensions.

Members come from clean rows (those of ``clean.clean_batch`` with keys from
``clean.with_keys``).  Stored rows are never changed: only keys that are not
stored yet are added.  Two ways of choosing a new key's row are offered:

* ``earliest`` (a backfill over many months): a new key takes its row from
  its earliest month; when that month gives it two names, or its text is
  wider than the declared column, the key is rejected for the whole batch.
* ``replay``: the result of loading the batch one month at a time in
  ascending order, computed in one pass.  A key enters at the first month
  whose rows give it exactly one name that fits; earlier months see it as
  absent.  Adjustment labels are numbered by (first month, name).  If the
  batch says whose turn each row is, its turns are loaded one after the other
  instead, and months in order within each.

Every function returns small aggregates (one row per member), so the
windows below run over members, not feed rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.config import (
    ADJUSTMENT,
    COORDINATE_WIDTH,
    GEO,
    INDUSTRY_CODE_WIDTH,
    INDUSTRY_NAME_WIDTH,
    REF_DATE,
    REGION_NAME_WIDTH,
    TURN,
)
from feedstar.functions import min_period, month_index
from feedstar.operators.joins import checkpoint_observed, join_small
from feedstar.operators.keys import max_key, number_rows

EARLIEST = "earliest"
REPLAY = "replay"
# The step before any load, at which stored keys are present.
ALWAYS = -1
# More than the months of any year that text can name.
MONTHS_PER_TURN = 200_000


def load_step(rows: DataFrame, month: str | F.Column = "date_sales") -> F.Column:
    """When loads that follow one another reach each of *rows*, as a number that only orders."""
    step = month_index(month).cast("bigint")
    return F.col(TURN) * MONTHS_PER_TURN + step if TURN in rows.columns else step


def step_month(step: str) -> F.Column:
    """The month of a step, as ``YYYY-MM``."""
    month = F.pmod(F.col(step), F.lit(MONTHS_PER_TURN))
    return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)


@dataclass
class DimensionLoad:
    """A dimension after a load.

    ``stored``: the rows it had.
    ``accepted``: the new rows, each with its ``from_step``.
    ``rejected``: new keys that got no row, with ``reason``.
    ``key``: the column that facts find their row by.
    ``rows``, ``new``: how many rows the table has, and how many are new; known once settled.
    """

    stored: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    key: str = "id"
    rows: int | None = None
    new: int | None = None

    def settled(self) -> DimensionLoad:
        """The same load with its rows checkpointed and counted, so that no later write changes them."""
        (stored, old), (accepted, new) = checkpoint_observed(self.stored), checkpoint_observed(self.accepted)
        return replace(self, stored=stored, accepted=accepted, rows=old["n"] + new["n"], new=new["n"])

    @property
    def new_rows(self) -> DataFrame:
        """What a load appends."""
        return self.accepted.select(self.stored.columns)

    @property
    def table(self) -> DataFrame:
        """Stored and new rows."""
        return self.stored.unionByName(self.new_rows)

    @property
    def available(self) -> DataFrame:
        """``key, from_step``: the first step (``load_step``) at which a fact may use each key, ``ALWAYS`` for stored ones."""
        return always_available(self.stored, self.key).unionByName(self.accepted.select(F.col(self.key).alias("key"), "from_step"))


def always_available(df: DataFrame, key: str) -> DataFrame:
    """The keys of a dimension, each usable at every step."""
    return df.select(F.col(key).alias("key"), F.lit(ALWAYS).cast("bigint").alias("from_step"))


def _from_step(first: F.Column, mode: str) -> F.Column:
    """In one load of everything, a new key serves all months."""
    return (F.lit(ALWAYS).cast("bigint") if mode == EARLIEST else first).alias("from_step")


# ---------------------------------------------------------------- adjustment

def adjustment_labels(clean: DataFrame, mode: str = EARLIEST) -> DataFrame:
    """Distinct adjustment labels of clean rows with their first month or, in a replay, step."""
    first = min_period(REF_DATE) if mode == EARLIEST else F.min(load_step(clean))
    return clean.groupBy(F.col(ADJUSTMENT).alias("name")).agg(first.alias("first"))


def build_adjustment_dimension(clean: DataFrame, stored: DataFrame, mode: str = EARLIEST) -> DataFrame:
    """New labels numbered after the largest stored id: in name order
    (``earliest``), or by first step then name (``replay``)."""
    labels = adjustment_labels(clean, mode)
    new = labels.join(stored.select("name"), "name", "left_anti")
    order = ["name"] if mode == EARLIEST else ["first", "name"]
    return number_rows(new, order, partial(max_key, stored)).select("id", "name", "first")


def load_adjustment_dimension(clean: DataFrame, stored: DataFrame, mode: str = EARLIEST) -> DimensionLoad:
    stored = stored.select(F.col("id").cast("int").alias("id"), "name")
    new = build_adjustment_dimension(clean, stored, mode)
    rejected = new.limit(0).select(F.col("name").alias("key"), F.lit("").alias("reason"))
    return DimensionLoad(stored, new.select("id", "name", _from_step(F.col("first"), mode)), rejected, "name")


# -------------------------------------------------------------------- region

def region_candidates(clean: DataFrame, lookup: DataFrame, lookup_rows: int | None = None) -> DataFrame:
    """Distinct (id, name) members of clean rows whose name matches a lookup
    name exactly, with the lookup's coordinates and the member's months.

    Members are aggregated before the join, so only one row per member meets
    the lookup; the lookup is broadcast when its size is known.
    """
    members = clean.groupBy(F.col("id_province").alias("id"), F.col(GEO).alias("name")).agg(
        min_period(REF_DATE).alias("first_month")
    )
    lk = lookup.select("name", "latitude", "longitude")
    return join_small(members, lk, "name", "inner", lookup_rows).select(
        F.col("id").cast("int").alias("id"), "name", "latitude", "longitude", "first_month"
    )


def build_region_dimension(clean: DataFrame, lookup: DataFrame, lookup_rows: int | None = None) -> DataFrame:
    """The batch's matched region members with the lookup's coordinates."""
    return region_candidates(clean, lookup, lookup_rows).select("id", "name", "latitude", "longitude")


def _region_fits() -> F.Column:
    return (
        (F.length("name") <= REGION_NAME_WIDTH)
        & (F.coalesce(F.length("latitude"), F.lit(0)) <= COORDINATE_WIDTH)
        & (F.coalesce(F.length("longitude"), F.lit(0)) <= COORDINATE_WIDTH)
    )


def _single_member(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key (and already-filtered month): the number of distinct members
    and, when there is one, its columns."""
    return df.groupBy(key, "month").agg(
        F.count(F.lit(1)).alias("names"), *[F.min(c).alias(c) for c in cols]
    )


def load_region_dimension(
    clean: DataFrame,
    lookup: DataFrame,
    stored: DataFrame,
    mode: str = EARLIEST,
    lookup_rows: int | None = None,
) -> DimensionLoad:
    stored = stored.select(F.col("id").cast("int").alias("id"), "name", "latitude", "longitude")
    cols = ["name", "latitude", "longitude"]
    if mode == EARLIEST:
        cands = region_candidates(clean, lookup, lookup_rows).join(stored.select("id"), "id", "left_anti")
        earliest = cands.withColumn("month", F.min("first_month").over(Window.partitionBy("id")))
        per_key = _single_member(earliest.where(F.col("first_month") == F.col("month")), "id", cols)
    else:
        months = clean.select(F.col("id_province").alias("id"), F.col(GEO).alias("name"), load_step(clean).alias("month")).distinct()
        lk = lookup.select("name", "latitude", "longitude")
        cands = join_small(months, lk, "name", "inner", lookup_rows).select(
            F.col("id").cast("int").alias("id"), "name", "latitude", "longitude", "month"
        ).join(stored.select("id"), "id", "left_anti")
        per_key = _single_member(cands, "id", cols)
    return _choose(per_key, "id", cols, _region_fits(), stored, mode)


def _choose(per_key: DataFrame, key: str, cols: list[str], fits: F.Column, stored: DataFrame, mode: str) -> DimensionLoad:
    """Accepts per key the first month (row) that has one fitting member; in
    ``earliest`` mode only the earliest month counts."""
    ok = (F.col("names") == 1) & fits
    reason = F.when(F.col("names") > 1, F.lit("conflicting_names")).otherwise(F.lit("too_long"))
    if mode == EARLIEST:
        accepted = per_key.where(ok)
        rejected = per_key.where(~ok).select(F.col(key).alias("key"), reason.alias("reason"))
    else:
        first_ok = per_key.where(ok).withColumn(
            "rn", F.row_number().over(Window.partitionBy(key).orderBy("month"))
        )
        accepted = first_ok.where(F.col("rn") == 1).drop("rn")
        never = per_key.join(accepted.select(key), key, "left_anti")
        rejected = never.groupBy(key).agg(F.max(F.col("names")).alias("names")).select(
            F.col(key).alias("key"), reason.alias("reason")
        )
    return DimensionLoad(stored, accepted.select(key, *cols, _from_step(F.col("month"), mode)), rejected)


# ------------------------------------------------------------------ industry

def build_industry_dimension(clean: DataFrame) -> DataFrame:
    """Distinct (code, trimmed name) pairs of coded clean rows with the first
    month each pair occurs.  Codes stay text."""
    return (
        clean.where(F.col("id_naics").isNotNull())
        .groupBy(F.col("id_naics").alias("id"), F.col("name_naics").alias("name"))
        .agg(min_period(REF_DATE).alias("first_month"))
    )


def _industry_fits() -> F.Column:
    return (F.length("id") <= INDUSTRY_CODE_WIDTH) & (F.length("name") <= INDUSTRY_NAME_WIDTH)


def load_industry_dimension(clean: DataFrame, stored: DataFrame, mode: str = EARLIEST) -> DimensionLoad:
    stored = stored.select(F.col("id").cast("string").alias("id"), "name")
    if mode == EARLIEST:
        pairs = build_industry_dimension(clean).join(stored.select("id"), "id", "left_anti")
        earliest = pairs.withColumn("month", F.min("first_month").over(Window.partitionBy("id")))
        per_key = _single_member(earliest.where(F.col("first_month") == F.col("month")), "id", ["name"])
    else:
        pairs = (
            clean.where(F.col("id_naics").isNotNull())
            .select(F.col("id_naics").alias("id"), F.col("name_naics").alias("name"), load_step(clean).alias("month"))
            .distinct()
            .join(stored.select("id"), "id", "left_anti")
        )
        per_key = _single_member(pairs, "id", ["name"])
    return _choose(per_key, "id", ["name"], _industry_fits(), stored, mode)
