"""Landing-folder bookkeeping: file lineage, pending files and log rows.

A landing entry's period is the seven characters after ``period=`` when the
path has that segment, else the first seven characters of its base name
(older log rows hold that form).  Files of different months can share a base
name, so a file is identified by (period, base name).
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.config import PROCESSED, TURN
from feedstar.operators.keys import max_key, number_rows


def base_name(path: str | F.Column = "path") -> F.Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def path_period(path: str | F.Column = "path") -> F.Column:
    p = F.col(path) if isinstance(path, str) else path
    seg = F.regexp_extract(p, r"(^|/)period=([^/]*)/", 2)
    return F.when(p.rlike(r"(^|/)period=[^/]*/"), F.substring(seg, 1, 7)).otherwise(
        F.substring(base_name(p), 1, 7)
    )


def is_candidate(path: str | F.Column = "path") -> F.Column:
    """A CSV data file: ends in '.csv' (lower case) and its base name starts
    with neither '.' nor '_' (checksums, markers and notes are skipped)."""
    p = F.col(path) if isinstance(path, str) else path
    b = base_name(p)
    return p.endswith(".csv") & ~b.startswith(".") & ~b.startswith("_")


def file_lineage(files: DataFrame) -> DataFrame:
    """Each landing entry with its base name, period, candidacy and the
    legacy period (base name's first seven characters)."""
    return files.select(
        "path",
        base_name().alias("file_name"),
        path_period().alias("period"),
        is_candidate().alias("is_candidate"),
        F.substring(base_name(), 1, 7).alias("legacy_period"),
    )


def pending_files(files: DataFrame, log: DataFrame) -> DataFrame:
    """Candidate files without a log row for their (period, base name)."""
    cand = files.where(is_candidate()).select(
        "path", base_name().alias("file_name"), path_period().alias("period"), "modification_time", "length"
    )
    logged = log.select(F.col("date_sales").alias("period"), "file_name").distinct()
    return cand.join(logged, ["period", "file_name"], "left_anti").select(
        "path", "file_name", "period", "modification_time", "length"
    )


def oldest_pending(pending: DataFrame) -> DataFrame:
    """The next file to load: smallest modification time, then path.
    ``orderBy().limit(1)`` keeps one row per partition before the final task."""
    return pending.orderBy("modification_time", "path").limit(1)


def queue_order(pending: DataFrame) -> DataFrame:
    """Pending files numbered in load order (modification time, then path)."""
    return number_rows(pending, ["modification_time", "path"], 0, id_col="position").select(
        "position", "path", "file_name", "period"
    )


def landing_backlog(pending: DataFrame) -> DataFrame:
    """Pending files, bytes and oldest waiting time per period."""
    return pending.groupBy("period").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("total_bytes"),
        F.min("modification_time").alias("oldest"),
    )


def new_log_rows(loaded: DataFrame, log: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Log rows for loaded (period, file_name) pairs not yet logged, with ids
    after the largest stored id in (period, file_name) order, or in the order
    of the turns that *loaded* gives them."""
    turn = F.min(TURN) if TURN in loaded.columns else F.lit(0)
    pairs = loaded.groupBy("period", "file_name").agg(turn.alias("turn"))
    logged = log.select(F.col("date_sales").alias("period"), "file_name")
    new = pairs.join(logged, ["period", "file_name"], "left_anti")
    numbered = number_rows(new, ["turn", "period", "file_name"], partial(max_key, log), id_type="bigint")
    return numbered.select(
        "id",
        F.col("period").alias("date_sales"),
        "file_name",
        F.lit(load_time).cast("timestamp_ntz").alias("file_date"),
        F.lit(PROCESSED).alias("status"),
    )


def duplicate_log_entries(log: DataFrame) -> DataFrame:
    """(date_sales, file_name) pairs logged more than once, with their ids."""
    return (
        log.groupBy("date_sales", "file_name")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sort_array(F.collect_list(F.col("id").cast("bigint"))).alias("ids"),
            F.min("file_date").alias("first_loaded"),
        )
        .where(F.col("entries") >= 2)
    )
