"""Loading batches into the warehouse.

``star_load`` is the one loader behind every mode: a one-month file, a whole
feed backfill, a month-by-month replay and each streaming micro-batch.  It

1. cleans the batch once and materialises the clean rows;
2. plans new dimension rows, accepted facts, rejects and log rows
   (``operators.loadplan``) and materialises every small result, so that no
   lazy plan can later read the rows it appended;
3. validates: dimension keys unique and not null, declared widths, fact keys
   present (by construction of the accepted facts);
4. writes the dimensions, then replaces the batch's months in the fact table
   and the batch's periods in the rejects table, then appends the log rows.

Every write is idempotent: dimensions and the log only gain absent keys, and
facts and rejects replace whole partitions, so a rerun after a crash at any
step ends with the tables of one clean run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedstar.config import (
    ADJUSTMENT_NAME_WIDTH,
    COORDINATE_WIDTH,
    INDUSTRY_CODE_WIDTH,
    INDUSTRY_NAME_WIDTH,
    LOAD_COLUMNS,
    REF_DATE,
    REGION_NAME_WIDTH,
    TURN,
)
from feedstar.operators.checks import IntegrityError, check_lengths, check_primary_key
from feedstar.operators.clean import clean_batch, malformed_rows, with_keys
from feedstar.operators.dimensions import ALWAYS, EARLIEST, REPLAY, DimensionLoad
from feedstar.functions import period_or_null
from feedstar.operators.facts import accept_facts
from feedstar.operators.joins import Passing, checkpoint_observed, stored_observed
from feedstar.operators.loadplan import LoadPlan, WarehouseState, plan_load
from feedstar.operators.rejects import quarantine_rejects
from feedstar.operators.star import resolved_facts
from feedstar.plans import warehouse as wh
from feedstar.plans.warehouse import Warehouse

STEPS = ("dimensions", "facts", "rejects", "log")


@dataclass
class LoadResult:
    months: list[str]
    new_regions: int
    new_industries: int
    new_adjustments: int
    log_rows: int
    #: ``dimension, from_step``: the step each new member entered at; in a replay only.
    entered: DataFrame


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; loads need one to cut lineage."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf:
            raise RuntimeError("set spark.checkpoint.dir (a folder shared by the cluster) before loading")
        spark.sparkContext.setCheckpointDir(conf)
        d = spark.sparkContext.getCheckpointDir()
    return d


def _report(found: DataFrame, tell: Callable[[Row], str], examples: int = 5) -> list[str]:
    """Some of the rows in words, and how many there are when that isn't all."""
    # Sorted, since a plain limit looks at the partitions in several jobs.
    rows = found.orderBy(*found.columns).limit(examples + 1).collect()
    more = [f"{found.count()} such rows in all"] if len(rows) > examples else []
    return [tell(r) for r in rows[:examples]] + more


def validate(plan: LoadPlan) -> None:
    """Fails the load before any write when a key or width check fails; one query checks all dimensions."""
    dimensions = ((wh.REGION, plan.region), (wh.INDUSTRY, plan.industry), (wh.ADJUSTMENT, plan.adjustment))
    ids = [dim.table.select(F.lit(table).alias("dimension"), F.col("id").cast("string").alias("id")) for table, dim in dimensions]
    repeated = check_primary_key(reduce(DataFrame.unionByName, ids), ["dimension", "id"])
    found = repeated.select(F.concat("dimension", F.lit(": id "), F.coalesce("id", F.lit("null")), F.lit(" null or repeated")).alias("problem"))
    for rows, widths in (
        (plan.region.new_rows, {"name": REGION_NAME_WIDTH, "latitude": COORDINATE_WIDTH, "longitude": COORDINATE_WIDTH}),
        (plan.industry.new_rows, {"id": INDUSTRY_CODE_WIDTH, "name": INDUSTRY_NAME_WIDTH}),
        (plan.adjustment.new_rows, {"name": ADJUSTMENT_NAME_WIDTH}),
    ):
        found = found.unionByName(check_lengths(rows, widths).select(F.format_string("%s '%s' is %d > %d", "column_name", "value", "length", "max_length").alias("problem")))
    problems = _report(found, lambda r: r["problem"])
    if problems:
        raise IntegrityError("; ".join(problems))


def star_load(
    warehouse: Warehouse,
    batch: DataFrame,
    lookup: DataFrame,
    load_time: dt.datetime,
    mode: str = EARLIEST,
    log_pairs: DataFrame | None = None,
    fact_mode: str = "replace",
    on_step: Callable[[str], None] | None = None,
) -> LoadResult:
    """Loads ``batch`` (feed rows) into ``warehouse``.

    ``mode``: ``earliest`` or ``replay`` (see ``operators.dimensions``).
    A batch and ``log_pairs`` with a ``_turn`` column share one load that gives,
    in ``replay`` and ``merge`` mode, what loading the turns one by one gives.
    ``log_pairs``: (period, file_name) entries to log; one ``YYYY-MM.csv``
    per month by default.
    ``fact_mode``: ``replace`` swaps in the batch's months (replays never
    duplicate facts); ``append`` adds the batch facts to what is stored;
    ``merge`` adds those that aren't stored yet and keeps earlier rejects, for
    a file that holds only a part of its month.
    ``on_step`` is called with each step name after that step commits.
    """
    spark = warehouse.spark
    ensure_checkpoint_dir(spark)
    turns = [c for c in batch.columns if c == TURN]
    batch = batch.select(*LOAD_COLUMNS, *turns)

    # One pass cleans the batch and notes its periods (one value per month;
    # malformed ones form one null period).  Nothing lazy reads the warehouse
    # after a write: what comes from it is checkpointed before.
    period = period_or_null(REF_DATE)
    passing = Passing(batch, valid=F.collect_set(period), others=F.max(period.isNull()))
    clean, held = stored_observed(clean_batch(passing.rows, *turns), months=F.collect_set(REF_DATE))
    seen = passing.get()
    periods = [*seen["valid"], *([None] if seen["others"] else [])]
    months = sorted(held["months"])
    lookup, found = checkpoint_observed(lookup.select("name", "latitude", "longitude"))
    state = WarehouseState(warehouse.region(), warehouse.industry(), warehouse.adjustment(), warehouse.log())
    month_rows = spark.createDataFrame([(m, dt.date(int(m[:4]), int(m[5:]), 1)) for m in months], "period STRING, date_sales DATE")
    plan = plan_load(batch, lookup, state, load_time, mode, log_pairs, clean=clean, lookup_rows=found["n"], months=month_rows)
    plan.region, plan.industry, plan.adjustment = (d.settled() for d in (plan.region, plan.industry, plan.adjustment))
    validate(plan)

    # Facts and rejects read only the batch and the settled dimensions, whose
    # known sizes let the joins broadcast them.
    region, industry = (plan.region.available, plan.industry.available), (plan.region.rows, plan.industry.rows)
    facts = accept_facts(resolved_facts(with_keys(clean), plan.adjustment.table, plan.adjustment.rows, held["n"]), *region, *industry)
    by_month = mode == REPLAY and log_pairs is None
    load_batch = batch.join(F.broadcast(month_rows.select(F.col("period").alias(REF_DATE))), REF_DATE, "left_semi") if by_month else batch
    rejects = quarantine_rejects(load_batch, *region, *industry)

    def done(step: str) -> None:
        if on_step is not None:
            on_step(step)

    # 1. dimensions: only absent keys are appended
    for table, dim in ((wh.REGION, plan.region), (wh.INDUSTRY, plan.industry), (wh.ADJUSTMENT, plan.adjustment)):
        if dim.new:
            warehouse.append(table, dim.new_rows)
    done("dimensions")

    # 2. facts: whole months replaced (or appended)
    dates = [dt.date(int(m[:4]), int(m[5:]), 1) for m in months]
    if fact_mode == "replace":
        warehouse.replace_partitions(wh.FACTS, facts, dates)
    elif fact_mode == "append":
        warehouse.append(wh.FACTS, facts)
    elif fact_mode == "merge":
        warehouse.add_facts(facts, dates)
    else:
        raise ValueError(f"unknown fact mode {fact_mode!r}")
    done("facts")

    # 3. rejects: every period the batch holds is replaced
    warehouse.replace_rejects(rejects, months if by_month else periods, keep=fact_mode == "merge")
    done("rejects")

    # 4. log rows, once the facts have committed
    log_rows, logged = checkpoint_observed(plan.log_rows)
    if logged["n"]:
        warehouse.append(wh.LOG, log_rows)
    done("log")

    entered = [
        dim.accepted.where(F.col("from_step") > ALWAYS).select(F.lit(name).alias("dimension"), "from_step")
        for name, dim in (("region", plan.region), ("industry", plan.industry), ("adjustment", plan.adjustment))
    ]
    return LoadResult(months, plan.region.new, plan.industry.new, plan.adjustment.new, logged["n"], reduce(DataFrame.unionByName, entered))


def store_dimension(warehouse: Warehouse, table: str, load: DimensionLoad) -> DataFrame:
    """Appends a dimension's new rows to its stored table and returns the table.

    Fails before the write if an id is null or repeated.  Keys that got no row
    are written with their reason beside the table, as ``rejected_keys``.
    """
    new = load.new_rows.checkpoint()
    problems = _report(check_primary_key(conform_dimension(warehouse.read(table), new), ["id"]), lambda r: f"{table}: id {r['id']!r} null or repeated")
    if problems:
        raise IntegrityError("; ".join(problems))
    load.rejected.select(F.col("key").cast("string"), "reason").write.mode("overwrite").parquet(warehouse.rejected_keys_path(table))
    warehouse.append(table, new)
    return warehouse.read(table)


def store_clean_batch(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """The clean rows of *batch*; its malformed rows are written to the warehouse's ``malformed`` folder with the failed checks."""
    malformed_rows(batch).write.mode("overwrite").parquet(f"{warehouse.root}/malformed")
    return clean_batch(batch)


def conform_dimension(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows plus new rows, in the stored table's columns and types."""
    cols = stored.columns
    return stored.unionByName(new_rows.select(*[F.col(c).cast(stored.schema[c].dataType) for c in cols]))
