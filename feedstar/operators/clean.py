"""Cleaning the feed: missing fields, malformed fields, duplicates.

Only the six load columns decide what is missing, malformed or duplicate;
other feed columns never change a result.  The order of steps is:

1. complete rows: no missing field among the six;
2. well-formed rows: a complete row whose period, region code and value parse;
   the others are quarantined with the names of the failed checks;
3. distinct rows: duplicates removed over the six fields, the value compared
   as a number (so ``100`` and ``100.0`` are one row, while equal keys with
   different values stay two rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedstar.config import ADJUSTMENT, DGUID, GEO, LOAD_COLUMNS, NAICS, REF_DATE, TURN, VALUE
from feedstar.functions import (
    any_missing,
    extract_code,
    finite_number,
    first_day,
    is_finite_number,
    is_missing,
    is_period,
    key_suffix,
    known_number,
    missing_columns,
    period_or_null,
    period_to_date,
    strip_code,
)
from feedstar.functions.labels import has_two_digit_suffix

CHECKS = (REF_DATE, DGUID, VALUE)


def failed_checks(value_num: F.Column | None = None) -> F.Column:
    """Array naming the failed checks ('ref_date', 'dguid', 'value'), in order.
    ``value_num`` may pass the already parsed value."""
    parsed = finite_number(VALUE) if value_num is None else value_num
    tests = {
        REF_DATE: ~is_period(REF_DATE),
        DGUID: ~F.coalesce(has_two_digit_suffix(DGUID), F.lit(False)),
        VALUE: parsed.isNull(),
    }
    return F.filter(F.array(*[F.when(tests[c], F.lit(c)) for c in CHECKS]), lambda x: x.isNotNull())


def is_wellformed() -> F.Column:
    """No check fails: what an empty ``failed_checks`` says, without building its array."""
    return is_period(REF_DATE) & F.coalesce(has_two_digit_suffix(DGUID), F.lit(False)) & is_finite_number(VALUE)


def annotate(feed: DataFrame, *others: str) -> DataFrame:
    """The six load fields (and any others named) plus ``complete``, ``reasons`` (failed checks of a
    complete row, empty when well-formed) and ``value_num`` (the parsed
    value).  Narrow: runs inside the scan's stage, reading only the six
    columns; the value is parsed once per row."""
    parsed = feed.select(*LOAD_COLUMNS, *others).withColumn("value_num", finite_number(VALUE))
    return parsed.select(
        *LOAD_COLUMNS,
        *others,
        (~any_missing(LOAD_COLUMNS)).alias("complete"),
        failed_checks(F.col("value_num")).alias("reasons"),
        "value_num",
    )


def typed_feed(feed: DataFrame) -> DataFrame:
    """One row per feed row with typed keys; null where missing or malformed."""
    def keep(col: str, expr: F.Column) -> F.Column:
        return F.when(~is_missing(col), expr)

    return feed.select(
        keep(REF_DATE, period_to_date(REF_DATE)).alias("date_sales"),
        F.col(GEO),
        keep(DGUID, key_suffix(DGUID)).alias("id_province"),
        F.col(ADJUSTMENT),
        keep(NAICS, extract_code(NAICS)).alias("id_naics"),
        keep(NAICS, strip_code(NAICS)).alias("name_naics"),
        keep(VALUE, finite_number(VALUE)).alias("value"),
    )


def null_row_audit(feed: DataFrame) -> DataFrame:
    """Feed rows with a missing load field, as stored, with the missing column
    names (audits the input, before anything is dropped)."""
    return (
        feed.select(*LOAD_COLUMNS)
        .where(any_missing(LOAD_COLUMNS))
        .withColumn("missing", missing_columns(LOAD_COLUMNS))
    )


def drop_nulls(feed: DataFrame) -> DataFrame:
    """Rows with no missing load field (null or a null token)."""
    return feed.where(~any_missing(LOAD_COLUMNS))


def malformed_rows(feed: DataFrame) -> DataFrame:
    """Complete rows that fail a check, as stored, with the failed checks."""
    return (
        annotate(feed.where(~any_missing(LOAD_COLUMNS) & ~is_wellformed()))
        .select(*LOAD_COLUMNS, "reasons")
    )


def wellformed_rows(feed: DataFrame, *others: str) -> DataFrame:
    """Complete, well-formed rows: the five text fields, the value as a
    double and any other columns named (before de-duplication)."""
    # No null token is a month, ends in two digits or is a number, so only three of the six need a test.
    return (
        feed.where(is_wellformed() & ~any_missing((GEO, ADJUSTMENT, NAICS)))
        .select(REF_DATE, GEO, DGUID, ADJUSTMENT, NAICS, known_number(VALUE).alias(VALUE), *others)
    )


def clean_batch(feed: DataFrame, *others: str) -> DataFrame:
    """Distinct complete, well-formed rows; value as a double.

    Rows that differ in another column named are kept apart.

    Rows are dealt by their hash before duplicates go.  Few feed rows are
    copies, so looking for them in each task that reads the feed would fill its
    memory with nearly all the rows of its files and hardly shorten the shuffle.
    Spark hashes and groups -0.0 and 0.0 alike, so they are one value too.
    """
    rows = wellformed_rows(feed, *others)
    return rows.repartition(*rows.columns).distinct()


def region_id(dguid: str) -> F.Column:
    """The region id of a code known to end in two digits."""
    return F.right(F.col(dguid), F.lit(2)).try_cast("int")


def with_keys(clean: DataFrame) -> DataFrame:
    """Adds the star keys to clean rows: date_sales, id_province, id_naics and
    the trimmed name_naics (id_naics null when the label has no code)."""
    # Clean rows hold months and codes that end in two digits, so neither is tested again.
    return clean.select(
        "*",
        first_day(REF_DATE).alias("date_sales"),
        region_id(DGUID).alias("id_province"),
        extract_code(NAICS).alias("id_naics"),
        strip_code(NAICS).alias("name_naics"),
    )


def labels_by_month(clean: DataFrame, *labels: str) -> DataFrame:
    """Each month's distinct values of the given label columns (and turns) among clean rows, with the
    keys they give: all that a dimension is built from, so that keys are derived once per label and not per row."""
    turns = [c for c in clean.columns if c == TURN]
    members = clean.select(REF_DATE, *labels, *turns).distinct()
    keys = {"id_province": (DGUID, key_suffix), "id_naics": (NAICS, extract_code), "name_naics": (NAICS, strip_code)}
    return members.select(
        "*", period_to_date(REF_DATE).alias("date_sales"), *[key(label).alias(name) for name, (label, key) in keys.items() if label in labels]
    )


def stage_row_counts(feed: DataFrame) -> DataFrame:
    """Rows per period at each stage: read, complete, well-formed, distinct
    and staged facts.  Malformed periods form one null group."""
    a = annotate(feed).withColumn("period", period_or_null(REF_DATE))
    stages = a.groupBy("period").agg(
        F.count(F.lit(1)).alias("read_rows"),
        F.count(F.when(F.col("complete"), 1)).alias("complete_rows"),
        F.count(F.when(F.col("complete") & (F.size("reasons") == 0), 1)).alias("wellformed_rows"),
    )
    clean = with_keys(clean_batch(feed))
    later = clean.groupBy(F.col(REF_DATE).alias("period")).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(
            F.when(
                F.col("id_naics").isNotNull(),
                F.struct("date_sales", "id_province", ADJUSTMENT, "id_naics", VALUE),
            )
        ).alias("fact_rows"),
    )
    return (
        stages.join(later, stages["period"].eqNullSafe(later["period"]), "left")
        .select(
            stages["period"],
            "read_rows",
            "complete_rows",
            "wellformed_rows",
            F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        )
    )


def feed_preview(feed: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` clean rows in a total order, numbered from 1.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own top ``n`` and only those reach the final task.
    """
    order = [REF_DATE, GEO, DGUID, ADJUSTMENT, NAICS, VALUE]
    top = clean_batch(feed).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_number"), *order
    )


def split_industry_label(feed: DataFrame) -> DataFrame:
    """Each distinct non-missing industry label with its code and name."""
    labels = feed.select(NAICS).where(~is_missing(NAICS)).distinct()
    return labels.select(
        NAICS,
        extract_code(NAICS).alias("id_naics"),
        strip_code(NAICS).alias("name_naics"),
        extract_code(NAICS).isNotNull().alias("has_code"),
    )
