"""The warehouse: Parquet tables below one root folder.

Tables and layout:

* ``dim_province``, ``dim_naics``, ``dim_seasonal_adjustment``: dimensions,
  append-only (stored rows never change).
* ``fact_sales``: facts partitioned by ``date_sales``, so a load replaces
  whole months and month filters prune partitions.
* ``rejects``: quarantined feed rows with a reason, partitioned by period.
* ``dim_file_log``: one row per loaded file; ``cursor_history``: extraction
  cursor values.

Every read supplies the declared schema, so an empty table reads as empty and
types never depend on inference.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.config import (
    CURSOR_DDL,
    DIM_ADJUSTMENT_DDL,
    DIM_NAICS_DDL,
    DIM_PROVINCE_DDL,
    FACT_DDL,
    FILE_LOG_DDL,
    REJECT_DDL,
)
from feedstar.operators.joins import Passing

REGION = "dim_province"
INDUSTRY = "dim_naics"
ADJUSTMENT = "dim_seasonal_adjustment"
FACTS = "fact_sales"
LOG = "dim_file_log"
REJECTS = "rejects"
CURSOR = "cursor_history"

# Dimensions before the fact table, as foreign keys require.
SCHEMAS = {
    REGION: DIM_PROVINCE_DDL,
    INDUSTRY: DIM_NAICS_DDL,
    ADJUSTMENT: DIM_ADJUSTMENT_DDL,
    FACTS: FACT_DDL,
    LOG: FILE_LOG_DDL,
    REJECTS: REJECT_DDL,
    CURSOR: CURSOR_DDL,
}
PARTITIONS = {FACTS: "date_sales", REJECTS: "period"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def path_is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its Hadoop file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Selects the schema's columns by name, cast to its types."""
    spark = df.sparkSession
    schema = spark.createDataFrame([], ddl).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def by_partition(rows: DataFrame, column: str) -> DataFrame:
    """*rows* dealt by a partition column for a write, computed once.

    Each value's rows meet in few tasks, so they make few files; adaptive
    execution joins small values and splits a heavy one by its measured size.
    """
    return rows.hint("rebalance", F.col(column))


class Warehouse:
    """Reads and writes the star's tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def rejected_keys_path(self, table: str) -> str:
        """Where the last load of a dimension reports the keys that it gave no row."""
        return f"{self.root}/rejected_keys/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def create(self) -> "Warehouse":
        """Creates every absent table, empty (dimensions before facts)."""
        for table, ddl in SCHEMAS.items():
            if not self.exists(table):
                self._write(self.spark.createDataFrame([], ddl), table, "overwrite")
        return self

    def read(self, table: str) -> DataFrame:
        """The table in its declared column order (partition columns included)."""
        df = self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
        return df.select(*[f.strip().split(" ")[0] for f in SCHEMAS[table].split(",")])

    def region(self) -> DataFrame:
        return self.read(REGION)

    def industry(self) -> DataFrame:
        return self.read(INDUSTRY)

    def adjustment(self) -> DataFrame:
        return self.read(ADJUSTMENT)

    def facts(self) -> DataFrame:
        return self.read(FACTS)

    def log(self) -> DataFrame:
        return self.read(LOG)

    def rejects(self) -> DataFrame:
        return self.read(REJECTS)

    def cursor_history(self) -> DataFrame:
        return self.read(CURSOR)

    def all_rows(self) -> DataFrame:
        """The rows of the dimensions, the facts and the log under one set of columns, for an export or a comparison."""
        region = self.region().select(F.lit("region").alias("table_name"), F.col("id").cast("string").alias("id"), "name", "latitude", "longitude")
        members = [
            table.select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("id"), "name")
            for name, table in (("industry", self.industry()), ("adjustment", self.adjustment()))
        ]
        facts = self.facts().withColumn("date_sales", F.col("date_sales").cast("string")).withColumn("table_name", F.lit("facts"))
        log = self.log().withColumn("id", F.col("id").cast("string")).withColumn("table_name", F.lit("log"))
        rows = region
        for more in (*members, facts, log):
            rows = rows.unionByName(more, allowMissingColumns=True)
        return rows.select(
            "table_name", "id", "name", "latitude", "longitude", "date_sales", "id_province", "id_seasonal", "id_naics", "value",
            "file_name", "file_date", "status",
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        out = conform(df, SCHEMAS[table])
        if table in PARTITIONS:
            col = PARTITIONS[table]
            by_partition(out, col).write.mode(mode).partitionBy(col).parquet(self.path(table))
        else:
            out.write.mode(mode).parquet(self.path(table))

    def adopt(self, tables: dict[str, DataFrame]) -> "Warehouse":
        """Writes existing warehouse contents (for example tables exported from
        another store) into this warehouse, typed to its schemas; tables not
        given are created empty."""
        for table, df in tables.items():
            self._write(df, table, "overwrite")
        return self.create()

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replaces a whole (small) table; ``df`` must not read the table."""
        self._write(df, table, "overwrite")

    def append(self, table: str, df: DataFrame) -> None:
        """Appends rows, matched to the table's columns by name."""
        self._write(df, table, "append")

    def replace_partitions(self, table: str, df: DataFrame, values: Iterable) -> None:
        """Replaces the given partitions of a partitioned table with ``df``.

        Partitions with rows in ``df`` are swapped in by dynamic partition
        overwrite; listed partitions without any row are emptied by a static
        ``INSERT OVERWRITE`` of no rows.  Other partitions are untouched.
        """
        col = PARTITIONS[table]
        # The set of partitions written is observed during the write itself
        # (bounded: one value per partition), so the rows are computed once.
        passing = Passing(conform(df, SCHEMAS[table]), values=F.collect_set(col))
        (
            by_partition(passing.rows, col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(col)
            .parquet(self.path(table))
        )
        present = set(passing.get()["values"])
        empty = [v for v in values if v not in present]
        if empty:
            self._clear_partitions(table, empty)

    def add_facts(self, facts: DataFrame, months: Iterable) -> None:
        """Adds the facts of the given months that aren't stored yet; only those months are read."""
        new = conform(facts, FACT_DDL)
        held = self.facts().where(F.col("date_sales").isin(*months)) if months else self.facts().limit(0)
        # Checkpointed, since it reads the table that it is added to.
        absent = new.join(held, [new[c].eqNullSafe(held[c]) for c in new.columns], "left_anti").checkpoint()
        self.append(FACTS, absent)

    def replace_rejects(self, rejects: DataFrame, periods: Iterable, keep: bool = False) -> None:
        """Replaces the rejects of the given periods; with *keep* adds to them.

        Rows without a period can come from any batch, so they are always
        added to.  Each distinct row is then kept as often as the stored table
        or *rejects* holds it, whichever is more, so loading the same rows
        again changes nothing.
        """
        # Few rows, which the writes below read several times.
        rejects = conform(rejects, REJECT_DDL).checkpoint()
        if keep or None in periods:
            columns = [F.col(c) for c in rejects.columns]
            kept_on = F.col("period").isNull()
            if keep:
                kept_on = F.coalesce(F.col("period").isin(*[p for p in periods if p is not None]), F.lit(None in periods))
            both = self.rejects().where(kept_on).select(*columns, F.lit(1).alias("stored")).unionByName(
                rejects.where(kept_on).select(*columns, F.lit(0).alias("stored"))
            )
            held = both.groupBy(*columns).agg(F.sum("stored").alias("old"), F.sum(1 - F.col("stored")).alias("new"))
            copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.greatest("old", "new")))
            # Checkpointed, since it reads the partition that is replaced.
            merged = held.select(*columns, copies.alias("copy")).drop("copy").checkpoint()
            rejects = rejects.where(~kept_on).unionByName(merged)
        self.replace_partitions(REJECTS, rejects, periods)

    def _clear_partitions(self, table: str, values: list) -> None:
        col = PARTITIONS[table]
        schema = self.spark.createDataFrame([], SCHEMAS[table]).schema
        data_cols = [f for f in schema.fields if f.name != col]
        part_type = next(f.dataType for f in schema.fields if f.name == col)
        name = "feedstar_" + hashlib.sha1(self.path(table).encode()).hexdigest()[:16]
        cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = self.path(table).replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols_ddl}) USING parquet PARTITIONED BY (`{col}`) LOCATION '{location}'"
        )
        try:
            nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
            for v in values:
                if v is None:
                    continue
                text = str(v).replace("'", "\\'")
                literal = f"DATE'{text}'" if part_type.simpleString() == "date" else f"'{text}'"
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {name} PARTITION (`{col}` = {literal}) SELECT {nothing} WHERE false"
                )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
