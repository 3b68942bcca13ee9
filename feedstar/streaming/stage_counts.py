"""Running per-month stage counts over a streaming feed.

Three stateful streaming aggregations, each with its own checkpoint:

* read, complete and well-formed rows per period (plain counts);
* distinct rows per period: streaming ``dropDuplicates`` over the six load
  fields (value as a number) before counting, so a row repeated in a later
  micro-batch is counted once;
* staged facts per period: ``dropDuplicates`` over the fact keys and value.

Each query runs in complete mode and rewrites its result table per trigger,
so a restart from the checkpoints resumes the counts without counting any
row twice.  The three results are joined by period.

The distinct rows and facts are the queries' state, which grows with the
stream, so it is held in RocksDB, on the executors' disks and not in their heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.config import ADJUSTMENT, DGUID, GEO, NAICS, REF_DATE, VALUE
from feedstar.functions import period_or_null
from feedstar.operators.clean import annotate, with_keys

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SIX = [REF_DATE, GEO, DGUID, ADJUSTMENT, NAICS, VALUE]


def _stage_queries(stream: DataFrame) -> dict[str, DataFrame]:
    a = annotate(stream).withColumn("period", period_or_null(REF_DATE))
    counts = a.groupBy("period").agg(
        F.count(F.lit(1)).alias("read_rows"),
        F.count(F.when(F.col("complete"), 1)).alias("complete_rows"),
        F.count(F.when(F.col("complete") & (F.size("reasons") == 0), 1)).alias("wellformed_rows"),
    )
    good = a.where(F.col("complete") & (F.size("reasons") == 0)).select(
        REF_DATE, GEO, DGUID, ADJUSTMENT, NAICS, F.col("value_num").alias(VALUE)
    )
    distinct = good.dropDuplicates(SIX).groupBy(F.col(REF_DATE).alias("period")).agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    keyed = with_keys(good).where(F.col("id_naics").isNotNull())
    facts = (
        keyed.select("date_sales", "id_province", ADJUSTMENT, "id_naics", VALUE, REF_DATE)
        .dropDuplicates(["date_sales", "id_province", ADJUSTMENT, "id_naics", VALUE])
        .groupBy(F.col(REF_DATE).alias("period"))
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    return {"stages": counts, "distinct": distinct, "facts": facts}


def run_stage_counts(stream_factory: Callable[[], DataFrame], out_root: str, checkpoint_root: str) -> None:
    """Runs the three counting queries over everything available now."""
    running = []
    stream = stream_factory()
    conf = stream.sparkSession.conf
    provider = conf.get(PROVIDER)
    # A query keeps the settings that it starts with.
    conf.set(PROVIDER, ROCKSDB)
    try:
        for name, df in _stage_queries(stream).items():
            target = f"{out_root}/{name}"

            def write(batch: DataFrame, batch_id: int, target: str = target) -> None:
                batch.write.mode("overwrite").parquet(target)

            running.append(
                df.writeStream.outputMode("complete")
                .foreachBatch(write)
                .option("checkpointLocation", f"{checkpoint_root}/{name}")
                .trigger(availableNow=True)
                .start()
            )
    finally:
        conf.set(PROVIDER, provider)
    for q in running:
        q.awaitTermination()


def read_stage_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest counts of the three queries, one row per period."""
    stages = spark.read.parquet(f"{out_root}/stages")
    distinct = spark.read.parquet(f"{out_root}/distinct")
    facts = spark.read.parquet(f"{out_root}/facts")
    return (
        stages.join(distinct, stages["period"].eqNullSafe(distinct["period"]), "left")
        .drop(distinct["period"])
        .join(facts, stages["period"].eqNullSafe(facts["period"]), "left")
        .select(
            stages["period"],
            "read_rows",
            "complete_rows",
            "wellformed_rows",
            F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        )
    )
