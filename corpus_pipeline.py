"""Prepare documents for training: filter, deduplicate, decontaminate, mix and place them.

Each stage takes what the one before kept and returns documents again; the
last adds the shard.  ``run`` writes every stage below the shared folder and
reads it back, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.decontamination import find_leaks
from feedstar.llm.jobs import GOOD, SHARDS, held_out
from feedstar.llm.mixing import mixed_documents
from feedstar.llm.quality import fit_quality, score_quality
from feedstar.llm.sharding import assign_shards
from feedstar.llm.simhash import keep_one_of_each
from feedstar.session import work_folder


def _packed(docs: DataFrame) -> DataFrame:
    """Whole rows beside what an operator reads, so that no column of theirs clashes with its results."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects.

    Every row is judged by its text alone, so repeated rows and ids, and rows
    without one, fare alike.  A null text counts as empty.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return score_quality(_packed(docs), fit_quality(docs, labels)).where(F.col("score") >= GOOD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Different texts that share an id, or have none, are different documents.
    Null and empty texts are copies of one another.
    """
    return keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item; null and empty texts quote none."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_leaks(_packed(docs), benchmark).where(F.size("leaks") == 0).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their targets.

    Rows that share an id are taken together, and those without one by their
    text.  A null source is a source of its own.
    """
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard that each document belongs to, in place of any it had; rows without an id are spread by their content."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the result is read from the last stage's files."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
