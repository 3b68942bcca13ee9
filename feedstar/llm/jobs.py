"""Named queries: each applies one operator to its whole table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.decontamination import find_leaks
from feedstar.llm.license_scan import find_licenses
from feedstar.llm.main_text import extract_main_text
from feedstar.llm.mixing import mix_sources
from feedstar.llm.neighbours import nearest_vectors
from feedstar.llm.personal_data import find_personal_data
from feedstar.llm.quality import fit_quality, score_quality
from feedstar.llm.secret_scan import find_secrets
from feedstar.llm.sharding import assign_shards
from feedstar.llm.simhash import near_duplicates

#: A document counts as good from this score on.
GOOD = 0.7
SHARDS = [f"shard-{k:04d}" for k in range(256)]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    found = find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text", "notices")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def held_out(key: str = "doc_id"):
    """A fixed quarter of all documents, never used for fitting."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, by a model that never saw the labels of a fixed quarter."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, _table(spark, tables_dir, "labels").where(~held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix of sources takes of every document."""
    return mix_sources(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    found = near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shard."""
    return assign_shards(_table(spark, tables_dir, "documents"), SHARDS)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it quotes."""
    found = find_leaks(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    leak = found.select("doc_id", F.explode("leaks").alias("leak"))
    return leak.select("doc_id", F.col("leak.item").alias("item_id"), "leak.start", "leak.end", "leak.edits")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
