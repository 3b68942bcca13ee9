"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSet:
    """Named Parquet tables below one folder (a local path or any Hadoop URI)."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # The tables the loader works from.
    def sales_feed(self) -> DataFrame:
        return self.read("sales_feed")

    def region_lookup(self) -> DataFrame:
        return self.read("region_lookup")

    def landing_files(self) -> DataFrame:
        return self.read("landing_files")

    def load_log(self) -> DataFrame:
        return self.read("load_log")

    def stored_facts(self) -> DataFrame:
        return self.read("stored_facts")

    def stored_industry(self) -> DataFrame:
        return self.read("stored_industry")

    def stored_region(self) -> DataFrame:
        return self.read("stored_region")

    def stored_adjustment(self) -> DataFrame:
        return self.read("stored_adjustment")

    def cursor_history(self) -> DataFrame:
        return self.read("cursor_history")

