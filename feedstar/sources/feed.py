"""Selecting the feed's load columns by header name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from feedstar.config import LOAD_COLUMNS, LOADER_NAMES


class MissingColumnsError(ValueError):
    """Raised when a required column is absent from an input."""

    def __init__(self, missing: list[str], available: list[str]):
        self.missing = missing
        super().__init__(
            "missing required column(s): " + ", ".join(missing) + "; available: " + ", ".join(available)
        )


class MissingHeadersError(MissingColumnsError):
    """Raised when source files lack headers; ``files`` has each such file and what it lacks."""

    def __init__(self, files: list[tuple[str, list[str]]]):
        self.files = files
        self.missing = sorted({header for _, missing in files for header in missing})
        ValueError.__init__(self, "; ".join(f"{file} lacks the header(s) {', '.join(missing)}" for file, missing in files))


def select_load_columns(df: DataFrame, columns: Iterable[str] = LOAD_COLUMNS) -> DataFrame:
    """Keeps the named columns, matched by name; any absent one is an error
    that names every absent column."""
    wanted = list(columns)
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing, df.columns)
    return df.select(*wanted)


def to_loader_names(df: DataFrame, mapping: dict[str, str] = LOADER_NAMES) -> DataFrame:
    """Reads the six load columns by name and renames them to the loader's
    names; other columns are not read."""
    return select_load_columns(df, mapping.keys()).withColumnsRenamed(mapping)
