"""Readers and writers at the edges of the loader."""
from feedstar.sources.feed import select_load_columns, to_loader_names
from feedstar.sources.tables import TableSet

__all__ = [
    "TableSet",
    "select_load_columns",
    "to_loader_names",
]
