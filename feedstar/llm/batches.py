"""Arrow batches in tasks: score texts, and keep sorted groups whole."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def score_texts(text: Column, schema: str, build: Callable[[], Callable[[list[str]], dict[str, list]]]) -> Column:
    """A struct column of *schema*: what the scorer that *build* returns says of each text.

    A null text counts as empty.  Only the text column crosses into Python.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = build()
        for texts in batches:
            yield pd.DataFrame(score([t or "" for t in texts]))

    # Not deterministic for the optimizer, so that a filter on the result never runs the scorer twice.
    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    scorer = F.pandas_udf(run, schema).asNondeterministic()
    return scorer(F.coalesce(text, F.lit("")))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of *batches*, sorted by *key*, as tables that never split the rows of one key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        changes = np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False))
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if held and not cut and held[-1].column(key)[-1] == keys[0]:
            held.append(batch)
            continue
        if held or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)
