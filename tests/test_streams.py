"""Streaming monitors and the landing-folder stream."""

import datetime as dt
import glob
import os
import shutil

from builders import feed
from feedstar import jobs
from feedstar.operators.clean import stage_row_counts
from test_loads import ROWS

T = dt.datetime(2027, 1, 1)
# Made up for the tests.
ORPHAN = ("2020-01", "Nowhere", "X99", "Unadjusted", "Food [311]", "5")
LATE = [("2020-01", "North", "X35", "Unadjusted", "Food [311]", "77"), ORPHAN]


def test_a_table_of_many_files_is_streamed(spark, scratch):
    f = feed(spark, ROWS)
    f.repartition(5).write.parquet(f"{scratch}/sales_feed.parquet")
    got, want = jobs.stream_stage_counts(spark, scratch), stage_row_counts(f)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()
