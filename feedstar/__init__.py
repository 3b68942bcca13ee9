"""feedstar: an incremental star-schema loader for monthly CSV feeds, built on Spark.

A monthly feed of sales by region, seasonal adjustment and industry is
extracted month by month into a landing folder, cleaned, split into three
dimensions and a fact table, checked for key integrity and loaded into a
Parquet warehouse so that replays never duplicate anything.  The same load
runs as a one-month job, a whole-feed backfill or a Structured Streaming job.

Subpackages:

* ``functions`` - column expressions (null tokens, periods, labels, numbers).
* ``sources``   - feed, lookup, CSV and table readers and writers.
* ``operators`` - DataFrame -> DataFrame steps: cleaning, keys, dimensions,
  facts, integrity checks, landing bookkeeping, extraction and analytics.
* ``plans``     - jobs that read and write a warehouse: loads, backfills,
  replays, extraction and the landing queue.
* ``streaming`` - Structured Streaming versions of the loader and monitors.
* ``jobs``      - one function per named query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
