"""gridkeep: building-energy ingestion and data-quality jobs on Spark DataFrames.

The package turns raw provider feeds (supply listings, consumption and metering
readings, weather observations, BACnet sensor values, poll logs, point catalogs,
gateway records, inventory workbooks and an organization graph) into keyed,
repeatable tables, works out which time ranges of each series still need
fetching, and reports on data quality.

Layout:

* ``functions``  – reusable Column expressions (dates, text, keys, ordinals).
* ``operators``  – DataFrame-in, DataFrame-out building blocks.
* ``sources``    – readers for workbooks, exchange files, delimited text,
  paged HTTP-style APIs and per-request fetchers.
* ``plans``      – end-to-end collection and import runs with state commits.
* ``streaming``  – Structured Streaming versions of publish, store and
  progress tracking.
* ``jobs``       – ready-made jobs over a folder of Parquet tables, each a
  function ``(spark, tables_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
