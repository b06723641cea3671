"""Snapshot popularity analytics on Spark.

Hourly crawl runs count, for every listed item, how many peers offer it (``supply``)
and how many want it (``demand``).  Items link to catalogue titles.  This package
turns captured pages into validated store tables and computes trailing-window
popularity reports from those tables, all as DataFrame jobs.

Subpackages:

* ``functions``  - column expressions (exact rounding, strict number parsing, display text)
* ``sources``    - reading and appending store tables and captured documents
* ``operators``  - the DataFrame jobs: windows, trends, history, quality, extraction, ingest
* ``plans``      - one function per published job, taking ``(spark, store_dir)``
* ``streaming``  - Structured Streaming versions of ingest and reporting
"""

__version__ = "0.1.0"
