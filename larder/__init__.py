"""larder: a Spark-native batch warehouse for grocery retail data.

The library lands operational tables and an out-of-stock service feed as dated raw
snapshots (bronze), types and deduplicates them into Parquet (silver), and builds a
star schema of client, product, store and calendar dimensions with order and
out-of-stock facts.  Reports, data-quality checks, incremental loads and streaming
jobs run over the same tables.  Everything is expressed with DataFrame operations so
that Catalyst and adaptive execution plan the work.

Sub-packages:

* ``sources``   -- reading and writing tables: source scans, CSV snapshots, JDBC,
                   warehouse tables.
* ``functions`` -- column expressions shared by the jobs (day keys, ISO weeks,
                   feed parsing, name normalisation).
* ``operators`` -- reusable DataFrame operators (dedup, lookups, validation rules,
                   schema conformance, reconciliation, graph clustering).
* ``plans``     -- the jobs and reports, each a function of (spark, source_dir).
* ``streaming`` -- Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.1.0"
