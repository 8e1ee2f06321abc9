"""telmart: a telecom subscriber warehouse built on Spark DataFrames.

Raw customer, plan, campaign, billing, usage, plan-change and support tables are
staged into typed views, enriched against their dimensions, rolled up into marts,
checked against declared data rules and analysed, all with built-in Spark
operators so that the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions`` - Column expressions (date keys, money, classifications) and the
  generated calendar.
* ``sources`` - raw schemas, Parquet/CSV/JDBC/JSON readers and writers.
* ``operators`` - staging, enrichment, marts, analytics, checks, generators.
* ``plans`` - multi-step jobs that store tables: the warehouse build, invoice
  version merging, quarantine, CSV export and raw-table generation.
* ``streaming`` - Structured Streaming versions of the incremental marts.
* ``jobs`` - one entry function per query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
