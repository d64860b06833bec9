"""Tally: load raw retail and gradebook exports into typed Spark tables and summarise them.

The package is a set of functions over a caller's ``SparkSession`` and ``DataFrame``s:

* ``tally.sources``   - CSV, JSON Lines, text and record readers with explicit parsing rules.
* ``tally.functions`` - column expressions (lenient and strict numbers, cleaned codes, sequences).
* ``tally.operators`` - aggregates, profiles, de-duplication, sketches and row-wise callbacks.
* ``tally.plans``     - the named jobs, each a function of ``(spark, data_dir)``.
* ``tally.streaming`` - the same loads and summaries as Structured Streaming jobs.

Everything returns lazy DataFrames; only writers, schema inference and the row-wise sink start jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "workspace"]
