"""comptoir: batch and streaming data jobs for a small retail business, on Spark.

The library covers four data families -- web-shop orders with their order
lines, retail invoice exports, a national address dump with its change feed,
and plain text files -- plus a school marks table read over JDBC.

Layout:

- ``functions``: column expressions (lenient casts, money rounding,
  tokenising, department codes, time buckets).
- ``operators``: reusable DataFrame operators (latest version per key,
  size-checked dimension joins, token explosion, sketches, connected
  components, snapshot merges).
- ``plans``: the domain pipelines, each a function of DataFrames.
- ``sources``: file, table and JDBC readers and writers.
- ``streaming``: Structured Streaming jobs with checkpointed, restartable sinks.
- ``jobs``: table-level entry points ``job(spark, tables_dir)`` and a
  command line for the standalone jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
