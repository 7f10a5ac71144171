"""keytally: summarise and compare large tables by a key column on Spark.

The library answers questions about one key column of a record table (how many
records, how many carry a key, which keys occur, how often, which are most
frequent, which two snapshots share) and the ingest and export steps around
them. Every operator is a DataFrame-to-DataFrame step built on Spark's own
functions, so Catalyst prunes columns, pushes filters to the scan and plans the
shuffles.

Layout:

- ``functions``: column expressions (present keys, unquoting, CSV fields,
  number and date parsing, line formatting).
- ``operators``: relational steps (record dedup, frequency tables, ranked top-k,
  shared keys, sketches, profiling, typing, merge).
- ``sources``: readers for the record tables, raw CSV lines and files, and the
  line and table sinks.
- ``plans``: the end-to-end jobs over the tree-injection releases, each a
  function of ``(spark, data_dir)``.
- ``streaming``: incremental versions of the jobs on Structured Streaming.
"""

__version__ = "0.1.0"
