"""Named queries. Each takes ``(spark, sf_dir)`` and runs a job over a directory of tables.

The tables are described in `tallymill.sources.tables`. Queries write to a scratch directory under
``spark.checkpoint.dir``; to keep the output, call the underlying job with an output path.

If a query can be expressed in SQL, the ``*_SQL`` constant after it holds the DuckDB equivalent.
The library never runs that SQL. It documents the expected result, and the tests compare against it.
"""
