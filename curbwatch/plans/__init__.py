"""Named jobs that take ``(spark, data_dir)`` and return a result for that warehouse directory.

A plan only passes warehouse tables to library functions. Jobs that write data accept ``output``,
which defaults to a new directory in the session's shared workspace. Constants ending in ``_SQL``
are independent DuckDB reference queries that the tests compare with the job results.
"""
