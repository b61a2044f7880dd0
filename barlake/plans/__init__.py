"""Named queries: `(spark, data_dir)` functions that run one job on a data directory's tables and return its result.

The data directory is never modified. Queries that need stored tables create them in the session's checkpoint directory.

Where a result can be specified exactly, a `*_SQL` constant below the function provides a DuckDB reference query,
written for clarity rather than scale. The tests compare the two results.
"""
