"""skytrail: batch analytics for flight operations, places, social graphs and
subscriber prediction, written as composable PySpark DataFrame operators.

Layout:

* ``sources``   -- readers for the Parquet tables and the raw text feeds, and SQL views.
* ``functions`` -- Column expressions shared by operators (dates, distances, words, links).
* ``operators`` -- pure functions from DataFrames to DataFrames (the analyses).
* ``plans``     -- jobs that read tables from a folder and run one analysis end to end,
  including the jobs that write tables (validated ingest, upserts).
* ``streaming`` -- Structured Streaming jobs over the flight feed.
"""

__all__ = ["schemas", "workspace"]
