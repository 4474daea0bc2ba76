"""tidemark: Spark jobs for a course database, a JSON document feed and monitoring metrics.

The package is organised by concern:

* ``sources``   – readers for the raw Parquet tables, batch and stream.
* ``functions`` – Column expressions (JSON paths, timestamps, label text, formatting).
* ``operators`` – DataFrame-to-DataFrame building blocks (joins, checks, series math).
* ``plans``     – the named queries: each reads tables from a folder and returns a DataFrame.
* ``streaming`` – Structured Streaming versions of the landing and metric jobs.
"""

__version__ = "0.1.0"
