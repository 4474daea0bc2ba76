"""Queries over the benchmark timing log (``timing_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import timings as T
from tidemark.sources import read_table


def mean_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean execution time per (test, system) over all sessions and runs."""
    return T.mean_timings(read_table(spark, tables_dir, "timing_runs"))


MEAN_TIMINGS_SQL = """
SELECT test, system, CAST(count(execution_time_ms) AS BIGINT) AS runs, avg(execution_time_ms) AS mean_ms
FROM (SELECT DISTINCT ON (session_id, test, system, run) * FROM timing_runs)
GROUP BY test, system
"""


def compare_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test: document-store and relational-store means, ratio and winner."""
    return T.compare_timings(read_table(spark, tables_dir, "timing_runs"), "mongodb", "postgres")


COMPARE_TIMINGS_SQL = """
WITH m AS (
  SELECT test,
         avg(execution_time_ms) FILTER (WHERE system = 'mongodb') AS mongodb_ms,
         avg(execution_time_ms) FILTER (WHERE system = 'postgres') AS postgres_ms
  FROM (SELECT DISTINCT ON (session_id, test, system, run) * FROM timing_runs)
  GROUP BY test)
SELECT test, mongodb_ms, postgres_ms,
       CASE WHEN mongodb_ms IS NULL OR postgres_ms IS NULL THEN NULL
            WHEN postgres_ms > 0 THEN mongodb_ms / postgres_ms ELSE 0.0 END AS ratio,
       CASE WHEN mongodb_ms IS NULL OR postgres_ms IS NULL THEN NULL
            WHEN mongodb_ms <= postgres_ms THEN 'mongodb' ELSE 'postgres' END AS winner
FROM m
"""


def approx_timing_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile time per (test, system)."""
    return T.timing_quantiles(read_table(spark, tables_dir, "timing_runs"))


def index_speedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: how much faster the filter runs with an index than without."""
    return T.index_speedup(read_table(spark, tables_dir, "timing_runs"))


INDEX_SPEEDUP_SQL = """
WITH r AS (SELECT DISTINCT ON (session_id, test, system, run) * FROM timing_runs),
m AS (
  SELECT system,
         avg(execution_time_ms) FILTER (WHERE test = 'filter_no_index') AS no_index_ms,
         avg(execution_time_ms) FILTER (WHERE test = 'filter_with_index') AS with_index_ms
  FROM r GROUP BY system)
SELECT system, no_index_ms, with_index_ms,
       CASE WHEN with_index_ms > 0 THEN no_index_ms / with_index_ms END AS speedup
FROM m WHERE no_index_ms IS NOT NULL OR with_index_ms IS NOT NULL
"""


def timing_ratio_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test: how sure the faster store is, and how often the stores' answers differ."""
    return T.timing_ratio_intervals(read_table(spark, tables_dir, "timing_runs"), "mongodb", "postgres")
