"""Joins, filters, counts and orderings over relational tables.

Join strategy is left to Catalyst and adaptive execution: small dimension
tables are broadcast when their measured size is under
``spark.sql.autoBroadcastJoinThreshold``, anything larger is sort-merge joined,
and skewed join partitions are split at runtime.  Where a dimension is
explicitly broadcast, its size is checked first (``broadcast_if_small``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only when the table is proven small.

    The check reads at most ``max_rows + 1`` rows.  Larger tables are returned
    unchanged, so the planner falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shuffle_by_key(df: DataFrame, *keys: str, counted: DataFrame | None = None) -> DataFrame:
    """``df`` with the rows of a key in one task: a task per ``ROWS_PER_TASK`` rows.

    For rows that a task then sorts or aggregates.  Left to itself, adaptive execution merges tasks by their compressed
    bytes, and rows with long repeated texts need far more memory than that.  Only what fits one task is left to it.
    The session's shuffle partitions are no upper limit: they stay the same while the rows, and so a task's memory, grow.
    The rows are counted first, or those of ``counted`` where that costs less.
    """
    rows = (df if counted is None else counted).count()
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(math.ceil(rows / ROWS_PER_TASK), *keys)


def project(df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] | None = None) -> DataFrame:
    """All columns, only ``include``, or all but ``exclude``."""
    if include:
        df = df.select(*include)
    if exclude:
        df = df.drop(*exclude)
    return df


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Exact match; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def filter_at_instant(df: DataFrame, column: str, when: str) -> DataFrame:
    """Rows stamped exactly at one wall-clock instant.  A date alone means its midnight."""
    return df.where(F.col(column) == F.lit(when).cast("timestamp_ntz"))


def filter_greater(df: DataFrame, column: str, threshold) -> DataFrame:
    """Rows strictly above a threshold (NaN counts as above every number)."""
    return df.where(F.col(column) > F.lit(threshold))


def semi_join(df: DataFrame, other: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``df`` whose key is among ``other``'s keys (an uncorrelated IN)."""
    keys = other.select(F.col(right_key).alias("__k"))
    return df.join(keys, F.col(left_key) == F.col("__k"), "left_semi")


def anti_join(df: DataFrame, other: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``df`` whose non-NULL key is not among ``other``'s keys."""
    keys = other.select(F.col(right_key).alias("__k"))
    return df.where(F.col(left_key).isNotNull()).join(keys, F.col(left_key) == F.col("__k"), "left_anti")


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    if where is not None:
        df = df.where(where)
    return df.agg(F.count(F.lit(1)).alias("count"))


def count_and_avg(df: DataFrame, column: str, avg_name: str | None = None) -> DataFrame:
    """Global row count and mean of a column (NULL mean for no rows)."""
    return df.agg(F.count(F.lit(1)).alias("count"), F.avg(column).alias(avg_name or f"avg_{column}"))


def order_by_count(df: DataFrame, count: str, key: str | None = None) -> DataFrame:
    """Descending on a count; ties broken by key so the order is total."""
    cols = [F.col(count).desc()]
    if key:
        cols.append(F.col(key).asc_nulls_first())
    return df.orderBy(*cols)


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Cap the row count; ``0`` means no cap."""
    return df.limit(n) if n and n > 0 else df


def count_non_null_by(df: DataFrame, keys: Sequence[str], column: str, name: str = "count") -> DataFrame:
    """Per group, the number of non-NULL values of ``column`` (partial counts before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(column).alias(name))
