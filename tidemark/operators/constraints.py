"""Checks that stand in for database constraints on Parquet tables.

Parquet has no primary keys, foreign keys, NOT NULL or VARCHAR(n)
enforcement, so each constraint becomes a query that returns the rows (or
keys) breaking it.  All checks are aggregations or anti/left joins; none
collects a key group into one task: duplicate keys are found with map-side
partial counts, so a key holding a third of all rows costs one counter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def too_long(df: DataFrame, table_name: str, row_id: str, columns: Sequence[str], max_length: int) -> DataFrame:
    """One row per (row, column) whose text is longer than ``max_length`` characters.

    Length counts Unicode characters, spaces included.  NULL and empty values pass.
    """
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).cast("int").alias("length"))
        for c in columns
    ])
    return (
        df.select(F.col(row_id).cast("bigint").alias("row_id"), F.inline(checks))
        .where(F.col("length") > max_length)
        .select(
            F.lit(table_name).alias("table_name"),
            "row_id",
            "column_name",
            F.lit("too_long").alias("reason"),
            "length",
        )
    )


def any_null(columns: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | F.col(c).isNull()
    return out


def duplicate_keys(df: DataFrame, key: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys held by two or more rows, and keys with a NULL part (NULLs group together)."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where((F.col(count_name) >= 2) | any_null(key))
    )


def duplicate_keys_with_variants(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """As ``duplicate_keys`` plus ``distinct_rows``: distinct values of ``value`` per key, NULL counted.

    Two aggregation levels, both partial-aggregated before their shuffle.
    """
    per_value = df.groupBy(*key, value).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy(*key)
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where((F.col("row_count") >= 2) | any_null(key))
    )


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key."""
    keys = parent.select(F.col(pk).alias("__pk"))
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("__pk"), "left_anti")


def flag_missing_parent(child: DataFrame, fk: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    """Adds ``flag``: true when the non-NULL foreign key matches no parent key.

    The parent key must be unique, so the left join never multiplies rows.
    """
    keys = parent.select(F.col(pk).alias(f"__{flag}_pk"), F.lit(True).alias(f"__{flag}_hit"))
    joined = child.join(keys, F.col(fk) == F.col(f"__{flag}_pk"), "left")
    return joined.withColumn(
        flag, F.col(fk).isNotNull() & F.col(f"__{flag}_hit").isNull()
    ).drop(f"__{flag}_pk", f"__{flag}_hit")


def check_columns(
    df: DataFrame, not_null: Sequence[str] = (), max_length: dict[str, int] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected); rejected rows carry ``reasons``, an array of
    ``null_<column>`` and ``too_long_<column>`` entries.  Lengths count characters."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in not_null]
    checks += [
        F.when(F.char_length(F.col(c)) > F.lit(n), F.lit(f"too_long_{c}")) for c, n in (max_length or {}).items()
    ]
    flagged = df.withColumn("reasons", F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>"))
    return (
        flagged.where(F.size("reasons") == 0).drop("reasons"),
        flagged.where(F.size("reasons") > 0),
    )
