"""Typed tables on Parquet folders: create, insert new keys, lay out for range filters.

Parquet has no MERGE, so an idempotent load is an anti join against the keys
already stored followed by an append.  Spark moves finished files into place one by
one, so a job that dies while it commits can leave some of its rows; a rerun
inserts exactly those still missing.  A single writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.formatting import pretty_size


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table; only a missing path or a folder without data files counts as none."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if (error.getCondition() or "").split(".")[0] in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def write_finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has come to its end: Spark then leaves a ``_SUCCESS`` file."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def ensure_table(spark: SparkSession, path: str, schema: StructType, drop: bool = False) -> DataFrame:
    """Create an empty typed table at ``path`` when it is missing.

    With ``drop`` the table is replaced by an empty one first.
    """
    if drop or not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_once(df: DataFrame, path: str, key: Sequence[str] | None = None) -> bool:
    """Write ``df`` to ``path`` unless that was done before; True when written.

    For outputs that are a pure function of their input (a replayed stream
    batch).  If an earlier attempt stopped while its files were moved into
    place, the rows it left are kept and the others added: those whose ``key`` is
    missing, or without a key those that differ in any column.
    """
    spark = df.sparkSession
    if write_finished(spark, path):
        return False
    if table_exists(spark, path):
        left = conform(spark.read.parquet(path), df.schema)
        if key:
            same = [df[k].eqNullSafe(left[k]) for k in key]
            df = df.join(left, reduce(and_, same), "left_anti")
        else:
            df = df.exceptAll(left)
    df.write.mode("append").parquet(path)
    return True


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema``, in its order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def one_per_key(df: DataFrame, key: Sequence[str], order_by: str | Column | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` (of equally early ones any), or any one without it."""
    if order_by is None:
        return df.dropDuplicates(list(key))
    return df.groupBy(*key).agg(F.min_by(F.struct(*df.columns), order_by).alias("_first")).select("_first.*")


def new_keys_only(
    spark: SparkSession, df: DataFrame, path: str, key: Sequence[str], prune_on: str | None = None, order_by: str | Column | None = None
) -> DataFrame:
    """Rows of ``df`` whose key is not yet in the table at ``path``, one row per key: the first by ``order_by`` if given.

    With ``prune_on`` (a key column), only stored rows inside the range of that
    column in ``df`` are read: the range is two literals, so the filter reaches
    the Parquet reader and files outside it are skipped.  For arrival-ordered
    keys (time-prefixed ids, log times) a new batch then reads only the recent
    end of a large table instead of all of it.

    Stored keys are shuffled to the new ones, never broadcast: a stream that inserts
    batch after batch would collect them on the driver each time.
    """
    existing = spark.read.parquet(path).select(*key)
    if prune_on:
        # the bounds travel as text and are cast back to the column's type, so
        # no time zone of this process or the session can shift them
        kind = df.schema[prune_on].dataType
        lo, hi = df.agg(F.min(prune_on).cast("string"), F.max(prune_on).cast("string")).first()
        if lo is None:
            return df.limit(0)
        existing = existing.where(F.col(prune_on).between(F.lit(lo).cast(kind), F.lit(hi).cast(kind)))
    return one_per_key(df, key, order_by).join(existing.hint("merge"), list(key), "left_anti")


def insert_new_keys(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    key: Sequence[str],
    schema: StructType,
    prune_on: str | None = None,
    order_by: str | Column | None = None,
) -> None:
    """Append the rows whose key is not in the table yet (each key once, its first row by ``order_by`` if given).

    Running it again with the same input appends nothing.  A table that does
    not exist yet is created by the append itself (nothing to compare with).
    With ``prune_on`` the input is read twice (its key range, then the
    insert), so it is persisted for the call.
    """
    if not table_exists(spark, path):
        conform(one_per_key(df, key, order_by), schema).write.mode("append").parquet(path)
        return
    if prune_on:
        df = df.persist()
    try:
        conform(new_keys_only(spark, df, path, key, prune_on, order_by), schema).write.mode("append").parquet(path)
    finally:
        if prune_on:
            df.unpersist()


def write_clustered(df: DataFrame, path: str, *columns: str, files: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on ``columns``.

    Each output file then covers a narrow range of the first column, so
    Parquet min/max statistics let a range filter skip whole files and row
    groups.  Further columns split a frequent value of the first over several
    files; how many files there are follows from the size unless ``files`` says it.  Rows and values are unchanged.
    """
    order = [F.col(c).asc_nulls_first() for c in columns]
    (
        (df.repartitionByRange(files, *order) if files else df.repartitionByRange(*order))
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .parquet(path)
    )


CURVE_BITS = 16  # per column


def curve_place(columns: dict[str, tuple[float, float]]) -> Column:
    """A row's place on a space-filling curve through the named columns: rows near each other in all of them are near on it.

    Each column has a least and a greatest value; its place between them is cut to ``CURVE_BITS`` bits (values
    outside count as the nearest border), and the columns' bits take turns, the highest first.  Null
    if any column is null.  For up to three columns.
    """
    place = F.lit(0).cast("long")
    for at, (name, (low, high)) in enumerate(columns.items()):
        share = (F.col(name).cast("double") - F.lit(low)) / F.lit(float(high - low))
        cell = F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * ((1 << CURVE_BITS) - 1)).cast("long")
        for bit in range(CURVE_BITS):
            moved = F.shiftleft(F.shiftright(cell, bit).bitwiseAND(F.lit(1).cast("long")), bit * len(columns) + len(columns) - 1 - at)
            place = place.bitwiseOR(moved)
    return place


def write_on_curve(df: DataFrame, path: str, columns: dict[str, tuple[float, float]], files: int | None = None) -> None:
    """Write ``df`` so that range filters on any of ``columns`` skip files, and filters on several skip most.

    ``columns`` maps each column to its least and greatest value.  Files hold neighbouring parts of a
    space-filling curve through all of them, so each covers a small box, which Parquet's statistics tell the
    reader.  Without ``files`` there are enough for skipping to pay, of at most a million rows each.  Rows with a
    null in one of the columns are kept, together.
    """
    files = files or max(1, min(64, df.count() // 50), df.count() // 1_000_000)
    placed = df.withColumn("_place", curve_place(columns))
    ordered = placed.repartitionByRange(files, F.col("_place").asc_nulls_first(), *columns).sortWithinPartitions("_place")
    ordered.drop("_place").write.mode("errorifexists").parquet(path)


def profile_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Row count and total size of a stored table's files, raw and readable."""
    files = spark.read.parquet(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    )
    per_file = files.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    return per_file.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("size_bytes"),
    ).withColumn("size_pretty", pretty_size(F.col("size_bytes")))
