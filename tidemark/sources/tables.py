"""Parquet table access by name inside a tables folder.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet`` (a file or a
folder of part files).  Reading through here keeps column pruning and filter
pushdown intact: callers select columns and filter, Catalyst pushes both into
the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_schema(spark: SparkSession, tables_dir: str, name: str) -> StructType:
    return read_table(spark, tables_dir, name).schema


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one table, in file order.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as a single file is streamed from its parent folder with a
    file-name filter (the file source only watches folders).
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if "://" not in path and os.path.isfile(path):
        reader = spark.readStream.schema(schema).option("pathGlobFilter", os.path.basename(path))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return reader.parquet(os.path.dirname(path))
    return read_stream(spark, path, schema, max_files_per_trigger)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a Parquet dataset, in file order.

    ``max_files_per_trigger`` bounds how many input files one micro-batch reads.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
