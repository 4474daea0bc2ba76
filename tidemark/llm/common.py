"""Helpers shared by the operators: storing intermediate tables, reading vocabulary files."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared folder and read back.

    Cuts the lineage: a lost executor repeats one step, and several readers do
    not repeat the work.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names).

    Read on the driver and sent with the tasks (a few MB), so executors need no copy of it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, so that what a task makes of them never fills its memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
