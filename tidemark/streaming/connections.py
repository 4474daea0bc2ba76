"""Connections per course and hour, counted continuously as log rows arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import timestamps as T
from tidemark.operators.load import write_once
from tidemark.session import new_work_dir
from tidemark.sources import read_table, table_stream
from tidemark.streaming.runner import run_until_drained, with_trigger

HOUR_US = 3_600 * T.MICROS


def hourly_counts(logs: DataFrame) -> DataFrame:
    """Running count per (hour, course id) of a log stream; NULL times left out.

    No watermark: a row is counted however late it comes.  The state is one
    counter per (hour, course), which grows with time, not with traffic.
    """
    us = T.micros_from_ntz(F.col("date_log"))
    return (
        logs.where(F.col("date_log").isNotNull())
        .groupBy((us - F.pmod(us, F.lit(HOUR_US))).alias("hour_us"), "id_cours_fk")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def start_hourly_counts(logs: DataFrame, result_dir: str, checkpoint_dir: str, interval: str | None = None) -> StreamingQuery:
    """Start the counting query; each micro-batch's changed counts go to their own partition.

    The partition ``batch_id=N`` is written once: a replay of batch N after a
    restart finds it in place (the same counts) and leaves it, so the change
    log holds every batch exactly once.
    """

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        write_once(changed, os.path.join(result_dir, f"batch_id={batch_id}"))

    writer = hourly_counts(logs).writeStream.outputMode("update").foreachBatch(write_changes)
    return with_trigger(writer.option("checkpointLocation", checkpoint_dir), interval).start()


def hourly_counts_result(spark: SparkSession, result_dir: str, courses: DataFrame) -> DataFrame:
    """Current counts: the latest value of each (hour, course) in the change log, with the label."""
    changes = spark.read.parquet(result_dir)
    latest = changes.groupBy("hour_us", "id_cours_fk").agg(F.max_by("count", "batch_id").alias("count"))
    labels = courses.select(F.col("id_cours"), "matiere")
    return latest.join(labels, latest.id_cours_fk == labels.id_cours, "left").select(
        T.ntz_from_micros(F.col("hour_us")).alias("hour"),
        "id_cours_fk",
        "matiere",
        F.col("count").cast("bigint").alias("count"),
    )


def stream_connection_counts(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, interval: str | None = None
) -> DataFrame:
    """Count connections per course and hour over the log table read as a stream.

    With no ``interval`` the stream drains the table and stops; with one it
    keeps running on that trigger (and this call blocks).  Returns the counts.
    """
    work = out_dir or new_work_dir(spark, "connection-counts")
    result, checkpoint = os.path.join(work, "changes"), os.path.join(work, "checkpoint")
    logs = table_stream(spark, tables_dir, "connection_logs")
    run_until_drained(lambda: start_hourly_counts(logs, result, checkpoint, interval))
    return hourly_counts_result(spark, result, read_table(spark, tables_dir, "courses"))


STREAM_CONNECTION_COUNTS_SQL = """
SELECT make_timestamp(CAST(epoch_us(date_log) - (epoch_us(date_log) % 3600000000) AS BIGINT)) AS hour,
       l.id_cours_fk, c.matiere, CAST(count(*) AS BIGINT) AS count
FROM connection_logs l LEFT JOIN courses c ON c.id_cours = l.id_cours_fk
WHERE date_log IS NOT NULL
GROUP BY 1, 2, 3
"""
