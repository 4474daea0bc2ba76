"""Landing polled responses continuously: into the document collection, or into the typed table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import documents as D
from tidemark.plans import documents as P
from tidemark.session import new_work_dir
from tidemark.sources import read_table, table_stream
from tidemark.streaming.runner import run_until_drained, with_trigger


def start_document_landing(
    responses: DataFrame, collection_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Land each micro-batch of responses as documents in the collection.

    Bad responses yield no document and never fail a batch.  Ids are a
    function of (fetched_at, request_id, position), so a replayed batch or a
    request landed twice adds nothing.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        P.land_documents(batch.sparkSession, batch, collection_dir)

    writer = responses.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, interval).start()


def _collection(spark: SparkSession, collection_dir: str) -> DataFrame:
    return spark.read.parquet(collection_dir).select("_id", "request_id", "position", "doc")


def stream_documents(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, interval: str = "1 second"
) -> DataFrame:
    """Land all polled responses as documents through a stream on a fixed trigger interval.

    The query runs until the table is drained, then stops; returns the collection.
    """
    work = out_dir or new_work_dir(spark, "document-stream")
    collection, checkpoint = os.path.join(work, "collection"), os.path.join(work, "checkpoint")
    responses = table_stream(spark, tables_dir, "responses")
    run_until_drained(
        lambda: start_document_landing(responses, collection, checkpoint, interval), stop_when_drained=bool(interval)
    )
    return _collection(spark, collection)


def flush_in_batches(
    spark: SparkSession, tables_dir: str, max_files: int = 1, out_dir: str | None = None, source_dir: str | None = None
) -> DataFrame:
    """Land responses in micro-batches of at most ``max_files`` input files, then drain the rest.

    A failed batch stops the query; it is restarted from its checkpoint and
    the batch replayed, which adds nothing twice.  ``source_dir`` streams a
    folder of response files instead of the table.
    """
    work = out_dir or new_work_dir(spark, "document-batches")
    collection, checkpoint = os.path.join(work, "collection"), os.path.join(work, "checkpoint")
    if source_dir:
        schema = read_table(spark, tables_dir, "responses").schema
        responses = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)
    else:
        responses = table_stream(spark, tables_dir, "responses", max_files_per_trigger=max_files)
    run_until_drained(lambda: start_document_landing(responses, collection, checkpoint, None))
    return _collection(spark, collection)


def start_position_load(
    responses: DataFrame, target_dir: str, work_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Load each micro-batch of responses into the typed table: ingest, flatten, validate, insert new ids.

    Rejected documents of batch N go to ``<work_dir>/batch=N/rejects``; a
    replayed batch reuses what its earlier attempt wrote and skips the ids it
    inserted.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        docs = D.with_document_ids(D.ingest_payloads(batch)).select("_id", F.col("doc").alias("body"))
        P.migrate(spark, docs, target_dir, os.path.join(work_dir, f"batch={batch_id}"), reuse_outputs=True)

    writer = responses.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, interval).start()


def stream_position_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None, interval: str | None = None) -> DataFrame:
    """Load polled responses into a working copy of the typed table through a stream."""
    work = out_dir or new_work_dir(spark, "position-stream")
    target = os.path.join(work, "positions")
    P.copy_positions(spark, tables_dir, target)
    responses = table_stream(spark, tables_dir, "responses")
    run_until_drained(
        lambda: start_position_load(responses, target, os.path.join(work, "batches"), os.path.join(work, "checkpoint"), interval)
    )
    return spark.read.parquet(target)
