"""Polling a service that gives every answer once: nothing may be lost or read twice."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from compare import assert_same_rows, spark_rows
from tidemark.plans import documents as P
from tidemark.sources.polling import polled_stream, url_fetcher
from tidemark.streaming import documents as SD


def test_answers_survive_failed_batches_and_restarts(spark, sf001, scratch):
    responses = spark.read.parquet(os.path.join(sf001, "responses.parquet")).select("request_id", "fetched_at", "status", "body")
    whole, counter = os.path.join(scratch, "whole"), os.path.join(scratch, "counter")
    responses.coalesce(1).write.parquet(whole)

    def fetch():  # the next 250 responses; what was handed out is never given again
        import pyarrow.parquet as pq

        at = int(open(counter).read()) if os.path.exists(counter) else 0
        with open(counter, "w") as f:
            f.write(str(at + 250))
        return pq.read_table(whole).slice(at, 250).to_pylist()

    stream = polled_stream(spark, fetch, os.path.join(scratch, "answers"))
    collection, checkpoint = os.path.join(scratch, "collection"), os.path.join(scratch, "checkpoint")

    def fail(batch, batch_id):
        raise RuntimeError("made-up failure of a sink")

    for attempt in range(-(-responses.count() // 250) + 1):
        if attempt % 2 == 0:  # the answers of this poll are read by the next run
            query = stream.writeStream.foreachBatch(fail).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
            with pytest.raises(StreamingQueryException):
                query.awaitTermination()
        SD.start_document_landing(stream, collection, checkpoint).awaitTermination()
    expected = os.path.join(scratch, "expected")
    P.land_documents(spark, responses, expected)
    assert_same_rows(spark_rows(SD._collection(spark, collection)), spark_rows(SD._collection(spark, expected)))


def test_url_answers_become_responses():
    row = url_fetcher("data:application/json,%7B%22message%22:%22success%22%7D")()[0]
    assert (row["status"], row["body"]) == (200, '{"message":"success"}')
    assert url_fetcher("file:///no/such/file")()[0]["status"] is None
