"""A streaming source that polls a service which gives every answer only once.

Each trigger calls a fetch function and writes the rows it returns to a numbered file
before Spark hears of them; offsets count these files.  A batch replayed after a failure
reads its files again instead of asking the service again, and answers that were
written just before a stop are read by the next run.  So every answer is delivered,
and the files remain as a record of what the service said.

The fetch function runs in the driver's source process, and its rows must fit there;
tasks read the files.  The folder must be one that the driver and all executors reach.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RESPONSES = "request_id long, fetched_at timestamp, status int, body string"
Fetch = Callable[[], Sequence[dict]]


class PollReader(DataSourceStreamReader):
    def __init__(self, fetch: Fetch, schema: StructType, answers_dir: str):
        self.fetch, self.schema, self.answers_dir = fetch, to_arrow_schema(schema), answers_dir
        self.polls: int | None = None

    def _file(self, number: int) -> tuple[fs.FileSystem, str]:
        files, folder = fs.FileSystem.from_uri(self.answers_dir)
        return files, f"{folder}/{number:012d}.parquet"

    def _written(self) -> int:
        """Files are numbered from 0 without gaps, so their number is that of the next one."""
        files, folder = fs.FileSystem.from_uri(self.answers_dir)
        found = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return sum(f.path.endswith(".parquet") for f in found)

    def initialOffset(self) -> dict:
        return {"polls": 0}

    def latestOffset(self) -> dict:
        if self.polls is None:
            self.polls = self._written()
        rows = self.fetch()
        if rows:
            files, path = self._file(self.polls)
            files.create_dir(path.rsplit("/", 1)[0])
            # renamed when complete, so a file that counts is always whole
            with files.open_output_stream(path + ".part") as out:
                pq.write_table(pa.Table.from_pylist(list(rows), schema=self.schema), out)
            files.move(path + ".part", path)
            self.polls += 1
        return {"polls": self.polls}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [InputPartition(number) for number in range(start["polls"], end["polls"])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files, path = self._file(partition.value)
        with files.open_input_file(path) as source:
            yield from pq.ParquetFile(source).iter_batches()


def polled_stream(spark: SparkSession, fetch: Fetch, answers_dir: str, schema: str = RESPONSES) -> DataFrame:
    """A stream of the rows that ``fetch`` returns, called once per trigger.

    ``fetch`` takes nothing and returns rows as dictionaries, or an empty list if there is nothing
    new.  If it raises, the query stops and can be started again.  ``answers_dir`` belongs to one
    query, like its checkpoint: keep both or neither.
    """
    columns = StructType.fromDDL(schema)

    class PolledSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "polled"

        def schema(self) -> StructType:
            return columns

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return PollReader(fetch, schema, answers_dir)

    spark.dataSource.register(PolledSource)
    return spark.readStream.format("polled").load()


def url_fetcher(url: str, timeout: float = 10.0) -> Fetch:
    """A fetch function that reads ``url`` and returns one response row, also for errors.

    The request id is the time in microseconds.  A service that cannot be reached gives a null status and body.
    """

    def fetch() -> list[dict]:
        asked = time.time_ns() // 1000
        status, body = None, None
        try:
            with urllib.request.urlopen(url, timeout=timeout) as answer:
                status, body = answer.status or 200, answer.read()
        except urllib.error.HTTPError as error:
            status, body = error.code, error.read()
        except OSError:  # no connection, or none in time
            pass
        return [{
            "request_id": asked,
            "fetched_at": dt.datetime.fromtimestamp(asked / 1e6, dt.timezone.utc),
            "status": status,
            "body": None if body is None else body.decode("utf-8", "replace"),
        }]

    return fetch
