"""Token-id files: every id in the fewest bits the vocabulary needs.

A file set is a Parquet folder of blocks.  A block holds whole documents, about
``BLOCK_IDS`` ids, as one bit-packed payload with the documents' ids and
lengths beside it.  Blocks are numbered within a part, parts follow each other
in ascending ``doc_id`` order, so any position is found from the small columns
alone and only its block is unpacked.  Parquet commits make the write safe when
executors are lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import partitions, tokenizer_file
from tidemark.llm.tokens import vocabulary_size, word_encoder
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

BLOCK_IDS = 1 << 16
_BLOCKS = "part int, block int, first long, n_ids int, bits int, doc_ids array<long>, lengths array<int>, payload binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids, lowest bit first: eight ids fill ``bits`` bytes, each byte column is one vector step."""
    groups = np.zeros((-(-len(ids) // 8), 8), dtype=np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits), dtype=np.uint8)
    for lane in range(8):
        for byte in range(lane * bits // 8, -(-(lane + 1) * bits // 8)):
            shift = 8 * byte - lane * bits
            moved = groups[:, lane] >> np.uint64(shift) if shift >= 0 else groups[:, lane] << np.uint64(-shift)
            out[:, byte] |= moved.astype(np.uint8)
    return out.tobytes()


def unpack(payload: bytes, bits: int, count: int) -> np.ndarray:
    """The ``count`` ids that ``pack`` stored."""
    packed = np.frombuffer(payload, dtype=np.uint8).reshape(-1, bits)
    out = np.zeros((len(packed), 8), dtype=np.uint32)
    for lane in range(8):
        for byte in range(lane * bits // 8, -(-(lane + 1) * bits // 8)):
            shift = 8 * byte - lane * bits
            column = packed[:, byte].astype(np.uint32)
            out[:, lane] |= column << np.uint32(shift) if shift >= 0 else column >> np.uint32(-shift)
    out &= np.uint32((1 << bits) - 1)
    return out.reshape(-1)[:count]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 0, plain: bool = False) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids in ascending ``doc_id`` order.

    A null text is an empty document (its end id alone).  Rows with a null
    ``doc_id`` come first; rows that repeat a ``doc_id`` are all kept.  With ``plain``, control strings
    in a text are ordinary text.
    """
    bits = max(1, int(vocabulary_size(definition) - 1).bit_length())
    end = np.array([end_id], dtype="<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition, plain)
        part, block, first = TaskContext.get().partitionId(), 0, 0
        ids, doc_ids, lengths, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            payload = pack(np.frombuffer(b"".join(ids), dtype="<u4"), bits)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([first], pa.int64()),
                    pa.array([held], pa.int32()), pa.array([bits], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                    pa.array([lengths], pa.list_(pa.int32())), pa.array([payload], pa.binary()),
                ],
                names=["part", "block", "first", "n_ids", "bits", "doc_ids", "lengths", "payload"],
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                coded = encoder.ids(text.as_py()) + end
                ids.append(coded)
                doc_ids.append(doc_id)
                lengths.append(len(coded) // 4)
                held += lengths[-1]
                if held >= BLOCK_IDS:
                    yield row()
                    block, first = block + 1, first + held
                    ids, doc_ids, lengths, held = [], [], [], 0
        if doc_ids:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(partitions(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(path)


def _with_starts(spark: SparkSession, path: str) -> DataFrame:
    """Blocks with ``start``, the position of their first id among all ids.  One row per part is summed in order."""
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum(F.col("n_ids").cast("long")).alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("offset") + F.col("first"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents read back: ``doc_id``, ``start`` (ids of all earlier documents), ``n_tokens`` and
    ``ids`` (little-endian 32-bit integers, for ``numpy.frombuffer(ids, "<u4")``)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"], row["bits"], row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = _with_starts(spark, path).select("start", "n_ids", "bits", "doc_ids", "lengths", "payload")
    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def _blocks_between(spark: SparkSession, path: str, start: int, end: int) -> tuple[DataFrame, int]:
    """The blocks that hold the ids from position ``start`` to ``end``, and the position of the first one.

    Found from the small columns alone; the scan of the payloads then filters on stored columns.
    """
    places = _with_starts(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n_ids") > start))
    ranges = places.groupBy("part").agg(F.min("start").alias("start"), F.min("block").alias("low"), F.max("block").alias("high")).collect()
    wanted = [(F.col("part") == r.part) & F.col("block").between(r.low, r.high) for r in ranges]
    blocks = spark.read.schema(_BLOCKS).parquet(path).where(reduce(Column.__or__, wanted, F.lit(False)))
    return blocks, min((r.start for r in ranges), default=0)


def read_ids(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` on; only the blocks that hold them are read."""
    blocks, first = _blocks_between(spark, path, start, start + count)
    rows = blocks.select("part", "block", "n_ids", "bits", "payload").orderBy("part", "block").collect()
    if not rows:
        return np.empty(0, dtype=np.uint32)
    ids = np.concatenate([unpack(bytes(r.payload), r.bits, r.n_ids) for r in rows])
    return ids[max(0, start - first) :][:count]


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with the 50k byte-level vocabulary, store the ids and report each document's
    place, length and checksum as read back from the files."""
    path = new_work_dir(spark, "token-ids")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
