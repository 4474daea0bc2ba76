"""Pack documents into training sequences of bounded length.

Vector best fit, decreasing: a sequence has three capacities (tokens, number of
documents, attention cost as the sum of squared lengths).  Pieces are placed
longest first, each into the open sequence that has room in every capacity and
whose leftover vector is smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.common import small_batches, stored, tokenizer_file
from tidemark.llm.tokens import word_encoder
from tidemark.sources.tables import read_table

PIECES_PER_TASK = 5_000  # a packing task's share; each one ends with a few part-filled sequences
# Weights of tokens, documents and attention cost, each too small to outweigh one unit of the one before.  Among
# sequences with equally many free tokens, the one with the most documents gets the next, then the one with the
# highest cost: short documents gather, long ones stay among few, and no sequence more is needed.
TOKENS_FIRST = (1.0, 1e-8, 1e-12)


def token_pieces(docs: DataFrame, definition: str, end_id: int = 1, max_tokens: int = 4096, plain: bool = False) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut only those longer than ``max_tokens``.

    Gives ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids``
    (little-endian 32-bit integers).  A null text is the end id alone.  With ``plain``, control strings
    in a text are ordinary text.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition, plain)
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    cut = ids[at : at + 4 * max_tokens]
                    rows.append((doc_id, piece, at // 4, len(cut) // 4, cut))
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "piece", "start", "length", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


def vector_best_fit(
    lengths: np.ndarray, capacities: tuple[float, float, float], weights: tuple[float, float, float], rule: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece.  ``lengths`` must not exceed the token capacity.

    ``rule`` "norm" takes the bin with the smallest weighted norm of what would be left,
    "dot" the one whose room points most in the direction of the piece (largest weighted dot
    product).  Ties go to the bin opened first.  A piece too costly for an empty bin gets its own.
    """
    cap, weight = np.array(capacities, dtype=float), np.array(weights, dtype=float)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / cap[:, None]
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    room, used, names, opened = np.empty((3, len(lengths))), np.zeros(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64), 0
    order = np.argsort(-lengths, kind="stable")
    least, live = float(lengths.min()) / cap[0] if len(lengths) else 0.0, 0
    for count, i in enumerate(order):
        if count % 256 == 255:  # forget bins that no piece can enter any more
            keep = np.flatnonzero((room[0, :live] >= least - 1e-12) & (room[1, :live] >= 1 / cap[1] - 1e-12))
            room[:, : len(keep)], used[: len(keep)], names[: len(keep)] = room[:, keep], used[keep], names[keep]
            live = len(keep)
        need = needs[:, i]
        left = room[:, :live] - need[:, None]
        fits = np.flatnonzero((left >= -1e-12).all(axis=0))
        if len(fits):
            if rule == "dot":
                at = fits[np.argmax((weight * need) @ room[:, fits])]
            else:
                at = fits[np.argmin(weight @ left[:, fits] ** 2)]
            room[:, at] = left[:, at]
        else:
            at, live = live, live + 1
            room[:, at], used[at], names[at] = 1 - need, 0, opened
            opened += 1
        bins[i], offsets[i] = names[at], used[at]
        used[at] += lengths[i]
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = 4096,
    max_documents: int | None = None,
    max_cost: float | None = None,
    weights: tuple[float, float, float] = TOKENS_FIRST,
    rule: str = "norm",
) -> DataFrame:
    """All rows of ``pieces`` (``doc_id``, ``piece``, ``length``, any others) with ``sequence_id`` and ``offset``.

    Without ``max_documents`` and ``max_cost`` those capacities are as large as a full sequence can
    need.  With the default ``weights`` a piece goes where the fewest tokens stay free; among such sequences,
    where the fewest other documents have room, then the least attention cost.  Pieces are dealt at random over tasks of about ``PIECES_PER_TASK``, so equal documents do
    not meet in one task and every task sees the same mix of lengths.
    """
    capacities = (max_tokens, max_documents or max_tokens, max_cost or float(max_tokens) ** 2)
    tasks = max(1, round(pieces.count() / PIECES_PER_TASK))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = vector_best_fit(rows["length"].to_numpy(), capacities, weights, rule)
        first = int(rows["_task"].iloc[0]) << 32
        return rows.drop(columns="_task").assign(sequence_id=bins + first, offset=offsets)

    dealt = pieces.withColumn("_task", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(tasks)))
    return dealt.groupBy("_task").applyInPandas(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of at most 4096 tokens, with the checksum of its ids."""
    return packed(read_table(spark, tables_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(stored(pieces, "token-pieces"))
