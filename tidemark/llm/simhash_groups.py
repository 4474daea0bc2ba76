"""Groups of documents whose SimHash fingerprints differ in few bits.

Fingerprints are dealt over shards so that two within the radius meet in at least one:
they agree in one of ``RADIUS + 1`` blocks of bits, and a shard holds the fingerprints
with equal leading bits of a block.  Each shard becomes a BK-tree, in which a child hangs
below its parent by their Hamming distance.  A tree is sent to as many tasks as its
fingerprints need, and a search follows only edges whose distance lies within the radius
of the distance to the parent.  The number of leading bits grows with the table, so trees
stay small and the work grows in proportion to the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import partitions, small_batches, stored
from tidemark.llm.near_duplicates import connected
from tidemark.sources.tables import read_table

SHINGLE = 3
RADIUS = 2
TREE_SIZE = 2_000  # fingerprints aimed at per tree
SEARCHES = 20_000  # of one tree in one task; larger trees go to several tasks


def simhash(text: str | None) -> int:
    """64 bits, each set if it is set in more than half of the text's shingles' hashes, repeats included.

    Words are parted by ASCII white space, A-Z in lower case.  Fewer words than a shingle
    has count as one shingle; without words the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(SHINGLE, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhashes(docs: DataFrame) -> DataFrame:
    """Each document's ``simhash`` as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = np.array([simhash(text.as_py()) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(hashed, "doc_id long, simhash long")


def bk_tree(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A BK-tree of different fingerprints: their places in the order of the tree's nodes, and the nodes' edges.

    An edge is 128 times the parent's number plus the distance to it; edges ascend, so a
    node's children stand together, ordered by distance.
    """
    nodes, edges = [np.zeros(1, dtype=np.int64)], [np.full(1, -1, dtype=np.int64)]
    rest, parent = np.arange(1, len(prints)), np.zeros(max(0, len(prints) - 1), dtype=np.int64)
    above, first = nodes[0], 0  # the level above the rest, and the number of its first node
    while len(rest):
        distance = np.bitwise_count(prints[rest] ^ prints[above[parent - first]])
        edge, heads, below = np.unique(128 * parent + distance, return_index=True, return_inverse=True)
        first += len(above)
        above = rest[heads]
        nodes.append(above)
        edges.append(edge)
        others = np.ones(len(rest), dtype=bool)
        others[heads] = False
        rest, parent = rest[others], first + below[others]
    return np.concatenate(nodes), np.concatenate(edges)


def search(prints: np.ndarray, edges: np.ndarray, asked: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in ``asked``, node) within the radius; ``prints`` in the order of the nodes."""
    who, node, found = np.arange(len(asked)), np.zeros(len(asked), dtype=np.int64), []
    while len(who):
        distance = np.bitwise_count(asked[who] ^ prints[node]).astype(np.int64)
        near = distance <= radius
        found.append((who[near], node[near]))
        low = np.searchsorted(edges, 128 * node + np.maximum(distance - radius, 0))
        many = np.searchsorted(edges, 128 * node + distance + radius, side="right") - low
        who = np.repeat(who, many)
        node = np.arange(len(who)) + np.repeat(low - np.cumsum(many) + many, many)
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (who, node)


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest one that the links between ``a`` and ``b`` connect it to."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if (least == before).all():
            return least


def _shards(prints: DataFrame, radius: int) -> DataFrame:
    """Shards of ``simhashes`` such that two within the radius share at least one."""
    width = 64 // (radius + 1)
    bits = min(width, max(0, round(np.log2(max(1, prints.count()) / TREE_SIZE))))
    heads = [
        F.shiftrightunsigned(F.shiftleft("simhash", block * width), 64 - bits) if bits else F.lit(0).cast("long")
        for block in range(radius + 1)
    ]
    dealt = prints.select(F.posexplode(F.array(heads)).alias("block", "head"), "simhash")
    return dealt.groupBy("block", "head").agg(F.collect_list("simhash").alias("simhashes"))


def near_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs (``a`` > ``b``) that connect all fingerprints within the radius; ``prints`` holds each ``simhash`` once."""
    searches = F.explode(F.sequence(F.lit(0), F.size("simhashes") - 1, F.lit(SEARCHES)))
    trees = _shards(prints, radius).withColumn("start", searches)
    trees = trees.repartition(partitions(prints.sparkSession), "block", "head", "start").select("simhashes", "start")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            codes, start = batch.column(0)[0].values.to_numpy().view(np.uint64), batch.column(1)[0].as_py()
            order, edges = bk_tree(codes)
            codes, end = codes[order], min(start + SEARCHES, len(codes))
            places = groups = np.arange(len(codes))
            for at in range(start, end, 1000):
                asked, node = search(codes, edges, codes[at : min(at + 1000, end)], radius)
                groups = _joined(len(codes), np.r_[asked + at, places], np.r_[node, groups])  # with the links found before
            names = codes.view(np.int64)
            pairs = np.stack([names, names[groups]])[:, groups != places]
            yield pa.RecordBatch.from_arrays([pa.array(pairs.max(axis=0)), pa.array(pairs.min(axis=0))], names=["a", "b"])

    return trees.mapInArrow(linked, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Every row's ``doc_id``, ``simhash`` and ``component_id``, the smallest id that links connect it to.

    Texts without words (null, empty, blank) have the fingerprint zero and are linked like any other.
    Each row is judged by its own text, also where an id is repeated.  A row without an id joins the
    others of its group; a group without any id has a null component.
    """
    rows = stored(simhashes(docs), "simhashes")
    prints = stored(rows.groupBy("simhash").agg(F.min("doc_id").alias("first")), "different-simhashes")
    links = connected(near_fingerprints(prints, radius))
    named = prints.join(links, F.col("simhash") == F.col("member"), "left")
    named = named.select("simhash", "first", F.coalesce("component", "simhash").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(firsts, "component").select("simhash", "component_id")
    return rows.join(named, "simhash").select("doc_id", "simhash", "component_id")


def as_hex(simhash: Column) -> Column:
    """Sixteen lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(simhash), 16, "0"))


def simhash_groups_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = simhash_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", as_hex(F.col("simhash")).alias("fingerprint"), "component_id")
