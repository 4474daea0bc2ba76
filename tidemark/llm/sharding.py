"""Split documents into shards of near-equal bytes with a k-d tree over their metadata.

The tree halves its node with the most shards along the dimension that spreads
widest there, at the byte-weighted median, until every leaf is one shard.
Medians are found on all rows by narrowing a 60-bit key fifteen bits a pass:
each pass sums bytes per bin and only the bin that holds the median comes back
to the driver.  A key is the metadata value, then a hash of the group, then a
hash of the row, so a group (such as equal texts) stays together unless it is
heavier than a shard, and then its rows are split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.sources.tables import read_table

KEY_BITS, PASS_BITS = 60, 15
VALUE_BITS, GROUP_BITS, ROW_BITS = 15, 30, 15  # passes end where a part of the key does


@dataclass
class Node:
    """A part of the key space and the shards it holds; a split node has a dimension, a threshold and two halves."""

    first: int
    shards: int
    dimension: int = 0
    threshold: int = 0
    halves: tuple[Node, Node] | None = None

    def leaf(self) -> Column:
        """The first shard of the leaf a row belongs to."""
        if not self.halves:
            return F.lit(self.first)
        low, high = self.halves
        return F.when(F.col(f"_key{self.dimension}") <= self.threshold, low.leaf()).otherwise(high.leaf())


@dataclass
class Median:
    """A search for the key below which a node has ``wanted`` bytes: keys start with ``prefix``, ``below`` bytes lie under it."""

    node: Node
    wanted: float
    prefix: int = 0
    below: float = 0.0


def _medians(rows: DataFrame, root: Node, searches: list[Median], tolerance: float, shard: float) -> None:
    """Set each search's node threshold, one pass over the rows for every ``PASS_BITS`` of the keys.

    Whatever weighs no more than ``tolerance``, or is one group of no more than a ``shard``, is not cut.
    """
    spark = rows.sparkSession
    for left in range(KEY_BITS - PASS_BITS, -1, -PASS_BITS):
        if not searches:
            return
        by_node = {s.node.first: s for s in searches}
        wanted = spark.createDataFrame(
            [(n, s.node.dimension, s.prefix, s.wanted - s.below) for n, s in by_node.items()],
            "_node int, _dimension int, _prefix long, _wanted double",
        )
        keys = F.array(*[c for c in rows.columns if c.startswith("_key")])
        # wanted has a row per open node, fewer than there are shards
        here = rows.withColumn("_node", root.leaf()).join(F.broadcast(wanted), "_node")
        here = here.withColumn("_key", F.get(keys, F.col("_dimension")))
        here = here.where(F.shiftright("_key", left + PASS_BITS) == F.col("_prefix"))
        bins = here.groupBy("_node", "_wanted", F.shiftright("_key", left).alias("_bin")).agg(F.sum("_bytes").alias("_bytes"), F.count("*").alias("_rows"))
        running = Window.partitionBy("_node").orderBy("_bin")
        bins = bins.withColumn("_up_to", F.sum("_bytes").over(running))
        crossing = bins.where((F.col("_up_to") >= F.col("_wanted")) & (F.col("_up_to") - F.col("_bytes") < F.col("_wanted")))
        found = {r._node: r for r in crossing.collect()}
        searches = []
        for name, search in by_node.items():
            if name not in found:  # a node without rows
                continue
            bin_, weight, up_to = found[name]._bin, found[name]._bytes, found[name]._up_to
            before = up_to - weight
            whole = shard if left <= ROW_BITS else tolerance
            if left == 0 or weight <= whole or found[name]._rows == 1:
                short = search.wanted - search.below
                keep = up_to - short < short - before
                search.node.threshold = ((bin_ + 1) << left) - 1 if keep else (bin_ << left) - 1
            else:
                searches.append(Median(search.node, search.wanted, bin_, search.below + before))


def kd_tree_shards(
    items: DataFrame, item: str, size: str, dimensions: list[str], shards: int, group: str | None = None, tolerance: float = 0.002
) -> DataFrame:
    """All rows of ``items`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps, by ``item``).

    ``size`` is a row's weight in bytes and ``dimensions`` are numbers; a null counts as 0 bytes, and as
    the lowest place of a dimension.  Shards are even up to ``tolerance`` of a shard, or the weight of a
    group: rows with an equal ``group`` share a shard if they agree in all dimensions and weigh no more than one.
    Input columns called ``shard`` or ``slot`` are replaced.
    """
    limits = [f(F.col(d).cast("double")) for d in dimensions for f in (F.min, F.max)]
    total, *limits = items.agg(F.sum(size), *limits).first()
    together = F.xxhash64(group) if group else F.xxhash64(item)
    tie = F.shiftleft(F.shiftrightunsigned(together, 64 - GROUP_BITS), ROW_BITS)
    tie = tie.bitwiseOR(F.shiftrightunsigned(F.xxhash64(item, F.lit(1)), 64 - ROW_BITS))
    keyed = items
    for i, name in enumerate(dimensions):
        low, high = limits[2 * i] or 0.0, limits[2 * i + 1] or 0.0
        place = F.coalesce((F.col(name).cast("double") - low) / ((high - low) or 1.0), F.lit(0.0))
        place = F.floor(place * ((1 << VALUE_BITS) - 1))
        keyed = keyed.withColumn(f"_key{i}", F.shiftleft(place, KEY_BITS - VALUE_BITS).bitwiseOR(tie))
    keyed = stored(keyed.withColumn("_bytes", F.coalesce(F.col(size).cast("double"), F.lit(0.0))), "shard-keys")
    rows = keyed.select("_bytes", *[f"_key{i}" for i in range(len(dimensions))])

    root = Node(0, shards)
    level = [root]
    while level := [n for n in level if n.shards > 1]:
        names = range(len(dimensions))
        weight = F.sum("_bytes").alias("weight")
        places = [F.shiftright(f"_key{i}", KEY_BITS - VALUE_BITS) / float(1 << VALUE_BITS) for i in names]
        means = [F.sum(F.col("_bytes") * p).alias(f"mean{i}") for i, p in enumerate(places)]
        squares = [F.sum(F.col("_bytes") * p * p).alias(f"square{i}") for i, p in enumerate(places)]
        facts = {r.node: r for r in rows.groupBy(root.leaf().alias("node")).agg(weight, *means, *squares).collect()}
        searches = []
        for node in level:
            fact = facts.get(node.first)
            half = node.shards // 2
            if fact and fact.weight:
                spread = [fact[f"square{i}"] / fact.weight - (fact[f"mean{i}"] / fact.weight) ** 2 for i in names]
                node.dimension = spread.index(max(spread))
                searches.append(Median(node, fact.weight * half / node.shards))
            else:
                node.threshold = (1 << KEY_BITS) - 1
        _medians(rows, root, searches, tolerance * (total or 0) / shards, (total or 0) / shards)
        for node in level:
            node.halves = (Node(node.first, half := node.shards // 2), Node(node.first + half, node.shards - half))
        level = [half for node in level for half in node.halves]

    placed = keyed.select(*[c for c in items.columns if c not in ("shard", "slot")], root.leaf().alias("shard"))
    return _numbered(placed, item, shards)


def _numbered(placed: DataFrame, item: str, shards: int, rows_per_task: int = 1_000_000) -> DataFrame:
    """Number the rows of each shard from 0; a long shard is numbered in several tasks."""
    rows = placed.count()
    chunks = max(1, rows // (shards * rows_per_task))
    placed = placed.withColumn("_chunk", F.pmod(F.xxhash64(item, F.lit(2)), F.lit(chunks)))
    counts = placed.groupBy("shard", "_chunk").count()
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "_chunk").orderBy(item)) - 1
    # counts has a row per million documents and one per shard
    numbered = placed.withColumn("_inside", inside).join(F.broadcast(counts), ["shard", "_chunk"])
    return numbered.withColumn("slot", F.col("_before") + F.col("_inside")).drop("_chunk", "_inside", "_before")


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Documents in 40 shards of near-equal bytes, split by text length and script; equal texts stay together.

    The script shows in the bytes a character takes; unlike the stored language it is the same for equal texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text)
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (size + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.log2(size + 1.0).alias("length"),
        (size / F.greatest(F.char_length(text), F.lit(1))).alias("script"),
    )
    placed = kd_tree_shards(docs, "doc_id", "size", ["length", "script"], shards, group="text_hash")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
