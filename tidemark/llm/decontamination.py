"""Find benchmark passages inside documents.

A document's windows of an item's length are compared with the item in three
steps, each cheaper than the next.  A window that would reach past either end of
the document stops there, so a passage cut off by the document's edge counts too.

1. A window is made wherever a word shingle of the document would stand at its
   place in the item.  Similar windows share so many shingles with the item that
   looking at every few positions of a document suffices (``_stride``).
2. A window's 64-bit SimHash must lie within ``radius`` bits of the item's.  Both
   are cut into ``radius + 1`` blocks; fingerprints within the radius agree in at
   least one block, so joining on blocks finds all of them.
3. The exact weighted similarity of the shingles (each weighs its count: sum of the
   smaller counts over sum of the larger ones) must reach the threshold.

All of it is DataFrame functions; the documents are scanned once and only
windows that passed step 1 are shuffled.  Equal windows are compared once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.sources.tables import read_table

SHINGLE = 5
RADIUS = 23  # at 75 % equal shingles, about 11 of 64 bits differ; more than 23 practically never do
MAX_SENT_SHINGLES = 2_000_000  # item shingles sent to every task at most (about 100 MB); more are joined by a shuffle


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.array_remove(words, "")


def _stride(shortest: int, threshold: float) -> int:
    """Largest step between looked-at positions that still meets every window as similar as the threshold.

    Of a window's m shingles at most (m - t * n) / (1 + t) are not among the item's n, fewer than the
    positions looked at.  A window has at most n shingles, fewer at a document's edges.
    """
    def safe(step: int) -> bool:
        sizes = range(max(1, math.ceil(threshold * shortest)), shortest + 500)
        return all(m // step > int((m - threshold * max(m, shortest)) / (1 + threshold)) for m in sizes)

    return max(step for step in range(1, 9) if step == 1 or safe(step))


def _simhash(windows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``_simhash`` from rows of one shingle hash each: bit b is set if most shingles set it."""
    votes = [
        F.sum(F.shiftright("_shingle", b).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"_vote{b}") for b in range(64)
    ]
    bits = [F.when(F.col(f"_vote{b}") > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0)) for b in range(64)]
    fingerprint = bits[0]
    for bit in bits[1:]:
        fingerprint = fingerprint.bitwiseOR(bit)
    return windows.groupBy(*keys).agg(*votes).select(*keys, fingerprint.alias("_simhash"))


def _blocks(fingerprint: Column, count: int) -> Column:
    """The fingerprint's ``count`` blocks with their numbers, as an array of structs."""
    edges = [round(64 * i / count) for i in range(count + 1)]
    cut = [
        F.struct(F.lit(i).alias("number"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    return F.array(*cut)


def _shingles(words: str, size: Column | int) -> Column:
    """Hashes of all shingles of a word array, in order."""
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    return F.transform(starts, lambda i: F.xxhash64(F.slice(F.col(words), i, size)))


def benchmark_matches(
    docs: DataFrame, items: DataFrame, threshold: float = 0.75, radius: int = RADIUS, max_sent: int = MAX_SENT_SHINGLES
) -> DataFrame:
    """Documents that contain a benchmark item: ``doc_id``, ``item_id``, ``start_word``, ``n_words``, ``similarity``.

    One row per document and item, its most similar window (ties: the first, then the longest).  Case,
    punctuation and white space do not count.  Items of fewer than five words are one shingle and match
    whole; items and documents without words match nothing.  Repeated ids are treated as one document or
    item with several texts, null ids too.
    """
    listed = items.select("item_id", _words(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    listed = listed.select("item_id", F.xxhash64("_words").alias("_item"), F.least(F.lit(SHINGLE), F.size("_words")).alias("_size"), "_words")
    listed = stored(listed.withColumn("_shingles", _shingles("_words", F.col("_size"))).drop("_words"), "benchmark-shingles")
    known = listed.dropDuplicates(["_item"]).withColumn("_total", F.size("_shingles"))
    places = known.select("_item", "_total", "_size", F.posexplode("_shingles").alias("_place", "_shingle"))
    sizes = known.groupBy("_size").agg(F.min("_total"), F.sum("_total")).collect()  # at most SHINGLE rows

    found = []
    for size, shortest, count in sizes or [(SHINGLE, 1, 0)]:
        step = _stride(shortest, threshold)
        texts = docs.select(F.col("doc_id"), _words(F.col("text")).alias("_words")).where(F.size("_words") >= size)
        at = F.explode(F.sequence(F.lit(0), F.size("_words") - size, F.lit(step)))
        looked = texts.select("doc_id", "_words", at.alias("_at"))
        looked = looked.withColumn("_shingle", F.xxhash64(F.slice("_words", F.col("_at") + 1, size)))
        sought = places.where(F.col("_size") == size)
        if count <= max_sent:
            hits = looked.join(F.broadcast(sought), "_shingle")
        else:  # shuffle hashes without their texts, then fetch the texts of documents with a hit
            whole = texts.withColumnRenamed("doc_id", "_doc_id")
            hits = looked.drop("_words").join(sought, "_shingle")
            hits = hits.join(whole, F.col("doc_id").eqNullSafe(F.col("_doc_id"))).drop("_doc_id")
        start = F.greatest(F.col("_at") - F.col("_place"), F.lit(0))
        end = F.least(F.col("_at") - F.col("_place") + F.col("_total") + (size - 1), F.size("_words"))
        hits = hits.select("doc_id", "_item", "_size", "_total", start.alias("start_word"), (end - start).alias("n_words"), "_words")
        # a window with too few shingles cannot be similar enough, whatever they are
        hits = hits.where(F.col("n_words") - (size - 1) >= threshold * F.col("_total"))
        found.append(hits.withColumn("_window", F.slice("_words", F.col("start_word") + 1, F.col("n_words"))).drop("_words", "_total"))
    windows = found[0]
    for more in found[1:]:
        windows = windows.unionByName(more)
    windows = stored(windows.withColumn("_text", F.xxhash64("_window")).distinct(), "benchmark-windows")
    keys = ["_item", "_text"]
    different = windows.groupBy(*keys).agg(F.first("_window").alias("_window"), F.first("_size").alias("_size"))
    different = different.withColumn("_shingles", _shingles("_window", F.col("_size")))
    different = stored(different.select(*keys, F.size("_shingles").alias("_own"), "_shingles"), "benchmark-passages")
    shingles = different.select(*keys, "_own", F.explode("_shingles").alias("_shingle"))

    # fingerprints that agree in a block, then those within the radius
    seen = _simhash(shingles, keys).withColumn("_block", F.explode(_blocks(F.col("_simhash"), radius + 1)))
    marks = _simhash(places, ["_item"]).withColumnRenamed("_simhash", "_known")
    marks = marks.withColumn("_block", F.explode(_blocks(F.col("_known"), radius + 1)))
    near = seen.join(marks, ["_item", "_block"])
    near = near.where(F.bit_count(F.col("_simhash").bitwiseXOR(F.col("_known"))) <= radius).select(*keys).distinct()

    # exact similarity
    counts = shingles.join(near, keys, "left_semi").groupBy(*keys, "_own", "_shingle").count()
    weights = places.groupBy("_item", "_total", "_shingle").agg(F.count("*").alias("_weight"))
    common = counts.join(weights, ["_item", "_shingle"]).groupBy(*keys, "_own", "_total")
    common = common.agg(F.sum(F.least("count", "_weight")).alias("_common"))
    similarity = F.col("_common") / (F.col("_own") + F.col("_total") - F.col("_common"))
    judged = stored(common.select(*keys, similarity.alias("similarity")).where(F.col("similarity") >= threshold), "benchmark-similar")

    judged = windows.select("doc_id", *keys, "start_word", "n_words").join(judged, keys).join(listed.select("item_id", "_item"), "_item")
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("_first"), "n_words")).alias("_best")
    judged = judged.groupBy("doc_id", "item_id").agg(best)
    return judged.select(
        "doc_id",
        "item_id",
        (-F.col("_best._first")).alias("start_word"),
        F.col("_best.n_words").alias("n_words"),
        F.col("_best.similarity").alias("similarity"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place of the passage."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
