"""Groups of near-duplicate documents.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least 75 %; a group is what links connect.

Candidates come from MinHash tables with tensored keys: a set has two small
collections of ``HALVES`` half keys, and every pair of one key from each
collection addresses a table, ``HALVES`` squared tables for twice ``HALVES`` half keys.  Half
keys that occur once cannot make a shared pair, so most documents leave before pairs are
made.  Each table links its members to its smallest one; what that connects is a cluster,
within which all sets are compared exactly.  Equal sets are one member throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bloom import with_possible
from tidemark.llm.common import partitions, small_batches, stored
from tidemark.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 75  # per cent
HALVES, HASHES_PER_HALF = 12, 3  # finds 99.7 % of the pairs at the threshold itself, all but one in 100,000 at 85 %
CHUNK = 500  # sets of a cluster compared in one go
MAX_WORDS = 100_000  # whose hashes a task remembers

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(5).integers(0, 2**63, 2 * HALVES * HASHES_PER_HALF, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """Hashes of words, remembered while a task runs; a few MB."""

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word)
        if len(self) < MAX_WORDS and len(word) < 40:
            self[word] = code
        return code


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct shingles of a text as 64-bit hashes; A-Z in lower case, words parted by ASCII white space.

    A text of fewer than five words is one shingle, a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE, len(words))
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i : len(codes) - size + 1 + i]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def half_keys(members: np.ndarray) -> np.ndarray:
    """``2 * HALVES`` hashes of ``HASHES_PER_HALF`` minima each; the first half of them is the first collection."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(members), 4096):
        least = np.minimum(least, (members[at : at + 4096, None] * _FACTORS).min(axis=0))
    keys = np.arange(1, 2 * HALVES + 1, dtype=np.uint64)
    for column in least.reshape(2 * HALVES, HASHES_PER_HALF).T:
        keys = (keys ^ column) * _MIX
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row the size of its set, a digest equal for equal sets, and its half keys."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            sets = [shingles(text.as_py(), hashes) for text in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([half_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "halves"])

    return docs.select("doc_id", "text").mapInArrow(sketched, "doc_id long, n_shingles long, digest binary, halves array<long>")


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs (``a`` > ``b``) that connect all members of each table."""
    halves = sets.select("member", F.posexplode("halves").alias("place", "half"))
    repeated = halves.groupBy("half").count().where("count > 1")
    halves = halves.join(repeated, "half", "left_semi")
    first = F.collect_list(F.when(F.col("place") < HALVES, F.col("half")))
    second = F.collect_list(F.when(F.col("place") >= HALVES, F.col("half")))
    both = halves.groupBy("member").agg(first.alias("first"), second.alias("second"))
    tables = both.select("member", "second", F.explode("first").alias("one")).select("member", "one", F.explode("second").alias("two"))
    tables = tables.select("member", F.xxhash64("one", "two").alias("table"))
    smallest = tables.groupBy("table").agg(F.min("member").alias("b"), F.count("*").alias("n")).where("n > 1")
    pairs = tables.join(smallest, "table").where("member > b")
    return pairs.select(F.col("member").alias("a"), "b").distinct()


def connected(pairs: DataFrame) -> DataFrame:
    """``member`` and ``component``, the smallest member it is connected to, for all larger ones in ``pairs`` (``a`` > ``b``).

    Every round hangs each member's larger neighbours on its smallest one, then its smaller ones, until
    nothing changes; the number of rounds grows with the logarithm of the size.
    """
    pairs, before = stored(pairs, "pairs"), None
    while (state := pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        upper = both.join(least, "a").where("b > a")
        upper = upper.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("least"))
        lower = upper.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = stored(lower.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "pairs")
    return pairs.select(F.col("a").alias("member"), F.col("b").alias("component"))


def linked_groups(sets: list[np.ndarray], threshold: int = THRESHOLD) -> np.ndarray:
    """For each set the place of the first one it is connected to by links."""
    sizes = np.array([len(s) for s in sets])
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[codes] > 1
    codes, owners = codes[shared], owners[shared]
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    columns = np.cumsum(np.diff(codes, prepend=codes[:1]) > 0)
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, 2048):
        low, high = np.searchsorted(columns, [at, at + 2048])
        has = np.zeros((len(sets), min(2048, int(columns[high - 1]) - at + 1)), dtype=np.float32)
        has[owners[low:high], columns[low:high] - at] = 1
        common += has @ has.T
    linked = 100 * common >= threshold * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    groups = np.arange(len(sets))
    while True:
        least = np.where(linked, groups[None, :], len(sets)).min(axis=1)
        least = least[least]
        if (least == groups).all():
            return groups
        groups = least


def _compared(texts: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """Each row's ``doc_id`` as ``a`` and the smallest id it is linked to among rows of equal ``keys`` as ``b``."""
    rows = texts.repartition(tasks, *keys).sortWithinPartitions(*keys, "doc_id").select(*keys, "doc_id", "text")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        each = (row for batch in small_batches(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, group in groupby(each, key=lambda row: row[:-2]):
            ids, sets = zip(*((row[-2], shingles(row[-1], hashes)) for row in group))
            firsts = np.array(ids)[linked_groups(list(sets))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(firsts, pa.int64())], names=["a", "b"])

    return rows.mapInArrow(linked, "a long, b long")


def _links(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Pairs that connect what is linked inside each cluster, from the members' full sets.

    A cluster of up to ``CHUNK`` texts is compared at once.  A larger one is dealt over chunks; of each
    group found in a chunk one text goes on to the next round, so a large group of near copies soon is
    one.  What then is still apart is compared in full (``_across``).
    """
    tasks = partitions(docs.sparkSession)
    # only texts that may be members move; the same join at every size
    texts = with_possible(docs.select("doc_id", "text"), "doc_id", clusters).where("_possible").drop("_possible")
    texts = stored(texts.join(clusters.hint("merge"), "doc_id"), "cluster-texts")
    live, found, large = texts, [], None
    while True:
        sizes = live.groupBy("cluster").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
        chunk = F.pmod(F.xxhash64("doc_id", F.lit(len(found))), F.col("chunks")).cast("int")
        dealt = live.join(sizes, "cluster").withColumn("chunk", chunk)
        found.append(stored(_compared(dealt, ["cluster", "chunk"], tasks), "compared-texts"))
        unfinished = stored(sizes.where("chunks > 1").select("cluster"), "large-clusters")
        large = large or unfinished
        firsts = found[-1].where("a = b").select(F.col("a").alias("doc_id"))
        before, live = live, live.join(unfinished, "cluster", "left_semi").join(firsts, "doc_id", "left_semi")
        live = stored(live, "first-texts")
        # each round leaves a few texts of a group of near copies; texts that are all different stay
        if live.isEmpty() or (len(found) > 1 and 2 * live.count() > before.count()):
            break
    links = reduce(DataFrame.unionByName, found).where("a > b")
    return links if large.isEmpty() else links.unionByName(_across(texts.join(large, "cluster", "left_semi"), links, tasks))


def _across(texts: DataFrame, links: DataFrame, tasks: int) -> DataFrame:
    """Links between texts of a cluster that ``links`` do not connect yet.

    Texts are dealt over buckets: a large group has its own ones, which need not meet each other, small
    groups share theirs.  Each two buckets of a cluster that hold different groups are compared.
    """
    groups = connected(links).select(F.col("member").alias("doc_id"), "component")
    members = texts.select("doc_id", "cluster").join(groups, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id"))
    members = stored(members.select("doc_id", "cluster", "group"), "cluster-groups")
    sizes = members.groupBy("cluster", "group").agg(F.ceil(F.count("*") / CHUNK).alias("own"), F.count("*").alias("n"))
    small = F.sum(F.when(F.col("own") == 1, F.col("n")).otherwise(0))
    shared = sizes.groupBy("cluster").agg(F.ceil(small / CHUNK).alias("shared"), F.count("*").alias("groups")).where("groups > 1")
    sizes = sizes.join(shared, "cluster")
    owner = F.when(F.col("own") > 1, F.col("group"))
    part = F.when(F.col("own") > 1, F.pmod(F.xxhash64("doc_id"), "own")).otherwise(F.pmod(F.xxhash64("group"), "shared"))
    bucket = F.xxhash64("cluster", owner, part).alias("bucket")
    dealt = stored(members.join(sizes, ["cluster", "group"]).select("doc_id", "cluster", owner.alias("owner"), bucket), "buckets")
    one = dealt.select("cluster", "owner", "bucket").distinct()
    other = one.select("cluster", F.col("owner").alias("other_owner"), F.col("bucket").alias("other"))
    meeting = one.join(other, "cluster").where("bucket <= other and (owner is null or other_owner is null or owner != other_owner)")
    meeting = meeting.where("bucket != other or owner is null").select(F.col("bucket").alias("low"), F.col("other").alias("high"))
    both = meeting.select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("bucket"))
    asked = dealt.select("doc_id", "bucket").join(both, "bucket").join(texts.select("doc_id", "text"), "doc_id")
    return _compared(asked, ["low", "high"], tasks).where("a > b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept`` (true for that one).

    Documents without words are linked with nothing.  Texts that share an id count as linked.  A row
    without an id joins the group of an equal text, or is a group of its own with a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(_sketches(docs), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("member"), F.any_value("halves").alias("halves"))
    sets = stored(sets, "shingle-sets")
    clusters = connected(_candidates(sets.where("member is not null")))
    heads = clusters.select(F.col("component").alias("doc_id"), F.col("component").alias("cluster")).distinct()
    clusters = clusters.select(F.col("member").alias("doc_id"), F.col("component").alias("cluster")).unionByName(heads)
    groups = connected(_links(docs, stored(clusters, "clusters")))
    named = sets.select("digest", "member").join(groups, "member", "left")
    named = named.select("digest", F.coalesce("component", "member").alias("_component"))
    rows = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(F.lit(None)).alias("digest"))
    component = F.coalesce("_component", "doc_id")
    return rows.join(named, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
