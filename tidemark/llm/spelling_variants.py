"""Words of a corpus that differ from another one by a single letter, and the more usual form of each.

Words are looked up by pairs of trie nodes.  Reading a word from the front walks down a
trie of beginnings, reading it from the back one of endings; each node has a number that
follows from its parent's number and the letter, so all tasks number nodes alike.  A word
gives a pair (beginning, ending) for every place at which it can be cut, and one for every
letter it can skip.  Two words that skip a letter to the same pair differ in that letter;
a word that skips a letter to the pair at which another is cut has one letter more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import partitions, small_batches, stored
from tidemark.sources.tables import read_table

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 7
MIN_COUNT = 2
USUAL = 10  # a form is at least so many times as frequent as its variant
COUNTED = 100_000  # different words a task counts before it passes them on
WORDS_PER_TASK = 50_000  # of which one task compares the pairs, about a million

CUT, SKIP, SKIP_FIRST = 0, 1, 2
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n`` for runs of letters of at least ``min_letters``, with A-Z (no other letters) in lower case."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> pa.RecordBatch:
            long = {word: n for word, n in counts.items() if len(word) >= min_letters}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], names=["word", "n"])

        counts: Counter[str] = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0):
                counts.update(LETTERS.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) > COUNTED:
                yield passed_on()
        yield passed_on()

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _nodes(letters: np.ndarray) -> np.ndarray:
    """Numbers of the trie nodes that words (one a row, all of one length) pass, the root first."""
    nodes = np.zeros((letters.shape[0], letters.shape[1] + 1), dtype=np.uint64)
    for at in range(letters.shape[1]):
        mixed = (nodes[:, at] ^ letters[:, at]) * _FACTOR
        nodes[:, at + 1] = (mixed ^ (mixed >> np.uint64(32))) * _FACTOR + np.uint64(1)
    return nodes


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of ``words``, all of one length: beginning, ending, kind, and the word's place in the list.

    Of several equal letters in a row, skipping the first is a ``SKIP_FIRST`` and any other a ``SKIP``,
    as they leave the same word.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.uint64).reshape(len(words), -1)
    size = letters.shape[1]
    start, end = _nodes(letters), _nodes(letters[:, ::-1])[:, ::-1]  # end[:, i]: the ending from letter i on
    again = np.zeros(letters.shape, dtype=bool)
    again[:, 1:] = letters[:, 1:] == letters[:, :-1]
    kind = np.concatenate([np.full((len(words), size + 1), CUT), np.where(again, SKIP, SKIP_FIRST)], axis=1)
    begins, ends = np.concatenate([start, start[:, :-1]], axis=1), np.concatenate([end, end[:, 1:]], axis=1)
    return begins.ravel().view(np.int64), ends.ravel().view(np.int64), kind.ravel(), np.repeat(np.arange(len(words)), 2 * size + 1)


def _dictionary(words: DataFrame) -> DataFrame:
    """All pairs of all words: ``beginning``, ``ending``, ``kind`` and the word's ``rank``."""

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2_000):
            ranks, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            sizes = np.array(list(map(len, texts)))
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                beginning, ending, kind, place = node_pairs([texts[i] for i in same])
                columns = [pa.array(beginning), pa.array(ending), pa.array(kind, pa.int8()), pa.array(ranks[same][place])]
                yield pa.RecordBatch.from_arrays(columns, names=["beginning", "ending", "kind", "rank"])

    return words.select("rank", "word").mapInArrow(paired, "beginning long, ending long, kind byte, rank long")


def meetings(beginning: np.ndarray, ending: np.ndarray, kind: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What words find at the pairs they share: their ranks, the number of near words there, and the smallest rank of those.

    Those who skip a letter to one pair number no more than the alphabet's letters, and one word at most
    is cut there.  Every two neighbours meet at exactly one pair that counts.
    """
    mixed = (beginning.view(np.uint64) * _FACTOR) ^ ending.view(np.uint64)
    ordered = np.sort(mixed)
    shared = np.flatnonzero(np.isin(mixed, ordered[1:][ordered[1:] == ordered[:-1]]))
    if not len(shared):
        return rank[:0], rank[:0], rank[:0]
    shared = shared[np.lexsort((rank[shared], kind[shared] == CUT, ending[shared], beginning[shared]))]
    beginning, ending, kind, rank = beginning[shared], ending[shared], kind[shared], rank[shared]
    start = np.flatnonzero(np.r_[True, (np.diff(beginning) != 0) | (np.diff(ending) != 0)])
    last = np.r_[start[1:], len(rank)] - 1
    pair = np.repeat(np.arange(len(start)), last - start + 1)
    none = np.iinfo(np.int64).max
    skips, counts = np.add.reduceat(kind != CUT, start, dtype=np.int64), kind == SKIP_FIRST
    whole = np.where(kind[last] == CUT, rank[last], none)[pair]
    # the most frequent of the others who skip a letter to the pair
    other = np.where(np.arange(len(rank)) == start[pair], rank[np.minimum(start + 1, last)][pair], rank[start][pair])
    other = np.where(skips[pair] > 1, other, none)
    best = np.where(counts, np.minimum(other, whole), other)
    n = skips[pair] - 1 + (counts & (whole != none))
    cut = kind == CUT
    n[cut] = np.add.reduceat(counts, start, dtype=np.int64)[pair[cut]]
    best[cut] = np.minimum.reduceat(np.where(counts, rank, none), start)[pair[cut]]
    return rank[n > 0], n[n > 0], best[n > 0]


def _neighbours(pairs: DataFrame, tasks: int) -> DataFrame:
    """Per ``rank`` its number of near words ``n_near`` and the smallest rank among them, ``best``."""

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*([column.to_numpy() for column in batch.columns] for batch in batches))]
        if columns:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in meetings(*columns)], names=["rank", "n", "best"])

    dealt = pairs.repartition(tasks, "beginning", "ending").mapInArrow(met, "rank long, n long, best long")
    return dealt.groupBy("rank").agg(F.sum("n").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``rank`` and ``root``, the last of its forms, for every pair of ``rank`` and ``form``.

    A form is ten times as frequent as its variant, so chains are short; each round doubles the steps taken.
    """
    rows = stored(forms.select("rank", F.col("form").alias("root")), "forms")
    while True:
        further = rows.select(F.col("rank").alias("root"), F.col("root").alias("next"))
        rows = stored(rows.join(further, "root", "left").select("rank", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if rows.where("moved").isEmpty():
            return rows.select("rank", "root")
        rows = rows.select("rank", "root")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, usual: int = USUAL) -> DataFrame:
    """Frequent enough words with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Near words differ by exactly one inserted, deleted or replaced letter.  A word's form is its most
    frequent near word (of equally frequent ones the first in code point order), if that is at least
    ``usual`` times as frequent; its root is the last form reached from it, or the word itself.  Only
    texts count: null texts hold no words, and ids may be null or repeated.
    """
    counts = word_counts(docs, min_letters).where(F.col("n") >= min_count)
    # ranks ascend from the most frequent word on, so the least of several ranks is the most frequent word's
    ordered = counts.repartitionByRange(F.desc("n"), F.asc("word")).sortWithinPartitions(F.desc("n"), F.asc("word"))
    words = stored(ordered.withColumn("rank", F.monotonically_increasing_id()), "ranked-words")
    near = _neighbours(_dictionary(words), max(partitions(docs.sparkSession), words.count() // WORDS_PER_TASK))
    form = words.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    rows = words.join(near, "rank", "left").join(form, "best", "left")
    usual_form = F.col("form_n") >= usual * F.col("n")
    rows = stored(rows.select("rank", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(usual_form, F.col(c)).alias(c) for c in ("best", "form", "form_n"))), "word-forms")
    roots = _roots(rows.where("best is not null").select("rank", F.col("best").alias("form")))
    root = words.select(F.col("rank").alias("root"), F.col("word").alias("root_word"))
    roots = roots.join(root, "root").select("rank", "root_word")
    return rows.join(roots, "rank", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants in all documents."""
    return spelling_variants(read_table(spark, tables_dir, "documents"))
