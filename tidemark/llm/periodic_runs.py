"""Find and collapse stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words with a smallest period ``q`` (words ``q``
apart are equal) that holds at least ``MIN_REPEATS`` periods and ``MIN_WORDS``
words and that no neighbouring word extends.

Every run contains a Lyndon word of its period's length: one that is smaller than all
its own suffixes, under the words' order or under its reverse.  The first phase of
Baier's suffix sorting groups the positions of a text by the longest Lyndon word that
starts there, without sorting the suffixes; done under both orders it names all roots.
Each root is then extended to both sides as far as words one period apart agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import small_batches
from tidemark.sources.tables import read_table

MIN_WORDS = 24
MIN_REPEATS = 3
# A run's first 16 words are repeated one period later, as it has at least 24 words and three periods.
_GRAM = MIN_WORDS - MIN_WORDS // MIN_REPEATS
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(codes: list[int]) -> np.ndarray:
    """For each position the length of the longest Lyndon word that starts there.

    Positions start out grouped by their word.  From the highest group down, every position of the
    group lengthens the word of the nearest unfinished position before it; positions of one group
    that are lengthened equally often move into a new group just above their old one.
    """
    letters = {code: at for at, code in enumerate(sorted(set(codes)))}
    group = [letters[code] for code in codes]
    members: list[list[int]] = [[] for _ in letters]
    for at, own in enumerate(group):
        members[own].append(at)
    length = [1] * len(letters)
    below, above = list(range(-1, len(letters) - 1)), list(range(1, len(letters) + 1))
    # for a finished position one before it that may be unfinished; for others the position itself
    unfinished = list(range(len(codes)))
    current = len(letters) - 1
    while current >= 0:
        here = [at for at in members[current] if group[at] == current]
        for at in here:
            unfinished[at] = at - 1
        times: dict[int, int] = {}
        for at in here:
            found = at - 1
            while found >= 0 and unfinished[found] != found:
                found = unfinished[found]
            while at > found and at >= 0:  # later searches jump over what this one has passed
                unfinished[at], at = found, unfinished[at]
            if found >= 0:
                times[found] = times.get(found, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for at, n in times.items():
            moved.setdefault((n, group[at]), []).append(at)
        for n, old in sorted(moved, reverse=True):
            new, higher = len(members), above[old]
            members.append(moved[n, old])
            length.append(length[old] + n * length[current])
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher < new:
                below[higher] = new
            for at in members[new]:
                group[at] = new
        current = below[current]
    return np.array(length, dtype=np.int64)[group]


class _Agreement:
    """How far a text agrees with itself from two places on: blocks of 1, 2, 4, ... words have equal numbers only if equal."""

    def __init__(self, codes: np.ndarray):
        self.names, size = [codes], 1
        while 2 * size <= len(codes):
            last = self.names[-1]
            pairs = last[:-size] * (int(last.max()) + 1) + last[size:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))
            size *= 2

    def after(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Number of equal words from ``low`` and ``high`` (> ``low``) on."""
        return self._steps(low, high, 1)

    def before(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Number of equal words that end just before ``low`` and ``high``."""
        return self._steps(low, high, -1)

    def _steps(self, low: np.ndarray, high: np.ndarray, way: int) -> np.ndarray:
        n = np.zeros(len(low), dtype=np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names, size = self.names[level], 1 << level
            a, b = (low + n, high + n) if way > 0 else (low - n - size, high - n - size)
            inside = np.flatnonzero((a >= 0) & (b < len(names)))
            n[inside[names[a[inside]] == names[b[inside]]]] += size
        return n


def _stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """Parts of a text, from and to, outside which no run can lie: where groups of 16 words are repeated close by."""
    pending, found = [(0, len(codes))], []
    while pending:
        start, end = pending.pop()
        if end - start < MIN_WORDS:
            continue
        grams, size = codes[start:end], 1
        while size < _GRAM:
            grams = (grams[:-size] * _FACTOR) ^ (grams[:-size] >> np.uint64(31)) ^ grams[size:]
            size *= 2
        ordered = np.sort(grams)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(repeated):
            continue
        at = np.flatnonzero(np.isin(grams, repeated))
        borders = np.flatnonzero(np.diff(at) > MIN_WORDS // MIN_REPEATS)
        parts = list(zip(at[np.r_[0, borders + 1]] + start, at[np.r_[borders, -1]] + start + _GRAM))
        (found if parts == [(start, end)] else pending).extend(parts)
    return [(int(start), int(end)) for start, end in found]


def word_runs(words: list[bytes]) -> np.ndarray:
    """All runs as rows of start (from 0), length and period, in this order sorted."""
    runs = set()
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    for start, end in _stretches(hashes):
        known: dict[bytes, int] = {}
        codes = [known.setdefault(word, len(known)) for word in words[start:end]]
        places, agreement = np.arange(end - start), _Agreement(np.array(codes, dtype=np.int64))
        for ordered in (codes, [-code for code in codes]):
            period = lyndon_lengths(ordered)
            # of three periods or more, the second and the third start with the same root
            roots = places[places + np.maximum(2, MIN_REPEATS - 1) * period <= end - start]
            roots = roots[period[roots + period[roots]] == period[roots]]
            period = period[roots]
            before = agreement.before(roots, roots + period)
            length = before + period + agreement.after(roots, roots + period)
            full = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
            runs.update(zip((roots - before + start)[full].tolist(), length[full].tolist(), period[full].tolist()))
    return np.array(sorted(runs, key=lambda run: (run[0], run[2])), dtype=np.int64).reshape(-1, 3)


def kept_words(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run repeats: of each run only the first period stays."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[at] for at in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's ``runs`` (by start, then period) and its text with every run ``collapsed`` to one period.

    Words are parted by ASCII white space and joined by one space in ``collapsed``.  A null or blank
    text has no runs and collapses to the empty text.  Rows are handled one by one, so repeated and
    null ids stay as they are.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            every, collapsed = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                runs = word_runs(words)
                every.append([{"start": start, "length": length, "period": period} for start, length, period in runs.tolist()])
                collapsed.append(b" ".join(kept_words(words, runs)).decode())
            runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(every, runs_type), pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed"]
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(found, f"doc_id long, runs {RUNS_TYPE}, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, of equal ones the first; null without runs."""

    def better(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.reduce(runs, F.get(runs, F.lit(0)), better)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    listed = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = F.col("best")
    return periodic_runs(docs).withColumn("best", most_repeated(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(listed, ""), "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs of every document."""
    return run_report(read_table(spark, tables_dir, "documents"))
