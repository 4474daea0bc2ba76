"""Document fingerprints by consistent weighted sampling.

Each word is a term weighted by its count.  For every sample a term draws
gamma, gamma and uniform variates from its own hash and the smallest resulting
value picks a (term, level) pair; two texts pick the same pair with a
probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones (Ioffe, 2010).

Everything is built-in functions: words are counted, then ``samples`` minima
are kept per text in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32


def _uniform(random: Column, shift: int, bits: int) -> Column:
    """A number inside (0, 1) from some bits of a 64-bit hash."""
    part = F.shiftrightunsigned(random, shift).bitwiseAND(F.lit((1 << bits) - 1))
    return (part + F.lit(0.5)) * F.lit(2.0**-bits)


def _sample(term: Column, log_weight: Column, number: int) -> Column:
    """The term's bid for one sample: value in the high bits (smallest wins), identity in the low 32."""
    first = F.xxhash64(term, F.lit(number))
    second = F.xxhash64(first)
    r = -F.log(_uniform(first, 0, 31) * _uniform(first, 31, 31))  # Gamma(2, 1)
    c = -F.log(_uniform(second, 0, 24) * _uniform(second, 24, 24))  # Gamma(2, 1)
    beta = _uniform(second, 48, 16)
    level = F.floor(log_weight / r + beta)
    value = F.log(c) - r * (level - beta + F.lit(1.0))
    rank = F.greatest(F.lit(0.0), F.least(F.lit(127.0), value + F.lit(100.0))) * F.lit(2.0**24)
    identity = F.hash(first, level).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(rank.cast("long"), 32).bitwiseOR(identity)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """One row per distinct ``keys`` with ``fingerprint``, an array of ``samples`` 32-bit picks.

    Rows that share their keys (nulls are equal) count as one text.  A null, empty or blank text has
    the fingerprint of no words, the same for all of them.  If ``texts`` is already partitioned by some
    of the keys, nothing is shuffled.
    """
    visible = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    word = F.explode(F.split(visible, "\\s+"))
    terms = texts.select(*keys, word.alias("_word")).select(*keys, F.xxhash64("_word").alias("_term"))
    weighted = terms.groupBy(*keys, "_term").agg(F.log(F.count(F.lit(1)).cast("double")).alias("_log_weight"))
    picks = [F.min(_sample(F.col("_term"), F.col("_log_weight"), k)).alias(f"_pick{k}") for k in range(samples)]
    picked = weighted.groupBy(*keys).agg(*picks)
    identities = [F.col(f"_pick{k}").bitwiseAND(F.lit(0xFFFFFFFF)) for k in range(samples)]
    return picked.select(*keys, F.array(*identities).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two fingerprints: the share of equal picks, 0 to 1."""
    equal = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(equal, F.lit(0), lambda total, x: total + x) / F.size(a)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as lowercase hex, eight digits a pick."""
    return F.concat_ws("", F.transform(fingerprint, lambda pick: F.lpad(F.lower(F.hex(pick)), 8, "0")))
