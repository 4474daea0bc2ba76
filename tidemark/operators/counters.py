"""Whole-history counter increases and scrape gaps, computed per key without hot tasks.

Both need consecutive pairs of one key's rows in time order.  A single window
over a key would put a busy key's whole history in one task, so the work is
split in two levels: pairs inside fixed time buckets (bounded windows), then
the one pair that straddles each bucket boundary, over one summary row per
bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timestamps import MICROS
from tidemark.operators.relational import shuffle_by_key

BUCKET_SECONDS = 86_400


def _bucket(us: Column, bucket_us: int) -> Column:
    return us - F.pmod(us, F.lit(bucket_us))


def reset_delta(cur: Column, prev: Column) -> Column:
    """Increase between two counter readings: the difference, or ``cur`` after a reset."""
    return F.when(prev.isNull(), F.lit(0)).when(cur >= prev, cur - prev).otherwise(cur)


def counter_increase(
    df: DataFrame,
    key: Sequence[str],
    counters: Sequence[str],
    carry: Sequence[str] = (),
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Total increase of each counter per key over its whole history, counting through resets.

    ``df`` has ``key`` columns, ``tsu`` (epoch microseconds, one row per key and
    time) and the counter columns.  ``carry`` columns take their value from the
    latest row.  A key with a single row has increase 0.
    """
    key = list(key)
    b_us = bucket_seconds * MICROS
    rows = df.withColumn("_bucket", _bucket(F.col("tsu"), b_us))
    w = Window.partitionBy(*key, "_bucket").orderBy("tsu")
    inner = rows.select(
        *key, "_bucket", "tsu", *counters, *carry,
        *[reset_delta(F.col(c), F.lag(c).over(w)).alias(f"_d_{c}") for c in counters],
    )
    per_bucket = inner.groupBy(*key, "_bucket").agg(
        *[F.sum(f"_d_{c}").alias(f"_in_{c}") for c in counters],
        *[F.min_by(c, "tsu").alias(f"_first_{c}") for c in counters],
        *[F.max_by(c, "tsu").alias(f"_last_{c}") for c in counters + list(carry)],
    )
    w2 = Window.partitionBy(*key).orderBy("_bucket")
    crossed = per_bucket.select(
        *key, "_bucket", *[f"_last_{c}" for c in carry],
        *[
            (F.col(f"_in_{c}") + reset_delta(F.col(f"_first_{c}"), F.lag(f"_last_{c}").over(w2))).alias(f"_inc_{c}")
            for c in counters
        ],
    )
    return crossed.groupBy(*key).agg(
        *[F.sum(f"_inc_{c}").alias(c) for c in counters],
        *[F.max_by(f"_last_{c}", "_bucket").alias(c) for c in carry],
    )


def scrape_gaps(scrapes: DataFrame, key: str, threshold_seconds: float, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per key: distinct scrape times, consecutive gaps above a threshold and the largest gap.

    ``scrapes`` has ``key`` and ``tsu``; repeated times count once.
    Returns (key, scrapes, gaps, max_gap_s).
    """
    b_us = bucket_seconds * MICROS
    limit_us = threshold_seconds * MICROS
    times = scrapes.select(key, "tsu", _bucket(F.col("tsu"), b_us).alias("_bucket")).distinct()
    w = Window.partitionBy(key, "_bucket").orderBy("tsu")
    gap = F.col("tsu") - F.lag("tsu").over(w)
    per_bucket = times.select(key, "_bucket", "tsu", gap.alias("_gap")).groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_gap") > F.lit(limit_us), 1)).alias("_gaps"),
        F.max("_gap").alias("_max"),
        F.min("tsu").alias("_lo"),
        F.max("tsu").alias("_hi"),
    )
    w2 = Window.partitionBy(key).orderBy("_bucket")
    edge = F.col("_lo") - F.lag("_hi").over(w2)
    per_bucket = per_bucket.withColumn("_edge", edge)
    return per_bucket.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("scrapes"),
        (F.sum("_gaps") + F.count(F.when(F.col("_edge") > F.lit(limit_us), 1))).cast("bigint").alias("gaps"),
        (F.greatest(F.max("_max"), F.max("_edge")).cast("double") / MICROS).alias("max_gap_s"),
    )


def sessions(events: DataFrame, key: str, gap_seconds: float, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per key: events and sessions, a session ending when the next event is more than
    ``gap_seconds`` later.  ``events`` has ``key`` and ``tsu``; equal times are separate events.

    Breaks inside a time bucket come from a bounded window; a bucket's first
    event starts a session when the previous non-empty bucket ended more than
    the gap before it, found over one summary row per bucket.
    """
    b_us = bucket_seconds * MICROS
    limit_us = int(gap_seconds * MICROS)
    rows = events.select(key, "tsu", _bucket(F.col("tsu"), b_us).alias("_bucket"))
    rows = shuffle_by_key(rows, key, "_bucket", counted=events)
    w = Window.partitionBy(key, "_bucket").orderBy("tsu")
    gap = F.col("tsu") - F.lag("tsu").over(w)
    per_bucket = rows.select(key, "_bucket", "tsu", gap.alias("_gap")).groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_gap") > F.lit(limit_us), 1)).alias("_breaks"),
        F.min("tsu").alias("_lo"),
        F.max("tsu").alias("_hi"),
    )
    # where most buckets hold one event, there are nearly as many summary rows as events
    per_bucket = shuffle_by_key(per_bucket, key, counted=events)
    w2 = Window.partitionBy(key).orderBy("_bucket")
    prev_hi = F.lag("_hi").over(w2)
    starts = F.when(prev_hi.isNull() | (F.col("_lo") - prev_hi > F.lit(limit_us)), 1).otherwise(0)
    return per_bucket.select(key, "_n", "_breaks", starts.alias("_start")).groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("events"),
        (F.sum("_breaks") + F.sum("_start")).cast("bigint").alias("sessions"),
    )


def counter_resets(rows: DataFrame, key: Sequence[str], bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every point where a counter fell below its previous reading, per key.

    ``rows`` has the ``key`` columns, ``tsu`` (one row per key and time) and
    ``value``.  Returns the key, ``tsu`` of the lower reading, ``before`` and
    ``after``.  Pairs inside a time bucket come from a bounded window; the
    pair spanning two buckets compares a bucket's first reading with the
    previous non-empty bucket's last, over one summary row per bucket.
    """
    key = list(key)
    b_us = bucket_seconds * MICROS
    rows = rows.withColumn("_bucket", _bucket(F.col("tsu"), b_us))
    w = Window.partitionBy(*key, "_bucket").orderBy("tsu")
    inner = (
        rows.select(*key, "tsu", F.lag("value").over(w).alias("before"), F.col("value").alias("after"))
        .where(F.col("after") < F.col("before"))
    )
    ends = rows.groupBy(*key, "_bucket").agg(
        F.min("tsu").alias("_first_t"), F.min_by("value", "tsu").alias("_first_v"), F.max_by("value", "tsu").alias("_last_v")
    )
    w2 = Window.partitionBy(*key).orderBy("_bucket")
    edges = (
        ends.select(*key, F.col("_first_t").alias("tsu"), F.lag("_last_v").over(w2).alias("before"), F.col("_first_v").alias("after"))
        .where(F.col("after") < F.col("before"))
    )
    return inner.unionByName(edges)


def rollup(rows: DataFrame, key: Sequence[str], bucket_seconds: int = 3600) -> DataFrame:
    """Each series condensed to one row per time bucket: count, range, mean, last value and increase.

    ``rows`` has the ``key`` columns, ``tsu`` and ``value``; copies of a sample count once, null, NaN and
    infinite values not at all.  The increase counts through resets and from the last sample of
    the previous bucket, so a series' increases add up to that of its whole history.
    """
    key = list(key)
    finite = rows.where(F.abs("value") < F.lit(float("inf")))
    finite = finite.select(*key, _bucket(F.col("tsu"), bucket_seconds * MICROS).alias("hour"), "tsu", "value")
    # one shuffle and one sort serve copy removal, the increases and the aggregation
    inside = Window.partitionBy(*key, "hour").orderBy("tsu")
    finite = shuffle_by_key(finite, *key, "hour", counted=rows).withColumn("_same", F.lag("tsu").over(inside).eqNullSafe(F.col("tsu")))
    finite = finite.where(~F.col("_same")).drop("_same")
    before = F.lag("value").over(inside)
    buckets = finite.withColumn("_delta", reset_delta(F.col("value"), before)).groupBy(*key, "hour").agg(
        F.count("*").alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.max_by("value", "tsu").alias("last_value"),
        F.min_by("value", "tsu").alias("_first"),
        F.sum("_delta").alias("_inside"),
    )
    previous = F.lag("last_value").over(Window.partitionBy(*key).orderBy("hour"))
    increase = (F.col("_inside") + reset_delta(F.col("_first"), previous)).cast("double")
    return buckets.withColumn("increase", increase).drop("_first", "_inside")


def runs(
    events: DataFrame, key: Sequence[str], gap_seconds: float, best: Callable[[str], Column], bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Events joined to runs: an event at most ``gap_seconds`` after the one before continues its run.

    ``events`` has the ``key`` columns, ``tsu`` and ``value``.  Returns per run the key, ``first`` and
    ``last`` (epoch microseconds), ``events`` and ``value``, the least or greatest one (``best`` is
    ``F.min`` or ``F.max``).  Runs are found inside time buckets; over their summary rows, those that a
    bucket's end cut are joined again.
    """
    key, gap = list(key), F.lit(int(gap_seconds * MICROS))

    def numbered(rows: DataFrame, window, start: str, before: Column) -> DataFrame:
        starts = F.when(before.isNull() | (F.col(start) - before > gap), 1).otherwise(0)
        return rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(window))

    inside = Window.partitionBy(*key, "_bucket").orderBy("tsu")
    rows = events.withColumn("_bucket", _bucket(F.col("tsu"), bucket_seconds * MICROS))
    parts = numbered(rows, inside, "tsu", F.lag("tsu").over(inside)).groupBy(*key, "_bucket", "_run").agg(
        F.min("tsu").alias("first"), F.max("tsu").alias("last"), F.count("*").alias("events"), best("value").alias("value")
    )
    across = Window.partitionBy(*key).orderBy("first")
    whole = numbered(parts.drop("_run"), across, "first", F.lag("last").over(across)).groupBy(*key, "_run")
    return whole.agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), best("value").alias("value")
    ).drop("_run")
