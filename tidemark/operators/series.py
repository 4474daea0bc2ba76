"""Labelled time series: landing samples, counter rates, as-of reads, series arithmetic.

A sample is (metric, labels, ts, value); a series is (metric, labels), with
``labels`` in the sorted text form of ``tidemark.functions.labels``.  Steps
are multiples of ``step`` seconds since the epoch.  All time arithmetic is on
epoch microseconds (BIGINT), exact and independent of the session time zone.

Partitioning.  Per-series work (previous and next sample, the samples inside a
trailing window) runs in partitions keyed by (metric, labels, bucket), where a
bucket is a fixed span of time (two hours by default).  Bucket ``k`` answers
the steps inside it; the samples of the previous bucket that are close enough
to its start to fall into one of its windows are copied into it as context.
So one series, however many samples it has, is spread over one task per
bucket, every per-series window is bounded by the bucket span, and a whole
rate or as-of evaluation is a single shuffle.  The copied context is
``lookback / bucket`` of the data (about 4% for five-minute windows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import labels as LB
from tidemark.functions.timestamps import MICROS
from tidemark.operators.relational import broadcast_if_small, shuffle_by_key

STEP_SECONDS = 15  # the scrape interval, and the default evaluation step
LOOKBACK_SECONDS = 300  # how far back a gauge read as-of may look
BUCKET_SECONDS = 7200  # span of time handled by one per-series task
SERIES = ["metric", "labels"]
MAX_BROADCAST_TARGETS = 100_000
# Steps later than the first time (None: all) and up to the second, in epoch microseconds.
StepRange = tuple[int | None, int]

SAMPLE_KEY = ["target", "metric", "labels", "ts"]
STATEMENT_KEY = ["ts", "target", "queryid", "dbid"]

# Counters exported from the statement-statistics view: metric name suffix and
# the snapshot column it reads.
STATEMENT_COUNTERS = [
    ("calls", "calls"),
    ("total_time", "total_time"),
    ("rows", "rows"),
    ("shared_blks_hit", "shared_blks_hit"),
    ("shared_blks_read", "shared_blks_read"),
]
STATEMENT_PREFIX = "pg_stat_statements_"


# ---------------------------------------------------------------------------
# Landing samples
# ---------------------------------------------------------------------------

def dedupe_samples(raw: DataFrame) -> DataFrame:
    """One row per (target, metric, labels, ts); landed copies collapse."""
    return raw.dropDuplicates(SAMPLE_KEY)


def ingest_samples(raw: DataFrame, targets: DataFrame, dedupe: bool = True) -> DataFrame:
    """Samples of the listed targets with ``job`` and ``instance`` labels added.

    ``instance`` is the target text and ``job`` the target's job; both replace
    labels of the same name.  Samples of unlisted targets are dropped and
    copies collapse to one row per (metric, labels, ts).  The target list
    (one row per scrape endpoint) is broadcast after a row-count check of at
    most ``MAX_BROADCAST_TARGETS``; a longer list is shuffle-joined.
    """
    t = broadcast_if_small(
        targets.select(F.col("target").alias("_target"), F.col("job").alias("_job")), MAX_BROADCAST_TARGETS
    )
    joined = raw.join(t, raw.target == t._target, "inner")
    labelled = joined.select(
        "metric",
        LB.render(LB.with_labels(LB.parse(F.col("labels")), job=F.col("_job"), instance=F.col("target"))).alias("labels"),
        "ts",
        "value",
    )
    return labelled.dropDuplicates(["metric", "labels", "ts"]) if dedupe else labelled


def statement_metrics(snapshots: DataFrame, job: str = "postgres", dedupe: bool = True) -> DataFrame:
    """Statement-statistics snapshots to five counter series per statement.

    Labels: ``queryid`` and ``dbid`` as decimal text, ``query_text`` the query
    unchanged, ``job`` and ``instance`` (the target).  ``df.unpivot`` turns
    each snapshot row into five samples without a shuffle; copies are removed
    first on the snapshot key.
    """
    # rows equal on the snapshot key are identical copies, so a plain distinct
    # removes them (a hash aggregate on the columns, no per-row buffers)
    snaps = shuffle_by_key(snapshots, *STATEMENT_KEY).distinct() if dedupe else snapshots
    labels = LB.from_columns(
        dbid=F.col("dbid").cast("string"),
        instance=F.col("target"),
        job=F.lit(job),
        query_text=F.col("query"),
        queryid=F.col("queryid").cast("string"),
    )
    wide = snaps.select(
        "ts",
        labels.alias("labels"),
        *[F.col(col).cast("double").alias(STATEMENT_PREFIX + suffix) for suffix, col in STATEMENT_COUNTERS],
    )
    return wide.unpivot(
        ["ts", "labels"], [STATEMENT_PREFIX + s for s, _ in STATEMENT_COUNTERS], "metric", "value"
    ).select("metric", "labels", "ts", "value")


def select_series(samples: DataFrame, metric: str | Sequence[str], **labels: str) -> DataFrame:
    """Samples of one metric (or several) whose labels hold every given name=value."""
    metrics = [metric] if isinstance(metric, str) else list(metric)
    out = samples.where(F.col("metric").isin(metrics))
    for name, value in labels.items():
        out = out.where(LB.label(F.col("labels"), name) == F.lit(value))
    return out


# ---------------------------------------------------------------------------
# Per-series partitions
# ---------------------------------------------------------------------------

def _floor_to(us: Column, unit: int) -> Column:
    return us - F.pmod(us, F.lit(unit))


def _ceil_to(us: Column, unit: int) -> Column:
    r = F.pmod(us, F.lit(unit))
    return F.when(r == 0, us).otherwise(us - r + F.lit(unit))


def _steps_between(lo: Column, hi: Column, step_us: int) -> Column:
    """Multiples of ``step_us`` in [lo, hi], as an array (empty when none)."""
    first, last = _ceil_to(lo, step_us), _floor_to(hi, step_us)
    return F.when(first <= last, F.sequence(first, last, F.lit(step_us))).otherwise(F.array().cast("array<bigint>"))


def _bucketed(samples: DataFrame, lookback_us: int, bucket_us: int) -> DataFrame:
    """Each sample in its own bucket, plus a context copy in every later bucket whose
    start lies within ``lookback_us`` after it (one copy when the bucket is at
    least as long as the lookback)."""
    own = _floor_to(F.col("tsu"), bucket_us)
    last = _floor_to(F.col("tsu") + F.lit(lookback_us - 1), bucket_us)
    return samples.withColumn("bucket", F.explode(F.sequence(own, last, F.lit(bucket_us))))


def _metric_last_sample(samples: DataFrame) -> DataFrame:
    """Latest sample time per metric: steps never go past it.  One row per metric."""
    return samples.groupBy("metric").agg(F.max("tsu").alias("_upto"))


def _prepare(
    samples: DataFrame,
    lookback_us: int,
    bucket_us: int,
    bounds_from: DataFrame | None = None,
    steps: StepRange | None = None,
) -> DataFrame:
    """Samples with ``tsu``, placed in their buckets (plus context copies), with the first and last time to answer.

    Without ``steps`` the last time is that of the metric's latest sample.

    Landed copies of a sample are removed here, inside the (series, bucket)
    partitioning the per-series window needs anyway, so deduplication costs
    no shuffle of its own.
    """
    s = samples.select(*SERIES, F.unix_micros("ts").alias("tsu"), "value")
    counted = samples if bounds_from is None else bounds_from
    placed = shuffle_by_key(_bucketed(s, lookback_us, bucket_us), *SERIES, "bucket", counted=counted)
    # of copies the last one stays, which has the greatest value; the sort also serves the windows that follow
    following = F.lead("tsu").over(Window.partitionBy(*SERIES, "bucket").orderBy("tsu", "value"))
    placed = placed.withColumn("_copy", following.eqNullSafe(F.col("tsu"))).where(~F.col("_copy")).drop("_copy")
    if steps is not None:
        after, upto = steps
        first = F.col("bucket") if after is None else F.greatest("bucket", F.lit(after + 1))
        return placed.select("*", first.alias("_from"), F.lit(upto).cast("long").alias("_upto"))
    src = s if bounds_from is None else bounds_from.select("metric", F.unix_micros("ts").alias("tsu"))
    return placed.withColumn("_from", F.col("bucket")).join(F.broadcast(_metric_last_sample(src)), "metric")


def _series_window() -> Window:
    return Window.partitionBy(*SERIES, "bucket").orderBy("tsu")


def _clamp_steps(lo: Column, hi: Column, bucket_us: int) -> tuple[Column, Column]:
    """Restrict a step interval to the partition's bucket and the times to answer."""
    lo = F.greatest(lo, F.col("_from"))
    hi = F.least(hi, F.col("bucket") + F.lit(bucket_us - 1), F.col("_upto"))
    return lo, hi


# ---------------------------------------------------------------------------
# As-of reads and counter rates
# ---------------------------------------------------------------------------

def sample_at_steps(
    samples: DataFrame,
    step_seconds: int = STEP_SECONDS,
    lookback_seconds: int = LOOKBACK_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
    steps: StepRange | None = None,
) -> DataFrame:
    """Each series as of every step t: its latest sample in (t - lookback, t].

    A sample is the answer for the steps from its own time up to (not
    including) the next sample or its time plus the lookback, whichever comes
    first; those steps are generated directly, so no per-step search happens.
    Steps run up to the latest sample of each metric, or lie in ``steps``.
    Returns (metric, labels, step, value) with ``step`` a TIMESTAMP.
    """
    step_us, look_us, bucket_us = step_seconds * MICROS, lookback_seconds * MICROS, bucket_seconds * MICROS
    p = _prepare(samples, look_us, bucket_us, steps=steps).withColumn("_next", F.lead("tsu").over(_series_window()))
    reach = F.col("tsu") + F.lit(look_us)
    until = F.least(F.coalesce(F.col("_next"), reach), reach) - F.lit(1)
    lo, hi = _clamp_steps(F.col("tsu"), until, bucket_us)
    return p.select(*SERIES, F.explode(_steps_between(lo, hi, step_us)).alias("t"), "value").select(
        *SERIES, F.timestamp_micros("t").alias("step"), "value"
    )


def counter_rate(
    samples: DataFrame,
    range_seconds: int,
    step_seconds: int = STEP_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
    bounds_from: DataFrame | None = None,
    steps: StepRange | None = None,
) -> DataFrame:
    """Per-second increase of each counter series over the trailing window (t - range, t].

    For a window holding n >= 2 samples: increase sums the differences of
    consecutive samples, taking the later value alone when it is smaller (a
    counter reset); the increase is extrapolated towards the window edges,
    by at most half the mean sample gap on each side, and never below zero
    at the start; the rate is increase divided by the range.

    Each sample is expanded to the at most range/step steps whose window holds
    it, carrying its difference to the previous sample when that one is in the
    window too; one aggregate per (series, step) then gives n, the first and
    last samples and the increase.  The aggregate groups within the existing
    (series, bucket) partitioning, so there is no second shuffle.
    Steps run up to the latest sample of each metric, taken from
    ``bounds_from`` when given (the unfiltered metric when ``samples`` keeps
    only some of its series), or lie in ``steps``.  Returns (metric, labels, step, value).
    """
    if range_seconds % step_seconds:
        raise ValueError("range must be a multiple of step")
    step_us, range_us, bucket_us = step_seconds * MICROS, range_seconds * MICROS, bucket_seconds * MICROS
    p = _prepare(samples, range_us, bucket_us, bounds_from, steps)
    w = _series_window()
    prev_t, prev_v = F.lag("tsu").over(w), F.lag("value").over(w)
    p = p.select(
        *SERIES, "bucket", "tsu", "value", "_from", "_upto",
        prev_t.alias("prev_t"),
        F.when(prev_v.isNull(), F.lit(0.0))
        .when(F.col("value") >= prev_v, F.col("value") - prev_v)
        .otherwise(F.col("value"))
        .alias("delta"),
    )
    lo, hi = _clamp_steps(F.col("tsu"), F.col("tsu") + F.lit(range_us - 1), bucket_us)
    exploded = p.select(
        *SERIES, "bucket", "tsu", "value", "prev_t", "delta", F.explode(_steps_between(lo, hi, step_us)).alias("t")
    )
    in_window = F.col("prev_t") > F.col("t") - F.lit(range_us)
    agg = exploded.groupBy(*SERIES, "bucket", "t").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("tsu").alias("first_tsu"),
        F.min_by("value", "tsu").alias("first_value"),
        F.max("tsu").alias("last_tsu"),
        F.sum(F.when(in_window, F.col("delta")).otherwise(F.lit(0.0))).alias("increase"),
    )
    return agg.where(F.col("n") >= 2).select(
        *SERIES, F.timestamp_micros("t").alias("step"), extrapolated_rate(range_seconds).alias("value")
    )


def extrapolated_rate(range_seconds: int) -> Column:
    """The rate of one window from n, first and last samples, increase and the step t.

    Time differences are taken in exact integer microseconds before they are
    turned into seconds.
    """
    def seconds(us: Column) -> Column:
        return us.cast("double") / F.lit(float(MICROS))

    inc = F.col("increase")
    span = seconds(F.col("last_tsu") - F.col("first_tsu"))
    gap = span / (F.col("n") - 1)
    head = seconds(F.col("first_tsu") - (F.col("t") - F.lit(range_seconds * MICROS)))
    tail = seconds(F.col("t") - F.col("last_tsu"))
    head = F.when(head >= gap * 1.1, gap / 2).otherwise(head)
    tail = F.when(tail >= gap * 1.1, gap / 2).otherwise(tail)
    first_v = F.col("first_value")
    head = F.when((inc > 0) & (first_v >= 0), F.least(head, span * first_v / inc)).otherwise(head)
    return inc * (span + head + tail) / span / F.lit(float(range_seconds))


# ---------------------------------------------------------------------------
# Combining series
# ---------------------------------------------------------------------------

def combine_series(points: DataFrame, left: str, right: str, op: str, by: Sequence[str] = ("labels",)) -> DataFrame:
    """``left op right`` between two metrics' per-step values matched on identical labels.

    A conditional aggregate over both metrics replaces the join: one shuffle by
    (labels, step), and a side missing at a step gives no row.  Division by
    zero gives NULL.
    """
    keys = [*by, "step"]
    pair = points.where(F.col("metric").isin(left, right)).groupBy(*keys).agg(
        F.max(F.when(F.col("metric") == left, F.col("value"))).alias("_l"),
        F.max(F.when(F.col("metric") == right, F.col("value"))).alias("_r"),
        F.count(F.when(F.col("metric") == left, 1)).alias("_nl"),
        F.count(F.when(F.col("metric") == right, 1)).alias("_nr"),
    )
    l, r = F.col("_l"), F.col("_r")
    ops = {"+": l + r, "-": l - r, "*": l * r, "/": F.try_divide(l, r)}
    if op not in ops:
        raise ValueError(f"unsupported operator {op!r}")
    return pair.where((F.col("_nl") > 0) & (F.col("_nr") > 0)).select(*keys, ops[op].alias("value"))


def aggregate_series(points: DataFrame, fn: str = "sum", by: Sequence[str] = ()) -> DataFrame:
    """Sum or mean over series at each step, overall or per tuple of ``by`` labels.

    A missing label counts as empty text; ``labels`` of the result holds only
    the ``by`` labels.  Partial aggregation runs before the shuffle by step.
    """
    agg = {"sum": F.sum, "avg": F.avg}[fn]
    return (
        points.select(LB.project(F.col("labels"), list(by)).alias("labels"), "step", "value")
        .groupBy("labels", "step")
        .agg(agg("value").alias("value"))
    )


def topk_series(points: DataFrame, k: int, key: str = "labels") -> DataFrame:
    """The ``k`` largest values at each step, NaN left out, ties by ``key`` ascending.

    ``row_number() <= k`` lets Spark insert a partial per-step limit before the
    shuffle, so each task sends at most k rows per step.
    """
    rank = F.row_number().over(Window.partitionBy("step").orderBy(F.col("value").desc(), F.col(key).asc()))
    return (
        points.where(~F.isnan("value") & F.col("value").isNotNull())
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )
