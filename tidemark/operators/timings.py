"""Summaries of a benchmark timing log (one row per timed run)."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_KEY = ["session_id", "test", "system", "run"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per (session_id, test, system, run): copies of a run count once."""
    return runs.dropDuplicates(RUN_KEY)


def mean_timings(runs: DataFrame) -> DataFrame:
    """Per (test, system): runs with a time, and their mean (NULL if every run failed)."""
    return distinct_runs(runs).groupBy("test", "system").agg(
        F.count("execution_time_ms").cast("bigint").alias("runs"),
        F.avg("execution_time_ms").alias("mean_ms"),
    )


def compare_timings(runs: DataFrame, a: str = "mongodb", b: str = "postgres") -> DataFrame:
    """Per test: both systems' means, the ratio a / b and the faster system (ties go to ``a``).

    The ratio is 0.0 when b's mean is not positive and NULL when either mean is
    missing.  A conditional aggregate stands in for a pivot, so there is one
    shuffle by test.
    """
    t = F.col("execution_time_ms")
    means = distinct_runs(runs).groupBy("test").agg(
        F.avg(F.when(F.col("system") == a, t)).alias(f"{a}_ms"),
        F.avg(F.when(F.col("system") == b, t)).alias(f"{b}_ms"),
    )
    ma, mb = F.col(f"{a}_ms"), F.col(f"{b}_ms")
    both = ma.isNotNull() & mb.isNotNull()
    ratio = F.when(both, F.when(mb > 0, ma / mb).otherwise(F.lit(0.0)))
    winner = F.when(both, F.when(ma <= mb, F.lit(a)).otherwise(F.lit(b)))
    return means.select("test", ma, mb, ratio.alias("ratio"), winner.alias("winner"))


def timing_quantiles(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (test, system): exact run count and approximate 50th, 95th and 99th percentiles.

    ``percentile_approx`` returns one of the group's own values, with a rank
    error of at most n / accuracy; its sketch merges map-side.
    """
    timed = distinct_runs(runs).where(F.col("execution_time_ms").isNotNull())
    q = F.percentile_approx("execution_time_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        timed.groupBy("test", "system")
        .agg(F.count(F.lit(1)).cast("bigint").alias("runs"), q.alias("_q"))
        .select(
            "test", "system", "runs",
            F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"),
        )
    )


def index_speedup(runs: DataFrame, without: str = "filter_no_index", with_index: str = "filter_with_index") -> DataFrame:
    """Per system: mean time without an index, with one, and their ratio (NULL unless both exist and
    the indexed mean is positive)."""
    t = F.col("execution_time_ms")
    means = distinct_runs(runs).groupBy("system").agg(
        F.avg(F.when(F.col("test") == without, t)).alias("no_index_ms"),
        F.avg(F.when(F.col("test") == with_index, t)).alias("with_index_ms"),
    )
    return means.where(F.col("no_index_ms").isNotNull() | F.col("with_index_ms").isNotNull()).withColumn(
        "speedup", F.when(F.col("with_index_ms") > 0, F.col("no_index_ms") / F.col("with_index_ms"))
    )


DRAWS = 1_000
SESSION_GROUPS = 100_000  # sessions are drawn one by one up to about this many, then in groups
# Chance that a session is drawn at most 0, 1, 2, ... times when as many are drawn as there are
_AT_MOST = [math.exp(-1) * sum(1 / math.factorial(k) for k in range(n + 1)) for n in range(9)]


def timing_ratio_intervals(runs: DataFrame, a: str = "mongodb", b: str = "postgres", draws: int = DRAWS) -> DataFrame:
    """Per test the ratio of both systems' mean times with its 95% interval over random draws of the sessions.

    A Poisson bootstrap: each draw takes every session a random number of times, one on average, which follows
    from a hash of session and draw, so all draws come from one aggregation and a rerun gives the same interval.
    ``faster`` names a system only if the interval excludes 1.  ``different_answers`` counts the runs for which both
    systems returned rows, but not equally many.
    """
    runs, time = distinct_runs(runs), F.col("execution_time_ms")
    of_a, of_b = F.col("system") == a, F.col("system") == b
    group = F.pmod(F.xxhash64("session_id"), F.lit(SESSION_GROUPS)).alias("group")
    sums = [f(F.when(of, time)).alias(f"{f.__name__}_{name}") for name, of in (("a", of_a), ("b", of_b)) for f in (F.sum, F.count)]
    sessions = runs.where(time.isNotNull() & (of_a | of_b)).groupBy("test", group).agg(*sums)
    drawn = sessions.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
    chance = F.shiftrightunsigned(F.xxhash64("test", "group", "draw"), 11) / float(1 << 53)
    drawn = drawn.withColumn("times", reduce(Column.__add__, [(chance > limit).cast("int") for limit in _AT_MOST]))
    total = {c: F.sum(F.col("times") * F.col(c)) for c in ("sum_a", "count_a", "sum_b", "count_b")}
    mean_a, mean_b = (F.try_divide(total[f"sum_{s}"], total[f"count_{s}"]) for s in "ab")
    ratios = drawn.groupBy("test", "draw").agg(F.when(mean_b > 0, mean_a / mean_b).alias("drawn"))
    limits = ratios.groupBy("test").agg(F.percentile("drawn", F.array(F.lit(0.025), F.lit(0.975))).alias("limits"))
    limits = limits.select("test", F.get("limits", F.lit(0)).alias("low"), F.get("limits", F.lit(1)).alias("high"))

    counted = runs.where(time.isNotNull()).select("test", "session_id").distinct().groupBy("test").agg(F.count("*").alias("sessions"))
    rows = "rows_returned"
    answers = runs.groupBy("test", "session_id", "run").agg(F.max(F.when(of_a, F.col(rows))).alias("a"), F.max(F.when(of_b, F.col(rows))).alias("b"))
    answers = answers.groupBy("test").agg(F.count(F.when(F.col("a") != F.col("b"), 1)).alias("different_answers"))
    means = compare_timings(runs, a, b).where((F.col(f"{a}_ms") > 0) & (F.col(f"{b}_ms") > 0)).select("test", "ratio")
    faster = F.when(F.col("high") < 1, a).when(F.col("low") > 1, b).otherwise("unclear")
    found = means.join(limits, "test").join(counted, "test").join(answers, "test")
    return found.select("test", "ratio", "low", "high", faster.alias("faster"), "sessions", "different_answers")
