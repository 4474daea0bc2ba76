"""Estimates with a stated error: students reached in a period, and intervals of timing ratios."""

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemark.operators import load, reach, timings
from tidemark.plans import course_insights

PERIOD_START = {"week": lambda d: d - dt.timedelta(d.weekday()), "month": lambda d: d.replace(day=1), "quarter": lambda d: d.replace(month=d.month - (d.month - 1) % 3, day=1), "year": lambda d: d.replace(month=1, day=1)}


def test_course_reach_is_close_to_exact_counts(spark, sf001, scratch):
    exact = {}
    for row in pq.read_table(os.path.join(sf001, "connection_logs.parquet")).to_pylist():
        if row["date_log"]:
            for period, start in PERIOD_START.items():
                exact.setdefault((row["id_cours_fk"], period, start(row["date_log"].date())), set()).add(row["id_etu_fk"])
    found = {(r.id_cours_fk, r.period, r.start): r.approx_students for r in course_insights.course_reach_by_period(spark, sf001, scratch).collect()}
    assert set(found) == set(exact)
    off = [abs(found[k] - len(s)) / max(1, 0.05 * len(s)) for k, s in exact.items()]
    assert np.mean([o <= 1 for o in off]) >= 0.95 and max(off) <= 2


def test_reach_of_any_range_with_later_logs(spark, scratch):
    logs = spark.range(3000).selectExpr("id % 2 as id_cours_fk", "id div 3 as id_etu_fk", "timestamp_ntz'2025-01-01' + make_dt_interval(cast(id % 30 as int)) as date_log")
    reach.add_reach(logs.where("id_etu_fk < 500"), scratch + "/days")
    for _ in range(2):  # later rows of the same days; adding them twice changes nothing
        reach.add_reach(logs.where("id_etu_fk >= 500"), scratch + "/days")
    first, last = dt.date(2025, 1, 5), dt.date(2025, 1, 14)
    exact = logs.where(F.to_date("date_log").between(F.lit(first), F.lit(last))).groupBy("id_cours_fk").agg(F.count_distinct("id_etu_fk").alias("n"))
    exact = {r.id_cours_fk: r.n for r in exact.collect()}
    found = {r.id_cours_fk: r.approx_students for r in reach.reach_between(spark, scratch + "/days", first, last).collect()}
    assert set(found) == set(exact) and all(abs(found[c] - n) <= 0.05 * n for c, n in exact.items())


def test_timing_intervals_match_drawn_sessions(spark):
    # made-up timings: the first test is clearly faster in one store, the second in neither
    rng, rows = np.random.default_rng(5), []
    for test, factor in (("clear", 0.5), ("even", 1.0)):
        for session in range(60):
            for run in (1, 2):
                slow = rng.lognormal(3, 0.5)
                rows.append((session, test, "mongodb", run, float(factor * rng.lognormal(3, 0.5)), 10))
                rows.append((session, test, "postgres", run, float(slow), 10 + (session < 3)))
    rows += rows[:5] + [(99, "clear", "mongodb", 1, None, None), (1, "alone", "mongodb", 1, 5.0, 1)]
    runs = spark.createDataFrame(rows, "session_id long, test string, system string, run int, execution_time_ms double, rows_returned long")
    found = {r.test: r for r in timings.timing_ratio_intervals(runs).collect()}
    assert set(found) == {"clear", "even"}
    for test, row in found.items():
        times = np.array([[[r[4] for r in rows[:480] if r[:3] == (s, test, system)] for system in ("mongodb", "postgres")] for s in range(60)])
        drawn = times[rng.integers(0, 60, (5000, 60))].mean(axis=(1, 3))
        low, high = np.percentile(drawn[:, 0] / drawn[:, 1], [2.5, 97.5])
        assert abs(row.low - low) < 0.15 * (high - low) and abs(row.high - high) < 0.15 * (high - low)
        assert (row.sessions, row.different_answers) == (60, 6)
    assert (found["clear"].faster, found["even"].faster) == ("mongodb", "unclear")


def test_first_duplicate_is_inserted(spark, scratch):
    rows = spark.createDataFrame([(1, "late", 9), (1, "first", 2), (2, "only", 5), (1, "later", 4)], "id long, name string, seen long")
    load.insert_new_keys(spark, rows.where("id = 2"), scratch + "/t", ["id"], rows.schema, order_by="seen")
    load.insert_new_keys(spark, rows, scratch + "/t", ["id"], rows.schema, order_by="seen")
    assert {tuple(r) for r in spark.read.parquet(scratch + "/t").collect()} == {(1, "first", 2), (2, "only", 5)}
