"""Scrape health, hourly rollups, alert episodes and runs of events."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows, spark_rows
from tidemark.functions.timestamps import MICROS
from tidemark.operators import counters as CT
from tidemark.plans import monitoring as M
from tidemark.plans import monitoring_history as H


@pytest.mark.parametrize("name", ["scrape_health_by_hour", "rollup_series_hourly"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    _, expected = duckdb_rows(tables, getattr(H, f"{name.upper()}_SQL"))
    assert expected
    assert_same_rows(spark_rows(getattr(H, name)(spark, tables)), expected)


def test_second_rollup_adds_no_rows(spark, odd, scratch):
    first = H.rollup_series_hourly(spark, odd, out_dir=scratch).count()
    assert H.rollup_series_hourly(spark, odd, out_dir=scratch).count() == first > 0


def _runs(times, gap):
    """Runs of one key by a plain loop: first, last, events, greatest value."""
    out = []
    for at, value in sorted(times):
        if out and at - out[-1][1] <= gap:
            out[-1] = (out[-1][0], at, out[-1][2] + 1, max(out[-1][3], value))
        else:
            out.append((at, at, 1, value))
    return out


def test_runs_across_buckets(spark):
    rng = random.Random(3)
    rows = [(k, rng.randrange(0, 3000) * MICROS, rng.random()) for k in ("a", "b") for _ in range(200)]
    rows += [("c", t * MICROS, 1.0) for t in range(0, 1000, 15)] + [("d", 5 * MICROS, 2.0)] * 2
    df = spark.createDataFrame(rows, "k string, tsu long, value double")
    got = CT.runs(df, ["k"], 15, F.max, bucket_seconds=100)
    expected = [(k, *run) for k in "abcd" for run in _runs([r[1:] for r in rows if r[0] == k], 15 * MICROS)]
    assert_same_rows(spark_rows(got), expected)


def test_alert_episodes_match_panel_rows(spark, sf001):
    series = {}
    for r in M.memory_usage_pct(spark, sf001).collect():
        if r.value is not None and r.value > 55:
            series.setdefault((r.job, r.instance), []).append((r.step, r.value))
    expected = []
    for (job, instance), points in series.items():
        for first, last, steps, peak in _runs(points, dt.timedelta(seconds=15)):
            if last - first >= dt.timedelta(seconds=60):
                expected.append(("memory_usage_pct", f'instance="{instance}",job="{job}"', first, last, steps, peak))
    assert expected
    assert_same_rows(spark_rows(H.alert_episodes(spark, sf001, limit=55)), expected)
