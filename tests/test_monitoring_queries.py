"""Monitoring queries against literal SQL statements (every step, every sample in its window)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows, spark_rows
from tidemark.operators import series as S
from tidemark.plans import monitoring as Q
from tidemark.plans import monitoring_sql as M

WITH_SQL = [
    ("ingest_samples", M.INGEST_SAMPLES_SQL),
    ("statement_metrics", M.STATEMENT_METRICS_SQL),
    ("counter_rate", M.COUNTER_RATE_SQL),
    ("sample_at_steps", M.SAMPLE_AT_STEPS_SQL),
    ("combine_series", M.COMBINE_SERIES_SQL),
    ("aggregate_series", M.AGGREGATE_SERIES_SQL),
    ("topk_series", M.TOPK_SERIES_SQL),
    ("cpu_usage_pct", M.CPU_USAGE_PCT_SQL),
    ("memory_usage_pct", M.MEMORY_USAGE_PCT_SQL),
    ("active_connections", M.ACTIVE_CONNECTIONS_SQL),
    ("cache_hit_ratio", M.CACHE_HIT_RATIO_SQL),
    ("transactions_per_sec", M.TRANSACTIONS_PER_SEC_SQL),
    ("avg_query_time_ms", M.AVG_QUERY_TIME_MS_SQL),
    ("disk_io_bytes_per_sec", M.DISK_IO_BYTES_PER_SEC_SQL),
    ("top_queries_by_time", M.TOP_QUERIES_BY_TIME_SQL),
    ("dedupe_samples", Q.DEDUPE_SAMPLES_SQL),
    ("select_series", M.SELECT_SERIES_SQL),
    ("series_cardinality", M.SERIES_CARDINALITY_SQL),
    ("load_samples_table", M.LOAD_SAMPLES_TABLE_SQL),
    ("counter_resets", M.COUNTER_RESETS_SQL),
    ("scrape_gaps", Q.SCRAPE_GAPS_SQL),
    ("statement_latency_report", Q.STATEMENT_LATENCY_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", WITH_SQL, ids=[n for n, _ in WITH_SQL])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    _, expected = duckdb_rows(tables, sql)
    assert_same_rows(spark_rows(getattr(Q, name)(spark, tables)), expected)


T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def _samples(spark, points, labels='cpu="0"'):
    rows = [("m", labels, T0 + dt.timedelta(seconds=s), float(v)) for s, v in points]
    return spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")


def _rate_at(spark, points, step_s=60, range_s=60, bucket_s=7200):
    out = S.counter_rate(_samples(spark, points), range_s, bucket_seconds=bucket_s)
    got = out.where(F.col("step") == F.lit(T0 + dt.timedelta(seconds=step_s))).collect()
    return got[0].value if got else None


@pytest.mark.parametrize(
    "points,expected",
    [
        ([(15, 100), (30, 130), (45, 160), (60, 190)], 2.0),  # steady
        ([(15, 100), (30, 130), (45, 10), (60, 40)], 1.555556),  # reset
        ([(15, 5), (30, 35), (45, 65), (60, 95)], 1.583333),  # extrapolation stops at zero
        ([(45, 100), (60, 130)], 0.75),  # series starts late
        ([(15, 7), (30, 7), (45, 7), (60, 7)], 0.0),  # flat
        ([(0, 100), (60, 160)], None),  # the left edge is excluded
    ],
)
def test_counter_rate_cases(spark, points, expected):
    got = _rate_at(spark, points)
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, abs=1e-6)


def test_rate_independent_of_bucket_size(spark):
    # a series crossing many bucket edges, with a reset and a long silence
    pts = [(15 * i, 10 * i) for i in range(1, 60)] + [(15 * i, i) for i in range(60, 90)] + [(15 * i, i) for i in range(120, 140)]
    base = spark_rows(S.counter_rate(_samples(spark, pts), 300, bucket_seconds=86_400).select("step", "value"))
    small = spark_rows(S.counter_rate(_samples(spark, pts), 300, bucket_seconds=120).select("step", "value"))
    assert_same_rows(small, base)
    asof_base = spark_rows(S.sample_at_steps(_samples(spark, pts), bucket_seconds=86_400).select("step", "value"))
    asof_small = spark_rows(S.sample_at_steps(_samples(spark, pts), bucket_seconds=60).select("step", "value"))
    assert_same_rows(asof_small, asof_base)


def test_rate_requires_whole_steps(spark):
    with pytest.raises(ValueError):
        S.counter_rate(_samples(spark, [(15, 1)]), 50)


def test_load_samples_table_rerun_is_stable(spark, sf001, scratch):
    first = spark_rows(Q.load_samples_table(spark, sf001, out_dir=scratch + "/samples"))
    again = spark_rows(Q.load_samples_table(spark, sf001, out_dir=scratch + "/samples"))
    assert_same_rows(again, first)
    total = sum(r[2] for r in first)
    assert total == Q.ingest_samples(spark, sf001).count()


def test_dashboard_is_union_of_panels(spark, sf001, scratch):
    dash = Q.postgres_overview_dashboard(spark, sf001, out_dir=scratch + "/dash")
    counts = {r.panel: r["count"] for r in dash.groupBy("panel").count().collect()}
    for panel in Q.PANELS:
        assert counts.get(panel, 0) == getattr(Q, panel)(spark, sf001).count()


def test_sample_table_rerun_keeps_every_file(spark, sf001, scratch):
    import os

    out = scratch + "/samples"
    Q.load_samples_table(spark, sf001, out_dir=out)

    def files():
        return {os.path.join(r, f) for r, _, fs in os.walk(out) for f in fs if f.endswith(".parquet")}

    before = files()
    Q.load_samples_table(spark, sf001, out_dir=out)
    assert before <= files()  # nothing removed or replaced
    assert spark.read.parquet(out).count() == Q.ingest_samples(spark, sf001).count()
