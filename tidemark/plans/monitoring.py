"""Monitoring queries: landed scrape samples, statement statistics and the overview dashboard.

Raw inputs: ``scrape_samples`` (target, metric, labels text, ts, value),
``scrape_targets`` (target, job) and ``statement_snapshots`` (one row per
statement per scrape of a database target).  Samples become labelled series
with ``job`` and ``instance`` labels; the dashboard panels are rates, as-of
reads and their sums and ratios at every 15-second step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import labels as LB
from tidemark.functions import timestamps as TS
from tidemark.operators import counters as CT
from tidemark.operators import load as L
from tidemark.operators import series as S
from tidemark.operators.relational import shuffle_by_key
from tidemark.session import new_work_dir
from tidemark.sources import read_table

GAP_SECONDS = 22.5  # 1.5 scrape intervals: a longer silence is a missed scrape

# Metrics read by the dashboard panels.
CPU = "node_cpu_seconds_total"
MEM_TOTAL = "node_memory_MemTotal_bytes"
MEM_AVAILABLE = "node_memory_MemAvailable_bytes"
BACKENDS = "pg_stat_database_numbackends"
BLKS_HIT = "pg_stat_database_blks_hit"
BLKS_READ = "pg_stat_database_blks_read"
XACT_COMMIT = "pg_stat_database_xact_commit"
XACT_ROLLBACK = "pg_stat_database_xact_rollback"
DISK_READ = "node_disk_read_bytes_total"
DISK_WRITTEN = "node_disk_written_bytes_total"
STMT_TIME = "pg_stat_statements_total_time"
STMT_CALLS = "pg_stat_statements_calls"
DATABASE_COUNTERS = [BLKS_HIT, BLKS_READ, XACT_COMMIT, XACT_ROLLBACK]  # counters whose names do not end in _total

# The panels and the metrics each reads.
PANEL_METRICS = {
    "cpu_usage_pct": [CPU],
    "memory_usage_pct": [MEM_TOTAL, MEM_AVAILABLE],
    "active_connections": [BACKENDS],
    "cache_hit_ratio": [BLKS_HIT, BLKS_READ],
    "transactions_per_sec": [XACT_COMMIT, XACT_ROLLBACK],
    "avg_query_time_ms": [STMT_TIME, STMT_CALLS],
    "disk_io_bytes_per_sec": [DISK_READ, DISK_WRITTEN],
    "top_queries_by_time": [STMT_TIME],
}
PANELS = list(PANEL_METRICS)


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "scrape_samples"), read_table(spark, tables_dir, "scrape_targets")


def samples(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    """Labelled samples.  ``dedupe=False`` leaves landed copies for a consumer that
    removes them itself (the per-series operators do, without an extra shuffle)."""
    raw, targets = _raw(spark, tables_dir)
    return S.ingest_samples(raw, targets, dedupe=dedupe)


def statements(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    return S.statement_metrics(read_table(spark, tables_dir, "statement_snapshots"), dedupe=dedupe)


def _series_out(df: DataFrame) -> DataFrame:
    return df.select("labels", "step", "value")


# ---------------------------------------------------------------------------
# Landing and inspecting samples
# ---------------------------------------------------------------------------

def ingest_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of all listed targets as labelled series (job and instance labels added)."""
    return samples(spark, tables_dir)


def statement_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement snapshots as five counter series per statement."""
    return statements(spark, tables_dir)


def dedupe_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (target, metric, labels, ts) of the raw samples."""
    raw, _ = _raw(spark, tables_dir)
    return S.dedupe_samples(raw).select("target", "metric", "labels", "ts", "value")


DEDUPE_SAMPLES_SQL = "SELECT DISTINCT ON (target, metric, labels, ts) target, metric, labels, ts, value FROM scrape_samples"


def select_series(spark: SparkSession, tables_dir: str, metric: str = CPU, **labels: str) -> DataFrame:
    """Samples of one metric whose labels hold the given values (default: idle CPU time)."""
    if not labels:
        labels = {"mode": "idle"}
    return S.select_series(samples(spark, tables_dir), metric, **labels)


def series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric: distinct series, distinct samples, first and last sample time.

    Counted in two levels (per series, then per metric), so a metric with most
    of the samples is spread over many tasks.
    """
    per_series = samples(spark, tables_dir).groupBy("metric", "labels").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )
    return per_series.groupBy("metric").agg(
        F.count(F.lit(1)).cast("bigint").alias("series"),
        F.sum("n").cast("bigint").alias("samples"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )


def scrape_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed target: scrapes landed, gaps longer than 1.5 intervals, longest silence."""
    raw, targets = _raw(spark, tables_dir)
    listed = raw.join(targets.select("target"), "target", "left_semi")
    stats = CT.scrape_gaps(listed.select("target", F.unix_micros("ts").alias("tsu")), "target", GAP_SECONDS)
    return targets.join(stats, "target", "left").select(
        "target",
        "job",
        F.coalesce("scrapes", F.lit(0)).cast("bigint").alias("scrapes"),
        F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
        "max_gap_s",
    )


SCRAPE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT target, ts FROM scrape_samples),
g AS (SELECT target, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY target ORDER BY ts)) AS gap FROM s)
SELECT t.target, t.job,
       CAST(coalesce((SELECT count(*) FROM s WHERE s.target = t.target), 0) AS BIGINT) AS scrapes,
       CAST(coalesce((SELECT count(*) FROM g WHERE g.target = t.target AND gap > 22500000), 0) AS BIGINT) AS gaps,
       (SELECT max(gap) FROM g WHERE g.target = t.target) / 1e6 AS max_gap_s
FROM scrape_targets t
"""


def statement_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per statement: calls, time spent and mean time per call over the whole history."""
    snaps = read_table(spark, tables_dir, "statement_snapshots").distinct()
    rows = snaps.select("target", "queryid", "dbid", "query", F.unix_micros("ts").alias("tsu"), "calls", "total_time")
    inc = CT.counter_increase(rows, ["target", "queryid", "dbid"], ["calls", "total_time"], carry=["query"])
    return inc.select(
        "target", "queryid", "dbid", "query",
        F.col("calls").cast("bigint").alias("calls"),
        F.col("total_time").alias("total_time_ms"),
        F.when(F.col("calls") != 0, F.col("total_time") / F.col("calls")).alias("mean_ms"),
    )


STATEMENT_LATENCY_REPORT_SQL = """
WITH s AS (SELECT DISTINCT ON (ts, target, queryid, dbid) * FROM statement_snapshots),
d AS (
  SELECT target, queryid, dbid, ts, query, calls, total_time,
         lag(calls) OVER w AS pc, lag(total_time) OVER w AS pt
  FROM s WINDOW w AS (PARTITION BY target, queryid, dbid ORDER BY ts))
SELECT target, queryid, dbid, arg_max(query, ts) AS query,
       CAST(sum(CASE WHEN pc IS NULL THEN 0 WHEN calls >= pc THEN calls - pc ELSE calls END) AS BIGINT) AS calls,
       sum(CASE WHEN pt IS NULL THEN 0 WHEN total_time >= pt THEN total_time - pt ELSE total_time END) AS total_time_ms,
       CASE WHEN sum(CASE WHEN pc IS NULL THEN 0 WHEN calls >= pc THEN calls - pc ELSE calls END) = 0 THEN NULL
            ELSE sum(CASE WHEN pt IS NULL THEN 0 WHEN total_time >= pt THEN total_time - pt ELSE total_time END)
                 / sum(CASE WHEN pc IS NULL THEN 0 WHEN calls >= pc THEN calls - pc ELSE calls END) END AS mean_ms
FROM d GROUP BY target, queryid, dbid
"""


def counter_resets(spark: SparkSession, tables_dir: str, others: list[str] | None = None) -> DataFrame:
    """Every fall of a counter series below its previous sample: host restarts and counter resets.

    Covers all metrics whose names end in ``_total``, the database counters
    (blocks and transactions), the statement counters, and any ``others`` named.
    """
    smp = samples(spark, tables_dir).where(
        F.col("metric").endswith("_total") | F.col("metric").isin(DATABASE_COUNTERS + (others or []))
    )
    every = smp.unionByName(statements(spark, tables_dir))
    rows = every.select("metric", "labels", F.unix_micros("ts").alias("tsu"), "value")
    out = CT.counter_resets(rows, ["metric", "labels"])
    return out.select("metric", "labels", F.timestamp_micros("tsu").alias("ts"), "before", "after")


def load_samples_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the labelled samples to a table partitioned by metric and UTC day.

    Samples already in the table are skipped, so a rerun over the same input
    leaves the table and the counts unchanged.  Returns samples stored per
    (metric, day).
    """
    out = out_dir or os.path.join(new_work_dir(spark, "samples"), "samples")
    write_samples_table(samples_with_day(spark, tables_dir), out)
    return spark.read.parquet(out).groupBy("metric", "day").agg(F.count(F.lit(1)).cast("bigint").alias("samples"))


def samples_with_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled samples with their UTC ``day``; landed copies are still in (see ``write_samples_table``)."""
    raw, targets = _raw(spark, tables_dir)
    return S.ingest_samples(raw, targets, dedupe=False).withColumn("day", TS.utc_date_of_micros(F.unix_micros("ts")))


def write_samples_table(df: DataFrame, out: str, spread: int | None = None) -> None:
    """Shuffle by (metric, day, hash of the series), drop copies, append partitioned by metric and day.

    The series hash splits a (metric, day) holding most samples over up to
    ``spread`` tasks (default: the session's shuffle partitions), while all copies of a sample still meet in one task, so
    copy removal needs no shuffle of its own.  There are as many tasks as the
    rows need, so small inputs still give few files.
    When the table exists, samples already stored (read only for the days
    being loaded) are left out, so nothing is written twice and nothing is
    overwritten.
    """
    spread = spread or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("labels"), F.lit(spread)).alias("_spread")
    rows = (
        shuffle_by_key(df.withColumn("_spread", part), "metric", "day", "_spread", counted=df)
        .dropDuplicates(["metric", "day", "_spread", "labels", "ts"])
        .drop("_spread")
    )
    if L.table_exists(df.sparkSession, out):
        lo, hi = df.agg(F.min("day").cast("string"), F.max("day").cast("string")).first()
        if lo is None:
            return
        stored = (
            df.sparkSession.read.parquet(out)
            .where(F.col("day").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
            .select("metric", "day", "labels", "ts")
        )
        rows = rows.join(stored, ["metric", "day", "labels", "ts"], "left_anti")
    rows.write.mode("append").partitionBy("metric", "day").parquet(out)


# ---------------------------------------------------------------------------
# Series operators as queries
# ---------------------------------------------------------------------------

def counter_rate(spark: SparkSession, tables_dir: str, metric: str = CPU, range_seconds: int = 60) -> DataFrame:
    """Per-second rate of each series of a counter over a trailing window, at every step."""
    return _series_out(S.counter_rate(S.select_series(samples(spark, tables_dir, False), metric), range_seconds))


def sample_at_steps(spark: SparkSession, tables_dir: str, metric: str = BACKENDS) -> DataFrame:
    """Each series of a gauge as of every step (latest sample in the last five minutes)."""
    return _series_out(S.sample_at_steps(S.select_series(samples(spark, tables_dir, False), metric)))


def combine_series(
    spark: SparkSession, tables_dir: str, left: str = MEM_TOTAL, right: str = MEM_AVAILABLE, op: str = "-"
) -> DataFrame:
    """``left op right`` per step between two gauges' series with identical labels."""
    points = S.sample_at_steps(S.select_series(samples(spark, tables_dir, False), [left, right]))
    return S.combine_series(points, left, right, op)


def aggregate_series(
    spark: SparkSession, tables_dir: str, metric: str = BACKENDS, fn: str = "sum", by: tuple[str, ...] = ()
) -> DataFrame:
    """Sum or mean of a gauge's series at each step, overall or by some labels."""
    points = S.sample_at_steps(S.select_series(samples(spark, tables_dir, False), metric))
    return S.aggregate_series(points, fn, by)


def topk_series(spark: SparkSession, tables_dir: str, metric: str = BACKENDS, k: int = 10) -> DataFrame:
    """The ``k`` series of a gauge with the largest values at each step."""
    points = S.sample_at_steps(S.select_series(samples(spark, tables_dir, False), metric))
    return S.topk_series(points, k).select("labels", "step", "value", "rank")


# ---------------------------------------------------------------------------
# Dashboard panels (functions of prepared samples and statement series)
# ---------------------------------------------------------------------------

def rates_1m(smp: DataFrame, steps: S.StepRange | None = None) -> DataFrame:
    """One-minute rates of the counters the CPU, transaction and disk panels read.

    Only the idle CPU series are rated (the CPU panel reads nothing else),
    but the CPU steps still end at the latest sample of any CPU series.
    """
    others = [XACT_COMMIT, XACT_ROLLBACK, DISK_READ, DISK_WRITTEN]
    cpu = S.select_series(smp, CPU)
    idle = cpu.where(LB.label(F.col("labels"), "mode") == "idle")
    return S.counter_rate(
        S.select_series(smp, others).unionByName(idle), 60, bounds_from=S.select_series(smp, [CPU, *others]), steps=steps
    )


def rates_5m(smp: DataFrame, stm: DataFrame, steps: S.StepRange | None = None) -> DataFrame:
    """Five-minute rates of the buffer and statement counters."""
    return S.counter_rate(
        S.select_series(smp, [BLKS_HIT, BLKS_READ]).unionByName(S.select_series(stm, [STMT_TIME, STMT_CALLS])), 300, steps=steps
    )


def gauges_at_steps(smp: DataFrame, steps: S.StepRange | None = None) -> DataFrame:
    """The memory and backend gauges as of every step."""
    return S.sample_at_steps(S.select_series(smp, [MEM_TOTAL, MEM_AVAILABLE, BACKENDS]), steps=steps)


def panel_cpu_usage_pct(r1m: DataFrame) -> DataFrame:
    idle = r1m.where(F.col("metric") == CPU)
    return (
        idle.groupBy(LB.label(F.col("labels"), "instance").alias("instance"), "step")
        .agg(((F.lit(1.0) - F.avg("value")) * 100).alias("value"))
    )


def panel_memory_usage_pct(gauges: DataFrame) -> DataFrame:
    pair = gauges.where(F.col("metric").isin(MEM_TOTAL, MEM_AVAILABLE)).groupBy("labels", "step").agg(
        F.max(F.when(F.col("metric") == MEM_TOTAL, F.col("value"))).alias("_t"),
        F.max(F.when(F.col("metric") == MEM_AVAILABLE, F.col("value"))).alias("_a"),
        F.count(F.when(F.col("metric") == MEM_TOTAL, 1)).alias("_nt"),
        F.count(F.when(F.col("metric") == MEM_AVAILABLE, 1)).alias("_na"),
    ).where((F.col("_nt") > 0) & (F.col("_na") > 0))
    lab = F.col("labels")
    return pair.select(
        LB.label(lab, "job").alias("job"), LB.label(lab, "instance").alias("instance"), "step",
        (F.try_divide(F.col("_t") - F.col("_a"), F.col("_t")) * 100).alias("value"),
    )


def panel_active_connections(gauges: DataFrame) -> DataFrame:
    return gauges.where(F.col("metric") == BACKENDS).groupBy("step").agg(F.sum("value").alias("value"))


def _sums_per_step(rates: DataFrame, a: str, b: str) -> DataFrame:
    """Per step: the summed rates of metric ``a`` and of metric ``b``, where both have a series."""
    return rates.where(F.col("metric").isin(a, b)).groupBy("step").agg(
        F.sum(F.when(F.col("metric") == a, F.col("value"))).alias("_a"),
        F.sum(F.when(F.col("metric") == b, F.col("value"))).alias("_b"),
        F.count(F.when(F.col("metric") == a, 1)).alias("_na"),
        F.count(F.when(F.col("metric") == b, 1)).alias("_nb"),
    ).where((F.col("_na") > 0) & (F.col("_nb") > 0))


def panel_cache_hit_ratio(r5m: DataFrame) -> DataFrame:
    sums = _sums_per_step(r5m, BLKS_HIT, BLKS_READ)
    return sums.select("step", F.try_divide(F.col("_a"), F.col("_a") + F.col("_b")).alias("value"))


def panel_transactions_per_sec(r1m: DataFrame) -> DataFrame:
    pairs = S.combine_series(r1m, XACT_COMMIT, XACT_ROLLBACK, "+")
    return pairs.groupBy("step").agg(F.sum("value").alias("value"))


def panel_avg_query_time_ms(r5m: DataFrame) -> DataFrame:
    sums = _sums_per_step(r5m, STMT_TIME, STMT_CALLS)
    return sums.select("step", F.try_divide(F.col("_a"), F.col("_b")).alias("value"))


def panel_disk_io_bytes_per_sec(r1m: DataFrame) -> DataFrame:
    pairs = S.combine_series(r1m, DISK_READ, DISK_WRITTEN, "+")
    lab = F.col("labels")
    return pairs.select(
        LB.label(lab, "job").alias("job"), LB.label(lab, "instance").alias("instance"),
        LB.label(lab, "device").alias("device"), "step", "value",
    )


def panel_top_queries_by_time(r5m: DataFrame, k: int = 10) -> DataFrame:
    per_text = r5m.where(F.col("metric") == STMT_TIME).groupBy(
        LB.label(F.col("labels"), "query_text").alias("query_text"), "step"
    ).agg(F.sum("value").alias("value"))
    return S.topk_series(per_text, k, key="query_text").select("step", "rank", "query_text", "value")


def cpu_usage_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per instance and step: 100 x (1 - mean one-minute rate of idle CPU seconds)."""
    smp = samples(spark, tables_dir, False)
    cpu = S.select_series(smp, CPU)
    idle = cpu.where(LB.label(F.col("labels"), "mode") == "idle")
    return panel_cpu_usage_pct(S.counter_rate(idle, 60, bounds_from=cpu))


def memory_usage_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and step: used memory as a percentage of total."""
    smp = samples(spark, tables_dir, False)
    return panel_memory_usage_pct(S.sample_at_steps(S.select_series(smp, [MEM_TOTAL, MEM_AVAILABLE])))


def active_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step: server backends summed over all databases and instances."""
    smp = samples(spark, tables_dir, False)
    return panel_active_connections(S.sample_at_steps(S.select_series(smp, BACKENDS)))


def cache_hit_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step: buffer hits over hits plus reads, from summed five-minute rates."""
    smp = samples(spark, tables_dir, False)
    return panel_cache_hit_ratio(S.counter_rate(S.select_series(smp, [BLKS_HIT, BLKS_READ]), 300))


def transactions_per_sec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step: commit plus rollback rates, added per series, then summed."""
    smp = samples(spark, tables_dir, False)
    return panel_transactions_per_sec(S.counter_rate(S.select_series(smp, [XACT_COMMIT, XACT_ROLLBACK]), 60))


def avg_query_time_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step: mean statement time, the ratio of summed five-minute rates of time and calls."""
    stm = statements(spark, tables_dir, False)
    return panel_avg_query_time_ms(S.counter_rate(S.select_series(stm, [STMT_TIME, STMT_CALLS]), 300))


def disk_io_bytes_per_sec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per disk and step: bytes read plus written per second over one minute."""
    smp = samples(spark, tables_dir, False)
    return panel_disk_io_bytes_per_sec(S.counter_rate(S.select_series(smp, [DISK_READ, DISK_WRITTEN]), 60))


def top_queries_by_time(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per step: the ten statement texts with the most time spent per second."""
    stm = statements(spark, tables_dir, False)
    return panel_top_queries_by_time(S.counter_rate(S.select_series(stm, STMT_TIME), 300), k)


def dashboard_rows(smp: DataFrame, stm: DataFrame) -> DataFrame:
    """All eight panels as (panel, labels, step, rank, value).

    Three series evaluations serve every panel: one-minute rates, five-minute
    rates and the gauges as of each step.
    """
    return panel_rows(rates_1m(smp), rates_5m(smp, stm), gauges_at_steps(smp))


def panel_rows(r1m: DataFrame, r5m: DataFrame, gauges: DataFrame) -> DataFrame:
    """All eight panels from the three series evaluations."""
    null_rank = F.lit(None).cast("int")

    def rows(name: str, df: DataFrame, label_cols: list[str], rank=None) -> DataFrame:
        lab = LB.from_columns(**{c: F.col(c) for c in label_cols})
        return df.select(F.lit(name).alias("panel"), lab.alias("labels"), "step",
                         (rank if rank is not None else null_rank).alias("rank"), F.col("value").cast("double"))

    parts = [
        rows("cpu_usage_pct", panel_cpu_usage_pct(r1m), ["instance"]),
        rows("memory_usage_pct", panel_memory_usage_pct(gauges), ["job", "instance"]),
        rows("active_connections", panel_active_connections(gauges), []),
        rows("cache_hit_ratio", panel_cache_hit_ratio(r5m), []),
        rows("transactions_per_sec", panel_transactions_per_sec(r1m), []),
        rows("avg_query_time_ms", panel_avg_query_time_ms(r5m), []),
        rows("disk_io_bytes_per_sec", panel_disk_io_bytes_per_sec(r1m), ["job", "instance", "device"]),
        rows("top_queries_by_time", panel_top_queries_by_time(r5m), ["query_text"], F.col("rank")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def postgres_overview_dashboard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate all eight panels over the whole history into one table partitioned by panel.

    Samples and statement series are landed once (partitioned by metric, so
    each evaluation reads only its metrics' partitions); the three series
    evaluations every panel derives from (one-minute rates, five-minute rates,
    gauges at steps) are computed once each and stored; the panels are then
    cheap aggregations of those, written by panel.  Each stored step also cuts
    the lineage, so a lost executor recomputes one step.  ``out_dir`` must be
    a new folder: nothing is overwritten.
    """
    work = out_dir or new_work_dir(spark, "dashboard")
    path = {n: os.path.join(work, n) for n in ("samples", "statements", "rates_1m", "rates_5m", "gauges", "panels")}
    write_samples_table(samples_with_day(spark, tables_dir), path["samples"])
    statements(spark, tables_dir).write.mode("errorifexists").partitionBy("metric").parquet(path["statements"])
    smp = spark.read.parquet(path["samples"]).drop("day")
    stm = spark.read.parquet(path["statements"])
    for name, df in (("rates_1m", rates_1m(smp)), ("rates_5m", rates_5m(smp, stm)), ("gauges", gauges_at_steps(smp))):
        df.write.mode("errorifexists").partitionBy("metric").parquet(path[name])
    r1m, r5m, gauges = (spark.read.parquet(path[n]) for n in ("rates_1m", "rates_5m", "gauges"))
    panel_rows(r1m, r5m, gauges).write.mode("errorifexists").partitionBy("panel").parquet(path["panels"])
    return spark.read.parquet(path["panels"]).select("panel", "labels", "step", "rank", "value")
