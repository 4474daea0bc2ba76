"""Reports over the whole monitoring history: scrape health, hourly rollups and alert episodes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timestamps import MICROS
from tidemark.operators import counters as CT
from tidemark.operators import load as L
from tidemark.operators.series import STEP_SECONDS
from tidemark.plans import monitoring as M
from tidemark.plans.monitoring_sql import LABELLED_SAMPLES_CTE, STATEMENT_METRICS_SQL
from tidemark.session import new_work_dir
from tidemark.sources import read_table

HOUR_US = 3600 * MICROS


def scrape_health_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed target and UTC hour: scrapes landed and scrapes expected at the 15 s interval.

    Every hour between the first and last scrape of any target has a row, so silent targets show.
    """
    targets = read_table(spark, tables_dir, "scrape_targets").select("target", "job")
    raw = read_table(spark, tables_dir, "scrape_samples").where(F.col("ts").isNotNull())
    times = raw.select("target", F.unix_micros("ts").alias("at")).join(targets.select("target"), "target", "left_semi")
    low, high = times.agg(F.min("at"), F.max("at")).first()
    landed = times.distinct().groupBy("target", (F.col("at") - F.pmod("at", F.lit(HOUR_US))).alias("hour"))
    landed = landed.agg(F.count("*").alias("scrapes"))
    first, last = ((low or 0) // HOUR_US * HOUR_US, (high or 0) // HOUR_US * HOUR_US)
    grid = targets.where(F.lit(low is not None)).select(
        "target", "job", F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(HOUR_US))).alias("hour")
    )
    start = F.greatest(F.col("hour"), F.lit(low or 0))
    end = F.least(F.col("hour") + (HOUR_US - 1), F.lit(high or 0))
    step = STEP_SECONDS * MICROS
    return grid.join(landed, ["target", "hour"], "left").select(
        "target",
        "job",
        F.timestamp_micros("hour").alias("hour"),
        F.coalesce("scrapes", F.lit(0)).cast("bigint").alias("scrapes"),
        (F.floor(end / step) - F.ceil(start / step) + 1).cast("bigint").alias("expected"),
    )


SCRAPE_HEALTH_BY_HOUR_SQL = """
WITH s AS (SELECT DISTINCT target, epoch_us(ts) AS tu FROM scrape_samples
           WHERE ts IS NOT NULL AND target IN (SELECT target FROM scrape_targets)),
b AS (SELECT min(tu) AS lo, max(tu) AS hi FROM s),
h AS (SELECT unnest(range(lo - lo % 3600000000, hi + 1, 3600000000)) AS h, lo, hi FROM b),
n AS (SELECT target, tu - tu % 3600000000 AS h, count(*) AS n FROM s GROUP BY 1, 2)
SELECT t.target, t.job, make_timestamp(h.h) AS hour, CAST(coalesce(n.n, 0) AS BIGINT) AS scrapes,
       CAST(len(list_filter(range(h.h, h.h + 3600000000, 15000000), lambda x: x >= lo AND x <= hi)) AS BIGINT) AS expected
FROM scrape_targets t CROSS JOIN h LEFT JOIN n ON n.target = t.target AND n.h = h.h
"""


def rollup_series_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All monitoring series condensed to one row per hour in a stored table.

    An hour that the table already has is left as it is, so a rerun adds
    nothing; condense an hour once its late samples have arrived.
    """
    every = M.samples(spark, tables_dir, False).unionByName(M.statements(spark, tables_dir, False))
    hours = CT.rollup(every.withColumn("tsu", F.unix_micros("ts")), ["metric", "labels"], bucket_seconds=3600)
    hours = hours.withColumn("hour", F.timestamp_micros("hour"))
    path = os.path.join(out_dir or new_work_dir(spark, "rollup"), "hours")
    L.insert_new_keys(spark, hours, path, ["metric", "labels", "hour"], hours.schema, prune_on="hour")
    return spark.read.parquet(path)


ROLLUP_SERIES_HOURLY_SQL = rf"""
WITH {LABELLED_SAMPLES_CTE},
every AS (SELECT metric, labels, tu, value FROM samples
          UNION ALL SELECT metric, labels, epoch_us(ts), value FROM ({STATEMENT_METRICS_SQL})),
d AS (SELECT *, lag(value) OVER (PARTITION BY metric, labels ORDER BY tu) AS before FROM every WHERE isfinite(value))
SELECT metric, labels, make_timestamp(tu - tu % 3600000000) AS hour, CAST(count(*) AS BIGINT) AS samples,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, arg_max(value, tu) AS last_value,
       CAST(sum(CASE WHEN before IS NULL THEN 0 WHEN value >= before THEN value - before ELSE value END) AS DOUBLE) AS increase
FROM d GROUP BY 1, 2, 3
"""


def alert_episodes(
    spark: SparkSession, tables_dir: str, panel: str = "memory_usage_pct", limit: float = 70.0, hold_seconds: float = 60.0
) -> DataFrame:
    """Every stretch of consecutive steps in which a dashboard panel's series stayed above ``limit``
    for at least ``hold_seconds``.  A missing, null or NaN step ends a stretch."""
    # the panel name is a constant of each panel's rows, so the optimizer drops the other panels
    rows = M.dashboard_rows(M.samples(spark, tables_dir, False), M.statements(spark, tables_dir, False))
    above = rows.where((F.col("panel") == panel) & (F.col("value") > limit) & ~F.isnan("value"))
    steps = above.select("panel", "labels", F.unix_micros("step").alias("tsu"), "value")
    found = CT.runs(steps, ["panel", "labels"], STEP_SECONDS, F.max)
    return found.where(F.col("last") - F.col("first") >= F.lit(int(hold_seconds * MICROS))).select(
        "panel",
        "labels",
        F.timestamp_micros("first").alias("started"),
        F.timestamp_micros("last").alias("ended"),
        F.col("events").alias("steps"),
        F.col("value").alias("peak"),
    )
