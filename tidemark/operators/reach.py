"""How many different students a course reaches in any range of days, from stored daily summaries.

A summary is a sketch of the students who connected to a course on a day: a few kilobytes at
most, however many they are.  Sketches can be merged, so the students of a range of days are
estimated from its summaries alone, without the logs, and without counting anyone twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKETCH_BITS = 12  # 4,096 registers: a standard error of 1.6 %
PERIODS = ("week", "month", "quarter", "year")


def daily_reach(logs: DataFrame) -> DataFrame:
    """One summary per course and day of the connection logs; rows without a time are left out."""
    day = F.to_date("date_log").alias("day")
    return logs.where(F.col("date_log").isNotNull()).groupBy("id_cours_fk", day).agg(
        F.hll_sketch_agg("id_etu_fk", F.lit(SKETCH_BITS)).alias("students")
    )


def add_reach(logs: DataFrame, path: str) -> None:
    """Add the summaries of more log rows, also for days that have some already.

    Only the new rows are read: a day may have several summaries, which are merged when they are used.
    Adding the same rows again changes no estimate.
    """
    daily_reach(logs).write.mode("append").parquet(path)


def reach_between(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated students per course from ``first`` to ``last`` day, both included."""
    days = spark.read.parquet(path).where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.groupBy("id_cours_fk").agg(F.hll_sketch_estimate(F.hll_union_agg("students")).alias("approx_students"))


def reach_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimated students per course in every week (from Monday), month, quarter and year that has connections."""
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start")) for p in PERIODS]
    days = spark.read.parquet(path).select("id_cours_fk", "students", F.inline(F.array(*starts)))
    merged = days.groupBy("id_cours_fk", "period", "start").agg(F.hll_union_agg("students").alias("students"))
    return merged.select("id_cours_fk", "period", "start", F.hll_sketch_estimate("students").alias("approx_students"))
