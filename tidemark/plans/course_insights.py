"""Reports on how students stay and what they take: cohort retention and related courses."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import reach
from tidemark.session import new_work_dir
from tidemark.sources import read_table


def _month(day: Column) -> Column:
    """Months since year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def enrolment_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the students who first enrolled in a month, how many connect 0, 1, 2 ... months later.

    One row per cohort and month up to the month of the latest connection, also
    where nobody was active.  Logs are reduced to one row per student and
    month before the join.
    """
    enrolments = read_table(spark, tables_dir, "enrolments").where(F.col("id_etu_fk").isNotNull())
    logs = read_table(spark, tables_dir, "connection_logs").where(F.col("date_log").isNotNull())
    latest = logs.agg(F.max(_month(F.col("date_log")))).first()[0]
    students = enrolments.groupBy("id_etu_fk").agg(F.min("date_insc").alias("first"))
    students = students.select("id_etu_fk", _month(F.col("first")).alias("joined")).where(F.col("joined") <= F.lit(latest))
    active = logs.select("id_etu_fk", _month(F.col("date_log")).alias("month")).distinct()
    seen = students.join(active, "id_etu_fk").where("month >= joined")
    seen = seen.groupBy("joined", (F.col("month") - F.col("joined")).alias("months_later")).agg(F.count("*").alias("active"))
    cohorts = students.groupBy("joined").agg(F.count("*").alias("students"))
    cohorts = cohorts.withColumn("months_later", F.explode(F.sequence(F.lit(0), F.lit(latest) - F.col("joined"))))
    return cohorts.join(seen, ["joined", "months_later"], "left").select(
        F.make_date(F.floor(F.col("joined") / 12).cast("int"), F.col("joined") % 12 + 1, F.lit(1)).alias("cohort"),
        "months_later",
        "students",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active_students"),
    )


ENROLMENT_COHORT_RETENTION_SQL = """
WITH s AS (SELECT id_etu_fk, date_trunc('month', min(date_insc)) AS cohort FROM enrolments
           WHERE id_etu_fk IS NOT NULL GROUP BY 1),
c AS (SELECT cohort, count(*) AS students FROM s GROUP BY 1),
g AS (SELECT cohort, students, unnest(range(0, 1 + date_diff('month', cohort,
        (SELECT max(date_log) FROM connection_logs)))) AS later FROM c),
a AS (SELECT cohort, date_diff('month', cohort, date_log) AS later, count(DISTINCT id_etu_fk) AS n
      FROM s JOIN connection_logs USING (id_etu_fk) WHERE date_log IS NOT NULL GROUP BY 1, 2)
SELECT CAST(cohort AS DATE) AS cohort, CAST(later AS INTEGER) AS months_later, CAST(students AS BIGINT) AS students,
       CAST(coalesce(n, 0) AS BIGINT) AS active_students
FROM g LEFT JOIN a USING (cohort, later)
"""


def related_courses(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per course the ``k`` courses whose students overlap most with its own (ties: the smaller id).

    Similarity is shared students over students of either course.  A student's
    courses are at most the catalogue, so their pairs are made in place and
    counted before anything is shuffled.
    """
    courses = read_table(spark, tables_dir, "courses").select("id_cours", "matiere")
    logs = read_table(spark, tables_dir, "connection_logs").where(F.col("id_etu_fk").isNotNull())
    taken = logs.select("id_etu_fk", F.col("id_cours_fk").alias("id_cours")).distinct()
    taken = taken.join(courses.select("id_cours"), "id_cours", "left_semi")
    sizes = taken.groupBy("id_cours").agg(F.count("*").alias("students"))
    own = taken.groupBy("id_etu_fk").agg(F.collect_list("id_cours").alias("all"))
    pairs = own.select("all", F.explode("all").alias("id_cours")).select("id_cours", F.explode("all").alias("related_id"))
    shared = pairs.where("id_cours != related_id").groupBy("id_cours", "related_id").agg(F.count("*").alias("shared_students"))
    others = sizes.select(F.col("id_cours").alias("related_id"), F.col("students").alias("other_students"))
    either = F.col("students") + F.col("other_students") - F.col("shared_students")
    scored = shared.join(sizes, "id_cours").join(others, "related_id").withColumn("similarity", F.col("shared_students") / either)
    best = Window.partitionBy("id_cours").orderBy(F.desc("similarity"), "related_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    labels = courses.select(F.col("id_cours").alias("related_id"), F.col("matiere").alias("related_matiere"))
    return ranked.join(labels, "related_id").select(
        "id_cours", "rank", "related_id", "related_matiere", "shared_students", "similarity"
    )


RELATED_COURSES_SQL = """
WITH t AS (SELECT DISTINCT id_etu_fk, id_cours_fk AS id FROM connection_logs
           WHERE id_etu_fk IS NOT NULL AND id_cours_fk IN (SELECT id_cours FROM courses)),
n AS (SELECT id, count(*) AS n FROM t GROUP BY 1),
p AS (SELECT a.id AS a, b.id AS b, count(*) AS shared FROM t a JOIN t b USING (id_etu_fk) WHERE a.id != b.id GROUP BY 1, 2),
s AS (SELECT a, b, shared, shared / (x.n + y.n - shared) AS similarity FROM p JOIN n x ON x.id = a JOIN n y ON y.id = b),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS rank FROM s)
SELECT a AS id_cours, CAST(rank AS INTEGER) AS rank, b AS related_id, matiere AS related_matiere,
       CAST(shared AS BIGINT) AS shared_students, similarity
FROM r JOIN courses ON id_cours = b WHERE rank <= 10
"""


def course_reach_by_period(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated students per course in every week, month, quarter and year, from daily summaries.

    The summaries are added to ``out_dir``, where later logs can join them and ``reach.reach_between``
    answers any other range of days.
    """
    summaries = os.path.join(out_dir or new_work_dir(spark, "course-reach"), "daily")
    reach.add_reach(read_table(spark, tables_dir, "connection_logs"), summaries)
    return reach.reach_by_period(spark, summaries)
