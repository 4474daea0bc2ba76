"""Queries over the course database: students, courses, enrolments, connection logs.

Sizes grow with the data except ``courses`` (a fixed catalogue of about 900
rows); ``connection_logs`` is the largest table and is skewed: one course and
a few students hold a large share of its rows.  Plans therefore reduce the
logs early (filters pushed into the scan, partial aggregation before any
shuffle) and never funnel one key's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import constraints as C
from tidemark.operators import relational as R
from tidemark.session import checkpoint_root
from tidemark.sources import read_table

NAME_MAX_LENGTH = 25  # VARCHAR(25) of the name and label columns
DEFAULT_COURSE_ID = 43  # the course the two lookup queries use
DEFAULT_INSTANT = "2025-08-26"  # the instant of the timestamp-equality query
DEFAULT_SURNAME = "Martin"  # the surname of the equality query; absent from the name lists

CONNECTION_COLUMNS = ["id_etu", "prenom", "nom", "id_etu_fk", "id_cours_fk", "date_log", "id_cours", "matiere"]


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# ---------------------------------------------------------------------------
# The six queries of the course workload and the semi join inside query 3
# ---------------------------------------------------------------------------

def connections_by_course_name(spark: SparkSession, tables_dir: str, label: str | None = None) -> DataFrame:
    """Every connection to the course(s) labelled ``label``, with student and course columns.

    The default label is that of course 43.  The label filter runs on the small
    course table first; the logs are then joined to the few matching course ids
    (a broadcast of the filtered courses), and only then to students.
    """
    students, logs, courses = _tables(spark, tables_dir, "students", "connection_logs", "courses")
    if label is None:
        wanted = courses.where(F.col("id_cours") == DEFAULT_COURSE_ID).select("matiere").scalar()
    else:
        wanted = F.lit(label)
    picked = courses.where(F.col("matiere") == wanted).select("id_cours", "matiere")
    hits = logs.join(picked, logs.id_cours_fk == picked.id_cours, "inner")
    return hits.join(students, hits.id_etu_fk == students.id_etu, "inner").select(*CONNECTION_COLUMNS)


CONNECTIONS_BY_COURSE_NAME_SQL = """
SELECT s.id_etu, s.prenom, s.nom, l.id_etu_fk, l.id_cours_fk, l.date_log, c.id_cours, c.matiere
FROM connection_logs l
JOIN courses c ON c.id_cours = l.id_cours_fk
JOIN students s ON s.id_etu = l.id_etu_fk
WHERE c.matiere = (SELECT matiere FROM courses WHERE id_cours = 43)
"""


def connections_by_course_id(spark: SparkSession, tables_dir: str, course_id: int = DEFAULT_COURSE_ID) -> DataFrame:
    """Every connection to one course id, with student and course columns.

    The id filter is pushed into the log scan (row-group skipping) and onto the
    course side, so only that course's log rows are joined.
    """
    students, logs, courses = _tables(spark, tables_dir, "students", "connection_logs", "courses")
    course = courses.where(F.col("id_cours") == F.lit(course_id))
    hits = logs.where(F.col("id_cours_fk") == F.lit(course_id)).join(course, F.col("id_cours_fk") == F.col("id_cours"))
    return hits.join(students, hits.id_etu_fk == students.id_etu, "inner").select(*CONNECTION_COLUMNS)


CONNECTIONS_BY_COURSE_ID_SQL = """
SELECT s.id_etu, s.prenom, s.nom, l.id_etu_fk, l.id_cours_fk, l.date_log, c.id_cours, c.matiere
FROM connection_logs l
JOIN courses c ON c.id_cours = l.id_cours_fk
JOIN students s ON s.id_etu = l.id_etu_fk
WHERE l.id_cours_fk = 43
"""


def enrolled_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments whose student exists (a semi join: no student columns, repeats kept)."""
    enrolments, students = _tables(spark, tables_dir, "enrolments", "students")
    return R.semi_join(enrolments, students, "id_etu_fk", "id_etu")


ENROLLED_STUDENTS_SQL = """
SELECT date_insc, id_etu_fk, status FROM enrolments
WHERE id_etu_fk IN (SELECT id_etu FROM students)
"""


def enrolments_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course label: (courses with that label) x (enrolments of known students).

    The query left-joins courses to enrolments on a condition that never
    mentions the course, so every course row pairs with every enrolment
    of a known student.  That product is computed in closed form: one count of
    enrolled rows (a scalar subquery) times a per-label course count; the
    joined rows are never built.
    """
    courses = read_table(spark, tables_dir, "courses")
    enrolled = enrolled_students(spark, tables_dir).agg(F.count(F.lit(1))).scalar()
    return (
        courses.groupBy("matiere")
        .agg(F.count(F.lit(1)).alias("n_courses"))
        .select("matiere", (F.col("n_courses") * enrolled).cast("bigint").alias("nb_inscrits"))
        .orderBy(F.col("nb_inscrits").desc(), F.col("matiere").asc_nulls_first())
    )


ENROLMENTS_PER_COURSE_SQL = """
SELECT c.matiere, CAST(count(e.id_etu_fk) AS BIGINT) AS nb_inscrits
FROM courses c
LEFT JOIN (SELECT * FROM enrolments WHERE id_etu_fk IN (SELECT id_etu FROM students)) e ON TRUE
GROUP BY c.matiere
ORDER BY nb_inscrits DESC
"""


def connections_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course label: connections by known students; unused labels get 0.

    Logs are semi-joined to students (the only large shuffle), then reduced to
    one count per course id with a map-side partial aggregate, and only those
    few rows meet the course table.
    """
    courses, logs, students = _tables(spark, tables_dir, "courses", "connection_logs", "students")
    known = R.semi_join(logs.select("id_etu_fk", "id_cours_fk"), students, "id_etu_fk", "id_etu")
    per_course = known.groupBy("id_cours_fk").agg(F.count(F.lit(1)).alias("n"))
    return (
        courses.join(per_course, courses.id_cours == per_course.id_cours_fk, "left")
        .groupBy("matiere")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("nb_inscrits"))
        .orderBy(F.col("nb_inscrits").desc(), F.col("matiere").asc_nulls_first())
    )


CONNECTIONS_PER_COURSE_SQL = """
SELECT c.matiere, CAST(count(s.id_etu) AS BIGINT) AS nb_inscrits
FROM courses c
LEFT JOIN connection_logs l ON l.id_cours_fk = c.id_cours
LEFT JOIN students s ON s.id_etu = l.id_etu_fk
GROUP BY c.matiere
ORDER BY nb_inscrits DESC
"""


def enrolments_at_instant(spark: SparkSession, tables_dir: str, instant: str = DEFAULT_INSTANT) -> DataFrame:
    """Enrolments stamped exactly at ``instant`` (a date alone means its midnight)."""
    enrolments = read_table(spark, tables_dir, "enrolments")
    return R.filter_at_instant(enrolments, "date_insc", instant)


ENROLMENTS_AT_INSTANT_SQL = """
SELECT date_insc, id_etu_fk, status FROM enrolments
WHERE date_insc = TIMESTAMP '2025-08-26 00:00:00'
"""


def students_by_surname(spark: SparkSession, tables_dir: str, surname: str = DEFAULT_SURNAME) -> DataFrame:
    """Students whose surname equals ``surname`` exactly (case, accents and spaces count)."""
    return R.filter_equals(read_table(spark, tables_dir, "students"), "nom", surname)


STUDENTS_BY_SURNAME_SQL = """
SELECT id_etu, prenom, nom FROM students WHERE nom = 'Martin'
"""


# ---------------------------------------------------------------------------
# Usage reports
# ---------------------------------------------------------------------------

def course_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course row: connections and distinct students connected (0 and 0 when unused).

    Distinct students are counted in two aggregation levels, (course, student)
    then course, so the hot course is spread over many tasks before the final
    per-course sum.
    """
    courses, logs = _tables(spark, tables_dir, "courses", "connection_logs")
    pairs = logs.groupBy("id_cours_fk", "id_etu_fk").agg(F.count(F.lit(1)).alias("n"))
    per_course = pairs.groupBy("id_cours_fk").agg(
        F.sum("n").alias("connections"), F.count("id_etu_fk").alias("distinct_students")
    )
    return courses.join(per_course, courses.id_cours == per_course.id_cours_fk, "left").select(
        "id_cours",
        "matiere",
        F.coalesce("connections", F.lit(0)).cast("bigint").alias("connections"),
        F.coalesce("distinct_students", F.lit(0)).cast("bigint").alias("distinct_students"),
    )


COURSE_AUDIENCE_SQL = """
SELECT c.id_cours, c.matiere,
       CAST(count(l.id_cours_fk) AS BIGINT) AS connections,
       CAST(count(DISTINCT l.id_etu_fk) AS BIGINT) AS distinct_students
FROM courses c LEFT JOIN connection_logs l ON l.id_cours_fk = c.id_cours
GROUP BY c.id_cours, c.matiere
"""


def daily_active_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct students connected per calendar day (NULL times left out)."""
    logs = read_table(spark, tables_dir, "connection_logs")
    pairs = (
        logs.where(F.col("date_log").isNotNull())
        .select(F.to_date("date_log").alias("day"), "id_etu_fk")
        .groupBy("day", "id_etu_fk")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return pairs.groupBy("day").agg(F.count("id_etu_fk").cast("bigint").alias("active_students"))


DAILY_ACTIVE_STUDENTS_SQL = """
SELECT CAST(date_log AS DATE) AS day, CAST(count(DISTINCT id_etu_fk) AS BIGINT) AS active_students
FROM connection_logs WHERE date_log IS NOT NULL GROUP BY 1
"""


def daily_connections_per_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections per (calendar day, course id); unknown course ids kept."""
    logs = read_table(spark, tables_dir, "connection_logs")
    return (
        logs.where(F.col("date_log").isNotNull())
        .groupBy(F.to_date("date_log").alias("day"), "id_cours_fk")
        .agg(F.count(F.lit(1)).cast("bigint").alias("connections"))
    )


DAILY_CONNECTIONS_PER_COURSE_SQL = """
SELECT CAST(date_log AS DATE) AS day, id_cours_fk, CAST(count(*) AS BIGINT) AS connections
FROM connection_logs WHERE date_log IS NOT NULL GROUP BY 1, 2
"""


def student_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: enrolments, active enrolments, connections, distinct courses, first and last connection.

    Both fact tables are aggregated per student before the join, and distinct
    courses go through a (student, course) level first, so a very active
    student never lands whole in one task.
    """
    students, enrolments, logs = _tables(spark, tables_dir, "students", "enrolments", "connection_logs")
    enr = enrolments.groupBy("id_etu_fk").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.count(F.when(F.col("status"), 1)).alias("active_enrolments"),
    )
    per_pair = logs.groupBy("id_etu_fk", "id_cours_fk").agg(
        F.count(F.lit(1)).alias("n"), F.min("date_log").alias("lo"), F.max("date_log").alias("hi")
    )
    con = per_pair.groupBy("id_etu_fk").agg(
        F.sum("n").alias("connections"),
        F.count("id_cours_fk").alias("distinct_courses"),
        F.min("lo").alias("first_connection"),
        F.max("hi").alias("last_connection"),
    )
    s = students.select("id_etu")
    out = s.join(enr, s.id_etu == enr.id_etu_fk, "left").drop("id_etu_fk")
    out = out.join(con, out.id_etu == con.id_etu_fk, "left").drop("id_etu_fk")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "id_etu",
        F.coalesce(F.col("enrolments").cast("bigint"), zero).alias("enrolments"),
        F.coalesce(F.col("active_enrolments").cast("bigint"), zero).alias("active_enrolments"),
        F.coalesce(F.col("connections").cast("bigint"), zero).alias("connections"),
        F.coalesce(F.col("distinct_courses").cast("bigint"), zero).alias("distinct_courses"),
        "first_connection",
        "last_connection",
    )


STUDENT_ACTIVITY_SUMMARY_SQL = """
WITH e AS (
  SELECT id_etu_fk, count(*) AS n, count(*) FILTER (WHERE status) AS act
  FROM enrolments GROUP BY 1),
l AS (
  SELECT id_etu_fk, count(*) AS n, count(DISTINCT id_cours_fk) AS dc, min(date_log) AS lo, max(date_log) AS hi
  FROM connection_logs GROUP BY 1)
SELECT s.id_etu,
       CAST(coalesce(e.n, 0) AS BIGINT) AS enrolments,
       CAST(coalesce(e.act, 0) AS BIGINT) AS active_enrolments,
       CAST(coalesce(l.n, 0) AS BIGINT) AS connections,
       CAST(coalesce(l.dc, 0) AS BIGINT) AS distinct_courses,
       l.lo AS first_connection, l.hi AS last_connection
FROM students s LEFT JOIN e ON e.id_etu_fk = s.id_etu LEFT JOIN l ON l.id_etu_fk = s.id_etu
"""


def enrolment_status_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments per calendar month, split by status true, false and NULL."""
    enrolments = read_table(spark, tables_dir, "enrolments")
    return enrolments.groupBy(F.trunc(F.to_date("date_insc"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count(F.when(F.col("status"), 1)).cast("bigint").alias("active"),
        F.count(F.when(~F.col("status"), 1)).cast("bigint").alias("inactive"),
        F.count(F.when(F.col("status").isNull(), 1)).cast("bigint").alias("unknown"),
    )


ENROLMENT_STATUS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', date_insc) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE status) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE NOT status) AS BIGINT) AS inactive,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS unknown
FROM enrolments GROUP BY 1
"""


def approx_distinct_students_per_course(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct students per course id (HyperLogLog++, mergeable partial sketches).

    ``rsd`` is the relative standard deviation; 0.01 keeps every estimate well
    inside a few percent while each partial sketch stays a fixed few kilobytes,
    whatever a course's size.
    """
    logs = read_table(spark, tables_dir, "connection_logs")
    return logs.groupBy("id_cours_fk").agg(
        F.approx_count_distinct("id_etu_fk", rsd).cast("bigint").alias("approx_students")
    )


def dedupe_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One enrolment per (date_insc, id_etu_fk): the first in table order.

    Table order is file path, then row position inside the file.  Files are
    numbered once, so a row's place is one integer and the aggregate stays a
    hash aggregate that reduces keys with many copies before its shuffle.
    """
    enrolments = read_table(spark, tables_dir, "enrolments")
    rows = enrolments.select(
        "date_insc", "id_etu_fk", "status", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    files = rows.select("_file").distinct().select("_file", F.row_number().over(Window.orderBy("_file")).alias("_number"))
    place = F.shiftleft(F.col("_number").cast("bigint"), 40) + F.col("_row")
    # files has a row per file of the table
    ordered = rows.join(F.broadcast(files), "_file").select("date_insc", "id_etu_fk", "status", place.alias("_place"))
    return ordered.groupBy("date_insc", "id_etu_fk").agg(F.min_by("status", "_place").alias("status"))


def assign_serial(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Dense serial numbers 1..n in ascending id order.

    Ids are range-partitioned and sorted inside each partition, then
    checkpointed to the shared checkpoint folder, which fixes which ids each
    partition holds (range boundaries come from sampling) and cuts the
    lineage.  A row's serial is the number of ids in earlier partitions plus
    its position inside its own partition; the running totals are computed
    over one row per partition.  No task ever holds more than one range of
    ids, and the numbering is deterministic.
    """
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = (
        read_table(spark, tables_dir, "students")
        .select("id_etu")
        .repartitionByRange(n_parts, "id_etu")
        .sortWithinPartitions("id_etu")
        .select("id_etu", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    # monotonically_increasing_id puts the partition in the upper bits and the
    # row's position inside the partition in the lower 33 bits
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return ids.join(F.broadcast(offsets), "_part").select(
        "id_etu", (F.col("_before") + position + 1).cast("bigint").alias("serial")
    )


ASSIGN_SERIAL_SQL = """
SELECT id_etu, CAST(row_number() OVER (ORDER BY id_etu) AS BIGINT) AS serial FROM students
"""


# ---------------------------------------------------------------------------
# Constraint checks
# ---------------------------------------------------------------------------

def check_columns(spark: SparkSession, tables_dir: str, max_length: int = NAME_MAX_LENGTH) -> DataFrame:
    """Names and labels longer than the column limit (Unicode characters)."""
    students, courses = _tables(spark, tables_dir, "students", "courses")
    return C.too_long(students, "students", "id_etu", ["prenom", "nom"], max_length).unionByName(
        C.too_long(courses, "courses", "id_cours", ["matiere"], max_length)
    )


CHECK_COLUMNS_SQL = """
SELECT 'students' AS table_name, id_etu AS row_id, 'prenom' AS column_name, 'too_long' AS reason,
       CAST(length(prenom) AS INTEGER) AS length FROM students WHERE length(prenom) > 25
UNION ALL
SELECT 'students', id_etu, 'nom', 'too_long', CAST(length(nom) AS INTEGER) FROM students WHERE length(nom) > 25
UNION ALL
SELECT 'courses', id_cours, 'matiere', 'too_long', CAST(length(matiere) AS INTEGER) FROM courses WHERE length(matiere) > 25
"""


def duplicate_enrolment_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment keys held by several rows (or with a NULL part), with distinct whole rows."""
    enrolments = read_table(spark, tables_dir, "enrolments")
    return C.duplicate_keys_with_variants(enrolments, ["date_insc", "id_etu_fk"], "status").select(
        "date_insc", "id_etu_fk", F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint")
    )


DUPLICATE_ENROLMENT_KEYS_SQL = """
SELECT date_insc, id_etu_fk, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT coalesce(CAST(status AS VARCHAR), 'null')) AS BIGINT) AS distinct_rows
FROM enrolments GROUP BY 1, 2
HAVING count(*) >= 2 OR date_insc IS NULL OR id_etu_fk IS NULL
"""


def duplicate_connection_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connection-log keys (all three columns) held by several rows or with a NULL part."""
    logs = read_table(spark, tables_dir, "connection_logs")
    return C.duplicate_keys(logs, ["id_etu_fk", "id_cours_fk", "date_log"]).withColumn(
        "row_count", F.col("row_count").cast("bigint")
    )


DUPLICATE_CONNECTION_ROWS_SQL = """
SELECT id_etu_fk, id_cours_fk, date_log, CAST(count(*) AS BIGINT) AS row_count
FROM connection_logs GROUP BY 1, 2, 3
HAVING count(*) >= 2 OR id_etu_fk IS NULL OR id_cours_fk IS NULL OR date_log IS NULL
"""


def orphan_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments whose student does not exist."""
    enrolments, students = _tables(spark, tables_dir, "enrolments", "students")
    return C.orphans(enrolments, "id_etu_fk", students, "id_etu")


ORPHAN_ENROLMENTS_SQL = """
SELECT date_insc, id_etu_fk, status FROM enrolments
WHERE id_etu_fk IS NOT NULL AND id_etu_fk NOT IN (SELECT id_etu FROM students)
"""


def orphan_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connection-log rows whose student or course does not exist, with both flags."""
    logs, students, courses = _tables(spark, tables_dir, "connection_logs", "students", "courses")
    flagged = C.flag_missing_parent(logs, "id_etu_fk", students, "id_etu", "missing_student")
    flagged = C.flag_missing_parent(flagged, "id_cours_fk", courses, "id_cours", "missing_course")
    return flagged.where(F.col("missing_student") | F.col("missing_course")).select(
        "id_etu_fk", "id_cours_fk", "date_log", "missing_student", "missing_course"
    )


ORPHAN_CONNECTIONS_SQL = """
SELECT l.id_etu_fk, l.id_cours_fk, l.date_log,
       (l.id_etu_fk IS NOT NULL AND s.id_etu IS NULL) AS missing_student,
       (l.id_cours_fk IS NOT NULL AND c.id_cours IS NULL) AS missing_course
FROM connection_logs l
LEFT JOIN students s ON s.id_etu = l.id_etu_fk
LEFT JOIN courses c ON c.id_cours = l.id_cours_fk
WHERE (l.id_etu_fk IS NOT NULL AND s.id_etu IS NULL) OR (l.id_cours_fk IS NOT NULL AND c.id_cours IS NULL)
"""


def constraint_audit(spark: SparkSession, tables_dir: str, max_length: int = NAME_MAX_LENGTH) -> DataFrame:
    """Every declared constraint of the course schema with its number of violating rows.

    Each fact table is first reduced to one row per distinct key with its row
    count (partial aggregation), and the parent checks join those reduced
    rows, so the audit costs one shuffle of each fact table.
    """
    students, courses, enrolments, logs = _tables(
        spark, tables_dir, "students", "courses", "enrolments", "connection_logs"
    )
    s_counts = students.agg(
        F.count(F.when(F.char_length("prenom") > max_length, 1)).alias("too_long_prenom"),
        F.count(F.when(F.char_length("nom") > max_length, 1)).alias("too_long_nom"),
    )
    c_counts = courses.agg(F.count(F.when(F.char_length("matiere") > max_length, 1)).alias("too_long_matiere"))

    e_keys = enrolments.groupBy("date_insc", "id_etu_fk").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status").isNull(), 1)).alias("null_status")
    )
    e_keys = C.flag_missing_parent(e_keys, "id_etu_fk", students, "id_etu", "orphan")
    e_null_key = C.any_null(["date_insc", "id_etu_fk"])
    e_counts = e_keys.agg(
        F.sum("null_status").alias("null_status"),
        F.sum(F.when(~e_null_key, F.col("n") - 1)).alias("duplicate_key"),
        F.sum(F.when(F.col("orphan"), F.col("n"))).alias("orphan_student"),
    )

    key3 = ["id_etu_fk", "id_cours_fk", "date_log"]
    l_keys = logs.groupBy(*key3).agg(F.count(F.lit(1)).alias("n"))
    l_keys = C.flag_missing_parent(l_keys, "id_etu_fk", students, "id_etu", "orphan_s")
    l_keys = C.flag_missing_parent(l_keys, "id_cours_fk", courses, "id_cours", "orphan_c")
    l_counts = l_keys.agg(
        F.sum(F.when(F.col("date_log").isNull(), F.col("n"))).alias("null_date_log"),
        F.sum(F.when(~C.any_null(key3), F.col("n") - 1)).alias("duplicate_key"),
        F.sum(F.when(F.col("orphan_s"), F.col("n"))).alias("orphan_student"),
        F.sum(F.when(F.col("orphan_c"), F.col("n"))).alias("orphan_course"),
    )

    def rows(counts: DataFrame, table: str, checks: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("v")) for c in checks])
        return counts.select(F.lit(table).alias("table_name"), F.inline(pairs)).select(
            "table_name", "check_name", F.coalesce("v", F.lit(0)).cast("bigint").alias("violations")
        )

    return (
        rows(s_counts, "students", ["too_long_prenom", "too_long_nom"])
        .unionByName(rows(c_counts, "courses", ["too_long_matiere"]))
        .unionByName(rows(e_counts, "enrolments", ["null_status", "duplicate_key", "orphan_student"]))
        .unionByName(
            rows(l_counts, "connection_logs", ["null_date_log", "duplicate_key", "orphan_student", "orphan_course"])
        )
    )


CONSTRAINT_AUDIT_SQL = """
SELECT 'students' AS table_name, 'too_long_prenom' AS check_name,
       CAST(count(*) FILTER (WHERE length(prenom) > 25) AS BIGINT) AS violations FROM students
UNION ALL SELECT 'students', 'too_long_nom', count(*) FILTER (WHERE length(nom) > 25) FROM students
UNION ALL SELECT 'courses', 'too_long_matiere', count(*) FILTER (WHERE length(matiere) > 25) FROM courses
UNION ALL SELECT 'enrolments', 'null_status', count(*) FILTER (WHERE status IS NULL) FROM enrolments
UNION ALL SELECT 'connection_logs', 'null_date_log', count(*) FILTER (WHERE date_log IS NULL) FROM connection_logs
UNION ALL SELECT 'enrolments', 'duplicate_key',
  (SELECT count(*) - count(DISTINCT (date_insc, id_etu_fk)) FROM enrolments
   WHERE date_insc IS NOT NULL AND id_etu_fk IS NOT NULL)
UNION ALL SELECT 'connection_logs', 'duplicate_key',
  (SELECT count(*) - count(DISTINCT (id_etu_fk, id_cours_fk, date_log)) FROM connection_logs
   WHERE id_etu_fk IS NOT NULL AND id_cours_fk IS NOT NULL AND date_log IS NOT NULL)
UNION ALL SELECT 'enrolments', 'orphan_student',
  (SELECT count(*) FROM enrolments WHERE id_etu_fk IS NOT NULL AND id_etu_fk NOT IN (SELECT id_etu FROM students))
UNION ALL SELECT 'connection_logs', 'orphan_student',
  (SELECT count(*) FROM connection_logs WHERE id_etu_fk IS NOT NULL AND id_etu_fk NOT IN (SELECT id_etu FROM students))
UNION ALL SELECT 'connection_logs', 'orphan_course',
  (SELECT count(*) FROM connection_logs WHERE id_cours_fk IS NOT NULL AND id_cours_fk NOT IN (SELECT id_cours FROM courses))
"""


SESSION_GAP_SECONDS = 30 * 60  # inactivity that ends a study session


def student_sessions(spark: SparkSession, tables_dir: str, gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """Per student with connections: connections and study sessions (a gap over 30 minutes ends one).

    Rows with NULL time are left out; orphan students are included as they
    appear in the logs.
    """
    from tidemark.functions.timestamps import micros_from_ntz
    from tidemark.operators.counters import sessions

    logs = read_table(spark, tables_dir, "connection_logs").where(F.col("date_log").isNotNull())
    events = logs.select("id_etu_fk", micros_from_ntz(F.col("date_log")).alias("tsu"))
    return sessions(events, "id_etu_fk", gap_seconds).withColumnRenamed("events", "connections")


STUDENT_SESSIONS_SQL = """
WITH l AS (
  SELECT id_etu_fk, date_log,
         lag(date_log) OVER (PARTITION BY id_etu_fk ORDER BY date_log) AS prev
  FROM connection_logs WHERE date_log IS NOT NULL)
SELECT id_etu_fk, CAST(count(*) AS BIGINT) AS connections,
       CAST(count(*) FILTER (WHERE prev IS NULL OR epoch_us(date_log) - epoch_us(prev) > 1800000000) AS BIGINT) AS sessions
FROM l GROUP BY id_etu_fk
"""


def course_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course labels that differ only in case or surrounding spaces: likely duplicated catalogue entries.

    One row per course whose normalised label (trimmed, lower case) is shared
    with a course spelled differently; ``variants`` counts the distinct
    spellings of that normalised label.
    """
    courses = read_table(spark, tables_dir, "courses").where(F.col("matiere").isNotNull())
    norm = courses.withColumn("normalised", F.lower(F.trim("matiere")))
    # the catalogue is a small fixed table: one window per normalised label,
    # holding that label's few spellings, replaces a count and a join
    spellings = F.size(F.collect_set("matiere").over(Window.partitionBy("normalised")))
    return (
        norm.withColumn("variants", spellings.cast("bigint"))
        .where(F.col("variants") > 1)
        .select("id_cours", "matiere", "normalised", "variants")
    )


COURSE_LABEL_VARIANTS_SQL = """
WITH n AS (SELECT id_cours, matiere, lower(trim(matiere)) AS normalised FROM courses WHERE matiere IS NOT NULL),
v AS (SELECT normalised, count(DISTINCT matiere) AS variants FROM n GROUP BY 1)
SELECT n.id_cours, n.matiere, n.normalised, CAST(v.variants AS BIGINT) AS variants
FROM n JOIN v USING (normalised) WHERE v.variants > 1
"""
