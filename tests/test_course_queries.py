"""Course-database queries against their SQL statements, on the shared tables and the odd tables."""

import pytest

from compare import assert_same_rows, duckdb_rows, spark_rows
from tidemark.plans import course_insights as CI
from tidemark.plans import courses as Q

WITH_SQL = [
    ("connections_by_course_name", Q.CONNECTIONS_BY_COURSE_NAME_SQL),
    ("connections_by_course_id", Q.CONNECTIONS_BY_COURSE_ID_SQL),
    ("enrolled_students", Q.ENROLLED_STUDENTS_SQL),
    ("enrolments_per_course", Q.ENROLMENTS_PER_COURSE_SQL),
    ("connections_per_course", Q.CONNECTIONS_PER_COURSE_SQL),
    ("enrolments_at_instant", Q.ENROLMENTS_AT_INSTANT_SQL),
    ("students_by_surname", Q.STUDENTS_BY_SURNAME_SQL),
    ("course_audience", Q.COURSE_AUDIENCE_SQL),
    ("daily_active_students", Q.DAILY_ACTIVE_STUDENTS_SQL),
    ("daily_connections_per_course", Q.DAILY_CONNECTIONS_PER_COURSE_SQL),
    ("student_activity_summary", Q.STUDENT_ACTIVITY_SUMMARY_SQL),
    ("enrolment_status_by_month", Q.ENROLMENT_STATUS_BY_MONTH_SQL),
    ("assign_serial", Q.ASSIGN_SERIAL_SQL),
    ("check_columns", Q.CHECK_COLUMNS_SQL),
    ("duplicate_enrolment_keys", Q.DUPLICATE_ENROLMENT_KEYS_SQL),
    ("duplicate_connection_rows", Q.DUPLICATE_CONNECTION_ROWS_SQL),
    ("orphan_enrolments", Q.ORPHAN_ENROLMENTS_SQL),
    ("orphan_connections", Q.ORPHAN_CONNECTIONS_SQL),
    ("constraint_audit", Q.CONSTRAINT_AUDIT_SQL),
    ("course_label_variants", Q.COURSE_LABEL_VARIANTS_SQL),
]


@pytest.mark.parametrize("name,sql", WITH_SQL, ids=[n for n, _ in WITH_SQL])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    df = getattr(Q, name)(spark, tables)
    _, expected = duckdb_rows(tables, sql)
    assert_same_rows(spark_rows(df), expected)


def test_sorted_descending(spark, sf001):
    for name in ("enrolments_per_course", "connections_per_course"):
        counts = [r.nb_inscrits for r in getattr(Q, name)(spark, sf001).collect()]
        assert counts == sorted(counts, reverse=True)


def test_approx_distinct_within_bounds(spark, sf001):
    _, exact = duckdb_rows(sf001, "SELECT id_cours_fk, count(DISTINCT id_etu_fk) FROM connection_logs GROUP BY 1")
    exact = dict(exact)
    approx = {r.id_cours_fk: r.approx_students for r in Q.approx_distinct_students_per_course(spark, sf001).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - v) / v for k, v in exact.items() if v]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(approx[k] == 1 for k, v in exact.items() if v == 1)


def test_dedupe_enrolments_keeps_first_row(spark, odd):
    _, first = duckdb_rows(
        odd,
        """SELECT date_insc, id_etu_fk, first(status ORDER BY file_row_number) FROM
           (SELECT *, file_row_number FROM read_parquet('%s/enrolments.parquet', file_row_number = true))
           GROUP BY 1, 2""" % odd,
    )
    assert_same_rows(spark_rows(Q.dedupe_enrolments(spark, odd)), first)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_student_sessions_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    _, expected = duckdb_rows(tables, Q.STUDENT_SESSIONS_SQL)
    assert_same_rows(spark_rows(Q.student_sessions(spark, tables)), expected)


def test_sessions_across_bucket_edges(spark):
    from tidemark.operators.counters import sessions

    # made-up event times in seconds; breaks at gaps over 100 s, buckets of 60 s
    times = [0, 50, 100, 130, 300, 301, 302, 500, 610, 1000]
    df = spark.createDataFrame([("k", t * 1_000_000) for t in times], "k string, tsu long")
    row = sessions(df, "k", 100, bucket_seconds=60).collect()[0]
    assert (row.events, row.sessions) == (10, 5)


def test_assign_serial_ignores_partitioning(spark, sf001):
    one = spark_rows(Q.assign_serial(spark, sf001, partitions=1))
    many = spark_rows(Q.assign_serial(spark, sf001, partitions=7))
    assert sorted(one) == sorted(many)
    assert sorted(s for _, s in one) == list(range(1, len(one) + 1))


def test_command_line_runs_a_query(spark, sf001, scratch):
    from tidemark.__main__ import find_query, main

    assert find_query("connections_per_course") is Q.connections_per_course
    assert find_query("no_such_query") is None
    assert find_query("read_table") is None  # a helper, not a query
    out = scratch + "/result"
    assert main(["connections_per_course", sf001, "--out", out]) == 0
    _, expected = duckdb_rows(sf001, Q.CONNECTIONS_PER_COURSE_SQL)
    assert_same_rows(spark_rows(spark.read.parquet(out)), expected)


@pytest.mark.parametrize("name", ["enrolment_cohort_retention", "related_courses"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_course_insights_match_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    _, expected = duckdb_rows(tables, getattr(CI, f"{name.upper()}_SQL"))
    assert expected
    assert_same_rows(spark_rows(getattr(CI, name)(spark, tables)), expected)
