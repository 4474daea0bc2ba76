"""Generators: sizes, key ranges, NULL shares, determinism and independence from partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from tidemark.operators import constraints as C
from tidemark.operators import generate as G

AS_OF = dt.datetime(2025, 9, 1)


def test_name_and_subject_lists():
    names = G.name_list()
    assert len(names) == 150 and len(set(names)) == 148
    assert len(G.SUBJECTS) == 45 == len(set(G.SUBJECTS))


def test_courses_catalogue(spark):
    courses = G.generate_courses(spark).collect()
    assert len(courses) == 900
    by_id = {r.id_cours: r.matiere for r in courses}
    assert by_id[43] == f"{G.SUBJECTS[42]} 1"
    assert by_id[46] == f"{G.SUBJECTS[0]} 2"
    assert len(set(by_id.values())) == 900


def test_students_shape_and_null_shares(spark):
    n = 20_000
    students = G.generate_students(spark, n)
    row = students.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("id_etu").alias("ids"),
        F.min("id_etu").alias("lo"), F.max("id_etu").alias("hi"),
        F.avg(F.col("prenom").isNull().cast("double")).alias("null_first"),
        F.avg(F.col("nom").isNull().cast("double")).alias("null_last"),
    ).collect()[0]
    assert (row.n, row.ids, row.lo, row.hi) == (n, n, 1, n)
    assert abs(row.null_first - 0.25) < 0.02
    assert abs(row.null_last - 0.2575) < 0.02
    # the first surname entry is never drawn (indexes start at 2)
    marked = G.generate_students(spark, n, last_names=["first-entry"] + G.name_list()[1:])
    assert marked.where(F.col("nom") == "first-entry").count() == 0


def test_generators_ignore_partitioning(spark):
    a = spark_rows(G.generate_connections(spark, 5_000, 200_000, 900, AS_OF, partitions=1))
    b = spark_rows(G.generate_connections(spark, 5_000, 200_000, 900, AS_OF, partitions=7))
    assert sorted(a) == sorted(b)


def test_fact_ranges_and_keys(spark):
    enr = G.generate_enrolments(spark, 50_000, 200_000, AS_OF)
    r = enr.agg(
        F.min("id_etu_fk"), F.max("id_etu_fk"), F.min("date_insc"), F.max("date_insc"),
        F.avg(F.col("status").cast("double")),
    ).collect()[0]
    assert 1 <= r[0] and r[1] <= 200_000
    assert AS_OF - dt.timedelta(days=365) <= r[2] and r[3] <= AS_OF
    assert abs(r[4] - 0.5) < 0.02
    logs = G.generate_connections(spark, 50_000, 200_000, 900, AS_OF)
    c = logs.agg(F.min("id_cours_fk"), F.max("id_cours_fk")).collect()[0]
    assert 1 <= c[0] and c[1] <= 900
    # generated keys pass the primary-key check almost surely
    assert C.duplicate_keys(enr, ["date_insc", "id_etu_fk"]).count() == 0


def test_check_columns_reasons(spark):
    df = spark.createDataFrame([(1, "ok"), (2, None), (3, "x" * 30)], "id int, name string")
    valid, rejected = C.check_columns(df, not_null=["name"], max_length={"name": 25})
    assert [r.id for r in valid.collect()] == [1]
    assert {r.id: r.reasons for r in rejected.collect()} == {2: ["null_name"], 3: ["too_long_name"]}
