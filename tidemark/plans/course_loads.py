"""Loading the raw course tables into typed, constraint-checked tables.

Parquet enforces no constraint, so each load applies the schema's
constraints itself: rows breaking one go to a rejects table with the reason,
the rest are written.  Duplicate keys are resolved with aggregations (one
kept row per key, the copies rejected), never with a window over a key, so
a key with very many copies costs one counter, not one task.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidemark.operators import constraints as C
from tidemark.operators import load as L
from tidemark.operators.relational import shuffle_by_key
from tidemark.plans.courses import NAME_MAX_LENGTH
from tidemark.session import new_work_dir
from tidemark.sources import read_table

SCHEMAS = {
    "students": StructType([
        StructField("id_etu", LongType(), False),
        StructField("prenom", StringType(), True),
        StructField("nom", StringType(), True),
    ]),
    "courses": StructType([
        StructField("id_cours", LongType(), False),
        StructField("matiere", StringType(), True),
    ]),
    "enrolments": StructType([
        StructField("date_insc", TimestampNTZType(), False),
        StructField("id_etu_fk", LongType(), False),
        StructField("status", BooleanType(), False),
    ]),
    "connection_logs": StructType([
        StructField("id_etu_fk", LongType(), False),
        StructField("id_cours_fk", LongType(), False),
        StructField("date_log", TimestampNTZType(), False),
    ]),
}
KEYS = {
    "students": ["id_etu"],
    "courses": ["id_cours"],
    "enrolments": ["date_insc", "id_etu_fk"],
    "connection_logs": ["id_etu_fk", "id_cours_fk", "date_log"],
}
REJECTS_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("reason", StringType(), False),
    StructField("row", StringType(), True),
])


def _too_long(*cols: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | (F.coalesce(F.char_length(c), F.lit(0)) > NAME_MAX_LENGTH)
    return out


def _reason(*rules: tuple[Column, str]) -> Column:
    out = None
    for cond, name in reversed(rules):
        out = F.when(cond, F.lit(name)) if out is None else F.when(cond, F.lit(name)).otherwise(out)
    return out


def _rejects(df: DataFrame, table: str) -> DataFrame:
    cols = [f.name for f in SCHEMAS[table].fields]
    return df.select(F.lit(table).alias("table_name"), "reason", F.to_json(F.struct(*cols)).alias("row"))


COPIES_AT_ONCE = 10_000  # longest array made when a row's copies are written out again
COUNTING_TASKS = 64  # tasks over which the copies of one row are counted


def _mark_duplicates(df: DataFrame, key: list[str], rest: list[str], counted: DataFrame | None = None) -> DataFrame:
    """Every row of ``df`` with ``reason``: NULL for one kept row per key, 'duplicate_key' for the others.

    Rows are first counted per distinct whole row, the copies of one in up to
    ``COUNTING_TASKS`` tasks; each key then holds only its few distinct variants, a bounded
    list of which the least is kept.  The counts are then expanded back into
    rows; the copies of a row with very many are made in many tasks.

    Most rows have no copy, so counting them where they are read would hold a whole
    input file in memory; they are shuffled first, into tasks sized by the rows of ``counted`` (``df`` itself if None).
    """
    cols = key + rest
    counted = df if counted is None else counted
    dealt = shuffle_by_key(df.withColumn("_deal", F.monotonically_increasing_id() % COUNTING_TASKS), *cols, "_deal", counted=counted)
    partly = dealt.groupBy(*cols, "_deal").agg(F.count(F.lit(1)).alias("_n"))
    distinct = shuffle_by_key(partly, *key, counted=counted).groupBy(*cols).agg(F.sum("_n").alias("_n"))
    if rest:
        per_key = distinct.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(*rest, "_n"))).alias("_variants"))
        rows = per_key.select(*key, F.posexplode("_variants").alias("_pos", "_v")).select(
            *key, *[F.col(f"_v.{c}").alias(c) for c in rest], F.col("_v._n").alias("_n"), "_pos"
        )
    else:
        rows = distinct.withColumn("_pos", F.lit(0))
    starts = F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(COPIES_AT_ONCE))).alias("_from")
    few, many = (rows.where(c).select(*cols, "_pos", "_n", starts) for c in (f"_n <= {COPIES_AT_ONCE}", f"_n > {COPIES_AT_ONCE}"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = few.unionByName(many.repartition(tasks, "_from", *cols))
    last = F.least(F.col("_from") + COPIES_AT_ONCE, F.col("_n"))
    copies = copies.select(*cols, "_pos", F.explode(F.sequence(F.col("_from") + 1, last)).alias("_copy"))
    kept = (F.col("_pos") == 0) & (F.col("_copy") == 1)
    return copies.select(*cols, F.when(kept, F.lit(None).cast("string")).otherwise(F.lit("duplicate_key")).alias("reason"))


def classified_course_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Every row of each of the four tables with ``reason``: NULL to keep, else why it is rejected."""
    students, courses, enrolments, logs = (
        read_table(spark, tables_dir, n) for n in ("students", "courses", "enrolments", "connection_logs")
    )
    out = {}
    out["students"] = students.withColumn(
        "reason", _reason((F.col("id_etu").isNull(), "null_key"), (_too_long("prenom", "nom"), "too_long"))
    )
    out["courses"] = courses.withColumn(
        "reason", _reason((F.col("id_cours").isNull(), "null_key"), (_too_long("matiere"), "too_long"))
    )

    e = C.flag_missing_parent(enrolments, "id_etu_fk", students, "id_etu", "_orphan")
    e = e.withColumn("reason", _reason(
        (F.col("date_insc").isNull() | F.col("id_etu_fk").isNull(), "null_key"),
        (F.col("status").isNull(), "null_status"),
        (F.col("_orphan"), "orphan_student"),
    )).drop("_orphan")
    out["enrolments"] = e.where(F.col("reason").isNotNull()).unionByName(
        _mark_duplicates(e.where(F.col("reason").isNull()).drop("reason"), KEYS["enrolments"], ["status"], enrolments)
    )

    g = C.flag_missing_parent(logs, "id_etu_fk", students, "id_etu", "_orphan_s")
    g = C.flag_missing_parent(g, "id_cours_fk", courses, "id_cours", "_orphan_c")
    g = g.withColumn("reason", _reason(
        (F.col("id_etu_fk").isNull() | F.col("id_cours_fk").isNull(), "null_key"),
        (F.col("date_log").isNull(), "null_date_log"),
        (F.col("_orphan_s"), "orphan_student"),
        (F.col("_orphan_c"), "orphan_course"),
    )).drop("_orphan_s", "_orphan_c")
    out["connection_logs"] = g.where(F.col("reason").isNotNull()).unionByName(
        _mark_duplicates(g.where(F.col("reason").isNull()).drop("reason"), KEYS["connection_logs"], [], logs)
    )
    return out


def build_course_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None, drop: bool = False) -> DataFrame:
    """Load the four raw tables into typed tables under ``out_dir`` and report per table.

    Each typed table is created when missing and replaced on a rerun (with
    ``drop`` it is first replaced by an empty table): these two replacements,
    of the typed tables and of ``<out_dir>/rejects`` (table, reason and the row
    as JSON), are the only writes that overwrite.  Each table's checks run
    once: the classified rows stay on the executors' disks until both outcomes
    are written.  Returns rows read, written and rejected per table, counted
    from the written tables.
    """
    out_dir = out_dir or new_work_dir(spark, "course-tables")
    rejects_path = os.path.join(out_dir, "rejects")
    reports = []
    for i, (table, classified) in enumerate(classified_course_tables(spark, tables_dir).items()):
        classified = classified.persist(StorageLevel.DISK_ONLY)
        path = os.path.join(out_dir, table)
        if drop:
            L.ensure_table(spark, path, SCHEMAS[table], drop=True)
        # the overwrite creates the typed table when missing and replaces it on a rerun
        L.conform(classified.where(F.col("reason").isNull()), SCHEMAS[table]).write.mode("overwrite").parquet(path)
        bad = _rejects(classified.where(F.col("reason").isNotNull()), table)
        bad.write.mode("overwrite" if i == 0 else "append").parquet(rejects_path)
        classified.unpersist()
        reports.append(table)

    written = None
    for table in reports:
        part = spark.read.parquet(os.path.join(out_dir, table)).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(table).alias("table_name"), "rows_written"
        )
        written = part if written is None else written.unionByName(part)
    rejected = spark.read.parquet(rejects_path).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    return written.join(rejected, "table_name", "left").select(
        "table_name",
        (F.col("rows_written") + F.coalesce("rows_rejected", F.lit(0))).cast("bigint").alias("rows_read"),
        F.col("rows_written").cast("bigint"),
        F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
    )


CONNECTIONS_SCHEMA = SCHEMAS["connection_logs"]


def load_connections(spark: SparkSession, logs: DataFrame, target_dir: str, rejects_dir: str | None = None) -> None:
    """Merge connection-log rows into the typed table at ``target_dir``.

    Rows with a NULL part are rejected (written to ``rejects_dir`` when
    given); keys already in the table are skipped; each new key is appended
    once.  The append commits atomically, so a stopped run leaves the table
    unchanged and running it again (or any split of the input into batches)
    gives the same table.
    """
    key = KEYS["connection_logs"]
    if rejects_dir:
        bad = logs.where(C.any_null(key)).withColumn(
            "reason", F.when(F.col("date_log").isNull(), "null_date_log").otherwise("null_key")
        )
        _rejects(bad, "connection_logs").write.mode("append").parquet(rejects_dir)
    L.insert_new_keys(spark, logs.where(~C.any_null(key)), target_dir, key, CONNECTIONS_SCHEMA, prune_on="date_log")


def incremental_connection_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all connection logs into a fresh typed table, skipping keys already present."""
    work = out_dir or new_work_dir(spark, "connections")
    target = os.path.join(work, "connections")
    load_connections(spark, read_table(spark, tables_dir, "connection_logs"), target, os.path.join(work, "rejects"))
    return spark.read.parquet(target)


INCREMENTAL_CONNECTION_LOAD_SQL = """
SELECT DISTINCT id_etu_fk, id_cours_fk, date_log FROM connection_logs
WHERE id_etu_fk IS NOT NULL AND id_cours_fk IS NOT NULL AND date_log IS NOT NULL
"""
