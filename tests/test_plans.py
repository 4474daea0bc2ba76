"""Physical-plan checks: JVM-only expressions, pushed-down filters, pruned columns, shuffle counts."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.timestamps import MICROS
from tidemark.operators import counters as CT
from tidemark.operators import load as L
from tidemark.operators import relational as R
from tidemark.operators import series as S
from tidemark.plans import course_loads as CL
from tidemark.plans import courses as C
from tidemark.plans import documents as D
from tidemark.plans import monitoring as M
from tidemark.plans import timings as T
from tidemark.streaming import late_rows as LR


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    (C, "connections_by_course_name"), (C, "connections_per_course"), (C, "enrolments_per_course"),
    (C, "constraint_audit"), (C, "student_activity_summary"), (C, "assign_serial"),
    (D, "ingest_payloads"), (D, "flatten_positions"), (D, "count_by_type"), (D, "filter_docs_latitude"),
    (M, "counter_rate"), (M, "cpu_usage_pct"), (M, "top_queries_by_time"), (M, "scrape_gaps"),
    (M, "statement_latency_report"), (T, "compare_timings"),
]


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_no_python_in_plan(spark, sf001, module, name):
    text = plan(getattr(module, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_course_id_filter_reaches_the_log_scan(spark, sf001):
    text = plan(C.connections_by_course_id(spark, sf001))
    assert "PushedFilters: [IsNotNull(id_cours_fk), EqualTo(id_cours_fk,43)" in text


def test_threshold_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(D.filter_positions_latitude(spark, sf001))
    assert "GreaterThan(lattitude,0.0)" in text
    assert "ReadSchema: struct<timestamp:timestamp_ntz,lattitude:double,longitude:double>" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(C.daily_connections_per_course(spark, sf001))
    assert "ReadSchema: struct<id_cours_fk:bigint,date_log:timestamp_ntz>" in text


def test_enrolments_per_course_builds_no_product(spark, sf001):
    text = plan(C.enrolments_per_course(spark, sf001))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_rate_is_one_shuffle_of_samples(spark, sf001):
    text = plan(M.counter_rate(spark, sf001))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    # one shuffle by (metric, labels, bucket); the other is the one-row-per-metric bound
    assert len(exchanges) == 2
    assert any("bucket" in line for line in exchanges)
    assert not any(", t#" in line for line in exchanges)


SHUFFLED_BY_ROWS = "REPARTITION_BY_NUM"  # a number of tasks that adaptive execution keeps


@pytest.fixture()
def few_rows_per_task(monkeypatch):
    monkeypatch.setattr(R, "ROWS_PER_TASK", 10)


def test_tasks_grow_with_the_rows_up_to_the_shuffle_partitions(spark, few_rows_per_task):
    tasks = [R.shuffle_by_key(spark.range(n), "id").rdd.getNumPartitions() for n in (35, 1000)]
    assert tasks == [4, 100]


def _series(spark):
    rows = spark.range(100).selectExpr("'m' AS metric", "'a=\"b\"' AS labels", "timestamp_seconds(id * 15) AS ts", "double(id) AS value")
    return rows.withColumn("tsu", F.unix_micros("ts"))


def test_rollup_sizes_its_tasks_by_rows(spark, few_rows_per_task):
    assert SHUFFLED_BY_ROWS in plan(CT.rollup(_series(spark), ["metric", "labels"]))


def test_rates_size_their_tasks_by_rows(spark, few_rows_per_task):
    assert SHUFFLED_BY_ROWS in plan(S.counter_rate(_series(spark), 300))


def test_rates_take_more_tasks_than_shuffle_partitions_for_many_rows(spark, few_rows_per_task):
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 8
    assert f", 10), {SHUFFLED_BY_ROWS}" in plan(S.counter_rate(_series(spark), 300))


def test_steps_of_a_stream_size_their_tasks_by_rows(spark, few_rows_per_task):
    text = plan(S.sample_at_steps(_series(spark), steps=(None, 1500 * MICROS)))
    assert SHUFFLED_BY_ROWS in text


def test_snapshot_copies_are_removed_in_tasks_sized_by_rows(spark, few_rows_per_task):
    snapshots = spark.range(100).selectExpr(
        "timestamp_seconds(id) AS ts", "'t' AS target", "id AS queryid", "id AS dbid", "'q' AS query", "id AS calls",
        "double(id) AS total_time", "id AS rows", "id AS shared_blks_hit", "id AS shared_blks_read",
    )
    assert SHUFFLED_BY_ROWS in plan(S.statement_metrics(snapshots))


def test_sessions_size_both_steps_by_rows(spark, few_rows_per_task):
    assert plan(CT.sessions(_series(spark), "metric", 60)).count(SHUFFLED_BY_ROWS) == 2


def test_lateness_sizes_its_tasks_by_rows(spark, few_rows_per_task):
    rows = spark.range(100).selectExpr("'scrape_samples' AS table_name", "'f' AS file", "id AS row", "timestamp_seconds(id) AS ts")
    assert SHUFFLED_BY_ROWS in plan(LR.with_lateness(rows, {LR.SAMPLES: None, LR.SNAPSHOTS: None}))


def test_copies_are_counted_in_tasks_sized_by_rows(spark, few_rows_per_task):
    assert plan(CL._mark_duplicates(spark.range(100), ["id"], [])).count(SHUFFLED_BY_ROWS) >= 2


def test_stored_keys_are_not_broadcast(spark, scratch):
    spark.range(100).write.parquet(scratch + "/t")
    assert "BroadcastExchange" not in plan(L.new_keys_only(spark, spark.range(50, 150), scratch + "/t", ["id"]))
