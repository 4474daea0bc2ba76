"""Typed-table loads and streaming jobs: reruns, batch splits, restarts and batch equivalence."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows, spark_rows
from tidemark.operators import load as L
from tidemark.plans import course_loads as CL
from tidemark.plans import documents as PD
from tidemark.streaming import connections as SC
from tidemark.streaming import documents as SD


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_build_course_tables_report(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    report = {r.table_name: r for r in CL.build_course_tables(spark, tables, out_dir=scratch).collect()}
    for table in ("students", "courses", "enrolments", "connection_logs"):
        raw = spark.read.parquet(os.path.join(tables, f"{table}.parquet")).count()
        r = report[table]
        assert r.rows_read == raw == r.rows_written + r.rows_rejected
        written = spark.read.parquet(os.path.join(scratch, table))
        key = CL.KEYS[table]
        assert written.count() == written.select(*key).distinct().count()
    # every written enrolment and log row has its parents and no NULL
    enr = spark.read.parquet(os.path.join(scratch, "enrolments"))
    assert enr.where(F.col("status").isNull()).count() == 0
    students = spark.read.parquet(os.path.join(tables, "students.parquet"))
    assert enr.join(students, enr.id_etu_fk == students.id_etu, "left_anti").count() == 0
    again = {r.table_name: tuple(r) for r in CL.build_course_tables(spark, tables, out_dir=scratch).collect()}
    assert again == {k: tuple(v) for k, v in report.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_connection_load_in_batches_and_reruns(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    logs = spark.read.parquet(os.path.join(tables, "connection_logs.parquet"))
    target = os.path.join(scratch, "target")
    parts = logs.randomSplit([0.3, 0.3, 0.4], seed=7)
    for part in parts:
        CL.load_connections(spark, part, target)
    CL.load_connections(spark, logs, target)  # a full rerun adds nothing
    _, expected = duckdb_rows(tables, CL.INCREMENTAL_CONNECTION_LOAD_SQL)
    assert_same_rows(spark_rows(spark.read.parquet(target)), expected)
    one_go = CL.incremental_connection_load(spark, tables, out_dir=os.path.join(scratch, "one"))
    assert_same_rows(spark_rows(one_go), expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_connection_counts_matches_sql(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    got = SC.stream_connection_counts(spark, tables, out_dir=scratch)
    _, expected = duckdb_rows(tables, SC.STREAM_CONNECTION_COUNTS_SQL)
    assert_same_rows(spark_rows(got), expected)


def _split_into_files(spark, tables, name, folder, files):
    df = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    df.repartition(files).write.parquet(folder)
    return folder


def test_counts_survive_restart_with_late_files(spark, sf001, scratch):
    logs = spark.read.parquet(os.path.join(sf001, "connection_logs.parquet"))
    src = os.path.join(scratch, "src")
    first, second = logs.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(src + "/a")
    stream = spark.readStream.schema(logs.schema).option("recursiveFileLookup", "true").parquet(src)
    out, ck = os.path.join(scratch, "changes"), os.path.join(scratch, "ck")
    SC.start_hourly_counts(stream, out, ck).awaitTermination()
    second.repartition(2).write.parquet(src + "/b")  # later rows, some for hours already counted
    SC.start_hourly_counts(stream, out, ck).awaitTermination()  # restart from the checkpoint
    courses = spark.read.parquet(os.path.join(sf001, "courses.parquet"))
    got = SC.hourly_counts_result(spark, out, courses)
    _, expected = duckdb_rows(sf001, SC.STREAM_CONNECTION_COUNTS_SQL)
    assert_same_rows(spark_rows(got), expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_document_stream_equals_batch_append(spark, request, which, scratch):
    tables = request.getfixturevalue(which)
    streamed = SD.stream_documents(spark, tables, out_dir=os.path.join(scratch, "s"))
    batch = PD.append_documents(spark, tables, collection_dir=os.path.join(scratch, "b"))
    assert_same_rows(spark_rows(streamed), spark_rows(batch))


def test_flush_in_bounded_batches_and_replay(spark, sf001, scratch):
    src = _split_into_files(spark, sf001, "responses", os.path.join(scratch, "src"), 7)
    work = os.path.join(scratch, "w")
    got = SD.flush_in_batches(spark, sf001, max_files=2, out_dir=work, source_dir=src)
    expected = spark_rows(PD.append_documents(spark, sf001, collection_dir=os.path.join(scratch, "b")))
    assert_same_rows(spark_rows(got), expected)
    batches = [f for f in os.listdir(os.path.join(work, "checkpoint", "offsets")) if f.isdigit()]
    assert len(batches) == 4  # 7 files, at most 2 per batch
    # replaying every batch against the same collection adds nothing
    again = SD.flush_in_batches(spark, sf001, max_files=3, out_dir=work + "-again", source_dir=src)
    SD.start_document_landing(
        spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", 1).parquet(src),
        os.path.join(work, "collection"), os.path.join(scratch, "ck2"),
    ).awaitTermination()
    assert_same_rows(spark_rows(spark.read.parquet(os.path.join(work, "collection"))), expected)
    assert_same_rows(spark_rows(again), expected)


def test_stream_position_load_equals_batch_migration(spark, sf001, scratch):
    streamed = SD.stream_position_load(spark, sf001, out_dir=os.path.join(scratch, "s"))
    target = os.path.join(scratch, "t")
    PD.copy_positions(spark, sf001, target)
    responses = spark.read.parquet(os.path.join(sf001, "responses.parquet"))
    from tidemark.operators import documents as D

    docs = D.with_document_ids(D.ingest_payloads(responses)).select("_id", F.col("doc").alias("body"))
    PD.migrate(spark, docs, target, os.path.join(scratch, "run"))
    assert_same_rows(spark_rows(streamed), spark_rows(spark.read.parquet(target)))
    original = spark.read.parquet(os.path.join(sf001, "positions.parquet"))
    assert original.exceptAll(streamed).count() == 0
    assert streamed.count() == streamed.select("id").distinct().count()


def _in_table_order(spark, tables, name, folder, files):
    """Copy a table as ``files`` part files written one after another in row order."""
    import time

    from pyspark.sql import Window

    df = spark.read.parquet(os.path.join(tables, f"{name}.parquet")).withColumn("_i", F.monotonically_increasing_id())
    size = -(-df.count() // files)
    chunks = df.withColumn("_k", F.floor((F.row_number().over(Window.orderBy("_i")) - 1) / size))
    for k in range(files):
        chunks.where(F.col("_k") == k).drop("_i", "_k").coalesce(1).write.mode("append").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
        time.sleep(0.02)


def test_stream_metrics_equals_batch_dashboard(spark, scratch):
    from tidemark.plans import monitoring as M
    from tidemark.streaming import metrics as SM

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    copy = os.path.join(scratch, "tables")
    _in_table_order(spark, tables, "scrape_samples", copy, 4)
    _in_table_order(spark, tables, "statement_snapshots", copy, 3)
    spark.read.parquet(os.path.join(tables, "scrape_targets.parquet")).write.parquet(os.path.join(copy, "scrape_targets.parquet"))
    work = os.path.join(scratch, "stream")
    got = SM.stream_metrics(spark, copy, max_files_per_trigger=1, out_dir=work)
    expected = M.postgres_overview_dashboard(spark, tables, out_dir=os.path.join(scratch, "batch"))
    assert_same_rows(spark_rows(got), spark_rows(expected))
    assert len(os.listdir(os.path.join(work, "progress"))) >= 3  # several micro-batches
    # a step is emitted once: no (panel, labels, step) twice across batches
    assert got.count() == got.select("panel", "labels", "step").distinct().count()


def test_stream_metrics_ignores_only_rows_later_than_delay(spark, scratch):
    import datetime as dt

    from tidemark.streaming import metrics as SM

    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

    def frame(rows):
        return spark.createDataFrame(
            [("samples", "pg_stat_database_numbackends", 'instance="h",job="postgres"', base + dt.timedelta(seconds=s), float(v)) for s, v in rows],
            "source string, metric string, labels string, ts timestamp, value double",
        )

    work = os.path.join(scratch, "w")
    src = os.path.join(scratch, "src")
    frame([(i * 15, 1) for i in range(200)]).coalesce(1).write.parquet(src + "/a")
    snap = spark.createDataFrame(
        [("snapshots", "pg_stat_statements_calls", "q", base + dt.timedelta(seconds=3000), 1.0)],
        "source string, metric string, labels string, ts timestamp, value double",
    )
    snap.coalesce(1).write.mode("append").parquet(src + "/a")
    schema = spark.read.parquet(src + "/a").schema
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
    SM.start_dashboard_stream(stream, work, os.path.join(scratch, "ck"), delay_seconds=600).awaitTermination()
    # a late sample far behind the delay, and one within it
    frame([(15, 1000), (2990, 7)]).coalesce(1).write.parquet(src + "/b")
    SM.start_dashboard_stream(stream, work, os.path.join(scratch, "ck"), delay_seconds=600).awaitTermination()
    SM.flush(spark, work)
    rows = SM.dashboard_results(spark, work).where(F.col("panel") == "active_connections")
    early = rows.where(F.col("step") == F.lit(base + dt.timedelta(seconds=15))).collect()
    assert [r.value for r in early] == [1.0]  # the far-late row did not count
    landed = spark.read.parquet(os.path.join(work, "landed"))
    assert landed.where(F.col("value") == 1000).count() == 0
    assert landed.where(F.col("value") == 7).count() == 1


def test_dashboard_stream_goes_on_after_a_pause(spark, scratch):
    """Metrics that fall silent for longer than the delay, with and without coming back, as in the batch dashboard."""
    import datetime as dt

    from tidemark.plans import monitoring as M
    from tidemark.streaming import metrics as SM

    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    silent = {  # made-up gaps in minutes: from, to
        M.BACKENDS: (20, 75), M.XACT_ROLLBACK: (31, 90), M.DISK_READ: (40, 999), M.MEM_AVAILABLE: (10, 52), M.STMT_CALLS: (25, 60),
    }

    def rows(start, end):
        for i in range(start * 4, end * 4):
            for n, metric in enumerate(SM.METRICS):
                low, high = silent.get(metric, (0, 0))
                if not low <= i / 4 < high:
                    source = "snapshots" if metric.startswith("pg_stat_statements") else "samples"
                    labels = 'instance="h",job="j"' + (',mode="idle"' if metric == M.CPU else "")
                    yield source, metric, labels, base + dt.timedelta(seconds=i * 15 + n % 5), float(i * (n + 1) % 977)

    schema = "source string, metric string, labels string, ts timestamp, value double"
    src, work, ck = (os.path.join(scratch, n) for n in ("src", "work", "ck"))
    os.makedirs(src)
    assert SM.dashboard_results(spark, work).count() == 0  # nothing was read yet
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
    for start in range(0, 120, 24):
        spark.createDataFrame(list(rows(start, start + 24)), schema).coalesce(1).write.parquet(f"{src}/{start}")
        SM.start_dashboard_stream(stream, work, ck, delay_seconds=300).awaitTermination()
        every = spark.read.option("recursiveFileLookup", "true").parquet(src)
        if start in (48, 96):  # the results are whole after each flush, and the stream goes on after it
            SM.flush(spark, work)
            smp, stm = every.where("source = 'samples'"), every.where("source = 'snapshots'")
            expected = M.dashboard_rows(smp.drop("source"), stm.drop("source"))
            assert_same_rows(spark_rows(SM.dashboard_results(spark, work)), spark_rows(expected))
    assert len(SM._progress(spark, work).needed) < 3  # older samples are not read again


def test_position_load_restart_adds_nothing_twice(spark, sf001, scratch):
    responses = spark.read.parquet(os.path.join(sf001, "responses.parquet"))
    src = os.path.join(scratch, "src")
    first, second = responses.randomSplit([0.5, 0.5], seed=11)
    first.repartition(2).write.parquet(src + "/a")
    stream = spark.readStream.schema(responses.schema).option("recursiveFileLookup", "true").parquet(src)
    target, work, ck = (os.path.join(scratch, n) for n in ("positions", "batches", "ck"))
    PD.copy_positions(spark, sf001, target)
    SD.start_position_load(stream, target, work, ck).awaitTermination()
    second.repartition(3).write.parquet(src + "/b")
    responses.limit(40).write.parquet(src + "/c")  # requests landed again later
    SD.start_position_load(stream, target, work, ck).awaitTermination()  # restart from the checkpoint
    expected = SD.stream_position_load(spark, sf001, out_dir=os.path.join(scratch, "one-go"))
    assert_same_rows(spark_rows(spark.read.parquet(target)), spark_rows(expected))


def test_dashboard_stream_restart_equals_batch(spark, scratch):
    from tidemark.plans import monitoring as M
    from tidemark.streaming import metrics as SM

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    copy = os.path.join(scratch, "tables")
    _in_table_order(spark, tables, "scrape_samples", copy, 4)
    _in_table_order(spark, tables, "statement_snapshots", copy, 2)
    targets = spark.read.parquet(os.path.join(tables, "scrape_targets.parquet"))
    samples_dir, snaps_dir = os.path.join(copy, "scrape_samples.parquet"), os.path.join(copy, "statement_snapshots.parquet")
    files = sorted(f for f in os.listdir(samples_dir) if f.endswith(".parquet"))
    live = os.path.join(scratch, "live")
    os.makedirs(live)

    def link(name):  # expose one more sample file to the running source
        os.symlink(os.path.join(samples_dir, name), os.path.join(live, name))

    for name in files[:2]:
        link(name)
    schema = spark.read.parquet(samples_dir).schema
    snaps = spark.readStream.schema(spark.read.parquet(snaps_dir).schema).parquet(snaps_dir)
    work, ck = os.path.join(scratch, "work"), os.path.join(scratch, "ck")

    def run():
        series = SM.series_stream(spark.readStream.schema(schema).parquet(live), targets, snaps)
        SM.start_dashboard_stream(series, work, ck).awaitTermination()

    run()
    for name in files[2:]:
        link(name)
    run()  # restart from the checkpoint with the rest of the samples
    SM.flush(spark, work)
    expected = M.postgres_overview_dashboard(spark, tables, out_dir=os.path.join(scratch, "batch"))
    assert_same_rows(spark_rows(SM.dashboard_results(spark, work)), spark_rows(expected))


def test_a_half_committed_write_is_completed(spark, scratch):
    """Files a stopped attempt had already moved into place are kept, the missing rows added."""
    rows = spark.range(1000).withColumn("value", F.col("id") % 7)
    for name, key in (("by-row", None), ("by-key", ["id"])):
        path = os.path.join(scratch, name)
        rows.where("id < 250").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        assert L.write_once(rows, path, key)
        assert spark.read.parquet(path).count() == 1000
        assert not L.write_once(rows, path, key)


def test_registered_loads_run_twice(spark, sf001, scratch):
    first = PD.migrate_documents(spark, sf001, out_dir=scratch).first()
    again = PD.migrate_documents(spark, sf001, out_dir=scratch).first()
    assert first.rows_inserted > 0 and again.rows_inserted == 0 and again.rows_read == first.rows_read
    both = [PD.insert_ignore_positions(spark, sf001, out_dir=scratch + "-i").count() for _ in range(2)]
    assert both[0] == both[1]


def test_copies_of_one_row_are_made_in_many_tasks(spark):
    row = spark.range(1).select(F.lit(1).alias("k"), F.explode(F.sequence(F.lit(1), F.lit(300_000))).alias("n")).drop("n")
    copies = CL._mark_duplicates(row, ["k"], []).withColumn("task", F.spark_partition_id())
    per_task = copies.groupBy("task").agg(F.count("*").alias("n"), F.count(F.when(F.col("reason").isNull(), 1)).alias("kept")).collect()
    assert sum(r.n for r in per_task) == 300_000 and sum(r.kept for r in per_task) == 1
    assert len(per_task) > 4
