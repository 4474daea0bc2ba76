"""Which rows reach the continuous dashboard late, and which of them it leaves out.

The dashboard may ignore a row that comes more than its delay after the newest row of the
same table.  This job reads the two sample streams in the same way and reports every such
row with its lateness, the batch that read it and whether the dashboard had already
emitted the steps it belongs to, so that operators can see what the delay costs.

The newest time so far is a running maximum in reading order, over rows, files and
batches.  A batch finds it in two levels: the maximum of every stretch of rows, then the
running maximum inside each stretch, so no task reads a whole table in order.  The maxima
and the keys read so far are stored per batch; a batch replayed after a stop finds its
own parts in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timestamps import MICROS
from tidemark.operators.load import table_exists, write_once
from tidemark.operators.relational import shuffle_by_key
from tidemark.session import new_work_dir
from tidemark.sources import read_table, table_stream
from tidemark.streaming.metrics import DEFAULT_DELAY_SECONDS, final_step
from tidemark.streaming.runner import run_until_drained, with_trigger

SAMPLES, SNAPSHOTS = "scrape_samples", "statement_snapshots"
KEY = ["table_name", "target", "metric", "labels", "queryid", "dbid", "ts"]
STRETCH_ROWS = 20_000
PROGRESS = "batch long, samples_read long, snapshots_read long, samples_shown long, emitted long"


def reading_stream(samples: DataFrame, targets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Keys of both streams with their place in reading order; ``shown`` is false for samples of unlisted targets.

    Key columns that a table lacks hold an empty text or 0.
    """
    place = [F.struct("_metadata.file_modification_time", "_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    none, zero = F.lit(""), F.lit(0).cast("long")
    smp = samples.select(
        F.lit(SAMPLES).alias("table_name"), "target", "metric", "labels", zero.alias("queryid"), zero.alias("dbid"), "ts", *place
    )
    listed = targets.select("target", F.lit(True).alias("_listed")).distinct()
    smp = smp.join(listed, "target", "left").withColumn("shown", F.col("_listed").isNotNull())
    stm = snapshots.select(
        F.lit(SNAPSHOTS).alias("table_name"), "target", none.alias("metric"), none.alias("labels"), "queryid", "dbid", "ts", *place,
        F.lit(True).alias("shown"),
    )
    return smp.select(stm.columns).unionByName(stm)


def with_lateness(rows: DataFrame, newest: dict[str, int | None]) -> DataFrame:
    """``rows`` with ``late_us``, how far each lies behind the greatest time read before it in its table.

    ``newest`` has the greatest time of earlier batches per table.  Null for the first row of a table.
    """
    rows = rows.withColumn("us", F.unix_micros("ts")).withColumn("stretch", F.floor(F.col("row") / STRETCH_ROWS))
    stretch = ["table_name", "file", "stretch"]
    before = Window.partitionBy("table_name").orderBy("file", "stretch").rowsBetween(Window.unboundedPreceding, -1)
    # a row per STRETCH_ROWS rows
    tops = rows.groupBy(*stretch).agg(F.max("us").alias("top")).select(*stretch, F.max("top").over(before).alias("above"))
    inside = Window.partitionBy(*stretch).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.when(F.col("table_name") == SAMPLES, F.lit(newest[SAMPLES])).otherwise(F.lit(newest[SNAPSHOTS])).cast("long")
    found = shuffle_by_key(rows, *stretch).withColumn("inside", F.max("us").over(inside)).join(tops, stretch)
    return found.withColumn("late_us", F.greatest("inside", "above", carried) - F.col("us")).drop("inside", "above", "stretch")


def first_copies_late(rows: DataFrame, delay_us: int, earlier: DataFrame | None) -> DataFrame:
    """Rows later than the delay whose sample or snapshot was not read before, in this batch or an ``earlier`` one."""
    late = rows.where(F.col("late_us") > delay_us)
    copies = rows.join(late.select(*KEY).distinct(), KEY, "left_semi")
    first = copies.groupBy(*KEY).agg(F.min_by(F.struct("late_us", "us", "shown"), F.struct("file", "row")).alias("first"))
    first = first.select(*KEY, "first.*").where((F.col("late_us") > delay_us) & F.col("shown"))
    if earlier is None:
        return first
    low, high = late.agg(F.min("us"), F.max("us")).first()
    if low is None:
        return first
    # the times are literals, so the filter reaches the Parquet reader
    near = earlier.where(F.col("ts").between(F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high))))
    return first.join(near.select(*KEY), KEY, "left_anti")


def start_late_row_report(
    stream: DataFrame, work_dir: str, checkpoint_dir: str, delay_seconds: int = DEFAULT_DELAY_SECONDS, interval: str | None = None
) -> StreamingQuery:
    """Start the report; its rows accumulate in ``<work_dir>/late``."""
    delay_us = delay_seconds * MICROS

    def path(name: str, batch_id: int) -> str:
        return os.path.join(work_dir, name, f"part=b{batch_id:012d}")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = spark.read.parquet(path("progress", batch_id - 1)).first() if table_exists(spark, path("progress", batch_id - 1)) else None
        newest = {SAMPLES: last and last.samples_read, SNAPSHOTS: last and last.snapshots_read}
        emitted = last and last.emitted
        batch = batch.persist()
        write_once(shuffle_by_key(batch.select(*KEY), *KEY).distinct(), path("read", batch_id))
        earlier = spark.read.parquet(os.path.join(work_dir, "read")).where(F.col("part") < f"b{batch_id:012d}") if last else None
        late = first_copies_late(with_lateness(batch, newest), delay_us, earlier)
        ignored = F.lit(False) if emitted is None else F.col("us") <= emitted
        report = late.select(
            *KEY[:2],
            *[F.when(F.col("table_name") == SAMPLES, F.col(c)).alias(c) for c in ("metric", "labels")],
            *[F.when(F.col("table_name") == SNAPSHOTS, F.col(c)).alias(c) for c in ("queryid", "dbid")],
            "ts", (F.col("late_us") / MICROS).alias("late_s"), F.lit(batch_id).cast("long").alias("batch"), ignored.alias("ignored"),
        )
        write_once(report, path("late", batch_id))
        us = F.unix_micros("ts")
        is_sample = F.col("table_name") == SAMPLES
        top = batch.agg(F.max(F.when(is_sample, us)), F.max(F.when(~is_sample, us)), F.max(F.when(is_sample & F.col("shown"), us))).first()
        batch.unpersist()
        known = (newest[SAMPLES], newest[SNAPSHOTS], last and last.samples_shown)
        read = [max((x for x in pair if x is not None), default=None) for pair in zip(top, known)]
        upto = final_step(read[2], read[1], delay_us)
        emitted = max((x for x in (upto, emitted) if x is not None), default=None)
        write_once(spark.createDataFrame([(batch_id, *read, emitted)], PROGRESS), path("progress", batch_id))

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, interval).start()


def stream_metrics_late_policy(
    spark: SparkSession,
    tables_dir: str,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    out_dir: str | None = None,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Samples and snapshots that came later than the dashboard's delay, and whether it ignored them."""
    work = out_dir or new_work_dir(spark, "late-rows")
    stream = reading_stream(
        table_stream(spark, tables_dir, SAMPLES, max_files_per_trigger),
        read_table(spark, tables_dir, "scrape_targets"),
        table_stream(spark, tables_dir, SNAPSHOTS, max_files_per_trigger),
    )
    run_until_drained(lambda: start_late_row_report(stream, work, os.path.join(work, "checkpoint"), delay_seconds, interval))
    return spark.read.parquet(os.path.join(work, "late")).drop("part")
