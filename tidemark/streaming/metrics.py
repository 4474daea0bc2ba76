"""The overview dashboard evaluated continuously over sample and snapshot streams.

Both streams are turned into labelled series rows as they arrive (a join with
the static target list, an unpivot of the statement counters).  A step t is
final once both tables have read a row more than ``delay`` later than t: any row
still to come with a time at or before t would be later than ``delay`` and is
ignored.

State between batches is the samples that steps still to come can need, kept as one part
per micro-batch, and a small progress row: the latest times read, the last step
evaluated and which parts hold such samples.  A batch adds its part, reads the
parts that are still needed, evaluates every series once at the steps that
became final, stores these points and derives the panels from them.  No step is
evaluated twice, and a batch's work does not grow with the history.

A metric that falls silent has values for a few more minutes, but its panels show
them only if it comes back: a dashboard ends with the latest sample.  Such rows are
stored like all others and ``dashboard_results`` shows those up to the latest
sample of the panel's metrics.

Every part is written once and is a function of the batch and the progress
before it, so a batch replayed after a restart finds its parts in place and
leaves them: nothing is lost, counted twice or overwritten.  ``flush`` evaluates
the remaining steps at the end; the stream may still go on after it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.timestamps import MICROS
from tidemark.operators import series as S
from tidemark.operators.load import table_exists, write_once
from tidemark.plans import monitoring as M
from tidemark.session import new_work_dir
from tidemark.sources import read_table, table_stream
from tidemark.streaming.runner import run_until_drained, with_trigger

DEFAULT_DELAY_SECONDS = 20 * 60
STEP_US = S.STEP_SECONDS * MICROS
# The longest look-back of any panel: five-minute rates and as-of reads.
HISTORY_US = 300 * MICROS

# Latest sample per metric and, per batch whose samples are still needed, its latest sample; all times in microseconds.
PROGRESS = (
    "batch long, samples_max long, snapshots_max long, emitted_upto long, latest map<string, long>, needed map<long, long>"
)
SAMPLES, SNAPSHOTS = "samples", "snapshots"
METRICS = sorted({m for metrics in M.PANEL_METRICS.values() for m in metrics})


def series_stream(samples: DataFrame, targets: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Both inputs as one stream of (source, metric, labels, ts, value); stateless per row."""
    smp = S.ingest_samples(samples, targets, dedupe=False).withColumn("source", F.lit(SAMPLES))
    stm = S.statement_metrics(snapshots, dedupe=False).withColumn("source", F.lit(SNAPSHOTS))
    return smp.unionByName(stm).select("source", "metric", "labels", "ts", "value")


def _part(work_dir: str, name: str, batch_id: int) -> str:
    return os.path.join(work_dir, name, f"part=b{batch_id:012d}")


def _progress(spark: SparkSession, work_dir: str, batch_id: int | None = None) -> Row | None:
    """The progress after batch ``batch_id``, or after the last one.

    Every batch writes its own part, so a batch reads one small file however many came before.
    """
    path = os.path.join(work_dir, "progress") if batch_id is None else _part(work_dir, "progress", batch_id)
    if not table_exists(spark, path):
        return None
    return spark.read.schema(PROGRESS).parquet(path).orderBy(F.col("batch").desc()).first()


def final_step(samples_max: int | None, snapshots_max: int | None, delay_us: int) -> int | None:
    """The last step that no row within the delay can change any more; times in microseconds."""
    if samples_max is None or snapshots_max is None:
        return None
    close = min(samples_max, snapshots_max) - delay_us - 1
    return close - close % STEP_US


def _later(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _evaluate(spark: SparkSession, work_dir: str, part: str, needed: list[int], after: int | None, upto: int) -> None:
    """Evaluate all panels for steps in (after, upto] from the samples of the batches ``needed``."""
    rows = spark.read.parquet(*[_part(work_dir, "landed", b) for b in needed])
    # compared as timestamps, so the filters reach the Parquet reader
    rows = rows.where(F.col("ts") <= F.timestamp_micros(F.lit(upto)))
    if after is not None:
        rows = rows.where(F.col("ts") > F.timestamp_micros(F.lit(after - HISTORY_US)))
    smp, stm = (rows.where(F.col("source") == source) for source in (SAMPLES, SNAPSHOTS))
    steps = (after, upto)
    # no metric is in two of the three evaluations
    points = M.rates_1m(smp, steps).unionByName(M.rates_5m(smp, stm, steps)).unionByName(M.gauges_at_steps(smp, steps))
    path = os.path.join(work_dir, "points", part)
    write_once(points, path, key=["metric", "labels", "step"])
    points = spark.read.schema(points.schema).parquet(path)
    write_once(M.panel_rows(points, points, points), os.path.join(work_dir, "results", part), key=["panel", "labels", "step"])


def start_dashboard_stream(
    series: DataFrame,
    work_dir: str,
    checkpoint_dir: str,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the continuous evaluation; ``dashboard_results`` reads what it has found so far."""
    delay_us = delay_seconds * MICROS

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = _progress(spark, work_dir, batch_id - 1) or Row(
            samples_max=None, snapshots_max=None, emitted_upto=None, latest={}, needed={}
        )
        emitted, latest, needed = last.emitted_upto, dict(last.latest), dict(last.needed)
        if emitted is not None:
            # rows at or before an emitted step arrived more than `delay` late
            batch = batch.where(F.unix_micros("ts") > F.lit(emitted))
        batch = batch.persist()
        read = F.when(F.col("metric").isin(METRICS), F.col("metric")).alias("metric")
        tops = batch.groupBy("source", read).agg(F.max(F.unix_micros("ts")).alias("top")).where("top is not null").collect()
        for top in tops:
            if top.metric is not None:
                latest[top.metric] = _later(latest.get(top.metric), top.top)
                needed[batch_id] = _later(needed.get(batch_id), top.top)
        if batch_id in needed:
            write_once(batch.where(F.col("metric").isin(METRICS)), _part(work_dir, "landed", batch_id))
        batch.unpersist()
        s_max = max((t.top for t in tops if t.source == SAMPLES), default=None)
        t_max = max((t.top for t in tops if t.source == SNAPSHOTS), default=None)
        s_max, t_max = _later(last.samples_max, s_max), _later(last.snapshots_max, t_max)
        upto = final_step(s_max, t_max, delay_us)
        if upto is not None and (emitted is None or upto > emitted):
            if needed:
                _evaluate(spark, work_dir, f"part=b{batch_id:012d}", sorted(needed), emitted, upto)
            emitted = upto
            needed = {b: top for b, top in needed.items() if top > upto - HISTORY_US}
        progress = spark.createDataFrame([(batch_id, s_max, t_max, emitted, latest, needed)], PROGRESS)
        write_once(progress, _part(work_dir, "progress", batch_id), key=["batch"])

    writer = series.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer, interval).start()


def flush(spark: SparkSession, work_dir: str) -> None:
    """After the streams end, evaluate every step that is not final yet."""
    last = _progress(spark, work_dir)
    if last is not None and last.needed:
        _evaluate(spark, work_dir, f"part=end{last.batch:012d}", sorted(last.needed), last.emitted_upto, max(last.latest.values()))


def dashboard_results(spark: SparkSession, work_dir: str) -> DataFrame:
    """The panels' rows so far; after ``flush`` those of all steps."""
    last, path = _progress(spark, work_dir), os.path.join(work_dir, "results")
    if last is None or not table_exists(spark, path):
        return spark.createDataFrame([], "panel string, labels string, step timestamp, rank int, value double")
    rows = spark.read.parquet(path)
    # steps flushed before later batches were read are evaluated again by those
    rows = rows.where(F.col("part").startswith("b") | (F.col("part") == f"end{last.batch:012d}"))
    shown = F.lit(False)
    for panel, metrics in M.PANEL_METRICS.items():
        if all(m in last.latest for m in metrics):
            end = F.timestamp_micros(F.lit(min(last.latest[m] for m in metrics)))
            shown = shown | ((F.col("panel") == panel) & (F.col("step") <= end))
    return rows.where(shown).select("panel", "labels", "step", "rank", "value")


def stream_metrics(
    spark: SparkSession,
    tables_dir: str,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    out_dir: str | None = None,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Evaluate the eight panels over the sample and snapshot tables read as streams."""
    work = out_dir or new_work_dir(spark, "dashboard-stream")
    series = series_stream(
        table_stream(spark, tables_dir, "scrape_samples", max_files_per_trigger),
        read_table(spark, tables_dir, "scrape_targets"),
        table_stream(spark, tables_dir, "statement_snapshots", max_files_per_trigger),
    )
    checkpoint = os.path.join(work, "checkpoint")
    run_until_drained(lambda: start_dashboard_stream(series, work, checkpoint, delay_seconds, interval))
    flush(spark, work)
    return dashboard_results(spark, work)
