"""Late rows of the sample streams, against a plain reading of the rows one after another."""

import datetime as dt
import os
import random

import pytest

from tidemark.streaming import late_rows

START = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


def written(spark, folder, name, files, schema, first=0):
    """Each list of rows as one file of the table, in this order by time and name."""
    for i, rows in enumerate(files, first):
        part = os.path.join(folder, "parts", f"{name}-{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
        source = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        target = os.path.join(folder, f"{name}.parquet", f"{i:03d}.parquet")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        os.link(os.path.join(part, source), target)
        os.utime(target, (1.7e9 + i, 1.7e9 + i))


@pytest.mark.parametrize("stretch", [7, 100_000])
def test_late_rows_across_files_batches_and_a_restart(spark, scratch, monkeypatch, stretch):
    monkeypatch.setattr(late_rows, "STRETCH_ROWS", stretch)
    rng = random.Random(stretch)

    def rows(after, make):
        for i in range(60):
            late = rng.choice([0, 0, 0, 5, 30, 100])
            row = make(START + dt.timedelta(minutes=after + i - late))
            yield from [row] * rng.choice([1, 1, 2])

    samples = [list(rows(40 * i, lambda ts: (rng.choice(["a", "b", "gone"]), "m", "l", ts, 1.0))) for i in range(4)]
    samples[3] += samples[0][:20]  # copies read again much later
    snapshots = [list(rows(40 * i, lambda ts: (ts, "a", rng.randrange(3), 1))) for i in range(4)]
    sample_type, snapshot_type = "target string, metric string, labels string, ts timestamp, value double", "ts timestamp, target string, queryid long, dbid long"
    spark.createDataFrame([("a", "j"), ("b", "j")], "target string, job string").write.parquet(scratch + "/scrape_targets.parquet")

    def report(upto, first):
        written(spark, scratch, "scrape_samples", samples[first:upto], sample_type, first)
        written(spark, scratch, "statement_snapshots", snapshots[first:upto], snapshot_type, first)
        return late_rows.stream_metrics_late_policy(spark, scratch, out_dir=scratch + "/out", max_files_per_trigger=1).collect()

    report(2, 0)
    found = report(4, 2)  # goes on from the checkpoint

    expected, emitted = {}, None
    newest, known, shown = {"s": None, "t": None}, set(), None
    for batch in range(4):
        keyed = [("s", ("scrape_samples", t, m, label, None, None, ts)) for t, m, label, ts, _ in samples[batch]]
        keyed += [("t", ("statement_snapshots", t, None, None, q, d, ts)) for ts, t, q, d in snapshots[batch]]
        for table, key in keyed:
            late = (newest[table] - key[-1]).total_seconds() if newest[table] else 0
            if late > 1200 and key not in known and key[1] != "gone":
                expected[key] = (late, batch, emitted is not None and key[-1] <= emitted)
            known.add(key)
            newest[table] = max(newest[table] or key[-1], key[-1])
            if table == "s" and key[1] != "gone":
                shown = max(shown or key[-1], key[-1])
        close = min(shown, newest["t"]) - dt.timedelta(minutes=20, microseconds=1)
        emitted = close.replace(second=close.second - close.second % 15, microsecond=0)
    got = {(*r[:6], r.ts.replace(tzinfo=dt.timezone.utc)): (r.late_s, r.batch, r.ignored) for r in found}
    assert len(got) == len(found)
    assert got == expected
    assert {ignored for *_, ignored in expected.values()} == {True, False}
