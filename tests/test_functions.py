"""Column helpers: label text round trips, JSON types, decimal text, timestamps from epoch numbers."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions import labels as LB
from tidemark.functions import timestamps as T

NAMES = st.from_regex(r"[a-zA-Z_][a-zA-Z0-9_]{0,6}", fullmatch=True)
VALUES = st.text(alphabet=st.characters(codec="utf-8", exclude_characters="\x00"), max_size=8)


def _render_py(labels: dict) -> str:
    def esc(v):
        return v.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n")

    return ",".join(f'{k}="{esc(v)}"' for k, v in sorted(labels.items(), key=lambda kv: kv[0].encode()))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dictionaries(NAMES, VALUES, max_size=5), min_size=1, max_size=40))
def test_label_text_round_trip(spark, sets):
    df = spark.createDataFrame([(_render_py(s),) for s in sets], "t string")
    out = df.select(
        "t",
        LB.render(LB.parse(F.col("t"))).alias("again"),
        F.map_entries(LB.parse(F.col("t"))).alias("entries"),
    ).collect()
    for row, labels in zip(out, sets):
        assert row.again == row.t
        assert {e["key"]: e["value"] for e in row.entries} == labels


def test_json_types_and_decimal_text(spark):
    values = ['1', '1.5', '"1.5"', '" -2e3 "', '"12,5"', 'true', 'null', '{}', '[]', '"north"']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(J.json_type(J.parse("v")).alias("t"), J.number_or_decimal_text(J.parse("v")).alias("n")).collect()
    assert [r.t for r in rows] == ["number", "number", "string", "string", "string", "boolean", "null", "object", "array", "string"]
    assert [r.n for r in rows] == [1.0, 1.5, 1.5, -2000.0, None, None, None, None, None, None]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=-10**11, max_value=10**12), min_size=1, max_size=50))
def test_epoch_seconds_to_wall_clock(spark, seconds):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(seconds)], "i int, s long")
    values = df.select("i", F.parse_json(F.col("s").cast("string")).alias("v"))
    got = T.with_timestamp(values, "v", "ts").orderBy("i").collect()
    for s, row in zip(seconds, got):
        if -62_135_596_800 <= s <= 253_402_300_799:
            assert row.ts == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
        else:
            assert row.ts is None  # outside years 1-9999


def test_odd_timestamps_never_stop_a_job(spark):
    # made-up values: out of range, very long, unusual but valid ISO 8601
    day = dt.datetime(2025, 8, 26)
    cases = {
        "1e30": None, "1" * 31: None, f'"{"1" * 31}"': None, f'"{"9" * 36}"': None, "-1e30": None,
        '"0001-01-01T00:00:00+05:00"': None, '"9999-12-31T23:30:00-05:00"': None,
        '"2025-08-26T10:00"': day.replace(hour=10), '"2025-08-26T10:00:00+19:00"': dt.datetime(2025, 8, 25, 15),
        '"2025-08-26 10:00:01.5Z"': day.replace(hour=10, second=1, microsecond=500000), '"2025-08-26"': day,
        '"2025-08-26T10:00:00+24:00"': None, '"2025-13-26"': None, "true": dt.datetime(1970, 1, 1, 0, 0, 1), '"soon"': None,
        "1754910576123": dt.datetime(2025, 8, 11, 11, 9, 36, 123000), "null": None, "[]": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").withColumn("v", F.parse_json("s"))
    assert {r.s: r.ts for r in T.with_timestamp(df, "v", "ts").collect()} == cases


def test_labels_of_any_length_and_name(spark):
    # made-up label sets
    long = "x\\\"" * 50_000
    rows = [(f'http.status="1",text="{long}"',), ('a=",mode=",b="x"',)]
    df = spark.createDataFrame(rows, "t string").select("t", LB.label(F.col("t"), "text").alias("text"), LB.label(F.col("t"), "mode").alias("mode"), LB.parse(F.col("t")).alias("all"))
    first, second = df.collect()
    assert first.text == 'x\\"'.replace("\\\\", "\\") * 50_000 or len(first.text) == 100_000
    assert first["all"]["http.status"] == "1" and first.mode is None
    assert second.mode is None and second["all"] == {"a": ",mode=", "b": "x"}


def test_single_label_lookup(spark):
    # made-up label sets, including an escaped value that contains another pair's text
    rows = [
        ('cpu="0",instance="h:1",mode="idle"',),
        ('a="x,mode=\\"idle\\"",mode="user"',),
        ('a="1"',),
        ("",),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(LB.label(F.col("t"), "mode")).collect()]
    assert got == ["idle", "user", None, None]
    text = df.select(LB.from_columns(b=F.lit('q"1'), a=F.lit(None).cast("string"))).first()[0]
    assert text == 'a="",b="q\\"1"'


def test_wall_clock_conversions_ignore_the_session_zone(spark):
    # a wall-clock time inside a daylight-saving gap of the session's zone
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2025-03-09 02:30:15.5",)], "s string").select(F.col("s").cast("timestamp_ntz").alias("ts"))
        row = df.select(T.micros_from_ntz(F.col("ts")).alias("us"), T.ntz_from_micros(T.micros_from_ntz(F.col("ts"))).alias("back")).first()
        assert row.us == 1741487415500000
        assert row.back == dt.datetime(2025, 3, 9, 2, 30, 15, 500000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
