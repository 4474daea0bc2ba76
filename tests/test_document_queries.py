"""Document feed, typed-table load and timing-log queries: edge cases and brute-force checks."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows, spark_rows
from tidemark.operators import documents as D
from tidemark.operators import load as L
from tidemark.operators import timings as T
from tidemark.plans import documents as Q
from tidemark.plans import timings as TQ

UTC = dt.timezone.utc


def _docs(spark, bodies):
    return spark.createDataFrame([(f"{i:04d}", b) for i, b in enumerate(bodies)], "_id string, body string")


@pytest.mark.parametrize(
    "value,expected",
    [
        ("1700000000", dt.datetime(2023, 11, 14, 22, 13, 20)),
        ('"1700000000"', dt.datetime(2023, 11, 14, 22, 13, 20)),
        ("1700000000123", dt.datetime(2023, 11, 14, 22, 13, 20, 123000)),
        ('"1700000000123"', dt.datetime(2023, 11, 14, 22, 13, 20, 123000)),
        ("1700000000.25", dt.datetime(2023, 11, 14, 22, 13, 20, 250000)),
        ("1000000000001", dt.datetime(2001, 9, 9, 1, 46, 40, 1000)),
        ("1000000000000", None),
        ('"20250826"', dt.datetime(1970, 8, 23, 9, 13, 46)),
        ("true", dt.datetime(1970, 1, 1, 0, 0, 1)),
        ("false", dt.datetime(1970, 1, 1, 0, 0, 0)),
        ('"2025-03-01T10:00:00+02:00"', dt.datetime(2025, 3, 1, 8, 0, 0)),
        ('"2025-08-26"', dt.datetime(2025, 8, 26)),
        ('"2025-08-26 10:11:12.5Z"', dt.datetime(2025, 8, 26, 10, 11, 12, 500000)),
        ('"1700000000.5"', None),
        ('"2025-03"', None),
        ('"soon"', None),
        ('""', None),
        ("null", None),
        ("{}", None),
        ("[1]", None),
    ],
)
def test_timestamp_rules(spark, value, expected):
    body = '{"message": "success", "timestamp": %s}' % value
    row = D.flatten_positions(_docs(spark, [body])).collect()[0]
    assert row.timestamp == expected


def test_missing_timestamp_is_null(spark):
    assert D.flatten_positions(_docs(spark, ['{"message": "m"}'])).collect()[0].timestamp is None


@pytest.mark.parametrize(
    "position,lat,lon,error",
    [
        (None, 0.0, 0.0, None),  # no iss_position at all
        ('{"longitude": "2.5"}', 0.0, 2.5, None),
        ('{"latitude": "12.5", "longitude": -45.25}', 12.5, -45.25, None),
        ('{"latitude": " 1e2 ", "longitude": "-0.5"}', 100.0, -0.5, None),
        ("null", None, None, "bad_position"),
        ('"north"', None, None, "bad_position"),
        ('{"latitude": null, "longitude": 1}', None, None, "bad_latitude"),
        ('{"latitude": "north", "longitude": 1}', None, None, "bad_latitude"),
        ('{"latitude": "12,5", "longitude": 1}', None, None, "bad_latitude"),
        ('{"latitude": 1, "longitude": true}', None, None, "bad_longitude"),
        ('{"lattitude": 3.5, "longitude": 1}', 0.0, 1.0, None),
    ],
)
def test_coordinate_rules(spark, position, lat, lon, error):
    body = '{"message": "success", "timestamp": 1}' if position is None else (
        '{"message": "success", "timestamp": 1, "iss_position": %s}' % position
    )
    row = D.flatten_positions(_docs(spark, [body])).collect()[0]
    assert (row.lattitude, row.longitude, row.error) == (lat, lon, error)


def test_message_rules(spark):
    bodies = ['{"message": "ok"}', '{"message": 5}', '{"message": null}', "{}", '{"test": "ok"}']
    rows = D.flatten_positions(_docs(spark, bodies)).orderBy("id").collect()
    assert [r.message for r in rows] == ["ok", None, None, None, None]


def _responses(spark, rows):
    base = dt.datetime(2025, 8, 1, tzinfo=UTC)
    data = [(rid, base + dt.timedelta(seconds=rid), status, body) for rid, status, body in rows]
    return spark.createDataFrame(data, "request_id bigint, fetched_at timestamp, status int, body string")


RESPONSES = [
    (1, 200, '{"a": 1}'),
    (2, 200, '[{"a": 1}, {"b": "é"}]'),
    (3, 200, "[]"),
    (4, 200, '{"message": "'),  # cut-off text, made up for the test
    (5, 500, "<html>error</html>"),
    (6, 504, None),
    (7, 200, '[1, {"a": 1}]'),
    (8, 200, "null"),
    (9, 200, '{"a": 1}'),
    (9, 200, '{"a": 1}'),  # the same request landed twice
    (10, 200, None),
]


def test_ingest_payloads(spark):
    docs = D.ingest_payloads(_responses(spark, RESPONSES)).orderBy("request_id", "position").collect()
    got = [(r.request_id, r.position, json.loads(r.doc)) for r in docs]
    assert got == [(1, 0, {"a": 1}), (2, 0, {"a": 1}), (2, 1, {"b": "é"}), (9, 0, {"a": 1})]


def test_response_outcomes(spark):
    rows = {r.outcome: (r.responses, r.documents) for r in D.response_outcomes(_responses(spark, RESPONSES)).collect()}
    assert rows == {
        "object": (2, 2), "array": (1, 2), "empty_array": (1, 0), "invalid_json": (1, 0),
        "http_error": (2, 0), "other_json": (2, 0), "no_body": (1, 0),
    }


def test_document_ids_sort_like_arrival(spark):
    base = dt.datetime(2025, 8, 1, tzinfo=UTC)
    rows = [
        (5, base, 0), (5, base, 1), (-3, base + dt.timedelta(microseconds=1), 0),
        (2, base + dt.timedelta(microseconds=1), 0), (1, base + dt.timedelta(seconds=1), 7),
    ]
    df = spark.createDataFrame(rows, "request_id bigint, fetched_at timestamp, position int")
    out = df.select("request_id", "fetched_at", "position",
                    D.document_id(F.col("fetched_at"), F.col("request_id"), F.col("position")).alias("_id")).collect()
    by_id = sorted(out, key=lambda r: r._id)
    by_key = sorted(out, key=lambda r: (r.fetched_at, r.request_id, r.position))
    assert by_id == by_key
    assert len({r._id for r in out}) == len(out)
    assert all(len(r._id) == 40 for r in out)


def test_append_documents_rerun_adds_nothing(spark, sf001, scratch):
    first = Q.append_documents(spark, sf001, collection_dir=scratch + "/c")
    n = first.count()
    Q.append_documents(spark, sf001, collection_dir=scratch + "/c")
    stored = spark.read.parquet(scratch + "/c")
    assert stored.count() == n == Q.ingest_payloads(spark, sf001).count()
    assert stored.select("_id").distinct().count() == n


def test_document_queries_match_sql(spark, sf001):
    for name, sql in [
        ("count_documents", Q.COUNT_DOCUMENTS_SQL),
        ("first_document", Q.FIRST_DOCUMENT_SQL),
        ("latest_documents", Q.LATEST_DOCUMENTS_SQL),
        ("scan_positions", Q.SCAN_POSITIONS_SQL),
        ("filter_positions_latitude", Q.FILTER_POSITIONS_LATITUDE_SQL),
        ("count_and_avg_positions", Q.COUNT_AND_AVG_POSITIONS_SQL),
    ]:
        _, expected = duckdb_rows(sf001, sql)
        assert_same_rows(spark_rows(getattr(Q, name)(spark, sf001)), expected)


def test_profile_collection(spark, sf001):
    row = Q.profile_collection(spark, sf001).collect()[0]
    _, expected = duckdb_rows(sf001, Q.PROFILE_COLLECTION_SQL)
    assert_same_rows([tuple(row)[:3]], expected)
    assert row.total_size_pretty == f"{row.total_size_bytes / 1024:.2f} KB"


def test_pretty_sizes(spark):
    from tidemark.functions.formatting import pretty_size

    df = spark.createDataFrame([(0,), (1023,), (1536,), (3 * 1024**2,), (5 * 1024**4,)], "b long")
    got = [r[0] for r in df.select(pretty_size(F.col("b"))).collect()]
    assert got == ["0.00 B", "1023.00 B", "1.50 KB", "3.00 MB", "5.00 TB"]


def _walk(value, prefix, out):
    for key, v in value.items():
        path = f"{prefix}.{key}" if prefix else key
        kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float))
                else "string" if isinstance(v, str) else "array" if isinstance(v, list) else "object")
        out.append((path, kind))
        if kind == "object":
            _walk(v, path, out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_field_profile_matches_walk(spark, request, which):
    tables = request.getfixturevalue(which)
    counts = {}
    for body in pq.read_table(os.path.join(tables, "position_docs.parquet")).column("body").to_pylist():
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict):
            found = []
            _walk(doc, "", found)
            for k in found:
                counts[k] = counts.get(k, 0) + 1
    got = {(r.path, r.json_type): r.documents for r in Q.document_field_profile(spark, tables).collect()}
    assert got == counts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_type_counts_and_benchmark_path_match_walk(spark, request, which):
    tables = request.getfixturevalue(which)
    bodies = pq.read_table(os.path.join(tables, "position_docs.parquet")).column("body").to_pylist()
    expected, numbers, above = {}, [], 0
    for body in bodies:
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        t = doc.get("type") if isinstance(doc, dict) else None
        if t is None:
            key = (None, None)
        elif isinstance(t, str):
            key = (t, "string")
        else:
            key = (json.dumps(t), "boolean" if isinstance(t, bool) else "number" if isinstance(t, (int, float)) else "other")
        expected[key] = expected.get(key, 0) + 1
        pos = doc.get("iss_position") if isinstance(doc, dict) else None
        lat = pos.get("lattitude") if isinstance(pos, dict) else None
        if isinstance(lat, (int, float)) and not isinstance(lat, bool):
            numbers.append(lat)
            above += lat > 0
    got = {(r.type, r.json_type): r["count"] for r in Q.count_by_type(spark, tables).collect()}
    assert got == expected
    assert Q.filter_docs_latitude(spark, tables).count() == above
    row = Q.count_and_avg_docs(spark, tables).collect()[0]
    assert row["count"] == len(bodies)
    assert (row.avg_lattitude is None) == (not numbers)
    if numbers:
        assert row.avg_lattitude == pytest.approx(sum(numbers) / len(numbers))


def test_numeric_text_never_matches_the_number_filter(spark):
    docs = _docs(spark, ['{"p": {"x": "5"}}', '{"p": {"x": 5}}', '{"p": {"x": null}}', '{"p": {}}', '{"p": {"x": -1}}'])
    assert [r._id for r in D.filter_path(docs, "p.x", 0).collect()] == ["0001"]
    assert sorted(r._id for r in D.filter_path(docs, "p.x", 0, coerce=True).collect()) == ["0000", "0001"]


def test_migration_counts_and_rerun(spark, sf001, scratch):
    target = scratch + "/positions"
    spark.read.parquet(os.path.join(sf001, "positions.parquet")).write.parquet(target)
    docs = spark.read.parquet(os.path.join(sf001, "position_docs.parquet"))
    first = Q.migrate(spark, docs, target, scratch + "/run1").collect()[0]
    assert first.rows_read == first.rows_rejected + first.rows_skipped + first.rows_inserted == docs.count()
    after = spark.read.parquet(target)
    assert after.count() == after.select("id").distinct().count()
    second = Q.migrate(spark, docs, target, scratch + "/run2").collect()[0]
    assert (second.rows_read, second.rows_rejected, second.rows_inserted) == (first.rows_read, first.rows_rejected, 0)
    assert second.rows_skipped == second.rows_read - second.rows_rejected
    rejects = spark.read.parquet(scratch + "/run1/rejects")
    assert rejects.count() == first.rows_rejected
    assert rejects.where(F.col("reason").isNull()).count() == 0


def test_insert_ignore_keeps_existing_rows(spark, sf001, scratch):
    out = Q.insert_ignore_positions(spark, sf001, out_dir=scratch)
    original = spark.read.parquet(os.path.join(sf001, "positions.parquet"))
    assert original.exceptAll(out).count() == 0
    flat = Q.flatten_positions(spark, sf001)
    valid = flat.where(F.col("error").isNull() & F.col("message").isNotNull() & (F.char_length("message") <= 255))
    new_ids = valid.join(original.select(F.col("id")), "id", "left_anti").count()
    assert out.count() == original.count() + new_ids


def test_clustered_copy_filters_the_same_and_skips_files(spark, sf001, scratch):
    got = Q.cluster_positions_by_latitude(spark, sf001, out_dir=scratch, files=4)
    assert_same_rows(spark_rows(got), spark_rows(Q.filter_positions_latitude(spark, sf001)))
    folder = os.path.join(scratch, "positions")
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]
    skippable = 0
    for f in files:
        meta = pq.ParquetFile(f).metadata
        col = meta.schema.names.index("lattitude")
        if all(meta.row_group(i).column(col).statistics.max <= 0 for i in range(meta.num_row_groups)):
            skippable += 1
    assert skippable >= 1


def test_compare_timings_rules(spark):
    rows = [
        (1, "a", "mongodb", 1, 30.0), (1, "a", "postgres", 1, 10.0),
        (1, "b", "mongodb", 1, 10.0), (1, "b", "postgres", 1, 10.0),
        (1, "c", "mongodb", 1, 10.0), (1, "c", "postgres", 1, 0.0),
        (1, "d", "mongodb", 1, 10.0), (1, "d", "postgres", 1, None),
        (1, "a", "mongodb", 1, 30.0),  # a repeated run row
    ]
    df = spark.createDataFrame(rows, "session_id long, test string, system string, run int, execution_time_ms double")
    got = {r.test: (r.ratio, r.winner) for r in T.compare_timings(df).collect()}
    assert got == {"a": (3.0, "postgres"), "b": (1.0, "mongodb"), "c": (0.0, "postgres"), "d": (None, None)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_timing_queries_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    for name, sql in [("mean_timings", TQ.MEAN_TIMINGS_SQL), ("compare_timings", TQ.COMPARE_TIMINGS_SQL)]:
        _, expected = duckdb_rows(tables, sql)
        assert_same_rows(spark_rows(getattr(TQ, name)(spark, tables)), expected)


def test_quantiles_are_group_values_within_rank_error(spark, sf001):
    _, rows = duckdb_rows(sf001, """SELECT test, system, list_sort(list(execution_time_ms)) FROM
        (SELECT DISTINCT ON (session_id, test, system, run) * FROM timing_runs) WHERE execution_time_ms IS NOT NULL GROUP BY 1, 2""")
    times = {(t, s): v for t, s, v in rows}
    for r in TQ.approx_timing_quantiles(spark, sf001).collect():
        v = times[(r.test, r.system)]
        n = len(v)
        assert r.runs == n
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_index_speedup_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    _, expected = duckdb_rows(tables, TQ.INDEX_SPEEDUP_SQL)
    assert_same_rows(spark_rows(TQ.index_speedup(spark, tables)), expected)


def test_documents_keep_their_numbers_and_keys(spark):
    # made-up responses; times before 1970 and after 2106
    bodies = ['{"a": 1.0, "b": 123456789012345678901234567890123456789012345}', '[{"a":1,"a":2},{"x":"é{"}]', "[1]", '{"a":1} x', "{", '"{"']
    times = [-(10**16), 5 * 10**15, 0, 1, 2, 3]
    rows = spark.createDataFrame([(i, t, 200, b) for i, (t, b) in enumerate(zip(times, bodies))], "request_id long, us long, status int, body string")
    rows = rows.withColumn("fetched_at", F.timestamp_micros("us"))
    docs = D.with_document_ids(D.ingest_payloads(rows)).orderBy("_id").collect()
    texts = [r.doc.replace(" ", "") for r in docs]
    assert texts == [bodies[0].replace(" ", ""), '{"a":1,"a":2}', '{"x":"é{"}']


def test_equal_values_have_equal_types(spark):
    docs = spark.createDataFrame([(str(i), b) for i, b in enumerate(['{"t":7}', '{"t":7.0}', '{"t":"7"}', '{"t":true}', '{"t":null}', "{}", '{"t":"a "}'])], "_id string, body string")
    found = {v: [r._id for r in D.filter_path_equal(docs, "t", v).orderBy("_id").collect()] for v in (7, "7", "a", "a ")}
    assert found == {7: ["0", "1"], "7": ["2"], "a": [], "a ": ["6"]}
    assert [r._id for r in D.filter_path_equal(docs, "t", True).collect()] == ["3"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reconciliation_matches_a_plain_comparison(spark, request, which):
    tables = request.getfixturevalue(which)
    docs = {r.id: r for r in Q.flatten_positions(spark, tables).collect()}
    rows = {r.id: r for r in spark.read.parquet(os.path.join(tables, "positions.parquet")).collect()}
    expected = []
    for key in docs.keys() | rows.keys():
        doc, row = docs.get(key), rows.get(key)
        valid = doc is not None and doc.error is None and doc.message is not None and len(doc.message) <= 255
        if doc is None:
            expected.append((key, "orphan", None))
        elif row is None:
            expected += [(key, "missing", None)] if valid else []
        elif not valid:
            expected.append((key, "invalid", None))
        elif names := [c for c in ("message", "timestamp", "lattitude", "longitude") if doc[c] != row[c]]:
            expected.append((key, "different", ",".join(names)))
    assert expected
    assert sorted(spark_rows(Q.reconcile_positions(spark, tables)), key=str) == sorted(expected, key=str)


def test_station_passes(spark, scratch):
    def body(minute, lat, lon):
        at = {"latitude": lat, "longitude": lon}
        return json.dumps({"timestamp": 1_750_000_000 + 60 * minute, "iss_position": {k: v for k, v in at.items() if v is not None}})

    # two passes over the place, one far position, one without a longitude, one off the globe
    points = [(0, "48.85", "2.35"), (3, 50.0, 10.0), (40, -40.0, 2.0), (93, 48.85, 3.35), (94, 48.85, None), (95, 91, 2.35)]
    rows = [(str(i), body(*p)) for i, p in enumerate(points)] + [("x", None), ("y", "{}")]
    spark.createDataFrame(rows, "_id string, body string").write.parquet(os.path.join(scratch, "position_docs.parquet"))
    first, second = Q.station_passes(spark, scratch).orderBy("first_seen").collect()
    assert (first.positions, second.positions) == (2, 1)
    assert (first.last_seen - first.first_seen).total_seconds() == 180
    assert first.closest_km == pytest.approx(0, abs=1e-6)
    assert second.closest_km == pytest.approx(73.16, abs=0.1)  # one degree of longitude at this latitude


def test_field_profile_of_deep_and_dotted_documents(spark):
    bodies = ['{"a.b": 1, "a": {"b": 2}}', '{"a": {"b": {"c": {"d": {"e": {"f": [1]}}}}}}', "[1]", "no json", None, "{}"]
    docs = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {(r.path, r.json_type): r.documents for r in D.field_profile(docs, depth=1).collect()}
    assert got == {
        ("a.b", "number"): 1, ("a", "object"): 2, ("a.b", "object"): 1, ("a.b.c", "object"): 1, ("a.b.c.d", "object"): 1,
        ("a.b.c.d.e", "object"): 1, ("a.b.c.d.e.f", "array"): 1,
    }


def test_only_valid_json_gives_documents(spark):
    # made-up bodies: cut off, closed too often, followed by junk or by another value
    invalid = ['{"a":1}]', '{"a":1}] junk', '{"a":1}],[{"b":2}', '{"a":1', '{"a":1} {"b":2}', '{"a":1},{"b":2}', "", " ", "{'a':1}", '{"a":NaN}', '{"a":1}]//"']
    valid = {'{"a":1}': 1, ' [{"a":1}, {"a":1,"a":2}]\n': 2, "[]": 0, '"{x"': 0, '["{x"]': 0, "7": 0, "null": 0, '{"a":"]"}': 1, '[{"a":[1]},3]': 0}
    bodies = [*invalid, *valid]
    responses = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "request_id long, status int, body string")
    rows = {bodies[r.request_id]: r for r in D.classify_responses(responses).collect()}
    assert {b for b in bodies if rows[b].outcome == "invalid_json"} == set(invalid)
    assert {b: len(rows[b]._docs) for b in valid} == valid
    assert rows[' [{"a":1}, {"a":1,"a":2}]\n']._docs == ['{"a":1}', '{"a":1,"a":2}']


def test_numbers_are_equal_only_by_value(spark):
    bodies = ['{"n":9007199254740993}', '{"n":9007199254740992}', '{"n":9007199254740992.0}', '{"n":0.1}', '{"n":1e-1}', '{"n":1e300}', '{"n":"0.1"}']
    docs = spark.createDataFrame([(b,) for b in bodies], "body string")

    def equal(value):
        return sorted(r.body for r in D.filter_path_equal(docs, "n", value).collect())

    assert equal(9007199254740993) == bodies[:1]
    assert equal(9007199254740992) == sorted(bodies[1:3])
    assert equal(0.1) == sorted(bodies[3:5])
    assert equal(1e300) == bodies[5:6]


@pytest.mark.parametrize("area", [(0, 60, -20, 60), (-10, 10, 170, -170), (-90, 90, 5, 5.5), (51, 52, -180, 180)])
def test_documents_in_area_match_a_full_search(spark, sf001, odd, scratch, area):
    south, north, west, east = area
    for name, tables in (("plain", sf001), ("odd", odd)):
        expected = set()
        for row in pq.read_table(os.path.join(tables, "position_docs.parquet")).to_pylist():
            position = json.loads(row["body"]).get("iss_position") if row["body"] else None
            try:
                lat, lon = (float(position[k]) for k in ("latitude", "longitude"))
            except (KeyError, TypeError, ValueError):
                continue
            if south <= lat <= north and (west <= lon <= east if west <= east else lon >= west or lon <= east):
                expected.add((row["_id"], row["body"], lat, lon))
        found = Q.documents_in_area(spark, tables, *area, out_dir=os.path.join(scratch, name))
        assert set(map(tuple, found.collect())) == expected


def test_area_searches_skip_files(spark, scratch):
    points = spark.range(40_000).select(
        F.col("id").cast("string").alias("_id"), (F.rand(1) * 180 - 90).alias("latitude"), (F.rand(2) * 360 - 180).alias("longitude")
    )
    nowhere = spark.createDataFrame([("none", None, 1.0)], "_id string, latitude double, longitude double")
    L.write_on_curve(points.unionByName(nowhere), scratch + "/copy", {"latitude": (-90, 90), "longitude": (-180, 180)})
    copy = spark.read.parquet(scratch + "/copy")
    assert copy.count() == 40_001
    boxes = copy.groupBy("_metadata.file_path").agg(*[f(c).alias(f"{c}_{f.__name__}") for c in ("latitude", "longitude") for f in (F.min, F.max)]).collect()
    small = [b for b in boxes if b.latitude_max and b.latitude_max >= 10 and b.latitude_min <= 12 and b.longitude_max >= 20 and b.longitude_min <= 24]
    band = [b for b in boxes if b.latitude_max and b.latitude_max >= 10 and b.latitude_min <= 12]
    assert len(boxes) == 64 and len(small) <= 4 and len(band) <= 20
    plan = copy.where(D.in_area(10, 12, 20, 24))._jdf.queryExecution().executedPlan().toString()
    assert "erThanOrEqual(latitude,10" in plan.split("PushedFilters")[1]


def test_strict_migration_inserts_nothing_if_a_document_is_bad(spark, scratch):
    docs = _docs(spark, ['{"message":"success","timestamp":1700000000}', '{"message":"success","iss_position":null}'])
    with pytest.raises(ValueError, match="nothing was inserted"):
        Q.migrate(spark, docs, scratch + "/table", scratch + "/work", strict=True)
    assert spark.read.parquet(scratch + "/table").count() == 0
    assert [r.reason for r in spark.read.parquet(scratch + "/work/rejects").collect()] == ["bad_position"]
    Q.migrate(spark, docs.limit(1), scratch + "/table", scratch + "/again", strict=True)
    assert spark.read.parquet(scratch + "/table").count() == 1
