"""Document rules checked row by row against a plain-Python reading of the same rules."""

import datetime as dt
import json
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tidemark.plans import documents as Q

MISSING = object()
EPOCH = dt.datetime(1970, 1, 1)
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$")
DECIMAL_TEXT = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
MIN_US, MAX_US = -62_135_596_800_000_000, 253_402_300_799_999_999


def _from_number(n: Decimal):
    us = n * 1000 if n > Decimal(10) ** 12 else n * 1_000_000
    us = int(us.quantize(Decimal(1), rounding="ROUND_HALF_UP"))
    if not MIN_US <= us <= MAX_US:
        return None
    return EPOCH + dt.timedelta(microseconds=us)


def py_timestamp(v):
    if isinstance(v, bool):
        return _from_number(Decimal(int(v)))
    if isinstance(v, (int, Decimal)):
        return _from_number(Decimal(v))
    if isinstance(v, str):
        if re.fullmatch(r"[+-]?[0-9]+", v):
            return _from_number(Decimal(v))
        if ISO.match(v):
            try:
                t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
            except ValueError:
                return None
            if t.tzinfo is not None:
                t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return t
    return None


def py_coordinate(v):
    """(value, ok)"""
    if v is MISSING:
        return 0.0, True
    if isinstance(v, bool) or v is None:
        return None, False
    if isinstance(v, (int, Decimal)):
        return float(v), True
    if isinstance(v, str) and DECIMAL_TEXT.match(v):
        return float(v.strip()), True
    return None, False


def py_flatten(doc_id, body):
    try:
        doc = json.loads(body, parse_float=Decimal)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        doc = {}
    message = doc.get("message")
    message = message if isinstance(message, str) else None
    ts = py_timestamp(doc.get("timestamp", MISSING))
    pos = doc.get("iss_position", MISSING)
    error, lat, lon = None, 0.0, 0.0
    if pos is MISSING:
        pass
    elif not isinstance(pos, dict):
        error = "bad_position"
    else:
        lat, ok_lat = py_coordinate(pos.get("latitude", MISSING))
        lon, ok_lon = py_coordinate(pos.get("longitude", MISSING))
        error = None if ok_lat and ok_lon else ("bad_latitude" if not ok_lat else "bad_longitude")
    if error:
        lat = lon = None
    return (doc_id, message, ts, lat, lon, error)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flatten_matches_rules(spark, request, which):
    tables = request.getfixturevalue(which)
    t = pq.read_table(os.path.join(tables, "position_docs.parquet")).to_pylist()
    expected = {r["_id"]: py_flatten(r["_id"], r["body"]) for r in t}
    got = {r.id: tuple(r) for r in Q.flatten_positions(spark, tables).collect()}
    assert set(got) == set(expected)
    bad = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not bad, bad[:5]


def py_outcome(status, body):
    if status >= 400:
        return "http_error", []
    if body is None:
        return "no_body", []
    try:
        doc = json.loads(body, parse_float=Decimal)
    except ValueError:
        return "invalid_json", []
    if isinstance(doc, list):
        if not doc:
            return "empty_array", []
        if all(isinstance(x, dict) for x in doc):
            return "array", doc
        return "other_json", []
    if isinstance(doc, dict):
        return "object", [doc]
    return "other_json", []


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_and_outcomes_match_rules(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = pq.read_table(os.path.join(tables, "responses.parquet")).to_pylist()
    first = {}
    for r in rows:
        first.setdefault(r["request_id"], r)
    outcomes, docs = {}, {}
    for rid, r in first.items():
        kind, found = py_outcome(r["status"], r["body"])
        n, d = outcomes.get(kind, (0, 0))
        outcomes[kind] = (n + 1, d + len(found))
        for i, doc in enumerate(found):
            docs[(rid, i)] = doc
    got = {r.outcome: (r.responses, r.documents) for r in Q.response_outcomes(spark, tables).collect()}
    assert got == outcomes
    ingested = {(r.request_id, r.position): json.loads(r.doc, parse_float=Decimal) for r in Q.ingest_payloads(spark, tables).collect()}
    assert ingested == docs
