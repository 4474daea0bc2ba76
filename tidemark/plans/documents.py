"""Queries over the document feed: polled responses, the stored collection and the typed table.

``responses`` holds one poll of the position service per row, ``position_docs``
the stored collection (``_id``, JSON ``body``), ``positions`` the typed table
an earlier load produced.  Documents are parsed with Spark's VARIANT
functions; nothing is parsed in Python.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidemark.functions import json as J
from tidemark.functions import timestamps as T
from tidemark.operators import counters as CT
from tidemark.operators import documents as D
from tidemark.operators import load as L
from tidemark.operators import relational as R
from tidemark.session import new_work_dir
from tidemark.sources import read_table

# The benchmark reads the latitude under this misspelled path, so on documents
# of the usual shape its filter matches nothing and its mean is NULL.
BENCHMARK_PATH = "iss_position.lattitude"

POSITIONS_SCHEMA = StructType([
    StructField("id", StringType(), False),
    StructField("message", StringType(), True),
    StructField("timestamp", TimestampNTZType(), True),
    StructField("lattitude", DoubleType(), True),
    StructField("longitude", DoubleType(), True),
])

COLLECTION_SCHEMA = StructType([
    StructField("_id", StringType(), False),
    StructField("request_id", LongType(), True),
    StructField("position", IntegerType(), True),
    StructField("doc", StringType(), True),
])

REJECTS_SCHEMA = StructType([
    StructField("id", StringType(), True),
    StructField("reason", StringType(), True),
    StructField("body", StringType(), True),
])


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_work_dir(spark, name)


# ---------------------------------------------------------------------------
# Responses to documents
# ---------------------------------------------------------------------------

def ingest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polled responses to documents: one per object, one per element of an array of objects."""
    return D.ingest_payloads(read_table(spark, tables_dir, "responses"))


def response_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses per outcome (http_error, no_body, invalid_json, ...) and the documents they yield."""
    return D.response_outcomes(read_table(spark, tables_dir, "responses"))


def land_documents(spark: SparkSession, responses: DataFrame, collection_dir: str) -> None:
    """Ingest ``responses`` and append their documents to the collection at ``collection_dir``.

    Ids are deterministic, so documents already stored (a rerun, a replayed
    batch, a request landed twice) are recognised by id and not appended
    again; only stored ids inside the new documents' id range are read.
    """
    # copies have the same id, so the insert removes them
    docs = D.with_document_ids(D.ingest_payloads(responses, dedupe=False))
    L.insert_new_keys(spark, docs, collection_dir, ["_id"], COLLECTION_SCHEMA, prune_on="_id")


def append_documents(spark: SparkSession, tables_dir: str, collection_dir: str | None = None) -> DataFrame:
    """Append the documents of all responses to a collection folder, with arrival-ordered ids.

    Returns the collection after the append (for a new folder: one row per
    appended document).
    """
    collection_dir = _out(spark, collection_dir, "collection")
    land_documents(spark, read_table(spark, tables_dir, "responses"), collection_dir)
    return spark.read.parquet(collection_dir)


def document_ids_lookup(spark: SparkSession, tables_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Landed document ids with the request, fetch time and position they came from; only ``ids`` if given."""
    docs = D.ingest_payloads(read_table(spark, tables_dir, "responses"))
    found = docs.select(
        D.document_id(F.col("fetched_at"), F.col("request_id"), F.col("position")).alias("_id"),
        "request_id", "fetched_at", "position",
    )
    return found if ids is None else found.where(F.col("_id").isin(list(ids)))


# ---------------------------------------------------------------------------
# The stored collection
# ---------------------------------------------------------------------------

def scan_documents(spark: SparkSession, tables_dir: str, limit: int = 0) -> DataFrame:
    """The whole collection, or any ``limit`` documents when ``limit`` > 0."""
    return R.limit_rows(read_table(spark, tables_dir, "position_docs").select("_id", "body"), limit)


def count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents in the collection (0 when empty)."""
    docs = read_table(spark, tables_dir, "position_docs")
    return docs.agg(F.count(F.lit(1)).cast("bigint").alias("documents"))


COUNT_DOCUMENTS_SQL = "SELECT CAST(count(*) AS BIGINT) AS documents FROM position_docs"


def first_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document with the lowest id, or no row for an empty collection (a top-1, not a sort)."""
    return read_table(spark, tables_dir, "position_docs").select("_id", "body").orderBy("_id").limit(1)


FIRST_DOCUMENT_SQL = "SELECT _id, body FROM position_docs ORDER BY _id LIMIT 1"


def latest_documents(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` documents with the greatest ids, ranked 1 (newest) to n, without ids.

    The limit runs first as a distributed top-n; the ranking window then sees
    at most ``n`` rows.
    """
    docs = read_table(spark, tables_dir, "position_docs").select("_id", "body")
    top = docs.orderBy(F.col("_id").desc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("_id").desc()))
    return top.select(rank.cast("int").alias("rank"), "body")


LATEST_DOCUMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY _id DESC) AS INTEGER) AS rank, body
FROM position_docs ORDER BY _id DESC LIMIT 5
"""


def count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per value of the top-level ``type`` field, most frequent first."""
    return D.count_by_field(read_table(spark, tables_dir, "position_docs"), "type")


def filter_docs_latitude(spark: SparkSession, tables_dir: str, path: str = BENCHMARK_PATH, threshold: float = 0) -> DataFrame:
    """Documents whose value at ``path`` is a JSON number above ``threshold``."""
    docs = read_table(spark, tables_dir, "position_docs").select("_id", "body")
    return D.filter_path(docs, path, threshold)


def filter_docs_equal(spark: SparkSession, tables_dir: str, path: str = "type", value: str | bool | float = "position") -> DataFrame:
    """Documents whose value at ``path`` equals ``value``, type included."""
    return D.filter_path_equal(read_table(spark, tables_dir, "position_docs").select("_id", "body"), path, value)


def count_and_avg_docs(spark: SparkSession, tables_dir: str, path: str = BENCHMARK_PATH) -> DataFrame:
    """Document count and mean of the JSON numbers at ``path``."""
    return D.count_and_avg_path(read_table(spark, tables_dir, "position_docs"), path)


def document_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths of the stored documents with their JSON types and document counts."""
    return D.field_profile(read_table(spark, tables_dir, "position_docs"))


def profile_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and total size in bytes of the stored documents."""
    return D.profile_collection(read_table(spark, tables_dir, "position_docs"))


PROFILE_COLLECTION_SQL = """
SELECT CAST(count(*) AS BIGINT) AS documents, avg(octet_length(encode(body))) AS avg_size_bytes,
       CAST(coalesce(sum(octet_length(encode(body))), 0) AS BIGINT) AS total_size_bytes
FROM position_docs
"""


def flatten_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document flattened to the typed columns, with an error for unconvertible ones."""
    return D.flatten_positions(read_table(spark, tables_dir, "position_docs"))


# ---------------------------------------------------------------------------
# The typed table
# ---------------------------------------------------------------------------

def scan_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates and time of every row of the typed table (three columns read)."""
    return read_table(spark, tables_dir, "positions").select("lattitude", "longitude", "timestamp")


SCAN_POSITIONS_SQL = "SELECT lattitude, longitude, timestamp FROM positions"


def filter_positions_latitude(spark: SparkSession, tables_dir: str, threshold: float = 0) -> DataFrame:
    """Rows of the typed table with lattitude above ``threshold`` (filter pushed into the scan)."""
    return R.filter_greater(scan_positions(spark, tables_dir), "lattitude", threshold)


FILTER_POSITIONS_LATITUDE_SQL = "SELECT lattitude, longitude, timestamp FROM positions WHERE lattitude > 0"


def count_and_avg_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and mean lattitude of the typed table."""
    return R.count_and_avg(read_table(spark, tables_dir, "positions"), "lattitude", "avg_lattitude").withColumn(
        "count", F.col("count").cast("bigint")
    )


COUNT_AND_AVG_POSITIONS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS count, avg(lattitude) AS avg_lattitude FROM positions
"""


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and stored size of the typed table's files."""
    return L.profile_stored_table(spark, os.path.join(tables_dir, "positions.parquet"))


def cluster_positions_by_latitude(
    spark: SparkSession, tables_dir: str, threshold: float = 0, out_dir: str | None = None, files: int | None = None
) -> DataFrame:
    """Rewrite the typed table clustered on lattitude, then run the benchmark filter on the copy.

    The copy is range-partitioned and sorted on lattitude, so the filter's
    pushed-down predicate skips every file whose lattitude range lies below
    the threshold.  The result equals the filter on the original table.
    """
    out = os.path.join(_out(spark, out_dir, "positions-clustered"), "positions")
    L.write_clustered(read_table(spark, tables_dir, "positions"), out, "lattitude", "id", files=files)
    clustered = spark.read.parquet(out).select("lattitude", "longitude", "timestamp")
    return R.filter_greater(clustered, "lattitude", threshold)


def documents_in_area(
    spark: SparkSession, tables_dir: str, south: float = 0, north: float = 60, west: float = -20, east: float = 60,
    out_dir: str | None = None, files: int | None = None,
) -> DataFrame:
    """Stored documents whose position lies in an area, found in a copy of the collection laid out by position.

    The copy holds both coordinates as typed columns beside the unchanged documents, those without a
    position too; a search reads only the files whose coordinates can lie in the area.
    """
    out = os.path.join(_out(spark, out_dir, "documents-by-position"), "documents")
    located = D.with_coordinates(read_table(spark, tables_dir, "position_docs").select("_id", "body"))
    L.write_on_curve(located, out, {"latitude": (-90, 90), "longitude": (-180, 180)}, files)
    return spark.read.parquet(out).where(D.in_area(south, north, west, east))


# ---------------------------------------------------------------------------
# Loading documents into the typed table
# ---------------------------------------------------------------------------

def migrate(
    spark: SparkSession,
    docs: DataFrame,
    target_dir: str,
    work_dir: str,
    where: Column | str | None = None,
    limit: int = 0,
    drop: bool = False,
    reuse_outputs: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Flatten, validate and insert documents (``_id``, ``body``) into the typed table.

    Rejected documents (a flattening error, a missing or over-long message) are
    written with their reason to ``<work_dir>/rejects``; documents whose id is
    already in the table are skipped; the rest are appended, each id once.
    The classified rows are written once to ``<work_dir>/staging`` so the
    rejects, the insert and the counts all read one materialised result (no
    recomputation, and an executor loss does not change the counts).

    With ``reuse_outputs`` (a replayed micro-batch) staging and rejects left
    by an earlier attempt are kept and used as they are; otherwise they must
    not exist yet.  The insert itself skips ids already in the table, so a
    replay never inserts twice.

    With ``strict`` a single rejected document stops the load before anything is inserted; the
    rejects are written, so they can be looked at.

    Returns one row: rows_read, rows_rejected, rows_skipped, rows_inserted.
    """
    if where is not None:
        docs = docs.where(where)
    docs = R.limit_rows(docs, limit)
    L.ensure_table(spark, target_dir, POSITIONS_SCHEMA, drop=drop)
    existing = spark.read.parquet(target_dir).select(F.col("id").alias("_known_id"), F.lit(True).alias("_known"))
    if not limit:  # a limit may pick other rows each time it is evaluated
        # ids follow arrival, so files outside the new documents' range are skipped
        first, last = docs.agg(F.min("_id"), F.max("_id")).first()
        existing = existing.where(F.col("_known_id").between(F.lit(first), F.lit(last)))
    flat = D.flatten_positions(docs, keep=("body",)).withColumn("reason", D.reject_reason())
    classified = (
        flat.join(existing, F.col("id") == F.col("_known_id"), "left")
        .withColumn(
            "status",
            F.when(F.col("reason").isNotNull(), "rejected").when(F.col("_known"), "skipped").otherwise("new"),
        )
        .drop("_known_id", "_known")
    )
    staging, rejects = os.path.join(work_dir, "staging"), os.path.join(work_dir, "rejects")
    if reuse_outputs:
        L.write_once(classified, staging)
    else:
        classified.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    bad = staged.where(F.col("status") == "rejected").select("id", "reason", "body")
    if reuse_outputs:
        L.write_once(bad, rejects)
    else:
        bad.write.mode("errorifexists").parquet(rejects)
    if strict and not bad.isEmpty():
        raise ValueError(f"rejected documents, nothing was inserted; see {rejects}")
    L.insert_new_keys(spark, staged.where(F.col("status") == "new"), target_dir, ["id"], POSITIONS_SCHEMA, prune_on="id")
    return staged.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_read"),
        F.count(F.when(F.col("status") == "rejected", 1)).cast("bigint").alias("rows_rejected"),
        (
            F.count(F.when(F.col("status") != "rejected", 1))
            - F.count_distinct(F.when(F.col("status") == "new", F.col("id")))
        ).cast("bigint").alias("rows_skipped"),
        F.count_distinct(F.when(F.col("status") == "new", F.col("id"))).cast("bigint").alias("rows_inserted"),
    )


def copy_positions(spark: SparkSession, tables_dir: str, target_dir: str) -> None:
    """Start a working copy of the typed table; a copy made before is left as it is."""
    L.write_once(L.conform(read_table(spark, tables_dir, "positions"), POSITIONS_SCHEMA), target_dir, key=["id"])


def _run_dir(work: str) -> str:
    """A folder for one run's staging and rejects."""
    return os.path.join(work, f"run-{uuid.uuid4().hex[:12]}")


def migrate_documents(
    spark: SparkSession,
    tables_dir: str,
    where: str | None = None,
    limit: int = 0,
    drop: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """The whole document-to-table migration on a working copy of the typed table.

    The copy starts as ``positions``; the stored collection is flattened,
    validated and inserted into it.  Returns read, rejected, skipped and
    inserted counts.
    """
    work = _out(spark, out_dir, "migrate")
    target = os.path.join(work, "positions")
    copy_positions(spark, tables_dir, target)
    docs = read_table(spark, tables_dir, "position_docs").select("_id", "body")
    return migrate(spark, docs, target, _run_dir(work), where=where, limit=limit, drop=drop)


def insert_ignore_positions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed table after inserting every valid, not yet present document of the collection."""
    work = _out(spark, out_dir, "insert-ignore")
    target = os.path.join(work, "positions")
    copy_positions(spark, tables_dir, target)
    docs = read_table(spark, tables_dir, "position_docs").select("_id", "body")
    migrate(spark, docs, target, _run_dir(work))
    return spark.read.parquet(target)


def reconcile_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on which the typed table and the stored documents disagree, and how.

    ``missing``: a valid document without a row; ``orphan``: a row without a document; ``invalid``: a row
    whose document cannot be loaded; ``different``: ``differs`` names the columns with other values.
    """
    docs = D.flatten_positions(read_table(spark, tables_dir, "position_docs").select("_id", "body"))
    columns = ["message", "timestamp", "lattitude", "longitude"]
    docs = docs.select("id", D.reject_reason().isNull().alias("_valid"), F.struct(*columns).alias("_doc"))
    rows = read_table(spark, tables_dir, "positions").select("id", F.struct(*columns).alias("_row"))
    both = docs.join(rows, "id", "full")
    unequal = [F.when(~F.col(f"_doc.{c}").eqNullSafe(F.col(f"_row.{c}")), F.lit(c)) for c in columns]
    differs = F.concat_ws(",", *unequal)
    status = (
        F.when(F.col("_doc").isNull(), "orphan")
        .when(F.col("_row").isNull(), F.when(F.col("_valid"), "missing"))
        .when(~F.col("_valid"), "invalid")
        .when(differs != "", "different")
    )
    found = both.select("id", status.alias("status"), differs.alias("differs")).where(F.col("status").isNotNull())
    return found.select("id", "status", F.when(F.col("status") == "different", F.col("differs")).alias("differs")).distinct()


EARTH_RADIUS_KM = 6371.0
HALF_ORBIT_SECONDS = 45 * 60


def station_passes(
    spark: SparkSession, tables_dir: str, lat: float = 48.85, lon: float = 2.35, radius_km: float = 2000.0
) -> DataFrame:
    """When the station was within ``radius_km`` of a place: start, end, positions and closest distance of each pass.

    Only documents with a time and both coordinates count.  Near positions more than half an orbit
    apart belong to different passes.
    """
    docs = read_table(spark, tables_dir, "position_docs").select("_id", "body")
    flat = D.flatten_positions(docs, keep=("body",))
    body = J.parse("body")
    held = J.get(body, "iss_position.latitude").isNotNull() & J.get(body, "iss_position.longitude").isNotNull()
    # tested inside an array: a plain filter would be pushed down and read every field of the JSON text again
    read = F.array(F.struct("timestamp", "lattitude", "longitude", (F.col("error").isNull() & held).alias("held")))
    flat = flat.select(F.inline(F.filter(read, lambda p: (
        p["held"] & p["timestamp"].isNotNull() & p["lattitude"].between(-90, 90) & p["longitude"].between(-180, 180)
    ))))
    here, there = F.radians(F.lit(lat)), F.radians("lattitude")
    north, east = F.sin((there - here) / 2), F.sin(F.radians(F.col("longitude") - lon) / 2)
    chord = north * north + F.cos(here) * F.cos(there) * east * east
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    near = flat.select(T.micros_from_ntz(F.col("timestamp")).alias("tsu"), km.alias("value")).where(F.col("value") <= radius_km)
    return CT.runs(near, [], HALF_ORBIT_SECONDS, F.min).select(
        T.ntz_from_micros(F.col("first")).alias("first_seen"),
        T.ntz_from_micros(F.col("last")).alias("last_seen"),
        F.col("events").alias("positions"),
        F.col("value").alias("closest_km"),
    )
