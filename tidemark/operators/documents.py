"""Document work: polled responses to documents, document ids, flattening, queries.

Documents are JSON text.  Each job parses its text once into a VARIANT and
reads fields by path with built-in variant functions, so all parsing runs in
the JVM inside whole-stage code generation.  A field can be missing, a JSON
null or a value of some JSON type; every rule below keeps the three apart.
"""

from __future__ import annotations

from decimal import Context, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions import timestamps as T
from tidemark.functions.formatting import pretty_size
from tidemark.session import checkpoint_root

MESSAGE_MAX_LENGTH = 255  # VARCHAR(255) of the typed table's message column
LONG_MIN = -(1 << 63)
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# ---------------------------------------------------------------------------
# Responses to documents
# ---------------------------------------------------------------------------

def _elements(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Adds ``outcome`` and ``_docs``, the array of documents the response yields.

    Documents are taken from the body as they are written there, so numbers
    keep their digits and form and repeated keys stay.  The parser for types
    refuses an object with a repeated key; such a body is judged by its text.
    """
    # The body is followed by its own digest in an array of two: a body that closes the array
    # early, holds several values or is cut off cannot bring the digest to the second place.
    marked = responses.withColumn("_mark", F.md5(F.encode("body", "UTF-8")))
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit(',"'), F.col("_mark"), F.lit('"]'))
    parsed = marked.withColumn("_values", F.from_json(wrapped, "array<string>", STRICT_JSON))
    valid = (F.size("_values") == 2) & (F.get("_values", F.lit(1)) == F.col("_mark"))
    first = F.substring(F.ltrim(F.col("body"), F.lit(" \t\r\n")), 1, 1)
    start = F.when(first == "{", "object").when(first == "[", "array").otherwise("other")
    parsed = parsed.withColumn("_type", F.when(valid, start)).withColumn("_whole", F.get("_values", F.lit(0)))
    is_array = F.col("_type") == "array"
    parsed = parsed.withColumn("_v", F.when(is_array, J.parse("body")))
    parsed = parsed.withColumn("_parts", F.when(is_array, F.from_json("_whole", "array<string>")))
    v, t, arr = F.col("_v"), F.col("_type"), F.col("_parts")
    all_objects = F.when(v.isNotNull(), F.forall(_elements(v), lambda x: J.json_type(x) == "object")).otherwise(
        F.forall(arr, lambda x: x.startswith("{"))
    )
    outcome = (
        F.when(F.col("status") >= 400, "http_error")
        .when(F.col("body").isNull(), "no_body")
        .when(t.isNull(), "invalid_json")
        .when((t == "array") & (F.size(arr) == 0), "empty_array")
        .when((t == "array") & all_objects, "array")
        .when(t == "object", "object")
        .otherwise("other_json")
    )
    docs = (
        F.when(F.col("outcome") == "object", F.array("_whole"))
        .when(F.col("outcome") == "array", arr)
        .otherwise(F.array().cast("array<string>"))
    )
    return parsed.withColumn("outcome", outcome).withColumn("_docs", docs).drop("_mark", "_v", "_values", "_whole", "_parts", "_type")


def ingest_payloads(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Polled responses to documents: (request_id, fetched_at, position, doc).

    An object gives one document at position 0; an array of objects one per
    element at its 0-based index; errors, invalid JSON, empty arrays and other
    JSON values give none.  ``doc`` is compact JSON text.

    Responses landed twice are identical rows, so copies are removed on the
    documents' key after parsing: error pages and bodies that yield nothing
    are never shuffled.
    """
    classified = classify_responses(responses.where(F.col("status") < 400))
    docs = classified.select(
        "request_id", "fetched_at", F.posexplode("_docs").alias("position", "_doc")
    ).select(
        "request_id", "fetched_at", F.col("position").cast("int"), F.col("_doc").alias("doc")
    )
    return docs.distinct() if dedupe else docs


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Responses per outcome and the number of documents each outcome yields.

    Each response is classified where it lies; only (request_id, outcome,
    document count) rows are shuffled to drop landed copies.
    """
    classified = classify_responses(responses).select(
        "request_id", "outcome", F.size("_docs").alias("_n")
    ).distinct()
    return classified.groupBy("outcome").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.sum("_n").cast("bigint").alias("documents"),
    )


def document_id(fetched_at: Column, request_id: Column, position: Column) -> Column:
    """A deterministic, arrival-ordered id for a document.

    Hex fields, fixed width, lower case: 16 digits of epoch microseconds and 16
    of the request id (sign bits flipped, so negative values sort first) and 8
    of the position.  Code-point order of the 40-digit text is the order of
    (fetched_at, request_id, position) for any time; its length keeps it apart
    from the collection's 24-digit ids.
    """
    def ordered(value: Column) -> Column:
        return F.lpad(F.hex(value.bitwiseXOR(F.lit(LONG_MIN))), 16, "0")

    return F.lower(
        F.concat(
            ordered(F.unix_micros(fetched_at)),
            ordered(request_id.cast("bigint")),
            F.lpad(F.hex(position.cast("bigint")), 8, "0"),
        )
    )


def with_document_ids(docs: DataFrame) -> DataFrame:
    """Ingested documents to collection rows (_id, request_id, position, doc)."""
    return docs.select(
        document_id(F.col("fetched_at"), F.col("request_id"), F.col("position")).alias("_id"),
        "request_id",
        "position",
        "doc",
    )


# ---------------------------------------------------------------------------
# Flattening position documents
# ---------------------------------------------------------------------------

def flatten_positions(docs: DataFrame, id_col: str = "_id", body_col: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Position documents to (id, message, timestamp, lattitude, longitude, error).

    * message: the string at ``message``, else NULL;
    * timestamp: the ``timestamp`` field by the rules of ``with_timestamp``;
    * coordinates from ``iss_position.latitude`` / ``.longitude``: a missing
      object or field gives 0.0, a number or decimal text its value;
    * error: ``bad_position`` when ``iss_position`` is null or not an object,
      else ``bad_latitude`` / ``bad_longitude`` for a null or other value;
      coordinates are NULL on error.

    Columns named in ``keep`` are carried along unchanged.
    """
    # Parse once and read each field once; the projections stay separate, so
    # no JSON text is parsed twice for one row.
    parsed = docs.select(F.col(id_col).alias("id"), J.parse(body_col).alias("_v"), *keep)
    fields = parsed.select(
        "id",
        J.get(F.col("_v"), "message").alias("_message"),
        J.get(F.col("_v"), "timestamp").alias("_timestamp"),
        J.get(F.col("_v"), "iss_position").alias("_pos"),
        J.get(F.col("_v"), "iss_position.latitude").alias("_lat"),
        J.get(F.col("_v"), "iss_position.longitude").alias("_lon"),
        *keep,
    )
    fields = T.with_timestamp(fields, "_timestamp", "_time")
    pos = F.col("_pos")
    pos_missing = pos.isNull()
    bad_position = pos.isNotNull() & (J.json_type(pos) != "object")

    def coordinate(raw: Column) -> tuple[Column, Column]:
        value = J.number_or_decimal_text(raw)
        bad = ~pos_missing & ~bad_position & raw.isNotNull() & value.isNull()
        return F.when(pos_missing | raw.isNull(), F.lit(0.0)).otherwise(value), bad

    lat, bad_lat = coordinate(F.col("_lat"))
    lon, bad_lon = coordinate(F.col("_lon"))
    error = (
        F.when(bad_position, "bad_position").when(bad_lat, "bad_latitude").when(bad_lon, "bad_longitude")
    )
    return fields.select(
        "id",
        J.as_string(F.col("_message")).alias("message"),
        F.col("_time").alias("timestamp"),
        F.when(error.isNull(), lat).alias("lattitude"),
        F.when(error.isNull(), lon).alias("longitude"),
        error.alias("error"),
        *keep,
    )


def with_coordinates(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Documents with ``latitude`` and ``longitude`` as typed columns, read from ``iss_position``.

    Numbers and decimal text count; a missing, null or other value gives NULL, which says that there is no position.
    """
    parsed = docs.withColumn("_v", J.parse(body_col))
    latitude, longitude = (J.number_or_decimal_text(J.get(F.col("_v"), f"iss_position.{name}")) for name in ("latitude", "longitude"))
    return parsed.withColumn("latitude", latitude).withColumn("longitude", longitude).drop("_v")


def in_area(south: float, north: float, west: float, east: float) -> Column:
    """Whether ``latitude`` and ``longitude`` lie in an area, borders included; with ``west`` above ``east`` it crosses the 180th meridian."""
    longitude = F.col("longitude")
    across = (longitude >= west) | (longitude <= east) if west > east else (longitude >= west) & (longitude <= east)
    return (F.col("latitude") >= south) & (F.col("latitude") <= north) & across


def reject_reason(max_message: int = MESSAGE_MAX_LENGTH) -> Column:
    """Why a flattened row cannot be loaded into the typed table, or NULL."""
    return (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("message").isNull(), "no_message")
        .when(F.char_length("message") > max_message, "message_too_long")
    )


# ---------------------------------------------------------------------------
# Document queries
# ---------------------------------------------------------------------------

def filter_path(docs: DataFrame, path: str, threshold: float = 0, body_col: str = "body", coerce: bool = False) -> DataFrame:
    """Documents whose value at ``path`` is a JSON number strictly above ``threshold``.

    Numeric text, null, missing and other types never match unless
    ``coerce`` is set, which also reads decimal text.
    """
    raw = J.get(J.parse(body_col), path)
    value = J.number_or_decimal_text(raw) if coerce else J.as_double(raw)
    return docs.where(value > F.lit(threshold))


def filter_path_equal(docs: DataFrame, path: str, value: str | bool | float, body_col: str = "body") -> DataFrame:
    """Documents whose value at ``path`` has the JSON type of ``value`` and equals it.

    Text is compared character by character, numbers by value.  Missing, null, object and array values never match.
    """
    raw = J.get(J.parse(body_col), path)
    if isinstance(value, bool):
        kind, same = "boolean", F.try_variant_get(raw, "$", "boolean") == F.lit(value)
    elif isinstance(value, str):
        kind, same = "string", F.encode(J.as_string(raw), "UTF-8") == F.encode(F.lit(value), "UTF-8")
    else:
        # as decimals where both fit, so large whole numbers keep all their digits
        kind, same = "number", J.as_double(raw) == F.lit(float(value))
        exact = Decimal(repr(value))
        if abs(exact) < 10**20 and exact == exact.quantize(Decimal(1).scaleb(-18), context=Context(prec=38)):
            number = F.try_variant_get(raw, "$", "decimal(38,18)")
            same = F.coalesce(number == F.lit(exact).cast("decimal(38,18)"), same)
    return docs.where((J.json_type(raw) == kind) & same)


def count_and_avg_path(docs: DataFrame, path: str, body_col: str = "body", avg_name: str = "avg_lattitude") -> DataFrame:
    """Document count (all documents) and mean of the JSON numbers at ``path``."""
    value = J.as_double(J.get(J.parse(body_col), path))
    return docs.agg(F.count(F.lit(1)).cast("bigint").alias("count"), F.avg(value).alias(avg_name))


def count_by_field(docs: DataFrame, path: str = "type", body_col: str = "body") -> DataFrame:
    """Documents per value of a field, most frequent first.

    Missing and JSON null share one group (value and type NULL).  Strings are
    shown unquoted, other values as JSON text, and ``json_type`` keeps the
    string "7" apart from the number 7.
    """
    raw = J.get(J.parse(body_col), path)
    t = J.json_type(raw)
    present = raw.isNotNull() & (t != "null")
    return (
        docs.select(
            F.when(present, J.display_text(raw)).alias("type"),
            F.when(present, t).alias("json_type"),
        )
        .groupBy("type", "json_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .orderBy(F.col("count").desc(), F.col("type").asc_nulls_first(), F.col("json_type").asc_nulls_first())
    )


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def field_profile(docs: DataFrame, body_col: str = "body", depth: int = 4) -> DataFrame:
    """Field paths (descending into objects, not arrays) with their JSON types and document counts.

    Each document lists its own (path, type) pairs, so one that holds a path twice (``{"a.b": 1, "a": {"b": 2}}``)
    counts once, and only the counts are shuffled.  ``depth`` levels are read in one pass; if a document nests
    deeper, the pass is repeated with twice as many.
    """
    checkpoint_root(docs.sparkSession)
    pair = "array<struct<path: string, json_type: string>>"
    while True:
        top = F.struct(F.lit("").alias("prefix"), J.parse(body_col).alias("value"))
        rows = docs.select(F.array(top).alias("_open"), F.array().cast(pair).alias("_found"))
        rows = rows.select("_found", F.filter("_open", lambda o: J.json_type(o["value"]) == "object").alias("_open"))
        for _ in range(depth):
            fields = F.transform("_open", lambda o: F.transform(F.map_entries(_as_map(o["value"])), lambda e: F.struct(
                F.concat(o["prefix"], e["key"]).alias("path"), J.json_type(e["value"]).alias("json_type"), e["value"].alias("value")
            )))
            rows = rows.select("_found", F.flatten(fields).alias("_fields"))
            objects = F.filter("_fields", lambda f: f["json_type"] == "object")
            rows = rows.select(
                F.concat("_found", F.transform("_fields", lambda f: F.struct(f["path"].alias("path"), f["json_type"].alias("json_type")))).alias("_found"),
                F.transform(objects, lambda f: F.struct(F.concat(f["path"], F.lit(".")).alias("prefix"), f["value"].alias("value"))).alias("_open"),
            )
        deeper = F.exists("_open", lambda o: F.size(_as_map(o["value"])) > 0)
        # a pair without a path marks documents with unread levels
        mark = F.when(deeper, F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit("object").alias("json_type"))))
        pairs = F.array_distinct(F.concat("_found", F.coalesce(mark, F.array().cast(pair))))
        counted = rows.select(F.inline(pairs)).groupBy("path", "json_type").agg(F.count(F.lit(1)).cast("bigint").alias("documents"))
        counted = counted.checkpoint()
        if counted.where("path IS NULL").isEmpty():
            return counted
        depth *= 2


def profile_collection(docs: DataFrame, body_col: str = "body") -> DataFrame:
    """Document count, mean and total size in UTF-8 bytes of the stored JSON text."""
    size = F.octet_length(body_col)
    return docs.agg(
        F.count(F.lit(1)).cast("bigint").alias("documents"),
        F.avg(size).alias("avg_size_bytes"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_size_bytes"),
    ).withColumn("total_size_pretty", pretty_size(F.col("total_size_bytes")))
