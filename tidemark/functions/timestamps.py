"""Time helpers that do not depend on the session time zone.

Epoch microseconds (a BIGINT) are the working unit: step grids, windows and
differences are plain integer arithmetic.  Wall-clock UTC values
(TIMESTAMP_NTZ) are built from epoch microseconds by adding them to the NTZ
epoch, which no session time zone can shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json as J

MICROS = 1_000_000
DAY_US = 86_400 * MICROS

# Epoch microseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999999 UTC,
# the range of valid timestamps.
MIN_US = -62_135_596_800_000_000
MAX_US = 253_402_300_799_999_999

# ISO 8601 date or date-time: T or space between date and time, optional
# seconds and fraction, optional Z or +HH:MM offset after a time.
ISO_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?$"
)
DIGITS_TEXT = r"^[+-]?[0-9]+$"


def ntz_from_micros(us: Column) -> Column:
    """Epoch microseconds to a UTC wall-clock TIMESTAMP_NTZ: the epoch plus an interval, which no time zone can shift."""
    seconds = (us.cast("decimal(20,0)") / F.lit(MICROS)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def micros_from_ntz(ts: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ to epoch microseconds, from its calendar fields (zone-free)."""
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds of the minute with their fraction
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(DAY_US)
        + (F.hour(ts).cast("bigint") * 60 + F.minute(ts)) * F.lit(60 * MICROS)
        + (seconds * F.lit(MICROS)).cast("bigint")
    )


def micros(ts: Column) -> Column:
    """TIMESTAMP (an instant) to epoch microseconds."""
    return F.unix_micros(ts)


def instant_from_micros(us: Column) -> Column:
    """Epoch microseconds to a TIMESTAMP instant."""
    return F.timestamp_micros(us)


def utc_date_of_micros(us: Column) -> Column:
    """The UTC calendar date of an epoch-microsecond value."""
    return F.date_from_unix_date(F.floor(us / F.lit(DAY_US)).cast("int"))


def _in_years_1_to_9999(us: Column) -> Column:
    return F.when((us >= F.lit(MIN_US)) & (us <= F.lit(MAX_US)), us)


def epoch_number_to_micros(n: Column) -> Column:
    """A number of epoch seconds, or epoch milliseconds when above 1e12, to microseconds.

    ``n`` is DECIMAL(38, 6), so fractions are kept exactly to the microsecond.  It is
    known to be small enough before it is multiplied, so no number can overflow.
    """
    small = F.when(F.abs(n) < F.lit(10**15), n).try_cast("decimal(22,6)")
    return F.round(F.when(small > F.lit(10**12), small * F.lit(1000)).otherwise(small * F.lit(MICROS)), 0).cast("bigint")


def iso_text_to_micros(text: Column) -> Column:
    """ISO 8601 text to epoch microseconds; an offset is applied, no offset means UTC."""
    offset = r"([+-])([0-9]{2}):([0-9]{2})$"
    clock = F.regexp_replace(F.regexp_replace(F.substr(text, F.lit(12)), "(Z|[+-].*)$", ""), "^([0-9]{2}:[0-9]{2})$", "$1:00")
    local = F.concat_ws(" ", F.substr(text, F.lit(1), F.lit(10)), F.when(clock != "", clock)).try_cast("timestamp_ntz")
    minutes = F.regexp_extract(text, offset, 2).try_cast("int") * 60 + F.regexp_extract(text, offset, 3).try_cast("int")
    minutes = F.when(F.regexp_extract(text, offset, 1) == "-", -minutes).otherwise(minutes)
    has_offset = (F.length(text) > 10) & text.rlike(offset)
    shift = F.when(has_offset, minutes.cast("bigint") * F.lit(60 * MICROS)).otherwise(F.lit(0))
    return F.when(text.rlike(ISO_TEXT), micros_from_ntz(local) - shift)


def with_timestamp(rows: DataFrame, value: str, name: str = "timestamp") -> DataFrame:
    """``rows`` with a document's ``timestamp`` value (VARIANT) as a UTC TIMESTAMP_NTZ called ``name``.

    * a JSON number above 1e12 is epoch milliseconds, any other number epoch
      seconds, fractions kept to the microsecond; true is 1 and false 0;
    * a string of an optional sign and digits follows the number rule;
    * any other string is read as ISO 8601 or gives NULL;
    * results outside years 1-9999 and every other value give NULL.

    Each step is a projection of its own, so no value is worked out twice.
    """
    v, text = F.col(value), F.col("_ts_text")
    kind = rows.select("*", J.json_type(v).alias("_ts_type"), F.try_variant_get(v, "$", "string").alias("_ts_text"))
    number = (
        F.when(F.col("_ts_type") == "number", F.try_variant_get(v, "$", "decimal(38,6)"))
        .when(F.col("_ts_type") == "boolean", F.try_variant_get(v, "$", "boolean").cast("int").cast("decimal(38,6)"))
        .when((F.col("_ts_type") == "string") & text.rlike(DIGITS_TEXT), text.try_cast("decimal(38,6)"))
    )
    numbers = kind.select("*", number.alias("_ts_number"))
    iso = F.when((F.col("_ts_type") == "string") & ~text.rlike(DIGITS_TEXT), iso_text_to_micros(text))
    micro = numbers.select("*", F.coalesce(epoch_number_to_micros(F.col("_ts_number")), iso).alias("_ts_us"))
    valid = micro.select("*", _in_years_1_to_9999(F.col("_ts_us")).alias("_ts_valid"))
    stamped = valid.withColumn(name, ntz_from_micros(F.col("_ts_valid")))
    return stamped.drop("_ts_type", "_ts_text", "_ts_number", "_ts_us", "_ts_valid")
