"""JSON values held as Spark VARIANT.

Documents are parsed once with ``try_parse_json`` (invalid text gives NULL) and
then read with variant paths.  The helpers below keep apart the three cases a
document field can be in: missing, JSON null, or a value of some JSON type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# A decimal number written as text: sign, digits with an optional fraction,
# optional exponent, surrounding white space allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; NULL for NULL or invalid text."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def variant_path(dotted: str) -> str:
    """``a.b`` to the variant path ``$.a.b`` (quoted where a name needs it)."""
    if dotted in ("", "$"):
        return "$"
    parts = []
    for name in dotted.split("."):
        if _IDENT.match(name):
            parts.append("." + name)
        else:
            parts.append("['" + name.replace("'", "\\'") + "']")
    return "$" + "".join(parts)


def get(v: Column, dotted: str) -> Column:
    """The variant at a dotted path; SQL NULL when the path is missing.

    A JSON null at the path is a variant null, not a SQL NULL.
    """
    return F.try_variant_get(v, variant_path(dotted), "variant")


def json_type(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, object or array.

    SQL NULL (a missing value) stays NULL.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_number(v: Column) -> Column:
    return json_type(v) == "number"


def as_double(v: Column) -> Column:
    """Numeric variant to double (other types give NULL)."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_string(v: Column) -> Column:
    """String variant to its text (other types give NULL)."""
    return F.when(json_type(v) == "string", F.try_variant_get(v, "$", "string"))


def number_or_decimal_text(v: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as a double; else NULL."""
    t = json_type(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(t == "number", F.try_variant_get(v, "$", "double"))
        .when((t == "string") & text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    )


def display_text(v: Column) -> Column:
    """Strings unquoted, any other value as compact JSON text."""
    return F.when(json_type(v) == "string", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
