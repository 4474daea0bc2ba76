"""Label sets of metric series, as text and as maps.

A label set is written as text: the pairs sorted by name in code-point order,
each ``name="value"``, joined by ``,``; in values a backslash, a double quote
and a newline are written as ``\\\\``, ``\\"`` and ``\\n``.  The empty set is
the empty string.  The text is the series identity used for joins and
grouping (maps cannot be join keys); the map form is used to read or change
single labels.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted value: a backslash escapes the next character.  Nothing in it is ever
# tried twice, so values of any length match without deep recursion.
_VALUE = r'"((?s:[^"\\]*+(?:\\.[^"\\]*+)*+))"'
# One pair, right after the one before it: any name up to the equals sign, then a value.
_PAIR = rf'\G,?([^="]+)={_VALUE}'


def escape_value(v: Column) -> Column:
    v = F.replace(v, F.lit("\\"), F.lit("\\\\"))
    v = F.replace(v, F.lit('"'), F.lit('\\"'))
    return F.replace(v, F.lit("\n"), F.lit("\\n"))


def unescape_value(v: Column) -> Column:
    # Escapes are read left to right, so "\\n" (an escaped backslash then n)
    # must not turn into a newline: protect escaped backslashes first.
    guard = "\u0000"
    v = F.replace(v, F.lit("\\\\"), F.lit(guard))
    v = F.replace(v, F.lit('\\"'), F.lit('"'))
    v = F.replace(v, F.lit("\\n"), F.lit("\n"))
    return F.replace(v, F.lit(guard), F.lit("\\"))


def parse(text: Column) -> Column:
    """Label text to MAP<STRING, STRING> with unescaped values."""
    names = F.regexp_extract_all(text, F.lit(_PAIR), 1)
    values = F.transform(F.regexp_extract_all(text, F.lit(_PAIR), 2), unescape_value)
    return F.map_from_arrays(F.coalesce(names, F.array()), F.coalesce(values, F.array()))


def render(labels: Column) -> Column:
    """MAP<STRING, STRING> to label text, sorted by name."""
    entries = F.array_sort(F.map_entries(labels))
    pairs = F.transform(entries, lambda e: F.concat(e["key"], F.lit('="'), escape_value(e["value"]), F.lit('"')))
    return F.array_join(pairs, ",")


def with_labels(labels: Column, **extra: Column) -> Column:
    """Add or replace labels in a map."""
    out = labels
    for name, value in extra.items():
        out = F.map_concat(F.map_filter(out, _not_named(name)), F.create_map(F.lit(name), value))
    return out


def _not_named(name: str):
    def keep(k: Column, v: Column) -> Column:
        return k != F.lit(name)

    return keep


def label(text: Column, name: str) -> Column:
    """One label's value from label text; NULL when the label is missing.

    The pattern steps over whole pairs from the start of the text, so text
    inside another label's value never matches.
    """
    name = re.sub(r"([^\w])", r"\\\1", name)
    pattern = rf'^(?:(?!{name}=)[^="]+={_VALUE},)*+{name}={_VALUE}'
    return F.when(text.rlike(pattern), unescape_value(F.regexp_extract(text, pattern, 2)))


def project(text: Column, names: list[str] | tuple[str, ...]) -> Column:
    """Label text holding only the given labels; a missing label becomes empty text."""
    m = parse(text)
    if not names:
        return F.lit("")
    pairs = [F.lit(n) for n in names]
    values = [F.coalesce(m[n], F.lit("")) for n in names]
    return render(F.map_from_arrays(F.array(*pairs), F.array(*values)))


def from_columns(**cols: Column) -> Column:
    """Label text from named columns (NULL values become empty text).

    The names are known here, so they are sorted once in Python and the text
    is a plain concatenation: no map is built per row.
    """
    if not cols:
        return F.lit("")
    names = sorted(cols, key=lambda n: n.encode())
    pairs = [
        F.concat(F.lit(f'{n}="'), escape_value(F.coalesce(cols[n].cast("string"), F.lit(""))), F.lit('"'))
        for n in names
    ]
    return F.concat_ws(",", *pairs)
