"""Number formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of readable sizes, each 1024 times the one before.
SIZE_UNITS = ["B", "KB", "MB", "GB", "TB"]


def format_fixed(x: Column, decimals: int = 2) -> Column:
    return F.format_string(f"%.{decimals}f", x.cast("double"))


def pretty_size(num_bytes: Column) -> Column:
    """Bytes with two decimals in the largest unit that keeps the number at least 1."""
    b = num_bytes.cast("double")
    out = F.format_string("%.2f %s", b, F.lit(SIZE_UNITS[0]))
    for power, unit in enumerate(SIZE_UNITS[1:], start=1):
        out = F.when(b >= F.lit(float(1024**power)), F.format_string("%.2f %s", b / F.lit(float(1024**power)), F.lit(unit))).otherwise(out)
    return F.when(num_bytes.isNotNull(), out)
