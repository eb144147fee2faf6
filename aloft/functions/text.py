"""Text rendering of numbers for previews and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(x: Column, scale: int = 10) -> Column:
    """Plain decimal text with at least one fractional digit: 14 -> '14.0', 0.5 -> '0.5'.

    Never uses exponent notation.  The value is rounded to ``scale``
    fractional digits, then trailing zeros beyond the first are dropped.
    """
    fixed = x.cast(f"decimal(38,{scale})").cast("string")
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.when(x.isNotNull(), F.regexp_replace(trimmed, r"\.$", ".0"))


def fixed2(x: Column) -> Column:
    """Exactly two decimals, no grouping: 75 -> '75.00'."""
    return F.when(x.isNotNull(), F.format_string("%.2f", x))
