"""Whole-dollar amounts and point arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional sign then digits; leading zeros are allowed, so
# "00" is a zero payment.
INT_SHAPE = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(c: Column | str) -> Column:
    """True when the text is an integer that fits a 32-bit int."""
    col = _col(c)
    return parse_int_text(col).isNotNull()


def parse_int_text(c: Column | str) -> Column:
    """Integer text to int; null for anything else (decimals, words, overflow)."""
    col = _col(c)
    return F.when(col.rlike(INT_SHAPE), col.try_cast("int"))


def floor_div(c: Column | str, d: int) -> Column:
    """Integer division rounding down, as a 64-bit count."""
    return F.floor(_col(c) / F.lit(d)).cast("long")
