"""Text clean-up for delivered values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a delivered value: spaces and tabs.
# (Spark's plain ``trim`` removes spaces only.)
WHITESPACE = " \t"


def strip_ws(c: Column | str) -> Column:
    """Trim spaces and tabs from both ends; null stays null."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for an empty line or one made only of white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.length(F.regexp_replace(col, r"[\s]", "")) == 0


def require_text(c: Column | str, name: str) -> Column:
    """The value itself, failing the job when it is null or empty."""
    col = F.col(c) if isinstance(c, str) else c
    fail = F.raise_error(F.lit(f"missing {name}")).cast("string")
    return F.coalesce(F.when(col != F.lit(""), col), fail)
