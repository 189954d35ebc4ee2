"""Header-less dimension files: the borrower list and the month calendar.

Borrower lines read ``customer_id, first_name, last_name``; calendar lines are
one ``dd-MM-yyyy`` month start each. A borrower with a comma or a line break in
a value has no readable line and is withheld.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.functions import format_day_first, parse_day_first, strip_ws
from repayscore.sources.csv_files import has_no_line


BORROWER = ("customer_id", "first_name", "last_name")


def write_borrower_lines(borrowers: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write one line per borrower; returns the withheld borrowers."""
    line = F.concat_ws(", ", *[F.coalesce(strip_ws(c), F.lit("")) for c in BORROWER])
    borrowers.where(~has_no_line(*BORROWER)).select(line.alias("value")).write.mode(mode).text(path)
    return borrowers.where(has_no_line(*BORROWER))


def write_calendar_lines(calendar: DataFrame, path: str, mode: str = "overwrite") -> None:
    """``calendar`` has one date column ``month``."""
    calendar.select(format_day_first("month").alias("value")).write.mode(mode).text(path)


def read_borrower_lines(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split(F.col("value"), ",", 3)
    return spark.read.text(path).select(*[strip_ws(F.get(parts, i)).alias(n) for i, n in enumerate(BORROWER)])


def read_calendar_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(parse_day_first(strip_ws("value")).alias("month"))
