"""Installments and monthly spend as CSV files in the source layout.

The layout has a header of names joined by ``", "`` and data lines joined by
``","`` without quoting, dates as ``dd-MM-yyyy`` and nulls as empty fields.
Spark's CSV writer uses one separator for both, so each line is rendered as
one text column whose name is the header; the writer then emits that header
at the top of every part file and the lines verbatim (its own separator is a
control character that never occurs, so nothing is quoted).

A value with a comma or a line break has no place in this layout. Such rows are
withheld and returned, so that no other row shifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repayscore import schemas
from repayscore.functions import format_day_first, strip_ws
from repayscore.operators import landing

HEADER = ", ".join(schemas.LOAN_COLUMNS)
SPEND_HEADER = ", ".join(schemas.SPEND_COLUMNS)


def has_no_line(*columns: str) -> F.Column:
    """Whether one of the text columns holds a comma or a line break after trimming."""
    joined = F.concat_ws(" ", *[strip_ws(c) for c in columns])
    return joined.rlike("[,\\r\\n]")


def _write_lines(rows: DataFrame, layout: T.StructType, header: str, path: str, mode: str) -> DataFrame:
    text = [f.name for f in layout.fields if isinstance(f.dataType, T.StringType)]
    parts = []
    for f in layout.fields:
        c = F.col(f.name)
        c = format_day_first(c) if isinstance(f.dataType, T.DateType) else strip_ws(c) if f.name in text else c.cast("string")
        parts.append(F.coalesce(c, F.lit("")))
    writer = rows.where(~has_no_line(*text)).select(F.concat_ws(",", *parts).alias(header)).write.mode(mode)
    options = {"header": True, "sep": "\u0001", "quote": "", "escape": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    writer.options(**options).csv(path)
    return rows.where(has_no_line(*text))


def write_loans_csv(loans: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write typed installments (source column order) as CSV files; returns the withheld rows."""
    return _write_lines(loans, schemas.LOANS, HEADER, path, mode)


def write_spend_csv(spend: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write typed monthly spend (source column order) as CSV files; returns the withheld rows."""
    return _write_lines(spend, schemas.MONTHLY_SPEND, SPEND_HEADER, path, mode)


def _accepted_or_fail(judged: DataFrame) -> DataFrame:
    """Drop blank lines and headers; a line that does not fit the layout fails the job."""
    why = F.concat(F.lit("cannot read line ("), F.col("reason"), F.lit("): "), F.col("line"))
    wrong = F.when(F.col("status") == "rejected", F.raise_error(why).cast("boolean"))
    return judged.where(F.coalesce(wrong, F.col("status") == "accepted"))


def read_loans_csv(spark: SparkSession, path: str, allow_empty: bool = True) -> DataFrame:
    """Read loan CSV files back with the delivered-line rules.

    Empty amounts and dates read as null when ``allow_empty``. A line that does
    not fit, such as one of a file without payment amounts, fails the job with
    the line in the message.
    """
    judged = _accepted_or_fail(judge_files(spark, path, "loans", allow_empty))
    return landing.accepted_loans(judged).select(*schemas.LOAN_COLUMNS)


def read_spend_csv(spark: SparkSession, path: str, allow_empty: bool = True) -> DataFrame:
    """Read monthly spend CSV files, as :func:`read_loans_csv` reads loans."""
    judged = _accepted_or_fail(judge_files(spark, path, "monthly_spend", allow_empty))
    return landing.accepted_spend(judged).select(*schemas.SPEND_COLUMNS)


def judge_files(spark: SparkSession, path: str, kind: str, allow_empty: bool = False) -> DataFrame:
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
        F.lit(None).cast("timestamp").alias("landed_at"),
    )
    return landing.judge_lines(lines, allow_empty=allow_empty, kind=kind)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip white space from column names (headers written as ``a, b, c``)."""
    return df.toDF(*[c.strip() for c in df.columns])


def read_csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files binding columns by their (trimmed) header names.

    Values stay text, trimmed of spaces and tabs; no type inference, so ids
    such as ``0012`` keep their leading zeros. Cast by name afterwards.
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    df = normalize_headers(df)
    return df.select(*[strip_ws(F.col(f"`{c}`")).alias(c) for c in df.columns])
