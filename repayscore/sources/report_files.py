"""The penalty report as text files.

Each part file starts with the header ``customer_id, cause-points, total
points``; each line reads ``customer_id, cause_points , total_points`` (the
cause text ends in a space, hence the space before the last comma).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore import schemas

HEADER_NAMES = [n.strip() for n in schemas.REPORT_HEADER.split(",")]
SEP = ", "


def write_report(report: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write report rows as delimited text under ``path`` (overwritten by default)."""
    out = report.select(
        F.col("customer_id").alias(HEADER_NAMES[0]),
        F.col("cause_points").alias(HEADER_NAMES[1]),
        F.col("total_points").cast("string").alias(HEADER_NAMES[2]),
    )
    (
        out.write.mode(mode)
        .option("header", True)
        .option("sep", SEP)
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read report files back into typed rows."""
    lines = spark.read.text(path)
    lines = lines.where(F.col("value") != schemas.REPORT_HEADER)
    parts = F.split(F.col("value"), SEP, 3)
    return lines.select(
        F.get(parts, 0).alias("customer_id"),
        F.get(parts, 1).alias("cause_points"),
        F.get(parts, 2).cast("long").alias("total_points"),
    )
