"""Installments and monthly spend as Avro records under the source's record schemas.

Categories and tiers are Avro enums, so a row with any other value cannot be
written: such rows are withheld and counted by reason while the rest is
written. Dates are day-first text. The Avro module ships with Spark but not
always under its short name; the file format's class name works everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore import schemas
from repayscore.functions import format_day_first
from repayscore.session import materialize

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def _write(rows: DataFrame, reason: Column, schema: str, path: str, mode: str, reasons: tuple[str, ...]) -> dict[str, int]:
    """Write the rows without a ``reason`` to withhold them and count the others, from one computation of ``rows``."""
    flagged = materialize(rows.withColumn("withheld", reason))
    flagged.where("withheld is null").drop("withheld").write.format(AVRO).option("avroSchema", schema).mode(mode).save(path)
    return flagged.agg(*[F.count_if(F.col("withheld") == r).alias(r) for r in reasons]).first().asDict()


def write_loans_avro(loans: DataFrame, path: str, mode: str = "append") -> dict[str, int]:
    """Append (by default) installments as Avro; returns how many rows were withheld, by reason."""
    rows = loans.select(*[format_day_first(c).alias(c) if c in schemas.LOAN_DATE_COLUMNS else F.col(c) for c in schemas.LOAN_COLUMNS])
    known = F.coalesce(F.col("loan_category").isin(*schemas.LOAN_CATEGORIES), F.lit(False))
    return _write(rows, F.when(~known, F.lit("category")), schemas.LOAN_AVRO_SCHEMA, path, mode, ("category",))


def write_spend_avro(spend: DataFrame, path: str, mode: str = "append") -> dict[str, int]:
    """Append (by default) monthly spend as Avro; no field may be null and tiers are exact."""
    rows = spend.select(*[format_day_first(c).alias(c) if c == "month" else F.col(c) for c in schemas.SPEND_COLUMNS])
    empty = F.greatest(*[F.col(c).isNull() for c in schemas.SPEND_COLUMNS])
    tiers = F.col("spend_rate").isin(*schemas.TIERS) & F.col("available_money_rate").isin(*schemas.TIERS)
    reason = F.when(empty, F.lit("null")).when(~tiers, F.lit("tier"))
    return _write(rows, reason, schemas.SPEND_AVRO_SCHEMA, path, mode, ("null", "tier"))


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro records (the embedded schema gives the columns)."""
    return spark.read.format(AVRO).load(path)


def require_scorable(loans: DataFrame) -> DataFrame:
    """Fail clearly when loan records lack the payment amount scoring needs."""
    if "payment_amount_in_usd" not in loans.columns:
        raise ValueError("these loan records have no payment_amount_in_usd; they can be read but not scored")
    return loans
