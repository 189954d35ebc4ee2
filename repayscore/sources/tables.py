"""Read the stored tables with explicit schemas, binding columns by position.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Columns are bound to the schemas in
:mod:`repayscore.schemas` by their position, as the source's positional CSV
read does, so a renamed or re-cased column still lands in the right place.
Casting to the schema's types fails the job on a value that does not fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repayscore import schemas
from repayscore.functions import month_of, parse_day_first, strip_ws


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and cast ``df``'s leading columns to ``schema``, position by position."""
    if len(df.columns) < len(schema.fields):
        raise ValueError(
            f"expected at least {len(schema.fields)} columns ({', '.join(schema.fieldNames())}), "
            f"found {len(df.columns)}: {', '.join(df.columns)}"
        )
    cols = []
    for src, field in zip(df.columns, schema.fields):
        c = F.col(f"`{src}`")
        if df.schema[src].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, bound to its schema."""
    return bind_by_position(spark.read.parquet(table_path(data_dir, name)), schemas.RAW_SCHEMAS[name])


def read_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "installments")


def read_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_spend")


def _typed(
    raw: DataFrame,
    schema: T.StructType,
    dates: tuple[str, ...],
    columns: list[str] | None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Trim text (except the ``keep`` columns), then parse dates, in two
    projections: the trimmed value is computed once and the parse reads it,
    which keeps generated code small."""
    fields = [f for f in schema.fields if columns is None or f.name in columns]
    trimmed = raw.select(
        *[
            strip_ws(f.name).alias(f.name)
            if isinstance(f.dataType, T.StringType) and f.name not in keep
            else F.col(f.name)
            for f in fields
        ]
    )
    return trimmed.select(*[parse_day_first(f.name).alias(f.name) if f.name in dates else F.col(f.name) for f in fields])


def typed_installments(
    raw: DataFrame, columns: list[str] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every installment row with text trimmed and dates parsed (strictly).

    A date that is not a day-first calendar date fails the job. ``columns``
    limits the output (and the parsing work) to the named columns; ``keep``
    names text columns to leave exactly as stored.
    """
    return _typed(raw, schemas.RAW_INSTALLMENTS, schemas.LOAN_DATE_COLUMNS, columns, keep)


def typed_monthly_spend(raw: DataFrame, columns: list[str] | None = None, received: bool = False) -> DataFrame:
    """Every spend row with text trimmed and the month parsed (strictly), and its arrival if ``received``."""
    return _typed(raw, schemas.RAW_SPEND_STATEMENTS if received else schemas.RAW_MONTHLY_SPEND, ("month",), columns)


def loan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan terms with the first due month parsed."""
    t = read_table(spark, data_dir, "loan_terms")
    return t.withColumn("start_month", month_of(parse_day_first(strip_ws("start_month"))))


def month_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar as dates: one row per month start."""
    cal = read_table(spark, data_dir, "month_calendar")
    return cal.select(parse_day_first(strip_ws("month_start")).alias("month"))


def borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers with trimmed ids and names."""
    b = read_table(spark, data_dir, "borrowers")
    return b.select(*[strip_ws(c).alias(c) for c in b.columns])
