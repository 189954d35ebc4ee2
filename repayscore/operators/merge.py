"""Merging deliveries into the stored history (upserts without a table format).

A merge is a union of candidate rows followed by one hash aggregate per key
that keeps the candidate greatest on an ordering struct. Spark combines
candidates map-side before shuffling, and the result is deterministic, so
re-applying the same deliveries to a merged table gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repayscore import schemas
from repayscore.operators.current import latest_versions

HISTORY_COLUMNS = list(schemas.LOAN_COLUMNS) + ["source", "arrived_at"]
SPEND_HISTORY_COLUMNS = [
    "customer_id",
    "month",
    "spend_rate",
    "available_money_rate",
    "spend_money_in_usd",
    "available_money_in_usd",
    "source",
]


def history_from_current(current: DataFrame) -> DataFrame:
    """Stored installment rows (any versions) in merge layout: source 'table', arrived at receipt."""
    return current.select(
        *schemas.LOAN_COLUMNS, F.lit("table").alias("source"), F.col("received_at").alias("arrived_at")
    )


def upsert_installments(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Insert new installments and replace older versions of existing ones.

    ``history`` has :data:`HISTORY_COLUMNS`; ``delivered`` is accepted loan
    lines (typed, with file_name, line_no, landed_at). Per (loan_id, due_date)
    the latest arrival wins; on equal arrival a stored row beats a delivered
    one, and among delivered rows the greatest (file_name, line_no) wins.
    """
    stored = history.select(
        *schemas.LOAN_COLUMNS,
        "source",
        "arrived_at",
        F.lit(1).alias("stored"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
    )
    new = delivered.select(
        *schemas.LOAN_COLUMNS,
        F.lit("landing").alias("source"),
        F.col("landed_at").alias("arrived_at"),
        F.lit(0).alias("stored"),
        "file_name",
        "line_no",
    )
    merged = latest_versions(
        stored.unionByName(new),
        key=("loan_id", "due_date"),
        order=("arrived_at", "stored", "file_name", "line_no"),
        count_as=None,
    )
    return merged.select(*HISTORY_COLUMNS)


def spend_history_from_table(spend: DataFrame) -> DataFrame:
    """Typed monthly spend in merge layout, source 'table'."""
    return spend.select(*SPEND_HISTORY_COLUMNS[:-1], F.lit("table").alias("source"))


def upsert_monthly_spend(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per (customer_id, month): delivered rows replace stored rows.

    Among several stored rows of a key the largest available money (nulls
    lowest), then the largest spend, is kept; among delivered rows the
    greatest (landed_at, file_name, line_no).
    """
    stored = history.select(
        *SPEND_HISTORY_COLUMNS,
        F.lit(0).alias("delivered"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
    )
    new = delivered.select(
        *SPEND_HISTORY_COLUMNS[:-1],
        F.lit("landing").alias("source"),
        F.lit(1).alias("delivered"),
        "landed_at",
        "file_name",
        "line_no",
    )
    merged = latest_versions(
        stored.unionByName(new),
        key=("customer_id", "month"),
        order=("delivered", "landed_at", "file_name", "line_no", "available_money_in_usd", "spend_money_in_usd"),
        count_as=None,
    )
    return merged.select(*SPEND_HISTORY_COLUMNS)


def refresh_scorecard(stored: DataFrame, rescored: DataFrame, affected: DataFrame) -> DataFrame:
    """Replace the affected borrowers' rows of a stored scorecard.

    ``affected`` has one column, customer_id. Borrowers affected but no longer
    scored drop out; all others keep their stored rows.
    """
    keep = stored.join(affected, "customer_id", "left_anti")
    return keep.unionByName(rescored.select(*stored.columns))
