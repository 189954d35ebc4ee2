"""Shared inputs of the jobs: the typed, current installment history and the
month's available money."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repayscore.operators.current import current_installments, latest_versions, scorable_installments
from repayscore.operators.rules import month_available_money
from repayscore.functions import require_text
from repayscore.sources import tables


def current(spark: SparkSession, data_dir: str, stored_category: bool = False) -> DataFrame:
    """Current installments, text trimmed; with ``stored_category`` the loan
    category is kept exactly as stored, so off-domain spellings stay visible."""
    keep = ("loan_category",) if stored_category else ()
    return current_installments(tables.typed_installments(tables.read_installments(spark, data_dir), keep=keep))


# Columns scoring reads; the de-duplication carries nothing else.
SCORING_COLUMNS = [
    "customer_id",
    "loan_id",
    "due_amount_in_usd",
    "due_date",
    "payment_date",
    "payment_amount_in_usd",
    "received_at",
]


def scorable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current installments with a payment, reduced to what the rules read."""
    typed = tables.typed_installments(tables.read_installments(spark, data_dir), SCORING_COLUMNS)
    typed = typed.withColumns(
        {"customer_id": require_text("customer_id", "customer_id"), "loan_id": require_text("loan_id", "loan_id")}
    )
    return scorable_installments(latest_versions(typed, count_as=None))


def spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.typed_monthly_spend(tables.read_monthly_spend(spark, data_dir))


def available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest available money per borrower and month; a spend row without a
    borrower id fails the job."""
    s = spend(spark, data_dir)
    return month_available_money(s.withColumn("customer_id", require_text("customer_id", "customer_id")))
