"""Loan schedules expanded from loan terms, and checks against them.

Expansion is an ``explode`` of a per-loan sequence, bounded by the loan's
length, so it runs map-side with no join against a calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2024, 10, 31)


def installment_schedule(terms: DataFrame) -> DataFrame:
    """One row per loan and installment number 1..nr_of_months.

    ``terms`` has start_month as a date. A loan with no months yields no rows
    (``sequence(1, 0)`` would count down, so it is guarded).
    """
    n = F.col("nr_of_months")
    nos = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    e = terms.select("loan_id", "customer_id", "start_month", "due_day", "due_amount_in_usd", F.explode(nos).alias("installment_no"))
    m = F.add_months("start_month", F.col("installment_no") - 1)
    return e.select(
        "loan_id",
        F.col("installment_no").cast("int"),
        "customer_id",
        F.make_date(F.year(m), F.month(m), F.col("due_day")).alias("due_date"),
        "due_amount_in_usd",
    )


def missing_installments(schedule: DataFrame, typed: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Scheduled installments due by ``as_of`` with no delivered row at all."""
    due = schedule.where(F.col("due_date") <= F.lit(as_of))
    # Distinct keys first: copies fold map-side, so a heavily repeated
    # installment cannot swamp one partition of the anti join.
    seen = typed.select("loan_id", "due_date").distinct()
    return due.join(seen, ["loan_id", "due_date"], "left_anti").select("loan_id", "due_date", "customer_id", "installment_no")


def borrower_exposure(schedule: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open loans and instalments still to fall due after ``as_of``, per borrower."""
    ahead = schedule.where(F.col("due_date") > F.lit(as_of))
    per_loan = ahead.groupBy("customer_id", "loan_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("due_amount_in_usd").alias("amount")
    )
    return per_loan.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_loans"),
        F.sum("n").cast("long").alias("remaining_installments"),
        F.sum("amount").cast("long").alias("remaining_due"),
    )
