"""The current installment history: one row per loan and due date.

Installments can be delivered more than once: exact repeats, and corrections
that arrive later with a redrawn payment. The current version of an
installment is the row with the latest ``received_at``; rows equal on loan,
due date and arrival are copies, so the choice is deterministic.

The de-duplication is a hash aggregate (``max`` over a struct led by the
arrival time), not a sort-based window: Spark combines versions map-side
before the shuffle, and a borrower with a huge number of rows costs nothing
extra because the key is the installment, not the borrower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repayscore import schemas
from repayscore.functions import month_of

KEY = ("loan_id", "due_date")


def latest_versions(typed: DataFrame, key=KEY, order=("received_at",), count_as: str | None = "versions") -> DataFrame:
    """Keep, per ``key``, the row that is greatest on ``order``.

    ``count_as`` names an optional column counting the input rows of each key.
    """
    rest = [c for c in typed.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]).alias("v")
    aggs = [F.max(packed).alias("v")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = typed.groupBy(*key).agg(*aggs)
    cols = [F.col(c) for c in key] + [F.col(f"v.{c}").alias(c) for c in list(order) + rest]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(cols).select(*typed.columns, *([count_as] if count_as else []))


def current_installments(typed: DataFrame) -> DataFrame:
    """One row per (loan_id, due_date): the latest arrival, plus how many rows it had."""
    cols = list(schemas.LOAN_COLUMNS) + ["received_at"]
    return latest_versions(typed.select(cols))


def scorable_installments(current: DataFrame) -> DataFrame:
    """Current installments that scoring counts: those with a payment amount.

    Adds ``month`` (first day of the due month) and ``late`` (paid after the
    due date; a missing payment date is not late).
    """
    return current.where(F.col("payment_amount_in_usd").isNotNull()).select(
        "customer_id",
        "loan_id",
        "due_date",
        "payment_date",
        F.col("due_amount_in_usd").alias("due"),
        F.col("payment_amount_in_usd").alias("paid"),
        month_of("due_date").alias("month"),
        F.coalesce(F.col("payment_date") > F.col("due_date"), F.lit(False)).alias("late"),
    )
