"""Monthly spend series: coverage gaps, gap filling and tier changes.

Windows here are partitioned by borrower over at most one row per calendar
month, so a partition is bounded by the calendar length whatever the
borrower's volume elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repayscore.functions import month_of


def month_rows(spend: DataFrame) -> DataFrame:
    """One spend row per borrower and month: the largest available money (nulls
    lowest), then the largest spend amount."""
    best = F.max(
        F.struct("available_money_in_usd", "spend_money_in_usd", "spend_rate", "available_money_rate")
    ).alias("b")
    g = spend.groupBy("customer_id", month_of("month").alias("month")).agg(best)
    return g.select(
        "customer_id",
        "month",
        "b.spend_rate",
        "b.available_money_rate",
        "b.spend_money_in_usd",
        "b.available_money_in_usd",
    )


def _months_between(first, last):
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def fill_missing_spend_months(spend: DataFrame) -> DataFrame:
    """Each borrower's series from their first month to the latest month of
    the table, missing months carrying the last known tiers (amounts null).

    Each present month is expanded to itself plus the missing months up to
    the borrower's next present month (or the table's latest month), so no
    grid has to be built and joined.
    """
    present = month_rows(spend)
    latest = present.agg(F.max("month")).scalar()
    w = Window.partitionBy("customer_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(w), -1), latest)
    spans = present.select("*", until.alias("until"))
    e = spans.select("*", F.explode(_months_between(F.col("month"), F.col("until"))).alias("m"))
    filled = F.col("m") != F.col("month")
    return e.select(
        "customer_id",
        F.col("m").alias("month"),
        "spend_rate",
        "available_money_rate",
        F.when(~filled, F.col("spend_money_in_usd")).alias("spend_money_in_usd"),
        F.when(~filled, F.col("available_money_in_usd")).alias("available_money_in_usd"),
        filled.alias("filled"),
    )


def tier_changes(spend: DataFrame) -> DataFrame:
    """Changes of spend tier and funds tier between adjacent reported months."""
    m = month_rows(spend)
    w = Window.partitionBy("customer_id").orderBy("month")
    m = m.select(
        "customer_id",
        (F.lag("spend_rate").over(w) != F.col("spend_rate")).alias("sc"),
        (F.lag("available_money_rate").over(w) != F.col("available_money_rate")).alias("fc"),
    )
    return m.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.coalesce("sc", F.lit(False))).cast("long").alias("spend_changes"),
        F.count_if(F.coalesce("fc", F.lit(False))).cast("long").alias("funds_changes"),
    )


def customer_month_grid(borrowers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every borrower paired with every calendar month: the calendar is folded
    into one sorted array and exploded per borrower (no cross join)."""
    months = calendar.agg(F.sort_array(F.collect_set("month"))).scalar()
    return borrowers.select("customer_id", F.explode(months).alias("month"))


def spend_coverage_gaps(borrowers: DataFrame, calendar: DataFrame, spend: DataFrame, current: DataFrame) -> DataFrame:
    """Borrower-months without a spend row, up to the table's latest month.

    The calendar is folded to one sorted array of months (a calendar has a
    dozen entries per year) and exploded per borrower.
    """
    latest = spend.agg(F.max(month_of("month"))).scalar()
    grid = customer_month_grid(borrowers, calendar.where(F.col("month") <= latest))
    have = spend.select("customer_id", month_of("month").alias("month")).distinct()
    gaps = grid.join(have, ["customer_id", "month"], "left_anti")
    due = current.select("customer_id", month_of("due_date").alias("month")).distinct().withColumn("due", F.lit(True))
    j = gaps.join(due, ["customer_id", "month"], "left")
    return j.select("customer_id", "month", F.coalesce("due", F.lit(False)).alias("has_loan_due"))
