"""Rankings and distributions over a scorecard.

A global rank over every borrower is not computed with an unpartitioned
window (that would pull every borrower into one task). Instead the scorecard
is folded to its distinct totals, which are few, the cumulative counts are
taken over that small table, and the result is joined back by total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repayscore.operators.rules import CAUSES, RULE_COLUMNS

SCORECARD_COLUMNS = ("customer_id",) + RULE_COLUMNS + ("total_points",)


def _totals_table(card: DataFrame) -> DataFrame:
    """One row per distinct total: how many borrowers have it, and how many
    have a higher or lower total."""
    t = card.groupBy("total_points").agg(F.count(F.lit(1)).alias("customers"))
    desc = Window.orderBy(F.desc("total_points")).rowsBetween(Window.unboundedPreceding, -1)
    asc = Window.orderBy("total_points").rowsBetween(Window.unboundedPreceding, 0)
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return t.select(
        "total_points",
        "customers",
        F.coalesce(F.sum("customers").over(desc), F.lit(0)).alias("higher"),
        (F.row_number().over(Window.orderBy(F.desc("total_points"))) - 1).alias("distinct_higher"),
        F.sum("customers").over(asc).alias("at_or_below"),
        F.sum("customers").over(everyone).alias("n"),
    )


def score_rank(card: DataFrame) -> DataFrame:
    """Rank, dense rank and percent rank of every borrower by total points.

    ``card`` is read twice (for the totals table and for the borrowers), so
    pass a materialized scorecard when it is expensive to recompute.
    """
    j = card.select("customer_id", "total_points").join(_totals_table(card), "total_points")
    n = F.col("n")
    return j.select(
        "customer_id",
        "total_points",
        (F.col("higher") + 1).cast("int").alias("rank"),
        (F.col("distinct_higher") + 1).cast("int").alias("dense_rank"),
        F.when(n <= 1, F.lit(0.0)).otherwise(F.col("higher") / (n - 1)).cast("double").alias("percent_rank"),
    )


def points_distribution(card: DataFrame) -> DataFrame:
    t = _totals_table(card)
    return t.select(
        "total_points",
        F.col("customers").cast("long"),
        (F.col("customers") / F.col("n")).alias("share"),
        (F.col("at_or_below") / F.col("n")).alias("cumulative_share"),
    )


def cause_combinations(card: DataFrame) -> DataFrame:
    """Among borrowers with points: which causes occur together, and how often."""
    names = F.concat_ws(
        "+", *[F.when(F.col(c) > 0, F.lit(name)) for name, c in zip(CAUSES, RULE_COLUMNS)]
    )
    rows = card.where(F.col("total_points") > 0).select(names.alias("causes"), "total_points")
    return rows.groupBy("causes").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_points").cast("long").alias("points")
    )


def top_k(card: DataFrame, k: int = 100, lowest: bool = False) -> DataFrame:
    """The k highest (or lowest) totals, ties broken by customer id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition, so no step sorts the whole scorecard.
    """
    order = (
        [F.asc("total_points"), F.desc("customer_id")] if lowest else [F.desc("total_points"), F.asc("customer_id")]
    )
    top = card.orderBy(*order).limit(k)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), *SCORECARD_COLUMNS)
