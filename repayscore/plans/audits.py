"""Looks back and ahead: past scorecards, arrears, first misses, and whether the rules foretell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayscore.functions import month_of
from repayscore.operators import rules
from repayscore.operators.current import latest_versions, scorable_installments
from repayscore.operators.schedule import installment_schedule
from repayscore.plans import inputs
from repayscore.plans.sql_common import CURRENT_CTE, with_ctes
from repayscore.sources import tables

CUT_OFFS = tuple(dt.date(year, 1, 1) for year in range(2021, 2026))


def _as_of(rows: DataFrame, cut_offs: tuple[dt.date, ...]) -> DataFrame:
    """Each row once for every cut-off (UTC) before which it had arrived.

    The borrower's id becomes (as_of, customer_id), so that everything that is
    worked out per borrower is worked out per cut-off too, in one pass.
    """
    known = F.filter(F.array(*[F.lit(d) for d in cut_offs]), lambda d: F.unix_micros("received_at") < F.unix_date(d).cast("long") * 86_400_000_000)
    exploded = rows.withColumn("as_of", F.explode(known))
    return exploded.withColumn("customer_id", F.struct("as_of", "customer_id"))


def scorecard_as_known(spark: SparkSession, data_dir: str, cut_offs: tuple[dt.date, ...] = CUT_OFFS) -> DataFrame:
    """The scorecard as it stood at past dates, from only what had arrived by then."""
    rows = _as_of(tables.typed_installments(tables.read_installments(spark, data_dir), inputs.SCORING_COLUMNS), cut_offs)
    standing = latest_versions(rows, key=("as_of", "loan_id", "due_date"), count_as=None)
    spend = tables.typed_monthly_spend(tables.read_table(spark, data_dir, "spend_statements"), received=True)
    spend = _as_of(spend, cut_offs).withColumn("month", month_of("month"))
    order = ["received_at", "available_money_in_usd", "spend_money_in_usd", "spend_rate", "available_money_rate"]
    latest = latest_versions(spend.select("customer_id", "month", *order), key=("customer_id", "month"), order=order, count_as=None)
    avail = latest.select("customer_id", "month", F.col("available_money_in_usd").alias("avail"))
    card = rules.scorecard(scorable_installments(standing), avail, rules.CODED)
    return card.select("customer_id.as_of", "customer_id.customer_id", *rules.RULE_COLUMNS, "total_points")


def arrears_ageing(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 10, 31)) -> DataFrame:
    """What each borrower still owes at a date, by age of the debt.

    Payments settle a loan's oldest installments first.
    """
    due = F.greatest("due", F.lit(0)).cast("long")
    rows = inputs.scorable(spark, data_dir).where(F.col("due_date") <= F.lit(as_of))
    counted = F.when(F.coalesce(F.col("payment_date") <= F.lit(as_of), F.lit(True)), F.greatest("paid", F.lit(0))).otherwise(0)
    loan = Window.partitionBy("customer_id", "loan_id")
    upto = loan.orderBy("due_date").rowsBetween(Window.unboundedPreceding, 0)
    open_now = F.sum(due).over(upto) - F.sum(counted.cast("long")).over(loan)
    owed = rows.select("customer_id", "loan_id", "due_date", F.least(F.greatest(open_now, F.lit(0)), due).alias("owed")).where("owed > 0")
    age = F.datediff(F.lit(as_of), "due_date")

    def aged(name: str, low: int, high: int | None) -> Column:
        inside = (age >= low) if high is None else age.between(low, high)
        return F.coalesce(F.sum(F.when(inside, F.col("owed"))), F.lit(0)).cast("long").alias(name)

    bands = (("owed_0_30", 0, 30), ("owed_31_60", 31, 60), ("owed_61_90", 61, 90), ("owed_over_90", 91, None))
    return owed.groupBy("customer_id").agg(
        *[aged(*b) for b in bands],
        F.sum("owed").cast("long").alias("owed"),
        F.count_distinct("loan_id").alias("loans"),
        F.min("due_date").alias("oldest_due"),
    )


def first_miss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long loans run before their first missed installment, by start year and category.

    A loan is followed until its first missed or first unknown installment, so
    loans that still run count for as long as they have been seen.
    """
    terms = tables.loan_terms(spark, data_dir)
    about = terms.select("loan_id", F.year("start_month").alias("start_year"), "loan_category")
    paid = inputs.scorable(spark, data_dir).select("loan_id", "due_date", "paid")
    plan = installment_schedule(terms).select("loan_id", "installment_no", "due_date").join(paid, ["loan_id", "due_date"], "left")
    before = Window.partitionBy("loan_id").orderBy("installment_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce(F.max(F.coalesce(F.col("paid") == 0, F.lit(True))).over(before), F.lit(False))
    at_risk = plan.withColumn("left", left).where("not left and paid is not null").join(about, "loan_id")
    group = ["start_year", "loan_category"]
    numbers = at_risk.groupBy(*group, "installment_no").agg(F.count("*").alias("at_risk"), F.count_if(F.col("paid") == 0).alias("first_missed"))
    upto = Window.partitionBy(*group).orderBy("installment_no").rowsBetween(Window.unboundedPreceding, 0)
    share = F.product(1 - F.col("first_missed") / F.col("at_risk")).over(upto)
    return numbers.select(*group, F.col("installment_no").cast("int"), "at_risk", "first_missed", share.alias("unmissed_share"))


def rule_backtest(spark: SparkSession, data_dir: str, cut_off: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Whether the rules' points before a date foretell who misses payments in the year after it.

    ``auc`` is computed from the counts at each number of points, so no pairs
    of borrowers are formed.
    """
    rows, avail = inputs.scorable(spark, data_dir), inputs.available(spark, data_dir)
    year = rows.where((F.col("due_date") >= F.lit(cut_off)) & (F.col("due_date") < F.add_months(F.lit(cut_off), 12)))
    outcome = year.groupBy("customer_id").agg(F.max(F.col("paid") == 0).alias("misser"))
    names = dict(zip((*rules.CAUSES, "total"), (*rules.RULE_COLUMNS, "total_points"), strict=True))
    long = None
    for policy, rule in (("coded", rules.CODED), ("documented", rules.DOCUMENTED)):
        card = rules.scorecard(rows.where(F.col("due_date") < F.lit(cut_off)), avail, rule).join(outcome, "customer_id")
        causes = F.array(*[F.struct(F.lit(n).alias("cause"), F.col(c).alias("points")) for n, c in names.items()])
        part = card.select(F.lit(policy).alias("policy"), "misser", F.inline(causes))
        long = part if long is None else long.unionByName(part)
    counts = long.groupBy("policy", "cause", "points").agg(F.count_if("misser").alias("m"), F.count_if(~F.col("misser")).alias("o"))
    below = Window.partitionBy("policy", "cause").orderBy("points").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("wins", F.col("m") * (F.coalesce(F.sum("o").over(below), F.lit(0)) + F.col("o") / 2))
    found = counts.groupBy("policy", "cause").agg(
        F.sum(F.col("m") + F.col("o")).alias("customers"), F.sum("m").alias("missers"),
        (F.sum(F.col("points") * (F.col("m") + F.col("o"))) / F.sum(F.col("m") + F.col("o"))).alias("mean_points"),
        F.try_divide(F.sum("wins"), (F.sum("m") * F.sum("o")).cast("double")).alias("auc"),
    )
    every = spark.createDataFrame([(p, c) for p in ("coded", "documented") for c in names], "policy string, cause string")
    return every.join(found, ["policy", "cause"], "left").fillna(0, ["customers", "missers"])


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

ARREARS_AGEING_SQL = with_ctes(CURRENT_CTE) + """,
a AS (SELECT customer_id, loan_id, due_date, greatest(due, 0) AS due,
             CASE WHEN payment_date IS NULL OR payment_date <= DATE '2024-10-31' THEN greatest(paid, 0) ELSE 0 END AS paid
      FROM sc WHERE due_date <= DATE '2024-10-31'),
o AS (SELECT customer_id, loan_id, due_date, DATE '2024-10-31' - due_date AS age,
             least(due, greatest(0, sum(due) OVER (PARTITION BY customer_id, loan_id ORDER BY due_date)
                                    - sum(paid) OVER (PARTITION BY customer_id, loan_id))) AS owed FROM a)
SELECT customer_id, coalesce(sum(owed) FILTER (WHERE age <= 30), 0) AS owed_0_30,
       coalesce(sum(owed) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS owed_31_60,
       coalesce(sum(owed) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS owed_61_90,
       coalesce(sum(owed) FILTER (WHERE age > 90), 0) AS owed_over_90,
       sum(owed) AS owed, count(DISTINCT loan_id) AS loans, min(due_date) AS oldest_due
FROM o WHERE owed > 0 GROUP BY customer_id"""
