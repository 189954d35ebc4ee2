"""Penalty rules and the plans that score borrowers.

Four rules give a borrower penalty points:

* debtor: 3 points when the borrower's payments over all loans exceed the
  amounts due (the default). The opposite reading, penalising *under*payers,
  is ``debtor_when="underpaid"``; real credit work wants ``"underpaid"``.
* skipper: 1 point, once, for more than two installments paid 0.
* late payment: 1 point per installment paid after its due date.
* not full paid: 1 point per three shortfalls "with funds": an installment
  paid below the amount due in a month where the borrower held more money
  than they paid (``funds_exceed="paid"``; ``"due"`` compares the amount
  due instead). At ``grain="month"`` a month counts once
  however many loans fell short in it; at ``grain="row"`` each installment
  counts. A month without a spend figure cannot count.

Plan shape. Everything is a pre-aggregation before any join: installments
collapse to one row per borrower and month (per borrower, month and
shortfall amount at row grain), spend collapses to the month's largest
available money, the two are joined on (borrower, month), and one final
aggregate per borrower computes all four rules at once. Partial aggregation
runs map-side, so a borrower holding a large share of all rows is folded
down before it is shuffled, and no step ever gathers a borrower's rows into
one list.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repayscore.functions import floor_div, format_day_first, month_of
from repayscore.functions.keys import composite_key

# Report causes, in the order they are listed.
CAUSES = ("debtor", "skipper", "late payment", "not full paid")
RULE_COLUMNS = ("debtor", "skipper", "late_payment", "not_full_paid")


@dataclass(frozen=True)
class ScoringPolicy:
    """Points, thresholds and the readings of the rules that differ in practice."""

    debtor_points: int = 3
    debtor_when: str = "overpaid"  # or "underpaid"
    skipper_points: int = 1
    skipper_min_missed: int = 3  # "more than two" zero payments
    late_points: int = 1  # per late installment, uncapped
    shortfalls_per_point: int = 3
    funds_exceed: str = "paid"  # or "due": what available money must exceed
    grain: str = "month"  # or "row": what a shortfall with funds counts

    def __post_init__(self):
        if self.debtor_when not in ("overpaid", "underpaid"):
            raise ValueError(f"debtor_when must be 'overpaid' or 'underpaid', not {self.debtor_when!r}")
        if self.funds_exceed not in ("paid", "due"):
            raise ValueError(f"funds_exceed must be 'paid' or 'due', not {self.funds_exceed!r}")
        if self.grain not in ("month", "row"):
            raise ValueError(f"grain must be 'month' or 'row', not {self.grain!r}")


CODED = ScoringPolicy()
CODED_ROWS = ScoringPolicy(grain="row")
DOCUMENTED = ScoringPolicy(debtor_when="underpaid", funds_exceed="due")


def month_available_money(spend: DataFrame) -> DataFrame:
    """Largest non-null available money per borrower and month.

    ``spend`` is typed monthly spend (trimmed ids, parsed months). Months whose
    figures are all null get a null ``avail``.
    """
    return spend.groupBy("customer_id", month_of("month").alias("month")).agg(
        F.max("available_money_in_usd").alias("avail")
    )


def _shortfall_test_value(policy: ScoringPolicy) -> Column:
    """The amount compared with available money, for underpaid installments only."""
    value = F.col("paid") if policy.funds_exceed == "paid" else F.col("due")
    return F.when(F.col("paid") < F.col("due"), value)


def customer_months(scorable: DataFrame, avail: DataFrame, policy: ScoringPolicy = CODED) -> DataFrame:
    """Per borrower and due month: the facts every rule needs.

    Columns: customer_id, month, due, paid, missed, late, low (smallest tested
    shortfall amount), avail, funded_month (bool), funded_rows (shortfalls
    below avail; row grain only, else null).
    """
    sums = [
        F.sum("due").alias("due"),
        F.sum("paid").alias("paid"),
        F.count_if(F.col("paid") == 0).alias("missed"),
        F.count_if(F.col("late")).alias("late"),
    ]
    tested = scorable.withColumn("tv", _shortfall_test_value(policy))
    if policy.grain == "month":
        cm = tested.groupBy("customer_id", "month").agg(*sums, F.min("tv").alias("low"))
        cm = cm.join(avail, ["customer_id", "month"], "left")
        return cm.select(
            "*",
            F.coalesce(F.col("low") < F.col("avail"), F.lit(False)).alias("funded_month"),
            F.lit(None).cast("long").alias("funded_rows"),
        )
    # Row grain: fold installments down to distinct shortfall amounts per month
    # first, so the join and the count see one row per (month, amount).
    by_amount = tested.groupBy("customer_id", "month", "tv").agg(*sums, F.count(F.lit(1)).alias("n"))
    j = by_amount.join(avail, ["customer_id", "month"], "left")
    return j.groupBy("customer_id", "month").agg(
        F.sum("due").alias("due"),
        F.sum("paid").alias("paid"),
        F.sum("missed").alias("missed"),
        F.sum("late").alias("late"),
        F.min("tv").alias("low"),
        F.max("avail").alias("avail"),
        F.coalesce(F.max(F.col("tv") < F.col("avail")), F.lit(False)).alias("funded_month"),
        F.coalesce(F.sum(F.when(F.col("tv") < F.col("avail"), F.col("n"))), F.lit(0)).cast("long").alias("funded_rows"),
    )


FACTS = "customer_id string, month date, tv int, due long, paid long, missed long, late long, n long"


def month_facts(scorable: DataFrame, policy: ScoringPolicy = CODED, sign: int = 1) -> DataFrame:
    """Sums per borrower, month and tested shortfall amount, which can be added and subtracted."""
    flags = [F.when(F.col("paid") == 0, 1).otherwise(0).alias("missed"), F.when(F.col("late"), 1).otherwise(0).alias("late")]
    rows = scorable.select("customer_id", "month", _shortfall_test_value(policy).cast("int").alias("tv"), "due", "paid", *flags, F.lit(1).alias("n"))
    return rows.groupBy("customer_id", "month", "tv").agg(*[(F.sum(c) * sign).cast("long").alias(c) for c in ("due", "paid", "missed", "late", "n")])


def add_facts(facts: DataFrame) -> DataFrame:
    """Add up facts of the same borrower, month and amount; those that cancel out disappear."""
    sums = [F.sum(c).cast("long").alias(c) for c in ("due", "paid", "missed", "late", "n")]
    return facts.groupBy("customer_id", "month", "tv").agg(*sums).where("n <> 0 or due <> 0 or paid <> 0 or missed <> 0 or late <> 0")


def scorecard_of_facts(facts: DataFrame, avail: DataFrame, policy: ScoringPolicy = CODED) -> DataFrame:
    """The scorecard (:func:`scorecard`) from stored facts."""
    test = F.col("tv") < F.col("avail")
    joined = facts.join(avail, ["customer_id", "month"], "left")
    cm = joined.groupBy("customer_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("due", "paid", "missed", "late")],
        F.coalesce(F.max(test), F.lit(False)).alias("funded_month"),
        F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias("funded_rows"),
    )
    return rule_points(customer_totals(cm, policy), policy)


def customer_totals(cm: DataFrame, policy: ScoringPolicy = CODED, by_year: bool = False) -> DataFrame:
    """Roll customer months up to one row per borrower (and due year, if
    ``by_year``) with the rule inputs."""
    keys = [F.col("customer_id")] + ([F.year("month").cast("int").alias("due_year")] if by_year else [])
    return cm.groupBy(*keys).agg(
        F.sum("due").cast("long").alias("due"),
        F.sum("paid").cast("long").alias("paid"),
        F.sum("missed").cast("long").alias("missed"),
        F.sum("late").cast("long").alias("late"),
        F.count_if("funded_month").cast("long").alias("funded_months"),
        F.sum("funded_rows").cast("long").alias("funded_rows"),
    )


def rule_points(totals: DataFrame, policy: ScoringPolicy = CODED) -> DataFrame:
    """The four rule columns and their total, from :func:`customer_totals`
    (or any frame of the same sums; a ``due_year`` or ``month`` column is kept)."""
    if policy.debtor_when == "overpaid":
        debt = F.col("paid") > F.col("due")
    else:
        debt = F.col("paid") < F.col("due")
    shortfalls = F.col("funded_months") if policy.grain == "month" else F.col("funded_rows")
    keys = ["customer_id"] + [k for k in ("due_year", "month") if k in totals.columns]
    out = totals.select(
        *keys,
        F.when(debt, F.lit(policy.debtor_points)).otherwise(F.lit(0)).cast("long").alias("debtor"),
        F.when(F.col("missed") >= policy.skipper_min_missed, F.lit(policy.skipper_points))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("skipper"),
        (F.col("late") * policy.late_points).cast("long").alias("late_payment"),
        floor_div(F.coalesce(shortfalls, F.lit(0)), policy.shortfalls_per_point).alias("not_full_paid"),
    )
    return out.withColumn("total_points", reduce(lambda a, b: a + b, [F.col(c) for c in RULE_COLUMNS]))


def scorecard(scorable: DataFrame, avail: DataFrame, policy: ScoringPolicy = CODED, by_year: bool = False) -> DataFrame:
    """One row per borrower with a counted installment (per borrower and due
    year if ``by_year``): four rules and the total."""
    return rule_points(customer_totals(customer_months(scorable, avail, policy), policy, by_year), policy)


def cause_points(debtor="debtor", skipper="skipper", late="late_payment", nfp="not_full_paid") -> Column:
    """Report text listing each non-zero cause as ``name-points `` in rule order."""
    parts = [
        F.when(F.col(c) > 0, F.format_string(f"{name}-%d ", F.col(c)))
        for name, c in zip(CAUSES, (debtor, skipper, late, nfp))
    ]
    return F.concat_ws("", *parts)


def penalty_report(card: DataFrame) -> DataFrame:
    """Borrowers with points, their causes and total, from a scorecard."""
    return card.where(F.col("total_points") > 0).select(
        "customer_id", cause_points().alias("cause_points"), F.col("total_points").cast("long")
    )


def rank_scorecard(card: DataFrame) -> DataFrame:
    """Highest total first; ties by customer id so the order is total."""
    return card.orderBy(F.desc("total_points"), F.asc("customer_id"))


def union_rule_points(card: DataFrame) -> DataFrame:
    """Long form: one row per borrower and rule cause, zeros included.

    One pass over the scorecard: each row is exploded into its four causes.
    """
    causes = F.array(
        *[F.struct(F.lit(name).alias("cause"), F.col(c).alias("points")) for name, c in zip(CAUSES, RULE_COLUMNS)]
    )
    return card.select("customer_id", F.explode(causes).alias("c")).select("customer_id", "c.cause", "c.points")


def point_evidence(scorable: DataFrame, avail: DataFrame) -> DataFrame:
    """What each rule looks at: customer_id, cause, item, installments, due, paid, available.

    Every installment names the items it counts for, and these are added up. It
    includes items of causes that fall short of a point.
    """
    paid, due, one = F.col("paid"), F.col("due"), F.concat_ws("/", "loan_id", format_day_first("due_date"))

    def item(cause: str, name: Column | str, available: Column | None = None) -> Column:
        amount = F.lit(None).cast("int") if available is None else available
        return F.struct(F.lit(cause).alias("cause"), (F.col(name) if isinstance(name, str) else name).alias("item"), amount.alias("available"))

    debtor, skipper, late, short = CAUSES
    items = F.array_compact(F.array(
        item(debtor, "loan_id"),
        F.when(paid == 0, item(skipper, one)),
        F.when(F.col("late"), item(late, one)),
        F.when((paid < due) & (paid < F.col("avail")), item(short, composite_key("customer_id", "month"), F.col("avail"))),
    ))
    named = scorable.join(avail, ["customer_id", "month"], "left").select("customer_id", "due", "paid", F.explode(items).alias("i"))
    return named.groupBy("customer_id", "i.cause", "i.item").agg(
        F.count("*").alias("installments"), F.sum("due").cast("long").alias("due"), F.sum("paid").cast("long").alias("paid"), F.max("i.available").alias("available")
    )


def summarize_causes(long_points: DataFrame) -> DataFrame:
    """Back from the long form to report rows: the inverse of :func:`union_rule_points`."""
    wide = long_points.groupBy("customer_id").agg(
        *[F.sum(F.when(F.col("cause") == name, F.col("points"))).alias(c) for name, c in zip(CAUSES, RULE_COLUMNS)]
    )
    wide = wide.fillna(0, subset=list(RULE_COLUMNS))
    return penalty_report(
        wide.withColumn("total_points", reduce(lambda a, b: a + b, [F.col(c) for c in RULE_COLUMNS]))
    )


def score_history(cm: DataFrame, policy: ScoringPolicy = CODED) -> DataFrame:
    """Each borrower's rule points as of the end of every month with an installment.

    ``cm`` is :func:`customer_months`. Points at month m apply the rules to
    the installments due up to m: running sums over one row per borrower and
    month, so each window partition is bounded by the calendar.
    """
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = cm.select(
        "customer_id",
        "month",
        F.sum("due").over(w).cast("long").alias("due"),
        F.sum("paid").over(w).cast("long").alias("paid"),
        F.sum("missed").over(w).cast("long").alias("missed"),
        F.sum("late").over(w).cast("long").alias("late"),
        F.sum(F.col("funded_month").cast("long")).over(w).alias("funded_months"),
        F.sum("funded_rows").over(w).cast("long").alias("funded_rows"),
    )
    return rule_points(running, policy)
