"""Scoring jobs: the report, the scorecard and each rule on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.functions import floor_div, month_of
from repayscore.operators import rules
from repayscore.plans import inputs
from repayscore.plans.sql_common import AVAIL_CTE, CURRENT_CTE, with_ctes
from repayscore.session import materialize, run_dir
from repayscore.sources.report_files import read_report, write_report


def _card(spark: SparkSession, data_dir: str, policy: rules.ScoringPolicy) -> DataFrame:
    return rules.scorecard(inputs.scorable(spark, data_dir), inputs.available(spark, data_dir), policy)


def penalty_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Score every borrower under the coded rules (month grain), write the
    report as text to ``out_path`` (a fresh folder under the shared folder by
    default, overwritten if it exists), and return the rows read back."""
    path = out_path or run_dir(spark, "penalty_report")
    write_report(rules.penalty_report(_card(spark, data_dir, rules.CODED)), path)
    return read_report(spark, path)


def penalty_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty report as a DataFrame, without writing it."""
    return rules.penalty_report(_card(spark, data_dir, rules.CODED))


def penalty_evidence(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The loans, installments and months behind every penalty point, also written as text to ``out_path``.

    ``points`` is what the whole cause scores. Items are a loan's id (debtor),
    ``loan_id/dd-MM-yyyy`` (missed and late installments), or
    ``customer_id/MMyyyy`` (underpaid months with funds).
    """
    rows, avail = materialize(inputs.scorable(spark, data_dir)), materialize(inputs.available(spark, data_dir))
    points = rules.union_rule_points(rules.scorecard(rows, avail, rules.CODED)).where("points > 0")
    evidence = rules.point_evidence(rows, avail).join(points, ["customer_id", "cause"])
    evidence = materialize(evidence.select("customer_id", "cause", "item", "points", "installments", "due", "paid", "available"))
    evidence.write.mode("overwrite").option("header", True).csv(out_path or run_dir(spark, "penalty_evidence"))
    return evidence


def documented_penalty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report under the alternative reading of the rules: underpayers are
    debtors and funds are tested against the amount due."""
    return rules.penalty_report(_card(spark, data_dir, rules.DOCUMENTED))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every borrower with a counted installment, row grain, highest total first."""
    return rules.rank_scorecard(_card(spark, data_dir, rules.CODED_ROWS))


def customer_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cm = rules.customer_months(inputs.scorable(spark, data_dir), inputs.available(spark, data_dir), rules.CODED)
    return cm.select(
        "customer_id",
        "month",
        F.col("due").cast("long"),
        F.col("paid").cast("long"),
        F.col("missed").cast("long"),
        F.col("late").cast("long"),
        F.col("low").cast("int").alias("low_pay"),
        F.col("avail").cast("int"),
    )


def _totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-borrower sums that need no spend data."""
    s = inputs.scorable(spark, data_dir)
    return s.groupBy("customer_id").agg(
        F.sum("due").cast("long").alias("due"),
        F.sum("paid").cast("long").alias("paid"),
        F.count_if(F.col("paid") == 0).cast("long").alias("missed"),
        F.count_if("late").cast("long").alias("late"),
    )


def rule_debtor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _debtor_points(_totals(spark, data_dir))


def _debtor_points(totals: DataFrame) -> DataFrame:
    p = rules.CODED
    return totals.select(
        "customer_id",
        "due",
        "paid",
        F.when(F.col("paid") > F.col("due"), F.lit(p.debtor_points)).otherwise(0).cast("long").alias("points"),
    )


def rule_skipper(spark: SparkSession, data_dir: str) -> DataFrame:
    return _skipper_points(_totals(spark, data_dir))


def _skipper_points(totals: DataFrame) -> DataFrame:
    p = rules.CODED
    return totals.select(
        "customer_id",
        "missed",
        F.when(F.col("missed") >= p.skipper_min_missed, F.lit(p.skipper_points)).otherwise(0).cast("long").alias("points"),
    )


def rule_late_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _late_points(_totals(spark, data_dir))


def _late_points(totals: DataFrame) -> DataFrame:
    return totals.select("customer_id", (F.col("late") * rules.CODED.late_points).alias("points"))


def customer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _totals(spark, data_dir).select("customer_id", "due", "paid", (F.col("due") - F.col("paid")).alias("balance"))


def rule_not_full_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month grain: borrowers with at least one underpaid month with funds."""
    cm = rules.customer_months(inputs.scorable(spark, data_dir), inputs.available(spark, data_dir), rules.CODED)
    t = cm.where("funded_month").groupBy("customer_id").agg(F.count(F.lit(1)).alias("months"))
    return t.select("customer_id", "months", floor_div("months", rules.CODED.shortfalls_per_point).alias("points"))


def rule_not_full_paid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row grain: every underpaid installment with funds counts."""
    cm = rules.customer_months(inputs.scorable(spark, data_dir), inputs.available(spark, data_dir), rules.CODED_ROWS)
    t = cm.groupBy("customer_id").agg(F.sum("funded_rows").cast("long").alias("installments")).where("installments > 0")
    return t.select(
        "customer_id", "installments", floor_div("installments", rules.CODED.shortfalls_per_point).alias("points")
    )


def count_funded_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each underpaid month with funds, with its total shortfall."""
    s = inputs.scorable(spark, data_dir)
    under = s.where(F.col("paid") < F.col("due"))
    cm = under.groupBy("customer_id", "month").agg(
        F.min("paid").alias("low_pay"), F.sum(F.col("due") - F.col("paid")).cast("long").alias("shortfall")
    )
    j = cm.join(inputs.available(spark, data_dir), ["customer_id", "month"]).where(F.col("low_pay") < F.col("avail"))
    return j.select("customer_id", "month", F.col("low_pay").cast("int"), F.col("avail").cast("int"), "shortfall")


def union_rule_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.union_rule_points(_card(spark, data_dir, rules.CODED))


def _sorted_values(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per key, all non-null values in ascending order, repeats kept; a key with only nulls gets an empty list.

    Values are first counted per (key, value), which folds repeats map-side;
    only the distinct (value, count) pairs are shuffled and gathered, and the
    list is expanded from them at the end.
    """
    counted = df.groupBy(*keys, F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    pairs = counted.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("v", "n"))).alias("p"))
    some = F.filter("p", lambda x: x["v"].isNotNull())
    expanded = F.flatten(F.transform(some, lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    return pairs.select(*keys, expanded.alias(name))


def cogroup_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underpaid amounts beside available-money values, per borrower and month.

    A key is there for an underpaid installment or a spend row, also one
    without a figure; a month in which everything was paid has none of its own.
    """
    s = inputs.scorable(spark, data_dir)
    under = _sorted_values(
        s.where(F.col("paid") < F.col("due")).withColumn("paid", F.col("paid").cast("int")),
        ["customer_id", "month"],
        "paid",
        "underpaid",
    )
    sp = inputs.spend(spark, data_dir).select(
        "customer_id", month_of("month").alias("month"), F.col("available_money_in_usd").cast("int").alias("a")
    )
    avail = _sorted_values(sp, ["customer_id", "month"], "a", "available")
    empty = F.array().cast("array<int>")
    j = under.join(avail, ["customer_id", "month"], "full")
    return j.select(
        "customer_id",
        "month",
        F.coalesce("underpaid", empty).alias("underpaid"),
        F.coalesce("available", empty).alias("available"),
    )


def borrower_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borrower's points (coded rules, month grain) as of every month end
    with an installment; the last month equals the penalty report's totals."""
    cm = rules.customer_months(inputs.scorable(spark, data_dir), inputs.available(spark, data_dir), rules.CODED)
    return rules.score_history(cm, rules.CODED)


def outer_join_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row-grain scorecard from four separate rule tables, outer-joined by
    borrower with missing points filled by 0 (the fused scorecard's twin)."""
    totals = materialize(_totals(spark, data_dir))
    parts = [
        _debtor_points(totals).select("customer_id", F.col("points").alias("debtor")),
        _skipper_points(totals).select("customer_id", F.col("points").alias("skipper")),
        _late_points(totals).select("customer_id", F.col("points").alias("late_payment")),
        rule_not_full_paid_rows(spark, data_dir).select("customer_id", F.col("points").alias("not_full_paid")),
    ]
    joined = parts[0]
    for p in parts[1:]:
        joined = joined.join(p, "customer_id", "full")
    joined = joined.fillna(0, subset=list(rules.RULE_COLUMNS))
    total = F.col("debtor") + F.col("skipper") + F.col("late_payment") + F.col("not_full_paid")
    return rules.rank_scorecard(joined.withColumn("total_points", total))


def summarize_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalty report rebuilt from the long per-rule points."""
    return rules.summarize_causes(union_rule_points(spark, data_dir))


def left_join_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    s = inputs.scorable(spark, data_dir).where(F.col("paid") < F.col("due"))
    j = s.join(inputs.available(spark, data_dir), ["customer_id", "month"], "left")
    return j.select(
        "customer_id",
        "loan_id",
        "due_date",
        F.col("paid").cast("int"),
        F.col("due").cast("int"),
        F.col("avail").cast("int"),
        (F.col("paid") < F.col("avail")).alias("funded"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

_CM_CTE = """
cm AS (
  SELECT customer_id, month, sum(due) AS due, sum(paid) AS paid,
         count(*) FILTER (WHERE paid = 0) AS missed, count(*) FILTER (WHERE late) AS late,
         min(CASE WHEN paid < due THEN paid END) AS low_pay,
         min(CASE WHEN paid < due THEN due END) AS low_due
  FROM sc GROUP BY customer_id, month),
cma AS (SELECT cm.*, av.avail FROM cm LEFT JOIN av USING (customer_id, month)),
rowfund AS (
  SELECT sc.customer_id, count(*) AS funded_rows
  FROM sc JOIN av USING (customer_id, month)
  WHERE sc.paid < sc.due AND sc.paid < av.avail GROUP BY sc.customer_id)"""


def _card_sql(debt: str, funded: str) -> str:
    return f"""
card AS (
  SELECT c.customer_id,
         CAST(CASE WHEN {debt} THEN 3 ELSE 0 END AS BIGINT) AS debtor,
         CAST(CASE WHEN sum(missed) > 2 THEN 1 ELSE 0 END AS BIGINT) AS skipper,
         CAST(sum(late) AS BIGINT) AS late_payment,
         CAST(floor({funded} / 3) AS BIGINT) AS not_full_paid
  FROM cma c LEFT JOIN rowfund r USING (customer_id) GROUP BY c.customer_id, r.funded_rows),
card2 AS (SELECT *, debtor + skipper + late_payment + not_full_paid AS total_points FROM card)"""


_MONTH_FUNDED = "count(*) FILTER (WHERE low_pay < avail)"
_REPORT_SELECT = """
SELECT customer_id,
       concat_ws('', CASE WHEN debtor > 0 THEN 'debtor-' || debtor || ' ' END,
                     CASE WHEN skipper > 0 THEN 'skipper-' || skipper || ' ' END,
                     CASE WHEN late_payment > 0 THEN 'late payment-' || late_payment || ' ' END,
                     CASE WHEN not_full_paid > 0 THEN 'not full paid-' || not_full_paid || ' ' END) AS cause_points,
       total_points
FROM card2 WHERE total_points > 0"""

PENALTY_REPORT_SQL = (
    with_ctes(CURRENT_CTE, AVAIL_CTE, _CM_CTE, _card_sql("sum(paid) > sum(due)", _MONTH_FUNDED)) + _REPORT_SELECT
)
PENALTY_EVIDENCE_SQL = with_ctes(CURRENT_CTE, AVAIL_CTE, _CM_CTE, _card_sql("sum(paid) > sum(due)", _MONTH_FUNDED)) + """
, items AS (
  SELECT customer_id, 'debtor' AS cause, loan_id AS item, count(*) AS installments, sum(due) AS due, sum(paid) AS paid, NULL AS available
  FROM sc GROUP BY customer_id, loan_id
  UNION ALL
  SELECT customer_id, 'skipper', loan_id || '/' || strftime(due_date, '%d-%m-%Y'), 1, due, paid, NULL FROM sc WHERE paid = 0
  UNION ALL
  SELECT customer_id, 'late payment', loan_id || '/' || strftime(due_date, '%d-%m-%Y'), 1, due, paid, NULL FROM sc WHERE late
  UNION ALL
  SELECT customer_id, 'not full paid', customer_id || '/' || strftime(month, '%m%Y'), count(*), sum(due), sum(paid), any_value(avail)
  FROM sc JOIN av USING (customer_id, month) WHERE paid < due AND paid < avail GROUP BY customer_id, month),
points AS (
  SELECT customer_id, unnest(['debtor', 'skipper', 'late payment', 'not full paid']) AS cause,
         unnest([debtor, skipper, late_payment, not_full_paid]) AS points
  FROM card2)
SELECT customer_id, cause, item, CAST(points AS BIGINT) AS points, CAST(installments AS BIGINT) AS installments,
       CAST(due AS BIGINT) AS due, CAST(paid AS BIGINT) AS paid, CAST(available AS INT) AS available
FROM items JOIN points USING (customer_id, cause) WHERE points > 0"""
DOCUMENTED_PENALTY_REPORT_SQL = (
    with_ctes(CURRENT_CTE, AVAIL_CTE, _CM_CTE, _card_sql("sum(paid) < sum(due)", "count(*) FILTER (WHERE low_due < avail)"))
    + _REPORT_SELECT
)
CUSTOMER_SCORECARD_SQL = (
    with_ctes(CURRENT_CTE, AVAIL_CTE, _CM_CTE, _card_sql("sum(paid) > sum(due)", "coalesce(r.funded_rows, 0)"))
    + "\nSELECT * FROM card2 ORDER BY total_points DESC, customer_id"
)
CUSTOMER_MONTH_SUMMARY_SQL = (
    with_ctes(CURRENT_CTE, AVAIL_CTE, _CM_CTE)
    + """
SELECT customer_id, month, CAST(due AS BIGINT) AS due, CAST(paid AS BIGINT) AS paid, missed, late,
       CAST(low_pay AS INT) AS low_pay, CAST(avail AS INT) AS avail FROM cma"""
)
_TOTALS = """
tot AS (
  SELECT customer_id, CAST(sum(due) AS BIGINT) AS due, CAST(sum(paid) AS BIGINT) AS paid,
         count(*) FILTER (WHERE paid = 0) AS missed, count(*) FILTER (WHERE late) AS late
  FROM sc GROUP BY customer_id)"""
RULE_DEBTOR_SQL = with_ctes(CURRENT_CTE, _TOTALS) + (
    "\nSELECT customer_id, due, paid, CAST(CASE WHEN paid > due THEN 3 ELSE 0 END AS BIGINT) AS points FROM tot"
)
RULE_SKIPPER_SQL = with_ctes(CURRENT_CTE, _TOTALS) + (
    "\nSELECT customer_id, missed, CAST(CASE WHEN missed > 2 THEN 1 ELSE 0 END AS BIGINT) AS points FROM tot"
)
RULE_LATE_PAYMENT_SQL = with_ctes(CURRENT_CTE, _TOTALS) + "\nSELECT customer_id, late AS points FROM tot"
CUSTOMER_BALANCE_SQL = with_ctes(CURRENT_CTE, _TOTALS) + (
    "\nSELECT customer_id, due, paid, due - paid AS balance FROM tot"
)
RULE_NOT_FULL_PAID_SQL = with_ctes(CURRENT_CTE, AVAIL_CTE, _CM_CTE) + """
SELECT customer_id, count(*) AS months, CAST(floor(count(*) / 3) AS BIGINT) AS points
FROM cma WHERE low_pay < avail GROUP BY customer_id"""
RULE_NOT_FULL_PAID_ROWS_SQL = with_ctes(CURRENT_CTE, AVAIL_CTE, _CM_CTE) + """
SELECT customer_id, funded_rows AS installments, CAST(floor(funded_rows / 3) AS BIGINT) AS points FROM rowfund"""
COUNT_FUNDED_SHORTFALLS_SQL = with_ctes(CURRENT_CTE, AVAIL_CTE) + """
, u AS (SELECT customer_id, month, min(paid) AS low_pay, CAST(sum(due - paid) AS BIGINT) AS shortfall
       FROM sc WHERE paid < due GROUP BY customer_id, month)
SELECT u.customer_id, u.month, CAST(u.low_pay AS INT) AS low_pay, CAST(av.avail AS INT) AS avail, u.shortfall
FROM u JOIN av USING (customer_id, month) WHERE u.low_pay < av.avail"""
UNION_RULE_POINTS_SQL = (
    with_ctes(CURRENT_CTE, AVAIL_CTE, _CM_CTE, _card_sql("sum(paid) > sum(due)", _MONTH_FUNDED))
    + """
SELECT customer_id, 'debtor' AS cause, debtor AS points FROM card2
UNION ALL SELECT customer_id, 'skipper', skipper FROM card2
UNION ALL SELECT customer_id, 'late payment', late_payment FROM card2
UNION ALL SELECT customer_id, 'not full paid', not_full_paid FROM card2"""
)
OUTER_JOIN_RULES_SQL = CUSTOMER_SCORECARD_SQL
BORROWER_SCORE_HISTORY_SQL = with_ctes(CURRENT_CTE, AVAIL_CTE, _CM_CTE) + """
, r AS (
  SELECT customer_id, month,
         sum(due) OVER w AS due, sum(paid) OVER w AS paid, sum(missed) OVER w AS missed, sum(late) OVER w AS late,
         sum(CASE WHEN low_pay < avail THEN 1 ELSE 0 END) OVER w AS funded
  FROM cma WINDOW w AS (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (
  SELECT customer_id, month, CAST(CASE WHEN paid > due THEN 3 ELSE 0 END AS BIGINT) AS debtor,
         CAST(CASE WHEN missed > 2 THEN 1 ELSE 0 END AS BIGINT) AS skipper, CAST(late AS BIGINT) AS late_payment,
         CAST(floor(funded / 3) AS BIGINT) AS not_full_paid FROM r)
SELECT *, debtor + skipper + late_payment + not_full_paid AS total_points FROM p"""
SUMMARIZE_CAUSES_SQL = PENALTY_REPORT_SQL
LEFT_JOIN_SPEND_SQL = with_ctes(CURRENT_CTE, AVAIL_CTE) + """
SELECT sc.customer_id, sc.loan_id, sc.due_date, CAST(sc.paid AS INT) AS paid, CAST(sc.due AS INT) AS due,
       CAST(av.avail AS INT) AS avail, sc.paid < av.avail AS funded
FROM sc LEFT JOIN av USING (customer_id, month) WHERE sc.paid < sc.due"""
COGROUP_CUSTOMER_MONTH_SQL = with_ctes(CURRENT_CTE, AVAIL_CTE) + """
, u AS (SELECT customer_id, month, list_sort(list(CAST(paid AS INT))) AS underpaid
       FROM sc WHERE paid < due GROUP BY customer_id, month),
a AS (SELECT customer_id, month,
             list_sort(list(CAST(available_money_in_usd AS INT)) FILTER (WHERE available_money_in_usd IS NOT NULL)) AS available
      FROM sp GROUP BY customer_id, month)
SELECT customer_id, month, coalesce(u.underpaid, []::INT[]) AS underpaid, coalesce(a.available, []::INT[]) AS available
FROM u FULL OUTER JOIN a USING (customer_id, month)"""
