"""Jobs over the installment history: typed rows, current versions, per-row
flags and filters, and portfolio analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.functions import month_of
from repayscore.operators import analytics
from repayscore.operators.current import latest_versions
from repayscore.plans import inputs
from repayscore.plans.sql_common import AVAIL_CTE, CURRENT_CTE, CURRENT_STORED_CATEGORY_CTE, WS, with_ctes
from repayscore.sources import tables


def typed_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every installment row, repeats included, trimmed and with parsed dates."""
    return tables.typed_installments(tables.read_installments(spark, data_dir))


def current_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loan and due date, the latest arrival winning."""
    return inputs.current(spark, data_dir)


def flag_late(spark: SparkSession, data_dir: str) -> DataFrame:
    c = analytics.with_lateness(inputs.current(spark, data_dir))
    return c.select("loan_id", "due_date", "customer_id", "late", "days_late")


def filter_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    c = inputs.current(spark, data_dir)
    return c.where(F.col("payment_amount_in_usd") == 0).select(
        "loan_id", "due_date", "customer_id", "due_amount_in_usd", "payment_date"
    )


def filter_underpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    c = inputs.current(spark, data_dir)
    return c.where(F.col("payment_amount_in_usd") < F.col("due_amount_in_usd")).select(
        "loan_id",
        "due_date",
        "customer_id",
        "due_amount_in_usd",
        "payment_amount_in_usd",
        (F.col("due_amount_in_usd") - F.col("payment_amount_in_usd")).cast("int").alias("shortfall"),
    )


def loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.loan_status(inputs.current(spark, data_dir))


def portfolio_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories as stored: any spelling other than the three exact names is 'invalid'."""
    return analytics.portfolio_by_category(inputs.current(spark, data_dir, stored_category=True))


def late_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_rate_by_month(inputs.current(spark, data_dir))


def days_late_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.days_late_histogram(inputs.current(spark, data_dir))


def missed_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.missed_streaks(inputs.current(spark, data_dir))


def rolling_late_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_late_3m(inputs.current(spark, data_dir))


def first_late_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.first_late_payment(inputs.current(spark, data_dir))


def affordability_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.affordability_gap(inputs.current(spark, data_dir), inputs.available(spark, data_dir))


def monthly_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_collections(inputs.current(spark, data_dir, stored_category=True))


def portfolio_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month transitions between on-time, late and missed borrowers."""
    return analytics.roll_rates(inputs.scorable(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_arrivals(typed_installments(spark, data_dir))


def approx_distinct_borrowers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_borrowers_by_month(typed_installments(spark, data_dir))


def approx_payment_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_payment_ratio_quantiles(inputs.current(spark, data_dir, stored_category=True))


def hot_borrower_profile(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return analytics.hot_borrowers(typed_installments(spark, data_dir), k)



def current_spend_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per borrower and month: the statement that arrived last, with how many arrived.

    Statements that arrived together are ordered by available money, spending
    and tiers, nulls lowest.
    """
    s = tables.typed_monthly_spend(tables.read_table(spark, data_dir, "spend_statements"), received=True)
    s = s.withColumn("month", month_of("month"))
    order = ["received_at", "available_money_in_usd", "spend_money_in_usd", "spend_rate", "available_money_rate"]
    arrived = latest_versions(s.select("customer_id", "month", *order), key=("customer_id", "month", "received_at"), order=order[1:], count_as=None)
    out = latest_versions(arrived, key=("customer_id", "month"), order=order, count_as="statements")
    return out.select(
        "customer_id", "month", "spend_rate", "available_money_rate", "spend_money_in_usd", "available_money_in_usd", "received_at", "statements"
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

_CUR = with_ctes(CURRENT_CTE)
_LATE = "coalesce(payment_date > due_date, false)"

TYPED_INSTALLMENTS_SQL = _CUR + "\nSELECT * FROM typed"
CURRENT_INSTALLMENTS_SQL = _CUR + "\nSELECT * FROM cur"
FLAG_LATE_SQL = _CUR + f"""
SELECT loan_id, due_date, customer_id, CAST({_LATE} AS INT) AS late,
       CAST(CASE WHEN {_LATE} THEN payment_date - due_date ELSE 0 END AS INT) AS days_late FROM cur"""
FILTER_MISSED_SQL = _CUR + """
SELECT loan_id, due_date, customer_id, due_amount_in_usd, payment_date FROM cur WHERE payment_amount_in_usd = 0"""
FILTER_UNDERPAID_SQL = _CUR + """
SELECT loan_id, due_date, customer_id, due_amount_in_usd, payment_amount_in_usd,
       CAST(due_amount_in_usd - payment_amount_in_usd AS INT) AS shortfall
FROM cur WHERE payment_amount_in_usd < due_amount_in_usd"""
LOAN_STATUS_SQL = _CUR + f"""
SELECT loan_id, arg_max(customer_id, (due_date, received_at)) AS customer_id, count(*) AS installments,
       CAST(sum(due_amount_in_usd) FILTER (WHERE payment_amount_in_usd IS NOT NULL) AS BIGINT) AS due,
       CAST(sum(payment_amount_in_usd) AS BIGINT) AS paid,
       count(*) FILTER (WHERE payment_amount_in_usd = 0) AS missed,
       count(*) FILTER (WHERE {_LATE}) AS late, max(due_date) AS last_due,
       count(*) = arg_max(nr_of_months, (due_date, received_at)) AS complete
FROM cur GROUP BY loan_id"""
_CUR_STORED = with_ctes(CURRENT_STORED_CATEGORY_CTE)
PORTFOLIO_BY_CATEGORY_SQL = _CUR_STORED + f"""
SELECT CASE WHEN loan_category IN ('Personal', 'Auto', 'Student') THEN loan_category ELSE 'invalid' END AS loan_category,
       CAST(year(due_date) AS INT) AS due_year, count(DISTINCT loan_id) AS loans, count(*) AS installments,
       CAST(sum(due_amount_in_usd) FILTER (WHERE payment_amount_in_usd IS NOT NULL) AS BIGINT) AS due,
       CAST(sum(payment_amount_in_usd) AS BIGINT) AS paid,
       count(*) FILTER (WHERE payment_amount_in_usd = 0) / count(*) AS missed_share,
       count(*) FILTER (WHERE {_LATE}) / count(*) AS late_share
FROM cur GROUP BY 1, 2"""
LATE_RATE_BY_MONTH_SQL = _CUR + f"""
SELECT date_trunc('month', due_date)::DATE AS month, count(*) AS installments,
       count(*) FILTER (WHERE {_LATE}) AS late, count(*) FILTER (WHERE payment_amount_in_usd = 0) AS missed,
       count(*) FILTER (WHERE {_LATE}) / count(*) AS late_rate
FROM cur GROUP BY 1"""
DAYS_LATE_HISTOGRAM_SQL = _CUR + """
, d AS (SELECT payment_date - due_date AS days FROM cur WHERE payment_date > due_date)
SELECT CASE WHEN days <= 7 THEN '1-7' WHEN days <= 14 THEN '8-14' WHEN days <= 30 THEN '15-30'
            WHEN days <= 60 THEN '31-60' ELSE '61+' END AS band,
       count(*) AS installments, CAST(min(days) AS INT) AS min_days, CAST(max(days) AS INT) AS max_days
FROM d GROUP BY 1"""
MISSED_STREAKS_SQL = _CUR + """
, r AS (
  SELECT loan_id, customer_id, due_date, coalesce(payment_amount_in_usd = 0, false) AS zero,
         year(due_date) * 12 + month(due_date) AS mi,
         lag(coalesce(payment_amount_in_usd = 0, false)) OVER w AS pz, lag(year(due_date) * 12 + month(due_date)) OVER w AS pmi
  FROM cur WINDOW w AS (PARTITION BY loan_id ORDER BY due_date)),
s AS (SELECT *, sum(CASE WHEN zero AND NOT coalesce(pz AND mi - pmi = 1, false) THEN 1 ELSE 0 END)
                OVER (PARTITION BY loan_id ORDER BY due_date ROWS UNBOUNDED PRECEDING) AS run FROM r),
runs AS (SELECT loan_id, run, max(customer_id) AS customer_id, count(*) AS len, min(due_date) AS run_start
         FROM s WHERE zero GROUP BY loan_id, run)
SELECT loan_id, customer_id, CAST(len AS INT) AS longest_run, run_start FROM runs
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY len DESC, run_start) = 1"""
ROLLING_LATE_3M_SQL = _CUR + f"""
, cm AS (SELECT customer_id, date_trunc('month', due_date)::DATE AS month,
                count(*) FILTER (WHERE {_LATE}) AS late FROM cur GROUP BY 1, 2)
SELECT a.customer_id, a.month, a.late, CAST(sum(b.late) AS BIGINT) AS late_3m
FROM cm a JOIN cm b ON a.customer_id = b.customer_id AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month
GROUP BY a.customer_id, a.month, a.late"""
FIRST_LATE_PAYMENT_SQL = _CUR + """
SELECT customer_id, due_date AS first_late_due, loan_id, CAST(payment_date - due_date AS INT) AS days_late
FROM cur WHERE payment_date > due_date
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY due_date, loan_id) = 1"""
AFFORDABILITY_GAP_SQL = with_ctes(CURRENT_CTE, AVAIL_CTE) + """
, cm AS (SELECT customer_id, date_trunc('month', due_date)::DATE AS month, CAST(sum(due_amount_in_usd) AS BIGINT) AS due,
                count(*) FILTER (WHERE payment_amount_in_usd = 0) AS missed FROM cur GROUP BY 1, 2)
SELECT customer_id, month, due, CAST(avail AS INT) AS avail, due - avail AS gap, missed
FROM cm JOIN av USING (customer_id, month) WHERE avail IS NOT NULL AND due > avail"""
MONTHLY_COLLECTIONS_SQL = _CUR_STORED + """
SELECT date_trunc('month', due_date)::DATE AS month, loan_category,
       CAST(sum(due_amount_in_usd) AS BIGINT) AS due, CAST(sum(payment_amount_in_usd) AS BIGINT) AS paid,
       sum(payment_amount_in_usd) / sum(due_amount_in_usd) AS rate,
       count(*) FILTER (WHERE payment_amount_in_usd > due_amount_in_usd) AS overpaid
FROM cur WHERE payment_amount_in_usd IS NOT NULL AND loan_category IN ('Personal', 'Auto', 'Student') GROUP BY 1, 2"""
LATE_ARRIVALS_SQL = _CUR + """
, d AS (SELECT date_trunc('month', due_date)::DATE AS month,
               floor((epoch(received_at) - epoch(coalesce(payment_date, due_date)::TIMESTAMP)) / 86400) AS delay
        FROM typed)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE delay > 30) AS late_rows, CAST(max(delay) AS INT) AS max_delay_days
FROM d GROUP BY month"""
HOT_BORROWER_PROFILE_SQL = _CUR + """
, p AS (SELECT customer_id, count(*) AS rows, count(DISTINCT loan_id) AS loans FROM typed GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, customer_id) AS INT) AS position, customer_id, rows, loans,
       rows / (SELECT count(*) FROM installments) AS share
FROM p ORDER BY rows DESC, customer_id LIMIT 10"""
PORTFOLIO_ROLL_RATES_SQL = with_ctes(CURRENT_CTE) + """
, cm AS (SELECT customer_id, month, year(month) * 12 + month(month) - 1 AS mi,
                CASE WHEN bool_or(paid = 0) THEN 'missed' WHEN bool_or(late) THEN 'late' ELSE 'on_time' END AS state
         FROM sc GROUP BY customer_id, month),
p AS (SELECT month, mi, state AS from_state, lead(mi) OVER w AS nmi, lead(state) OVER w AS to_state
      FROM cm WINDOW w AS (PARTITION BY customer_id ORDER BY mi)),
c AS (SELECT month, from_state, to_state, count(*) AS borrowers FROM p WHERE nmi = mi + 1 GROUP BY 1, 2, 3)
SELECT month, from_state, to_state, borrowers, borrowers / sum(borrowers) OVER (PARTITION BY month, from_state) AS share
FROM c"""
CURRENT_SPEND_STATEMENTS_SQL = f"""
WITH st AS (
  SELECT trim(customer_id, {WS}) AS customer_id, date_trunc('month', strptime(trim(month, {WS}), '%d-%m-%Y'))::DATE AS month,
         trim(spend_rate, {WS}) AS spend_rate, trim(available_money_rate, {WS}) AS available_money_rate,
         spend_money_in_usd, available_money_in_usd, received_at FROM spend_statements),
n AS (SELECT customer_id, month, count(DISTINCT received_at) AS statements FROM st GROUP BY 1, 2)
SELECT st.*, statements FROM st JOIN n USING (customer_id, month)
QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY received_at DESC, available_money_in_usd DESC NULLS LAST,
  spend_money_in_usd DESC NULLS LAST, spend_rate DESC NULLS LAST, available_money_rate DESC NULLS LAST) = 1"""
