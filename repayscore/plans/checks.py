"""Jobs that check the stored tables: domain rules, referential links, schedules,
restatements, spend coverage, profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from repayscore.operators import quality, schedule, spend
from repayscore.plans import inputs
from repayscore.plans.sql_common import AVAIL_CTE, CURRENT_CTE, WS, with_ctes
from repayscore.session import run_dir
from repayscore.sources import tables


def _write_quarantine(spark: SparkSession, failures: DataFrame, job: str, out_path: str | None) -> DataFrame:
    out = out_path or run_dir(spark, job)
    failures.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def validate_installments(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write stored installment rows that break a domain rule to a quarantine table."""
    f = quality.validate_installments(tables.read_installments(spark, data_dir), tables.loan_terms(spark, data_dir))
    return _write_quarantine(spark, f, "validate_installments", out_path)


def validate_monthly_spend(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    f = quality.validate_monthly_spend(tables.read_monthly_spend(spark, data_dir))
    return _write_quarantine(spark, f, "validate_monthly_spend", out_path)


def schedule_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schedule_mismatches(inputs.current(spark, data_dir), tables.loan_terms(spark, data_dir))


def orphan_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = tables.typed_installments(tables.read_installments(spark, data_dir))
    return quality.orphan_installments(typed, tables.loan_terms(spark, data_dir), tables.borrowers(spark, data_dir))


def name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = tables.typed_installments(tables.read_installments(spark, data_dir))
    return quality.name_mismatches(typed, tables.borrowers(spark, data_dir))


def duplicate_spend_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_spend_months(tables.read_monthly_spend(spark, data_dir))


def installment_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.installment_corrections(tables.read_installments(spark, data_dir))


def profile_table(spark: SparkSession, data_dir: str, table: str = "installments") -> DataFrame:
    """Describe one stored table (installments by default)."""
    return quality.profile_table(tables.read_table(spark, data_dir, table))


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.installment_schedule(tables.loan_terms(spark, data_dir))


def missing_installments(spark: SparkSession, data_dir: str, as_of: dt.date = schedule.DEFAULT_AS_OF) -> DataFrame:
    typed = tables.typed_installments(tables.read_installments(spark, data_dir))
    return schedule.missing_installments(installment_schedule(spark, data_dir), typed, as_of)


def borrower_exposure(spark: SparkSession, data_dir: str, as_of: dt.date = schedule.DEFAULT_AS_OF) -> DataFrame:
    return schedule.borrower_exposure(installment_schedule(spark, data_dir), as_of)


def spend_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.spend_coverage_gaps(
        tables.borrowers(spark, data_dir),
        tables.month_calendar(spark, data_dir),
        inputs.spend(spark, data_dir),
        inputs.current(spark, data_dir),
    )


def customer_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every borrower paired with every calendar month."""
    return spend.customer_month_grid(tables.borrowers(spark, data_dir), tables.month_calendar(spark, data_dir))


def fill_missing_spend_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.fill_missing_spend_months(inputs.spend(spark, data_dir))


def tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.tier_changes(inputs.spend(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

_D = "strptime({c}, '%d-%m-%Y')::DATE"
_TRY_D = "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime({c}, '%d-%m-%Y')::DATE END"

VALIDATE_INSTALLMENTS_SQL = f"""
WITH r AS (
  SELECT i.*, t.loan_id AS known FROM installments i LEFT JOIN (SELECT DISTINCT loan_id FROM loan_terms) t USING (loan_id)),
c AS (
  SELECT loan_id, due_date, received_at, unnest([
    CASE WHEN loan_category IS NULL OR loan_category NOT IN ('Personal', 'Auto', 'Student') THEN 'category' END,
    CASE WHEN customer_id <> trim(customer_id, {WS}) THEN 'id_space' END,
    CASE WHEN payment_amount_in_usd IS NULL THEN 'null_payment' END,
    CASE WHEN payment_amount_in_usd <> 0 AND (payment_amount_in_usd < floor(due_amount_in_usd * 9 / 10)
         OR payment_amount_in_usd > floor(due_amount_in_usd * 11 / 10)) THEN 'amount_band' END,
    CASE WHEN known IS NULL THEN 'unknown_loan' END,
    CASE WHEN ({_TRY_D.format(c='due_date')}) IS NULL
          OR (payment_date IS NOT NULL AND ({_TRY_D.format(c='payment_date')}) IS NULL) THEN 'bad_date' END
  ]) AS reason FROM r)
SELECT * FROM c WHERE reason IS NOT NULL"""

VALIDATE_MONTHLY_SPEND_SQL = f"""
WITH r AS (
  SELECT *, count(DISTINCT (customer_id, first_name, last_name, spend_rate, available_money_rate, spend_money_in_usd,
                            available_money_in_usd, month)) OVER (PARTITION BY trim(customer_id, {WS}),
         coalesce(CAST(({_TRY_D.format(c='month')}) AS VARCHAR), month)) AS variants
  FROM monthly_spend),
c AS (
  SELECT customer_id, month, unnest([
    CASE WHEN spend_rate IS NULL OR available_money_rate IS NULL OR spend_rate NOT IN ('Low', 'Medium', 'High')
              OR available_money_rate NOT IN ('Low', 'Medium', 'High') THEN 'tier' END,
    CASE WHEN (spend_rate = 'Low' AND spend_money_in_usd NOT BETWEEN 10 AND 500)
           OR (spend_rate = 'Medium' AND spend_money_in_usd NOT BETWEEN 501 AND 2000)
           OR (spend_rate = 'High' AND spend_money_in_usd NOT BETWEEN 2001 AND 10000)
           OR (available_money_rate = 'Low' AND available_money_in_usd NOT BETWEEN 10 AND 500)
           OR (available_money_rate = 'Medium' AND available_money_in_usd NOT BETWEEN 501 AND 2000)
           OR (available_money_rate = 'High' AND available_money_in_usd NOT BETWEEN 2001 AND 10000) THEN 'amount_tier' END,
    CASE WHEN available_money_in_usd IS NULL THEN 'null_available' END,
    CASE WHEN ({_TRY_D.format(c='month')}) IS NULL OR day({_TRY_D.format(c='month')}) <> 1 THEN 'not_month_start' END,
    CASE WHEN variants > 1 THEN 'restated' END
  ]) AS reason FROM r)
SELECT * FROM c WHERE reason IS NOT NULL"""

_TERMS = f"""
terms AS (
  SELECT loan_id, trim(customer_id, {WS}) AS customer_id, date_trunc('month', {_D.format(c='start_month')})::DATE AS start_month,
         nr_of_months, due_amount_in_usd, due_day FROM loan_terms),
sched AS (
  SELECT loan_id, CAST(n AS INT) AS installment_no, customer_id,
         make_date(year(start_month + to_months(CAST(n - 1 AS INT))), month(start_month + to_months(CAST(n - 1 AS INT))), due_day) AS due_date,
         due_amount_in_usd
  FROM terms, range(1, nr_of_months + 1) AS r(n))"""

SCHEDULE_MISMATCHES_SQL = with_ctes(CURRENT_CTE, _TERMS) + """
, c AS (
  SELECT c.loan_id, c.due_date, unnest([
    CASE WHEN day(c.due_date) <> t.due_day THEN 'due_day' END,
    CASE WHEN (year(c.due_date) * 12 + month(c.due_date)) - (year(t.start_month) * 12 + month(t.start_month)) < 0
           OR (year(c.due_date) * 12 + month(c.due_date)) - (year(t.start_month) * 12 + month(t.start_month)) >= t.nr_of_months
         THEN 'outside_schedule' END,
    CASE WHEN c.due_amount_in_usd <> t.due_amount_in_usd THEN 'amount' END,
    CASE WHEN c.nr_of_months <> t.nr_of_months THEN 'length' END]) AS reason
  FROM cur c JOIN terms t USING (loan_id))
SELECT * FROM c WHERE reason IS NOT NULL"""

ORPHAN_INSTALLMENTS_SQL = with_ctes(CURRENT_CTE) + f"""
, p AS (SELECT loan_id, customer_id, count(*) AS rows FROM typed GROUP BY 1, 2),
j AS (SELECT p.*, t.customer_id AS owner, b.customer_id AS known
      FROM p LEFT JOIN loan_terms t USING (loan_id)
             LEFT JOIN (SELECT DISTINCT trim(customer_id, {WS}) AS customer_id FROM borrowers) b ON b.customer_id = p.customer_id),
c AS (SELECT loan_id, customer_id, unnest([
        CASE WHEN owner IS NULL THEN 'unknown_loan' END,
        CASE WHEN owner IS NOT NULL AND owner <> customer_id THEN 'wrong_borrower' END,
        CASE WHEN known IS NULL THEN 'unknown_borrower' END]) AS reason, rows FROM j)
SELECT * FROM c WHERE reason IS NOT NULL"""

NAME_MISMATCHES_SQL = with_ctes(CURRENT_CTE) + f"""
, b AS (SELECT trim(customer_id, {WS}) AS customer_id, trim(first_name, {WS}) AS bf, trim(last_name, {WS}) AS bl FROM borrowers),
j AS (SELECT t.*, b.bf, b.bl FROM typed t JOIN b USING (customer_id)),
g AS (SELECT loan_id, bool_or(first_name <> bf OR last_name <> bl) AS differs,
             arg_max((customer_id, bf, bl, first_name, last_name), received_at) AS l FROM j GROUP BY loan_id)
SELECT loan_id, l[1] AS customer_id, l[2] AS borrower_first, l[3] AS borrower_last, l[4] AS loan_first, l[5] AS loan_last
FROM g WHERE differs"""

DUPLICATE_SPEND_MONTHS_SQL = f"""
SELECT trim(customer_id, {WS}) AS customer_id, {_D.format(c='trim(month, ' + WS + ')')} AS month, count(*) AS rows,
       count(DISTINCT (customer_id, first_name, last_name, spend_rate, available_money_rate, spend_money_in_usd,
                       available_money_in_usd, month)) AS distinct_rows,
       CAST(min(available_money_in_usd) AS INT) AS min_available, CAST(max(available_money_in_usd) AS INT) AS max_available
FROM monthly_spend GROUP BY 1, 2 HAVING count(*) >= 2"""

INSTALLMENT_CORRECTIONS_SQL = """
WITH g AS (
  SELECT loan_id, due_date, count(DISTINCT received_at) AS versions,
         count(DISTINCT (coalesce(payment_date, '<null>'), coalesce(CAST(payment_amount_in_usd AS VARCHAR), '<null>'))) AS variants,
         min(received_at) AS first_received_at, max(received_at) AS last_received_at,
         arg_min({'a': payment_amount_in_usd, 'd': payment_date}, received_at) AS f,
         arg_max({'a': payment_amount_in_usd, 'd': payment_date}, received_at) AS l
  FROM installments GROUP BY loan_id, due_date)
SELECT loan_id, due_date, versions, first_received_at, last_received_at, f.a AS first_payment_amount,
       l.a AS last_payment_amount, f.d AS first_payment_date, l.d AS last_payment_date FROM g WHERE variants > 1"""

INSTALLMENT_SCHEDULE_SQL = with_ctes(_TERMS) + "\nSELECT * FROM sched"
MISSING_INSTALLMENTS_SQL = with_ctes(CURRENT_CTE, _TERMS) + """
SELECT s.loan_id, s.due_date, s.customer_id, s.installment_no FROM sched s
WHERE s.due_date <= DATE '2024-10-31'
  AND NOT EXISTS (SELECT 1 FROM typed t WHERE t.loan_id = s.loan_id AND t.due_date = s.due_date)"""
BORROWER_EXPOSURE_SQL = with_ctes(_TERMS) + """
SELECT customer_id, count(DISTINCT loan_id) AS open_loans, count(*) AS remaining_installments,
       CAST(sum(due_amount_in_usd) AS BIGINT) AS remaining_due
FROM sched WHERE due_date > DATE '2024-10-31' GROUP BY customer_id"""

_MONTH_ROWS = """
mr AS (
  SELECT customer_id, month, spend_rate, available_money_rate, spend_money_in_usd, available_money_in_usd FROM sp
  QUALIFY row_number() OVER (PARTITION BY customer_id, month
                             ORDER BY available_money_in_usd DESC NULLS LAST, spend_money_in_usd DESC NULLS LAST,
                                      spend_rate DESC, available_money_rate DESC) = 1)"""

TIER_CHANGES_SQL = with_ctes(AVAIL_CTE, _MONTH_ROWS) + """
, l AS (SELECT customer_id, spend_rate <> lag(spend_rate) OVER w AS sc,
               available_money_rate <> lag(available_money_rate) OVER w AS fc
        FROM mr WINDOW w AS (PARTITION BY customer_id ORDER BY month))
SELECT customer_id, count(*) AS months, count(*) FILTER (WHERE sc) AS spend_changes, count(*) FILTER (WHERE fc) AS funds_changes
FROM l GROUP BY customer_id"""

FILL_MISSING_SPEND_MONTHS_SQL = with_ctes(AVAIL_CTE, _MONTH_ROWS) + """
, f AS (SELECT customer_id, min(month) AS first FROM mr GROUP BY customer_id),
grid AS (SELECT customer_id, CAST(m AS DATE) AS month
         FROM f, generate_series(first, (SELECT max(month) FROM mr), INTERVAL 1 MONTH) AS g(m)),
j AS (SELECT g.customer_id, g.month, mr.spend_rate, mr.available_money_rate, mr.spend_money_in_usd,
             mr.available_money_in_usd, mr.spend_rate IS NULL AS filled
      FROM grid g LEFT JOIN mr USING (customer_id, month))
SELECT customer_id, month,
       last_value(spend_rate IGNORE NULLS) OVER w AS spend_rate,
       last_value(available_money_rate IGNORE NULLS) OVER w AS available_money_rate,
       spend_money_in_usd, available_money_in_usd, filled
FROM j WINDOW w AS (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SPEND_COVERAGE_GAPS_SQL = with_ctes(CURRENT_CTE, AVAIL_CTE) + f"""
, months AS (SELECT {_D.format(c='month_start')} AS month FROM month_calendar
             WHERE {_D.format(c='month_start')} <= (SELECT max(month) FROM sp)),
grid AS (SELECT trim(b.customer_id, {WS}) AS customer_id, m.month FROM borrowers b, months m)
SELECT g.customer_id, g.month,
       EXISTS (SELECT 1 FROM cur c WHERE c.customer_id = g.customer_id
                                     AND date_trunc('month', c.due_date)::DATE = g.month) AS has_loan_due
FROM grid g WHERE NOT EXISTS (SELECT 1 FROM sp WHERE sp.customer_id = g.customer_id AND sp.month = g.month)"""

CUSTOMER_MONTH_GRID_SQL = f"""
SELECT trim(b.customer_id, {WS}) AS customer_id, {_D.format(c='c.month_start')} AS month
FROM borrowers b, month_calendar c"""

PROFILE_TABLE_SQL = """
SELECT ordinal, column_name, data_type, non_null, rows FROM (VALUES
  (1, 'customer_id', 'string'), (2, 'first_name', 'string'), (3, 'last_name', 'string'), (4, 'loan_id', 'string'),
  (5, 'loan_category', 'string'), (6, 'nr_of_months', 'int'), (7, 'due_amount_in_usd', 'int'),
  (8, 'due_date', 'string'), (9, 'payment_date', 'string'), (10, 'payment_amount_in_usd', 'int'),
  (11, 'received_at', 'timestamp')) AS t(ordinal, column_name, data_type)
JOIN (SELECT unnest(['customer_id', 'first_name', 'last_name', 'loan_id', 'loan_category', 'nr_of_months',
                     'due_amount_in_usd', 'due_date', 'payment_date', 'payment_amount_in_usd', 'received_at']) AS column_name,
             unnest([count(customer_id), count(first_name), count(last_name), count(loan_id), count(loan_category),
                     count(nr_of_months), count(due_amount_in_usd), count(due_date), count(payment_date),
                     count(payment_amount_in_usd), count(received_at)]) AS non_null,
             count(*) AS rows FROM installments) USING (column_name)
ORDER BY ordinal"""
