"""Building blocks of the DuckDB statements that state what the jobs return.

The statements run over views named after the stored tables. They are
written for plain SQL semantics (window de-duplication, joins on full rows)
rather than for speed, so they serve as an independent statement of each
result.
"""

WS = "(' ' || chr(9))"


def _t(c: str) -> str:
    return f"trim({c}, {WS})"


def _d(c: str) -> str:
    return f"strptime(trim({c}, {WS}), '%d-%m-%Y')::DATE"


# Typed installments, then the current version of each (loan_id, due_date).
CURRENT_CTE = f"""
typed AS (
  SELECT {_t('customer_id')} AS customer_id, {_t('first_name')} AS first_name, {_t('last_name')} AS last_name,
         {_t('loan_id')} AS loan_id, {_t('loan_category')} AS loan_category, nr_of_months, due_amount_in_usd,
         {_d('due_date')} AS due_date, {_d('payment_date')} AS payment_date, payment_amount_in_usd, received_at
  FROM installments),
cur AS (
  SELECT *, count(*) OVER (PARTITION BY loan_id, due_date) AS versions FROM typed
  QUALIFY row_number() OVER (PARTITION BY loan_id, due_date ORDER BY received_at DESC) = 1),
sc AS (
  SELECT customer_id, loan_id, due_date, payment_date, due_amount_in_usd AS due, payment_amount_in_usd AS paid,
         date_trunc('month', due_date)::DATE AS month, coalesce(payment_date > due_date, false) AS late
  FROM cur WHERE payment_amount_in_usd IS NOT NULL)"""

# The same history with the loan category exactly as stored.
CURRENT_STORED_CATEGORY_CTE = CURRENT_CTE.replace(
    f"{_t('loan_category')} AS loan_category", "loan_category"
)

# Largest non-null available money per trimmed borrower and month.
AVAIL_CTE = f"""
sp AS (
  SELECT {_t('customer_id')} AS customer_id, date_trunc('month', {_d('month')})::DATE AS month,
         available_money_in_usd, spend_money_in_usd, {_t('spend_rate')} AS spend_rate,
         {_t('available_money_rate')} AS available_money_rate
  FROM monthly_spend),
av AS (SELECT customer_id, month, max(available_money_in_usd) AS avail FROM sp GROUP BY customer_id, month)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _int_ok(x: str) -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"


def _date_ok(x: str) -> str:
    return f"(regexp_full_match({x}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND try_strptime({x}, '%d-%m-%Y') IS NOT NULL)"


_LOAN_NAMES = (
    "customer_id, first_name, last_name, loan_id, loan_category, nr_of_months, due_amount_in_usd, "
    "due_date, payment_date, payment_amount_in_usd"
).split(", ")
_SPEND_NAMES = (
    "customer_id, first_name, last_name, spend_rate, available_money_rate, spend_money_in_usd, "
    "available_money_in_usd, month"
).split(", ")


def _names(names) -> str:
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


def _f(i: int) -> str:
    return f"fields[{i}]"


# Every delivered line judged: kind, status (skipped / accepted / rejected) and reason.
LANDING_CTE = f"""
l AS (
  SELECT file_name, line_no, line, landed_at,
         CASE WHEN starts_with(file_name, 'landing/loans/') THEN 'loans'
              WHEN starts_with(file_name, 'landing/monthly_spend/') THEN 'monthly_spend' END AS kind,
         regexp_replace(line, '\\r$', '') AS text
  FROM landing_lines),
f AS (
  SELECT *, list_transform(string_split(text, ','), lambda x: trim(x, {WS})) AS fields,
         trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' AS blank
  FROM l),
j AS (
  SELECT *,
    CASE WHEN kind = 'loans' THEN
      CASE WHEN len(fields) <> 10 THEN 'field_count'
           WHEN {_f(1)} = '' OR {_f(4)} = '' THEN 'missing_key'
           WHEN NOT ({_int_ok(_f(6))} AND {_int_ok(_f(7))} AND {_int_ok(_f(10))}) THEN 'bad_integer'
           WHEN NOT ({_date_ok(_f(8))} AND {_date_ok(_f(9))}) THEN 'bad_date' END
    WHEN kind = 'monthly_spend' THEN
      CASE WHEN len(fields) <> 8 THEN 'field_count'
           WHEN {_f(1)} = '' THEN 'missing_key'
           WHEN NOT ({_int_ok(_f(6))} AND {_int_ok(_f(7))}) THEN 'bad_integer'
           WHEN NOT {_date_ok(_f(8))} THEN 'bad_date' END
    ELSE 'unknown_kind' END AS reason0,
    blank OR (kind = 'loans' AND fields = {_names(_LOAN_NAMES)})
          OR (kind = 'monthly_spend' AND fields = {_names(_SPEND_NAMES)}) AS skipped
  FROM f),
judged AS (
  SELECT *, CASE WHEN skipped THEN 'skipped' WHEN reason0 IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
         CASE WHEN NOT skipped THEN reason0 END AS reason
  FROM j),
dl AS (
  SELECT {_f(1)} AS customer_id, {_f(2)} AS first_name, {_f(3)} AS last_name, {_f(4)} AS loan_id,
         {_f(5)} AS loan_category, CAST({_f(6)} AS INT) AS nr_of_months, CAST({_f(7)} AS INT) AS due_amount_in_usd,
         strptime({_f(8)}, '%d-%m-%Y')::DATE AS due_date, strptime({_f(9)}, '%d-%m-%Y')::DATE AS payment_date,
         CAST({_f(10)} AS INT) AS payment_amount_in_usd, file_name, line_no, landed_at
  FROM judged WHERE kind = 'loans' AND status = 'accepted'),
ds AS (
  SELECT {_f(1)} AS customer_id, {_f(2)} AS first_name, {_f(3)} AS last_name, {_f(4)} AS spend_rate,
         {_f(5)} AS available_money_rate, CAST({_f(6)} AS INT) AS spend_money_in_usd,
         CAST({_f(7)} AS INT) AS available_money_in_usd, strptime({_f(8)}, '%d-%m-%Y')::DATE AS month,
         file_name, line_no, landed_at
  FROM judged WHERE kind = 'monthly_spend' AND status = 'accepted')"""
