"""Table layouts of the repayment data, in source column order.

Every reader binds columns by position to these schemas, so a file whose
header names drift still lands in the right columns, and every writer emits
exactly these columns in this order.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# Loan categories and spend tiers allowed by the source's record schemas.
LOAN_CATEGORIES = ("Personal", "Auto", "Student")
TIERS = ("Low", "Medium", "High")

# Amount range of each spend tier, in whole US dollars (inclusive bounds).
TIER_BOUNDS = {"Low": (10, 500), "Medium": (501, 2000), "High": (2001, 10000)}

# Largest instalment a loan of each category may carry; the smallest is 100.
CATEGORY_MAX_DUE = {"Personal": 200, "Auto": 300, "Student": 400}

# Source column order of a delivered loan (installment) line.
LOAN_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "loan_id",
    "loan_category",
    "nr_of_months",
    "due_amount_in_usd",
    "due_date",
    "payment_date",
    "payment_amount_in_usd",
)

# Source column order of a delivered monthly spend line.
SPEND_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "spend_rate",
    "available_money_rate",
    "spend_money_in_usd",
    "available_money_in_usd",
    "month",
)

LOAN_INT_COLUMNS = ("nr_of_months", "due_amount_in_usd", "payment_amount_in_usd")
LOAN_DATE_COLUMNS = ("due_date", "payment_date")
SPEND_INT_COLUMNS = ("spend_money_in_usd", "available_money_in_usd")


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


S, I, D, TS = T.StringType(), T.IntegerType(), T.DateType(), T.TimestampType()

# Stored tables: dates are day-first text exactly as delivered.
RAW_INSTALLMENTS = _struct(
    [(c, I if c in LOAN_INT_COLUMNS else S) for c in LOAN_COLUMNS] + [("received_at", TS)]
)
RAW_MONTHLY_SPEND = _struct([(c, I if c in SPEND_INT_COLUMNS else S) for c in SPEND_COLUMNS])
BORROWERS = _struct([("customer_id", S), ("first_name", S), ("last_name", S)])
MONTH_CALENDAR = _struct([("month_start", S)])
LOAN_TERMS = _struct(
    [
        ("loan_id", S),
        ("customer_id", S),
        ("loan_category", S),
        ("start_month", S),
        ("nr_of_months", I),
        ("due_amount_in_usd", I),
        ("due_day", I),
        ("min_payment_amount_in_usd", I),
        ("max_payment_amount_in_usd", I),
    ]
)
LANDING_LINES = _struct([("file_name", S), ("line_no", I), ("line", S), ("landed_at", TS)])

# Typed forms: text trimmed, dates parsed.
LOANS = _struct(
    [(c, I if c in LOAN_INT_COLUMNS else D if c in LOAN_DATE_COLUMNS else S) for c in LOAN_COLUMNS]
)
MONTHLY_SPEND = _struct(
    [(c, I if c in SPEND_INT_COLUMNS else D if c == "month" else S) for c in SPEND_COLUMNS]
)

RAW_SPEND_STATEMENTS = T.StructType([*RAW_MONTHLY_SPEND.fields, T.StructField("received_at", TS)])

RAW_SCHEMAS = {
    "spend_statements": RAW_SPEND_STATEMENTS,
    "installments": RAW_INSTALLMENTS,
    "monthly_spend": RAW_MONTHLY_SPEND,
    "borrowers": BORROWERS,
    "month_calendar": MONTH_CALENDAR,
    "loan_terms": LOAN_TERMS,
    "landing_lines": LANDING_LINES,
}

# Result layouts.
REPORT = _struct([("customer_id", S), ("cause_points", S), ("total_points", T.LongType())])
SCORECARD = _struct(
    [("customer_id", S)]
    + [(c, T.LongType()) for c in ("debtor", "skipper", "late_payment", "not_full_paid", "total_points")]
)
REPORT_HEADER = "customer_id, cause-points, total points"


def _avro_enum(name: str, symbols: tuple[str, ...]) -> dict:
    return {"type": "enum", "name": name, "symbols": list(symbols)}


# Avro record of one installment: dates as day-first text, the category an
# enum, and the payment amount that scoring needs (the source's loan record
# lacks it, so files written without it can be read but not scored).
LOAN_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Loan",
        "fields": [
            {"name": "customer_id", "type": "string"},
            {"name": "first_name", "type": "string"},
            {"name": "last_name", "type": "string"},
            {"name": "loan_id", "type": "string"},
            {"name": "loan_category", "type": _avro_enum("category", LOAN_CATEGORIES)},
            {"name": "nr_of_months", "type": "int"},
            {"name": "due_amount_in_usd", "type": "int"},
            {"name": "due_date", "type": "string"},
            {"name": "payment_date", "type": ["null", "string"], "default": None},
            {"name": "payment_amount_in_usd", "type": ["null", "int"], "default": None},
        ],
    }
)

# Avro record of one month of spend, with both tiers as enums.
SPEND_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Customer",
        "fields": [
            {"name": "customer_id", "type": "string"},
            {"name": "first_name", "type": "string"},
            {"name": "last_name", "type": "string"},
            {"name": "spend_rate", "type": _avro_enum("rate1", TIERS)},
            {"name": "available_money_rate", "type": _avro_enum("rate2", TIERS)},
            {"name": "spend_money_in_usd", "type": "int"},
            {"name": "available_money_in_usd", "type": "int"},
            {"name": "month", "type": "string"},
        ],
    }
)
