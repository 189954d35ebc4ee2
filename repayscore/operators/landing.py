"""Delivered CSV files, stored one row per physical line, parsed with Spark.

A delivery is a CSV file whose first line is a header of names joined by
``", "`` and whose data lines are joined by ``","`` without quoting, in the
source column order. Every line is judged on its own:

* a trailing carriage return is dropped;
* lines that are empty or white space, and lines whose trimmed fields equal
  the header names (a header repeated inside a file), are skipped;
* a data line is split on ``,`` and each field is trimmed of spaces and tabs;
* it is accepted when it has the right number of fields, a non-empty
  customer id (and loan id for loans), integers where integers belong and
  day-first calendar dates where dates belong; otherwise it is rejected with
  the first failing check: ``field_count``, ``missing_key``, ``bad_integer``,
  ``bad_date``.

All of this is column expressions over the line table, so it runs in one map
stage with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repayscore import schemas
from repayscore.functions import is_blank, parse_int_text, try_parse_day_first
from repayscore.functions.text import WHITESPACE

LOANS_PREFIX = "landing/loans/"
SPEND_PREFIX = "landing/monthly_spend/"

_LAYOUTS = {
    "loans": (schemas.LOAN_COLUMNS, schemas.LOAN_INT_COLUMNS, schemas.LOAN_DATE_COLUMNS, ("customer_id", "loan_id")),
    "monthly_spend": (schemas.SPEND_COLUMNS, schemas.SPEND_INT_COLUMNS, ("month",), ("customer_id",)),
}


def file_kind(file_name: Column) -> Column:
    return F.when(file_name.startswith(LOANS_PREFIX), F.lit("loans")).when(
        file_name.startswith(SPEND_PREFIX), F.lit("monthly_spend")
    )


def split_fields(text: Column) -> Column:
    """Split an unquoted CSV line on commas and trim each field."""
    return F.transform(F.split(text, ",", -1), lambda x: F.btrim(x, F.lit(WHITESPACE)))


def _line_checks(kind: str, fields: Column, allow_empty: bool) -> tuple[Column, Column]:
    """(is_header, reason) for lines of one kind; reason is null when accepted."""
    names, ints, dates, keys = _LAYOUTS[kind]
    at = {n: F.try_element_at(fields, F.lit(i + 1)) for i, n in enumerate(names)}
    is_header = fields == F.array(*[F.lit(n) for n in names])

    def empty(c: Column) -> Column:
        return c == F.lit("")

    def int_ok(c: Column) -> Column:
        ok = parse_int_text(c).isNotNull()
        return (ok | empty(c)) if allow_empty else ok

    def date_ok(c: Column) -> Column:
        ok = try_parse_day_first(c).isNotNull()
        return (ok | empty(c)) if allow_empty else ok

    int_all = None
    for n in ints:
        int_all = int_ok(at[n]) if int_all is None else int_all & int_ok(at[n])
    date_all = None
    for n in dates:
        date_all = date_ok(at[n]) if date_all is None else date_all & date_ok(at[n])
    key_missing = None
    for n in keys:
        key_missing = empty(at[n]) if key_missing is None else key_missing | empty(at[n])
    reason = (
        F.when(F.size(fields) != len(names), F.lit("field_count"))
        .when(F.lit(False) if allow_empty else key_missing, F.lit("missing_key"))
        .when(~int_all, F.lit("bad_integer"))
        .when(~date_all, F.lit("bad_date"))
    )
    return is_header, reason


def judge_lines(lines: DataFrame, allow_empty: bool = False, kind: str | None = None) -> DataFrame:
    """Every delivered line with its kind, status and, if rejected, reason.

    ``status`` is ``skipped`` (blank or header), ``accepted`` or ``rejected``.
    ``fields`` holds the trimmed fields. With ``allow_empty``, an empty
    integer or date field is accepted as null and an empty id as it is (used
    to read back exports).
    ``kind`` fixes the layout instead of taking it from the file name.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    out = lines.select(
        "file_name",
        "line_no",
        "line",
        "landed_at",
        (F.lit(kind) if kind else file_kind(F.col("file_name"))).alias("kind"),
        is_blank(text).alias("blank"),
        split_fields(text).alias("fields"),
    )
    loan_header, loan_reason = _line_checks("loans", F.col("fields"), allow_empty)
    spend_header, spend_reason = _line_checks("monthly_spend", F.col("fields"), allow_empty)
    is_loans = F.col("kind") == "loans"
    is_spend = F.col("kind") == "monthly_spend"
    header = F.when(is_loans, loan_header).when(is_spend, spend_header).otherwise(F.lit(False))
    reason = F.when(is_loans, loan_reason).when(is_spend, spend_reason).otherwise(F.lit("unknown_kind"))
    skipped = F.col("blank") | header
    return out.select(
        "file_name",
        "line_no",
        "line",
        "landed_at",
        "kind",
        "fields",
        F.when(skipped, F.lit("skipped")).when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias(
            "status"
        ),
        F.when(~skipped, reason).alias("reason"),
    )


def _typed(judged: DataFrame, kind: str) -> DataFrame:
    names, ints, dates, _ = _LAYOUTS[kind]
    rows = judged.where((F.col("kind") == kind) & (F.col("status") == "accepted"))
    cols = []
    for i, n in enumerate(names):
        v = F.try_element_at(F.col("fields"), F.lit(i + 1))
        if n in ints:
            v = parse_int_text(F.when(v != "", v))
        elif n in dates:
            v = try_parse_day_first(F.when(v != "", v))
        cols.append(v.alias(n))
    return rows.select(*cols, "file_name", "line_no", "landed_at")


def accepted_loans(judged: DataFrame) -> DataFrame:
    """Accepted loan lines as typed installment rows, plus file, line and arrival."""
    return _typed(judged, "loans")


def accepted_spend(judged: DataFrame) -> DataFrame:
    """Accepted spend lines as typed spend rows, plus file, line and arrival."""
    return _typed(judged, "monthly_spend")


def quarantine(judged: DataFrame) -> DataFrame:
    """Rejected lines with the first reason each fails."""
    return judged.where(F.col("status") == "rejected").select("file_name", "line_no", "kind", "reason", "line")


def scan_by_header(lines: DataFrame) -> DataFrame:
    """Loan files read by header names instead of positions.

    Each file's first line names its columns (names trimmed). Files whose
    header lacks one of the ten source names are rejected whole. Values stay
    trimmed text. The per-file header table has one row per file and is
    joined back to the lines by file name.
    """
    loans = lines.where(F.col("file_name").startswith(LOANS_PREFIX))
    text = F.regexp_replace(F.col("line"), "\r$", "")
    loans = loans.select("file_name", "line_no", text.alias("text"))
    headers = loans.groupBy("file_name").agg(F.min_by(split_fields(F.col("text")), F.col("line_no")).alias("header"))
    pos = {n: F.array_position(F.col("header"), n).cast("int") for n in schemas.LOAN_COLUMNS}
    complete = None
    for n in schemas.LOAN_COLUMNS:
        complete = (pos[n] > 0) if complete is None else complete & (pos[n] > 0)
    headers = headers.where(complete).select("file_name", "header", *[pos[n].alias(f"p_{n}") for n in schemas.LOAN_COLUMNS])
    j = loans.join(headers, "file_name").withColumn("fields", split_fields(F.col("text")))
    at = {n: F.try_element_at(F.col("fields"), F.col(f"p_{n}")) for n in schemas.LOAN_COLUMNS}
    ok = (
        ~is_blank(F.col("text"))
        & (F.col("fields") != F.col("header"))
        & (F.size("fields") == F.size("header"))
        & (at["customer_id"] != "")
        & (at["loan_id"] != "")
    )
    for n in schemas.LOAN_INT_COLUMNS:
        ok = ok & parse_int_text(at[n]).isNotNull()
    for n in schemas.LOAN_DATE_COLUMNS:
        ok = ok & try_parse_day_first(at[n]).isNotNull()
    return j.where(ok).select(
        "file_name",
        "line_no",
        *[at[n].alias(n) for n in ("customer_id", "loan_id", "due_date", "payment_amount_in_usd")],
    )
