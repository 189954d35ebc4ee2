"""Export jobs: write tables in the source's file layouts and read them back."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore import schemas
from repayscore.functions import strip_ws
from repayscore.functions.keys import keyed_id
from repayscore.operators import rules
from repayscore.operators.current import scorable_installments
from repayscore.plans import inputs
from repayscore.plans.scoring import PENALTY_REPORT_SQL
from repayscore.plans.sql_common import CURRENT_CTE, WS, with_ctes
from repayscore.session import materialize, run_dir
from repayscore.sources import avro_files, csv_files, tables, text_files
from repayscore.sources.report_files import read_report, write_report


def _list_withheld(withheld: DataFrame, path: str, table: str, reason: str = "comma or line break") -> None:
    """List rows that a file layout cannot hold, as Parquet beside the files."""
    rows = withheld.select(F.lit(table).alias("table"), F.lit(reason).alias("reason"), F.to_json(F.struct("*")).alias("row"))
    rows.write.mode("overwrite").parquet(f"{path}-withheld/{table}")


def _count_withheld(spark: SparkSession, counts: dict[str, int], path: str) -> None:
    spark.createDataFrame(list(counts.items()), "reason string, rows long").write.mode("append").parquet(f"{path}-withheld")


def export_loans_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the current installments as source-layout CSV; return them read back.

    Rows that the layout cannot hold are listed in ``<out_path>-withheld``.
    """
    path = out_path or run_dir(spark, "export_loans_csv")
    loans = inputs.current(spark, data_dir).select(*schemas.LOAN_COLUMNS)
    _list_withheld(csv_files.write_loans_csv(loans, path), path, "installments")
    return csv_files.read_loans_csv(spark, path)


def export_spend_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every monthly spend row as source-layout CSV; return them read back.

    Rows that the layout cannot hold are listed in ``<out_path>-withheld``.
    """
    path = out_path or run_dir(spark, "export_spend_csv")
    _list_withheld(csv_files.write_spend_csv(inputs.spend(spark, data_dir), path), path, "monthly_spend")
    return csv_files.read_spend_csv(spark, path)


def score_source_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both tables as the source's CSV files and score borrowers from the files alone.

    ``out_dir`` gets the files, the list of withheld rows, and the text report.
    """
    out = out_dir or run_dir(spark, "score_source_csv")
    export_loans_csv(spark, data_dir, f"{out}/loans")
    export_spend_csv(spark, data_dir, f"{out}/monthly_spend")
    return score_csv_files(spark, f"{out}/loans", f"{out}/monthly_spend", f"{out}/report")


def score_csv_files(spark: SparkSession, loans_path: str, spend_path: str, report_path: str) -> DataFrame:
    """The penalty report from loan and spend CSV files in the source layout.

    Each loan and due date must be there once. Loan files without a payment
    amount cannot be scored and fail the job.
    """
    loans = scorable_installments(csv_files.read_loans_csv(spark, loans_path))
    avail = rules.month_available_money(csv_files.read_spend_csv(spark, spend_path))
    write_report(rules.penalty_report(rules.scorecard(loans, avail, rules.CODED)), report_path)
    return read_report(spark, report_path)


def score_source_avro(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both tables as Avro records and score borrowers from the files alone.

    ``out_dir`` gets the files, the text report, and under ``withheld`` how many
    rows the record schemas could not hold, by table and reason. A rerun replaces all of it.
    """
    out = out_dir or run_dir(spark, "score_source_avro")
    loans = inputs.current(spark, data_dir).select(*schemas.LOAN_COLUMNS)
    withheld = {
        "installments": avro_files.write_loans_avro(loans, f"{out}/loans", "overwrite"),
        "monthly_spend": avro_files.write_spend_avro(inputs.spend(spark, data_dir), f"{out}/monthly_spend", "overwrite"),
    }
    rows = [(table, reason, n) for table, counts in withheld.items() for reason, n in counts.items()]
    spark.createDataFrame(rows, "table string, reason string, rows long").write.mode("overwrite").parquet(f"{out}/withheld")
    return score_avro_files(spark, f"{out}/loans", f"{out}/monthly_spend", f"{out}/report")


def score_avro_files(spark: SparkSession, loans_path: str, spend_path: str, report_path: str) -> DataFrame:
    """The penalty report from loan and spend Avro files.

    Each loan and due date must be there once. Loan records without the
    payment amount are refused before anything is written.
    """
    loans = avro_files.require_scorable(avro_files.read_avro(spark, loans_path))
    loans = tables.typed_installments(loans, list(schemas.LOAN_COLUMNS))
    avail = rules.month_available_money(tables.typed_monthly_spend(avro_files.read_avro(spark, spend_path)))
    report = materialize(rules.penalty_report(rules.scorecard(scorable_installments(loans), avail, rules.CODED)))
    write_report(report, report_path)
    return report


def shareable_history(spark: SparkSession, data_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Copy installments and monthly spend without names and with new ids; return the installments copy.

    Scores over the copies in ``out_dir`` equal those over the tables. The same
    ``secret`` gives the same new ids in every copy; without one, a new secret
    is drawn that nobody knows. Missing ids stay missing.
    """
    out, secret = out_dir or run_dir(spark, "shareable_history"), secret or secrets.token_hex(32)
    for name, ids in (("installments", ("customer_id", "loan_id")), ("monthly_spend", ("customer_id",))):
        hidden = {c: keyed_id(strip_ws(c), secret) for c in ids} | {c: F.lit("") for c in ("first_name", "last_name")}
        tables.read_table(spark, data_dir, name).withColumns(hidden).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return tables.read_installments(spark, out)


def _write_dimensions(spark: SparkSession, data_dir: str, out: str) -> None:
    withheld = text_files.write_borrower_lines(tables.read_table(spark, data_dir, "borrowers"), f"{out}/borrowers")
    _list_withheld(withheld, out, "borrowers")
    text_files.write_calendar_lines(tables.month_calendar(spark, data_dir), f"{out}/calendar")


def export_dimension_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write borrowers and calendar as header-less text; return the written lines."""
    out = out_dir or run_dir(spark, "export_dimension_text")
    _write_dimensions(spark, data_dir, out)
    b = spark.read.text(f"{out}/borrowers").select(F.lit("borrowers").alias("kind"), F.col("value").alias("line"))
    c = spark.read.text(f"{out}/calendar").select(F.lit("calendar").alias("kind"), F.col("value").alias("line"))
    return b.unionByName(c)


def scan_dimension_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the borrower and calendar text files and read them back as typed columns."""
    out = out_dir or run_dir(spark, "scan_dimension_text")
    _write_dimensions(spark, data_dir, out)
    b = text_files.read_borrower_lines(spark, f"{out}/borrowers").withColumn("kind", F.lit("borrowers"))
    c = text_files.read_calendar_lines(spark, f"{out}/calendar").withColumn("kind", F.lit("calendar"))
    return b.unionByName(c, allowMissingColumns=True).select("kind", *text_files.BORROWER, "month")


def avro_round_trip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write current installments as Avro (enum category) and read them back.

    ``<out_path>-withheld`` counts the rows whose category the schema lacks.
    """
    path = out_path or run_dir(spark, "avro_round_trip")
    counts = avro_files.write_loans_avro(inputs.current(spark, data_dir).select(*schemas.LOAN_COLUMNS), path)
    _count_withheld(spark, counts, path)
    back = avro_files.read_avro(spark, path)
    return back.select("customer_id", "loan_id", "loan_category", "due_date", "payment_date", "payment_amount_in_usd")


def spend_avro_round_trip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write monthly spend as Avro (enum tiers) and read it back.

    ``<out_path>-withheld`` counts the rows that the schema cannot hold, by reason.
    """
    path = out_path or run_dir(spark, "spend_avro_round_trip")
    _count_withheld(spark, avro_files.write_spend_avro(inputs.spend(spark, data_dir), path), path)
    return avro_files.read_avro(spark, path)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

EXPORT_LOANS_CSV_SQL = with_ctes(CURRENT_CTE) + """
SELECT customer_id, first_name, last_name, loan_id, loan_category, nr_of_months, due_amount_in_usd, due_date,
       payment_date, payment_amount_in_usd FROM cur"""
AVRO_ROUND_TRIP_SQL = with_ctes(CURRENT_CTE) + """
SELECT customer_id, loan_id, loan_category, strftime(due_date, '%d-%m-%Y') AS due_date,
       strftime(payment_date, '%d-%m-%Y') AS payment_date, payment_amount_in_usd
FROM cur WHERE loan_category IN ('Personal', 'Auto', 'Student')"""
EXPORT_DIMENSION_TEXT_SQL = f"""
SELECT 'borrowers' AS kind, concat_ws(', ', trim(customer_id, {WS}), trim(first_name, {WS}), trim(last_name, {WS})) AS line
FROM borrowers
UNION ALL
SELECT 'calendar', strftime(strptime(trim(month_start, {WS}), '%d-%m-%Y'), '%d-%m-%Y') FROM month_calendar"""
SCORE_SOURCE_CSV_SQL = PENALTY_REPORT_SQL
# Only rows that the record schemas can hold are scored.
SCORE_SOURCE_AVRO_SQL = PENALTY_REPORT_SQL.replace(
    "WHERE payment_amount_in_usd IS NOT NULL",
    "WHERE payment_amount_in_usd IS NOT NULL AND loan_category IN ('Personal', 'Auto', 'Student')",
).replace(
    "  FROM monthly_spend)",
    f"""  FROM monthly_spend
  WHERE COLUMNS(*) IS NOT NULL
    AND trim(spend_rate, {WS}) IN ('Low', 'Medium', 'High') AND trim(available_money_rate, {WS}) IN ('Low', 'Medium', 'High'))""",
)
_SPEND_ROWS = f"""
SELECT trim(customer_id, {WS}) AS customer_id, trim(first_name, {WS}) AS first_name, trim(last_name, {WS}) AS last_name,
       trim(spend_rate, {WS}) AS spend_rate, trim(available_money_rate, {WS}) AS available_money_rate,
       spend_money_in_usd, available_money_in_usd, strptime(trim(month, {WS}), '%d-%m-%Y')::DATE AS month
FROM monthly_spend"""
EXPORT_SPEND_CSV_SQL = _SPEND_ROWS
SPEND_AVRO_ROUND_TRIP_SQL = f"""
SELECT * REPLACE (strftime(month, '%d-%m-%Y') AS month) FROM ({_SPEND_ROWS})
WHERE spend_rate IN ('Low', 'Medium', 'High') AND available_money_rate IN ('Low', 'Medium', 'High')
  AND customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
  AND spend_money_in_usd IS NOT NULL AND available_money_in_usd IS NOT NULL AND month IS NOT NULL"""
SCAN_DIMENSION_TEXT_SQL = f"""
SELECT 'borrowers' AS kind, trim(customer_id, {WS}) AS customer_id, trim(first_name, {WS}) AS first_name,
       trim(last_name, {WS}) AS last_name, NULL::DATE AS month FROM borrowers
UNION ALL
SELECT 'calendar', NULL, NULL, NULL, strptime(trim(month_start, {WS}), '%d-%m-%Y')::DATE FROM month_calendar"""
