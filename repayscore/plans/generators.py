"""Generator jobs seeded from the stored borrowers, calendar and loan terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.operators import generate, rules
from repayscore.operators.current import scorable_installments
from repayscore.session import materialize, run_dir
from repayscore.sources import tables
from repayscore.sources.report_files import write_report

DEFAULT_SEED = 42


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.month_calendar(spark, data_dir)


def _calendar_length(spark: SparkSession, data_dir: str) -> int:
    """Number of calendar months (a parameter of the draws, so it is read once)."""
    return _calendar(spark, data_dir).count()


def generate_loan_terms(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    b = tables.read_table(spark, data_dir, "borrowers")
    return generate.generate_loan_terms(b, _calendar_length(spark, data_dir), seed)


def generate_installments(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Installments drawn for the stored loan terms, with the stored borrowers' names."""
    terms = tables.loan_terms(spark, data_dir)
    return generate.generate_installments(terms, tables.read_table(spark, data_dir, "borrowers"), seed)


def generate_spend_profiles(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return generate.generate_spend_profiles(tables.read_table(spark, data_dir, "borrowers"), seed)


def generate_monthly_spend(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    b = tables.read_table(spark, data_dir, "borrowers")
    profiles = generate.generate_spend_profiles(b, seed)
    return generate.generate_monthly_spend(profiles, b, _calendar(spark, data_dir), seed)


def generated_loans_end_to_end(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Terms drawn for the stored borrowers, expanded to installments over the calendar."""
    b = tables.read_table(spark, data_dir, "borrowers")
    cal = _calendar(spark, data_dir)
    first = cal.agg(F.min("month")).collect()[0][0]
    terms = generate.with_start_month(generate.generate_loan_terms(b, cal.count(), seed), first)
    return generate.generate_installments(terms, b, seed)


def simulate_and_score(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Generate loans and monthly spend for the stored borrowers, then score every borrower.

    ``out_dir`` gets the generated tables and the text report of penalised
    borrowers; the scores come from the written tables.
    """
    out = out_dir or run_dir(spark, "simulate_and_score")
    generated_loans_end_to_end(spark, data_dir, seed).write.mode("overwrite").parquet(f"{out}/loans")
    generate_monthly_spend(spark, data_dir, seed).write.mode("overwrite").parquet(f"{out}/monthly_spend")
    rows = scorable_installments(spark.read.parquet(f"{out}/loans"))
    avail = rules.month_available_money(spark.read.parquet(f"{out}/monthly_spend"))
    card = materialize(rules.scorecard(rows, avail, rules.CODED))
    write_report(rules.penalty_report(card), f"{out}/report")
    counts = rows.groupBy("customer_id").agg(F.count("*").alias("installments"), F.count_if(F.col("paid") == 0).alias("missed"))
    return counts.join(card, "customer_id").select("customer_id", "installments", "missed", *rules.RULE_COLUMNS, "total_points")
