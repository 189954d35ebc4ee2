"""Seeded synthetic tables of any size, generated by Spark.

Every draw hashes (seed, row key, draw name) instead of using ``rand``, so a
seed gives the same rows whatever the number or order of partitions. Rows
are produced by ``range`` and ``explode``; the only shuffle is the window
that carries spend tiers forward, partitioned by borrower over one row per
calendar month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayscore import schemas
from repayscore.functions.draws import bernoulli, hex_id, uniform_choice, uniform_int

MIN_LOAN_MONTHS = 6
MAX_LOAN_MONTHS = 50
MIN_DUE = 100
MISSED_PAYMENT_P = 0.01
SPEND_REDRAW_P = 0.3
FUNDS_REDRAW_P = 0.1
MAX_PAYMENT_DAY = 28
DUE_DAYS = (22, 26)

# Name parts for generated borrowers: a made-up syllable list, combined two at
# a time, so names need no lookup library.
_SYLLABLES = ("Ka", "Bi", "Lo", "Ma", "Ri", "Te", "No", "Sa", "Du", "Ve", "Po", "Li")


def month_calendar(spark: SparkSession, years: int, end_year: int) -> DataFrame:
    """``12 * years`` month starts, January of the first year to December of ``end_year``."""
    if years < 1:
        raise ValueError("years must be at least 1")
    first = dt.date(end_year - years + 1, 1, 1)
    return spark.range(12 * years).select(F.add_months(F.lit(first), F.col("id").cast("int")).alias("month"))


def _isbn10_check(digits: Column) -> Column:
    """ISBN-10 check character of a nine-digit string: ``X`` stands for 10."""
    total = sum((F.substring(digits, i, 1).cast("int") * i) for i in range(1, 10))
    r = F.pmod(total, F.lit(11))
    return F.when(r == 10, F.lit("X")).otherwise(r.cast("string"))


def generate_customers(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """n borrowers with unique ten-character ids (nine digits and an ISBN-10
    check character) and two generated names.

    Ids are unique by construction: the row number times a constant coprime
    to 10^9, modulo 10^9, is a permutation of 0..10^9-1.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    mult = 387_420_489  # 3^18, coprime to 10^9
    offset = seed % 1_000_000_000
    body = F.lpad(F.pmod(F.col("id") * F.lit(mult) + F.lit(offset), F.lit(1_000_000_000)).cast("string"), 9, "0")
    key = [F.col("id")]

    def name(tag: str) -> Column:
        return F.concat(F.lit(" "), uniform_choice(seed, tag + "1", key, _SYLLABLES), F.lower(uniform_choice(seed, tag + "2", key, _SYLLABLES)))

    return spark.range(n).select(
        F.concat(body, _isbn10_check(body)).alias("customer_id"), name("first").alias("first_name"), name("last").alias("last_name")
    )


def generate_loan_terms(borrowers: DataFrame, months: int, seed: int = 42) -> DataFrame:
    """One loan per borrower, drawn uniformly: category, length in
    6..min(50, months), a start index that keeps the loan inside the calendar,
    an instalment in 100..cap(category) and a due day in 22..26."""
    if months < MIN_LOAN_MONTHS:
        raise ValueError(f"the calendar needs at least {MIN_LOAN_MONTHS} months")
    key = [F.col("customer_id")]
    cat = uniform_choice(seed, "category", key, schemas.LOAN_CATEGORIES)
    n = uniform_int(seed, "length", key, MIN_LOAN_MONTHS, min(MAX_LOAN_MONTHS, months))
    caps = F.create_map(*[x for c, m in schemas.CATEGORY_MAX_DUE.items() for x in (F.lit(c), F.lit(m))])
    t = borrowers.select("customer_id", cat.alias("loan_category"), n.alias("nr_of_months"))
    t = t.select(
        hex_id(seed, "loan", key).alias("loan_id"),
        "customer_id",
        "loan_category",
        uniform_int(seed, "start", key, 0, F.lit(months) - F.col("nr_of_months")).alias("start_index"),
        "nr_of_months",
        uniform_int(seed, "due", key, MIN_DUE, F.element_at(caps, F.col("loan_category"))).alias("due_amount_in_usd"),
        uniform_int(seed, "due_day", key, *DUE_DAYS).alias("due_day"),
    )
    due = F.col("due_amount_in_usd")
    return t.select(
        "*",
        F.floor(due * 9 / 10).cast("int").alias("min_payment_amount_in_usd"),
        F.floor(due * 11 / 10).cast("int").alias("max_payment_amount_in_usd"),
    )


def with_start_month(terms: DataFrame, first_month: dt.date) -> DataFrame:
    """Turn a calendar index into the loan's first due month."""
    return terms.withColumn("start_month", F.add_months(F.lit(first_month), F.col("start_index")))


def generate_installments(terms: DataFrame, borrowers: DataFrame, seed: int = 42) -> DataFrame:
    """Each loan expanded to its monthly installments with drawn payments.

    ``terms`` needs start_month as a date. The payment day is uniform in
    1..28 of the due month; the amount is 0 with probability 0.01, else
    uniform between the loan's minimum and maximum payment.
    """
    named = terms.join(borrowers.select("customer_id", "first_name", "last_name"), "customer_id")
    n = F.col("nr_of_months")
    idx = F.when(n >= 1, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    e = named.select("*", F.explode(idx).alias("i"))
    m = F.add_months("start_month", F.col("i"))
    key = [F.col("loan_id"), F.col("i")]
    paid = F.when(bernoulli(seed, "missed", key, MISSED_PAYMENT_P), F.lit(0)).otherwise(
        uniform_int(seed, "amount", key, F.col("min_payment_amount_in_usd"), F.col("max_payment_amount_in_usd"))
    )
    return e.select(
        "customer_id",
        "first_name",
        "last_name",
        "loan_id",
        "loan_category",
        F.col("nr_of_months").cast("int"),
        F.col("due_amount_in_usd").cast("int"),
        F.make_date(F.year(m), F.month(m), F.col("due_day")).alias("due_date"),
        F.make_date(F.year(m), F.month(m), uniform_int(seed, "pay_day", key, 1, MAX_PAYMENT_DAY)).alias("payment_date"),
        paid.cast("int").alias("payment_amount_in_usd"),
    )


def generate_spend_profiles(borrowers: DataFrame, seed: int = 42) -> DataFrame:
    """Starting spend tier and funds tier, drawn independently and uniformly."""
    key = [F.col("customer_id")]
    return borrowers.select(
        "customer_id",
        uniform_choice(seed, "spend_rate", key, schemas.TIERS).alias("spend_rate"),
        uniform_choice(seed, "available_money_rate", key, schemas.TIERS).alias("available_money_rate"),
    )


def _tier_amount(seed: int, tag: str, key: list[Column], tier: Column) -> Column:
    expr = None
    for t, (lo, hi) in schemas.TIER_BOUNDS.items():
        v = uniform_int(seed, tag, key, lo, hi)
        expr = F.when(tier == t, v) if expr is None else expr.when(tier == t, v)
    return expr


def generate_monthly_spend(
    profiles: DataFrame, borrowers: DataFrame, months: DataFrame, seed: int = 42
) -> DataFrame:
    """One row per borrower and calendar month with tiers that persist until redrawn.

    Each month (the first included) redraws the spend tier with probability
    0.3 and the funds tier with 0.1, uniformly among the three tiers; a month
    without a redraw keeps the tier in force. ``months`` has one date column
    ``month``; it is folded into one sorted array (a calendar is small) and
    exploded per borrower.
    """
    cal = months.agg(F.sort_array(F.collect_set("month"))).scalar()
    base = profiles.join(borrowers.select("customer_id", "first_name", "last_name"), "customer_id")
    grid = base.select("*", F.explode(cal).alias("month"))
    key = [F.col("customer_id"), F.col("month")]
    spend_redraw = F.when(
        bernoulli(seed, "spend_redraw", key, SPEND_REDRAW_P), uniform_choice(seed, "spend_tier", key, schemas.TIERS)
    )
    funds_redraw = F.when(
        bernoulli(seed, "funds_redraw", key, FUNDS_REDRAW_P), uniform_choice(seed, "funds_tier", key, schemas.TIERS)
    )
    grid = grid.select("*", spend_redraw.alias("sr"), funds_redraw.alias("fr"))
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.select(
        "customer_id",
        "first_name",
        "last_name",
        "month",
        F.coalesce(F.last("sr", ignorenulls=True).over(w), F.col("spend_rate")).alias("spend_rate"),
        F.coalesce(F.last("fr", ignorenulls=True).over(w), F.col("available_money_rate")).alias("available_money_rate"),
    )
    return grid.select(
        "customer_id",
        "first_name",
        "last_name",
        "spend_rate",
        "available_money_rate",
        _tier_amount(seed, "spend", key, F.col("spend_rate")).cast("int").alias("spend_money_in_usd"),
        _tier_amount(seed, "available", key, F.col("available_money_rate")).cast("int").alias("available_money_in_usd"),
        "month",
    )
