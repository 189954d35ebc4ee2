"""Data-quality checks: domain rules, referential checks, restatements, profiles.

Checks emit one row per failed check, so a row failing two rules appears
twice with different reasons; rows that pass everything are absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repayscore import schemas
from repayscore.functions import strip_ws, try_parse_day_first
from repayscore.operators.analytics import month_index


def _failures(df: DataFrame, keep: list[str], checks: list[tuple[str, Column]]) -> DataFrame:
    """Explode the names of the checks each row fails."""
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return df.select(*keep, F.explode(reasons).alias("reason"))


def validate_installments(raw: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored installment rows (untrimmed, repeats included) that break a domain rule."""
    known = terms.select(F.col("loan_id").alias("known_loan")).distinct()
    rows = raw.join(known, raw["loan_id"] == known["known_loan"], "left")
    due, paid = F.col("due_amount_in_usd"), F.col("payment_amount_in_usd")
    lo, hi = F.floor(due * 9 / 10), F.floor(due * 11 / 10)
    pay_date = F.col("payment_date")
    checks = [
        ("category", ~F.coalesce(F.col("loan_category").isin(*schemas.LOAN_CATEGORIES), F.lit(False))),
        ("id_space", F.col("customer_id") != strip_ws("customer_id")),
        ("null_payment", paid.isNull()),
        ("amount_band", (paid != 0) & ((paid < lo) | (paid > hi))),
        ("unknown_loan", F.col("known_loan").isNull()),
        (
            "bad_date",
            try_parse_day_first("due_date").isNull()
            | (pay_date.isNotNull() & try_parse_day_first(pay_date).isNull()),
        ),
    ]
    checks = [(n, F.coalesce(c, F.lit(False))) for n, c in checks]
    return _failures(rows, ["loan_id", "due_date", "received_at"], checks)


def validate_monthly_spend(raw: DataFrame) -> DataFrame:
    """Stored spend rows (repeats included) that break a domain rule.

    ``restated`` marks rows whose borrower-month holds another, different row.
    The distinct variants of each key are counted by an aggregate (copies
    fold map-side) and joined back, so a heavily repeated key is never
    gathered into one window partition.
    """
    month = try_parse_day_first("month")
    whole = F.struct(*[F.col(c) for c in raw.columns])
    keyed = raw.withColumns(
        {"_k_id": strip_ws("customer_id"), "_k_month": F.coalesce(month.cast("string"), F.col("month"))}
    )
    variants = keyed.groupBy("_k_id", "_k_month").agg(
        (~F.min(whole).eqNullSafe(F.max(whole))).alias("restated")
    )
    v = variants.select(F.col("_k_id").alias("_v_id"), F.col("_k_month").alias("_v_month"), "restated")
    on = F.col("_k_id").eqNullSafe(F.col("_v_id")) & F.col("_k_month").eqNullSafe(F.col("_v_month"))
    rows = keyed.join(v, on)

    def outside(amount: str, tier: str) -> Column:
        conds = [
            (F.col(tier) == t) & ((F.col(amount) < lo) | (F.col(amount) > hi))
            for t, (lo, hi) in schemas.TIER_BOUNDS.items()
        ]
        out = conds[0]
        for c in conds[1:]:
            out = out | c
        return out

    tiers_ok = F.col("spend_rate").isin(*schemas.TIERS) & F.col("available_money_rate").isin(*schemas.TIERS)
    checks = [
        ("tier", ~F.coalesce(tiers_ok, F.lit(False))),
        ("amount_tier", outside("spend_money_in_usd", "spend_rate") | outside("available_money_in_usd", "available_money_rate")),
        ("null_available", F.col("available_money_in_usd").isNull()),
        ("not_month_start", month.isNull() | (F.dayofmonth(month) != 1)),
        ("restated", F.col("restated")),
    ]
    checks = [(n, F.coalesce(c, F.lit(False))) for n, c in checks]
    return _failures(rows, ["customer_id", "month"], checks)


def schedule_mismatches(current: DataFrame, terms: DataFrame) -> DataFrame:
    """Current installments of known loans that disagree with the loan's terms."""
    t = terms.select(
        "loan_id",
        F.col("start_month").alias("t_start"),
        F.col("nr_of_months").alias("t_months"),
        F.col("due_amount_in_usd").alias("t_due"),
        F.col("due_day").alias("t_day"),
    )
    j = current.join(t, "loan_id")
    offset = month_index("due_date") - month_index("t_start")
    checks = [
        ("due_day", F.dayofmonth("due_date") != F.col("t_day")),
        ("outside_schedule", (offset < 0) | (offset >= F.col("t_months"))),
        ("amount", F.col("due_amount_in_usd") != F.col("t_due")),
        ("length", F.col("nr_of_months") != F.col("t_months")),
    ]
    checks = [(n, F.coalesce(c, F.lit(False))) for n, c in checks]
    return _failures(j, ["loan_id", "due_date"], checks)


def orphan_installments(typed: DataFrame, terms: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Installment (loan, borrower) pairs that point at unknown or other parties."""
    pairs = typed.groupBy("loan_id", "customer_id").agg(F.count(F.lit(1)).alias("rows"))
    t = terms.select("loan_id", F.col("customer_id").alias("owner"))
    b = borrowers.select(F.col("customer_id").alias("known_borrower")).distinct()
    j = pairs.join(t, "loan_id", "left").join(b, F.col("customer_id") == F.col("known_borrower"), "left")
    checks = [
        ("unknown_loan", F.col("owner").isNull()),
        ("wrong_borrower", F.col("owner").isNotNull() & (F.col("owner") != F.col("customer_id"))),
        ("unknown_borrower", F.col("known_borrower").isNull()),
    ]
    return _failures(j, ["loan_id", "customer_id", "rows"], checks).select("loan_id", "customer_id", "reason", "rows")


def name_mismatches(typed: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Loans whose installment rows carry a name other than the borrower record's.

    Rows are first folded to distinct (loan, borrower, name) versions, so the
    join with borrowers sees one row per name variant, not per installment.
    """
    variants = typed.groupBy("loan_id", "customer_id", "first_name", "last_name").agg(
        F.max("received_at").alias("last_seen")
    )
    b = borrowers.select(
        "customer_id", F.col("first_name").alias("borrower_first"), F.col("last_name").alias("borrower_last")
    )
    j = variants.join(b, "customer_id")
    differs = (F.col("first_name") != F.col("borrower_first")) | (F.col("last_name") != F.col("borrower_last"))
    latest = F.max_by(
        F.struct("customer_id", "borrower_first", "borrower_last", "first_name", "last_name"), F.col("last_seen")
    )
    g = j.groupBy("loan_id").agg(F.max(differs).alias("differs"), latest.alias("l"))
    return g.where("differs").select(
        "loan_id",
        F.col("l.customer_id").alias("customer_id"),
        F.col("l.borrower_first").alias("borrower_first"),
        F.col("l.borrower_last").alias("borrower_last"),
        F.col("l.first_name").alias("loan_first"),
        F.col("l.last_name").alias("loan_last"),
    )


def duplicate_spend_months(raw: DataFrame) -> DataFrame:
    """Borrower-months stated more than once, with the spread of stated funds."""
    key = [strip_ws("customer_id").alias("customer_id"), try_parse_day_first(strip_ws("month")).alias("month")]
    g = raw.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in raw.columns])).alias("distinct_rows"),
        F.min("available_money_in_usd").cast("int").alias("min_available"),
        F.max("available_money_in_usd").cast("int").alias("max_available"),
    )
    return g.where(F.col("rows") >= 2).select(
        "customer_id", "month", "rows", F.col("distinct_rows").cast("long"), "min_available", "max_available"
    )


def installment_corrections(raw: DataFrame) -> DataFrame:
    """Installments delivered again with a different payment: first and last versions."""
    pay = F.struct("payment_date", "payment_amount_in_usd")
    g = raw.groupBy("loan_id", "due_date").agg(
        F.count_distinct("received_at").alias("versions"),
        F.min(pay).alias("lo"),
        F.max(pay).alias("hi"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by(pay, F.col("received_at")).alias("first"),
        F.max_by(pay, F.col("received_at")).alias("last"),
    )
    return g.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(
        "loan_id",
        "due_date",
        F.col("versions").cast("long"),
        "first_received_at",
        "last_received_at",
        F.col("first.payment_amount_in_usd").alias("first_payment_amount"),
        F.col("last.payment_amount_in_usd").alias("last_payment_amount"),
        F.col("first.payment_date").alias("first_payment_date"),
        F.col("last.payment_date").alias("last_payment_date"),
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type, non-null count; plus the row count.

    One pass: a single aggregate row with a count per column, exploded into
    one row per column.
    """
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    e = agg.select(F.explode(F.array(*entries)).alias("e"), F.col("_rows").alias("rows"))
    return e.select("e.ordinal", "e.column_name", "e.data_type", "e.non_null", "rows")
