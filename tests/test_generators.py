"""Generator invariants: shapes, ranges, rates and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from repayscore import schemas
from repayscore.operators import generate
from repayscore.plans import generators


def _isbn_ok(cid: str) -> bool:
    total = sum(int(cid[i]) * (i + 1) for i in range(9))
    check = total % 11
    return cid[9] == ("X" if check == 10 else str(check))


def test_calendar(spark):
    cal = [r.month for r in generate.month_calendar(spark, 3, 2021).orderBy("month").collect()]
    assert len(cal) == 36
    assert cal[0] == dt.date(2019, 1, 1) and cal[-1] == dt.date(2021, 12, 1)


def test_customers_unique_and_checked(spark):
    c = generate.generate_customers(spark, 5000, seed=7)
    rows = c.collect()
    ids = [r.customer_id for r in rows]
    assert len(set(ids)) == 5000
    assert all(len(i) == 10 and _isbn_ok(i) for i in ids)


def test_loan_terms_and_installments(spark):
    customers = generate.generate_customers(spark, 4000, seed=3)
    terms = generate.generate_loan_terms(customers, 60, seed=3)
    t = terms.collect()
    assert len(t) == 4000 and len({r.loan_id for r in t}) == 4000
    for r in t:
        assert r.loan_category in schemas.LOAN_CATEGORIES
        assert 6 <= r.nr_of_months <= 50 and 0 <= r.start_index <= 60 - r.nr_of_months
        assert 100 <= r.due_amount_in_usd <= schemas.CATEGORY_MAX_DUE[r.loan_category]
        assert 22 <= r.due_day <= 26
        assert r.min_payment_amount_in_usd == r.due_amount_in_usd * 9 // 10
        assert r.max_payment_amount_in_usd == r.due_amount_in_usd * 11 // 10
    inst = generate.generate_installments(generate.with_start_month(terms, dt.date(2020, 1, 1)), customers, seed=3)
    stats = inst.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("loan_id", "due_date").alias("keys"),
        F.avg((F.col("payment_amount_in_usd") == 0).cast("double")).alias("zero"),
        F.min("due_date").alias("lo"),
        F.max("due_date").alias("hi"),
        F.max(F.dayofmonth("payment_date")).alias("pay_day"),
    ).collect()[0]
    assert stats.n >= 100_000 and stats.keys == stats.n
    assert 0.007 <= stats.zero <= 0.013
    assert stats.lo >= dt.date(2020, 1, 1) and stats.hi <= dt.date(2024, 12, 31) and stats.pay_day <= 28
    per_loan = inst.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("nr_of_months").alias("m"), F.count_distinct(F.trunc("due_date", "month")).alias("months")
    )
    assert per_loan.where("n != m OR months != m").count() == 0
    band = inst.join(terms.select("loan_id", "min_payment_amount_in_usd", "max_payment_amount_in_usd"), "loan_id")
    assert band.where(
        "payment_amount_in_usd != 0 AND (payment_amount_in_usd < min_payment_amount_in_usd "
        "OR payment_amount_in_usd > max_payment_amount_in_usd)"
    ).count() == 0


def test_same_rows_whatever_the_partitioning(spark):
    customers = generate.generate_customers(spark, 300, seed=11)
    a = generate.generate_loan_terms(customers.repartition(1), 60, seed=11)
    b = generate.generate_loan_terms(customers.repartition(7), 60, seed=11)
    assert sorted(a.collect()) == sorted(b.collect())
    cal = generate.month_calendar(spark, 5, 2024)
    p = generate.generate_spend_profiles(customers, seed=11)
    s1 = generate.generate_monthly_spend(p.repartition(1), customers, cal, seed=11)
    s2 = generate.generate_monthly_spend(p.repartition(5), customers.repartition(3), cal, seed=11)
    assert sorted(s1.collect()) == sorted(s2.collect())


def test_monthly_spend_tiers(spark):
    customers = generate.generate_customers(spark, 2000, seed=5)
    cal = generate.month_calendar(spark, 5, 2024)
    p = generate.generate_spend_profiles(customers, seed=5)
    s = generate.generate_monthly_spend(p, customers, cal, seed=5)
    assert s.count() == 2000 * 60
    assert s.select("customer_id", "month").distinct().count() == 2000 * 60
    for tier, (lo, hi) in schemas.TIER_BOUNDS.items():
        bad = s.where(
            ((F.col("spend_rate") == tier) & ~F.col("spend_money_in_usd").between(lo, hi))
            | ((F.col("available_money_rate") == tier) & ~F.col("available_money_in_usd").between(lo, hi))
        )
        assert bad.count() == 0
    from pyspark.sql import Window

    w = Window.partitionBy("customer_id").orderBy("month")
    ch = s.select(
        (F.lag("spend_rate").over(w) != F.col("spend_rate")).alias("sc"),
        (F.lag("available_money_rate").over(w) != F.col("available_money_rate")).alias("fc"),
    ).where(F.col("sc").isNotNull())
    r = ch.agg(F.avg(F.col("sc").cast("double")).alias("s"), F.avg(F.col("fc").cast("double")).alias("f")).collect()[0]
    assert 0.17 <= r.s <= 0.23
    assert 0.05 <= r.f <= 0.085


def test_jobs_over_stored_tables(spark, sf001):
    assert generators.generate_loan_terms(spark, sf001).count() == spark.read.parquet(f"{sf001}/borrowers.parquet").count()
    inst = generators.generate_installments(spark, sf001)
    terms = spark.read.parquet(f"{sf001}/loan_terms.parquet")
    assert inst.count() == terms.agg(F.sum("nr_of_months")).collect()[0][0]
    assert generators.generate_spend_profiles(spark, sf001).count() == 27
    assert generators.generate_monthly_spend(spark, sf001).count() == 27 * 60


def test_generated_data_scores_end_to_end(spark, scratch):
    """Generated borrowers, loans, installments and spend, stored in the
    source layout (day-first text dates), score like the stored tables do."""
    from repayscore.functions import format_day_first
    from repayscore.plans import scoring
    from tests.oracle import assert_same

    customers = generate.generate_customers(spark, 400, seed=9)
    cal = generate.month_calendar(spark, 5, 2024)
    terms = generate.with_start_month(generate.generate_loan_terms(customers, 60, seed=9), dt.date(2020, 1, 1))
    inst = generate.generate_installments(terms, customers, seed=9)
    stored = inst.select(
        *[format_day_first(c).alias(c) if c in ("due_date", "payment_date") else F.col(c) for c in inst.columns],
        F.to_timestamp(F.col("payment_date")).alias("received_at"),
    )
    stored.write.parquet(f"{scratch}/installments.parquet")
    spend = generate.generate_monthly_spend(generate.generate_spend_profiles(customers, seed=9), customers, cal, seed=9)
    spend.withColumn("month", format_day_first("month")).write.parquet(f"{scratch}/monthly_spend.parquet")
    n = assert_same(scoring.penalty_report_rows(spark, scratch), scoring.PENALTY_REPORT_SQL, scratch)
    assert n > 0
    assert_same(scoring.customer_scorecard(spark, scratch), scoring.CUSTOMER_SCORECARD_SQL, scratch)
