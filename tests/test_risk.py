"""Late-payment risk model: held-out accuracy, coverage and feature values."""

from __future__ import annotations

from pyspark.sql import functions as F

from repayscore.operators import risk, spend
from repayscore.plans import inputs
from repayscore.plans.risk import borrower_risk_calibration, late_risk_model
from repayscore.sources import tables
from tests.oracle import duck
from repayscore.plans.sql_common import CURRENT_CTE, with_ctes


def test_holdout_auc_and_coverage(spark, sf01):
    feats = risk.month_features(inputs.scorable(spark, sf01), spend.month_rows(inputs.spend(spark, sf01)))
    model, assembled = risk.fit(feats, holdout_months=6)
    assert model.train_rows > 0 and model.holdout_rows > 0
    assert model.holdout_auc > 0.55
    rows = tables.typed_installments(tables.read_installments(spark, sf01))
    scores = risk.score_active(model, assembled, risk.last_due_months(rows))
    rows = scores.collect()
    assert all(0.0 < r.p_late < 1.0 for r in rows)
    active = duck(sf01).execute(
        with_ctes(CURRENT_CTE)
        + """, seen AS (SELECT customer_id, max(date_trunc('month', due_date)) AS latest FROM cur
                        WHERE payment_amount_in_usd IS NOT NULL GROUP BY 1),
              loan AS (SELECT customer_id, loan_id, min(date_trunc('month', due_date)) AS first, max(nr_of_months) AS n
                       FROM typed GROUP BY 1, 2)
              SELECT count(DISTINCT customer_id) FROM seen JOIN loan USING (customer_id)
              WHERE first + to_months(CAST(n - 1 AS INT)) > latest"""
    ).fetchone()[0]
    assert len(rows) == active == len({r.customer_id for r in rows})


def test_features_by_brute_force(spark):
    # Made-up history of one borrower: late in January and March, nothing in
    # February, on time in April.
    rows = [
        ("c1", "l1", "2021-01-22", "2021-01-25", 100, 100),
        ("c1", "l1", "2021-03-22", "2021-03-23", 100, 90),
        ("c1", "l1", "2021-04-22", "2021-04-20", 100, 0),
    ]
    df = spark.createDataFrame(rows, "customer_id string, loan_id string, d string, p string, due int, paid int")
    s = df.select(
        "customer_id",
        "loan_id",
        F.to_date("d").alias("due_date"),
        F.to_date("p").alias("payment_date"),
        "due",
        "paid",
        F.trunc(F.to_date("d"), "month").alias("month"),
        (F.to_date("p") > F.to_date("d")).alias("late"),
    )
    sp = spark.createDataFrame([], "customer_id string, month date, spend_money_in_usd int, available_money_in_usd int")
    f = {r.month.month: r for r in risk.month_features(s, sp).collect()}
    assert f[1].late_rate_3m == 1.0 and f[1].label is None  # February has no installment
    assert f[3].late_rate_3m == 1.0 and f[3].label == 0.0  # April on time
    assert abs(f[4].late_rate_3m - 0.5) < 1e-9 and abs(f[4].late_rate_all - 2 / 3) < 1e-9
    assert f[4].missed_3m == 1.0 and f[4].label is None


def test_only_borrowers_with_installments_to_come_are_scored(spark):
    # Made-up loans: "open" and "early" run on, "done" has had its last installment.
    rows = [("open", "a", m, 12) for m in range(1, 7)] + [("early", "b", m, 12) for m in range(1, 8)]
    rows += [("done", "c", m, 6) for m in range(1, 7)]
    days = spark.createDataFrame(rows, "customer_id string, loan_id string, m int, nr_of_months int")
    days = days.withColumn("due_date", F.make_date(F.lit(2021), "m", F.lit(22)))
    s = days.select(
        "customer_id", "loan_id", "due_date", F.trunc("due_date", "month").alias("month"),
        F.lit(100).alias("due"), F.lit(100).alias("paid"), (F.col("m") % 2 == 0).alias("late"),
    )
    sp = spark.createDataFrame([], "customer_id string, month date, spend_money_in_usd int, available_money_in_usd int")
    model, assembled = risk.fit(risk.month_features(s, sp), holdout_months=2)
    got = {r.customer_id: r.as_of_month.month for r in risk.score_active(model, assembled, risk.last_due_months(days)).collect()}
    assert got == {"open": 6, "early": 7}


def test_calibration_deciles(spark, sf01):
    from repayscore.plans import risk as risk_jobs

    rows = sorted(risk_jobs.borrower_risk_calibration(spark, sf01).collect(), key=lambda r: r.decile)
    assert [r.decile for r in rows] == list(range(1, len(rows) + 1)) and len(rows) >= 5
    total = sum(r.rows for r in rows)
    assert all(r.rows > 0.03 * total for r in rows)
    assert rows[-1].observed_late_rate > rows[0].observed_late_rate
    assert all(0.0 <= r.mean_p_late <= 1.0 and 0.0 <= r.observed_late_rate <= 1.0 for r in rows)


def test_too_little_history_gives_no_rows(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/installments.parquet")
    spark.read.parquet(f"{sf001}/monthly_spend.parquet").write.parquet(f"{scratch}/none/monthly_spend.parquet")
    spark.read.parquet(f"{sf001}/monthly_spend.parquet").write.parquet(f"{scratch}/short/monthly_spend.parquet")
    rows.limit(0).write.parquet(f"{scratch}/none/installments.parquet")
    rows.where("due_date like '%-03-2021' or due_date like '%-04-2021'").write.parquet(f"{scratch}/short/installments.parquet")
    full = [plan(spark, sf001).dtypes for plan in (late_risk_model, borrower_risk_calibration)]
    for folder in ("none", "short"):
        for plan, types in zip((late_risk_model, borrower_risk_calibration), full, strict=True):
            found = plan(spark, f"{scratch}/{folder}")
            assert found.count() == 0 and found.dtypes == types
