"""Scoring jobs agree with independent DuckDB statements on the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from repayscore.plans import scoring
from tests.oracle import assert_same

CASES = [
    ("penalty_report_rows", scoring.PENALTY_REPORT_SQL),
    ("documented_penalty_report", scoring.DOCUMENTED_PENALTY_REPORT_SQL),
    ("customer_month_summary", scoring.CUSTOMER_MONTH_SUMMARY_SQL),
    ("rule_debtor", scoring.RULE_DEBTOR_SQL),
    ("rule_skipper", scoring.RULE_SKIPPER_SQL),
    ("rule_late_payment", scoring.RULE_LATE_PAYMENT_SQL),
    ("customer_balance", scoring.CUSTOMER_BALANCE_SQL),
    ("rule_not_full_paid", scoring.RULE_NOT_FULL_PAID_SQL),
    ("rule_not_full_paid_rows", scoring.RULE_NOT_FULL_PAID_ROWS_SQL),
    ("count_funded_shortfalls", scoring.COUNT_FUNDED_SHORTFALLS_SQL),
    ("union_rule_points", scoring.UNION_RULE_POINTS_SQL),
    ("left_join_spend", scoring.LEFT_JOIN_SPEND_SQL),
    ("cogroup_customer_month", scoring.COGROUP_CUSTOMER_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    n = assert_same(getattr(scoring, name)(spark, data_dir), sql, data_dir)
    assert n > 0


def test_scorecard_order(spark, sf001):
    assert_same(scoring.customer_scorecard(spark, sf001), scoring.CUSTOMER_SCORECARD_SQL, sf001, ordered=True)


def test_report_round_trip(spark, sf001, scratch):
    """The written report reads back to the same rows, and a rerun overwrites."""
    out = f"{scratch}/report"
    first = sorted(scoring.penalty_report(spark, sf001, out_path=out).collect())
    again = sorted(scoring.penalty_report(spark, sf001, out_path=out).collect())
    assert first == again
    assert again == sorted(scoring.penalty_report_rows(spark, sf001).collect())
    lines = [r.value for r in spark.read.text(out).collect()]
    assert "customer_id, cause-points, total points" in lines
    body = [ln for ln in lines if not ln.startswith("customer_id,")]
    assert all(" , " in ln for ln in body)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_three_scoring_paths_agree(spark, data_root, folder):
    """The fused scorecard, the outer join of rule tables, and the long form
    summarised back all give the same scores."""
    data_dir = f"{data_root}/{folder}"
    fused = sorted(scoring.customer_scorecard(spark, data_dir).collect())
    joined = sorted(scoring.outer_join_rules(spark, data_dir).collect())
    assert fused == joined
    assert sorted(scoring.summarize_causes(spark, data_dir).collect()) == sorted(
        scoring.penalty_report_rows(spark, data_dir).collect()
    )


def test_scoring_fails_on_bad_key_or_date(spark, scratch):
    """Made-up stored tables with one broken value each: scoring must fail."""
    from repayscore import schemas

    good = [("c1", " A", " B", "l1", "Auto", 6, 100, "22-01-2021", "3-01-2021", 100, None)]
    spend = [("c1", "A", "B", "Low", "Low", 10, 50, "01-01-2021")]
    cases = {
        "empty_id": [("", " A", " B", "l1", "Auto", 6, 100, "22-01-2021", "3-01-2021", 100, None)],
        "bad_date": [("c1", " A", " B", "l1", "Auto", 6, 100, "31-02-2021", "3-01-2021", 100, None)],
    }
    spark.createDataFrame(spend, schemas.RAW_MONTHLY_SPEND).write.parquet(f"{scratch}/ok/monthly_spend.parquet")
    spark.createDataFrame(good, schemas.RAW_INSTALLMENTS).withColumn("received_at", F.current_timestamp()).write.parquet(
        f"{scratch}/ok/installments.parquet"
    )
    assert scoring.penalty_report_rows(spark, f"{scratch}/ok").count() == 0
    for name, rows in cases.items():
        d = f"{scratch}/{name}"
        spark.createDataFrame(spend, schemas.RAW_MONTHLY_SPEND).write.parquet(f"{d}/monthly_spend.parquet")
        spark.createDataFrame(rows, schemas.RAW_INSTALLMENTS).write.parquet(f"{d}/installments.parquet")
        with pytest.raises(Exception):
            scoring.penalty_report_rows(spark, d).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_score_history(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(scoring.borrower_score_history(spark, data_dir), scoring.BORROWER_SCORE_HISTORY_SQL, data_dir)
    last = scoring.borrower_score_history(spark, data_dir).groupBy("customer_id").agg(
        F.max_by("total_points", "month").alias("t")
    )
    report = {r.customer_id: r.total_points for r in scoring.penalty_report_rows(spark, data_dir).collect()}
    final = {r.customer_id: r.t for r in last.collect() if r.t > 0}
    assert final == report
