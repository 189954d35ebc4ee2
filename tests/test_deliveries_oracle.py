"""Delivered-file jobs agree with DuckDB statements, and merges are idempotent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from repayscore.operators import landing, merge
from repayscore import schemas
from repayscore.plans import deliveries, inputs
from repayscore.streaming import versions
from tests.oracle import assert_same

CASES = [
    "quarantine_bad_lines",
    "ingest_loan_files",
    "ingest_spend_files",
    "upsert_installments",
    "upsert_monthly_spend",
    "score_with_deliveries",
    "rescore_affected_borrowers",
    "score_changes_after_delivery",
    "scan_csv_by_header",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    sql = getattr(deliveries, f"{name.upper()}_SQL")
    assert_same(getattr(deliveries, name)(spark, data_dir), sql, data_dir)


def test_accepted_and_rejected_cover_all_data_lines(spark, data_root):
    data_dir = f"{data_root}/odd"
    j = deliveries.judged_lines(spark, data_dir)
    counts = {r.status: r["count"] for r in j.groupBy("status").count().collect()}
    total = spark.read.parquet(f"{data_dir}/landing_lines.parquet").count()
    assert sum(counts.values()) == total
    assert counts["rejected"] == deliveries.quarantine_bad_lines(spark, data_dir).count()
    n_loans = deliveries.ingest_loan_files(spark, data_dir).count()
    n_spend = deliveries.ingest_spend_files(spark, data_dir).count()
    assert counts["accepted"] == n_loans + n_spend


def test_upserts_are_idempotent(spark, data_root):
    data_dir = f"{data_root}/odd"
    j = deliveries.judged_lines(spark, data_dir)
    loans = landing.accepted_loans(j)
    once = merge.upsert_installments(merge.history_from_current(inputs.current(spark, data_dir)), loans)
    twice = merge.upsert_installments(once, loans)
    assert sorted(once.collect()) == sorted(twice.collect())
    spend_once = deliveries.merged_spend(spark, data_dir)
    spend_twice = merge.upsert_monthly_spend(
        spend_once, landing.accepted_spend(j).withColumn("month", F.trunc("month", "month"))
    )
    assert sorted(spend_once.collect()) == sorted(spend_twice.collect())


def test_stored_scorecard_equals_full_rescore(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    full = sorted(deliveries.rescored(spark, data_dir).collect())
    for _ in range(2):
        deliveries.rescore_affected_borrowers(spark, data_dir, scratch)
        assert sorted(deliveries.stored_scorecard(spark, scratch).collect()) == full


def test_previous_owners_are_rescored_in_the_stored_scorecard(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/installments.parquet")
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    loan, owner, due = rows.where("payment_amount_in_usd > 0 and due_date like '%-2021' and customer_id rlike '^[0-9X]+$'").select("loan_id", "customer_id", "due_date").first()
    other = rows.where(rows.customer_id != owner).first().customer_id
    # A made-up delivery that moves one paid installment to another borrower.
    moved = [
        ("landing/loans/moved.csv", 1, ", ".join(schemas.LOAN_COLUMNS)),
        ("landing/loans/moved.csv", 2, f"{other},A,B,{loan},Auto,12,100,{due},1-01-2021,0"),
    ]
    at = lines.selectExpr("max(landed_at) + interval 1 year").first()[0]
    for name in ("installments", "monthly_spend"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/data/{name}.parquet")
    spark.createDataFrame([(*m, at) for m in moved], lines.schema).write.parquet(f"{scratch}/data/landing_lines.parquet")
    named = deliveries.rescore_affected_borrowers(spark, f"{scratch}/data", f"{scratch}/card").collect()
    assert {r.customer_id for r in named} == {other.strip()}
    stored = sorted(deliveries.stored_scorecard(spark, f"{scratch}/card").collect())
    assert stored == sorted(deliveries.rescored(spark, f"{scratch}/data").collect())


def test_merged_history_replaces_itself(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    first = sorted(deliveries.upsert_installments(spark, data_dir, scratch).collect(), key=str)
    assert sorted(deliveries.upsert_installments(spark, data_dir, scratch).collect(), key=str) == first
    assert versions.last_committed(spark, scratch) == 1


def test_header_scan_binds_by_name(spark, scratch):
    # Made-up delivery for the test: columns in another order, a file whose
    # header lacks a column, and an id with leading zeros.
    header = "loan_id, customer_id, first_name, last_name, loan_category, nr_of_months, due_amount_in_usd, due_date, payment_date, payment_amount_in_usd"
    rows = [
        ("landing/loans/a.csv", 1, header),
        ("landing/loans/a.csv", 2, "L1,0012,Ann,Lee,Auto,6,100,22-01-2021,3-01-2021,00"),
        ("landing/loans/a.csv", 3, "  "),
        ("landing/loans/b.csv", 1, "customer_id, loan_id"),
        ("landing/loans/b.csv", 2, "0013,L2"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = landing.scan_by_header(lines).collect()
    assert [(r.file_name, r.line_no, r.customer_id, r.loan_id, r.payment_amount_in_usd) for r in got] == [
        ("landing/loans/a.csv", 2, "0012", "L1", "00")
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivery_latency(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(deliveries.delivery_latency_by_file(spark, data_dir), deliveries.DELIVERY_LATENCY_BY_FILE_SQL, data_dir)
