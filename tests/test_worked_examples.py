"""Small made-up histories with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from repayscore import schemas
from repayscore.plans import audits, checks, deliveries, generators, history

D, T = dt.date, dt.datetime


def installment(loan, due, paid, pay, received, customer="c1", last="Lee", months=6, amount=100, category="Auto"):
    return (customer, "Ann", last, loan, category, months, amount, due, pay, paid, received)


MARCH = installment("L1", "22-03-2021", 100, "23-03-2021", T(2021, 4, 10))
INSTALLMENTS = [
    installment("L1", "22-01-2021", 0, None, T(2021, 2, 1)),
    installment("L1", "22-02-2021", 0, None, T(2021, 3, 1)),
    installment("L1", "22-03-2021", 0, None, T(2021, 3, 25)),  # corrected by the next row
    MARCH,
    MARCH,  # an exact repeat
    installment("L1", "22-04-2021", 0, None, T(2021, 5, 1)),
    # May was never delivered.
    installment("L1", "22-06-2021", 0, None, T(2021, 7, 1)),
    installment("L2", "5-01-2021", 130, "05-01-2021", T(2021, 1, 6), " c2", last="Li", months=1, category="Boat"),
    installment("L2", "05-02-2021", None, None, T(2021, 2, 6), "c2", last="Ek", months=1),
]
SPEND = [
    ("c1", "Ann", "Lee", "Low", "Low", 100, 200, "01-01-2021"),
    ("c1", "Ann", "Lee", "Medium", "Low", 600, 300, "01-01-2021"),  # wins: more money available
    ("c1", "Ann", "Lee", "High", "Low", 2500, None, "01-03-2021"),
    ("c2", "Bo", "Ek", "Low", "High", 50, 2500, "01-04-2021"),
]
TABLES = {
    "installments": INSTALLMENTS,
    "monthly_spend": SPEND,
    "spend_statements": [(*r, T(2021, 6, i + 1)) for i, r in enumerate(SPEND)],
    "borrowers": [("c1", " Ann", "Lee "), ("c2", "Ann", "Ek")],
    "loan_terms": [("L1", "c1", "Auto", "01-01-2021", 6, 100, 22, 90, 110), ("L2", "c2", "Auto", "01-01-2021", 1, 100, 5, 90, 110)],
    "landing_lines": [
        ("landing/loans/a.csv", 1, ", ".join(schemas.LOAN_COLUMNS), T(2021, 4, 10)),
        ("landing/loans/a.csv", 2, "c1,Ann,Lee,L1,Auto,6,100,22-03-2021,24-03-2021,50", T(2021, 4, 10)),  # as late as the stored row
        ("landing/loans/b.csv", 1, "c1,,Lee,L1,Auto,6,100,22-04-2021,24-04-2021,70", T(2021, 9, 1)),  # newer, with an empty name
        ("landing/monthly_spend/a.csv", 1, "c1,Ann,Lee,High,High,3000,4000,01-01-2021", T(2021, 9, 1)),
    ],
    "month_calendar": [(f"01-{m:02d}-2021",) for m in range(1, 13)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("worked"))
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name]).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_loan_status(spark, folder):
    assert rows(history.loan_status(spark, folder)) == [
        ("L1", "c1", 5, 500, 100, 4, 1, D(2021, 6, 22), False),
        ("L2", "c2", 2, 100, 130, 0, 0, D(2021, 2, 5), False),
    ]


def test_missed_streaks(spark, folder):
    assert rows(history.missed_streaks(spark, folder)) == [("L1", "c1", 2, D(2021, 1, 22))]


def test_rolling_late(spark, folder):
    late = {(r.customer_id, r.month.month): (r.late, r.late_3m) for r in history.rolling_late_3m(spark, folder).collect()}
    assert late == {("c1", 1): (0, 0), ("c1", 2): (0, 0), ("c1", 3): (1, 1), ("c1", 4): (0, 1), ("c1", 6): (0, 0), ("c2", 1): (0, 0), ("c2", 2): (0, 0)}


def test_corrections(spark, folder):
    found = rows(checks.installment_corrections(spark, folder), "loan_id", "versions", "first_payment_amount", "last_payment_amount", "last_payment_date")
    assert found == [("L1", 2, 0, 100, "23-03-2021")]


def test_name_mismatches(spark, folder):
    assert rows(checks.name_mismatches(spark, folder)) == [("L2", "c2", "Ann", "Ek", "Ann", "Ek")]


def test_installment_checks(spark, folder):
    found = rows(checks.validate_installments(spark, folder), "loan_id", "due_date", "reason")
    assert found == [("L2", "05-02-2021", "null_payment"), ("L2", "5-01-2021", "amount_band"), ("L2", "5-01-2021", "category"), ("L2", "5-01-2021", "id_space")]


def test_spend_checks(spark, folder):
    assert rows(checks.validate_monthly_spend(spark, folder)) == [
        ("c1", "01-01-2021", "restated"), ("c1", "01-01-2021", "restated"), ("c1", "01-03-2021", "null_available"),
    ]


def test_missing_spend_months_are_filled(spark, folder):
    found = [r for r in rows(checks.fill_missing_spend_months(spark, folder)) if r[0] == "c1"]
    assert found == [
        ("c1", D(2021, 1, 1), "Medium", "Low", 600, 300, False),
        ("c1", D(2021, 2, 1), "Medium", "Low", None, None, True),
        ("c1", D(2021, 3, 1), "High", "Low", 2500, None, False),
        ("c1", D(2021, 4, 1), "High", "Low", None, None, True),
    ]


def test_tier_changes(spark, folder):
    assert rows(checks.tier_changes(spark, folder)) == [("c1", 2, 1, 0), ("c2", 1, 0, 0)]


def test_merged_installments(spark, folder):
    merged = {(r.loan_id, r.due_date.month): (r.payment_amount_in_usd, r.first_name, r.source) for r in deliveries.upsert_installments(spark, folder).collect()}
    assert merged["L1", 3] == (100, "Ann", "table")  # equal arrival: the stored row stands
    assert merged["L1", 4] == (70, "", "landing")
    assert len(merged) == 7


def test_merged_spend(spark, folder):
    merged = {(r.customer_id, r.month.month): (r.available_money_in_usd, r.source) for r in deliveries.upsert_monthly_spend(spark, folder).collect()}
    assert merged == {("c1", 1): (4000, "landing"), ("c1", 3): (None, "table"), ("c2", 4): (2500, "table")}


def test_arrears(spark, folder):
    # 500 due and 100 paid by 30 April: January is settled, February to April are owed.
    assert rows(audits.arrears_ageing(spark, folder, D(2021, 4, 30))) == [("c1", 100, 100, 100, 0, 300, 1, D(2021, 2, 22))]
    # A payment made after the date does not count yet.
    assert rows(audits.arrears_ageing(spark, folder, D(2021, 3, 22)))[0][5:] == (300, 1, D(2021, 1, 22))


def test_first_misses(spark, folder):
    # L1 misses its first installment; L2 pays its only one.
    assert rows(audits.first_miss_curves(spark, folder)) == [(2021, "Auto", 1, 2, 1, 0.5)]


def test_scorecards_as_known(spark, folder):
    before, after = D(2021, 4, 1), D(2021, 8, 1)
    found = {(r.as_of, r.customer_id): (r.debtor, r.skipper, r.late_payment, r.not_full_paid) for r in audits.scorecard_as_known(spark, folder, (before, after)).collect()}
    # In April March still counted as missed; the correction made it late instead, and two more were missed.
    assert found == {(before, "c1"): (0, 1, 0, 0), (before, "c2"): (3, 0, 0, 0), (after, "c1"): (0, 1, 1, 0), (after, "c2"): (3, 0, 0, 0)}


def test_backtest(spark, folder):
    found = {(r.policy, r.cause): r for r in audits.rule_backtest(spark, folder, D(2021, 4, 1)).collect()}
    assert len(found) == 10
    only = found["coded", "skipper"]  # only c1 has installments on both sides of the date
    assert (only.customers, only.missers, only.mean_points, only.auc) == (1, 1, 0.0, None)
    assert found["documented", "debtor"].mean_points == 3.0
    nobody = audits.rule_backtest(spark, folder, D(2031, 1, 1)).collect()
    assert [(r.customers, r.missers, r.mean_points) for r in nobody] == [(0, 0, None)] * 10


def test_simulation_scores_every_borrower(spark, folder):
    first = rows(generators.simulate_and_score(spark, folder))
    assert [r[0] for r in first] == ["c1", "c2"] and all(6 <= r[1] <= 12 and r[7] == sum(r[3:7]) for r in first)
    assert rows(generators.simulate_and_score(spark, folder)) == first
