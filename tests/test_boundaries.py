"""Hand-made boundary cases for the rules, under each policy.

Every installment is for 100 and due on the 22nd of a month in 2021. Unless
stated, months run from January, payment is on the 5th and 500 is
available. All borrowers and amounts here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from repayscore import schemas
from repayscore.operators import rules
from repayscore.plans import inputs, scoring

ARRIVED = dt.datetime(2022, 1, 1)


def _inst(cust, loan, month, paid, pay_date=None):
    pay = pay_date or f"5-{month:02d}-2021"
    return (cust, " A", " B", loan, "Auto", 12, 100, f"22-{month:02d}-2021", pay, paid, ARRIVED)


def _spend(cust, month, avail):
    return (cust, "A", "B", "Low", "Low", 100, avail, f"01-{month:02d}-2021")


def _cases():
    inst, spend = [], []

    def months(cust, ms, avail=500, skip=()):
        for m in ms:
            if m not in skip:
                spend.append(_spend(cust, m, avail))

    inst.append(_inst("E01", "l01", 1, 100, "22-01-2021"))
    months("E01", [1])
    inst.append(_inst("E02", "l02", 1, 110))
    months("E02", [1])
    inst.append(_inst("E03", "l03", 1, 90))
    months("E03", [1])
    inst += [_inst("E04", "l04", m, 0) for m in (1, 2)]
    months("E04", [1, 2])
    inst += [_inst("E05", "l05", m, 0) for m in (1, 2, 3)]
    months("E05", [1, 2, 3], avail=10)
    inst += [
        _inst("E06", "l06", 1, 100, "23-01-2021"),
        _inst("E06", "l06", 2, 100, "3-02-2021"),
        _inst("E06", "l06", 3, 100, "1-04-2021"),
    ]
    months("E06", [1, 2, 3])
    inst += [_inst("E07", "l07", m, 90) for m in (1, 2, 3)]
    spend += [_spend("E07", 1, 90), _spend("E07", 2, 91), _spend("E07", 3, 91)]
    inst += [_inst("E08", "l08", m, 90) for m in (1, 2, 3)]
    months("E08", [1, 2, 3], skip=(3,))
    inst += [_inst("E09", loan, m, 90) for loan in ("l09a", "l09b") for m in (1, 2)]
    months("E09", [1, 2])
    inst += [_inst("E10", "l10", m, 90) for m in (1, 3, 5, 7, 9, 11)]
    months("E10", [1, 3, 5, 7, 9, 11])
    spend.append(_spend("E11", 1, 500))
    return inst, spend


DEFAULT = {
    "E01": (0, 0, 0, 0), "E02": (3, 0, 0, 0), "E03": (0, 0, 0, 0), "E04": (0, 0, 0, 0),
    "E05": (0, 1, 0, 1), "E06": (0, 0, 2, 0), "E07": (0, 0, 0, 0), "E08": (0, 0, 0, 0),
    "E09": (0, 0, 0, 0), "E10": (0, 0, 0, 2),
}
DOCUMENTED = {
    "E01": (0, 0, 0, 0), "E02": (0, 0, 0, 0), "E03": (3, 0, 0, 0), "E04": (3, 0, 0, 0),
    "E05": (3, 1, 0, 0), "E06": (0, 0, 2, 0), "E07": (3, 0, 0, 0), "E08": (3, 0, 0, 0),
    "E09": (3, 0, 0, 0), "E10": (3, 0, 0, 2),
}


@pytest.fixture(scope="module")
def cases_dir(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("boundaries"))
    inst, spend = _cases()
    spark.createDataFrame(inst, schemas.RAW_INSTALLMENTS).write.parquet(f"{d}/installments.parquet")
    spark.createDataFrame(spend, schemas.RAW_MONTHLY_SPEND).write.parquet(f"{d}/monthly_spend.parquet")
    return d


def _card(spark, d, policy):
    card = rules.scorecard(inputs.scorable(spark, d), inputs.available(spark, d), policy)
    return {r.customer_id: (r.debtor, r.skipper, r.late_payment, r.not_full_paid) for r in card.collect()}


@pytest.mark.parametrize("policy,expected", [(rules.CODED, DEFAULT), (rules.DOCUMENTED, DOCUMENTED)])
def test_scores(spark, cases_dir, policy, expected):
    assert _card(spark, cases_dir, policy) == expected


def test_row_grain_counts_each_installment(spark, cases_dir):
    card = _card(spark, cases_dir, rules.CODED_ROWS)
    assert card["E09"] == (0, 0, 0, 1)
    assert {k: v for k, v in card.items() if k != "E09"} == {k: v for k, v in DEFAULT.items() if k != "E09"}


def test_report_lines(spark, cases_dir, scratch):
    rows = {r.customer_id: r for r in scoring.penalty_report(spark, cases_dir, out_path=f"{scratch}/r").collect()}
    assert "E01" not in rows and "E11" not in rows
    assert set(rows) == {k for k, v in DEFAULT.items() if sum(v) > 0}
    lines = [r.value for r in spark.read.text(f"{scratch}/r").collect()]
    assert "E05, skipper-1 not full paid-1 , 2" in lines
    assert "E02, debtor-3 , 3" in lines


def test_scorecard_keeps_zero_totals(spark, cases_dir):
    card = {r.customer_id: r.total_points for r in scoring.customer_scorecard(spark, cases_dir).collect()}
    assert card["E01"] == 0 and "E11" not in card
