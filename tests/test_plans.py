"""Plan shape: one scan per input, pruned columns, no Python evaluation, no
cartesian products, and no nested-loop joins anywhere in the jobs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from repayscore.plans import checks, deliveries, history, rankings, scoring

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_reads_each_input_once_with_pruned_columns(spark, sf001):
    plan = _plan(scoring.penalty_report_rows(spark, sf001))
    scans = re.findall(r"Location: \w+ \[[^\]]*?/(\w+)\.parquet\]", plan)
    assert sorted(scans) == ["installments", "monthly_spend"]
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    inst = [s for s in schemas if "received_at" in s][0]
    for unused in ("first_name", "last_name", "loan_category", "nr_of_months"):
        assert unused not in inst
    spend = [s for s in schemas if "available_money_in_usd" in s][0]
    assert "spend_rate" not in spend and "first_name" not in spend
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) <= 4


JOBS = [
    scoring.penalty_report_rows,
    scoring.customer_scorecard,
    scoring.documented_penalty_report,
    scoring.union_rule_points,
    scoring.cogroup_customer_month,
    scoring.left_join_spend,
    rankings.score_rank,
    rankings.points_distribution,
    rankings.scorecard_top_k,
    rankings.yearly_scores,
    history.loan_status,
    history.missed_streaks,
    history.rolling_late_3m,
    history.hot_borrower_profile,
    history.portfolio_roll_rates,
    scoring.borrower_score_history,
    deliveries.delivery_latency_by_file,
    checks.validate_monthly_spend,
    checks.spend_coverage_gaps,
    checks.fill_missing_spend_months,
    checks.customer_month_grid,
    checks.missing_installments,
    deliveries.quarantine_bad_lines,
    deliveries.rescore_affected_borrowers,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, node
