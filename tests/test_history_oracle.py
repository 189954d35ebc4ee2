"""History analytics and scorecard rankings agree with DuckDB statements."""

from __future__ import annotations

import pytest

from repayscore.plans import audits, history, rankings
from tests.oracle import assert_same, duck

CASES = [
    (audits, "arrears_ageing", audits.ARREARS_AGEING_SQL),
    (history, "typed_installments", history.TYPED_INSTALLMENTS_SQL),
    (history, "current_installments", history.CURRENT_INSTALLMENTS_SQL),
    (history, "current_spend_statements", history.CURRENT_SPEND_STATEMENTS_SQL),
    (history, "flag_late", history.FLAG_LATE_SQL),
    (history, "filter_missed", history.FILTER_MISSED_SQL),
    (history, "filter_underpaid", history.FILTER_UNDERPAID_SQL),
    (history, "loan_status", history.LOAN_STATUS_SQL),
    (history, "portfolio_by_category", history.PORTFOLIO_BY_CATEGORY_SQL),
    (history, "late_rate_by_month", history.LATE_RATE_BY_MONTH_SQL),
    (history, "days_late_histogram", history.DAYS_LATE_HISTOGRAM_SQL),
    (history, "missed_streaks", history.MISSED_STREAKS_SQL),
    (history, "rolling_late_3m", history.ROLLING_LATE_3M_SQL),
    (history, "first_late_payment", history.FIRST_LATE_PAYMENT_SQL),
    (history, "affordability_gap", history.AFFORDABILITY_GAP_SQL),
    (history, "monthly_collections", history.MONTHLY_COLLECTIONS_SQL),
    (history, "late_arrivals", history.LATE_ARRIVALS_SQL),
    (history, "hot_borrower_profile", history.HOT_BORROWER_PROFILE_SQL),
    (history, "portfolio_roll_rates", history.PORTFOLIO_ROLL_RATES_SQL),
    (rankings, "score_rank", rankings.SCORE_RANK_SQL),
    (rankings, "points_distribution", rankings.POINTS_DISTRIBUTION_SQL),
    (rankings, "scorecard_top_k", rankings.SCORECARD_TOP_K_SQL),
    (rankings, "scorecard_bottom_k", rankings.SCORECARD_BOTTOM_K_SQL),
    (rankings, "cause_combinations", rankings.CAUSE_COMBINATIONS_SQL),
    (rankings, "yearly_scores", rankings.YEARLY_SCORES_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, mod, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    n = assert_same(getattr(mod, name)(spark, data_dir), sql, data_dir)
    assert n > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_tolerance(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.month: (r.borrowers, r.rows) for r in history.approx_distinct_borrowers_by_month(spark, data_dir).collect()}
    exact = duck(data_dir).execute(
        """SELECT date_trunc('month', strptime(due_date, '%d-%m-%Y'))::DATE AS m, count(DISTINCT trim(customer_id, ' ' || chr(9))), count(*)
           FROM installments GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for m, d, n in exact:
        b, rows = got[m]
        assert rows == n
        assert abs(b - d) <= 0.05 * d


def test_approx_quantiles_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.loan_category: r for r in history.approx_payment_ratio_quantiles(spark, data_dir).collect()}
    con = duck(data_dir)
    from repayscore.plans.sql_common import CURRENT_STORED_CATEGORY_CTE, with_ctes

    ratios = con.execute(
        with_ctes(CURRENT_STORED_CATEGORY_CTE)
        + """ SELECT loan_category, list(payment_amount_in_usd / due_amount_in_usd ORDER BY 1) FROM cur
        WHERE payment_amount_in_usd IS NOT NULL AND loan_category IN ('Personal','Auto','Student') GROUP BY 1"""
    ).fetchall()
    assert set(got) == {c for c, _ in ratios}
    for cat, values in ratios:
        values = sorted(values)
        n = len(values)
        assert got[cat].rows == n
        for q, v in ((0.25, got[cat].q25), (0.5, got[cat].q50), (0.75, got[cat].q75)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
