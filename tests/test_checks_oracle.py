"""Check, schedule and spend-series jobs agree with DuckDB statements."""

from __future__ import annotations

import pytest

from repayscore.plans import checks
from tests.oracle import assert_same

CASES = [
    "validate_installments",
    "validate_monthly_spend",
    "schedule_mismatches",
    "orphan_installments",
    "name_mismatches",
    "duplicate_spend_months",
    "installment_corrections",
    "installment_schedule",
    "missing_installments",
    "borrower_exposure",
    "tier_changes",
    "fill_missing_spend_months",
    "spend_coverage_gaps",
    "profile_table",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(checks, name)(spark, data_dir), getattr(checks, f"{name.upper()}_SQL"), data_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_month_grid(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(checks.customer_month_grid(spark, data_dir), checks.CUSTOMER_MONTH_GRID_SQL, data_dir)
