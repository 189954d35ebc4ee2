"""Late-payment risk: learn from history, score active borrowers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repayscore.operators import risk, spend
from repayscore.plans import inputs
from repayscore.sources import tables


def late_risk_model(spark: SparkSession, data_dir: str, holdout_months: int = 6) -> DataFrame:
    """Fit the late-payment model on the stored history and score every
    borrower with installments still to come."""
    feats = risk.month_features(inputs.scorable(spark, data_dir), spend.month_rows(inputs.spend(spark, data_dir)))
    model, assembled = risk.fit(feats, holdout_months)
    rows = tables.typed_installments(tables.read_installments(spark, data_dir), ["customer_id", "loan_id", "nr_of_months", "due_date"])
    return risk.score_active(model, assembled, risk.last_due_months(rows))


def borrower_risk_calibration(spark: SparkSession, data_dir: str, holdout_months: int = 6) -> DataFrame:
    """Per decile of predicted late-payment risk on held-out months, the mean
    prediction beside the observed late rate."""
    feats = risk.month_features(inputs.scorable(spark, data_dir), spend.month_rows(inputs.spend(spark, data_dir)))
    model, assembled = risk.fit(feats, holdout_months)
    return risk.calibration(model, assembled, holdout_months)
