"""Probability that a borrower's next installment is paid late.

Features are built per borrower and due month from the repayment history
(recent and lifetime lateness, misses, shortfalls, how much of the amount
due was paid) and the month's spend figures (instalments due against money
available, spending against money available). The label of a month is
whether the borrower paid any installment of the *following* calendar month
late. A logistic regression (Spark ML, trained on the executors) is fitted
on months before a cut-off and evaluated on the months after it. Then every
borrower who has installments still to come is scored from their own latest
month, so one borrower's early installment changes nothing for the others.

Windows run per borrower over one row per month, so their size is bounded
by the calendar.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repayscore.functions import month_of
from repayscore.operators.analytics import month_index
from repayscore.session import materialize

FEATURES = (
    "late_rate_3m",
    "late_rate_all",
    "missed_3m",
    "short_rate_3m",
    "paid_ratio_3m",
    "due_to_avail",
    "spend_to_avail",
    "installments",
    "late_now",
)


@dataclass
class RiskModel:
    model: object
    holdout_auc: float
    train_rows: int
    holdout_rows: int


def month_features(scorable: DataFrame, spend_months: DataFrame) -> DataFrame:
    """One row per borrower and due month with features and the next-month label.

    ``spend_months`` has one row per borrower and month with spend and
    available money (see :func:`repayscore.operators.spend.month_rows`).
    """
    cm = scorable.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("installments"),
        F.count_if("late").alias("late"),
        F.count_if(F.col("paid") == 0).alias("missed"),
        F.count_if(F.col("paid") < F.col("due")).alias("short"),
        F.sum("due").alias("due"),
        F.sum("paid").alias("paid"),
    )
    s = spend_months.select("customer_id", "month", "spend_money_in_usd", "available_money_in_usd")
    cm = cm.join(s, ["customer_id", "month"], "left").withColumn("mi", month_index("month"))
    recent = Window.partitionBy("customer_id").orderBy("mi").rangeBetween(-2, 0)
    upto = Window.partitionBy("customer_id").orderBy("mi").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.partitionBy("customer_id").orderBy("mi")

    def rate(num: str, w: Window) -> F.Column:
        return F.sum(num).over(w) / F.sum("installments").over(w)

    avail = F.col("available_money_in_usd")
    feats = cm.select(
        "customer_id",
        "month",
        "mi",
        rate("late", recent).alias("late_rate_3m"),
        rate("late", upto).alias("late_rate_all"),
        F.sum("missed").over(recent).cast("double").alias("missed_3m"),
        rate("short", recent).alias("short_rate_3m"),
        (F.sum("paid").over(recent) / F.sum("due").over(recent)).alias("paid_ratio_3m"),
        F.coalesce(F.col("due") / avail, F.lit(0.0)).alias("due_to_avail"),
        F.coalesce(F.col("spend_money_in_usd") / avail, F.lit(0.0)).alias("spend_to_avail"),
        F.col("installments").cast("double").alias("installments"),
        (F.col("late") > 0).cast("double").alias("late_now"),
        F.lead(F.struct("mi", (F.col("late") > 0).alias("any_late")), 1).over(nxt).alias("next"),
    )
    label = F.when(F.col("next.mi") == F.col("mi") + 1, F.col("next.any_late").cast("double"))
    return feats.select("*", label.alias("label"), F.col("next").isNull().alias("latest")).drop("next")


SCORED = "customer_id string, as_of_month date, p_late double, late_rate_3m double, late_rate_all double, holdout_auc double"
CALIBRATION = "decile int, rows long, mean_p_late double, observed_late_rate double"


def last_due_months(installments: DataFrame) -> DataFrame:
    """Per borrower, the month in which their longest-running loan ends: customer_id, ends.

    A loan runs for ``nr_of_months`` from its first due month.
    """
    loans = installments.groupBy("customer_id", "loan_id").agg(
        F.min(month_of("due_date")).alias("first"), F.max("nr_of_months").alias("months")
    )
    return loans.groupBy("customer_id").agg(F.max(F.add_months("first", F.col("months") - 1)).alias("ends"))


def fit(features: DataFrame, holdout_months: int = 6, seed: int = 42) -> tuple[RiskModel | None, DataFrame]:
    """Fit on labelled months before the cut-off; measure AUC on the rest.

    Returns the model and the assembled frame (so scoring reuses the assembler).
    There is no model (None) where no month lies before the cut-off.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    data = assembler.transform(materialize(features.fillna(0.0, subset=list(FEATURES))))
    labelled = data.where(F.col("label").isNotNull())
    first, last = labelled.agg(F.min("mi"), F.max("mi")).first()
    if last is None or first > last - holdout_months:
        return None, data
    cutoff = last - holdout_months
    train = labelled.where(F.col("mi") <= cutoff)
    holdout = labelled.where(F.col("mi") > cutoff)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    model = lr.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(holdout)
    )
    return RiskModel(model, float(auc), train.count(), holdout.count()), data


def score_active(risk: RiskModel | None, assembled: DataFrame, ends: DataFrame) -> DataFrame:
    """Probability of a late next installment for borrowers with installments still to come.

    ``ends`` is :func:`last_due_months`. Without a model there are no rows.
    """
    if risk is None:
        return assembled.sparkSession.createDataFrame([], SCORED)
    active = assembled.where("latest").join(ends, "customer_id").where("ends > month")
    scored = risk.model.transform(active)
    p = F.get(vector_to_array("probability"), 1)
    return scored.select(
        "customer_id",
        F.col("month").alias("as_of_month"),
        p.alias("p_late"),
        "late_rate_3m",
        "late_rate_all",
        F.lit(risk.holdout_auc).alias("holdout_auc"),
    )


def calibration(risk_model: RiskModel | None, assembled: DataFrame, holdout_months: int = 6, buckets: int = 10) -> DataFrame:
    """Observed late rate against predicted risk on the held-out months.

    Decile boundaries come from approximate quantiles of the predicted
    probability (one small aggregate; its nine values are read back), so rows
    are bucketed without a global sort or window. Without a model there are no rows.
    """
    if risk_model is None:
        return assembled.sparkSession.createDataFrame([], CALIBRATION)
    labelled = assembled.where(F.col("label").isNotNull())
    cutoff = labelled.agg(F.max("mi")).scalar() - holdout_months
    scored = risk_model.model.transform(labelled.where(F.col("mi") > cutoff)).select(
        F.get(vector_to_array("probability"), 1).alias("p"), "label"
    )
    probs = [i / buckets for i in range(1, buckets)]
    edges = scored.agg(F.percentile_approx("p", probs, 10000).alias("e")).collect()[0][0]
    bucket = F.lit(1)
    for e in sorted(set(edges)):
        bucket = bucket + F.when(F.col("p") > F.lit(e), 1).otherwise(0)
    return (
        scored.groupBy(bucket.cast("int").alias("decile"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("p").alias("mean_p_late"),
            F.avg("label").alias("observed_late_rate"),
        )
    )
