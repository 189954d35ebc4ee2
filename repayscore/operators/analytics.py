"""Portfolio and behaviour analytics over the current installment history.

All of these are aggregations keyed by loan, borrower, month or category.
Where a result needs a figure over the whole table (a share, a rank among all
borrowers) it is computed as a scalar subquery or from a small aggregate of
distinct values, never with a window spanning every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repayscore import schemas
from repayscore.functions import month_of

# Bands of days past the due date for the lateness histogram: (label, low, high).
LATENESS_BANDS = (("1-7", 1, 7), ("8-14", 8, 14), ("15-30", 15, 30), ("31-60", 31, 60), ("61+", 61, None))


def _late(c_pay="payment_date", c_due="due_date") -> Column:
    return F.coalesce(F.col(c_pay) > F.col(c_due), F.lit(False))


def _valid_category() -> Column:
    return F.col("loan_category").isin(*schemas.LOAN_CATEGORIES)


def month_index(c: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    col = F.col(c) if isinstance(c, str) else c
    return F.year(col) * 12 + F.month(col) - 1


def loan_status(current: DataFrame) -> DataFrame:
    paid = F.col("payment_amount_in_usd")
    has_pay = paid.isNotNull()
    last = F.max_by(F.struct("customer_id", "nr_of_months"), F.struct("due_date", "received_at"))
    g = current.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("installments"),
        F.sum(F.when(has_pay, F.col("due_amount_in_usd"))).cast("long").alias("due"),
        F.sum(paid).cast("long").alias("paid"),
        F.count_if(paid == 0).cast("long").alias("missed"),
        F.count_if(_late()).cast("long").alias("late"),
        F.max("due_date").alias("last_due"),
        last.alias("last"),
    )
    return g.select(
        "loan_id",
        F.col("last.customer_id").alias("customer_id"),
        "installments",
        "due",
        "paid",
        "missed",
        "late",
        "last_due",
        (F.col("installments") == F.col("last.nr_of_months")).alias("complete"),
    )


def portfolio_by_category(current: DataFrame) -> DataFrame:
    paid = F.col("payment_amount_in_usd")
    cat = F.when(_valid_category(), F.col("loan_category")).otherwise(F.lit("invalid"))
    g = current.groupBy(cat.alias("loan_category"), F.year("due_date").alias("due_year")).agg(
        F.count_distinct("loan_id").alias("loans"),
        F.count(F.lit(1)).alias("installments"),
        F.sum(F.when(paid.isNotNull(), F.col("due_amount_in_usd"))).cast("long").alias("due"),
        F.sum(paid).cast("long").alias("paid"),
        F.count_if(paid == 0).alias("missed"),
        F.count_if(_late()).alias("late"),
    )
    return g.select(
        "loan_category",
        F.col("due_year").cast("int"),
        F.col("loans").cast("long"),
        "installments",
        "due",
        "paid",
        (F.col("missed") / F.col("installments")).alias("missed_share"),
        (F.col("late") / F.col("installments")).alias("late_share"),
    )


def late_rate_by_month(current: DataFrame) -> DataFrame:
    g = current.groupBy(month_of("due_date").alias("month")).agg(
        F.count(F.lit(1)).alias("installments"),
        F.count_if(_late()).cast("long").alias("late"),
        F.count_if(F.col("payment_amount_in_usd") == 0).cast("long").alias("missed"),
    )
    return g.withColumn("late_rate", F.col("late") / F.col("installments"))


def with_lateness(current: DataFrame) -> DataFrame:
    """Adds ``late`` (0/1) and ``days_late`` (days past due when late, else 0)."""
    late = _late()
    return current.withColumn("late", late.cast("int")).withColumn(
        "days_late", F.when(late, F.datediff("payment_date", "due_date")).otherwise(F.lit(0)).cast("int")
    )


def lateness_band(days: Column) -> Column:
    expr = None
    for label, lo, hi in LATENESS_BANDS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def days_late_histogram(current: DataFrame) -> DataFrame:
    days = F.datediff("payment_date", "due_date")
    late = current.where(_late()).select(days.alias("days"))
    return late.groupBy(lateness_band(F.col("days")).alias("band")).agg(
        F.count(F.lit(1)).alias("installments"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def missed_streaks(current: DataFrame) -> DataFrame:
    """Longest run of zero payments in consecutive months, per loan.

    A window per loan: partitions hold one loan's installments, so their size
    is bounded by the loan's length, not by the borrower's volume.
    """
    w = Window.partitionBy("loan_id").orderBy("due_date")
    mi = month_index("due_date")
    zero = F.coalesce(F.col("payment_amount_in_usd") == 0, F.lit(False))
    rows = current.select("loan_id", "customer_id", "due_date", mi.alias("mi"), zero.alias("zero"))
    prev_zero = F.lag("zero").over(w)
    prev_mi = F.lag("mi").over(w)
    continues = F.coalesce(prev_zero & (F.col("mi") - prev_mi == 1), F.lit(False))
    rows = rows.withColumn("start", F.col("zero") & ~continues)
    rows = rows.withColumn("run", F.sum(F.col("start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = rows.where("zero").groupBy("loan_id", "run").agg(
        F.count(F.lit(1)).alias("len"), F.min("due_date").alias("run_start"), F.max("customer_id").alias("customer_id")
    )
    best = runs.groupBy("loan_id").agg(
        F.max(F.struct(F.col("len"), (-F.unix_date("run_start")).alias("neg_start"), F.col("customer_id"))).alias("b")
    )
    return best.select(
        "loan_id",
        F.col("b.customer_id").alias("customer_id"),
        F.col("b.len").cast("int").alias("longest_run"),
        F.date_from_unix_date(-F.col("b.neg_start")).alias("run_start"),
    )


def rolling_late_3m(current: DataFrame) -> DataFrame:
    """Late installments per borrower and month, plus the two calendar months before.

    Installments are first folded to one row per borrower and month, so the
    window sees at most one row per calendar month of each borrower.
    """
    cm = current.groupBy("customer_id", month_of("due_date").alias("month")).agg(
        F.count_if(_late()).cast("long").alias("late")
    )
    w = Window.partitionBy("customer_id").orderBy(month_index("month")).rangeBetween(-2, 0)
    return cm.select("customer_id", "month", "late", F.sum("late").over(w).cast("long").alias("late_3m"))


def first_late_payment(current: DataFrame) -> DataFrame:
    late = current.where(_late())
    first = late.groupBy("customer_id").agg(
        F.min(F.struct("due_date", "loan_id", F.datediff("payment_date", "due_date").alias("days"))).alias("f")
    )
    return first.select(
        "customer_id",
        F.col("f.due_date").alias("first_late_due"),
        F.col("f.loan_id").alias("loan_id"),
        F.col("f.days").cast("int").alias("days_late"),
    )


def affordability_gap(current: DataFrame, avail: DataFrame) -> DataFrame:
    cm = current.groupBy("customer_id", month_of("due_date").alias("month")).agg(
        F.sum("due_amount_in_usd").cast("long").alias("due"),
        F.count_if(F.col("payment_amount_in_usd") == 0).cast("long").alias("missed"),
    )
    j = cm.join(avail, ["customer_id", "month"]).where(F.col("avail").isNotNull() & (F.col("due") > F.col("avail")))
    return j.select(
        "customer_id", "month", "due", F.col("avail").cast("int"), (F.col("due") - F.col("avail")).alias("gap"), "missed"
    )


def monthly_collections(current: DataFrame) -> DataFrame:
    rows = current.where(F.col("payment_amount_in_usd").isNotNull() & _valid_category())
    g = rows.groupBy(month_of("due_date").alias("month"), "loan_category").agg(
        F.sum("due_amount_in_usd").cast("long").alias("due"),
        F.sum("payment_amount_in_usd").cast("long").alias("paid"),
        F.count_if(F.col("payment_amount_in_usd") > F.col("due_amount_in_usd")).cast("long").alias("overpaid"),
    )
    return g.select("month", "loan_category", "due", "paid", (F.col("paid") / F.col("due")).alias("rate"), "overpaid")


def late_arrivals(typed: DataFrame) -> DataFrame:
    """How long after the payment (or due) day each row arrived, by due month."""
    ref = F.coalesce("payment_date", "due_date")
    delay = F.floor((F.unix_seconds("received_at") - F.unix_date(ref).cast("long") * 86400) / 86400)
    rows = typed.select(month_of("due_date").alias("month"), delay.alias("delay"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > 30).cast("long").alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def approx_distinct_borrowers_by_month(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct borrowers per due month (relative error ``rsd``)."""
    return typed.groupBy(month_of("due_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd=rsd).cast("long").alias("borrowers"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_payment_ratio_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of paid/due per category; rank error at most 1/accuracy of the rows."""
    rows = current.where(F.col("payment_amount_in_usd").isNotNull() & _valid_category())
    ratio = F.col("payment_amount_in_usd") / F.col("due_amount_in_usd")
    g = rows.groupBy("loan_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(ratio, [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return g.select("loan_category", "rows", *[F.col("q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def hot_borrowers(typed: DataFrame, k: int = 10) -> DataFrame:
    """The k borrowers holding the most rows, with their share of all rows."""
    per = typed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("loan_id").cast("long").alias("loans")
    )
    total = typed.agg(F.count(F.lit(1)).alias("n")).scalar()
    top = per.orderBy(F.desc("rows"), F.asc("customer_id")).limit(k)
    pos = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("customer_id")))
    return top.select(
        pos.cast("int").alias("position"), "customer_id", "rows", "loans", (F.col("rows") / total).alias("share")
    )


def roll_rates(scorable: DataFrame) -> DataFrame:
    """Delinquency roll rates: how borrowers move between monthly states.

    A borrower-month is ``missed`` if any installment was paid 0, else
    ``late`` if any was paid after its due date, else ``on_time``. Each month
    is paired with the borrower's next calendar month (when it has
    installments); the window holds one row per month of one borrower.
    """
    cm = scorable.groupBy("customer_id", "month").agg(
        F.max((F.col("paid") == 0).cast("int")).alias("m"), F.max(F.col("late").cast("int")).alias("l")
    )
    state = F.when(F.col("m") == 1, "missed").when(F.col("l") == 1, "late").otherwise("on_time")
    cm = cm.select("customer_id", "month", month_index("month").alias("mi"), state.alias("state"))
    nxt = F.lead(F.struct("mi", "state")).over(Window.partitionBy("customer_id").orderBy("mi"))
    pairs = cm.select("month", "mi", F.col("state").alias("from_state"), nxt.alias("n")).where(
        F.col("n.mi") == F.col("mi") + 1
    )
    counts = pairs.groupBy("month", "from_state", F.col("n.state").alias("to_state")).agg(
        F.count(F.lit(1)).alias("borrowers")
    )
    total = F.sum("borrowers").over(Window.partitionBy("month", "from_state"))
    return counts.select("month", "from_state", "to_state", "borrowers", (F.col("borrowers") / total).alias("share"))
