"""Streaming jobs over installment rows as they arrive.

* :class:`PenaltyReportUpdater` keeps the penalty report current. Each batch
  subtracts the installment versions that it replaces from the borrowers'
  monthly sums, adds the new ones and scores the borrowers it touches. Only
  these changes are written, so what a batch writes follows its own size. To
  find the versions it replaces, it reads the keys of the history.
* :func:`late_alerts_stream` keeps, in Spark's state store, the latest
  version of each installment and the arrival of its first late version;
  alerts are retracted when a correction makes the installment on time.
* :func:`arrival_counts_stream` counts arrivals per UTC day with a windowed
  aggregation; no watermark, so a row is counted however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore import schemas
from repayscore.functions import require_text
from repayscore.operators import rules
from repayscore.operators.current import latest_versions, scorable_installments
from repayscore.sources import tables
from repayscore.streaming import versions

SCORING_COLUMNS = ["customer_id", "loan_id", "due_amount_in_usd", "due_date", "payment_date", "payment_amount_in_usd", "received_at"]
CURRENT = (
    "customer_id string, loan_id string, due_amount_in_usd int, due_date date, payment_date date, "
    "payment_amount_in_usd int, received_at timestamp"
)
HISTORY = versions.Table("current", CURRENT, lambda changes: latest_versions(changes, count_as=None))
MONTHS = versions.Table("facts", rules.FACTS, rules.add_facts)
REPORT = versions.Table("report", "customer_id string, cause_points string, total_points long, batch_id long", versions.newest("customer_id"), "total_points > 0")
ALERTS = versions.Table(
    "alerts", "loan_id string, due_date date, customer_id string, days_late int, alerted_at timestamp, batch_id long",
    versions.newest("loan_id", "due_date"), "days_late > 0",
)


def installment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw installment rows read as a stream of the Parquet files at ``source``."""
    r = spark.readStream.schema(schemas.RAW_INSTALLMENTS)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def _late(c_pay="payment_date", c_due="due_date"):
    return F.coalesce(F.col(c_pay) > F.col(c_due), F.lit(False))


class PenaltyReportUpdater:
    """``foreachBatch`` handler that maintains the current history, monthly sums and the report."""

    def __init__(self, avail: DataFrame, root: str):
        self.avail = avail
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        log = versions.ChangeLog.at(batch.sparkSession, self.root, before=batch_id)
        typed = tables.typed_installments(batch, SCORING_COLUMNS)
        typed = typed.withColumns({c: require_text(c, c) for c in ("customer_id", "loan_id")})
        new = latest_versions(typed, count_as=None).persist()
        keys = new.select("loan_id", "due_date")
        replaced = HISTORY.merge(log.changes(HISTORY).join(keys, ["loan_id", "due_date"], "left_semi")).persist()
        merged = HISTORY.merge(replaced.unionByName(new))

        change = rules.month_facts(scorable_installments(merged))
        change = change.unionByName(rules.month_facts(scorable_installments(replaced), sign=-1))
        change = rules.add_facts(change).persist()
        borrowers = change.select("customer_id").distinct().persist()
        facts = log.changes(MONTHS).join(borrowers, "customer_id", "left_semi").unionByName(change)
        card = rules.scorecard_of_facts(rules.add_facts(facts), self.avail.join(borrowers, "customer_id", "left_semi"))
        report = borrowers.join(rules.penalty_report(card), "customer_id", "left").withColumn("batch_id", F.lit(batch_id).cast("long"))

        log.append(report, REPORT, batch_id)
        log.append(new, HISTORY, batch_id)
        log.append(change, MONTHS, batch_id)
        log.commit(batch_id)
        for df in (new, replaced, change, borrowers):
            df.unpersist()


def run_penalty_report_stream(
    spark: SparkSession, stream: DataFrame, avail: DataFrame, root: str, available_now: bool = True
):
    """Start (or resume, from ``root``'s checkpoint) the report-maintaining stream."""
    w = stream.writeStream.foreachBatch(PenaltyReportUpdater(avail, root)).option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_report(spark: SparkSession, root: str) -> DataFrame:
    """The report as of the last committed batch."""
    return versions.ChangeLog.at(spark, root).read(REPORT).select(schemas.REPORT.names)


class AlertMerger:
    """``foreachBatch`` handler adding changed installment states to the alert table."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        late = F.when(_late("latest.payment_date", "due_date"), F.datediff("latest.payment_date", "due_date")).cast("int")
        changes = updated.select(
            "loan_id",
            "due_date",
            F.col("latest.customer_id").alias("customer_id"),
            late.alias("days_late"),
            F.col("first_late_at").alias("alerted_at"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        log = versions.ChangeLog.at(updated.sparkSession, self.root, before=batch_id)
        log.append(changes.where("alerted_at is not null"), ALERTS, batch_id)  # never late: no alert to call off
        log.commit(batch_id)


def late_alerts_stream(stream: DataFrame, root: str, available_now: bool = True):
    """Stateful aggregation per installment, merged into an alert table per batch."""
    typed = tables.typed_installments(stream)
    state = typed.groupBy("loan_id", "due_date").agg(
        F.max(F.struct("received_at", "payment_date", "customer_id")).alias("latest"),
        F.min(F.when(_late(), F.col("received_at"))).alias("first_late_at"),
    )
    w = (
        state.writeStream.outputMode("update")
        .foreachBatch(AlertMerger(root))
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    return versions.ChangeLog.at(spark, root).read(ALERTS).drop("batch_id")


def arrival_counts_stream(stream: DataFrame, root: str, available_now: bool = True):
    """Daily (UTC) arrival counts; the complete result is written each batch."""
    typed = tables.typed_installments(stream)
    counts = typed.groupBy(F.window("received_at", "1 day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_late()).alias("late"),
        F.count_if(F.col("payment_amount_in_usd") == 0).alias("missed"),
    )
    out = counts.select(F.col("window.start").alias("window_start"), "rows", "late", "missed")

    def write(df: DataFrame, batch_id: int) -> None:
        versions.write_batch(df, root, "counts", batch_id)
        versions.commit(df.sparkSession, root, batch_id)

    w = out.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    return versions.read_version(
        spark,
        root,
        "counts",
        versions.last_committed(spark, root),
        spark.createDataFrame([], "window_start timestamp, rows bigint, late bigint, missed bigint"),
    )
