"""Streaming jobs run over a data folder until its files are consumed.

Each job reads its table as a stream (availableNow trigger), checkpoints in a
fresh folder under the shared folder, and returns the committed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repayscore.plans import inputs
from repayscore.plans.scoring import PENALTY_REPORT_SQL
from repayscore.plans.sql_common import CURRENT_CTE, LANDING_CTE, with_ctes
from repayscore.session import run_dir
from repayscore.sources import tables
from repayscore.streaming import installments as inst
from repayscore.streaming import landing as land


def stored(data_dir: str, name: str) -> str:
    """A stored table as a stream's source, whether it is one file or a folder of files.

    A streaming source takes a plain path for a folder; a pattern (here one
    that matches only the table itself) may name either.
    """
    path = tables.table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def streaming_penalty_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_dir(spark, "streaming_penalty_report")
    s = inst.installment_stream(spark, stored(data_dir, "installments"))
    inst.run_penalty_report_stream(spark, s, inputs.available(spark, data_dir), root).awaitTermination()
    return inst.current_report(spark, root)


def streaming_late_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_dir(spark, "streaming_late_alerts")
    s = inst.installment_stream(spark, stored(data_dir, "installments"))
    inst.late_alerts_stream(s, root).awaitTermination()
    return inst.current_alerts(spark, root)


def streaming_arrival_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_dir(spark, "streaming_arrival_counts")
    s = inst.installment_stream(spark, stored(data_dir, "installments"))
    inst.arrival_counts_stream(s, root).awaitTermination()
    return inst.current_counts(spark, root)


def streaming_ingest_landing(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_dir(spark, "streaming_ingest_landing")
    s = land.landing_stream(spark, stored(data_dir, "landing_lines"))
    land.run_landing_stream(s, root).awaitTermination()
    return land.loaded(spark, root, "status")


# ---------------------------------------------------------------------------
# DuckDB statements of the final results, over views named after the tables.

STREAMING_PENALTY_REPORT_SQL = PENALTY_REPORT_SQL
STREAMING_LATE_ALERTS_SQL = with_ctes(CURRENT_CTE) + """
, first_late AS (SELECT loan_id, due_date, min(received_at) AS alerted_at FROM typed
                 WHERE payment_date > due_date GROUP BY loan_id, due_date)
SELECT c.loan_id, c.due_date, c.customer_id, CAST(c.payment_date - c.due_date AS INT) AS days_late, f.alerted_at
FROM cur c JOIN first_late f USING (loan_id, due_date) WHERE c.payment_date > c.due_date"""
STREAMING_ARRIVAL_COUNTS_SQL = with_ctes(CURRENT_CTE) + """
SELECT time_bucket(INTERVAL 1 DAY, received_at::TIMESTAMP) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE payment_date > due_date) AS late,
       count(*) FILTER (WHERE payment_amount_in_usd = 0) AS missed
FROM typed GROUP BY 1"""
STREAMING_INGEST_LANDING_SQL = with_ctes(LANDING_CTE) + """
SELECT file_name, line_no, kind, status FROM judged WHERE status <> 'skipped'"""
