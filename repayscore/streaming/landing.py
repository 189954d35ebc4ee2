"""Continuous ingest of landing files.

Landing lines arrive as a stream of Parquet files (file_name, line_no, line,
landed_at). Lines already loaded are dropped by file name and line number, as
one file's lines may come in several batches; Spark's state store remembers
them, so no batch reads what earlier ones wrote. Each micro-batch judges the
others with the same rules as the batch loaders and writes accepted loan rows,
accepted spend rows, the quarantine and a per-line status table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore import schemas
from repayscore.operators import landing
from repayscore.streaming import versions


def landing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schemas.LANDING_LINES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


class LandingLoader:
    """``foreachBatch`` handler: judge lines that were not loaded before, write outputs."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        judged = landing.judge_lines(batch).persist()
        versions.write_batch(landing.accepted_loans(judged), self.root, "loans", batch_id)
        versions.write_batch(landing.accepted_spend(judged), self.root, "monthly_spend", batch_id)
        versions.write_batch(landing.quarantine(judged), self.root, "quarantine", batch_id)
        status = judged.where(F.col("status") != "skipped").select("file_name", "line_no", "kind", "status")
        versions.write_batch(status, self.root, "status", batch_id)
        judged.unpersist()
        versions.commit(spark, self.root, batch_id)


def run_landing_stream(stream: DataFrame, root: str, available_now: bool = True):
    lines = stream.dropDuplicates(["file_name", "line_no"])
    w = lines.writeStream.foreachBatch(LandingLoader(root)).option("checkpointLocation", f"{root}/_checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def loaded(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All committed batches of one output table (loans, monthly_spend, quarantine, status)."""
    return versions.read_all_batches(spark, root, table, versions.last_committed(spark, root))
