"""Streaming jobs: results equal the batch jobs after any number of restarts,
and no input file is processed twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from repayscore.plans import deliveries, scoring, streams
from repayscore.streaming import installments as inst
from repayscore.streaming import landing as land
from repayscore.streaming import versions
from tests.oracle import assert_same


def _split_by_arrival(spark, src_table: str, order_col: str, out_dir: str, parts: int, whole=None) -> list[str]:
    """Write a table as ``parts`` Parquet files, each holding a slice of arrival
    order; rows sharing the ``whole`` column stay in one slice."""
    df = spark.read.parquet(src_table)
    if whole:
        units = df.groupBy(whole).agg(F.min(order_col).alias("_o"))
        units = units.withColumn("_slice", F.ntile(parts).over(Window.orderBy("_o", whole)))
        ranked = df.join(units.select(whole, "_slice"), whole)
    else:
        ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(out_dir, f"slice-{i:03d}")
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(paths: list[str], source: str, upto: int):
    """Move the first ``upto`` slices into the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                dst = os.path.join(source, os.path.basename(p) + ".parquet")
                if not os.path.exists(dst):
                    os.link(os.path.join(p, f), dst)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_penalty_report_survives_restarts(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    slices = _split_by_arrival(spark, f"{data_dir}/installments.parquet", "received_at", f"{scratch}/slices", 4)
    source, root = f"{scratch}/source", f"{scratch}/out"
    avail = scoring.inputs.available(spark, data_dir)
    for upto in (1, 3, 4, 4):
        _stage(slices, source, upto)
        q = inst.run_penalty_report_stream(spark, inst.installment_stream(spark, source, max_files_per_trigger=1), avail, root)
        q.awaitTermination()
    got = sorted(inst.current_report(spark, root).collect())
    want = sorted(scoring.penalty_report_rows(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["odd"])
def test_alerts_and_counts_survive_restarts(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    slices = _split_by_arrival(spark, f"{data_dir}/installments.parquet", "received_at", f"{scratch}/slices", 3)
    source = f"{scratch}/source"
    for upto in (1, 2, 3):
        _stage(slices, source, upto)
        inst.late_alerts_stream(inst.installment_stream(spark, source), f"{scratch}/alerts").awaitTermination()
        inst.arrival_counts_stream(inst.installment_stream(spark, source), f"{scratch}/counts").awaitTermination()
    assert_same(inst.current_alerts(spark, f"{scratch}/alerts"), streams.STREAMING_LATE_ALERTS_SQL, data_dir)
    assert_same(inst.current_counts(spark, f"{scratch}/counts"), streams.STREAMING_ARRIVAL_COUNTS_SQL, data_dir)


def test_landing_files_loaded_once(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    slices = _split_by_arrival(
        spark, f"{data_dir}/landing_lines.parquet", "landed_at", f"{scratch}/slices", 3, whole="file_name"
    )
    source, root = f"{scratch}/source", f"{scratch}/out"
    for upto in (1, 3):
        _stage(slices, source, upto)
        land.run_landing_stream(land.landing_stream(spark, source, max_files_per_trigger=1), root).awaitTermination()
    # The same deliveries arriving again under a new source file are not loaded twice.
    again = os.path.join(source, "again.parquet")
    first = [f for f in os.listdir(source) if f.endswith(".parquet")][0]
    os.link(os.path.join(source, first), again)
    land.run_landing_stream(land.landing_stream(spark, source), root).awaitTermination()
    loans = land.loaded(spark, root, "loans").drop("batch")
    want_loans = deliveries.ingest_loan_files(spark, data_dir, f"{scratch}/batch_loans")
    assert sorted(loans.collect()) == sorted(want_loans.collect())
    q = land.loaded(spark, root, "quarantine")
    assert sorted(q.collect()) == sorted(deliveries.quarantine_bad_lines(spark, data_dir).collect())
    assert_same(land.loaded(spark, root, "status"), streams.STREAMING_INGEST_LANDING_SQL, data_dir)


def test_registered_stream_jobs(spark, sf001):
    assert_same(streams.streaming_penalty_report(spark, sf001), streams.STREAMING_PENALTY_REPORT_SQL, sf001)
    assert_same(streams.streaming_ingest_landing(spark, sf001), streams.STREAMING_INGEST_LANDING_SQL, sf001)


def _as_folders(spark, data_dir, out, names, parts=3):
    for name in names:
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(parts).write.parquet(f"{out}/{name}.parquet")
    return out


def test_tables_stored_as_folders_are_read_whole(spark, sf001, scratch):
    folder = _as_folders(spark, sf001, f"{scratch}/data", ["installments", "monthly_spend", "landing_lines"])
    assert_same(streams.streaming_penalty_report(spark, folder), streams.STREAMING_PENALTY_REPORT_SQL, sf001)
    assert_same(streams.streaming_late_alerts(spark, folder), streams.STREAMING_LATE_ALERTS_SQL, sf001)
    assert_same(streams.streaming_arrival_counts(spark, folder), streams.STREAMING_ARRIVAL_COUNTS_SQL, sf001)
    assert_same(streams.streaming_ingest_landing(spark, folder), streams.STREAMING_INGEST_LANDING_SQL, sf001)


def test_a_landing_file_split_over_batches_is_loaded_whole_and_once(spark, sf001, scratch):
    source = _as_folders(spark, sf001, f"{scratch}/data", ["landing_lines"]) + "/landing_lines.parquet"
    for _ in range(2):
        land.run_landing_stream(land.landing_stream(spark, source, max_files_per_trigger=1), f"{scratch}/out").awaitTermination()
    assert_same(land.loaded(spark, f"{scratch}/out", "status"), streams.STREAMING_INGEST_LANDING_SQL, sf001)


def test_an_unreadable_commit_stops_the_job(spark, scratch):
    versions.commit(spark, scratch, 0)
    assert versions.last_committed(spark, scratch) == 0
    assert versions.last_committed(spark, f"{scratch}/new") is None
    for name in os.listdir(f"{scratch}/_commits/batch=0"):
        if name.endswith(".parquet"):
            with open(f"{scratch}/_commits/batch=0/{name}", "wb") as f:
                f.write(b"deliberately damaged for the test")
            os.unlink(f"{scratch}/_commits/batch=0/.{name}.crc")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        versions.last_committed(spark, scratch)


def _written_by(root: str, batch_id: int) -> int:
    """Bytes in the Parquet files that a batch added."""
    found = 0
    for folder, _, names in os.walk(root):
        if os.path.basename(folder) in (f"batch={batch_id}", f"merged={batch_id}"):
            found += sum(os.path.getsize(f"{folder}/{name}") for name in names if name.endswith(".parquet"))
    return found


def test_a_batch_writes_as_much_on_a_longer_history(spark, data_root, scratch):
    written = {}
    for name in ("sf0.001", "sf0.01"):
        data_dir, root = f"{data_root}/{name}", f"{scratch}/{name}"
        rows = spark.read.parquet(f"{data_dir}/installments.parquet")
        update = inst.PenaltyReportUpdater(scoring.inputs.available(spark, data_dir), root)
        update(rows, 0)
        later = rows.where("payment_amount_in_usd is not null").orderBy(F.xxhash64("loan_id", "due_date")).limit(200)
        later = later.withColumns({"received_at": F.expr("received_at + interval 9 years"), "payment_amount_in_usd": F.lit(0)})
        later.write.parquet(f"{scratch}/{name}-later")
        later = spark.read.parquet(f"{scratch}/{name}-later")
        update(later, 1)
        written[name] = _written_by(root, 1)
    assert written["sf0.01"] < 1.5 * written["sf0.001"]
    rows.unionByName(later).write.parquet(f"{scratch}/data/installments.parquet")
    spark.read.parquet(f"{data_dir}/monthly_spend.parquet").write.parquet(f"{scratch}/data/monthly_spend.parquet")
    assert sorted(inst.current_report(spark, root).collect()) == sorted(scoring.penalty_report_rows(spark, f"{scratch}/data").collect())


def test_parts_are_merged_by_size(spark, scratch):
    table = versions.Table("t", "k long, n long, batch_id long", versions.newest("k"), "n > 0")
    expected = {}
    for batch in range(13):
        rows = [(k, (batch * k) % 4, batch) for k in range(batch % 5, 30, 5)]
        expected |= {k: n for k, n, _ in rows}
        log = versions.ChangeLog.at(spark, scratch, before=batch)
        log.append(spark.createDataFrame(rows, table.schema), table, batch)
        log.commit(batch)
        sizes = [rows for _, rows in log.parts["t"]]
        assert all(sum(sizes[i + 1 :]) < size for i, size in enumerate(sizes))
    assert {r.k: r.n for r in versions.ChangeLog.at(spark, scratch).read(table).collect()} == {k: n for k, n in expected.items() if n}
