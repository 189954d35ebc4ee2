"""Export sinks: exact round trips, formats on disk, and the Avro enum."""

from __future__ import annotations

import glob
import hmac
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from repayscore.plans import exports, inputs
from repayscore.plans.scoring import PENALTY_EVIDENCE_SQL, penalty_evidence, penalty_report_rows
from repayscore.sources import avro_files, csv_files, text_files
from tests.oracle import assert_same


@pytest.mark.parametrize("name", [
    "export_loans_csv", "export_spend_csv", "score_source_csv", "avro_round_trip", "spend_avro_round_trip",
    "export_dimension_text", "scan_dimension_text",
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(exports, name)(spark, data_dir), getattr(exports, f"{name.upper()}_SQL"), data_dir)


def test_csv_layout_and_overwrite(spark, sf001, scratch):
    out = f"{scratch}/loans"
    first = sorted(exports.export_loans_csv(spark, sf001, out).collect())
    again = sorted(exports.export_loans_csv(spark, sf001, out).collect())
    assert first == again
    parts = [p for p in glob.glob(f"{out}/*.csv") if os.path.getsize(p) > 0]
    assert parts
    for p in parts:
        with open(p, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == csv_files.HEADER
        assert lines[0].count(", ") == 9
        assert all('"' not in ln for ln in lines)
        assert all(ln.count(",") == 9 for ln in lines[1:])


def test_csv_reads_dirty_values(spark, scratch):
    # Made-up delivery text for the test: padded and unpadded dates, spaces,
    # a blank line, a zero payment written as "00", and an id with leading zeros.
    path = f"{scratch}/dirty"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write(csv_files.HEADER + "\n")
        fh.write(" 0000000019 , Ann , Lee ,abc,Auto,6,100,03-02-2021,3-02-2021,00\n")
        fh.write("   \n")
        fh.write("000000006X,Bo,Ek,abd,Personal,6,100,22-01-2021,1-2-2021,95\n")
    rows = {r.loan_id: r for r in csv_files.read_loans_csv(spark, path).collect()}
    assert rows["abc"].customer_id == "0000000019"
    assert rows["abc"].payment_amount_in_usd == 0
    assert rows["abc"].due_date == rows["abc"].payment_date
    assert rows["abd"].customer_id == "000000006X"
    assert str(rows["abd"].payment_date) == "2021-02-01"


def test_avro_appends_and_counts_withheld_rows(spark, sf001, scratch):
    path = f"{scratch}/avro"
    loans = inputs.current(spark, sf001).select(*csv_files.schemas.LOAN_COLUMNS)
    known = loans.where(F.col("loan_category").isin("Personal", "Auto", "Student"))
    bad = known.limit(1).withColumn("loan_category", F.lit("Boat"))
    assert avro_files.write_loans_avro(known.unionByName(bad), path) == {"category": 1}
    n1 = avro_files.read_avro(spark, path).count()
    avro_files.write_loans_avro(known, path)
    assert avro_files.read_avro(spark, path).count() == 2 * n1 == 2 * known.count()


def test_spend_that_avro_cannot_hold_is_counted_by_reason(spark, sf001, scratch):
    one = inputs.spend(spark, sf001).where("available_money_in_usd is not null").limit(1)
    rows = one.unionByName(one.withColumn("spend_rate", F.lit("low"))).unionByName(one.withColumn("first_name", F.lit(None).cast("string")))
    assert avro_files.write_spend_avro(rows, f"{scratch}/spend") == {"null": 1, "tier": 1}
    assert avro_files.read_avro(spark, f"{scratch}/spend").count() == 1


# Made-up values that the file layout cannot hold, and an empty name that it can.
@pytest.mark.parametrize(("name", "written"), [("Lee, Jr", 0), ("Lee\nJr", 0), ("Lee\rJr", 0), ("", 1), ("Łi 李", 1)])
def test_csv_withholds_what_has_no_line(spark, sf001, scratch, name, written):
    loans = inputs.current(spark, sf001).select(*csv_files.schemas.LOAN_COLUMNS)
    one = loans.limit(1).withColumn("last_name", F.lit(name))
    withheld = csv_files.write_loans_csv(one, f"{scratch}/loans")
    assert withheld.count() == 1 - written
    assert [r.last_name for r in csv_files.read_loans_csv(spark, f"{scratch}/loans").collect()] == [name] * written


def test_loan_files_without_payment_amounts_are_refused(spark, sf001, scratch):
    os.makedirs(f"{scratch}/nine")
    with open(f"{scratch}/nine/part.csv", "w", encoding="utf-8") as fh:
        fh.write(", ".join(csv_files.schemas.LOAN_COLUMNS[:-1]) + "\n1,Ann,Lee,abc,Auto,6,100,03-02-2021,3-02-2021\n")
    exports.export_spend_csv(spark, sf001, f"{scratch}/spend")
    with pytest.raises(Exception, match="field_count"):
        exports.score_csv_files(spark, f"{scratch}/nine", f"{scratch}/spend", f"{scratch}/report")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_from_avro_files(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    for _ in range(2):  # a rerun replaces everything
        assert_same(exports.score_source_avro(spark, data_dir, scratch), exports.SCORE_SOURCE_AVRO_SQL, data_dir)
    withheld = {(r.table, r.reason) for r in spark.read.parquet(f"{scratch}/withheld").collect()}
    assert withheld == {("installments", "category"), ("monthly_spend", "null"), ("monthly_spend", "tier")}


def test_avro_loans_without_payment_amounts_are_refused(spark, sf001, scratch):
    exports.score_source_avro(spark, sf001, scratch)
    avro_files.read_avro(spark, f"{scratch}/loans").drop("payment_amount_in_usd").write.format(avro_files.AVRO).save(f"{scratch}/nine")
    with pytest.raises(ValueError, match="payment_amount_in_usd"):
        exports.score_avro_files(spark, f"{scratch}/nine", f"{scratch}/monthly_spend", f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_copies_hide_borrowers_and_keep_scores(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    copy = exports.shareable_history(spark, data_dir, "made-up secret", scratch).collect()
    rows = spark.read.parquet(f"{data_dir}/installments.parquet").collect()
    new_id = lambda old: old and hmac.new(b"made-up secret", old.strip(" \t").encode(), "sha256").hexdigest()
    hide = lambda r: (new_id(r[0]), "", "", new_id(r[3]), *r[4:])
    assert Counter(map(tuple, copy)) == Counter(hide(r) for r in rows)
    scores = {(new_id(r.customer_id), r.cause_points, r.total_points) for r in penalty_report_rows(spark, data_dir).collect()}
    assert {tuple(r) for r in penalty_report_rows(spark, scratch).collect()} == scores


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_evidence_of_points(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    found = penalty_evidence(spark, data_dir, scratch)
    assert_same(found, PENALTY_EVIDENCE_SQL, data_dir)
    totals = {r.customer_id: r.total_points for r in penalty_report_rows(spark, data_dir).collect()}
    causes = {(r.customer_id, r.cause, r.points) for r in found.collect()}
    assert totals == {c: sum(p for k, _, p in causes if k == c) for c, _, _ in causes}
    assert spark.read.option("header", True).csv(scratch).count() == found.count()


def test_avro_rejects_unknown_category_when_forced(spark, scratch):
    df = spark.createDataFrame(
        [("1", "a", "b", "l", "Boat", 6, 100, "01-01-2021", None, 1)],
        "customer_id string, first_name string, last_name string, loan_id string, loan_category string, "
        "nr_of_months int, due_amount_in_usd int, due_date string, payment_date string, payment_amount_in_usd int",
    )
    with pytest.raises(Exception):
        df.write.format(avro_files.AVRO).option("avroSchema", csv_files.schemas.LOAN_AVRO_SCHEMA).save(f"{scratch}/x")


def test_dimension_text_round_trip(spark, sf001, scratch):
    out = f"{scratch}/dims"
    exports.export_dimension_text(spark, sf001, out).collect()
    b = text_files.read_borrower_lines(spark, f"{out}/borrowers")
    from repayscore.sources import tables

    assert sorted(b.collect()) == sorted(tables.borrowers(spark, sf001).collect())
    cal = text_files.read_calendar_lines(spark, f"{out}/calendar")
    assert sorted(cal.collect()) == sorted(tables.month_calendar(spark, sf001).collect())
