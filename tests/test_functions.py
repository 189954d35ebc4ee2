"""Column helpers on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from repayscore.functions import floor_div, parse_int_text, strip_ws, try_parse_day_first
from repayscore.functions.keys import composite_key, key_customer, month_label
from repayscore.sources.csv_files import read_csv_by_header


def test_keys_and_labels(spark):
    df = spark.createDataFrame([("000000006X", dt.date(2021, 2, 23))], "c string, d date")
    r = df.select(
        month_label("d").alias("a"),
        month_label("d", "MM-yyyy").alias("b"),
        composite_key("c", "d").alias("k"),
        key_customer(composite_key("c", "d")).alias("back"),
    ).collect()[0]
    assert (r.a, r.b, r.k, r.back) == ("022021", "02-2021", "000000006X/022021", "000000006X")


def test_text_numbers_dates(spark):
    rows = [(" \t12 ",), ("00",), ("-3",), ("1.5",), ("n/a",), ("",), (None,), ("99999999999",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_int_text(strip_ws("s"))).collect()]
    assert got == [12, 0, -3, None, None, None, None, None]
    d = spark.createDataFrame([("29-02-2024",), ("29-02-2100",), ("1-1-2000",)], "s string")
    assert [r[0] for r in d.select(try_parse_day_first("s")).collect()] == [dt.date(2024, 2, 29), None, dt.date(2000, 1, 1)]
    n = spark.createDataFrame([(0,), (2,), (3,), (8,)], "n int")
    assert [r[0] for r in n.select(floor_div("n", 3)).collect()] == [0, 0, 1, 2]


def test_csv_by_header_keeps_text(spark, scratch):
    # Made-up file for the test: spaced header names and an id with leading zeros.
    os.makedirs(f"{scratch}/h")
    with open(f"{scratch}/h/a.csv", "w", encoding="utf-8") as fh:
        fh.write("loan_id, customer_id, payment_amount_in_usd\n")
        fh.write("L1, 0012 ,\t00\n")
    df = read_csv_by_header(spark, f"{scratch}/h")
    assert df.columns == ["loan_id", "customer_id", "payment_amount_in_usd"]
    assert df.collect()[0].asDict() == {"loan_id": "L1", "customer_id": "0012", "payment_amount_in_usd": "00"}
    assert df.select(F.col("payment_amount_in_usd").cast("int")).collect()[0][0] == 0
