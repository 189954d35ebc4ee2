"""The delivered-line judge agrees with a plain-Python statement of the rules
on generated lines (made-up values, many of them deliberately malformed)."""

from __future__ import annotations

import calendar
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from repayscore import schemas
from repayscore.operators import landing

INT_RE = re.compile(r"[+-]?[0-9]+")
DATE_RE = re.compile(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})")


def _int_ok(s: str) -> bool:
    return bool(INT_RE.fullmatch(s)) and -(2**31) <= int(s) < 2**31


def _date_ok(s: str) -> bool:
    m = DATE_RE.fullmatch(s)
    if not m:
        return False
    d, mo, y = (int(x) for x in m.groups())
    return 1 <= mo <= 12 and y >= 1 and 1 <= d <= calendar.monthrange(y, mo)[1]


def brute_force(kind: str, line: str) -> tuple[str, str | None]:
    text = line[:-1] if line.endswith("\r") else line
    if text.strip() == "":
        return "skipped", None
    fields = [f.strip(" \t") for f in text.split(",")]
    names = schemas.LOAN_COLUMNS if kind == "loans" else schemas.SPEND_COLUMNS
    if fields == list(names):
        return "skipped", None
    if len(fields) != len(names):
        return "rejected", "field_count"
    at = dict(zip(names, fields))
    keys = ("customer_id", "loan_id") if kind == "loans" else ("customer_id",)
    if any(at[k] == "" for k in keys):
        return "rejected", "missing_key"
    ints = schemas.LOAN_INT_COLUMNS if kind == "loans" else schemas.SPEND_INT_COLUMNS
    if not all(_int_ok(at[n]) for n in ints):
        return "rejected", "bad_integer"
    dates = schemas.LOAN_DATE_COLUMNS if kind == "loans" else ("month",)
    if not all(_date_ok(at[n]) for n in dates):
        return "rejected", "bad_date"
    return "accepted", None


pad = st.sampled_from(["", " ", "\t", " \t "])
ints = st.one_of(st.integers(-5, 500).map(str), st.sampled_from(["00", "1.5", "n/a", "", "+7", "99999999999"]))
dates = st.one_of(
    st.builds(lambda d, m, y: f"{d}-{m:02d}-{y}", st.integers(0, 32), st.integers(0, 13), st.integers(2019, 2025)),
    st.sampled_from(["31-02-2024", "29-02-2024", "29-02-2023", "2024-01-01", "", "1-1-2021"]),
)
ids = st.sampled_from(["0012345678", "000000006X", "", " ", "abc"])
text = st.sampled_from(["Ann", "Lee", "Måe", "", "Auto", "Boat"])


def _loan_fields():
    return st.tuples(ids, text, text, ids, text, ints, ints, dates, dates, ints)


def _spend_fields():
    return st.tuples(ids, text, text, text, text, ints, ints, dates)


def _line(fields_st):
    return st.builds(
        lambda fs, p, extra, cr: ",".join(p + f + p for f in fs) + extra + ("\r" if cr else ""),
        fields_st,
        pad,
        st.sampled_from(["", ",", ",x"]),
        st.booleans(),
    )


lines = st.lists(
    st.one_of(
        st.tuples(st.just("loans"), _line(_loan_fields())),
        st.tuples(st.just("monthly_spend"), _line(_spend_fields())),
        st.tuples(st.sampled_from(["loans", "monthly_spend"]), st.sampled_from(["", "   ", "\t\r"])),
        st.tuples(st.just("loans"), st.just(", ".join(schemas.LOAN_COLUMNS) + "\r")),
        st.tuples(st.just("monthly_spend"), st.just(" , ".join(schemas.SPEND_COLUMNS))),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines)
def test_judge_matches_brute_force(spark, generated):
    rows = [
        (f"landing/{kind}/f{i % 3}.csv", i, line, None) for i, (kind, line) in enumerate(generated)
    ]
    df = spark.createDataFrame(rows, schemas.LANDING_LINES)
    got = {r.line_no: (r.status, r.reason) for r in landing.judge_lines(df).collect()}
    want = {i: brute_force(kind, line) for i, (kind, line) in enumerate(generated)}
    assert got == want
