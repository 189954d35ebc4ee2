"""Jobs over delivered files: ingest, quarantine, merges and rescoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore import schemas
from repayscore.functions import month_of
from repayscore.operators import landing, merge, rules
from repayscore.plans import inputs
from repayscore.session import materialize, run_dir
from repayscore.plans.sql_common import AVAIL_CTE, CURRENT_CTE, LANDING_CTE, with_ctes
from repayscore.sources import tables
from repayscore.streaming import versions


def judged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.judge_lines(tables.read_table(spark, data_dir, "landing_lines"))


def ingest_loan_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load delivered loan files: accepted rows are written as a typed Parquet
    table and rejected lines to a quarantine table; returns the accepted rows."""
    out = out_dir or run_dir(spark, "ingest_loan_files")
    j = judged_lines(spark, data_dir)
    landing.accepted_loans(j).write.mode("overwrite").parquet(f"{out}/accepted")
    landing.quarantine(j).where(F.col("kind") == "loans").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/accepted")


def ingest_spend_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load delivered spend files; accepted rows and quarantine written as tables."""
    out = out_dir or run_dir(spark, "ingest_spend_files")
    j = judged_lines(spark, data_dir)
    landing.accepted_spend(j).write.mode("overwrite").parquet(f"{out}/accepted")
    landing.quarantine(j).where(F.col("kind") == "monthly_spend").write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/accepted")


def delivery_latency_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: data lines accepted and rejected, and for loan files
    how many days after the due date its installments arrived (median and
    largest), to rank delivery sources by quality and timeliness."""
    j = judged_lines(spark, data_dir)
    counts = j.where(F.col("status") != "skipped").groupBy("file_name", "kind").agg(
        F.min("landed_at").alias("landed_at"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
    )
    loans = landing.accepted_loans(j)
    days = F.floor((F.unix_seconds("landed_at") - F.unix_date("due_date").cast("long") * 86400) / 86400)
    lag = loans.groupBy("file_name").agg(
        F.percentile_approx(days, 0.5, 10000).cast("int").alias("median_days_after_due"),
        F.max(days).cast("int").alias("max_days_after_due"),
    )
    return counts.join(lag, "file_name", "left").select(
        "file_name", "kind", "landed_at", "accepted", "rejected", "median_days_after_due", "max_days_after_due"
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.quarantine(judged_lines(spark, data_dir))


def scan_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_by_header(tables.read_table(spark, data_dir, "landing_lines"))


def _delivered(spark: SparkSession, data_dir: str, judged: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    j = judged if judged is not None else judged_lines(spark, data_dir)
    return landing.accepted_loans(j), landing.accepted_spend(j)


def _stored_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """All stored installment rows in merge layout, older versions included: one merge sorts them out."""
    typed = tables.typed_installments(tables.read_installments(spark, data_dir), columns)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.LOANS.fields if f.name not in typed.columns]
    return merge.history_from_current(typed.select("*", *missing))


def merged_installments(spark: SparkSession, data_dir: str, judged: DataFrame | None = None) -> DataFrame:
    loans, _ = _delivered(spark, data_dir, judged)
    return merge.upsert_installments(_stored_rows(spark, data_dir), loans)


def upsert_installments(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge accepted loan deliveries into the installment history.

    ``out_path`` holds the merged history: the first run starts from the stored
    table, later runs from the version that the last one published. Readers see
    the old version until the new one is complete.
    """
    out = out_path or run_dir(spark, "upsert_installments")
    last = versions.last_committed(spark, out)
    if last is None:
        merged = merged_installments(spark, data_dir)
    else:
        history = spark.read.parquet(versions.batch_path(out, "installments", last))
        merged = merge.upsert_installments(history, _delivered(spark, data_dir)[0])
    return _publish(merged, out, "installments", last)


def _publish(df: DataFrame, out: str, table: str, last: int | None) -> DataFrame:
    """Write the version after ``last``, make it the current one, and return it."""
    new = 0 if last is None else last + 1
    versions.write_batch(df, out, table, new)
    versions.commit(df.sparkSession, out, new)
    return df.sparkSession.read.parquet(versions.batch_path(out, table, new))


def merged_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    _, spend = _delivered(spark, data_dir)
    hist = merge.spend_history_from_table(inputs.spend(spark, data_dir).withColumn("month", month_of("month")))
    return merge.upsert_monthly_spend(hist, spend.withColumn("month", month_of("month")))


def upsert_monthly_spend(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    out = out_path or run_dir(spark, "upsert_monthly_spend")
    merged_spend(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _scorable_merged(merged: DataFrame) -> DataFrame:
    m = merged.where(F.col("payment_amount_in_usd").isNotNull())
    return m.select(
        "customer_id",
        "loan_id",
        "due_date",
        "payment_date",
        F.col("due_amount_in_usd").alias("due"),
        F.col("payment_amount_in_usd").alias("paid"),
        month_of("due_date").alias("month"),
        F.coalesce(F.col("payment_date") > F.col("due_date"), F.lit(False)).alias("late"),
    )


def _available_with_deliveries(spark: SparkSession, data_dir: str, delivered_spend: DataFrame) -> DataFrame:
    cols = ["customer_id", "month", "available_money_in_usd"]
    both = inputs.spend(spark, data_dir).select(cols).unionByName(delivered_spend.select(cols))
    return rules.month_available_money(both)


SCORED = ["customer_id", "loan_id", "due_amount_in_usd", "due_date", "payment_date", "payment_amount_in_usd"]


def _rows_of_loans(rows: DataFrame, affected: DataFrame, delivered: DataFrame) -> DataFrame:
    """Rows of every loan that an affected borrower ever held or that a delivery names.

    Whole loans are needed, since a newer version may name another borrower.
    """
    held = rows.join(affected, "customer_id", "left_semi").select("loan_id")
    return rows.join(held.unionByName(delivered.select("loan_id")).distinct(), "loan_id", "left_semi")


def rescored(
    spark: SparkSession, data_dir: str, affected: DataFrame | None = None, judged: DataFrame | None = None
) -> DataFrame:
    """Scorecard over the history with deliveries merged, optionally only for the borrowers in
    ``affected``: then only the rows of their loans reach the merge."""
    loans, spend = _delivered(spark, data_dir, judged)
    history = _stored_rows(spark, data_dir, [*SCORED, "received_at"])
    avail = _available_with_deliveries(spark, data_dir, spend)
    if affected is not None:
        history = _rows_of_loans(history, affected, loans)
        avail = avail.join(affected, "customer_id", "left_semi")
    scorable = _scorable_merged(merge.upsert_installments(history, loans))
    if affected is not None:
        scorable = scorable.join(affected, "customer_id", "left_semi")
    return rules.scorecard(scorable, avail, rules.CODED_ROWS)


def score_with_deliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest deliveries, merge them, and score the merged history.

    Writes the quarantine, the merged installment table and the scorecard
    under ``out_dir``; returns the scorecard read back.
    """
    out = out_dir or run_dir(spark, "score_with_deliveries")
    j = materialize(judged_lines(spark, data_dir))
    landing.quarantine(j).write.mode("overwrite").parquet(f"{out}/quarantine")
    loans, spend = _delivered(spark, data_dir, j)
    merged = merge.upsert_installments(_stored_rows(spark, data_dir), loans)
    merged.write.mode("overwrite").parquet(f"{out}/installments")
    merged = spark.read.parquet(f"{out}/installments")
    card = rules.scorecard(
        _scorable_merged(merged), _available_with_deliveries(spark, data_dir, spend), rules.CODED_ROWS
    )
    card.write.mode("overwrite").parquet(f"{out}/scorecard")
    return rules.rank_scorecard(spark.read.parquet(f"{out}/scorecard"))


def affected_borrowers(spark: SparkSession, data_dir: str, judged: DataFrame | None = None) -> DataFrame:
    loans, spend = _delivered(spark, data_dir, judged)
    return loans.select("customer_id").unionByName(spend.select("customer_id")).distinct()


def rescore_affected_borrowers(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rescore the borrowers that a delivery touched and replace their rows in the stored scorecard.

    The scorecard lies in ``out_path``; where there is none yet, it is made
    from the stored history. Borrowers who held a delivered loan before are
    refreshed too. Returns the new rows of the borrowers that deliveries name.
    """
    out = out_path or run_dir(spark, "rescore_affected_borrowers")
    last = versions.last_committed(spark, out)
    if last is None:
        card = rules.scorecard(inputs.scorable(spark, data_dir), inputs.available(spark, data_dir), rules.CODED_ROWS)
        _publish(card, out, "scorecard", None)
        last = 0
    judged = materialize(judged_lines(spark, data_dir))
    named = materialize(affected_borrowers(spark, data_dir, judged))
    affected = materialize(named.unionByName(_owners(spark, data_dir, judged)).distinct())
    stored = spark.read.parquet(versions.batch_path(out, "scorecard", last))
    fresh = materialize(rescored(spark, data_dir, affected, judged))
    _publish(merge.refresh_scorecard(stored, fresh, affected), out, "scorecard", last)
    return fresh.join(named, "customer_id", "left_semi")


def _owners(spark: SparkSession, data_dir: str, judged: DataFrame) -> DataFrame:
    """Borrowers who hold a delivered loan in the stored history."""
    loans, _ = _delivered(spark, data_dir, judged)
    history = _stored_rows(spark, data_dir, [*SCORED, "received_at"])
    return history.join(loans.select("loan_id").distinct(), "loan_id", "left_semi").select("customer_id")


def stored_scorecard(spark: SparkSession, out_path: str) -> DataFrame:
    """The scorecard that :func:`rescore_affected_borrowers` keeps in ``out_path``."""
    return spark.read.parquet(versions.batch_path(out_path, "scorecard", versions.last_committed(spark, out_path)))


def score_changes_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every borrower whose points change with the deliveries.

    Only borrowers named in a delivery can change, and those who held a
    delivered loan before; nobody else is scored.
    """
    judged = materialize(judged_lines(spark, data_dir))
    loans, _ = _delivered(spark, data_dir, judged)
    history = _stored_rows(spark, data_dir, [*SCORED, "received_at"])
    affected = materialize(affected_borrowers(spark, data_dir, judged).unionByName(_owners(spark, data_dir, judged)).distinct())
    before_rows = merge.upsert_installments(_rows_of_loans(history, affected, loans), loans.limit(0))
    before = rules.scorecard(
        _scorable_merged(before_rows).join(affected, "customer_id", "left_semi"), inputs.available(spark, data_dir), rules.CODED_ROWS
    )
    after = rescored(spark, data_dir, affected, judged)
    b = before.select("customer_id", *[F.col(c).alias(f"b_{c}") for c in rules.RULE_COLUMNS + ("total_points",)])
    a = after.select("customer_id", *[F.col(c).alias(f"a_{c}") for c in rules.RULE_COLUMNS + ("total_points",)])
    j = b.join(a, "customer_id", "full")
    changed = None
    for c in rules.RULE_COLUMNS + ("total_points",):
        d = ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        changed = d if changed is None else changed | d
    return j.where(changed).select(
        "customer_id",
        F.col("b_total_points").alias("before_total"),
        F.col("a_total_points").alias("after_total"),
        (F.col("a_total_points") - F.col("b_total_points")).alias("delta"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

_L = with_ctes(LANDING_CTE)
QUARANTINE_BAD_LINES_SQL = _L + "\nSELECT file_name, line_no, kind, reason, line FROM judged WHERE status = 'rejected'"
INGEST_LOAN_FILES_SQL = _L + "\nSELECT * FROM dl"
INGEST_SPEND_FILES_SQL = _L + "\nSELECT * FROM ds"

_MERGED_CTE = """
cand AS (
  SELECT customer_id, first_name, last_name, loan_id, loan_category, nr_of_months, due_amount_in_usd, due_date,
         payment_date, payment_amount_in_usd, 'table' AS source, received_at AS arrived_at, 1 AS stored,
         NULL AS file_name, NULL AS line_no FROM cur
  UNION ALL
  SELECT customer_id, first_name, last_name, loan_id, loan_category, nr_of_months, due_amount_in_usd, due_date,
         payment_date, payment_amount_in_usd, 'landing', landed_at, 0, file_name, line_no FROM dl),
merged AS (
  SELECT * EXCLUDE (stored, file_name, line_no) FROM cand
  QUALIFY row_number() OVER (PARTITION BY loan_id, due_date
                             ORDER BY arrived_at DESC, stored DESC, file_name DESC, line_no DESC) = 1),
msc AS (
  SELECT customer_id, loan_id, due_date, payment_date, due_amount_in_usd AS due, payment_amount_in_usd AS paid,
         date_trunc('month', due_date)::DATE AS month, coalesce(payment_date > due_date, false) AS late
  FROM merged WHERE payment_amount_in_usd IS NOT NULL),
mav AS (
  SELECT customer_id, month, max(available_money_in_usd) AS avail FROM (
    SELECT customer_id, month, available_money_in_usd FROM sp
    UNION ALL SELECT customer_id, date_trunc('month', month)::DATE, available_money_in_usd FROM ds)
  GROUP BY customer_id, month),
after AS (
  SELECT s.customer_id,
         CAST(CASE WHEN sum(paid) > sum(due) THEN 3 ELSE 0 END AS BIGINT) AS debtor,
         CAST(CASE WHEN count(*) FILTER (WHERE paid = 0) > 2 THEN 1 ELSE 0 END AS BIGINT) AS skipper,
         count(*) FILTER (WHERE late) AS late_payment,
         CAST(floor(count(*) FILTER (WHERE paid < due AND paid < avail) / 3) AS BIGINT) AS not_full_paid
  FROM msc s LEFT JOIN mav USING (customer_id, month) GROUP BY s.customer_id),
after2 AS (SELECT *, debtor + skipper + late_payment + not_full_paid AS total_points FROM after)"""

_MERGED = with_ctes(CURRENT_CTE, AVAIL_CTE, LANDING_CTE, _MERGED_CTE)
UPSERT_INSTALLMENTS_SQL = _MERGED + "\nSELECT * FROM merged"
SCORE_WITH_DELIVERIES_SQL = _MERGED + "\nSELECT * FROM after2 ORDER BY total_points DESC, customer_id"
RESCORE_AFFECTED_BORROWERS_SQL = _MERGED + """
SELECT * FROM after2 WHERE customer_id IN (SELECT customer_id FROM dl UNION SELECT customer_id FROM ds)"""
SCORE_CHANGES_AFTER_DELIVERY_SQL = _MERGED + """
, before AS (
  SELECT s.customer_id,
         CAST(CASE WHEN sum(paid) > sum(due) THEN 3 ELSE 0 END AS BIGINT) AS debtor,
         CAST(CASE WHEN count(*) FILTER (WHERE paid = 0) > 2 THEN 1 ELSE 0 END AS BIGINT) AS skipper,
         count(*) FILTER (WHERE late) AS late_payment,
         CAST(floor(count(*) FILTER (WHERE paid < due AND paid < avail) / 3) AS BIGINT) AS not_full_paid
  FROM sc s LEFT JOIN av USING (customer_id, month) GROUP BY s.customer_id),
before2 AS (SELECT *, debtor + skipper + late_payment + not_full_paid AS total_points FROM before)
SELECT customer_id, b.total_points AS before_total, a.total_points AS after_total, a.total_points - b.total_points AS delta
FROM before2 b FULL OUTER JOIN after2 a USING (customer_id)
WHERE b.debtor IS DISTINCT FROM a.debtor OR b.skipper IS DISTINCT FROM a.skipper
   OR b.late_payment IS DISTINCT FROM a.late_payment OR b.not_full_paid IS DISTINCT FROM a.not_full_paid
   OR b.total_points IS DISTINCT FROM a.total_points"""
UPSERT_MONTHLY_SPEND_SQL = with_ctes(AVAIL_CTE, LANDING_CTE) + """
, cand AS (
  SELECT customer_id, month, spend_rate, available_money_rate, spend_money_in_usd, available_money_in_usd,
         'table' AS source, 0 AS delivered, NULL::TIMESTAMPTZ AS landed_at, NULL AS file_name, NULL AS line_no FROM sp
  UNION ALL
  SELECT customer_id, date_trunc('month', month)::DATE, spend_rate, available_money_rate, spend_money_in_usd,
         available_money_in_usd, 'landing', 1, landed_at, file_name, line_no FROM ds)
SELECT customer_id, month, spend_rate, available_money_rate, spend_money_in_usd, available_money_in_usd, source
FROM cand QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY delivered DESC, landed_at DESC NULLS LAST,
    file_name DESC NULLS LAST, line_no DESC NULLS LAST, available_money_in_usd DESC NULLS LAST, spend_money_in_usd DESC NULLS LAST) = 1"""

_LOAN_NAMES_SQL = ", ".join(f"'{n}'" for n in schemas.LOAN_COLUMNS)
SCAN_CSV_BY_HEADER_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM landing_lines
  WHERE starts_with(file_name, 'landing/loans/')),
f AS (SELECT *, list_transform(string_split(text, ','), lambda x: trim(x, ' ' || chr(9))) AS fields FROM l),
h AS (SELECT file_name, arg_min(fields, line_no) AS header FROM f GROUP BY file_name),
hp AS (
  SELECT file_name, header,
         list_position(header, 'customer_id') AS p_cid, list_position(header, 'loan_id') AS p_lid,
         list_position(header, 'due_date') AS p_due, list_position(header, 'payment_date') AS p_pay,
         list_position(header, 'payment_amount_in_usd') AS p_amt, list_position(header, 'nr_of_months') AS p_n,
         list_position(header, 'due_amount_in_usd') AS p_dueamt
  FROM h WHERE list_has_all(header, [{_LOAN_NAMES_SQL}])),
j AS (SELECT f.file_name, f.line_no, f.text, f.fields, hp.* EXCLUDE (file_name) FROM f JOIN hp USING (file_name))
SELECT file_name, line_no, fields[p_cid] AS customer_id, fields[p_lid] AS loan_id, fields[p_due] AS due_date,
       fields[p_amt] AS payment_amount_in_usd
FROM j
WHERE trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
  AND fields <> header AND len(fields) = len(header)
  AND fields[p_cid] <> '' AND fields[p_lid] <> ''
  AND regexp_full_match(fields[p_n], '[+-]?[0-9]+') AND TRY_CAST(fields[p_n] AS INTEGER) IS NOT NULL
  AND regexp_full_match(fields[p_dueamt], '[+-]?[0-9]+') AND TRY_CAST(fields[p_dueamt] AS INTEGER) IS NOT NULL
  AND regexp_full_match(fields[p_amt], '[+-]?[0-9]+') AND TRY_CAST(fields[p_amt] AS INTEGER) IS NOT NULL
  AND regexp_full_match(fields[p_due], '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND try_strptime(fields[p_due], '%d-%m-%Y') IS NOT NULL
  AND regexp_full_match(fields[p_pay], '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND try_strptime(fields[p_pay], '%d-%m-%Y') IS NOT NULL
"""

DELIVERY_LATENCY_BY_FILE_SQL = with_ctes(LANDING_CTE) + """
, c AS (SELECT file_name, kind, min(landed_at) AS landed_at, count(*) FILTER (WHERE status = 'accepted') AS accepted,
               count(*) FILTER (WHERE status = 'rejected') AS rejected
        FROM judged WHERE status <> 'skipped' GROUP BY file_name, kind),
d AS (SELECT file_name, floor((epoch(landed_at) - epoch(due_date::TIMESTAMP)) / 86400) AS days FROM dl),
g AS (SELECT file_name, CAST(quantile_disc(days, 0.5) AS INT) AS median_days_after_due,
             CAST(max(days) AS INT) AS max_days_after_due FROM d GROUP BY file_name)
SELECT c.*, g.median_days_after_due, g.max_days_after_due FROM c LEFT JOIN g USING (file_name)"""
