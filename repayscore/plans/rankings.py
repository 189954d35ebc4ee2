"""Jobs over the scorecard: ranks, top and bottom k, distributions, yearly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repayscore.operators import ranking, rules
from repayscore.plans import inputs
from repayscore.session import materialize
from repayscore.plans.scoring import _CM_CTE, _card_sql
from repayscore.plans.sql_common import AVAIL_CTE, CURRENT_CTE, with_ctes


def _scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.scorecard(inputs.scorable(spark, data_dir), inputs.available(spark, data_dir), rules.CODED_ROWS)


def score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.score_rank(materialize(_scorecard(spark, data_dir)))


def points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.points_distribution(_scorecard(spark, data_dir))


def scorecard_top_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return ranking.top_k(_scorecard(spark, data_dir), k)


def scorecard_bottom_k(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return ranking.top_k(_scorecard(spark, data_dir), k, lowest=True)


def cause_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause combinations among the borrowers listed in the penalty report."""
    card = rules.scorecard(inputs.scorable(spark, data_dir), inputs.available(spark, data_dir), rules.CODED)
    return ranking.cause_combinations(card)


def yearly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard's rules applied to each borrower's installments of one due year."""
    return rules.scorecard(
        inputs.scorable(spark, data_dir), inputs.available(spark, data_dir), rules.CODED_ROWS, by_year=True
    )


_CARD_ROWS = with_ctes(CURRENT_CTE, AVAIL_CTE, _CM_CTE, _card_sql("sum(paid) > sum(due)", "coalesce(r.funded_rows, 0)"))
_CARD_MONTHS = with_ctes(CURRENT_CTE, AVAIL_CTE, _CM_CTE, _card_sql("sum(paid) > sum(due)", "count(*) FILTER (WHERE low_pay < avail)"))

SCORE_RANK_SQL = _CARD_ROWS + """
SELECT customer_id, total_points, CAST(rank() OVER w AS INT) AS rank, CAST(dense_rank() OVER w AS INT) AS dense_rank,
       percent_rank() OVER w AS percent_rank
FROM card2 WINDOW w AS (ORDER BY total_points DESC)"""
POINTS_DISTRIBUTION_SQL = _CARD_ROWS + """
, t AS (SELECT total_points, count(*) AS customers FROM card2 GROUP BY total_points)
SELECT total_points, customers, customers / (SELECT count(*) FROM card2) AS share,
       sum(customers) OVER (ORDER BY total_points) / (SELECT count(*) FROM card2) AS cumulative_share
FROM t"""
SCORECARD_TOP_K_SQL = _CARD_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY total_points DESC, customer_id) AS INT) AS position, *
FROM card2 ORDER BY total_points DESC, customer_id LIMIT 100"""
SCORECARD_BOTTOM_K_SQL = _CARD_ROWS + """
SELECT CAST(row_number() OVER (ORDER BY total_points, customer_id DESC) AS INT) AS position, *
FROM card2 ORDER BY total_points, customer_id DESC LIMIT 100"""
CAUSE_COMBINATIONS_SQL = _CARD_MONTHS + """
SELECT concat_ws('+', CASE WHEN debtor > 0 THEN 'debtor' END, CASE WHEN skipper > 0 THEN 'skipper' END,
                      CASE WHEN late_payment > 0 THEN 'late payment' END,
                      CASE WHEN not_full_paid > 0 THEN 'not full paid' END) AS causes,
       count(*) AS customers, CAST(sum(total_points) AS BIGINT) AS points
FROM card2 WHERE total_points > 0 GROUP BY 1"""
YEARLY_SCORES_SQL = with_ctes(CURRENT_CTE, AVAIL_CTE) + """
, y AS (SELECT sc.*, CAST(year(sc.due_date) AS INT) AS due_year, av.avail FROM sc LEFT JOIN av USING (customer_id, month)),
c AS (
  SELECT customer_id, due_year,
         CAST(CASE WHEN sum(paid) > sum(due) THEN 3 ELSE 0 END AS BIGINT) AS debtor,
         CAST(CASE WHEN count(*) FILTER (WHERE paid = 0) > 2 THEN 1 ELSE 0 END AS BIGINT) AS skipper,
         count(*) FILTER (WHERE late) AS late_payment,
         CAST(floor(count(*) FILTER (WHERE paid < due AND paid < avail) / 3) AS BIGINT) AS not_full_paid
  FROM y GROUP BY customer_id, due_year)
SELECT *, debtor + skipper + late_payment + not_full_paid AS total_points FROM c"""
