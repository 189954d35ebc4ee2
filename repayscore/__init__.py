"""repayscore: loan repayment scoring on Spark.

Reads installment and monthly spend tables, applies penalty rules for
overpayment balance, missed installments, late payments and underpayment
despite available funds, and produces a per-borrower penalty report and a
ranked scorecard, together with ingest, quality, analytics, generator and
streaming jobs over the same data.
"""

__version__ = "0.1.0"
