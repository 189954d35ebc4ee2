"""Session helpers: shared folder resolution and materialized results."""

from __future__ import annotations

from pyspark.sql import functions as F

from repayscore.session import materialize, run_dir, shared_dir


def test_shared_and_run_dirs(spark):
    base = shared_dir(spark)
    assert base and not base.endswith("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(f"{base}/repayscore/job/")


def test_materialize_cuts_lineage(spark):
    df = spark.range(1000).withColumn("x", F.col("id") % 7)
    m = materialize(df.groupBy("x").count())
    assert sorted(r["count"] for r in m.collect()) == sorted(r["count"] for r in df.groupBy("x").count().collect())
    assert "Exchange" not in m._jdf.queryExecution().executedPlan().toString()
