"""Session helpers: where jobs put the files they write for themselves.

Jobs that write intermediate or result files use the shared folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is absent
and Spark runs in local mode does a job create a private temporary folder
(and sets it as the checkpoint folder); on a cluster a missing setting is an
error, because a machine-local folder would not survive losing an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            base = existing
        elif spark.sparkContext.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="repayscore-")
            spark.sparkContext.setCheckpointDir(base)
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return base.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for results read more than once.

    The rows are checkpointed to the shared folder, so a lost executor does
    not force a recomputation from the sources.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/repayscore/checkpoints")
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/repayscore/{job}/{uuid.uuid4().hex}"


def local_session(app: str = "repayscore", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured for these jobs: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def job_session(app: str) -> SparkSession:
    """The session of a submitted job; a local one only when no master is configured."""
    SparkContext._ensure_initialized()
    if SparkSession.getActiveSession() or SparkConf().contains("spark.master"):
        return SparkSession.builder.appName(app).getOrCreate()
    return local_session(app)
