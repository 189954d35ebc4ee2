"""Versioned outputs of streaming jobs: what each batch wrote, and which version counts.

A batch writes its output into a folder of its own and is committed by one
record written last, so a batch that is replayed after a failure rewrites its
own folder and counts once. Large tables are kept as changes, which are merged
when read: a batch writes only its own changes, and its commit record lists the
parts that make up each table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT = "batch_id long, parts map<string, array<struct<part: string, rows: long>>>"


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write (or, on a replay, rewrite) one batch's output."""
    df.write.mode("overwrite").parquet(batch_path(root, table, batch_id))


def commit(spark: SparkSession, root: str, batch_id: int, parts: dict[str, list[tuple[str, int]]] | None = None) -> None:
    record = spark.createDataFrame([(batch_id, parts or {})], COMMIT)
    record.coalesce(1).write.mode("overwrite").parquet(batch_path(root, "_commits", batch_id))


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    """All commit records, or None before the first; a record that cannot be read fails the job."""
    try:
        return spark.read.schema(COMMIT).parquet(f"{root}/_commits")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def last_committed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Highest committed batch id (below ``before`` if given), or None."""
    c = _commits(spark, root)
    if c is None:
        return None
    if before is not None:
        c = c.where(F.col("batch_id") < before)
    return c.agg(F.max("batch_id")).first()[0]


def read_version(spark: SparkSession, root: str, table: str, batch_id: int | None, empty: DataFrame) -> DataFrame:
    """The table as of a committed batch, or ``empty`` before the first one."""
    if batch_id is None:
        return empty
    return spark.read.schema(empty.schema).parquet(batch_path(root, table, batch_id))


def read_all_batches(spark: SparkSession, root: str, table: str, upto: int | None) -> DataFrame:
    """Union of a table's per-batch outputs for committed batches up to ``upto``."""
    df = spark.read.parquet(f"{root}/{table}")
    return df.where(F.col("batch") <= F.lit(upto if upto is not None else -1)).drop("batch")


@dataclass(frozen=True)
class Table:
    """A table kept as changes: ``merge`` turns its changes into current rows, which may be merged again.

    Rows that fail ``alive`` only say that an earlier row no longer holds.
    """

    name: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    alive: str = "true"


def newest(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Merge by keeping, for each key, the row of the last batch (column ``batch_id``)."""

    def merge(changes: DataFrame) -> DataFrame:
        last = changes.groupBy(*key).agg(F.max_by(F.struct(*changes.columns), "batch_id").alias("last"))
        return last.select("last.*")

    return merge


@dataclass
class ChangeLog:
    """The tables under ``root`` as of one commit: for each its parts, oldest first, and how many rows they have."""

    spark: SparkSession
    root: str
    parts: dict[str, list[tuple[str, int]]] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str, before: int | None = None) -> ChangeLog:
        last = last_committed(spark, root, before)
        if last is None:
            return cls(spark, root)
        record = _commits(spark, root).where(F.col("batch_id") == last).first()
        return cls(spark, root, {table: [tuple(p) for p in parts] for table, parts in record["parts"].items()})

    def changes(self, table: Table, parts: list[tuple[str, int]] | None = None) -> DataFrame:
        """The changes in some parts of a table, or in all."""
        paths = [f"{self.root}/{table.name}/{part}" for part, _ in (self.parts.get(table.name, []) if parts is None else parts)]
        return self.spark.read.schema(table.schema).parquet(*paths) if paths else self.spark.createDataFrame([], table.schema)

    def read(self, table: Table) -> DataFrame:
        """The table's current rows."""
        return table.merge(self.changes(table)).where(table.alive)

    def append(self, df: DataFrame, table: Table, batch_id: int) -> None:
        """Add a batch's changes, and merge the newest parts once they have as many rows as the one before them.

        Parts thus grow in size towards the oldest, and a row is rewritten only as often as its part doubles.
        """
        parts = [*self.parts.get(table.name, []), self._written(df, table, f"batch={batch_id}")]
        sizes = [rows for _, rows in parts]
        first = next((i for i in range(len(parts) - 1) if sum(sizes[i + 1 :]) >= sizes[i]), None)
        if first is not None:
            merged = table.merge(self.changes(table, parts[first:]))
            if first == 0:
                merged = merged.where(table.alive)  # nothing earlier is left to be called off
            parts[first:] = [self._written(merged, table, f"merged={batch_id}")]
        self.parts[table.name] = parts

    def _written(self, df: DataFrame, table: Table, part: str) -> tuple[str, int]:
        path = f"{self.root}/{table.name}/{part}"
        df.select(*StructType.fromDDL(table.schema).names).write.mode("overwrite").parquet(path)
        return part, self.spark.read.schema(table.schema).parquet(path).count()

    def commit(self, batch_id: int) -> None:
        commit(self.spark, self.root, batch_id, self.parts)
