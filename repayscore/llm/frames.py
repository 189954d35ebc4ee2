"""How the corpus operators read tables and run array code over their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repayscore.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table, which may be one Parquet file or a folder of them."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keyed_texts(docs: DataFrame, *more: str) -> DataFrame:
    """Only the columns an operator reads, so extra columns never clash with its own."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, whatever is lost later."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_batch(df: DataFrame, schema: str, work: Callable[[pa.RecordBatch], Iterator[dict]]) -> DataFrame:
    """Apply ``work`` to every Arrow batch; it yields columns by name."""
    fields = StructType.fromDDL(schema)
    names = fields.names
    kinds = [_arrow_type(f.dataType.simpleString()) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in work(batch):
                yield pa.record_batch([pa.array(columns[n], type=k) for n, k in zip(names, kinds, strict=True)], names=names)

    return df.mapInArrow(run, schema)


def _arrow_type(kind: str) -> pa.DataType:
    plain = {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(),
        "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(),
    }
    return pa.list_(_arrow_type(kind[6:-1])) if kind.startswith("array<") else plain[kind]
