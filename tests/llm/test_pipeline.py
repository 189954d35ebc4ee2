"""The corpus pipeline on stored documents: what goes, what stays, and that it ends in full sequences."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, sf001):
    docs = first = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.schema.simpleString() == first.schema.simpleString(), name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001).toPandas()
    assert set(packed.doc_id) == {r.doc_id for r in docs.select("doc_id").collect()}
    assert packed.groupby("sequence_id").length.sum().max() <= 1024
    assert np.frombuffer(packed.ids[0], dtype="<u4").size == packed.length[0]


def test_repeated_rows_and_rows_without_an_id_are_kept_once(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001).checkpoint()
    whole = kept.join(docs.select("doc_id", "text"), ["doc_id", "text"], "left_semi").where("size(split(text, ' ')) > 60").orderBy("doc_id")
    twice, nameless, renamed, taken = (r.doc_id for r in whole.limit(4).collect())
    doc_id = F.when(F.col("doc_id") == nameless, None).when(F.col("doc_id") == renamed, taken).otherwise(F.col("doc_id"))
    changed = docs.union(docs.where(F.col("doc_id").isin(twice, nameless))).withColumn("doc_id", doc_id)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        changed = stage(spark, changed, sf001).checkpoint()
    texts = [r.text for r in whole.limit(4).collect()]
    found = changed.where(F.col("text").isin(texts)).collect()
    assert sorted(r.text for r in found) == sorted(texts)
    assert len({r.doc_id for r in found} - {None}) == 4 and {twice, taken} < {r.doc_id for r in found}


def test_run_returns_the_last_stage(spark, sf001):
    assert "sequence_id" in corpus_pipeline.run(spark, sf001).columns


#: Names that stages use themselves.
CLASHING = ["lang_pred", "owner", "row_key", "kept_text", "doc", "score", "component_id", "bucket", "n_words"]


def test_columns_of_any_name_survive(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    longest = docs.where("lang is not null").orderBy(F.desc("n_chars")).limit(1)
    very_long = longest.withColumns({"doc_id": F.lit(10**9), "text": F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(40_000)), lambda i: F.concat(F.element_at(F.split("text", " "), i % 300 + 1), i)))})
    docs = docs.unionByName(very_long)
    wide = docs.select(*docs.columns, *[F.concat(F.lit(f"{name} of "), "doc_id").alias(name) for name in CLASHING])
    kept = wide
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf001).checkpoint()
        assert kept.schema.simpleString() == wide.schema.simpleString(), name
    rows = kept.collect()
    assert len(rows) > 0.7 * docs.count() and 10**9 in {r.doc_id for r in rows}
    assert all(r[name] == f"{name} of {r.doc_id}" for r in rows for name in CLASHING)
    assert corpus_pipeline.STAGES[-1][1](spark, kept, sf001).where(f"doc_id = {10**9}").count() > 50


def test_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.count() == 0
