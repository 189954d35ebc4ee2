"""Prepare a text corpus for training: the stages, in order, and a run over all of them.

Each stage takes the documents that the one before has kept and returns those
that it keeps, with the columns of ``documents`` and any others, whatever their
names; the last returns the packed
training data. A run writes every stage's result before the next one reads it,
so work is never repeated when executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.llm import decontamination, language_id, near_dedup, packing, substring_dedup
from repayscore.llm.frames import table
from repayscore.session import run_dir

#: Least part of a text's n-grams that its language must contain.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the languages; ``lang`` becomes the prediction.

    The later stages know documents by their id, so each gets one of its own here. Rows with the same id and text
    become one. A text without an id, and every further text under an id already taken, gets an id made from
    its content, above 2**62: where it copies a document that has an id, that one is kept.
    """
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text", "lang", F.xxhash64("doc_id", "text").alias("row_key"))
    found = language_id.identify(rows.select(F.col("row_key").alias("doc_id"), "text", "lang"))
    found = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    found = found.select(F.col("doc_id").alias("row_key"), "lang_pred").distinct()
    owners = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min("row_key").alias("row_key")).select("row_key", F.lit(True).alias("owner"))
    made = F.shiftrightunsigned("row_key", 2).bitwiseOR(F.lit(1 << 62))
    kept = rows.dropDuplicates(["row_key"]).join(found, "row_key").join(owners, "row_key", "left")
    doc_id = F.when(F.col("owner"), F.col("doc_id")).otherwise(made)
    return kept.select(F.col("doc").withField("lang", F.col("lang_pred")).withField("doc_id", doc_id).alias("doc")).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    kept = near_dedup.near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once; documents of which nothing remains are dropped."""
    left = substring_dedup.remove_repeated_passages(docs, layout=True)
    left = left.where("n_removed < n_words").select("doc_id", "kept_text").dropDuplicates(["doc_id"])
    kept = docs.select(F.struct("*").alias("doc"), "doc_id").join(left, "doc_id")
    text = F.col("doc").withField("text", F.col("kept_text")).withField("n_chars", F.length("kept_text").cast("long"))
    return kept.select(text.alias("doc")).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = decontamination.contaminated(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed training data."""
    folder, docs = run_dir(spark, "corpus"), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
