"""Draw the documents that are most like a target corpus, at random by importance.

Words (or short runs of them) are hashed into buckets. How much more often a
bucket occurs in the target than in the corpus is its gain; a document's weight
is the sum of its words' gains. Random noise of the Gumbel distribution on top
turns "the highest scores" into a weighted draw without replacement.

The score that just makes it into the draw is found without sorting the corpus:
parts of what is left report their medians, the median of these, weighted by the
parts' sizes, splits the rest, and at least a quarter of it is ruled out every
time. Only the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repayscore.llm.frames import by_batch, keyed_texts, stored, table
from repayscore.llm.text_arrays import Block, Words, blocks, ranges

BUCKETS = 10_000
#: Longest bytes whose checksums are computed side by side; longer ones go one by one.
SIDE_BY_SIDE = 64
#: Keys in one part, and so few that the rest is searched at once.
PART = 100_000
#: Stands for a missing id, which comes last among equal scores.
NO_ID = 2**63 - 1


def _kept() -> np.ndarray:
    """Letters in lower case, digits and all bytes beyond ASCII; everything else as blanks."""
    out = np.arange(256, dtype=np.uint8)
    out[:48] = out[58:97] = out[123:128] = 32
    out[65:91] = np.arange(97, 123)
    return out


_KEPT = _kept()
_BYTE = np.arange(256, dtype=np.uint32)
_STEP = np.zeros(256, dtype=np.uint32)
_STEP[_BYTE ^ 255] = [zlib.crc32(bytes([i])) ^ 0xFF000000 for i in range(256)]


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of many slices of ``data``, one byte of each at a time."""
    length = np.minimum(ends - starts, SIDE_BY_SIDE + 1)
    order = np.argsort((SIDE_BY_SIDE + 1 - length).astype(np.uint8), kind="stable")
    at, more = starts[order], np.cumsum(np.bincount(length, minlength=SIDE_BY_SIDE + 2)[::-1])[::-1]
    crc = np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(SIDE_BY_SIDE):
        n = more[i + 1]
        if not n:
            break
        crc[:n] = _STEP[(crc[:n] ^ data[at[:n] + i]) & 255] ^ (crc[:n] >> 8)
    out = np.empty_like(crc)
    out[order] = ~crc
    for i in np.flatnonzero(length > SIDE_BY_SIDE).tolist():
        out[i] = zlib.crc32(data[starts[i] : ends[i]])
    return out


def features(block: Block, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of up to ``longest`` words, the number of the text it is in, and the texts' words."""
    view = Block.__new__(Block)
    view.data, view.offsets = _KEPT[block.data], block.offsets
    words = Words(view)
    size = words.ends - words.starts + 1
    spaced = np.append(view.data, np.uint8(32))[ranges(words.starts, size)]  # each word and one blank
    if len(size):
        spaced[np.cumsum(size) - 1] = 32
    ends = np.cumsum(size) - 1
    starts = ends + 1 - size
    n = words.counts()
    found, text = [], []
    for run in range(1, longest + 1):
        count = np.maximum(n - run + 1, 0)
        first = ranges(words.offsets[:-1], count)
        found.append(checksums(spaced, starts[first], ends[first + run - 1]) % BUCKETS)
        text.append(np.repeat(np.arange(len(n)), count))
    return np.concatenate(found), np.concatenate(text), n


def count_features(docs: DataFrame, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, _, block in blocks(batch["text"]):
                found += np.bincount(features(block, longest)[0], minlength=BUCKETS)
        some = np.flatnonzero(found)
        yield pa.record_batch([pa.array(some), pa.array(found[some])], names=["bucket", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    all_of, wanted = corpus.sum() + BUCKETS, target.sum() + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_of / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def importance(docs: DataFrame, target: DataFrame, longest: int = 1) -> DataFrame:
    """How much each text is like the target corpus: doc_id, n_words, n_features, weight."""
    gain = docs.sparkSession.sparkContext.broadcast(gains(count_features(docs, longest), count_features(target, longest)))

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for at, end, block in blocks(batch["text"]):
            bucket, text, n = features(block, longest)
            total = np.bincount(text, gain.value[bucket], len(n)).astype(np.int64)
            yield {"doc_id": batch["doc_id"].slice(at, end - at), "n_words": n, "n_features": np.bincount(text, minlength=len(n)), "weight": total}

    return by_batch(keyed_texts(docs), "doc_id long, n_words long, n_features long, weight long", work)


def cutoff(keys: DataFrame, wanted: int) -> tuple[int, int]:
    """The ``wanted``-th smallest of the pairs (a, b), by weighted medians of medians.

    ``wanted`` counts from 1 and must not exceed the number of rows.
    """

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            if sum(h.shape[1] for h in held) >= PART:
                yield middle(held)
                held = []
        if held and sum(h.shape[1] for h in held):
            yield middle(held)

    def middle(held: list[np.ndarray]) -> pa.RecordBatch:
        a, b = np.concatenate(held, axis=1)
        at = np.lexsort((b, a))[(len(a) - 1) // 2]
        return pa.record_batch([a[at : at + 1], b[at : at + 1], pa.array([len(a)])], names=["a", "b", "n"])

    key, left = F.struct("a", "b"), keys.count()
    written = left
    while left > PART:
        parts = sorted(tuple(r) for r in keys.mapInArrow(medians, "a long, b long, n long").collect())
        half = np.searchsorted(np.cumsum([n for *_, n in parts]), left / 2)
        a, b, _ = parts[half]
        pivot = F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b"))
        before, same = keys.agg(F.count_if(key < pivot), F.count_if(key == pivot)).first()
        if before < wanted <= before + same:
            return a, b
        if wanted <= before:
            keys, left = keys.where(key < pivot), before
        else:
            keys, left, wanted = keys.where(key > pivot), left - before - same, wanted - before - same
        if left * 4 < written:
            keys, written = stored(keys, "keys"), left
    rest = keys.toArrow()
    a, b = rest["a"].to_numpy(), rest["b"].to_numpy()
    at = np.lexsort((b, a))[wanted - 1]
    return int(a[at]), int(b[at])


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, longest: int = 1) -> DataFrame:
    """Draw ``percent`` of the documents by likeness to ``target``: doc_id, n_features, weight, score, rank.

    Every document is returned; ``rank`` counts the drawn ones from the highest
    score on, equal scores by smaller doc_id, and is null for the others. Only
    documents of at least ``least_words`` words take part. Null and empty texts
    have weight 0. Repeated rows take part each; rows without an id share one
    draw of noise and come last among equals.
    """
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    scored = importance(docs, target, longest).withColumn("score", F.col("weight") + noise)
    scored = stored(scored.withColumns({"a": -F.col("score"), "b": F.coalesce("doc_id", F.lit(NO_ID))}), "scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    able = F.col("n_words") >= least_words
    wanted = percent * scored.where(able).count() // 100
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    a, b = cutoff(scored.where(able).select("a", "b"), wanted)
    drawn = able & ((F.col("a") < a) | (F.col("a") == a) & (F.col("b") <= b))
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))
    winners = ranked(scored.where(drawn).select("a", "b", *columns)).select(*columns, rank.alias("rank"))
    return winners.union(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))


def ranked(rows: DataFrame) -> DataFrame:
    """Number all rows from 1 in the order of (a, b): sorted parts count on from the rows of the parts before them."""
    placed = stored(rows.orderBy("a", "b").withColumn("place", F.monotonically_increasing_id()), "winners")
    part = F.shiftright("place", 33)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.withColumn("part", part).join(sizes, "part").withColumn("rank", F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)


def drawn_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents drawn by their likeness to the benchmark's texts, ranked, and the weights of all."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
