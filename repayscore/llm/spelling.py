"""Group spelling variants: words one edit apart, and the common form of each rare one.

Comparing every word with every other is avoided in two steps:

1. One edit leaves the first or the second half of a word as it is. Words meet
   where they share a half, counted for a length and the next one, so that
   inserted and deleted letters are found too.
2. Words that meet are compared in blocks. The product of two blocks' letter
   counts gives the squared distances of all their pairs at once; an edit changes
   it by two at most. The few pairs that remain are compared letter by letter.

Halves that very many words share are split into tiles, every pair of which is a
unit of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repayscore.llm.frames import keyed_texts, stored

#: Words of a tile, entries that a task gets at once, and rows of a letter-count block.
TILE, TASK_WORDS, BLOCK = 4000, 20_000, 1000
#: Letter counts have so many places; ASCII and accented Latin small letters each have their own.
LETTERS = 160
LATIN_RUNS = "[A-Za-zÀ-ÿ]+"


def latin_words(docs: DataFrame) -> DataFrame:
    """Every occurrence of a run of Latin letters, lower-cased in A-Z: doc_id, word. Null texts have none."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(LATIN_RUNS), F.lit(0)))
    capitals = "".join(map(chr, range(65, 91)))
    return keyed_texts(docs).select("doc_id", runs.alias("run")).select("doc_id", F.translate("run", capitals, capitals.lower()).alias("word"))


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word of a matrix of code points padded with zeros."""
    row, column = np.nonzero(codes)
    places = row * LETTERS + codes[row, column] % LETTERS
    return np.bincount(places, minlength=len(codes) * LETTERS).reshape(-1, LETTERS).astype(np.float32)


def close_pairs(shorter: np.ndarray, other: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose letter counts differ by a squared distance of two at most."""
    a, b = letter_counts(shorter), letter_counts(other)
    square = (b * b).sum(axis=1)
    for at in range(0, len(a), BLOCK):
        own = a[at : at + BLOCK]
        distance = (own * own).sum(axis=1)[:, None] + square - 2 * (own @ b.T)
        i, j = np.nonzero(distance <= 2)
        yield at + i, j


def one_edit(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Which rows are one edit apart: words of ``size`` letters in ``a``, of as many or one more in ``b``."""
    same = a[:, :size] == b[:, :size]
    shifted = a[:, :size] == b[:, 1 : size + 1]
    head = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    tail = np.logical_and.accumulate(shifted[:, ::-1], axis=1).sum(axis=1)
    longer = b[:, size] != 0
    return np.where(longer, head + tail >= size, same.sum(axis=1) == size - 1)


def code_points(words: pa.Array, width: int) -> np.ndarray:
    """The words' code points as a matrix padded with zeros."""
    out = np.array(words.to_pylist(), dtype=f"<U{width}")
    return out.view(np.uint32).reshape(len(words), width)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one edit apart, in both directions, from rows (word, n): word, near, near_n."""
    size = F.length("word")

    def halves(short, role: int):
        """What a word shares, unchanged, with those one edit away, if the shorter one has ``short`` letters."""
        head = F.floor(short / 2).cast("int")
        parts = (F.substring("word", F.lit(1), head), F.substring("word", head + role + 1, size))
        return [F.struct(short.alias("short"), F.lit(side).alias("side"), part.alias("part")) for side, part in enumerate(parts)]

    met = words.select("word", "n", F.explode(F.array(*halves(size, 0), *halves(size - 1, 1))).alias("half"))
    tiles = met.groupBy("half").agg(F.count("*").alias("words")).where("words > 1").select("half", F.ceil(F.col("words") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("word"), F.col("tiles"))
    dealt = met.join(tiles, "half").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    unit = F.xxhash64("half", F.least("own", "other"), F.greatest("own", "other"))
    tasks = max(words.count() * 4 // TASK_WORDS, 1)
    dealt = dealt.select("word", "n", F.col("half.short").alias("short"), F.pmod(unit, F.lit(tasks)).alias("task"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        short, length = group["short"].to_numpy(), pc.utf8_length(group["word"]).to_numpy()
        left, right = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for size in np.unique(short).tolist():
            rows = np.flatnonzero(short == size)
            codes, first = np.unique(code_points(group["word"].take(pa.array(rows)), size + 1), axis=0, return_index=True)
            rows = rows[first]
            fits = np.flatnonzero(length[rows] == size)
            for i, j in close_pairs(codes[fits], codes):
                i = fits[i]
                near = one_edit(codes[i], codes[j], size)
                left.append(rows[i[near]])
                right.append(rows[j[near]])
        a, b = np.concatenate(left), np.concatenate(right)
        longer = length[a] != length[b]  # pairs of one length came up from both sides
        a, b = pa.array(np.concatenate([a, b[longer]])), pa.array(np.concatenate([b, a[longer]]))
        return pa.table({"word": group["word"].take(a), "near": group["word"].take(b), "near_n": group["n"].take(b)})

    return dealt.groupBy("task").applyInArrow(compare, "word string, near string, near_n long").distinct()


def spelling_variants(occurrences: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group words by spelling, from one row per occurrence (``word``): word, form, root, n, n_near, form_n.

    Words with fewer letters or occurrences, and nulls, are left out. ``n_near`` is the
    number of words one inserted, deleted or replaced letter away. The most frequent
    of them (of equal ones the first in code-point order) is the word's ``form``, if it
    occurs at least ``ratio`` times as often. ``root`` is the last word that forms lead to.
    """
    counted = occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counted.where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    formed = F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), formed.alias("f"))
    found = stored(found.select("word", "n", "n_near", "f.form", "f.form_n"), "forms")
    roots = _last(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last(steps: DataFrame) -> DataFrame:
    """Follow steps (word, root) to their ends, doubling the distance each time; counts grow along them, so there are no circles."""
    moved = True
    while moved:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        ahead = stored(ahead, "roots")
        moved = not ahead.where("moved").isEmpty()
        steps = ahead.select("word", "root")
    return steps
