"""Language identification with one filter that answers for all languages at once.

The filter is a Bloom filter whose slots hold one bit per language, in as many
words as there are languages for, instead of a single bit. Looking up a character n-gram combines a few slots with AND and
returns the set of languages that contain the n-gram. A text belongs to the
language that contains most of its n-grams, after subtracting the hits that a
filter this full gives by chance.

What a language contains is learned from counts over all labelled texts. The
filter is as large as the estimated number of n-grams needs, up to a fixed
limit, so what is sent to the executors does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.llm.frames import by_batch, keyed_texts, table
from repayscore.llm.text_arrays import BLOCK_BYTES, Block, blocks, mix
from repayscore.session import materialize

#: Share of texts that are held out of learning: one in this many.
HOLD_OUT = 5
UNDETERMINED = "und"
GRAM = 4
_U = np.uint64


def _folding() -> np.ndarray:
    """Bytes with ASCII capitals in lower case and every other ASCII sign as a blank."""
    out = np.arange(256, dtype=np.uint8)
    out[:128] = 32
    for low in range(ord("a"), ord("z") + 1):
        out[low] = out[low - 32] = low
    return out


FOLDING = _folding()


def accented_capitals(data: np.ndarray) -> np.ndarray:
    """Places of the second bytes of accented Latin capitals, which are 32 below their lower case."""
    return np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1


def folded(data: np.ndarray) -> np.ndarray:
    """Lower-case letters (ASCII and accented Latin) with blanks for other ASCII signs."""
    out = FOLDING[data]
    out[accented_capitals(data)] += 32
    return out


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block as integers, and the number before each text's first.

    Each text has a blank before and after it, so that short words have n-grams too. Grams that hold two blanks in
    a row are left out, and with them those that cross a text's end.
    """
    number = np.arange(len(block) + 1)
    offsets = block.offsets + 2 * number
    b = np.full(offsets[-1], 32, dtype=np.uint8)
    b[np.arange(len(block.data)) + np.repeat(2 * number[:-1] + 1, np.diff(block.offsets))] = folded(block.data)
    if len(b) < GRAM:
        return np.zeros(0, dtype=np.uint32), np.zeros(len(block) + 1, dtype=np.int64)
    n = len(b) - GRAM + 1
    value = np.zeros(n, dtype=np.uint32)
    for i in range(GRAM):
        value = (value << np.uint32(8)) | b[i : i + n]
    blank = b == 32
    double = blank[:-1] & blank[1:]
    good = ~(double[:n] | double[1 : n + 1] | double[2 : n + 2])
    before = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(good, out=before[1:])
    return value[good], before[np.minimum(offsets, n)]


def slots(gram: np.ndarray, size: int, probes: int) -> list[np.ndarray]:
    """The filter slots of each n-gram: ``probes`` places among ``size`` (a power of two)."""
    h = mix(gram.astype(_U) + _U(1))
    step = (h >> _U(32)) | _U(1)
    return [((h + _U(i) * step) & _U(size - 1)).astype(np.int64) for i in range(probes)]


@dataclass(frozen=True)
class LanguageFilter:
    """Language names by bit, and the bits set in every slot: slots x words of 64 languages."""

    languages: list[str]
    bits: np.ndarray
    probes: int

    def containing(self, gram: np.ndarray) -> np.ndarray:
        """For each n-gram, a bit for every language that contains it."""
        first, *rest = slots(gram, len(self.bits), self.probes)
        out = self.bits[first]
        for s in rest:
            out &= self.bits[s]
        return out

    @cached_property
    def chance(self) -> np.ndarray:
        """How often each language is returned for an n-gram that it lacks."""
        n = len(self.languages)
        return (_popcounts(self.bits, np.zeros(len(self.bits), dtype=np.int64), 1, n)[0] / len(self.bits)) ** self.probes

    def shares(self, block: Block) -> np.ndarray:
        """Part of each text's n-grams in each language, corrected for chance: texts x languages."""
        gram, offsets = grams(block)
        n = np.diff(offsets)
        out = _popcounts(self.containing(gram), np.repeat(np.arange(len(n)), n), len(n), len(self.languages)) / np.maximum(n, 1)[:, None]
        wrong = self.chance
        return np.clip((out - wrong) / np.maximum(1 - wrong, 1e-9), 0, 1)


def _popcounts(sets: np.ndarray, group: np.ndarray, groups: int, languages: int) -> np.ndarray:
    """How many sets of each group hold each language: groups x languages. Takes one language from every set at a time."""
    out = np.zeros(groups * languages, dtype=np.int64)
    for word in range(sets.shape[1]):
        left, own = sets[:, word], group * languages + 64 * word
        while len(left):
            some = left != 0
            left, own = left[some], own[some]
            lowest = np.bitwise_count(~left & (left - _U(1)))
            out += np.bincount(own + lowest, minlength=len(out))
            left = left & (left - _U(1))
    return out.reshape(groups, languages)


def learn_filter(labelled: DataFrame, probes: int = 3, least: float = 0.2, seen: int = 2, largest: int = 1 << 22) -> LanguageFilter:
    """Count n-grams by language over all of ``labelled`` (text, lang) and build the filter.

    A language contains an n-gram whose frequency there is at least ``least``
    of its highest frequency in any language. N-grams that occur fewer than
    ``seen`` times in all are left out. The filter has room for their estimated
    number, up to ``largest`` slots; a fuller one is corrected for. Any number of
    languages is possible, 64 to a word of each slot.
    """
    languages = [r[0] for r in labelled.select("lang").distinct().orderBy("lang").collect()]
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have = [np.zeros(0, dtype=_U), np.zeros(0, dtype=np.int64)]

        def merged(parts: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
            keys, back = np.unique(np.concatenate(parts), return_inverse=True)
            return [keys, np.bincount(back, np.concatenate(counts), len(keys)).astype(np.int64)]

        for batch in batches:
            langs = np.array([number[x] for x in batch["lang"].to_pylist()], dtype=_U)
            for at, end, block in blocks(batch["text"], BLOCK_BYTES):
                gram, offsets = grams(block)
                keys = np.repeat(langs[at:end], np.diff(offsets)) << _U(32) | gram
                keys, n = np.unique(keys, return_counts=True)
                have = merged([have[0], keys], [have[1], n])
                if len(have[0]) > 2_000_000:  # keeps the worker's memory bounded; Spark adds the parts up
                    yield _counted(have)
                    have = [have[0][:0], have[1][:0]]
        yield _counted(have)

    counts = labelled.select("text", "lang").mapInArrow(count, "lang int, gram long, n long")
    counts = counts.groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    per_language = {r["lang"]: r["total"] for r in totals.collect()}
    if not per_language:
        return LanguageFilter(languages, np.zeros((1, 1), dtype=_U), probes)
    rate = F.col("n") / F.element_at(F.create_map(*[F.lit(x) for kv in per_language.items() for x in kv]), F.col("lang"))
    by_gram = counts.groupBy("gram").agg(F.sum("n").alias("seen"), F.max(rate).alias("top"), F.collect_list(F.struct("lang", rate.alias("rate"))).alias("in"))
    holding = F.transform(F.filter("in", lambda x: x["rate"] >= F.col("top") * least), lambda x: x["lang"])
    sets = materialize(by_gram.where(F.col("seen") >= seen).select("gram", holding.alias("languages")))
    distinct = sets.agg(F.approx_count_distinct("gram")).first()[0]
    size = min(1 << (2 * probes * distinct + 1024).bit_length(), largest)

    def place(batch: pa.RecordBatch) -> Iterator[dict]:
        langs = batch["languages"].flatten().to_numpy()
        count = pc.list_value_length(batch["languages"]).to_numpy()
        for s in slots(batch["gram"].to_numpy(), size, probes):
            yield {"slot": np.repeat(s, count), "word": langs // 64, "languages": (_U(1) << (langs % 64).astype(_U)).view(np.int64)}

    filled = by_batch(sets, "slot long, word int, languages long", place).groupBy("slot", "word").agg(F.bit_or("languages").alias("languages")).toArrow()
    bits = np.zeros((size, -(-len(languages) // 64)), dtype=_U)
    bits[filled["slot"].to_numpy(), filled["word"].to_numpy()] = filled["languages"].to_numpy().view(_U)
    return LanguageFilter(languages, bits, probes)


def _counted(have: list[np.ndarray]) -> pa.RecordBatch:
    keys, n = have
    return pa.record_batch(
        [pa.array((keys >> _U(32)).astype(np.int32)), pa.array((keys & _U(0xFFFFFFFF)).astype(np.int64)), pa.array(n)],
        names=["lang", "gram", "n"],
    )


def predict_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """The language of every text: doc_id, lang_pred, score.

    ``score`` is the corrected part of the text's n-grams that the language
    contains. A text that is null or has no letter is ``und`` with score 0; a
    text with letters but no known n-gram gets the first language, score 0.
    Ties go to the language that comes first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], dtype=object)
        letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        for at, end, block in blocks(batch["text"]):
            some = letter[at:end] & bool(known.languages)
            shares = known.shares(block) if known.languages else np.zeros((end - at, 1))
            yield {
                "doc_id": batch["doc_id"].slice(at, end - at),
                "lang_pred": names[np.where(some, shares.argmax(axis=1), -1)],
                "score": np.where(some, shares.max(axis=1), 0.0),
            }

    return by_batch(keyed_texts(docs, letters), "doc_id long, lang_pred string, score double", work)


def held_out() -> F.Column:
    """Whether a document is kept out of learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT == 0


def identify(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then predict all."""
    model = learn_filter(docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    return predict_language(docs, model)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out ones marked."""
    found = identify(table(spark, data_dir, "documents"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
