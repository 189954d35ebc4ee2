"""Remove passages that occur more than once in a corpus, found with compressed full-text indexes.

A shard's index is the Burrows-Wheeler transform of its passages in a wavelet
matrix: bit vectors with running counts, a few bits for each symbol. Backward
search extends a match to the left and keeps the range of suffixes that begin
with it; a window is repeated when its range still holds a second suffix at
full length. The transform here looks back several words at once, so a window
of 35 words takes five steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.llm.frames import table
from repayscore.llm.repeats import Passages, remove_repeats
from repayscore.llm.text_arrays import Block, PrefixHash, Words, ranges

WINDOW = 35


class WaveletMatrix:
    """Rank queries over a sequence of small integers, stored as bit vectors."""

    def __init__(self, values: np.ndarray, symbols: int):
        self._levels = []
        for shift in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            bit = (values >> shift & 1).astype(np.uint8)
            packed = np.packbits(bit, bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, dtype=np.uint8)]).view("<u8")
            before = np.zeros(len(packed) + 1, dtype=np.int64)
            np.cumsum(np.bitwise_count(packed), out=before[1:])
            zeros = len(values) - int(before[-1])
            self._levels.append((shift, packed, before, zeros))
            values = np.concatenate([values[bit == 0], values[bit == 1]])
        self._base = self._descend(np.arange(symbols), np.zeros(symbols, dtype=np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for shift, packed, before, zeros in self._levels:
            word, rest = place >> 6, (place & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))
            place = np.where(symbol >> shift & 1, zeros + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self._descend(symbol, place) - self._base[symbol]


class FMIndex:
    """Full-text index over passages of symbols, searched ``stride`` symbols at a time."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, depth: int, stride: int):
        n = len(symbols)
        self.stride = stride
        passage = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        end = offsets[passage + 1]
        place = np.arange(n)
        whole = place + stride <= end
        grams = PrefixHash(symbols).windows(stride)
        names, self.grams = np.unique(grams[whole[: len(grams)]], return_inverse=True)
        gram = np.full(n, len(names), dtype=np.int64)  # the last symbol stands for passage ends
        gram[np.flatnonzero(whole)] = self.grams
        self.grams, size = gram, len(names) + 2
        rank, reach = gram, stride
        while reach < depth:
            after = np.where(place + reach < end, rank[np.minimum(place + reach, n - 1)] + 1, 0)
            _, rank = np.unique(rank * (n + size + 1) + after, return_inverse=True)
            reach *= 2
        suffixes = np.argsort(rank, kind="stable")
        back = suffixes - stride
        transform = np.where(back >= offsets[passage[suffixes]], gram[back], size - 1)
        self._first = np.searchsorted(gram[suffixes], np.arange(size + 1))
        # Suffixes of one gram alone come first among those that begin with it, and precede no suffix.
        self._followed = self._first[:-1] + np.bincount(gram[place + stride == end], minlength=size)
        self._matrix = WaveletMatrix(transform, size)

    def repeated(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` symbols from each indexed place on occur at another place too."""
        at = starts + length - self.stride
        low, high = self._first[self.grams[at]], self._first[self.grams[at] + 1]
        alive = np.arange(len(starts))
        for _ in range(length // self.stride - 1):
            keep = high - low > 1  # a range of one suffix is the searched place itself
            alive, at, low, high = alive[keep], at[keep] - self.stride, low[keep], high[keep]
            gram = self.grams[at]
            low, high = (self._followed[gram] + self._matrix.rank(gram, x) for x in (low, high))
        out = np.zeros(len(starts), dtype=bool)
        out[alive[high - low > 1]] = True
        return out


def passages(window: int) -> Passages:
    stride = max(d for d in range(1, 8) if window % d == 0)

    def find(block: Block, count: np.ndarray) -> np.ndarray:
        words = Words(block)
        index = FMIndex(words.hashes(), words.offsets, window, stride)
        return index.repeated(ranges(words.offsets[:-1], count), window)

    return Passages(window, min(8, window), words=True, spare_first=False, find=find)


def _kept_text(block: Block, words: Words, kept: np.ndarray, layout: bool) -> pa.Array:
    """The kept words of each text, joined by one space or with the white space that followed them."""
    data = np.append(block.data, np.uint8(32))
    starts, ends = words.starts, words.ends + 1
    text = np.repeat(np.arange(len(block)), words.counts())
    if layout:
        heads = words.offsets[:-1][words.counts() > 0]
        ends = np.append(starts[1:], len(block.data))
        ends = np.minimum(ends, block.offsets[text + 1])
        starts = starts.copy()
        starts[heads] = block.offsets[text[heads]]
    size = (ends - starts)[kept]
    out = data[ranges(starts[kept], size)]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text[kept], size, len(block)))]).astype(np.int64)
    if not layout:
        last = np.cumsum(size) - 1
        out[last] = 32
        some = np.diff(offsets) > 0
        out = np.delete(out, offsets[1:][some] - 1)
        offsets -= np.concatenate([[0], np.cumsum(some)])
    return pa.Array.from_buffers(pa.large_string(), len(block), [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, layout: bool = False) -> DataFrame:
    """Every document without the words that lie in a repeated window of ``window`` words.

    Returns doc_id, n_words, n_removed and kept_text for each input row. All
    occurrences are removed, the first included, and windows are judged on the
    input. Kept words are joined by one space, or keep their own white space
    with ``layout``. Null and empty texts have no words and an empty text.
    """

    def columns(block: Block, words: Words, covered: np.ndarray) -> dict:
        total = np.concatenate([[0], np.cumsum(covered)])
        return {
            "n_words": words.counts(), "n_removed": total[words.offsets[1:]] - total[words.offsets[:-1]],
            "kept_text": _kept_text(block, words, ~covered, layout),
        }

    return remove_repeats(docs, passages(window), "doc_id long, n_words long, n_removed long, kept_text string", columns)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document, as a digest."""
    left = remove_repeated_passages(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
