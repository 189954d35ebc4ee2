"""Repetition and shape rules for documents, from suffix arrays of their words.

A suffix array of a text's words puts equal passages next to each other. The
common prefixes of neighbours give the text's maximal repeated passages; the
union of their spans is the covered part. A document is kept when few of its
words are covered and no single repeat is long.

Only suffixes that begin with a repeated five-word window can share a longer
prefix, so only those are sorted: ordinary prose costs one pass of hashing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from repayscore.llm.frames import by_batch, keyed_texts, table
from repayscore.llm.text_arrays import BYTE_VALUES, PrefixHash, Words, blocks, mix

WINDOW = 5
#: Symbols whose number tells tables, markup and noise from prose.
SYMBOLS = b"#*$%&|<>"

RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_fraction double, longest_repeat long, base_failed boolean, kept boolean"
)


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` in each text's part of a block."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the spans."""
    step = np.zeros(size + 1, dtype=np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + lengths, -1)
    return np.cumsum(step[:-1]) > 0


def suffix_repeats(hashes: np.ndarray, text_of: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions that begin a repeated passage of their text, and its length.

    The length is the longest prefix shared with any other suffix of the same
    text: the larger of the two neighbouring common prefixes in suffix order.
    """
    n = len(hashes)
    prefix = PrefixHash(hashes)
    grams = prefix.windows(WINDOW)
    inside = np.arange(len(grams)) + WINDOW <= offsets[text_of[: len(grams)] + 1]
    grams = np.where(inside, mix(grams + text_of[: len(grams)].astype(np.uint64)), mix(np.arange(len(grams), dtype=np.uint64)))
    order = np.argsort(grams)
    same = np.zeros(len(grams) + 1, dtype=bool)
    same[1:-1] = grams[order][1:] == grams[order][:-1]
    repeated = order[same[:-1] | same[1:]]
    repeated = repeated[inside[repeated]]
    if not len(repeated):
        return repeated, repeated
    # Ranks of all suffixes: a window that occurs once has a rank of its own, and never needs sorting again.
    rank = np.arange(n, 2 * n, dtype=np.int64)
    _, rank[repeated] = np.unique(grams[repeated], return_inverse=True)
    suffixes, reach = np.sort(repeated), WINDOW
    tied = suffixes
    while len(tied):
        after = tied + reach
        key = np.where(after < offsets[text_of[tied] + 1], rank[np.minimum(after, n - 1)], -1 - tied)
        by = np.lexsort((key, rank[tied]))
        tied, key = tied[by], key[by]
        old = rank[tied]
        group = np.ones(len(tied), dtype=bool)
        group[1:] = old[1:] != old[:-1]
        new = group.copy()
        new[1:] |= key[1:] != key[:-1]
        # Ranks within an old group count up from it; groups are spaced by their sizes first.
        place = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(group, place, 0))
        if reach == WINDOW:
            base = place[group]
            old = np.repeat(base, np.diff(np.append(base, len(tied))))
        rank[tied] = old + np.maximum.accumulate(np.where(new, place, 0)) - first
        alone = new & np.append(new[1:], True)
        tied, reach = tied[~alone], reach * 2
    suffixes = suffixes[np.argsort(rank[suffixes])]
    a, b = suffixes[:-1], suffixes[1:]
    room = np.minimum(offsets[text_of[a] + 1] - a, offsets[text_of[b] + 1] - b)
    room[text_of[a] != text_of[b]] = 0
    shared = np.zeros(len(a), dtype=np.int64)
    step = 1 << int(room.max(initial=1)).bit_length()
    while step:
        fits = np.flatnonzero(shared + step <= room)
        x, y = a[fits] + shared[fits], b[fits] + shared[fits]
        fits = fits[prefix.slices(x, x + step) == prefix.slices(y, y + step)]
        shared[fits] += step
        step //= 2
    longest = np.zeros(len(suffixes), dtype=np.int64)
    longest[:-1] = shared
    longest[1:] = np.maximum(longest[1:], shared)
    return suffixes, longest


def score_documents(docs: DataFrame, max_covered: float = 0.2, max_repeat: int = 60, min_repeat: int = 8) -> DataFrame:
    """Shape counts, repetition and a verdict for every document.

    ``covered_fraction`` is the part of the words inside repeats of at least
    ``min_repeat`` words, ``longest_repeat`` the longest repeat in words. A
    document is kept if it passes the base rules (ten words or more; at most a
    fifth of the words in repeated five-word windows) and neither limit of the
    repeats is exceeded. Null and empty texts have zero counts and fail. Every
    input row gives one result row, repeated ids included.
    """
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for at, end, block in blocks(batch["text"]):
            words, data = Words(block), block.data
            n_words = words.counts()
            text_of = np.repeat(np.arange(len(block)), n_words)
            letters = np.zeros(len(data) + 1, dtype=np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
            chars = np.zeros(len(words) + 1, dtype=np.int64)
            np.cumsum(letters[words.ends] - letters[words.starts], out=chars[1:])
            n_dup_lines = _repeated_lines(block, words)
            suffixes, longest = suffix_repeats(words.hashes(), text_of, words.offsets)
            n_repeat = per_text(covered(suffixes, np.full(len(suffixes), WINDOW), len(words)), words.offsets)
            long = longest >= min_repeat
            part = per_text(covered(suffixes[long], longest[long], len(words)), words.offsets) / np.maximum(n_words, 1)
            most = np.zeros(len(block), dtype=np.int64)
            np.maximum.at(most, text_of[suffixes], longest)
            failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
            yield {
                "doc_id": batch["doc_id"].slice(at, end - at), "n_words": n_words,
                "word_chars": chars[words.offsets[1:]] - chars[words.offsets[:-1]],
                "n_symbols": per_text(symbol[data], block.offsets), "n_dup_lines": n_dup_lines,
                "n_repeat_words": n_repeat, "covered_fraction": part, "longest_repeat": most,
                "base_failed": failed, "kept": ~failed & (part <= max_covered) & (most <= max_repeat),
            }

    return by_batch(keyed_texts(docs), RESULT, work)


def _repeated_lines(block, words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    size = len(block.data)
    breaks = np.flatnonzero(block.data == 10)
    starts = np.union1d(breaks + 1, block.offsets[:-1])
    starts = starts[starts < size]
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    stops = np.minimum(np.append(breaks, size)[np.searchsorted(breaks, starts)], block.offsets[text + 1])
    filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops, text = starts[filled], stops[filled], text[filled]
    keys = mix(PrefixHash(BYTE_VALUES[block.data]).slices(starts, stops) + text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    return np.bincount(text, minlength=len(block)) - np.bincount(text[first], minlength=len(block))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules over every document of the corpus."""
    return score_documents(table(spark, data_dir, "documents"))
