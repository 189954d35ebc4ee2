"""Remove byte passages that occurred before, from the maximal repeats of suffix arrays.

In a suffix array, the suffixes that share a prefix stand together. Intervals
of long common prefixes form a tree, which one scan with a stack visits from
the leaves up. An interval whose suffixes are preceded by different bytes
cannot be extended to the left: it is a maximal repeat, and its suffixes are
all of its occurrences. The earliest occurrence of each group stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.llm.frames import table
from repayscore.llm.repeats import Passages, remove_repeats
from repayscore.llm.text_arrays import BYTE_VALUES, Block, PrefixHash, ranges

WINDOW = 100
_DIFFERENT = -1


class EnhancedSuffixArray:
    """Suffixes that share at least ``least`` bytes with another one, in order, with common prefixes.

    ``suffixes`` are places in the text and ``common[i]`` is the common prefix
    of suffixes i - 1 and i (0 where it is shorter than ``least``). Suffixes
    without such a partner cannot be part of a repeat and are left out.
    """

    def __init__(self, block: Block, starts: np.ndarray, ends: np.ndarray, least: int):
        prefix = PrefixHash(BYTE_VALUES[block.data])
        head = prefix.slices(starts, starts + least)
        _, place, count = np.unique(head, return_inverse=True, return_counts=True)
        shared = count[place] > 1
        starts, ends, place = starts[shared], ends[shared], place[shared]
        padded = np.append(block.data, np.zeros(8, dtype=np.uint8))
        eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
        keys, more = [], int((ends - starts).max(initial=least)) - least
        for step in range(0, more, 8):
            at = starts + least + step
            value = np.ascontiguousarray(eights[np.minimum(at, len(block.data))]).view(">u8").reshape(-1)
            short = np.clip(8 - (ends - at), 0, 8).astype(np.uint64) * np.uint64(8)
            value = value.astype(np.uint64)
            keys.append(np.where(short < 64, value >> np.minimum(short, np.uint64(63)) << np.minimum(short, np.uint64(63)), np.uint64(0)))
        order = np.lexsort((*keys[::-1], place))
        self.suffixes, end, place = starts[order], ends[order], place[order]
        a, b = self.suffixes[:-1], self.suffixes[1:]
        room = np.where(place[1:] == place[:-1], np.minimum(end[:-1] - a, end[1:] - b), 0)
        self.common = np.zeros(len(place), dtype=np.int64)
        shared = np.where(room > 0, least, 0)
        step = 1 << max(more, 1).bit_length()
        while step:
            fits = np.flatnonzero((shared > 0) & (shared + step <= room))
            x, y = a[fits] + shared[fits], b[fits] + shared[fits]
            fits = fits[prefix.slices(x, x + step) == prefix.slices(y, y + step)]
            shared[fits] += step
            step //= 2
        self.common[1:] = shared


def scan_intervals(suffixes: np.ndarray, common: np.ndarray, before: np.ndarray) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Visit the tree of common-prefix intervals from the leaves up.

    ``before`` is the byte in front of each suffix, or a negative number of its
    own where there is none. Returns the maximal repeats as (length, first,
    last) in suffix order, and for each suffix the length of the longest
    maximal repeat of which it is not the earliest occurrence (0: none).
    """
    groups: list[tuple[int, int, int]] = []
    later = np.zeros(len(suffixes), dtype=np.int64).tolist()
    place, lefts = suffixes.tolist(), before.tolist()
    stack: list[list] = []  # [common prefix, first, byte before or _DIFFERENT, earliest member, members that came later]

    def close(last: int) -> list:
        length, first, left, earliest, beaten = stack.pop()
        if left == _DIFFERENT:
            groups.append((length, first, last))
            for i in beaten:
                later[i] = length
        return [first, left, earliest]

    for i, shared in enumerate([*common[1:].tolist(), 0]):
        node = [i, lefts[i], i]
        while stack and stack[-1][0] > shared:
            _join(stack[-1], node, place)
            node = close(i)
        if shared:
            if stack and stack[-1][0] == shared:
                _join(stack[-1], node, place)
            else:
                stack.append([shared, node[0], node[1], node[2], []])
        elif stack:
            raise AssertionError("an interval was left open")
    return groups, np.array(later, dtype=np.int64)


def _join(interval: list, node: list, place: list[int]) -> None:
    """Add a child to an interval: all but the earliest member have an earlier copy."""
    _, left, earliest = node
    if interval[2] != left:
        interval[2] = _DIFFERENT
    if place[earliest] < place[interval[3]]:
        earliest, interval[3] = interval[3], earliest
    interval[4].append(earliest)


def passages(window: int) -> Passages:
    def find(block: Block, count: np.ndarray) -> np.ndarray:
        starts = ranges(block.offsets[:-1], count)
        owner = np.repeat(np.arange(len(count)), count)
        array = EnhancedSuffixArray(block, starts, block.offsets[owner + 1], window)
        before = block.data[array.suffixes - 1].astype(np.int64)
        heads = np.isin(array.suffixes, block.offsets)
        before[heads] = -2 - np.arange(int(heads.sum()))
        _, later = scan_intervals(array.suffixes, array.common, before)
        change = np.zeros(len(block.data) + 1, dtype=np.int64)
        own = later > 0
        np.add.at(change, array.suffixes[own], 1)
        np.add.at(change, array.suffixes[own] + later[own] - window + 1, -1)
        return np.cumsum(change)[starts] > 0

    return Passages(window, min(24, window), words=False, spare_first=True, find=find)


def remove_later_copies(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the bytes of passages of ``window`` bytes that occurred before.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the
    remaining bytes, for each input row. Documents come in order of their id;
    rows with the same id in order of their text. Null texts are empty.
    """

    def columns(block: Block, _: None, covered: np.ndarray) -> dict:
        total = np.concatenate([[0], np.cumsum(covered)])[block.offsets]
        begins = covered.copy()
        begins[1:] &= ~covered[:-1]
        cuts = block.offsets[:-1][np.diff(block.offsets) > 0]
        begins[cuts] = covered[cuts]
        spans = np.concatenate([[0], np.cumsum(begins)])[block.offsets]
        n_bytes, removed = np.diff(block.offsets), np.diff(total)
        offsets = np.concatenate([[0], np.cumsum(n_bytes - removed)]).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(offsets), pa.py_buffer(block.data[~covered])])
        return {"n_bytes": n_bytes, "n_removed": removed, "n_spans": np.diff(spans), "kept": kept}

    return remove_repeats(docs, passages(window), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", columns)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing later copies leaves of every document, as a digest."""
    left = remove_later_copies(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
