"""Whole-batch text arithmetic on numpy arrays, shared by the corpus operators.

Texts arrive as Arrow string columns. A block holds the bytes of several
texts behind each other; words, word hashes and the hashes of any run of words
or bytes come from prefix sums over the block, without a Python step per word.
Blocks are cut by size, so memory depends on the block size and the longest
single text, not on the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
_U = np.uint64
_FACTOR = 0x9E3779B97F4A7C15 | 1
_POSITION_BITS = 30


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits of the result."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


#: One random-looking 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=_U) * _U(_FACTOR))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64."""
    out = []
    for base in (_FACTOR, pow(_FACTOR, -1, 2**64)):
        p = np.full(size, base, dtype=_U)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(16, (n + 1).bit_length()))


class PrefixHash:
    """Hashes of any slice of a sequence of 64-bit symbols, from one prefix sum."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = powers(len(symbols))
        self._sum = np.zeros(len(symbols) + 1, dtype=_U)
        np.cumsum(symbols * up[: len(symbols)], out=self._sum[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sum[ends] - self._sum[starts]) * self._down[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` symbols from each position on."""
        n = len(self._sum) - size
        if n <= 0:
            return np.zeros(0, dtype=_U)
        return mix((self._sum[size:] - self._sum[:n]) * self._down[:n])


class Block:
    """The bytes of several texts behind each other, and where each text begins."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        first, last = int(offsets[0]), int(offsets[-1])
        self.data = np.frombuffer(data, dtype=np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
        self.offsets = offsets - first

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words:
    """The words of a block: maximal runs without ASCII white space.

    ``starts`` and ``ends`` are byte positions; ``offsets[d]`` is the number of
    the first word of text ``d`` and ``offsets[-1]`` the number of words.
    """

    def __init__(self, block: Block):
        b = block.data
        solid = np.zeros(len(b) + 2, dtype=np.int8)
        solid[1:-1] = (b != 32) & ((b < 9) | (b > 13))
        begins = solid[1:] > solid[:-1]
        finishes = solid[1:] < solid[:-1]
        cuts = block.offsets[(block.offsets > 0) & (block.offsets < len(b))]
        joined = cuts[(solid[cuts] & solid[cuts + 1]).astype(bool)]
        begins[joined] = True
        finishes[joined] = True
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes)
        self.offsets = np.searchsorted(self.starts, block.offsets)
        self.block = block

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes (of ``data``, if given, at the same places)."""
        symbols = BYTE_VALUES[self.block.data if data is None else data]
        return PrefixHash(symbols).slices(self.starts, self.ends)


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Block]]:
    """Cut a column into blocks of about ``size`` bytes: (first row, end row, block)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(lengths)
    at = 0
    while at < len(texts):
        before = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, before + size, side="right")))
        yield at, end, Block(texts.slice(at, end - at))
        at = end


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, start + length), behind each other."""
    lengths = np.asarray(lengths, dtype=np.int64)
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    begin = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(np.asarray(starts, dtype=np.int64) - begin, lengths)


class AnchoredRuns:
    """Runs of neighbouring windows that choose the same anchor.

    Every window of ``window`` symbols chooses as anchor the leftmost of its
    least-hashed ``gram``-symbol grams. The choice depends on the window's
    symbols alone, so equal windows anywhere in a corpus have equal anchors at
    equal distances: comparing the runs of each anchor with one another finds
    every repeated window.

    For each run: ``text`` (row in the block), ``start`` (first window, counted
    from the block's start), ``count`` of windows, ``anchor`` hash, ``content``
    hash of all its symbols with the anchor's place, ``lead`` (symbols before
    the anchor).
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int):
        prefix = PrefixHash(symbols)
        grams = prefix.windows(gram)
        place = np.arange(len(grams), dtype=_U)
        keyed = (grams >> _U(_POSITION_BITS) << _U(_POSITION_BITS)) | place
        chosen = (sliding_min(keyed, window - gram + 1) & _U((1 << _POSITION_BITS) - 1)).astype(np.int64)
        lengths = np.diff(offsets)
        whole = np.maximum(lengths - window + 1, 0)
        starts = ranges(offsets[:-1], whole)
        text = np.repeat(np.arange(len(lengths)), whole)
        chosen = chosen[starts]
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        self.text = text[first]
        self.start = starts[first]
        self.count = np.diff(np.append(first, len(starts)))
        at = chosen[first]
        self.anchor = grams[at] if len(at) else grams[:0]
        self.lead = at - self.start
        self.content = mix(prefix.slices(self.start, self.start + self.count + window - 1) + self.lead.astype(_U))
