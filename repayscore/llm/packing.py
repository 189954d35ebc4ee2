"""Tokenize documents and pack them into fixed-length training sequences.

Packing looks for the fullest sequence each time: it starts from the longest
piece left, finds by subset-sum over the lengths still available the fill that
leaves the least slack, and removes those pieces. Sums are the bits of one
integer, so a step handles every sum at once. A combination is used as often
as its lengths last, so the search runs once per kind of sequence.

Each task packs the documents that it tokenizes, so token ids are never
shuffled; only a task's last sequences can be partly filled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.llm.frames import keyed_texts, table
from repayscore.llm.text_arrays import BYTE_VALUES, Block, PrefixHash, blocks, ranges

END_OF_TEXT = 2
CAPACITY = 1024
#: Tokens that a task holds before it packs what it has.
WINDOW_TOKENS = 12_000_000
#: Distinct text chunks whose ids a worker remembers.
REMEMBERED = 800_000


def borders(data: np.ndarray) -> np.ndarray:
    """Places where the standard split pattern of byte-level tokenizers always begins a new part.

    These are a space before a visible character, a punctuation mark after a
    letter, and a letter after a single line break.
    """
    visible = (data > 32) & (data < 127)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    out = np.zeros(len(data) + 1, dtype=bool)
    out[: len(data) - 1] = (data[:-1] == 32) & (visible | (data == 0xC3))[1:]
    out[1:-1] |= letter[:-1] & _MARKS[data[1:]]
    out[2:-1] |= letter[2:] & (data[1:-1] == 10) & visible[:-2]
    return out


_MARKS = np.isin(np.arange(256), list(b".,;:!?"))


@lru_cache(maxsize=1)
def tokenizer_of(definition: str, kind: type[ChunkTokenizer] | None = None) -> ChunkTokenizer:
    """One tokenizer for each worker process, which keeps what it has learned between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return (kind or ChunkTokenizer)(definition)


class ChunkTokenizer:
    """Token ids of whole texts from the ids of their distinct chunks.

    A byte-level tokenizer never joins text across certain borders (see
    ``borders``). Texts are cut there, and each distinct chunk is tokenized
    once; ``end`` closes every text. Texts that spell one of the tokenizer's own control tokens
    are tokenized whole, since those tokens change what is next to them.
    """

    end = END_OF_TEXT

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._control = [str(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._keys, self._entries = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)  # sorted by key
        self._ids = np.array([self.end], dtype=np.uint32)
        self._starts, self._lengths = np.zeros(1, dtype=np.int64), np.ones(1, dtype=np.int64)

    def _chunks(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes to tokenize, and where each chunk of them begins and ends."""
        at = borders(block.data)
        at[block.offsets] = True
        starts = np.flatnonzero(at[:-1])
        return block.data, starts, np.append(starts[1:], len(block.data))

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks behind each other, and how many each has."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        lengths = np.array([len(x) for x in found], dtype=np.int64)
        return np.fromiter((i for x in found for i in x), dtype=np.uint32, count=int(lengths.sum())), lengths

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        new, lengths = self._encode(chunks)
        first = len(self._lengths)
        at = np.searchsorted(self._keys, keys)
        self._entries = np.insert(self._entries, at, np.arange(first, first + len(keys)))
        self._keys = np.insert(self._keys, at, keys)
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, new])

    def encode(self, texts: pa.Array, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts behind each other, each closed by the end mark, and the texts' offsets."""
        data, starts, ends = self._chunks(block)
        keys = PrefixHash(BYTE_VALUES[data]).slices(starts, ends)
        distinct, first, place = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._keys) > REMEMBERED:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self._keys, assume_unique=True))
        if len(new):
            whole = data.tobytes()
            self._learn(distinct[new], [whole[starts[i] : ends[i]].decode() for i in first[new]])
        entry = self._entries[np.searchsorted(self._keys, distinct)][place]
        per_text = np.searchsorted(starts, block.offsets)
        entry = np.insert(entry, per_text[1:], 0)  # entry 0 is the end mark
        offsets = per_text + np.arange(len(per_text))
        lengths = self._lengths[entry]
        ids = self._ids[ranges(self._starts[entry], lengths)]
        total = np.zeros(len(entry) + 1, dtype=np.int64)
        np.cumsum(lengths, out=total[1:])
        return self._whole(texts, ids, total[offsets])

    def _whole(self, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the ids of texts that spell a control token."""
        special = np.zeros(len(texts), dtype=bool)
        for mark in self._control:
            special |= pc.fill_null(pc.match_substring(texts, mark), False).to_numpy(zero_copy_only=False)
        if not special.any():
            return ids, offsets
        parts = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        for i in np.flatnonzero(special):
            own = self._tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids
            parts[i] = np.array([*own, self.end], dtype=np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The lengths to take, with multiplicity, whose sum comes closest to ``room`` from below."""
    sums, stages, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in available if x <= room and available[x]), reverse=True):
        stages.append((length, sums))
        for _ in range(min(available[length], room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            sums = more
        if sums >> room & 1:
            break
    target, taken = sums.bit_length() - 1, {}
    for length, before in reversed(stages):
        while not before >> target & 1:
            taken[length] = taken.get(length, 0) + 1
            target -= length
    return taken


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces: their sequence numbers, offsets, and the fill of each sequence.

    No piece may be longer than ``capacity`` or shorter than 1.
    """
    order = np.argsort(lengths, kind="stable")
    sizes, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
    left = dict(zip(sizes.tolist(), counts.tolist(), strict=True))
    nxt = dict(zip(sizes.tolist(), first.tolist(), strict=True))
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    fills: list[int] = []
    for seed in sorted(left, reverse=True):
        while left[seed]:
            left[seed] -= 1
            chosen = fullest(left, capacity - seed)
            left[seed] += 1
            chosen[seed] = chosen.get(seed, 0) + 1
            times = min(left[x] // n for x, n in chosen.items())
            numbers, at = len(fills) + np.arange(times), 0
            for x, n in chosen.items():
                for _ in range(n):
                    own = order[nxt[x] : nxt[x] + times]
                    sequence[own], offset[own] = numbers, at
                    nxt[x] += times
                    left[x] -= times
                    at += x
            fills += [at] * times
    return sequence, offset, np.array(fills, dtype=np.int64)


def cut(doc_tokens: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents with so many tokens: document row, piece number, start and length.

    Only longer documents are cut, and only their first piece may be shorter.
    """
    n = np.maximum(-(-doc_tokens // capacity), 1)
    row = np.repeat(np.arange(len(n)), n)
    piece = ranges(np.zeros(len(n), dtype=np.int64), n)
    end = doc_tokens[row] - (n[row] - 1 - piece) * capacity
    start = np.maximum(end - capacity, 0)
    return row, piece, start, end - start


PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every document's tokens as pieces placed in sequences of at most ``capacity`` tokens.

    One row per piece: ``ids`` holds its token ids as little-endian 32-bit
    integers, ``start`` is its place in the document, ``sequence_id`` and
    ``offset`` its place in the packed data. Null and empty texts are one
    piece holding the end mark alone. The tokenizer's definition is read where
    the job is started, from ``tokenizer_file`` or ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition.value)
        base, held, tokens = TaskContext.get().partitionId() << 36, [], 0
        for batch in batches:
            for at, end, block in blocks(batch["text"]):
                ids, offsets = tokenizer.encode(batch["text"].slice(at, end - at), block)
                row, piece, start, length = cut(np.diff(offsets), capacity)
                doc_id = batch["doc_id"].slice(at, end - at).take(pa.array(row))
                held.append((doc_id, piece, start, length, ids))
                tokens += len(ids)
                if tokens >= WINDOW_TOKENS:
                    out, used = _placed(held, capacity, base)
                    yield from out
                    base, held, tokens = base + used, [], 0
        if held:
            yield from _placed(held, capacity, base)[0]

    return keyed_texts(docs).mapInArrow(run, PACKED)


def _placed(held: list[tuple], capacity: int, base: int) -> tuple[list[pa.RecordBatch], int]:
    sequence, offset, fills = pack(np.concatenate([h[3] for h in held]), capacity)
    out, at = [], 0
    for doc_id, piece, start, length, ids in held:
        n = len(piece)
        bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
        binary = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
        columns = [
            doc_id, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), binary,
            pa.array(base + sequence[at : at + n]), pa.array(offset[at : at + n]),
        ]
        out.append(pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]))
        at += n
    return out, len(fills)


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed data, with a checksum of its ids."""
    packed = pack_documents(table(spark, data_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
