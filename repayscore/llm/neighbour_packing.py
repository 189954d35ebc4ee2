"""Pack documents beside their nearest neighbours into training sequences.

Documents are tokenized once and dealt into shards by their most telling term,
so texts on one subject meet. Each shard has an inverted index with BM25
weights. A seed document asks it for the unused documents nearest to it, which
fill the seed's sequence one after another. The last of them is cut where the
sequence ends, and its rest is the next seed.

Sequences are therefore full. What is left at the end of a task is cut into
sequences whose lengths are powers of two, which need no padding either.

Terms are token ids, so document frequencies are a table of the vocabulary's
size, counted over all documents.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.llm.frames import keyed_texts, stored, table
from repayscore.llm.language_id import accented_capitals
from repayscore.llm.packing import ChunkTokenizer, tokenizer_of
from repayscore.llm.text_arrays import Block, blocks, ranges

END_OF_TEXT = 1
CAPACITY = 2048
#: Usual constants of BM25: how soon repeats of a term stop counting, and how much length matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Tokens in one shard, and in one task, which works on several shards in turn.
SHARD_TOKENS, TASK_TOKENS = 600_000, 4_000_000

_MARKS = np.isin(np.arange(256), list(b".,;:!?"))
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[9:14] = 32


class WordTokenizer(ChunkTokenizer):
    """Token ids of tokenizers that fold case and drop white space.

    Chunks are words, cut at white space and at a mark after a letter. They are
    folded before they are told apart, and new ones are tokenized as one text.
    """

    end = END_OF_TEXT

    def _chunks(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = _FOLDED[block.data]
        data[accented_capitals(block.data)] += 32
        blank, letter = data == 32, (data >= 97) & (data <= 122)
        at = np.zeros(len(data) + 1, dtype=bool)
        at[1:-1] = (blank[:-1] & ~blank[1:]) | (letter[:-1] & _MARKS[data[1:]])
        at[block.offsets] = True
        starts = np.flatnonzero(at[:-1])
        ends = np.append(starts, len(data))[1:]
        return data, starts, ends - blank[ends - 1]

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._tokenizer.encode(" ".join(chunks), add_special_tokens=False)
        begins = np.cumsum([0, *(len(c) + 1 for c in chunks)])
        places = np.fromiter((at for at, _ in found.offsets), dtype=np.int64, count=len(found))
        return np.array(found.ids, dtype=np.uint32), np.diff(np.searchsorted(places, begins))


@dataclass(frozen=True)
class Terms:
    """How telling each term is over the whole corpus (inverse document frequency), and the mean length of a document."""

    idf: np.ndarray
    mean_length: float
    documents: int
    tokens: int

    def of(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct terms of each document, with their BM25 weights: document, term, weight."""
        size = np.diff(offsets)
        doc, term, count = distinct_terms(ids, offsets, len(self.idf))
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * size / self.mean_length)
        return doc, term, self.idf[term] * count * (SATURATION + 1) / (count + norm[doc])


def distinct_terms(ids: np.ndarray, offsets: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each document in order, and how often they occur: document, id, count."""
    pairs = np.sort(np.repeat(np.arange(len(offsets) - 1) * vocabulary, np.diff(offsets)) + ids)
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return *np.divmod(pairs[first], vocabulary), np.diff(np.append(first, len(pairs)))


def kept_as(vocabulary: int) -> np.dtype:
    """The smallest integers that hold every token id; ids travel as these until they are packed."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def tokenize(docs: DataFrame, definition: str, vocabulary: int) -> DataFrame:
    """Every document's token ids as little-endian integers (see ``kept_as``): doc_id, ids."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value, WordTokenizer)
        for batch in batches:
            for at, end, block in blocks(batch["text"]):
                ids, offsets = tokenizer.encode(batch["text"].slice(at, end - at), block)
                yield pa.record_batch([batch["doc_id"].slice(at, end - at), _binary(ids.astype(kept_as(vocabulary)), np.diff(offsets))], names=["doc_id", "ids"])

    return keyed_texts(docs).mapInArrow(run, "doc_id long, ids binary")


def _binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum(lengths)]) * ids.itemsize
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(ids)])


def learn_terms(tokens: DataFrame, vocabulary: int) -> Terms:
    """Count over all documents in how many of them each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, n = np.zeros(vocabulary, dtype=np.int64), 0, 0
        for batch in batches:
            for own in _parts(batch, vocabulary):
                found += np.bincount(distinct_terms(own.ids, own.offsets, vocabulary)[1], minlength=vocabulary)
                documents, n = documents + len(own.doc_id), n + len(own.ids)
        some = np.flatnonzero(found)
        yield pa.record_batch([pa.array([-2, -1, *some]), pa.array([documents, n, *found[some]])], names=["term", "n"])

    rows = tokens.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(vocabulary + 2)
    found[rows["term"].to_numpy() + 2] = rows["n"].to_numpy()
    documents, n, held = int(found[0]), int(found[1]), found[2:]
    return Terms(np.log1p((documents - held + 0.5) / (held + 0.5)), max(n, 1) / max(documents, 1), documents, n)


class Index:
    """Inverted index of one shard: for each term, the documents that hold it and its weight there."""

    def __init__(self, terms: Terms, ids: np.ndarray, offsets: np.ndarray):
        doc, self._terms, weight = terms.of(ids, offsets)
        self._size = len(offsets) - 1
        self._own = np.searchsorted(doc, np.arange(self._size + 1))
        order = np.argsort(self._terms, kind="stable")
        self._docs, self._weights = doc[order], weight[order]
        self._begin = np.searchsorted(self._terms[order], np.arange(len(terms.idf) + 1))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document of the shard for the terms of ``doc``."""
        own = self._terms[self._own[doc] : self._own[doc + 1]]
        places = ranges(self._begin[own], self._begin[own + 1] - self._begin[own])
        return np.bincount(self._docs[places], self._weights[places], self._size)


def fill(index: Index, lengths: np.ndarray, capacity: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Fill sequences with seeds and their neighbours: pieces (document, start, length), and the pieces left over.

    The first pieces make up full sequences one after another; those left over have fewer than ``capacity`` tokens in all.
    """
    free = np.ones(len(lengths), dtype=bool)
    pieces: list[tuple[int, int, int]] = []
    seed, start, following = -1, 0, 0
    while True:
        if seed < 0:
            while following < len(free) and not free[following]:
                following += 1
            if following == len(free):
                return pieces, []
            seed, start = following, 0
            free[seed] = False
        while (left := int(lengths[seed]) - start) >= capacity:
            pieces.append((seed, start, capacity))
            start += capacity
        if not left:
            seed = -1
            continue
        nearest = np.argsort(np.where(free, -index.scores(seed), np.inf), kind="stable")[: np.count_nonzero(free)]
        filled = left + np.cumsum(lengths[nearest])
        last = int(np.searchsorted(filled, capacity))
        own = [(seed, start, left)] + [(int(d), 0, int(lengths[d])) for d in nearest[: last + 1]]
        if last == len(nearest):
            return pieces, own
        free[nearest[: last + 1]] = False
        seed, start = own[-1][0], own[-1][2] - int(filled[last] - capacity)
        pieces += [*own[:-1], (seed, 0, start)]


def halve(pieces: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int, int]], list[int]]:
    """Cut the pieces left over into sequences whose lengths are powers of two, longest first."""
    out, sizes, left = [], [], sum(length for *_, length in pieces)
    waiting = pieces[::-1]
    while left:
        room = 1 << left.bit_length() - 1
        sizes.append(room)
        left -= room
        while room:
            doc, start, length = waiting.pop()
            taken = min(length, room)
            out.append((doc, start, taken))
            room -= taken
            if taken < length:
                waiting.append((doc, start + taken, length - taken))
    return out, sizes


PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass
class Shard:
    """Documents, or what is left of them, with their ids behind each other; ``begins`` is where in its document each starts."""

    doc_id: pa.Array
    begins: np.ndarray
    totals: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(doc_id: pa.Array, column: pa.Array, kept: np.dtype) -> Shard:
        parts = column.to_pylist()
        lengths = np.array([len(p) // kept.itemsize for p in parts], dtype=np.int64)
        return Shard(doc_id, np.zeros_like(lengths), lengths, np.frombuffer(b"".join(parts), dtype=kept), np.concatenate([[0], np.cumsum(lengths)]))

    def joined(self, other: Shard) -> Shard:
        return Shard(
            pa.concat_arrays([self.doc_id, other.doc_id]), np.concatenate([self.begins, other.begins]), np.concatenate([self.totals, other.totals]),
            np.concatenate([self.ids, other.ids]), np.concatenate([self.offsets, self.offsets[-1] + other.offsets[1:]]))

    def cut(self, pieces: list[tuple[int, int, int]]) -> Shard:
        """The pieces as a shard of their own."""
        doc, start, length = np.array(pieces, dtype=np.int64).reshape(-1, 3).T
        ids = self.ids[ranges(self.offsets[doc] + start, length)]
        return Shard(self.doc_id.take(pa.array(doc)), self.begins[doc] + start, self.totals[doc], ids, np.concatenate([[0], np.cumsum(length)]))

    def placed(self, ends: np.ndarray, first: int) -> pa.RecordBatch:
        """Rows of the result; sequences end at the token numbers ``ends`` and are numbered from ``first``."""
        length = np.diff(self.offsets)
        sequence = np.searchsorted(ends, self.offsets[:-1], side="right")
        offset = self.offsets[:-1] - np.concatenate([[0], ends])[sequence]
        columns = [self.doc_id, *map(pa.array, (self.begins, length)), _binary(self.ids.astype("<u4"), length), *map(pa.array, (self.totals, first + sequence, offset))]
        return pa.record_batch(columns, names=[c.split()[0] for c in PACKED.split(", ")])


def pack_neighbours(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every document's tokens as pieces placed in sequences of ``capacity`` tokens beside similar documents.

    One row per piece: ``ids`` holds its token ids as little-endian 32-bit
    integers, ``start`` is its place in the document of ``doc_tokens`` tokens,
    ``sequence_id`` and ``offset`` its place in the packed data. Null and empty
    texts are one piece holding the end mark alone; repeated rows are packed
    each. The tokenizer's definition is read where the job is started, from
    ``tokenizer_file`` or ``word_bpe_49k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    vocabulary = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
    tokens = stored(tokenize(docs, definition, vocabulary), "tokens")
    terms = learn_terms(tokens, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def subject(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The term of the highest weight that other documents hold too."""
        alone = shared.value.idf >= np.log1p((shared.value.documents - 0.5) / 1.5)
        for batch in batches:
            best = []
            for own in _parts(batch, vocabulary):
                doc, term, weight = shared.value.of(own.ids, own.offsets)
                weight[alone[term]] = -1
                number = np.arange(len(own.doc_id))
                telling = np.flatnonzero(weight == np.maximum.reduceat(weight, np.searchsorted(doc, number))[doc])
                best.append(term[telling[np.searchsorted(doc[telling], number)]])
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(best))], names=["doc_id", "ids", "subject"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, held = TaskContext.get().partitionId() << 36, None
        for batch in batches:
            for own in _parts(batch, vocabulary):
                held = own if held is None else held.joined(own)
                if len(held.ids) >= SHARD_TOKENS:
                    pieces, rest = fill(Index(shared.value, held.ids, held.offsets), np.diff(held.offsets), capacity)
                    full = held.cut(pieces)
                    yield full.placed(np.arange(capacity, len(full.ids) + 1, capacity), base)
                    base, held = base + len(full.ids) // capacity, held.cut(rest)
        if held is not None:
            pieces, rest = fill(Index(shared.value, held.ids, held.offsets), np.diff(held.offsets), capacity)
            rest, sizes = halve(rest)
            full = sum(length for *_, length in pieces) // capacity
            yield held.cut(pieces + rest).placed(np.cumsum([capacity] * full + sizes), base)

    row = F.xxhash64("ids")
    dealt = tokens.mapInArrow(subject, "doc_id long, ids binary, subject long").repartitionByRange(math.ceil(max(terms.tokens, 1) / TASK_TOKENS), "subject", "doc_id", row)
    return dealt.sortWithinPartitions("subject", "doc_id", row).select("doc_id", "ids").mapInArrow(run, PACKED)


def _parts(batch: pa.RecordBatch, vocabulary: int) -> Iterator[Shard]:
    """A batch in parts of about a shard's size."""
    kept = kept_as(vocabulary)
    total = np.cumsum(pc.binary_length(batch["ids"]).to_numpy() // kept.itemsize)
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + SHARD_TOKENS)))
        yield Shard.of(batch["doc_id"].slice(at, end - at), batch["ids"].slice(at, end - at), kept)
        at = end


def neighbour_packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the data packed by neighbours, with a checksum of its ids."""
    packed = pack_neighbours(table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
