"""Find documents that contain benchmark items, also reworded ones.

1. Every passage of the corpus is weighed by TF-IDF. A passage whose weight
   lies mostly in words that no item uses cannot have a high cosine with any
   item, so only the others are written out.
2. A randomised singular value decomposition of all these passages and all
   items gives a latent space. It takes one pass, made where the passages are,
   and only one matrix of a fixed size reaches the driver.
3. Long items are looked for in pieces of about a passage's length. Where a
   passage and a piece are close in this space, the document and the whole item
   are compared word by word: the longest common subsequence must cover most of
   the item, and its answer (the last sentence) must be there too.

All items share one latent space. They are handled in large blocks, so what is
sent to the executors is bounded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.llm.frames import by_batch, keyed_texts, table
from repayscore.llm.language_id import accented_capitals
from repayscore.llm.text_arrays import BYTE_VALUES, Block, PrefixHash, Words, blocks, mix, ranges
from repayscore.session import materialize

#: Words in a passage, and from one passage to the next.
PASSAGE, STEP = 40, 20
#: Hashed word features, and items whose passages are looked for at once.
FEATURES, ITEMS = 1 << 14, 20_000
#: Places of the table that counts all words' documents. Words in fewer than one of RARE documents weigh as if in one, so weights do not grow with the corpus.
COUNTS, RARE = 1 << 20, 10_000
#: Latent dimensions. Each task that helps to fit them sends a matrix, so it takes about TASK_PASSAGES passages where more than LEAST_TASKS are needed.
RANK, TASK_PASSAGES, LEAST_TASKS = 256, 250_000, 8
#: Least cosine of a candidate, and least parts of an item and of its answer found in order.
COSINE, COVERED, ANSWER = 0.35, 0.75, 0.5
_U = np.uint64


def _plain() -> np.ndarray:
    """Lower-case letters and digits as they are; other ASCII signs as blanks."""
    out = np.arange(256, dtype=np.uint8)
    out[:128] = 32
    for c in b"abcdefghijklmnopqrstuvwxyz0123456789":
        out[c] = c
    out[65:91] = out[97:123]
    return out


_PLAIN = _plain()


def plain_words(block: Block) -> tuple[Words, np.ndarray]:
    """Words without case and punctuation, and their hashes."""
    view = Block.__new__(Block)
    view.data, view.offsets = _PLAIN[block.data], block.offsets
    view.data[accented_capitals(block.data)] += 32
    words = Words(view)
    return words, PrefixHash(BYTE_VALUES[view.data]).slices(words.starts, words.ends)


@dataclass(frozen=True)
class Items:
    """Benchmark items: ids, word hashes, where each begins, and the words of its answer."""

    ids: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    answers: list[np.ndarray]
    vocabulary: np.ndarray

    @staticmethod
    def of(rows: list) -> Items:
        texts = [r["text"] for r in rows]
        words, hashes = plain_words(Block(pa.array(texts, pa.string())))
        last = [[s for s in re.split(r"(?<=[.?!])\s+|\n", t) if re.search(r"\w", s)][-1:] or [t] for t in texts]
        tail, own = plain_words(Block(pa.array([s[0] for s in last], pa.string())))
        return Items(np.array([r["item_id"] for r in rows]), hashes, words.offsets, np.split(own, tail.offsets[1:-1]), np.unique(hashes))

    def features(self) -> np.ndarray:
        """The feature numbers of all words that items use, in order."""
        return np.unique(mix(self.vocabulary) % _U(FEATURES)).astype(np.uint16)

    def pieces(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Items cut into equal pieces of about a passage's length: item, first word within it, and words."""
        size = np.diff(self.offsets)
        number = np.maximum((size + PASSAGE // 2) // PASSAGE, 1)
        item = np.repeat(np.arange(len(size)), number)
        place = ranges(np.zeros(len(size), dtype=np.int64), number) * size[item] // number[item]
        return item, place, np.split(self.words, (self.offsets[item] + place)[1:])


@dataclass(frozen=True)
class Weights:
    """Squared inverse document frequency of every word, by hash, and the words that items use."""

    vocabulary: np.ndarray
    weight: np.ndarray

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight of each word, and whether an item uses it."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return self.weight[_place(hashes)], self.vocabulary[at] == hashes


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes & _U(COUNTS - 1)).astype(np.int64)


def learn_weights(docs: DataFrame, vocabulary: np.ndarray) -> Weights:
    """Count in how many documents each word occurs, in a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(COUNTS, dtype=np.int64), 0
        for batch in batches:
            for _, _, block in blocks(batch["text"]):
                words, hashes = plain_words(block)
                text = np.repeat(np.arange(len(block)), words.counts())
                pairs = np.sort(text * COUNTS + _place(hashes))
                found += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % COUNTS, minlength=COUNTS)
                n += len(block)
        some = np.flatnonzero(found)
        yield pa.record_batch([pa.array(np.append(some, -1)), pa.array(np.append(found[some], n))], names=["word", "n"])

    rows = keyed_texts(docs).select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    total, found = max(int(n[word == -1].sum()), 1), np.zeros(COUNTS)
    found[word[word >= 0]] = n[word >= 0]
    weight = np.log((total + 1) / np.maximum(found + 1, total / RARE)) ** 2 + 0.01
    return Weights(vocabulary, weight.astype(np.float32))


PASSAGES = "row long, start int, norm float, features binary, values binary"


def _sparse(hashes: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and TF-IDF values of a few words."""
    feature, place, n = np.unique(mix(hashes) % _U(FEATURES), return_inverse=True, return_counts=True)
    value = np.zeros(len(feature))
    np.maximum.at(value, place, np.sqrt(weight))
    return feature.astype(np.uint16), (value * n).astype(np.float16)


def _rows(docs: DataFrame) -> DataFrame:
    """Texts with a hash of id and text, which tells rows without an id, or with the same one, apart."""
    return keyed_texts(docs).withColumn("row", F.xxhash64("doc_id", "text"))


def find_passages(docs: DataFrame, weights: Weights) -> DataFrame:
    """Passages that can be close to an item: their first word, norm, and the words that items use."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = batch["row"].to_numpy()
        for row, _, block in blocks(batch["text"]):
            words, hashes = plain_words(block)
            weight, known = shared.value.of(hashes)
            weight = weight.astype(float)
            n = words.counts()
            number = np.where(n > 0, np.maximum(-(-(n - PASSAGE) // STEP), 0) + 1, 0)
            text = np.repeat(np.arange(len(block)), number)
            starts = words.offsets[text] + ranges(np.zeros(len(n), dtype=np.int64), number) * STEP
            ends = np.minimum(starts + PASSAGE, words.offsets[text + 1])
            all_of, own = np.concatenate([[0], np.cumsum(weight)]), np.concatenate([[0], np.cumsum(weight * known)])
            norm, part = all_of[ends] - all_of[starts], own[ends] - own[starts]
            good = np.flatnonzero((part >= COSINE**2 * norm) & (part > 0))
            starts, ends, text, rest = starts[good], ends[good], text[good], (norm - part)[good]
            inside = ranges(starts, ends - starts)
            passage = np.repeat(np.arange(len(good)), ends - starts)[known[inside]]
            inside = inside[known[inside]]
            feature = (mix(hashes[inside]) % _U(FEATURES)).astype(np.int64)
            order = np.argsort(passage * FEATURES + feature, kind="stable")
            passage, feature, value = passage[order], feature[order], np.sqrt(weight[inside[order]])
            first = np.flatnonzero((np.diff(passage, prepend=-1) != 0) | (np.diff(feature, prepend=-1) != 0))
            if len(first):
                value = np.maximum.reduceat(value, first) * np.diff(np.append(first, len(order)))
            passage, feature, value = passage[first], feature[first].astype(np.uint16), value.astype(np.float16)
            square = np.bincount(passage, value.astype(float) ** 2, len(good))
            cuts = np.searchsorted(passage, np.arange(len(good) + 1)).astype(np.int32) * 2
            yield {
                "row": rows[row + text], "start": starts - words.offsets[text], "norm": np.sqrt(square + rest),
                "features": _binary(feature, cuts), "values": _binary(value, cuts),
            }

    return by_batch(_rows(docs), PASSAGES, work)


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data.tobytes())])


class SparseRows:
    """Rows of a sparse matrix with a column for each of ``known`` features, multiplied in small dense blocks."""

    def __init__(self, features: list[bytes], values: list[bytes], norms: np.ndarray, known: np.ndarray):
        self.column = np.searchsorted(known, np.frombuffer(b"".join(features), dtype=np.uint16))
        self.row = np.repeat(np.arange(len(features)), [len(f) // 2 for f in features])
        self.value = np.frombuffer(b"".join(values), dtype=np.float16) / np.maximum(norms, 1e-9).astype(np.float32)[self.row]
        self.size, self.width = len(features), len(known)

    def _dense(self, step: int = 32) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First row of each block, the columns that occur in it, and the block; few rows share few columns."""
        cuts = np.searchsorted(self.row, np.arange(0, self.size + step, step))
        occurs, place = np.zeros(self.width, dtype=bool), np.zeros(self.width, dtype=np.int64)
        for at, a, b in zip(range(0, self.size, step), cuts, cuts[1:]):
            occurs[self.column[a:b]] = True
            used = np.flatnonzero(occurs)
            place[used], occurs[used] = np.arange(len(used)), False
            out = np.zeros((min(step, self.size - at), len(used)), dtype=np.float32)
            out[self.row[a:b] - at, place[self.column[a:b]]] = self.value[a:b]
            yield at, used, out

    def times(self, matrix: np.ndarray) -> np.ndarray:
        out = np.zeros((self.size, matrix.shape[1]), dtype=np.float32)
        for at, used, rows in self._dense():
            out[at : at + len(rows)] = rows @ matrix[used]
        return out

    def add_gram_times(self, matrix: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Add (this, transposed) x this x ``matrix`` to ``total``."""
        for _, used, rows in self._dense():
            total[used] += rows.T @ (rows @ matrix[used])
        return total


def latent_space(passages: DataFrame, items: SparseRows, known: np.ndarray, weight: float = 1.0, seed: int = 7) -> np.ndarray:
    """Directions in which all passages and items vary most: known features x rank.

    The strongest directions of the items, each of which counts ``weight`` times, are
    the first guess; there are no more of them than items. The executors multiply the matrix of all passages with its
    transpose and this guess, and add the parts up. From this product alone
    (Nystrom's approximation) follow the directions of both.
    Strong directions are those of common words. They are toned down (by the root of
    their strength), so that rare words decide what is close.
    """
    guess = np.random.default_rng(seed).standard_normal((len(known), min(RANK, items.size)), dtype=np.float32)
    for _ in range(3):
        guess, _ = np.linalg.qr(items.add_gram_times(guess, np.zeros_like(guess)))
    shared = passages.sparkSession.sparkContext.broadcast((guess, known))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guess, known = shared.value
        total = np.zeros_like(guess)
        for batch in batches:
            SparseRows(batch["features"].to_pylist(), batch["values"].to_pylist(), batch["norm"].to_numpy(), known).add_gram_times(guess, total)
        for at in range(0, len(total), 256):
            if (rows := total[at : at + 256]).any():
                yield pa.record_batch([pa.array([at], pa.int32()), pa.array([rows.tobytes()])], names=["first", "rows"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(rows.as_py(), dtype=np.float32).astype(float) for rows in parts["rows"])
        return pa.table({"first": parts["first"].slice(0, 1), "rows": pa.array([total.astype(np.float32).tobytes()])})

    product = weight * items.add_gram_times(guess, np.zeros_like(guess)).astype(float)
    sent = passages.select("features", "values", "norm").mapInArrow(multiply, "first int, rows binary")
    for r in sent.groupBy("first").applyInArrow(add, "first int, rows binary").collect():
        product[r["first"] : r["first"] + 256] += np.frombuffer(r["rows"], dtype=np.float32).reshape(-1, guess.shape[1])
    strength, turn = np.linalg.eigh(guess.T @ product)
    real = strength > 1e-6 * max(strength.max(), 1e-9)
    directions, size, _ = np.linalg.svd(product @ (turn[:, real] * strength[real] ** -0.5), full_matrices=False)
    return (directions * size**-0.5).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; those without any length stay zero."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-9)[:, None]


def common_subsequence(text: np.ndarray, item: np.ndarray) -> int:
    """Length of the longest common subsequence; all places of ``item`` are bits of one integer."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in text.tolist():
        if hit := places.get(w):
            both = row & hit
            row = ((row + both) | (row - both)) & full
    return len(item) - row.bit_count()


def _contained(text: np.ndarray, item: np.ndarray, answer: np.ndarray) -> float:
    """Best covered part of an item in any stretch little longer than it that has its answer too; 0 if there is none."""
    size, best = len(item) + len(item) // 4 + 1, 0.0
    own = np.sort(item)
    shared = np.concatenate([[0], np.cumsum(own[np.minimum(np.searchsorted(own, text), len(own) - 1)] == text)])
    starts = np.arange(0, max(len(text) - size, 0) + max(len(item) // 6, 1), max(len(item) // 6, 1))
    starts = starts[starts < len(text)]
    enough = shared[np.minimum(starts + size, len(text))] - shared[starts] >= COVERED * len(item)  # no subsequence is longer
    for at in starts[enough].tolist():
        part = text[at : at + size]
        covered = common_subsequence(part, item) / len(item)
        if covered >= COVERED and covered > best and common_subsequence(part, answer) >= ANSWER * max(len(answer), 1):
            best = covered
    return best


@dataclass(frozen=True)
class Pieces:
    """Pieces of items to search for: their item, first word within it, unit vectors in the latent space, and sparse ones."""

    item: np.ndarray
    place: np.ndarray
    points: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(item: np.ndarray, place: np.ndarray, vectors: SparseRows, space: np.ndarray) -> Pieces:
        return Pieces(item, place, unit(vectors.times(space)), vectors.row * FEATURES + vectors.column, vectors.value)

    def cosines(self, rows: SparseRows, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Cosine of row ``i`` and piece ``j``, for many pairs, from the features that both have."""
        begin = np.searchsorted(rows.row, i)
        count = np.searchsorted(rows.row, i, side="right") - begin
        own, pair = ranges(begin, count), np.repeat(np.arange(len(i)), count)
        wanted = j[pair] * FEATURES + rows.column[own]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.bincount(pair, rows.value[own] * self.values[at] * (self.keys[at] == wanted), len(i))


def _search(passages: DataFrame, pieces: Pieces, space: np.ndarray, known: np.ndarray) -> DataFrame:
    """Candidates by cosine, in the latent space and then outside it: row, item, and the word where the item would begin."""
    shared = passages.sparkSession.sparkContext.broadcast((pieces, space, known))

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        pieces, space, known = shared.value
        row, start = batch["row"].to_numpy(), batch["start"].to_numpy()
        rows = SparseRows(batch["features"].to_pylist(), batch["values"].to_pylist(), batch["norm"].to_numpy(), known)
        near = unit(rows.times(space))
        for at in range(0, len(near), 1000):
            i, j = np.nonzero(near[at : at + 1000] @ pieces.points.T >= COSINE)
            i += at
            cosine = pieces.cosines(rows, i, j)
            good = cosine >= COSINE
            i, j = i[good], j[good]
            yield {"row": row[i], "item": pieces.item[j], "start": start[i] - pieces.place[j], "cosine": cosine[good]}

    return by_batch(passages, "row long, item int, start int, cosine float", work)


def _confirm(docs: DataFrame, candidates: DataFrame, items: Items) -> DataFrame:
    """Compare whole items with the documents around their candidates, word by word."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    hits = candidates.groupBy("row").agg(F.collect_set(F.struct("item", "start", "cosine")).alias("hits"))
    texts = _rows(docs).join(hits, "row").select("doc_id", "text", *[F.col(f"hits.{c}").alias(c) for c in ("item", "start", "cosine")])

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        own = shared.value
        out: dict[str, list] = {name: [] for name in ("doc_id", "item_id", "cosine", "covered", "start")}
        for row, _, block in blocks(batch["text"]):
            words, hashes = plain_words(block)
            for t, text in enumerate(np.split(hashes, words.offsets[1:-1])):
                item, start, cosine = (np.array(batch[c][row + t].as_py()) for c in ("item", "start", "cosine"))
                order = np.lexsort((start, item))
                item, start, cosine = item[order], start[order], cosine[order]
                size = np.diff(own.offsets)[item]
                reach = size // 4 + 1 + 2 * PASSAGE
                apart = (np.diff(item, prepend=-1) != 0) | (np.diff(start, prepend=0) > size + 2 * reach)
                for group in np.split(np.arange(len(item)), np.flatnonzero(apart)[1:]):
                    j, first = item[group[0]], max(int(start[group[0]] - reach[group[0]]), 0)
                    part = text[first : int(start[group[-1]] + size[group[-1]] + reach[group[-1]])]
                    covered = _contained(part, own.words[own.offsets[j] : own.offsets[j + 1]], own.answers[j])
                    if covered:
                        for name, x in zip(out, (batch["doc_id"][row + t].as_py(), int(own.ids[j]), float(cosine[group].max()), covered, first), strict=True):
                            out[name].append(x)
        yield out

    return by_batch(texts, "doc_id long, item_id long, cosine double, covered double, start long", work)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain benchmark items: doc_id, item_id, cosine, covered, start.

    One row per document and item, for its best passage: ``covered`` is the
    part of the item's words found there in order, ``start`` the word from
    which the comparison begins. Items without a word, and null or empty
    documents, match nothing.
    """
    spark = docs.sparkSession
    found, held = [], []

    def block_of(rows: list) -> DataFrame:
        items = Items.of(rows)
        weights = learn_weights(docs, items.vocabulary)
        passages = materialize(find_passages(docs, weights))
        item, place, words = items.pieces()
        pairs = [_sparse(w, weights.of(w)[0]) for w in words]
        norms = np.array([np.linalg.norm(v.astype(float)) for _, v in pairs])
        known = items.features()
        vectors = SparseRows([f.tobytes() for f, _ in pairs], [v.tobytes() for _, v in pairs], norms, known)
        number = passages.count()
        dealt = passages.coalesce(max(number // TASK_PASSAGES, LEAST_TASKS))
        space = latent_space(dealt, vectors, known, weight=max(number, 1) / len(norms))  # items count as much as passages
        return _confirm(docs, _search(passages, Pieces.of(item, place, vectors, space), space, known), items)

    usable = benchmark.where(F.col("text").rlike("[a-zA-Z0-9]|[^\\x00-\\x7F]") & F.col("item_id").isNotNull())
    for row in usable.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator():
        held.append(row)
        if len(held) == ITEMS:
            found.append(block_of(held))
            held = []
    if held:
        found.append(block_of(held))
    result = "doc_id long, item_id long, cosine double, covered double, start long"
    if not found:
        return spark.createDataFrame([], result)
    best = F.max_by(F.struct("cosine", "covered", "start"), F.struct("covered", "cosine", -F.col("start"))).alias("best")
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains an item of the benchmark."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
