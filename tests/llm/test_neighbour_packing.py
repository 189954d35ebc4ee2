"""Token ids, places and neighbours of documents packed by similarity."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repayscore.llm.neighbour_packing import END_OF_TEXT, Index, Terms, WordTokenizer, fill, halve, pack_neighbours
from repayscore.llm.packing import tokenizer_of
from repayscore.llm.text_arrays import Block

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_places(docs, rows):
    tokenizer = Tokenizer.from_file(FILE)
    pieces = pack_neighbours(docs).toPandas().sort_values(["doc_id", "start"])
    assert set(pieces.doc_id) == {r[0] for r in rows}
    for doc, text, *_ in rows:
        own = pieces[pieces.doc_id == doc]
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert set(own.doc_tokens) == {len(ids)}
    pieces = pieces.sort_values(["sequence_id", "offset"])
    placed = pieces.groupby("sequence_id").length
    assert (placed.cumsum() - pieces.length == pieces.offset).all()
    sizes = placed.sum().tolist()
    assert all(size == 2048 or size < 2048 and size.bit_count() == 1 for size in sizes)
    assert sum(size < 2048 for size in sizes) <= 11


def test_no_documents(no_docs):
    assert pack_neighbours(no_docs).count() == 0


def test_repeated_rows_and_rows_without_an_id(spark):
    packed = pack_neighbours(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (None, None)], "doc_id long, text string"))
    assert Counter(packed.toPandas().groupby("doc_id", dropna=False).length.sum().tolist()) == Counter([6, 3])


#: White space, marks, letters and control tokens in every order.
PARTS = ["a", "Ab", "é", "İ", "Σ", "é", "́", "7", "12", "'s", "'", ".", ",!", " ", "  ", "\n", "\r\n", "\t", "\x0b", " ", "中", "😀", "<|endoftext|>", "\x1f"]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), min_size=1, max_size=8))
def test_chunks_give_the_ids_of_whole_texts(texts):
    with open(FILE, encoding="utf-8") as f:
        definition = f.read()
    array = pa.array(texts)
    ids, offsets = tokenizer_of(definition, WordTokenizer).encode(array, Block(array))
    whole = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == [*whole.encode(text, add_special_tokens=False).ids, END_OF_TEXT]


def shard(draw, n, vocabulary=50):
    texts = [draw.integers(0, vocabulary, draw.integers(1, 40)) for _ in range(n)]
    held = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=vocabulary)
    lengths = np.array([len(t) for t in texts])
    terms = Terms(np.log1p((n - held + 0.5) / (held + 0.5)), lengths.mean(), n, int(lengths.sum()))
    return texts, held, lengths, Index(terms, np.concatenate(texts), np.concatenate([[0], np.cumsum(lengths)]))


def test_scores_are_bm25():
    texts, held, lengths, index = shard(np.random.default_rng(3), 30)
    for query in range(30):
        found = index.scores(query)
        for doc, text in enumerate(texts):
            count = Counter(text.tolist())
            expected = sum(
                math.log(1 + (30 - held[t] + 0.5) / (held[t] + 0.5)) * count[t] * 2.2 / (count[t] + 1.2 * (0.25 + 0.75 * len(text) / lengths.mean()))
                for t in set(texts[query].tolist()) & set(count))
            assert math.isclose(found[doc], expected, abs_tol=1e-9)


@settings(max_examples=50, deadline=None)
@given(st.integers(0, 10_000), st.integers(1, 40), st.sampled_from([16, 64, 100]))
def test_sequences_are_full_and_begin_with_the_nearest(seed, n, capacity):
    _, _, lengths, index = shard(np.random.default_rng(seed), n)
    pieces, rest = fill(index, lengths, capacity)
    assert sum(length for *_, length in pieces) % capacity == 0
    assert sum(length for *_, length in rest) < capacity
    cut, sizes = halve(rest)
    assert sum(sizes) == sum(length for *_, length in rest) and all(s.bit_count() == 1 for s in sizes)
    tokens = sorted((doc, start + i) for doc, start, length in pieces + cut for i in range(length))
    assert tokens == [(doc, i) for doc, size in enumerate(lengths.tolist()) for i in range(size)]
    first = next((i for i, p in enumerate(pieces) if p[0] != 0), None)
    if first:  # the first seed is document 0; its neighbour is the one of the highest score
        scores = index.scores(0)
        assert scores[pieces[first][0]] == scores[1:].max()
