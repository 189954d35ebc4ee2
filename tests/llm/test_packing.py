"""Token ids against the tokenizer itself, and placement in sequences."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from itertools import combinations_with_replacement

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from repayscore.llm.packing import fullest, pack, pack_documents


def test_ids_and_places(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs).toPandas().sort_values(["doc_id", "piece"])
    assert set(pieces.doc_id) == {r[0] for r in rows}
    for doc, text, *_ in rows:
        own = pieces[pieces.doc_id == doc]
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert all(own.length.tolist()[i] == 1024 for i in range(1, len(own)))
    pieces = pieces.sort_values(["sequence_id", "offset"])
    placed = pieces.groupby("sequence_id").length
    assert placed.sum().max() <= 1024
    assert (placed.cumsum() - pieces.length == pieces.offset).all()


#: White space, marks, letters and control tokens in every order.
PARTS = ["a", "Ab", "é", "×", "7", "'s", "'", ".", ",!", " ", "  ", "\n", "\r\n", "\t", " ", "　", "中", "😀", "<|endoftext|>"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=12).map("".join), min_size=1, max_size=8))
def test_chunks_give_the_ids_of_whole_texts(texts):
    import pyarrow as pa

    from repayscore.llm.packing import tokenizer_of
    from repayscore.llm.text_arrays import Block

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    array = pa.array(texts)
    ids, offsets = tokenizer_of(definition).encode(array, Block(array))
    whole = Tokenizer.from_str(definition)
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2]


def test_no_documents(no_docs):
    assert pack_documents(no_docs).count() == 0


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 3), max_size=4), st.integers(0, 30))
def test_fullest_leaves_the_least_slack(available, room):
    taken = fullest(dict(available), room)
    assert all(n <= available[x] for x, n in taken.items())
    sums = {0}
    for k in range(1, 7):
        sums |= {sum(c) for c in combinations_with_replacement(available, k) if all(c.count(x) <= available[x] for x in c)}
    best = max(s for s in sums if s <= room)
    assert best <= sum(x * n for x, n in taken.items()) <= room


def best_fit_decreasing(lengths, room=1024):
    rooms, used = [], 0
    for x in sorted(lengths.tolist(), reverse=True):
        i = bisect_left(rooms, x)
        if i == len(rooms):
            used += 1
        insort(rooms, (rooms.pop(i) if i < len(rooms) else room) - x)
    return used


def test_few_sequences_are_used():
    draw = np.random.default_rng(4)
    for lengths in (draw.integers(1, 1025, 20_000), np.minimum(draw.lognormal(5.5, 1, 20_000).astype(int) + 1, 1024)):
        sequence, _, fills = pack(lengths)
        assert np.bincount(sequence, lengths).astype(int).tolist() == fills.tolist()
        assert fills.max() <= 1024 and len(fills) <= 1.001 * best_fit_decreasing(lengths)
