"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from repayscore.llm import near_dedup
from repayscore.llm.components import connected_components
from repayscore.llm.near_dedup import _likely, elect, near_duplicates, sketches, spanning_links
from tests.llm.made_up import lower, words


def components(nodes, links):
    root = {n: n for n in nodes}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_components_equal_all_pairs(docs, rows, size, percent):
    sets = {}
    for r in rows:
        w = words(lower(r[1]))
        sets[r[0]] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = components(sets, links)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, percent).collect()}
    assert found == {d: (len(s), root[d]) for d, s in sets.items()}
    assert len(links) > 5


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_links_within_a_cluster_equal_all_pairs():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 10**9, 80)
    sets = [np.unique(np.concatenate([draw.choice(base, 80 - k % 17, replace=False), draw.integers(0, 10**9, k % 17)])) for k in range(90)]
    near = [(a, b) for a, b in itertools.combinations(range(90), 2) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    expected = components(range(90), near)
    assert spanning_links(np.concatenate(sets).astype(np.uint64), offsets, 80).tolist() == [expected[i] for i in range(90)]


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 100), (95, 100), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {95: 90, 100: 90}


def embedding_sets(texts: int, others: int) -> list[np.ndarray]:
    """For each text: ``others`` sets that hold it among much of their own, and then two near copies of it."""
    draw = np.random.default_rng(7)
    own = lambda n: draw.integers(0, 2**63, n, dtype=np.uint64)
    sets = []
    for _ in range(texts):
        text = own(93)
        sets += [np.concatenate([text, own(140)]) for _ in range(others)]
        sets += [np.concatenate([text, own(7)]) for _ in range(2)]
    return sets


def test_no_link_is_lost_behind_dissimilar_leaders(spark):
    texts, others = 12, 1500
    sets = embedding_sets(texts, others)
    sketch = sketches(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    rows = [(i, s.tobytes()) for i, s in enumerate(sketch)]
    edges = _likely(spark.createDataFrame(rows, "doc_id long, sketch binary"), 4).collect()
    root = {r.node: r.root for r in connected_components(spark.createDataFrame([(r.a, r.b) for r in edges], "a long, b long")).collect()}
    pairs = [(k * (others + 2) + others, k * (others + 2) + others + 1) for k in range(texts)]
    assert all(root.get(a, a) == root.get(b, b) for a, b in pairs)


def test_elections_among_very_many_strangers(monkeypatch):
    monkeypatch.setattr(near_dedup, "ELECTIONS", 5)
    sets = embedding_sets(1, 400)
    sketch = sketches(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    edges = elect(np.full(len(sets), 9, dtype=np.uint64), np.arange(len(sets)), sketch)
    assert [401, 400] in edges.tolist()
    assert elect(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), sketch[:0]).shape == (0, 2)
