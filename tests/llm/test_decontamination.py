"""Benchmark items hidden in made-up documents, word for word and reworded."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from repayscore.llm import decontamination
from repayscore.llm.decontamination import PASSAGES, SparseRows, common_subsequence, contaminated, latent_space


def test_items_are_found_and_clean_documents_left_alone(spark):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefgiklmnoprstu", k=draw.randint(2, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n)) + "."
    items = [prose(draw.randint(14, 50)) + " " + prose(4) for _ in range(12)]
    rows, expected = [(i, prose(draw.randint(1, 300))) for i in range(200)], set()
    for k, item in enumerate(items):
        rows.append((1000 + k, prose(draw.randint(0, 90)) + " " + item.upper() + "\n" + prose(70)))
        changed = item.split()
        changed[draw.randrange(len(changed) - 5)] = "reworded"
        rows.append((2000 + k, " ".join(changed)))
        expected |= {(1000 + k, k), (2000 + k, k)}
    rows += [(None, None), (3000, None), (3001, ""), (1000, rows[200][1])]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, cosine double").repartition(3)
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, " ?! ")], "item_id long, text string")
    found = contaminated(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)


def test_copies_are_found_among_common_words_that_no_item_uses(spark):
    draw = random.Random(8)
    own, other = ([f"{kind}{i}" for i in range(40)] for kind in ("own", "other"))
    item = " ".join(draw.sample(own, 15))
    rows = [(i, " ".join(draw.sample(own, 12) + draw.sample(other, 25))) for i in range(2000)]
    rows += [(5000, " ".join([*draw.sample(other, 12), item, *draw.sample(other, 13)])), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == {5000, None}


def contains(text: list[str], item: list[str], answer: list[str]) -> bool:
    """Whether some stretch a quarter longer than the item has three quarters of its words in order, and half of its answer."""

    def common(part: list[str], words: list[str]) -> int:
        best = [0] * (len(words) + 1)
        for a in part:
            before = 0
            for j, b in enumerate(words, 1):
                before, best[j] = best[j], before + 1 if a == b else max(best[j], best[j - 1])
        return best[-1]

    parts = (text[at : at + len(item) * 5 // 4] for at in range(max(len(text) - len(item) // 2, 1)))
    return any(common(p, item) >= 0.75 * len(item) and common(p, answer) >= 0.5 * len(answer) for p in parts if len(set(p) & set(item)) > 5)


def test_reworded_items_against_all_pairs(spark):
    """Items with words replaced, left out, put in and swapped, in documents of the same words."""
    draw = random.Random(12)
    vocabulary = ["".join(draw.choices("abcdefgiklmnoprstu", k=draw.randint(3, 8))) for _ in range(600)]
    items = {k: (draw.choices(vocabulary, k=draw.randint(12, 45)), draw.choices(vocabulary, k=5)) for k in range(300)}
    texts = {i: draw.choices(vocabulary, k=draw.randint(5, 150)) for i in range(400)}
    planted = {}
    for k, (body, answer) in items.items():
        words = body + answer
        for _ in range(draw.randint(1, len(words) // 4)):
            at = draw.randrange(len(words))
            words[at : at + 1] = draw.choice([[], [words[at], draw.choice(vocabulary)], [draw.choice(vocabulary)], words[at : at + 2][::-1]])
        texts[1000 + k] = draw.choices(vocabulary, k=draw.randint(0, 60)) + words + draw.choices(vocabulary, k=draw.randint(0, 60))
        planted[1000 + k] = k
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string").repartition(3)
    rows = [(k, f"{' '.join(body)}. {' '.join(answer)}") for k, (body, answer) in items.items()]
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, spark.createDataFrame(rows, "item_id long, text string")).collect()}
    expected = {(i, k) for i, k in planted.items() if contains(texts[i], items[k][0] + items[k][1], items[k][1])}
    assert len(expected) > 250
    assert len(expected & found) >= 0.97 * len(expected)
    assert all(contains(texts[i], items[k][0] + items[k][1], items[k][1]) for i, k in found)


def test_long_items_are_found(spark):
    draw = random.Random(9)
    vocabulary = ["".join(draw.choices("abcdefgiklmnoprstu", k=draw.randint(2, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n)) + "."
    items = [prose(n) + " " + prose(6) for n in (70, 400, 1000, 1500)]
    rows = [(i, prose(300)) for i in range(100)] + [(1000 + k, prose(33 * k) + " " + item + " " + prose(50)) for k, item in enumerate(items)]
    rows += [(2000 + k, item[: len(item) // 2]) for k, item in enumerate(items)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1000 + k, k) for k in range(4)]


def test_latent_space_is_fitted_to_every_passage(spark):
    """Each feature but the item's own occurs in a single passage, and still has a place in the space."""
    known = np.arange(200, dtype=np.uint16)
    one = np.ones(2, dtype=np.float16).tobytes()
    rows = [(i, 0, 2**0.5, bytearray(np.array([0, i], dtype=np.uint16).tobytes()), bytearray(one)) for i in range(1, 200)]
    items = SparseRows([known[:1].tobytes()], [one[:2]], np.ones(1), known)
    space = latent_space(spark.createDataFrame(rows, PASSAGES).repartition(3), items, known)
    assert (np.linalg.norm(space, axis=1) > 1e-4).all()


def test_search_reads_all_passages_for_its_latent_space(spark, monkeypatch):
    """More passages than 20,000, all of which reach the fit."""
    seen = []
    fit = decontamination.latent_space
    monkeypatch.setattr(decontamination, "latent_space", lambda passages, *rest, **more: seen.append(passages.count()) or fit(passages, *rest, **more))
    item = "which of these rivers is the longest one in the country"
    docs = spark.range(45_000).selectExpr("id as doc_id", f"'{item}' as text")
    assert contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).count() == 45_000
    assert seen == [45_000]


def test_empty_tables(spark, docs, no_docs):
    some, none = (spark.createDataFrame(x, "item_id long, text string") for x in ([(1, "what is it")], []))
    assert contaminated(docs, none).count() == 0
    assert contaminated(no_docs, some).count() == 0


@given(st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), min_size=1, max_size=14))
def test_common_subsequence(text, item):
    best = np.zeros((len(text) + 1, len(item) + 1), dtype=int)
    for i, a in enumerate(text):
        for j, b in enumerate(item):
            best[i + 1, j + 1] = best[i, j] + 1 if a == b else max(best[i, j + 1], best[i + 1, j])
    assert common_subsequence(np.array(text, dtype=np.uint64), np.array(item, dtype=np.uint64)) == best[-1, -1]
