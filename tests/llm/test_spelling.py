"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from repayscore.llm import spelling
from repayscore.llm.spelling import latin_words, near_words, spelling_variants
from tests.llm.made_up import lower


def edits(word: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(word, 1):
        before, row = row, [i]
        for j, b in enumerate(other, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


def expected(counts: Counter) -> dict[str, tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and edits(w, v) == 1] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    out = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n, len(near[word]), counts[form[word]] if form[word] else None)
    return out


def found(variants) -> dict[str, tuple]:
    rows = variants.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.fixture(scope="module")
def counts():
    """Words of two letters mostly, so that many are one edit apart, with counts of every size, chains and ties."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abç", k=draw.randint(6, 9))) for _ in range(150)]
    for _ in range(150):
        word = list(draw.choice(words))
        at = draw.randrange(len(word))
        word[at : at + 1] = draw.choice([[], ["a"], ["b", word[at]], ["÷"]])
        words.append("".join(word))
    chain = {"abcdefgh": 700, "abcdefgx": 130, "abcdefyx": 25, "abcdezyx": 5, "short": 99, "abcdefghi": 4}
    return Counter({w: draw.choice([5, 6, 30, 31, 160]) for w in words} | chain | {"x" * 300: 5, "x" * 299 + "y": 25})


@pytest.mark.parametrize("tile", [4000, 3])
def test_all_pairs(spark, counts, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)  # small tiles split what many words share
    monkeypatch.setattr(spelling, "TASK_WORDS", 200)
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 9
    usable = Counter({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert found(spelling_variants(spark.createDataFrame(rows, "word string").repartition(3))) == expected(usable)


def test_words_without_a_neighbour(spark):
    assert near_words(spark.createDataFrame([("abcdef", 5), ("uvwxyz", 9), ("fedcba", 7)], "word string, n long")).count() == 0


def test_words_of_texts(docs, rows):
    words = Counter((r.doc_id, r.word) for r in latin_words(docs).collect())
    assert words == Counter((r[0], w) for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", lower(r[1])))


def test_no_documents(no_docs):
    assert spelling_variants(latin_words(no_docs)).count() == 0
