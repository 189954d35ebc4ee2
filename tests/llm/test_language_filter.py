"""The language filter against exact sets of n-grams, with more languages than a word has bits."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from repayscore.llm.language_id import grams, identify, learn_filter
from repayscore.llm.text_arrays import Block

LANGUAGES = 200


@pytest.fixture(scope="module")
def texts():
    """Made-up languages, each with syllables of its own: (text, language)."""
    draw = random.Random(4)
    out = []
    for i in range(LANGUAGES):
        syllables = ["".join(draw.choices("abcdefghiklmnoprstuvzéüñ", k=3)) for _ in range(12)]
        word = lambda syllables=syllables: "".join(draw.choices(syllables, k=draw.randint(1, 3)))
        out += [(" ".join(word() for _ in range(40)), f"lang{i:03}") for _ in range(12)]
    return out


def counted(text: str) -> Counter:
    return Counter(grams(Block(pa.array([text])))[0].tolist())


def test_filter_against_exact_sets(spark, texts):
    model = learn_filter(spark.createDataFrame(texts, "text string, lang string"))
    counts = defaultdict(Counter)
    for text, lang in texts:
        counts[lang] += counted(text)
    rate = {lang: {g: n / c.total() for g, n in c.items()} for lang, c in counts.items()}
    seen, top = sum(counts.values(), Counter()), defaultdict(float)
    for own in rate.values():
        for g, r in own.items():
            top[g] = max(top[g], r)
    every = np.array(sorted(seen), dtype=np.uint32)
    found = np.unpackbits(model.containing(every).view(np.uint8), axis=1, bitorder="little")[:, :LANGUAGES].astype(bool)
    exact = np.array([[seen[g] >= 2 and rate[lang].get(g, 0) >= 0.2 * top[g] for lang in model.languages] for g in every.tolist()])
    assert model.languages == sorted(counts) and exact.any(axis=0).all()
    assert not (exact & ~found).any()
    assert (found & ~exact).sum() <= 0.001 * found.size


def test_many_languages(spark, texts):
    rows = [(i, text, lang) for i, (text, lang) in enumerate(texts)]
    found = identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert np.mean([r.lang_pred == texts[r.doc_id][1] for r in found]) >= 0.99
