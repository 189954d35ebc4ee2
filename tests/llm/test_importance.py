"""Likeness to a target corpus and the draw by it, against plain statements."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from repayscore.llm import importance
from repayscore.llm.importance import checksums, cutoff, resample
from tests.llm.made_up import lower

TARGET = ["abe dan each Abe", None, "", "ß é x-y 12", "edit edit"]


def runs(text: str | None, longest: int) -> tuple[int, list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return len(words), [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def expected(rows: list[tuple], target: list, percent: int, least: int, longest: int) -> dict:
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10000
    s, t = (Counter(bucket(f) for text in texts for f in runs(text, longest)[1]) for texts in ([r[1] for r in rows], target))
    total, wanted = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * wanted)))
    out, able = {}, []
    for doc, text, *_ in rows:
        n, found = runs(text, longest)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(found), weight, score, None]
        if n >= least:
            able.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        out[doc][3] = rank
    return out


@pytest.mark.parametrize(("longest", "percent", "least"), [(1, 10, 20), (2, 50, 1), (1, 100, 0), (1, 1, 20)])
def test_draw(spark, docs, rows, longest, percent, least):
    target = spark.createDataFrame([(t, 1) for t in TARGET], "text string, doc_id int")
    found = resample(docs, target, percent, least, longest=longest).collect()
    assert {r.doc_id: [*r[1:]] for r in found} == expected(rows, TARGET, percent, least, longest)


def test_repeated_rows_and_rows_without_an_id(spark):
    text = "abe " * 30
    docs = spark.createDataFrame([(1, text)] * 3 + [(None, text)] * 2 + [(2, None)], "doc_id long, text string")
    ranks = [(r.doc_id, r.rank) for r in resample(docs, docs, percent=100).collect()]
    assert sorted(r for _, r in ranks if r) == [1, 2, 3, 4, 5] and (2, None) in ranks


def test_empty_tables(no_docs, docs, rows):
    assert resample(no_docs, docs).count() == 0
    assert resample(docs, no_docs).count() == len(rows)


@pytest.mark.parametrize("wanted", [1, 2, 700, 1999, 2000, 4500, 4999, 5000])
def test_cutoff_with_ties(spark, monkeypatch, wanted):
    monkeypatch.setattr(importance, "PART", 60)  # many parts and several rounds
    draw = np.random.default_rng(1)
    keys = [(int(a), int(b)) for a, b in zip(np.append(draw.integers(-9, 9, 3000), [4] * 2000), np.append(draw.integers(0, 2000, 3000), [7] * 2000), strict=True)]
    assert cutoff(spark.createDataFrame(keys, "a long, b long").repartition(5), wanted) == sorted(keys)[wanted - 1]


@given(st.lists(st.binary(max_size=90), max_size=20))
def test_checksums(parts):
    ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
    starts = ends - np.array([len(p) for p in parts], dtype=np.int64)
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    assert checksums(data, starts, ends).tolist() == [zlib.crc32(p) for p in parts]
