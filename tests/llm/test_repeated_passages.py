"""Removal of repeated passages against direct comparison of all windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from repayscore.llm import repeats, substring_dedup
from repayscore.llm.repeat_groups import remove_later_copies, scan_intervals
from repayscore.llm.substring_dedup import FMIndex, WaveletMatrix, remove_repeated_passages
from tests.llm.made_up import words


def every_occurrence(rows, window):
    texts = {r[0]: words(r[1]) for r in rows}
    count = Counter(tuple(w[k : k + window]) for w in texts.values() for k in range(len(w) - window + 1))
    for doc, w in texts.items():
        gone = {k + i for k in range(len(w) - window + 1) if count[tuple(w[k : k + window])] > 1 for i in range(window)}
        yield doc, (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))


def later_occurrences(rows, window):
    seen = set()
    for doc, text in sorted((r[0], (r[1] or "").encode()) for r in rows):
        gone = np.zeros(len(text) + 2, dtype=bool)
        for k in range(len(text) - window + 1):
            part = text[k : k + window]
            if part in seen:
                gone[k + 1 : k + window + 1] = True
            seen.add(part)
        inside = gone[1:-1]
        yield doc, (len(text), int(inside.sum()), int((gone[1:] & ~gone[:-1]).sum()), bytes(x for x, g in zip(text, inside, strict=True) if not g))


@pytest.mark.parametrize("window", [35, 6])
def test_every_occurrence_is_removed(docs, rows, window):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, window).collect()}
    assert found == dict(every_occurrence(rows, window))


@pytest.mark.parametrize("window", [100, 30])
def test_the_earliest_occurrence_stays(docs, rows, window):
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_later_copies(docs, window).collect()}
    assert found == dict(later_occurrences(rows, window))


@pytest.fixture
def all_frequent(monkeypatch):
    """Treat every anchor with two different surroundings as frequent."""
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    monkeypatch.setattr(repeats, "FREQUENT", 2)


def test_trimming_around_frequent_anchors_changes_nothing(docs, rows, all_frequent):
    assert len(repeats.frequent_anchors(docs, substring_dedup.passages(6))) > 10
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, 6).collect()}
    assert found == dict(every_occurrence(rows, 6))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_later_copies(docs, 30).collect()}
    assert found == dict(later_occurrences(rows, 30))


def test_surroundings_of_a_common_phrase_do_not_meet():
    """A phrase in every text, each time among other words, leaves nothing to compare but what is repeated."""
    draw = np.random.default_rng(6)
    other = lambda n: " ".join(f"w{x}" for x in draw.integers(0, 10**9, n))
    phrase, notice = other(25), other(50)
    texts = [f"{other(40)} {phrase} {other(40)} {notice} {other(40)}" for _ in range(300)]
    table, how = pa.table({"doc_id": range(300), "text": texts}), substring_dedup.passages(35)
    entries = repeats._entries(table, how, repeats.Frequent())
    anchors, n = np.unique(entries["anchor"], return_counts=True)
    frequent = anchors[n > 100]
    assert len(frequent)
    windows = pa.Table.from_pylist(list(repeats._list_windows(0, table, how, frequent, 1)), schema=repeats.MESSAGE_SCHEMA)
    again = repeats._hashes(pa.Table.from_pylist(list(repeats._occur_again(0, windows)), schema=repeats.MESSAGE_SCHEMA), repeats.AGAIN)
    trimmed = repeats._entries(table, how, repeats.Frequent(frequent, again))
    assert len(again) <= 16 and np.isin(trimmed["anchor"], frequent).sum() <= 16


def test_layout_is_kept_where_nothing_is_removed(docs, rows):
    left = {r.doc_id: r for r in remove_repeated_passages(docs, layout=True).collect()}
    same = [r for r in rows if r[1] and words(r[1]) and left[r[0]].n_removed == 0]
    assert same and all(left[r[0]].kept_text == r[1] for r in same)


def test_repeated_rows_are_documents_of_their_own(spark):
    text = " ".join(f"w{i}" for i in range(40))
    twice = spark.createDataFrame([(1, text), (1, text), (None, "alone")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(twice).collect()) == [0, 40, 40]
    assert sorted(r.n_removed for r in remove_later_copies(twice).collect()) == [0, 0, len(text)]


def test_empty_tables(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
    assert remove_later_copies(no_docs).count() == 0


def test_rank_counts_symbols():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 13, 500)
    matrix = WaveletMatrix(values, 13)
    symbol, place = draw.integers(0, 13, 200), draw.integers(0, 501, 200)
    assert matrix.rank(symbol, place).tolist() == [int((values[:p] == s).sum()) for s, p in zip(symbol, place, strict=True)]


def test_backward_search_finds_repeats():
    symbols = np.random.default_rng(2).integers(0, 2, 300).astype(np.uint64)
    offsets = np.array([0, 120, 121, 300])
    starts = np.concatenate([np.arange(a, b - 7) for a, b in ((0, 120), (121, 300))])
    windows = [tuple(symbols[s : s + 8]) for s in starts]
    assert FMIndex(symbols, offsets, 8, 4).repeated(starts, 8).tolist() == [windows.count(w) > 1 for w in windows]


def test_interval_scan_finds_maximal_repeats():
    text = b"xabcabcyabc"
    order = sorted(range(len(text)), key=lambda i: text[i:])
    common = [0] + [next((k for k in range(12) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or a + k >= len(text) or b + k >= len(text)), 0) for a, b in zip(order, order[1:], strict=False)]
    before = np.array([text[i - 1] if i else -2 for i in order])
    groups, later = scan_intervals(np.array(order), np.array(common), before)
    assert {(n, tuple(sorted(order[a : b + 1]))) for n, a, b in groups} == {(3, (1, 4, 8))}
    assert dict(zip(order, later.tolist(), strict=True))[4] == 3
