"""Quality rules, language identification and toxicity on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from repayscore.llm import language_id, quality_rules, toxicity
from repayscore.llm.text_arrays import Block
from tests.llm.made_up import words


def longest_repeat(w):
    best = 0
    for i in range(len(w)):
        for j in range(i + 1, len(w)):
            n = 0
            while j + n < len(w) and w[i + n] == w[j + n]:
                n += 1
            best = max(best, n)
    return best


def test_quality_counts(docs, rows):
    found = {r.doc_id: r for r in quality_rules.score_documents(docs).collect()}
    assert len(found) == len(rows)
    for doc, text, *_ in rows:
        w, r, seen = words(text), found[doc], {}
        for k in range(len(w) - 4):
            seen.setdefault(tuple(w[k : k + 5]), []).append(k)
        twice = {k + i for places in seen.values() if len(places) > 1 for k in places for i in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(w) < 10 or 100 * len(twice) > 20 * len(w))
        if len(w) < 400:
            n = longest_repeat(w)
            assert r.longest_repeat == (n if n >= 5 else 0)


def test_quality_of_no_documents(no_docs):
    assert quality_rules.score_documents(no_docs).count() == 0


#: Made-up languages: each has syllables of its own beside common ones.
SYLLABLES = {"aa": ["tha", "ing", "the", "on"], "bb": ["cht", "ung", "der", "on"], "cc": ["ción", "que", "los", "on"]}


def prose(draw, syllables, n):
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(n))


def test_language_is_found_for_texts_not_learned(spark):
    draw = random.Random(1)
    rows = [(i, prose(draw, SYLLABLES[lang], draw.randint(5, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    rows += [(1000, None, "aa"), (1001, "", None), (1002, "12 + 3 !", "bb"), (1003, "x", None), (1003, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].lang_pred == lang for i, _, lang in rows[:120])
    assert all((by_id[i].lang_pred, by_id[i].score) == ("und", 0.0) for i in (1000, 1001, 1002))
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_short_words(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("ka de mi", "aa"), ("lo re su", "bb")] * 20)]
    docs = spark.createDataFrame([*rows, (100, "De.", None), (101, "Re.", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs).where("doc_id >= 100").collect()}
    assert (found[100].lang_pred, found[101].lang_pred) == ("aa", "bb")
    assert min(r.score for r in found.values()) > 0.5


def test_language_without_labels(spark, no_docs):
    assert language_id.identify(no_docs).count() == 0
    unlabelled = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language_id.identify(unlabelled).first().lang_pred == "und"


def test_toxic_texts_are_found_in_rows_not_learned(spark):
    draw = random.Random(2)
    insults = ["zorgface", "zorghead", "blarg"]  # made up for this test

    def text(toxic):
        w = prose(draw, SYLLABLES["aa"], 40).split()
        if toxic:
            w[draw.randrange(40)] = draw.choice(insults)
        return " ".join(w) + "."

    learned = spark.createDataFrame([(text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)] + [(None, 1), ("x", None)], "text string, toxic int")
    new = [(i, text(i % 5 == 0)) for i in range(100)] + [(200, None), (201, "")]
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), learned).collect()}
    assert len(found) == 102
    assert all(found[i].predicted == int(i % 5 == 0) for i in range(100))
    assert found[200].predicted == found[201].predicted == 0


def test_toxicity_without_labels(docs, no_docs):
    nothing = no_docs.select("text", F.lit(1).alias("toxic"))
    assert {r.predicted for r in toxicity.score_toxicity(docs, nothing).collect()} == {0}


def test_slights_count_where_they_gather(spark):
    """Words that harmless texts use now and then tell little alone and much together."""
    draw = random.Random(3)
    plain = SYLLABLES["bb"]

    def text(slights, n=60):
        w = prose(draw, plain, n).split()
        for at in draw.sample(range(n), slights):
            w[at] = "grimble" + draw.choice(plain)  # made up for this test
        return " ".join(w)

    learned = [(text(4 if i % 5 == 0 else i % 12 == 1), int(i % 5 == 0)) for i in range(900)]
    new = [(i, text(i % 5)) for i in range(100)] + [(200, text(1, 2000))]
    scored = toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), spark.createDataFrame(learned, "text string, toxic int"))
    found = {r.doc_id: r for r in scored.collect()}
    assert all(found[i].predicted == 1 for i in range(100) if i % 5 == 4)
    assert all(found[i].predicted == 0 for i in range(100) if i % 5 < 2)
    assert found[0].score < found[1].score < found[4].score
    assert found[200].score <= found[1].score


def test_inflected_threats_are_recognised():
    none = np.zeros(0, dtype=np.uint64)
    # Threats made up for this test.
    texts = ["he killed you", "you are beaten", "ich töte dich", "er vernichtet euch", "te mataré, destruyes", "a killer whale", "not killing you", "a kind skill", "beatific"]
    kind, matches, words = toxicity.ClauseReader(toxicity.Vocabulary(none, none)).read(Block(pa.array(texts)))
    names = [toxicity.KINDS[k - 1] if k else None for k in kind]
    assert names == ["threat"] * 5 + [None, "negated", None, None]
    assert not matches.any() and words.tolist() == [3] * 8 + [1]


def kinds(signs):
    state, out = toxicity.GRAMMAR.start, []
    for s in signs:
        state, found = toxicity.GRAMMAR.step(state, s)
        out += [found] if isinstance(found, str) else []
    return out


def test_grammar_tells_kinds_of_clauses_apart():
    t = toxicity
    assert kinds([t.OTHER, t.INSULT]) == ["plain"]
    assert kinds([t.TARGET, t.OTHER, t.INSULT]) == ["aimed"]
    assert kinds([t.TARGET, t.NEGATION, t.OTHER, t.INSULT]) == ["negated"]
    assert kinds([t.NEGATION, t.OTHER, t.OTHER, t.OTHER, t.INSULT]) == ["plain"]
    assert kinds([t.TARGET, t.REPORT, t.INSULT]) == ["reported"]
    assert kinds([t.THREAT, t.TARGET]) == ["threat"]
    assert kinds([t.SLIGHT, t.OTHER, t.NEGATION, t.SLIGHT]) == ["slight", "negated"]
