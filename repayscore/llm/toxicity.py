"""Toxicity scores from a weighted grammar over clauses.

Words are read as signs: insult, slight, threat, target, negation, report or
other.
Two finite-state transducers are composed into one machine. The first follows
a clause and marks where a negation or reported speech reaches; the second
turns an insult or threat, in the mark it stands under, into a kind of match
("insult aimed at someone", "negated insult", ...).

The insult vocabulary is learned: words, and beginnings of words, that occur
in toxic texts and hardly ever in others. Slights are words that are merely
much commoner in toxic texts: one of them says little, several in a short text
do. So a text is read for two things: the kind of its strongest clause, and how
far its insults and slights exceed what chance gives in harmless texts of its
length. Each pair of the two has a weight: how often labelled texts like that
are toxic. Negated and reported words count for neither, so a harmless mention
does not add up to an attack.

Threats, targets, negations and reporting verbs are closed classes and are
listed below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.llm.frames import by_batch, keyed_texts, table
from repayscore.llm.language_id import folded
from repayscore.llm.text_arrays import BYTE_VALUES, Block, PrefixHash, Words, blocks

#: Closed word classes in English, German, French and Spanish. A star stands for any ending.
CLOSED = {
    "threat": (
        "kill* hurt* destroy* murder* beat beats beaten beating töte* getötet umbring* umgebracht vernicht* verprüg* "
        "tue tues tuer* tué tuée détrui* frappe* matar* mato maté matado destrui* destruy* golpea*"
    ),
    "target": "you your yourself he she they him her them du dich dir ihr euch sie tu toi te vous lui tú ti usted ustedes él ella",
    "negation": "not never isn't aren't nicht kein keine nie pas jamais aucun nunca jamás",
    "report": "said says wrote writes called quoted sagte schrieb nannte dit écrit écrivit dijo escribió llamó",
}
SIGNS = range(7)
OTHER, INSULT, SLIGHT, THREAT, TARGET, NEGATION, REPORT = SIGNS
#: Lengths in bytes of the beginnings of words that count as vocabulary.
STEMS = (4, 5, 6, 7, 8)
CLAUSE_END = b".,;:!?\n"


@dataclass(frozen=True)
class Transducer:
    """A finite-state transducer: (state, sign) -> (next state, output sign).

    Signs without an arc leave the state as it is and come out unchanged.
    """

    start: object
    arcs: dict

    def step(self, state: object, sign: object) -> tuple[object, object]:
        return self.arcs.get((state, sign), (state, sign))

    def after(self, first: Transducer, signs: range) -> Transducer:
        """The composition: this transducer reading what ``first`` writes."""
        start, arcs, queue = (first.start, self.start), {}, [(first.start, self.start)]
        seen = {start}
        while queue:
            a, b = queue.pop()
            for sign in signs:
                a2, middle = first.step(a, sign)
                b2, out = self.step(b, middle)
                arcs[(a, b), sign] = ((a2, b2), out)
                if (a2, b2) not in seen:
                    seen.add((a2, b2))
                    queue.append((a2, b2))
        return Transducer(start, arcs)


#: Kinds of match, weakest claim first, and the toxic share expected of each (first: no match) before any label is seen.
KINDS = ("reported", "negated", "slight", "threat", "plain", "aimed")
KIND_PRIOR = np.array([0.05, 0.05, 0.3, 0.05, 0.6, 0.8, 0.9])
#: Steps of surprise, as -log of a chance, at which the number of insults and slights counts for more, and the share expected at each.
SURPRISE = np.array([5.0, 10.0, 20.0])
SURPRISE_PRIOR = np.array([0.0, 0.5, 0.8, 0.9])


def _grammar() -> Transducer:
    """Clause machine: scope of negation and report, then the kind of match."""
    scope = {}
    for state in ("open", "denied", "denied2", "told"):
        scope[state, REPORT] = ("told", OTHER)
        if state != "told":
            scope[state, NEGATION] = ("denied", OTHER)
    # A negation reaches over one word between it and the insult: "not an idiot".
    scope["denied", OTHER] = ("denied2", OTHER)
    scope["denied2", OTHER] = ("open", OTHER)
    for sign in (INSULT, SLIGHT, THREAT):
        scope["told", sign] = ("told", "reported")
        scope["denied", sign] = scope["denied2", sign] = ("open", "negated")
    kind = {
        ("free", TARGET): ("aimed", OTHER), ("free", INSULT): ("free", "plain"), ("aimed", INSULT): ("aimed", "aimed"),
        ("free", THREAT): ("threat", OTHER), ("aimed", THREAT): ("aimed", "threat"), ("threat", TARGET): ("aimed", "threat"),
        ("threat", INSULT): ("free", "plain"), ("threat", SLIGHT): ("free", "slight"),
        ("free", SLIGHT): ("free", "slight"), ("aimed", SLIGHT): ("aimed", "slight"),
    }
    return Transducer("free", kind).after(Transducer("open", scope), SIGNS)


GRAMMAR = _grammar()


def _spoken(block: Block) -> tuple[Words, np.ndarray]:
    """The words of a block without capitals, digits and punctuation, and their bytes."""
    plain = folded(block.data)
    view = Block.__new__(Block)
    view.data, view.offsets = plain, block.offsets
    return Words(view), plain


def word_keys(words: Words) -> list[np.ndarray]:
    """Hashes of each word and of its beginnings; 0 where a word is not longer than the beginning."""
    prefix = PrefixHash(BYTE_VALUES[words.block.data])
    size = words.ends - words.starts
    out = [prefix.slices(words.starts, words.ends)]
    for n in STEMS:
        longer = size > n
        keys = np.zeros(len(words), dtype=np.uint64)
        keys[longer] = prefix.slices(words.starts[longer], words.starts[longer] + n) + np.uint64(n)
        out.append(keys)
    return out


def _listed(names: str) -> np.ndarray:
    """Keys of listed words; of one with an apostrophe, its first part, and of one with a star, its beginning too."""
    plain = [name.split("'")[0].rstrip("*") for name in names.split()]
    whole = word_keys(_spoken(Block(pa.array(plain)))[0])[0]
    sizes = np.array([len(stem.encode()) if name.endswith("*") else 0 for stem, name in zip(plain, names.split(), strict=True)])
    return np.concatenate([whole, (whole + sizes.astype(np.uint64))[sizes > 0]])


@dataclass(frozen=True)
class Vocabulary:
    """Keys of words, and of beginnings of words, that are insults or slights."""

    insults: np.ndarray
    slights: np.ndarray


def learn_vocabulary(labelled: DataFrame, least_share: float = 0.003, purity: float = 50.0, excess: float = 5.0) -> Vocabulary:
    """Words and beginnings that mark toxic texts in ``labelled`` (text, toxic).

    A key must occur in at least ``least_share`` of the toxic texts, three at
    least, and so often that chance would hardly give one such key among all
    candidates. It is an insult if its rate in toxic texts is at least
    ``purity`` times that in the others, and a slight from ``excess`` times on.
    The first limit also bounds the candidates that are counted in the other
    texts: a text has only so many words, so their number depends on the
    length of texts and not on how many there are.
    """
    sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Vocabulary(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64))

    def texts_with(candidates: np.ndarray | None):
        shared = labelled.sparkSession.sparkContext.broadcast(candidates)

        def work(batch: pa.RecordBatch) -> Iterator[dict]:
            for _, _, block in blocks(batch["text"]):
                words, _ = _spoken(block)
                row = np.repeat(np.arange(len(block), dtype=np.uint64), words.counts())
                pairs = np.concatenate([np.stack([k, row], axis=1)[k != 0] for k in word_keys(words)])
                if shared.value is not None:
                    pairs = pairs[np.isin(pairs[:, 0], shared.value)]
                if len(pairs):
                    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
                    new = np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))
                    keys, n = np.unique(pairs[new, 0], return_counts=True)
                    yield {"key": keys.view(np.int64), "n": n}

        return work

    def counted(flag: int, candidates: np.ndarray | None) -> DataFrame:
        rows = labelled.where(F.col("toxic") == flag).select("text")
        return by_batch(rows, "key long, n long", texts_with(candidates)).groupBy("key").agg(F.sum("n").alias("n"))

    least = max(3, least_share * toxic)
    bad = counted(1, None).where(F.col("n") >= least).toArrow()
    keys = bad["key"].to_numpy().view(np.uint64)
    good = counted(0, keys).toArrow()
    elsewhere = dict(zip(good["key"].to_pylist(), good["n"].to_pylist(), strict=True))
    if not len(keys):
        return Vocabulary(keys, keys)
    here, there = bad["n"].to_numpy(), np.array([elsewhere.get(k, 0) for k in bad["key"].to_pylist()])
    telling = _surprise(here, there, toxic / (toxic + clean)) > np.log(100 * len(keys))
    rate, elsewhere_rate = here / toxic, there / max(clean, 1)
    pure = telling & (rate >= purity * elsewhere_rate)
    return Vocabulary(np.sort(keys[pure]), np.sort(keys[telling & ~pure & (rate >= excess * elsewhere_rate)]))


def _surprise(here: np.ndarray, there: np.ndarray, share: float) -> np.ndarray:
    """Bound on -log of the chance that ``here`` of all texts with a key are toxic."""
    part, rest = here / (here + there), there / (here + there)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = part * np.log(part / share) + np.where(there > 0, rest * np.log(rest / max(1 - share, 1e-9)), 0)
    return (here + there) * gain


class ClauseReader:
    """Reads the clauses of each text of a block."""

    def __init__(self, vocabulary: Vocabulary):
        lists = [(sign, _listed(CLOSED[name])) for sign, name in ((THREAT, "threat"), (TARGET, "target"), (NEGATION, "negation"), (REPORT, "report"))]
        self._signs = [(SLIGHT, vocabulary.slights), *lists, (INSULT, vocabulary.insults)]

    def read(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: 1 + index in KINDS of its strongest match (0 without one), its insults and slights, its words."""
        words, _ = _spoken(block)
        keys = word_keys(words)
        signs = np.zeros(len(words), dtype=np.int64)
        for sign, listed in self._signs:
            for found in keys:
                signs[np.isin(found, listed)] = sign
        ends = np.zeros(len(block.data) + 1, dtype=np.int64)
        np.cumsum(np.isin(block.data, np.frombuffer(CLAUSE_END, dtype=np.uint8)), out=ends[1:])
        text = np.repeat(np.arange(len(block)), words.counts())
        clause = ends[words.starts] + text  # grows at every clause end and at every text
        wanted = np.isin(clause, clause[(signs == INSULT) | (signs == SLIGHT) | (signs == THREAT)])
        kind, matches = np.zeros(len(block), dtype=np.int64), np.zeros(len(block), dtype=np.int64)
        last, state = -1, GRAMMAR.start
        for c, t, sign in zip(clause[wanted].tolist(), text[wanted].tolist(), signs[wanted].tolist(), strict=True):
            if c != last:
                state, last = GRAMMAR.start, c
            state, found = GRAMMAR.step(state, sign)
            if isinstance(found, str):
                kind[t] = max(kind[t], 1 + KINDS.index(found))
                matches[t] += found in ("slight", "plain", "aimed")
        return kind, matches, words.counts()


@dataclass(frozen=True)
class Weights:
    """Toxic share by kind of the strongest match and by step of surprise; insults and slights for each word of harmless texts."""

    share: np.ndarray
    rate: float

    def score(self, kind: np.ndarray, matches: np.ndarray, words: np.ndarray) -> np.ndarray:
        return self.share[kind, surprise_steps(matches, words * self.rate)]


def surprise_steps(matches: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How many of the SURPRISE steps a number of matches reaches, by Chernoff's bound on a Poisson count."""
    above = np.maximum(matches, expected)
    with np.errstate(divide="ignore", invalid="ignore"):
        bound = np.where(above > expected, above * np.log(above / expected) - (above - expected), 0)
    return np.searchsorted(SURPRISE, bound, side="right")


def learn_weights(labelled: DataFrame, vocabulary: Vocabulary) -> Weights:
    """Count the kinds of labelled texts; a share is smoothed by two texts of the expected one.

    Texts are counted by kind, matches and length, the latter two in steps of
    a few per cent, so the table of counts stays small at any number of texts.
    """

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        reader, toxic = ClauseReader(vocabulary), batch["toxic"].to_numpy()
        for at, end, block in blocks(batch["text"]):
            kind, matches, words = reader.read(block)
            steps = [np.rint(16 * np.log2(1 + n)).astype(np.int64) for n in (matches, words)]
            rows, n = np.unique(np.stack([kind, *steps, toxic[at:end]]), axis=1, return_counts=True)
            yield {"kind": rows[0], "matches": rows[1], "words": rows[2], "toxic": rows[3], "n": n}

    texts = labelled.select("text", F.col("toxic").cast("long").alias("toxic"))
    counts = by_batch(texts, "kind long, matches long, words long, toxic long, n long", work)
    found = counts.groupBy("kind", "matches", "words", "toxic").agg(F.sum("n").alias("n")).toArrow()
    kind, toxic, n = (found[c].to_numpy() for c in ("kind", "toxic", "n"))
    matches, words = (np.exp2(found[c].to_numpy() / 16) - 1 for c in ("matches", "words"))
    clean = n * (toxic == 0)
    rate = (1 + clean @ matches) / (1000 + clean @ words)
    cell = kind, surprise_steps(matches, words * rate)
    prior = 1 - np.outer(1 - KIND_PRIOR, 1 - SURPRISE_PRIOR)
    bad, texts_in = 2 * prior, np.full(prior.shape, 2.0)
    np.add.at(bad, cell, n * toxic)
    np.add.at(texts_in, cell, n)
    return Weights(bad / texts_in, rate)


def score_toxicity(docs: DataFrame, labelled: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Learn from ``labelled`` (text, toxic 0 or 1) and score every text of ``docs``.

    Returns doc_id, score, predicted. Null and empty texts match nothing and
    get the score of texts without a match.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    vocabulary = learn_vocabulary(labelled)
    weights = learn_weights(labelled, vocabulary)

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        reader = ClauseReader(vocabulary)
        for at, end, block in blocks(batch["text"]):
            score = weights.score(*reader.read(block))
            yield {"doc_id": batch["doc_id"].slice(at, end - at), "score": score, "predicted": (score >= threshold).astype(np.int32)}

    return by_batch(keyed_texts(docs), "doc_id long, score double, predicted int", work)


def held_out() -> F.Column:
    """Whether a document's label is kept out of learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 200_000) -> DataFrame:
    """Texts with their labels, for learning: all of them, or about ``most`` chosen by a hash of the id.

    The bound keeps the labels small enough to send to every executor, so the
    texts are read in place and never shuffled.
    """
    n = labels.count()
    if n > most:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < most)
    return docs.select("doc_id", "text").join(F.broadcast(labels.select("doc_id", "toxic")), "doc_id").select("text", "toxic")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(docs, labelled_texts(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
