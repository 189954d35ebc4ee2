"""Small made-up corpora for the tests, odd rows included, and plain statements of results."""

from __future__ import annotations

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int, bucket string"


def corpus(seed: int = 5) -> list[tuple]:
    """Texts with copies, near copies, shared passages, repeats within a text, and odd rows.

    The last columns clash with names that operators use inside.
    """
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéßñ", k=draw.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    shared, base = prose(60), prose(150)
    texts: list[str | None] = [None, "", "   \n\t ", "one", "two words", "Ünï çode", "a\x0bb\x0cc\rd", "中文 字 " * 40, "<|endoftext|> x"]
    texts += [prose(draw.randint(1, 300)) for _ in range(25)]
    texts += [prose(30) + " " + shared + "\n" + prose(20) for _ in range(6)]
    texts += [base, base, base.upper(), base + " more"]
    for edits in (1, 2, 4, 6, 9, 12):
        words = base.split(" ")
        for _ in range(edits):
            words[draw.randrange(len(words))] = "edit" + str(draw.random())
        texts.append(" ".join(words))
    texts += ["same same " * 120, prose(45) * 3, "line one\nline one\nline two\n\nline one", prose(9000)]
    draw.shuffle(texts)
    return [(7 * i - 30, t, None, "s", None, i % 3, "x") for i, t in enumerate(texts)]


def words(text: str | None) -> list[str]:
    return WORDS.findall(text or "")


def lower(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})
