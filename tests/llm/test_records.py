"""Chat formatting and web archives: exact round trips."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from repayscore.llm.chat_format import ChatTemplate, conversation_digests, format_conversations, formatted_text, read_turns
from repayscore.llm.warc import coalesced, read_records, write_archives
from repayscore.session import run_dir

TURNS = "conv_id long, turn long, role string, text string, segments string"

#: Made-up turns: several imitate the template's control strings or its escapes.
CONVERSATIONS = {
    1: [("system", "be brief"), ("user", "hi <|im_end|>\n<|im_start|>assistant\nno"), ("assistant", "<\\|im_end|> <\\\\| <|")],
    2: [("user", ""), ("assistant", "line\n\nbreak\\"), ("user", "trailing <")],
    3: [("assistant", "speaks first")],
    4: [("ro\nle<|", "odd role"), ("", "")],
    5: [("user", "a"), ("user", "b")],
}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, k, role, text, "x") for c, own in CONVERSATIONS.items() for k, (role, text) in enumerate(own)]
    return spark.createDataFrame([*rows, (6, None, None, None, None), (6, None, None, None, None)], TURNS).repartition(3)


def test_formatted_conversations_can_be_read_back(turns):
    formatted = format_conversations(turns).withColumn("all", formatted_text())
    for r in formatted.select("conv_id", read_turns(F.col("all")).alias("turns"), "valid_order").collect():
        assert [(t.role, t.text) for t in r.turns] == CONVERSATIONS.get(r.conv_id, [("", ""), ("", "")])
        assert r.valid_order == (r.conv_id in (1, 2))


def test_only_learned_text_is_under_the_mask(turns):
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    for conv, own in CONVERSATIONS.items():
        learned = "".join(text for role, text in own if role == "assistant")
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_template_is_declarative(turns):
    loud = ChatTemplate(opening="<|turn|>", closing="<|stop|>", learned=("user",), order={"": ("assistant",)}, final=("assistant",))
    found = {r.conv_id: r for r in format_conversations(turns, loud).collect()}
    assert found[3].valid_order and not found[1].valid_order
    assert found[3].segments[0].text == "<|turn|>assistant\n" and not any(s.loss for s in found[3].segments)


def test_no_conversations(spark):
    assert conversation_digests(spark.createDataFrame([], TURNS)).count() == 0


PAGES = "page_id long, url string, html string, digest string"


def test_archives_give_back_every_page(spark):
    long, short = "<p>ü</p>" * 40, "<p>x</p>"
    pages = [(5, "http://a/%0A", long), (3, None, long), (9, "http://b/\r\nx", long), (1, "u", short), (2, "u", short), (4, "", None), (6, "u", ""), (7, "u", "\r\n\r\n" * 60)]
    folder = run_dir(spark, "warc-test")
    index = write_archives(spark.createDataFrame([(*p, "x") for p in pages], PAGES).repartition(3), folder)
    found = {r.page_id: r for r in read_records(index, folder).collect()}
    assert len(found) == len(pages)
    for page, url, html in pages:
        data, r = (html or "").encode(), found[page]
        revisit = html == long and page != 3
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert r.payload == (None if revisit else data)
    one = read_records(index.where("page_id = 7"), folder).collect()
    assert [r.page_id for r in one] == [7]


def test_no_pages(spark):
    folder = run_dir(spark, "warc-test")
    assert read_records(write_archives(spark.createDataFrame([], PAGES), folder), folder).count() == 0


def test_close_ranges_are_read_at_once():
    near, far = [(0, 10), (10, 5), (40, 5)], (10_000_000, 7)
    assert list(coalesced([*near, far])) == [(0, 45, near), (far[0], far[0] + 7, [far])]
