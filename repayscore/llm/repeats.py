"""Find repeated passages across a corpus, by any index that compares passages side by side.

Comparing every document with every other is avoided by anchors (see
``text_arrays.AnchoredRuns``): equal windows have equal anchors, so only
passages around the same anchor have to meet. The work moves between blocks of
documents and buckets of anchors:

1. Each block of documents lists its passages as hashes, one entry for all
   copies of a passage within the block.
2. Each bucket of anchors compares entries. Copies of a whole passage are
   settled here. Where an anchor has different surroundings, one copy of each
   is asked for.
3. Blocks send the text of what was asked for, buckets build an index of it and
   report the repeated windows inside.
4. Blocks put all reports together for each document.

Copies are folded before every exchange, so a passage that a third of all
documents share is a few entries for each block. A common phrase may also stand
in different surroundings in each document, and all of these would meet in the
bucket of its anchor. So passages around frequent anchors are trimmed before
they are listed: their windows, spread over all buckets by their own hash, are
counted, and only those that occur again are kept. What is left of the
surroundings is text that is repeated itself. Arrays travel as packed bytes:
one row for each block and bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repayscore.llm.frames import by_batch, keyed_texts
from repayscore.llm.text_arrays import BYTE_VALUES, AnchoredRuns, Block, PrefixHash, Words, blocks, mix, ranges

#: Text in one block of documents, and roughly the text behind one bucket of anchors.
PART_BYTES = 4_000_000
#: Frequent anchors are looked for in one of so many documents. They only steer the work; results don't depend on them.
SAMPLED = 100
#: An anchor is frequent from so many different passages in the sample on.
FREQUENT = 100
#: The most frequent anchors are treated as such, up to this number (8 bytes each on every executor).
MOST_FREQUENT = 1_000_000

#: A passage: what it is compared by, where its first copy lies, and whether there are more.
ENTRY = np.dtype([
    ("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("row", "<u4"), ("at", "<u4"), ("size", "<u4"), ("count", "<u4"), ("more", "u1"),
])
#: Windows ``first`` to ``last`` of a passage are repeated.
MARK = np.dtype([("content", "<u8"), ("first", "<u4"), ("last", "<u4")])
MESSAGE = "block int, bucket int, kind int, data binary, text binary"
WHOLE, WANTED, PART, AGAIN = range(4)
NO_HASHES = np.zeros(0, dtype=np.uint64)


@dataclass(frozen=True)
class Passages:
    """What counts as a repeat: windows of ``window`` words or bytes.

    With ``spare_first`` the earliest occurrence (smallest document id, then
    place) is not reported, otherwise every occurrence is. ``find`` gets the
    passages of a bucket in order of occurrence, and how many windows begin in
    each; it returns for every window whether another passage repeats it (with
    ``spare_first``: an earlier one).
    """

    window: int
    gram: int
    words: bool
    spare_first: bool
    find: Callable[[Block, np.ndarray], np.ndarray]


def pack(rows: np.ndarray) -> bytes:
    """Bytes of a structured array, first those in first place and so on, which compresses well."""
    return rows.view(np.uint8).reshape(len(rows), rows.dtype.itemsize).T.tobytes()


def unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _ordered(docs: pa.Table) -> pa.Table:
    """The same order each time a block is read, whatever order its rows arrive in."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _windows(runs: AnchoredRuns, prefix: PrefixHash, window: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of runs with a frequent anchor: number of the run, start, hash."""
    own = np.flatnonzero(np.isin(runs.anchor, frequent))
    starts = ranges(runs.start[own], runs.count[own])
    return np.repeat(own, runs.count[own]), starts, prefix.slices(starts, starts + window)


def _trim(runs: AnchoredRuns, prefix: PrefixHash, window: int, frequent: np.ndarray, again: np.ndarray) -> None:
    """Reduce runs with a frequent anchor to their stretches of windows that occur again."""
    run, starts, hashes = _windows(runs, prefix, window, frequent)
    kept = np.isin(hashes, again)
    begins = kept.copy()
    begins[1:] &= ~(kept[:-1] & (run[1:] == run[:-1]))
    first = np.flatnonzero(begins)
    lengths = np.bincount(np.cumsum(begins)[kept] - 1, minlength=len(first)).astype(np.int64)
    rest = np.setdiff1d(np.arange(len(runs.start)), run)
    start, count = np.concatenate([runs.start[rest], starts[first]]), np.concatenate([runs.count[rest], lengths])
    order = np.argsort(start, kind="stable")
    source = np.concatenate([rest, run[first]])[order]
    runs.lead = (runs.start + runs.lead)[source] - start[order]
    runs.text, runs.anchor, runs.start, runs.count = runs.text[source], runs.anchor[source], start[order], count[order]
    runs.content = mix(prefix.slices(runs.start, runs.start + runs.count + window - 1) + runs.lead.astype(np.uint64))


class Frequent(NamedTuple):
    """Frequent anchors, and the hashes of windows around them that occur more than once."""

    anchors: np.ndarray = NO_HASHES
    again: np.ndarray = NO_HASHES


def _symbols(docs: pa.Table | pa.RecordBatch, how: Passages) -> Iterator[tuple[int, Block, Words | None, np.ndarray, np.ndarray]]:
    for first, _, block in blocks(docs["text"], 1_000_000):
        words = Words(block) if how.words else None
        yield first, block, words, *((words.hashes(), words.offsets) if words else (BYTE_VALUES[block.data], block.offsets))


def _runs(docs: pa.Table, how: Passages, frequent: Frequent) -> Iterator[tuple[int, Block, Words | None, AnchoredRuns]]:
    for first, block, words, symbols, offsets in _symbols(docs, how):
        runs = AnchoredRuns(symbols, offsets, how.window, how.gram)
        if len(frequent.anchors):
            _trim(runs, PrefixHash(symbols), how.window, frequent.anchors, frequent.again)
        yield first, block, words, runs


def frequent_anchors(docs: DataFrame, how: Passages) -> np.ndarray:
    """Anchors around which very many different passages stand, by a sample of the documents."""

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for _, _, _, symbols, offsets in _symbols(batch, how):
            runs = AnchoredRuns(symbols, offsets, how.window, how.gram)
            _, different = np.unique(runs.content, return_index=True)
            anchors, n = np.unique(runs.anchor[different], return_counts=True)
            yield {"anchor": anchors.view(np.int64), "n": n}

    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(SAMPLED)) == 0).select("text")
    counts = by_batch(sample, "anchor long, n long", work).groupBy("anchor").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= FREQUENT).orderBy(F.desc("n")).limit(MOST_FREQUENT).select("anchor").toArrow()
    return np.sort(found["anchor"].to_numpy().view(np.uint64))


def _list_windows(block: int, docs: pa.Table, how: Passages, anchors: np.ndarray, parts: int) -> Iterator[dict]:
    """The different windows around frequent anchors; the text column says which occur more than once in the block."""
    found = [NO_HASHES]
    for _, _, _, symbols, offsets in _symbols(docs, how):
        runs = AnchoredRuns(symbols, offsets, how.window, how.gram)
        found.append(_windows(runs, PrefixHash(symbols), how.window, anchors)[2])
    hashes, copies = np.unique(np.concatenate(found), return_counts=True)
    for bucket, own, more in _by((hashes % np.uint64(parts)).astype(np.int64), hashes, copies > 1):
        yield _message(block, bucket, AGAIN, own.tobytes(), more.tobytes())


def _occur_again(bucket: int, table: pa.Table) -> Iterator[dict]:
    """Tell each block which of its windows occur more than once in the corpus."""
    parts = [np.frombuffer(d, dtype=np.uint64) for d in table["data"].to_pylist()]
    more = np.frombuffer(b"".join(table["text"].to_pylist()), dtype=bool)
    hashes, home = np.concatenate(parts), np.repeat(table["block"].to_numpy(), [len(p) for p in parts])
    _, place, blocks_with = np.unique(hashes, return_inverse=True, return_counts=True)
    again = more | (blocks_with[place] > 1)
    for block, own in _by(home[again], hashes[again]):
        yield _message(block, bucket, AGAIN, own.tobytes())


def _hashes(messages: pa.Table, kind: int) -> np.ndarray:
    """The hashes in all messages of a kind."""
    pairs = zip(messages["kind"].to_pylist(), messages["data"].to_pylist(), strict=True)
    return np.frombuffer(b"".join(data for k, data in pairs if k == kind), dtype=np.uint64)


def _entries(docs: pa.Table, how: Passages, frequent: Frequent) -> np.ndarray:
    """One entry for each different passage of a block."""
    docs, parts = _ordered(docs), []
    ids = docs["doc_id"].combine_chunks().fill_null(-(2**63)).to_numpy(zero_copy_only=False)
    for first, block, words, runs in _runs(docs, how, frequent):
        last = runs.start + runs.count + how.window - 2
        begin, end = (words.starts[runs.start], words.ends[last]) if words else (runs.start, last + 1)
        out = np.zeros(len(runs.start), dtype=ENTRY)
        out["anchor"], out["content"], out["count"] = runs.anchor, runs.content, runs.count
        out["row"], out["at"], out["size"] = runs.text + first, begin - block.offsets[runs.text], end - begin
        out["doc"] = ids[out["row"]]
        parts.append(out)
    rows = np.concatenate(parts) if parts else np.zeros(0, dtype=ENTRY)
    _, where, copies = np.unique(rows["content"], return_index=True, return_counts=True)
    rows = rows[where]
    rows["more"] = copies > 1
    return rows


def _message(block: int, bucket: int, kind: int, data: bytes, text: bytes | None = None) -> dict:
    return {"block": block, "bucket": bucket, "kind": kind, "data": data, "text": text}


MESSAGE_SCHEMA = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("kind", pa.int32()), ("data", pa.binary()), ("text", pa.binary())])


def _by(keys: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple]:
    """The parts of ``arrays`` for each different key."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    for own in np.split(order, cuts):
        if len(own):
            yield int(keys[own[0]]), *(a[own] for a in arrays)


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a bucket's messages and the block of each."""
    parts = [unpack(d, ENTRY) for d in table["data"].to_pylist()]
    home = np.repeat(table["block"].to_numpy(), [len(p) for p in parts])
    return np.concatenate(parts), home


def _compare(bucket: int, table: pa.Table, how: Passages) -> Iterator[dict]:
    """Settle whole copies and ask for the text of passages with a common anchor."""
    rows, home = _read(table)
    order = np.lexsort((rows["at"], rows["row"], rows["doc"], rows["content"]))
    rows, home = rows[order], home[order]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = rows["content"][1:] != rows["content"][:-1]
    leaders = np.flatnonzero(first)
    members = np.diff(np.append(leaders, len(rows)))
    whole = ~first if how.spare_first else np.repeat(members > 1, members)
    for block, contents in _by(home[whole], rows["content"][whole]):
        yield _message(block, bucket, WHOLE, contents.tobytes())
    lead, at = rows[leaders], home[leaders]
    lead["more"] |= members > 1
    _, place, different = np.unique(lead["anchor"], return_inverse=True, return_counts=True)
    wanted = different[place] > 1
    for block, own in _by(at[wanted], lead[wanted]):
        yield _message(block, bucket, WANTED, pack(own))


def _fetch(docs: pa.Table, asked: pa.Table) -> Iterator[dict]:
    """The text of the passages that the buckets asked for."""
    if not len(asked) or not len(docs):
        return
    block = Block(_ordered(docs)["text"].combine_chunks())
    for key, bucket, data in zip(asked["block"].to_pylist(), asked["bucket"].to_pylist(), asked["data"].to_pylist(), strict=True):
        rows = unpack(data, ENTRY)
        text = block.data[ranges(block.offsets[rows["row"]] + rows["at"], rows["size"])]
        yield _message(key, bucket, WANTED, data, text.tobytes())


def _index(bucket: int, table: pa.Table, how: Passages) -> Iterator[dict]:
    """Compare passages with ``how.find`` and report the repeated windows to their blocks."""
    rows, home = _read(table)
    texts = np.frombuffer(b"".join(table["text"].to_pylist()), dtype=np.uint8)
    begin = np.cumsum(rows["size"], dtype=np.int64) - rows["size"]
    order = np.lexsort((rows["at"], rows["row"], rows["doc"]))
    rows, home, begin = rows[order], home[order], begin[order]
    block = Block.__new__(Block)
    block.data = texts[ranges(begin, rows["size"])]
    block.offsets = np.concatenate([[0], np.cumsum(rows["size"], dtype=np.int64)])
    count = rows["count"].astype(np.int64)
    found = how.find(block, count)
    owner, offset = np.repeat(np.arange(len(rows)), count), ranges(np.zeros(len(rows), dtype=np.int64), count)
    edge = np.ones(len(found) + 1, dtype=bool)
    edge[1:-1] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(edge)
    stops, starts = starts[1:] - 1, starts[:-1]
    stops, starts = stops[found[starts]], starts[found[starts]]
    marks = np.zeros(len(starts), dtype=MARK)
    marks["content"], marks["first"], marks["last"] = rows["content"][owner[starts]], offset[starts], offset[stops]
    for key, own in _by(home[owner[starts]], marks):
        yield _message(key, bucket, PART, pack(own))


def _covered(docs: pa.Table, reports: pa.Table, how: Passages, anchors: np.ndarray) -> Iterator[tuple[int, Block, Words | None, np.ndarray]]:
    """For each part of an ordered block, which words or bytes lie in a repeated window."""
    parts = list(_runs(docs, how, Frequent(anchors, _hashes(reports, AGAIN))))
    content = np.concatenate([p[3].content for p in parts])
    _, first, place, copies = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    partly = reports.filter(pc.equal(reports["kind"], PART))["data"].to_pylist()
    leads = np.zeros(len(content), dtype=bool)
    leads[first] = True
    whole = np.isin(content, _hashes(reports, WHOLE))
    whole |= ~leads if how.spare_first else copies[place] > 1
    marks = np.concatenate([np.zeros(0, dtype=MARK), *(unpack(d, MARK) for d in partly)])
    marked = first[np.searchsorted(content[first], marks["content"])]
    at = 0
    for row, block, words, runs in parts:
        n, size = len(runs.start), len(words) if words else len(block.data)
        all_of, own = whole[at : at + n], (marked >= at) & (marked < at + n)
        begin = runs.start[marked[own] - at]
        starts = np.concatenate([runs.start[all_of], begin + marks["first"][own]])
        ends = np.concatenate([(runs.start + runs.count)[all_of], begin + marks["last"][own] + 1]) + how.window - 1
        change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
        yield row, block, words, np.cumsum(change[:size]) > 0
        at += n


def _table(messages: Iterator[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(messages), schema=MESSAGE_SCHEMA)


def remove_repeats(docs: DataFrame, how: Passages, schema: str, columns: Callable) -> DataFrame:
    """Find all repeated windows of ``docs`` and describe each document without them.

    ``columns(block, words, covered)`` returns the result's columns after
    doc_id for the texts of one block, given which words or bytes are covered.
    """
    own = keyed_texts(docs)
    total = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(max(total, 1) / PART_BYTES)
    own = own.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))

    anchors = frequent_anchors(own, how)
    shared = docs.sparkSession.sparkContext.broadcast(anchors)

    def entries_of(key: tuple, table: pa.Table, frequent: Frequent) -> pa.Table:
        rows = _entries(table, how, frequent)
        bucket = (mix(rows["anchor"]) % np.uint64(parts)).astype(np.int64)
        return _table(_message(key[0].as_py(), b, WANTED, pack(r)) for b, r in _by(bucket, rows))

    def list_trimmed(key: tuple, table: pa.Table, again: pa.Table) -> pa.Table:
        return entries_of(key, table, Frequent(shared.value, _hashes(again, AGAIN)))

    def finish(docs_of: pa.Table, reports: pa.Table) -> pa.Table:
        docs_of, out = _ordered(docs_of), []
        for row, block, words, covered in _covered(docs_of, reports, how, shared.value):
            ids = docs_of["doc_id"].slice(row, len(block)).combine_chunks()
            out.append(pa.table({"doc_id": ids, **columns(block, words, covered)}))
        return pa.concat_tables(out)

    if len(anchors):
        windows = own.groupBy("block").applyInArrow(lambda key, t: _table(_list_windows(key[0].as_py(), t, how, shared.value, parts)), MESSAGE)
        again = windows.groupBy("bucket").applyInArrow(lambda key, t: _table(_occur_again(key[0].as_py(), t)), MESSAGE)
        entries = own.groupBy("block").cogroup(again.groupBy("block")).applyInArrow(list_trimmed, MESSAGE)
    else:
        entries = own.groupBy("block").applyInArrow(lambda key, t: entries_of(key, t, Frequent()), MESSAGE)
    compared = entries.groupBy("bucket").applyInArrow(lambda key, t: _table(_compare(key[0].as_py(), t, how)), MESSAGE)
    asked = compared.where(F.col("kind") == WANTED).groupBy("block")
    fetched = own.groupBy("block").cogroup(asked).applyInArrow(lambda d, a: _table(_fetch(d, a)), MESSAGE)
    indexed = fetched.groupBy("bucket").applyInArrow(lambda key, t: _table(_index(key[0].as_py(), t, how)), MESSAGE)
    reports = compared.where(F.col("kind") == WHOLE).unionByName(indexed)
    if len(anchors):
        reports = reports.unionByName(again)
    return own.groupBy("block").cogroup(reports.groupBy("block")).applyInArrow(finish, schema)
