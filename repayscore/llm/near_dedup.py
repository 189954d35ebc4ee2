"""Near-duplicate documents by minhash with tensored tables, confirmed on full shingle sets.

Minhash tables need many keys of several hashes each. Here two small
collections of half keys are computed and every pair of halves, one from each,
is a table's key: n + n half keys serve n * n tables.

Documents that share a key are joined to the smallest of them, never to each
other. Sketches drop what only met by chance; those whose leader turned out
dissimilar elect new leaders among themselves until all are settled, so no link
is lost behind a stranger. What remains connected is a cluster, within which links are decided exactly. Clusters are worked on in
blocks, so their size is not limited, and only a spanning set of links leaves a
task. Equal shingle sets are folded into one before any of this.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repayscore.llm.components import connected_components
from repayscore.llm.frames import by_batch, keyed_texts, table
from repayscore.llm.text_arrays import Block, PrefixHash, Words, blocks, mix, ranges
from repayscore.session import materialize

#: Half keys in each collection, and hashes in each half key: 81 tables of six hashes from 54.
HALVES, HASHES = 9, 3
#: Sketches that agree less than this cannot belong to linked documents, but for odds under one in a million.
LEAST_AGREEMENT = 0.5
#: New leaders elected under one key before those still unsettled are told apart by further half keys.
ELECTIONS = 100
#: Shingles that a task compares at once.
GROUP_SHINGLES = 3_000_000
_U = np.uint64
_FACTORS = mix(np.arange(1, 2 * HALVES * HASHES + 1, dtype=_U)) | _U(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text, lower-cased in A-Z, and the texts' offsets.

    A text with fewer words has its whole sequence as its only shingle.
    """
    words = Words(block)
    prefix = PrefixHash(words.hashes(_LOWER[block.data]))
    n = words.counts()
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    starts = ranges(words.offsets[:-1], count)
    text = np.repeat(np.arange(len(block)), count)
    shingles = prefix.slices(starts, np.minimum(starts + size, words.offsets[text + 1]))
    _, first = np.unique(mix(shingles + text.astype(_U)), return_index=True)
    first.sort()
    return shingles[first], np.searchsorted(text[first], np.arange(len(block) + 1))


def sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least value of each hash function over each set: sets x functions."""
    out = np.zeros((len(offsets) - 1, len(_FACTORS)), dtype=np.uint32)
    some = np.flatnonzero(np.diff(offsets))
    if len(some):
        for i, factor in enumerate(_FACTORS):
            out[some, i] = np.minimum.reduceat((shingles * factor >> _U(32)).astype(np.uint32), offsets[some])
    return out


def half_keys(sketch: np.ndarray) -> np.ndarray:
    """The half keys of each set: sets x collections x HALVES."""
    return PrefixHash(np.ascontiguousarray(sketch).astype(_U).reshape(-1) + _U(1)).slices(
        np.arange(0, sketch.size, HASHES), np.arange(HASHES, sketch.size + 1, HASHES)).reshape(len(sketch), 2, HALVES)


def table_keys(sketch: np.ndarray) -> np.ndarray:
    """The key of each set in each table: sets x HALVES**2."""
    half = half_keys(sketch)
    number = mix(np.arange(HALVES * HALVES, dtype=_U)).reshape(HALVES, HALVES)
    return mix(half[:, 0, :, None] + mix(half[:, 1, None, :]) + number).reshape(len(sketch), -1)


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set size, an order-free hash of the set, and its sketch."""

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for at, end, block in blocks(batch["text"]):
            shingles, offsets = shingle_sets(block, size)
            total = np.concatenate([np.zeros(1, dtype=_U), np.cumsum(mix(shingles))])
            yield {
                "doc_id": batch["doc_id"].slice(at, end - at), "n_shingles": np.diff(offsets),
                "set_hash": (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64),
                "sketch": [row.tobytes() for row in sketches(shingles, offsets)],
            }

    return by_batch(keyed_texts(docs), "doc_id long, n_shingles long, set_hash long, sketch binary", work)


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(len(column), -1)


def _stars(sets: DataFrame, buckets: int) -> DataFrame:
    """Join all sets with a common table key to the smallest of them: a > b, and the keys they share."""

    def send(batch: pa.RecordBatch) -> Iterator[dict]:
        keys = table_keys(_sketches(batch["sketch"]))
        ids = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
        keys = keys.reshape(-1)
        bucket = (keys % _U(buckets)).astype(np.int64)
        order = np.lexsort((keys, bucket))
        for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            yield {"bucket": [int(bucket[own[0]])], "keys": [keys[own].tobytes()], "ids": [ids[own].tobytes()]}

    def join(messages: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(messages["keys"].to_pylist()), dtype=_U)
        ids = np.frombuffer(b"".join(messages["ids"].to_pylist()), dtype=np.int64)
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        lead = ids[_leaders(keys)]
        rest = np.flatnonzero(ids != lead)
        rest = rest[np.lexsort((lead[rest], ids[rest]))]
        new = np.flatnonzero((np.diff(ids[rest], prepend=-1) != 0) | (np.diff(lead[rest], prepend=-1) != 0) | (np.arange(len(rest)) == 0))
        lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(rest)), pa.int32()), pa.array(keys[rest].view(np.int64)))
        return pa.table({"a": ids[rest[new]], "b": lead[rest[new]], "keys": lists})

    sent = by_batch(sets.select("doc_id", "sketch"), "bucket int, keys binary, ids binary", send)
    return sent.groupBy("bucket").applyInArrow(join, "a long, b long, keys array<long>").groupBy("a", "b").agg(F.flatten(F.collect_list("keys")).alias("keys"))


def _leaders(keys: np.ndarray) -> np.ndarray:
    """Where the run of equal keys that holds each place begins."""
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))


def _judged(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """Whether the sketches of an edge's ends are similar: a, b, keys, near."""
    own = sets.select("doc_id", "sketch")
    both = edges.join(own.withColumnsRenamed({"doc_id": "a", "sketch": "x"}), "a").join(own.withColumnsRenamed({"doc_id": "b", "sketch": "y"}), "b")

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        near = (_sketches(batch["x"]) == _sketches(batch["y"])).mean(axis=1) >= LEAST_AGREEMENT
        yield {"a": batch["a"], "b": batch["b"], "keys": batch["keys"], "near": near}

    return by_batch(both, "a long, b long, keys array<long>, near boolean", work)


def elect(keys: np.ndarray, ids: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Join sets to similar ones under the same key (id, leader's id) until every set leads or has joined one.

    Under each key the smallest id leads and takes those similar to it; the others go on among
    themselves. Where very many are left after ``ELECTIONS`` turns, they are told apart by their
    half keys as well, which similar sets nearly always share some of.
    """
    order = np.lexsort((ids, keys))
    keys, place = keys[order], order
    found, turn = [np.zeros((0, 2), dtype=np.int64)], 0
    while len(keys):
        lead = place[_leaders(keys)]
        near = (sketch[place] == sketch[lead]).mean(axis=1) >= LEAST_AGREEMENT
        found.append(np.stack([ids[place], ids[lead]], axis=1)[near & (place != lead)])
        keys, place = keys[~near], place[~near]
        turn += 1
        if turn % ELECTIONS == 0 and len(keys):
            half = half_keys(sketch[place]).reshape(len(place), -1)
            keys = mix(keys[:, None] + mix(half + np.arange(half.shape[1], dtype=_U))).reshape(-1)
            place = np.repeat(place, half.shape[1])
            order = np.lexsort((ids[place], keys))
            keys, place = keys[order], place[order]
    return np.unique(np.concatenate(found), axis=0)


def _likely(sets: DataFrame, buckets: int) -> DataFrame:
    """Edges between sets that share a table key and have similar sketches: enough to connect all that do."""
    judged = materialize(_judged(_stars(sets, buckets), sets))
    unsettled = judged.where("not near").select(F.col("a").alias("doc_id"), F.explode("keys").alias("key"))

    def again(group: pa.Table) -> pa.Table:
        edges = elect(group["key"].to_numpy().view(_U), group["doc_id"].to_numpy(), _sketches(group["sketch"]))
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    met = unsettled.join(sets.select("doc_id", "sketch"), "doc_id").groupBy(F.pmod("key", F.lit(8 * buckets)).alias("bucket"))
    return judged.where("near").select("a", "b").union(met.applyInArrow(again, "a long, b long"))


def spanning_links(shingles: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set (by position) of its component under exact similarity.

    Grows components from the most typical sets. A set with many shingles of
    its own cannot be similar to any other, which rules out most comparisons
    before they are made.
    """
    n, size = len(offsets) - 1, np.diff(offsets)
    _, shingle, frequency = np.unique(shingles, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), size)
    common = size - np.bincount(owner[frequency[shingle] == 1], minlength=n)  # at most so many are shared
    postings = owner[np.argsort(shingle, kind="stable")]
    begin = np.cumsum(frequency) - frequency
    root, waiting = np.full(n, -1), np.ones(n, dtype=bool)
    for seed in np.argsort(common - size, kind="stable")[::-1].tolist():
        if not waiting[seed]:
            continue
        waiting[seed] = False
        component, queue = [seed], [seed]
        while queue:
            x = queue.pop()
            rest = np.flatnonzero(waiting)
            most = np.minimum(common[x], common[rest])
            rest = rest[100 * most >= percent * (size[x] + size[rest] - most)]
            if not len(rest):
                continue
            own = shingle[offsets[x] : offsets[x + 1]]
            shared = np.bincount(postings[ranges(begin[own], frequency[own])], minlength=n)[rest]
            near = rest[100 * shared >= percent * (size[x] + size[rest] - shared)]
            waiting[near] = False
            component += near.tolist()
            queue += near.tolist()
        root[component] = min(component)
    return root


def _links(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Exact links within clusters (doc_id, cluster, blocks): enough of them to connect each component."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    texts = keyed_texts(docs).join(clusters, "doc_id").withColumn("block", block).select("*", other.alias("other"))

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        parts = [shingle_sets(block, size) for _, _, block in blocks(group["text"])]
        sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
        root = spanning_links(np.concatenate([s for s, _ in parts]), np.concatenate([[0], np.cumsum(sizes)]), percent)
        ids = group["doc_id"].to_numpy()
        linked = ids != ids[root]
        return pa.table({"a": ids[linked], "b": ids[root][linked]})

    pair = [F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")]
    return texts.select("doc_id", "text", "cluster", *pair).groupBy("cluster", "one", "two").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document: doc_id, n_shingles, component_id.

    Documents are linked when their sets of ``size``-word shingles have at
    least ``percent`` of their union in common; ``component_id`` is the smallest
    doc_id that links reach. Null texts and texts without words have an empty
    set and stand alone. Rows with the same doc_id count as one document.
    """
    described = materialize(_describe(docs, size))
    same = ["n_shingles", "set_hash", "sketch"]
    sets = materialize(described.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id")))
    buckets = math.ceil(max(sets.count(), 1) * HALVES * HALVES / 1_000_000)
    clusters = connected_components(_likely(sets, buckets))
    members = clusters.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster"))
    members = members.union(clusters.select("root", "root").distinct())
    weight = members.join(sets.select("doc_id", "n_shingles"), "doc_id").groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("blocks"))
    found = connected_components(_links(docs, members.join(weight, "cluster"), size, percent))
    root = sets.select(*same, F.col("doc_id").alias("node")).join(found, "node", "left").select(*same, F.coalesce("root", "node").alias("component"))
    return described.join(root, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the corpus on three-word shingles; the smallest id of each is kept."""
    found = near_duplicates(table(spark, data_dir, "documents"), size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
