"""Web archives: write WARC files with an index, and read selected records by byte range.

Every record is a compressed member of its own, so a reader needs only its
offset and length. Writing returns the index (file, offset, length, URL,
digest); reading sorts the selected entries, joins neighbouring ranges into one
read, and never touches the rest of an archive.

Archives lie in a folder that all executors share. A task that is run again
writes a new file under a new name, and the index lists only files of tasks
that ended well.
"""

from __future__ import annotations

import hashlib
import math
import time
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repayscore.llm.frames import table
from repayscore.session import run_dir

#: Shorter payloads are stored again each time: a reference would save nothing.
LEAST_SHARED_BYTES = 100
#: Ranges closer than this are read at once, up to so many bytes.
GAP_BYTES, READ_BYTES = 64 << 10, 1 << 20
#: Compressed bytes that one task reads.
TASK_BYTES = 16 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "page_id long, url string, payload_digest string, file string, offset long, length long"
READ = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def record(kind: str, page_id: int, url: str | None, refers_to: int | None, digest: str, payload: bytes, date: str) -> bytes:
    """One WARC record, compressed. A revisit holds the response's headers without its payload."""
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(payload)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if kind == "revisit":
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = HTTP if kind == "revisit" else HTTP + payload
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> dict:
    """The fields and payload of one compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    url, refers = fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To")
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else body.partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": _page(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "refers_to": refers and _page(refers),
        "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
        "payload_digest": digest, "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(payload), "payload": payload,
    }


def _page(name: str) -> int:
    return int(name.removeprefix("<urn:page:").removesuffix(">"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder`` and return their index.

    Of pages with equal payloads of 100 bytes or more, the one with the
    smallest id is stored and the others refer to it. Null html is an empty
    payload. Page ids must be unique; the index is stored as ``folder/index``.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    own = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = own.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
    first = shared.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        store.create_dir(f"{base}/archives", recursive=True)
        with store.open_output_stream(f"{base}/archives/{name}", compression=None) as out:
            for batch in batches:
                at, lengths = out.tell(), []
                for page, url, data, digest, ref in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "first")), strict=True):
                    refers = ref.as_py()
                    kind = "response" if refers is None or refers == page.as_py() else "revisit"
                    lengths.append(out.write(record(kind, page.as_py(), url.as_py(), refers, digest.as_py(), data.as_py(), date)))
                offsets = [at]
                for n in lengths[:-1]:
                    offsets.append(offsets[-1] + n)
                columns = [batch["page_id"], batch["url"], batch["digest"], pa.array([name] * len(batch)), pa.array(offsets[: len(batch)], pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.record_batch(columns, names=["page_id", "url", "payload_digest", "file", "offset", "length"])

    own.join(first, "digest", "left").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def coalesced(entries: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Join sorted (offset, length) ranges that lie close together: start, end and the ranges inside."""
    held: list[tuple[int, int]] = []
    for offset, length in entries:
        end = held[-1][0] + held[-1][1] if held else 0
        if held and (offset - end > GAP_BYTES or offset + length - held[0][0] > READ_BYTES):
            yield held[0][0], end, held
            held = []
        held.append((offset, length))
    if held:
        yield held[0][0], held[-1][0] + held[-1][1], held


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` selects; a revisit has the digest and size of its payload, not the bytes.

    A stored payload that does not match its digest fails the job.
    """
    columns = StructType.fromDDL(READ).names
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        for batch in batches:
            by_file: dict[str, list[tuple[int, int]]] = {}
            for name, offset, length in zip(batch["file"].to_pylist(), batch["offset"].to_pylist(), batch["length"].to_pylist(), strict=True):
                by_file.setdefault(name, []).append((offset, length))
            for name, entries in by_file.items():
                with store.open_input_file(f"{base}/archives/{name}") as source:
                    for start, end, inside in coalesced(sorted(entries)):
                        data = source.read_at(end - start, start)
                        rows = [parse(data[o - start : o - start + n]) for o, n in inside]
                        yield pa.RecordBatch.from_pylist([{c: r[c] for c in columns} for r in rows], schema=types)

    span = F.floor(F.col("offset") / READ_BYTES)
    tasks = math.ceil((index.agg(F.sum("length")).first()[0] or 1) / TASK_BYTES) + 7
    return index.select("file", "offset", "length").repartition(tasks, "file", span).sortWithinPartitions("file", "offset").mapInArrow(read, READ)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read all records back, and describe what was read."""
    folder = run_dir(spark, "warc")
    index = write_archives(table(spark, data_dir, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
