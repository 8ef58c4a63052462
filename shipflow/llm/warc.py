"""Web pages as WARC archives: gzipped records written by Spark and read back by byte range.

Each record is a gzip member of its own, so a reader may start at any of them.
Tasks read ranges of bytes, whatever the number and size of the files: a task
looks for the first place in its range where a member decodes to a record, goes
on from record to record, and owns those that begin inside its range.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipflow.llm.staging import BROADCAST_ROWS, stage
from shipflow.session import fresh_dir
from shipflow.sources.tables import read_table

#: First bytes of a gzip member.
MAGIC = b"\x1f\x8b\x08"
#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
#: Bytes of a file that one task reads.
RANGE_BYTES = 64 << 20
#: Payload bytes that a task gathers before it passes rows on.
BATCH_BYTES = 8 << 20
#: Bytes read from a file, and bytes decoded, at a time.
READ, DECODE = 1 << 20, 1 << 14
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("file string, range bigint, offset bigint, after bigint, type string, record_id string, refers_to string, "
          "uri string, payload_bytes bigint, payload_digest string, payload binary")


def _gzipped(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a gzip member: a response, or a revisit of page ``refers_to`` without the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # Characters that no url may have would end the header line or the header.
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return _gzipped(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")


def write_warc(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files, one for each partition.

    Of equal payloads of at least ``revisit_bytes`` bytes the one with the
    largest page_id is stored and the others refer to it; rows that repeat that
    id are stored too, and so are all if none has an id.  A null html is an
    empty payload, and a null url leaves its header out.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "key", F.when(F.octet_length("payload") >= revisit_bytes, F.unhex(F.sha2("payload", 256))))
    repeated = stage(rows.filter("key is not null").groupBy("key")
                     .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
                     .filter("n > 1").select("key", "stored"), "repeated-payloads")
    few = repeated.count() <= BROADCAST_ROWS
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for page in zip(*[batch.column(c) for c in ("page_id", "url", "payload", "refers_to")], strict=True):
                member = record(*[value.as_py() for value in page], date)
                # Members end with a zero unless 16 MB or longer; an empty member then adds one.
                member += b"" if member.endswith(b"\0") else _gzipped(b"")
                held.append(member[:-1])
                size += len(member)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict({"member": pa.array(held, pa.binary())})
                    held, size = [], 0
        yield pa.RecordBatch.from_pydict({"member": pa.array(held, pa.binary())})

    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    (rows.join(F.broadcast(repeated) if few else repeated, "key", "left")
     .select("page_id", "url", "payload", refers_to.alias("refers_to"))
     .mapInArrow(members, "member binary")
     # Lines that end with the members' last byte make plain concatenated members.
     .select(F.col("member").cast("string")).write.option("lineSep", "\0").option("compression", "none").text(path))


class _Bytes:
    """Bytes of a file by position, read a piece at a time."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(quote(path, safe="/:@"))
        self.file = store.open_input_file(name)
        self.first, self.held = 0, b""

    def hold(self, place: int, need: int = 1) -> int:
        """Have ``need`` bytes from ``place`` on in ``held``, if the file has them; returns where they begin."""
        if place < self.first or place + need > self.first + len(self.held):
            self.first, self.held = place, self.file.read_at(READ, place)
        return place - self.first

    def next_magic(self, place: int, end: int) -> int:
        """The first place before ``end`` that could begin a gzip member, or ``end``."""
        while place < end:
            start = self.hold(place, len(MAGIC))
            found = self.held.find(MAGIC, start)
            if found >= 0:
                return min(end, self.first + found)
            if len(self.held) - start < len(MAGIC):
                return end
            place = self.first + len(self.held) - len(MAGIC) + 1
        return end

    def member(self, place: int, only_records: bool) -> tuple[bytes, int] | None:
        """A decoded gzip member and the place after it; None if there is none, or no record though one is asked for."""
        unpack, parts = zlib.decompressobj(31), []
        try:
            while not unpack.eof:
                start = self.hold(place)
                piece = self.held[start:start + DECODE]
                if not piece:
                    return None
                parts.append(unpack.decompress(piece))
                place += len(piece) - len(unpack.unused_data)
                if only_records and parts[0] and not parts[0].startswith(b"WARC/"[:len(parts[0])]):
                    return None
        except zlib.error:
            return None
        return b"".join(parts), place


def _members(path: str, start: int, end: int) -> Iterator[tuple[int, int, bytes]]:
    """(offset, after, text) of the records that begin from ``start`` to before ``end``."""
    data, place, found = _Bytes(path), start, start == 0
    while place < end:
        if not found:
            place = data.next_magic(place, end)
            if place == end:
                return
        member = data.member(place, only_records=not found)
        if member is None:
            if found:
                raise ValueError(f"{path} is damaged at byte {place}")
            place += 1  # chance bytes within a record of the range before
            continue
        text, after = member
        if text.startswith(b"WARC/"):
            yield place, after, text
        place, found = after, True


def _fields(head: bytes) -> dict[str, str]:
    pairs = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parsed(text: bytes, keep_payload: bool) -> tuple:
    """Type, ids, address and payload of a record."""
    head, _, rest = text.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields.get("content-length", len(rest)))]
    kind, http, payload = fields.get("warc-type"), {}, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(head)
    if kind == "revisit":  # the payload is elsewhere, its length and digest are here
        size = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
        name, _, digest = fields.get("warc-payload-digest", "").partition(":")
        digest = base64.b32decode(digest).hex() if name == "sha1" and len(digest) == 32 else digest or None
        payload = None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return (kind, fields.get("warc-record-id"), fields.get("warc-refers-to"), fields.get("warc-target-uri"),
            size, digest, payload if keep_payload else None)


def read_warc(spark: SparkSession, path: str, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of all gzipped WARC files at ``path``, with their place in the file.

    ``payload`` is what follows the HTTP header, or the whole block of a record
    without one; it is null for revisits and without ``payloads``.  Its length
    and SHA-1 (lower-case hex) are computed, or taken from the record where it
    is a revisit.  Damaged files are an error.  A record that lies within the
    uncompressed payload of another may appear as one of its own where a range
    begins there: see ``without_nested``.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes).cast("bigint")))
    ranges = files.select("path", "length", starts.alias("start")).select(
        "path", "start", F.least("length", F.col("start") + range_bytes).alias("end"))
    schema = pa.schema([(n, pa.string()) if t == "string" else (n, pa.binary()) if t == "binary" else (n, pa.int64())
                        for n, t in (c.split() for c in RECORD.split(", "))])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for part in batch.to_pylist():
                for offset, after, text in _members(part["path"], part["start"], part["end"]):
                    rows.append((part["path"], part["start"], offset, after, *_parsed(text, payloads)))
                    held += len(rows[-1][-1] or b"") + 500
                    if held >= BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, held = [], 0
        if rows:
            yield _batch(rows, schema)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(records, RECORD)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)


def without_nested(records: DataFrame) -> DataFrame:
    """Written ``records`` of ``read_warc`` but those that begin within a record of an earlier range."""
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    reached = records.groupBy("file", "range").agg(F.max("after").alias("after")).select(
        "file", "range", F.max("after").over(earlier).alias("reached"))
    return records.join(reached, ["file", "range"]).filter("reached is null or offset >= reached").drop("reached")


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as WARC files in the shared folder and return what the files hold of each page.

    (page_id, payload_bytes, payload_digest, record_type, refers_to), one row for each row of ``pages``.
    """
    path = fresh_dir(pages.sparkSession, "warc")
    write_warc(pages, path)
    found = without_nested(stage(read_warc(pages.sparkSession, path, payloads=False), "warc-records"))
    page = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("bigint")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Length, digest and kind of every crawled page's record, after writing and reading the archives."""
    return archived(read_table(spark, root, "pages"))
