"""WARC archives: a distributed writer with revisit records, and a reader that salvages damaged files.

Each record is a gzip member of its own. The reader checks every member: it must
decompress, start with a version line, have the stated length and match its digest.
After a failure it searches for the next place where a valid record starts, goes on
from there, and logs the bytes in between as quarantined. The same search lets
several tasks share one large compressed file. Files are read in small pieces, never whole.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.jobs import on_workers, scratch_folder, stored

MAGIC, VERSION = b"\x1f\x8b\x08", b"WARC/1."
STEP = 1 << 16
RECORDS = ("path string, position long, record_id string, record_type string, uri string, refers_to string, "
           "payload binary, payload_bytes long, payload_digest string, problem string, gap_bytes long")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(kind: str, record_id: str, uri: str, date: str, payload: bytes, digest: str, refers_to: str | None = None) -> bytes:
    """One WARC record as a gzip member. A revisit holds the HTTP head only, whose length is that of the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if kind == "response":
        block += payload
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Target-URI: {uri}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}"]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(4, wbits=31)
    text = "WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n"
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 1000) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) under ``folder``; returns the files (path, size).

    Of records with equal payloads of at least ``least_bytes`` bytes, the largest page_id is stored in full
    and the others refer to it. Null html counts as empty; rows without an id, and repeated rows of that
    largest id, are stored in full. ``folder`` is a path or URI that all workers can write to. Only files in
    the returned table belong to the archive: a task that was run twice may leave another one.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    largest = (rows.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull())
               .groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
               .where("copies > 1").drop("copies"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        path, size = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        system.create_dir(base)
        with system.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page, url, html, digest, kept in zip(*batch.columns):
                    page, kept = page.as_py(), kept.as_py()
                    revisit = kept is not None and page is not None and page != kept
                    uri = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url.as_py() or "urn:none")
                    data = record("revisit" if revisit else "response", f"urn:page:{'' if page is None else page}", uri, date,
                                  html.cast(pa.binary()).as_py(), digest.as_py(), f"urn:page:{kept}" if revisit else None)
                    size += out.write(data) or len(data)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size], pa.int64())], ["path", "size"])

    marked = rows.join(largest, "digest", "left").select("page_id", "url", "html", "digest", "kept")
    return stored(on_workers(marked, write, "path string, size long").where("size > 0"), "archive-files")


@dataclass
class _File:
    """Random access to a file by small reads."""

    source: pa.NativeFile
    size: int

    def at(self, position: int, count: int = STEP) -> bytes:
        self.source.seek(position)
        return self.source.read(max(0, min(count, self.size - position)))

    def find(self, wanted: bytes, position: int) -> int:
        while position < self.size:
            data = self.at(position, STEP + len(wanted))
            if (found := data.find(wanted)) >= 0:
                return position + found
            position += STEP
        return self.size


def _parsed(text: bytes) -> tuple[dict, bytes, int]:
    """Headers, block and total length of the record that ``text`` starts with; ValueError if it isn't valid."""
    head, mark, rest = text.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not mark or not lines[0].startswith(VERSION.decode()):
        raise ValueError("no version line")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no length")
    length = int(fields["content-length"])
    if rest[length:length + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block, digest = rest[:length], fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and len(digest) == 45 and hashlib.sha1(block).hexdigest() != digest[5:].lower():
        raise ValueError("wrong digest")
    return fields, block, len(head) + 4 + length + 4


def _record_at(file: _File, position: int) -> tuple[dict, bytes, int]:
    """The valid record at ``position`` and where the next one starts."""
    if file.at(position, 3) != MAGIC:
        text = file.at(position)
        head = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", text.partition(b"\r\n\r\n")[0])
        if text.startswith(VERSION) and head:
            text = file.at(position, text.find(b"\r\n\r\n") + 8 + int(head[1]))
        fields, block, length = _parsed(text)
        return fields, block, position + length
    unpacker, out, here = zlib.decompressobj(31), [], position
    while not unpacker.eof:
        data = file.at(here)
        if not data:
            raise ValueError("cut short")
        out.append(unpacker.decompress(data))
        if len(out) == 1 and not out[0].startswith(VERSION[:len(out[0])]):
            raise ValueError("no version line")
        here += len(data)
    fields, block, length = _parsed(text := b"".join(out))
    if length != len(text):
        raise ValueError("more than one record in a member")
    return fields, block, here - len(unpacker.unused_data)


def salvage(file: _File, begin: int, end: int) -> Iterator[tuple[int, dict | None, bytes | int, str | None]]:
    """Records that start in [begin, end), and gaps as (position, None, bytes, problem).

    A range that starts inside a file first searches for a record, which is no gap: the range before logs it.
    So a range that has found a record also checks the one that follows its end, and logs the gap if it is damaged.
    """
    position, problem, gap = begin, None, begin
    searching = begin > 0
    while position < file.size and (position < end or not searching):
        try:
            fields, block, following = _record_at(file, position)
        except (ValueError, zlib.error) as error:
            if not searching and problem is None:
                problem, gap = str(error), position
            position = min(file.find(MAGIC, position + 1), file.find(VERSION, position + 1))
            continue
        if problem:
            yield gap, None, position - gap, problem
        if position >= end:
            return
        searching, problem = False, None
        yield position, fields, block, None
        position = following
    if problem:
        yield gap, None, file.size - gap, problem


#: Tasks that read archives; with more parts than that, each reads several.
MOST_TASKS = 50_000


def read_archives(files: DataFrame, split_bytes: int = 64 << 20) -> DataFrame:
    """Every record of ``files`` (path, size), and a row with ``problem`` and ``gap_bytes`` for each damaged stretch.

    The payload is the block without its HTTP head; of a revisit it is null, and payload_bytes and
    payload_digest are those of the full payload. Compressed files are read by several tasks.
    """
    parts = files.select("path", F.explode(F.expr(
        f"if(path like '%.gz', sequence(0L, greatest(size - 1, 0L), {split_bytes}L), array(0L))")).alias("begin"),
        F.when(F.col("path").endswith(".gz"), F.lit(split_bytes)).otherwise(F.col("size")).alias("count"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        types = [pa.binary() if f.endswith("binary") else pa.int64() if f.endswith("long") else pa.string() for f in RECORDS.split(", ")]

        def rows_of(path: str, begin: int, count: int) -> Iterator[tuple]:
            system, inner = fs.FileSystem.from_uri(path)
            with system.open_input_file(inner) as source:
                for position, fields, block, problem in salvage(_File(source, source.size()), begin, begin + count):
                    if fields is None:
                        yield path, position, *[None] * 7, problem, block
                        continue
                    head, mark, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    if kind == "revisit":
                        stated = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
                        payload, size = None, int(stated[1]) if stated else None
                    else:
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    yield (path, position, fields.get("warc-record-id", "").strip("<>"), kind, fields.get("warc-target-uri"),
                           fields.get("warc-refers-to", "").strip("<>") or None, payload, size, digest, None, None)

        rows, held = [], 0
        for batch in batches:
            for part in batch.to_pylist():
                for row in rows_of(part["path"], part["begin"], part["count"]):
                    rows.append(row)
                    held += len(row[6] or b"") + 200
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    # the number is given, since so few small rows would else be merged into one task
    tasks = min(max(parts.count(), 1), MOST_TASKS)
    return on_workers(parts.repartition(tasks), read, RECORDS)


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``pages`` under the shared checkpoint folder and return what reading the archives gives for each page."""
    found = read_archives(write_archives(pages, scratch_folder(spark, "warc")))
    page = "try_cast(substring({}, 10) as bigint)"
    return found.where("problem is null").select(
        F.expr(page.format("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr(page.format("refers_to")).alias("refers_to"))
