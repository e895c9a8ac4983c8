"""Web archives: write pages as WARC files and make monolithic gzip files seekable.

A WARC file that was compressed as one gzip stream can only be read from its
start.  The normaliser inflates such a file once, writes every record as a
gzip member of its own and puts an index of offsets next to the new file, so
that a reader can fetch single records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.staging import stage

CHUNK = 1 << 18
GZIP = 31  # zlib's code for gzip headers and trailers
INDEX_SCHEMA = "file string, offset long, length long, record_id string"


def _open(path: str, mode: str):
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_output_stream(inner, compression=None) if mode == "w" else system.open_input_file(inner)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC files state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


PAGE = "urn:page:"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{uuid.uuid4().urn if page_id is None else f'{PAGE}{page_id}'}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~-._')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{PAGE}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write one record per page into WARC files, each a single gzip stream; returns ``file, records``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id is a response and the others revisit it; rows that share the
    largest id are all responses.  A page without an id is always a response,
    and its record gets a random id.  A null payload is empty.  Only files named in the result belong to it; a task that ran twice
    may leave another one.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    repeats = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
               .agg(F.max("id").alias("last"), F.count("*").alias("n")).where("n > 1").select("digest", "last"))
    refers = F.when((F.col("id") < F.col("last")) & (F.octet_length("payload") >= least_bytes), F.col("last"))
    rows = rows.join(stage(repeats, "repeated-payloads"), "digest", "left").select(
        "id", "url", "payload", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        out, packer = None, zlib.compressobj(6, zlib.DEFLATED, GZIP)
        for batch in batches:
            out = out or _open(path, "w")
            for row in zip(*batch.columns):
                page_id, url, text, refers_to = (v.as_py() for v in row)
                out.write(packer.compress(record(page_id, url, text.encode(), refers_to, date)))
                count += 1
        if out:
            out.write(packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "records": pa.array([count], pa.int64())})

    return stage(rows.mapInArrow(write, "file string, records long"), "archives")


def split_members(source, target, name: str) -> Iterator[tuple[str, int, int, str]]:
    """Copy a gzip WARC stream to ``target`` with one member per record; yields the index rows.

    Content is passed on in pieces, so a record of any size fits in memory.
    The source may be one gzip stream or several in a row.
    """
    inflater, held, ended = zlib.decompressobj(GZIP), bytearray(), False

    def more() -> bool:
        nonlocal inflater, ended
        while not ended:
            data = inflater.unconsumed_tail or inflater.unused_data
            if inflater.eof:
                data = data or source.read(CHUNK)
                if not data:
                    ended = True
                    return False
                inflater = zlib.decompressobj(GZIP)
            data = data or source.read(CHUNK)
            if not data:
                raise EOFError(f"{name} ends inside a gzip stream")
            got = inflater.decompress(data, CHUNK)
            if got:
                held.extend(got)
                return True
        return False

    offset = 0
    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                if held.strip():
                    raise EOFError(f"{name} ends inside a record header")
                return
        header = bytes(held[:end + 4])
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:] if ": " in line)
        left = len(header) + int(fields["Content-Length"]) + 4
        packer, length = zlib.compressobj(6, zlib.DEFLATED, GZIP), 0
        while left:
            if not held and not more():
                raise EOFError(f"{name} ends inside a record")
            piece = bytes(held[:left])
            del held[:left]
            left -= len(piece)
            length += target.write(packer.compress(piece))
        length += target.write(packer.flush())
        yield name, offset, length, fields["WARC-Record-ID"]
        offset += length


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite the WARC files named in ``file`` to ``folder``; returns ``file, offset, length, record_id``.

    Every new file has a sidecar ``.index`` with the same rows as JSON lines.
    Each file is one task's work, as a gzip stream cannot be entered midway.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                with _open(path, "r") as source, _open(name, "w") as target, _open(f"{name}.index", "w") as index:
                    rows = []
                    for row in split_members(source, target, name):
                        index.write(json.dumps(dict(zip(("offset", "length", "record_id"), row[1:]))).encode() + b"\n")
                        rows.append(row)
                        if len(rows) == 10_000:
                            yield _index_batch(rows)
                            rows = []
                    yield _index_batch(rows)

    count = max(files.count(), 1)
    return stage(files.select("file").repartition(count).mapInArrow(rewrite, INDEX_SCHEMA), "archive-index")


def _index_batch(rows: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
    file, offset, length, record_id = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(file, pa.string()), pa.array(offset, pa.int64()), pa.array(length, pa.int64()),
         pa.array(record_id, pa.string())], ["file", "offset", "length", "record_id"])


def read_records(index: DataFrame) -> DataFrame:
    """Fetch every record of an index by its offset.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    payload``; the payload of a revisit is null, and so is the id of a page
    that was written without one.  A response whose payload does
    not have the stated digest is an error.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                rows = []
                for file, offset, length in zip(*(c.to_pylist() for c in whole.slice(at, 500).columns[:3])):
                    if file != name:
                        name, source = file, _open(file, "r")
                    source.seek(offset)
                    rows.append(_parse(zlib.decompress(source.read(length), GZIP)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    return index.mapInArrow(fetch, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                   "refers_to long, payload binary")


def _parse(data: bytes) -> tuple:
    head, http, rest = data.split(b"\r\n\r\n", 2)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    payload = rest[:size] if response else None
    if response and payload_digest(payload) != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not have its digest")
    number = [int(urn.removeprefix(f"<{PAGE}").rstrip(">")) if urn.startswith(f"<{PAGE}") else None
              for urn in (fields.get(k, "") for k in ("WARC-Record-ID", "WARC-Refers-To"))]
    return number[0], size, digest, fields["WARC-Type"], number[1], payload
