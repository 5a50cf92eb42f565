"""Web archives (WARC 1.1): writing pages and reading archives in byte ranges.

Every record is a gzip member of its own, so an archive can be read from any
place: a task scans its range for the gzip magic, accepts a candidate only if
the member decodes to a WARC header, and owns the records that start inside
its range, reading past its end to finish the last one.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.operators.joins import join_dimension
from tidewater.session import workspace
from tidewater.sources.tables import read_table

#: Bytes of an archive that one task reads, and bytes read from storage at a time.
RANGE_BYTES, CHUNK_BYTES = 32 * 1024 * 1024, 1 << 20
#: Compression level of records; higher ones cost more time than they save space.
LEVEL = 3
MAGIC = b"\x1f\x8b\x08"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes bigint, payload binary")


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file; s3a is Hadoop's name for s3."""
    return fs.FileSystem.from_uri("s3://" + uri[6:] if uri.startswith("s3a://") else uri)


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, the usual form of a payload digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str, url: str | None, payload: bytes, first: str, date: str) -> bytes:
    """One compressed record: a response, or a revisit without payload when ``first`` is another page."""
    revisit = first != page
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = (url or f"urn:page:{page}").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head[-2:-2] = [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{first}>"]
    pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _write(folder: str, date: str):
    def write(batches):
        out, path = None, None
        for batch in batches:
            for page, url, html, first in zip(*(batch.column(c).to_pylist() for c in ("page", "url", "html", "first"))):
                if out is None:
                    storage, root = _storage(folder)
                    path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                    out = storage.open_output_stream(path, compression=None)
                out.write(record(page, url, (html or "").encode(), first or page, date))
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path.rpartition("/")[2]], "size": pa.array([size], pa.int64())})
    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write a record for each page into archives below ``folder``; returns ``file`` and ``size``.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with
    the smallest id is a response and the others revisit it.  A null payload
    is empty; a null URL is named after the page.  Rows that share an id and
    payload are all responses when that id is the smallest.

    A task writes a file of its own and reports it when it is complete, so
    what a lost or repeated task leaves behind is not part of the result.
    """
    storage, root = _storage(folder)
    storage.create_dir(root, recursive=True)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"))
    firsts = stored(rows.where(F.octet_length("html") >= min_bytes).groupBy("digest")
                    .agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "first-pages")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    ready = join_dimension(rows, firsts, ["digest"], "left").select(
        text("page").alias("page"), "url", "html", text("first").alias("first"))
    return stored(ready.mapInArrow(_write(folder, date), "file string, size bigint"), "archives")


class _Reader:
    """Members of an archive that start inside a byte range."""

    def __init__(self, file, start: int, end: int):
        self.file, self.start, self.end = file, start, end

    def _member(self, at: int, probe: bool) -> tuple[bytes, int] | None:
        """The member at ``at`` and where it ends, or None if it is no WARC record."""
        self.file.seek(at)
        unpack, out = zlib.decompressobj(31), []
        size = 4096 if probe else CHUNK_BYTES
        while not unpack.eof:
            chunk = self.file.read(size)
            try:
                out.append(unpack.decompress(chunk))
            except zlib.error:
                return None
            if not chunk or not (b"".join(out[:2]) + b"WARC/1.").startswith(b"WARC/1."):
                return None
            size = CHUNK_BYTES
        return b"".join(out), self.file.tell() - len(unpack.unused_data)

    def members(self):
        at, aligned = self.start, False
        while at < self.end:
            if not aligned:
                self.file.seek(at)
                window = self.file.read(min(CHUNK_BYTES, self.end - at) + len(MAGIC) - 1)
                found = window.find(MAGIC)
                if found < 0:
                    at += max(1, len(window) - len(MAGIC) + 1)
                    continue
                at += found
            member = self._member(at, not aligned)
            aligned = member is not None
            if aligned:
                yield member[0]
                at = member[1]
            else:
                at += 1


def parse_record(data: bytes, payloads: bool) -> tuple:
    """Fields of a decoded record in the order of the record schema."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])}
    block = rest[:int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    size, digest = len(payload), digest_of(payload)
    if fields.get("warc-type") == "revisit":
        lengths = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size = int(lengths[0]) if lengths else None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        payload = None
    return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
            fields.get("warc-refers-to"), digest, size, payload if payloads else None)


def _read(folder: str, payloads: bool):
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def read(batches):
        storage, root = _storage(folder)
        for ranges in batches:
            for part in ranges.to_pylist():
                rows, held = [], 0
                with storage.open_input_file(f"{root}/{part['file']}") as file:
                    for member in _Reader(file, part["start"], min(part["start"] + part["step"], part["size"])).members():
                        rows.append(parse_record(member, payloads))
                        held += len(rows[-1][-1] or b"") + 500
                        if held > 8_000_000:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)
    return read


def read_archives(files: DataFrame, folder: str, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of the archives ``files`` (``file``, ``size``) below ``folder``.

    A response's digest and size are taken from its payload, a revisit's from
    its headers; a revisit has no payload.  Bytes between archives' records
    that are no WARC record are skipped.
    """
    ranges = files.where("size > 0").select("file", "size", F.lit(range_bytes).cast("bigint").alias("step"), F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(range_bytes).cast("bigint"))).alias("start"))
    parallel = max(1, min(ranges.count(), files.sparkSession.sparkContext.defaultParallelism * 4))
    return ranges.repartition(parallel).mapInArrow(_read(folder, payloads), RECORD_SCHEMA)


def page_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list each page's record."""
    target = workspace(spark, "warc")
    files = write_archives(read_table(spark, folder, "pages"), target)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    return read_archives(files, target, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
