"""Web archives: writing WARC files, making them seekable, and reading single records.

A WARC file that was compressed as one gzip stream can only be read from its
start. The normaliser inflates such a file once, writes every record as a gzip
member of its own, and notes where each begins in an index beside the file.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tasks import column
from strata.operators.joins import lookup_left
from strata.session import scratch_path, ship_library, work_root

CHUNK = 1 << 20
#: Archive bytes that one task reads back.
READ_BYTES = 16 << 20
GZIP = 31  # zlib's window setting for gzip headers and trailers

INDEX = "archive string, offset long, length long, record_id string"
RECORD = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def _record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> list[bytes]:
    """One WARC record in parts: an HTTP response, or a revisit that keeps only its header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = payload if refers_to is None else b""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:x-page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else f'urn:x-page:{page_id}'}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:x-page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(body)}"]
    return ["\r\n".join(lines).encode() + b"\r\n\r\n", http, body, b"\r\n\r\n"]


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Write one WARC record per page, each task's records as one gzip stream, and return the files (``archive``).

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, those
    with the largest id are stored, and the others refer to it. A null payload
    is empty. Files have new names at every attempt, and only those of finished
    tasks are listed, so a repeated task does no harm. ``folder`` has to be
    reachable by all tasks. An empty table gives no records.
    """
    spark = pages.sparkSession
    work_root(spark)
    ship_library(spark)
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(column(html_column).cast("string"), F.lit(""))
    # Only ids and digests decide what is stored. The pages of a payload with very many copies are spread over all tasks.
    rows = pages.select(column(id_column).alias("id"), column(url_column).cast("string").alias("url"),
                        html.cast("binary").alias("payload"), F.sha1(html.cast("binary")).alias("digest"))
    shared = rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest") \
        .agg(F.max("id").alias("stored"), F.count("*").alias("n")).filter("n > 1").select(F.col("digest").alias("shared"), "stored")
    records = lookup_left(rows, shared, "digest", "shared").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload", "digest",
        F.when(~F.col("id").eqNullSafe(F.col("stored")), F.col("stored")).cast("string").alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name = None, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        pack = zlib.compressobj(3, zlib.DEFLATED, GZIP)
        for batch in batches:
            for i in range(batch.num_rows):
                out = out or _open_output(name)
                for part in _record(*(batch.column(c)[i].as_py() for c in ("id", "url", "payload", "digest", "refers_to")),
                                    date):
                    out.write(pack.compress(part))
        if out:
            out.write(pack.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return records.mapInArrow(run, "archive string").checkpoint()


def _open_output(path: str):
    system, inner = FileSystem.from_uri(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner, compression=None)


class Inflated:
    """The plain bytes of a gzip file with one or more members, read from start to end in bounded memory."""

    def __init__(self, source) -> None:
        self.source, self.held, self.unpack = source, bytearray(), zlib.decompressobj(GZIP)

    def _more(self) -> bool:
        data = self.unpack.unconsumed_tail
        if self.unpack.eof:
            data = self.unpack.unused_data.lstrip(b"\0")
            self.unpack = zlib.decompressobj(GZIP)
        data = data or self.source.read(CHUNK)
        self.held += self.unpack.decompress(data, CHUNK) if data else b""
        return bool(data)

    def header(self) -> bytes:
        """Everything up to the next empty line, or nothing at the end of the file."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self._more():
                if self.held.strip():
                    raise ValueError("the archive ends within a record's header")
                return b""
        out = bytes(self.held[:end + 4])
        del self.held[:end + 4]
        return out

    def take(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes in parts."""
        while n:
            if not self.held and not self._more() and not self.held:
                raise ValueError("the archive ends within a record")
            part = bytes(self.held[:n])
            del self.held[:n]
            n -= len(part)
            if part:
                yield part


def fields(header: bytes) -> dict[str, str]:
    """Header lines by their lower-case names."""
    pairs = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs if k}


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record, and return their index.

    Each file of the column ``archive`` is inflated once, by one task, in
    bounded memory. The new file and its index (``.idx``: offset, length and
    record id, with tabs) go to ``folder``. Returns one row per record:
    ``archive``, ``offset``, ``length``, ``record_id``.
    """
    work_root(archives.sparkSession)
    ship_library(archives.sparkSession)

    def rewrite(path: str) -> dict[str, list]:
        system, inner = FileSystem.from_uri(path)
        name, at, rows = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
        with system.open_input_stream(inner, compression=None) as source, _open_output(name) as out:
            plain = Inflated(source)
            while header := plain.header():
                found, pack, begin = fields(header), zlib.compressobj(3, zlib.DEFLATED, GZIP), at
                at += out.write(pack.compress(header))
                for part in plain.take(int(found["content-length"]) + 4):
                    at += out.write(pack.compress(part))
                at += out.write(pack.flush())
                rows.append((begin, at - begin, found["warc-record-id"].strip("<>")))
        with _open_output(f"{name}.idx") as out:
            out.write("".join(f"{a}\t{b}\t{c}\n" for a, b, c in rows).encode())
        offsets, lengths, ids = zip(*rows, strict=True) if rows else ((), (), ())
        return {"archive": [name] * len(rows), "offset": offsets, "length": lengths, "record_id": ids}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string())])
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                yield pa.RecordBatch.from_pydict(rewrite(path), schema)

    return archives.mapInArrow(run, INDEX).checkpoint()


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of an index, each by its place in the archive, in as many tasks as the archives are large.

    Returns ``record_id``, ``record_type``, ``refers_to`` and the length and
    SHA-1 of the payload. A revisit has those of the payload that it refers to.
    """
    ship_library(index.sparkSession)

    def parse(data: bytes) -> tuple:
        header, _, block = zlib.decompress(data, GZIP).partition(b"\r\n\r\n")
        found = fields(header)
        http, _, rest = block.partition(b"\r\n\r\n")
        payload = rest[:-4]
        stated = base64.b32decode(found["warc-payload-digest"].removeprefix("sha1:")).hex()
        if found["warc-type"] == "response" and hashlib.sha1(payload).hexdigest() != stated:
            raise ValueError(f"{found['warc-record-id']}: the payload does not have its stated digest")
        refers_to = found.get("warc-refers-to")
        return (found["warc-record-id"].strip("<>"), found["warc-type"], refers_to and refers_to.strip("<>"),
                int(fields(http)["content-length"]), stated)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD.split(", ")]
        schema = pa.schema(zip(names, [pa.string()] * 3 + [pa.int64(), pa.string()], strict=True))
        source, opened = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if path != opened:
                    system, inner = FileSystem.from_uri(path)
                    source, opened = system.open_input_file(inner), path
                source.seek(offset)
                rows.append(parse(source.read(length)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)]
                                             if rows else [pa.array([], t) for t in schema.types], schema=schema)

    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES
    return index.repartition(tasks, F.col("archive"), F.floor(F.col("offset") / READ_BYTES)).sortWithinPartitions("archive", "offset") \
        .mapInArrow(run, RECORD)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages under the shared work folder, normalise the archives and read every record back."""
    folder = scratch_path(spark, "archives")
    pages = spark.read.parquet(f"{root}/pages.parquet")
    found = read_records(normalise_archives(write_archives(pages, f"{folder}/streams"), f"{folder}/members"))
    page = {c: F.nullif(F.regexp_replace(c, "^urn:x-page:", ""), F.lit("")).cast(pages.schema["page_id"].dataType)
            for c in ("record_id", "refers_to")}
    return found.select(page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page["refers_to"].alias("refers_to"))
