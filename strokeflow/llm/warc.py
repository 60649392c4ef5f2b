"""Web archives: writing pages as WARC, and making any whole-file gzip archive seekable.

``write`` stores one record per page. Pages with equal payloads are stored once:
the page with the greatest id is the response, the others are revisits of it.
Spark's text writer gives one gzip stream per file, which can only be read from
its start. ``normalise`` inflates each such stream once, rewrites every record as
a gzip member of its own and returns where each member lies, so that ``read``
(and any other reader) can fetch single records and split files between tasks.

Files are streamed in pieces of a megabyte, so neither long files nor long
records need memory. A task that runs again writes a new file; the index names
only the files of tasks that ended. Null pages count as empty; ids have to be
unique, since they name the records.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strokeflow.session import fresh_folder, materialized

CRLF, PIECE = "\r\n", 1 << 20
DATE = "1970-01-01T00:00:00Z"
INDEX = "file string, start long, length long"
RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def digest(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base32: every five hexadecimal digits are four of base 32."""
    hexa = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexa, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _records(pages: DataFrame, least_bytes: int) -> DataFrame:
    """The text of each page's record. Only ids and digests are compared; a page is moved once, by its id."""
    body = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    sums = materialized(body.select("page_id", digest(F.col("html").cast("binary")).alias("sum"), F.octet_length("html").alias("size")), "page-digests")
    long = sums.where(F.col("size") >= least_bytes)
    shared = long.groupBy("sum").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = long.join(shared, "sum").where("page_id < first").select("page_id", "first")
    sums = sums.select("page_id", "sum").join(revisits, "page_id", "left")
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.octet_length("html").cast("string"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": name("page_id"),
        "WARC-Date": F.lit(DATE),
        "WARC-Target-URI": F.regexp_replace("url", r"\s", "+"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("sum")),
        "WARC-Refers-To": name("first"),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    lines = [F.coalesce(F.concat(F.lit(f"{k}: "), v, F.lit(CRLF)), F.lit("")) for k, v in fields.items()]
    return body.join(sums, "page_id").withColumn("block", block).select(F.concat(F.lit(f"WARC/1.1{CRLF}"), *lines, F.lit(CRLF), F.col("block")).alias("value"))


def write(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Writes ``pages`` (page_id, url, html) to gzip streams in the new ``folder``; payloads below ``least_bytes`` are never shared."""
    _records(pages, least_bytes).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(folder)


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


class _Inflated:
    """The bytes of a gzip file of one or many members, read forwards."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, self.gzip, self.ready = stream, zlib.decompressobj(31), b""

    def more(self) -> bool:
        raw = self.gzip.unused_data if self.gzip.eof else self.gzip.unconsumed_tail
        raw = raw or self.stream.read(PIECE // 4)
        if not raw:
            return False
        if self.gzip.eof:
            self.gzip = zlib.decompressobj(31)
        self.ready += self.gzip.decompress(raw, PIECE)
        return True

    def head(self) -> bytes:
        """Up to the next empty line, with it; empty at the end."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                if self.ready.strip():
                    raise ValueError("the archive ends inside a record")
                return b""
        out, self.ready = self.ready[: end + 4], self.ready[end + 4 :]
        return out

    def pieces(self, n: int) -> Iterator[bytes]:
        while n:
            if not self.ready and not self.more():
                raise ValueError("the archive ends inside a record")
            out, self.ready = self.ready[:n], self.ready[n:]
            n -= len(out)
            yield out


def _field(head: bytes, name: bytes) -> str | None:
    found = re.search(rb"(?im)^" + name + rb":[ \t]*(.*?)\r?$", head)
    return found[1].decode() if found else None


def _rewritten(source: str, target: str) -> Iterator[tuple[str, int, int]]:
    """Copies the records of ``source`` to members of a new file in ``target``; where each lies."""
    fs, folder = _open(target)
    fs.create_dir(folder, recursive=True)
    name = f"{uuid.uuid4().hex}.warc.gz"
    from_fs, path = _open(source)
    with from_fs.open_input_stream(path, compression=None) as stream, fs.open_output_stream(f"{folder}/{name}", compression=None) as out:
        archive = _Inflated(stream)
        while head := archive.head():
            start, member = out.tell(), zlib.compressobj(6, zlib.DEFLATED, 31)
            out.write(member.compress(head))
            for piece in archive.pieces(int(_field(head, b"Content-Length")) + 4):
                out.write(member.compress(piece))
            out.write(member.flush())
            yield f"{target}/{name}", start, out.tell() - start


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrites the archives in ``source`` into ``target`` with a member per record, and their index beside them.

    The index (file, start and length of each member) is stored in ``target/index`` and returned.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("length", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for row in _rewritten(path, f"{target}/archive"):
                    rows.append(row)
                    if len(rows) == 50_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema=schema)

    files.mapInArrow(run, INDEX).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX).parquet(f"{target}/index")


def _page(name: str | None) -> int | None:
    return int(name.removeprefix("<urn:page:").rstrip(">")) if name else None


def read(index: DataFrame) -> DataFrame:
    """The page of every record that ``index`` names. A revisit has no payload, only its length and digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            rows, size = [], 0
            for path, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if path != opened:
                    fs, local = _open(path)
                    opened, file = path, fs.open_input_file(local)
                file.seek(start)
                head, _, block = zlib.decompress(file.read(length), 31).partition(b"\r\n\r\n")
                http, _, payload = block[:-4].partition(b"\r\n\r\n")
                kind = _field(head, b"WARC-Type")
                rows.append((
                    _page(_field(head, b"WARC-Record-ID")), kind, _page(_field(head, b"WARC-Refers-To")), int(_field(http, b"Content-Length")),
                    _field(head, b"WARC-Payload-Digest").removeprefix("sha1:"), None if kind == "revisit" else payload,
                ))
                size += len(payload)
                if size > 8 * PIECE:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)

    return index.select("file", "start", "length").mapInArrow(run, RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages after a trip through an archive: written, made seekable and read back.

    Length and digest of a response are taken from its payload, those of a revisit from its headers.
    """
    folder = fresh_folder(spark, "warc")
    write(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"), f"{folder}/streams")
    pages = read(normalise(spark, f"{folder}/streams", f"{folder}/members"))
    return pages.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(digest(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to",
    )
