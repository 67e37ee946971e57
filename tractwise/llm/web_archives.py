"""Web archives (WARC 1.1) written and read in chunks of bounded size.

A record is never built as a whole. Writing turns each page into rows of
(record, chunk number): a head, then the payload in slices, which HTTP's chunked
transfer coding frames. Spark's text writer puts the line end behind each row that the
format wants there. Reading parses the archives as streams and returns the same
table of chunks, each with the size and the SHA-1 digest of the payload so far, so
the last chunk of a record proves the whole payload.

Both sides use Spark's own file access, so archives may lie in any store it reaches.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.session import ensure_checkpoint_dir

CRLF = "\r\n"
CHUNK = 1 << 18
#: Record identifiers are this name and the page's key.
NAME = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = pa.schema(
    [
        *((n, pa.string()) for n in ("key", "record_type", "refers_to", "url", "declared_digest")),
        ("chunk", pa.int64()),
        ("data", pa.binary()),
        ("size_so_far", pa.int64()),
        ("digest_so_far", pa.string()),
        ("last", pa.bool_()),
    ]
)
CHUNKS_DDL = (
    "key string, record_type string, refers_to string, url string, declared_digest string, "
    "chunk long, data binary, size_so_far long, digest_so_far string, last boolean"
)


def base32(digest: Column) -> Column:
    """A SHA-1 digest of 40 hexadecimal digits in base 32, as archives name it."""
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
    least_bytes: int = 0, chunk_bytes: int = CHUNK,
) -> None:
    """Write one record per page to gzip archives in the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest
    key is a response, and the others are revisits that refer to it. Rows that repeat
    this key and payload are responses too. A page without a key refers to an equal one
    that has a key, but nothing refers to it. Null payloads are empty, null addresses
    stand as the record's name. Other columns are not looked at.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("body"))
    rows = rows.select("*", F.octet_length("body").cast("long").alias("size"), F.sha1("body").alias("sha"), F.xxhash64("body").alias("mark"))
    same = ["size", "sha", "mark"]
    repeats = rows.where((F.col("size") >= least_bytes) & F.col("key").isNotNull()).groupBy(*same)
    # Kept as a table: its size tells the planner whether the join below has to move any payload.
    kept = f"{ensure_checkpoint_dir(spark)}/repeated-payloads-{uuid.uuid4()}"
    repeats.agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").write.parquet(kept)
    marked = rows.join(spark.read.parquet(kept), same, "left").withColumn("revisit", F.coalesce(~F.col("key").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False)))

    full, rest = F.floor(F.col("size") / chunk_bytes), F.col("size") % chunk_bytes
    last = F.when(F.col("revisit"), 0).otherwise(F.ceil(F.col("size") / chunk_bytes) + 1)
    parts = marked.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("part"))

    answer = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
    chunked = f"{answer}Transfer-Encoding: chunked{CRLF}"
    framed = lambda size: F.length(F.hex(size)) + 4 + size
    length = len(chunked) + 2 + full * framed(F.lit(chunk_bytes)) + F.when(rest > 0, framed(rest)).otherwise(0) + 5
    known = F.concat(F.lit(f"{answer}Content-Length: "), F.col("size"), F.lit(CRLF + CRLF))
    name = lambda c: F.concat(F.lit(NAME), F.coalesce(F.url_encode(F.col(c).cast("string")), F.lit("")))
    address = F.regexp_replace(F.regexp_replace(F.coalesce("url", name("key")), "\r", "%0D"), "\n", "%0A")
    fields = {
        "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit("<"), name("key"), F.lit(">")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("sha"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.when(F.col("revisit"), F.length(known)).otherwise(length).cast("string"),
    }
    refers = F.concat(F.lit("WARC-Refers-To: <"), name("first"), F.lit(f">{CRLF}WARC-Profile: {PROFILE}{CRLF}"))
    head = F.concat(F.lit(f"WARC/1.1{CRLF}"), *[F.concat(F.lit(f"{n}: "), v, F.lit(CRLF)) for n, v in fields.items()])
    start = F.when(F.col("revisit"), F.concat(head, refers, F.lit(CRLF), known, F.lit(CRLF))).otherwise(F.concat(head, F.lit(CRLF + chunked)))
    data = F.substring("body", (F.col("part") - 1) * chunk_bytes + 1, F.lit(chunk_bytes))
    slice_ = F.concat(F.concat(F.hex(F.octet_length(data)), F.lit(CRLF)).cast("binary"), data)
    end = F.lit(f"0{CRLF}{CRLF}{CRLF}")
    line = F.when(F.col("part") == 0, start.cast("binary")).when(F.col("part") == last, end.cast("binary")).otherwise(slice_)
    parts.select(line.cast("string")).write.option("lineSep", CRLF).option("maxRecordsPerFile", 0).option("compression", "gzip").text(path)


class Stream:
    """Bytes that arrive as lines, each of which ended with CR LF."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.rest = lines, memoryview(b"")

    def more(self) -> bool:
        """Whether there is anything left; reads on if need be."""
        if not self.rest and (line := next(self.lines, None)) is not None:
            self.rest = memoryview(line + b"\r\n")
        return len(self.rest) > 0

    def line(self) -> bytes:
        """What is left of the current line, without its end."""
        line = bytes(self.rest[:-2]) if self.more() else b""
        self.rest = self.rest[:0]
        return line

    def take(self, size: int) -> Iterator[memoryview]:
        """The next ``size`` bytes in pieces."""
        while size:
            if not self.more():
                raise ValueError("an archive ends inside a record")
            piece, self.rest = self.rest[:size], self.rest[size:]
            size -= len(piece)
            yield piece

    def fields(self) -> tuple[dict[str, str], int]:
        """Named fields up to an empty line, and the bytes that they took."""
        found, size = {}, 2
        while line := self.line():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
            size += len(line) + 2
        return found, size


def payload_of(stream: Stream, left: int, coding: str) -> Iterator[memoryview]:
    """The payload in the next ``left`` bytes, without its transfer coding."""
    if coding != "chunked":
        yield from stream.take(left)
        return
    while left > 0:
        line = stream.line()
        size = int(line.split(b";")[0], 16)
        yield from stream.take(size)
        left -= len(line) + 2 + size + 2
        stream.line()


def in_chunks(pieces: Iterator[memoryview], size: int) -> Iterator[tuple[bytes, bool]]:
    """Pieces regrouped to ``size`` bytes, and whether each group is the last, which may be shorter."""
    held = bytearray()
    for piece in pieces:
        while piece:
            if len(held) == size:
                yield bytes(held), False
                held.clear()
            room = size - len(held)
            held += piece[:room]
            piece = piece[room:]
    yield bytes(held), True


def chunk_rows(stream: Stream, chunk_bytes: int) -> Iterator[tuple]:
    """The chunks of every response, resource and revisit in a stream of archives."""
    while stream.more():
        version = stream.line()
        if not version:  # between records
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {version[:40]!r}")
        about, _ = stream.fields()
        left, kind, http = int(about["content-length"]), about.get("warc-type", ""), {}
        if about.get("content-type", "").startswith("application/http") and left:
            status = stream.line()
            http, size = stream.fields()
            left -= len(status) + 2 + size
        pieces = payload_of(stream, left, http.get("transfer-encoding", ""))
        if kind not in ("response", "resource", "revisit"):
            for _ in pieces:
                pass
            continue
        refers = about.get("warc-refers-to", "").strip("<>")
        declared = about.get("warc-payload-digest", "").removeprefix("sha1:")
        names = about["warc-record-id"].strip("<>"), kind, refers or None, about.get("warc-target-uri"), declared or None
        digest, total = hashlib.sha1(), 0
        for number, (data, last) in enumerate(in_chunks(pieces, chunk_bytes)):
            digest.update(data)
            total += len(data)
            if kind == "revisit":
                yield *names, number, data, int(http.get("content-length", total)), declared, last
            else:
                yield *names, number, data, total, base64.b32encode(digest.digest()).decode(), last


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK, with_data: bool = True) -> DataFrame:
    """The table of chunks of all gzip archives in a folder.

    Columns: key (null if the record was written without one), record_type, refers_to
    (the key that a revisit refers to), url, declared_digest, chunk (from 0), data,
    size_so_far, digest_so_far (base 32) and last. A revisit has no data of its own: its
    one row gives the size and digest of the payload that it refers to, as written.
    Without ``with_data``, data is null. One task reads an archive from start to end,
    holding a chunk at a time. Records of other types are skipped; names that other
    writers gave stand in key as they are.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line.as_py() for batch in batches for line in batch.column(0))
        rows, size = [], 0
        for row in chunk_rows(Stream(lines), chunk_bytes):
            size += len(row[6]) if with_data else 0
            rows.append(row if with_data else (*row[:6], None, *row[7:]))
            if size > 8 * CHUNK or len(rows) == 5000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNKS)], schema=CHUNKS)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNKS)], schema=CHUNKS)

    lines = spark.read.option("lineSep", CRLF).option("pathGlobFilter", "*.gz").text(path)
    chunks = lines.select(F.col("value").cast("binary")).mapInArrow(parsed, CHUNKS_DDL)
    own = lambda c: F.when(F.col(c).startswith(NAME), F.url_decode(F.substr(c, F.lit(len(NAME) + 1)))).otherwise(F.col(c))
    return chunks.withColumn("key", F.nullif(own("key"), F.lit(""))).withColumn("refers_to", own("refers_to"))
