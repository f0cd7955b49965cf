"""Web archives (WARC files) whose records can be read one by one.

Many tools write a whole archive as a single gzip stream, so that reading its last
record means inflating everything before it.  ``normalise_archives`` inflates such a
file once and writes every record as a gzip member of its own, next to an index of
their offsets.  ``read_archives`` then cuts large archives at record boundaries and
reads the parts in parallel.

Files are opened in the tasks, on any storage that Arrow can reach.  A retried task
writes files of another name; only those of the finished attempt are listed.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.joins import broadcast_if_small
from pulsekit.runtime import ship_package

ARCHIVE_BYTES = 1 << 30     # text in an archive before the next one begins
RANGE_BYTES = 32 << 20      # compressed bytes that a task reads at once
CHUNK = 1 << 20
PIECE = 1 << 14             # compressed bytes inflated at once
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string, url string"
RECORD_SCHEMA = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
                 "payload_bytes bigint, payload binary")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(Exception):
    """The archive ends within a record or isn't one."""


def locate(path: str) -> tuple[pafs.FileSystem, str]:
    """The storage that holds a path, and the path there."""
    return pafs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def _create(path: str):
    storage, inner = locate(path)
    storage.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return storage.open_output_stream(inner, compression=None)


def write_record(out, headers: dict[str, str | None], http: dict[str, str | int], payload: bytes) -> None:
    """Append one record that holds an HTTP response.  Control characters and spaces in
    header values are percent-encoded; headers without a value are left out."""
    head = "".join(["HTTP/1.1 200 OK\r\n", *(f"{k}: {v}\r\n" for k, v in http.items()), "\r\n"]).encode()
    lines = [f"{k}: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", v) for k, v in headers.items() if v is not None]
    length = len(head) + len(payload)
    out.write("\r\n".join(["WARC/1.1", *lines, "Content-Type: application/http;msgtype=response",
                           f"Content-Length: {length}", "\r\n"]).encode())
    out.write(head)
    out.write(payload)
    out.write(b"\r\n\r\n")


def _headers(stream, last: bytes = b"") -> tuple[bytes, dict[str, str]]:
    """Header lines up to the empty line, as written and by lower-case name."""
    raw, found = [last], {}
    while line := stream.readline():
        raw.append(line)
        if not line.strip():
            return b"".join(raw), found
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    raise DamagedArchive("a header has no end")


def records(stream) -> Iterator[tuple[bytes, dict[str, str], int]]:
    """Header bytes, headers and block length of each record of an inflated archive.
    The caller reads the block from ``stream`` before it asks for the next record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise DamagedArchive("a record doesn't start with its version")
        raw, headers = _headers(stream, line)
        if not headers.get("content-length", "").isdigit():
            raise DamagedArchive("a record has no length")
        yield raw, headers, int(headers["content-length"])


class _Inflated(io.RawIOBase):
    """The text of one or more gzip members.  Of a damaged one it gives all text before
    the damage, which ``gzip.GzipFile`` doesn't."""

    def __init__(self, source: io.BufferedReader):
        self._source, self._input, self._member = source, b"", None

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while True:
            if self._member is None:
                self._input = self._input or self._source.read(PIECE)
                if not self._input:
                    return 0
                self._member = zlib.decompressobj(wbits=31)
            text = self._member.decompress(self._input, len(target))
            self._input = self._member.unconsumed_tail
            if self._member.eof:
                self._input, self._member = self._member.unused_data, None
            if text:
                target[:len(text)] = text
                return len(text)
            if self._member and not self._input:
                self._input = self._source.read(PIECE)
                if not self._input:
                    raise DamagedArchive("the gzip stream is cut off")


def _inflated(source) -> io.BufferedReader:
    """The text of a source, whether one gzip stream, many members or plain."""
    source = io.BufferedReader(source, CHUNK)
    return io.BufferedReader(_Inflated(source), CHUNK) if source.peek(2)[:2] == b"\x1f\x8b" else source


def split_archive(source, out, level: int = 6) -> Iterator[dict]:
    """Copy an archive so that each record is a gzip member; yields its index entries.
    The source is inflated once, in pieces.  A record is written when it is complete."""
    stream, offset = _inflated(source), 0
    for raw, headers, left in records(stream):
        member = zlib.compressobj(level, wbits=31)
        pieces = [member.compress(raw)]
        while left:
            piece = stream.read(min(left, CHUNK))
            if not piece:
                raise DamagedArchive("a record is cut off")
            left -= len(piece)
            pieces.append(member.compress(piece))
        pieces.append(member.compress(b"\r\n\r\n") + member.flush())
        length = sum(map(len, pieces))
        for piece in pieces:
            out.write(piece)
        yield {"offset": offset, "length": length, "record_id": headers.get("warc-record-id", "").strip("<>"),
               "record_type": headers.get("warc-type"), "url": headers.get("warc-target-uri")}
        offset += length


def write_archives(pages: DataFrame, folder: str, fetched: datetime | None = None) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` as archives below ``folder``, each a single
    gzip stream; returns their ``path`` and number of ``records``.

    A page with ``refers_to`` becomes a revisit of that page's record: it keeps length and
    digest of its payload, but not the payload.  The result writes files whenever it is
    computed, so callers store it before they use it."""
    ship_package(pages.sparkSession)
    date = (fetched or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        out = path = None
        held = count = 0
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to")]
            for row in range(batch.num_rows):
                page, url, payload, digest, refers = (c[row].as_py() for c in columns)
                if out is None:
                    path, held, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    target = _create(path)
                    out = gzip.GzipFile(fileobj=target, mode="wb", compresslevel=1)
                payload = payload or b""
                headers = {"WARC-Type": "response" if refers is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>",
                           "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}"}
                if refers is not None:
                    headers |= {"WARC-Refers-To": f"<urn:page:{refers}>", "WARC-Profile": SAME_PAYLOAD}
                write_record(out, headers, {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
                             payload if refers is None else b"")
                held, count = held + len(payload), count + 1
                if held >= ARCHIVE_BYTES:
                    out.close()
                    target.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
                    out = None
        if out is not None:
            out.close()
            target.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    html = F.coalesce("html", F.lit("")).cast("binary")
    return (pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"), "refers_to")
            .mapInArrow(write, "path string, records bigint"))


def normalise_archives(paths: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the archives ``path`` below ``folder`` with a gzip member for each record,
    and an index beside each: one JSON object a line with ``archive``, ``offset``,
    ``length``, ``record_id``, ``record_type`` and ``url``.

    Returns ``path, archive, index, records, error``.  Of a damaged archive the complete
    records before the damage are kept, and ``error`` says what is wrong.  As with
    ``write_archives``, callers store the result before they use it."""
    ship_package(paths.sparkSession)

    def rewrite(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                archive, count, error = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
                index = archive.removesuffix(".warc.gz") + ".jsonl"
                with _create(archive) as out, _create(index) as listing:
                    try:
                        storage, inner = locate(path)
                        with storage.open_input_stream(inner, compression=None) as source:
                            for entry in split_archive(source, out, level):
                                listing.write(json.dumps({"archive": archive} | entry).encode() + b"\n")
                                count += 1
                    except (DamagedArchive, OSError, EOFError, zlib.error) as damage:
                        error = f"{type(damage).__name__}: {damage}"
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in ((path, pa.string()), (archive, pa.string()), (index, pa.string()),
                                                   (count, pa.int64()), (error, pa.string()))],
                    ["path", "archive", "index", "records", "error"])

    spread = paths.select("path").repartition(max(1, paths.count()), "path")
    return spread.mapInArrow(rewrite, "path string, archive string, index string, records bigint, error string")


def read_index(spark: SparkSession, indexes: list[str] | str) -> DataFrame:
    """The entries of offset indexes, given by their paths or a pattern."""
    return spark.read.schema(INDEX_SCHEMA).json(indexes)


def read_archives(index: DataFrame) -> DataFrame:
    """The records that an index lists: ``record_id, record_type, url, refers_to,
    payload_digest, payload_bytes, payload``.

    ``payload`` is the HTTP response's body, null for a revisit; ``payload_bytes`` is the
    length that the response states, so a revisit has that of the full payload."""
    ship_package(index.sparkSession)

    def read(batches):
        for batch in batches:
            for part in batch.to_pylist():
                storage, inner = locate(part["archive"])
                with storage.open_input_file(inner) as archive:
                    archive.seek(part["start"])
                    stream = _inflated(io.BytesIO(archive.read(part["end"] - part["start"])))
                rows, size = [], 0
                for _, headers, length in records(stream):
                    block = io.BytesIO(stream.read(length))
                    http = _headers(block)[1] if length else {}
                    revisit = headers.get("warc-type") == "revisit"
                    payload = None if revisit else block.read()
                    stated = http.get("content-length", "")
                    rows.append((headers.get("warc-record-id", "").strip("<>"), headers.get("warc-type"), headers.get("warc-target-uri"),
                                 headers.get("warc-refers-to", "").strip("<>") or None,
                                 headers.get("warc-payload-digest", "").rpartition(":")[2] or None,
                                 int(stated) if stated.isdigit() else len(payload or b""), payload))
                    size += length
                    if size >= CHUNK:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    ranges = (index.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("part"))
              .agg(F.min("offset").alias("start"), F.max(F.col("offset") + F.col("length")).alias("end")))
    return ranges.repartition("archive", "part").mapInArrow(read, RECORD_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (*[pa.string()] * 5, pa.int64(), pa.binary())
    names = ("record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "payload")
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], list(names))


def mark_revisits(pages: DataFrame, least_bytes: int = 100, salts: int = 16) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` of the pages with the same html, where
    that is another page; null for it, for pages below ``least_bytes`` and for unique ones.

    Only payloads that several pages have take part in the join.  It is dealt out by a
    salt as well, since one payload may belong to many pages."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    marked = pages.withColumn("_digest", F.when(F.octet_length(html) >= least_bytes, F.sha2(html, 256)))
    first = (marked.where("_digest IS NOT NULL").groupBy("_digest")
             .agg(F.min("page_id").alias("_first"), F.count("*").alias("_pages")).where("_pages > 1").drop("_pages"))
    small = broadcast_if_small(first, 100_000)
    if small is not None:
        found = marked.join(small, "_digest", "left")
    else:
        found = (marked.withColumn("_salt", F.pmod(F.xxhash64("page_id"), F.lit(salts)))
                 .join(first.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))), ["_digest", "_salt"], "left"))
    return found.select(*pages.columns, F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first")).alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id, url, html`` below ``folder`` and read the records back:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Pages are written as single gzip streams, normalised, and read through the offset
    index.  Null html is an empty payload.  The digest is computed from the payload that
    was read; a revisit has the one that its record states.  Rows that repeat an id are
    records of their own; a missing id is null again.  Other columns are ignored."""
    spark = pages.sparkSession
    write_archives(mark_revisits(pages.select("page_id", "url", "html")), f"{folder}/streams").write.parquet(f"{folder}/written")
    normalise_archives(spark.read.parquet(f"{folder}/written"), f"{folder}/archives").write.parquet(f"{folder}/normalised")
    archives = spark.read.parquet(f"{folder}/normalised")
    damaged = archives.where("error IS NOT NULL").first()
    if damaged:
        raise RuntimeError(f"{damaged['path']} can't be read back: {damaged['error']}")
    # Attempts that failed may have left archives that aren't listed.
    listed = (spark.createDataFrame([], INDEX_SCHEMA) if archives.isEmpty()
              else read_index(spark, f"{folder}/archives/*.jsonl").join(archives.select("archive"), "archive", "left_semi"))

    def page(urn):
        return F.regexp_extract(urn, r"^urn:page:(-?[0-9]+)$", 1).try_cast("bigint")
    return read_archives(listed).select(
        page("record_id").alias("page_id"), "payload_bytes", F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
