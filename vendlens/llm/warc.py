"""WARC archives: writing with revisit records, and a reader that salvages damaged files.

Archives are text files of records, written and read through Spark, so they can
lie in any store that it reaches.  The reader trusts a record only if its header
is whole and what follows its content is the end mark.  After a failed check it
searches for the next version line or compressed member, goes on from there, and
reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendlens.llm.words import read_table
from vendlens.runtime import checkpoint_dir, cut_lineage

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
END = b"\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"
#: Where an archive can go on after damage.
START = re.compile(VERSION.pattern + b"|" + MEMBER)
HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[!-9;-~]+:[^\r\n]*\r\n)+)\r\n")

#: Payloads below this size are stored each time; a revisit record would hardly be smaller.
REVISIT_BYTES = 100
#: Revisits (about 150 bytes each) that are sent to all tasks at most.
BROADCAST_REVISITS = 300_000
#: Records in one archive at most; a reader holds one archive in memory.
ARCHIVE_RECORDS = 2_000


def first_copies(pages: DataFrame) -> DataFrame:
    """``pages`` (id, payload) with size, digest and ``refers_to``, the smallest id with an equal payload.

    ``refers_to`` is null for that id itself and for payloads below REVISIT_BYTES.
    Only ids and digests are compared, so that a page that a third of the corpus
    copies doesn't bring its payloads together.  Payloads move only where there are
    more revisits than BROADCAST_REVISITS.
    """
    sized = pages.withColumns({"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    slim = cut_lineage(sized.where(F.col("size") >= REVISIT_BYTES).select("id", "digest").distinct())
    first = cut_lineage(slim.groupBy("digest").agg(F.min("id").alias("refers_to"), F.max("id").alias("last"))
                        .where("refers_to < last").select("digest", "refers_to"))
    revisits = cut_lineage(slim.join(first, "digest").where("id <> refers_to"))
    if revisits.count() <= BROADCAST_REVISITS:
        revisits = F.broadcast(revisits)
    return sized.join(revisits, ["id", "digest"], "left")


def record(id_: Column, url: Column) -> Column:
    """A whole WARC record but for the last line feed, from the columns of ``first_copies``."""
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, "").otherwise(F.col("payload"))
    uri = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), id_.cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("Payload-Length: "), F.col("size").cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write one record per page to a new folder of archives; a null html is an empty payload.

    Equal payloads are stored once, with their smallest id; the others revisit it.
    """
    rows = first_copies(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                                     F.coalesce(html_col, F.lit("")).alias("payload")))
    (rows.select(record(F.col("id"), F.col("url")).alias("value"))
     .write.option("lineSep", "\n").option("maxRecordsPerFile", ARCHIVE_RECORDS).mode("errorifexists").text(path))


def _record(data: bytes, at: int) -> tuple[int, dict, bytes] | None:
    """The whole record that begins at a place, as (stop, headers, content); its length is the one it names."""
    head = HEADER.match(data, at)
    if not head:
        return None
    fields = {k.strip().lower().decode(): v.strip().decode("utf-8", "replace")
              for k, v in (line.split(b":", 1) for line in head[1].splitlines())}
    size = fields.get("content-length", "")
    stop = head.end() + int(size) if size.isascii() and size.isdigit() else len(data)
    return (stop + 4, fields, data[head.end():stop]) if data[stop:stop + 4] == END else None


def _member(data: bytes, at: int) -> tuple[int, bytes] | None:
    """The whole gzip member that begins at a place, as (stop, what it holds)."""
    if not data.startswith(MEMBER, at):
        return None
    member, parts = zlib.decompressobj(31), []
    # Piece by piece, so that the rest of the archive isn't copied for each member.
    while at < len(data) and not member.eof:
        piece = data[at:at + 65_536]
        try:
            parts.append(member.decompress(piece))
        except zlib.error:
            return None
        at += len(piece)
    return (at - len(member.unused_data), b"".join(parts)) if member.eof else None


def read_records(data: bytes, members: bool = True) -> Iterator[tuple[int, int, dict | None, bytes]]:
    """Records and gaps of an archive, as (start, stop, headers or None for a gap, content).

    Records are plain or, with ``members``, in gzip members; places are those in
    the file.  The content of a whole record is never searched, whatever it holds.
    """
    at = 0
    while at < len(data):
        if members and (member := _member(data, at)):
            stop, text = member
            for _, _, fields, content in read_records(text, members=False):
                yield at, stop, fields, content
        elif whole := _record(data, at):
            stop, fields, content = whole
            yield at, stop, fields, content
        else:
            found = (START if members else VERSION).search(data, at + 1)
            stop = found.start() if found else len(data)
            yield at, stop, None, b""
        at = stop


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives of a folder, and the gaps between them.

    Returns file, start and stop (bytes), type, id, refers_to, payload_bytes,
    payload_digest and content.  A record whose content doesn't have the SHA-256
    digest it names, a revisit whose payload length is no number, and every gap have
    the type ``damaged``.  Other digests, and
    those of HTTP messages, which leave out the HTTP header, aren't compared.
    """
    names = ["file", "start", "stop", "type", "id", "refers_to", "payload_bytes", "payload_digest", "content"]

    def page(value: str | None) -> str | None:
        return value[len("<urn:page:"):-1] if value and value.startswith("<urn:page:") else value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(),
                 pa.binary()]
        for batch in batches:
            for file, data in zip(batch.column("path"), batch.column("content")):
                rows = []
                for start, stop, fields, content in read_records(data.as_py()):
                    fields = fields or {}
                    kind, size = fields.get("warc-type", "damaged"), len(content)
                    named = fields.get("warc-payload-digest", "")
                    digest = named.removeprefix("sha256:") or None
                    http = fields.get("content-type", "").lower().startswith("application/http")
                    if kind == "revisit":
                        length = fields.get("payload-length", "0")
                        whole = length.isascii() and length.isdigit() and len(length) < 19
                        kind, size = (kind, int(length)) if whole else ("damaged", size)
                    elif named.startswith("sha256:") and not http and hashlib.sha256(content).hexdigest() != digest:
                        kind = "damaged"
                    rows.append((file.as_py(), start, stop, kind, page(fields.get("warc-record-id")),
                                 page(fields.get("warc-refers-to")), size, digest, content))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, "file string, start long, stop long, type string, id string, refers_to string, "
                                 "payload_bytes long, payload_digest string, content binary")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to archives in the shared checkpoint folder and read them back: one row per page."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, source_dir, "pages"), path)
    return read_archives(spark, path).where("type <> 'damaged'").select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))
