"""Web archives: write pages as WARC records, give every record its own gzip member, read by offset.

``write_archives`` leaves files that are one gzip stream each, as many crawlers
do: to read one record, all before it must be inflated. ``split_members``
inflates such a stream once, from beginning to end, rewrites each record as a
member of its own and writes a sidecar index with the offset and length of each.
``read_records`` then reads records by these offsets.

Every file is one task and is streamed in small blocks, so a file may be larger
than memory. A task writes under a name of its own and renames at the end, so a
repeated task leaves one whole file.

Odd input: a NULL page has an empty payload. Pages that repeat an id are each
written. NULL ids and URLs are written as empty ones and read back as NULL.
Columns other than id, URL and content are ignored.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 1 << 18
#: Smaller payloads are always stored, even if an equal one is there.
REVISIT_BYTES = 100
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def with_first_copy(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the smallest id with an equal payload of ``REVISIT_BYTES`` or more, if that is another page."""
    copies = pages.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    other = F.when((F.col("first") != F.col("id")) | F.col("id").isNull(), F.col("first"))
    return pages.join(copies.drop("copies"), "digest", "left").withColumn("refers_to", other).drop("first")


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", content_column: str = "html") -> None:
    """Write one response or revisit record per page; each file is a single gzip stream."""
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.coalesce(content_column, F.lit("")).alias("content"))
    rows = rows.withColumns({"digest": F.sha2(F.encode("content", "UTF-8"), 256), "size": F.octet_length("content")})
    rows = with_first_copy(rows)
    revisit = F.col("refers_to").isNotNull()
    name = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("content")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", name("id")),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, name("refers_to"))),
        _header("WARC-Profile", F.when(revisit, PROFILE)),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    rows.select(record).write.option("compression", "gzip").option("lineSep", END.decode()).text(path)


class Inflated:
    """A gzip stream of one or several members, inflated a block at a time."""

    def __init__(self, source) -> None:
        self.source, self.ready, self.inflater = source, b"", zlib.decompressobj(31)

    def more(self) -> bool:
        """Inflate another block; false at the end."""
        data = self.inflater.unconsumed_tail or self.inflater.unused_data or self.source.read(BLOCK)
        if not data:
            return False
        if self.inflater.eof:
            self.inflater = zlib.decompressobj(31)
        self.ready += self.inflater.decompress(data, BLOCK)
        return True

    def until(self, mark: bytes) -> bytes:
        """All up to and with the mark; empty at the end of the stream."""
        while (at := self.ready.find(mark)) < 0:
            if not self.more():
                if self.ready.strip():
                    raise ValueError("the archive breaks off within a record")
                return b""
        found, self.ready = self.ready[: at + len(mark)], self.ready[at + len(mark) :]
        return found

    def blocks(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("the archive breaks off within a record")
            part, self.ready = self.ready[:size], self.ready[size:]
            size -= len(part)
            yield part


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if k}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def split_archive(source: str, target: str) -> int:
    """Rewrite one archive to ``target`` with a gzip member per record, and its index to ``target.index``."""
    files, name = _open(source)
    out, final = _open(target)
    mine, offset, count = f"{final}.{uuid.uuid4().hex}", 0, 0
    with files.open_input_stream(name, compression=None) as raw, out.open_output_stream(mine, compression=None) as archive, out.open_output_stream(f"{mine}.index", compression=None) as index:
        stream = Inflated(raw)
        while head := stream.until(END):
            head, fields = head.lstrip(b"\r\n"), header_fields(head.lstrip(b"\r\n"))
            member = zlib.compressobj(6, zlib.DEFLATED, 31)
            size = archive.write(member.compress(head))
            for part in stream.blocks(int(fields["content-length"]) + len(END)):
                size += archive.write(member.compress(part))
            size += archive.write(member.flush())
            index.write(json.dumps({"offset": offset, "length": size, "id": fields["warc-record-id"], "type": fields["warc-type"]}).encode() + b"\n")
            offset, count = offset + size, count + 1
    for end in (".index", ""):  # the archive comes last: where it is, its index is too
        out.move(mine + end, final + end)
    return count


def _page(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_record(archive, offset: int, length: int) -> tuple:
    """One record by its place: the fields of ``RECORD``; stored payloads are measured and hashed again."""
    archive.seek(offset)
    stream = Inflated(_Part(archive, length))
    fields = header_fields(stream.until(END))
    http = stream.until(END)
    size, digest = int(header_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-type"] == "response":
        seen, size = hashlib.sha256(), 0
        for part in stream.blocks(int(fields["content-length"]) - len(http)):
            seen.update(part)
            size += len(part)
        if seen.hexdigest() != digest:
            raise ValueError(f"the payload of {fields['warc-record-id']} has changed")
    return _page(fields["warc-record-id"]), size, digest, fields["warc-type"], _page(fields.get("warc-refers-to")), fields.get("warc-target-uri")


class _Part:
    """The next ``length`` bytes of a file."""

    def __init__(self, file, length: int) -> None:
        self.file, self.left = file, length

    def read(self, size: int) -> bytes:
        data = self.file.read(min(size, self.left))
        self.left -= len(data)
        return data


def _each_file(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """One row, and one task, per file of a folder."""
    names = [r[0] for r in spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path).select("path").collect()]
    return spark.createDataFrame([(k, n) for k, n in enumerate(names)], "k int, path string").repartitionById(max(len(names), 1), F.col("k")).select("path")


def split_members(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite all archives of a folder; returns the number of records."""
    out, folder = _open(target)
    out.create_dir(folder, recursive=True)

    def split(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name in frame["path"]:
                new = name.rsplit("/", 1)[1].split(".")[0]
                yield pd.DataFrame({"records": [split_archive(name, f"{target}/{new}.warc.gz")]})

    return _each_file(spark, source, "*.gz").mapInPandas(split, "records long").agg(F.sum("records")).first()[0] or 0


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the rewritten archives in a folder, each read by its place in the index."""

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        for frame in frames:
            for name in frame["path"]:
                files, file = _open(name)
                with files.open_input_stream(f"{file}.index", compression=None) as index, files.open_input_file(file) as archive:
                    rows, rest = [], b""
                    while data := index.read(BLOCK):
                        *lines, rest = (rest + data).split(b"\n")
                        for place in map(json.loads, lines):
                            rows.append(read_record(archive, place["offset"], place["length"]))
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows = []

    return _each_file(spark, path, "*.warc.gz").mapInPandas(read, RECORD)
