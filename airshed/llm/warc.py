"""Web archives of one Zstandard frame per record, written and read back.

An archive (``.warc.zst``) begins with a skippable frame that holds the
compression dictionary; every record follows in a frame of its own, so a reader
can start at any record and keeps one record in memory.  Tasks write archives
into a shared folder under a name of their own and move them into place when
complete, so a task that runs again replaces its archive by an equal one.

Of pages with equal content the one with the smallest id is stored as a
response; the others become revisit records, which refer to it and keep the
HTTP header with the full length, but no content.

A null page counts as empty; empty pages equal each other.  Rows that repeat the
smallest id with the same content are all responses.  A null id is never the
smallest; if a content has null ids only, all its rows are responses.  An empty
table gives no rows.  A null url is left out of the record.  Other columns are
not archived.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.tables import read_table
from airshed.workspace import checkpoint_root, join_path

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
# Pages that the dictionary is trained on, at most, and how much of each.
SAMPLE_PAGES = 500
SAMPLE_PAGE_BYTES = 16 * 1024
ARCHIVE_BYTES = 256 * 1024 * 1024
READ_BYTES = 64 * 1024
RECORD_DATE = "2024-01-01T00:00:00Z"
ROWS_PER_BATCH = 1_000


class ArchiveError(ValueError):
    """An archive that does not follow the format, or whose lengths or digests are wrong."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response, or a revisit of the page ``refers_to``."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {page_urn(page_id)}", f"WARC-Date: {RECORD_DATE}"]
    if url is not None:
        # Only characters that would break the header line are changed.
        safe = "".join(chr(c) for c in range(0x21, 0x7F))
        head.append(f"WARC-Target-URI: {urllib.parse.quote(url, safe=safe)}")
    head.append(f"WARC-Payload-Digest: sha1:{payload_digest(payload)}")
    if refers_to is None:
        block += payload
    else:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {page_urn(refers_to)}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = [line.partition(": ") for line in lines.decode("utf-8").split("\r\n")]
    if any(not colon for _, colon, _ in pairs):
        raise ArchiveError("a header line without a colon")
    return {name.lower(): value for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of one record, after checks of its version, lengths and digest."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not found or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ArchiveError("a record does not begin with a WARC header")
    fields = _headers(lines)
    length = int(fields.get("content-length", -1))
    if length != len(rest) - 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError("a record's length differs from its header")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    full = int(_headers(http.partition(b"\r\n")[2]).get("content-length", -1))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = fields.get("warc-type")
    if kind == "response" and (full != len(payload) or digest != payload_digest(payload)):
        raise ArchiveError("a payload differs from its length or digest")
    if kind == "revisit" and payload:
        raise ArchiveError("a revisit record with a payload")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"),
            "record_type": kind, "refers_to": page("warc-refers-to"), "payload_bytes": full,
            "payload_digest": digest, "payload": payload if kind == "response" else None}


def write_archive(out, records: Iterator[bytes], dictionary: bytes, limit: int) -> int:
    """Write records until the archive holds ``limit`` bytes; returns how many there are."""
    packed = zstandard.ZstdCompressor().compress(dictionary) if dictionary else b""
    out.write(struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed)
    coder = zstandard.ZstdCompressor(
        level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    size = count = 0
    for record in records:
        frame = coder.compress(record)
        out.write(frame)
        size, count = size + len(frame), count + 1
        if size >= limit:
            break
    return count


def _exactly(source, size: int) -> bytes:
    data = source.read(size)
    if len(data) != size:
        raise ArchiveError("the archive is cut short")
    return data


def read_archive(source) -> Iterator[bytes]:
    """The records of an archive, each from a frame of its own."""
    magic, size = struct.unpack("<II", _exactly(source, 8))
    if magic != DICTIONARY_MAGIC:
        raise ArchiveError("the archive does not begin with a dictionary frame")
    dictionary = _exactly(source, size)
    if dictionary[:4] == zstandard.FRAME_HEADER:
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    decoder = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    data = source.read(READ_BYTES)
    while data:
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ArchiveError("the last record is cut short")
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(READ_BYTES)
        yield b"".join(parts)
        data = data or source.read(READ_BYTES)


def train_dictionary(df: DataFrame, html_col: str = "html") -> bytes:
    """A compression dictionary from at most SAMPLE_PAGES pages; empty for few pages."""
    rows = df.select(F.substring(html_col, 1, SAMPLE_PAGE_BYTES)).limit(SAMPLE_PAGES).collect()
    samples = [r[0].encode("utf-8") for r in rows if r[0]]
    if len(samples) < 20:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little or too uniform text to train on
        return b""


def with_originals(df: DataFrame, id_col: str, html_col: str) -> DataFrame:
    """The pages with ``refers_to``: the id of the smallest page of equal content, or null."""
    pages = df.select(F.col(id_col).alias("page_id"), "url",
                      F.coalesce(html_col, F.lit("")).alias("html"))
    digests = pages.select("page_id", F.sha2("html", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    repeated = first.filter("n > 1").drop("n")
    revisits = (digests.join(repeated, "digest").filter(~F.col("page_id").eqNullSafe(F.col("refers_to")))
                .filter("refers_to IS NOT NULL").distinct())
    keyed = pages.withColumn("digest", F.sha2("html", 256))
    return keyed.join(
        revisits.withColumnRenamed("page_id", "revisit_id"),
        F.col("page_id").eqNullSafe(F.col("revisit_id")) & (keyed["digest"] == revisits["digest"]),
        "left").select("page_id", "url", "html", "refers_to")


def write_archives(df: DataFrame, folder: str, dictionary: bytes, id_col: str = "page_id",
                   html_col: str = "html") -> DataFrame:
    """Write all pages into archives under ``folder``; one row (path, records) per archive."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        records = (write_record(r["page_id"], r["url"], r["html"].encode("utf-8"), r["refers_to"])
                   for batch in batches for k in range(0, batch.num_rows, 100)
                   for r in batch.slice(k, 100).to_pylist())
        part, number = TaskContext.get().partitionId(), 0
        for record in records:
            name = f"part-{part:06d}-{number:04d}.warc.zst"
            draft = f"{root}/{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(draft, compression=None) as out:
                count = write_archive(out, _with_first(record, records), dictionary, ARCHIVE_BYTES)
            store.move(draft, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"path": [join_path(folder, name)], "records": [count]})
            number += 1

    return with_originals(df, id_col, html_col).mapInArrow(write, "path string, records long")


def _with_first(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives listed in ``archives`` (path, records)."""
    fields = FIELDS if payloads else FIELDS.remove(FIELDS.get_field_index("payload"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (r for b in batches for r in b.to_pylist()):
            store, path = pafs.FileSystem.from_uri(archive["path"])
            rows, total = [], 0
            with store.open_input_stream(path, compression=None) as source:
                for record in read_archive(source):
                    rows.append(parse_record(record))
                    total += 1
                    if len(rows) == ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows = []
            if total != archive["records"]:
                raise ArchiveError(f"{archive['path']} holds {total} of {archive['records']} records")
            if rows:
                yield pa.RecordBatch.from_pylist(rows, fields)

    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string" + ", payload binary" * payloads)
    return archives.mapInArrow(read, schema)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then list the records as read back from the archives."""
    pages = read_table(spark, tables_dir, "pages")
    root = checkpoint_root(spark)
    folder = join_path(root if "://" in root else f"file://{root}".replace("file://file:", "file:"),
                       "airshed", "archives", uuid.uuid4().hex)
    written = write_archives(pages, folder, train_dictionary(pages))
    written.write.parquet(join_path(folder, "written.parquet"))
    archives = spark.read.parquet(join_path(folder, "written.parquet"))
    # One archive per task: its rows are few, but each stands for a whole file.
    count = max(1, archives.count())
    return read_archives(archives.repartitionByRange(count, "path"), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
