"""Web archives: WARC records packaged in ZIP files, written and read by tasks.

Each archive is a ZIP file with two stored members: the records, each in its
own gzip member, and an index with every record's place.  The reader works with
byte ranges only.  It parses the ZIP directory at the file's end, including the
64-bit form that large archives need, finds where the stored members begin, and
reads each record by its range, so nothing is extracted.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.session import checkpoint_dir, run_folder, ship_package

#: Bytes of payload after which a task starts another archive.
ARCHIVE_BYTES = 64 << 20

#: Payloads looked up without a shuffle.  Any other is held by less than a thousandth of all pages.
FREQUENT_PAYLOADS = 1000

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ReadRange = Callable[[int, int], bytes]


class Member(NamedTuple):
    """A file inside a ZIP archive: where its local header is, and its sizes."""

    method: int
    header: int
    stored: int
    size: int


def zip_directory(read: ReadRange, length: int) -> dict[str, Member]:
    """Members by name, from the central directory of a ZIP file of ``length`` bytes."""
    tail_at = max(0, length - 22 - 0xFFFF)
    tail = read(tail_at, length - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (size, start):
        locator = read(tail_at + end - 20, 20)
        if locator[:4] != b"PK\6\7":
            raise ValueError("the ZIP file lacks the 64-bit directory that it needs")
        (wide,) = struct.unpack_from("<Q", locator, 8)
        count, size, start = struct.unpack_from("<QQQ", read(wide, 56), 32)
    directory, at, members = read(start, size), 0, {}
    for _ in range(count):
        if directory[at : at + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        stored, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name_at = at + 46
        name = directory[name_at : name_at + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra_at = name_at + n_name
        at = extra_at + n_extra + n_comment
        while extra_at + 4 <= name_at + n_name + n_extra:
            kind, n = struct.unpack_from("<HH", directory, extra_at)
            if kind == 1:  # the 64-bit values, in this order, of those fields that overflow
                wide_at = extra_at + 4
                if full == 0xFFFFFFFF:
                    (full,), wide_at = struct.unpack_from("<Q", directory, wide_at), wide_at + 8
                if stored == 0xFFFFFFFF:
                    (stored,), wide_at = struct.unpack_from("<Q", directory, wide_at), wide_at + 8
                if header == 0xFFFFFFFF:
                    (header,) = struct.unpack_from("<Q", directory, wide_at)
            extra_at += 4 + n
        members[name] = Member(method, header, stored, full)
    return members


def member_start(read: ReadRange, member: Member) -> int:
    """Offset of a stored member's first byte in the archive."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError("the member is compressed; only stored members have byte ranges")
    n_name, n_extra = struct.unpack_from("<HH", read(member.header, 30), 26)
    return member.header + 30 + n_name + n_extra


def _headers(lines: list[bytes]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in lines)}


def _sha1(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that keeps only the HTTP header."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", "2024-01-01T00:00:00Z"),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", _sha1(payload)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[1:1] = [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Identity, payload length and digest, type and reference of one record.

    The digest of a response is computed from its payload and must agree with
    the recorded one; a revisit has no payload, so its record's values stand.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _headers(head.split(b"\r\n")[1:])
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"]
    revisit = fields["warc-type"] == "revisit"
    if not revisit and _sha1(payload) != digest:
        raise ValueError(f"payload of {fields['warc-record-id']} differs from its digest")
    page = lambda name: int(v) if (v := fields.get(name, "").strip("<>").removeprefix("urn:page:")) else None
    return {
        "page_id": page("warc-record-id"),
        "payload_bytes": int(_headers(http.split(b"\r\n")[1:])["content-length"]),
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
        "payload": None if revisit else payload,
    }


class ArchiveWriter:
    """Streams records into the stored record member, then adds the index."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/pages-{uuid.uuid4().hex}.zip"
        store, path = pyarrow.fs.FileSystem.from_uri(self.uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = store.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.records = self.zip.open(RECORDS, "w", force_zip64=True)
        self.index: list[str] = []
        self.at = self.payload = 0

    def add(self, record: bytes, payload_bytes: int) -> None:
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        self.records.write(packed)
        self.index.append(json.dumps({"offset": self.at, "length": len(packed)}))
        self.at += len(packed)
        self.payload += payload_bytes

    def close(self) -> tuple[str, int]:
        self.records.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.file.close()
        return self.uri, len(self.index)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as archives under ``folder``; returns their addresses and record counts.

    ``pages`` has page_id, url, html and refers_to, the page whose record holds
    an equal payload, or null.  A null html is an empty payload.  Every attempt
    of a task writes new files, and only the files of attempts that succeeded
    are returned, so retries neither lose nor repeat records.
    """
    ship_package(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(
                *(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True
            ):
                payload = (html or "").encode()
                writer = writer or ArchiveWriter(folder)
                writer.add(warc_record(page_id, url, payload, refers_to), len(payload))
                if writer.payload >= ARCHIVE_BYTES:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        yield pa.RecordBatch.from_pylist(
            [{"archive": a, "n_records": n} for a, n in done],
            pa.schema([("archive", pa.string()), ("n_records", pa.int64())]),
        )

    columns = pages.select(F.col("page_id").cast("long"), "url", "html", F.col("refers_to").cast("long"))
    return columns.mapInArrow(write, "archive string, n_records long")


RECORD_FIELDS = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives named in column ``archive``.

    ``payload`` is null for revisits, and for all records unless ``payloads``.
    """
    ship_package(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (u for batch in batches for u in batch["archive"].to_pylist()):
            store, path = pyarrow.fs.FileSystem.from_uri(uri)
            with store.open_input_file(path) as file:
                read_range = lambda at, n, file=file: file.read_at(n, at)
                members = zip_directory(read_range, file.size())
                index = members[INDEX]
                places = read_range(member_start(read_range, index), index.size).decode().splitlines()
                start, held, size = member_start(read_range, members[RECORDS]), [], 0
                for place in map(json.loads, places):
                    record = parse_record(zlib.decompress(read_range(start + place["offset"], place["length"]), 31))
                    size += record["payload_bytes"]
                    held.append(record if payloads else record | {"payload": None})
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, RECORD_FIELDS)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, RECORD_FIELDS)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return archives.select("archive").mapInArrow(read, schema)


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: the largest page id with an equal payload, unless it is the page's own.

    Only payloads of at least ``least_bytes`` bytes are shared.  Pages without
    an id are never referred to and never refer.

    The most frequent payloads are few, whatever the number of pages, and are
    looked up without a shuffle.  Their pages, and those that share nothing,
    then join on a key of their own, so no task gets more than its part.
    """
    checkpoint_dir(pages.sparkSession)
    digest = F.concat_ws(" ", F.sha1(F.col("html").cast("binary")), F.octet_length("html"))
    shareable = F.col("page_id").isNotNull() & (F.octet_length("html") >= least_bytes)
    pages = pages.select("page_id", "url", "html", F.when(shareable, digest).alias("digest"))
    shared = (
        pages.where("digest is not null")
        .groupBy("digest")
        .agg(F.max("page_id").alias("latest"), F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("latest > first")
        .select("digest", "latest", "copies")
        .checkpoint()
    )
    frequent = shared.orderBy(F.desc("copies"), "digest").limit(FREQUENT_PAYLOADS)
    found = pages.join(F.broadcast(frequent.select("digest", F.col("latest").alias("known"))), "digest", "left")
    own_key = F.concat(F.lit("page "), F.xxhash64("page_id", "url").cast("string"))
    keyed = found.withColumn("digest", F.when(F.col("known").isNull(), F.col("digest"))).withColumn(
        "digest", F.coalesce("digest", own_key)
    )
    latest = F.coalesce("known", "latest")
    return keyed.join(shared.drop("copies"), "digest", "left").select(
        "page_id", "url", "html", F.when(latest != F.col("page_id"), latest).alias("refers_to")
    )


def shared_address(spark: SparkSession, folder: str) -> str:
    """A folder's address with its store; a plain path lies in the cluster's default store."""
    if "://" in folder:
        return folder
    return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///").rstrip("/") + folder


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, storing equal payloads once, and list the records as read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = run_folder(spark, "web-archives")
    # Checkpointed, so that reading never writes the archives again.
    archives = write_archives(with_revisits(pages), shared_address(spark, folder)).checkpoint()
    spread = archives.repartition(max(1, archives.count()), "archive")
    return read_archives(spread, payloads=False).drop("payload")
