"""Web archives in Zstandard-compressed WARC files (.warc.zst).

An archive starts with a skippable frame (magic 0x184D2A5D) that holds the
compression dictionary; after it, every record is a frame of its own, so a reader
can start at any record. Spark's text writer puts the frames into files: its
output commit keeps archives whole when a task is repeated, and its row separator
is an empty skippable frame, which every Zstandard reader passes over.

A record whose payload equals another record's is stored as a ``revisit``: it has
the HTTP headers and the payload's digest and names the record with the payload.

Defined results: a null payload is an empty one; a null target URI is left out; a
record without an id gets one made from its content. A record that cannot be read
becomes a row with ``error`` set and the rest of its archive is still read, except
after a damaged frame, where the next frame cannot be found.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.scratch import Scratch

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
#: An empty skippable frame: magic 0x184D2A50 and a length of zero.
SEPARATOR = "P*M\x18\0\0\0\0"
CHUNK = 1 << 16

READ_SCHEMA = (
    "archive string, position long, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, error string"
)


def train_dictionary(payloads: DataFrame, samples: int = 400, sample_bytes: int = 4096, size: int = 16384) -> bytes:
    """A dictionary from the first bytes of a bounded number of payloads; empty if there are too few to learn from.

    The beginnings with the smallest hashes are taken. Hashes alone are ranked, so the
    driver gets ``samples`` beginnings at any number of payloads.
    """
    heads = payloads.select(F.substring(payloads.columns[0], 1, sample_bytes).alias("head")).filter(F.length("head") > 0)
    heads = heads.withColumn("hash", F.xxhash64("head"))
    smallest = [row["hash"] for row in heads.select("hash").distinct().orderBy("hash").limit(samples).collect()]
    rows = heads.filter(F.col("hash") <= max(smallest, default=0)).groupBy("hash").agg(F.min("head").alias("head")).orderBy("hash").collect()
    if len(rows) < 20:
        return b""
    try:
        return zstandard.train_dictionary(size, [bytes(r["head"]) for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def sha1_label(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id, target_uri, refers_to, payload: bytes, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the record named by ``refers_to``."""
    digest = sha1_label(payload)
    if record_id is None:
        record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {digest}')}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if target_uri is not None:
        head.append("WARC-Target-URI: " + target_uri.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{refers_to}>")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, date: str, dictionary: bytes = b"", level: int = 3) -> None:
    """Write rows of (record_id, target_uri, refers_to, payload binary) as one archive for each partition."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=trained, write_content_size=True)
        opening = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            columns = [batch.column(name) for name in ("record_id", "target_uri", "refers_to", "payload")]
            out, opening = opening, []
            for values in zip(*columns):
                record_id, uri, refers_to, payload = (value.as_py() for value in values)
                out.append(packer.compress(format_record(record_id, uri, refers_to, payload or b"", date)))
            yield pa.RecordBatch.from_pydict({"frame": pa.array(out, pa.binary())})

    packed = records.mapInArrow(frames, "frame binary")
    writer = packed.select(F.col("frame").cast("string").alias("value")).write
    writer.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).option("compression", "none").text(path)


def split_frames(content: memoryview) -> Iterator[tuple[int, bytes | None, str | None]]:
    """(position, record bytes, error) of every data frame, decoded with the archive's own dictionary."""
    at, trained = 0, None
    while at < len(content):
        start = at
        magic = int.from_bytes(content[at : at + 4], "little")
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            size = int.from_bytes(content[at + 4 : at + 8], "little")
            if at + 8 + size > len(content):
                yield start, None, "truncated skippable frame"
                return
            if magic == DICTIONARY_MAGIC and start == 0:
                data = bytes(content[8 : 8 + size])
                if data[:4] == FRAME_MAGIC:
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                trained = zstandard.ZstdCompressionDict(data)
            at += 8 + size
            continue
        decoder, parts = zstandard.ZstdDecompressor(dict_data=trained).decompressobj(), []
        try:
            while not decoder.eof and at < len(content):
                parts.append(decoder.decompress(content[at : at + CHUNK]))
                at = min(at + CHUNK, len(content)) - len(decoder.unused_data)
        except zstandard.ZstdError as problem:
            yield start, None, f"damaged frame: {problem}"
            return
        if not decoder.eof:
            yield start, None, "truncated frame"
            return
        yield start, b"".join(parts), None


def parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of one record; raises ValueError where headers, lengths or digests don't hold."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or not version.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    fields = parse_headers(lines)
    if missing := [x for x in ("warc-record-id", "warc-type", "warc-date", "content-length") if not fields.get(x)]:
        raise ValueError(f"missing header {missing[0]}")
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4:
        raise ValueError("content length differs from the record's block")
    if rest[-4:] != b"\r\n\r\n":
        raise ValueError("record does not end in two line breaks")
    block, kind = rest[:-4], fields["warc-type"]
    payload, length = block, len(block)
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = parse_headers(http.split(b"\r\n")[1:]).get("content-length", "")
        length = int(stated) if stated.isdigit() else len(payload)
        if kind != "revisit" and length != len(payload):
            raise ValueError("HTTP content length differs from the payload")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        payload = None
    elif digest and digest != sha1_label(payload):
        raise ValueError("payload digest differs from the payload")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": digest,
        "payload_bytes": length,
        "payload": payload,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives under ``path``; without ``payloads`` they are checked but not returned.

    Spark hands each archive to one task as a whole, so an archive may have up to 2 GB.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for position, record, error in split_frames(memoryview(content.as_buffer())):
                    row = {"archive": name.as_py(), "position": position, "error": error}
                    if record is not None:
                        try:
                            row |= parse_record(record)
                        except ValueError as problem:
                            row["error"] = str(problem)
                    if not payloads:
                        row["payload"] = None
                    rows.append(row)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, READ_SCHEMA)


RECORDS = pa.schema(
    [(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (x.split() for x in READ_SCHEMA.split(", "))]
)


def mark_revisits(scratch: Scratch, records: DataFrame, key: str, least_bytes: int = 0) -> DataFrame:
    """Add ``first_copy``: the largest ``key`` among records with an equal payload, null for that record itself.

    Payloads under ``least_bytes`` are always stored. One row for each payload is
    written before the join, so Spark can split a payload that very many records share.
    """
    digest = F.sha1(F.coalesce("payload", F.lit(b"")))
    large = F.length(F.coalesce("payload", F.lit(b""))) >= least_bytes
    copies = records.filter(large).groupBy(digest.alias("_digest")).agg(F.max(key).alias("first_copy"), F.count("*").alias("_n"))
    copies = scratch.keep(copies.filter("_n > 1").drop("_n"), "payload-copies")
    joined = records.withColumn("_digest", F.when(large, digest)).join(copies, "_digest", "left").drop("_digest")
    return joined.withColumn("first_copy", F.when(F.col("first_copy") != F.col(key), F.col("first_copy")))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the archives back: one row per page with its payload's size and digest.

    Pages with equal HTML are stored once, with the largest page id; the others revisit it.
    """
    scratch = Scratch(spark, "page-archive")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    dictionary = train_dictionary(pages.select("payload"))
    marked = mark_revisits(scratch, pages, "page_id")
    records = marked.select(
        F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("urn:page:"), F.col("first_copy").cast("string")).alias("refers_to"),
        "payload",
    )
    path = scratch.path("archives")
    write_archives(records, path, date="2025-01-01T00:00:00Z", dictionary=dictionary)
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "target_uri",
        "error",
    )
