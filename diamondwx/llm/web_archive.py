"""Web archives of Zstandard-compressed WARC records with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; each record is a frame of its
own, and an empty skippable frame follows each. Spark's text writer writes the frames, with that
empty frame as line separator, so archives are committed like any other output, on any storage.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondwx.llm.samples import spread_sample
from diamondwx.llm.stored import stored
from diamondwx.session import output_path
from diamondwx.sources.tables import read_table

#: First bytes of the frame that holds the dictionary, and of the frame between records.
DICTIONARY_MAGIC, SKIPPABLE_MAGIC = 0x184D2A5D, 0x184D2A50
SEPARATOR = struct.pack("<II", SKIPPABLE_MAGIC, 0)
#: Smaller payloads are always stored: a reference would hardly be shorter.
LEAST_SHARED_BYTES = 100
DICTIONARY_BYTES, SAMPLE_PAGES, SAMPLE_BYTES = 1 << 16, 1000, 10_000
#: Bytes of payloads in an archive, which is read back in one piece.
ARCHIVE_BYTES = 64_000_000


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    body = payload if refers_to is None else b""
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": _urn(page_id),
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = _urn(refers_to)
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict[str, str | bytes]:
    """Headers and body of a record; raises ValueError if version, lengths or digest are wrong."""
    head, found, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not found or lines[0] not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("not a WARC record")
    record: dict[str, str | bytes] = dict(line.split(": ", 1) for line in lines[1:])
    length = int(record["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record's length differs from its header")
    record["body"] = rest[:length]
    if record["WARC-Type"] == "response":
        if record["WARC-Payload-Digest"] != f"sha256:{hashlib.sha256(rest[:length]).hexdigest()}":
            raise ValueError("a payload differs from its digest")
    return record


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of one archive, each decoded from its own frame with the leading dictionary."""
    options = {}
    view, at = memoryview(archive), 0
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if len(view) - at >= 8 else (0, 0)
        if magic == DICTIONARY_MAGIC and at == 0:
            content = bytes(view[8 : 8 + size])
            if content[:4] == struct.pack("<I", zstandard.MAGIC_NUMBER):
                content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
            if content:
                options["dict_data"] = zstandard.ZstdCompressionDict(content)
        if SKIPPABLE_MAGIC <= magic <= SKIPPABLE_MAGIC + 15:
            at += 8 + size
            if at > len(view):
                raise ValueError("an archive ends inside a frame")
            continue
        decoder = zstandard.ZstdDecompressor(**options).decompressobj()
        parts = []
        while not decoder.eof:
            if at >= len(view):
                raise ValueError("an archive ends inside a frame")
            piece = view[at : at + (1 << 16)]
            parts.append(decoder.decompress(piece))
            at += len(piece) - len(decoder.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for each row of pages to new archives under path.

    pages has page_id (long), url and html. Of equal payloads of at least LEAST_SHARED_BYTES,
    that of the smallest page_id is a response and the others revisit it; rows that repeat
    that page_id are responses, too. Null texts are empty payloads. An archive holds about
    ``archive_bytes`` of payloads, and its dictionary is built from a bounded sample of pages.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    beginnings = pages.where("html is not null").select("page_id", F.substring("html", 1, SAMPLE_BYTES).alias("text"))
    texts = [row["text"].encode() for row in spread_sample(beginnings, SAMPLE_PAGES, "page_id").collect()]
    try:
        content = zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few pages to choose from
        content = b""

    digests = stored(
        pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes")), "digests"
    )
    first = (
        digests.where(F.col("bytes") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = (
        digests.join(first, "digest")
        .where("page_id != first")
        .select("page_id", "digest", F.col("first").alias("refers_to"))
        .distinct()
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = {"dict_data": zstandard.ZstdCompressionDict(content)} if content else {}
        encoder = zstandard.ZstdCompressor(level=3, write_checksum=True, **options)
        leading = [struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content]
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("page_id", "url", "payload", "digest", "refers_to")]
            frames = [encoder.compress(_record(*row)) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays([pa.array(leading + frames, pa.binary())], ["frame"])
            leading = []

    records = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    archives = (digests.agg(F.sum("bytes")).first()[0] or 0) // archive_bytes + 1
    dealt = [frame.repartition(archives, "page_id", "digest") for frame in (records, revisits)]
    (
        dealt[0]
        .join(dealt[1], ["page_id", "digest"], "left")
        .mapInArrow(encode, "frame binary")
        .select(F.col("frame").cast("string"))
        .write.option("lineSep", SEPARATOR.decode("latin-1"))
        .text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of all archives under path: headers and the decoded payload.

    Columns: page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload
    (null for revisits). A damaged record fails the job.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows, held = [], 0
                for raw in read_frames(archive.as_buffer()):
                    record = parse_record(raw)
                    is_response = record["WARC-Type"] == "response"
                    rows.append(
                        {
                            "page_id": _page_of(record["WARC-Record-ID"]),
                            "url": record["WARC-Target-URI"],
                            "record_type": record["WARC-Type"],
                            "refers_to": _page_of(record.get("WARC-Refers-To")),
                            "payload_digest": record["WARC-Payload-Digest"].removeprefix("sha256:"),
                            "payload_bytes": int(record["X-Payload-Length"]),
                            "payload": record["body"] if is_response else None,
                        }
                    )
                    held += len(raw)
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    text, long = pa.string(), pa.int64()
    schema = pa.schema(
        {
            "page_id": long,
            "url": text,
            "record_type": text,
            "refers_to": long,
            "payload_digest": text,
            "payload_bytes": long,
            "payload": pa.binary(),
        }
    )
    columns = "page_id long, url string, record_type string, refers_to long"
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .load(path)
        .select("content")
        .mapInArrow(decode, f"{columns}, payload_digest string, payload_bytes long, payload binary")
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and list what they hold."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    path = output_path(spark, "archives", uuid.uuid4().hex)
    write_archives(pages, path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
