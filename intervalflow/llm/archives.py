"""Conversion of legacy ARC archives to WARC, and reading WARC back.

ARC records are cut by the length their header line declares; the archive's first
record says which version's header fields follow. Each record gets an identifier, a
timestamp, a type and a payload digest as a WARC crawler would have written them.
Records that repeat a longer payload become revisits of one kept response.

Archives come as rows with their ``path`` and ``content``, as Spark's ``binaryFile`` reader
gives them, so any store that Spark reads will do. WARC files are written with Spark's
text writer, whose line separator is the blank lines that end a record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intervalflow.llm.common import python_ready, small_side, stored
from intervalflow.session import new_run_dir

RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.0\r\n"
FIELDS_V1 = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
RECORD_SCHEMA = (
    "record_id string, record_type string, url string, ip string, captured_at string, content_type string, "
    "http_header binary, payload binary, payload_bytes long, payload_digest string"
)


def read_arc(path: str, content: bytes) -> Iterator[dict]:
    """Records of one archive, plain or gzipped; a record cut off by the end of the file keeps what is left.

    Lines that aren't a record header (blank lines, damaged headers) are skipped.
    """
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    fields, start = FIELDS_V1, 0
    while line := stream.readline():
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        if len(parts) < len(FIELDS_V1) or not parts[-1].isdecimal():
            continue
        header = dict(zip(fields, parts))
        block = stream.read(int(parts[-1]))
        if header["URL"].startswith("filedesc:"):
            described = [x for x in block.decode("utf-8", "replace").splitlines() if x.startswith("URL ")]
            fields = described[0].split(" ") if described else fields
        yield warc_record(path, start, header, block)
        start += 1


def warc_record(path: str, number: int, header: dict[str, str], block: bytes) -> dict:
    """The WARC equivalents of an ARC record's header; ids depend on the archive and the record's place in it."""
    digits = (header["Archive-date"] + "0" * 14)[:14] if header["Archive-date"].isdecimal() else "19700101000000"
    is_http = block.startswith(b"HTTP/")
    head, gap, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    kind = "warcinfo" if header["URL"].startswith("filedesc:") else "response" if is_http else "resource"
    name = hashlib.sha1(f"{path} {number} {header['URL']} {digits}".encode("utf-8", "replace")).hexdigest()
    return {
        "record_id": f"<urn:uuid:{name[:8]}-{name[8:12]}-5{name[13:16]}-a{name[17:20]}-{name[20:32]}>",
        "record_type": kind,
        "url": header["URL"],
        "ip": header["IP-address"],
        "captured_at": f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z",
        "content_type": "application/http; msgtype=response" if is_http else header["Content-type"],
        "http_header": head + gap,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest_of(payload),
    }


def digest_of(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(archives: DataFrame) -> DataFrame:
    """All records of the archives in ``path`` and ``content``; an archive must fit into a task's memory."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, kinds[t]) for n, t in (x.split() for x in RECORD_SCHEMA.split(", "))])
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                held, size = [], 0
                for record in read_arc(path.as_py() or "", content.as_py() or b""):
                    held.append(record)
                    size += record["payload_bytes"]
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    python_ready(archives.sparkSession)
    return archives.select("path", "content").mapInArrow(records, RECORD_SCHEMA)


def write_warc(records: DataFrame, path: str, *, newest: Column, least_bytes: int = 1000) -> None:
    """Write one WARC record per row, as gzipped files.

    Of the responses whose payloads are equal and have ``least_bytes`` at least, the one with
    the largest ``newest`` stays a response; the others become revisits without payload.
    """
    repeatable = (F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes)
    kept = (
        records.where(repeatable).groupBy("payload_digest")
        .agg(F.max(F.struct(newest.alias("rank"), "record_id", "url", "captured_at")).alias("kept"), F.count("*").alias("copies"))
        .where("copies > 1").select(F.col("payload_digest").alias("digest"), "kept")
    )
    kept = small_side(stored(kept, "kept-responses"), 200_000)
    joined = records.join(kept, repeatable & (F.col("payload_digest") == F.col("digest")), "left")
    revisit = F.coalesce(F.col("kept.record_id") != F.col("record_id"), F.lit(False))
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def of_kept(value: Column) -> Column:
        return F.when(revisit, value)

    head = F.concat(
        F.lit(VERSION), field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.col("record_type"))),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", F.col("captured_at")),
        field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.col("payload_digest")),
        field("WARC-Profile", of_kept(F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        field("WARC-Refers-To", of_kept(F.col("kept.record_id"))),
        field("WARC-Refers-To-Target-URI", of_kept(F.col("kept.url"))), field("WARC-Refers-To-Date", of_kept(F.col("kept.captured_at"))),
        field("Content-Type", F.col("content_type")), field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"),
    )
    whole = F.concat(head.cast("binary"), block).cast("string")
    joined.select(whole.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def parse_warc(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record from a file split at record ends.

    A payload may hold the separator itself; pieces are joined until the declared length is reached.
    """
    separator = (RECORD_END + VERSION).encode()
    for piece in pieces:
        head, _, block = piece.removeprefix(VERSION.encode()).partition(b"\r\n\r\n")
        fields = dict(x.partition(": ")[::2] for x in head.decode("utf-8", "replace").split("\r\n"))
        parts, length, declared = [block], len(block), int(fields["Content-Length"])
        while length < declared:
            parts.append(separator + next(pieces))
            length += len(parts[-1])
        yield fields, b"".join(parts)[:declared]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of gzipped WARC files, without their payloads.

    ``payload_digest`` is the declared digest in hexadecimal; ``intact`` tells whether the
    stored payload has it (null for revisits, whose payload is stored elsewhere).
    """
    texts = ("record_id", "record_type", "url", "refers_to", "http_header", "payload_digest")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string()) for n in texts] + [("payload_bytes", pa.int64()), ("intact", pa.bool_())])
        held = []
        for fields, block in parse_warc(piece.as_py() for batch in batches for piece in batch.column(0)):
            is_http = fields.get("Content-Type", "").startswith("application/http")
            head, _, payload = block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
            digest, revisit = fields["WARC-Payload-Digest"], fields["WARC-Type"] == "revisit"
            held.append({
                "record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
                "refers_to": fields.get("WARC-Refers-To"), "http_header": head.decode("latin-1"),
                "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
                "payload_bytes": None if revisit else len(payload), "intact": None if revisit else digest_of(payload) == digest,
            })
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    python_ready(spark)
    lines = spark.read.option("lineSep", RECORD_END + VERSION).text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(records, ", ".join(f"{n} string" for n in texts) + ", payload_bytes long, intact boolean")


def converted_captures(archives: DataFrame, *, key_header: str) -> DataFrame:
    """Convert ARC archives to WARC files in the checkpoint folder and list what these hold.

    The crawler's number of a capture stands in the HTTP header field ``key_header``; the
    largest number among equal payloads keeps its payload. Returns one row per
    response: its key, payload size and digest, record type and the key it refers to.
    """
    spark = archives.sparkSession
    path = f"{new_run_dir(spark, 'warc')}/files"
    pattern = rf"(?im)^{key_header}: *(\d+)"
    write_warc(arc_records(archives), path, newest=F.regexp_extract(F.col("http_header").cast("string"), pattern, 1).cast("long"))
    read = stored(read_warc(spark, path).where("record_type IN ('response', 'revisit')").withColumn("key", F.regexp_extract("http_header", pattern, 1).cast("long")), "captures")
    targets = stored(read.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("target")).distinct(), "targets")
    originals = read.join(small_side(targets, 200_000), F.col("record_id") == F.col("target"), "left_semi").select(
        F.col("record_id").alias("original"), F.col("key").alias("original_key"), F.col("payload_bytes").alias("original_bytes")
    )
    return read.join(originals, F.col("refers_to") == F.col("original"), "left").select(
        "key", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("original_key").alias("refers_to")
    )
