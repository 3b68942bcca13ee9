"""Convert legacy ARC web archives to WARC, and read WARC archives back."""

from __future__ import annotations

import base64
import contextlib
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedstar.llm.tables import small_side
from feedstar.session import shared_folder

#: The header line of a record in both versions of ARC.  All end in the length of what follows.
ARC_LINES = {
    b"1": re.compile(rb"(?P<url>\S+) (?P<ip>\S+) (?P<date>\d{4,14}) (?P<kind>.+?) (?P<length>\d+)\r?\n"),
    b"2": re.compile(
        rb"(?P<url>\S+) (?P<ip>\S+) (?P<date>\d{4,14}) (?P<kind>.+?) (?P<status>\d+|-) (?P<checksum>\S+) "
        rb"(?P<location>\S+) (?P<offset>\d+|-) (?P<file>\S+) (?P<length>\d+)\r?\n"
    ),
}
HEAD_END = re.compile(rb"\r?\n\r?\n")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of payload that go back to Spark at once.
BATCH_BYTES = 8_000_000

FIELDS = {name: pa.string() for name in ("record_id", "type", "date", "url", "ip", "content_type", "payload_digest", "refers_to", "truncated")}
FIELDS |= {"head": pa.binary(), "payload": pa.binary()}
SCHEMA = ", ".join(f"{name} {'binary' if kind == pa.binary() else 'string'}" for name, kind in FIELDS.items())


def digest(payload: bytes) -> str:
    """The SHA-1 of *payload* as WARC writes it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header, with the empty line that ends it, and the payload."""
    end = HEAD_END.search(block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def _text(value: bytes) -> str:
    return value.decode("utf-8", "replace")


def arc_records(archive: BinaryIO, name: str) -> Iterator[dict]:
    """What each record of an ARC archive says, in the terms of WARC.

    The first record names the version, which settles how the later header
    lines read.  A line that is no header is passed over, so reading goes on
    after a record whose declared length is wrong.  Identifiers come from the
    archive's *name* and the record's number, so a second run gives the same.
    """
    lines, number = [ARC_LINES[b"2"], ARC_LINES[b"1"]], 0
    for line in iter(archive.readline, b""):
        fields = next((m for m in (pattern.fullmatch(line) for pattern in lines) if m), None)
        if not fields:
            continue
        length = int(fields["length"])
        block = archive.read(length)
        url, kind = _text(fields["url"]), _text(fields["kind"])
        about = url.startswith("filedesc:")
        if about and block[:1] in ARC_LINES:
            lines = [ARC_LINES[block[:1]]]
        web = url.lower().startswith(("http:", "https:")) and block.startswith(b"HTTP/")
        head, payload = _split(block) if web else (b"", block)
        # Early archives leave out the end of a date.
        date = _text(fields["date"]) + "00000101000000"[len(fields["date"]) :]
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}",
            "type": "warcinfo" if about else "response" if web else "resource",
            "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
            "url": url, "ip": _text(fields["ip"]), "content_type": "application/http; msgtype=response" if web else kind,
            "payload_digest": digest(payload), "truncated": "unspecified" if len(block) < length else None,
            "head": head, "payload": payload,
        }
        number += 1


def warc_records(archive: BinaryIO, name: str) -> Iterator[dict]:
    """The records of a WARC archive; of a revisit the payload is null."""
    for line in iter(archive.readline, b""):
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        for field in iter(archive.readline, b""):
            if not field.strip():
                break
            key, _, value = _text(field).partition(":")
            fields[key.strip().lower()] = value.strip()
        block = archive.read(int(fields["content-length"]))
        head, payload = _split(block) if fields.get("content-type", "").startswith("application/http") else (b"", block)
        yield {
            "record_id": fields["warc-record-id"].strip("<>"), "type": fields["warc-type"], "date": fields["warc-date"],
            "url": fields.get("warc-target-uri"), "ip": fields.get("warc-ip-address"), "content_type": fields.get("content-type"),
            "payload_digest": fields.get("warc-payload-digest"), "truncated": fields.get("warc-truncated"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "head": head, "payload": None if fields["warc-type"] == "revisit" else payload,
        }


def _until_cut(records: Iterator[dict]) -> Iterator[dict]:
    """*records* up to where a gzipped archive breaks off."""
    with contextlib.suppress(EOFError):
        yield from records


def _read(parse: Callable[[BinaryIO, str], Iterator[dict]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(FIELDS)
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            data = content.as_buffer()
            archive = io.BytesIO(data)
            if data[:2].to_pybytes() == b"\x1f\x8b":
                archive = gzip.GzipFile(fileobj=archive)
            held, size = [], 0
            for record in _until_cut(parse(archive, path.as_py().rpartition("/")[2])):
                held.append(record)
                size += len(record["payload"] or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, schema)


def _archives(spark: SparkSession, path: str, parse: Callable) -> DataFrame:
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(partial(_read, parse), SCHEMA)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC archives below *path*, plain or gzipped, described as WARC does.

    ``head`` is the HTTP header and ``payload`` what follows it; both can be
    empty.  One task reads one archive, which may have up to 2 GB.  A record
    cut short keeps what is there and says so in ``truncated``; of a gzipped
    archive that breaks off, the records before the break are read.
    """
    return _archives(spark, path, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC archives below *path*, with the columns of ``read_arc``."""
    return _archives(spark, path, warc_records)


def mark_revisits(records: DataFrame, latest: Column) -> DataFrame:
    """*records* with the later fetches of a payload pointing to the one that keeps it.

    Of the responses with equal payloads, the one with the largest *latest*
    (null first; then the larger identifier) stays a response.  The others
    become revisits of it, without payload.
    """
    shared_folder(records.sparkSession)
    web = F.col("type") == "response"
    kept = F.max_by(F.struct("record_id", "url", "date"), F.struct(latest, "record_id")).alias("kept")
    repeated = records.where(web).groupBy("payload_digest").agg(F.count("*").alias("copies"), kept).where("copies > 1").drop("copies").checkpoint()
    joined = records.join(small_side(repeated), "payload_digest", "left")
    again = web & (F.col("kept.record_id") != F.col("record_id"))
    return joined.select(
        *(F.col(name) for name in FIELDS if name not in ("type", "refers_to", "payload")),
        F.when(again, "revisit").otherwise(F.col("type")).alias("type"),
        F.when(~F.coalesce(again, F.lit(False)), F.col("payload")).alias("payload"),
        *(F.when(again, F.col(f"kept.{name}")).alias(to) for name, to in (("record_id", "refers_to"), ("url", "refers_to_url"), ("date", "refers_to_date"))),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write what ``mark_revisits`` returns as gzipped WARC 1.1 archives, one a partition."""
    block = F.concat("head", F.coalesce("payload", F.lit(b"")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", F.col("type")), field("WARC-Record-ID", F.format_string("<%s>", "record_id")),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))),
        field("WARC-IP-Address", F.when(F.col("type") != "warcinfo", F.col("ip"))), field("WARC-Payload-Digest", F.col("payload_digest")),
        field("WARC-Truncated", F.col("truncated")), F.when(F.col("refers_to").isNotNull(), f"WARC-Profile: {IDENTICAL}"),
        F.when(F.col("refers_to").isNotNull(), field("WARC-Refers-To", F.format_string("<%s>", "refers_to"))),
        field("WARC-Refers-To-Target-URI", F.col("refers_to_url")), field("WARC-Refers-To-Date", F.col("refers_to_date")),
        field("Content-Type", F.col("content_type")), field("Content-Length", F.octet_length(block).cast("string")),
    )
    # A record ends in two line ends, which the text writer puts after every row; it keeps other bytes as they are.
    record = F.concat(F.concat(header, F.lit("\r\n\r\n")).cast("binary"), block).cast("string")
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, latest: Column | None = None) -> None:
    """Write the ARC archives below *arc_path* as WARC archives in the new folder *warc_path*.

    Equal payloads are stored once, with the latest fetch or, if given, the
    record with the largest *latest*, an expression over ``read_arc``'s columns.
    """
    write_warc(mark_revisits(read_arc(spark, arc_path), F.col("date") if latest is None else latest), warc_path)


def follow_revisits(records: DataFrame) -> DataFrame:
    """*records* with ``original``, the record that a revisit points to or else the record itself.

    *records* needs ``record_id`` and ``refers_to`` and should be cheap to read
    twice.  ``original`` holds its other columns, and is null if the archives
    lack the record.
    """
    others = [name for name in records.columns if name != "refers_to"]
    again = records.where("refers_to is not null")
    wanted = again.groupBy("refers_to").agg(F.count("*").alias("uses"))
    originals = records.join(wanted.select(F.col("refers_to").alias("record_id")), "record_id", "left_semi").select(F.col("record_id").alias("refers_to"), F.struct(*others).alias("original"))
    found = again.join(small_side(originals.checkpoint()), "refers_to", "left").select(*records.columns, "original")
    return found.unionByName(records.where("refers_to is null").withColumn("original", F.struct(*others)))
