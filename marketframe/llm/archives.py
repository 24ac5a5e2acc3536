"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block that says which header line its records have; each record
is that line and as many bytes as it declares.  The converter parses both versions and synthesises
what WARC asks for and ARC lacks: record ids, ISO timestamps, record types and digests.  Of captures
with equal payloads the latest becomes a ``response``, the others ``revisit`` it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import common

FIELDS = {
    b"1": ["url", "ip", "date", "type", "length"],
    b"2": ["url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename",
           "length"],
}
"""Header fields of an ARC record by the version of its file."""
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
CAPTURES = ("record_id string, url string, ip string, date string, type string, http binary, "
            "payload binary, payload_bytes long, payload_digest string")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC writes it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_arc(name: str, content: bytes) -> Iterator[dict[str, object]]:
    """The captures in one ARC file, gzipped or not; ValueError where it breaks the format."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, []
    while at < len(content):
        if content[at] == 10:  # a line feed parts records
            at += 1
            continue
        start, end = at, content.find(b"\n", at)
        line = content[at:end].split(b" ")
        if end < 0 or not line[-1].isdigit() or fields and len(line) != len(fields):
            raise ValueError(f"{name}: no record header at byte {at}")
        at = end + 1 + int(line[-1])
        body = content[end + 1:at]
        if at > len(content):
            raise ValueError(f"{name}: the record at byte {start} is cut off")
        if not fields:
            fields = FIELDS.get(body.split(b" ", 1)[0])
            if fields is None or not line[0].startswith(b"filedesc:"):
                raise ValueError(f"{name}: no version block")
            continue
        head = dict(zip(fields, (x.decode("utf-8", "replace") for x in line), strict=True))
        http, gap, payload = (body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/")
                              else (b"", b"", body))
        sha1 = digest(payload)
        yield {"record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}>",
               **{k: head[k] for k in ("url", "ip", "date", "type")}, "http": http + gap,
               "payload": payload, "payload_bytes": len(payload), "payload_digest": sha1}


def read_captures(arcs: DataFrame) -> DataFrame:
    """The captures of all ARC files given as ``name, content``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "binary": pa.binary(),
                                            "long": pa.int64()}[c.split()[1]])
                            for c in CAPTURES.split(", ")])
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"], strict=True):
                rows = list(read_arc(name.as_py(), content.as_py() or b""))
                table = pa.RecordBatch.from_pylist(rows, schema)
                yield from common.text_slices(table, "payload")

    return arcs.select("name", "content").mapInArrow(run, CAPTURES)


def warc_record(capture: dict[str, object]) -> bytes:
    """One WARC record without the line ends that close it."""
    date = str(capture["date"])[:14].ljust(14, "0")
    revisit = capture["refers_to"] is not None
    block = capture["http"] if revisit else capture["http"] + capture["payload"]
    kind = ("application/http; msgtype=response" if capture["http"]
            else str(capture["type"]))
    lines = {
        "WARC-Type": "revisit" if revisit else "response" if capture["http"] else "resource",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": datetime.strptime(date, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": capture["url"], "WARC-IP-Address": capture["ip"],
        "WARC-Payload-Digest": f"sha1:{capture['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        **({"WARC-Refers-To": capture["refers_to"], "WARC-Profile": PROFILE} if revisit else {}),
        "X-Payload-Length": capture["payload_bytes"],
        "Content-Type": kind, "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items())
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block


def write_warcs(arcs: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Convert ARC files (``name, content``) to gzipped WARC files in ``path``.

    Payloads of at least ``least_bytes`` are stored once.  Equal dates are told apart by record id.
    Spark's writer ends each row with the bytes that end a WARC record, and commits whole files.
    """
    captures = read_captures(arcs)
    light = common.staged(captures.select("record_id", "date", "payload_bytes", "payload_digest"),
                          "captures")
    groups = common.staged(light.where(F.col("payload_bytes") >= least_bytes)
                           .groupBy("payload_digest").agg(
                               F.max(F.struct("date", "record_id"))["record_id"].alias("kept"),
                               F.count("*").alias("n_rows")).where("n_rows > 1"), "payloads")
    repeated = light.where(F.col("payload_bytes") >= least_bytes).join(
        groups, "payload_digest", "left_semi")
    revisits = (common.join_groups(repeated, groups, "payload_digest")
                .where("record_id != kept").select("record_id", F.col("kept").alias("refers_to")))

    def convert(batch: pa.RecordBatch) -> dict:
        return {"record": pa.array(map(warc_record, batch.to_pylist()), pa.binary())}

    rows = captures.join(revisits, "record_id", "left")
    (common.map_texts(rows, convert, "record binary", "payload")
     .select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in an unzipped WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        first, *lines = content[at:end].decode().split("\r\n")
        if not re.fullmatch(r"WARC/1\.\d", first):
            raise ValueError(f"no WARC record at byte {at}")
        head = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(head["Content-Length"])
        yield head, content[end + 4:at]
        at += len(RECORD_END)


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """The records in all WARC files of ``path``, each payload checked against its digest.

    Returns ``record_id, record_type, url, refers_to, http, payload_bytes, payload_digest``; for a
    revisit, the last two describe the payload that it refers to.
    """
    schema = ("record_id string, record_type string, url string, refers_to string, http string, "
              "payload_bytes long, payload_digest string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for head, block in parse_warc(gzip.decompress(content.as_py())):
                    http, _, payload = (block.partition(b"\r\n\r\n")
                                        if "http" in head["Content-Type"] else (b"", b"", block))
                    sha1, size = (digest(payload), len(payload)) if "WARC-Refers-To" not in head \
                        else (head["WARC-Payload-Digest"][5:], int(head["X-Payload-Length"]))
                    if sha1 != head["WARC-Payload-Digest"][5:]:
                        raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
                    rows.append((head["WARC-Record-ID"], head["WARC-Type"], head["WARC-Target-URI"],
                                 head.get("WARC-Refers-To"), http.decode("utf-8", "replace"),
                                 size, sha1))
                if rows:
                    names = [c.split()[0] for c in schema.split(", ")]
                    types = [pa.int64() if " long" in c else pa.string()
                             for c in schema.split(", ")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types,
                                                        strict=True)], names)

    return (spark.read.format("binaryFile").load(path).where("length > 0").select("content")
            .mapInArrow(run, schema))
