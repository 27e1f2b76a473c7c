"""Conversion of legacy ARC archives to WARC.

An ARC file opens with a version block that says which fields its record lines
have; each record is such a line, then as many bytes as it declares. The
converter gives every record the identifier, time, type and digests that a
WARC record needs, and stores repeated payloads once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import materialize

# Fields of a record line by ARC version; the last one is always the length.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset",
        "filename", "length"),
}
# A WARC file is read as a whole, so it is closed once it is this large.
FILE_BYTES = 32 << 20
# Rows passed on at a time hold no more than this, but for a single larger one.
TABLE_BYTES = 16 << 20
RECORD_END = b"\r\n\r\n"
# Ends each file: a gzip member of nothing, which readers pass over.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)

ARC_SCHEMA = ("record_id string, date string, type string, url string, ip string, "
              "content_type string, http_headers binary, payload binary, payload_bytes long, "
              "payload_digest string")
WARC_SCHEMA = ("record_id string, date string, type string, url string, refers_to string, "
               "http_headers string, payload_bytes long, payload_digest string")


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def inflated(content: bytes) -> io.BufferedIOBase:
    """An archive's bytes as a stream, decompressed where they are gzip members."""
    stream = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=stream)) if content[:2] == b"\x1f\x8b" else stream


def warc_date(date: str) -> str:
    """ISO time of an ARC date, which has 14 digits, or 12 without seconds."""
    digits = (re.sub(r"\D", "", date) + "00")[:14] if len(date) == 12 else date
    if not re.fullmatch(r"\d{14}", digits):
        return "1970-01-01T00:00:00Z"
    year, rest = digits[:4], [digits[i:i + 2] for i in range(4, 14, 2)]
    return "{}-{}-{}T{}:{}:{}Z".format(year, *rest)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header block, with its closing empty line, and payload of an HTTP response."""
    if block.startswith(b"HTTP/") and (end := re.search(rb"\r?\n\r?\n", block)):
        return block[:end.end()], block[end.end():]
    return b"", block


def parse_arc(name: str, content: bytes) -> Iterator[tuple]:
    """Records of one ARC archive as rows of ``ARC_SCHEMA``, without its version block.

    A record cut short at the end of the archive keeps what is there. A line
    that is no record line ends the archive.
    """
    stream = inflated(content)
    offset = 0
    fields = ARC_FIELDS[1]
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc://"):
            values = values[-1:]
        if not values[-1].isdigit() or len(values) not in (1, len(fields)):
            return
        block = stream.read(int(values[-1]))
        offset += len(block)
        if len(values) == 1:  # its first number is the version
            version = block.split(b" ", 1)[0].strip()
            fields = ARC_FIELDS.get(int(version) if version.isdigit() else 1, ARC_FIELDS[1])
            continue
        record = dict(zip(fields, values))
        headers, payload = split_http(block)
        identity = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}>"
        yield (identity, warc_date(record["date"]), "response" if headers else "resource",
               record["url"], record["ip"], record["content_type"], headers, payload, len(payload),
               digest(payload))


def warc_record(record: dict) -> bytes:
    """One WARC record; a revisit holds the HTTP headers alone."""
    revisit = record["refers_to"] is not None
    block = record["http_headers"] + (b"" if revisit else record["payload"])
    http = bool(record["http_headers"])
    fields = [
        ("WARC-Type", "revisit" if revisit else record["type"]),
        ("WARC-Record-ID", record["record_id"]),
        ("WARC-Date", record["date"]),
        ("WARC-Target-URI", record["url"]),
        ("WARC-IP-Address", record["ip"]),
        ("WARC-Payload-Digest", f"sha1:{record['payload_digest']}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("X-Payload-Length", record["payload_bytes"]),
        ("Content-Type", "application/http; msgtype=response" if http else record["content_type"]),
        ("Content-Length", len(block)),
    ]
    if revisit:
        fields[1:1] = [("WARC-Refers-To", record["refers_to"]),
                       ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/"
                        "identical-payload-digest")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block


def parse_warc(content: bytes) -> Iterator[tuple]:
    """Records of one WARC archive as rows of ``WARC_SCHEMA``; digests are computed anew."""
    stream = inflated(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        headers, payload = split_http(stream.read(int(fields["content-length"])))
        revisit = fields["warc-type"] == "revisit"
        size = int(fields["x-payload-length"]) if revisit else len(payload)
        found = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload)
        yield (fields["warc-record-id"], fields["warc-date"], fields["warc-type"],
               fields.get("warc-target-uri"), fields.get("warc-refers-to"),
               headers.decode("utf-8", "replace"), size, found)


def _parsed(files: DataFrame, parse, schema: str, dropped: tuple[str, ...] = ()) -> DataFrame:
    """Rows that ``parse(name, content)`` finds in ``files`` (``name``, ``content``)."""
    fields = [field.split() for field in schema.split(", ")]
    kept = [i for i, (name, _) in enumerate(fields) if name not in dropped]

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}

        def table(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], kinds[fields[i][1]]) for i in kept],
                [fields[i][0] for i in kept])

        for batch in batches:
            for name, content in zip(*batch.columns):
                rows, size = [], 0
                for row in parse(name.as_py(), content.as_py() or b""):
                    rows.append(row)
                    size += sum(len(row[i]) for i in kept if isinstance(row[i], bytes))
                    if len(rows) == 500 or size > TABLE_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    return files.select("name", "content").mapInArrow(
        read, ", ".join(" ".join(fields[i]) for i in kept))


def _key(header: str):
    """The number that an HTTP header holds, else null."""
    text = F.regexp_extract(F.col("http_headers").cast("string"), rf"(?im)^{header}: *(-?\d+)", 1)
    return F.when(text != "", text.cast("long"))


def write_warc(archives: DataFrame, path: str, key_header: str, least_bytes: int = 0) -> None:
    """Convert ``archives`` (``name``, ``content``: ARC files) to WARC files in ``path``.

    Of records whose payloads are equal and have at least ``least_bytes``, the
    one with the smallest number in HTTP header ``key_header`` (then the
    smallest identifier) keeps the payload, and the others become revisits of
    it. A null content is an empty archive. The same archives always give the
    same records, so a lost task may be repeated. Every record is a gzip member
    of its own, as readers that jump to single records expect.
    """
    known = _parsed(archives, parse_arc, ARC_SCHEMA, ("payload", "url", "ip")).filter(
        F.col("payload_bytes") >= least_bytes).select(
        "payload_digest", F.struct(_key(key_header).isNull().alias("unknown"),
                                   _key(key_header).alias("key"), "record_id").alias("rank"))
    known = materialize(known, "payloads")
    first = known.groupBy("payload_digest").agg(F.min("rank").alias("first"))
    revisits = known.join(first, "payload_digest").filter(
        F.col("rank.record_id") != F.col("first.record_id")).select(
        F.col("rank.record_id").alias("record_id"), F.col("first.record_id").alias("refers_to"))
    records = _parsed(archives, parse_arc, ARC_SCHEMA).join(revisits, "record_id", "left")

    def render(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def file(members):
            return pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["value"])

        members, size = [], 0
        for batch in batches:
            for at in range(batch.num_rows):
                record = batch.slice(at, 1).to_pylist()[0]
                members.append(gzip.compress(warc_record(record) + RECORD_END, 6, mtime=0))
                size += len(members[-1])
                if size >= FILE_BYTES:
                    yield file(members)
                    members, size = [], 0
        if members:
            yield file(members)

    # One row is one file. As Latin-1, the option's characters are the very bytes.
    (records.mapInArrow(render, "value binary").select(F.col("value").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
     .option("maxRecordsPerFile", 1).text(path))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in ``path``, without payloads: ``WARC_SCHEMA``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload,
    for revisits too.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("name"), "content")
    return _parsed(files, lambda _, content: parse_warc(content), WARC_SCHEMA)


def convert_archives(archives: DataFrame, path: str, key_header: str, least_bytes: int = 0
                     ) -> DataFrame:
    """Write ``archives`` as WARC to ``path``, and return what the new files hold.

    Returns ``key`` (the number in HTTP header ``key_header``),
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``
    (the key of the record that a revisit points to, else null), one row per
    record. No archives give no rows.
    """
    write_warc(archives, path, key_header, least_bytes)
    records = materialize(read_warc(archives.sparkSession, path).select(
        "record_id", "type", "refers_to", _key(key_header).alias("key"), "payload_bytes",
        "payload_digest"), "warc-records")
    origins = records.filter("type != 'revisit'").select(
        F.col("record_id").alias("_id"), F.col("key").alias("_key"))
    return records.join(origins, F.col("refers_to") == F.col("_id"), "left").select(
        "key", "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.col("_key").alias("refers_to"))
