"""Converts legacy ARC web archives to WARC, and reads WARC archives back.

An ARC file opens with a version block that names the fields of its record headers: five in
version 1, ten in version 2. Each record is a header line, the declared number of bytes, and a line
feed. The WARC record made from it gets a stable identifier, an ISO date, a type, the HTTP or plain
content type and a SHA-1 digest of its payload. Records that repeat a payload become ``revisit``
records that refer to the one kept.

Archives are written as gzip files with a bounded number of records each, through Spark's text
writer: a record is one row, and the blank lines that end a WARC record separate the rows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varlake.sources.scratch import materialize

RECORDS_PER_FILE = 2_000
BATCH_BYTES = 16 << 20
"""Bytes of payloads that a task takes out of an archive at a time."""
MIN_REVISIT_BYTES = 1_000
"""Smaller payloads are stored again rather than referred to."""
# Fields of a record's header line, by version of the archive.
ARC_FIELDS = {
    "1": "uri ip date mime length".split(),
    "2": "uri ip date mime status checksum location offset filename length".split(),
}
_RECORD = "uri string, ip string, date string, mime string, record_id string, digest string, payload binary"
_NAMES = ["uri", "ip", "date", "mime", "record_id", "digest", "payload"]
_HTTP_URI = "(?i)^https?://"
_HTTP_TYPE = "application/http"


def _opened(data: bytes) -> io.BufferedIOBase:
    """An archive as a stream, which unpacks no more than is read."""
    return gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)


def _batches(rows: Iterable[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of about ``BATCH_BYTES``. The last column is the payload, the others are text."""
    waiting, size = [], 0
    for row in chain(rows, [None]):
        if waiting and (row is None or size >= BATCH_BYTES):
            columns = list(zip(*waiting))
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns[:-1]), pa.array(columns[-1], pa.binary())], names=names)
            waiting, size = [], 0
        if row is not None:
            waiting.append(row)
            size += len(row[-1])


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record in an ARC file, by the lengths the headers declare.

    The version is read from the opening ``filedesc:`` record. A header line with the wrong number
    of fields or without a length is a ValueError: nothing after it can be placed.
    """
    fields, stream = ARC_FIELDS["1"], _opened(data)
    for line in iter(stream.readline, b""):
        if not (text := line.decode("utf-8", "replace").rstrip("\r\n")):
            continue
        parts = text.split(" ")
        first = parts[0].startswith("filedesc:")
        if not parts[-1].isdigit() or not first and len(parts) != len(fields):
            raise ValueError(f"no ARC record header at byte {stream.tell() - len(line)}: {text[:200]}")
        content = stream.read(int(parts[-1]))
        if first:
            fields = ARC_FIELDS[content.split(b" ", 1)[0].decode()]
        else:
            yield dict(zip(fields, parts)), content


def _payload(content: bytes, http: bool) -> bytes:
    """The body of a stored HTTP response, or all of any other content.

    Only a record declared as ``http`` can hold a response; some of these are without a status line and headers.
    """
    return content.partition(b"\r\n\r\n")[2] if http and content.startswith(b"HTTP/") else content


def _iso_date(stamp: str) -> str:
    """A 14-digit ARC date, or a shorter one filled up, in WARC's form."""
    s = stamp + "00000101000000"[len(stamp) :]
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:14]}Z"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ARC files under ``path``: ``uri``, ``ip``, ``date`` (ISO), ``mime``,
    ``record_id`` and ``digest`` as WARC has them, and ``payload`` (all that was stored)."""

    def rows(name: str, data: bytes) -> Iterator[tuple]:
        for number, (header, content) in enumerate(arc_records(data)):
            http = bool(re.match(_HTTP_URI, header["uri"])) or header["mime"].lower().startswith(_HTTP_TYPE)
            digest = "sha1:" + base64.b32encode(hashlib.sha1(_payload(content, http)).digest()).decode()
            record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{header["uri"]} {header["date"]} {number} {name}')}>"
            yield header["uri"], header["ip"], _iso_date(header["date"]), header["mime"], record_id, digest, content

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column(0), batch.column(1)):
                yield from _batches(rows(path.as_py().rpartition("/")[2], data.as_py()), _NAMES)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, _RECORD)


def _header(*lines: tuple[str, Column]) -> Column:
    """WARC header lines; those with a NULL value are left out."""
    return F.concat(F.lit("WARC/1.1"), *[F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")) for name, value in lines], F.lit("\r\n\r\n"))


def write_warc(records: DataFrame, path: str, prefer: Column | None = None, min_revisit: int = MIN_REVISIT_BYTES) -> None:
    """Writes ``records``, as :func:`read_arc` gives them, as WARC files under ``path``.

    Of records with equal payloads of at least ``min_revisit`` bytes, the one with the largest
    ``prefer`` (a column over ``records``; their date unless given) keeps it; the others become revisits of
    it. Ties go to the largest record id.
    """
    spark = records.sparkSession
    http = F.col("uri").rlike(_HTTP_URI) & F.startswith(F.col("payload"), F.lit(b"HTTP/"))
    ranked = records.withColumn("rank", F.struct((F.col("date") if prefer is None else prefer).alias("first"), "record_id"))
    large = ranked.where(F.octet_length("payload") >= min_revisit)
    keepers = large.groupBy("digest").agg(F.max(F.struct("rank", "uri", "date")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    keepers = materialize(spark, keepers, "payloads").select("digest", "kept")
    joined = ranked.join(keepers, "digest", "left")
    revisit = F.col("kept").isNotNull() & (F.col("kept.rank.record_id") != F.col("record_id")) & (F.octet_length("payload") >= min_revisit)
    content = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    only = lambda value: F.when(revisit, value)
    header = _header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", F.col("date")), ("WARC-Target-URI", F.col("uri")), ("WARC-IP-Address", F.col("ip")),
        ("WARC-Payload-Digest", F.col("digest")),
        ("WARC-Profile", only(F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("WARC-Refers-To", only(F.col("kept.rank.record_id"))), ("WARC-Refers-To-Target-URI", only(F.col("kept.uri"))),
        ("WARC-Refers-To-Date", only(F.col("kept.date"))),
        ("Content-Type", F.when(http, f"{_HTTP_TYPE};msgtype=response").otherwise(F.col("mime"))),
        ("Content-Length", F.octet_length(content).cast("string")),
    )
    lines = joined.select(F.concat(header.cast("binary"), content).cast("string").alias("value"))
    lines.write.option("compression", "gzip").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each record in a WARC file, by declared length."""
    stream = _opened(data)
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {stream.tell() - len(first)}")
        lines = iter(lambda: stream.readline().decode("utf-8", "replace").rstrip("\r\n"), "")
        header = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        yield header, stream.read(int(header["content-length"]))
        stream.read(4)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``: ``record_id``, ``record_type``, ``uri``,
    ``digest``, ``refers_to`` (a record id, for revisits) and ``payload``, without HTTP headers."""
    names = ["record_id", "record_type", "uri", "digest", "refers_to"]
    fields = ["warc-record-id", "warc-type", "warc-target-uri", "warc-payload-digest", "warc-refers-to"]

    def rows(data: bytes) -> Iterator[tuple]:
        for header, content in warc_records(data):
            yield *map(header.get, fields), _payload(content, header.get("content-type", "").lower().startswith(_HTTP_TYPE))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                yield from _batches(rows(data.as_py()), [*names, "payload"])

    schema = ", ".join(f"{n} string" for n in names) + ", payload binary"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Metadata of WARC ``records`` with each payload's size and hex SHA-1, those of revisits taken
    from the record they refer to: ``uri``, ``record_type``, ``payload_bytes``, ``payload_digest``
    and ``refers_to_uri`` (NULL unless a revisit)."""
    spark = records.sparkSession
    facts = records.select("record_id", "record_type", "uri", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    facts = materialize(spark, facts, "records")
    revisits = facts.where("record_type = 'revisit'").select("uri", "record_type", "refers_to")
    named = revisits.select(F.col("refers_to").alias("record_id")).distinct()
    kept = facts.join(named, "record_id").select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest", F.col("uri").alias("refers_to_uri"))
    stored = facts.where("record_type <> 'revisit'").withColumn("refers_to_uri", F.lit(None).cast("string"))
    columns = ["uri", "record_type", "payload_bytes", "payload_digest", "refers_to_uri"]
    return stored.select(columns).union(revisits.join(kept, "refers_to", "left").select(columns))
