"""Writing web pages as WARC archives and reading them back in bounded memory.

A payload longer than a segment is stored as a record and its continuation
records, and a payload that another page already has is stored once: later
pages revisit it. Reading returns a table of chunks, one row per record and
chunk number, with the length and SHA-256 digest of the payload so far, so no
task ever holds a whole oversized payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 18
SMALLEST_REVISIT = 100
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

CHUNKS = """record_id string, record_type string, refers_to string, url string, chunk long, last boolean,
    payload_bytes long, payload_digest string, intact boolean, data binary"""


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one WARC record per row below ``path``, as gzipped archives.

    Of rows with equal payloads of at least 100 bytes, those with the smallest
    id are responses and the others revisit it. Null html is an empty payload;
    a null id is written as 'null' and never revisited unless all ids of its
    group are null, and then each such row is a response. Rows that repeat the
    smallest id are responses too. Other columns are ignored.
    """
    spark = pages.sparkSession
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload")))
    first = (rows.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")))
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("null")), F.lit(">"))
    part = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("null")), F.lit(":"),
                    (F.col("segment") + 1).cast("string"), F.lit(">"))
    segments = rows.withColumn("n_segments", F.greatest(F.lit(1), F.ceil(F.octet_length("payload") / segment_bytes))
                               .cast("int"))
    segments = segments.select("*", F.explode(F.sequence(F.lit(0), F.col("n_segments") - 1)).alias("segment"))
    is_first, is_last = F.col("segment") == 0, F.col("segment") == F.col("n_segments") - 1
    split = F.col("n_segments") > 1
    body = F.concat(F.when(is_first, F.lit(HTTP_HEAD.encode())).otherwise(F.lit(b"")),
                    F.expr(f"substring(payload, segment * {segment_bytes} + 1, {segment_bytes})"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(~is_first, "continuation").when(F.col("refers_to").isNotNull(), "revisit")
              .otherwise("response")),
        _line("WARC-Record-ID", F.when(is_first, name).otherwise(part)),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("X-Payload-Length", F.col("size").cast("string")),
        _line("WARC-Refers-To", F.when(is_first, F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"),
                                                          F.lit(">")))),
        _line("WARC-Segment-Number", F.when(split, (F.col("segment") + 1).cast("string"))),
        _line("WARC-Segment-Origin-ID", F.when(~is_first, name)),
        _line("WARC-Segment-Total-Length", F.when(split & is_last, F.col("size").cast("string"))),
        _line("Content-Type", F.when(is_first, F.lit("application/http;msgtype=response"))),
        _line("Content-Length", F.octet_length("body").cast("string")), F.lit("\r\n"))
    # the writer ends each row with the line feed that closes the record
    record = F.concat(head.cast("binary"), F.col("body"), F.lit(b"\r\n\r")).cast("string")
    (segments.withColumn("body", body).select(record.alias("record"))
     .write.option("lineSep", "\n").option("compression", "gzip").text(path))


def _headers(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The header fields of the next record, by lower-case name; None at the end of the archive."""
    while (line := stream.readline()) and not line.startswith(b"WARC/"):
        pass
    if not line:
        return None
    fields = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def read_chunks(content: bytes, with_data: bool = True) -> Iterator[dict]:
    """The payload chunks of one archive, gzipped or not, in order.

    Continuation records carry on the chunk numbers and the digest of the
    record before them. A record without a payload has one empty chunk.
    """
    raw = io.BytesIO(content)
    stream = gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw
    digest, size, chunk = hashlib.sha256(), 0, 0
    record: dict = {}
    while (fields := _headers(stream)) is not None:
        left = int(fields["content-length"])
        if fields["warc-type"] != "continuation":
            digest, size, chunk = hashlib.sha256(), 0, 0
            record = {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
                      "refers_to": fields.get("warc-refers-to"), "url": fields.get("warc-target-uri")}
            if fields.get("content-type", "").startswith("application/http"):
                while left > 0 and (line := stream.readline()):
                    left -= len(line)
                    if not line.strip():
                        break
        declared = fields.get("warc-payload-digest", "").removeprefix("sha256:")
        ends = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
        while True:
            data = stream.read(min(left, CHUNK_BYTES))
            left = left - len(data) if data else 0
            digest.update(data)
            size += len(data)
            last = ends and not left
            revisit = record["record_type"] == "revisit"
            yield record | {
                "chunk": chunk, "last": last,
                "payload_bytes": int(fields.get("x-payload-length", size)) if revisit else size,
                "payload_digest": declared if revisit else digest.hexdigest(),
                "intact": not last or revisit or digest.hexdigest() == declared,
                "data": data if with_data else None,
            }
            chunk += 1
            if not left:
                break


def read_archives(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The chunk table of all archives below ``path``.

    Columns: ``record_id``, ``record_type``, ``refers_to`` (record ids in angle
    brackets), ``url``, ``chunk`` (from 0), ``last``, ``payload_bytes`` and
    ``payload_digest`` up to and with this chunk (of the revisited payload for
    revisits), ``intact`` (false where a whole payload differs from its declared
    digest) and ``data``, null unless ``with_data``. An archive is one value of
    Spark's binary file source, so it may have 2 GB compressed.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for row in read_chunks(content.as_py(), with_data):
                    rows.append(row)
                    held += len(row["data"] or b"")
                    if held > 8 * CHUNK_BYTES or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("url", pa.string()), ("chunk", pa.int64()), ("last", pa.bool_()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()),
                        ("data", pa.binary())])
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, CHUNKS)
