"""Write pages to WARC archives and read them back, whole.

Records larger than a segment are written as a first segment and continuation
records.  The reader groups these by the record they continue, orders them by
segment number, checks the total length and takes the payload out of its
chunked transfer framing.  A payload that occurs again is stored once; its
copies are revisit records that name it.

* Null payloads are empty; null addresses leave the target header out.
* Payloads shorter than ``min_shared`` bytes are always stored.
* Of equal payloads the largest id is stored.  Different pages must have
  different ids; rows without one are left out.
* A page delivered repeatedly has a record for each of its rows.
* An empty table gives no archive and an empty result.
* A record whose segments are missing or don't add up raises an error.
"""

from __future__ import annotations

import gzip
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnus.session import materialize, run_folder

VERSION = "WARC/1.1\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORDS = (
    "record_id string, type string, refers_to string, payload_digest string, "
    "origin_id string, segment int, total_length long, block binary"
)


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _slices(data: Column, size: int) -> Column:
    """``data`` cut into pieces of ``size`` bytes; one empty piece if it is empty."""
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(data), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda start: F.substring(data, start, F.lit(size)))


def _chunked(payload: Column, size: int = 1 << 14) -> Column:
    """``payload`` in chunked transfer framing."""
    crlf = F.lit(b"\r\n")
    frame = lambda chunk: F.concat(F.hex(F.octet_length(chunk)).cast("binary"), crlf, chunk, crlf)
    empty = F.lit(b"")
    body = F.aggregate(F.filter(_slices(payload, size), lambda c: F.octet_length(c) > 0), empty, lambda all_, c: F.concat(all_, frame(c)))
    return F.concat(body, F.lit(b"0\r\n\r\n"))


def with_first_copies(pages: DataFrame, min_shared: int) -> DataFrame:
    """``id``, ``digest`` and, for copies of another page's payload, ``refers_to``.

    Digests are counted before the join, so a payload that fills a third of
    the table is one row on the other side.
    """
    keys = materialize(pages.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("n")), "digests")
    shared = keys.where(F.col("n") >= min_shared).groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    shared = materialize(shared.select("digest", "kept"), "shared")
    refers_to = F.when((F.col("n") >= min_shared) & (F.col("kept") != F.col("id")), F.col("kept"))
    return keys.join(shared, "digest", "left").select("id", "digest", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_shared: int = 1000, segment_bytes: int = 1 << 16, archive_bytes: int = 1 << 26) -> None:
    """Write ``pages`` (``id, url, payload``) to gzipped archives of about ``archive_bytes`` each in ``folder``.

    The folder must be new.  Record ids are ``<urn:page:ID>``, and
    ``<urn:page:ID;N>`` for the ``N``-th row of a page delivered repeatedly.
    """
    pages = pages.withColumn("payload", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")))
    copies = with_first_copies(pages, min_shared)
    urn = lambda *parts: F.concat(F.lit("<urn:page:"), *[part.cast("string") for part in parts], F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit(b"")).otherwise(_chunked(F.col("payload")))
    block = F.concat(F.lit(HTTP_HEAD).cast("binary"), body)
    # One exchange deals the payloads to the archives and serves the join as well.
    archives = 1 + (pages.agg(F.sum(F.octet_length("payload"))).first()[0] or 0) // archive_bytes
    records = pages.repartition(archives, "id").join(copies.repartition(archives, "id").dropDuplicates(["id"]), "id")
    row = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    records = records.withColumn("row", row).withColumn("block", block)
    records = records.withColumn("total", F.octet_length("block")).select("*", F.posexplode(_slices(F.col("block"), segment_bytes)).alias("at", "part"))

    own = F.concat(F.col("id").cast("string"), F.when(F.col("row") > 1, F.concat(F.lit(";"), F.col("row").cast("string"))).otherwise(""))
    segmented, first = F.col("total") > segment_bytes, F.col("at") == 0
    last = (F.col("at") + 1) * segment_bytes >= F.col("total")
    head = F.concat(
        F.lit(VERSION),
        _header("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.when(first, urn(own)).otherwise(urn(own, F.lit(":"), F.col("at")))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        _header("WARC-Refers-To", F.when(first, urn(F.col("refers_to")))),
        _header("WARC-Profile", F.when(first & revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Segment-Number", F.when(segmented, F.col("at") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~first, urn(own))),
        _header("WARC-Segment-Total-Length", F.when(segmented & last, F.col("total"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("part")),
        F.lit("\r\n"),
    )
    # A record ends in two line breaks: one here, one from the text writer.
    lines = records.select(F.concat(head.cast("binary"), "part", F.lit(b"\r\n")).cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)


def parse_archive(content: bytes) -> list[tuple]:
    """The records of one archive, in the columns of ``RECORDS``."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    records, at = [], 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        block = data[end + 4 : end + 4 + length]
        if len(block) < length:
            raise ValueError(f"{fields['WARC-Record-ID']} is cut off")
        total = fields.get("WARC-Segment-Total-Length")
        records.append(
            (
                fields["WARC-Record-ID"],
                fields["WARC-Type"],
                fields.get("WARC-Refers-To"),
                fields.get("WARC-Payload-Digest"),
                fields.get("WARC-Segment-Origin-ID"),
                int(fields["WARC-Segment-Number"]) if "WARC-Segment-Number" in fields else None,
                int(total) if total else None,
                block,
            )
        )
        at = end + 4 + length
    return records


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, without its chunked transfer framing; revisits have none."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not body or not re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        return body
    chunks, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, type, refers_to, payload_digest, payload`` of every record in ``folder``.

    Each archive is parsed by one task; only segments are shuffled.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                records = parse_archive(content)
                for i in range(0, len(records), 1000):
                    rows = pd.DataFrame(records[i : i + 1000], columns=[c.split()[0] for c in RECORDS.split(", ")])
                    yield rows.astype({"segment": "Int32", "total_length": "Int64"})

    records = files.mapInPandas(parse, RECORDS)
    whole = records.where("segment is null")
    parts = F.array_sort(F.collect_list(F.struct("segment", "type", "refers_to", "payload_digest", "block")))
    joined = (
        records.where("segment is not null")
        .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(parts.alias("parts"), F.max("total_length").alias("total"))
        .withColumn("block", F.aggregate("parts.block", F.lit(b""), lambda a, b: F.concat(a, b)))
    )
    complete = (F.octet_length("block") == F.col("total")) & (F.element_at("parts.segment", -1) == F.size("parts"))
    message = F.concat(F.lit("segments are missing of "), "record_id")
    joined = joined.select(
        "record_id",
        *[F.col("parts")[0][c].alias(c) for c in ("type", "refers_to", "payload_digest")],
        F.when(F.coalesce(complete, F.lit(False)), F.col("block")).otherwise(F.raise_error(message).cast("binary")).alias("block"),
    )
    payload = F.udf(http_payload, "binary", useArrow=True)
    columns = ["record_id", "type", "refers_to", "payload_digest"]
    return whole.select(*columns, "block").unionByName(joined).select(*columns, payload("block").alias("payload"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to``, with the full payload's figures for revisits too.

    The responses are few against their copies; both sides are written first,
    so that Spark can split a response whose copies fill the table.
    """
    records = materialize(records, "records")
    responses = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    responses = materialize(responses.dropDuplicates(["refers_to"]), "responses")
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(responses, "refers_to", "left")
    return records.where("record_type = 'response'").unionByName(revisits.select(*records.columns))
