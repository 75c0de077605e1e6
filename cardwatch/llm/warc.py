"""WARC archives written and read as a table of bounded chunks.

A page's record is cut into segments of at most ``chunk_chars`` characters, as
the WARC format provides for long records: the first keeps its type, the
others are ``continuation`` records that name the first.  Spark's text writer
puts each segment into the archive as it comes, since every WARC record ends
with the same four bytes, and the reader streams a file back one segment at a
time, carrying the payload's digest along.  Neither side builds a whole record.

Pages with equal payloads are stored once: the others become ``revisit``
records that name the stored one and keep its length and digest.  Rows without
a page id are always stored whole.  A null payload counts as an empty one.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.columns import read_table
from cardwatch.sources.tables import run_folder

RECORD_END = "\r\n\r\n"
CHUNK_CHARS = 1 << 18
REVISIT_FROM_BYTES = 1000

CHUNK_SCHEMA = (
    "record_id string, chunk_number long, record_type string, refers_to string, target_uri string, is_last boolean, "
    "payload_bytes long, payload_digest string, intact boolean, data binary"
)


def revisits(pages: DataFrame, min_bytes: int = REVISIT_FROM_BYTES) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload another page stores.

    Of equal payloads of at least ``min_bytes`` bytes, the page with the
    largest id stores them.  Only ids and digests are shuffled.
    """
    slim = pages.where(F.octet_length("html") >= min_bytes).select("page_id", F.sha1("html").alias("digest"))
    stored = slim.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("page_id").alias("copies"))
    again = slim.join(stored.where("copies > 1").drop("copies"), "digest")
    return again.where("page_id <> refers_to").distinct()


def _header(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))).otherwise("")


def _urn(page: Column, chunk: Column | None = None) -> Column:
    parts = [F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">")]
    if chunk is not None:
        parts[2:2] = [F.when(chunk > 1, F.concat(F.lit(":"), chunk.cast("string"))).otherwise("")]
    return F.concat(*parts)


def archive_segments(pages: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One column ``value`` per segment: its WARC record without the closing blank lines.

    ``pages`` holds page_id, url, html and refers_to (null: stored whole).
    """
    is_revisit = F.col("refers_to").isNotNull()
    prepared = pages.select(
        "page_id", "refers_to",
        F.regexp_replace("url", r"[\r\n]+", "%0A").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).select(
        "*", F.octet_length("html").alias("bytes"), F.sha1("html").alias("digest"),
        F.when(is_revisit, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.length("html") / chunk_chars))).cast("int")
        .alias("chunks"),
    )
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"), F.lit(RECORD_END),
    )
    chunk = F.col("chunk")
    piece = F.when(is_revisit, "").otherwise(F.substring("html", (chunk - 1) * chunk_chars + 1, F.lit(chunk_chars)))
    segments = prepared.withColumn("chunk", F.explode(F.sequence(F.lit(1), "chunks"))).select(
        "*", F.concat(F.when(chunk == 1, http).otherwise(""), piece).alias("block")
    )
    several, last = F.col("chunks") > 1, chunk == F.col("chunks")
    kind = F.when(chunk > 1, "continuation").when(is_revisit, "revisit").otherwise("response")
    return segments.select(
        F.concat(
            F.lit("WARC/1.1\r\n"),
            _header("WARC-Type", kind),
            _header("WARC-Record-ID", _urn(F.col("page_id"), chunk)),
            _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            _header("WARC-Target-URI", F.col("url")),
            _header("WARC-Payload-Digest", F.when(chunk == 1, F.concat(F.lit("sha1:"), "digest"))),
            _header("WARC-Refers-To", F.when(is_revisit, _urn(F.col("refers_to")))),
            _header(
                "WARC-Profile",
                F.when(is_revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ),
            _header("WARC-Segment-Number", F.when(several, chunk)),
            _header("WARC-Segment-Origin-ID", F.when(chunk > 1, _urn(F.col("page_id")))),
            _header("WARC-Segment-Total-Length", F.when(several & last, F.col("bytes") + F.octet_length(http))),
            _header("Content-Type", F.lit("application/http;msgtype=response")),
            F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(RECORD_END), "block",
        ).alias("value")
    )


def write_archives(
    pages: DataFrame, path: str, min_bytes: int = REVISIT_FROM_BYTES, chunk_chars: int = CHUNK_CHARS
) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files into the new folder ``path``.

    Each task writes one file, so the segments of a long record stay together
    and in order.  Pages that share an id get equal record ids.
    """
    known = revisits(pages, min_bytes).withColumnsRenamed({"page_id": "of_page", "digest": "of_digest"})
    marked = pages.select("page_id", "url", "html").join(
        known, (F.col("page_id") == F.col("of_page")) & (F.sha1("html") == F.col("of_digest")), "left"
    )
    segments = archive_segments(marked, chunk_chars)
    # No limit on lines, whatever the session says: it would cut records in two.
    segments.write.option("maxRecordsPerFile", 0).text(path, compression="gzip", lineSep=RECORD_END)


@dataclass
class _Payload:
    """The payload read so far of the record at hand."""

    record: dict[str, str] = field(default_factory=dict)
    sha1: object = field(default_factory=hashlib.sha1)
    size: int = 0
    declared: int = 0


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def _segments(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record, from a file split at blank lines."""
    end = RECORD_END.encode()
    piece = next(pieces, None)
    while piece is not None:
        if not piece.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {piece[:40]!r}")
        header = _fields(piece)
        length, block = int(header["content-length"]), [next(pieces, b"")]
        size = len(block[0])
        while size < length:
            if (more := next(pieces, None)) is None:
                raise ValueError(f"the archive ends inside record {header.get('warc-record-id')}")
            block.append(more)
            size += len(end) + len(more)
        data = end.join(block)
        yield header, data[:length]
        # A block that ends in a line break was split early, and the next header follows in the same piece.
        piece = data[length + len(end) :] or next(pieces, None)


def _chunks(segments: Iterator[tuple[dict[str, str], bytes]], with_data: bool) -> Iterator[tuple]:
    """Chunk rows; the digest of a payload runs on from segment to segment."""
    now = _Payload()
    for header, block in segments:
        number = int(header.get("warc-segment-number", 1))
        if number == 1:
            http, _, block = block.partition(RECORD_END.encode())
            now = _Payload(header, declared=int(_fields(http).get("content-length", len(block))))
        now.sha1.update(block)
        now.size += len(block)
        kind, stated = now.record["warc-type"], now.record.get("warc-payload-digest", "").removeprefix("sha1:")
        last = "warc-segment-number" not in header or "warc-segment-total-length" in header
        size, digest = (now.declared, stated) if kind == "revisit" else (now.size, now.sha1.hexdigest())
        yield (
            now.record["warc-record-id"], number, kind, now.record.get("warc-refers-to"),
            now.record.get("warc-target-uri"), last, size, digest,
            (size, digest) == (now.declared, stated) if last else None, block if with_data else None,
        )


def read_archives(spark: SparkSession, path: str, with_data: bool = True, rows_per_batch: int = 64) -> DataFrame:
    """The chunk table of the archives under ``path``, in record order inside each file.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with
    that chunk, so the row where ``is_last`` holds describes the whole payload;
    ``intact`` says whether it is the one that was stored.
    """
    names = [part.split()[0] for part in CHUNK_SCHEMA.split(", ")]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.string(),
             pa.bool_(), pa.binary()]
    schema = pa.schema(list(zip(names, types, strict=True)))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece.as_py() for batch in batches for piece in batch.column(0))
        rows: list[tuple] = []
        for row in _chunks(_segments(pieces), with_data):
            rows.append(row)
            if len(rows) >= (rows_per_batch if with_data else 4096):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    # A gzipped file is read by one task from start to end, so its records stay in order.
    blocks = spark.read.text(posixpath.join(path, "*.gz"), lineSep=RECORD_END)
    return blocks.select(F.col("value").cast("binary")).mapInArrow(parse, CHUNK_SCHEMA)


def page_of(record_id: str) -> Column:
    """The page id inside a record id; null where the page had none."""
    return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).try_cast("long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list what each record holds."""
    path = posixpath.join(run_folder(spark, "page_archive"), "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path, with_data=False).where("is_last").select(
        page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of("refers_to").alias("refers_to"), "intact",
    )
