"""Web archives: write pages as WARC records, read archives, assemble captures."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqweave.llm.storage import shared_path, stored

_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD_SCHEMA = ("record_type string, record_id string, concurrent_to array<string>, refers_to string, target_uri string, "
                 "payload_digest string, http_length long, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of binary data in upper-case base32: four times ten hexadecimal digits become eight of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), _HEX32, _BASE32)


def _record_id(kind: str, page_id: Column) -> Column:
    h = F.md5(F.concat_ws("/", F.lit(kind), page_id.cast("string")))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cut), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """One WARC record as text; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{k}: "), v if isinstance(v, Column) else F.lit(v), F.lit("\r\n")) for k, v in headers.items()]
    return F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("", *lines), F.lit("Content-Length: "),
                    F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a request, a response and a metadata record for every row of ``pages``
    (``page_id, url, html``) as gzip-compressed WARC text.

    A null ``html`` is an empty payload.  Of equal payloads, also empty ones, the page with the
    largest id is stored as a response; the others become revisit records that carry its HTTP
    header and refer to it.  Line breaks in an address are written as spaces.  Rows that repeat a
    ``page_id``, or have none, are all written; their records share an id.
    """
    page = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    last = page.groupBy("digest").agg(F.max("page_id").alias("first_seen"))
    page = page.join(last, "digest")
    target = F.regexp_replace("url", r"(?s)^[^:/?#]+://[^/?#]*", "")
    host = F.regexp_extract("url", r"(?s)^[^:/?#]+://([^/?#]*)", 1)
    request = F.concat(F.lit("GET "), target, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    again = ~F.col("page_id").eqNullSafe(F.col("first_seen"))
    capture = _record_id("response", F.col("page_id"))
    common = {"WARC-Date": date, "WARC-Target-URI": F.when(F.col("url") != "", F.col("url"))}
    response = _record(
        {"WARC-Type": F.when(again, "revisit").otherwise("response"), "WARC-Record-ID": capture, **common,
         "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
         "WARC-Refers-To": F.when(again, _record_id("response", F.col("first_seen"))),
         "Content-Type": "application/http;msgtype=response"},
        F.when(again, http).otherwise(F.concat(http, F.col("html"))))
    asked = _record({"WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col("page_id")), **common,
                     "WARC-Concurrent-To": capture, "Content-Type": "application/http;msgtype=request"}, request)
    about = _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col("page_id")), **common,
                     "WARC-Concurrent-To": capture, "Content-Type": "application/warc-fields"},
                    F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")))
    end = F.lit("\r\n\r\n")
    page.select(F.concat(asked, end, response, end, about, F.lit("\r\n"))).write.option("lineSep", "\r\n").option(
        "compression", "gzip").text(path)


def _parse(block: bytes, heads: dict[str, list[str]]) -> tuple:
    head = {key: values[0] for key, values in heads.items()}
    kind = head.get("warc-type", "")
    length = None
    if kind in ("response", "revisit") and block.startswith(b"HTTP/"):
        http, _, block = block.partition(b"\r\n\r\n")
        sizes = [x.split(b":", 1)[1].strip() for x in http.split(b"\r\n")[1:] if x.lower().startswith(b"content-length:")]
        length = int(sizes[0]) if sizes and sizes[0].isdigit() else None
    digest = head.get("warc-payload-digest")
    return (kind, head.get("warc-record-id"), heads.get("warc-concurrent-to", []), head.get("warc-refers-to"),
            head.get("warc-target-uri"), digest and digest.removeprefix("sha1:"), length, block)


class _Reader:
    """Rebuilds records from the lines of one archive, holding one record at a time."""

    def __init__(self, file: str):
        self.file, self.head, self.block, self.left = file, None, [], 0

    def feed(self, line: bytes) -> tuple | None:
        if self.left == 0:
            text = line.rstrip(b"\r").decode("utf-8", "replace")
            if self.head is None:
                if text.startswith("WARC/"):
                    self.head = {}
                elif text:
                    raise ValueError(f"{self.file}: expected a WARC record, found {text[:60]!r}")
                return None
            if text:
                key, _, value = text.partition(":")
                self.head.setdefault(key.strip().lower(), []).append(value.strip())
                return None
            self.left = int(self.head.get("content-length", ["0"])[0])
            return self._done() if self.left == 0 else None
        piece = line + b"\n"
        self.block.append(piece[:self.left])
        self.left -= min(self.left, len(piece))
        return self._done() if self.left == 0 else None

    def _done(self) -> tuple:
        out = _parse(b"".join(self.block), self.head)
        self.head, self.block = None, []
        return out

    def close(self) -> None:
        if self.head is not None:
            raise ValueError(f"{self.file}: the last record is cut short")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    types = {"concurrent_to": pa.list_(pa.string()), "http_length": pa.int64(), "payload": pa.binary()}
    pack = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array(c, types.get(n, pa.string())) for n, c in zip(names, zip(*rows))], names)
    reader, rows, held = None, [], 0
    for b in batches:
        for file, line in zip(b.column("file").to_pylist(), b.column("line")):
            if reader is None or file != reader.file:
                if reader:
                    reader.close()
                reader = _Reader(file)
            if found := reader.feed(line.as_py()):
                rows.append(found)
                held += len(found[-1])
            if held > 8 << 20 or len(rows) >= 5000:
                yield pack(rows)
                rows, held = [], 0
    if reader:
        reader.close()
    if rows:
        yield pack(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed archives below ``path``.

    ``payload`` is the HTTP body of responses and revisits and the whole block of other
    records; ``http_length`` is the body length that the HTTP header states.  Blocks are taken
    by their stated length, so their content may hold anything, also lines that look like a
    record's start.  An archive that breaks off inside a record raises an error.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.input_file_name().alias("file"), F.col("value").cast("binary").alias("line")).mapInArrow(
        _records, RECORD_SCHEMA)


def _capture_links(heads: DataFrame) -> DataFrame:
    """``record_id, capture_id`` of every request and metadata record that belongs to a capture,
    directly or through one other record."""
    named = heads.select("record_id", F.explode("concurrent_to").alias("other")).where("record_id is not null")
    links = named.union(named.select("other", "record_id")).distinct()
    is_capture = F.col("record_type").isin("response", "revisit")
    captures = heads.where(is_capture).select(F.col("record_id").alias("other"), F.col("record_id").alias("capture_id")).distinct()
    companions = heads.where(~is_capture).select("record_id").distinct()
    links = links.join(companions, "record_id", "left_semi")
    near = links.join(captures, "other").select("record_id", "capture_id")
    through = near.groupBy(F.col("record_id").alias("other")).agg(F.min("capture_id").alias("capture_id"))
    far = links.join(near, "record_id", "left_anti").join(through, "other").groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
    return near.union(far)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit record with its requests and metadata.

    Concurrent-to headers link records in both directions, as some archives name the response in
    the request and others the request in the response; a record may carry several.  A companion
    may also be linked through another one, such as metadata that names the request; of several
    captures within reach that way the smallest id counts.  A companion linked directly to several
    captures appears in each.

    Returns ``capture_id, response, requests, metadata``, the lists sorted by record id; captures
    without companions have null lists.  Companions without a capture among the records keep a row
    each, with a null ``response`` and their own id, however many name the same missing record.
    Other record types are left out.  Captures that share one id each get its companions.
    """
    fields = F.struct("record_type", "record_id", "refers_to", "target_uri", "payload_digest", "http_length", "payload")
    is_capture = F.col("record_type").isin("response", "revisit")
    captures = records.where(is_capture).select(F.col("record_id").alias("capture_id"), fields.alias("response"))
    # Read several times below, so without the bodies of the captures.
    heads = stored(records.where(F.col("record_type").isin("response", "revisit", "request", "metadata")).select(
        "record_type", "record_id", "concurrent_to", "target_uri", F.when(~is_capture, F.col("payload")).alias("payload")), "archive_records")
    links = stored(_capture_links(heads), "capture_links")
    small = F.struct("record_id", "target_uri", "payload")
    of_kind = lambda kind: F.when(F.col("record_type") == kind, small)
    companions = heads.where(~is_capture)
    placed = companions.join(links, "record_id").groupBy("capture_id").agg(
        *[F.array_sort(F.collect_list(of_kind(kind))).alias(name) for kind, name in (("request", "requests"), ("metadata", "metadata"))])
    alone = companions.join(links, "record_id", "left_anti").select(
        F.col("record_id").alias("capture_id"), F.lit(None).cast(captures.schema["response"].dataType).alias("response"),
        *[F.array_compact(F.array(of_kind(kind))).alias(name) for kind, name in (("request", "requests"), ("metadata", "metadata"))])
    return captures.join(placed, "capture_id", "left").unionByName(alone)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages``, read the archives back and describe each capture: size
    and digest of its full payload, whether it is stored or revisits another page, and which."""
    path = shared_path(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    captures = assemble_captures(read_archives(spark, path))
    page_id = F.nullif(F.regexp_extract(F.col("metadata")[0]["payload"].cast("string"), r"page-id: (-?\d+)", 1), F.lit("")).cast("long")
    stored_body = F.col("response.record_type") == "response"
    seen = stored(captures.select(
        "capture_id", page_id.alias("page_id"),
        F.when(stored_body, F.octet_length("response.payload").cast("long")).otherwise(F.col("response.http_length")).alias("payload_bytes"),
        F.when(stored_body, base32_sha1(F.col("response.payload"))).otherwise(F.col("response.payload_digest")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"), F.col("response.refers_to").alias("target")), "captures")
    targets = seen.where("record_type = 'response'").select(F.col("capture_id").alias("target"), F.col("page_id").alias("refers_to")).distinct()
    return seen.join(targets, "target", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
