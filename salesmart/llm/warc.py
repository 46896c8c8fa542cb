"""Writing web pages as WARC archives and reading archives back.

A page becomes a ``response`` record: an HTTP response whose body uses chunked
transfer framing. Blocks longer than a segment are cut: the first segment is
the response record, the others are ``continuation`` records that name its id as
their origin, count up, and end with the total length. A page whose payload
equals that of another page with a larger id becomes a ``revisit`` record
without a body that names that page.

Reading parses records by their lengths, brings the segments of a record
together by origin id, orders them by number, verifies the total length and
decodes the chunked framing. Payloads stay where they are parsed unless
they come in segments, so only those are shuffled.

Archives are written by Spark's text writer (one record per row, gzip), which
commits whole tasks only and works on any file system that Spark can write.
They are read whole, one file per row, so archives should stay below a few
hundred MB; those written here hold ``FILE_RECORDS`` records at most.

Defined results: a NULL html is an empty payload; repeated rows are archived
each; among equal payloads, all rows with the largest page id are responses; a
record whose segments are missing or do not add up comes back with NULL payload
columns; an empty table gives empty archives.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import Scratch
from salesmart.sources.tables import read_table

#: Payloads from this size on are stored once.
SHARED_BYTES = 1_000
CHUNK_CHARS, SEGMENT_CHARS = 8_192, 65_536
FILE_RECORDS = 2_000

_LINE = "\r\n"
_BLANK = "\r\n\r\n"


def _length(text: Column) -> Column:
    return F.octet_length(text).cast("string")


def _pieces(text: Column, chars: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chars}}}"), F.lit(0))


def warc_records(pages: DataFrame) -> DataFrame:
    """One row per WARC record of ``pages`` (``page_id``, ``url``, ``html``), without the closing blank line."""
    html = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    shared = hashed.where(F.octet_length("html") >= SHARED_BYTES).groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("first_id"))
    known = hashed.join(shared.where("n > 1").drop("n"), "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("first_id"), F.lit(False))

    framed = F.concat(
        F.array_join(F.transform(_pieces(F.col("html"), CHUNK_CHARS), lambda c: F.concat(F.hex(F.octet_length(c)), F.lit(_LINE), c, F.lit(_LINE))), ""),
        F.lit("0" + _BLANK),
    )
    ok = f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}"
    block = F.when(revisit, F.lit(ok + _LINE)).otherwise(F.concat(F.lit(f"{ok}Transfer-Encoding: chunked{_BLANK}"), framed))
    # Line breaks would end a header.
    target = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20"), F.lit("urn:unknown"))
    origin = F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))
    common = known.select(
        origin.alias("id"),
        F.when(revisit, "revisit").otherwise("response").alias("kind"),
        F.concat(
            F.lit(f"{_LINE}Page-Id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
            F.lit(f"{_LINE}WARC-Target-URI: "), target,
            F.lit(f"{_LINE}WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            F.lit(f"{_LINE}WARC-Payload-Digest: sha1:"), F.col("digest"),
            F.when(revisit, F.concat(F.lit(f"{_LINE}WARC-Refers-To-Page-Id: "), F.col("first_id").cast("string"))).otherwise(F.lit("")),
        ).alias("about"),
        F.octet_length(block).alias("total"),
        _pieces(block, SEGMENT_CHARS).alias("segments"),
    )
    cut = common.select("id", "kind", "about", "total", F.size("segments").alias("count"), F.posexplode("segments").alias("n", "segment"))
    own = F.concat(F.lit("WARC-Type: "), F.col("kind"), F.lit(f"{_LINE}WARC-Record-ID: "), F.col("id"), F.col("about"))
    own = F.when(F.col("count") > 1, F.concat(own, F.lit(f"{_LINE}WARC-Segment-Number: 1"))).otherwise(own)
    further = F.concat(
        F.lit(f"WARC-Type: continuation{_LINE}WARC-Record-ID: <urn:uuid:"), F.expr("uuid()"), F.lit(f">{_LINE}WARC-Segment-Origin-ID: "), F.col("id"),
        F.lit(f"{_LINE}WARC-Segment-Number: "), (F.col("n") + 1).cast("string"),
        F.when(F.col("n") + 1 == F.col("count"), F.concat(F.lit(f"{_LINE}WARC-Segment-Total-Length: "), F.col("total").cast("string"))).otherwise(F.lit("")),
    )
    head = F.when(F.col("n") == 0, own).otherwise(further)
    return cut.select(F.concat(F.lit(f"WARC/1.1{_LINE}"), head, F.lit(f"{_LINE}Content-Length: "), _length(F.col("segment")), F.lit(_BLANK), F.col("segment")).alias("value"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Archive ``pages`` as gzip-compressed WARC files in the new folder ``path``."""
    records = warc_records(pages)
    records.write.option("lineSep", _BLANK).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an uncompressed archive; header names are lower case."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4 : at]


def inflate(data: bytes) -> bytes:
    """Gzip members one after another, or data that is not compressed."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) if parts else data


def payload_of(block: bytes) -> bytes:
    """The body of an HTTP response, with chunked transfer framing decoded."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


_PARSED = "origin string, page_id long, kind string, refers_to long, digest string, n int, total long, segment binary, payload_bytes long, payload_digest string"


def _parse(keep_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows: list[dict] = []
                held = 0
                for headers, block in parse_records(inflate(content.as_py())):
                    row = _described(headers, block, keep_payload)
                    rows.append(row)
                    held += len(row["segment"] or b"") + len(row.get("payload") or b"")
                    if len(rows) >= 5_000 or held > 8 << 20:
                        yield _batch(rows, keep_payload)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, keep_payload)

    return run


def _described(headers: dict[str, str], block: bytes, keep_payload: bool) -> dict:
    number = lambda name: int(headers[name]) if headers.get(name) else None
    row = {
        "origin": headers.get("warc-segment-origin-id", headers.get("warc-record-id")),
        "page_id": number("page-id"),
        "kind": None if headers["warc-type"] == "continuation" else headers["warc-type"],
        "refers_to": number("warc-refers-to-page-id"),
        "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "n": number("warc-segment-number"),
        "total": number("warc-segment-total-length"),
        "segment": None,
        "payload_bytes": None,
        "payload_digest": None,
    }
    if row["n"] is not None:
        return row | {"segment": block}
    return row | (_measured(block, keep_payload) if row["kind"] == "response" else {})


def _measured(block: bytes, keep_payload: bool) -> dict:
    payload = payload_of(block)
    return {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()} | ({"payload": payload} if keep_payload else {})


def _batch(rows: list[dict], keep_payload: bool) -> pa.RecordBatch:
    kinds = {"origin": pa.string(), "page_id": pa.int64(), "kind": pa.string(), "refers_to": pa.int64(), "digest": pa.string(), "n": pa.int32(), "total": pa.int64(), "segment": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    if keep_payload:
        kinds["payload"] = pa.binary()
    return pa.RecordBatch.from_arrays([pa.array([r.get(k) for r in rows], t) for k, t in kinds.items()], names=list(kinds))


def _joined(keep_payload: bool):
    """Put the segments of each record together; ``parts`` lists (number, total, segment) in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64).to_pylist()
                for row in rows:
                    parts = row.pop("parts")
                    block = b"".join(p["segment"] for p in parts)
                    whole = [p["n"] for p in parts] == list(range(1, len(parts) + 1)) and parts[-1]["total"] == len(block)
                    if whole:
                        row |= _measured(block, keep_payload)
                yield _batch(rows, keep_payload)

    return run


def read_archives(spark: SparkSession, path: str, keep_payload: bool = False) -> DataFrame:
    """One row per archived page: ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``.

    With ``keep_payload`` responses also carry their ``payload``; a revisit's size
    and digest are those of the response that it names.
    """
    schema = _PARSED + ", payload binary" * keep_payload
    files = spark.read.format("binaryFile").load(path).select("content")
    parsed = Scratch(spark, "warc").stage(files.mapInArrow(_parse(keep_payload), schema))
    whole = parsed.where("n IS NULL")
    columns = [c for c in parsed.columns if c not in ("origin", "n", "total", "segment")]
    first = lambda c: F.max(c).alias(c)
    parts = (
        parsed.where("n IS NOT NULL")
        .groupBy("origin")
        .agg(*[first(c) for c in ("page_id", "kind", "refers_to", "digest")], F.array_sort(F.collect_list(F.struct("n", "total", "segment"))).alias("parts"))
    )
    pages = whole.select(columns).union(parts.mapInArrow(_joined(keep_payload), schema).select(columns))
    responses = pages.where("kind = 'response'")
    bodies = responses.where(F.col("payload_bytes") >= SHARED_BYTES).groupBy(F.col("page_id").alias("_page"), F.col("payload_digest").alias("_digest")).agg(F.max("payload_bytes").alias("_bytes"))
    revisits = pages.where("kind = 'revisit'").join(bodies, (F.col("refers_to") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    own = ["page_id", F.col("kind").alias("record_type"), "refers_to"]
    payload = ["payload"] * keep_payload
    return responses.select(*own, "payload_bytes", "payload_digest", *payload).union(
        revisits.select(*own, F.col("_bytes").alias("payload_bytes"), F.col("_digest").alias("payload_digest"), *payload)
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and report every page's payload and record."""
    archives = f"{Scratch(spark, 'archives').path}/warc"
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
