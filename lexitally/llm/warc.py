"""Web archives (WARC 1.1): writing pages as records, and reading them back whole.

A response is stored as an HTTP message with a chunked body. A message longer than the segment size is
cut: the first part stays a ``response``, the others are ``continuation`` records that name it as their
origin, with their number; the last also states the total length. A large payload that another record
holds is stored as a ``revisit`` that refers to it.

Records are ended by two line breaks, which is how Spark's text writer ends its rows, so archives are
written by Spark itself to any file system it knows, and a task that runs again replaces its own file.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = b"\r\n"
URN = "urn:record:"
#: Bytes of one piece of a chunked body.
CHUNK = 8192
#: Records in one archive file; bounds what a task reads at once.
RECORDS_PER_FILE = 20_000
RECORD_COLUMNS = "record_id string, record_type string, uri string, refers_to string, segment int, total_length bigint, block binary"


def chunked(body: bytes) -> bytes:
    """A body in chunked transfer coding."""
    pieces = (body[k : k + CHUNK] for k in range(0, len(body), CHUNK))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in pieces) + b"0\r\n\r\n"


def body_of(message: bytes) -> bytes:
    """The body of an HTTP message, out of its chunks if it has that coding.

    Raises ``ValueError`` if the head has no end or a chunk is cut short.
    """
    head, end, body = message.partition(BREAK * 2)
    if not end:
        raise ValueError("an HTTP head without an end")
    coding = [line.partition(b":")[2] for line in head.lower().split(BREAK) if line.startswith(b"transfer-encoding:")]
    if not any(b"chunked" in c for c in coding):
        return body
    at, pieces = 0, []
    while True:
        line_end = body.index(BREAK, at)
        size = int(body[at:line_end].partition(b";")[0], 16)
        at = line_end + 2
        if size == 0:
            return b"".join(pieces)
        pieces.append(body[at : at + size])
        if len(pieces[-1]) < size or body[at + size : at + size + 2] != BREAK:
            raise ValueError("a chunk is cut short")
        at += size + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the two line breaks after it."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(record_id: str, uri: str | None, payload: bytes, original: str | None, date: str, segment: int) -> list[bytes]:
    """The records of one page: a revisit of ``original`` if given, else a response and its continuations."""
    uri = uri and "".join(uri.split())
    fields = {"WARC-Record-ID": f"<{URN}{record_id}>", "WARC-Date": date, "WARC-Target-URI": uri}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{URN}{original}>"}
        return [_record(fields, head + BREAK)]
    message = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    fields["WARC-Type"] = "response"
    if len(message) <= segment:
        return [_record(fields, message)]
    parts = [message[k : k + segment] for k in range(0, len(message), segment)]
    records = [_record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for n, part in enumerate(parts[1:], 2):
        own = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{URN}{record_id}/{n}>",
            "WARC-Date": date,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": n,
            "WARC-Segment-Total-Length": len(message) if n == len(parts) else None,
        }
        records.append(_record(own, part))
    return records


def write_pages(pages: DataFrame, path: str, segment_bytes: int = 1 << 20, revisit_from: int = 1000) -> None:
    """Writes pages with ``record_id`` (integer), ``uri`` and ``payload`` (binary) as gzipped archives.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the largest id holds
    the payload and the others revisit it. A null payload is empty. Rows that repeat an id are pages of their
    own: each record is named by its page and the place of its row, so ``pages`` must be a stored table, whose
    rows keep their order when a task runs again. Pages without an id are left out, as nothing could name their
    record. Other columns are ignored. ``path`` must be new.
    """
    place = F.monotonically_increasing_id().alias("place")
    pages = pages.select(place, "record_id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload")).where("record_id is not null")
    # Only ids and digests are compared; the payloads move once, by their places, which are never skewed.
    digests = pages.where(F.octet_length("payload") >= revisit_from).select("place", "record_id", F.sha1("payload").alias("digest"))
    held = digests.groupBy("digest").agg(F.max(F.struct("record_id", "place")).alias("original"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(held, "digest").where("place != original.place").select("place", "original")
    marked = pages.join(revisits, "place", "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    @F.pandas_udf("array<binary>")
    def records(ids: pd.Series, uris: pd.Series, payloads: pd.Series, originals: pd.Series) -> pd.Series:
        rows = zip(ids, uris, payloads, originals)
        return pd.Series([page_records(i, u, p, o, date, segment_bytes) for i, u, p, o in rows], dtype=object)

    named = lambda page, place: F.concat(F.col(page).cast("string"), F.lit("."), F.col(place).cast("string"))
    names = named("record_id", "place"), F.col("uri").cast("string"), "payload", named("original.record_id", "original.place")
    rows = marked.select(F.explode(records(*names)).alias("record"))
    out = rows.select(F.col("record").cast("string")).write.option("lineSep", (BREAK * 2).decode())
    out.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a gzipped archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as f:
        while line := f.readline():
            if line == BREAK:
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not the start of a record: {line[:40]!r}")
            fields = {}
            while (line := f.readline()) not in (BREAK, b""):
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            block = f.read(size := int(fields["content-length"]))
            if len(block) < size:
                raise ValueError("an archive ends within a record")
            yield fields, block


def _records_of(segmented: bool):
    def name(value: str | None) -> str | None:
        return value and value.strip("<>").removeprefix(URN)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archive in (a for batch in batches for a in batch.content):
            rows, held = [], 0
            for f, block in parse(archive):
                number = f.get("warc-segment-number")
                if (number is not None) != segmented or f["warc-type"] not in ("response", "revisit", "continuation"):
                    continue
                total = f.get("warc-segment-total-length")
                own = name(f.get("warc-segment-origin-id") or f["warc-record-id"])
                rows.append((own, f["warc-type"], f.get("warc-target-uri"), name(f.get("warc-refers-to")), number and int(number), total and int(total), block))
                held += len(block)
                if held > 1 << 23:
                    yield _frame(rows)
                    rows, held = [], 0
            if rows:
                yield _frame(rows)

    return run


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_COLUMNS.split(", ")], dtype=object)


def _payload(blocks: Column) -> Column:
    @F.pandas_udf("binary")
    def decoded(parts: pd.Series) -> pd.Series:
        def one(blocks):
            try:
                return None if blocks is None else body_of(b"".join(blocks))
            except ValueError:
                return None

        return pd.Series([one(b) for b in parts], dtype=object)

    return decoded(blocks)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Responses and revisits of gzipped archives: record_id, record_type, uri, refers_to, payload, record, original.

    ``record`` is the unique name of the record and ``original`` that of the one which a revisit refers to; their
    first parts, up to a dot, are the ids of the pages, ``record_id`` and ``refers_to``.
    Segments are gathered by the record that they continue and joined in the order of their numbers.
    The payload is null for a revisit, whose payload is that of the record it refers to, and for a
    response whose segments are incomplete, don't add up to the stated length, or hold a broken message.
    An archive that isn't made of records is an error.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    # Only records that were cut are moved to be put together.
    whole = archives.mapInPandas(_records_of(False), RECORD_COLUMNS).select(
        "record_id", "record_type", "uri", "refers_to", F.when(F.col("record_type") == "response", F.array("block")).alias("blocks")
    )
    parts = archives.mapInPandas(_records_of(True), RECORD_COLUMNS).groupBy("record_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
        F.max("total_length").alias("total"),
        F.max("uri").alias("uri"),
    )
    count = F.size("parts")
    length = F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + F.octet_length(p["block"]))
    complete = (F.col("parts.segment") == F.sequence(F.lit(1), count)) & (length == F.col("total"))
    joined = parts.select(
        "record_id", F.lit("response").alias("record_type"), "uri", F.lit(None).cast("string").alias("refers_to"),
        F.when(complete, F.col("parts.block")).alias("blocks"),
    )
    page = lambda name: F.substring_index(name, ".", 1)
    return whole.unionByName(joined).select(
        page("record_id").alias("record_id"),
        "record_type",
        "uri",
        page("refers_to").alias("refers_to"),
        _payload(F.col("blocks")).alias("payload"),
        F.col("record_id").alias("record"),
        F.col("refers_to").alias("original"),
    )
