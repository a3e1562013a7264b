"""Web pages as WARC archives, and the history of captures read back from them.

Pages are written as WARC 1.1 records by Spark's text sink: a record is a
string that ends in two line ends, so tasks write archives to any file system
Spark knows, and its commit protocol discards the files of lost tasks. A page
whose payload another page already has becomes a ``revisit`` record without
payload that refers to the first.

Reading follows each record's ``Content-Length``, so payloads may hold anything,
even other archives. The captures are then ordered by url key and time: every
task receives one key range, sorts what arrives in runs, and merges the runs
with a loser tree, which costs one comparison per level for each capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.support import stored

LINE_END = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_ID = "urn:page:"
# Records per archive; readers hold one compressed archive at a time.
ARCHIVE_RECORDS = 2_000
# Unpacked bytes that are read ahead.
READ_BYTES = 1 << 18
# Captures that one task merges in memory.
RANGE_CAPTURES = 500_000
CAPTURE = "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(text: Column) -> Column:
    """Base32 SHA-1 of a text in UTF-8, as WARC headers give it."""
    digest = F.sha1(text)
    fives = [F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    letters = [F.substring(F.lit(BASE32), F.shiftright(v, s).bitwiseAND(31) + 1, F.lit(1)) for v in fives for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def with_first_capture(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``pages`` (page_id, url, html) with digest, size and ``refers_to``: the smallest page with the same payload.

    ``refers_to`` is NULL for that page itself and for payloads under ``min_bytes``.
    """
    known = pages.select("page_id", "url", "html", payload_digest(F.col("html")).alias("digest"), F.octet_length("html").alias("size"))
    firsts = known.filter(F.col("size") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    # Only payloads that repeat are joined back; most pages find no partner.
    repeated = stored(firsts.filter("n > 1").select("digest", "first"), "repeated-payloads")
    refers = F.when(F.col("first") != F.coalesce("page_id", F.lit(-1)), F.col("first"))
    return known.join(repeated.hint("shuffle_hash"), "digest", "left").withColumn("refers_to", refers).drop("first")


def write_archives(pages: DataFrame, folder: str, captured_at: datetime, min_bytes: int = 0, compression: str = "gzip") -> None:
    """Write (page_id, url, html) as WARC archives into ``folder``.

    A NULL payload is empty and a NULL url is left out. Line ends within a url
    are percent-encoded. Pages that repeat with the same smallest page_id are
    all written as responses.
    """
    pages = pages.withColumn("html", F.coalesce("html", F.lit("")))
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE_END}Content-Type: text/html; charset=utf-8{LINE_END}Content-Length: "), F.col("size").cast("string"), F.lit(LINE_END * 2))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    headers = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), text("page_id"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), text("refers_to"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    records = with_first_capture(pages, min_bytes).withColumn("block", block)
    record = F.concat(F.concat_ws(LINE_END, *headers), F.lit(LINE_END * 2), "block")
    records.select(record.alias("record")).write.option("lineSep", LINE_END * 2).option("compression", compression).option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


def url_key(url: str | None) -> str:
    """Sort key of a url: host labels from the top level down, then the rest, without scheme and ``www``."""
    host, slash, rest = re.sub(r"^[a-z]+://(www\.)?", "", (url or "").lower()).partition("/")
    return ",".join(reversed(host.split("."))) + ")" + slash + rest


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, compressed or not.

    A compressed archive is unpacked as it is read: besides its own bytes, only one record is in memory.
    """
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), READ_BYTES)
    while stream.readline():
        headers = {}
        while line := stream.readline().decode().removesuffix(LINE_END):
            name, _, value = line.partition(": ")
            headers[name] = value
        size = int(headers["Content-Length"])
        block = stream.read(size)
        if len(block) < size or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut off")
        yield headers, block


def _capture(headers: dict[str, str], block: bytes) -> tuple:
    page = lambda name: int(x) if (x := headers.get(name, "").removeprefix(f"<{RECORD_ID}").removesuffix(">")) else None
    http, _, payload = block.partition(b"\r\n\r\n")
    size, digest = len(payload), headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    elif base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} does not match its digest")
    url = headers.get("WARC-Target-URI")
    return url_key(url), headers["WARC-Date"], page("WARC-Record-ID"), url, size, digest, headers["WARC-Type"], page("WARC-Refers-To")


class LoserTree:
    """Merges sorted runs: each inner node remembers the loser below it, the winner goes up."""

    def __init__(self, runs: Iterable[Iterable], key):
        self.runs = [iter(r) for r in runs]
        self.key = key
        self.heads = [self._next(i) for i in range(len(self.runs))]
        self.losers = [-1] * len(self.runs)
        for i in range(len(self.runs)):
            self._play(i)

    def _next(self, run: int):
        row = next(self.runs[run], None)
        return (row is None, self.key(row) if row is not None else None, row)

    def _beats(self, a: int, b: int) -> bool:
        (a_done, a_key, _), (b_done, b_key, _) = self.heads[a], self.heads[b]
        return not a_done and (b_done or (a_key, a) < (b_key, b))

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:
                self.losers[node] = run
                return
            if self._beats(self.losers[node], run):
                run, self.losers[node] = self.losers[node], run
            node //= 2
        self.losers[0] = run

    def __iter__(self):
        while self.runs and not self.heads[self.losers[0]][0]:
            winner = self.losers[0]
            yield self.heads[winner][2]
            self.heads[winner] = self._next(winner)
            self._play(winner)


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is None, row[2] or 0


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[] for _ in schema]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _capture_schema() -> pa.Schema:
    return pa.schema([(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in CAPTURE.split(", "))])


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All captures in the archives of ``folder``, ordered by url key, time and page.

    The order holds across partitions: each holds one key range. A url with
    very many captures is split between ranges by time and page. Checks every
    payload against its digest.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                yield _batch(sorted((_capture(h, b) for h, b in read_records(archive.as_py())), key=_order), _capture_schema())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [sorted(zip(*(c.to_pylist() for c in b.columns), strict=True), key=_order) for b in batches]
        rows = []
        for row in LoserTree(runs, _order):
            rows.append(row)
            if len(rows) == 10_000:
                yield _batch(rows, _capture_schema())
                rows = []
        yield _batch(rows, _capture_schema())

    archives = spark.read.format("binaryFile").load(folder).select("content")
    index = stored(archives.mapInArrow(scan, CAPTURE), "captures")
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), index.count() // RANGE_CAPTURES + 1)
    return index.repartitionByRange(ranges, "url_key", "captured_at", F.col("page_id").asc_nulls_last()).mapInArrow(merge, CAPTURE)
