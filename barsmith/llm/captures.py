"""Web archives (WARC) of page captures, and their index in global order.

Archives are written as text by Spark: every record ends with the two line breaks
that the format asks for, which serve as the line separator. Reading an archive gives one run of
index entries, sorted by URL key and capture time. Runs are cut at common range borders, and each
range merges its parts of all runs with a loser tree, so that the ranges in turn hold the capture
histories of all URLs in order.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.frames import buckets_for

ARCHIVE_BYTES = 32_000_000
RANGE_ENTRIES = 200_000
SMALLEST_REVISIT = 100  # bytes; smaller payloads are always stored
_END = "\r\n\r\n"
_ENTRY = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, archive string, offset long, length long")
_FIELDS = [field.split()[0] for field in _ENTRY.split(", ")]


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, captured_at: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per page below ``path``; pages are ``page_id, url, html``.

    Among pages with equal payloads of at least 100 bytes, the one with the smallest id is stored
    as a response and the others as revisits of it. A null html is an empty payload, a null url
    leaves its header out, and a page without id is always a response. ``captured_at`` names a
    timestamp column; without it the page id counts as seconds of a crawl.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    mean = pages.agg(F.avg(F.octet_length(payload) + 600)).first()[0] or 600
    per_archive = max(1, int(archive_bytes / mean))
    time = F.col(captured_at) if captured_at else F.timestamp_seconds(F.coalesce("page_id", F.lit(0)))
    pages = pages.select("page_id", F.regexp_replace("url", r"\s", "%20").alias("url"), payload.alias("payload"), F.octet_length(payload).cast("long").alias("size"),
                         F.sha2(payload.cast("binary"), 256).alias("digest"), F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"))
    pages = pages.withColumn("copied", F.when(F.col("size") >= SMALLEST_REVISIT, F.col("digest")))
    firsts = pages.dropna(subset=["copied"]).groupBy("copied").agg(F.min("page_id").alias("first"), F.count("page_id").alias("copies")).where("copies > 1")
    pages = pages.join(firsts, "copied", "left")
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(_END))
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _urn(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.coalesce("time", F.lit("1970-01-01T00:00:00Z"))),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _urn(F.col("first")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("body")),
    ]
    records = pages.withColumn("body", body).select(F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), "body").alias("value"))
    records.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", per_archive).text(path)


def url_key(url: str | None) -> str:
    """Host in reverse, then path and query, so that pages of one site sort together; empty without a url."""
    try:
        parts = urlsplit((url or "").lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path}" + (f"?{parts.query}" if parts.query else "") if host else (url or "").lower()


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_records(archive: str, content: bytes) -> Iterator[tuple]:
    """Index entries of all records in one compressed archive, with places in its plain content.

    A record whose payload does not fit its digest fails.
    """
    content = gzip.decompress(content)
    place, end = 0, _END.encode()
    while place < len(content):
        head_end = content.index(end, place) + len(end)
        head = dict(line.split(": ", 1) for line in content[place:head_end].decode().split("\r\n")[1:] if line)
        stop = head_end + int(head["Content-Length"])
        http_end = content.index(end, head_end) + len(end)
        size = int(content[head_end:http_end].decode().rpartition("Content-Length: ")[2])
        digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
        if head["WARC-Type"] == "response" and (stop - http_end != size or hashlib.sha256(content[http_end:stop]).hexdigest() != digest):
            raise ValueError(f"{archive}: the payload at byte {http_end} differs from its digest")
        url = head.get("WARC-Target-URI")
        yield (url_key(url), head["WARC-Date"], _page(head["WARC-Record-ID"]), url, head["WARC-Type"], _page(head.get("WARC-Refers-To")), size, digest,
               archive, place, stop - place)
        place = stop + len(end)


def _order(entry: tuple) -> tuple:
    """URL key, time, then page id with missing ids first, then place in the archives."""
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[8], entry[9]


class LoserTree:
    """Merges sorted runs: every inner node keeps the loser of its match, and the winner goes up.

    After the winner is taken, only the matches on the way from its leaf to the root are played again.
    """

    def __init__(self, runs: Iterable[Iterable[tuple]]):
        self.runs = [iter(run) for run in runs]
        self.heads = [self._next(run) for run in range(len(self.runs))]
        self.losers = [-1] * max(1, len(self.runs))
        for run in range(len(self.runs)):
            self._play(run, first=True)

    def _next(self, run: int) -> tuple | None:
        entry = next(self.runs[run], None)
        return None if entry is None else (_order(entry), entry)

    def _beats(self, one: int, other: int) -> bool:
        a, b = self.heads[one], self.heads[other]
        return a is not None and (b is None or a[0] <= b[0])

    def _play(self, winner: int, first: bool = False) -> None:
        node = (winner + len(self.runs)) // 2
        while node > 0:
            if first and self.losers[node] < 0:
                self.losers[node] = winner
                return
            if self._beats(self.losers[node], winner):
                self.losers[node], winner = winner, self.losers[node]
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.losers[0]]) is not None:
            yield head[1]
            winner = self.losers[0]
            self.heads[winner] = self._next(winner)
            self._play(winner)


def _to_batches(entries: Iterable[tuple], schema: pa.Schema, rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for entry in entries:
        held.append(entry)
        if len(held) == rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


_SCHEMA = pa.schema([(field.split()[0], pa.string() if field.endswith("string") else pa.int64()) for field in _ENTRY.split(", ")])


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            archive, content = batch.column("path")[row].as_py(), batch.column("content")[row].as_py()
            yield from _to_batches(sorted(read_records(archive, content), key=_order), _SCHEMA)


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for entry in zip(*(column.to_pylist() for column in batch.columns)):
            runs.setdefault(entry[_FIELDS.index("archive")], []).append(entry)
    # A run arrives in its order, which the sort then only confirms, unless a fetch was repeated.
    yield from _to_batches(LoserTree(sorted(run, key=_order) for run in runs.values()), _SCHEMA)


def capture_index(spark: SparkSession, path: str, range_entries: int = RANGE_ENTRIES) -> DataFrame:
    """Index entries of all archives below ``path``, in order of URL key, capture time and page id.

    A URL with very many captures is spread over several ranges by their times and ids.
    """
    entries = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content").mapInArrow(_read_runs, _ENTRY)
    count = spark.read.option("lineSep", "WARC-Record-ID: ").text(path).count()
    return entries.repartitionByRange(buckets_for(count, range_entries), "url_key", "captured_at", "page_id").mapInArrow(_merge_runs, _ENTRY)
