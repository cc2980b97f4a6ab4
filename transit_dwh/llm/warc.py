"""Web archives: writing WARC files, reading them back and merging their indexes.

Spark's text writer produces the files, so they appear whole or not at all and
work on any file system it knows. Reading yields one index run per file, sorted
by address and time; the runs are merged range by range with a loser tree into
one ordered history of captures.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.llm.store import stored
from transit_dwh.session import scratch_path

# Smaller payloads are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000
# Bytes of a file on average, at pages of the usual length; files are read whole.
FILE_BYTES = 64 << 20
MOST_RECORDS = 10_000
# Index entries merged in one task.
MERGED_TOGETHER = 100_000
FIRST_CAPTURE = "2024-01-01 00:00:00"


def capture_time(page_id: Column) -> Column:
    """Pages without a capture time count as fetched one a second, by page_id."""
    return F.timestamp_seconds(F.unix_timestamp(F.lit(FIRST_CAPTURE)) + F.coalesce(page_id, F.lit(0)))


def url_key(url: Column) -> Column:
    """Sort key of an address: host labels from the top domain down, then the path."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.array_join(F.reverse(F.split(F.regexp_extract(rest, r"^[^/?]*", 0), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.regexp_replace(rest, r"^[^/?]*", ""))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for NULL; line breaks cannot end it early."""
    clean = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one record per page (page_id, url, html) into WARC files under path.

    Of equal payloads of LEAST_SHARED_BYTES or more, the page with the largest
    page_id is stored and the others become revisit records. NULL html is empty.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"))
    digests = pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes"))
    shared = digests.where(F.col("bytes") >= LEAST_SHARED_BYTES)
    kept = shared.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # Stored first: where repeats are few, the planner then sends them to the pages
    # and the payloads stay where they are.
    revisits = stored(shared.join(kept, "digest").where("page_id < refers_to").select("page_id", "refers_to"), "revisits")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        _header("WARC-Date", F.date_format(capture_time(F.col("page_id")), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("X-URL-Key", url_key(F.col("url"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("html"))),
        _header("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%d>", "refers_to"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block)), F.lit("\r\n"), block, F.lit("\r\n"),
    )
    size = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    in_file = max(1, min(MOST_RECORDS, int(FILE_BYTES / (size + 1000))))
    # The writer ends each record with the second of its two closing line breaks.
    pages.join(revisits, "page_id", "left").select(record.alias("value")).write.option("lineSep", "\r\n").option(
        "maxRecordsPerFile", in_file
    ).text(path)


_LENGTH = re.compile(rb"^Content-Length: (\d+)\r$", re.M)
INDEX = "url_key string, captured_at string, page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, file string, position bigint"
_NAMES = [field.split()[0] for field in INDEX.split(", ")]
_KINDS = [pa.int64() if field.endswith("bigint") else pa.string() for field in INDEX.split(", ")]


def records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, headers, block) of the records of a WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        start, size = end + 4, int(headers["Content-Length"])
        yield at, headers, content[start : start + size]
        at = start + size + 4


def _entry(file: str, position: int, headers: dict[str, str], block: bytes) -> tuple:
    number = lambda name: int(headers[name][len("<urn:page:") : -1]) if headers.get(name, "<urn:page:null>") != "<urn:page:null>" else None
    head, _, payload = block.partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    size = int(_LENGTH.search(head + b"\r")[1]) if revisit else len(payload)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()
    return (
        headers.get("X-URL-Key", ""), headers["WARC-Date"], number("WARC-Record-ID"), headers["WARC-Type"],
        number("WARC-Refers-To"), size, digest, file, position,
    )


def _order(entry: tuple) -> tuple:
    return entry[0].encode(), entry[1], -1 if entry[2] is None else entry[2]


def _batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    rows = []
    for entry in entries:
        rows.append(entry)
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _KINDS)], _NAMES)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _KINDS)], _NAMES)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the WARC files under path, sorted within each file."""

    def index(batches):
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from _batches(iter(sorted((_entry(file, *r) for r in records(content.as_py())), key=_order)))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(index, INDEX)


def merge_runs(runs: list[list[tuple]], key: Callable[[tuple], tuple]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: one comparison per level for each entry."""
    runs = [run for run in runs if run]
    k, at = len(runs), [0] * len(runs)
    if not k:
        return
    heads = [(0, key(run[0]), i) for i, run in enumerate(runs)]
    losers = [-1] * k

    def play(run: int) -> int:
        """Carry a run's head up from its leaf; losers stay, the winner comes out."""
        node = (run + k) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if heads[losers[node]] < heads[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, play(run))
    while heads[winner][0] == 0:
        yield runs[winner][at[winner]]
        at[winner] += 1
        done = at[winner] == len(runs[winner])
        heads[winner] = (1, (), winner) if done else (0, key(runs[winner][at[winner]]), winner)
        winner = play(winner)


def merge_indexes(index: DataFrame) -> DataFrame:
    """One history of captures, ordered by address, time and page over all partitions.

    Ranges are cut within an address too, so one with very many captures is shared
    between tasks. A task finds the sorted runs in what it receives by itself.
    """
    parts = index.count() // MERGED_TOGETHER + 1

    def merge(batches):
        runs: list[list[tuple]] = []
        last = None
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns)):
                if last is None or _order(entry) < last:
                    runs.append([])
                last = _order(entry)
                runs[-1].append(entry)
        yield from _batches(merge_runs(runs, _order))

    return index.repartitionByRange(parts, "url_key", "captured_at", "page_id").mapInArrow(merge, INDEX)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to archives and read back, as an ordered capture history."""
    path = scratch_path(spark, "warc")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return merge_indexes(read_index(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )
