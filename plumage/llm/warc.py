"""WARC archives of captured pages, and a capture index in global order.

Each archive is a gzipped file of WARC 1.1 records.  Reading an archive gives a
run of index entries sorted by URL key and time.  Tasks that each cover one range
of keys merge their slices of all runs with a loser tree, so the index as a whole
is in order: the capture history of every URL, one after the other.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm.tables import written

MIN_REVISIT_BYTES = 1000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEPARATOR = "\r\n\r\n"  # after each record
INDEX = ("url_key string, captured_at string, page_id bigint, url string, record_type string, refers_to bigint, "
         "payload_bytes bigint, payload_digest string, archive string, record_no int")
NAMES = [x.split()[0] for x in INDEX.split(", ")]
TYPES = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Adds payload_bytes, payload_digest (SHA-1) and refers_to.

    Of equal payloads of at least ``min_bytes``, the page with the largest id
    keeps the payload and the others refer to it.  A null html counts as empty.
    """
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("html"), "captured_at",
                         F.octet_length(payload).cast("bigint").alias("payload_bytes"),
                         F.sha1(payload.cast("binary")).alias("payload_digest"))
    same = ["payload_digest", "payload_bytes"]
    kept = (sized.where(F.col("payload_bytes") >= min_bytes).groupBy(*same)
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when(F.col("kept") != F.col("page_id"), F.col("kept"))
    return sized.join(kept, same, "left").select(sized.columns + [refers.alias("refers_to")])


def record(page: DataFrame) -> Column:
    """One WARC record as text, without the separator that follows it."""
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    fields = [("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
              ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
              ("WARC-Date", F.col("captured_at")), ("WARC-Target-URI", url),
              ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
              ("Payload-Length", F.col("payload_bytes").cast("string")),
              ("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
              ("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
              ("Content-Type", F.lit("application/http; msgtype=response")),
              ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]  # null fields are left out
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, records_per_archive: int = 20_000) -> None:
    """Write the pages (page_id, url, html, captured_at) as gzipped WARC files in folder ``path``."""
    whole = with_revisits(pages)
    (whole.select(record(whole).alias("value")).write.option("compression", "gzip")
     .option("lineSep", SEPARATOR).option("maxRecordsPerFile", records_per_archive).text(path))


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, found by the lengths that the headers give.

    The archive is unpacked as it is read, so only one record is held whole.
    """
    data = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)), 1 << 20)
    while head := data.readline():
        while not head.endswith(b"\r\n\r\n"):
            line = data.readline()
            if not line:
                raise ValueError("the archive ends within the head of a record")
            head += line
        lines = head[:-4].decode().split("\r\n")
        if lines[0] != "WARC/1.1":
            raise ValueError(f"no WARC record starts with {lines[0][:40]!r}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        yield fields, data.read(int(fields["Content-Length"]))
        data.read(len(SEPARATOR))


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts from the right, then path and query, in lower case."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    host = host.removeprefix("www.")
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def record_number(urn: str | None) -> int | None:
    value = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value else None


def archive_run(name: str, archive: bytes) -> list[tuple]:
    """Index entries of one archive, sorted.  The digest is taken anew from each stored payload."""
    run = []
    for number, (fields, block) in enumerate(records(archive)):
        revisit = fields["WARC-Type"] == "revisit"
        payload = block[block.index(b"\r\n\r\n") + 4:]
        digest = (fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                  else hashlib.sha1(payload).hexdigest())
        url = fields.get("WARC-Target-URI")
        run.append((url_key(url), fields.get("WARC-Date") or "", record_number(fields.get("WARC-Record-ID")),
                    url, fields["WARC-Type"], record_number(fields.get("WARC-Refers-To")),
                    int(fields["Payload-Length"]) if revisit else len(payload), digest, name, number))
    return sorted(run, key=entry_order)


def entry_order(entry: tuple) -> tuple:
    return entry[0], entry[1], entry[2] is not None, entry[2] or 0


def merged(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """All entries of the sorted runs in order, by a loser tree.

    Inner node i holds the run that lost the match there; a new entry of the last
    winner's run plays only the matches on its way up.
    """
    k = len(runs)
    ended = (1,)
    iterators = [iter(run) for run in runs]
    heads = [next(it, None) for it in iterators]
    keys = [ended if x is None else (0, *entry_order(x)) for x in heads]
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if keys[a] <= keys[b] else (b, a)
    best = winners[1] if k > 1 else 0
    while keys and keys[best] != ended:
        yield heads[best]
        heads[best] = next(iterators[best], None)
        keys[best] = ended if heads[best] is None else (0, *entry_order(heads[best]))
        node = (best + k) // 2
        while node:
            if keys[losers[node]] < keys[best]:
                best, losers[node] = losers[node], best
            node //= 2


def entry_batch(entries: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*entries)) or [()] * len(NAMES)
    types = [TYPES[x.split()[1]] for x in INDEX.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], NAMES)


def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, archive in zip(batch.column("path").to_pylist(), batch.column("content")):
            yield entry_batch(archive_run(name.rsplit("/", 1)[-1], archive.as_py()))


def entries(run: list[pa.RecordBatch]) -> Iterator[tuple]:
    """The entries of a run, of which only a few at a time become Python values."""
    for batch in run:
        for start in range(0, batch.num_rows, 64):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, 64).columns))


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range of keys, each in one piece and in order.

    The runs stay in Arrow's compact form.  The size of a range follows the number of
    shuffle partitions.
    """
    runs: list[list[pa.RecordBatch]] = []
    last = None
    for batch in batches:
        start = 0
        archives = pc.run_end_encode(batch.column("archive"))
        for end, archive in zip(archives.run_ends.to_pylist(), archives.values.to_pylist()):
            if archive != last:
                runs.append([])
            runs[-1].append(batch.slice(start, end - start))
            start, last = end, archive
    out = []
    for entry in merged([entries(run) for run in runs]):
        out.append(entry)
        if len(out) == 10_000:
            yield entry_batch(out)
            out = []
    if out:
        yield entry_batch(out)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Index of all records in the archives below ``path``, sorted by URL key, time and page id.

    Archives are read once; their sorted runs are written to the shared folder.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = written(archives.mapInArrow(read_archives, INDEX), "archive-runs")
    order = ["url_key", "captured_at", "page_id"]
    return runs.repartitionByRange(*order).sortWithinPartitions("archive", *order).mapInArrow(merge_runs, INDEX)
