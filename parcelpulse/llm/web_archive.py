"""Writing captured pages to WARC files, reading them back, and their global index.

A payload of 100 bytes or more is stored once: the other captures of it are revisit records
that refer to the first. Every archive file yields a run of captures sorted by URL key and
time. Tasks merge these runs with a loser tree, each for its own range of keys, so the
result is one globally ordered capture history.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote_plus, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from parcelpulse.llm.staging import stage

#: Smaller payloads are always stored in full.
SHARED_BYTES = 100
#: Archive files hold about so many bytes.
FILE_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LENGTH = re.compile(rb"\r\nContent-Length: *([0-9]+)", re.I)
CAPTURE = (
    "url_key string, captured_at string, record_id string, url string, record_type string, payload_digest string, "
    "payload_bytes bigint, refers_to string, file string, offset bigint"
)


def _headers(**fields: Column) -> Column:
    """Header lines; a field that is NULL is left out."""
    lines = [F.concat(F.lit(f"{name.replace('_', '-')}: "), value) for name, value in fields.items()]
    return F.concat_ws("\r\n", *lines)


def write_archives(pages: DataFrame, path: str, captured_at: Column, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one WARC record for each row of `pages` to files below `path`, a new folder.

    Of captures with equal payloads of 100 bytes or more the one with the smallest key is a
    response; the others revisit it. A NULL payload is empty; a NULL URL is `urn:unknown`.
    White space and control characters in URLs are written as %20. `captured_at` is a string
    column or literal in the form 2024-01-31T00:00:00Z.
    """
    pages = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html"), captured_at.alias("date"))
    pages = pages.withColumns({"size": F.octet_length("html"), "digest": F.sha2(F.col("html").cast("binary"), 256)})
    known = stage(pages.select("key", "size", "digest"), "capture_digests")
    first = known.where(F.col("size") >= SHARED_BYTES).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    pages = pages.join(first.select("digest", "first"), "digest", "left")

    name = lambda column: F.concat(F.lit("<urn:capture:"), F.url_encode(F.coalesce(column.cast("string"), F.lit(""))), F.lit(">"))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("key"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    head = _headers(
        WARC_Type=F.when(revisit, "revisit").otherwise("response"),
        WARC_Record_ID=name(F.col("key")),
        WARC_Date=F.col("date"),
        WARC_Target_URI=F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20"), F.lit("urn:unknown")),
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
        WARC_Refers_To=F.when(revisit, name(F.col("first"))),
        WARC_Profile=F.when(revisit, PROFILE),
        Content_Type=F.lit("application/http; msgtype=response"),
        Content_Length=F.octet_length(block).cast("string"),
    )
    record = F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n\r\n"), block)
    mean = known.agg(F.avg("size")).first()[0] or 0
    # A record ends with two line breaks, which the text writer puts after each row.
    pages.select(record).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean + 600)))).text(path)


def url_key(url: str) -> str:
    """The URL with its host's labels reversed, so that hosts of one domain sort together."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path.lower() or '/'}{'?' + parts.query if parts.query else ''}"


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record of an archive. Raises ValueError where it is damaged."""
    at = 0
    while at < len(data):
        begin = data.find(b"\r\n\r\n", at)
        length = _LENGTH.search(data, at, begin) if begin >= 0 and data.startswith(b"WARC/", at) else None
        if not length or begin + 8 + int(length[1]) > len(data):
            raise ValueError(f"no whole WARC record at byte {at}")
        lines = data[at:begin].decode().split("\r\n")[1:]
        end = begin + 4 + int(length[1])
        yield at, dict(line.split(": ", 1) for line in lines), data[begin + 4 : end]
        at = end + 4


def capture(file: str, offset: int, head: dict[str, str], block: bytes) -> tuple:
    """The index entry of a record; the digest of a stored payload is computed, not copied."""
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest, size = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha256:"), len(payload)
    if kind == "revisit":
        size = int(_LENGTH.search(http)[1])
    else:
        digest = hashlib.sha256(payload).hexdigest()
    url = head["WARC-Target-URI"]
    return url_key(url), head["WARC-Date"], head["WARC-Record-ID"], url, kind, digest, size, head.get("WARC-Refers-To"), file, offset


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """One sorted sequence from several, by a loser tree.

    Each inner node keeps the loser of its match, so replacing the winner takes one
    comparison on each level.
    """
    n = len(runs)
    heads = [next(run, None) for run in runs]
    beats = lambda a, b: heads[b] is None or (heads[a] is not None and (heads[a], a) <= (heads[b], b))
    winner, losers = [0] * n + list(range(n)), [0] * n
    for node in range(n - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winner[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + n) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives below `path`, ordered by URL key, time and record id."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")

    def sorted_runs(batches):
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                found = sorted((capture(file.as_py(), *record) for record in records(content.as_py())), key=lambda c: c[:3])
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), fields)], names)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    fields = to_arrow_schema(_parse_datatype_string(CAPTURE))
    names = fields.names
    runs = stage(files.mapInArrow(sorted_runs, CAPTURE), "capture_runs")

    def merged(batches):
        by_file: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                by_file.setdefault(row[8], []).append(row)
        order = lambda row: row[:3]
        # A shuffle may interleave the parts of a run; sorting one that is in order costs one pass.
        runs = [((order(row), row) for row in sorted(by_file[file], key=order)) for file in sorted(by_file)]
        rows = [row for _, row in merge_runs(runs)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], names)

    return runs.repartitionByRange("url_key", "captured_at", "record_id").mapInArrow(merged, CAPTURE)


def record_key(record_id: Column) -> Column:
    """The key that `write_archives` put in a record id, as text; NULL if it was NULL."""
    return F.nullif(F.url_decode(F.regexp_extract(record_id, "^<urn:capture:(.*)>$", 1)), F.lit(""))
