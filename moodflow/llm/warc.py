"""Write pages as WARC archives, read them back, and merge their indexes into capture histories.

Every task writes its captures as one archive, sorted by URL key and time: a run. Pages
whose payload was captured before are stored as revisit records without it. Reading the archives back
gives sorted runs again. The key space is cut into ranges of similar size; a task per range merges its
slice of every run with a loser tree, which yields all captures in global order, those of a URL together and by time.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.llm.tables import stored
from moodflow.session import new_run_dir

#: Shorter payloads are stored again rather than referred to.
MIN_SHARED = 100
#: Captures merged in one task.
RANGE = 50_000
_SAMPLE = 20_000
_SLICE = 5_000
_EVERY = 10
_LEVEL = 2  # of compression
_FIELDS = "url_key string, captured_at string, page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query, lower-cased; scheme, port, www and fragment do not count."""
    try:
        parts = urlsplit(url.strip().lower())
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
    except ValueError:
        return url.strip().lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def _record(row: dict) -> bytes:
    payload, revisit = row["payload"], row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row['page_id']}>",
            f"WARC-Date: {row['captured_at']}", f"WARC-Target-URI: {quote(row['url'], safe=_URL_SAFE)}", f"WARC-Payload-Digest: sha256:{row['digest']}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


_URL_SAFE = "".join(map(chr, range(0x21, 0x7F)))


def write_archives(captures: DataFrame, folder: str) -> DataFrame:
    """One archive per partition below ``folder``; returns ``archive``, its number of ``records`` and every ``_EVERY``th of their ``keys``.

    Each attempt writes a file of its own name, so that a repeated task does no harm; only listed files count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name, records, keys, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, [], None
        for b in batches:
            for row in b.to_pylist():
                if out is None:
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(name, compression=None)
                out.write(gzip.compress(_record(row), _LEVEL, mtime=0))
                if records % _EVERY == _EVERY // 2:
                    keys.append(dict(zip("abcd", _order(row | {"page_id": str(row["page_id"])}))))
                records += 1
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([name]), pa.array([records]), pa.array([keys], kind)], ["archive", "records", "keys"])

    kind = pa.list_(pa.struct([("a", pa.string()), ("b", pa.string()), ("c", pa.int64()), ("d", pa.string())]))
    return captures.mapInArrow(run, "archive string, records long, keys array<struct<a:string,b:string,c:long,d:string>>")


def read_archive(stream) -> Iterator[dict]:
    """The records of one archive, one at a time; digests are computed from the payload where there is one."""
    with gzip.GzipFile(fileobj=stream) as f:
        while f.readline():
            head = {}
            while line := f.readline().strip():
                name, _, value = line.decode().partition(":")
                head[name] = value.strip()
            http, _, payload = f.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
            f.read(4)
            revisit = head["WARC-Type"] == "revisit"
            number = lambda x: x.removeprefix("<urn:page:").removesuffix(">")
            yield {"url_key": url_key(head["WARC-Target-URI"]), "captured_at": head["WARC-Date"], "page_id": number(head["WARC-Record-ID"]),
                   "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
                   "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                   "record_type": head["WARC-Type"], "refers_to": number(head["WARC-Refers-To"]) if revisit else None}


def _order(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], len(row["page_id"]), row["page_id"]


def merge_runs(runs: list[Iterator[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so a new row meets one rival per level."""
    k = max(1, len(runs))
    head = [next(r, None) for r in runs] + [None] * (k - len(runs))
    key = [(1,) if h is None else (0, *_order(h)) for h in head]
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if (key[a], a) <= (key[b], b) else (b, a)
    best = winners[1] if k > 1 else 0
    while head[best] is not None:
        yield head[best]
        head[best] = next(runs[best], None)
        key[best] = (1,) if head[best] is None else (0, *_order(head[best]))
        node = (best + k) // 2
        while node:
            if (key[losers[node]], losers[node]) < (key[best], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_histories(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the archives with ``position``, which rises with URL key, time and page id."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[dict]]]:
        files, _ = FileSystem.from_uri(folder)
        for b in batches:
            for name in b.column(0).to_pylist():
                with files.open_input_stream(name, compression=None) as stream:
                    yield name, read_archive(stream)

    spark = archives.sparkSession
    total = archives.agg(F.sum("records")).first()[0] or 0
    thin, ranges = 1 + total // _EVERY // _SAMPLE, 1 + total // RANGE
    keys = archives.select(F.explode("keys").alias("k")).select("k.*").where(F.pmod(F.xxhash64("a", "b", "c", "d"), F.lit(thin)) == 0)
    sample = sorted(map(tuple, keys.collect())) if ranges > 1 else []
    spread = archives.select("archive").repartition(max(1, archives.count()))
    cuts = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows in read(batches):
            part, at, number = [], None, 0
            for row in rows:
                where = bisect_right(cuts, _order(row))
                if part and (where != at or len(part) == _SLICE):
                    yield pa.record_batch([[at], [name], [number], pa.array([part], kind)], ["range", "run", "slice", "rows"])
                    part, number = [], number + 1
                at = where
                part.append(row)
            if part:
                yield pa.record_batch([[at], [name], [number], pa.array([part], kind)], ["range", "run", "slice", "rows"])

    kind = pa.list_(pa.struct([(n, pa.int64() if t == "long" else pa.string()) for n, t in (x.split() for x in _FIELDS.split(", "))]))
    struct = _FIELDS.replace(" ", ":").replace(",:", ",")

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by([("run", "ascending"), ("slice", "ascending")])
        runs: dict[str, list[int]] = {}
        for i, name in enumerate(group.column("run").to_pylist()):
            runs.setdefault(name, []).append(i)
        rows_of = lambda own: (row for i in own for row in group.column("rows")[i].as_py())
        first = group.column("range")[0].as_py() << 32
        merged = list(merge_runs([rows_of(own) for own in runs.values()]))
        return pa.Table.from_pylist(merged, schema=pa.schema(list(kind.value_type))).append_column("position", pa.array(range(first, first + len(merged))))

    cut = spread.mapInArrow(slices, f"range long, run string, slice long, rows array<struct<{struct}>>")
    return cut.groupBy("range").applyInArrow(merge, _FIELDS + ", position long")


def archive_pages(pages: DataFrame, html: str = "html", url: str = "url", id_col: str = "page_id", captured_at: str | Column | None = None) -> DataFrame:
    """Archive all pages in the shared work folder and return their capture histories.

    Of equal payloads of at least ``MIN_SHARED`` bytes the one with the smallest id is kept as a response and the
    others refer to it. Null html is an empty payload, a null URL an empty one. Without capture times the
    ids stand in for them, as seconds. Ids are integers; a repeated row is archived again, and refers to the first id as well unless it carries it.
    """
    spark = pages.sparkSession
    time = F.timestamp_seconds(F.pmod(F.col(f"`{id_col}`"), F.lit(1 << 32))) if captured_at is None else captured_at if isinstance(captured_at, Column) else F.col(f"`{captured_at}`")
    source = pages.select(F.col(f"`{id_col}`").alias("page_id"), F.coalesce(F.col(f"`{url}`"), F.lit("")).alias("url"),
                          F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "UTF-8").alias("payload"),
                          F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at")).withColumn("digest", F.sha2("payload", 256))
    shared = stored(source.where(F.octet_length("payload") >= MIN_SHARED).groupBy(F.col("digest").alias("same")).agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc")
    keyed = source.join(shared, F.col("digest") == F.col("same"), "left").select(
        "page_id", "url", "payload", "captured_at", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))
    folder = new_run_dir(spark, "warc")
    runs = keyed.withColumn("url_key", _url_key(F.col("url"))).sortWithinPartitions("url_key", "captured_at", "page_id")
    archives = stored(write_archives(runs, folder), "warc")
    found = capture_histories(archives, folder)
    kind = pages.schema[id_col].dataType
    return found.withColumns({"page_id": F.col("page_id").cast(kind), "refers_to": F.col("refers_to").cast(kind)})


def _url_key(url: Column) -> Column:
    def keys(urls: pd.Series) -> pd.Series:
        return urls.map(lambda x: url_key(quote(x, safe=_URL_SAFE)))

    return F.pandas_udf(keys, "string")(url)
