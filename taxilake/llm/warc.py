"""Write web pages as WARC archives, and read archives of any origin in parallel.

Writing: one record per page. Pages with the same payload are stored once: the page with the
smallest id keeps it as a ``response``, the others become ``revisit`` records that name it.
The archives are written by Spark's text writer, with the blank lines that end a WARC record
as line separator, so a lost task is simply written again.

Reading: an archive has no index, and the mark that begins a record may also stand inside a
payload (a page about archives, or an archive in an archive). Tasks search blocks of the
files for marks. Each is a candidate record, whose length gives the place where its successor
must begin; within a block these links are followed at once, so that a candidate points
beyond its block. Pointer jumping from the start of each file, over these few links, then finds
where each block's first true record begins, and tasks read on from there. Marks inside payloads
are never reached.

Files are opened in the tasks by pyarrow, which reads shared folders and the common object
stores. Memory is bounded by a block and the longest record.

A null payload is an empty one; a null id or address is left out of the record. Pages without
an id come last when the smallest id is sought. Rows that repeat the smallest id are all
responses. An empty table gives archives without records, and those give no rows. Extra
columns are ignored. An archive that breaks off or holds anything between records is an error.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.common import rows_of, saved, table
from taxilake.session import run_folder

MARK = re.compile(rb"WARC/1\.[01]\r\n")
MARK_LENGTH = 10
END = "\r\n\r\n"
PAGE_ID = "urn:x-page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINKS = "path string, start long, next long"
RECORDS = (
    "path string, start long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line breaks in the value are percent-encoded."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def page_uri(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{PAGE_ID}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_shared: int = 100) -> None:
    """Write ``pages`` (page_id, url, html as text or bytes) as archives in the new folder ``path``.

    Payloads of fewer than ``least_shared`` bytes are always stored.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", body.alias("body")).withColumns(
        {"digest": F.sha2("body", 256), "size": F.octet_length("body")}
    )
    # Only what several pages share goes into the join: a small table, written first so that its size is known.
    shared = rows.where(F.col("size") >= least_shared).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
    shared = saved(shared.where("pages > 1").select("digest", "first"), "shared-payloads")
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END)
    )
    stored = F.when(revisit, F.lit(0)).otherwise(F.col("size"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page_uri(F.col("page_id"))),
        field("WARC-Date", now),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        field("WARC-Refers-To", F.when(revisit, page_uri(F.col("first")))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(http) + stored),
        F.lit("\r\n"),
    )
    record = F.concat(head.cast("binary"), http.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("body")))
    rows.select(record.cast("string").alias("value")).write.option("lineSep", END).text(path)


def opened(path: str) -> pa.NativeFile:
    """A file by the path that Spark gives it."""
    system, inner = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    return system.open_input_file(inner)


def header(read: Callable[[int, int], bytes], start: int) -> tuple[dict[bytes, bytes], int] | None:
    """The fields of the record header at ``start`` and where its block begins; None if there is no header.

    ``read`` gives that many bytes from a place, fewer only at the end of the file.
    """
    size = 4096
    while True:
        data = read(start, size)
        if not MARK.match(data):
            return None
        text, end, _ = data.partition(b"\r\n\r\n")
        lines = text.split(b"\r\n")[1:]
        complete = lines if end else lines[:-1]
        if not all(b":" in line or line[:1] in (b" ", b"\t") for line in complete):
            return None
        if end:
            fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in lines)}
            return (fields, start + len(text) + 4) if fields.get(b"content-length", b"").isdigit() else None
        if len(data) < size:
            return None
        size *= 8


def successor(fields: dict[bytes, bytes], block: int) -> int:
    """Where the record after this one begins."""
    return block + int(fields[b"content-length"]) + len(END)


def block_links(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every candidate record of each block, with the first place beyond the block that follows from it."""
    for path, first, stop in rows_of(parts, "path", "first", "stop"):
        with opened(path) as file:
            data = file.read_at(stop - first + 4096, first)

            def read(at: int, size: int, data=data, first=first, file=file) -> bytes:
                inside = data[at - first : at - first + size]
                return inside if len(inside) == size else file.read_at(size, at)

            after = {}
            for mark in MARK.finditer(data, 0, stop - first + MARK_LENGTH - 1):
                found = header(read, first + mark.start())
                if found:
                    after[first + mark.start()] = successor(*found)
        for start in reversed(after):
            if after[start] < stop:
                # A place in this block without a candidate ends a false chain.
                after[start] = after.get(after[start])
        kept = [(start, end) for start, end in after.items() if end is not None]
        yield pa.RecordBatch.from_pydict(
            {
                "path": pa.array([path] * len(kept), pa.string()),
                "start": pa.array([start for start, _ in kept], pa.int64()),
                "next": pa.array([end for _, end in kept], pa.int64()),
            }
        )


def first_records(files: DataFrame, block_size: int) -> DataFrame:
    """``path`` and ``start`` of the first true record in every block that has one."""
    blocks = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_size))).alias("first"), "length")
    blocks = saved(blocks.select("path", "first", F.least("length", F.col("first") + block_size).alias("stop")), "archive-blocks")
    links = saved(blocks.repartition(max(1, blocks.count())).mapInArrow(block_links, LINKS), "record-links")
    # Of all candidates, only those that another block points at can be the first of theirs.
    targets = links.select("path", F.col("next").alias("start")).distinct()
    jumps = saved(links.join(targets, ["path", "start"], "left_semi"), "jumps")
    reached = files.select("path", F.lit(0).cast("long").alias("start"))
    step = links.where("start = 0").select("path", F.col("next").alias("start"))
    reached = saved(reached.unionByName(step), "reached")
    while not jumps.isEmpty():
        reached = saved(reached.unionByName(reached.join(jumps, ["path", "start"]).select("path", F.col("next").alias("start"))).distinct(), "reached")
        further = jumps.select("path", F.col("start").alias("next"), F.col("next").alias("end"))
        jumps = saved(jumps.join(further, ["path", "next"]).select("path", "start", F.col("end").alias("next")), "jumps")
    return reached.join(files, "path").where("start < length").select("path", "start", "length")


def http_payload(block: bytes) -> tuple[bytes, int | None]:
    """The body of a stored HTTP message and the length that its header gives."""
    head, _, body = block.partition(b"\r\n\r\n")
    given = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", head)
    return body, int(given[1]) if given else None


def read_records(block_size: int, batch_bytes: int = 16_000_000):
    """Read on from each given record to the end of its block."""

    def bare(value: bytes | None) -> str | None:
        return None if value is None else value.decode("utf-8", "replace").removeprefix("<").removesuffix(">")

    def read_on(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in RECORDS.split(", ")]
        types = [pa.int64() if "long" in column else pa.binary() if "binary" in column else pa.string() for column in RECORDS.split(", ")]

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        rows, held = [], 0
        for path, start, length in rows_of(parts, "path", "start", "length"):
            stop = min(length, start - start % block_size + block_size)
            with opened(path) as file:
                while start < stop:
                    found = header(lambda at, size, file=file: file.read_at(size, at), start)
                    after = successor(*found) if found else length + 1
                    if after > length:
                        raise ValueError(f"{path} has no whole record at byte {start}")
                    fields, begin = found
                    payload = file.read_at(after - len(END) - begin, begin)
                    size = len(payload)
                    kind = bare(fields.get(b"warc-type"))
                    if fields.get(b"content-type", b"").startswith(b"application/http"):
                        payload, given = http_payload(payload)
                        size = given if kind == "revisit" and given is not None else len(payload)
                    digest = bare(fields.get(b"warc-payload-digest"))
                    rows.append(
                        (
                            path, start, kind, bare(fields.get(b"warc-record-id")), bare(fields.get(b"warc-target-uri")),
                            bare(fields.get(b"warc-refers-to")), digest, size, None if kind == "revisit" else payload,
                        )
                    )
                    held, start = held + len(payload) + 500, after
                    if held > batch_bytes:
                        yield out(rows)
                        rows, held = [], 0
        if rows:
            yield out(rows)

    return read_on


def read_archives(spark: SparkSession, path: str, block_size: int = 64_000_000) -> DataFrame:
    """One row per record of the archives under ``path``: its place, main header fields and payload.

    Revisits have a null payload; their ``payload_bytes`` is the full payload's length.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    starts = saved(first_records(files, block_size), "first-records")
    return starts.repartition(max(1, starts.count())).mapInArrow(read_records(block_size), RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, and tell from these how each page is stored."""
    path = run_folder(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    number = lambda uri: F.nullif(F.replace(F.col(uri), F.lit(PAGE_ID), F.lit("")), F.lit("")).cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.replace("payload_digest", F.lit("sha256:"), F.lit(""))).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
    )
