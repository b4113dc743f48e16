"""WARC archives of web pages, and a normaliser that makes gzipped archives seekable.

An archive that was compressed as one gzip stream can only be read from its start.
The normaliser inflates each such file once, as a stream, writes every record as a
gzip member of its own and lists each member's place in an offset index. Readers
then take any record, or any stretch of an archive, without touching the rest.
"""

from __future__ import annotations

import gzip
import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.skew import join_groups

RECORD_END = "\r\n\r\n"
INDEX = "archive string, offset bigint, length bigint, record_id string, record_type string"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string,"
           " payload_bytes bigint, payload binary")
_CHUNK = 1 << 20


def page_records(pages: DataFrame, revisit_bytes: int = 1000) -> DataFrame:
    """One WARC record per page as text in ``value``: a response, or a revisit of an equal one.

    ``pages`` has ``page_id``, ``url`` and ``html``; NULL html is an empty payload.
    Of pages with equal payloads of at least ``revisit_bytes`` bytes the one with the
    largest id is stored and the others only refer to it; rows that repeat that id
    are stored again. Shorter payloads are always stored. A revisit keeps the HTTP
    header, and with it the length of the payload it leaves out.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n_bytes"))
    repeated = (rows.where(F.col("n_bytes") >= revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    known = join_groups(rows, repeated, ["digest"], "_n", "left")
    revisit = F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id"))
    identity = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    "n_bytes", F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(name + ": "), value, F.lit("\r\n")), F.lit(""))
    return known.select(F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", identity(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Refers-To", F.when(revisit, identity(F.col("stored_id")))),
        line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block).alias("value"))


def write_archives(records: DataFrame, folder: str, records_per_file: int = 50_000) -> None:
    """Write records as archives that are each one gzip stream."""
    (records.write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def _arrow_schema(columns: str) -> pa.Schema:
    """Arrow's form of a column list of Spark."""
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in columns.split(","))])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a path as Spark writes it (``file:/x`` has one slash)."""
    scheme, colon, rest = path.partition(":")
    if colon and rest.startswith("/") and not rest.startswith("//"):
        path = f"{scheme}://{rest}"
    return fs.FileSystem.from_uri(path)


def _headers(lines: list[bytes]) -> dict[str, str]:
    """Header lines as a dictionary with lower-case names."""
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _copy_records(source: gzip.GzipFile, target) -> Iterator[tuple[int, int, str, str]]:
    """Write each record of ``source`` as its own gzip member; yields its offset, length, id and type."""
    while version := source.readline():
        if not version.strip():
            continue  # blank lines between records
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record begins with {version[:40]!r}")
        lines = [version]
        while (line := source.readline()).strip():
            lines.append(line)
        headers = _headers(lines[1:])
        left, start, member = int(headers["content-length"]), target.tell(), zlib.compressobj(wbits=31)
        target.write(member.compress(b"".join(lines) + b"\r\n"))
        while left:
            part = source.read(min(left, _CHUNK))
            if not part:
                raise EOFError(f"the archive ends inside record {headers.get('warc-record-id')}")
            target.write(member.compress(part))
            left -= len(part)
        target.write(member.compress(RECORD_END.encode()) + member.flush())
        yield start, target.tell() - start, headers.get("warc-record-id"), headers.get("warc-type")


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzipped archives of a folder with one member per record; returns the offset index.

    Each archive is read once, as a stream, so a task holds about a megabyte of it.
    New archives get new names, and only those of finished tasks enter the index
    (``target/index``), so a task that is run again leaves no doubled records. A
    record that breaks the format or is cut off ends the job with an error. Both
    folders must be reachable from the Python workers. An empty folder gives an
    empty index.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow_schema(INDEX)
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            system, inner = _open(path)
            archive = f"{target.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
            out_system, out_path = _open(archive)
            out_system.create_dir(os.path.dirname(out_path))
            with system.open_input_stream(inner, compression=None) as raw, gzip.GzipFile(fileobj=raw) as records, \
                    out_system.open_output_stream(out_path, compression=None) as out:
                for rows in batched(_copy_records(records, out), 10_000):
                    yield pa.RecordBatch.from_pylist(
                        [{"archive": archive, **dict(zip(schema.names[1:], row))} for row in rows], schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    files.mapInArrow(rewrite, INDEX).write.parquet(f"{target.rstrip('/')}/index")
    return spark.read.parquet(f"{target.rstrip('/')}/index")


def _parse(record: bytes) -> dict:
    """One whole record with an HTTP response in its block."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = _headers(head.split(b"\r\n")[1:])
    http, _, payload = block[:int(headers["content-length"])].partition(b"\r\n\r\n")
    return {"record_id": headers.get("warc-record-id"), "record_type": headers.get("warc-type"),
            "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
            "payload_digest": headers.get("warc-payload-digest"),
            "payload_bytes": int(_headers(http.split(b"\r\n")[1:]).get("content-length", len(payload))), "payload": payload}


def read_records(index: DataFrame, stretch: int = 16 << 20) -> DataFrame:
    """The records that an offset index lists, with their payloads.

    Archives are read in stretches of about ``stretch`` bytes, each by one task
    that seeks to its records, so a large archive is read by many tasks. Their number
    follows from the archives' size, as the index itself is too small to tell.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, opened, file, held, size = _arrow_schema(RECORDS), None, None, [], 0
        for batch in batches:
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
                if archive != opened:
                    if file:
                        file.close()
                    system, inner = _open(archive)
                    opened, file = archive, system.open_input_file(inner)
                file.seek(offset)
                held.append(_parse(gzip.decompress(file.read(length))))
                size += len(held[-1]["payload"])
                if size > 4 * _CHUNK:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
        if file:
            file.close()
        yield pa.RecordBatch.from_pylist(held, schema)

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = size // stretch + index.sparkSession.sparkContext.defaultParallelism
    places = index.select("archive", "offset", "length", F.floor(F.col("offset") / stretch).alias("_stretch"))
    return places.repartition(tasks, "archive", "_stretch").sortWithinPartitions("archive", "offset").mapInArrow(read, RECORDS)
