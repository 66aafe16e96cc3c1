"""WARC archives with an index of their records.

Every task writes its pages to archives of its own in a shared folder, one
compressed member per record, and returns offset, length, URL and digest of
each record; only the index of tasks that succeeded is kept, so files of lost
attempts are never read.  Pages whose payload another page already has become
``revisit`` records without a payload.  Readers start from the index: they sort
the selected records by place, join neighbouring byte ranges into single reads
and cut the records out.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import saved, work_path

ARCHIVE_BYTES = 1 << 30
# Ranges closer than this are read together, up to the size of one read.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
INDEX = "page_id long, url string, digest string, record_type string, archive string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> tuple[bytes, str]:
    """One WARC/1.1 record, compressed, and the digest of its payload."""
    digest = base32_sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush(), digest


def parsed(member: bytes) -> tuple:
    """The columns of ``RECORDS`` from one compressed record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length"))
    number = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    return (
        number("WARC-Record-ID"),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        number("WARC-Refers-To"),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        size,
        payload if fields["WARC-Type"] == "response" else None,
    )


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Write a record per page below ``folder`` and return the saved index.

    Of pages with equal payloads of at least ``least_bytes`` bytes the smallest
    id is the response and the others revisit it.  A NULL html is an empty
    payload.  A page without an id refers to others but is never referred to;
    rows that share the smallest id are all responses.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).alias("url"),
        F.coalesce(F.col(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    keyed = rows.select("page_id", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))
    first = keyed.where(F.col("size") >= least_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    later = keyed.join(first.where("n > 1"), "sha1").where("page_id is null or page_id > first")
    later = later.select(F.col("page_id").alias("id"), F.col("sha1").alias("same"), "first").distinct()
    joined = rows.join(later, F.col("page_id").eqNullSafe(F.col("id")) & (F.sha1("payload") == F.col("same")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(posixpath.join(base, name), compression=None)
                member, digest = record(page_id, url, payload, refers_to)
                out.write(member)
                kind = "response" if refers_to is None else "revisit"
                index.append((page_id, url, digest, kind, name, at, len(member)))
                at += len(member)
            if index:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if i in (0, 5, 6) else pa.string()) for i, c in enumerate(zip(*index))], names(INDEX)
                )
        if out is not None:
            out.close()

    return saved(joined.select("page_id", "url", "payload", "first").mapInArrow(run, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` selects; returns the ``RECORDS`` columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = FileSystem.from_uri(folder)
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        name, file = None, None
        for batch in batches:
            places = list(zip(*(c.to_pylist() for c in batch.columns)))
            while places:
                archive, start, length = places[0]
                end, n = start + length, 1
                while (
                    n < len(places)
                    and places[n][0] == archive
                    and places[n][1] - end <= GAP_BYTES
                    and places[n][1] + places[n][2] - start <= READ_BYTES
                ):
                    end = places[n][1] + places[n][2]
                    n += 1
                if archive != name:
                    name, file = archive, store.open_input_file(posixpath.join(base, archive))
                data = file.read_at(end - start, start)
                found = [parsed(data[at - start : at - start + size]) for _, at, size in places[:n]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names(RECORDS))
                places = places[n:]

    # Neighbours in an archive go to one task; a large archive is cut by range.
    piece = F.expr(f"offset div {16 * READ_BYTES}")
    placed = index.select("archive", "offset", "length", piece.alias("piece")).repartition("archive", "piece")
    placed = placed.sortWithinPartitions("archive", "offset").select("archive", "offset", "length")
    return placed.mapInArrow(run, RECORDS)


def archive_folder(pages: DataFrame) -> str:
    """A fresh folder for archives in the session's shared work folder."""
    path = work_path(pages.sparkSession, "warc")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"
