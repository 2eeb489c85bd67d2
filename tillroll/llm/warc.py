"""WARC archives written in parallel and read back through an index.

Each task writes one archive, a gzip member per record, to a file of its own
below a folder that all executors reach. What it returns is the index: archive,
offset, length, URL and payload digest per record. A task that is run again
writes a new file, and the stored index names only files of finished tasks.
A reader selects index rows first; their byte ranges are then sorted, close
ones are joined, and each joined range is read at once.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import shared_folder, stored

INDEX = ("archive string, offset bigint, length bigint, url string, payload_digest string, page_id bigint, "
         "record_type string, refers_to bigint")
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
          "payload_digest string, payload binary")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Ranges at most this far apart are read together, up to this many bytes.
GAP, AT_ONCE = 64 << 10, 8 << 20
READ_PER_TASK = 16 << 20


def _folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (pyarrow.fs.LocalFileSystem(), uri)


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    value = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value.lstrip("-").isdigit() else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> tuple[bytes, str]:
    """One record as a gzip member, and the payload's SHA-1 in hex."""
    digest = hashlib.sha1(payload)
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest.digest()).decode(),
        "Payload-Length": str(len(payload)), "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush(), digest.hexdigest()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, date: str = "2024-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a record for each page below ``folder`` and return the stored index.

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    largest id is written in full; the others refer to it. Repeated rows that
    share this id are all written in full. A null payload is empty; a null id
    or URL is allowed. An empty table gives an empty index.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("sha", F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256)))
    first = (rows.filter("sha is not null").groupBy("sha").agg(F.count("*").alias("n"), F.max("page_id").alias("first_id"))
             .filter("n > 1").drop("n"))
    # A page too small to be referred to gets a key of its own, so these pages don't meet in one task.
    planned = (rows.withColumn("sha", F.coalesce("sha", F.hex(F.xxhash64("page_id", "url", "payload")))).join(first, "sha", "left")
               .select("page_id", "url", F.col("payload").cast("binary").alias("payload"), "first_id",
                       (F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))).alias("revisit")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = _folder(folder)
        files.create_dir(top)
        archive, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                index = []
                for page in batch.to_pylist():
                    to = page["first_id"] if page["revisit"] else None
                    data, digest = record(page["page_id"], page["url"], page["payload"], to, page["revisit"], date)
                    out = out or files.open_output_stream(f"{top}/{archive}", compression=None)
                    out.write(data)
                    index.append({"archive": archive, "offset": offset, "length": len(data), "url": page["url"],
                                  "payload_digest": digest, "page_id": page["page_id"],
                                  "record_type": "revisit" if page["revisit"] else "response", "refers_to": to})
                    offset += len(data)
                yield pa.RecordBatch.from_pylist(index, schema)
        finally:
            if out:
                out.close()

    schema = pa.schema([(x.split()[0], pa.int64() if x.split()[1] == "bigint" else pa.string()) for x in INDEX.split(", ")])
    return stored(planned.mapInArrow(write, INDEX))


def parsed(data: bytes) -> dict:
    """One record from its gzip member."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": _page(fields.get("WARC-Refers-To")), "payload_bytes": int(fields["Payload-Length"]),
            "payload_digest": digest, "payload": None if revisit else payload}


def joined_ranges(ranges: list[tuple[int, int]], gap: int = GAP, most: int = AT_ONCE) -> Iterator[tuple[int, int, int]]:
    """(offset, length, number of ranges) of the reads that cover sorted (offset, length) ranges."""
    start, stop, count = 0, 0, 0
    for offset, length in ranges:
        if count and (offset > stop + gap or offset + length > start + most):
            yield start, stop - start, count
            count = 0
        start, stop, count = (start, max(stop, offset + length), count + 1) if count else (offset, offset + length, 1)
    if count:
        yield start, stop - start, count


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` rows point to; a revisit has a null payload.

    Every response's payload is checked against its digest.
    """
    columns = RECORD if with_payload else RECORD.rpartition(",")[0]
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(x.split()[0], kinds[x.split()[1]]) for x in columns.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = _folder(folder)
        for batch in batches:
            names, offsets, lengths = (batch.column(c).to_pylist() for c in ("archive", "offset", "length"))
            at = 0
            while at < len(names):
                stop = next((k for k in range(at, len(names)) if names[k] != names[at]), len(names))
                with files.open_input_file(f"{top}/{names[at]}") as file:
                    for start, length, count in joined_ranges(list(zip(offsets[at:stop], lengths[at:stop]))):
                        data = memoryview(file.read_at(length, start))
                        found = [parsed(data[o - start:o - start + n]) for o, n in zip(offsets[at:at + count], lengths[at:at + count])]
                        yield pa.RecordBatch.from_pylist([{k: x[k] for k in schema.names} for x in found], schema)
                        at += count

    ranges = index.select("archive", "offset", "length")
    # The index is small but what it points to isn't, so the number of tasks follows the bytes to read.
    tasks = 1 + (ranges.agg(F.sum("length")).first()[0] or 0) // READ_PER_TASK
    return ranges.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(read, columns)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared folder and read every record back, without payloads."""
    folder = shared_folder(pages.sparkSession)
    return read_records(write_archives(pages, folder), folder, with_payload=False)
