"""Fetching the shop's collections over HTTP as a Spark data source, in one go or as a stream.

Each document (a product, user or cart collection, or one page of it) is one
input partition, so the requests run on executors, one request per document
with a fixed timeout.  Any HTTP error or unreadable address fails the task
and with it the job; there is no retry beyond Spark's own task retries.

A response is read piece by piece and its records are handed over in batches,
so no document has to fit in a row or in memory.  A collection arrives as a JSON
array, whose records come out as compact JSON text of the parsed value, as a
JSON client would store them, or as JSON Lines, whose lines are kept as
delivered, so that records that are not valid JSON reach validation.

As a stream, the source follows a listing: a text document that names one
document per line and only ever grows.  The number of lines read is the stream's
offset, which Spark keeps in the checkpoint, so a restart fetches only documents
that were listed since.
"""

from __future__ import annotations

import io
import json
import urllib.request
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

# Seconds to wait for each response.
TIMEOUT_SECONDS = 30
RECORD_SCHEMA = "entity string, url string, position int, body string"
#: Records handed over at once, and characters read at once.
BATCH, PIECE = 1000, 1 << 16
SPACE = " \t\r\n"


def array_records(text: io.TextIOBase) -> Iterator[str]:
    """The elements of one JSON array, as compact JSON; anything else raises ValueError."""
    decoder, held, ended = json.JSONDecoder(), "", False

    def after_space() -> str:
        nonlocal held, ended
        while not (rest := held.lstrip(SPACE)) and not ended:
            held = text.read(PIECE)
            ended = not held
        held = rest
        return held[:1]

    def expect(marks: str) -> str:
        nonlocal held
        found = after_space()
        if not found or found not in marks:
            raise ValueError(f"expected one of {marks} in a JSON array, found {found!r}")
        held = held[1:]
        return found

    expect("[")
    mark = ","
    if after_space() == "]":
        mark = expect("]")
    while mark == ",":
        after_space()
        while True:
            try:
                value, end = decoder.raw_decode(held)
                if end < len(held) or ended:  # a number at the very end may go on
                    break
            except ValueError:
                if ended:
                    raise
            more = text.read(max(PIECE, len(held)))
            ended = not more
            held += more
        held = held[end:]
        yield json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        mark = expect(",]")
    if after_space():
        raise ValueError("text after the end of a JSON array")


def line_records(text: io.TextIOBase) -> Iterator[str]:
    """The lines as delivered; a final line break ends the last record."""
    return (line.removesuffix("\n") for line in text)


LAYOUTS = {"array": array_records, "lines": line_records}


class Document(InputPartition):
    def __init__(self, entity: str, url: str):
        super().__init__((entity, url))
        self.entity = entity
        self.url = url


def _documents(lines: Iterable[dict]) -> list[Document]:
    return [Document(d["entity"], d["url"]) for d in lines]


class _Fetching:
    """What the reader and the stream reader share: fetching one document on an executor."""

    def __init__(self, options: dict):
        self.layout = options.get("layout", "array")
        self.timeout = float(options.get("timeout", TIMEOUT_SECONDS))

    def _open(self, url: str) -> io.TextIOWrapper:
        return io.TextIOWrapper(urllib.request.urlopen(url, timeout=self.timeout), encoding="utf-8", newline="\n")

    def read(self, partition: Document) -> Iterator[pa.RecordBatch]:
        with self._open(partition.url) as text:
            records, position = LAYOUTS[self.layout](text), 0
            while bodies := list(islice(records, BATCH)):
                n = len(bodies)
                yield pa.RecordBatch.from_pydict({
                    "entity": pa.array([partition.entity] * n), "url": pa.array([partition.url] * n),
                    "position": pa.array(range(position, position + n), pa.int32()), "body": pa.array(bodies)})
                position += n


class _Reader(_Fetching, DataSourceReader):
    def __init__(self, options: dict):
        super().__init__(options)
        self.endpoints = json.loads(options["endpoints"])

    def partitions(self) -> list[Document]:
        return _documents(self.endpoints)


class _StreamReader(_Fetching, DataSourceStreamReader):
    def __init__(self, options: dict):
        super().__init__(options)
        self.listing = options["listing"]

    def _listed(self) -> list[str]:
        with self._open(self.listing) as text:
            return [line for line in text if line.endswith("\n")]  # a line without an end is still being written

    def initialOffset(self) -> dict:
        return {"documents": 0}

    def latestOffset(self) -> dict:
        return {"documents": len(self._listed())}

    def partitions(self, start: dict, end: dict) -> list[Document]:
        return _documents(map(json.loads, self._listed()[start["documents"]:end["documents"]]))


class ShopApiSource(DataSource):
    """``format("shop_api")``: rows (entity, url, position, body), one per record.

    ``read`` takes the option ``endpoints``, a JSON list of ``{"entity": ...,
    "url": ...}``; ``readStream`` takes ``listing``, the address of a document with
    one such object per line. ``layout`` is ``array`` or ``lines``.
    """

    @classmethod
    def name(cls) -> str:
        return "shop_api"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options)


def api_extract(spark: SparkSession, endpoints: Sequence[tuple[str, str]],
                timeout: float = TIMEOUT_SECONDS, layout: str = "array") -> DataFrame:
    """Every delivered record: entity, url, position in its document, body.

    ``layout`` is ``"array"`` (a JSON array of records; a document that is
    not one fails the job, as a malformed response stops the extract) or
    ``"lines"`` (JSON Lines; a final line break ends the last record).
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}")
    spark.dataSource.register(ShopApiSource)
    return (spark.read.format(ShopApiSource.name()).option("endpoints", json.dumps([{"entity": e, "url": u} for e, u in endpoints]))
            .option("timeout", str(timeout)).option("layout", layout).load())


def api_stream(spark: SparkSession, listing: str, timeout: float = TIMEOUT_SECONDS, layout: str = "array") -> DataFrame:
    """The records of all documents that ``listing`` names, as a stream; each document is fetched once."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}")
    spark.dataSource.register(ShopApiSource)
    return (spark.readStream.format(ShopApiSource.name()).option("listing", listing)
            .option("timeout", str(timeout)).option("layout", layout).load())
