"""The HTTP extract source over file:// documents built by the test."""

from __future__ import annotations

import io
import json
import os
import pathlib
import tempfile

import pytest

from tillroll.sources import api
from tillroll.sources.api import api_extract


def _doc(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return pathlib.Path(path).as_uri()


def test_array_documents_keep_record_text(spark):
    folder = tempfile.mkdtemp(prefix="api-")
    # Made-up collection documents.
    products = _doc(folder, "products.json", '[{"id": 1, "price": 109.950},\n  {"id": 2, "title": "ñ"}]')
    carts = _doc(folder, "carts.json", "[]")
    rows = sorted(tuple(r) for r in api_extract(spark, [("products", products), ("carts", carts)]).collect())
    # Records come out as compact JSON of the parsed value.
    assert rows == [("products", products, 0, '{"id":1,"price":109.95}'),
                    ("products", products, 1, '{"id":2,"title":"ñ"}')]


def test_lines_documents_pass_invalid_records_through(spark):
    folder = tempfile.mkdtemp(prefix="api-")
    url = _doc(folder, "users.jsonl", '{"id": 1}\nnot json\n\n{"id": 2}\n')
    rows = [(r.position, r.body) for r in api_extract(spark, [("users", url)], layout="lines").collect()]
    assert sorted(rows) == [(0, '{"id": 1}'), (1, "not json"), (2, ""), (3, '{"id": 2}')]


def test_missing_endpoint_or_malformed_document_fails(spark):
    folder = tempfile.mkdtemp(prefix="api-")
    missing = pathlib.Path(os.path.join(folder, "absent.json")).as_uri()
    with pytest.raises(Exception):
        api_extract(spark, [("products", missing)]).collect()
    broken = _doc(folder, "broken.json", '[{"id": 1},')
    with pytest.raises(Exception):
        api_extract(spark, [("products", broken)]).collect()


@pytest.mark.parametrize("text", ["[]", " [ ] ", "[1]", '[1, "a b", null]', '[{"a": [1, {"b": "]"}]}\n,\t{"c": 12.50}]', '["' + "é" * 70_000 + '", ' + "7" * 200 + "]"])
@pytest.mark.parametrize("piece", [1, 3, 1 << 16])
def test_arrays_are_read_piece_by_piece(monkeypatch, text, piece):
    monkeypatch.setattr(api, "PIECE", piece if len(text) < 1000 else 1 << 12)
    assert [json.loads(r) for r in api.array_records(io.StringIO(text))] == json.loads(text)


@pytest.mark.parametrize("text", ["", "{}", "[", "[1", "[1,", "[1,]", "[1 2]", "[1] 2", '[{"a": 1]', "[tru]"])
def test_malformed_arrays_raise(text):
    with pytest.raises(ValueError):
        list(api.array_records(io.StringIO(text)))


def test_a_stream_fetches_each_document_once(spark):
    folder = tempfile.mkdtemp(prefix="api-")
    listing = os.path.join(folder, "listing.jsonl")

    def publish(name, records):
        with open(listing, "a", encoding="utf-8") as f:
            f.write(json.dumps({"entity": "carts", "url": _doc(folder, name, json.dumps(records))}) + "\n")

    def new_bodies():
        seen = []
        (api.api_stream(spark, pathlib.Path(listing).as_uri()).writeStream.trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(folder, "checkpoint"))
         .foreachBatch(lambda df, _: seen.extend((r.position, r.body) for r in df.collect())).start().awaitTermination())
        return sorted(seen)
    publish("1.json", [{"id": i} for i in range(2500)])
    publish("2.json", [])
    assert new_bodies() == [(i, f'{{"id":{i}}}') for i in range(2500)]
    # The first document is no JSON array any more, so fetching it again would fail.
    _doc(folder, "1.json", "[broken")
    publish("3.json", [{"id": "new"}])
    assert new_bodies() == [(0, '{"id":"new"}')]
    assert new_bodies() == []
