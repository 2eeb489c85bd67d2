"""Merkle manifests against a plain recursion over small tables made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tillroll.llm.manifest import folded_root, merkle_manifest, record_digest, siblings_digest


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def root_of(nodes: list[str], arity: int) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + arity]) for k in range(0, len(nodes), arity)]
    return nodes[0]


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_roots_and_proofs_equal_a_plain_recursion(spark, arity):
    sizes = {None: 1, "": 2, "a": 1, "b": arity, "zz": arity * arity + 1, "é": arity + 1}  # in the order of their bytes
    rows = [(i, lang, f"text {i}" if i % 5 else None, "clash") for lang, n in sizes.items() for i in range(n)]
    rows += [(0, "a", "text 0", "clash"), (None, "a", "no id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, tree string").repartition(7)
    got = (merkle_manifest(docs.withColumn("leaf", record_digest("doc_id", "text")), "lang", "doc_id", arity=arity)
           .withColumn("again", folded_root("leaf", "proof"))
           .withColumn("changed", folded_root(record_digest("doc_id", F.lit("other")), "proof"))
           .withColumn("others", siblings_digest("proof")).collect())
    subroots = {}
    for lang in sizes:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, digest(field(r[0]), field(r[2]))))
        subroots[lang] = root_of([digest(field(r[0]), field(r[2])) for r in own], arity)
    root = root_of(list(subroots.values()), arity)
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, r.root) == (digest(field(r.doc_id), field(r.text)), subroots[r.lang], root)
        assert r.again == root != r.changed and r.tree == "clash"
        runs = [[s.run[k:k + 64] for k in range(0, len(s.run), 64)] for s in r.proof]
        assert r.others == digest(*(d for s, run in zip(r.proof, runs) for k, d in enumerate(run) if k != s.slot))


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, "x" * 300_000)], "doc_id bigint, lang string, text string").withColumn("leaf", record_digest("text"))
    row = merkle_manifest(one, "lang", "doc_id").first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert merkle_manifest(one.limit(0), "lang", "doc_id").count() == 0
