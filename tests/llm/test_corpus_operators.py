"""Corpus operators on small rows made up for these tests, against plain Python."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import exact_dedup, near_dedup, packing, sharding, warc
from tillroll.llm.licenses import FAMILIES, LicenseModel, license_notices
from tillroll.llm.pieces import PieceModel
from tillroll.llm.quality_rules import rule_verdicts
from tillroll.llm.toxicity import non_negative_fit

LONG = " ".join(f"word{i}" for i in range(300))
ROWS = [(1, "a b c"), (2, "a b c"), (2, "a b c"), (3, None), (4, ""), (None, "a b c"), (5, LONG), (6, LONG + " more"),
        (7, "x " * 40_000), (8, "a  b c"), (9, " \t\n")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", None, "clash") for i, t in ROWS],
                                 "doc_id bigint, text string, lang string, source string, kept string")


@pytest.mark.parametrize("prime", [exact_dedup.PRIME, 3])
def test_equal_texts_even_when_fingerprints_collide(docs, prime):
    got = exact_dedup.duplicate_texts(docs, prime=prime).collect()
    groups: dict[str, list] = {}
    for i, text in ROWS:
        groups.setdefault(text or "", []).append(i)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(got) == len(ROWS)
    for row in got:
        ids = by_digest[row.text_sha256]
        assert (row.keep_id, row.group_size) == (max(i for i in ids if i is not None), len(ids))
    assert sum(r.kept for r in got) == len(groups)


def test_fingerprints_of_parts_combine():
    left, right = (exact_dedup.fingerprints(pa.array([t]))[0] for t in ("ab" * 700, "c" * 999))
    both = exact_dedup.fingerprints(pa.array(["ab" * 700 + "c" * 999]))[0]
    assert [exact_dedup.combine(int(a), int(b), 999, base) for a, b, base in zip(left, right, exact_dedup.BASES)] == both.tolist()


def test_near_duplicates_share_a_component(docs):
    got = {(r.doc_id, r.n_shingles): r for r in near_dedup.near_duplicates(docs).collect()}
    assert got[6, 297].component_id == 5 and not got[6, 297].kept
    assert got[8, 1].component_id == 1
    assert all(got[i, 0].kept for i in (3, 4, 9))


def test_packing_restores_every_document(docs):
    pieces = packing.packed_pieces(docs.filter("doc_id > 2"), packing.default_vocabulary(), length=64, with_ids=True)
    whole: dict[int, list] = {}
    for row in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start)):
        whole.setdefault(row.doc_id, []).extend(row.ids)
    with open(packing.default_vocabulary(), "rb") as file:
        encoding = packing.Encoder(file.read()).encoding
    assert {i: encoding.decode(x[:-1]) for i, x in whole.items()} == {i: t or "" for i, t in ROWS if (i or 0) > 2}
    assert {len(r.ids) for r in packing.sequences(pieces, 64).collect()} == {64}


def test_shards_are_even_and_can_be_computed(docs):
    got = sharding.shuffled_shards(docs, 4).collect()
    assert sorted(r.slot * 4 + r.shard for r in got) == list(range(len(ROWS)))
    assert all(sharding.row_at(r.shard, r.slot, 4, len(ROWS)) == r.row_number for r in got)


def test_archives_round_trip(spark):
    html = "<p>" + "x" * 1200
    pages = spark.createDataFrame([(1, "http://a/é b", html), (2, None, html), (3, "u", None), (4, "u", "short"), (5, "u", "short")],
                                  "page_id bigint, url string, html string")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in warc.archive_round_trip(pages).collect()}
    assert got == {1: ("revisit", 2, 1203), 2: ("response", None, 1203), 3: ("response", None, 0),
                   4: ("response", None, 5), 5: ("response", None, 5)}


def test_rule_statistics(docs):
    got = {r.doc_id: r for r in rule_verdicts(docs).collect()}
    assert (got[5].n_words, got[5].n_repeat_words, got[5].kept) == (300, 0, True)
    assert (got[7].n_repeat_words, got[7].base_failed) == (40_000, True)
    assert got[3].n_words == 0 and not got[3].kept


def test_repeated_lines_alone_reject_a_text(spark):
    paragraphs = [" ".join(f"w{1000 + 200 * k + i}" for i in range(200)) for k in range(10)]
    texts = ["\n".join(paragraphs[k % 10:] + paragraphs[:k % 10]) for k in range(40)] + [("\n" + "menus\n" * 9).join([*paragraphs, ""])]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
    got = {r.doc_id: r for r in rule_verdicts(docs).collect()}
    assert got[40].n_dup_lines == 89 and not got[40].base_failed
    assert [i for i, r in got.items() if not r.kept] == [40]


def found_notices(lines: list[str]) -> dict[str, str]:
    prose = [f"The {a} went to the {b} and read all of the {a} rights there" for a in ("fox", "clerk", "poet") for b in ("sea", "fair", "court")]
    at, family, _, _ = LicenseModel(pa.array(prose * 20)).predict(pa.array(lines))
    return {lines[i]: FAMILIES[k] for i, k in zip(at, family)}


def test_reserved_rights_are_notices():
    notices = ["All rights reserved.", "Copyright (c) 2021 Made-up Mills Ltd. All rights reserved.", "© 2019 Nobody. All Rights Reserved"]
    assert found_notices([*notices, "All seats were reserved for the guests.", ""]) == dict.fromkeys(notices, "All-rights-reserved")


def test_short_notices_are_found():
    notices = {"MIT License": "MIT", "The MIT License (MIT)": "MIT", "CC BY 4.0": "CC-BY", "License: CC BY-NC 4.0": "CC-BY-NC",
               "CC-BY-SA-3.0": "CC-BY-SA", "Apache License 2.0": "Apache-2.0", "SPDX-License-Identifier: GPL-3.0-or-later": "GPL",
               "BSD 3-Clause License": "BSD", "Mozilla Public License 2.0": "MPL-2.0", "Released under the MIT License.": "MIT"}
    assert found_notices([*notices, "MIT", "the license", "License", "under the", "", "The Apache"]) == notices


def test_more_families_are_told_apart():
    notices = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "CC-BY-NC-SA",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND", "This work is licensed under CC BY-NC-ND 3.0": "CC-BY-NC-ND", "License: CC0 1.0 Universal": "CC0",
        "Licensed under the GNU Lesser General Public License v2.1": "LGPL", "SPDX-License-Identifier: AGPL-3.0-only": "AGPL",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "ISC",
        "ISC License": "ISC", "Licensed under the Eclipse Public License 2.0": "EPL", "Licensed under the EUPL, Version 1.2": "EUPL",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0", "This work is licensed under the GNU General Public License, version 3.": "GPL"}
    denied = ["This is not licensed under the Apache License, Version 2.0.", "It is no longer available under the MIT License."]
    assert found_notices([*notices, *denied]) == notices


def test_wrapped_notices_are_one_paragraph(spark):
    wrapped = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
               "of this software and associated documentation files (the \"Software\"), to deal\n"
               "in the Software without restriction, including without limitation the rights\n"
               "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
               "copies of the Software, subject to the following conditions:")
    docs = spark.createDataFrame([(1, f"A title\n\n{wrapped}\n\nThe end"), (2, "A line that is as long as a wrapped one, without an end\nReleased under the MIT License.\nMore text")],
                                 "doc_id bigint, text string")
    got = sorted((r.doc_id, r.paragraph, r.family, r.text) for r in license_notices(docs).collect())
    assert got == [(1, 2, "MIT", wrapped), (2, 1, "MIT", "Released under the MIT License.")]


def test_pieces_decode_to_the_text():
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = pa.array(["", " ", "a  b ", "x▁y", "日本語 \U0001f600", "\n\t a", "hello world"])
    assert model.decode(*model.encode(texts)).equals(texts)


def test_positive_unlabelled_risk_finds_the_signal():
    draw = np.random.default_rng(0)
    toxic, clean = (draw.random((n, 5)) < p for n, p in ((200, [0.9, 0.5, 0.5, 0.5, 0.5]), (900, [0.02, 0.5, 0.5, 0.5, 0.5])))
    weights = non_negative_fit(toxic[:100].astype("f4"), np.vstack((toxic[100:], clean)).astype("f4"), 0.1)
    assert weights[0] > 1 and abs(weights[1:-1]).max() < weights[0]


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for result in (exact_dedup.duplicate_texts(none), near_dedup.near_duplicates(none), sharding.shuffled_shards(none),
                   packing.packed_pieces(none, packing.default_vocabulary())):
        assert result.count() == 0
