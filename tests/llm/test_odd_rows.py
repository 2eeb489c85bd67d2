"""Every corpus operator and pipeline stage on nulls, empty and very long texts, repeated rows, clashing columns and no rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import licenses, near_dedup, packing, pieces, quality_rules, warc
from tillroll.llm.quality_model import quality_scorer
from tillroll.llm.queries import quality_scores, toxicity_scores
from tillroll.llm.toxicity import toxicity_scorer

NOTICE = "Released under the MIT License."
LONG = " ".join(f"term{i}" for i in range(200_000))
TEXTS = [None, "", " \n\t ", "one", "tie tie tie", LONG, f"First line\n{NOTICE}\nlast line", "\x00 odd ퟿ \U0001f600"]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(6, TEXTS[6]), (None, "no id"), (None, None)]
#: Names that the operators use for their own columns.
CLASHING = ["kept", "score", "component_id", "keep_id", "n_words", "_id", "_text", "label", "sequence_id"]


@pytest.fixture(scope="module")
def docs(spark):
    own = "doc_id bigint, text string, lang string, source string, n_chars int"
    return spark.createDataFrame([(i, t, None, None, None, *CLASHING) for i, t in ROWS],
                                 own + "".join(f", {c} string" for c in CLASHING))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(3, 1, 0), (4, 0, 1), (5, 1, None), (5, 1, None), (None, 1, 1), (99, None, 0)],
                                 "doc_id bigint, quality int, toxic int")


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("scorer", [quality_scorer, toxicity_scorer])
def test_every_row_gets_a_score(docs, labels, scorer):
    for known in (labels, labels.limit(0)):
        scores = [r[0] for r in docs.select(scorer(docs, known)("text")).collect()]
        assert len(scores) == len(ROWS) and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(scorer(docs.limit(0), labels)("text")).count() == 0


def test_notices_are_found_in_their_lines(docs):
    got = [(r.doc_id, r.paragraph, r.family, r.text) for r in licenses.license_notices(docs).collect()]
    assert got == [(6, 1, "MIT", NOTICE)] * 2
    assert licenses.license_notices(docs.limit(0)).count() == 0


def test_piece_ids_restore_every_text(docs):
    got = pieces.encoded(docs, model_path()).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in ROWS)
    assert all(r.restored for r in got)
    assert pieces.encoded(docs.limit(0), model_path()).count() == 0


def test_rules_judge_every_row(docs):
    got = quality_rules.rule_verdicts(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in ROWS)
    assert {r.doc_id for r in got if not r.base_failed} == {5}
    assert quality_rules.rule_verdicts(docs.limit(0)).count() == 0


def test_archives_of_no_pages(spark):
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_brute_force(spark):
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base[:n]) for n in range(60, 121, 4)]
    texts += [" ".join(w if i != k else "changed" for i, w in enumerate(base)) for k in range(0, 120, 9)]
    texts += ["a b c", "A  b C", "a b c d", None, "", "unlike all others in this table"]
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (root[i], len(s)) for i, s in enumerate(sets)}


def test_a_near_copy_without_id_takes_no_other_row_along(spark):
    rows = [(1, LONG), (None, LONG + " more"), (None, "another text without id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.text for r in near_dedup.without_near_duplicates(docs).collect()) == sorted([LONG, rows[2][1]])


@pytest.mark.parametrize("ids", [(None, None, None), (7, 7, 7), (7, 7, 8), (None, 7, 7)])
def test_one_near_copy_stays_whatever_the_ids(spark, ids):
    words = " ".join(f"w{i}" for i in range(100))
    rows = [*zip(ids, [words, words + " more", words + " again"]), (None, "another text without id"), (7, "another text with this id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = near_dedup.without_near_duplicates(docs).collect()
    assert sorted(r.text for r in got if r.text.startswith("another")) == ["another text with this id", "another text without id"]
    assert [r.doc_id for r in got if r.text.startswith("w0")] == [min((i for i in ids if i is not None), default=None)]


def test_the_near_copy_stage_drops_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(104)]
    changed = [" ".join(words[:n] + [f"v{n}-{i}" for i in range(104 - n)]) for n in (94, 92)]
    docs = spark.createDataFrame(list(enumerate([" ".join(words), *changed])), "doc_id bigint, text string")
    base, *others = (shingles(r.text) for r in docs.collect())
    assert [100 * len(base & x) // len(base | x) for x in others] == [81, 78]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs.filter("doc_id < 2"), "").collect()) == [0]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs.filter("doc_id <> 1"), "").collect()) == [0, 2]
    assert all(r.kept for r in near_dedup.near_duplicates(docs.filter("doc_id < 2")).collect())


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_bands_miss_few_pairs_at_the_threshold(percent):
    assert (1 - (percent / 100) ** near_dedup.ROWS) ** near_dedup.band_count(percent) <= 1e-5


def test_stages_keep_the_columns_and_take_odd_rows(spark, docs, labels, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (docs, docs.limit(0)):
            got = stage(spark, rows, str(tmp_path))
            assert got.columns == docs.columns, name
            assert got.count() <= rows.count()
    texts = [r.text or "" for r in corpus_pipeline.drop_copies(spark, docs, str(tmp_path)).collect()]
    assert sorted(texts) == sorted({t or "" for _, t in ROWS})
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path))
    assert packed.agg(F.sum("length")).first()[0] == packed.filter("start = 0").agg(F.sum("doc_tokens")).first()[0]
    assert packed.filter("start = 0").count() == len(ROWS)


@pytest.mark.parametrize("query, label", [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_held_out_documents_are_judged_right(spark, sf01, query, label):
    known = spark.read.parquet(f"{sf01}/labels.parquet").filter(F.col(label).isNotNull())
    right, of = (query(spark, sf01).filter("held_out").join(known, "doc_id")
                 .agg(F.sum((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first())
    assert of > 50 and right >= 0.95 * of


def test_limits_follow_the_spread_of_each_source(spark):
    def text(letters: int, k: int) -> str:
        return " ".join(f"{k}-{i}".ljust(letters, "x") for i in range(400))
    even = [("even", text(8, k)) for k in range(60)]
    mixed = [("mixed", text(6 + k % 5, k)) for k in range(60)]
    same_fault = [("even", text(10, 99)), ("mixed", text(10, 99))]
    docs = spark.createDataFrame([(i, t, "en", s) for i, (s, t) in enumerate([*even, *mixed, *same_fault])], "doc_id bigint, text string, lang string, source string")
    got = {r.doc_id: r.kept for r in quality_rules.rule_verdicts(docs).collect()}
    assert [i for i, kept in got.items() if not kept] == [120]


def test_small_sources_share_their_limits(spark):
    texts = [" ".join(f"{k}-{i}".ljust(8, "x") for i in range(400)) for k in range(60)]
    rows = [(i, t, "en", f"site {i}") for i, t in enumerate(texts)] + [(60, " ".join(f"{i}".ljust(12, "x") for i in range(400)), "en", "site 60")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    assert [r.doc_id for r in quality_rules.rule_verdicts(docs).collect() if not r.kept] == [60]
