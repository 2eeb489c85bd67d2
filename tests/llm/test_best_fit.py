"""Best-fit packing of whole documents, on lengths and texts made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
import tokenizers

from tillroll.llm import best_fit, packing

TEXTS = [None, "", "one", "tie tie tie", "tie tie tie", "<|endoftext|> a", "  two  spaces ", " " * 1_000_000, "a" + "\n" * 1_000_000 + " b",
         *(" ".join(f"w{i}" for i in range(n)) for n in range(1, 400, 13))]


def best_fit_decreasing(lengths: list[int], size: int) -> int:
    free: list[int] = []
    for x in sorted(lengths, reverse=True):
        fits = [(f, k) for k, f in enumerate(free) if f >= x]
        if fits:
            free[min(fits)[1]] -= x
        else:
            free.append(size - x)
    return len(free)


@pytest.mark.parametrize("low, high, n", [(1, 65, 700), (1, 20, 900), (20, 30, 500), (33, 65, 300), (64, 65, 5), (1, 2, 130), (1, 65, 9)])
def test_plans_need_no_more_sequences_than_best_fit_decreasing(low, high, n):
    lengths = np.random.default_rng(n).integers(low, high, n)
    counts = np.bincount(lengths, minlength=65)
    plan = best_fit.shelves(counts)
    used = np.zeros(65, int)
    for times, parts in plan:
        assert sum(x * k for x, k in parts) <= 64
        for x, k in parts:
            used[x] += times * k
    assert (used == counts).all()
    assert sum(s.times for s in plan) <= best_fit_decreasing(lengths.tolist(), 64)


def test_exact_complements_leave_no_padding():
    counts = np.bincount([60, 4, 50, 10, 4, 40, 9, 8, 7], minlength=65)
    assert sorted(s.parts for s in best_fit.shelves(counts)) == [[(40, 1), (9, 1), (8, 1), (7, 1)], [(50, 1), (10, 1), (4, 1)], [(60, 1), (4, 1)]]


def test_every_id_lies_in_one_place(spark):
    docs = spark.createDataFrame([(i if i != 3 else None, t, "clash", 1) for i, t in enumerate(TEXTS)],
                                 "doc_id bigint, text string, task string, number int").repartition(3)
    got = best_fit.best_fit_pieces(docs, packing.default_vocabulary(), length=64, with_ids=True).collect()
    exact = tokenizers.Tokenizer.from_file(packing.default_vocabulary())
    whole: dict = {}
    for r in sorted(got, key=lambda r: (r.doc_id or 0, r.doc_id is None, r.piece)):
        ids = whole.setdefault(r.doc_id, [])
        assert r.start == len(ids) and r.length == len(r.ids) and (r.piece == 0 or r.length == 64)
        ids.extend(r.ids)
    assert whole == {i if i != 3 else None: exact.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(TEXTS)}
    ends: dict = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert best_fit.best_fit_pieces(docs.limit(0), packing.default_vocabulary()).count() == 0


def test_packing_takes_long_runs_of_white_space(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    exact = tokenizers.Tokenizer.from_file(packing.default_vocabulary())
    got = packing.packed_pieces(docs, packing.default_vocabulary(), with_ids=True).collect()
    whole: dict = {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.start)):
        whole.setdefault(r.doc_id, []).extend(r.ids)
    assert whole == {i: exact.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS)}
