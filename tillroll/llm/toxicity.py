"""Toxic documents learned from confirmed examples and unlabelled text only.

Documents that nobody marked as toxic aren't known to be clean. Non-negative
positive-unlabelled learning takes this into account: with class prior p, the
risk on clean text equals the risk on unlabelled text less p times the risk on
toxic text. Where that difference turns negative, the model has begun to
memorise, and the step goes the other way.

A document is the set of its words and of their first letters, which also
stand for inflected and compound forms. Features that are significantly more or
less frequent in toxic than in unlabelled documents enter a few linear models,
each trained on its own draw of the examples; their mean is the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.words import hashes, slices, split_words

BUCKETS = 1 << 22
STEM = 5
MODELS = 3


def _features(vocab: pa.Array) -> np.ndarray:
    """Two feature buckets for each word: the word and its first letters."""
    words = pc.replace_substring_regex(pc.utf8_lower(vocab), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, STEM), "*", "")
    return np.stack([hashes(words), hashes(stems)], axis=1) % np.uint64(BUCKETS)


def document_features(texts: pa.Array) -> pa.Array:
    """The distinct feature buckets of each text."""
    found = []
    for part in slices(texts):
        words = split_words(part)
        buckets = _features(words.vocab).astype(np.int32)
        found += [np.unique(buckets[words.codes[a:b]]) for a, b in zip(words.starts[:-1], words.starts[1:])]
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.zeros(0, np.int32), pa.int32()))


def selected(positive: list[np.ndarray], unlabelled: list[np.ndarray], most: int = 1500) -> np.ndarray:
    """The features whose share of documents differs most surely between the two groups."""
    p, u = (np.bincount(np.concatenate(x), minlength=BUCKETS) for x in (positive, unlabelled))
    n, m = len(positive), len(unlabelled)
    share = (p + u) / (n + m)
    surely = np.abs(p / n - u / m) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n + 1 / m))
    surely[p + u < 3] = 0
    best = np.argsort(-surely, kind="stable")[:most]
    return np.sort(best[surely[best] > 4])


def non_negative_fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 300, rate: float = 0.05,
                     penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the constant) of a linear model with the least non-negative risk under logistic loss."""
    weights = np.zeros(positive.shape[1] + 1, np.float32)
    m, v = np.zeros_like(weights), np.zeros_like(weights)
    weights[-1] = np.log(prior / (1 - prior))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    for step in range(1, steps + 1):
        f, g = positive @ weights[:-1] + weights[-1], unlabelled @ weights[:-1] + weights[-1]
        clean_risk = np.logaddexp(0, g).mean() - prior * np.logaddexp(0, f).mean()
        toxic, as_clean = -prior * sigmoid(-f) / len(f), -prior * sigmoid(f) / len(f)
        rest = sigmoid(g) / len(g)
        on_positive, on_unlabelled = (toxic + as_clean, rest) if clean_risk >= 0 else (-as_clean, -rest)
        grad = np.append(on_positive.astype(np.float32) @ positive + on_unlabelled.astype(np.float32) @ unlabelled, on_positive.sum() + on_unlabelled.sum())
        grad[:-1] += penalty * weights[:-1]
        m += 0.1 * (grad - m)
        v += 0.001 * (grad * grad - v)
        weights -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return weights


def toxicity_scorer(docs: DataFrame, labels: DataFrame, label: str = "toxic", prior: float | None = None,
                    most_toxic: int = 4000, most_unlabelled: int = 8000, id_col: str = "doc_id", text_col: str = "text"):
    """Learn from ``docs`` and the toxic ids in ``labels``; return a function from a text column to a score.

    ``docs`` and ``labels`` are the rows that may be learned from. ``prior`` is
    the share of toxic documents, by default that among the labelled ones.
    The two bounds limit the examples sent to the driver, chosen by a hash of
    their ids. Without toxic or other documents every score is the prior (0
    without labels). Null and empty texts have no features and are scored by
    the constant; null labels are ignored.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if prior is None:
        prior = known.agg(F.avg(label)).first()[0] or 0.0
    ids = known.filter(F.col(label) == 1).select(F.col("doc_id").alias("_id")).distinct()
    toxic = ids.orderBy(F.xxhash64("_id"), "_id").limit(most_toxic).withColumn("_toxic", F.lit(1))
    others = (docs.select(F.col(id_col).alias("_id")).filter("_id is not null").distinct()
              .orderBy(F.xxhash64("_id", F.lit(1)), "_id").limit(most_unlabelled).withColumn("_toxic", F.lit(0)))
    sample = (docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
              .join(F.broadcast(toxic.union(others)), F.col("_doc") == F.col("_id"))
              .select("_toxic", arrow_udf(document_features, "array<int>")("_text").alias("found")).toArrow())
    is_toxic = sample["_toxic"].to_numpy() == 1
    found = sample["found"].combine_chunks()
    offsets, values = (found.offsets.to_numpy(), found.values.to_numpy()) if sample.num_rows else (np.zeros(1, int), np.zeros(0, int))
    rows = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    groups = [[rows[i] for i in np.flatnonzero(side)] for side in (is_toxic, ~is_toxic)]
    chosen, models = np.zeros(0, np.int64), np.array([[np.log(max(prior, 1e-9) / max(1 - prior, 1e-9))]])
    if all(groups) and 0 < prior < 1:
        chosen = selected(*groups)
        matrices = []
        for group in groups:
            matrix = np.zeros((len(group), len(chosen)), np.float32)
            for i, own in enumerate(group):
                matrix[i, np.searchsorted(chosen, np.intersect1d(own, chosen, assume_unique=True))] = 1
            matrices.append(matrix)
        models = np.stack([non_negative_fit(*(x[k::MODELS] if len(x) >= 50 * MODELS else x for x in matrices), prior)
                           for k in range(MODELS)])
    weights, constant = models[:, :-1].mean(axis=0), models[:, -1].mean()

    def score(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            words = split_words(part)
            buckets = _features(words.vocab).astype(np.int64)
            at = np.minimum(np.searchsorted(chosen, buckets), max(len(chosen) - 1, 0))
            at = np.where(chosen[at] == buckets, at, -1) if len(chosen) else np.full(buckets.shape, -1)
            doc = np.repeat(np.arange(len(part)), np.diff(words.starts))
            sums = np.full(len(part), constant)
            word = np.flatnonzero((at >= 0).any(axis=1)[words.codes])
            pairs = np.stack([np.repeat(doc[word], 2), at[words.codes[word]].ravel()], axis=1)
            pairs = np.unique(pairs[pairs[:, 1] >= 0], axis=0)
            np.add.at(sums, pairs[:, 0], weights[pairs[:, 1]])
            out.append(1 / (1 + np.exp(-np.clip(sums, -40, 40))))
        return pa.array(np.concatenate(out), pa.float64())

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(score, "double")
