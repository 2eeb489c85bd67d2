"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse random vector. A word's context
vector is the sum of the random vectors of its neighbours over the whole
corpus; its own random vector is added. Words are counted in a fixed number of
hashed buckets, so the vector table has the same size for any corpus. Beside
the word itself, its shape counts as a word of a second kind: letters and digits
are reduced to one sign each, which leaves case and punctuation; a word equal to
the one before it has a shape of its own.

A document is the mean of its word vectors and the mean of its shape vectors. A
two-layer network learns from labelled documents, and a temperature fitted on
documents that it didn't learn from calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.words import hashes, mixed, slices, split_words

DIMENSIONS = 32
WORD_BUCKETS, SHAPE_BUCKETS = 1 << 14, 1 << 10
REPEATED = WORD_BUCKETS + SHAPE_BUCKETS
BUCKETS = REPEATED + 1
#: Non-zero entries of each random vector.
NONZERO = 2


def _entries() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of each bucket's random vector."""
    drawn = mixed(np.arange(BUCKETS * NONZERO, dtype=np.uint64)).reshape(BUCKETS, NONZERO)
    return (drawn % np.uint64(DIMENSIONS)).astype(np.int64), np.where(drawn >> np.uint64(63), 1.0, -1.0)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word bucket and shape bucket of every word, and where each text starts."""
    words = split_words(texts)
    plain = pc.and_(pc.utf8_is_alpha(words.vocab), pc.or_(pc.utf8_is_lower(words.vocab), pc.utf8_is_title(words.vocab)))
    other = np.flatnonzero(~plain.to_numpy(zero_copy_only=False))
    shape = words.vocab.take(pa.array(other))
    for pattern, sign in ((r"\p{Lu}{2,}", "0"), (r"[\p{Ll}\p{Lu}\p{Lo}\p{M}]+", "a"), (r"[0-9]+[0a]*|a[0a]+", "0")):
        shape = pc.replace_substring_regex(shape, pattern, sign)
    by_word = (hashes(pc.utf8_lower(words.vocab)) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    by_shape = np.full(len(words.vocab), hashes(pa.array(["a"]))[0], np.uint64)
    by_shape[other] = hashes(shape)
    by_shape = (by_shape % np.uint64(SHAPE_BUCKETS)).astype(np.int64) + WORD_BUCKETS
    word, kind = by_word[words.codes], by_shape[words.codes]
    again = np.zeros(len(word), bool)
    again[1:] = words.codes[1:] == words.codes[:-1]
    kind[again] = REPEATED
    return word, kind, words.starts


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' random vectors for each bucket that occurs here."""
    places, signs = _entries()
    total = np.zeros(BUCKETS * DIMENSIONS)
    for batch in batches:
        for texts in slices(batch.column(0)):
            word, kind, starts = _tokens(texts)
            follows = np.ones(len(word), bool)
            follows[starts[:-1][starts[:-1] < len(word)]] = False
            right = np.flatnonzero(follows)
            for here, there in ((right, right - 1), (right - 1, right)):
                for neighbour in (word[there], kind[there]):
                    for k in range(NONZERO):
                        at, sign = places[neighbour, k], signs[neighbour, k]
                        for own in (word[here], kind[here]):
                            total += np.bincount(own * DIMENSIONS + at, sign, len(total))
    total = total.reshape(BUCKETS, DIMENSIONS)
    seen = np.flatnonzero(total.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(x) for x in total[seen].T)],
                                     ["bucket", *(f"v{k}" for k in range(DIMENSIONS))])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The vector table (BUCKETS x DIMENSIONS) learned from the only column of ``texts``."""
    names = [f"v{k}" for k in range(DIMENSIONS)]
    sums = (texts.mapInArrow(_contexts, "bucket bigint, " + ", ".join(f"{n} double" for n in names))
            .groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
    context = np.zeros((BUCKETS, DIMENSIONS))
    if sums.num_rows:
        context[sums["bucket"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], axis=1)
    length = lambda x: np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    context /= length(context)
    context -= context.mean(axis=0)
    places, signs = _entries()
    own = np.zeros_like(context)
    np.add.at(own, (np.arange(BUCKETS)[:, None], places), signs)
    return (own / length(own) + context).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector and mean shape vector of each text; zeros without words."""
    word, kind, starts = _tokens(texts)
    counts = np.diff(starts)
    out = np.zeros((len(counts), 2 * DIMENSIONS), np.float32)
    for i in np.flatnonzero(counts):
        out[i, :DIMENSIONS] = vectors.take(word[starts[i]:starts[i + 1]], axis=0).sum(axis=0)
    shapes, width = vectors[WORD_BUCKETS:], BUCKETS - WORD_BUCKETS
    for first in range(0, len(counts), 1000):
        own = kind[starts[first]:starts[min(first + 1000, len(counts))]] - WORD_BUCKETS
        doc = np.repeat(np.arange(len(counts[first:first + 1000])), counts[first:first + 1000])
        seen = np.bincount(doc * width + own, minlength=len(counts[first:first + 1000]) * width).reshape(-1, width)
        out[first:first + 1000, DIMENSIONS:] = seen.astype(np.float32) @ shapes
    return out / np.maximum(counts, 1)[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output before the logistic function."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return (np.maximum(((x - self.centre) / self.scale) @ a + b, 0) @ c + d)[:, 0]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def trained(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 0) -> Network:
    """Fit the network with Adam on four fifths of the rows and its temperature on the rest.

    Without rows the score is 0.5 for every input; with one class only it
    leans to that class.
    """
    draw = np.random.default_rng(seed)
    width = x.shape[1]
    net = Network(x.mean(axis=0) if len(x) else np.zeros(width), x.std(axis=0) + 1e-3 if len(x) else np.ones(width),
                  [draw.normal(0, (2 / width) ** 0.5, (width, hidden)), np.zeros(hidden), np.zeros((hidden, 1)), np.zeros(1)])
    if not len(x):
        return net
    order = draw.permutation(len(x))
    held, used = (order[:len(x) // 5], order[len(x) // 5:]) if len(x) >= 50 else (order, order)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.layers]
    step = 0
    for _ in range(max(epochs, 20_000 // max(len(used), 1))):
        for rows in np.array_split(draw.permutation(used), max(1, len(used) // 128)):
            step += 1
            a, b, c, d = net.layers
            z = (x[rows] - net.centre) / net.scale
            h = np.maximum(z @ a + b, 0)
            error = (_sigmoid((h @ c + d)[:, 0]) - y[rows])[:, None] / len(rows)
            back = (error @ c.T) * (h > 0)
            grads = [z.T @ back + 1e-4 * a, back.sum(axis=0), h.T @ error + 1e-4 * c, error.sum(axis=0)]
            for w, g, (m, v) in zip(net.layers, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    logits = net.logits(x[held])
    losses = {t: np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t).mean() for t in np.geomspace(0.5, 10, 60)}
    net.temperature = min(losses, key=losses.get)
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str, text_col: str) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").alias("_id")).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(most))
    return (docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
            .join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
            .select(F.col("_text").alias("text"), F.col("_label").alias("label")))


def quality_scorer(docs: DataFrame, labels: DataFrame, label: str = "quality", most_labelled: int = 20_000,
                   id_col: str = "doc_id", text_col: str = "text"):
    """Learn from ``docs`` and ``labels`` (doc_id, 0/1 label); return a function from a text column to a score.

    Word vectors come from all texts. The network learns from at most
    ``most_labelled`` labelled documents, a bound for the driver's memory.
    Null labels are ignored; null and empty texts have a zero vector and get a
    score like any other.
    """
    vectors = word_vectors(docs.select(F.col(text_col)))

    def features(texts: pa.Array) -> pa.Array:
        values = np.concatenate([pooled(part, vectors) for part in slices(texts)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))

    features.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    sample = (labelled_sample(docs, labels, label, most_labelled, id_col, text_col)
              .select("label", arrow_udf(features, "array<float>")("text").alias("x")).toArrow())
    x = sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * DIMENSIONS) if sample.num_rows else np.zeros((0, 2 * DIMENSIONS))
    net = trained(x.astype(np.float64), sample["label"].to_numpy().astype(np.float64))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([net.scores(pooled(part, vectors)) for part in slices(texts)]), pa.float64())

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(score, "double")
