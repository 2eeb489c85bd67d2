"""Words and word shingles of whole Arrow string batches, without a Python object per word."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once; the arrays made from them take some ten times as much.
SLICE_BYTES = 3 << 20


def release_memory() -> None:
    """Give freed memory back to the system, since workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library of most Linux systems has it
    if trim:
        trim(0)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` (null becomes empty) of about ``max_bytes``, at least one row each."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
    release_memory()


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are the words of text i as positions in ``vocab``."""

    codes: np.ndarray
    starts: np.ndarray
    vocab: pa.Array


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words between runs of ASCII white space; ``lower`` turns A-Z into a-z first."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    starts = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.values.slice(starts[0], starts[-1] - starts[0])
    starts = starts - starts[0]
    real = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not real.all():  # white space at either end leaves an empty word there
        starts = np.concatenate(([0], np.cumsum(real)))[starts]
        flat = flat.filter(pa.array(real))
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy(), starts, coded.dictionary)


def hashes(strings: pa.Array) -> np.ndarray:
    """A fixed 64-bit hash of each string, the same in every process."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of each text.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has none.
    """
    words = split_words(texts, lower=True)
    by_word = hashes(words.vocab)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    whole = max(0, len(by_word) - width + 1)
    grams = np.zeros(whole, np.uint64)
    for k in range(width):
        grams += by_word[k:k + whole] * factors[k]
    grams = mixed(grams)
    sets = []
    for start, stop in zip(words.starts[:-1], words.starts[1:]):
        n = stop - start
        if n >= width:
            sets.append(np.unique(grams[start:stop - width + 1]))
        elif n:
            short = (by_word[start:stop] * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mixed(np.array([short], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def gathered(pool: np.ndarray, counts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``pool`` (run i has ``counts[i]`` items) joined in the order of ``codes``, and the end of each."""
    sizes = counts[codes]
    ends = np.cumsum(sizes)
    froms = np.cumsum(counts) - counts
    at = np.repeat(froms[codes] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    return pool[at], ends
