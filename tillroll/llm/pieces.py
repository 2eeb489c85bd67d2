"""Sentence pieces: the most probable split of each text, and back.

The pieces lie in a double-array trie over UTF-8 bytes. A unigram model gives
each piece a log probability, and the Viterbi algorithm finds the split with the
largest sum. A space becomes the marker U+2581, and one stands before the text. A
character that no piece covers becomes its bytes. No piece goes on from a
letter to a marker, so a text splits at its spaces, each different word is
solved once for a batch, and all words of a batch advance together.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillroll.llm.words import gathered, slices

MARKER = "▁"
#: How far a character without a piece lies below the least probable piece.
PENALTY = 10.0


def double_array(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, check and value: from state s, byte b leads to base[s] + b if check there is s; value is the key's place or -1."""
    nodes: list[dict[int, int]] = [{}]
    ends = {}
    for place, key in enumerate(keys):
        at = 0
        for byte in key:
            if byte not in nodes[at]:
                nodes[at][byte] = len(nodes)
                nodes.append({})
            at = nodes[at][byte]
        ends[at] = place
    size = 2 * len(nodes) + 512
    used = bytearray(size)
    used[0] = 1
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    states, free = [(0, 0)], 1
    for node, state in states:
        children = nodes[node]
        if not children:
            continue
        while used[free]:
            free += 1
        least = min(children)
        slot = max(free, least + 1)
        while any(slot - least + b >= size - 256 or used[slot - least + b] for b in children):
            slot = used.find(0, slot + 1)
            if slot < 0 or slot - least + 256 >= size - 256:
                grow = size
                used.extend(bytes(grow))
                base, check, value = (np.concatenate((x, np.full(grow, fill, np.int32))) for x, fill in ((base, 0), (check, -1), (value, -1)))
                slot, size = slot if slot >= 0 else size, size + grow
        base[state] = slot - least
        for byte, child in children.items():
            to = slot - least + byte
            used[to], check[to], value[to] = 1, state, ends.get(child, -1)
            states.append((child, to))
    return base, check, value


@dataclass
class PieceModel:
    """``spelled`` is what each id stands for in a text; ``byte_ids`` are the ids of the 256 single bytes."""

    spelled: list[bytes]
    scores: np.ndarray
    searched: np.ndarray
    byte_ids: np.ndarray

    def __post_init__(self):
        marked = [self.spelled[i].replace(b" ", MARKER.encode()) for i in self.searched]
        if any(re.search(f"[^{MARKER}]{MARKER}", x.decode()) for x in marked):
            raise ValueError("pieces that reach over a space are not supported")
        self.base, self.check, self.value = double_array(marked)
        self.longest = max(map(len, marked))
        self.sizes = np.array([len(x) for x in self.spelled], np.int64)
        self.bytes = np.frombuffer(b"".join(self.spelled), np.uint8)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model with byte fallback.

        Models made by merging store minus the merge rank as a score. This is
        no log probability, so pieces then get that of their rank under Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        normal = np.array([i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))])
        spelled = [b""] * len(ids)
        byte_ids = np.zeros(256, np.int64)
        for i in ids:
            if model.is_byte(i):
                byte = int(model.id_to_piece(i)[1:-1], 16)
                spelled[i], byte_ids[byte] = bytes([byte]), i
        for i in normal.tolist():
            spelled[i] = model.id_to_piece(i).replace(MARKER, " ").encode()
        scores = np.array([model.get_score(i) for i in ids])
        if (scores[normal] == -np.arange(len(normal))).all():
            scores[normal] = -np.log((np.arange(len(normal)) + 2.0) * np.log(len(normal) + 2.0))
        return cls(spelled, scores, normal, byte_ids)

    def split(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Best ids of all words in a row, and their number for each word."""
        lengths = np.array([len(w) for w in words], np.int64)
        order = np.argsort(lengths, kind="stable")
        out, counts = [], np.zeros(len(words), np.int64)
        first = 0
        while first < len(words):  # words of similar length share a matrix of bounded size
            widest = max(16, 2 * int(lengths[order[first]]))
            last = min(int(np.searchsorted(lengths[order], widest, side="right")), first + max(1, (4 << 20) // widest))
            own = order[first:last]
            ids, counts[own] = self._solve([words[i] for i in own], lengths[own])
            out.append(ids)
            first = last
        if not out:
            return np.zeros(0, np.int64), counts
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        return gathered(np.concatenate(out), counts[order], place)[0], counts

    def _solve(self, words: list[bytes], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = int(lengths.max())
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width).astype(np.int32)
        best = np.full((width + 1, len(words)), -np.inf)
        best[0] = 0
        piece, back = np.zeros((width + 1, len(words)), np.int32), np.zeros((width + 1, len(words)), np.int32)
        lowest = self.scores[self.searched].min() - PENALTY
        text = np.ascontiguousarray(text.T)
        for start in range(width):
            row = np.flatnonzero((best[start] > -np.inf) & (lengths > start))
            if not len(row):
                continue
            lead = text[start, row]
            size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            covered = np.zeros(len(words), bool)
            state, active = np.zeros(len(row), np.int32), row
            for end in range(start + 1, min(width, start + self.longest) + 1):
                to = self.base[state] + text[end - 1, active]
                on = (self.check[to] == state) & (lengths[active] >= end)
                state, active = to[on], active[on]
                if not len(active):
                    break
                found = self.value[state]
                hit = np.flatnonzero(found >= 0)
                ids, at = self.searched[found[hit]], active[hit]
                total = best[start, at] + self.scores[ids]
                better = total > best[end, at]
                at = at[better]
                best[end, at], piece[end, at], back[end, at] = total[better], ids[better], start
                if end - start <= 4:
                    covered[active[hit]] |= self._one_character(text[start, active[hit]], end - start)
            for n in (1, 2, 3, 4):
                at = row[(size == n) & ~covered[row]]
                if not len(at):
                    continue
                total = best[start, at] + lowest
                at, total = at[total > best[start + n, at]], total[total > best[start + n, at]]
                best[start + n, at] = total
                for k in range(n):  # no other path ends inside a character
                    piece[start + k + 1, at], back[start + k + 1, at] = self.byte_ids[text[start + k, at]], start + k
        at, row, steps = lengths.copy(), np.flatnonzero(lengths), []
        counts = np.zeros(len(words), np.int64)
        while len(row):
            steps.append((row, piece[at[row], row]))
            counts[row] += 1
            at[row] = back[at[row], row]
            row = row[at[row] > 0]
        out, ends = np.zeros(int(counts.sum()), np.int64), np.cumsum(counts)
        for k, (row, ids) in enumerate(steps, 1):
            out[ends[row] - k] = ids
        return out, counts

    @staticmethod
    def _one_character(lead: np.ndarray, size: int) -> np.ndarray:
        return 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0) == size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and their number for each text; an empty text has none."""
        uneven = pc.or_(pc.match_substring_regex(texts, "^ |  | $"), pc.match_substring(texts, MARKER)).to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(pc.if_else(pa.array(uneven), "", texts), " ")
        starts = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
        words = [MARKER.encode() + w.encode() if w else b"" for w in coded.dictionary.to_pylist()]
        ids, counts = self.split(words)
        ids, ends = gathered(ids, counts, coded.indices.to_numpy())
        sizes = np.diff(np.concatenate(([0], ends))[starts - starts[0]])
        if not uneven.any():
            return ids, sizes
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        for i in np.flatnonzero(uneven):
            parts[i] = self._encode_one(texts[int(i)].as_py())
        return np.concatenate(parts), np.array([len(p) for p in parts])

    def _encode_one(self, text: str) -> np.ndarray:
        """Any text: runs of spaces stay together, and a marker in the text itself becomes bytes."""
        out = []
        for k, part in enumerate((" " + text).split(MARKER)):
            if k:
                out.append(self.byte_ids[list(MARKER.encode())])
            out.append(self.split([w.replace(" ", MARKER).encode() for w in re.findall(" +[^ ]*|[^ ]+", part)])[0])
        return np.concatenate(out)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts that ``encode`` got."""
        data, ends = gathered(self.bytes, self.sizes, ids)
        stops = np.concatenate(([0], ends))[np.cumsum(counts)]
        keep = np.ones(len(data), bool)
        firsts = np.concatenate(([0], stops[:-1]))[counts > 0]
        keep[firsts] = False  # the marker before the text
        offsets = np.concatenate(([0], stops - np.cumsum(counts > 0))).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])


def encoded(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_ids, ids, and whether decoding them gives the text again.

    The model is read here and sent to the tasks. Null and empty texts have no
    ids. Repeated rows are encoded as often as they occur. An empty table gives
    an empty result. Other columns are not read.
    """
    model = PieceModel.load(model_path)

    def encode(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(texts):
            ids, counts = model.encode(part)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)), pa.array(ids.astype(np.int32)))
            parts.append(pa.StructArray.from_arrays([lists, pc.equal(model.decode(ids, counts), part)], ["ids", "restored"]))
        return pa.concat_arrays(parts)

    encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return (docs.select(F.col(id_col).alias("doc_id"), arrow_udf(encode, "struct<ids: array<int>, restored: boolean>")(text_col).alias("e"))
            .select("doc_id", F.size("e.ids").alias("n_ids"), "e.ids", "e.restored"))
