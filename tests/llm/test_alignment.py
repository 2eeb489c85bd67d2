"""The alignment of two tokenizers against a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from tillroll.llm.alignment import token_alignment
from tillroll.llm.packing import default_vocabulary


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


#: Made up for this test.
TEXTS = [None, "", " ", "unbelievable tokenization", "unbelievable tokenization", "It's 12345 o'clock!!", " two  spaces ", "a▁b", "<|endoftext|> <s>",
         "日本語 \U0001f600 é", "line\n\n\tnext\r\n", "\x00 odd ퟿", " " * 300_000 + "x", "long " * 20_000, "<0x41> naïve façade"]


def letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    out = {}
    for text in map(chr, [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]):
        out.update(zip(tokenizer.pre_tokenize_str(text)[0][0], text.encode()))
    return out


def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    end, out = 0, []
    for token in tokens:
        out.append((end, end + len(token)))
        end += len(token)
    return out


def expected(texts: list[str | None]) -> list[tuple]:
    first = tokenizers.Tokenizer.from_file(default_vocabulary())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=model_path())
    byte = letters()
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(([], [], [], ""))
            continue
        links, k = [], 0
        a_ranges, b_ranges = ranges(a_bytes), ranges(b_bytes)
        for i, (start, stop) in enumerate(a_ranges):
            while k and b_ranges[k - 1][1] > start:
                k -= 1
            while k < len(b) and b_ranges[k][0] < stop:
                if b_ranges[k][1] > start:
                    links.append((a[i], b[k]))
                k += 1
        ends = sorted({e for _, e in a_ranges} & {e for _, e in b_ranges})
        i = k = 0
        groups = []
        for end in ends:
            left, right = [], []
            while i < len(a) and a_ranges[i][1] <= end:
                left.append(a[i])
                i += 1
            while k < len(b) and b_ranges[k][1] <= end:
                right.append(b[k])
                k += 1
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
        found.append((a, b, links, ";".join(groups)))
    counts = Counter(pair for _, _, links, _ in found for pair in set(links))
    most: dict[int, int] = {}
    for (x, _), n in counts.items():
        most[x] = max(most.get(x, 0), n)
    return [(len(a), len(b), groups.count("|"), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for a, b, links, groups in found]


def test_alignment_equals_a_comparison_of_byte_ranges(spark):
    docs = spark.createDataFrame([(i, t, 7, "clash") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, slice int, pairs string").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment(docs, default_vocabulary(), model_path()).collect()}
    want = expected(TEXTS)
    for i, row in enumerate(want):
        assert got[i] == row, repr(TEXTS[i])[:60]
    assert want[7] == (0, 0, 0, 0, 0, 0, "") and len(got) == len(TEXTS)


@pytest.mark.parametrize("rows", [[], [(None, None)], [(None, "same"), (None, "same"), (1, "same")]])
def test_few_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = token_alignment(docs, default_vocabulary(), model_path()).collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted(expected([t for _, t in rows]))


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment(docs, default_vocabulary(), model_path()).collect()}
    assert got == dict(zip([r.doc_id for r in rows], expected([r.text for r in rows])))
