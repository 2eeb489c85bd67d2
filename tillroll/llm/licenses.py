"""Licence notices in documents: a trained paragraph classifier, confirmed by templates.

A paragraph is one line of a text, or several where the text is wrapped. Its
features are the words and word pairs that licence templates use, each as a share
of the paragraph, and the share that no template uses. Multinomial logistic
regression learns the families from damaged copies of the templates and from short
notices, and the class "unknown" from paragraphs of the corpus. A temperature and a
threshold fitted on held-out paragraphs calibrate how sure a family has to be. A
prediction only counts if it is confirmed: the paragraph shares enough word pairs with a
template of that family, or is the name of such a licence with usual words around it,
and doesn't say that the licence does not apply.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import hashes, mixed, slices, split_words

#: What the short names of Creative Commons licences stand for.
CREATIVE = {
    "CC-BY": "Attribution", "CC-BY-NC": "Attribution-NonCommercial", "CC-BY-SA": "Attribution-ShareAlike", "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Notices by which works name their licence.
TEMPLATES = {
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "All-rights-reserved": [
        "All rights reserved.",
        "Copyright (c) All rights reserved.",
        "Copyright © All rights reserved.",
        "All rights reserved. No part of this publication may be reproduced, distributed or transmitted in any form or by any "
        "means without the prior written permission of the publisher.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        "Released under the BSD 3-Clause License.",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
    ],
    **{name: [f"This work is licensed under a Creative Commons {words} 4.0 International License.", f"Licensed under {name.replace('-', ' ', 1)} 4.0."]
       for name, words in CREATIVE.items()},
    "CC0": [
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "EUPL": [
        "Licensed under the European Union Public Licence, version 1.2.",
        "Licensed under the EUPL, Version 1.2.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom "
        "the Software is furnished to do so, subject to the following conditions",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}
#: Names of licences in short notices.
NAMES = {
    "Apache-2.0": ["Apache", "Apache 2.0", "Apache-2.0", "Apache License 2.0", "Apache License, Version 2.0", "Apache License v2.0"],
    "BSD": ["BSD", "New BSD", "Simplified BSD", *(f"BSD{a}{n}-Clause" for a in " -" for n in (2, 3))],
    "BSL-1.0": ["Boost", "BSL-1.0", "Boost Software License", "Boost Software License 1.0", "Boost Software License, Version 1.0"],
    **{family: [f"{name}{version}" for name in (family.replace("-", " ", 1), family, f"Creative Commons {words}") for version in
                ("", " 2.0", " 2.5", " 3.0", " 4.0", "-2.0", "-2.5", "-3.0", "-4.0", " 4.0 International")]
       for family, words in CREATIVE.items()},
    "CC0": ["CC0", "CC0 1.0", "CC0-1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0"],
    "EPL": ["EPL", "EPL 2.0", "EPL-2.0", "EPL-1.0", "Eclipse Public License", "Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"],
    "EUPL": ["EUPL", "EUPL 1.2", "EUPL-1.2", "EUPL, Version 1.2", "European Union Public Licence", "European Union Public Licence 1.2"],
    **{family: [f"{name}{version}" for name in names for version in
                ("", "v2", "v3", " v2", " v3", " v2.0", " v2.1", " v3.0", " 2.0", " 2.1", " 3.0", ", version 2", ", version 2.1", ", version 3",
                 "-2.0", "-2.1", "-3.0", "-2.0-only", "-2.1-only", "-3.0-only", "-2.0-or-later", "-2.1-or-later", "-3.0-or-later")]
       for family, names in (("AGPL", ("AGPL", "GNU AGPL", "GNU Affero General Public License")),
                             ("GPL", ("GPL", "GNU GPL", "GNU General Public License")),
                             ("LGPL", ("LGPL", "GNU LGPL", "GNU Lesser General Public License")))},
    "ISC": ["ISC"],
    "MIT": ["MIT"],
    "MPL-2.0": ["MPL", "MPL 2.0", "MPL-2.0", "Mozilla Public License", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License, version 2.0"],
}
BEFORE = ["", "the", "license:", "licence:", "SPDX-License-Identifier:",
          *(f"{verb}under{the}" for verb in ("", "licensed ", "released ", "distributed ", "available ") for the in ("", " the"))]
AFTER = ["", "license", "licence"]
#: Word pairs by which a paragraph says that a licence does not apply.
DENIALS = [f"{no} {verb}" for no in ("not", "never", "isn't", "aren't", "longer") for verb in
           ("licensed", "released", "distributed", "available", "under", "covered", "subject")]
#: Lengths of wrapped lines, and the marks that end a paragraph whatever its length.
WRAPPED, ENDS = (40, 120), r"[.!?:;]\s*$"
FAMILIES = [*TEMPLATES, "unknown"]
UNKNOWN = len(TEMPLATES)
#: Shorter paragraphs can't reach a full overlap.
LEAST_PAIRS = 4


def short_notices() -> dict[str, str]:
    """Family of each short notice. A lone word such as MIT is none, since it may name something else."""
    return {" ".join(f"{before} {name} {after}".split()): family for family, names in NAMES.items() for name in names
            for before in BEFORE for after in [*AFTER, f"license ({name})"]
            if before not in ("", "the") or after or not name.isalpha()}


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word (punctuation at its ends left out) and of each word with the next, and where texts start."""
    words = split_words(texts, lower=True)
    trimmed = pc.ascii_trim(words.vocab, characters=".,;:()[]\"'")
    one = hashes(trimmed)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    two = mixed(one[:-1] + mixed(one[1:]))
    return one, two, words.starts


class LicenseModel:
    """``weights`` has a row for each known word or pair, one for the unknown share and a constant."""

    def __init__(self, unlicensed: pa.Array, seed: int = 0, copies: int = 30):
        families = [k for k, texts in enumerate(TEMPLATES.values()) for _ in texts]
        templates = [t for texts in TEMPLATES.values() for t in texts]
        short = short_notices()
        one, two, starts = _grams(pa.array([*templates, *short]))
        inside = np.ones(len(one), bool)
        inside[starts[1:-1] - 1] = inside[-1] = False
        self.pairs = [np.unique(two[a:b - 1]) for a, b in zip(starts[:len(templates)], starts[1:])]
        #: Family of each short notice by the hashes of its words.
        self.short = {one[a:b].tobytes(): FAMILIES.index(f) for a, b, f in zip(starts[len(templates):-1], starts[len(templates) + 1:], short.values())}
        self.denials = _grams(pa.array(DENIALS))[1][::2]
        self.families = np.array(families)
        self.known = np.unique(np.concatenate((one, two[inside[:-1]])))
        draw = np.random.default_rng(seed)
        texts, labels = list(templates), list(families)
        for template, family in zip(templates, families):
            words = template.split()
            for _ in range(copies):
                size = draw.integers(max(4, len(words) * 2 // 3), len(words) + 1) if len(words) > 4 else len(words)
                at = draw.integers(0, len(words) - size + 1)
                texts.append(" ".join(w for w in words[at:at + size] if draw.random() > 0.05))
                labels.append(family)
        for _ in range(copies):  # notices name their owner in words that no template has
            owner = " ".join(f"owner{draw.integers(1000)}" for _ in range(draw.integers(1, 4)))
            texts.append(f"{draw.choice(['Copyright (c)', 'Copyright ©', 'Copyright', '©'])} {draw.integers(1980, 2030)} {owner}. All rights reserved.")
            labels.append(FAMILIES.index("All-rights-reserved"))
        for family, names in NAMES.items():
            own = [text for text, of in short.items() if of == family]
            own = [own[i] for i in draw.permutation(len(own))[:2 * copies]] + [f"{before} {name}" for name in names for before in BEFORE[2:6]]
            texts += own
            labels += [FAMILIES.index(family)] * len(own)
        plain = (unlicensed.filter(pa.array((self._overlap(unlicensed) < 0.3) & (self._named(unlicensed) == UNKNOWN)))
                 if len(unlicensed) else unlicensed)
        texts += plain.to_pylist() + ["", "license", "the terms of the agreement", "this work is new"]
        labels += [UNKNOWN] * (len(texts) - len(labels))
        x, y = self._dense(pa.array(texts)), np.array(labels)
        order = draw.permutation(len(x))
        held, used = order[:len(x) // 5], order[len(x) // 5:]
        self.weights = np.zeros((x.shape[1], len(FAMILIES)))
        target = np.eye(len(FAMILIES))[y]
        share = 1 / np.bincount(y[used], minlength=len(FAMILIES)).clip(1)[y[used]] / len(FAMILIES)
        inputs, speed = x[used], np.zeros_like(self.weights)
        for _ in range(300):
            error = (_softmax(inputs @ self.weights) - target[used]) * share[:, None]
            speed = 0.9 * speed - 20 * (inputs.T @ error + 1e-6 * self.weights)
            self.weights += speed
        logits = x[held] @ self.weights
        self.temperature = min(np.geomspace(0.1, 10, 50), key=lambda t: -np.log(_softmax(logits / t)[np.arange(len(held)), y[held]] + 1e-12).mean())
        sure = _softmax(logits / self.temperature)[:, :UNKNOWN].max(axis=1)
        false = sure[y[held] == UNKNOWN]
        #: More than any held-out paragraph of the class "unknown" reached, and half at least.
        self.threshold = float(min(max(0.5, false.max(initial=0)), 0.9))

    def _features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, known gram) pairs, the number of grams and of words of each text."""
        one, two, starts = _grams(texts)
        counts = np.diff(starts)
        text = np.repeat(np.arange(len(counts)), counts)
        same = text[:-1] == text[1:]
        at = np.concatenate((text, text[:-1][same]))
        grams = np.concatenate((one, two[same]))
        place = np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)
        hit = self.known[place] == grams
        return at[hit], place[hit], 2 * counts - (counts > 0), counts

    def _dense(self, texts: pa.Array) -> np.ndarray:
        text, gram, total, _ = self._features(texts)
        x = np.zeros((len(texts), len(self.known) + 2))
        np.add.at(x, (text, gram), 1)
        x[:, :-2] /= np.maximum(total, 1)[:, None]
        x[:, -2], x[:, -1] = 1 - x[:, :-2].sum(axis=1), 1
        return x

    def _overlap(self, texts: pa.Array, family: np.ndarray | None = None) -> np.ndarray:
        """Largest share of a text's word pairs, or of a template's, that the two have in common; 1 if the text holds a whole template."""
        _, two, starts = _grams(texts)
        out = np.zeros(len(texts))
        for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            own = np.unique(two[a:max(a, b - 1)])
            for pairs, of in zip(self.pairs, self.families):
                if len(own) and (family is None or of == family[i]):
                    shared = len(np.intersect1d(own, pairs, assume_unique=True))
                    out[i] = max(out[i], 1 if shared == len(pairs) else shared / max(LEAST_PAIRS, min(len(own), len(pairs))))
        return out

    def _named(self, texts: pa.Array) -> np.ndarray:
        """Family of each text that is a short notice, word for word, and UNKNOWN for others."""
        one, _, starts = _grams(texts)
        return np.array([self.short.get(one[a:b].tobytes(), UNKNOWN) for a, b in zip(starts[:-1], starts[1:])], np.int64)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places of the paragraphs that are licence notices, their family, its probability and the template overlap."""
        text, gram, total, _ = self._features(texts)
        logits = np.stack([np.bincount(text, self.weights[gram, k], len(texts)) for k in range(len(FAMILIES))], axis=1)
        known = np.bincount(text, minlength=len(texts))
        total = np.maximum(total, 1)
        logits = logits / total[:, None] + (1 - known / total)[:, None] * self.weights[-2] + self.weights[-1]
        sure = _softmax(logits / self.temperature)
        family = sure.argmax(axis=1)
        likely = (family != UNKNOWN) & (sure.max(axis=1) >= self.threshold)
        maybe = np.flatnonzero(likely)
        overlap = self._confirmed(texts.take(pa.array(maybe)), family[maybe])
        maybe, overlap = maybe[overlap >= 0.6], overlap[overlap >= 0.6]
        return maybe, family[maybe], sure[maybe, family[maybe]], overlap

    def _confirmed(self, texts: pa.Array, family: np.ndarray) -> np.ndarray:
        """How much each text agrees with its family: fully for a short notice, not at all where the licence is denied."""
        _, two, starts = _grams(texts)
        denied = np.array([np.isin(two[a:max(a, b - 1)], self.denials).any() for a, b in zip(starts[:-1], starts[1:])], bool)
        return np.where(denied, 0.0, np.where(self._named(texts) == family, 1.0, self._overlap(texts, family)))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def paragraphs(lines: pa.Array, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """``lines`` with wrapped ones joined, and the place of each paragraph's first line; texts begin at ``starts``.

    A line goes on in the next one if it has the length of a wrapped line and no
    mark at its end, and the next one isn't blank.
    """
    sizes = pc.utf8_length(lines).to_numpy(zero_copy_only=False)
    open_end = (sizes >= WRAPPED[0]) & (sizes <= WRAPPED[1]) & ~pc.match_substring_regex(lines, ENDS).to_numpy(zero_copy_only=False)
    filled = pc.match_substring_regex(lines, r"\S").to_numpy(zero_copy_only=False)
    begins = np.ones(len(lines), bool)
    begins[1:] = ~(open_end[:-1] & filled[1:])
    begins[starts[:-1]] = True
    first = np.flatnonzero(begins)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(first, len(lines)).astype(np.int32)), lines), "\n"), first


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sampled: int = 300, sampled_lines: int = 3000,
                    longest: int = 2000) -> DataFrame:
    """One row per licence notice: doc_id, paragraph (its first line, from 0), family, probability, overlap and text.

    Every paragraph of every text is classified. The class "unknown" learns from
    ``sampled_lines`` lines of less than ``longest`` characters, out of
    ``sampled`` documents, all chosen by hashes. Null, empty and blank texts have
    no notices; repeated rows have theirs each. An empty table gives an empty
    result. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    chosen = rows.select("doc_id").filter("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sampled)
    sample = (rows.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.explode(F.split("text", "\n")).alias("line"))
              .filter(F.length("line") < longest).orderBy(F.xxhash64("line")).limit(sampled_lines).toArrow())
    model = LicenseModel(sample["line"].combine_chunks() if sample.num_rows else pa.array([], pa.string()))
    names = pa.array(FAMILIES)

    def scan(batches):
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                lists = pc.split_pattern(texts, "\n")
                starts = lists.offsets.to_numpy().astype(np.int64)
                lines, starts = lists.values.slice(starts[0], starts[-1] - starts[0]), starts - starts[0]
                joined, first = paragraphs(lines, starts)
                at, *found = model.predict(joined)
                # Where several lines together are no notice, one of them may be.
                several = np.diff(np.append(first, len(lines))) > 1
                several[at] = False
                single = np.flatnonzero(np.repeat(several, np.diff(np.append(first, len(lines)))))
                more, *others = model.predict(lines.take(pa.array(single)))
                line = np.concatenate((first[at], single[more]))
                family, sure, overlap = (np.concatenate(x) for x in zip(found, others))
                text = pa.concat_arrays([joined.take(pa.array(at)), lines.take(pa.array(single[more]))])
                doc = np.searchsorted(starts, line, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(done + doc)), pa.array((line - starts[doc]).astype(np.int32)),
                    names.take(pa.array(family)), pa.array(sure), pa.array(overlap), text,
                ], ["doc_id", "paragraph", "family", "probability", "overlap", "text"])
                done += len(texts)

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {id_type}, paragraph int, family string, probability double, overlap double, text string")
