"""Finding licence notices in documents.

Every paragraph (line) is classified by a multinomial logistic regression over
sparse word n-grams, with a class for each licence family and one for text that is
no notice. It is trained on the notices below, cut and varied at random, against
paragraphs of the corpus itself. The probability that a notice must reach is
calibrated on paragraphs held out of training. What passes is then compared with the
family's notices, and counts only if it shares enough of their wording and has just the
words that tell this licence from others like it. Licences that aren't listed are so left out.

A paragraph can hold several notices. Stretches that follow the wording of one are
cut out and classified by themselves; of stretches that overlap, the one that follows
its notice furthest counts.

Paragraphs with no word pair of any notice are no notice whatever their other words,
so only those with some are scored. All documents are read as a whole. Only to learn what
other text looks like are lines cut, to their first 400 characters.

Results in odd cases: a null or empty text has no notices. A notice that stands
twice in a document is found twice. Repeated rows are documents of their own. An
empty table gives an empty result; the model then knows no corpus text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.training import sample_rows

# Usual notices of each licence family.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
                   "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "SPDX-License-Identifier: MIT"],
    "gpl-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License.",
                "SPDX-License-Identifier: GPL-3.0-only"],
    "gpl-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or any later version.",
                "SPDX-License-Identifier: GPL-2.0-only"],
    "agpl-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License.",
                 "SPDX-License-Identifier: AGPL-3.0-only"],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
             "Licensed under the GNU Lesser General Public License.", "SPDX-License-Identifier: LGPL-2.1-only"],
    "bsd": ["Released under the BSD License.", "Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "epl-2.0": ["Licensed under the Eclipse Public License 2.0.",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
                "SPDX-License-Identifier: EPL-2.0"],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.", "Released under CC0 1.0, public domain."],
}
# Notices of licences that have no family here, to learn what isn't one.
OTHER_NOTICES = ["Licensed under the Educational Community License, Version 2.0.", "Licensed under the European Union Public Licence, version 1.2.",
                 "This document is licensed under the GNU Free Documentation License, version 1.3.", "This font is licensed under the SIL Open Font License, Version 1.1.",
                 "Distributed under the Boost Software License, Version 1.0.", "Released under the Artistic License 2.0.", "Released under the zlib License."]
# Words that tell licences of similar wording apart, and what they stand for.
TELLING = {"apache": "apache", "mit": "mit", "bsd": "bsd", "general": "general", "gpl": "general", "affero": "affero", "agpl": "affero",
           "lesser": "lesser", "lgpl": "lesser", "mozilla": "mozilla", "mpl": "mozilla", "eclipse": "eclipse", "epl": "eclipse",
           "noncommercial": "nc", "nc": "nc", "sharealike": "sa", "sa": "sa", "noderivatives": "nd", "noderivs": "nd", "nd": "nd"}
FAMILIES = sorted(NOTICES)
UNKNOWN = len(FAMILIES)  # the class of other text
SAMPLE = 2_000  # documents whose paragraphs are learned from
PARAGRAPHS = 4_000  # of them, at most
VARIANTS = 60  # of each notice
LIKENESS = 0.6  # share of a notice's, or the paragraph's, word pairs that must match
FALSE_ALARMS = 0.0005  # share of other paragraphs that may reach the probability

_WORD = re.compile(r"[^\W_]+")
FOUND = "doc_id long, paragraph int, family string, probability double, likeness double, text string"


def _grams(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:])), *map(" ".join, zip(words, words[1:], words[2:]))}


def _pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


def _marks(words: list[str]) -> set[str]:
    return {TELLING[w] for w in words if w in TELLING}


# Of each family's notices: their word pairs and what tells them from others.
_NOTICE_PAIRS = {family: [(_pairs(words), _marks(words)) for n in notices if (words := _WORD.findall(n.lower()))] for family, notices in NOTICES.items()}
_FAMILY_MARKS = {family: set().union(*(marks for _, marks in notices)) for family, notices in _NOTICE_PAIRS.items()}
_VERSIONS = {family: end[0] for family in NOTICES if (end := family.rpartition("-")[2])[0].isdigit()}
_ANY_PAIR = set().union(*(pairs for notices in _NOTICE_PAIRS.values() for pairs, _ in notices))
_NOTICE_WORDS = [_WORD.findall(n.lower()) for notices in NOTICES.values() for n in notices]
_PLACES: dict[tuple[str, str], list[tuple[int, int]]] = {}  # notices with a word pair, and where
for _notice, _words in enumerate(_NOTICE_WORDS):
    for _at, _pair in enumerate(zip(_words, _words[1:])):
        _PLACES.setdefault(_pair, []).append((_notice, _at))


def stretches(words: list[str]) -> list[tuple[int, int]]:
    """From which word to which each notice in a paragraph runs."""
    met: dict[int, list[tuple[int, int, int]]] = {}
    for at, pair in enumerate(zip(words, words[1:])):
        for notice, place in _PLACES.get(pair, ()):
            met.setdefault(notice, []).append((at - place, at, place))
    found = []
    for notice, pairs in met.items():
        size, group = len(_NOTICE_WORDS[notice]) - 1, []
        for pair in [*sorted(pairs), None]:
            if group and (pair is None or pair[0] - group[0][0] > max(1, size // 5)):  # words may be lost or added
                if (alike := len({place for _, _, place in group})) >= LIKENESS * size:
                    found.append((-alike, min(at for _, at, _ in group), max(at for _, at, _ in group) + 2))
                group = []
            group.append(pair)
    taken, apart = set(), []
    for _, start, end in sorted(found):
        if taken.isdisjoint(range(start, end)):
            taken.update(range(start, end))
            apart.append((start, end))
    return sorted(apart)


def likeness(words: list[str], family: str) -> float:
    """The largest share of a notice's word pairs in the paragraph; for a paragraph
    that is part of a longer notice, the share of its own pairs, if it has several. It is 0
    if words that tell licences apart are missing or name another one, or another version."""
    own, marks = _pairs(words), _marks(words)
    if not marks <= _FAMILY_MARKS[family] or _VERSIONS.get(family) not in (None, next(filter(str.isdigit, words), None)):
        return 0.0
    return max((len(own & pairs) / min(len(pairs), max(len(own), 4)) for pairs, needed in _NOTICE_PAIRS[family] if needed <= marks), default=0.0)


@dataclass
class Model:
    vocabulary: dict[str, int]
    weights: np.ndarray  # by n-gram and class
    bias: np.ndarray
    least: float  # probability of a notice

    def probabilities(self, words: list[str]) -> np.ndarray:
        known = [self.vocabulary[g] for g in _grams(words) if g in self.vocabulary]
        return _softmax((self.weights[known].sum(axis=0) + self.bias)[None])[0]

    def notices(self, text: str | None) -> list[tuple[int, str, float, float, str]]:
        found = []
        for at, line in enumerate((text or "").split("\n")):
            words = _WORD.findall(line.lower())
            if _ANY_PAIR.isdisjoint(zip(words, words[1:])):
                continue
            whole = self._notice(words)
            signs = list(_WORD.finditer(line))
            words = [s[0].lower() for s in signs]
            parts = [(*notice, line[signs[start].start():signs[end - 1].end()])
                     for start, end in stretches(words) if (notice := self._notice(words[start:end]))]
            if whole and len(parts) < 2:
                parts = [(*whole, line)]
            found += [(at, *part) for part in parts]
        return found

    def _notice(self, words: list[str]) -> tuple[str, float, float] | None:
        """Family, probability and likeness, if the words are a notice."""
        p = self.probabilities(words)
        best = int(p[:UNKNOWN].argmax())
        alike = likeness(words, FAMILIES[best])
        return (FAMILIES[best], float(p[best]), alike) if p[best] >= self.least and alike >= LIKENESS else None


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _variant(words: list[str], other: list[str], rng: np.random.Generator) -> list[str]:
    """A notice with some words lost, between words of another paragraph."""
    kept = [w for w in words if rng.random() > 0.05] or words
    a, b = rng.integers(0, 8, 2)
    return other[:a] + kept + other[len(other) - b:]


def train(paragraphs: list[str], rounds: int = 200) -> Model:
    """A model from the notices and from paragraphs of other text."""
    rng = np.random.default_rng(11)
    others = [w for p in sorted(paragraphs) if (w := _WORD.findall(p.lower())) and not any(likeness(w, f) >= LIKENESS for f in FAMILIES)]
    held, others = others[::4], others[1::4] + others[2::4] + others[3::4]
    notices = [(_WORD.findall(n.lower()), c) for c, family in enumerate(FAMILIES) for n in NOTICES[family]]
    vocabulary = {g: i for i, g in enumerate(sorted(set().union(*(_grams(w) for w, _ in notices))))}
    filler = others or [[]]
    rows = [(_variant(w, filler[rng.integers(len(filler))], rng), c) for w, c in notices for _ in range(VARIANTS)]
    rows += [(w, UNKNOWN) for w in others]
    rows += [(_variant(_WORD.findall(n.lower()), filler[rng.integers(len(filler))], rng), UNKNOWN) for n in OTHER_NOTICES for _ in range(VARIANTS // 4)]
    # Stretches of a notice's words out of order are no notice.
    rows += [(list(rng.permutation(w))[:4], UNKNOWN) for w, _ in notices for _ in range(VARIANTS // 4)]
    x = np.zeros((len(rows), len(vocabulary)), np.float32)
    for i, (words, _) in enumerate(rows):
        x[i, [vocabulary[g] for g in _grams(words) if g in vocabulary]] = 1
    y = np.eye(UNKNOWN + 1, dtype=np.float32)[[c for _, c in rows]]
    weights, bias = np.zeros((x.shape[1], UNKNOWN + 1), np.float32), np.zeros(UNKNOWN + 1, np.float32)
    for _ in range(rounds):
        error = (y - _softmax(x @ weights + bias)) / len(x)
        weights += 5 * (x.T @ error - 1e-5 * weights)
        bias += 5 * error.sum(axis=0)
    model = Model(vocabulary, weights, bias, 0.5)
    alarms = [model.probabilities(w)[:UNKNOWN].max() for w in held]
    model.least = max(0.5, float(np.quantile(alarms, 1 - FALSE_ALARMS))) if alarms else 0.5
    return model


def sample_lines(docs: DataFrame) -> list[str]:
    """Lines of sampled documents, drawn by a hash of their places."""
    texts = sample_rows(docs.where("text is not null").select("doc_id", "text"), SAMPLE)
    lines = texts.selectExpr("doc_id", "posexplode(split(text, '\\n')) as (at, line)").where("line <> ''")
    drawn = lines.select(F.xxhash64(F.lit(5), "doc_id", "at").alias("draw"), F.left("line", F.lit(400)).alias("line"))
    return [r.line for r in drawn.orderBy("draw", "line").limit(PARAGRAPHS).collect()]


def fit(docs: DataFrame) -> Model:
    """A model that knows the corpus's own text from a bounded sample of it."""
    return train(sample_lines(docs))


def _scan(model: Model, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(doc_id, *notice) for doc_id, text in zip(batch["doc_id"], batch["text"]) for notice in model.notices(text)]
        yield pd.DataFrame(rows, columns=["doc_id", "paragraph", "family", "probability", "likeness", "text"])


def notices(docs: DataFrame) -> DataFrame:
    """One row per notice: doc_id, paragraph (its line, from 0), family, probability,
    likeness (to the family's usual notices) and text: the line, or the part of it that
    is the notice if the line holds several or much else."""
    return docs.select("doc_id", "text").mapInPandas(partial(_scan, fit(docs)), FOUND)
