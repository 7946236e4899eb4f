"""Licence statements found by a trained classifier and confirmed by comparison with templates.

A statement stands on one line or is wrapped over several lines of a
paragraph. Each gets a probability for each licence family, from a softmax
regression over its words and word pairs. One more class stands for all other
text; its share is calibrated on held-out paragraphs, so that a probability
means what it says. A family counts as confirmed when most of the word pairs
of one of its statements stand there, and the words that tell it from its
relatives, such as the version, do too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import NOT_LETTER, hashed_words, windows

#: Statements by which texts name their licence, by SPDX-like family.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "you may not use this file except in compliance with the License"),
    "MIT": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", "either version 3 of the License, or any later version"),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "Proprietary": ("All rights reserved.", "This software is proprietary and confidential; unauthorised copying is prohibited"),
}
FAMILIES = tuple(TEMPLATES)
#: Runs of words that tell a family from its relatives; all of one group have to be there.
TELLING = {
    "Apache-2.0": (("apache license version 2 0",),),
    "MIT": (("mit license",), ("free of charge to any person obtaining a copy",)),
    "GPL-3.0": (("gnu general public license version 3",), ("gnu general public license", "either version 3 of the license")),
    "BSD-3-Clause": (("bsd 3 clause",), ("neither the name of",)),
    "MPL-2.0": (("mozilla public license v 2 0",), ("mozilla public license version 2 0",)),
    "CC-BY": (("cc by 4 0",), ("creative commons attribution 4 0",)),
    "CC-BY-SA": (("cc by sa 4 0",), ("creative commons attribution sharealike 4 0",)),
    "CC-BY-NC": (("cc by nc 4 0",), ("creative commons attribution noncommercial 4 0",)),
    "Proprietary": (("all rights reserved",), ("proprietary and confidential",)),
}
#: Statements of related licences that belong to none of the families.
RELATIVES = (
    "This work is licensed under the GNU General Public License, version 2.", "either version 2 of the License, or any later version",
    "This work is licensed under the GNU Lesser General Public License, version 3.", "This work is licensed under the GNU Affero General Public License, version 3.",
    "Licensed under the Apache License, Version 1.1.", "Licensed under the BSD 2-Clause License.", "subject to the terms of the Mozilla Public License, v. 1.1.",
    "Licensed under CC BY-ND 4.0.", "Licensed under CC BY-NC-SA 4.0.", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
)
#: Lines that serve as examples of other text, at most.
SAMPLE = 2000
CONFIRMED = 0.7
#: Words by which two telling word pairs of one statement lie apart, at most.
GAP = 16
#: Pairs of these alone are met in any text.
COMMON = frozenset("a an and any are at be by for in is it of on or that the this to under with".split())


@dataclass(frozen=True)
class Model:
    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    scale: float


def _features(paragraphs: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First paragraph, words of each, and the (paragraph, hash) of all words and word pairs."""
    for first, sizes, words in hashed_words(paragraphs, True, NOT_LETTER):
        single, pairs = windows(words, sizes, 1), windows(words, sizes, 2)
        yield first, sizes, np.concatenate([single[1], pairs[1]]), np.concatenate([single[0], pairs[0]])


def _examples(other: list[str]) -> tuple[list[str], np.ndarray]:
    """Statements whole, shortened and within other text; and other text, with stray words of statements."""
    random = np.random.default_rng(3)
    texts, family = [], []
    for label, statements in enumerate([RELATIVES, *TEMPLATES.values()]):
        for statement in statements:
            words = statement.split()
            for i in range(60):
                kept = [w for w in words if i < 20 or random.random() > 0.1]
                around = other[random.integers(len(other))].split()[: random.integers(0, 30)] if other and i % 3 else []
                texts.append(" ".join([*around, *kept]))
                family.append(label)
    stray = " ".join(s for group in TEMPLATES.values() for s in group).split()
    for i in range(600):
        # Words of statements mean nothing by themselves, nor does a text without any.
        texts.append(" ".join(random.choice(stray, i % 6)))
        family.append(0)
    for text in other:
        texts.append(text)
        texts.append(" ".join([*text.split()[:20], *random.choice(stray, 3)]))
        family += [0, 0]
    return texts, np.array(family)


def other_lines(docs: DataFrame, sample: int) -> list[str]:
    """At most ``sample`` whole lines from anywhere in the texts, without those that hold a statement."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.trim("line") != "")
    rows = lines.orderBy(F.xxhash64("doc_id", "place"), "doc_id", "place", "line").limit(sample)
    named = [s.lower() for group in TEMPLATES.values() for s in group]
    return [r.line for r in rows.collect() if r.line.strip() and not any(n in r.line.lower() for n in named)]


def train(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from the templates and from at most ``sample`` lines of the texts."""
    texts, family = _examples(other_lines(docs, sample))
    found = list(_features(pa.array(texts)))
    rows_, hashes = np.concatenate([f + r for f, _, r, _ in found]), np.concatenate([h for *_, h in found])
    statements = pa.array([s for group in (*TEMPLATES.values(), RELATIVES) for s in group])
    features = np.unique(np.concatenate([h for *_, h in _features(statements)]))
    place = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    known = features[place] == hashes
    counts = np.zeros((len(texts), len(features)), np.float32)
    counts[rows_[known], place[known]] = 1
    held_out = np.arange(len(texts)) % 5 == 0
    target = np.eye(len(FAMILIES) + 1)[family]
    weights, bias = np.zeros((len(features), target.shape[1])), np.zeros(target.shape[1])
    x, y = counts[~held_out], target[~held_out]
    for step in range(300):
        chance = _softmax(x @ weights + bias)
        weights -= 1.0 * (x.T @ (chance - y) / len(x) + 1e-4 * weights)
        bias -= 1.0 * (chance - y).mean(0)
    logits = counts[held_out] @ weights + bias
    losses = {s: -np.log(_softmax(s * logits)[target[held_out] > 0] + 1e-12).mean() for s in np.geomspace(0.25, 4, 17)}
    return Model(features, weights, bias, float(min(losses, key=losses.get)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    chance = np.exp(logits - logits.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def _words(text: str) -> np.ndarray:
    return next(hashed_words(pa.array([text]), True, NOT_LETTER))[2]


def _pairs(words: np.ndarray) -> np.ndarray:
    return windows(words, np.array([len(words)]), 2)[0]


class _Judge:
    """Compares passages, given as word hashes, with the model and the templates."""

    def __init__(self, model: Model):
        self.model = model
        self.statements = [(family, np.unique(_pairs(_words(s)))) for family, group in enumerate(TEMPLATES.values()) for s in group]
        self.needed = [[[_words(run).tobytes() for run in group] for group in TELLING[family]] for family in FAMILIES]
        common = np.array([_words(word)[0] for word in sorted(COMMON)])
        telling = []
        for statement in (s for group in TEMPLATES.values() for s in group):
            words = _words(statement)
            plain = np.isin(words, common)
            telling.append(_pairs(words)[~(plain[1:] & plain[:-1])])
        self.telling = np.unique(np.concatenate(telling))
        self.near = np.zeros(1 << 16, bool)
        self.near[self.telling >> np.uint64(48)] = True

    def tells(self, pairs: np.ndarray) -> np.ndarray:
        """The places of pairs that hint at a statement."""
        likely = np.flatnonzero(self.near[pairs >> np.uint64(48)])
        return likely[np.isin(pairs[likely], self.telling)]

    def families(self, words: np.ndarray) -> dict[int, tuple[float, float, bool, int]]:
        """Probability, similarity, confirmation and first telling word of the likeliest family and of all confirmed ones."""
        pairs = _pairs(words)
        own = np.isin(self.model.features, np.concatenate([windows(words, np.array([len(words)]), 1)[0], pairs]))
        chance = _softmax(self.model.scale * (self.model.weights[own].sum(0) + self.model.bias)[None])[0]
        found, data = {}, words.tobytes()
        for family, statement in self.statements:
            similar = float(np.isin(statement, pairs).mean())
            confirmed = similar >= CONFIRMED and any(all(run in data for run in group) for group in self.needed[family])
            if (confirmed or chance.argmax() == family + 1) and (confirmed, similar) > found.get(family, (0, -1.0, False))[2:0:-1]:
                telling = self.tells(pairs)
                begin = telling[np.isin(pairs[telling], statement)]
                found[family] = float(chance[family + 1]), similar, confirmed, int(begin[0]) if len(begin) else 0
        return found

    def statements_of(self, text: str) -> Iterator[tuple[int, int, float, float, bool]]:
        """Line, family, probability, similarity and confirmation of every statement in a text."""
        parts = list(hashed_words(pa.array(text.split("\n"), pa.large_string()), True, NOT_LETTER))
        sizes, words = np.concatenate([p[1] for p in parts]), np.concatenate([p[2] for p in parts])
        line, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
        # Lines without a word part paragraphs.
        paragraph = np.cumsum(sizes == 0)[line]
        pairs, _, starts = windows(words, np.bincount(paragraph), 2)
        telling = starts[self.tells(pairs)]
        if not len(telling):
            return
        apart = (np.diff(telling) > GAP) | (np.diff(paragraph[telling]) > 0)
        for passage in np.split(telling, np.flatnonzero(apart) + 1):
            begin, end = int(passage[0]), int(passage[-1]) + 2
            rows = []
            lines = np.unique(line[np.concatenate([passage, passage + 1])]).tolist()
            for i in lines:
                rows += [(i, family, *found[:3]) for family, found in self.families(words[ends[i] - sizes[i] : ends[i]]).items()]
            if len(lines) > 1:
                single = {row[1] for row in rows if row[4]}
                whole = [(int(line[begin + found[3]]), family, *found[:3]) for family, found in self.families(words[begin:end]).items()]
                wrapped = [row for row in whole if row[4] and row[1] not in single]
                # The lines of a wrapped statement mean nothing by themselves.
                rows = [row for row in rows if row[4] or not wrapped] + wrapped or whole
            yield from sorted(rows)


def scan(docs: DataFrame, model: Model) -> DataFrame:
    """One row for each licence that a statement names, from all lines of all texts.

    Returns ``doc_id``, ``paragraph`` (number of the line, from 0, on which the
    statement begins), ``family``, ``probability``, ``similarity`` (the largest
    share of a template's word pairs found) and ``confirmed``. A statement may
    be wrapped over lines, but not over an empty one. NULL and empty texts
    state none; repeated rows report theirs again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _Judge(model)
        for batch in batches:
            for first, sizes, words in hashed_words(batch.column(1), True, NOT_LETTER):
                pairs, rows, _ = windows(words, sizes, 2)
                out = []
                for row in (first + np.unique(rows[judge.tells(pairs)])).tolist():
                    doc = batch.column(0)[row].as_py()
                    for line, family, *found in judge.statements_of(batch.column(1)[row].as_py()):
                        out.append((doc, line, FAMILIES[family], *found))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, _FOUND.types)], schema=_FOUND)

    kinds = "doc_id long, paragraph long, family string, probability double, similarity double, confirmed boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kinds)


_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("paragraph", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64()), ("confirmed", pa.bool_())]
)
