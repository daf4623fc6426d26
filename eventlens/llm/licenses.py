"""Find the licences that documents state, paragraph by paragraph."""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import words

#: Notices by which texts state the licences of each family, and titles of the licences themselves.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is licensed under the Apache License 2.0.",
        "Apache License Version 2.0, January 2004",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the software without restriction.",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "bsd": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Released under the BSD 3-Clause License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU General Public License v2.",
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute this library under the terms of the GNU Lesser General Public License.",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, Version 2.0.",
        "Mozilla Public License Version 2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "public-domain": [
        "This work is released under CC0 1.0, the public domain dedication.",
        "This is free and unencumbered software released into the public domain.",
    ],
}

_VERSION_2 = r"(?:version |v\.? ?)?2(?:\.0)?\b"
_NC, _SA, _ND = r" (?:nc|non ?commercial)", r" (?:sa|share ?alike)", r" (?:nd|no ?deriv\w*)"
_CREATIVE_COMMONS = r"\b(?:cc by|attribution)%s (?:\d|international|public|license|unported|generic)"
#: What sets a family's notices apart from those of its relatives, in lower-case words without marks.
#: Without it, even the most similar notice confirms nothing.
NAMES = {
    "apache-2.0": rf"apache (?:software )?(?:license )?{_VERSION_2}",
    "mit": r"\bmit\b|permission is hereby granted free of charge",
    "isc": r"\bisc\b|permission to use copy modify and (?:or )?distribute",
    "bsd": r"\bbsd\b|redistribution and use in source and binary forms",
    "gpl": r"gnu general public license|\bgpl",
    "lgpl": r"(?:lesser|library) general public license|\blgpl",
    "agpl": r"affero general public license|\bagpl",
    "mpl-2.0": rf"(?:mozilla public license|\bmpl) {_VERSION_2}",
    "cc-by": _CREATIVE_COMMONS % "",
    "cc-by-sa": _CREATIVE_COMMONS % _SA,
    "cc-by-nc": _CREATIVE_COMMONS % _NC,
    "cc-by-nd": _CREATIVE_COMMONS % _ND,
    "cc-by-nc-sa": _CREATIVE_COMMONS % (_NC + _SA),
    "cc-by-nc-nd": _CREATIVE_COMMONS % (_NC + _ND),
    "public-domain": r"\bcc0\b|public domain",
}
#: A clause that denies a licence, up to the end of its sentence or a "but".
DENIAL = re.compile(
    r"\b(?:not|never|no longer|isn t|aren t|wasn t)(?: \w+){0,2} (?:licensed|released|available|distributed|published|covered|governed)\b"
    r".*?(?=\bbut\b|\. |$)"
)
#: Corpus paragraphs that the classifier learns as ordinary text, at most.
BACKGROUND = 2000
#: Share of a notice's word pairs that a paragraph must have for the notice to confirm a family.
CONFIRMED = 0.6
#: How likely a paragraph may still be ordinary text to count as an unknown licence.
DOUBT = 0.1
#: Words on either side of a line break in which a notice that crosses it is looked for.
REACH = 40
#: Words before a passage that are searched for a denial.
BEFORE = 5
#: Share of notices from families it has not learned that the classifier may take for known ones.
MISTAKEN = 0.05
#: Passages judged at a time.
SLICE = 1 << 15

_MARK = np.isin(np.arange(256), list(string.punctuation.encode()))


class Passages:
    """The words of a block of texts, by line and paragraph, and their runs of two and three words.

    Marks without a letter or digit, as before the lines of a comment, are no words. A paragraph is
    a run of lines with words. `known`, sorted, limits the runs to those.
    """

    def __init__(self, block: words.Block, known: np.ndarray | None = None):
        letters = np.concatenate([[0], np.cumsum(~_MARK[block.data])])
        real = letters[block.ends] > letters[block.starts]
        hashes, self.text = block.bare_hashes()[real], block.owners()[real]
        self.data, self.starts, self.ends = block.data, block.starts[real], block.ends[real]
        newlines = np.concatenate([[0], np.cumsum(block.data == 10)])
        row = newlines[block.starts[real]]
        self.number = row - newlines[block.offsets[self.text]]  # the line of each word in its text
        step = np.diff(row + 2 * self.text, prepend=-2)
        self.lines = np.append(np.flatnonzero(step), len(row))  # the first word of each line
        self.paragraphs = np.append(np.flatnonzero(step > 1), len(row))
        self.runs = {}
        for n in (2, 3):
            grams = words.window_hashes(hashes, n)
            inside = np.ones(len(grams), bool)
            if known is not None and len(grams):
                inside = known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams
            at = np.flatnonzero(inside)
            self.runs[n] = at, grams[at]

    def grams(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, is a pair, passage) of the distinct runs in each passage from word `begin` up to `end`."""
        found = []
        for n, (at, grams) in self.runs.items():
            low = np.searchsorted(at, begin)
            count = np.maximum(np.searchsorted(at, end - n + 1) - low, 0)
            index = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
            found.append((grams[index], np.full(len(index), n == 2), np.repeat(np.arange(len(begin)), count)))
        grams, pairs, passage = (np.concatenate(c) for c in zip(*found))
        _, first = np.unique(words.mix(grams + passage.astype(np.uint64) * words.BASE), return_index=True)
        return grams[first], pairs[first], passage[first]

    def wording(self, begin: int, end: int) -> str:
        """The words of a passage and the few before it in its paragraph, as `NAMES` has them."""
        opening = self.paragraphs[np.searchsorted(self.paragraphs, begin, "right") - 1]
        return plain_words(self.data[self.starts[max(opening, begin - BEFORE)] : self.ends[end - 1]].tobytes().decode())

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """(begin, end) of a passage around each line break within a paragraph: the end of one line
        and what follows, as far as a notice reaches."""
        begin, end = self.lines[:-1], self.lines[1:]
        closing = self.paragraphs[np.searchsorted(self.paragraphs, begin, "right")] if len(begin) else end
        wrapped = closing > end
        begin, end, closing = begin[wrapped], end[wrapped], closing[wrapped]
        return np.maximum(begin, end - REACH), np.minimum(end + REACH, closing)

    def shorter(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The passages of two lines or more with which those given begin, each up to a line's end."""
        low = np.searchsorted(self.lines, begin, "right") + 1
        count = np.searchsorted(self.lines, end) - low + 1
        stop = self.lines[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]
        return np.repeat(begin, count), np.minimum(stop, np.repeat(end, count))


@dataclass
class Classifier:
    families: list[str]
    grams: np.ndarray  # sorted
    weights: np.ndarray  # (gram, class); the last class is ordinary text
    bias: np.ndarray
    notices: np.ndarray  # (gram, notice): 1 / pairs in the notice, where it has that pair
    owner: np.ndarray  # the family of each notice
    surest: float = 0.5  # how sure the classifier gets about families that it doesn't know

    def judge(self, grams: np.ndarray, paragraph: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(family, probability, similarity to its nearest notice) of n paragraphs, given their
        known grams. A family is -1 for ordinary text, and len(families) for an unknown licence."""
        at = np.searchsorted(self.grams, grams)
        scores, alike = np.tile(self.bias, (n, 1)), np.zeros((n, len(self.owner)))
        np.add.at(scores, paragraph, self.weights[at])
        np.add.at(alike, paragraph, self.notices[at])
        chance = softmax(scores)
        family = chance[:, :-1].argmax(1)
        sure = chance[np.arange(n), family]
        alike = np.where(self.owner == family[:, None], alike, 0).max(1, initial=0)
        known = (sure >= self.surest) & (alike >= CONFIRMED)
        stated = chance[:, -1] < np.where(known, 0.5, DOUBT)
        family = np.where(stated, np.where(known, family, len(self.families)), -1)
        return family, np.where(known, sure, 1 - chance[:, -1]), alike

    def named(self, wording: str, family: int) -> int:
        """The family if the passage names it, -1 if the passage denies its licence, or else unknown."""
        said = DENIAL.sub(" ", wording)
        if family < len(self.families) and re.search(NAMES[self.families[family]], said):
            return family
        return -1 if said != wording and "licen" not in said else len(self.families)

    def stated(self, passages: Passages, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """(begin, end, family, probability, similarity) of those passages that state a licence."""
        found = [(begin[:0], end[:0], begin[:0], np.empty(0), np.empty(0))]
        for i in range(0, len(begin), SLICE):
            grams, _, passage = passages.grams(begin[i : i + SLICE], end[i : i + SLICE])
            some, passage = np.unique(passage, return_inverse=True)
            if len(some):
                judged = self.judge(grams, passage, len(some))
                for j in np.flatnonzero(judged[0] >= 0):
                    judged[0][j] = self.named(passages.wording(begin[i + some[j]], end[i + some[j]]), judged[0][j])
                kept = judged[0] >= 0
                found.append((begin[i + some[kept]], end[i + some[kept]], *(x[kept] for x in judged)))
        return tuple(np.concatenate(c) for c in zip(*found))

    def statements(self, passages: Passages) -> list[tuple[int, int, float, float]]:
        """(first word, family, probability, similarity) of the statements in a block, in order.

        Lines are judged alone and joined with those after them. Where passages overlap, known
        families go before unknown licences, single lines before joined ones, and then the most
        similar and shortest passage. Joined lines state an unknown licence only in a paragraph
        that states nothing else.
        """
        alone = self.stated(passages, passages.lines[:-1], passages.lines[1:])
        begin, end = self.stated(passages, *passages.joined())[:2]
        joined = self.stated(passages, *passages.shorter(begin, end))
        begin, end, family, sure, alike = (np.concatenate(c) for c in zip(alone, joined))
        several, unknown = np.arange(len(begin)) >= len(alone[0]), family == len(self.families)
        taken, found = np.zeros(passages.lines[-1], bool), []
        for i in np.lexsort((begin, end - begin, -alike.round(9), several, unknown)):
            a, b = begin[i], end[i]
            if several[i] and unknown[i]:
                after = np.searchsorted(passages.paragraphs, a, "right")
                a, b = passages.paragraphs[after - 1], passages.paragraphs[after]
            if not taken[a:b].any():
                taken[begin[i] : end[i]] = True
                found.append((int(begin[i]), int(family[i]), float(sure[i]), float(alike[i])))
        return sorted(found)


def plain_words(text: str) -> str:
    """Lower-case words and numbers, joined by single spaces; only full stops stay."""
    return re.sub(r"[^\w.]+", " ", text.lower())


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def _fit(inputs: np.ndarray, marks: np.ndarray, classes: int, penalty: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression by proximal gradient steps, which set most weights to 0."""
    rows, times = np.unique(np.column_stack([inputs, marks]), axis=0, return_counts=True)
    inputs, target, share = rows[:, :-1], np.eye(classes)[rows[:, -1].astype(int)], times[:, None] / times.sum()
    weights, bias = np.zeros((inputs.shape[1], classes)), np.zeros(classes)
    step = 4.0 / max(1.0, (share[:, 0] * np.square(inputs).sum(1)).sum())
    for _ in range(400):
        gap = (softmax(inputs @ weights + bias) - target) * share
        weights = weights - step * 20 * (inputs.T @ gap)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * 20 * penalty, 0)
        bias = bias - step * 20 * gap.sum(0)
    return weights, bias


def _grams_of(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    found = []
    for text in texts:
        (block,) = words.blocks(pa.array([re.sub(r"[\n-]", " ", text)]))
        passages = Passages(block)
        found.append(passages.grams(np.zeros(1, np.int64), passages.lines[-1:])[:2])
    return found


def train(background: list[str]) -> Classifier:
    """Learn the families from their notices, some with words left out, and ordinary text from
    `background` paragraphs. How sure it must be to name a family follows from families that it
    is shown without having learned them: of their notices, 5 % at most may pass for known ones."""
    rng = np.random.default_rng(7)
    families, texts, marks = list(NOTICES), [], []
    notices = [(f, text) for f, family in enumerate(families) for text in NOTICES[family]]
    for f, text in notices:
        parts = text.split()
        for lost in np.repeat([0.0, 0.05, 0.1, 0.2], 5):
            texts.append(" ".join(w for w in parts if rng.random() >= lost) or text)
            marks.append(f)
    own = _grams_of([text for _, text in notices])
    known = np.unique(np.concatenate([g for g, _ in own]))
    alike = np.zeros((len(known), len(notices)))
    for i, (grams, pairs) in enumerate(own):
        alike[np.searchsorted(known, grams[pairs]), i] = 1 / pairs.sum()

    def presence(found: list) -> np.ndarray:
        rows = np.zeros((len(found), len(known)))
        for row, (grams, _) in zip(rows, found):
            row[np.searchsorted(known, grams[np.isin(grams, known)])] = 1
        return rows

    plain = presence(_grams_of(background or [""]))
    plain = plain[(plain @ alike).max(1) < CONFIRMED / 2]  # corpus paragraphs that may state a licence teach nothing
    inputs = np.concatenate([presence(_grams_of(texts)), plain, np.zeros((50, len(known)))])
    marks = np.array(marks + [len(families)] * (len(inputs) - len(marks)))
    owner = np.array([f for f, _ in notices])

    mistaken = np.zeros(len(texts))  # how sure it is of a wrong family that nothing else speaks against
    for f in range(len(families)):
        strange = np.flatnonzero(marks == f)
        weights, bias = _fit(inputs[marks != f], marks[marks != f], len(families) + 1)
        chance = softmax(inputs[strange] @ weights + bias)[:, :-1]
        for i, row in zip(strange, chance):
            taken = row.argmax()
            if (inputs[i] @ alike)[owner == taken].max() >= CONFIRMED and re.search(NAMES[families[taken]], plain_words(texts[i])):
                mistaken[i] = row[taken]
    surest = max(0.5, float(np.quantile(mistaken, 1 - MISTAKEN)))
    return Classifier(families, known, *_fit(inputs, marks, len(families) + 1), alike, owner, surest)


@functools.cache
def _classifier(background: tuple[str, ...]) -> Classifier:
    return train(list(background))


def license_statements(docs: DataFrame) -> DataFrame:
    """The licences that each document (doc_id, text) states: doc_id, license (that of the surest
    statement, "unknown" for a licence of no known family, null for none) and paragraphs (number
    of the line where a statement begins, license, probability, similarity to the nearest notice
    of that family). A notice may be wrapped over lines and stand in a comment.

    The classifier names a family, and the family's notices must confirm it with the words that
    tell it from related ones: other versions and terms are unknown licences. Licences that a text
    says it does not have count as none. A null or empty text states none. Each row is judged by its text alone. An empty table gives no rows;
    other columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.replace(F.col("text").cast("string"), F.lit("-"), F.lit(" ")).alias("text"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = texts.select("doc_id").orderBy(*order).limit(BACKGROUND)  # ids alone, as every task offers so many rows
    lines = texts.join(F.broadcast(chosen), "doc_id", "left_semi").orderBy(*order).select(F.substring_index("text", "\n", 1).alias("line"))
    background = tuple(r.line or "" for r in lines.limit(BACKGROUND).collect())
    held = docs.sparkSession.sparkContext.broadcast(_classifier(background))
    kind = pa.list_(pa.struct([("line", pa.int64()), ("license", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = held.value
        names = [*classifier.families, "unknown"]
        for batch in batches:
            stated = [[] for _ in range(len(batch))]
            for block in words.blocks(batch.column(1)):
                passages = Passages(block, classifier.grams)
                for at, family, sure, alike in classifier.statements(passages):
                    stated[block.first + passages.text[at]].append((int(passages.number[at]), names[family], sure, alike))
            best = [max(s, key=lambda x: (x[1] != "unknown", x[2], -x[0]))[1] if s else None for s in stated]
            rows = [[dict(zip(("line", "license", "probability", "similarity"), x)) for x in s] for s in stated]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(rows, kind)], ["doc_id", "license", "paragraphs"])

    return texts.mapInArrow(
        run, "doc_id long, license string, paragraphs array<struct<line:long,license:string,probability:double,similarity:double>>"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in all `documents`."""
    return license_statements(spark.read.parquet(f"{folder}/documents.parquet"))
