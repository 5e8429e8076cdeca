"""Licence notices found by a positional index of rare words.

Notices rarely stand word for word as in their templates. Of every template,
the words that are rarest in the documents at hand are indexed with their
positions. A document's occurrences of these words vote for the place where
the template would start; a notice is found where enough of them agree and
the template's key phrase stands in full. How many are enough doesn't depend
on the documents, so a common licence keeps its label. The share of all its
words that agree, weighted by rarity, is only the notice's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograde.llm.common import rows_of, text_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that name a licence wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual notices of public licences, in small letters and without signs: label, text, key phrase.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    (
        "apache",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
        "license you may obtain a copy of the license at http www apache org licenses license 2 0",
        "apache license version 2 0",
    ),
    ("apache", "spdx license identifier apache 2 0", "identifier apache"),
    ("bsd", "licensed under the bsd license", "bsd license"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
        "source and binary forms",
    ),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation",
        "gnu general public license",
    ),
    ("gpl", "spdx license identifier gpl", "identifier gpl"),
    ("mit", "released under the mit license", "mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        "permission is hereby granted free of charge",
    ),
    ("mit", "spdx license identifier mit", "identifier mit"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]


def split_words(text: str) -> list[str]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return WORD.findall(text.encode().lower().decode())


def document_frequencies(docs: DataFrame, vocabulary: frozenset[str]) -> dict[str, int]:
    """In how many texts each word of a small vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for (texts,) in rows_of(batches, ["text"]):
            for text in texts:
                seen.update(vocabulary.intersection(split_words(text)))
        yield pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    counts = docs.select(text_of().alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n"))
    return dict(map(tuple, counts.collect()))  # at most one row for each word of the vocabulary


class LicenseIndex:
    """Postings of the templates' rarest words, and the rarity of all their words."""

    def __init__(self, templates: list[tuple[str, str, str]], frequencies: dict[str, int], count: int, rare: int = 4, agreeing: int = 3):
        self.agreeing = agreeing
        self.templates = [(label, words.split(), key.split()) for label, words, key in templates]
        self.rarity = {
            w: math.log((count + 1) / (frequencies.get(w, 0) + 1)) + 1e-3 for _, words, _ in self.templates for w in words
        }
        self.postings: dict[str, list[tuple[int, int]]] = {}
        self.key_places = []
        for t, (_, words, key) in enumerate(self.templates):
            place = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            self.key_places.append(place)
            by_rarity = lambda i: (-self.rarity[words[i]], i)
            chosen = sorted(range(len(words)), key=by_rarity)[:rare]
            for i in chosen:
                self.postings.setdefault(words[i], []).append((t, i))

    def scan(self, words: list[str]) -> dict[str, float]:
        """The labels of the notices in a text, with their highest scores."""
        votes = Counter((t, at - i) for at, w in enumerate(words) if w in self.postings for t, i in self.postings[w])
        found: dict[str, float] = {}
        for (t, start), count in votes.items():
            label, template, key = self.templates[t]
            place = start + self.key_places[t]
            if count < self.agreeing or place < 0 or words[place : place + len(key)] != key:
                continue
            agree = sum(
                self.rarity[w] for i, w in enumerate(template) if 0 <= start + i < len(words) and words[start + i] == w
            )
            score = min(1.0, agree / sum(self.rarity[w] for w in template))
            found[label] = max(score, found.get(label, 0.0))
        return found


def phrase_places(words: list[str], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Where the words of a phrase stand in a row, with the phrase's label."""
    beginnings: dict[str, list[tuple[list[str], str]]] = {}
    for phrase, label in phrases.items():
        beginnings.setdefault(phrase.split()[0], []).append((phrase.split(), label))
    return [
        (at, label)
        for at, word in enumerate(words)
        if word in beginnings
        for phrase, label in beginnings[word]
        if words[at : at + len(phrase)] == phrase
    ]


def scan_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str, str]] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns per document ``doc_id``, ``n_words``, ``n_base`` (places of all
    phrases), ``first_word`` and ``last_word`` (the smallest and largest of
    them, null without any), ``base_labels`` (of the phrases), ``labels``
    (of the notices too), both sorted and joined by commas, and ``score``: 1
    with a phrase, otherwise the best notice's, 0 without any. Null texts
    count as empty; every row is scanned on its own; other columns are
    ignored.
    """
    vocabulary = frozenset(w for _, words, _ in templates for w in words.split())
    index = LicenseIndex(templates, document_frequencies(docs, vocabulary), docs.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in rows_of(batches, ["doc_id", "text"]):
            out = []
            for doc, text in zip(ids, texts):
                words = split_words(text)
                places = phrase_places(words, phrases)
                notices = index.scan(words)
                base = {label for _, label in places}
                at = [i for i, _ in places]
                score = 1.0 if places else max(notices.values(), default=0.0)
                labels = ",".join(sorted(base)), ",".join(sorted(base | notices.keys()))
                out.append((doc, len(words), len(at), min(at, default=None), max(at, default=None), *labels, score))
            kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
            names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    kinds = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, kinds)
