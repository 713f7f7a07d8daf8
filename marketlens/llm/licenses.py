"""License scans with a positional index of the rare words of license texts.

The index lists at which places of which templates each license word stands. A word's rarity is
its inverse document frequency over all scanned documents. In each document the scan looks up
the rarest words of each template; every place of such a word, less its place in the template,
says where the template would begin. There the other words are compared, place by place. A
template is found where words with enough of its rarity agree and its key phrase stands whole.

A text that is its own key must stand whole, so all of its places are found from its rarest word
alone. Phrases are such texts, and so are the short references by which a document names its
license without quoting it. A reference inside a notice or a longer reference is part of that: a text
under "CC BY-NC-SA" isn't under "CC BY-NC".
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read
from marketlens.llm.words import words_of

LEAST_SHARE = 0.7
ANCHORS = 3


@dataclass(frozen=True)
class Template:
    """The wording by which a license is known, and the phrase in it that can't be missing."""

    label: str
    text: str
    key: str = ""

    @property
    def is_phrase(self) -> bool:
        return not self.key


#: Short phrases, reported wherever they stand.
PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)
_PUBLISHED = "as published by the free software foundation either version"

#: Opening or notice sentences of common licenses. Where versions differ, the key names the version.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification "
             "are permitted provided that the following conditions are met",
             "redistribution and use in source and binary forms"),
    Template("gpl-2", "licensed under the gnu general public license version 2",
             "gnu general public license version 2"),
    Template("gpl-2", f"under the terms of the gnu general public license {_PUBLISHED} 2 of the license",
             f"gnu general public license {_PUBLISHED} 2"),
    Template("gpl-3", "licensed under the gnu general public license version 3",
             "gnu general public license version 3"),
    Template("gpl-3", f"under the terms of the gnu general public license {_PUBLISHED} 3 of the license",
             f"gnu general public license {_PUBLISHED} 3"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with "
             "or without fee is hereby granted", "permission to use copy modify and or distribute"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
             "this software and associated documentation files", "permission is hereby granted"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license",
             "mozilla public license"),
)
#: Short references to licenses.
REFERENCES = tuple(Template(label, text, text) for label, text in (
    ("agpl-3", "affero general public license"),
    ("agpl-3", "agpl"),
    ("agpl-3", "agplv3"),
    ("apache-2.0", "apache license version 2 0"),
    ("apache-2.0", "apache license 2 0"),
    ("apache-2.0", "apache 2 0 license"),
    ("bsd", "bsd license"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nc-nd", "cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-2", "gnu general public license v2"),
    ("gpl-2", "gpl v2"),
    ("gpl-2", "gplv2"),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-3", "gnu general public license v3"),
    ("gpl-3", "gpl v3"),
    ("gpl-3", "gplv3"),
    ("isc", "isc license"),
    ("lgpl", "lgpl"),
    ("mit", "mit license"),
    ("mpl-2.0", "mozilla public license version 2 0"),
    ("mpl-2.0", "mozilla public license v 2 0"),
    ("mpl-2.0", "mozilla public license 2 0"),
))


class TemplateIndex:
    """Postings of the templates' rarest words, given how rare each word is."""

    def __init__(self, templates: tuple[Template, ...], rarity: dict[bytes, float]):
        self.rarity = rarity
        self.templates = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, template in enumerate(templates):
            words, key = words_of(template.text), words_of(template.key or template.text)
            at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            total = sum(rarity[w] for w in words)
            self.templates.append((template, words, at, key, total))
            rarest = sorted(set(words), key=lambda w: (-rarity[w], w))
            for word in rarest[:1 if key == words else ANCHORS]:
                self.postings[word] += [(number, i) for i, w in enumerate(words) if w == word]
        self.anchors = frozenset(self.postings)

    def find(self, words: list[bytes]) -> list[tuple[str, bool, int, int, float]]:
        """(label, is phrase, start, number of words, share) of each template found."""
        if self.anchors.isdisjoint(words):
            return []
        starts = {(number, place - at) for place, word in enumerate(words) if word in self.anchors
                  for number, at in self.postings[word]}
        found = []
        for number, start in sorted(starts):
            template, wanted, at, key, total = self.templates[number]
            if start + at < 0 or words[start + at:start + at + len(key)] != key:
                continue
            agreed = sum(self.rarity[w] for i, w in enumerate(wanted, start)
                         if 0 <= i < len(words) and words[i] == w)
            share = 1.0 if template.is_phrase else min(1.0, agreed / total)
            if share >= LEAST_SHARE:
                found.append((template.label, template.is_phrase, start, len(wanted), share))
        return without_inner(found)


def without_inner(found: list[tuple[str, bool, int, int, float]]) -> list[tuple[str, bool, int, int, float]]:
    """``found`` by place: all phrases, and the other finds that lie inside no longer one."""
    outer, end = [], 0
    for item in sorted(found, key=lambda f: (f[2], -f[3], f[0])):
        _, is_phrase, start, size, _ = item
        if is_phrase or start + size > end:
            outer.append(item)
        if not is_phrase:
            end = max(end, start + size)
    return outer


def word_rarity(docs: DataFrame, words: frozenset[bytes]) -> dict[bytes, float]:
    """The inverse document frequency of each of ``words`` over all rows of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = Counter(), 0
        for batch in batches:
            total += len(batch)
            for text in batch["text"]:
                seen.update(words.intersection(words_of(text.as_py())))
        names = [*seen, b""]
        yield pa.record_batch([pa.array(names, pa.binary()), pa.array([*seen.values(), total])],
                              names=["word", "n"])

    counts = {bytes(word): n for word, n in docs.select("text").mapInArrow(
        run, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()}
    total = counts.get(b"", 0)
    return {word: math.log((total + 2) / (counts.get(word, 0) + 1)) for word in words}


def licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES + REFERENCES) -> DataFrame:
    """(doc_id, n_words, found) for each row of ``docs`` (doc_id, text).

    ``found`` lists label, is_phrase, start and n_words (in words from 0) and share, the part of
    the template's rarity that agrees. A null text counts as empty. Repeated rows and rows
    without a doc_id each return a row.
    """
    rows = docs.select("doc_id", "text")
    index = TemplateIndex(templates, word_rarity(
        rows, frozenset(word for t in templates for word in words_of(t.text))))
    names = ("label", "is_phrase", "start", "n_words", "share")
    span = pa.struct(list(zip(names, (pa.string(), pa.bool_(), pa.int64(), pa.int64(), pa.float64()))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans = [], []
            for text in batch["text"]:
                words = words_of(text.as_py())
                counts.append(len(words))
                spans.append([dict(zip(names, found)) for found in index.find(words)])
            yield pa.record_batch([batch["doc_id"], pa.array(counts, pa.int64()),
                                   pa.array(spans, pa.list_(span))],
                                  names=["doc_id", "n_words", "found"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, found array<struct<label: string, "
                           "is_phrase: boolean, start: long, n_words: long, share: double>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's license phrases and labels.

    ``score`` is the largest share of a template's rarity that was found, 1 for a whole phrase.
    """
    found = licenses(read(spark, data_dir, "documents"))
    phrases = F.filter("found", lambda f: f["is_phrase"])
    starts = F.transform(phrases, lambda f: f["start"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda f: f["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["share"])), F.lit(0.0)).alias("score"))
