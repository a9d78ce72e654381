"""License scans: places of known license phrases, and text blocks that hold a license notice's words.

Blocks are found by an exact set-similarity join of texts with notice templates. The words of a notice are
ordered by how many documents hold them, rarest first. To hold the required share of a notice's words a
block must hold one of its few rarest (the prefix), so only the surroundings of those words are compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, read_documents

# Phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
_GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
               "the Free Software Foundation, either version {} of the License, or (at your option) any later version")
# Usual wordings of license notices, by label. Some differ in a word or two only; what tells them apart follows
# the wording, and a block must hold it word for word.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-2", "GNU General Public License, version 2", "GNU General Public License"),
    ("gpl-2", _GNU_HEADER.format("General Public License", 2), "GNU General Public License", "version 2 of the License"),
    ("gpl-3", "GNU General Public License, version 3", "GNU General Public License"),
    ("gpl-3", _GNU_HEADER.format("General Public License", 3), "GNU General Public License", "version 3 of the License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License", "Attribution 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Attribution-NonCommercial 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Attribution-ShareAlike 4.0"),
]
# Share of a notice's distinct words that a block must hold.
THRESHOLD = 0.9

_UPPER = {c: c + 32 for c in range(65, 91)}
_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").translate(_UPPER))


def count_documents_with(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """Number of documents that hold each of the given words (words in none are left out)."""
    def count(batches):
        for rows in batches:
            found = Counter(w for text in rows["text"] for w in words.intersection(words_of(text)))
            yield rows.iloc[:0].assign(word=None, n=None)[["word", "n"]] if not found else _frame(found)

    counted = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counted.collect()}  # at most one row for each of the words


def _frame(found: Counter):
    import pandas as pd

    return pd.DataFrame({"word": list(found), "n": list(found.values())})


class NoticeIndex:
    """Finds the blocks of a text that hold at least ``threshold`` of a notice's distinct words.

    A block is the stretch from n words before to n words after one of a notice's rarest words, for a
    notice of n words; so no run of up to n words that meets the threshold is missed. It must also hold the
    phrases that follow the notice's wording.
    """

    def __init__(self, notices: list[tuple[str, ...]], documents_with: dict[str, int], threshold: float):
        self.notices, self.prefixes = [], {}
        for label, text, *phrases in notices:
            words = words_of(text)
            ordered = sorted(set(words), key=lambda w: (documents_with.get(w, 0), w))
            needed = math.ceil(threshold * len(ordered) - 1e-9)
            for word in ordered[:len(ordered) - needed + 1]:
                self.prefixes.setdefault(word, []).append(len(self.notices))
            self.notices.append((label, len(words), ordered, needed, [words_of(p) for p in phrases]))

    def blocks(self, words: list[str]) -> list[tuple[str, int, int, float]]:
        """(label, first word, last word, share of the notice's words) of every matching block."""
        prefixes, found = self.prefixes, []
        for at in [i for i, w in enumerate(words) if w in prefixes]:
            for number in prefixes[words[at]]:
                label, reach, ordered, needed, phrases = self.notices[number]
                first, last = max(0, at - reach), min(len(words), at + reach + 1)
                block = set(words[first:last])
                if len(block) < needed:  # length filter
                    continue
                missing = 0
                for word in ordered:  # rarest first; stops once too few can be left
                    missing += word not in block
                    if missing > len(ordered) - needed:
                        break
                else:
                    if all(_places(words[first:last], phrase) for phrase in phrases):
                        found.append((label, first, last - 1, 1 - missing / len(ordered)))
        return found


def _places(words: list[str], phrase: list[str]) -> list[int]:
    size, places, at = len(phrase), [], -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return places
        if words[at:at + size] == phrase:
            places.append(at)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, ...]] = NOTICES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without its text, with the license phrases and notices of every whole text.

    Adds ``n_words``; ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (their smallest and
    largest start, NULL without any), ``base_labels``; ``labels`` (of phrases and notices; both are
    distinct, sorted and comma-joined, empty without any), ``score`` (best share of a notice's words, 1 for
    a phrase, 0 without either) and ``blocks``. A NULL text counts as empty.
    """
    vocabulary = {w for _, text, *_ in notices for w in words_of(text)}
    index = NoticeIndex(notices, count_documents_with(docs, vocabulary), threshold)
    looked_for = [(words_of(phrase), label) for phrase, label in phrases.items()]

    def compute(columns: dict[str, list]) -> dict[str, object]:
        rows = []
        for text in columns["text"]:
            words = words_of(text)
            present = set(words)
            places = [(at, label) for phrase, label in looked_for if present.issuperset(phrase) for at in _places(words, phrase)]
            starts = [at for at, _ in places]
            blocks = index.blocks(words) if not present.isdisjoint(index.prefixes) else []
            base = {label for _, label in places}
            rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | {b[0] for b in blocks})),
                         1.0 if places else max((b[3] for b in blocks), default=0.0),
                         [dict(zip(("label", "first", "last", "share"), b)) for b in blocks]))
        return dict(zip(("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"), zip(*rows)))

    return add_columns(docs, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
                             "score double, blocks array<struct<label: string, first: long, last: long, share: double>>",
                       lambda: compute, drops=("text",))


def run_scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_documents(spark, folder).select("doc_id", "text"))
