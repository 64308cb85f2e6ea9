"""Licence notices inside documents: exact phrases and near-complete notice texts.

Notices are found by a set-similarity join of text blocks with templates. A
block matches if it contains enough of a template's distinct words. Words are
ordered by how many documents have them, rarest first: a match must include
one of a template's first few, so most blocks are dismissed after a look-up
(prefix filter), short blocks at once (length filter), and others when too few
words are left behind the first common one (positional filter). No block that
meets the threshold is missed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_slices, utf8

# A-Z become lower case; all other ASCII characters but digits and letters part words.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening words of common licence notices.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
              "compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def phrase_places(words: list[bytes], phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """(word number, label) of every place where a phrase's words stand in a row."""
    line, places = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        wanted, at, number, counted = f" {phrase} ".encode(), -1, 0, 0
        while (at := line.find(wanted, at + 1)) >= 0:
            number, counted = number + line.count(b" ", counted, at), at
            places.append((number, label))
    return places


class TemplateIndex:
    """Templates as word lists, rarest first, with an index of the words that a match can't do without."""

    def __init__(self, templates: Mapping[str, str], documents: Mapping[bytes, int], threshold: float):
        self.rank = {w: i for i, w in enumerate(sorted({w for t in templates.values() for w in words_of(t.encode())},
                                                       key=lambda w: (documents.get(w, 0), w)))}
        self.templates, self.prefixes = [], {}
        self.block_words = 1
        for label, text in templates.items():
            words = words_of(text.encode())
            ordered = sorted(set(words), key=self.rank.get)
            needed = max(1, math.ceil(threshold * len(ordered) - 1e-9))
            self.block_words = max(self.block_words, len(words))
            for place, word in enumerate(ordered[:len(ordered) - needed + 1]):
                self.prefixes.setdefault(word, []).append((len(self.templates), place))
            self.templates.append((label, set(ordered), needed))

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Label to the highest containment over all blocks.

        Blocks overlap by half and are twice as long as the longest template,
        so a whole notice always lies inside one.
        """
        best: dict[str, float] = {}
        if self.prefixes.keys().isdisjoint(words):
            return best
        step = self.block_words
        for at in range(0, max(1, len(words) - step), step):
            block = set(words[at:at + 2 * step])
            common = sorted(self.rank.keys() & block, key=self.rank.get)
            tried = set()
            for place, word in enumerate(common):
                for number, template_place in self.prefixes.get(word, ()):
                    label, whole, needed = self.templates[number]
                    room = min(len(whole) - template_place, len(common) - place)
                    if number in tried or len(block) < needed or room < needed:
                        tried.add(number)
                        continue
                    tried.add(number)
                    shared = len(whole & block)
                    if shared >= needed:
                        best[label] = max(best.get(label, 0.0), shared / len(whole))
        return best


def template_word_counts(docs: DataFrame, templates: Mapping[str, str], text_col: str = "text") -> dict[bytes, int]:
    """In how many of all documents each template word occurs."""
    known = {w for t in templates.values() for w in words_of(t.encode())}

    def work(parts) -> Iterator:
        counts: Counter = Counter()
        for (texts,) in parts:
            for text in texts:
                counts.update(known.intersection(words_of(text)))
        yield list(counts), list(counts.values())

    rows = map_slices(docs.select(utf8(text_col)), work, {"word": "binary", "n": "long"})
    return {bytes(r.word): r.n for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                  threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What licence notices each whole text holds, one row per document.

    n_words; n_base, first_word and last_word: number, first and last start of
    the places of exact phrases (null if none); base_labels: their labels;
    labels: those of similar notices too, sorted and joined by commas; score:
    1 for an exact phrase, else the largest share of a template found, else 0.
    Null texts count as empty. Repeated rows give repeated results, and other
    columns aren't read.
    """
    index = TemplateIndex(templates, template_word_counts(docs, templates, text_col), threshold)
    schema = {"doc_id": "long", "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
              "base_labels": "string", "labels": "string", "score": "double"}

    def one(key: int | None, text: bytes) -> tuple:
        words = words_of(text)
        places, similar = phrase_places(words, phrases), index.matches(words)
        starts, base = [p for p, _ in places], {label for _, label in places}
        return (key, len(words), len(places), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | similar.keys())),
                1.0 if base else max(similar.values(), default=0.0))

    def work(parts) -> Iterator:
        for ids, texts in parts:
            yield list(zip(*map(one, ids, texts)))

    return map_slices(docs.select(F.col(id_col).cast("long"), utf8(text_col)), work, schema)
