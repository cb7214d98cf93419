"""Find license notices in texts: exact phrases, and blocks of words that contain most of a known notice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.license_texts import APACHE_HEADER, BSD, ISC, MIT
from fleetwise.llm.words import ALPHANUMERIC, Words, find_words, text_blocks
from fleetwise.sources.tables import read_table

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Notices as their licenses word them, and the whole text of short licenses.
NOTICES = {
    "agpl": ["GNU Affero General Public License"],
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at", APACHE_HEADER],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", BSD],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ISC],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", MIT],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "reserved": ["All rights reserved"],
}
# The part of a notice's words that a block must have; a notice of a few words must be complete.
CONTAINED = 0.8
FEW_WORDS = 10


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return find_words(data, np.array([0, len(data)]), ALPHANUMERIC).hashes()


class NoticeIndex:
    """Notices as sets of words, found through their rarest words.

    A block that has at least ``need`` of a notice's ``n`` words has one of
    any ``n - need + 1`` of them.  So only places of the rarest ones, by their
    count in the corpus, are looked at (prefix filter), only where enough of
    the notice's words are near (length filter), and a block is given up once
    the words left can't make up what is missing (positional filter).
    """

    def __init__(self, counts: dict[int, int], contained: float = CONTAINED):
        self.notices = []
        for label, texts in NOTICES.items():
            for text in texts:
                words = _hashes(text)
                own = sorted(set(words.tolist()), key=lambda w: (counts.get(w, 0), w))
                need = len(own) if len(own) <= FEW_WORDS else int(np.ceil(contained * len(own) - 1e-9))
                self.notices.append((label, np.array(own, np.uint64), need, len(words) * 5 // 4))
        # All rarest words at once: most texts have none of them.
        self.rare = np.unique(np.concatenate([own[: len(own) - need + 1] for _, own, need, _ in self.notices]))

    def best(self, words: np.ndarray) -> dict[str, float]:
        """The labels found in a text, each with the largest part of a notice that one block of the text has."""
        found: dict[str, float] = {}
        for label, own, need, span in self.notices:
            anchors = np.flatnonzero(np.isin(words, own[: len(own) - need + 1]))
            if len(words) < need or not len(anchors):
                continue
            places = np.flatnonzero(np.isin(words, own))
            held = words[places]
            # Each block starts at one of the notice's words and is ``span`` words long.
            stops = np.searchsorted(places, places + span)
            near = np.searchsorted(anchors, places + span) > np.searchsorted(anchors, places)
            most = 0
            for i in np.flatnonzero(near & (stops - np.arange(len(places)) >= need)):
                if stops[i] - i > most:
                    most = max(most, len(set(held[i : stops[i]].tolist())))
                if most == len(own):
                    break
            if most >= need:
                found[label] = max(found.get(label, 0), most / len(own))
        return found


def _phrases(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Where each phrase starts, among all words of a block of texts."""
    found, left = {}, words.first[1:][words.owners()] - np.arange(len(hashes))
    for label, text in PHRASES.items():
        phrase = _hashes(text)
        at = np.flatnonzero((hashes == phrase[0]) & (left >= len(phrase)))
        for k, word in enumerate(phrase[1:], 1):
            at = at[hashes[at + k] == word]
        found[label] = at
    return found


def notice_word_counts(docs: DataFrame) -> dict[int, int]:
    """How often each word of any notice stands in the corpus: as many rows as the notices have words."""
    vocabulary = np.unique(np.concatenate([_hashes(t) for texts in NOTICES.values() for t in texts]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch.column("text")):
                hashes = find_words(data, bounds, ALPHANUMERIC).hashes()
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                total += np.bincount(place[vocabulary[place] == hashes], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(vocabulary[r.word]): r.n for r in rows}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan whole texts (null: empty) for license phrases and notices.

    Words are runs of letters, digits and non-ASCII characters, without regard
    to the case of A-Z.  Returns a row per row of ``docs``: ``doc_id``,
    ``n_words``, ``n_base`` (places where a phrase's words stand together),
    ``first_word`` and ``last_word`` (the first and last such place, or null),
    ``base_labels`` (of the phrases), ``labels`` (of phrases and notices) and
    ``score``: the largest part of any notice found, 1 for a phrase, else 0.
    """
    counts = notice_word_counts(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(counts)
        for batch in batches:
            for start, stop, data, bounds in text_blocks(batch.column("text")):
                words = find_words(data, bounds, ALPHANUMERIC)
                hashes, owner, n = words.hashes(), words.owners(), stop - start
                places: list[list[int]] = [[] for _ in range(n)]
                base: list[set[str]] = [set() for _ in range(n)]
                for label, at in _phrases(words, hashes).items():
                    for text, place in zip(owner[at].tolist(), at.tolist()):
                        places[text].append(place - int(words.first[text]))
                        base[text].add(label)
                place = np.minimum(np.searchsorted(index.rare, hashes), len(index.rare) - 1)
                notices: list[dict[str, float]] = [{}] * n
                for text in np.unique(owner[index.rare[place] == hashes]).tolist():
                    notices[text] = index.best(hashes[words.first[text] : words.first[text + 1]])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(start, n), pa.array(np.diff(words.first)), pa.array([len(p) for p in places], pa.int64()),
                    pa.array([min(p, default=None) for p in places], pa.int64()), pa.array([max(p, default=None) for p in places], pa.int64()),
                    pa.array([",".join(sorted(b)) for b in base]), pa.array([",".join(sorted(b | x.keys())) for b, x in zip(base, notices)]),
                    pa.array([1.0 if b else max(x.values(), default=0.0) for b, x in zip(base, notices)]),
                ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license phrases and notices in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
