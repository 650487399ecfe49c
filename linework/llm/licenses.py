"""Find licences that texts mention or quote.

Two searches run over the words of a text:

* **Phrases** must stand in it word by word.
* **Notices** are found by their word sets, so changed, missing and moved words do no
  harm.  A text is seen as overlapping blocks of twice a notice's length, and a block
  matches if it holds enough of the notice's distinct words.  This is an exact
  set-similarity join.  Words are ordered by how often all documents hold them, rarest
  first.  A matching block must hold one of a notice's first few words in that order
  (prefix filter), enough words at all (length filter) and enough of them from the first
  common one on (positional filter).  Only what passes is compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.words import byte_set, portions, split_words

# Words are runs of letters, digits and all characters beyond ASCII, with A-Z as a-z.
WORD_BYTES = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8) + 32 * byte_set((0x41, 0x5A)).astype(np.uint8)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Opening sentences of common licences and the notices that refer to them.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction, including without limitation the rights to "
    "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
    "License. You may obtain a copy of the License at": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or any later "
    "version": "gpl",
    "licensed under the GNU General Public License": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at": "mpl-2",
    "This work is licensed under a Creative Commons Attribution License": "cc-by",
}
FOUND = ("n_words long, phrases array<struct<label:string,first_word:long>>, "
         "notices array<struct<label:string,first_word:long,n_words:long,share:double>>")


def license_words(text: str) -> list[str]:
    words = split_words(pa.array([text.encode()]), WORD_BYTES, LOWER)
    return [word.decode() for word in words.gather().to_pylist()]


def word_frequencies(documents: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often all documents hold each word of a vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = pa.array([word.encode() for word in vocabulary], pa.binary()), np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for texts in portions(batch["text"]):
                codes = pc.index_in(split_words(texts, WORD_BYTES, LOWER).gather(), known).drop_null()
                total += np.bincount(codes.to_numpy(), minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"word": vocabulary, "n": total})

    counted = documents.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n long")
    return {row["word"]: row["n"] for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def matching_blocks(codes: np.ndarray, first: np.ndarray, notice: np.ndarray, step: int,
                    least_share: float) -> tuple[np.ndarray, ...]:
    """Blocks that hold at least ``least_share`` of a notice's words: text, first word in it, size and share.

    ``codes`` are places in the order of frequency, or -1 for words of no notice, and
    ``notice`` has those of its distinct words, sorted.  Text i has the codes from
    ``first[i]`` to ``first[i + 1]``.  Blocks have ``2 * step`` words and start every ``step`` words.
    """
    wanted = max(1, math.ceil(least_share * len(notice) - 1e-9))
    # Prefix filter: a block without these words lacks too many.
    at = np.flatnonzero(np.isin(codes, notice[:len(notice) - wanted + 1]))
    text = np.searchsorted(first, at, side="right") - 1
    start = first[text] + (at - first[text]) // step * step
    start = np.concatenate([start, (start - step)[start - step >= first[text]]])
    start = np.unique(start)
    text = np.searchsorted(first, start, side="right") - 1
    size = np.minimum(first[text + 1], start + 2 * step) - start
    # The distinct known words of each block, in order.
    block = np.repeat(np.arange(len(start)), size)
    own = codes[np.arange(len(block)) + np.repeat(start - np.append(0, np.cumsum(size)[:-1]), size)]
    width = int(codes.max(initial=0)) + 1
    block, own = np.divmod(np.unique(block[own >= 0] * width + own[own >= 0]), width)
    held = np.bincount(block, minlength=len(start))
    common = np.flatnonzero(np.isin(own, notice))
    shared = np.bincount(block[common], minlength=len(start))
    # Positional filter, from the first common word on; the length filter is its special case.
    leading = common[np.append(True, block[common][1:] != block[common][:-1])] if len(common) else common
    behind_in_block = np.cumsum(held)[block[leading]] - leading
    behind_in_notice = len(notice) - np.searchsorted(notice, own[leading])
    possible = block[leading][np.minimum(behind_in_block, behind_in_notice) >= wanted]
    found = possible[shared[possible] >= wanted]
    return text[found], start[found] - first[text[found]], size[found], shared[found] / len(notice)


def find_licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  least_share: float = 0.8) -> DataFrame:
    """``(doc_id, n_words, phrases, notices)`` for every row.

    ``phrases`` and ``notices`` map texts to labels and must be few, as they travel with
    every task.  The column ``phrases`` has label and first word of every place where a phrase
    stands, ``notices`` has label, first word, size and share of every block that holds at
    least ``least_share`` of a notice's distinct words; both are in the order of the text.
    A notice can match two overlapping blocks.

    A NULL text counts as an empty one.  Repeated rows and rows without a doc_id are
    searched like others; further columns are ignored.
    """
    wanted = [(license_words(phrase), label) for phrase, label in phrases.items()]
    templates = [(license_words(notice), label) for notice, label in notices.items()]
    if not all(words for words, _ in wanted + templates):
        raise ValueError("a phrase or notice has no words")
    vocabulary = sorted({word for words, _ in wanted + templates for word in words})
    frequency = word_frequencies(documents, vocabulary)
    vocabulary.sort(key=lambda word: (frequency.get(word, 0), word))
    place = {word: i for i, word in enumerate(vocabulary)}

    def lists(text: np.ndarray, order: np.ndarray, texts: int, columns: dict) -> pa.Array:
        """One list of structs for each text, from parallel arrays."""
        order = np.lexsort([order, text])
        ends = np.searchsorted(text[order], np.arange(texts + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(c).take(pa.array(order)) for c in columns.values()], names=list(columns))
        return pa.ListArray.from_arrays(pa.array(ends), values)

    def search(texts: pa.Array) -> pa.Array:
        words = split_words(texts, WORD_BYTES, LOWER)
        known = pa.array([word.encode() for word in vocabulary], pa.binary())
        codes, first = pc.fill_null(pc.index_in(words.gather(), known), -1).to_numpy(), words.first
        places, labels = [np.zeros(0, dtype=np.int64)], []
        for phrase, label in wanted:
            at = np.flatnonzero(codes == place[phrase[0]])
            at = at[at + len(phrase) <= first[np.searchsorted(first, at, side="right")]]
            for i, word in enumerate(phrase):
                at = at[codes[at + i] == place[word]]
            places.append(at)
            labels += [label] * len(at)
        at = np.concatenate(places)
        text = np.searchsorted(first, at, side="right") - 1
        found = lists(text, at, len(texts), {"label": pa.array(labels, pa.string()), "first_word": at - first[text]})
        blocks, labels = [(np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0),)], []
        for notice, label in templates:
            ranks = np.unique([place[word] for word in notice])
            blocks.append(matching_blocks(codes, first, ranks, len(notice), least_share))
            labels += [label] * len(blocks[-1][0])
        text, start, size, share = map(np.concatenate, zip(*blocks))
        near = lists(text, start, len(texts), {
            "label": pa.array(labels, pa.string()), "first_word": start, "n_words": size, "share": share})
        return pa.StructArray.from_arrays([pa.array(words.counts()), found, near], names=["n_words", "phrases", "notices"])

    @F.arrow_udf(FOUND)
    def searched(texts: pa.Array) -> pa.Array:
        parts = [search(part) for part in portions(texts)]
        return pa.concat_arrays(parts) if parts else search(texts)

    return documents.select("doc_id", searched(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")
