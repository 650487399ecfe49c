"""Remove passages that an earlier document already holds.

A window is a run of consecutive words.  A word goes if any window over it also
starts in a document with a smaller id, so the first holder of a passage keeps
it.  Windows are matched exactly, word by word:

1. A map task settles the windows that repeat among its own documents.  Only the
   first holder of each window has to ask the other tasks.
2. What is left is cut into super-k-mers: consecutive windows with the same
   minimiser (smallest hash of three consecutive words) travel as one string to
   the bucket of that minimiser.  Equal windows have equal minimisers, so they meet.
3. A bucket sorts its windows and finds the first holder of each.  Settled windows are
   dropped on the way, so memory holds distinct windows.
4. A phrase that very many documents hold amid different words can be the minimiser of
   more distinct windows than a task can hold.  Such a bucket deals out all its windows
   again, each by the hash of all its words, and they are settled in a second round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.words import indices, portions, split_words

# Bytes of text that a map task matches at once, and words that a bucket does.
MATCHED_BYTES = 4_500_000
WORDS_AT_ONCE = 1_500_000
# A bucket with more words in distinct windows deals them out again.
MOST_WORDS = 3_000_000
MINIMISER_WORDS = 3
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CODEC = pa.Codec("zstd", compression_level=3)
PACKED = "bucket long, docs array<long>, starts array<int>, lengths array<int>, words binary, size long"


class Runs(NamedTuple):
    """Runs of consecutive words, and where each comes from.

    ``text`` holds the words of all runs in a row, each followed by a space; word i ends at byte ``ends[i + 1]``.
    """

    text: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    starts: np.ndarray  # position of a run's first word in its document
    lengths: np.ndarray

    def words(self) -> pa.DictionaryArray:
        return pa.Array.from_buffers(pa.large_binary(), len(self.ends) - 1, [
            None, pa.py_buffer(self.ends), pa.py_buffer(self.text)]).dictionary_encode()

    def part(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Text of the ``counts`` words from each word ``at`` on, in a row."""
        begins, sizes = self.ends[at], self.ends[at + counts] - self.ends[at]
        return self.text[indices(begins, sizes)]


def _spaced(text: np.ndarray, docs: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Runs:
    return Runs(text, np.append(0, np.flatnonzero(text == 0x20) + 1), docs, starts, lengths)


def document_runs(docs: np.ndarray, texts: pa.Array) -> Runs:
    """Each text as a run of all its words."""
    words = split_words(texts)
    sizes = words.lengths + 1
    ends = np.append(0, np.cumsum(sizes))
    # The last word may end with the data; what follows a word becomes a space anyway.
    text = words.data.take(indices(words.begins, sizes), mode="clip") if len(sizes) else np.zeros(0, dtype=np.uint8)
    text[ends[1:] - 1] = 0x20
    return Runs(text, ends, docs, np.zeros(len(docs), dtype=np.int64), words.counts())


def rank_windows(codes: np.ndarray, window: int) -> np.ndarray:
    """A number for every window of codes, equal for equal windows only.

    Sorting pairs of neighbours ranks windows of two codes, sorting pairs of those
    ranks windows of four, and so on.
    """
    ranks, width = codes.astype(np.int64), 1
    while width < window:
        step = min(width, window - width)
        ranks = np.unique(ranks[:-step] * (ranks.max() + 1) + ranks[step:], return_inverse=True)[1]
        width += step
    return ranks


def sort_windows(codes: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows that start at the codes ``at``, in an order that puts equal ones together, and where each kind starts.

    They are sorted by a hash, and neighbours with equal hashes are compared code by code.
    """
    mixed, key = codes.astype(np.uint64) + np.uint64(1), np.zeros(len(codes) - window + 1, dtype=np.uint64)
    mixed *= MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    for i in range(window):
        key *= MULTIPLIER
        key += mixed[i:i + len(key)]
    key = key[at]
    order = np.argsort(key)
    key = key[order]
    equal = np.flatnonzero(key[1:] == key[:-1])
    left, right = at[order[equal]], at[order[equal + 1]]
    if any((codes[left + i] != codes[right + i]).any() for i in range(window)):
        key = rank_windows(codes, window)[at]  # different windows with one hash
        order = np.argsort(key)
        key = key[order]
    return order, np.flatnonzero(np.append(True, key[1:] != key[:-1]))


def first_holders(runs: Runs, codes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Split the windows of the runs by whether a smaller document holds them too.

    Gives the window starts (numbers of words), the document and the position in it of
    each, and whether it is held by no smaller document here.
    """
    counts = np.maximum(runs.lengths - window + 1, 0)
    run = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    at, docs = (np.cumsum(runs.lengths) - runs.lengths)[run] + within, runs.docs[run]
    first = np.zeros(len(at), dtype=bool)
    if len(at):
        order, kinds = sort_windows(codes, at, window)
        own = docs[order]
        first[order] = own == np.repeat(np.minimum.reduceat(own, kinds), np.diff(np.append(kinds, len(at))))
    return at, docs, runs.starts[run] + within, first


def _stretches(*follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches in which every neighbour follows the one before."""
    cuts = np.flatnonzero(~np.logical_and.reduce(follows)) + 1
    return np.append(0, cuts), np.append(cuts, len(follows[0]) + 1)


def _repeated(docs: np.ndarray, positions: np.ndarray, window: int, buckets: int) -> pa.RecordBatch:
    """Words covered by repeated windows, as one row for each stretch of windows."""
    if not len(docs):
        return _batch({"docs": [], "starts": [], "lengths": []})
    order = np.lexsort([positions, docs])
    docs, positions = docs[order], positions[order]
    first, end = _stretches(docs[1:] == docs[:-1], np.diff(positions) <= 1)
    lengths = positions[end - 1] - positions[first] + window
    one = np.arange(len(first) + 1, dtype=np.int32)
    lists = [pa.ListArray.from_arrays(one, pa.array(x)) for x in (
        docs[first], positions[first].astype(np.int32), lengths.astype(np.int32))]
    return _batch({"docs": lists[0], "starts": lists[1], "lengths": lists[2]}, bucket=docs[first] % buckets)


def _batch(columns: dict, bucket=None) -> pa.RecordBatch:
    n = len(columns["docs"])
    columns = {"bucket": pa.array(bucket if bucket is not None else [None] * n, pa.int64()),
               "words": pa.nulls(n, pa.binary()), "size": pa.nulls(n, pa.int64())} | columns
    types = {"bucket": pa.int64(), "docs": pa.list_(pa.int64()), "starts": pa.list_(pa.int32()),
             "lengths": pa.list_(pa.int32()), "words": pa.binary(), "size": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c := columns[k], pa.Array) else pa.array(c, t) for k, t in types.items()], names=list(types))


def _settle(runs: Runs, window: int, buckets: int) -> tuple[pa.RecordBatch, pa.DictionaryArray, tuple[np.ndarray, ...]]:
    """What is repeated among these runs; the coded words; start, document and position of the windows left."""
    coded = runs.words()
    at, docs, positions, first = first_holders(runs, coded.indices.to_numpy(), window)
    return (_repeated(docs[~first], positions[~first], window, buckets), coded, (at[first], docs[first], positions[first]))


def _pack(runs: Runs, coded: pa.DictionaryArray, left: tuple[np.ndarray, ...], window: int, buckets: int,
          part: int) -> Iterator[pa.RecordBatch]:
    """Send windows to the buckets of their minimisers, the smallest hashes of ``part`` consecutive words."""
    at, docs, positions = left
    if not len(at):
        return
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in coded.dictionary.to_pylist()],
                      dtype=np.uint64)[coded.indices.to_numpy()]
    mixed = hashes[:len(hashes) - part + 1].copy()
    for i in range(1, part):
        mixed *= MULTIPLIER
        mixed += hashes[i:len(hashes) - part + 1 + i]
    mixed ^= mixed >> np.uint64(29)
    lowest = mixed[at]
    for i in range(1, window - part + 1):
        np.minimum(lowest, mixed[at + i], out=lowest)
    begin, end = _stretches(np.diff(at) == 1, lowest[1:] == lowest[:-1])
    bucket = (lowest[begin] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    begin, end, bucket = begin[order], end[order], bucket[order]
    lengths = end - begin + window - 1
    for low, high in zip(*_stretches(bucket[1:] == bucket[:-1])):
        text = runs.part(at[begin[low:high]], lengths[low:high])
        yield _batch({"docs": [docs[begin[low:high]]], "starts": [positions[begin[low:high]].astype(np.int32)],
                      "lengths": [lengths[low:high].astype(np.int32)],
                      "words": [CODEC.compress(text, asbytes=True)], "size": [len(text)]}, bucket=bucket[low:low + 1])


def repeated_spans(documents: DataFrame, window: int = 13, bucket_bytes: int = 8_000_000) -> DataFrame:
    """``(doc_id, start, length)``: stretches of words that a smaller document holds too.

    Stretches of a document can overlap.  ``bucket_bytes`` is the mean size of a
    bucket's packed text; the number of buckets follows from the size of the table.
    """
    texts = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 3 * size // bucket_bytes

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for some in portions(batch["text"], MATCHED_BYTES):
                runs = document_runs(batch["doc_id"][done:done + len(some)].to_numpy(), some)
                done += len(some)
                if len(runs.ends) > window:
                    repeated, coded, left = _settle(runs, window, buckets)
                    yield repeated
                    yield from _pack(runs, coded, left, window, buckets, min(MINIMISER_WORDS, window))

    def match(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
        held: list[Runs] = []
        dealt = False  # once some windows of a bucket are dealt out, the rest has to follow them

        def settle(final: bool = False) -> Iterator[pa.RecordBatch]:
            nonlocal dealt
            text, docs, starts, lengths = (np.concatenate([r[i] for r in held]) for i in (0, 2, 3, 4))
            held.clear()
            runs = _spaced(text, docs, starts, lengths)
            repeated, coded, left = _settle(runs, window, buckets)
            yield repeated
            at, docs, positions = left
            if len(at):
                begin, end = _stretches(np.diff(at) == 1)
                lengths = end - begin + window - 1
                if not last and (lengths.sum() > MOST_WORDS or dealt and final):
                    dealt = True
                    yield from _pack(runs, coded, left, window, buckets, window)
                else:
                    held.append(Runs(runs.part(at[begin], lengths), lengths[:0], docs[begin], positions[begin], lengths))

        size, limit = 0, WORDS_AT_ONCE
        for batch in batches:
            yield batch.filter(pc.is_null(batch["words"]))
            batch = batch.filter(pc.is_valid(batch["words"]))
            for row in range(len(batch)):
                docs, starts, lengths = (batch[c][row].values.to_numpy().astype(np.int64) for c in ("docs", "starts", "lengths"))
                text = pa.decompress(batch["words"][row].as_py(), batch["size"][row].as_py(), codec="zstd")
                held.append(Runs(np.frombuffer(text, dtype=np.uint8), lengths[:0], docs, starts, lengths))
                size += int(lengths.sum())
                if size >= limit:
                    yield from settle()
                    size = sum(int(r.lengths.sum()) for r in held)
                    limit = WORDS_AT_ONCE + 2 * size
        if held:
            yield from settle(final=True)

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return match(batches, last=False)

    def second_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return match(batches, last=True)

    packed = texts.mapInArrow(pack, PACKED)
    found = packed.groupBy("bucket").applyInArrow(first_round, PACKED).groupBy("bucket").applyInArrow(second_round, PACKED)
    return found.select(F.element_at("docs", 1).alias("doc_id"), F.element_at("starts", 1).alias("start"),
                        F.element_at("lengths", 1).alias("length"))


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """The documents with ``cut``: a struct of n_words, n_removed and the kept text.

    ``cut.text`` is the text without the removed words and the white space after each.
    Words are separated by ASCII white space.  A NULL text has no words.  A document without a doc_id is
    left whole and takes part in no comparison.  Rows that share a doc_id must be
    copies of each other; windows repeated only within one document stay.  An
    existing column ``cut`` is replaced.
    """
    spans = repeated_spans(documents, window).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length")).alias("cut"))

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words, spans = split_words(texts), spans.fill_null([])
        text = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
        start, length = (spans.flatten().field(c).to_numpy() for c in ("start", "length"))
        depth = np.zeros(len(words.begins) + 1, dtype=np.int64)
        np.add.at(depth, words.first[text] + start, 1)
        np.add.at(depth, words.first[text] + start + length, -1)
        dropped = np.cumsum(depth[:-1]) > 0
        removed = np.diff(np.append(0, np.cumsum(dropped))[words.first])
        return pa.StructArray.from_arrays([pa.array(words.counts()), pa.array(removed), words.without(dropped)],
                                          names=["n_words", "n_removed", "text"])

    @F.arrow_udf("n_words long, n_removed long, text string")
    def apply(texts: pa.Array, spans: pa.Array) -> pa.Array:
        parts, done = [], 0
        for some in portions(texts):
            parts.append(cut(some, spans[done:done + len(some)]))
            done += len(some)
        return pa.concat_arrays(parts) if parts else cut(texts, spans)

    return documents.drop("cut").join(spans, "doc_id", "left").withColumn(
        "cut", apply(F.col("text").cast("binary"), F.col("cut")))
