"""Find stretches of text that repeat with a period, and cut all but their first copy.

A stretch that holds its period several times also holds a dyadic block, a block of 2^k
words that starts at a multiple of 2^k, with 2^k at least the period.  That block occurs
again one period before or after.  So for every dyadic block the occurrences in the two
neighbouring windows are looked up: they form an arithmetic progression whose difference
is a candidate period.

The look-up runs on a suffix array of the words.  The suffixes that start with a block
are neighbours in it, and a wavelet tree over it finds the next occurrence after any
position.  Candidates are then extended in both directions as far as the period holds.
Many texts are searched at once, each step as an array operation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.words import portions, split_words

# Words for which a worker sorts suffixes at once, in bytes of text; a longer text is searched alone.
SEARCHED_BYTES = 1_000_000
REPEATS = "runs array<struct<start:long,length:long,period:long>>, text string"


class SuffixArray:
    """Sorted suffixes of several sequences, none of which reaches into the next one.

    ``names[k]`` numbers the blocks of 2^k codes at every position: equal blocks of one
    sequence have equal names, and a name is the place of the block's first suffix.  Blocks
    that would reach over the end of their sequence equal no other.
    """

    def __init__(self, codes: np.ndarray, first: np.ndarray):
        n, lengths = len(codes), np.diff(first)
        ends = np.repeat(first[1:], lengths)
        key = np.repeat(np.arange(len(lengths)), lengths) * (int(codes.max()) + 1) + codes
        self.order = np.argsort(key)
        slots, members, key = np.arange(n), self.order, key[self.order]
        name, self.names, width = np.zeros(n, dtype=np.int64), [], 1
        while True:
            # Neighbours with equal keys share a name; the others are in their final place.
            new = np.append(True, key[1:] != key[:-1])
            name[members] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            self.names.append(name.astype(np.int32))
            open_ = ~(new & np.append(new[1:], True))
            if not open_.any():
                return
            slots, members = slots[open_], members[open_]
            after = members + width
            key = name[members] * (n + 1) + np.where(after < ends[members], name[np.minimum(after, n - 1)] + 1, 0)
            order = np.argsort(key)
            members, key = members[order], key[order]
            self.order[slots] = members
            width *= 2

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes from positions a on equal those from b on; all a < b."""
        shared, last = np.zeros(len(a), dtype=np.int64), len(self.order) - 1
        for k in range(len(self.names) - 1, -1, -1):
            i, j = a + shared, b + shared
            same = (j <= last) & (self.names[k][np.minimum(i, last)] == self.names[k][np.minimum(j, last)])
            shared += same << k
        return shared

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes before positions a equal those before b; all a < b."""
        shared = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            i, j = a - shared - (1 << k), b - shared - (1 << k)
            same = (i >= 0) & (self.names[k][np.maximum(i, 0)] == self.names[k][np.maximum(j, 0)])
            shared += same << k
        return shared


class WaveletTree:
    """Answers which value of a range comes next after a bound, for many ranges at once.

    Every level sorts the values by one more bit, from the highest on, and keeps how many
    values before each place have that bit unset.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.levels = []
        for bit in range(max(1, self.size.bit_length()) - 1, -1, -1):
            low = (values >> bit & 1) == 0
            zeros = np.zeros(len(values) + 1, dtype=np.int32)
            np.cumsum(low, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[low], values[~low]])

    def successor(self, left: np.ndarray, right: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` in places left to right - 1; the number of values if there is none."""
        start, end, smaller = left, right, np.zeros(len(left), dtype=np.int64)
        for bit, zeros in self.levels:
            low_start, low_end, ones = zeros[start], zeros[end], (least >> bit & 1) == 1
            smaller = smaller + np.where(ones, low_end - low_start, 0)
            start = np.where(ones, zeros[-1] + start - low_start, low_start)
            end = np.where(ones, zeros[-1] + end - low_end, low_end)
        found = smaller < right - left
        start, end, rank, value = left, right, np.where(found, smaller, 0), np.zeros(len(left), dtype=np.int64)
        for bit, zeros in self.levels:
            low_start, low_end = zeros[start], zeros[end]
            ones = rank >= low_end - low_start
            rank = rank - np.where(ones, low_end - low_start, 0)
            value += ones.astype(np.int64) << bit
            start = np.where(ones, zeros[-1] + start - low_start, low_start)
            end = np.where(ones, zeros[-1] + end - low_end, low_end)
        return np.where(found, value, self.size)


def _candidates(suffixes: SuffixArray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances at which a dyadic block occurs again next to itself."""
    lengths = np.diff(first)
    within = np.arange(len(suffixes.order)) - np.repeat(first[:-1], lengths)
    tree, at, periods = None, [], []
    # The last level has no equal blocks.
    for k, name in list(enumerate(suffixes.names))[1:-1]:
        block = 1 << k
        places = np.flatnonzero(within % block == 0)
        left = name[places].astype(np.int64)
        sizes = np.bincount(name, minlength=1)[left]
        places, left, sizes = places[sizes > 1], left[sizes > 1], sizes[sizes > 1]
        if not len(places):
            continue
        tree = tree or WaveletTree(suffixes.order)
        right = left + sizes
        # The window before the block starts with its first occurrence there, or with the block itself.
        for start in (tree.successor(left, right, np.maximum(places - block, 0)), places):
            after = tree.successor(left, right, start + 1)
            near = (start <= places) & (after - start <= block) & (after < tree.size)
            at.append(start[near])
            periods.append((after - start)[near])
    if not at:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(at), np.concatenate(periods)


def find_runs(codes: np.ndarray, first: np.ndarray, least_length: int = 6, least_periods: int = 4) -> np.ndarray:
    """Runs of the sequences as rows of start, length and period, sorted; starts count over all codes.

    Sequence i has the codes from ``first[i]`` to ``first[i + 1]``.  A run is a stretch of
    at least ``least_length`` codes and ``least_periods`` (four or more) of its smallest
    period, which no neighbouring code extends.
    """
    if least_length < 6 or least_periods < 4:
        raise ValueError("runs need at least six codes and four periods to be found in all cases")
    if not len(codes):
        return np.zeros((0, 3), dtype=np.int64)
    suffixes = SuffixArray(codes, first)
    at, periods = _candidates(suffixes, first)
    starts = at - suffixes.common_before(at, at + periods)
    lengths = at + periods + suffixes.common_after(at, at + periods) - starts
    long = lengths >= np.maximum(least_length, least_periods * periods)
    return np.unique(np.column_stack([starts, lengths, periods])[long], axis=0).reshape(-1, 3)


def _repeats(texts: pa.Array, least_length: int, least_periods: int) -> pa.Array:
    words = split_words(texts)
    runs = find_runs(words.codes(), words.first, least_length, least_periods)
    starts, lengths, periods = runs.T
    # Depth of runs over each word, counted after the first period of each.
    depth = np.zeros(len(words.begins) + 1, dtype=np.int64)
    np.add.at(depth, starts + periods, 1)
    np.add.at(depth, starts + lengths, -1)
    text = np.searchsorted(words.first, starts, side="right") - 1
    ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    found = pa.StructArray.from_arrays(
        [pa.array(starts - words.first[text]), pa.array(lengths), pa.array(periods)], names=["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(ends), found), words.without(np.cumsum(depth[:-1]) > 0)], names=["runs", "text"])


def repeats(text: Column, least_length: int = 6, least_periods: int = 4) -> Column:
    """A struct of the periodic ``runs`` of a text and the ``text`` without their repetitions.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` has start, length
    and period of each, by start and then period; see :func:`find_runs`.  A word goes,
    with the white space after it, if it follows the first period of any run that holds it.
    """
    @F.arrow_udf(REPEATS)
    def found(texts: pa.Array) -> pa.Array:
        parts = [_repeats(part, least_length, least_periods) for part in portions(texts, SEARCHED_BYTES)]
        return pa.concat_arrays(parts) if parts else _repeats(texts, least_length, least_periods)

    return found(text.cast("binary"))


def find_repeats(documents: DataFrame, least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """``(doc_id, runs, text)`` for every row; see :func:`repeats`.

    A NULL text counts as an empty one and has no runs.  Repeated rows and rows without a
    doc_id are searched like others; further columns are ignored.  A worker needs about 200
    bytes for each word of its longest text.
    """
    return documents.select("doc_id", repeats(F.col("text"), least_length, least_periods).alias("found")).select(
        "doc_id", "found.*")
