"""Words of many texts at once, in arrays instead of one object for each word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a worker splits at once; a longer text is split alone.
PORTION_BYTES = 2_000_000


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """For each of the 256 bytes, whether it lies in one of the ranges, ends included."""
    chosen = np.zeros(256, dtype=bool)
    for low, high in ranges:
        chosen[low:high + 1] = True
    return chosen


# All bytes but ASCII white space.
VISIBLE = ~byte_set((0x20, 0x20), (0x09, 0x0D))


def indices(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its length says, in a row."""
    before = np.cumsum(lengths) - lengths
    kind = np.int32 if len(begins) and max((begins + lengths).max(), lengths.sum()) < 1 << 31 else np.int64
    found = np.repeat((begins - before).astype(kind), lengths)
    found += np.arange(len(found), dtype=kind)
    return found


class Words(NamedTuple):
    """The words of several texts.

    ``data`` holds all texts, one after the other; text i starts at byte ``texts[i]`` and
    its words have the numbers ``first[i]`` to ``first[i + 1] - 1``.  Word j takes
    ``lengths[j]`` bytes from ``begins[j]``.
    """

    data: np.ndarray
    texts: np.ndarray
    first: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray

    def gather(self, chosen: np.ndarray | slice = slice(None)) -> pa.Array:
        """The chosen words as a binary array; words are given by number, also repeatedly."""
        begins, lengths = self.begins[chosen], self.lengths[chosen]
        return _binary(self.data[indices(begins, lengths)], np.append(0, np.cumsum(lengths)))

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def codes(self) -> np.ndarray:
        """A number for each word, equal for equal words only."""
        return self.gather().dictionary_encode().indices.to_numpy()

    def without(self, dropped: np.ndarray) -> pa.Array:
        """The texts without the words marked in ``dropped`` and the white space after each."""
        # A text is cut into what lies before its first word and a part for each word.
        cuts = np.sort(np.concatenate([self.texts, self.begins]), kind="stable")
        is_word = np.ones(len(cuts), dtype=bool)
        is_word[self.first + np.arange(len(self.first))] = False
        keep = np.ones(len(cuts) - 1, dtype=bool)
        keep[is_word[:-1]] = ~dropped
        sizes = np.diff(cuts)
        ends = np.append(0, np.cumsum(sizes * keep))[np.flatnonzero(~is_word)]
        return _binary(self.data[np.repeat(keep, sizes)], ends).cast(pa.string())


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    if ends[-1] < 1 << 31:
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def portions(texts: pa.Array, size: int | None = None) -> Iterator[pa.Array]:
    """Neighbouring texts of about ``size`` bytes together, in order."""
    size = size or PORTION_BYTES
    portion = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield texts[start:end]
    # Arrow would keep what work on the portions took, in every worker.
    pa.default_memory_pool().release_unused()


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts, with the end of the last."""
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def join_parts(texts: pa.Array, starts: Callable[[np.ndarray], np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """Texts cut into parts, and the number of each text's first part, with that of all parts at the end.

    ``starts`` says for all bytes but the first whether a part starts there, besides those where a text does.
    """
    data, ends = _bytes(texts)
    cut = np.zeros(len(data), dtype=bool)
    cut[ends[:-1][np.diff(ends) > 0]] = True
    if len(data) > 1:
        cut[1:] |= starts(data)
    cuts = np.flatnonzero(cut)
    return _binary(data, np.append(cuts, len(data)) if len(cuts) else np.zeros(1, dtype=np.int64)), np.searchsorted(cuts, ends)


def split_words(texts: pa.Array, word_bytes: np.ndarray = VISIBLE, change: np.ndarray | None = None) -> Words:
    """Split binary texts into runs of the given bytes; a NULL counts as an empty text.

    ``change`` gives each byte another value first, such as its lower-case letter.
    """
    data, ends = _bytes(texts)
    inside = word_bytes[data]
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    # A word also starts and ends with its text.
    own = ends[:-1][ends[:-1] < ends[1:]]
    starts[own] = inside[own]
    own = ends[1:][ends[:-1] < ends[1:]] - 1
    stops[own] = inside[own]
    begins = np.flatnonzero(starts)
    return Words(data if change is None else change[data], ends, np.searchsorted(begins, ends), begins,
                 np.flatnonzero(stops) + 1 - begins)
