"""Count the tokens of documents for a given tokenizer.

A tokenizer first splits a text into pre-tokens and then each of them into pieces.
Most pre-tokens occur again and again, so the pieces are counted once for each distinct
one and the counts are joined to the frequencies in each document.  The join happens
where the documents are read: shuffling every document's pre-tokens would move more
bytes than the table has.  No token ids are built for a text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linework.llm.words import VISIBLE, byte_set, join_parts, portions

# Kinds of ASCII characters; others and white space have kind 0.
LETTER, DIGIT, MARK = 1, 2, 3
KINDS = np.select([byte_set((0x41, 0x5A), (0x61, 0x7A)), byte_set((0x30, 0x39)), byte_set((0x21, 0x7E))],
                  [LETTER, DIGIT, MARK]).astype(np.uint8)
# First bytes of characters that are no white space; the other characters beyond ASCII may be.
VISIBLE_START = byte_set((0x21, 0x7E), (0xC3, 0xF4)) & ~byte_set((0xE1, 0xE3))
# A worker keeps the counts of so many parts of a text, if they are short.
KEPT_PARTS, KEPT_BYTES = 400_000, 40
# Bytes of texts whose tokens are counted at once; this bounds the memory that their parts take.
COUNTED_BYTES = 1_000_000


class PartCounter:
    """Counts tokens of parts of texts that the tokenizer never joins."""

    def __init__(self, path: str):
        # Every core has a task of its own, and each further thread would keep memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The parts of all texts in a row, and the number of each text's first part."""
        return join_parts(texts, self._starts)

    def _starts(self, data: np.ndarray) -> np.ndarray:
        """For all bytes but the first, whether no pre-token reaches over their start.

        A pre-token has one kind of visible characters and at most one space before them;
        only an apostrophe can go together with letters after it.
        """
        kind = KINDS[data]
        accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # À to ÿ without × and ÷
        kind[:-1][accented] = kind[1:][accented] = LETTER
        before, here = kind[:-1], kind[1:]
        starts = (before > 0) & (before != here) & ((here > 0) | ~VISIBLE[data[1:]])
        starts &= (data[:-1] != 0x27) | (here != LETTER)
        starts[:-1] |= (data[1:-1] == 0x20) & VISIBLE_START[data[2:]]
        text = data.tobytes()
        for token in self.added:
            at = text.find(token)
            while at >= 0:
                # The token is on its own, and white space before it stays together.
                starts[at:at + len(token) - 1] = False
                starts[max(0, at - 1):at] = starts[at + len(token) - 1:at + len(token)] = True
                blank = at - 1
                while blank > 0 and not VISIBLE[data[blank]] and not VISIBLE[data[blank - 1]]:
                    starts[blank - 1] = False
                    blank -= 1
                at = text.find(token, at + len(token))
        return starts

    def count(self, parts: pa.Array) -> np.ndarray:
        """The number of tokens of each part."""
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        counts = list(map(self.known.get, distinct))
        new = [i for i, n in enumerate(counts) if n is None]
        for start in range(0, len(new), 5000):
            some = [distinct[i] for i in new[start:start + 5000]]
            found = list(map(len, self.tokenizer.encode_batch_fast([part.decode() for part in some], add_special_tokens=False)))
            for i, n in zip(new[start:], found):
                counts[i] = n
            # Frequent parts come early, so those that come once this is full are mostly rare.
            if len(self.known) + len(some) <= KEPT_PARTS:
                self.known.update((part, n) for part, n in zip(some, found) if len(part) <= KEPT_BYTES)
        return np.array(counts, dtype=np.int64)[coded.indices.to_numpy()]


@lru_cache(maxsize=2)
def part_counter(path: str) -> PartCounter:
    """The counter of a tokenizer, which a worker keeps from one task to the next."""
    return PartCounter(path)


def count_tokens(texts: pa.Array, tokenizer_path: str) -> np.ndarray:
    """The number of tokens of each binary text; 0 for NULL (see :func:`token_count`)."""
    counter, totals = part_counter(tokenizer_path), [np.zeros(0, dtype=np.int64)]
    for some in portions(texts, COUNTED_BYTES):
        parts, first = counter.split(some)
        totals.append(np.diff(np.append(0, np.cumsum(counter.count(parts)))[first]))
    return np.concatenate(totals)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text; 0 for NULL.

    ``tokenizer_path`` names a ``.json`` file of the ``tokenizers`` library that every
    executor can read, of a byte-level tokenizer without a normalizer.  No tokens are added at the
    ends; added tokens written out in a text count as one token each.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts, tokenizer_path))

    return count(text.cast("binary"))


def cut_text(text: str, tokenizer_path: str, longest: int) -> list[tuple[str, int]]:
    """Pieces of at most ``longest`` tokens that make up the text, and the tokens of each.

    Cuts are made before words; only a longer run without white space is cut inside.
    """
    counter = part_counter(tokenizer_path)

    def sized(parts: pa.Array) -> zip:
        return zip([part.decode() for part in parts.to_pylist()], counter.count(parts).tolist())

    waiting = [(part, size, False) for part, size in sized(counter.split(pa.array([text.encode()]))[0])]
    waiting.reverse()
    pieces, own, held = [], [], 0
    while waiting:
        part, size, apart = waiting.pop()
        if size > longest and len(part) > 1:
            # Cut at the last blank before nearly as many characters as fit.
            width, at, cuts = max(1, int(0.95 * len(part) * longest / size)), 0, [0]
            while at + width < len(part):
                blank = max(part.rfind(blank, at + 1, at + width + 1) for blank in " \n\t\r")
                at = blank if blank > 0 else at + width
                cuts.append(at)
            cut = pa.array([part[i:j].encode() for i, j in zip(cuts, [*cuts[1:], len(part)])])
            waiting += [(x, n, apart or i > 0) for i, (x, n) in reversed(list(enumerate(sized(cut))))]
            continue
        if own and (apart or held + size > longest):
            pieces.append(("".join(own), held))
            own, held = [], 0
        own.append(part)
        held += size
    return [*pieces, ("".join(own), held)]


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row.

    A NULL text counts as an empty one and has no tokens.  Repeated rows and rows
    without a doc_id are counted like others; further columns are ignored.
    """
    return documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
