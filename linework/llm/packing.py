"""Pack documents into training sequences of several permitted lengths.

Best fit with bins of variable capacity: pieces of text enter, longest first, the
open sequence with the least free space that holds them.  If there is none, a
sequence is opened at the length that costs least for each token it can expect to
hold.  At the end every sequence shrinks to the smallest permitted length that
holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.bins import OpenBins
from linework.llm.tokens import count_tokens, cut_text

# Tokens packed at once; this bounds the memory of a task.
LOT_TOKENS = 2_000_000
PACKED = ("sequence long, sequence_length int, position int, doc_id long, first_token long, n_tokens int, text string")


def sequence_cost(length: int) -> float:
    """Cost of training on a sequence: a fixed part, one for each token, and attention between tokens."""
    return 128 + length + length ** 2 / 65536


def pack(sizes: Sequence[int], lengths: Sequence[int]) -> tuple[list[int], list[int]]:
    """The bin of each size, and the length of each bin.  No size may exceed the longest length."""
    lengths = sorted(lengths)
    left, smallest = sum(sizes), min(sizes, default=0)
    free, bins, used = OpenBins(lengths[-1]), [0] * len(sizes), []

    def cost_per_token(length: int, size: int) -> float:
        held = min(length, left) if length - size >= smallest else size
        return sequence_cost(length) / held

    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        chosen = free.take_tightest(size)
        if chosen is None:
            length = min((x for x in lengths if x >= size), key=lambda x: cost_per_token(x, size))
            chosen = len(used), length
            used.append(0)
        bins[i], space = chosen
        used[bins[i]] += size
        left -= size
        free.add(bins[i], space - size)
    return bins, [next(x for x in lengths if x >= total) for total in used]


def pack_documents(documents: DataFrame, tokenizer_path: str,
                   lengths: Sequence[int] = (1024, 2048, 4096, 8192)) -> DataFrame:
    """Every document in a sequence, one row for each document or piece of one.

    Lengths are in tokens of the tokenizer, a file as for ``tokens.token_count``.  A
    document longer than the longest length is cut into pieces that fit; joined, they
    are its text with all white space.  ``position`` orders the rows of a sequence and
    ``first_token`` is the piece's place in its document.  Texts that are NULL or
    blank fill no sequence and give no row.  Rows without a doc_id and
    repeated rows are packed like others; further columns are ignored.
    """
    longest = max(lengths)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[tuple] = []
        opened, waiting = TaskContext.get().partitionId() << 33, 0

        def packed() -> pa.RecordBatch:
            nonlocal opened
            bins, sizes = pack([p[2] for p in pieces], lengths)
            order, rows, last, position = sorted(range(len(pieces)), key=bins.__getitem__), [], -1, 0
            for i in order:
                position = position + 1 if bins[i] == last else 0
                last = bins[i]
                rows.append((opened + last, sizes[last], position, *pieces[i]))
            opened += len(sizes)
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.string()]
            names = [column.split()[0] for column in PACKED.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            # Counted here and not in a column, which would take a second worker with its own tokenizer.
            counts = count_tokens(batch["text"].cast(pa.binary()), tokenizer_path).tolist()
            for doc, text, size in zip(batch["doc_id"].to_pylist(), batch["text"], counts):
                text, start = text.as_py(), 0
                if text.isspace() or not text:
                    continue
                for piece, n in [(text, size)] if size <= longest else cut_text(text, tokenizer_path, longest):
                    pieces.append((doc, start, n, piece))
                    start += n
                waiting += start
                if waiting >= LOT_TOKENS:
                    yield packed()
                    pieces, waiting = [], 0
        if pieces:
            yield packed()

    return documents.where(F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(fill, PACKED)
