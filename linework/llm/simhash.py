"""Near-duplicate documents by SimHash, found with a self-join of binary tries.

A document's fingerprint sums up its word shingles in 64 bits; documents whose
fingerprints differ in few bits are near copies.  Fingerprints within distance
d agree on at least one of d+1 blocks of bits, so every fingerprint goes to one
bucket per block, and each bucket is a subtree of a trie over that block
followed by the other bits.  Inside a bucket the trie is joined with itself:
pairs of nodes are followed downwards together, each pair carrying the number
of bits in which its two paths differ, and a pair is dropped once that number
exceeds d.

Equal fingerprints are merged before the join, so copies add no work to it, and
a bucket reports a spanning forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.groups import merge_labels
from linework.operators.components import component_parents

BITS = 64
# Node pairs followed at once; more are put aside until the first are done.
PAIRS_AT_ONCE = 1 << 17


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the text's shingles: a bit is set if over half the shingle hashes have it.

    Words are separated by ASCII white space and A-Z are folded to a-z.  A text
    shorter than a shingle counts as one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    starts = range(max(1, len(words) - shingle_words + 1))
    ones, step = np.zeros(BITS, dtype=np.int64), 1 << 16
    for first in range(0, len(starts), step):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), 42)
                           for i in starts[first:first + step]], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every document; the fingerprint is the hash as a signed long."""
    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return documents.select("doc_id", hashed(F.col("text").cast("binary")).alias("fingerprint"))


def trie_links(values: np.ndarray, prefix_bits: int, distance: int) -> np.ndarray:
    """Group labels of sorted distinct 64-bit values, linking those within ``distance`` bits.

    Only values that share their first ``prefix_bits`` bits are compared.  A node
    of the trie is a range of the sorted values, so its children are found by
    binary search.
    """
    labels = np.arange(len(values))
    roots = np.unique(values >> np.uint64(BITS - prefix_bits), return_index=True)[1]
    ends = np.append(roots[1:], len(values))
    # Columns: first node's start and end, second node's start and end, differing bits so far.
    waiting = [(prefix_bits, np.column_stack([roots, ends, roots, ends, np.zeros_like(roots)]))]
    while waiting:
        depth, pairs = waiting.pop()
        changes = np.append(0, np.cumsum(labels[1:] != labels[:-1]))
        a, a_end, b, b_end, _ = pairs.T
        settled = ((changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1])
                   & (labels[a] == labels[b]))
        pairs = pairs[~settled]
        if len(pairs) > PAIRS_AT_ONCE:
            # Nodes paired with themselves come last and so are followed first: once their
            # values are linked, most pairs of different nodes need no further steps.
            pairs = pairs[np.argsort(pairs[:, 0] == pairs[:, 2], kind="stable")]
            waiting += [(depth, pairs[i:i + PAIRS_AT_ONCE]) for i in range(0, len(pairs), PAIRS_AT_ONCE)]
            continue
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        left, right = pairs[single, 0], pairs[single, 2]
        near = np.bitwise_count(values[left] ^ values[right]) <= distance
        labels = merge_labels(labels, left[near], right[near])
        pairs = pairs[~single]
        if len(pairs):
            waiting.append((depth + 1, _children(values, pairs, depth, distance)))
    return labels


def _children(values: np.ndarray, pairs: np.ndarray, depth: int, distance: int) -> np.ndarray:
    """Pairs of child nodes, one bit further down, that are still within the distance."""
    a, a_end, b, b_end, bits = pairs.T
    below = np.uint64(BITS - 1 - depth)

    def middle(start: np.ndarray) -> np.ndarray:
        with_one = ((values[start] >> below) | np.uint64(1)) << below
        return np.searchsorted(values, with_one)

    a_mid, b_mid, itself = middle(a), middle(b), a == b
    children = np.concatenate([
        np.column_stack([a, a_mid, b, b_mid, bits]),
        np.column_stack([a_mid, a_end, b_mid, b_end, bits]),
        np.column_stack([a, a_mid, b_mid, b_end, bits + 1]),
        np.column_stack([a_mid, a_end, b, b_mid, bits + 1])[~itself],
    ])
    return children[(children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3])
                    & (children[:, 4] <= distance)]


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """``(src, dst)`` edges that connect all documents within ``distance`` bits.

    ``distinct`` holds one row ``(doc_id, fingerprint)`` for each fingerprint.
    """
    blocks = distance + 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    rotated = F.array(*[F.struct(F.lit(i).alias("block"), _rotate_left(F.col("fingerprint"), cuts[i]).alias("bits"))
                        for i in range(blocks)])
    width = min(b - a for a, b in zip(cuts, cuts[1:]))

    def join_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None:
            return
        ids, block, bits = (table[c].to_numpy() for c in ("doc_id", "block", "bits"))
        for i in range(blocks):
            chosen = np.flatnonzero(block == i)
            if len(chosen):
                values = bits[chosen].view(np.uint64)
                order = np.argsort(values)
                labels, own = trie_links(values[order], width, distance), ids[chosen][order]
                linked = labels != np.arange(len(labels))
                yield pa.RecordBatch.from_pydict({"src": own[labels[linked]], "dst": own[linked]})

    return (distinct.select("doc_id", F.explode(rotated).alias("r")).select("doc_id", "r.*")
            .repartition("block", F.shiftright("bits", BITS - width))
            .mapInArrow(join_tries, "src long, dst long"))


def _rotate_left(bits, count: int):
    return bits if count == 0 else F.shiftleft(bits, count).bitwiseOR(F.shiftrightunsigned(bits, BITS - count))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id reachable over links, the
    document itself included.  A NULL text counts as empty, and texts without
    words share fingerprint 0.  Rows without a doc_id keep a NULL component and
    link nothing.  Repeated rows each get their document's result, an empty table
    gives an empty result, and further columns are ignored.  ``fingerprint`` has
    16 hexadecimal digits.  Needs ``spark.checkpoint.dir``.
    """
    hashed = fingerprints(documents, shingle_words).checkpoint()
    distinct = (hashed.where(F.col("doc_id").isNotNull())
                .groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint())
    parents = component_parents(fingerprint_links(distinct, distance))
    classes = distinct.join(parents, distinct.doc_id == parents.vertex, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")).checkpoint()
    return hashed.join(classes, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The documents that are the smallest of their group; rows without a doc_id all stay."""
    found = near_duplicates(documents, shingle_words, distance)
    dropped = found.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti")
