"""Near-duplicate embeddings, found with a pivot-permutation index.

Pivots are reference vectors from the data.  Every vector is described by its nearest
pivots in order of nearness; similar vectors see the pivots in nearly the same order.
An inverted list holds the vectors that have a given pair of pivots among their nearest,
so vectors that meet in a list share at least two pivots.  The cosine of those that
meet is then computed exactly.

Equal vectors are merged first.  Lists that have their lower pivot in common form a shelf and
lie in one place, so that a vector travels once for all of them.  A long shelf is cut into
blocks, and each pair of blocks is compared in a place of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.groups import merge_labels
from linework.operators.components import component_parents

# Vectors of a shelf that are compared in one place.
BLOCK_ROWS = 16_000
# Candidates for pivots, and pairs of vectors, that are compared at once.
CANDIDATES_AT_ONCE, PAIRS_AT_ONCE = 1000, 1_000_000
# Cosines of vectors and pivots that a worker holds at once.
COSINES_AT_ONCE = 4_000_000


def choose_pivots(vectors: DataFrame, pivots: int) -> np.ndarray:
    """Up to ``pivots`` unit vectors (two at least) from a sample of eight times as many, no two of them alike.

    The sample is the rows with the smallest hashes of their id.
    """
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * pivots).select("embedding").toArrow()
    if not len(sample):
        return np.zeros((0, 1))
    units = unit_vectors(sample["embedding"].combine_chunks())
    chosen = units[:1]
    for start in range(1, len(units), CANDIDATES_AT_ONCE):
        block = units[start:start + CANDIDATES_AT_ONCE]
        block = block[(block @ chosen.T).max(axis=1) < 0.8]
        alike, own = block @ block.T >= 0.8, []
        for i in range(len(block)):
            if not alike[i, own].any():
                own.append(i)
        chosen = np.concatenate([chosen, block[own]])[:pivots]
        if len(chosen) == pivots:
            break
    return chosen if len(chosen) > 1 else np.concatenate([chosen, -chosen])  # lists need two pivots


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Lists of numbers as rows of length 1 in double precision; shorter lists are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), lengths.max(initial=1)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


def _largest(values: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest values of each row, largest first."""
    if count < values.shape[1]:
        columns = np.argpartition(-values, count - 1, axis=1)[:, :count]
        return np.take_along_axis(columns, np.argsort(-np.take_along_axis(values, columns, 1), axis=1), 1)
    return np.argsort(-values, axis=1)


def similar_vectors(distinct: DataFrame, least_cosine: float, pivots: int, nearest: int) -> DataFrame:
    """``(vec_id, links, root)``: for a vector, how many rows link to it and a vector of its group.

    ``distinct`` has ``vec_id``, ``embedding`` and ``copies``, the number of rows that
    a vector stands for.  A vector can have several result rows, whose links add up.
    """
    reference = choose_pivots(distinct, pivots)

    @F.arrow_udf("array<int>")
    def nearest_pivots(vectors: pa.Array) -> pa.Array:
        units, step = unit_vectors(vectors), max(1, COSINES_AT_ONCE // max(1, len(reference)))
        order = np.concatenate([_largest(_cosines(units[i:i + step], reference), nearest)
                                for i in range(0, max(1, len(units)), step)])
        return pa.FixedSizeListArray.from_arrays(pa.array(order.ravel().astype(np.int32)), order.shape[1]).cast(
            pa.list_(pa.int32()))

    described = distinct.withColumn("pivots", nearest_pivots("embedding")).checkpoint()
    # The highest pivot of a vector is the lower one of no list.
    shelves = F.explode(F.slice(F.array_sort("pivots"), 1, F.size("pivots") - 1)).alias("low")
    # There are at most as many long shelves as pivots.
    long_shelves = described.select(shelves).groupBy("low").agg(F.count(F.lit(1)).alias("rows")).where(
        F.col("rows") > BLOCK_ROWS).select("low", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    # A vector of a long shelf belongs to one block and goes wherever that is compared with another.
    blocks = F.coalesce("blocks", F.lit(1))
    entries = (described.select("*", shelves).join(F.broadcast(long_shelves), "low", "left")
               .select("*", F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("block"))
               .select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
               .select("vec_id", "embedding", "copies", "pivots", "block", "low",
                       F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if not own:
            return
        table = pa.Table.from_batches(own)
        ids, copies, blocks, low, first, second = (
            table[c].to_numpy() for c in ("vec_id", "copies", "block", "low", "first", "second"))
        vectors = unit_vectors(table["embedding"].combine_chunks())
        seen = table["pivots"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        names, person = np.unique(ids, return_inverse=True)
        links, labels = np.zeros(len(names), dtype=np.int64), np.arange(len(names))
        # A row stands in one list for each of its pivots above the shelf's.
        row, column = np.nonzero(seen > low[:, None])
        lists = np.column_stack([low[row], seen[row, column], first[row], second[row]])
        order = np.lexsort([blocks[row], *lists.T])
        row, lists = row[order], lists[order]
        cuts = np.flatnonzero((lists[1:] != lists[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(row)]):
            if end - start < 2:
                continue
            lower, higher, one, other = lists[start]
            middle = start if one == other else start + np.searchsorted(blocks[row[start:end]], other)
            left, right = (start, end) if one == other else (start, middle), (middle, end)
            step = max(1, PAIRS_AT_ONCE // max(1, right[1] - right[0]))
            for part in range(left[0], left[1], step):
                a, b = np.nonzero(_cosines(vectors[row[part:min(part + step, left[1])]], vectors[row[slice(*right)]]) >= least_cosine)
                a, b = a + part, b + right[0]
                a, b = row[a[a < b]], row[b[a < b]]
                # A pair that meets in several lists counts in the first of them.
                shared = np.where((seen[a][:, :, None] == seen[b][:, None, :]).any(axis=2), seen[a], np.iinfo(np.int32).max)
                shared = np.sort(shared, axis=1)
                here = (shared[:, 0] == lower) & (shared[:, 1] == higher)
                a, b = a[here], b[here]
                np.add.at(links, person[a], copies[b])
                np.add.at(links, person[b], copies[a])
                if len(a):
                    labels = merge_labels(labels, person[a], person[b])
        found = links > 0
        yield pa.RecordBatch.from_pydict({"vec_id": names[found], "links": links[found], "root": names[labels[found]]})

    return entries.repartition("low", "first", "second").mapInArrow(compare, "vec_id long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.95, least_pivots: int = 256,
                           most_pivots: int = 3000, nearest: int = 6) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row for each vector.

    ``n_links`` counts the other vectors found with at least ``least_cosine``,
    ``component_id`` is the smallest vec_id reachable over links, the vector itself
    included, and ``kept`` says that it is the vector's own.  Vectors that are NULL,
    empty, zero or have a NULL or non-finite component link with nothing.  One with
    fewer components than another counts as filled up with zeros.  A vec_id belongs to one
    vector, so repeated rows count once; rows without a vec_id are left out.  Further
    columns are ignored.  Needs ``spark.checkpoint.dir``.

    There are as many pivots as the square root of the number of different vectors, but
    ``least_pivots`` at least and ``most_pivots`` at most.  So Spark's driver and every task
    hold a bounded number of them; beyond it lists grow and are compared in more blocks.
    """
    # Single precision takes half the room, and cosines are computed in double precision anyway.
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.where(F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding")).distinct().checkpoint()
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = usable.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    pivots = min(most_pivots, max(least_pivots, math.isqrt(distinct.count())))
    found = similar_vectors(distinct, least_cosine, pivots, nearest).checkpoint()
    parents = component_parents(found.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = (distinct.join(links, "vec_id", "left").join(parents.withColumnRenamed("vertex", "vec_id"), "vec_id", "left")
              .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")).checkpoint())
    component = F.coalesce("component_id", "vec_id")
    return rows.join(groups, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
