"""Deal documents into shards of nearly equal size, keeping equal texts together.

Groups of equal texts are the indivisible items of a best-fit-decreasing packing:
largest first, each enters the shard with the least free space that holds it.  To
do that without one task that sees all groups, every task first packs its own groups
into parcels of a fixed small capacity.  The number of parcels depends on the number of
shards and tasks, not of documents, so the parcels are packed in one go.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linework.llm.bins import OpenBins

PARCELS_PER_SHARD = 200
# Bytes that a document takes in a shard besides its text.
ROW_BYTES = 16
ROWS_PER_RUN = 50_000


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, from 0 up.  A size over the capacity gets a bin of its own."""
    free, bins, opened = OpenBins(capacity), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        chosen = free.take_tightest(sizes[i])
        if chosen is None:
            chosen, opened = (opened, max(capacity, sizes[i])), opened + 1
        bins[i] = chosen[0]
        free.add(chosen[0], chosen[1] - sizes[i])
    return bins


def balance(sizes: list[int], shards: int) -> list[int]:
    """Pack into at most ``shards`` bins of the least capacity that suffices.

    A size over the mean of what is left gets a shard of its own, so that it doesn't
    raise the capacity of the others.
    """
    order, chosen, left, first = sorted(range(len(sizes)), key=lambda i: -sizes[i]), [0] * len(sizes), sum(sizes), 0
    while shards - first > 1 and order and sizes[order[0]] * (shards - first) >= left:
        chosen[order[0]] = first
        left -= sizes[order.pop(0)]
        first += 1
    rest = [sizes[i] for i in order]
    low = max([-(-left // (shards - first)), *rest[:1]])
    high = max(low, 2 * low)  # at twice the mean, best fit never needs more bins
    bins = best_fit_decreasing(rest, high)
    while high - low > high // 10_000:
        middle = (low + high) // 2
        tried = best_fit_decreasing(rest, middle)
        if max(tried, default=0) < shards - first:
            bins, high = tried, middle
        else:
            low = middle + 1
    for i, b in zip(order, bins):
        chosen[i] = first + b
    return chosen


def assign_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row.

    ``size`` is the UTF-8 length of the text and ROW_BYTES; ``slot`` numbers the rows
    of a shard from 0 without gaps.  A NULL text counts as an empty one.  Rows with equal
    texts, repeated rows among them, share a shard, however many they are.  An empty
    table gives an empty result; further columns are ignored.  Needs
    ``spark.checkpoint.dir``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = documents.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("key")).checkpoint()
    total, rows = keyed.agg(F.sum("size"), F.count(F.lit(1))).first()
    capacity = max(1, (total or 0) // (shards * PARCELS_PER_SHARD))

    def fill_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if own:
            table = pa.Table.from_batches(own)
            first = TaskContext.get().partitionId() << 32
            parcels = [first + b for b in best_fit_decreasing(table["size"].to_pylist(), capacity)]
            yield from table.append_column("parcel", pa.array(parcels, pa.int64())).to_batches()

    groups = (keyed.groupBy("key").agg(F.sum("size").alias("size"))
              .mapInArrow(fill_parcels, "key binary, size long, parcel long").checkpoint())
    parcels = groups.groupBy("parcel").agg(F.sum("size").alias("size")).orderBy("parcel").collect()
    dealt = keyed.sparkSession.createDataFrame(
        list(zip([p.parcel for p in parcels], balance([p.size for p in parcels], shards))), "parcel long, shard int")
    # There are few parcels, whatever the number of rows.
    placed = groups.join(F.broadcast(dealt), "parcel").select("key", "shard").checkpoint()

    # Slots: rows are numbered within short runs, and each run starts where the one before ended.
    runs = 1 + rows // (shards * ROWS_PER_RUN)
    located = keyed.join(placed, "key").withColumn(
        "run", F.pmod(F.xxhash64("doc_id", "key"), F.lit(runs))).drop("key").checkpoint()
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    begins = located.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("rows")).select(
        "shard", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id"))
    return located.withColumn("within", within).join(begins, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("within") - 1).cast("long").alias("slot"))
