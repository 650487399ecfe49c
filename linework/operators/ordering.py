"""Total orders and 1-based positions without funnelling rows into one task.

A global ``row_number()`` window with no partitioning moves every row into a
single partition.  :func:`rank_rows` instead sorts with a range exchange,
materialises the sorted rows once with a reliable checkpoint (so the order and
the partition boundaries are fixed even if an executor is lost and work is
redone), counts rows per sorted partition -- a table with one row per
partition -- and adds each partition's offset to the row's index within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_sorted_part"
_ROW_ID = "_sorted_row_id"


def sort_by_count(counts: DataFrame, key: str = "key", cnt: str = "cnt") -> DataFrame:
    """``(cnt, key)`` ordered by count ascending, ties by key in binary order."""
    return counts.select(cnt, key).orderBy(F.col(cnt).asc(), F.col(key).asc())


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Rows in the binary order of ``keys``, as grouped output is delivered."""
    return df.orderBy(*[F.col(k).asc() for k in keys])


def rank_rows(df: DataFrame, order: list[Column | str], pos: str = "pos",
              checkpoint: bool = True) -> DataFrame:
    """Add ``pos``, the 1-based place of each row in the total order ``order``.

    Rows that tie on every order column take adjacent places in an
    unspecified order, so give a key that breaks ties where that matters.
    The result keeps the sorted partitions in order, so it can be written
    in ``pos`` order without another exchange.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    columns = df.columns
    sorted_rows = df.orderBy(*order_cols).select(
        *columns,
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_ROW_ID),
    )
    if checkpoint:
        sorted_rows = sorted_rows.checkpoint(eager=True)
    # One row per sorted partition: its size and the rows before it.
    sizes = sorted_rows.groupBy(_PART).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits and the row's index within the partition in the lower 33 bits.
    index_in_part = F.col(_ROW_ID) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    ranked = sorted_rows.join(F.broadcast(offsets), _PART).select(
        (F.col("_offset") + index_in_part + 1).alias(pos), *columns)
    return ranked


def ranked_counts(counts: DataFrame, key: str, cnt: str = "cnt",
                  pos: str = "pos") -> DataFrame:
    """``(pos, key, cnt)``: counts ordered by cnt ascending, ties by key."""
    ranked = rank_rows(counts.select(key, cnt), [F.col(cnt).asc(), F.col(key).asc()], pos)
    return ranked.select(pos, key, cnt)
