"""Grouped counts that leave out the group of rows whose key could not be parsed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], required: str, cnt: str = "cnt",
             extra: Sequence[Column] = ()) -> DataFrame:
    """``groupBy(keys)`` with a row count, without the group whose ``required`` key is NULL.

    Lines that fail to parse carry a NULL key.  Testing the key itself
    (before or after the aggregate) is pushed below the aggregation by the
    optimizer and evaluates the key's parsing expression a second time, in a
    filter; testing an aggregate -- the number of non-NULL keys in the
    group -- cannot be pushed down, so every line is parsed once.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(cnt), *extra,
                                   F.count(required).alias("_present"))
    return counts.where(F.col("_present") > 0).drop("_present")
