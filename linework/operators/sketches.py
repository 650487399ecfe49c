"""Small-memory summaries: distinct counts and frequent items.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
  per-group state is a few kilobytes whatever the number of values.
* Frequent items run in two passes.  The first is Spark's ``freqItems``
  (the counter-based method of Karp, Shenker and Papadimitriou), which keeps
  at most ``1 / support`` counters per task and returns a superset of the
  items above the support.  That candidate list is bounded by ``1 / support``
  rows, so it is safe to broadcast; the second pass counts the candidates
  exactly, together with the total, so the threshold test itself is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """One row: the HyperLogLog++ estimate of the distinct values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(alias))


def frequent_items(df: DataFrame, column: str, min_fraction: float,
                   candidate_support: float | None = None, cnt: str = "cnt") -> DataFrame:
    """``(column, cnt)`` for every value with count >= ``min_fraction`` of the rows.

    ``candidate_support`` (default 0.9 * ``min_fraction``) sets the
    counter budget of the first pass.  Counts are exact.
    """
    support = candidate_support or 0.9 * min_fraction
    values = df.select(column).where(F.col(column).isNotNull())
    found = values.stat.freqItems([column], support)
    candidates = found.select(F.explode(found.columns[0]).alias("_cand")).distinct()
    # At most 1/support candidates: a proven bound, so the broadcast is safe.
    tagged = values.join(F.broadcast(candidates), values[column] == F.col("_cand"), "left")
    counts = tagged.groupBy("_cand").agg(F.count(F.lit(1)).alias("_n"))
    # ``counts`` has one row per candidate plus one for all other values,
    # so the window over the whole of it is bounded by the same limit.
    totals = counts.withColumn("_total", F.sum("_n").over(Window.partitionBy()))
    return (totals.where(F.col("_cand").isNotNull() & (F.col("_n") >= F.col("_total") * min_fraction))
            .select(F.col("_cand").alias(column), F.col("_n").alias(cnt)))

