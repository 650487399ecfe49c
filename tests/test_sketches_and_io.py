"""Approximate summaries within their error bounds, text round trips and ordering."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from linework.operators.ordering import rank_rows
from linework.operators.sketches import frequent_items
from linework.plans import weblogs, words


def test_approx_distinct_words_within_five_percent(spark, sf001):
    exact = words.word_counts(spark, sf001).count()
    estimate = words.approx_distinct_words(spark, sf001).first().words
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_distinct_paths_within_five_percent(spark, sf001):
    exact = weblogs.path_hit_counts(spark, sf001).count()
    estimate = weblogs.approx_distinct_paths(spark, sf001).first().paths
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_hosts_per_path(spark, sf001):
    exact = {r.path: r.hosts for r in weblogs.distinct_hosts_per_path(spark, sf001).collect()}
    approx = {r.path: r.hosts for r in weblogs.approx_hosts_per_path(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[p] - h) <= 0.05 * h for p, h in exact.items())


def test_frequent_items_thresholds(spark):
    rnd = random.Random(3)
    # a skewed bag: one value holds a third of the rows
    values = ["hot"] * 3000 + [f"w{int(rnd.paretovariate(1.2))}" for _ in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "word string")
    got = {r.word: r.cnt for r in frequent_items(df, "word", 0.01).collect()}
    from collections import Counter
    counts = Counter(values)
    n = len(values)
    assert got == {w: c for w, c in counts.items() if c >= 0.01 * n}


def test_heavy_paths_and_word_frequencies(spark, sf001):
    hits = {r.path: r.cnt for r in weblogs.path_hit_counts(spark, sf001).collect()}
    n = sum(hits.values())
    heavy = {r.path: r.cnt for r in weblogs.approx_heavy_paths(spark, sf001).collect()}
    assert heavy == {p: c for p, c in hits.items() if c >= 0.01 * n}
    counts = {r.word: r.cnt for r in words.word_counts(spark, sf001).collect()}
    t = sum(counts.values())
    frequent = {r.word: r.cnt for r in words.approx_word_frequencies(spark, sf001).collect()}
    assert frequent == {w: c for w, c in counts.items() if c >= 0.001 * t}


def test_rank_rows_is_a_gapless_total_order(spark):
    df = spark.range(0, 3000, numPartitions=5).select(
        ((F.col("id") * 37) % 101).alias("cnt"), F.format_string("w%d", "id").alias("word"))
    ranked = rank_rows(df, [F.col("cnt"), F.col("word")]).collect()
    assert sorted(r.pos for r in ranked) == list(range(1, 3001))
    by_pos = [(r.cnt, r.word) for r in sorted(ranked, key=lambda r: r.pos)]
    assert by_pos == sorted(by_pos, key=lambda t: (t[0], t[1].encode()))
