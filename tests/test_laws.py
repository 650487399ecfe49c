"""Laws that tie the jobs together, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linework.plans import links, quality, weblogs, words


def total(df, column="cnt"):
    return df.agg(F.sum(column)).first()[0] or 0


def test_word_counts_sum_to_tokens(spark, sf001):
    assert total(words.word_counts(spark, sf001)) == words.tokenize_lines(spark, sf001).count()
    assert total(words.file_line_token_totals(spark, sf001), "tokens") == total(words.word_counts(spark, sf001))
    assert total(words.word_count_folded(spark, sf001)) == total(words.word_counts(spark, sf001))


def test_path_hits_and_malformed_lines_cover_the_log(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/access_log.parquet").count()
    hits = total(weblogs.ranked_paths_job(spark, sf001))
    assert hits + weblogs.quarantine_log_lines(spark, sf001).count() == rows
    assert total(weblogs.hits_per_host(spark, sf001)) == hits
    assert total(weblogs.path_hits_per_log_file(spark, sf001)) == hits
    unique = {r.path: r.cnt for r in weblogs.path_hits_unique_entries(spark, sf001).collect()}
    allhits = {r.path: r.cnt for r in weblogs.path_hit_counts(spark, sf001).collect()}
    assert all(unique[p] <= allhits[p] for p in unique)


def test_link_counts_within_line_count(spark, sf001):
    lines = links.split_page_lines(spark, sf001).count()
    assert total(links.ranked_links_job(spark, sf001)) <= lines
    assert total(links.link_counts_per_site(spark, sf001)) == total(links.ranked_links_job(spark, sf001))
    counters = {r.rule: r for r in quality.input_line_counters(spark, sf001).collect()}
    assert counters["first link"].rows == lines
