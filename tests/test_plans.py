"""Physical plans: no Python evaluation, pruned scans, pushed filters, partial aggregation."""

from __future__ import annotations

from linework.plans import links, weblogs, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(weblogs.path_hits_per_log_file(spark, sf001))
    assert "ReadSchema: struct<log_file:string,line:string>" in text
    text = plan(words.word_counts(spark, sf001))
    assert "ReadSchema: struct<line:string>" in text


def test_counts_aggregate_partially_before_the_shuffle(spark, sf001):
    text = plan(words.word_counts(spark, sf001))
    assert "partial_count" in text


def test_latest_fetch_pushes_null_filter(spark, sf001):
    text = plan(links.latest_page_link_counts(spark, sf001))
    assert "isnotnull(html)" in text.replace(" ", "").lower() or "IsNotNull(html)" in text
